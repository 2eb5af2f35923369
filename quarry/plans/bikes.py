"""Used-motorbike listing jobs over ``bike_listings``: owner label counts, a
lossless CSV round trip, and the price-model feature pipeline applied to a
stream of listings."""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.features import assemble
from quarry.operators.models import linear_model
from quarry.operators.summaries import value_counts
from quarry.session import scratch_path
from quarry.sources import catalog
from quarry.sources.files import read_csv, split_quarantine, write_csv
from quarry.sources.tables import read_table, table_glob
from quarry.streaming import sinks
from quarry.streaming.sources import BATCH_BYTES, file_stream

# Declared schema of the listings table, in file order.
BIKE_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("selling_price", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("seller_type", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("km_driven", T.LongType()),
        T.StructField("ex_showroom_price", T.DoubleType()),
    ]
)
FIRST_OWNER = "1st owner"


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_listings", BIKE_SCHEMA)


def owner_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(listings(spark, root), "owner")


OWNER_COUNTS_SQL = "SELECT owner, count(*) AS count FROM bike_listings WHERE owner IS NOT NULL GROUP BY owner ORDER BY count DESC, owner"


def csv_roundtrip_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the listings as header CSV and read them back with the declared
    schema.  Lines that do not fit the schema are quarantined (kept apart
    under ``rejected``) rather than turned into wrong values."""
    path = write_csv(listings(spark, root), scratch_path(spark, "bike_csv") + "/data")
    raw = read_csv(spark, path, schema=BIKE_SCHEMA, quarantine=True)
    good, bad = split_quarantine(raw)
    bad.write.mode("errorifexists").text(path.rsplit("/", 1)[0] + "/rejected")
    return good


ROUNDTRIP_SQL = "SELECT * FROM bike_listings"


def price_feature_pipeline() -> Pipeline:
    """Label = ln(price); features = [year, ln(km), first-owner flag].

    A non-positive price or distance gives NULL, and any NULL part makes the
    feature vector NULL.
    """
    sql = SQLTransformer(
        statement=(
            "SELECT *, CASE WHEN selling_price > 0 THEN ln(selling_price) END AS label, "
            "CASE WHEN km_driven > 0 THEN ln(km_driven) END AS log_km_driven, "
            f"CASE WHEN owner = '{FIRST_OWNER}' THEN 1 ELSE 0 END AS one_owner FROM __THIS__"
        )
    )
    return Pipeline(stages=[sql, assemble(["year", "log_km_driven", "one_owner"], "_features")])


def price_features(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    complete = F.col("year").isNotNull() & F.col("log_km_driven").isNotNull()
    return out.select(
        "listing_id", "label", "year", "log_km_driven", F.col("one_owner").cast("int").alias("one_owner"),
        F.when(complete, vector_to_array(F.col("_features"))).alias("features"),
    )


def bike_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each asking price and its ratio to the price that a least-squares model of log prices expects.

    A ratio below 1 marks a listing that asks less than its year, distance and
    number of owners suggest.
    """
    rows = listings(spark, root)
    terms = price_feature_pipeline().fit(rows)
    known = F.col("year").isNotNull() & F.col("log_km_driven").isNotNull()
    prepared = terms.transform(rows)
    model = linear_model(label="label", features="_features").fit(prepared.where(known & F.col("label").isNotNull()))
    fitted = F.when(known, F.exp("prediction"))
    return model.transform(prepared).select(
        "listing_id", "selling_price", fitted.alias("fitted_price"), F.when(F.col("label").isNotNull(), F.col("selling_price") / fitted).alias("price_ratio")
    )


def bike_stream_features(spark: SparkSession, root: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Apply the pipeline fitted on the batch table to listings arriving as
    files.  Results go to a catalog table named after the query (so SQL can
    read them) with a checkpoint, and the query stops when input is consumed.

    A job that names its folder ``out`` goes on, when called again with the
    same catalog, with the files that it has not read yet.
    """
    batch = listings(spark, root)
    model = price_feature_pipeline().fit(batch)
    stream = file_stream(spark, source or table_glob(root, "bike_listings"), BIKE_SCHEMA, maxBytesPerTrigger=BATCH_BYTES)
    base = out or scratch_path(spark, "bike_features")
    db = "bike_stream_" + hashlib.sha256(base.encode()).hexdigest()[:12]
    catalog.create_database(spark, db, base + "/warehouse")
    table = f"{db}.bike_stream_features"
    sinks.to_table(price_features(model, stream), table, base + "/checkpoint", query_name="bike_stream_features")
    return spark.table(table)


STREAM_FEATURES_SQL = """
SELECT listing_id, CASE WHEN selling_price > 0 THEN ln(selling_price) END AS label, year,
       CASE WHEN km_driven > 0 THEN ln(km_driven) END AS log_km_driven,
       CAST(CASE WHEN owner = '1st owner' THEN 1 ELSE 0 END AS INTEGER) AS one_owner,
       CASE WHEN year IS NOT NULL AND km_driven > 0
            THEN [CAST(year AS DOUBLE), ln(km_driven), CASE WHEN owner = '1st owner' THEN 1.0 ELSE 0.0 END] END AS features
FROM bike_listings
"""
