"""Sensor-feed quality jobs over ``air_readings``.

The feed marks "not measured" with -200 in every measure column, repeats
re-sent rows and has one hub device with many more rows than the others.
Cleaning turns the sentinel into NULL once; flags and profiles then treat a
missing reading as unknown rather than as a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.distributions import approx_quantiles
from quarry.operators.quality import (
    flag_levels,
    flag_missing,
    flag_range,
    min_max,
    min_max_all,
    min_max_all_grouped,
    null_counts,
)
from quarry.operators.summaries import distinct_rows
from quarry.operators.transform import sentinel_to_null
from quarry.session import scratch_path
from quarry.sources.files import read_csv, write_csv
from quarry.sources.tables import read_table, table_glob
from quarry.streaming.sources import BATCH_BYTES, file_stream
from quarry.streaming.totals import drop_copies, running_means

SENTINEL = -200
NO2_RANGE = (90, 115)

# Declared schema of the sensor feed, in file order.
AIR_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("CO_GT", T.DoubleType()),
        T.StructField("PT08_S1_CO", T.LongType()),
        T.StructField("NMHC_GT", T.LongType()),
        T.StructField("C6H6_GT", T.DoubleType()),
        T.StructField("PT08_S2_NMHC", T.LongType()),
        T.StructField("NOx_GT", T.LongType()),
        T.StructField("PT08_S3_NOx", T.LongType()),
        T.StructField("NO2_GT", T.LongType()),
        T.StructField("PT08_S4_NO2", T.LongType()),
        T.StructField("PT08_S5_O3", T.LongType()),
        T.StructField("T", T.DoubleType()),
        T.StructField("RH", T.DoubleType()),
        T.StructField("AH", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed, read with its declared schema."""
    return read_table(spark, root, "air_readings", AIR_SCHEMA)


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The feed with -200 (and NaN) turned into NULL in every numeric measure."""
    raw = readings(spark, root)
    measures = [f.name for f in AIR_SCHEMA.fields if isinstance(f.dataType, T.NumericType) and f.name != "reading_id"]
    return sentinel_to_null(raw, SENTINEL, measures)


def daily_co_profile(flagged: DataFrame) -> DataFrame:
    """Per ``Date`` text: readings, CO extremes, NO2 in range and NO2 missing."""
    no2 = F.col("NO2_GT")
    return flagged.groupBy("Date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("CO_GT").cast("double").alias("max_CO"),
        F.min("CO_GT").cast("double").alias("min_CO"),
        F.count_if(F.col("Is_in_range")).alias("no2_in_range"),
        F.count_if(no2.isNull()).alias("no2_missing"),
    )


def air_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Load, clean, flag NO2 range, store the flagged readings, profile CO per day.

    The cleaned and flagged readings are written once as a Parquet table in
    the shared checkpoint folder; the profile reads that table, so the
    lineage back to the raw feed is cut and the flagged data can be reused.
    """
    flagged = flag_range(cleaned(spark, root), "NO2_GT", *NO2_RANGE)
    path = scratch_path(spark, "air_flagged")
    flagged.write.mode("errorifexists").parquet(path)
    return daily_co_profile(spark.read.parquet(path))


DAILY_CO_PROFILE_SQL = """
SELECT "Date",
       count(*) AS readings,
       max(nullif(CO_GT, -200)) AS max_CO,
       min(nullif(CO_GT, -200)) AS min_CO,
       count(*) FILTER (WHERE nullif(NO2_GT, -200) BETWEEN 90 AND 115) AS no2_in_range,
       count(*) FILTER (WHERE nullif(NO2_GT, -200) IS NULL) AS no2_missing
FROM air_readings
GROUP BY "Date"
"""


def air_no2_range_flags(spark: SparkSession, root: str) -> DataFrame:
    """NO2 range flag with both bounds, and each bound alone, for every reading."""
    df = cleaned(spark, root).select("reading_id", "device", "NO2_GT")
    df = flag_range(df, "NO2_GT", *NO2_RANGE)
    df = flag_range(df, "NO2_GT", upper=NO2_RANGE[1], output="at_most_115")
    df = flag_range(df, "NO2_GT", lower=NO2_RANGE[0], output="at_least_90")
    return df.select("reading_id", "device", F.col("NO2_GT").alias("no2"), "Is_in_range", "at_most_115", "at_least_90")


NO2_RANGE_FLAGS_SQL = """
SELECT reading_id, device, nullif(NO2_GT, -200) AS no2,
       nullif(NO2_GT, -200) BETWEEN 90 AND 115 AS Is_in_range,
       nullif(NO2_GT, -200) <= 115 AS at_most_115,
       nullif(NO2_GT, -200) >= 90 AS at_least_90
FROM air_readings
"""


def air_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Drop re-sent copies: one row per distinct full row."""
    return distinct_rows(readings(spark, root))


DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM air_readings"

HUB_DEVICES = ["AQ-HUB-0001", "AQ-00-0001", None]


def device_level_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each reading's device is in a fixed device list."""
    df = readings(spark, root).select("reading_id", "device")
    return flag_levels(df, "device", HUB_DEVICES)


DEVICE_LEVEL_FLAGS_SQL = """
SELECT reading_id, device,
       CASE WHEN device IS NULL THEN NULL ELSE device IN ('AQ-HUB-0001', 'AQ-00-0001') END AS Is_in_device
FROM air_readings
"""


def co_missing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each cleaned CO reading is missing."""
    df = cleaned(spark, root).select("reading_id", F.col("CO_GT").alias("co"))
    return flag_missing(df, "co")


CO_MISSING_FLAGS_SQL = """
SELECT reading_id, nullif(CO_GT, -200) AS co, nullif(CO_GT, -200) IS NULL AS Is_missing
FROM air_readings
"""


def no2_min_max_by_device(spark: SparkSession, root: str) -> DataFrame:
    return min_max(cleaned(spark, root), "NO2_GT", ["device"])


NO2_MIN_MAX_BY_DEVICE_SQL = """
SELECT device, max(nullif(NO2_GT, -200)) AS max_NO2_GT, min(nullif(NO2_GT, -200)) AS min_NO2_GT
FROM air_readings GROUP BY device
"""

MEASURES = [
    "CO_GT", "PT08_S1_CO", "NMHC_GT", "C6H6_GT", "PT08_S2_NMHC", "NOx_GT", "PT08_S3_NOx",
    "NO2_GT", "PT08_S4_NO2", "PT08_S5_O3", "T", "RH", "AH",
]


def air_min_max_all(spark: SparkSession, root: str) -> DataFrame:
    """Max and min of every cleaned numeric measure, as two rows."""
    return min_max_all(cleaned(spark, root), exclude=["reading_id"])


MIN_MAX_ALL_SQL = (
    "SELECT 'max' AS stat, "
    + ", ".join(f"CAST(max(nullif({m}, -200)) AS DOUBLE) AS {m}" for m in MEASURES)
    + " FROM air_readings UNION ALL SELECT 'min' AS stat, "
    + ", ".join(f"CAST(min(nullif({m}, -200)) AS DOUBLE) AS {m}" for m in MEASURES)
    + " FROM air_readings"
)


def air_min_max_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Min and max of every cleaned numeric measure, one wide row per device."""
    return min_max_all_grouped(cleaned(spark, root), ["device"], exclude=["reading_id"])


MIN_MAX_BY_DEVICE_SQL = (
    "SELECT device, "
    + ", ".join(
        f"CAST(min(nullif({m}, -200)) AS DOUBLE) AS min_{m}, CAST(max(nullif({m}, -200)) AS DOUBLE) AS max_{m}"
        for m in MEASURES
    )
    + " FROM air_readings GROUP BY device"
)


def air_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs and -200 sentinels per column of the raw feed, counted apart."""
    return null_counts(readings(spark, root), sentinel=SENTINEL)


def _null_counts_sql() -> str:
    parts = []
    for f in AIR_SCHEMA.fields:
        numeric = isinstance(f.dataType, T.NumericType)
        sent = f'count(*) FILTER (WHERE "{f.name}" = -200)' if numeric else "CAST(0 AS BIGINT)"
        parts.append(
            f"""SELECT '{f.name}' AS "column", count(*) FILTER (WHERE "{f.name}" IS NULL) AS nulls, {sent} AS sentinels,
                count(*) FILTER (WHERE "{f.name}" IS NULL) + {sent} AS missing FROM air_readings"""
        )
    return " UNION ALL ".join(parts)


NULL_AND_SENTINEL_COUNTS_SQL = _null_counts_sql()


def no2_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based NO2 quartiles per device with rank error at most 0.1% of n."""
    out = approx_quantiles(cleaned(spark, root), "NO2_GT", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], ["device"], 0.001)
    return out.select("device", "n", *[F.col(q).cast("bigint").alias(q) for q in ("q1", "q2", "q3")])


def air_csv_inferred_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed as header CSV, read it back with type inference and
    report each column's inferred type in file order.

    Inference is an extra pass over the files; jobs that know the schema
    should pass it instead (see ``csv_roundtrip_ingest``).
    """
    path = write_csv(readings(spark, root), scratch_path(spark, "air_csv"))
    inferred = read_csv(spark, path, infer=True)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(inferred.schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, type string")


LATE_AFTER_HOURS = 24.0


def reading_time(df: DataFrame) -> DataFrame:
    """Add ``read_at``: the ``dd/mm/yyyy`` date and ``HH.MM.SS`` time as a
    timestamp in the session time zone (NULL when either part is missing or
    malformed)."""
    text = F.concat_ws(" ", F.col("Date"), F.col("Time"))
    parsed = F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH.mm.ss"))
    return df.withColumn("read_at", F.when(F.col("Date").isNotNull() & F.col("Time").isNotNull(), parsed))


def air_late_arrivals(spark: SparkSession, root: str, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per device: readings, readings with a parsable reading time, readings
    that arrived more than ``late_after_hours`` after they were taken, and
    the mean and maximum delay in hours of those late readings.

    Late rows matter for any job that windows the feed by reading time:
    they decide how long a watermark must wait.
    """
    df = reading_time(readings(spark, root))
    delay = (F.col("received_at").cast("double") - F.col("read_at").cast("double")) / F.lit(3600.0)
    late = delay > F.lit(late_after_hours)
    return df.groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("read_at").alias("timed"),
        F.count_if(late).alias("late"),
        F.avg(F.when(late, delay)).alias("mean_late_hours"),
        F.max(F.when(late, delay)).alias("max_late_hours"),
    )


LATE_ARRIVALS_SQL = """
WITH t AS (SELECT device, received_at,
                  try_strptime("Date" || ' ' || "Time", '%d/%m/%Y %H.%M.%S')::TIMESTAMPTZ AS read_at FROM air_readings),
d AS (SELECT device, read_at, (epoch(received_at) - epoch(read_at)) / 3600.0 AS h FROM t)
SELECT device, count(*) AS readings, count(read_at) AS timed, count(*) FILTER (WHERE h > 24) AS late,
       avg(h) FILTER (WHERE h > 24) AS mean_late_hours, max(h) FILTER (WHERE h > 24) AS max_late_hours
FROM d GROUP BY device
"""


def air_daily_stream_means(spark: SparkSession, root: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Mean CO and NO2 per device and day of all readings that have arrived, re-sent copies counted once.

    A reading belongs to the day that it was taken, however late it comes.
    ``source`` is the folder that the stream watches, by default the table
    itself.  Called again with the same folder ``out``, the job takes up the
    files that it has not read yet.
    """
    arriving = file_stream(spark, source or table_glob(root, "air_readings"), AIR_SCHEMA, maxBytesPerTrigger=BATCH_BYTES)
    dated = drop_copies(arriving).withColumn("day", F.try_to_date("Date", "dd/MM/yyyy")).where("day IS NOT NULL")
    measured = sentinel_to_null(dated, SENTINEL, ["CO_GT", "NO2_GT"])
    return running_means(measured, ["device", "day"], {"mean_CO": "CO_GT", "mean_NO2": "NO2_GT"}, out or scratch_path(spark, "daily_means"), "readings")


DAILY_STREAM_MEANS_SQL = """
SELECT device, try_strptime("Date", '%d/%m/%Y')::DATE AS day, count(*) AS readings,
       avg(CASE WHEN CO_GT != -200 AND NOT isnan(CO_GT) THEN CO_GT END) AS mean_CO, avg(nullif(NO2_GT, -200)) AS mean_NO2
FROM (SELECT DISTINCT * FROM air_readings)
WHERE try_strptime("Date", '%d/%m/%Y') IS NOT NULL
GROUP BY ALL
"""
