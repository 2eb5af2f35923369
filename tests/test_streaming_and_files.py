"""Streams equal batch results over several files; files round-trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import bikes, power, wine
from quarry.sources.files import ROWS_PER_FILE, read_csv, split_quarantine, write_csv
from tests.conftest import SF


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job,table", [(power.power_stream_scoring, power.power), (bikes.bike_stream_features, bikes.listings)])
def test_named_stream_jobs_go_on_where_they_stopped(spark, job, table):
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    early, late = table(spark, SF).randomSplit([0.5, 0.5], seed=1)
    early.write.mode("append").parquet(src)
    assert job(spark, SF, source=src, out=out).count() == early.count()
    late.write.mode("append").parquet(src)
    key = table(spark, SF).columns[0]
    assert _rows(job(spark, SF, source=src, out=out).select(key)) == _rows(table(spark, SF).select(key))


def test_bike_stream_features_equal_batch(spark):
    streamed = bikes.bike_stream_features(spark, SF)
    model = bikes.price_feature_pipeline().fit(bikes.listings(spark, SF))
    batch = bikes.price_features(model, bikes.listings(spark, SF))
    assert _rows(streamed) == _rows(batch)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up listings with commas, quotes, padding, empty text and NULLs.
    rows = [
        (1, 'Royal "Classic", 350 (2019)', 10, 2019, "Individual", " 1st owner", None, None),
        (2, "", 0, 2000, "Dealer", "2nd owner", 0, 12.5),
        (3, None, 5, None, "Dealer", "1st owner ", 100, None),
        (4, "x" * 5000, 7, 2021, "Dealer", "first owner", 3, 1.0),
    ]
    df = spark.createDataFrame(rows, bikes.BIKE_SCHEMA)
    path = write_csv(df, tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/d")
    back = read_csv(spark, path, schema=bikes.BIKE_SCHEMA)
    assert _rows(back) == _rows(df)


def test_large_tables_become_many_csv_files(spark):
    rows = spark.range(2 * ROWS_PER_FILE + 1, numPartitions=1)
    path = write_csv(rows, tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/d")
    back = read_csv(spark, path, infer=True)
    sizes = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [1, ROWS_PER_FILE, ROWS_PER_FILE]
    assert back.agg(F.count_distinct("id"), F.max("id")).first() == (2 * ROWS_PER_FILE + 1, 2 * ROWS_PER_FILE)


def test_csv_quarantine_keeps_bad_lines_apart(spark):
    d = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("id,v\n1,2.5\nnot-a-number,3\n2,4\n")
    raw = read_csv(spark, d, schema=spark.createDataFrame([], "id long, v double").schema, quarantine=True)
    good, bad = split_quarantine(raw)
    assert sorted(r["id"] for r in good.collect()) == [1, 2]
    assert bad.count() == 1


def test_wines_read_from_semicolon_text(spark):
    d = tempfile.mkdtemp(prefix="run-wine-", dir="/tmp")
    for name in ("wine_red", "wine_white"):
        t = spark.read.parquet(f"{SF}/{name}.parquet")
        t.coalesce(1).write.option("header", "true").option("sep", ";").csv(f"{d}/{name}")
    from_text = wine.read_wines(spark, f"{d}/wine_red", f"{d}/wine_white", fmt="csv")
    from_parquet = wine.read_wines(spark, f"{SF}/wine_red.parquet", f"{SF}/wine_white.parquet")
    assert _rows(from_text) == _rows(from_parquet)


def test_sample_files_are_published_whole(spark):
    watched = tempfile.mkdtemp(prefix="run-watch-", dir="/tmp") + "/in"
    out = power.stream_sample_batches(spark, SF, seed=7, watched=watched)
    files = sorted(f for f in os.listdir(watched) if f.endswith(".csv") and not f.startswith("."))
    assert len(files) == 20 and out.count() == 100
    back = read_csv(spark, watched, schema=spark.read.parquet(f"{SF}/power_readings.parquet").schema)
    assert back.count() == 100
    assert back.subtract(spark.read.parquet(f"{SF}/power_readings.parquet")).count() == 0
