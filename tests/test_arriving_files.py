"""Jobs over files that arrive in a watched folder, stopped and started again."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.models import linear_model
from quarry.operators.selection import grid_search, param_grid
from quarry.plans import air, power, stations
from quarry.session import path_exists
from tests.conftest import ODD, SF, SMALL, assert_matches_sql


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_model_that_was_not_saved_whole_is_never_found(spark):
    path = f"{_folder()}/model"

    class Broken:
        def write(self):
            return self

        def save(self, staged):
            spark.range(1).write.parquet(f"{staged}/metadata")
            raise OSError("made up for the test: storage fails halfway")

    with pytest.raises(OSError):
        power.kept_model(spark, path, Broken)
    assert not path_exists(spark, path)
    assert power.demand_model(spark, SMALL, path).stages


def test_one_scan_ranks_penalties_like_separate_fits(spark):
    rows = power.demand_training_rows(spark, SF)
    table, best = power.tune_demand(rows)
    grid = param_grid(regParam=[0, 0.5, 1], elasticNetParam=[0, 1])
    fitted = grid_search(
        rows, power.demand_feature_stages(), lambda p, _: linear_model(p["regParam"], p["elasticNetParam"], label=power.LABEL), grid, k=5, seed=23, label=power.LABEL
    )
    want = {(r.regParam, r.elasticNetParam): r.mean_rmse for r in fitted.table.collect()}
    got = {(r.regParam, r.elasticNetParam): r.mean_rmse for r in table.collect()}
    assert len(got) == 121 and {p: got[p] for p in want} == pytest.approx(want, rel=1e-7)
    assert got[best["regParam"], best["elasticNetParam"]] == min(got.values())


@pytest.mark.parametrize("root", [SF, ODD])
def test_daily_means_of_a_stream_match_the_whole_table(spark, root):
    assert_matches_sql(air.air_daily_stream_means(spark, root), root, air.DAILY_STREAM_MEANS_SQL)


def test_daily_means_hold_for_any_arrival_and_after_a_stop(spark):
    source, out = _folder(), _folder()
    table = air.readings(spark, SMALL)
    parts = table.union(table.limit(200)).randomSplit([0.2, 0.5, 0.3], seed=5)
    for part in parts:
        part.orderBy(F.rand(1)).write.mode("append").parquet(source)
        means = air.air_daily_stream_means(spark, SMALL, source=source, out=out)
    assert_matches_sql(means, SMALL, air.DAILY_STREAM_MEANS_SQL)
    assert_matches_sql(air.air_daily_stream_means(spark, SMALL, source=source, out=out), SMALL, air.DAILY_STREAM_MEANS_SQL)


def test_copies_are_rows_that_are_equal_in_every_column(spark):
    source, out = _folder(), _folder()
    day = "04/05/2023"
    # Made-up readings: a copy, rows that differ in one value only, and days that don't exist.
    rows = [
        (1, "a", day, 2.0, -200, None), (1, "a", day, 2.0, -200, None), (1, "a", day, 2.0, None, None), (1, "a", day, 2.0, -200, ""),
        (1, "a", day, -0.0, 7, "x"), (1, "a", day, 0.0, 7, "x"), (1, "a", day, float("nan"), 7, "x"), (1, "b", "31/02/2023", 1.0, 1, None), (1, "b", None, 1.0, 1, None),
    ]
    df = spark.createDataFrame(rows, "reading_id long, device string, Date string, CO_GT double, NO2_GT long, note string")
    df.repartition(4).write.mode("append").parquet(source)
    (found,) = air.air_daily_stream_means(spark, SMALL, source=source, out=out).collect()
    assert (found.device, str(found.day), found.readings, found.mean_CO, found.mean_NO2) == ("a", "2023-05-04", 5, 1.5, 7.0)
    assert air.air_daily_stream_means(spark, SMALL, source=_folder()).count() == 0


def _in_order_of_arrival(table, folder, files, start=0):
    """Write ``table`` as so many Parquet files, each later in arrival than the one before it."""
    rows = table.orderBy("received_at").collect()
    for i in range(files):
        part = rows[len(rows) * i // files : len(rows) * (i + 1) // files]
        table.sparkSession.createDataFrame(part, air.AIR_SCHEMA).coalesce(1).write.parquet(f"{folder}/{start + i:03d}")


def test_hub_comparison_goes_on_after_a_stop(spark):
    watched, out = _folder(), _folder()
    table = air.readings(spark, ODD)
    middle = table.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    _in_order_of_arrival(table.where(F.col("received_at") <= middle), watched, 2)
    first = _rows(stations.air_stream_hub_comparison(spark, ODD, f"{watched}/*", out))
    assert first
    _in_order_of_arrival(table.where(F.col("received_at") > middle), watched, 2, start=2)
    stations.air_stream_hub_comparison(spark, ODD, f"{watched}/*", out)
    assert_matches_sql(stations.air_stream_hub_comparison(spark, ODD, f"{watched}/*", out), ODD, stations.STREAM_HUB_COMPARISON_SQL)


def test_hub_comparison_forgets_old_hours(spark):
    watched = _folder()
    # Made-up readings: on every day the hub and 20 stations report once, at noon.
    days = spark.range(6).selectExpr("date_add(date'2024-03-01', cast(id * 3 as int)) AS d")
    sent = days.crossJoin(spark.range(21)).selectExpr(
        "id AS reading_id", f"if(id = 0, '{stations.HUB}', concat('S', id)) AS device", "date_format(d, 'dd/MM/yyyy') AS Date",
        "'12.00.00' AS Time", "100 + id AS NO2_GT", "timestamp(d) + INTERVAL 13 HOURS AS received_at",
    )
    full = sent.select(*[(F.col(f.name) if f.name in sent.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in air.AIR_SCHEMA])
    _in_order_of_arrival(full, watched, 6)
    query = stations.match_hub_hours(stations.file_stream(spark, f"{watched}/*", air.AIR_SCHEMA, max_files_per_trigger=1), _folder())
    held = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress]
    one_day = 20 + 20 + stations.SLOTS  # readings known, readings to match, hub sums
    assert held[0] > 5 * stations.SLOTS and held[-1] <= one_day, held
