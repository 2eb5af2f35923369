"""Power-demand jobs over ``power_readings``: distribution statistics,
feature stages, the zone-3 demand model, its tuning, and scoring a stream of
readings with the fitted model.

The demand model regresses ``Power_Zone_3`` on two principal components of
the standardised weather, standardised zone 1 and 2 loads, a night flag and
month indicators (December is the base).  It is one flat pipeline of JVM
stages, so it can be saved and applied to a stream unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import threshold_flag
from quarry.operators.distributions import group_slope, histogram, percentile_of_score, tail_probability
from quarry.operators.features import ZScoreScaler, assemble, fit_stages, one_hot_slots, oriented_pca, pca_table
from quarry.operators.linear_paths import Moments, fold_moments, least_squares
from quarry.operators.metrics import regression_metrics
from quarry.operators.models import coefficient_table, linear_model
from quarry.operators.relational import latest_known
from quarry.operators.sampling import sample_batches
from quarry.operators.selection import linear_grid_search, param_grid
from quarry.operators.transform import select_except
from quarry.session import file_system, path_exists, publish, scratch_path
from quarry.sources.files import write_csv_files
from quarry.sources.tables import read_table, table_glob
from quarry.streaming import sinks
from quarry.streaming.scoring import score
from quarry.streaming.sources import BATCH_BYTES, csv_stream, drop_csv, file_stream

WEATHER = ["Temperature", "Humidity", "Wind_Speed", "General_Diffuse_Flows", "Diffuse_Flows"]
ZONES = ["Power_Zone_1", "Power_Zone_2"]
LABEL = "Power_Zone_3"
MODEL_INPUTS = WEATHER + ZONES + [LABEL, "Month", "Hour"]
MONTH_TERMS = [f"month_{m}" for m in range(1, 12)]
TERMS = ["pc1", "pc2", "zone1", "zone2", "night"] + MONTH_TERMS
SCORE = 30000.0
NIGHT_BEFORE = 6.5
# Penalty strengths and L1 mixes of the demand-model tuning grid.
REG_GRID = [0, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99, 1]
MIX_GRID = [0, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99, 1]
SPLIT_AT = datetime(2023, 1, 1, tzinfo=timezone.utc)


def power(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "power_readings")


def power_zone3_histogram(spark: SparkSession, root: str) -> DataFrame:
    return histogram(power(spark, root), LABEL, 20)


ZONE3_HISTOGRAM_SQL = """
WITH v AS (SELECT Power_Zone_3 AS p FROM power_readings WHERE Power_Zone_3 IS NOT NULL),
b0 AS (SELECT min(p) AS lo, max(p) AS hi FROM v),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
e AS (SELECT lo, hi, (hi - lo) / 20 AS w, i AS bin FROM b, range(20) t(i))
SELECT CAST(bin AS INTEGER) AS bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, count(v.p) AS count
FROM e LEFT JOIN v ON v.p >= lo + bin * w AND (v.p < lo + (bin + 1) * w OR (bin = 19 AND v.p <= hi))
GROUP BY ALL
"""


def substation_temperature_slopes(spark: SparkSession, root: str) -> DataFrame:
    return group_slope(power(spark, root), LABEL, "Temperature", ["substation"])


TEMPERATURE_SLOPES_SQL = """
SELECT substation, regr_count(Power_Zone_3, Temperature) AS n,
       CASE WHEN regr_count(Power_Zone_3, Temperature) >= 2 AND regr_sxx(Power_Zone_3, Temperature) > 0
            THEN regr_slope(Power_Zone_3, Temperature) END AS slope,
       CASE WHEN regr_count(Power_Zone_3, Temperature) >= 2 AND regr_sxx(Power_Zone_3, Temperature) > 0
            THEN regr_intercept(Power_Zone_3, Temperature) END AS intercept
FROM power_readings GROUP BY substation
"""


def power_percentile_of_score(spark: SparkSession, root: str) -> DataFrame:
    return percentile_of_score(power(spark, root), LABEL, SCORE)


PERCENTILE_OF_SCORE_SQL = """
SELECT 30000.0::DOUBLE AS score, avg(CASE WHEN Power_Zone_3 <= 30000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS at_or_below,
       1 - avg(CASE WHEN Power_Zone_3 <= 30000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS above
FROM power_readings WHERE Power_Zone_3 IS NOT NULL
"""


def power_tail_probability(spark: SparkSession, root: str) -> DataFrame:
    return tail_probability(power(spark, root), LABEL, SCORE)


TAIL_PROBABILITY_SQL = """
WITH s AS (SELECT avg(CASE WHEN Power_Zone_3 > 30000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS above,
                  avg(CASE WHEN Power_Zone_3 < 30000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS below,
                  quantile_cont(Power_Zone_3, 0.5) AS median
           FROM power_readings WHERE Power_Zone_3 IS NOT NULL)
SELECT 30000.0::DOUBLE AS value, above, below, median,
       CASE WHEN 30000.0 > median THEN 2 * above ELSE 2 * below END AS two_sided FROM s
"""


def power_month_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sum, mean, min, max and sample deviation of zone 3 power and
    temperature per month, with the month's row count."""
    p = power(spark, root)
    stat_fns = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "sd": F.stddev_samp}
    aggs = [fn(c).cast("double").alias(f"{s}_{c}") for c in (LABEL, "Temperature") for s, fn in stat_fns.items()]
    return p.groupBy("Month").agg(F.count(F.lit(1)).alias("rows"), *aggs)


MONTH_STATS_SQL = """
SELECT Month, count(*) AS rows,
  sum(Power_Zone_3) AS sum_Power_Zone_3, avg(Power_Zone_3) AS mean_Power_Zone_3, min(Power_Zone_3) AS min_Power_Zone_3,
  max(Power_Zone_3) AS max_Power_Zone_3, stddev_samp(Power_Zone_3) AS sd_Power_Zone_3,
  sum(Temperature) AS sum_Temperature, avg(Temperature) AS mean_Temperature, min(Temperature) AS min_Temperature,
  max(Temperature) AS max_Temperature, stddev_samp(Temperature) AS sd_Temperature
FROM power_readings GROUP BY Month
"""


def power_apply_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Population z-scores of 2023 temperature and humidity, using statistics
    learned on the earlier readings only."""
    p = power(spark, root)
    train = p.where(F.col("ts") < F.lit(SPLIT_AT))
    held_out = p.where(F.col("ts") >= F.lit(SPLIT_AT))
    scaler = ZScoreScaler(["Temperature", "Humidity"], ddof=0).fit(train)
    out = scaler.transform(held_out)
    return out.select("reading_id", F.col("Temperature").alias("temperature_z"), F.col("Humidity").alias("humidity_z"))


APPLY_SCALING_SQL = """
WITH s AS (SELECT avg(Temperature) AS mt, stddev_pop(Temperature) AS st, avg(Humidity) AS mh, stddev_pop(Humidity) AS sh
           FROM power_readings WHERE ts < TIMESTAMPTZ '2023-01-01 00:00:00+00')
SELECT reading_id, (Temperature - mt) / st AS temperature_z, (Humidity - mh) / sh AS humidity_z
FROM power_readings, s WHERE ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""


def power_night_flag(spark: SparkSession, root: str) -> DataFrame:
    p = power(spark, root)
    return p.select(
        "reading_id", F.col("Hour").cast("double").alias("Hour"), threshold_flag(F.col("Hour"), NIGHT_BEFORE).alias("bin_Hour")
    )


NIGHT_FLAG_SQL = """
SELECT reading_id, CAST(Hour AS DOUBLE) AS Hour, CAST(CASE WHEN Hour < 6.5 THEN 1 ELSE 0 END AS INTEGER) AS bin_Hour
FROM power_readings
"""


def power_month_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Month as a 12-slot indicator vector indexed by the raw month number;
    slot 0 is never set and December is the all-zero base."""
    p = power(spark, root)
    return p.select("reading_id", "Month", one_hot_slots(F.col("Month"), 13, drop_last=True).alias("month_vec"))


MONTH_ONE_HOT_SQL = (
    "SELECT reading_id, Month, ["
    + ", ".join(f"CASE WHEN Month = {i} THEN 1.0 ELSE 0.0 END::DOUBLE" for i in range(12))
    + "] AS month_vec FROM power_readings"
)


def power_hour_as_double(spark: SparkSession, root: str) -> DataFrame:
    return select_except(power(spark, root), "Hour", F.col("Hour").cast("double"))


HOUR_AS_DOUBLE_SQL = "SELECT * EXCLUDE (Hour), CAST(Hour AS DOUBLE) AS Hour FROM power_readings"


def weather_pca(rows: DataFrame) -> PipelineModel:
    """Standardise the weather columns (sample deviation) and fit two
    sign-fixed principal components."""
    return fit_stages(
        [
            assemble(WEATHER, "_weather", "error"),
            StandardScaler(inputCol="_weather", outputCol="_weather_std", withMean=True, withStd=True),
            lambda df: oriented_pca(df, "_weather_std", "_pcs", 2),
        ],
        rows,
    )


def power_weather_fill(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose missing weather values come from the substation's latest reading that has one.

    Values travel within a day first.  What a day leaves behind reaches later
    days through one row per substation and day, so a busy substation's
    readings are spread over many tasks.
    """
    rows = power(spark, root).select("reading_id", "substation", "ts", *WEATHER, F.to_date("ts").alias("_day"))
    day = ["substation", "_day"]
    left_over = rows.groupBy(*day, "ts").agg(*[F.avg(c).alias(c) for c in WEATHER]).groupBy(*day).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c) for c in WEATHER]
    )
    earlier_days = Window.partitionBy("substation").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_over.select(*day, *[F.last(c, ignorenulls=True).over(earlier_days).alias(f"_carried_{c}") for c in WEATHER])
    same_time, so_far = Window.partitionBy(*day, "ts"), Window.partitionBy(*day).orderBy("ts")
    known = rows.withColumns({f"_mean_{c}": F.avg(c).over(same_time) for c in WEATHER})
    known = known.withColumns({f"_today_{c}": F.last(f"_mean_{c}", ignorenulls=True).over(so_far) for c in WEATHER})
    found = {c: F.coalesce(c, f"_today_{c}", f"_carried_{c}") for c in WEATHER}
    filled = sum((F.col(c).isNull() & found[c].isNotNull()).cast("int") for c in WEATHER)
    return known.join(carried, day, "left").select(
        "reading_id", "substation", "ts", *[found[c].alias(c) for c in WEATHER], filled.alias("filled")
    )


def _weather_fill_sql() -> str:
    means = ", ".join(f"avg({c}) OVER (PARTITION BY substation, ts) AS mean_{c}" for c in WEATHER)
    latest = ", ".join(f"last_value(mean_{c} IGNORE NULLS) OVER (PARTITION BY substation ORDER BY ts) AS latest_{c}" for c in WEATHER)
    values = ", ".join(f"coalesce({c}, latest_{c}) AS {c}" for c in WEATHER)
    filled = " + ".join(f"({c} IS NULL AND latest_{c} IS NOT NULL)::INTEGER" for c in WEATHER)
    return f"""
WITH m AS (SELECT *, {means} FROM power_readings), l AS (SELECT *, {latest} FROM m)
SELECT reading_id, substation, ts, {values}, {filled} AS filled FROM l
"""


WEATHER_FILL_SQL = _weather_fill_sql()


def power_weather_pca(spark: SparkSession, root: str) -> DataFrame:
    """Variance shares and loadings of the first two weather components."""
    rows = power(spark, root).na.drop(subset=WEATHER)
    model = weather_pca(rows)
    return pca_table(spark, model, WEATHER)


def demand_feature_stages() -> list:
    """Feature stages of the demand model, in fitting order."""
    flags = ", ".join(
        [f"CASE WHEN Hour < {NIGHT_BEFORE} THEN 1.0 ELSE 0.0 END AS night"]
        + [f"CASE WHEN Month = {m} THEN 1.0 ELSE 0.0 END AS month_{m}" for m in range(1, 12)]
    )
    return [
        SQLTransformer(statement=f"SELECT *, {flags} FROM __THIS__"),
        assemble(WEATHER, "_weather"),
        StandardScaler(inputCol="_weather", outputCol="_weather_std", withMean=True, withStd=True),
        lambda df: oriented_pca(df, "_weather_std", "_pcs", 2),
        assemble(ZONES, "_zones"),
        StandardScaler(inputCol="_zones", outputCol="_zones_std", withMean=True, withStd=True),
        assemble(["_pcs", "_zones_std", "night"] + MONTH_TERMS, "features"),
    ]


def demand_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings with every model input present, repeats included."""
    return power(spark, root).na.drop(subset=MODEL_INPUTS)


def fit_demand_model(rows: DataFrame, penalty: float = 0.0, l1_share: float = 0.0) -> PipelineModel:
    """Least squares of zone-3 power on the demand features, with an elastic-net penalty if one is given."""
    return fit_stages([*demand_feature_stages(), linear_model(penalty, l1_share, label=LABEL)], rows)


def kept_model(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model kept in the folder ``path``, where it is fitted and saved first if there is none."""
    if not path_exists(spark, path):
        staged = f"{path}-{uuid.uuid4().hex}"
        fit().write().save(staged)
        publish(spark, staged, path)
    return PipelineModel.load(path)


def demand_model(spark: SparkSession, root: str, path: str) -> PipelineModel:
    """The unpenalised demand model, kept in the folder ``path``."""
    return kept_model(spark, path, lambda: fit_demand_model(demand_training_rows(spark, root)))


def power_demand_fit(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Coefficients of the demand model by term name.  The model stays in ``model_path`` for scoring jobs."""
    model = demand_model(spark, root, model_path or scratch_path(spark, "demand_model"))
    return coefficient_table(spark, model.stages[-1], TERMS)


def power_fit_residuals(spark: SparkSession, root: str) -> DataFrame:
    rows = demand_training_rows(spark, root)
    model = fit_demand_model(rows)
    return score(rows, model, ["reading_id"], LABEL)


def power_fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    return regression_metrics(power_fit_residuals(spark, root), "label", "prediction")


def power_demand_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far a demand model learned on readings before 2023 misses later ones, per substation."""
    rows = demand_training_rows(spark, root)
    model = fit_demand_model(rows.where(F.col("ts") < F.lit(SPLIT_AT)))
    error = F.col("residuals")
    return score(rows.where(F.col("ts") >= F.lit(SPLIT_AT)), model, ["substation"], LABEL).groupBy("substation").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias")
    )


def demand_feature_map(train: Moments) -> tuple[np.ndarray, np.ndarray]:
    """The features of :func:`demand_feature_stages` as a linear map of raw columns, learned from the moments of training rows."""
    scaled, weather = len(WEATHER) + len(ZONES), len(WEATHER)
    mean = train.sx / train.n
    covariance = (train.sxx - train.n * np.outer(mean, mean)) / (train.n - 1)
    sd = np.sqrt(np.diag(covariance)[:scaled])
    correlation = covariance[:weather, :weather] / np.outer(sd[:weather], sd[:weather])
    components = np.linalg.eigh(correlation)[1][:, :-3:-1]
    a = np.zeros((len(TERMS), len(mean)))
    a[:2, :weather] = components.T / sd[:weather]
    a[2:4, weather:scaled] = np.diag(1 / sd[weather:])
    a[4:, scaled:] = np.eye(len(TERMS) - 4)
    return a, np.where(np.arange(len(mean)) < scaled, mean, 0.0)


def tune_demand(rows: DataFrame) -> tuple[DataFrame, dict]:
    """RMSE over 5 folds of all 121 penalties of the demand model, ranked, and the best of them."""
    grid = param_grid(regParam=REG_GRID, elasticNetParam=MIX_GRID)
    columns = [*WEATHER, *ZONES, "night", *MONTH_TERMS]
    return linear_grid_search(rows, columns, demand_feature_map, grid, k=5, seed=23, label=LABEL, derive=demand_feature_stages()[0])


def power_demand_tuning(spark: SparkSession, root: str) -> DataFrame:
    """5-fold cross-validated RMSE of the demand model over an 11 x 11 grid
    of penalty strength and L1 mix.  Scaling and weather components are learned
    inside each training fold.  One row per grid point, ranked; rank 1 is the winner."""
    return tune_demand(demand_training_rows(spark, root))[0].orderBy("rank")


def power_stream_scoring(
    spark: SparkSession, root: str, model_path: str | None = None, source: str | None = None, out: str | None = None
) -> DataFrame:
    """Score readings arriving as files with the saved demand model.

    Without ``model_path`` the model is kept beside the results.  ``source`` is the folder (or glob) the stream watches; by
    default the table's own file.  Results are appended to a Parquet folder
    with a checkpoint, the query stops once the input is consumed, and the
    folder is returned as a table.  A job that names its folder ``out`` goes
    on, when called again, with the files that it has not read yet.
    """
    out = out or scratch_path(spark, "demand_scores")
    model = demand_model(spark, root, model_path or out + "/model")
    schema = power(spark, root).schema
    stream = file_stream(spark, source or table_glob(root, "power_readings"), schema, maxBytesPerTrigger=BATCH_BYTES)
    scored = score(stream, model, ["reading_id", "substation", "ts"], LABEL)
    sinks.to_folder(scored, out + "/data", out + "/checkpoint")
    return spark.read.parquet(out + "/data")


def tuned_demand_model(spark: SparkSession, root: str, path: str) -> PipelineModel:
    """The demand model with the penalty that does best over 5 folds, kept in the folder ``path``."""

    def fit() -> PipelineModel:
        rows = demand_training_rows(spark, root)
        best = tune_demand(rows)[1]
        return fit_demand_model(rows, best["regParam"], best["elasticNetParam"])

    return kept_model(spark, path, fit)


def power_dropped_file_scoring(
    spark: SparkSession, root: str, watched: str | None = None, model_path: str | None = None, out: str | None = None
) -> DataFrame:
    """Score readings that arrive in CSV files with the tuned demand model.

    ``watched`` is the folder that the files are dropped into; without it, the
    table's own readings are written as CSV files and dropped into a folder
    under ``out``.  The model is tuned once and kept in ``model_path``, by
    default also under ``out``.  Called again with the same ``out``, the job
    goes on with the files that it has not scored yet, and a job that was cut
    off neither drops nor scores a reading twice.
    """
    out = out or scratch_path(spark, "dropped_scores")
    readings = power(spark, root)
    model = tuned_demand_model(spark, root, model_path or f"{out}/model")
    if watched is None:
        watched = f"{out}/dropped/*"
        drop_csv(readings, f"{out}/dropped/readings")
    arriving = csv_stream(spark, watched, readings.schema, maxBytesPerTrigger=BATCH_BYTES)
    sinks.to_folder(score(arriving, model, ["reading_id", "substation", "ts"], LABEL), f"{out}/data", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")


def stream_sample_batches(spark: SparkSession, root: str, seed: int = 42, watched: str | None = None) -> DataFrame:
    """Cut 20 seeded samples of 5 readings and drop each, as one finished
    header CSV file, into a folder a stream watches.

    Files are written in a staging folder and renamed into ``watched`` only
    when complete, so a watching stream never reads a half-written file.
    Returns the samples with their batch number.
    """
    samples = sample_batches(power(spark, root), 20, 5, seed)
    base = scratch_path(spark, "power_samples")
    samples.write.parquet(base + "/samples")
    kept = spark.read.parquet(base + "/samples")
    staging = write_csv_files(kept, base + "/staging", "batch")
    publish_files(spark, staging, watched or base + "/watched")
    return kept


def publish_files(spark: SparkSession, staging: str, watched: str) -> list[str]:
    """Move each finished ``<by>=<v>/part-*.csv`` file to ``watched/batch_<v>.csv``."""
    storage, written = file_system(spark, f"{staging}/*=*/part-*.csv")
    moved = []
    for status in storage.globStatus(written):
        source = status.getPath()
        value = source.getParent().getName().split("=", 1)[1]
        moved.append(f"{watched}/batch_{int(value):02d}.csv")
        publish(spark, source.toString(), moved[-1])
    return moved


DAY_AHEAD_TERMS = ["day_before", "night", *MONTH_TERMS]


def day_before_demand(readings: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``day_before``: the substation's newest zone 3 demand in ``readings`` that was known 24 hours earlier."""
    known = readings.groupBy("substation", "ts").agg(F.avg(F.nanvl(LABEL, F.lit(None).cast("double"))).alias("demand"))
    usable_from = known.withColumn("ts", F.col("ts") + F.expr("INTERVAL 24 HOURS"))
    return latest_known(rows, usable_from, "substation", "ts", "demand", "day_before")


def power_day_ahead_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Zone 3 demand of every reading from 2023 on, forecast from the demand known a day earlier.

    The demand model needs loads of the same moment, which nobody has in
    advance.  This one is learned on readings before 2023, from the demand a
    day before, the night flag and the month, in one aggregation.  Without a
    value from the day before there is no forecast.
    """
    readings = power(spark, root)
    inputs = demand_feature_stages()[0]
    past = readings.where(F.col("ts") < F.lit(SPLIT_AT))
    known = day_before_demand(past, past).withColumn(LABEL, F.nanvl(LABEL, F.lit(None).cast("double")))
    train = inputs.transform(known.na.drop(subset=["day_before", LABEL])).withColumn("_all", F.lit(0))
    moments = fold_moments(train, "_all", DAY_AHEAD_TERMS, LABEL).get(0)
    forecast = F.lit(None).cast("double")
    if moments:
        constant, weights = least_squares(moments)
        forecast = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, DAY_AHEAD_TERMS, strict=True)), F.lit(float(constant)))
    later = readings.where(F.col("ts") >= F.lit(SPLIT_AT)).select("reading_id", "substation", "ts", "Hour", "Month")
    return inputs.transform(day_before_demand(readings, later)).select("reading_id", "substation", "ts", "day_before", forecast.alias("forecast"))


DAY_BEFORE_SQL = """
WITH known AS (SELECT substation, ts + INTERVAL 24 HOURS AS ts, avg(Power_Zone_3) AS demand
               FROM power_readings WHERE Power_Zone_3 IS NOT NULL AND NOT isnan(Power_Zone_3) GROUP BY ALL)
SELECT p.reading_id, p.substation, p.ts, p.Hour, p.Month, p.Power_Zone_3, k.demand AS day_before
FROM power_readings p ASOF LEFT JOIN known k ON p.substation = k.substation AND p.ts >= k.ts
"""


ALL_ZONES = ["Power_Zone_1", "Power_Zone_2", "Power_Zone_3"]


def power_monthly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per substation and month: readings, mean demand of each zone, and each
    zone's share of the three zones' total demand (over readings with all
    three zones present), to spot substations whose load leans on one zone.

    One grouped aggregation; a substation holding a large share of the
    readings is still combined partially in every task before the shuffle.
    """
    p = power(spark, root)
    complete = F.col(ALL_ZONES[0]).isNotNull() & F.col(ALL_ZONES[1]).isNotNull() & F.col(ALL_ZONES[2]).isNotNull()
    total = F.sum(F.when(complete, F.col(ALL_ZONES[0]) + F.col(ALL_ZONES[1]) + F.col(ALL_ZONES[2])))
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [F.avg(z).alias(f"mean_{z}") for z in ALL_ZONES]
    aggs += [F.try_divide(F.sum(F.when(complete, F.col(z))), total).alias(f"share_{z}") for z in ALL_ZONES]
    return p.groupBy("substation", "Month").agg(*aggs)


MONTHLY_DEMAND_PROFILE_SQL = """
SELECT substation, Month, count(*) AS readings,
       avg(Power_Zone_1) AS mean_Power_Zone_1, avg(Power_Zone_2) AS mean_Power_Zone_2, avg(Power_Zone_3) AS mean_Power_Zone_3,
       sum(Power_Zone_1) FILTER (WHERE Power_Zone_3 IS NOT NULL) / nullif(sum(Power_Zone_1 + Power_Zone_2 + Power_Zone_3), 0) AS share_Power_Zone_1,
       sum(Power_Zone_2) FILTER (WHERE Power_Zone_3 IS NOT NULL) / nullif(sum(Power_Zone_1 + Power_Zone_2 + Power_Zone_3), 0) AS share_Power_Zone_2,
       sum(Power_Zone_3) / nullif(sum(Power_Zone_1 + Power_Zone_2 + Power_Zone_3), 0) AS share_Power_Zone_3
FROM power_readings GROUP BY substation, Month
"""
