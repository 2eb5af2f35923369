"""Jobs that look after the stations of the sensor feed: drift against the hub, and offline spells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import qcol
from quarry.operators.distributions import group_slope
from quarry.operators.relational import spread_join
from quarry.plans.air import AIR_SCHEMA, SENTINEL, cleaned, reading_time
from quarry.session import scratch_path
from quarry.sources.tables import table_glob
from quarry.streaming.scoring import stream_join
from quarry.streaming.sinks import to_folder
from quarry.streaming.sources import BATCH_BYTES, file_stream
from quarry.streaming.totals import batch_tables, row_digest

HUB = "AQ-HUB-0001"

#: Readings of one hour are spread over so many join keys, as all stations report in the same few hours.
SLOTS = 64

#: A reading counts if it arrives within 24 hours, and its hour starts up to an hour before it.
FORGET_AFTER = "25 hours"

HUB_SUMS = T.StructType(
    [T.StructField("hour", T.TimestampType()), T.StructField("hub_sum", T.LongType()), T.StructField("hub_values", T.LongType())]
)
MATCHES = "reading binary, reading_id bigint, device string, hour timestamp, no2 bigint, hub_sum bigint, hub_values bigint"


def punctual_no2(arriving: DataFrame) -> DataFrame:
    """Different readings with an NO2 value that arrived within a day, with their clock hour.

    A reading is remembered, to tell copies, until its hour is over by so much
    that neither copies nor readings of the same hour can still arrive.  This
    holds for input in order of arrival or of reading time.
    """
    read = reading_time(arriving.withColumn("reading", row_digest(arriving.schema)))
    punctual = F.col("received_at").between(F.col("read_at"), F.col("read_at") + F.expr("INTERVAL 24 HOURS"))
    hourly = read.where(punctual & (F.col("NO2_GT") != SENTINEL)).withColumn("hour", F.date_trunc("hour", "read_at"))
    return hourly.withWatermark("hour", FORGET_AFTER).dropDuplicates(["reading", "hour"])


def match_hub_hours(arriving: DataFrame, out: str) -> StreamingQuery:
    """Join the stations' readings with the hub's sums of the same hour, as both arrive.

    The hub reports far more often than the stations, so each micro-batch of
    its branch is summed by hour before the join.  A reading meets one sum
    for every batch that had hub values of its hour.  State holds about a day
    of readings, few enough for the executors' memory.
    """
    spark = arriving.sparkSession
    hub = punctual_no2(arriving.where(F.col("device") == HUB)).select("hour", "NO2_GT")
    tables = batch_tables(hub, lambda batch: batch.groupBy("hour").agg(F.sum("NO2_GT").alias("hub_sum"), F.count("*").alias("hub_values")), f"{out}/hub")
    sums = file_stream(spark, f"{tables}/*", HUB_SUMS).withWatermark("hour", FORGET_AFTER)
    stations = punctual_no2(arriving.where(F.col("device") != HUB)).select(
        "reading", "reading_id", "device", "hour", F.col("NO2_GT").alias("no2"), F.pmod(F.xxhash64("reading"), F.lit(SLOTS)).alias("slot")
    )
    in_all_slots = sums.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SLOTS - 1).cast("bigint"))))
    return to_folder(stream_join(stations, in_all_slots, ["hour", "slot"]).drop("slot"), f"{out}/matches", f"{out}/checkpoint")


def air_stream_hub_comparison(spark: SparkSession, root: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Each station's NO2 beside the hub's mean of the same clock hour, to spot sensors that drift.

    Readings that arrive over a day late are left out, and re-sent copies
    count once.  ``source`` is the folder that the streams watch, by default
    the table itself.  Called again with the same folder ``out``, the job
    takes up the files that it has not read yet.
    """
    out = out or scratch_path(spark, "hub_comparison")
    match_hub_hours(file_stream(spark, source or table_glob(root, "air_readings"), AIR_SCHEMA, maxBytesPerTrigger=BATCH_BYTES), out)
    reading = ["reading", "reading_id", "device", "hour", "no2"]
    means = spark.read.schema(MATCHES).parquet(f"{out}/matches").groupBy(*reading).agg((F.sum("hub_sum") / F.sum("hub_values")).alias("hub_no2"))
    return means.select(*reading[1:], "hub_no2", (F.col("no2") - F.col("hub_no2")).alias("difference"))


STREAM_HUB_COMPARISON_SQL = f"""
WITH timed AS (SELECT *, try_strptime("Date" || ' ' || "Time", '%d/%m/%Y %H.%M.%S')::TIMESTAMPTZ AS read_at
               FROM (SELECT DISTINCT * FROM air_readings)),
punctual AS (SELECT *, date_trunc('hour', read_at) AS hour FROM timed
             WHERE NO2_GT != -200 AND received_at BETWEEN read_at AND read_at + INTERVAL 24 HOUR),
hub AS (SELECT hour, avg(NO2_GT) AS hub_no2 FROM punctual WHERE device = '{HUB}' GROUP BY hour)
SELECT reading_id, device, hour, NO2_GT AS no2, hub_no2, NO2_GT - hub_no2 AS difference
FROM punctual JOIN hub USING (hour) WHERE device != '{HUB}'
"""


def air_offline_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each station went offline, and when it came back (NULL: not yet).

    A station is offline at a time if no row of that time has any measure.
    Rows of one station and time become one row before they are put in order,
    so a window holds at most one row for every second of a station's life.
    """
    measures = [f.name for f in AIR_SCHEMA if isinstance(f.dataType, T.NumericType) and f.name != "reading_id"]
    silent = reduce(lambda a, b: a & b, [qcol(m).isNull() for m in measures])
    timed = reading_time(cleaned(spark, root)).where(F.col("read_at").isNotNull())
    times = timed.groupBy("device", "read_at").agg(F.bool_and(silent).alias("offline"))
    in_order = Window.partitionBy("device").orderBy("read_at")
    # All times of a spell have the same number of online times before them.
    placed = times.select("*", F.count_if(~F.col("offline")).over(in_order).alias("spell"), F.lead("read_at").over(in_order).alias("next"))
    return (
        placed.where("offline")
        .groupBy("device", "spell")
        .agg(
            F.min("read_at").alias("started"),
            F.max("read_at").alias("last_offline"),
            F.max_by("next", "read_at").alias("back_online"),
            F.count("*").alias("offline_times"),
        )
        .drop("spell")
    )


_ANY_MEASURE = " OR ".join(
    f'("{f.name}" != -200 AND NOT isnan("{f.name}"::DOUBLE))' for f in AIR_SCHEMA if isinstance(f.dataType, T.NumericType) and f.name != "reading_id"
)

OFFLINE_SPELLS_SQL = f"""
WITH times AS (
    SELECT device, read_at, bool_or(coalesce({_ANY_MEASURE}, false)) AS online
    FROM (SELECT *, try_strptime("Date" || ' ' || "Time", '%d/%m/%Y %H.%M.%S')::TIMESTAMPTZ AS read_at FROM air_readings)
    WHERE read_at IS NOT NULL GROUP BY ALL),
nexts AS (
    SELECT a.device, a.read_at, (SELECT min(b.read_at) FROM times b WHERE b.device = a.device AND b.online AND b.read_at > a.read_at) AS back_online
    FROM times a WHERE NOT a.online)
SELECT device, min(read_at) AS started, max(read_at) AS last_offline, back_online, count(*) AS offline_times
FROM nexts GROUP BY device, back_online
"""


def air_co_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's carbon monoxide, where missing estimated from the station's own CO sensor.

    Each station has its own calibration line, fitted to its readings that
    have both values.  The hub holds a large part of all readings, so its rows
    are spread over many tasks when they meet their line.
    """
    readings = cleaned(spark, root).select("reading_id", "device", "CO_GT", "PT08_S1_CO")
    lines = group_slope(readings, "CO_GT", "PT08_S1_CO", ["device"]).select("device", "slope", "intercept")
    estimate = F.col("intercept") + F.col("slope") * F.col("PT08_S1_CO")
    filled = spread_join(readings, lines, ["device"], "left").withColumn("co", F.coalesce("CO_GT", estimate))
    return filled.select("reading_id", "device", "co", F.when(F.col("co").isNotNull(), F.col("CO_GT").isNull()).alias("estimated"))


CO_GAP_FILL_SQL = """
WITH r AS (SELECT reading_id, device, CASE WHEN NOT isnan(CO_GT) THEN nullif(CO_GT, -200) END AS co, nullif(PT08_S1_CO, -200) AS sensor
           FROM air_readings),
l AS (SELECT device, regr_slope(co, sensor) AS slope, regr_intercept(co, sensor) AS intercept
      FROM r GROUP BY device HAVING regr_sxx(co, sensor) > 0)
SELECT reading_id, r.device, coalesce(co, intercept + slope * sensor) AS co,
       CASE WHEN coalesce(co, intercept + slope * sensor) IS NOT NULL THEN co IS NULL END AS estimated
FROM r LEFT JOIN l ON r.device = l.device
"""
