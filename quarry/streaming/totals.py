"""Grouped means of a stream that are current after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import qcol
from quarry.session import path_exists, publish, scratch_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on the executors' disks rather than in memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def row_digest(schema: T.StructType) -> Column:
    """SHA-256 of a whole row: equal for rows that are equal in every column, NULL equal to NULL."""

    def text(field: T.StructField) -> Column:
        # Adding 0 turns -0.0 into 0.0, which it is equal to.
        value = qcol(field.name) + F.lit(0.0).cast(field.dataType) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else qcol(field.name)
        return value.cast("string")

    # NULL fields are left out of the JSON text.
    return F.unhex(F.sha2(F.to_json(F.struct(*[text(field).alias(f"c{i}") for i, field in enumerate(schema)])), 256))


def drop_copies(stream: DataFrame) -> DataFrame:
    """``stream`` without rows that equal an earlier one in every column, NULL equal to NULL.

    State holds a 32-byte digest of every different row for good, so a copy is
    recognised however late it comes.
    """
    return stream.withColumn("_digest", row_digest(stream.schema)).dropDuplicates(["_digest"]).drop("_digest")


def batch_tables(stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], out: str) -> str:
    """Write ``summarise(batch)`` for every micro-batch and return the folder that holds one folder per batch.

    Called again with the same ``out``, the job goes on where it stopped.  A
    batch that was cut off is repeated from the same state, and its table
    appears once, under the batch's number.
    """
    spark = stream.sparkSession
    tables = f"{out}/totals"

    def add_table(batch: DataFrame, number: int) -> None:
        target = f"{tables}/batch={number}"
        if not path_exists(batch.sparkSession, target):
            staged = scratch_path(batch.sparkSession, "totals")
            summarise(batch).write.parquet(staged)
            publish(batch.sparkSession, staged, target)

    add_table(spark.createDataFrame([], stream.schema), -1)  # there is a table even if nothing ever arrives
    stream.writeStream.foreachBatch(add_table).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return tables


def running_means(stream: DataFrame, keys: Sequence[str], means: Mapping[str, str], out: str, count: str = "rows") -> DataFrame:
    """``keys``, the number of rows as ``count``, and a mean for every ``name: column`` of ``means``, once all input has been read.

    Each micro-batch adds one small table of sums under ``out``, so a group's
    earlier rows are never read again, and no row is too late for its group.
    Called again with the same ``out``, the job goes on where it stopped.
    """
    sums = [f(column).alias(f"{part}_{i}") for i, column in enumerate(means.values()) for part, f in (("sum", F.sum), ("n", F.count))]
    with state_on_disk(stream.sparkSession):
        tables = batch_tables(stream, lambda batch: batch.groupBy(*map(qcol, keys)).agg(F.count("*").alias("rows"), *sums), out)
    each = [F.try_divide(F.sum(f"sum_{i}"), F.sum(f"n_{i}")).alias(name) for i, name in enumerate(means)]
    return stream.sparkSession.read.parquet(tables).groupBy(*map(qcol, keys)).agg(F.sum("rows").alias(count), *each)
