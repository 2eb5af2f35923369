"""Repeatable splits, folds and samples.

Randomness comes from a seeded 64-bit hash of each row's content (or of a
key), never from partition order, so the same seed gives the same result
however the table is partitioned or re-read after an executor is lost.
Exact repeats of a row hash alike and therefore land on the same side of a
threshold and in the same fold; the exact-count split breaks such ties by a
distributed rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import qcol
from quarry.operators.ranking import hash_rank, null_safe_join

_TWO_53 = float(2**53)


def row_hash(df: DataFrame, seed: int, salt: str = "", columns: Sequence[str] | None = None) -> Column:
    """Seeded xxHash64 of the given columns (default: every column)."""
    cols = [qcol(c) for c in (columns or df.columns)]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)


def unit_uniform(h: Column) -> Column:
    """Map a 64-bit hash to a double uniform on [0, 1)."""
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def random_split(
    df: DataFrame, test_fraction: float, seed: int, key: Sequence[str] | None = None, output: str = "split"
) -> DataFrame:
    """Label each row ``'train'`` or ``'test'``; the test share is about
    ``test_fraction``.  Deterministic per row content (or ``key``)."""
    u = unit_uniform(row_hash(df, seed, "split", key))
    return df.withColumn(output, F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def split_frames(df: DataFrame, test_fraction: float, seed: int, key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) halves of :func:`random_split`, without the label column."""
    labelled = random_split(df, test_fraction, seed, key, output="_split")
    return (
        labelled.where(F.col("_split") == "train").drop("_split"),
        labelled.where(F.col("_split") == "test").drop("_split"),
    )


def stratified_split(
    df: DataFrame, strata: Sequence[str], test_fraction: float, seed: int, output: str = "split"
) -> DataFrame:
    """Exactly ``round(test_fraction * n)`` test rows (halves up) in every
    stratum of ``n`` rows, chosen by seeded hash order.

    The per-stratum order is a distributed rank, so a stratum holding most
    of the table is still spread over many tasks.
    """
    h = row_hash(df, seed, "strata")
    keyed = df.withColumn("_sh", h)
    counts = keyed.groupBy(*[qcol(s) for s in strata]).agg(F.count(F.lit(1)).alias("_sn"))
    ranked = hash_rank(keyed, "_sh", strata, output="_spos")
    with_n = null_safe_join(ranked, counts, list(strata))
    cut = F.floor(F.col("_sn") * F.lit(float(test_fraction)) + F.lit(0.5))
    labelled = with_n.withColumn(output, F.when(F.col("_spos") <= cut, F.lit("test")).otherwise(F.lit("train")))
    return labelled.select(*[qcol(c) for c in df.columns], F.col(output))


def assign_folds(
    df: DataFrame, k: int, seed: int, strata: Sequence[str] | None = None, output: str = "fold"
) -> DataFrame:
    """Add a fold number 0..k-1.

    Without ``strata`` the fold is the seeded hash modulo k.  With
    ``strata`` the different rows of each stratum are ranked by hash and dealt
    out in turn, so every fold gets the same class proportions, and copies of a
    row stay in one fold: a model is never scored on a row it has learnt from.
    """
    h = row_hash(df, seed, "folds")
    if not strata:
        return df.withColumn(output, F.pmod(h, F.lit(k)).cast("int"))
    ranked = hash_rank(df.withColumn("_fh", h), "_fh", strata, output="_fpos", copies=False)
    return ranked.select(*[qcol(c) for c in df.columns], F.pmod(F.col("_fpos") - 1, F.lit(k)).cast("int").alias(output))


def sample_batches(df: DataFrame, batches: int, size: int, seed: int, output: str = "batch") -> DataFrame:
    """``batches`` samples of exactly ``size`` table rows each.

    The ``batches * size`` rows with the smallest seeded hashes are dealt out in
    order; a smaller table's rows are dealt again from the start.  An empty
    table gives no rows.
    """
    wanted = batches * size
    rows = df.withColumn("_bh", row_hash(df, seed, "batches")).orderBy("_bh").limit(wanted)
    # At most ``wanted`` rows are left, so one array can hold them.
    held = rows.agg(F.sort_array(F.collect_list(F.struct("_bh", *[qcol(c) for c in df.columns]))).alias("rows")).where(F.size("rows") > 0)
    place = held.select("rows", F.explode(F.sequence(F.lit(0), F.lit(wanted - 1))).alias("_i"))
    dealt = place.select(
        F.floor(F.col("_i") / size).cast("int").alias(output), F.get("rows", F.pmod(F.col("_i"), F.size("rows"))).alias("_row")
    )
    return dealt.select(output, *[F.col("_row").getField(c).alias(c) for c in df.columns])
