"""Distributed ordinal ranks and exact quantiles.

A window ``row_number().over(partitionBy(g).orderBy(k))`` sends each group to
a single task, which fails when one group holds a large share of the rows.
Here every row also has a bucket, a function of the row alone that rises with
its place in the order.  Rows are numbered within (group, bucket), and the
counts of the group's earlier buckets are added.  Both sides see the same
buckets however Spark partitions them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import qcol

#: Buckets that a value order is cut into.
BUCKETS = 1_000
#: Leading bits of a hash that name its bucket.
HASH_BITS = 14


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (group keys
    in this library treat NULL as a group of its own), keeping one copy of the keys."""
    if not keys:
        raise ValueError("keys required")
    la, ra = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        term = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = term if cond is None else cond & term
    joined = la.join(ra, cond, how)
    keep = [F.coalesce(F.col(f"_l.`{k}`"), F.col(f"_r.`{k}`")).alias(k) if how in ("full", "outer", "full_outer") else F.col(f"_l.`{k}`").alias(k) for k in keys]
    rest_l = [F.col(f"_l.`{c}`") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.`{c}`") for c in right.columns if c not in keys]
    return joined.select(*keep, *rest_l, *rest_r)


def _running_count(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column], weight: Column, output: str) -> DataFrame:
    """``df`` with the sum of ``weight`` over the row and all rows before it in its group."""
    groups = [qcol(k) for k in keys]
    within = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*groups, bucket)
        .agg(F.sum(weight).alias("_rk_n"))
        .select(*groups, bucket, F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0)).alias("_rk_before"))
    )
    counted = df.withColumn("_rk_in", F.sum(weight).over(within))
    joined = null_safe_join(counted, offsets, [*keys, bucket])
    return joined.withColumn(output, (F.col("_rk_in") + F.col("_rk_before")).cast("bigint")).drop("_rk_in", "_rk_before")


def _with_value_bucket(df: DataFrame, column: str, tie: Column) -> DataFrame:
    """Add ``_rk_bucket``, which rises with ``column`` and, among rows of one frequent value, with ``tie``.

    Values are compared as they are, in Spark's own order of their type, with
    the values of some random rows, among which are all frequent ones.
    """
    value = qcol(column)
    drawn = df.where(value.isNotNull()).select(value.alias("bound")).orderBy(F.rand(7)).limit(BUCKETS)
    bounds = [F.lit(r.bound) for r in drawn.distinct().orderBy("bound").collect()]
    held = F.array(*bounds).cast(T.ArrayType(df.schema[column].dataType))
    # Binary search for the number of bounds up to the value.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))]).cast("array<int>")
    below = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(held, n + step - 1) <= value, n + step).otherwise(n))
    placed = df.withColumn("_rk_below", below)
    # A bound has the odd place to itself; NULL comes first.
    on_bound = F.coalesce(F.get(held, F.col("_rk_below") - 1) == value, value.isNull())
    spread = F.when(on_bound, F.shiftright(tie, 56)).otherwise(F.lit(0).cast("bigint"))
    at = 2 * F.col("_rk_below") - on_bound.cast("int")
    return placed.withColumn("_rk_bucket", F.struct(at.alias("at"), spread.alias("tie"))).drop("_rk_below")


def ordinal_rank(df: DataFrame, order_by: str, partition_by: Sequence[str] = (), output: str = "position") -> DataFrame:
    """Add ``output`` = 1-based position of each row within its group, by rising ``order_by``.

    Ties get distinct consecutive positions, by a hash of the whole row.
    """
    tied = df.withColumn("_rk_tie", F.xxhash64(*[qcol(c) for c in df.columns]))
    placed = _with_value_bucket(tied, order_by, F.col("_rk_tie"))
    keys = list(partition_by)
    if not keys:
        placed, keys = placed.withColumn("_rk_all", F.lit(0)), ["_rk_all"]
    ranked = _running_count(placed, keys, "_rk_bucket", [qcol(order_by), F.col("_rk_tie")], F.lit(1), output)
    return ranked.select(*[qcol(c) for c in df.columns], output)


def hash_rank(df: DataFrame, hashed: str, partition_by: Sequence[str], output: str = "position", copies: bool = True) -> DataFrame:
    """Add ``output`` = 1-based position of each row within its group, by the 64-bit hash in ``hashed``.

    With ``copies=False`` rows of the same hash share one position, and the
    next hash has the next one.
    """
    keys = [qcol(k) for k in partition_by]
    placed = df.withColumn("_rk_bucket", F.shiftright(qcol(hashed), 64 - HASH_BITS))
    weight = F.lit(1)
    if not copies:
        before = F.lag(hashed).over(Window.partitionBy(*keys, "_rk_bucket").orderBy(hashed))
        placed = placed.withColumn("_rk_new", F.when(before == qcol(hashed), 0).otherwise(1))
        weight = F.col("_rk_new")
    # Among equal hashes only the first row counts, so it has to come first here as well.
    order = [qcol(hashed)] if copies else [qcol(hashed), F.col("_rk_new").desc()]
    ranked = _running_count(placed, partition_by, "_rk_bucket", order, weight, output)
    return ranked.select(*[qcol(c) for c in df.columns], output)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    method: str = "rank",
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p * (n - 1).

    ``method='rank'`` counts each distinct value and finds the values at the
    ranks it needs, so memory does not grow with group size.
    ``method='hash'`` uses Spark's ``percentile`` aggregate, whose state is a
    map of distinct values; it is cheaper when a column has few distinct
    values (scores, counts) and is the wrong choice for continuous data.
    NULL and NaN values are ignored; groups with no value give no row, and
    neither does a table without values.  Adds ``n`` (the number of values)
    next to the quantile columns.
    """
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    keys = [qcol(g) for g in group_by]
    v = qcol(value).cast("double")
    clean = df.select(*keys, v.alias("_qv")).where(F.col("_qv").isNotNull() & ~F.isnan("_qv"))
    if method == "hash":
        return (
            clean.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), *[F.percentile(F.col("_qv"), F.lit(float(p))).alias(nm) for p, nm in zip(probs, names)])
            .where("n > 0")
        )
    if method != "rank":
        raise ValueError("method must be 'rank' or 'hash'")
    groups = list(group_by)
    if not groups:
        clean, groups = clean.withColumn("_qg", F.lit(0)), ["_qg"]
    counted = clean.groupBy(*[qcol(g) for g in groups], "_qv").agg(F.count(F.lit(1)).alias("_qn"))
    placed = _with_value_bucket(counted, "_qv", F.lit(0).cast("bigint"))
    ranked = _running_count(placed, groups, "_rk_bucket", [F.col("_qv")], F.col("_qn"), "_qlast")
    sizes = clean.groupBy(*[qcol(g) for g in groups]).agg(F.count(F.lit(1)).alias("n"))
    with_n = null_safe_join(ranked, sizes, groups)
    needed, aggs = F.lit(False), [F.first("n").alias("n")]
    for p, nm in zip(probs, names):
        at = (F.col("n") - 1).cast("double") * F.lit(float(p))
        for side, rank in (("lo", F.floor(at) + 1), ("hi", F.ceil(at) + 1)):
            hit = (F.col("_qlast") >= rank) & (F.col("_qlast") - F.col("_qn") < rank)
            needed = needed | hit
            aggs.append(F.max(F.when(hit, F.col("_qv"))).alias(f"_{side}_{nm}"))
        aggs.append(F.first(at - F.floor(at)).alias(f"_w_{nm}"))
    picked = with_n.filter(needed).groupBy(*[qcol(g) for g in groups]).agg(*aggs)
    out = [*keys, F.col("n")]
    for nm in names:
        lo, hi, w = F.col(f"_lo_{nm}"), F.col(f"_hi_{nm}"), F.col(f"_w_{nm}")
        out.append(F.when(w == 0, lo).otherwise(lo + w * (hi - lo)).alias(nm))
    return picked.select(*out)
