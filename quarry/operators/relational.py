"""Joins.

Aggregations are pushed below joins where the result allows it, so joins see
one row per key instead of every fact row: a key holding a third of a fact
table is then a single row on the join's input.  Size-bounded sides are left
to Spark's broadcast threshold and adaptive execution rather than forced
with hints, so a side that grows is shuffled instead of broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import qcol, require_columns
from quarry.operators.ranking import null_safe_join, ordinal_rank
from quarry.operators.summaries import group_sum


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """SQL inner equi-join; duplicate keys multiply rows, NULL keys never match."""
    require_columns(left, keys)
    require_columns(right, keys)
    return left.join(right, list(keys), "inner")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right`` (optionally
    filtered first); each left row appears once however many matches it has."""
    r = right if where is None else right.filter(where)
    return left.join(r.select(*[qcol(k) for k in keys]), list(keys), "left_semi")


def matching_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct keys of ``left`` that have a qualifying match in ``right``."""
    return semi_join(left.select(*[qcol(k) for k in keys]).distinct(), right, keys, where)


def join_aggregates(
    facts: Sequence[tuple[DataFrame, Sequence[str]]], keys: Sequence[str], members: DataFrame | None = None
) -> DataFrame:
    """Per-key totals of several fact tables, side by side.

    Each fact table is summed per key first (one row per key), the totals
    are inner-joined, and ``members`` (if given) restricts keys with a semi
    join, so a member listed twice is still counted once.
    """
    sums = [group_sum(df, keys, measures) for df, measures in facts]
    out = reduce(lambda a, b: a.join(b, list(keys), "inner"), sums)
    if members is not None:
        out = semi_join(out, members, keys)
    return out


#: ``spread_join`` deals the rows of a key to so many tasks at most.
SPREAD = 64
#: A sketch of so many counters finds every key that holds over 1 in 1,000 rows.
KEY_COUNTERS = 10_000


def frequent_keys(df: DataFrame, keys: Sequence[str], share: float) -> list[int]:
    """Hashes (``xxhash64``) of all key combinations that hold more than ``share`` of the rows, from one pass.

    Rare keys whose count the sketch overstates may come along; there are
    never more than ``2 / share``.
    """
    hashed = df.select(F.xxhash64(*[qcol(k) for k in keys]).alias("key"))
    most = int(2 / share)
    found = hashed.agg(F.expr(f"approx_top_k(key, {most}, {max(KEY_COUNTERS, most)})").alias("top"), F.count("*").alias("n")).first()
    return [t["item"] for t in found["top"] or [] if t["count"] > share * found["n"]]


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", share: float = 0.01) -> DataFrame:
    """Join whose ``left`` side has keys with a large part of all rows.

    The rows of a key with over ``share`` of the left side are dealt to many
    tasks by a hash of the whole row, and its few rows on the right are copied
    to each of them.  Other keys are joined as usual.  The result is that of
    the plain join; ``how`` may be ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.  Rows that are equal in every column stay together.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot spread a {how!r} join")
    hot = frequent_keys(left, keys, share)
    if not hot:
        return left.join(right, list(keys), how)
    # Hashes depend on the type, so both sides take the left one's.
    is_hot = F.xxhash64(*[qcol(k).try_cast(left.schema[k].dataType) for k in keys]).isin(hot)
    dealt = left.withColumn("_part", F.when(is_hot, F.pmod(F.xxhash64(*[qcol(c) for c in left.columns], F.lit(1)), F.lit(SPREAD))).otherwise(0).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(right.withColumn("_part", F.explode(copies)), [*keys, "_part"], how).drop("_part")


def latest_known(rows: DataFrame, known: DataFrame, key: str, at: str, value: str, output: str) -> DataFrame:
    """``rows`` with the newest ``value`` that ``known`` has for the same ``key`` at or before the row's time ``at``.

    ``known`` has columns ``key``, ``at`` and ``value`` and one row per key and
    time; ``output`` is NULL where it has nothing so early.  Values travel
    within a day first.  What a day leaves behind reaches later days through
    one row per key and day, so that a busy key is spread over many tasks.
    """
    day = F.to_date("_at")
    asked = rows.select(qcol(key).alias("_key"), qcol(at).alias("_at"), F.struct(*[qcol(c) for c in rows.columns]).alias("_row"))
    told = known.where(qcol(value).isNotNull()).select(qcol(key).alias("_key"), qcol(at).alias("_at"), qcol(value).alias("_value"))
    events = asked.unionByName(told, allowMissingColumns=True).withColumn("_day", day)
    so_far = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = events.withColumn("_today", F.last("_value", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")

    last_of_day = told.groupBy("_key", day.alias("_day")).agg(F.max_by("_value", "_at").alias("_value"))
    days = last_of_day.unionByName(asked.select("_key", day.alias("_day")).distinct(), allowMissingColumns=True)
    days = days.groupBy("_key", "_day").agg(F.max("_value").alias("_value"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_value", ignorenulls=True).over(earlier).alias("_carried"))
    found = null_safe_join(today.drop("_value"), carried, ["_key", "_day"], "left")
    return found.select("_row.*", F.coalesce("_today", "_carried").alias(output))


def full_outer_fold(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Fold N keyed tables into one with full outer joins; NULL keys match
    NULL keys, and each key column is coalesced from both sides."""
    return reduce(lambda a, b: null_safe_join(a, b, keys, "full"), tables)


def positional_align(
    df: DataFrame,
    group: str,
    order_by: str,
    value: str,
    levels: Sequence[str],
    names: Sequence[str],
    position: str = "position",
) -> DataFrame:
    """Put the values of several groups side by side by rank.

    Within each level of ``group`` rows are ranked by ``order_by``; the
    output has one row per position up to the longest list, with NULL where
    a shorter list has ended.  Ranking is distributed (no group is ranked by
    a single task) and the side-by-side step is one grouped aggregation.
    """
    kept = df.where(qcol(group).isin(list(levels))).select(qcol(group), qcol(order_by), qcol(value))
    ranked = ordinal_rank(kept, order_by, [group], output=position)
    cols = [F.max(F.when(qcol(group) == F.lit(lv), qcol(value))).alias(nm) for lv, nm in zip(levels, names)]
    return ranked.groupBy(position).agg(*cols)
