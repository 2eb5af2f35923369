"""Counts, grouped statistics and column moments.

Every summary is one ``groupBy(...).agg(...)``: Spark computes partial
aggregates before the shuffle, so a hot key costs one partial row per task
rather than all of its rows.  Long (tidy) outputs are produced from the single
aggregated row with ``inline`` instead of one query per column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import numeric_columns, qcol, require_columns
from quarry.functions.scalar import safe_divide

# Statistic name -> aggregate builder, used by group_stats.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "count": lambda c: F.count(c),
    "sum": lambda c: F.sum(c),
    "mean": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "median": lambda c: F.median(c),
    "std": lambda c: F.stddev_samp(c),
    "std_pop": lambda c: F.stddev_pop(c),
    "var": lambda c: F.var_samp(c),
    "var_pop": lambda c: F.var_pop(c),
}


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over all columns (or ``columns``); NULL equals NULL."""
    return (df.select(*[qcol(c) for c in columns]) if columns else df).distinct()


def row_and_distinct_counts(df: DataFrame) -> DataFrame:
    """``rows`` and ``distinct_rows`` of a table from a single shuffle: group by
    every column, then count groups and add up their sizes."""
    per_row = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), F.col("distinct_rows")
    )


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, largest first, ties by value."""
    require_columns(df, [column])
    c = qcol(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), c.asc())
    )


def crosstab(df: DataFrame, rows: str, columns: str, count_name: str = "count") -> DataFrame:
    """Two-way counts over the observed levels of both columns, zero cells
    included, in long form ``(rows, columns, count)``.

    NULL keys are left out.  The result has a cell for every pair of levels, so
    the levels of ``columns`` are few; they are gathered into one array.
    """
    require_columns(df, [rows, columns])
    r, c = qcol(rows), qcol(columns)
    counts = df.where(r.isNotNull() & c.isNotNull()).groupBy(r.alias("_r"), c.alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    levels = [x["_c"] for x in counts.select("_c").distinct().collect()]
    if not levels:
        return counts.select(F.col("_r").alias(rows), F.col("_c").alias(columns), F.col("_n").alias(count_name))
    cells = counts.select("_r").distinct().select("_r", F.explode(F.array(*[F.lit(x) for x in levels])).alias("_c"))
    return cells.join(counts, ["_r", "_c"], "left").select(
        F.col("_r").alias(rows), F.col("_c").alias(columns), F.coalesce("_n", F.lit(0)).cast("bigint").alias(count_name)
    )


def group_stats(
    df: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    stats: Sequence[str] = ("sum", "mean"),
    name: Callable[[str, str], str] = lambda stat, col: f"{stat}_{col}",
) -> DataFrame:
    """Any list of statistics over any measures per group, in one aggregation.

    Output columns are named ``<stat>_<measure>``.  Measures must be listed
    explicitly, so numeric group keys are never summed by accident.
    """
    require_columns(df, list(group_by) + list(measures))
    unknown = [s for s in stats if s not in STATISTICS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}; choose from {sorted(STATISTICS)}")
    aggs = [STATISTICS[s](qcol(m)).alias(name(s, m)) for m in measures for s in stats]
    return df.groupBy(*[qcol(g) for g in group_by]).agg(*aggs)


def group_sum(df: DataFrame, group_by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key, keeping the measure names."""
    return group_stats(df, group_by, measures, ("sum",), name=lambda s, c: c)


def group_mean(df: DataFrame, group_by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Mean of each measure per key, keeping the measure names."""
    return group_stats(df, group_by, measures, ("mean",), name=lambda s, c: c)


def pivot_summary(df: DataFrame, group_by: Sequence[str], value: str, prefix: str | None = None) -> DataFrame:
    """Mean, exact median and sample standard deviation of ``value`` per key."""
    p = prefix or value
    v = qcol(value)
    return df.groupBy(*[qcol(g) for g in group_by]).agg(
        F.avg(v).cast("double").alias(f"mean_{p}"),
        F.median(v).cast("double").alias(f"median_{p}"),
        F.stddev_samp(v).cast("double").alias(f"sd_{p}"),
    )


def having(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter aggregated groups (SQL ``HAVING``)."""
    return df.filter(predicate)


def ratio_of_sums(df: DataFrame, ratios: Mapping[str, tuple[Column | str, Column | str]], zero: str = "null") -> DataFrame:
    """Add rate columns from totals: ``{name: (numerator, denominator)}``."""
    def c(x):
        return qcol(x) if isinstance(x, str) else x

    return df.withColumns({k: safe_divide(c(a), c(b), zero) for k, (a, b) in ratios.items()})


def column_moments(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``mean`` and ``sd_pop`` (divisor n) over its
    non-NULL values, from a single aggregation."""
    cols = list(columns) if columns else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(qcol(c)).alias(f"m{i}"), F.stddev_pop(qcol(c)).alias(f"s{i}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("double").alias("mean"), F.col(f"s{i}").cast("double").alias("sd_pop"))
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*rows)))
