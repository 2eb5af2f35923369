"""Data-quality flags and profiles.

Flags add a boolean column without changing row counts; NULL input stays
NULL so a missing reading is never reported as out of range.  Profiles are a
single aggregation over the table (one scan and, when grouped, one shuffle
with map-side partial aggregation), however many columns they cover.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import (
    is_floating,
    numeric_columns,
    qcol,
    require_columns,
    require_numeric,
    require_string,
)


def flag_range(
    df: DataFrame, column: str, lower=None, upper=None, output: str = "Is_in_range"
) -> DataFrame:
    """Add ``output`` = whether ``column`` lies in [lower, upper].

    Either bound may be omitted; both bounds are inclusive.  NULL stays NULL.
    A non-numeric column or a call with no bound is an error.
    """
    require_numeric(df, column)
    c = qcol(column)
    if lower is None and upper is None:
        raise ValueError("flag_range needs a lower bound, an upper bound or both")
    if lower is not None and upper is not None:
        flag = c.between(F.lit(lower), F.lit(upper))
    elif lower is not None:
        flag = c >= F.lit(lower)
    else:
        flag = c <= F.lit(upper)
    return df.withColumn(output, flag)


def flag_levels(df: DataFrame, column: str, levels: Iterable, output: str | None = None) -> DataFrame:
    """Add ``Is_in_<column>`` = whether the string value is one of ``levels``.

    Matching is exact (case-sensitive, no trimming); ``None`` entries in
    ``levels`` are ignored; a NULL value gives NULL.
    """
    require_string(df, column)
    wanted = [v for v in levels if v is not None]
    c = qcol(column)
    flag = F.when(c.isNotNull(), c.isin(wanted) if wanted else F.lit(False))
    return df.withColumn(output or f"Is_in_{column}", flag)


def flag_missing(df: DataFrame, column: str, output: str = "Is_missing") -> DataFrame:
    """Add ``output`` = whether the value is NULL (or NaN); never NULL itself."""
    require_columns(df, [column])
    c = qcol(column)
    missing = c.isNull()
    if is_floating(df, column):
        missing = missing | F.isnan(c)
    return df.withColumn(output, F.coalesce(missing, F.lit(True)))


def min_max(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """``max_<column>`` and ``min_<column>``, overall or per group (NULL keys
    form their own group)."""
    require_numeric(df, column)
    require_columns(df, group_by)
    aggs = [F.max(qcol(column)).alias(f"max_{column}"), F.min(qcol(column)).alias(f"min_{column}")]
    return df.groupBy(*[qcol(g) for g in group_by]).agg(*aggs)


def min_max_all(df: DataFrame, exclude: Iterable[str] = (), as_double: bool = True) -> DataFrame:
    """Max and min of every numeric column as two rows labelled ``stat``.

    One aggregation computes all of them; the two rows are then produced by
    ``stack`` from the single aggregated row.
    """
    cols = numeric_columns(df, exclude)
    if not cols:
        raise ValueError("no numeric columns to profile")

    def cast(c):
        return c.cast("double") if as_double else c

    aggs = []
    for c in cols:
        aggs.append(cast(F.max(qcol(c))).alias(f"max__{c}"))
        aggs.append(cast(F.min(qcol(c))).alias(f"min__{c}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(stat).alias("stat"), *[F.col(f"`{stat}__{c}`").alias(c) for c in cols])
        for stat in ("max", "min")
    ]
    return one.select(F.inline(F.array(*rows)))


def min_max_all_grouped(
    df: DataFrame, group_by: Sequence[str], exclude: Iterable[str] = (), as_double: bool = True
) -> DataFrame:
    """``min_<c>`` and ``max_<c>`` of every numeric column per group, one wide
    row per group, in one grouped aggregation."""
    require_columns(df, group_by)
    cols = numeric_columns(df, list(exclude) + list(group_by))
    aggs = []
    for c in cols:
        lo, hi = F.min(qcol(c)), F.max(qcol(c))
        if as_double:
            lo, hi = lo.cast("double"), hi.cast("double")
        aggs += [lo.alias(f"min_{c}"), hi.alias(f"max_{c}")]
    return df.groupBy(*[qcol(g) for g in group_by]).agg(*aggs)


def level_counts(df: DataFrame, column: str, second: str | None = None, count_name: str = "Count") -> DataFrame:
    """Rows per level (or per observed pair of levels); NULL is a level."""
    keys = [column] + ([second] if second else [])
    require_columns(df, keys)
    for k in keys:
        if isinstance(df.schema[k].dataType, T.NumericType):
            raise TypeError(f"column {k!r} is numeric; level counts are for categorical columns")
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias(count_name))


def null_counts(df: DataFrame, sentinel=None) -> DataFrame:
    """One row per column: ``nulls``, ``sentinels`` (numeric columns equal to
    ``sentinel``; 0 elsewhere) and ``missing`` = their sum.

    All counts come from one aggregation, unpivoted with ``stack``.
    """
    aggs = []
    for f in df.schema.fields:
        c = qcol(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if sentinel is not None and isinstance(f.dataType, T.NumericType):
            aggs.append(F.count_if(c == F.lit(sentinel)).alias(f"s__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"s__{f.name}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col(f"`n__{f.name}`").alias("nulls"),
            F.col(f"`s__{f.name}`").alias("sentinels"),
        )
        for f in df.schema.fields
    ]
    return one.select(F.inline(F.array(*rows))).withColumn("missing", F.col("nulls") + F.col("sentinels"))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``column``, ``type`` (Spark's
    simple type name, e.g. ``bigint``) and ``non_null`` count, from one scan."""
    one = df.agg(*[F.count(qcol(f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.inline(F.array(*rows)))
