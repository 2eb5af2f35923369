"""Projections, renames, casts, filters and value cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import is_floating, numeric_columns, qcol, require_columns


def select_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep columns in the given order; a mapping keeps and renames (old -> new)."""
    if isinstance(columns, Mapping):
        require_columns(df, columns.keys())
        return df.select(*[qcol(c).alias(a) for c, a in columns.items()])
    require_columns(df, columns)
    return df.select(*[qcol(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by an old -> new mapping; other columns keep their names."""
    require_columns(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns in one projection."""
    return df.withColumns(dict(exprs))


def tag_source(df: DataFrame, name: str, value, data_type: str | None = None) -> DataFrame:
    """Add a constant column that records where each row came from."""
    col = F.lit(value)
    return df.withColumn(name, col.cast(data_type) if data_type else col)


def cast_column(df: DataFrame, column: str, data_type: str, strict: bool = True) -> DataFrame:
    """Cast one column in place; ``strict=False`` turns unparsable values into NULL."""
    require_columns(df, [column])
    expr = qcol(column).cast(data_type) if strict else qcol(column).try_cast(data_type)
    return df.withColumn(column, expr)


def select_except(df: DataFrame, column: str, replacement: Column) -> DataFrame:
    """``SELECT * EXCEPT (column), replacement AS column``: replace a column and
    move it last, keeping every other column in table order."""
    require_columns(df, [column])
    return df.select(*[qcol(c) for c in df.columns if c != column], replacement.alias(column))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    require_columns(df, [column])
    return df.filter(qcol(column) == F.lit(value))


def filter_between(df: DataFrame, column: str, lower, upper) -> DataFrame:
    """Inclusive range filter; NULL values are dropped."""
    require_columns(df, [column])
    return df.filter(qcol(column).between(lower, upper))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    require_columns(df, [column])
    return df.filter(qcol(column).isin(list(values)))


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true (NULL counts as false)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.filter(cond)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a NULL (or NaN) in any of ``subset`` (default: all columns)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def sentinel_to_null(
    df: DataFrame, sentinel: float = -200, columns: Sequence[str] | None = None, nan_to_null: bool = True
) -> DataFrame:
    """Turn a sentinel value into NULL in every numeric column (or ``columns``).

    Text and time columns are untouched.  With ``nan_to_null`` floating NaN
    becomes NULL too, so later checks see a single kind of missing value.
    All columns are rewritten in one projection.
    """
    targets = set(columns) if columns is not None else set(numeric_columns(df))
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if f.name in targets and isinstance(f.dataType, T.NumericType):
            missing = c == F.lit(sentinel)
            if nan_to_null and is_floating(df, f.name):
                missing = missing | F.isnan(c)
            out.append(F.when(~missing, c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def categorical_levels(df: DataFrame, column: str, code_column: str = "code") -> DataFrame:
    """Sorted distinct non-NULL levels of ``column`` with 0-based integer codes.

    Levels sort in Spark's string order (UTF-8 byte order).  The codes come
    from a distributed rank, so a column with many levels is never ranked by
    one task.
    """
    from quarry.operators.ranking import ordinal_rank

    require_columns(df, [column])
    levels = df.select(qcol(column)).where(qcol(column).isNotNull()).distinct()
    ranked = ordinal_rank(levels, column, output="_pos")
    return ranked.select(qcol(column), (F.col("_pos") - 1).cast("int").alias(code_column))


def relabel_levels(
    df: DataFrame, column: str, labels: Mapping[str, str] | None = None, output: str = "display", rule: str | None = None
) -> DataFrame:
    """Give levels display names: an explicit ``labels`` mapping, or a ``rule``
    (``'trim_lower'`` strips surrounding spaces and lower-cases)."""
    src = qcol(column)
    if labels is not None:
        expr = F.lit(None).cast("string")
        for k, v in labels.items():
            expr = F.when(src == F.lit(k), F.lit(v)).otherwise(expr)
    elif rule == "trim_lower":
        expr = F.lower(F.trim(src))
    else:
        raise ValueError("give labels or rule")
    return df.withColumn(output, expr)
