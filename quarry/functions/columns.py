"""Column references that survive dots, spaces and parentheses in names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """Reference a column by its exact name.

    Names such as ``CO(GT)`` or ``fixed acidity`` or ``a.b`` are wrapped in
    backticks so Spark does not read the dot as a struct field access.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(df: DataFrame, column: str) -> bool:
    """Whether ``column`` holds any numeric Spark type (byte to decimal)."""
    return isinstance(df.schema[column].dataType, T.NumericType)


def is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns in table order, leaving out ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")


def require_numeric(df: DataFrame, column: str) -> None:
    require_columns(df, [column])
    if not is_numeric(df, column):
        raise TypeError(
            f"column {column!r} has type {df.schema[column].dataType.simpleString()}, a numeric column is required"
        )


def require_string(df: DataFrame, column: str) -> None:
    require_columns(df, [column])
    if not isinstance(df.schema[column].dataType, T.StringType):
        raise TypeError(
            f"column {column!r} has type {df.schema[column].dataType.simpleString()}, a string column is required"
        )
