"""Sorts, limits and top-k.

``top_k`` puts the limit inside the plan, so Spark runs it as
``TakeOrderedAndProject``: each task keeps only its best k rows and the
driver merges partitions x k rows, instead of sorting everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import qcol


def sort_key(column: str, ascending: bool = True) -> Column:
    """A sort key with missing values last in either direction."""
    c = qcol(column)
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Total sort, NULLs last in either direction."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[sort_key(c, a) for c, a in zip(by, asc)])


def limit_rows(df: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the order of ``by`` (an order makes it repeatable)."""
    return df.orderBy(*[sort_key(c) for c in by]).limit(n)


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str] = (), ascending: bool = False) -> DataFrame:
    """Best ``k`` rows by ``measure`` (largest first by default), ties broken by
    ``tie_keys`` ascending; NULL measures come after every number."""
    keys = [sort_key(measure, ascending)] + [sort_key(t) for t in tie_keys]
    return df.orderBy(*keys).limit(k)


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """``head(n)`` without an order: any n rows, for previews only."""
    return df.limit(n)


def nulls_last_desc(column: str) -> Column:
    return F.col(f"`{column}`").desc_nulls_last()
