"""Scalar expressions.

Every helper returns a native ``Column`` so it stays inside whole-stage
codegen; none of them is a Python UDF.  They are written to behave the same
with ANSI mode on or off: a zero divisor or a bad value gives NULL (or an
explicit infinity) instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def arithmetic(op: str, a, b=None) -> Column:
    """``add``, ``sub``, ``mul`` or ``square`` of numeric columns."""
    a = _c(a)
    if op == "square":
        return a * a
    b = _c(b)
    if op == "add":
        return a + b
    if op == "sub":
        return a - b
    if op == "mul":
        return a * b
    raise ValueError(f"unknown arithmetic op {op!r}")


def safe_divide(a, b, zero: str = "null") -> Column:
    """``a / b`` as a double.

    ``zero='null'`` (the default) gives NULL for a zero divisor, like a SQL
    engine with ANSI mode off.  ``zero='inf'`` follows IEEE arithmetic:
    ``x / 0`` is +inf or -inf by the sign of ``x`` and ``0 / 0`` is NaN.
    """
    a = _c(a).cast("double")
    b = _c(b).cast("double")
    if zero == "null":
        return F.try_divide(a, b)
    if zero == "inf":
        return (
            F.when(b != 0, F.try_divide(a, b))
            .when(a > 0, F.lit(float("inf")))
            .when(a < 0, F.lit(float("-inf")))
            .when(a == 0, F.lit(float("nan")))
        )
    raise ValueError("zero must be 'null' or 'inf'")


def square_root(x) -> Column:
    """Square root; NULL for negative input instead of NaN."""
    x = _c(x).cast("double")
    return F.when(x >= 0, F.sqrt(x))


def positive_mod(x, n: int) -> Column:
    """Non-negative remainder: ``positive_mod(-1, 4)`` is 3, unlike ``%``."""
    return F.pmod(_c(x), F.lit(n))


def natural_log(x) -> Column:
    """Natural logarithm; NULL for zero, negative or NULL input."""
    x = _c(x).cast("double")
    return F.when(x > 0, F.ln(x))


def case_when(condition: Column, then, otherwise=None) -> Column:
    """``CASE WHEN condition THEN then ELSE otherwise END``."""
    out = F.when(condition, _c(then))
    return out if otherwise is None else out.otherwise(_c(otherwise))


def threshold_flag(x, threshold: float) -> Column:
    """1 when ``x < threshold``, otherwise 0 (a NULL input also gives 0)."""
    return F.when(_c(x) < F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def round_half_even(x, digits: int = 0) -> Column:
    """Round to ``digits`` places, ties to even (2.5 -> 2), as NumPy does."""
    return F.bround(_c(x), digits)
