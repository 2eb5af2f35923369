"""Column helpers and scalar expressions built from Spark's native functions."""

from quarry.functions.columns import is_numeric, numeric_columns, qcol
from quarry.functions.scalar import (
    arithmetic,
    case_when,
    natural_log,
    positive_mod,
    round_half_even,
    safe_divide,
    square_root,
    threshold_flag,
)

__all__ = [
    "arithmetic",
    "case_when",
    "is_numeric",
    "natural_log",
    "numeric_columns",
    "positive_mod",
    "qcol",
    "round_half_even",
    "safe_divide",
    "square_root",
    "threshold_flag",
]
