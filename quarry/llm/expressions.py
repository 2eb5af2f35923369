"""Column expressions over whole texts that stay inside Spark's JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def spaced_words(text: Column) -> Column:
    """The runs of characters other than blanks, tabs and line breaks."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` consecutive elements; an empty array for shorter input."""
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) < width, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.size(h) - width),
                lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(width)]),
            )
        ),
    )
