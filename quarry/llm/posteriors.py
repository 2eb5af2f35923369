"""Empirical-Bayes rates for nested groups, shrunk towards the group above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the prior's weight, in observations.
WEAKEST, STRONGEST = 1.0, 10_000.0


def prior_weight(groups: DataFrame, good: str, total: str, parent: str) -> float:
    """How many observations the parent's rate is worth to each group, by the method of moments.

    ``groups`` has one row per group with its summed outcomes ``good`` out of
    ``total`` and its parent's rate.  Groups that spread no further than chance
    explains give a strong prior, and so does a table without outcomes.
    """
    n, m = F.col(total), F.col(parent)
    row = (
        groups.where(n > 0)
        .agg(
            F.sum(n * F.pow(F.col(good) / n - m, F.lit(2)) / (m * (1 - m))).alias("spread"),
            F.count("*").alias("groups"),
            F.sum(n).alias("observations"),
        )
        .first()
    )
    if not row.groups or row.observations <= row.groups:
        return STRONGEST
    shared = (row.spread - row.groups) / (row.observations - row.groups)
    return min(max(1 / max(shared, 1e-9) - 1, WEAKEST), STRONGEST)


def shrunk(good: Column, total: Column, parent: Column, weight: float) -> Column:
    """Posterior mean of a rate under the beta prior with the parent's mean."""
    return (good + weight * parent) / (total + weight)


def add_level(groups: DataFrame, keys: list[str], parent: str, name: str) -> DataFrame:
    """``groups`` with the posterior rate ``name`` of the level that ``keys`` name.

    ``groups`` holds ``good`` and ``total`` of the finest groups and the rate
    ``parent`` of the level above.
    """
    level = groups.groupBy(*keys).agg(F.sum("good").alias("_good"), F.sum("total").alias("_total"), F.first(parent).alias("_parent"))
    weight = prior_weight(level, "_good", "_total", "_parent")
    rates = level.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        shrunk(F.col("_good"), F.col("_total"), F.col("_parent"), weight).alias(name),
        (F.col("_total") + weight).alias(f"{name}_weight"),
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return groups.join(rates, same).drop(*[f"_{k}" for k in keys])
