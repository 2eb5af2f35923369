"""Hall-of-fame jobs over ``managers``, ``hall_of_fame``, ``pitching`` and
``batting``.

``playerID`` is not unique in any of these tables: a person has one row per
ballot year, season or stint.  Membership is therefore always a semi join
against distinct IDs, and fact tables are summed per person before any join,
so extra ballot rows never multiply totals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import assemble, standardize
from quarry.operators.logistic_paths import design, fit_paths
from quarry.operators.ordering import sort_key
from quarry.operators.relational import join_aggregates, matching_keys, semi_join
from quarry.operators.summaries import group_sum, ratio_of_sums
from quarry.sources.tables import read_table

PITCHING = ["GS", "G", "W", "L", "IPouts", "CG", "SHO", "SV"]
BATTING = ["AB", "R", "H", "HR", "RBI", "BB", "SO"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def inducted(hof: DataFrame) -> DataFrame:
    """Distinct people with at least one inducted row (any category)."""
    return hof.where(F.col("inducted") == "Y").select("playerID").distinct()


def hof_manager_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Career games, wins and losses of inducted managers, best win share first."""
    totals = group_sum(_t(spark, root, "managers"), ["playerID"], ["G", "W", "L"])
    members = semi_join(totals, inducted(_t(spark, root, "hall_of_fame")), ["playerID"])
    rated = ratio_of_sums(
        members.select("playerID", *[F.col(c).cast("bigint").alias(c) for c in ("G", "W", "L")]),
        {"win_loss_ratio": ("W", "L"), "win_rate": ("W", F.col("W") + F.col("L"))},
    )
    return rated.orderBy(sort_key("win_rate", ascending=False), sort_key("playerID"))


MANAGER_WIN_RATE_SQL = """
SELECT playerID, sum(G) AS G, sum(W) AS W, sum(L) AS L,
       sum(W) / nullif(sum(L), 0) AS win_loss_ratio, sum(W) / nullif(sum(W) + sum(L), 0) AS win_rate
FROM managers WHERE playerID IN (SELECT playerID FROM hall_of_fame WHERE inducted = 'Y')
GROUP BY playerID ORDER BY win_rate DESC NULLS LAST, playerID
"""


def hof_career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pitching and batting career totals of everyone on a ballot who has both."""
    members = _t(spark, root, "hall_of_fame").select("playerID").distinct()
    out = join_aggregates(
        [(_t(spark, root, "pitching"), PITCHING), (_t(spark, root, "batting"), BATTING)], ["playerID"], members
    )
    return out.select("playerID", *[F.col(c).cast("bigint").alias(c) for c in PITCHING + BATTING])


CAREER_TOTALS_SQL = f"""
WITH m AS (SELECT DISTINCT playerID FROM hall_of_fame),
p AS (SELECT playerID, {", ".join(f"sum({c}) AS {c}" for c in PITCHING)} FROM pitching GROUP BY playerID),
b AS (SELECT playerID, {", ".join(f"sum({c}) AS {c}" for c in BATTING)} FROM batting GROUP BY playerID)
SELECT p.playerID, {", ".join(f"p.{c}" for c in PITCHING)}, {", ".join(f"b.{c}" for c in BATTING)}
FROM p JOIN b ON p.playerID = b.playerID WHERE p.playerID IN (SELECT playerID FROM m)
"""


def hof_induction_odds(spark: SparkSession, root: str) -> DataFrame:
    """How likely induction is for every candidate, judged by career totals.

    A logistic model with a ridge penalty of 0.5 on the squared coefficients,
    fitted to all candidates.  Candidates with high odds who are not inducted
    are the overlooked ones.
    """
    totals = hof_career_totals(spark, root).na.fill(0)
    members = inducted(_t(spark, root, "hall_of_fame")).withColumn("inducted", F.lit(1))
    people = totals.join(members, "playerID", "left").na.fill(0, ["inducted"])
    scaled = assemble(PITCHING + BATTING, "features").transform(standardize(people, PITCHING + BATTING, ddof=0))
    rows = design(scaled, "features", "inducted").persist(StorageLevel.MEMORY_AND_DISK)
    n, yes = rows.agg(F.count("*"), F.sum("y")).first()
    if not n or yes in (0, n):
        odds = F.col("inducted").cast("double")
    else:
        constant, *weights = fit_paths(rows, [(1 / n, 0.0)])[0].tolist()
        x = vector_to_array("features")
        odds = 1 / (1 + F.exp(-sum((w * x[i] for i, w in enumerate(weights)), F.lit(constant))))
    rows.unpersist()
    return scaled.select("playerID", "inducted", odds.alias("probability"))


def hof_inducted_managers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct managers with an inducted hall-of-fame row."""
    ids = matching_keys(_t(spark, root, "managers"), _t(spark, root, "hall_of_fame"), ["playerID"], F.col("inducted") == "Y")
    return ids.select("playerID", F.lit("Y").alias("inducted"))


INDUCTED_MANAGERS_SQL = """
SELECT DISTINCT m.playerID, 'Y' AS inducted FROM managers m
WHERE m.playerID IN (SELECT playerID FROM hall_of_fame WHERE inducted = 'Y')
"""


def pit_manager_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people who managed the team coded PIT."""
    return _t(spark, root, "managers").where(F.col("teamID") == "PIT").select("playerID").distinct()


PIT_MANAGERS_SQL = "SELECT DISTINCT playerID FROM managers WHERE teamID = 'PIT'"


def hof_inducted_list(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "hall_of_fame").where(F.col("inducted") == "Y").select("playerID", "yearid", "category")


INDUCTED_LIST_SQL = "SELECT playerID, yearid, category FROM hall_of_fame WHERE inducted = 'Y'"
