"""Passer leaderboards and the weekly player table's schema profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k
from quarry.operators.quality import schema_profile
from quarry.operators.summaries import group_stats, having, ratio_of_sums
from quarry.sources.tables import read_table

PASSING = ["completions", "attempts", "passing_yards", "passing_tds", "interceptions"]
SEASONS = (2005, 2023)
MIN_ATTEMPTS = 50
TOP = 40


def player_weeks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_weeks")


def passer_seasons(weeks: DataFrame, first: int = SEASONS[0], last: int = SEASONS[1], min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Regular-season quarterback totals, weekly means and two rates per
    display name and season, for seasons with enough attempts.

    Display names are grouped exactly as stored: two players sharing a name
    are one group, and a trailing space makes a different name.
    """
    kept = weeks.where(
        (F.col("position") == "QB") & (F.col("season_type") == "REG") & F.col("season").between(first, last)
    )
    totals = group_stats(kept, ["player_display_name", "season"], PASSING, ("sum", "mean"),
                         name=lambda s, c: f"{'avg' if s == 'mean' else s}_{c}")
    ordered = totals.select(
        "player_display_name", "season",
        *[F.col(f"sum_{c}").cast("bigint").alias(f"sum_{c}") for c in PASSING],
        *[F.col(f"avg_{c}").cast("double").alias(f"avg_{c}") for c in PASSING],
    )
    rated = ratio_of_sums(
        ordered,
        {"completion_rate": ("sum_completions", "sum_attempts"), "td_int_ratio": ("sum_passing_tds", "sum_interceptions")},
    )
    return having(rated, F.col("sum_attempts") >= min_attempts)


def qb_completion_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return top_k(passer_seasons(player_weeks(spark, root)), "completion_rate", TOP, ["player_display_name", "season"])


def qb_td_int_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return top_k(passer_seasons(player_weeks(spark, root)), "td_int_ratio", TOP, ["player_display_name", "season"])


def _leaderboard_sql(measure: str) -> str:
    sums = ", ".join(f"sum({c}) AS sum_{c}" for c in PASSING)
    avgs = ", ".join(f"avg({c}) AS avg_{c}" for c in PASSING)
    return f"""
SELECT * FROM (
  SELECT player_display_name, season, {sums}, {avgs},
         sum(completions) / nullif(sum(attempts), 0) AS completion_rate,
         sum(passing_tds) / nullif(sum(interceptions), 0) AS td_int_ratio
  FROM player_weeks
  WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023
  GROUP BY player_display_name, season
  HAVING sum(attempts) >= 50)
ORDER BY {measure} DESC NULLS LAST, player_display_name, season
LIMIT 40
"""


COMPLETION_LEADERBOARD_SQL = _leaderboard_sql("completion_rate")
TD_INT_LEADERBOARD_SQL = _leaderboard_sql("td_int_ratio")


def player_weeks_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    return schema_profile(player_weeks(spark, root))
