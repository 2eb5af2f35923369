"""Game-result jobs over ``games``: level profiles, period trends and the
distribution of total points by roof type, plus a score-table edit session.

Points per game are small bounded integers, so exact medians and quartiles
use Spark's ``percentile`` aggregate, whose state is one counter per
distinct score rather than per game.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.distributions import box_stats, histogram, kernel_density
from quarry.operators.quality import level_counts
from quarry.operators.relational import positional_align
from quarry.operators.summaries import crosstab
from quarry.operators.transform import categorical_levels, relabel_levels
from quarry.session import ensure_checkpoint_dir, scratch_path
from quarry.sources import catalog
from quarry.sources.tables import read_table

REGULAR_WEEKS = [str(w) for w in range(1, 18)]


def games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "games")


def points() -> Column:
    """Total points of a game."""
    return F.col("HFinal") + F.col("AFinal")


def regular_weeks(df: DataFrame) -> DataFrame:
    """Games of numbered regular weeks ('1' to '17' exactly), week as int."""
    return df.where(F.col("week").isin(REGULAR_WEEKS)).withColumn("week", F.col("week").cast("int"))


def _trend_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("games"),
        F.avg("AFinal").cast("double").alias("mean_AFinal"),
        F.median("AFinal").cast("double").alias("median_AFinal"),
        F.stddev_samp("AFinal").cast("double").alias("sd_AFinal"),
        F.avg("awayPassYds").cast("double").alias("mean_awayPassYds"),
        F.avg("homePassYds").cast("double").alias("mean_homePassYds"),
    ]


def game_week_trends(spark: SparkSession, root: str) -> DataFrame:
    """Away points and passing yards per season and numbered week."""
    return regular_weeks(games(spark, root)).groupBy("season", "week").agg(*_trend_aggs())


def game_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return regular_weeks(games(spark, root)).groupBy("season").agg(*_trend_aggs())


def game_week_summary(spark: SparkSession, root: str) -> DataFrame:
    return regular_weeks(games(spark, root)).groupBy("week").agg(*_trend_aggs())


def _trend_sql(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS games, avg(AFinal) AS mean_AFinal, median(AFinal)::DOUBLE AS median_AFinal,
       stddev_samp(AFinal) AS sd_AFinal, avg(awayPassYds) AS mean_awayPassYds, avg(homePassYds) AS mean_homePassYds
FROM (SELECT * REPLACE (CAST(week AS INTEGER) AS week) FROM games
      WHERE week IN ({", ".join(f"'{w}'" for w in REGULAR_WEEKS)}))
GROUP BY {keys}
"""


WEEK_TRENDS_SQL = _trend_sql("season, week")
SEASON_SUMMARY_SQL = _trend_sql("season")
WEEK_SUMMARY_SQL = _trend_sql("week")


def team_games(df: DataFrame) -> DataFrame:
    """Every game once for each of its teams: season, team, opponent, own and other points."""

    def side(own: str, other: str, points: str, against: str) -> Column:
        return F.struct(F.col(own).alias("team"), F.col(other).alias("opponent"), F.col(points).alias("own"), F.col(against).alias("other"))

    both = F.array(side("homeTeam", "awayTeam", "HFinal", "AFinal"), side("awayTeam", "homeTeam", "AFinal", "HFinal"))
    return df.select("season", F.inline(both))


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Every team's regular-season record, with its rank by share of decided games won.

    A game counts for both of its teams.  Ranks are taken over the totals, of
    which a season has one per team.
    """
    played = team_games(regular_weeks(games(spark, root)))
    totals = played.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
    )
    best_first = Window.partitionBy("season").orderBy(F.desc_nulls_last("win_rate"))
    return totals.withColumn("win_rate", F.try_divide("wins", F.col("wins") + F.col("losses"))).withColumn("rank", F.rank().over(best_first))


TEAM_STANDINGS_SQL = f"""
WITH played AS (
    SELECT season, homeTeam AS team, HFinal AS own, AFinal AS other, week FROM games
    UNION ALL SELECT season, awayTeam, AFinal, HFinal, week FROM games),
totals AS (
    SELECT season, team, count(*) AS games, count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
           count(*) FILTER (own = other) AS ties, sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against
    FROM played WHERE week IN ({", ".join(f"'{w}'" for w in REGULAR_WEEKS)}) GROUP BY season, team)
SELECT *, wins / nullif(wins + losses, 0) AS win_rate,
       rank() OVER (PARTITION BY season ORDER BY wins / nullif(wins + losses, 0) DESC NULLS LAST)::INTEGER AS rank
FROM totals
"""


RATINGS = "season bigint, team string, games bigint, mean_margin double, schedule double, rating double"


def rate_season(pairings: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season's teams from its ``pairings``: season, team, opponent, games and margin (summed).

    A team's rating times its games, less the ratings of all its opponents,
    equals its summed margin.  Conjugate gradients solve this for all teams;
    started at 0, they keep the mean of every linked set of teams at 0.
    """
    teams, at = np.unique(np.concatenate([pairings["team"], pairings["opponent"]]).astype(object), return_inverse=True)
    team, opponent = np.split(at, 2)
    n, games = len(teams), pairings["games"].to_numpy(float)
    played = np.bincount(team, games, n)
    margin = np.bincount(team, pairings["margin"].to_numpy(float), n)
    rating, left = np.zeros(n), margin.copy()
    step, size = left.copy(), left @ left
    for _ in range(20 * n):
        if size <= 1e-24 * (margin @ margin):
            break
        effect = played * step - np.bincount(team, games * step[opponent], n)
        along = size / (step @ effect)
        rating += along * step
        left -= along * effect
        size, before = left @ left, size
        step = left + size / before * step
    mean = margin / played
    return pd.DataFrame(
        {"season": pairings["season"].iloc[0], "team": teams, "games": played.astype(int), "mean_margin": mean, "schedule": rating - mean, "rating": rating}
    )


def team_season_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every team's mean points margin per season, adjusted for the strength of its opponents.

    Games are summed per pair of teams first, so a task holds a season's
    different pairings, however many games there are.
    """
    played = team_games(regular_weeks(games(spark, root))).where("team != opponent")
    pairings = played.groupBy("season", "team", "opponent").agg(F.count("*").alias("games"), F.sum(F.col("own") - F.col("other")).alias("margin"))
    return pairings.groupBy("season").applyInPandas(rate_season, RATINGS)


def game_weekday_points(spark: SparkSession, root: str) -> DataFrame:
    """Number of games and their mean and median points, per weekday and roof type."""
    return games(spark, root).groupBy("day", "roof").agg(
        F.count(F.lit(1)).alias("games"), F.avg(points()).alias("mean_points"), F.median(points()).alias("median_points")
    )


WEEKDAY_POINTS_SQL = """
SELECT day, roof, count(*) AS games, avg(HFinal + AFinal) AS mean_points, median(HFinal + AFinal)::DOUBLE AS median_points
FROM games GROUP BY day, roof
"""


def roof_points_summary(spark: SparkSession, root: str) -> DataFrame:
    g = games(spark, root).withColumn("points", points())
    return g.groupBy("roof").agg(
        F.avg("points").cast("double").alias("mean_points"),
        F.median("points").cast("double").alias("median_points"),
        F.stddev_samp("points").cast("double").alias("sd_points"),
    )


ROOF_POINTS_SUMMARY_SQL = """
SELECT roof, avg(HFinal + AFinal) AS mean_points, median(HFinal + AFinal)::DOUBLE AS median_points,
       stddev_samp(HFinal + AFinal) AS sd_points
FROM games GROUP BY roof
"""


def roof_points_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen bins of total points per roof type, each with its own edges."""
    return histogram(games(spark, root), points(), 15, ["roof"])


def _histogram_sql(source: str, bins: int, shared: bool) -> str:
    """Equal-width histogram with edges per roof (or shared), all bins present."""
    bounds = (
        f"SELECT roof, lo, hi FROM (SELECT DISTINCT roof FROM v) CROSS JOIN (SELECT min(p) AS lo, max(p) AS hi FROM v)"
        if shared
        else "SELECT roof, min(p) AS lo, max(p) AS hi FROM v GROUP BY roof"
    )
    return f"""
WITH v AS ({source}),
b0 AS ({bounds}),
b AS (SELECT roof, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
e AS (SELECT roof, lo, hi, (hi - lo) / {bins} AS w, i AS bin FROM b, range({bins}) t(i))
SELECT e.roof, CAST(e.bin AS INTEGER) AS bin, e.lo + e.bin * e.w AS lower, e.lo + (e.bin + 1) * e.w AS upper,
       count(v.p) AS count
FROM e LEFT JOIN v ON e.roof IS NOT DISTINCT FROM v.roof
  AND v.p >= e.lo + e.bin * e.w
  AND (v.p < e.lo + (e.bin + 1) * e.w OR (e.bin = {bins - 1} AND v.p <= e.hi))
GROUP BY ALL
"""


ROOF_POINTS_HISTOGRAMS_SQL = _histogram_sql("SELECT roof, CAST(HFinal + AFinal AS DOUBLE) AS p FROM games", 15, False)


def roof_points_overlay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Eight bins of total points for dome and outdoor games on shared edges."""
    return histogram(games(spark, root), points(), 8, ["roof"], shared_edges=True, levels=["dome", "outdoors"])


ROOF_POINTS_OVERLAY_SQL = _histogram_sql(
    "SELECT roof, CAST(HFinal + AFinal AS DOUBLE) AS p FROM games WHERE roof IN ('dome', 'outdoors')", 8, True
)


def roof_points_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density of total points per roof type, bandwidth 0.2 x sd."""
    return kernel_density(games(spark, root), points(), ["roof"], bandwidth_factor=0.2, points=1000)


ROOF_POINTS_DENSITY_SQL = """
WITH v AS (SELECT roof, CAST(HFinal + AFinal AS DOUBLE) AS p FROM games),
s AS (SELECT roof, count(*) AS n, 0.2 * stddev_samp(p) AS h, min(p) - (max(p) - min(p)) / 2 AS x0,
             max(p) + (max(p) - min(p)) / 2 AS x1 FROM v GROUP BY roof HAVING count(*) >= 2 AND stddev_samp(p) > 0),
g AS (SELECT roof, n, h, i AS point, CASE WHEN i = 999 THEN x1 ELSE x0 + i * (x1 - x0) / 999 END AS x FROM s, range(1000) t(i))
SELECT g.roof, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.p) / g.h) * ((g.x - v.p) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.roof IS NOT DISTINCT FROM v.roof
GROUP BY g.roof, g.point, g.x, g.n, g.h
"""


def roof_points_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of total points per roof type."""
    return box_stats(games(spark, root), points(), ["roof"], method="hash")


ROOF_POINTS_BOX_SQL = """
WITH v AS (SELECT roof, CAST(HFinal + AFinal AS DOUBLE) AS p FROM games),
q AS (SELECT roof, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3
      FROM v GROUP BY roof),
w AS (SELECT q.roof, q1, median, q3,
             min(p) FILTER (WHERE p >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(p) FILTER (WHERE p <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN v ON q.roof IS NOT DISTINCT FROM v.roof GROUP BY ALL)
SELECT w.roof, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (WHERE p < whisker_low OR p > whisker_high) AS outliers
FROM w JOIN v ON w.roof IS NOT DISTINCT FROM v.roof GROUP BY ALL
"""


def roof_points_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    """Home points of dome and outdoor games side by side in game order."""
    return positional_align(
        games(spark, root), "roof", "game_id", "HFinal", ["dome", "outdoors"], ["dome_points", "outdoors_points"]
    )


SIDE_BY_SIDE_SQL = """
WITH r AS (SELECT roof, HFinal, row_number() OVER (PARTITION BY roof ORDER BY game_id) AS position
           FROM games WHERE roof IN ('dome', 'outdoors'))
SELECT position, max(HFinal) FILTER (WHERE roof = 'dome') AS dome_points,
       max(HFinal) FILTER (WHERE roof = 'outdoors') AS outdoors_points
FROM r GROUP BY position
"""


def surface_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return level_counts(games(spark, root), "surface")


SURFACE_COUNTS_SQL = 'SELECT surface, count(*) AS "Count" FROM games GROUP BY surface'


def roof_surface_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return level_counts(games(spark, root), "roof", "surface")


ROOF_SURFACE_COUNTS_SQL = 'SELECT roof, surface, count(*) AS "Count" FROM games GROUP BY roof, surface'


def surface_level_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sorted surface levels with 0-based codes and trimmed lower-case names."""
    levels = categorical_levels(games(spark, root), "surface")
    return relabel_levels(levels, "surface", rule="trim_lower")


SURFACE_CODES_SQL = """
SELECT surface, CAST(row_number() OVER (ORDER BY surface) - 1 AS INTEGER) AS code,
       lower(trim(surface, ' ')) AS display
FROM (SELECT DISTINCT surface FROM games WHERE surface IS NOT NULL)
"""


def roof_day_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return crosstab(games(spark, root), "roof", "day")


ROOF_DAY_CROSSTAB_SQL = """
WITH g AS (SELECT roof, day FROM games WHERE roof IS NOT NULL AND day IS NOT NULL)
SELECT r.roof, d.day, count(g.roof) AS count
FROM (SELECT DISTINCT roof FROM g) r CROSS JOIN (SELECT DISTINCT day FROM g) d
LEFT JOIN g ON g.roof = r.roof AND g.day = d.day
GROUP BY r.roof, d.day
"""


def score_table_edits(spark: SparkSession, root: str) -> DataFrame:
    """A table edit session: create a typed score table if absent, append one
    row per game, set missing ``b`` to 0, delete high scores, list the
    catalog, keep the result and drop the table.

    The session runs in a database of its own under the shared checkpoint
    folder, so concurrent runs do not collide.  The final rows are saved with
    a reliable checkpoint before the table is dropped.
    """
    ensure_checkpoint_dir(spark)
    db = f"scores_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, db, scratch_path(spark, db))
    table = f"{db}.score"
    try:
        catalog.create_table(spark, table, "game_id BIGINT, a BIGINT, b BIGINT")
        g = games(spark, root)
        catalog.insert_rows(spark, table, g.select("game_id", F.col("HFinal").alias("a"), F.col("awayPassYds").alias("b")))
        catalog.update_where(spark, table, {"b": F.lit(0)}, F.col("b").isNull())
        catalog.delete_where(spark, table, (F.col("a") > 40) | (F.col("b") > 400))
        listed = catalog.list_tables(spark, db).where(F.col("tableName") == "score").count()
        if listed != 1:
            raise RuntimeError(f"score table not found in catalog {db}")
        result = spark.table(table).checkpoint(eager=True)
    finally:
        catalog.drop_table(spark, table)
        catalog.drop_database(spark, db)
    return result


SCORE_TABLE_SQL = """
SELECT game_id, HFinal AS a, coalesce(awayPassYds, 0) AS b FROM games
WHERE NOT coalesce(HFinal > 40 OR coalesce(awayPassYds, 0) > 400, false)
"""
