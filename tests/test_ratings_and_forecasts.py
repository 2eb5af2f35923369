"""Team ratings, induction odds, day-ahead forecasts and filled gaps against plain NumPy, and the joins they use."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.relational import SPREAD, frequent_keys, latest_known, spread_join
from quarry.plans import baseball, games, power
from tests.conftest import ODD, SF, duck


def plain_ratings(played):
    """(season, team) -> rating, by a pseudo-inverse over each season's games."""
    out = {}
    for season in {g[0] for g in played}:
        own = [g for g in played if g[0] == season]
        teams = sorted({t for g in own for t in g[1:3]})
        system, margin = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
        for _, home, away, points, against in own:
            h, a = teams.index(home), teams.index(away)
            system[[h, a], [h, a]] += 1
            system[[h, a], [a, h]] -= 1
            margin[[h, a]] += (points - against, against - points)
        out |= {(season, t): r for t, r in zip(teams, np.linalg.pinv(system) @ margin)}
    return out


@pytest.mark.parametrize("root", [SF, ODD], ids=["sf0.01", "odd"])
def test_team_ratings_match_a_pseudo_inverse(spark, root):
    weeks = ", ".join(f"'{w}'" for w in range(1, 18))
    played = duck(root).execute(f"SELECT season, homeTeam, awayTeam, HFinal, AFinal FROM games WHERE week IN ({weeks}) AND homeTeam != awayTeam").fetchall()
    want = plain_ratings(played)
    got = {(r.season, r.team): r for r in games.team_season_ratings(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert r.rating == pytest.approx(want[key], abs=1e-7)
        assert r.rating == pytest.approx(r.mean_margin + r.schedule, abs=1e-9)


def test_unlinked_teams_are_rated_apart(spark):
    # Results made up for this test: A beats B by 6, and C, D, E play a long chain apart from them.
    rows = [(1, "A", "B", 1, 6), (1, "B", "A", 1, -6), (1, "C", "D", 2, 8), (1, "D", "C", 2, -8), (1, "D", "E", 1, 0), (1, "E", "D", 1, 0)]
    pairings = spark.createDataFrame(rows, "season long, team string, opponent string, games long, margin long").toPandas()
    got = games.rate_season(pairings).set_index("team")["rating"]
    assert got.tolist() == pytest.approx([3, -3, 8 / 3, -4 / 3, -4 / 3])
    even = games.rate_season(pairings.assign(margin=0))
    assert even["rating"].tolist() == [0] * 5


@pytest.mark.parametrize("root", [SF, ODD], ids=["sf0.01", "odd"])
def test_induction_odds_are_at_the_optimum(spark, root):
    rows = baseball.hof_induction_odds(spark, root).toPandas().set_index("playerID").sort_index()
    x = duck(root).execute(baseball.CAREER_TOTALS_SQL).df().set_index("playerID").sort_index().fillna(0).astype(float)
    inducted = {r[0] for r in duck(root).execute("SELECT playerID FROM hall_of_fame WHERE inducted = 'Y'").fetchall()}
    assert rows.index.tolist() == x.index.tolist()
    assert rows["inducted"].tolist() == [int(p in inducted) for p in x.index]
    assert rows["probability"].sum() == pytest.approx(rows["inducted"].sum(), abs=1e-6)
    if 0 < rows["inducted"].sum() < len(rows):
        z = ((x - x.mean()) / x.std(ddof=0)).fillna(0).to_numpy()
        # At the optimum, the weights equal the gradient of the log-loss, and give back the odds.
        w = z.T @ (rows["inducted"] - rows["probability"]).to_numpy()
        logit = np.log(rows["probability"] / (1 - rows["probability"])).to_numpy()
        assert np.ptp(logit - z @ w) < 1e-4


@pytest.mark.parametrize("root", [SF, ODD], ids=["sf0.01", "odd"])
def test_day_ahead_forecast_matches_least_squares(spark, root):
    rows = duck(root).execute(power.DAY_BEFORE_SQL).df()
    later = rows["ts"] >= "2023-01-01 00:00:00+00:00"
    months = np.column_stack([rows["Month"] == m for m in range(1, 12)])
    x = np.column_stack([np.ones(len(rows)), rows["day_before"], rows["Hour"] < 6.5, months]).astype(float)
    train = (~later & rows["day_before"].notna() & rows["Power_Zone_3"].notna()).to_numpy()
    w = np.linalg.lstsq(x[train], rows["Power_Zone_3"].to_numpy()[train])[0]
    want = rows.assign(forecast=x @ w)[later]
    got = power.power_day_ahead_forecast(spark, root).toPandas()
    assert len(got) == len(want) > 0
    order = ["reading_id", "day_before", "forecast"]
    got, want = (t.sort_values(order)[order].to_numpy(float) for t in (got, want))
    np.testing.assert_allclose(got, want, rtol=1e-7)


def test_latest_known_values_cross_days(spark):
    known = spark.sql("SELECT * FROM VALUES ('a', TIMESTAMP '2024-01-01 10:00', 1.0), ('a', TIMESTAMP '2024-01-03 10:00', 3.0), "
                      "('a', TIMESTAMP '2024-01-03 11:00', NULL), (NULL, TIMESTAMP '2024-01-01 00:00', 9.0) AS t(k, at, v)")
    rows = spark.sql("SELECT k, CAST(at AS TIMESTAMP) AS at, v FROM VALUES ('a', '2024-01-01 09:59', 'early'), ('a', '2024-01-01 10:00', 'same'), "
                     "('a', '2024-01-02 00:00', 'next'), ('a', '2024-01-03 12:00', 'new'), ('a', '2024-02-01 00:00', 'late'), "
                     "('a', '2024-02-01 00:00', 'late'), ('b', '2024-02-01 00:00', 'none'), (NULL, '2024-02-01 00:00', 'null') AS t(k, at, v)")
    got = sorted((r.v, r.found) for r in latest_known(rows, known, "k", "at", "v", "found").collect() if r.found)
    assert got == [("late", 3.0), ("late", 3.0), ("new", 3.0), ("next", 1.0), ("null", 9.0), ("same", 1.0)]
    assert latest_known(rows, known, "k", "at", "v", "found").count() == 8
    assert latest_known(rows, known.limit(0), "k", "at", "v", "found").where("found IS NOT NULL").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_a_plain_one(spark, how):
    # A third of the rows share one key, and another large part has none.
    left = spark.range(3000).select(F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 = 0 THEN NULL ELSE id % 1000 END").alias("k"), F.col("id").alias("a.b"))
    right = spark.sql("SELECT * FROM VALUES (7, 'x'), (7, 'y'), (8, 'z'), (NULL, 'n') AS t(k, name)")
    key = lambda r: tuple(str(v) for v in r)
    got, want = spread_join(left, right, ["k"], how), left.join(right, "k", how)
    assert got.columns == want.columns
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_a_hot_key_is_read_by_many_tasks(spark):
    left = spark.range(30_000).select(F.expr("IF(id % 3 = 0, 7, id)").alias("k"), "id")
    assert len(frequent_keys(left, ["k"], 0.01)) == 1
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = spread_join(left, spark.range(100).withColumnRenamed("id", "k"), ["k"])
        per_task = joined.where("k = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(per_task) > 16 and SPREAD >= 32
    assert sum(r["count"] for r in per_task) == 10_001 and max(r["count"] for r in per_task) < 2_000
