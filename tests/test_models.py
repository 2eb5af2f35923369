"""Models checked against closed forms and optimality conditions computed
independently with NumPy on the same rows."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import logistic_paths, selection
from quarry.operators.features import fit_stages
from quarry.operators.models import linear_model
from quarry.plans import bikes, power, wine
from tests.conftest import SF


def _np(df, cols):
    return np.array([[float(r[c]) for c in cols] for r in df.select(*cols).collect()])


def _terms(df, name="term", value="coefficient"):
    return {r[name]: r[value] for r in df.collect()}


def test_wine_ridge_matches_closed_form(spark):
    out = wine.wine_ridge_path(spark, SF).collect()
    rows = wine.stacked(spark, SF)
    d = _np(rows, wine.REGRESSORS + ["type", "alcohol"])
    x, y = d[:, :-1].copy(), d[:, -1]
    x[:, :-1] = (x[:, :-1] - x[:, :-1].mean(0)) / x[:, :-1].std(0)
    xc, yc = x - x.mean(0), y - y.mean()
    for alpha in wine.RIDGE_ALPHAS:
        w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
        got = {r["term"]: r["coefficient"] for r in out if r["alpha"] == alpha}
        for name, v in zip(wine.REGRESSORS + ["type"], w):
            assert got[name] == pytest.approx(v, rel=1e-5, abs=1e-6)
        assert got["intercept"] == pytest.approx(y.mean() - x.mean(0) @ w, rel=1e-6)


def test_wine_logistic_l2_optimality(spark):
    coefs = _terms(wine.wine_type_logistic_l2(spark, SF))
    rows = wine.stacked(spark, SF)
    d = _np(rows, wine.MEASURES + ["type"])
    x, y = d[:, :-1], d[:, -1]
    x = (x - x.mean(0)) / x.std(0)
    w = np.array([coefs[m] for m in wine.MEASURES])
    p = 1 / (1 + np.exp(-(coefs["intercept"] + x @ w)))
    # Gradient of summed log-loss + |w|^2 / (2C) with C = 1 vanishes.
    assert np.sum(y - p) == pytest.approx(0, abs=1e-3)
    assert x.T @ (y - p) == pytest.approx(w, abs=1e-3)
    m = wine.wine_type_fit_metrics(spark, SF).first()
    pc = np.clip(p, 1e-15, 1 - 1e-15)
    assert m["log_loss"] == pytest.approx(np.mean(-(y * np.log(pc) + (1 - y) * np.log(1 - pc))), rel=1e-4)
    assert m["accuracy"] == pytest.approx(np.mean((p > 0.5) == (y == 1)), abs=1e-9)


def test_weather_pca_matches_eigen(spark):
    got = power.power_weather_pca(spark, SF).orderBy("component").collect()
    d = _np(power.power(spark, SF).na.drop(subset=power.WEATHER), power.WEATHER)
    vals, vecs = np.linalg.eigh(np.corrcoef(d, rowvar=False))
    order = np.argsort(vals)[::-1]
    for k, r in enumerate(got):
        v = vecs[:, order[k]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert r["variance_share"] == pytest.approx(vals[order[k]] / 5, rel=1e-6)
        assert [r[c] for c in power.WEATHER] == pytest.approx(list(v), abs=1e-6)


def test_demand_residuals_orthogonal(spark):
    res = power.power_fit_residuals(spark, SF)
    s = res.agg(F.sum("residuals").alias("s"), F.sum(F.abs("label")).alias("a")).first()
    assert abs(s["s"]) < 1e-6 * s["a"]
    coef = _terms(power.power_demand_fit(spark, SF))
    assert set(coef) == {"intercept", *power.TERMS}
    m = power.power_fit_metrics(spark, SF).first()
    assert m["rmse"] == pytest.approx(np.sqrt(m["mse"])) and m["n"] == res.count()


def test_logistic_paths_are_optimal(spark):
    rows = wine.stacked(spark, SF)
    data = logistic_paths.design(fit_stages(wine.colour_stages(), rows).transform(rows), "features", "type").cache()
    settings = [(0.3, 1.0), (0.01, 1.0), (1e-5, 1.0), (0.01, 0.0), (1e-3, 0.3), (1e-6, 0.5)]
    fitted = logistic_paths.fit_paths(data, settings)
    local = data.collect()
    x, y = np.array([r["x"] for r in local]), np.array([r["y"] for r in local])
    for (reg, enp), b in zip(settings, fitted):
        z = x @ b
        slope = x.T @ (1 / (1 + np.exp(-z)) - y) / len(y)
        assert abs(slope[0]) < 1e-6
        w, slope = b[1:], slope[1:] + reg * (1 - enp) * b[1:]
        assert slope[w != 0] == pytest.approx(-reg * enp * np.sign(w[w != 0]), abs=1e-6)
        assert (np.abs(slope[w == 0]) <= reg * enp + 1e-6).all()
    want = [np.mean(np.logaddexp(0, x @ b) - y * (x @ b)) for b in fitted]
    assert logistic_paths.losses(data, fitted) == pytest.approx(want, rel=1e-6)
    data.unpersist()


def test_colour_grid_covers_all_penalties(spark):
    out = wine.wine_type_logistic_l1_cv(spark, SF).collect()
    assert len(out) == 100 and sorted(r["rank"] for r in out) == list(range(1, 101))
    # The strongest penalty leaves the share of red wines alone to go by.
    weakest_fit = max(out, key=lambda r: r["mean_log_loss"])
    assert out[0]["mean_log_loss"] < weakest_fit["mean_log_loss"] / 3
    assert out[0]["best_test_accuracy"] > 0.9


def test_the_alcohol_study_makes_its_split_once(spark, monkeypatch):
    train, _ = wine.train_test(spark, SF)
    fitted = fit_stages([*wine.alcohol_stages(), linear_model(label="alcohol")], train)
    searched = []

    def search(rows, *args, **named):
        searched.append((rows, rows.is_cached))
        return selection.GridResult(None, {}, 0.0, fitted)

    monkeypatch.setattr(wine, "grid_search", search)
    assert wine.wine_alcohol_regression_study(spark, SF).count() == 6
    assert [kept for _, kept in searched] == [True] * 5
    assert not any(rows.is_cached for rows, _ in searched)


def test_price_gaps_average_out(spark):
    rows = bikes.bike_price_gaps(spark, SF)
    assert rows.count() == bikes.listings(spark, SF).count()
    assert abs(rows.agg(F.avg(F.log("price_ratio"))).first()[0]) < 1e-8
    unknown = bikes.listings(spark, SF).where("km_driven IS NULL OR km_driven <= 0").select("listing_id")
    assert unknown.count() > 0 and rows.join(unknown, "listing_id").where("fitted_price IS NOT NULL OR price_ratio IS NOT NULL").count() == 0


def test_backtest_covers_later_readings(spark):
    got = power.power_demand_backtest(spark, SF).collect()
    later = power.demand_training_rows(spark, SF).where(F.col("ts") >= F.lit(power.SPLIT_AT))
    assert {r["substation"]: r["n"] for r in got} == {r["substation"]: r["count"] for r in later.groupBy("substation").count().collect()}
    assert all(abs(r["bias"]) <= r["mae"] + 1e-9 and r["mae"] <= r["rmse"] + 1e-9 for r in got)
    guess = later.select(F.stddev_pop(power.LABEL)).first()[0]
    assert sum(r["n"] * r["rmse"] ** 2 for r in got) / sum(r["n"] for r in got) < guess**2


def test_feature_sets_for_colour_score_like_separate_fits(spark):
    from quarry.operators.features import ZScoreScaler, assemble
    from quarry.operators.models import logistic_model
    from quarry.operators.selection import cross_validate

    found = {r.feature_set: r for r in wine.wine_type_feature_set_comparison(spark, SF).collect()}
    assert {name: r.features for name, r in found.items()} == {"all": 12, "pairwise": 10, "squared": 27, "salts": 3}
    train, _ = wine.train_test(spark, SF)
    salts = ["chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide"]
    alone = cross_validate(
        train, [ZScoreScaler(salts, ddof=0), assemble(salts, "features")], logistic_model(label="type"), seed=7, metric="log_loss", label="type", strata=["type"]
    )
    # Folds are drawn from whole rows, which have more columns when the products are there.
    assert found["salts"].log_loss == pytest.approx(alone.agg({"log_loss": "avg"}).first()[0], rel=0.15)
    assert found["all"].log_loss < found["salts"].log_loss


def test_unused_features_leave_a_fit_alone(spark):
    import numpy as np

    from quarry.operators.logistic_paths import fit_paths

    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] - x[:, 1] + rng.logistic(size=400) > 0).astype(float)
    both = spark.createDataFrame([([1.0, *map(float, r)], float(v)) for r, v in zip(x, y)], "x array<double>, y double")
    part = both.selectExpr("array(x[0], x[1], x[3]) AS x", "y")
    used = np.array([[True, False, True], [True, True, True]])
    got, alone = fit_paths(both, [(0.0, 0.0), (0.01, 1.0)], used), fit_paths(part, [(0.0, 0.0)])
    assert got[0, 2] == 0 and got[0, [0, 1, 3]] == pytest.approx(alone[0], abs=1e-6)
    assert got[1] == pytest.approx(fit_paths(both, [(0.01, 1.0)])[0], abs=1e-6)


def test_logistic_grids_keep_all_cores_busy(spark):
    from quarry.operators.selection import LOGISTIC_ROWS_PER_PARTITION, _Folds

    rows = spark.range(2 * LOGISTIC_ROWS_PER_PARTITION + 1)
    folds = _Folds(rows, 5, 1, None, spread=True)
    sizes = folds.data.groupBy(F.spark_partition_id()).count().collect()
    folds.close()
    assert len(sizes) == min(3, 2 * spark.sparkContext.defaultParallelism)
    assert max(r["count"] for r in sizes) < LOGISTIC_ROWS_PER_PARTITION * 1.5
