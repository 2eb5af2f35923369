"""Cross-validation, grid search and model comparison.

Folds come from a seeded hash (stratified when asked), so they do not depend
on partitioning.  Feature stages are refitted inside every training fold,
never on rows they will be scored on.  The input rows are cached once with
their fold number; each fit reads that cache and applies the fold's feature
stages as a projection, so memory holds the table once rather than one
copy per fold.  Fits of different grid points run concurrently as separate
Spark jobs; only metric values (grid x folds numbers) reach the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import ZScoreScaler, assemble, fit_stages
from quarry.operators.forests import ForestRows, fit_forest
from quarry.operators.linear_paths import Moments, fold_moments, path_errors
from quarry.operators.logistic_paths import design, fit_paths, losses
from quarry.operators.metrics import classification_metrics, regression_metrics
from quarry.operators.sampling import assign_folds
from quarry.operators.tree_paths import staged_losses

FOLD = "_fold"
ROWS_PER_PARTITION = 500_000
# Fits of a whole logistic grid do much work per row: from this size on, rows are spread over more tasks.
LOGISTIC_ROWS_PER_PARTITION = 10_000
TREES = (DecisionTreeClassifier, DecisionTreeRegressor)
# Grown forests pass through the driver, so few folds grow theirs side by side.
FORESTS_AT_ONCE = 4
FORESTS = (RandomForestClassifier, RandomForestRegressor)


def param_grid(**axes: Sequence) -> list[dict]:
    """Cartesian product of named parameter lists, as a list of dicts."""
    names = list(axes)
    return [dict(zip(names, combo)) for combo in itertools.product(*[axes[n] for n in names])]


def evaluate(scored: DataFrame, metric: str, label: str = "label") -> float:
    """One metric value of a scored table (``mse``, ``rmse``, ``mae``,
    ``log_loss`` or ``accuracy``)."""
    if metric in ("mse", "rmse", "mae"):
        return float(regression_metrics(scored, label).first()[metric])
    if metric in ("log_loss", "accuracy"):
        return float(classification_metrics(scored, label).first()[metric])
    raise ValueError(f"unknown metric {metric!r}")


def lower_is_better(metric: str) -> bool:
    return metric != "accuracy"


def fold_info(df: DataFrame, label: str) -> dict:
    """Training size and label population deviation of one training set."""
    row = df.agg(F.count(F.col(f"`{label}`")).alias("n"), F.stddev_pop(F.col(f"`{label}`")).alias("s")).first()
    return {"n": int(row["n"]), "label_sd": float(row["s"] or 0.0)}


@dataclass
class GridResult:
    """Per-point mean and deviation of the fold metric, the winner, and the
    winner refitted (feature stages and model) on all rows."""

    table: DataFrame
    best: dict
    best_score: float
    model: PipelineModel


class _Folds:
    """Rows cached once with a fold number, and per-fold feature models."""

    def __init__(self, df: DataFrame, k: int, seed: int, strata: Sequence[str] | None, compact: bool = True, spread: bool = False):
        self.k = k
        folded = assign_folds(df, k, seed, strata, output=FOLD)
        if compact:
            # Iterative optimisers run one job per iteration, so partitions
            # are sized by rows: one per ROWS_PER_PARTITION rows (a single
            # partition for a small table, thousands for a huge one).  With
            # ``spread`` smaller partitions keep all cores busy.
            rows = folded.count()
            parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
            if spread:
                busy = 2 * df.sparkSession.sparkContext.defaultParallelism
                parts = max(parts, min(busy, math.ceil(rows / LOGISTIC_ROWS_PER_PARTITION)))
            folded = folded.repartition(parts)
        self.data = folded.persist(StorageLevel.MEMORY_AND_DISK)
        # Fill the cache once before concurrent fits read it; otherwise each
        # thread would recompute the fold assignment on its own.
        self.data.count()

    def train(self, i: int) -> DataFrame:
        return self.data.where(F.col(FOLD) != i)

    def test(self, i: int) -> DataFrame:
        return self.data.where(F.col(FOLD) == i)

    def close(self) -> None:
        self.data.unpersist()


def _run(tasks: list[Callable[[], float]], parallelism: int) -> list[float]:
    if parallelism <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def cross_validate(
    df: DataFrame,
    feature_stages: Sequence,
    model: Estimator,
    k: int = 5,
    seed: int = 11,
    metric: str = "mse",
    label: str = "label",
    strata: Sequence[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Fit feature stages and model on k-1 folds, score the held-out fold;
    one row per fold with its sizes and metric."""
    spark = df.sparkSession
    folds = _Folds(df, k, seed, strata)
    try:
        def one(i: int):
            def task():
                fitted = fit_stages([*feature_stages, model], folds.train(i))
                test = folds.test(i)
                return (i, folds.train(i).count(), test.count(), evaluate(fitted.transform(test), metric, label))
            return task

        rows = _run([one(i) for i in range(k)], parallelism)
    finally:
        folds.close()
    return spark.createDataFrame(rows, f"fold int, n_train bigint, n_test bigint, {metric} double")


def _metric_agg(metric: str, label: str, pred: str, prob: str | None) -> Column:
    y = F.col(f"`{label}`").cast("double")
    if metric in ("mse", "rmse", "mae"):
        err = y - F.col(pred)
        return F.avg(err * err) if metric != "mae" else F.avg(F.abs(err))
    p = vector_to_array(F.col(prob))[1]
    if metric == "log_loss":
        pc = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        return F.avg(-(y * F.ln(pc) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - pc)))
    if metric == "accuracy":
        return F.avg(((p > F.lit(0.5)).cast("double") == y).cast("double"))
    raise ValueError(f"unknown metric {metric!r}")


SCORE_CHUNK = 16


def _score_all(test: DataFrame, models: list, metric: str, label: str) -> list[float]:
    """Score fitted models on one held-out fold, up to ``SCORE_CHUNK`` models
    per pass: each model writes to its own output columns and one
    aggregation computes their metrics.  Chunks keep the plan small, since
    every chained transform re-analyses the plan built so far."""
    if len(models) > SCORE_CHUNK:
        out = []
        for i in range(0, len(models), SCORE_CHUNK):
            out.extend(_score_all(test, models[i:i + SCORE_CHUNK], metric, label))
        return out
    scored = test
    aggs = []
    for j, m in enumerate(models):
        m = m.copy()
        m.setPredictionCol(f"_pred{j}")
        prob = None
        if hasattr(m, "setProbabilityCol"):
            prob = f"_prob{j}"
            m.setProbabilityCol(prob)
            m.setRawPredictionCol(f"_raw{j}")
        scored = m.transform(scored)
        aggs.append(_metric_agg(metric, label, f"_pred{j}", prob).alias(f"m{j}"))
    row = scored.agg(*aggs).first()
    vals = [float(row[f"m{j}"]) for j in range(len(models))]
    return [math.sqrt(v) for v in vals] if metric == "rmse" else vals


def _penalty_of(est, kind: type) -> tuple[float, float] | None:
    """(regParam, elasticNetParam) when ``est`` is an unstandardised MLlib
    model of this ``kind`` with an intercept, else None."""
    if not isinstance(est, kind):
        return None
    if est.getStandardization() or not est.getFitIntercept() or (est.isSet("weightCol") and est.getWeightCol()):
        return None
    return est.getRegParam(), est.getElasticNetParam()


def grid_search(
    df: DataFrame,
    feature_stages: Sequence,
    make_model: Callable[[dict, dict], Estimator],
    grid: Sequence[dict],
    k: int = 5,
    seed: int = 11,
    metric: str = "rmse",
    label: str = "label",
    strata: Sequence[str] | None = None,
    parallelism: int = 4,
    compact: bool = True,
    penalty: Callable[[dict, dict], tuple[float, float]] | None = None,
) -> GridResult:
    """Cross-validate every grid point on shared folds, then refit the best.

    ``make_model(params, info)`` builds the estimator; ``info`` holds the
    fold's training size ``n`` and the label's population deviation
    ``label_sd`` so penalties can be converted per fold.  Feature stages are
    fitted once per fold and shared by all grid points.

    Least-squares grids (MLlib ``LinearRegression`` without internal
    standardisation, scored by MSE or RMSE) are solved from per-fold
    moments: one aggregation per fold for the whole grid (see
    :mod:`quarry.operators.linear_paths`).  Logistic grids scored by log-loss
    are fitted together, with one aggregation per Newton step (see
    :mod:`quarry.operators.logistic_paths`).  Trees that differ in depth alone
    share one fit (see :mod:`quarry.operators.tree_paths`), and so do forests
    that differ in depth and size (see :mod:`quarry.operators.forests`, which
    grows them).  Other models are fitted with MLlib, concurrently, and all
    grid points of a fold are scored in one pass.  The winner is refitted on
    all rows either way.  ``compact=False`` keeps the input's partitioning;
    forests deal out their rows themselves.
    ``penalty(params, info)`` may give a linear or logistic grid point's
    ``(regParam, elasticNetParam)`` directly, so no estimator object is built
    per grid point and fold.
    """
    spark = df.sparkSession
    probe = make_model(grid[0], {"n": 1, "label_sd": 1.0})
    logistic = _penalty_of(probe, LogisticRegression) is not None and metric == "log_loss"
    forests = isinstance(probe, FORESTS)
    folds = _Folds(df, k, seed, strata, compact or forests, spread=logistic or forests)
    cached: list[DataFrame] = []
    try:
        feat = _run([lambda i=i: fit_stages(feature_stages, folds.train(i)) for i in range(k)], parallelism)
        settings_for = penalty or (lambda p, info: _penalty_of(make_model(p, info), type(probe)))
        if logistic:
            scores = _logistic_grid_scores(folds, feat, settings_for, grid, label, probe.getFeaturesCol(), parallelism)
        elif _penalty_of(probe, LinearRegression) and metric in ("mse", "rmse"):
            scores = _linear_grid_scores(folds, feat, settings_for, grid, metric, label, probe.getFeaturesCol(), parallelism)
        else:
            # Like MLlib's CrossValidator, each fold's featurised training and
            # held-out rows are cached while its grid is fitted.
            train_f = [feat[i].transform(folds.train(i)).persist(StorageLevel.MEMORY_AND_DISK) for i in range(k)]
            test_f = [feat[i].transform(folds.test(i)).persist(StorageLevel.MEMORY_AND_DISK) for i in range(k)]
            cached.extend(train_f + test_f)
            infos = _run([lambda i=i: fold_info(train_f[i], label) for i in range(k)], parallelism)

            if forests:
                per_fold = _forest_grid_scores(train_f, test_f, infos, make_model, grid, metric, parallelism)
            elif isinstance(probe, TREES):
                per_fold = _tree_grid_scores(train_f, test_f, infos, make_model, grid, metric, label, parallelism)
            else:
                def one(p: dict, i: int):
                    return lambda: make_model(p, infos[i]).fit(train_f[i])

                fitted = _run([one(p, i) for i in range(k) for p in grid], parallelism)
                per_fold = [_score_all(test_f[i], fitted[i * len(grid):(i + 1) * len(grid)], metric, label) for i in range(k)]
            scores = [per_fold[i][j] for j in range(len(grid)) for i in range(k)]
    finally:
        for c in cached:
            c.unpersist()
        folds.close()
    table, best, score = _ranked(spark, grid, scores, k, metric)
    feats_all = fit_stages(feature_stages, df)
    train_all = feats_all.transform(df)
    winner = make_model(grid[best], fold_info(train_all, label))
    final = fit_forest(winner, train_all) if forests else winner.fit(train_all)
    return GridResult(table, dict(grid[best]), score, PipelineModel([*feats_all.stages, final]))


def _ranked(spark: SparkSession, grid: Sequence[dict], scores: Sequence[float], k: int, metric: str) -> tuple[DataFrame, int, float]:
    """The grid with its mean scores, deviations and ranks, the best point's place in it and that point's score.

    ``scores`` has ``k`` fold scores of each grid point, one point after another.
    """
    per_point = [scores[j * k:(j + 1) * k] for j in range(len(grid))]
    means = [sum(s) / k for s in per_point]
    sds = [math.sqrt(sum((x - m) ** 2 for x in s) / (k - 1)) if k > 1 else 0.0 for s, m in zip(per_point, means)]
    order = sorted(range(len(grid)), key=lambda j: means[j] if lower_is_better(metric) else -means[j])
    rank = {j: r + 1 for r, j in enumerate(order)}
    names = list(grid[0].keys())
    rows = [tuple(float(grid[j][n]) for n in names) + (means[j], sds[j], rank[j]) for j in range(len(grid))]
    schema = ", ".join(f"`{n}` double" for n in names) + f", mean_{metric} double, sd_{metric} double, rank int"
    return spark.createDataFrame(rows, schema), order[0], means[order[0]]


def linear_grid_search(
    df: DataFrame,
    columns: Sequence[str],
    features_of: Callable[[Moments], tuple[np.ndarray, np.ndarray]],
    grid: Sequence[dict],
    k: int = 5,
    seed: int = 11,
    label: str = "label",
    derive: Transformer | None = None,
) -> tuple[DataFrame, dict]:
    """Cross-validate least-squares penalties by RMSE in one scan of ``df``, for features that are linear in ``columns``.

    The scan sums products of the raw columns per fold.  ``features_of`` turns
    a training set's moments into its feature map ``(a, shift)``, which stands
    for ``a @ (x - shift)``: scaling or principal components that the training
    rows alone define.  Fits and errors then follow from small matrices.
    ``derive`` may add columns that each row's own values define.
    ``grid`` has points of ``regParam`` and ``elasticNetParam``.  Returns the
    ranked grid and its best point.
    """
    folded = assign_folds(df, k, seed, output=FOLD)
    moments = fold_moments(derive.transform(folded) if derive else folded, FOLD, columns, label)
    scores = []
    for i in range(k):
        train = reduce(lambda a, b: a + b, [m for fold, m in moments.items() if fold != i])
        feature_map = features_of(train)
        test = moments[i].mapped(*feature_map) if i in moments else None
        errors = path_errors(train.mapped(*feature_map), test, [(p["regParam"], p["elasticNetParam"]) for p in grid])
        scores.append([math.sqrt(e) for e in errors])
    table, best, _ = _ranked(df.sparkSession, grid, [fold[j] for j in range(len(grid)) for fold in scores], k, "rmse")
    return table, dict(grid[best])


def _linear_grid_scores(folds, feat, settings_for, grid, metric, label, features, parallelism) -> list[float]:
    """Fold scores of a least-squares grid from per-fold moments, folds side by side."""

    def fold(i: int):
        def task() -> list[float]:
            featurized = feat[i].transform(folds.data)
            d = len(featurized.select(features).first()[0])
            moments = fold_moments(featurized, FOLD, features, label, d)
            test = moments.get(i)
            train = reduce(lambda a, b: a + b, [m for f, m in moments.items() if f != i])
            sd = math.sqrt(max(train.syy / train.n - (train.sy / train.n) ** 2, 0.0))
            info = {"n": int(train.n), "label_sd": sd}
            errors = path_errors(train, test, [settings_for(p, info) for p in grid])
            return [math.sqrt(e) for e in errors] if metric == "rmse" else errors
        return task

    per_fold = _run([fold(i) for i in range(folds.k)], parallelism)
    return [fold[j] for j in range(len(grid)) for fold in per_fold]


def _logistic_grid_scores(folds, feat, settings_for, grid, label, features, parallelism) -> list[float]:
    """Held-out log-loss of a logistic grid, all points of a fold fitted together and folds side by side."""

    def fold(i: int):
        def task() -> list[float]:
            train = design(feat[i].transform(folds.train(i)), features, label).persist(StorageLevel.MEMORY_AND_DISK)
            info = {"n": train.count(), "label_sd": 1.0}
            fitted = fit_paths(train, [settings_for(p, info) for p in grid])
            train.unpersist()
            return losses(design(feat[i].transform(folds.test(i)), features, label), fitted).tolist()
        return task

    per_fold = _run([fold(i) for i in range(folds.k)], parallelism)
    return [fold[j] for j in range(len(grid)) for fold in per_fold]


def _alike(grid, make_model, info) -> list[list[tuple[int, int, int]]]:
    """Grid points that differ in depth and number of trees alone, together: each one's place, depth and number of trees."""
    alike: dict[str, list[tuple[int, int, int]]] = {}
    for j, p in enumerate(grid):
        held = {param.name: value for param, value in make_model(p, info).extractParamMap().items()}
        depth, size = held.pop("maxDepth"), held.pop("numTrees", 1)
        alike.setdefault(repr(sorted(held.items())), []).append((j, depth, size))
    return list(alike.values())


def _tree_grid_scores(train, test, infos, make_model, grid, metric, label, parallelism) -> list[list[float]]:
    """Fold scores of tree settings: those that differ in depth alone share one fit per fold."""

    def one(i: int, points: list[tuple[int, int, int]]):
        def task() -> dict[int, float]:
            depths = sorted({depth for _, depth, _ in points})
            largest = make_model(grid[points[0][0]], infos[i]).setMaxDepth(depths[-1])
            found = staged_losses(largest.fit(train[i]), test[i], label, depths, [1], "mse" if metric == "rmse" else metric)[0]
            found = np.sqrt(found) if metric == "rmse" else found
            return {j: float(found[depths.index(depth)]) for j, depth, _ in points}
        return task

    folds = []
    tasks = [[one(i, points) for points in _alike(grid, make_model, infos[i])] for i in range(len(train))]
    found = iter(_run([t for fold in tasks for t in fold], parallelism))
    for fold in tasks:
        scores = {j: x for _ in fold for j, x in next(found).items()}
        folds.append([scores[j] for j in range(len(grid))])
    return folds


def _forest_grid_scores(train, test, infos, make_model, grid, metric, parallelism) -> list[list[float]]:
    """Fold scores of forest settings: those that differ in depth and number of trees alone share one forest per fold."""

    def fold(i: int):
        def task() -> list[float]:
            alike, forests, axes = _alike(grid, make_model, infos[i]), [], []
            for points in alike:
                depths, sizes = (sorted({p[axis] for p in points}) for axis in (1, 2))
                forests.append(make_model(grid[points[0][0]], infos[i]).setMaxDepth(depths[-1]).setNumTrees(sizes[-1]))
                axes.append((depths, sizes))
            most = max(forest.getNumTrees() for forest in forests)
            ready = ForestRows(train[i], make_model(grid[0], infos[i]).setNumTrees(most))
            blocks = ready.held_out(test[i]).persist(StorageLevel.MEMORY_AND_DISK)
            scores = {}
            losses = ready.grid_losses([(forest, *axis) for forest, axis in zip(forests, axes)], blocks, "mse" if metric == "rmse" else metric)
            for points, (depths, sizes), found in zip(alike, axes, losses):
                found = np.sqrt(found) if metric == "rmse" else found
                scores |= {place: float(found[sizes.index(n), depths.index(d)]) for place, d, n in points}
            blocks.unpersist()
            ready.close()
            return [scores[j] for j in range(len(grid))]
        return task

    return _run([fold(i) for i in range(len(train))], min(parallelism, FORESTS_AT_ONCE))


def compare_feature_sets(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence],
    model_for: Callable[[str], Estimator],
    k: int = 5,
    seed: int = 11,
    metric: str = "mse",
    label: str = "label",
    parallelism: int = 4,
) -> DataFrame:
    """Rank candidate feature pipelines by mean cross-validated metric on the
    same folds; ``feature_sets`` maps a name to its feature stages."""
    spark = df.sparkSession
    folds = _Folds(df, k, seed, None)
    try:
        def one(name: str, i: int):
            def task():
                fitted = fit_stages([*feature_sets[name], model_for(name)], folds.train(i))
                return evaluate(fitted.transform(folds.test(i)), metric, label)
            return task

        names = list(feature_sets)
        scores = _run([one(n, i) for n in names for i in range(k)], parallelism)
    finally:
        folds.close()
    means = {n: sum(scores[j * k:(j + 1) * k]) / k for j, n in enumerate(names)}
    order = sorted(names, key=lambda n: means[n] if lower_is_better(metric) else -means[n])
    rows = [(n, means[n], order.index(n) + 1) for n in names]
    return spark.createDataFrame(rows, f"feature_set string, mean_{metric} double, rank int").orderBy("rank")


def compare_logistic_feature_sets(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]], label: str = "label", k: int = 5, seed: int = 11
) -> DataFrame:
    """``feature_set``, its number of ``features`` and its held-out ``log_loss`` over stratified folds, best first.

    Each set of columns feeds an unpenalised logistic model.  All sets are
    fitted in the same Newton steps, with coefficients of 0 for the columns
    that a set lacks, so the number of passes doesn't grow with the sets.
    """
    columns = list(dict.fromkeys(c for members in feature_sets.values() for c in members))
    used = np.array([[c in members for c in columns] for members in feature_sets.values()])
    folds = _Folds(df, k, seed, [label], spread=True)
    found = []
    try:
        for i in range(k):
            scaled = fit_stages([ZScoreScaler(columns, ddof=0), assemble(columns, "features")], folds.train(i))
            train = design(scaled.transform(folds.train(i)), "features", label).persist(StorageLevel.MEMORY_AND_DISK)
            fitted = fit_paths(train, [(0.0, 0.0)] * len(used), used)
            train.unpersist()
            found.append(losses(design(scaled.transform(folds.test(i)), "features", label), fitted))
    finally:
        folds.close()
    rows = [(name, len(members), float(loss)) for (name, members), loss in zip(feature_sets.items(), np.mean(found, axis=0))]
    return df.sparkSession.createDataFrame(rows, "feature_set string, features int, log_loss double").orderBy("log_loss", "feature_set")


def leaderboard(
    spark: SparkSession, test: DataFrame, models: Mapping[str, PipelineModel], label: str = "label",
    metrics: Sequence[str] = ("rmse", "mse", "mae"), sort_by: str | None = None,
) -> DataFrame:
    """Score every fitted model on one held-out table; best first."""
    sort_by = sort_by or metrics[0]
    rows = []
    for name, m in models.items():
        scored = m.transform(test)
        if set(metrics) <= {"rmse", "mse", "mae"}:
            r = regression_metrics(scored, label).first()
        else:
            r = classification_metrics(scored, label).first()
        rows.append((name, *[float(r[x]) for x in metrics]))
    schema = "model string, " + ", ".join(f"{x} double" for x in metrics)
    asc = lower_is_better(sort_by)
    df = spark.createDataFrame(rows, schema)
    return df.orderBy(F.col(sort_by).asc() if asc else F.col(sort_by).desc(), "model")


def best_params_table(spark: SparkSession, result: GridResult, metric: str) -> DataFrame:
    """The winning parameters and their mean score as one row."""
    names = list(result.best)
    row = tuple(float(result.best[n]) for n in names) + (float(result.best_score),)
    schema = ", ".join(f"`{n}` double" for n in names) + f", mean_{metric} double"
    return spark.createDataFrame([row], schema)
