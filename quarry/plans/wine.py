"""Wine studies over ``wine_red`` and ``wine_white``: stacking with a colour
tag, profiles, feature terms, a stratified split, and tuned regression
(alcohol) and classification (colour) models.

Measures are scaled with population z-scores learned on training rows only.
Penalties written in the usual textbook forms (ridge and elastic-net
``alpha``, logistic ``C``) are converted to MLlib's parameters per training
fold (see :mod:`quarry.operators.models`).
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.distributions import scatter_bins
from quarry.operators.features import ZScoreScaler, assemble, fit_stages, pairwise_features
from quarry.operators.metrics import classification_metrics, regression_metrics
from quarry.operators.models import (
    coefficient_table,
    elastic_net_params,
    forest_classifier,
    forest_regressor,
    lasso_params,
    linear_model,
    logistic_model,
    logistic_params,
    ridge_params,
    tree_classifier,
    tree_regressor,
)
from quarry.operators.sampling import stratified_split
from quarry.operators.selection import GridResult, compare_feature_sets, compare_logistic_feature_sets, grid_search, leaderboard, param_grid
from quarry.operators.summaries import column_moments
from quarry.session import scratch_path
from quarry.sources.files import read_csv
from quarry.sources.tables import table_path

MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
    "total_sulfur_dioxide", "density", "pH", "sulphates", "alcohol",
]
COLUMNS = MEASURES + ["quality"]
REGRESSORS = [m for m in MEASURES if m != "alcohol"]
# One schema shared by both colour files.
WINE_SCHEMA = T.StructType([T.StructField(m, T.DoubleType()) for m in MEASURES] + [T.StructField("quality", T.LongType())])
RED, WHITE = 1, 0
SPLIT_SEED = 41
TEST_SHARE = 0.2
# Penalty grids of the wine studies.
RIDGE_ALPHAS = [0.1, 0.5, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 10.0]
EN_L1_RATIOS = [0.1, 0.2, 0.3, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99, 1.0]
EN_ALPHAS_PER_RATIO = 50
LOGISTIC_CS = 100
LOGISTIC_EN_RATIOS = [0.1, 0.2, 0.3, 0.6, 0.9, 0.95, 0.99, 1.0]
TREE_DEPTHS = list(range(2, 15))
CLASS_TREE_DEPTHS = list(range(2, 10))
TREE_LEAVES = [3, 5, 10, 50, 100]
FOREST_FEATURES = [1, 2, 3, 4, 5]
CLASS_FOREST_FEATURES = [1, 2, 3, 4]
FOREST_DEPTHS = [3, 4, 6, 13, 15]
FOREST_LEAVES = [3, 5, 10, 50]
FOREST_TREES = 100
# Split points that a forest tries for each measure.
FOREST_BINS = 256


def read_wines(spark: SparkSession, red: str, white: str, fmt: str = "parquet", sep: str = ";") -> DataFrame:
    """Both colour files read with one shared schema and stacked by column
    name, ``type`` = 1 for red and 0 for white.  ``fmt='csv'`` reads
    header text files separated by ``sep``."""
    def load(path: str) -> DataFrame:
        if fmt == "csv":
            return read_csv(spark, path, schema=WINE_SCHEMA, sep=sep)
        return spark.read.schema(WINE_SCHEMA).parquet(path)

    tagged = [load(red).withColumn("type", F.lit(RED)), load(white).withColumn("type", F.lit(WHITE))]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def stacked(spark: SparkSession, root: str, complete: bool = True) -> DataFrame:
    """Stacked wines; with ``complete`` rows with a NULL measure are dropped."""
    df = read_wines(spark, table_path(root, "wine_red"), table_path(root, "wine_white"))
    return df.na.drop(subset=COLUMNS) if complete else df


def wine_stack_tagged(spark: SparkSession, root: str) -> DataFrame:
    return stacked(spark, root)


STACK_TAGGED_SQL = (
    f"SELECT *, 1 AS type FROM wine_red WHERE {' AND '.join(c + ' IS NOT NULL' for c in COLUMNS)} UNION ALL "
    f"SELECT *, 0 AS type FROM wine_white WHERE {' AND '.join(c + ' IS NOT NULL' for c in COLUMNS)}"
)


def wine_zscore_columns(spark: SparkSession, root: str) -> DataFrame:
    """Population z-scores of the eleven measures over the stacked table
    (NULLs kept); quality and type unchanged."""
    df = stacked(spark, root, complete=False)
    return ZScoreScaler(MEASURES, ddof=0).fit(df).transform(df)


ZSCORE_COLUMNS_SQL = (
    "WITH s AS (SELECT *, 1 AS type FROM wine_red UNION ALL SELECT *, 0 AS type FROM wine_white), "
    "m AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MEASURES) + " FROM s) "
    "SELECT " + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in MEASURES) + ", quality, type FROM s, m"
)


def wine_column_moments(spark: SparkSession, root: str) -> DataFrame:
    white = spark.read.schema(WINE_SCHEMA).parquet(table_path(root, "wine_white"))
    return column_moments(white, COLUMNS)


COLUMN_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg({c}) AS mean, stddev_pop({c}) AS sd_pop FROM wine_white" for c in COLUMNS
)

PAIRWISE_INPUTS = ["alcohol", "density", "residual_sugar"]


def wine_pairwise_features(spark: SparkSession, root: str) -> DataFrame:
    white = spark.read.schema(WINE_SCHEMA).parquet(table_path(root, "wine_white"))
    return pairwise_features(white, PAIRWISE_INPUTS)


PAIRWISE_FEATURES_SQL = """
SELECT alcohol, density, residual_sugar, alcohol * density AS alcohol_x_density,
       alcohol * residual_sugar AS alcohol_x_residual_sugar, density * residual_sugar AS density_x_residual_sugar
FROM wine_white
"""


def red_wine_scatter_cells(spark: SparkSession, root: str) -> DataFrame:
    red = spark.read.schema(WINE_SCHEMA).parquet(table_path(root, "wine_red"))
    return scatter_bins(red, "alcohol", "volatile_acidity", 0.5, 0.1, ["quality"])


SCATTER_CELLS_SQL = """
SELECT quality, CAST(floor(alcohol / 0.5) AS BIGINT) AS x_cell, CAST(floor(volatile_acidity / 0.1) AS BIGINT) AS y_cell,
       count(*) AS count
FROM wine_red WHERE alcohol IS NOT NULL AND volatile_acidity IS NOT NULL GROUP BY ALL
"""


def wine_stratified_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    return stratified_split(stacked(spark, root), ["type"], TEST_SHARE, seed)


def train_test(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    split = wine_stratified_split(spark, root, seed)
    return (split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "test").drop("split"))


def kept_train_test(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """``train_test`` for studies, which read it again and again: it takes a sort to make, so it is kept until they release it."""
    train, test = train_test(spark, root, seed)
    return train.persist(StorageLevel.MEMORY_AND_DISK), test.persist(StorageLevel.MEMORY_AND_DISK)


def alcohol_stages(features: list[str] | None = None) -> list:
    """Population z-scores of the given inputs (default: the ten other
    measures and ``type``); ``type`` stays 0/1.  Assembled in order."""
    cols = list(features) if features is not None else REGRESSORS + ["type"]
    scaled = [f for f in cols if f != "type"]
    return [ZScoreScaler(scaled, ddof=0), assemble(cols, "features")]


def colour_stages() -> list:
    return [ZScoreScaler(MEASURES, ddof=0), assemble(MEASURES, "features")]


def wine_ridge_path(spark: SparkSession, root: str) -> DataFrame:
    """Ridge fits of alcohol for nine penalties (sum-of-squares form)."""
    rows = stacked(spark, root)
    names = REGRESSORS + ["type"]
    feats = fit_stages(alcohol_stages(), rows)
    data = feats.transform(rows).select("features", "alcohol").cache()
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("alcohol").alias("s")).first()
    tables = []
    for alpha in RIDGE_ALPHAS:
        reg, enp = ridge_params(alpha, stats["n"], stats["s"])
        m = linear_model(reg, enp, label="alcohol").fit(data)
        tables.append(coefficient_table(spark, m, names, {"alpha": float(alpha)}))
    data.unpersist()
    return reduce(DataFrame.unionByName, tables).select("alpha", "term", "coefficient")


def _colour_fit(spark: SparkSession, root: str, c: float | None):
    rows = stacked(spark, root)
    feats = fit_stages(colour_stages(), rows)
    data = feats.transform(rows)
    n = data.count()
    reg, enp = logistic_params(c, n) if c is not None else (0.0, 0.0)
    model = logistic_model(reg, enp, label="type").fit(data)
    return model, data


def wine_type_logistic_l2(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic model of colour at C = 1 on population z-scores."""
    model, _ = _colour_fit(spark, root, 1.0)
    return coefficient_table(spark, model, MEASURES)


def wine_type_fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Log-loss and accuracy of the L2 colour model on its own rows."""
    model, data = _colour_fit(spark, root, 1.0)
    return classification_metrics(model.transform(data), "type")


def wine_type_logistic_unpenalised(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised logistic model of colour: coefficients, plus its log-loss
    and accuracy on the held-out split."""
    train, test = train_test(spark, root, 42)
    fitted = fit_stages([*colour_stages(), logistic_model(0.0, 0.0, label="type")], train)
    coefs = coefficient_table(spark, fitted.stages[-1], MEASURES)
    m = classification_metrics(fitted.transform(test), "type").first()
    return coefs.withColumn("test_log_loss", F.lit(float(m["log_loss"]))).withColumn("test_accuracy", F.lit(float(m["accuracy"])))


def log_grid(lo: float, hi: float, num: int) -> list[float]:
    """``num`` values log-uniformly from ``lo`` to ``hi`` inclusive."""
    return [float(v) for v in np.logspace(math.log10(lo), math.log10(hi), num)]


def alcohol_alpha_path(train: DataFrame, ratio: float, num: int) -> list[float]:
    """Automatic elastic-net penalties for one L1 ratio: from the smallest
    alpha that zeroes every coefficient down by a factor of 1,000.  The
    start is ``max_j |cov_pop(x_j, y)| / ratio`` over the scaled training
    features, from one aggregation."""
    scaled = ZScoreScaler(REGRESSORS, ddof=0).fit(train).transform(train)
    row = scaled.agg(*[F.covar_pop(F.col(c), F.col("alcohol")).alias(c) for c in REGRESSORS + ["type"]]).first()
    top = max(abs(row[c] or 0.0) for c in REGRESSORS + ["type"]) / ratio
    return log_grid(top * 1e-3, top, num)


def _grid_table(result, extra_cols: dict | None = None) -> DataFrame:
    t = result.table
    for k, v in (extra_cols or {}).items():
        t = t.withColumn(k, F.lit(v))
    return t.orderBy("rank")


def wine_alcohol_elastic_net_cv(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Elastic net for alcohol tuned by 5-fold CV (mean squared error) over
    ten L1 ratios with fifty automatic penalties each, on the training split.
    One row per (alpha, l1_ratio) with its mean CV error and rank, plus the
    refitted winner's held-out RMSE."""
    train, test = train_test(spark, root)
    grid = [{"alpha": a, "l1_ratio": r} for r in EN_L1_RATIOS for a in alcohol_alpha_path(train, r, EN_ALPHAS_PER_RATIO)]
    result = grid_search(
        train, alcohol_stages(),
        lambda p, info: linear_model(*elastic_net_params(p["alpha"], p["l1_ratio"], info["label_sd"]), label="alcohol"),
        grid, k=5, seed=10, metric="mse", label="alcohol", parallelism=parallelism,
        penalty=lambda p, info: elastic_net_params(p["alpha"], p["l1_ratio"], info["label_sd"]),
    )
    test_rmse = leaderboard(spark, test, {"best": result.model}, "alcohol").first()["rmse"]
    return _grid_table(result, {"best_test_rmse": float(test_rmse)})


def _colour_search(spark, root, grid, make, parallelism, penalty=None):
    train, test = train_test(spark, root, 42)
    result = grid_search(train, colour_stages(), make, grid, k=5, seed=7, metric="log_loss",
                         label="type", strata=["type"], parallelism=parallelism, penalty=penalty)
    m = classification_metrics(result.model.transform(test), "type").first()
    return _grid_table(result, {"best_test_log_loss": float(m["log_loss"]), "best_test_accuracy": float(m["accuracy"])})


def colour_grid(ratios: list[float]) -> list[dict]:
    """Logistic penalties: 100 values of C from 1e-4 to 1e4 for every L1 ratio."""
    return param_grid(C=log_grid(1e-4, 1e4, LOGISTIC_CS), l1_ratio=ratios)


def colour_penalty(p: dict, info: dict) -> tuple[float, float]:
    return logistic_params(p["C"], info["n"], p["l1_ratio"])


def colour_logistic(p: dict, info: dict):
    return logistic_model(*colour_penalty(p, info), label="type")


def wine_type_logistic_l1_cv(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """L1 colour classifier tuned on log-loss over 100 values of C (1e-4 to
    1e4) with 5 stratified folds; grid table with held-out scores."""
    return _colour_search(spark, root, colour_grid([1.0]), colour_logistic, parallelism, penalty=colour_penalty).drop("l1_ratio")


def wine_type_logistic_elastic_net_cv(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Elastic-net colour classifier tuned on log-loss over 100 values of C
    and eight L1 ratios with 5 stratified folds."""
    return _colour_search(spark, root, colour_grid(LOGISTIC_EN_RATIOS), colour_logistic, parallelism, penalty=colour_penalty)


def wine_alcohol_tree(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Regression tree for alcohol tuned over depths 2-14 and five leaf
    sizes by 5-fold CV, scored on the held-out split."""
    train, test = train_test(spark, root)
    grid = param_grid(maxDepth=TREE_DEPTHS, minInstancesPerNode=TREE_LEAVES)
    result = grid_search(
        train, alcohol_stages(),
        lambda p, info: tree_regressor(int(p["maxDepth"]), int(p["minInstancesPerNode"]), label="alcohol"),
        grid, k=5, seed=10, metric="mse", label="alcohol", parallelism=parallelism,
    )
    test_rmse = leaderboard(spark, test, {"best": result.model}, "alcohol").first()["rmse"]
    return _grid_table(result, {"best_test_rmse": float(test_rmse)})


def wine_type_tree(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Gini classification tree for colour over depths 2-9 and five leaf sizes."""
    grid = param_grid(maxDepth=CLASS_TREE_DEPTHS, minInstancesPerNode=TREE_LEAVES)
    return _colour_search(
        spark, root, grid,
        lambda p, info: tree_classifier(int(p["maxDepth"]), int(p["minInstancesPerNode"]), label="type"), parallelism,
    )


COLOUR_FOREST_GRID = param_grid(features=CLASS_FOREST_FEATURES, maxDepth=FOREST_DEPTHS, minInstancesPerNode=FOREST_LEAVES)


def colour_forest(p: dict, info: dict):
    """A forest of 100 trees for one grid point."""
    return forest_classifier(FOREST_TREES, int(p["maxDepth"]), int(p["minInstancesPerNode"]), str(int(p["features"])), label="type")


def wine_type_forest(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Random forest for colour over features per split, depth and leaf size."""
    return _colour_search(spark, root, COLOUR_FOREST_GRID, colour_forest, parallelism)


def alcohol_forest(p: dict, info: dict):
    """A forest of 100 trees for one grid point."""
    forest = forest_regressor(FOREST_TREES, int(p["maxDepth"]), int(p["minInstancesPerNode"]), str(int(p["features"])), label="alcohol")
    return forest.setMaxBins(FOREST_BINS)


def tuned_alcohol_forest(train: DataFrame, parallelism: int = 8) -> GridResult:
    """All 100 forest settings for alcohol by 5-fold mean squared error, and the best one fitted to all of ``train``."""
    grid = param_grid(features=FOREST_FEATURES, maxDepth=FOREST_DEPTHS, minInstancesPerNode=FOREST_LEAVES)
    features = [assemble([*REGRESSORS, "type"], "features")]  # trees need no scaling
    return grid_search(train, features, alcohol_forest, grid, k=5, seed=10, metric="mse", label="alcohol", parallelism=parallelism)


def wine_alcohol_forest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forest settings for alcohol, ranked by cross-validated error.

    The best forest stays in the folder ``out``, as ``model``, beside a table
    ``test_errors`` with its errors on the held-out split.
    """
    train, test = train_test(spark, root)
    result = tuned_alcohol_forest(train)
    out = out or scratch_path(spark, "alcohol_forest")
    result.model.write().save(f"{out}/model")
    regression_metrics(result.model.transform(test), "alcohol").write.parquet(f"{out}/test_errors")
    settings = {"features": "features_per_split", "maxDepth": "max_depth", "minInstancesPerNode": "min_leaf"}
    ranked = result.table.select(*[F.col(c).cast("int").alias(name) for c, name in settings.items()], F.col("mean_mse").alias("cv_mse"))
    return ranked.orderBy("cv_mse", *settings.values())


def feature_terms() -> dict[str, dict[str, tuple[str, str]]]:
    """Candidate sets by the terms they add to the plain measures: none, all squares, all pairwise products, or both."""
    squares = {f"{m}_squared": (m, m) for m in REGRESSORS}
    products = {f"{a}_x_{b}": (a, b) for a, b in combinations(REGRESSORS, 2)}
    return {"measures": {}, "squares": squares, "products": products, "squares_and_products": squares | products}


def wine_feature_set_comparison(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Rank candidate feature lists for alcohol (with products and squares
    built from raw measures, then population-scaled inside each fold)
    by 5-fold cross-validated mean squared error of least squares."""
    train, _ = train_test(spark, root)
    candidates = feature_terms()
    train = train.withColumns({n: F.col(a) * F.col(b) for n, (a, b) in candidates["squares_and_products"].items()})
    sets = {name: alcohol_stages([*REGRESSORS, "type", *terms]) for name, terms in candidates.items()}
    return compare_feature_sets(train, sets, lambda _: linear_model(label="alcohol"), k=5, seed=10,
                                metric="mse", label="alcohol", parallelism=parallelism)


# Measures whose products, or products and squares, join them in a set of features for the colour.
PRODUCT_MEASURES = ["residual_sugar", "alcohol", "density", "pH"]
SQUARE_MEASURES = ["residual_sugar", "density", "pH", "fixed_acidity", "volatile_acidity", "citric_acid"]


def wine_type_feature_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Rank four sets of features for colour by the cross-validated log-loss of unpenalised logistic models."""
    train, _ = train_test(spark, root)
    products = {f"{a}_x_{b}": (a, b) for a, b in combinations(PRODUCT_MEASURES, 2)}
    squares = {f"{a}_x_{b}": (a, b) for a, b in combinations_with_replacement(SQUARE_MEASURES, 2)}
    # The same product has one name in both sets, whichever factor comes first.
    named = {frozenset(pair): name for name, pair in (squares | products).items()}
    sets = {
        "all": COLUMNS,
        "pairwise": PRODUCT_MEASURES + [named[frozenset(pair)] for pair in products.values()],
        "squared": SQUARE_MEASURES + [named[frozenset(pair)] for pair in squares.values()],
        "salts": ["chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide"],
    }
    terms = {name: F.col(min(pair)) * F.col(max(pair)) for pair, name in named.items()}
    return compare_logistic_feature_sets(train.withColumns(terms), sets, "type", seed=7)


# Compact penalty grids of the six-model study of alcohol, which tunes every model.
STUDY_ALPHAS = 12
STUDY_EN_RATIOS = [0.1, 0.5, 0.9, 1.0]


def wine_alcohol_regression_study(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Split, scale and tune six regressors of alcohol (least squares,
    lasso, ridge, elastic net, tree, forest) by 5-fold CV on the training
    split, then compare them on the held-out split, best RMSE first."""
    train, test = kept_train_test(spark, root)
    st = alcohol_stages()
    lab = "alcohol"

    def tune(grid, make):
        return grid_search(train, st, make, grid, k=5, seed=10, metric="mse", label=lab, parallelism=parallelism).model

    lasso_grid = [{"alpha": a} for a in alcohol_alpha_path(train, 1.0, STUDY_ALPHAS)]
    en_grid = [{"alpha": a, "l1_ratio": r} for r in STUDY_EN_RATIOS for a in alcohol_alpha_path(train, r, STUDY_ALPHAS)]
    models = {
        "least_squares": fit_stages([*st, linear_model(label=lab)], train),
        "lasso": tune(lasso_grid, lambda p, i: linear_model(*lasso_params(p["alpha"]), label=lab)),
        "ridge": tune([{"alpha": a} for a in RIDGE_ALPHAS],
                      lambda p, i: linear_model(*ridge_params(p["alpha"], i["n"], i["label_sd"]), label=lab)),
        "elastic_net": tune(en_grid, lambda p, i: linear_model(*elastic_net_params(p["alpha"], p["l1_ratio"], i["label_sd"]), label=lab)),
        "tree": tune(param_grid(maxDepth=TREE_DEPTHS, minInstancesPerNode=TREE_LEAVES),
                     lambda p, i: tree_regressor(int(p["maxDepth"]), int(p["minInstancesPerNode"]), label=lab)),
        "forest": tuned_alcohol_forest(train, parallelism).model,
    }
    board = leaderboard(spark, test, models, lab)
    train.unpersist()
    test.unpersist()
    return board


def wine_type_classification_study(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Tune six colour classifiers (unpenalised, L1, L2 and elastic-net
    logistic, tree, forest) on log-loss with stratified folds and compare
    them on the held-out split by log-loss and accuracy."""
    train, test = kept_train_test(spark, root, 42)
    st = colour_stages()
    lab = "type"

    def tune(grid, make, penalty=None):
        return grid_search(train, st, make, grid, k=5, seed=7, metric="log_loss", label=lab, strata=[lab],
                           parallelism=parallelism, penalty=penalty).model

    models = {
        "logistic": fit_stages([*st, logistic_model(label=lab)], train),
        "logistic_l1": tune(colour_grid([1.0]), colour_logistic, penalty=colour_penalty),
        "logistic_l2": tune(colour_grid([0.0]), colour_logistic, penalty=colour_penalty),
        "logistic_elastic_net": tune(colour_grid(LOGISTIC_EN_RATIOS), colour_logistic, penalty=colour_penalty),
        "tree": tune(param_grid(maxDepth=CLASS_TREE_DEPTHS, minInstancesPerNode=TREE_LEAVES),
                     lambda p, i: tree_classifier(int(p["maxDepth"]), int(p["minInstancesPerNode"]), label=lab)),
        "forest": tune(COLOUR_FOREST_GRID, colour_forest),
    }
    board = leaderboard(spark, test, models, lab, metrics=("log_loss", "accuracy"))
    train.unpersist()
    test.unpersist()
    return board
