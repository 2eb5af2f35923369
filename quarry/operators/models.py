"""MLlib model builders, penalty conversions and model read-outs.

Fitting is always MLlib's: least squares and penalised regressions use the
normal-equation solver (one distributed pass builds the small Gram matrix;
the solve is local to it), logistic models and trees use MLlib's own
distributed optimisers.  Features are scaled explicitly beforehand and
``standardization`` is off, so the penalty applies to the coefficients the
caller sees.

Penalty conversions.  MLlib's linear regression minimises
``1/(2n) SSE + lam * (a |w|_1 + (1 - a)/2 |w|^2 / s)`` where ``s`` is the
label's population standard deviation (the solver scales the label by it).
The helpers below map the usual textbook parameterisations onto
``(regParam, elasticNetParam)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import qcol

TOL = 1e-12


def lasso_params(alpha: float) -> tuple[float, float]:
    """``1/(2n) SSE + alpha |w|_1``."""
    return float(alpha), 1.0


def ridge_params(alpha: float, n: int, label_sd: float) -> tuple[float, float]:
    """``SSE + alpha |w|^2`` (sum form): regParam = alpha * s / n."""
    return float(alpha) * label_sd / n, 0.0


def elastic_net_params(alpha: float, l1_ratio: float, label_sd: float) -> tuple[float, float]:
    """``1/(2n) SSE + alpha r |w|_1 + alpha (1 - r)/2 |w|^2``."""
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * label_sd
    if reg == 0:
        return 0.0, 0.0
    return float(reg), float(alpha * l1_ratio / reg)


def logistic_params(c: float, n: int, l1_ratio: float = 0.0) -> tuple[float, float]:
    """Summed log-loss ``+ (1/C) * (r |w|_1 + (1 - r)/2 |w|^2)``:
    regParam = 1 / (C n), elasticNetParam = r."""
    return 1.0 / (float(c) * n), float(l1_ratio)


def label_moments(df: DataFrame, label: str) -> tuple[int, float]:
    """Row count and population deviation of the label (two numbers)."""
    row = df.agg(F.count(qcol(label)).alias("n"), F.stddev_pop(qcol(label)).alias("s")).first()
    return int(row["n"]), float(row["s"] or 0.0)


def linear_model(reg: float = 0.0, enp: float = 0.0, features: str = "features", label: str = "label") -> LinearRegression:
    """Least squares, optionally penalised (see the conversions above)."""
    return LinearRegression(
        featuresCol=features, labelCol=label, regParam=float(reg), elasticNetParam=float(enp),
        standardization=False, solver="normal", fitIntercept=True, maxIter=1000, tol=TOL,
    )


def logistic_model(reg: float = 0.0, enp: float = 0.0, features: str = "features", label: str = "label") -> LogisticRegression:
    """Binary logistic regression with an unpenalised intercept."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, family="binomial", regParam=float(reg), elasticNetParam=float(enp),
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10,
    )


def tree_regressor(depth: int, min_leaf: int, features: str = "features", label: str = "label", seed: int = 7):
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed)


def forest_regressor(trees: int, depth: int, min_leaf: int = 1, subset: str = "onethird",
                     features: str = "features", label: str = "label", seed: int = 7):
    return RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
                                 minInstancesPerNode=min_leaf, featureSubsetStrategy=subset, seed=seed)


def tree_classifier(depth: int, min_leaf: int, features: str = "features", label: str = "label", seed: int = 7):
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=depth,
                                  minInstancesPerNode=min_leaf, impurity="gini", seed=seed)


def forest_classifier(trees: int, depth: int, min_leaf: int = 1, subset: str = "sqrt",
                      features: str = "features", label: str = "label", seed: int = 7):
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
                                  minInstancesPerNode=min_leaf, featureSubsetStrategy=subset, seed=seed)


def coefficient_table(spark: SparkSession, model, names: Sequence[str], extra: dict | None = None) -> DataFrame:
    """``(term, coefficient)`` rows: the intercept, then one row per feature
    name.  ``extra`` adds constant columns (for example a penalty value)."""
    coefs = model.coefficients.toArray()
    if len(coefs) != len(names):
        raise ValueError(f"{len(coefs)} coefficients for {len(names)} names")
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    df = spark.createDataFrame(rows, "term string, coefficient double")
    for k, v in (extra or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df


def importance_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Impurity importances by feature name, largest first (they sum to 1)."""
    imp = model.featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.col("importance").desc(), "feature")
