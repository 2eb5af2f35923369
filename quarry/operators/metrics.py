"""Model evaluation as aggregations over scored rows."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import qcol

EPS = 1e-15


def residuals(df: DataFrame, label: str = "label", prediction: str = "prediction", output: str = "residuals") -> DataFrame:
    """Add ``label - prediction``."""
    return df.withColumn(output, qcol(label) - qcol(prediction))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n``, ``mse``, ``rmse`` and ``mae`` over rows with both values."""
    err = qcol(label).cast("double") - qcol(prediction).cast("double")
    kept = df.where(err.isNotNull())
    one = kept.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
    return one.select("n", "mse", F.sqrt("mse").alias("rmse"), "mae")


def positive_probability(probability: str = "probability", index: int = 1) -> Column:
    """Probability of class ``index`` from an MLlib probability vector."""
    return vector_to_array(qcol(probability))[index]


def classification_metrics(
    df: DataFrame, label: str = "label", p_positive: Column | None = None, threshold: float = 0.5
) -> DataFrame:
    """``n``, ``log_loss`` (probabilities clipped to [1e-15, 1 - 1e-15]) and
    ``accuracy`` (positive when p > threshold) for a binary label."""
    p = p_positive if p_positive is not None else positive_probability()
    pc = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    y = qcol(label).cast("double")
    loss = -(y * F.ln(pc) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - pc))
    hit = ((p > F.lit(threshold)).cast("double") == y).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"), F.avg(hit).alias("accuracy"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.agg(F.avg((qcol(label).cast("double") == qcol(prediction).cast("double")).cast("double")).alias("accuracy"))
