"""Feature engineering on DataFrames and as ``pyspark.ml`` stages.

Learned statistics (means, deviations, components) are computed by one
distributed aggregation and come back to the driver as a few numbers per
column; applying them is a plain projection, so scaling a held-out table
never looks at its own statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import PCA, ElementwiseProduct, PCAModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import qcol, require_columns


def assemble(inputs: Sequence[str], output: str = "features", handle_invalid: str = "keep") -> VectorAssembler:
    """Concatenate scalar and vector columns; with ``keep`` a NULL becomes NaN
    so that one missing input shows up in the prediction instead of dropping
    the row silently."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle_invalid)


def product_name(a: str, b: str) -> str:
    return f"{a}_x_{b}"


def interaction_terms(df: DataFrame, terms: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add named products of chosen column pairs: ``{name: (a, b)}``."""
    for a, b in terms.values():
        require_columns(df, [a, b])
    return df.withColumns({name: qcol(a) * qcol(b) for name, (a, b) in terms.items()})


def pairwise_features(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """The inputs followed by every pairwise product ``a_x_b`` (no squares)."""
    require_columns(df, inputs)
    prods = [(qcol(a) * qcol(b)).alias(product_name(a, b)) for i, a in enumerate(inputs) for b in inputs[i + 1:]]
    return df.select(*[qcol(c) for c in inputs], *prods)


def polynomial_terms(inputs: Sequence[str]) -> list[tuple[str, Column]]:
    """Every degree-2 term of ``inputs`` without a constant, named ``a_sq``
    and ``a_x_b``, in the order a, a_sq, a_x_b, ..., b_sq."""
    terms = []
    for i, a in enumerate(inputs):
        for b in inputs[i:]:
            terms.append((f"{a}_sq" if a == b else product_name(a, b), qcol(a) * qcol(b)))
    return terms


def polynomial_features(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """The inputs followed by all their named degree-2 terms."""
    require_columns(df, inputs)
    return df.select(*[qcol(c) for c in inputs], *[e.alias(n) for n, e in polynomial_terms(inputs)])


def one_hot_slots(value: Column, categories: int, drop_last: bool = True) -> Column:
    """Indicator array indexed by the raw integer value (0..categories-1).

    Like MLlib's ``OneHotEncoder`` on a raw index but with a fixed width, so
    the encoding does not depend on which values a table happens to hold.
    With ``drop_last`` the last category is the all-zeros base.  Values
    outside the range give all zeros.
    """
    width = categories - 1 if drop_last else categories
    return F.array(*[F.when(value == F.lit(i), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(width)])


class ZScoreScaler(Estimator):
    """Centre and divide by the standard deviation learned at fit time.

    ``ddof=0`` uses the population deviation, ``ddof=1`` the sample one.
    Deviations are taken over each column's non-NULL values; NULL inputs
    stay NULL.  ``zero_sd`` decides the output for a constant column:
    ``'zero'`` (0) or ``'null'``.  Columns are replaced in place unless
    ``suffix`` is given.
    """

    def __init__(self, inputs: Sequence[str], ddof: int = 0, zero_sd: str = "zero", suffix: str = ""):
        super().__init__()
        self.inputs, self.ddof, self.zero_sd, self.suffix = list(inputs), ddof, zero_sd, suffix

    def _fit(self, dataset: DataFrame) -> "ZScoreModel":
        sd = F.stddev_pop if self.ddof == 0 else F.stddev_samp
        aggs = []
        for i, c in enumerate(self.inputs):
            aggs += [F.avg(qcol(c)).alias(f"m{i}"), sd(qcol(c)).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        means = [row[f"m{i}"] for i in range(len(self.inputs))]
        sds = [row[f"s{i}"] for i in range(len(self.inputs))]
        return ZScoreModel(self.inputs, means, sds, self.zero_sd, self.suffix)


class ZScoreModel(Model):
    """Learned means and deviations, applied as one projection."""

    def __init__(self, inputs, means, sds, zero_sd: str = "zero", suffix: str = ""):
        super().__init__()
        self.inputs, self.means, self.sds, self.zero_sd, self.suffix = list(inputs), list(means), list(sds), zero_sd, suffix

    def expression(self, i: int) -> Column:
        x, m, s = qcol(self.inputs[i]).cast("double"), self.means[i], self.sds[i]
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0)) if self.zero_sd == "zero" else F.lit(None).cast("double")
        return (x - F.lit(float(m))) / F.lit(float(s))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c + self.suffix: self.expression(i) for i, c in enumerate(self.inputs)})

    def statistics(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.inputs, [float(m) if m is not None else None for m in self.means],
                        [float(s) if s is not None else None for s in self.sds]))
        return spark.createDataFrame(rows, "column string, mean double, sd double")


def standardize(df: DataFrame, inputs: Sequence[str], ddof: int = 1, zero_sd: str = "zero") -> DataFrame:
    """Centre each input and divide by its deviation over this same table."""
    return ZScoreScaler(inputs, ddof, zero_sd).fit(df).transform(df)


def oriented_pca(df: DataFrame, input_col: str, output_col: str, k: int) -> PipelineModel:
    """Fit MLlib ``PCA`` and fix each component's sign so that its
    largest-magnitude loading is positive (PCA signs are otherwise arbitrary).

    Returns a two-stage model: the PCA projection and an elementwise sign
    flip, both JVM stages that can be saved and applied to streams.
    """
    raw = f"{output_col}__raw"
    model = PCA(k=k, inputCol=input_col, outputCol=raw).fit(df)
    pc = model.pc.toArray()
    signs = [1.0 if pc[int(np.argmax(np.abs(pc[:, j]))), j] >= 0 else -1.0 for j in range(k)]
    flip = ElementwiseProduct(scalingVec=Vectors.dense(signs), inputCol=raw, outputCol=output_col)
    return PipelineModel([model, flip])


def pca_table(spark: SparkSession, pca: PipelineModel, input_names: Sequence[str]) -> DataFrame:
    """Variance share and unit loadings per component of an oriented PCA."""
    model = next(s for s in pca.stages if isinstance(s, PCAModel))
    flip = next(s for s in pca.stages if isinstance(s, ElementwiseProduct))
    pc = model.pc.toArray() * np.asarray(flip.getScalingVec().toArray())[None, :]
    shares = model.explainedVariance.toArray()
    rows = [
        tuple([j + 1, float(shares[j])] + [float(v) for v in pc[:, j]]) for j in range(pc.shape[1])
    ]
    schema = "component int, variance_share double, " + ", ".join(f"`{n}` double" for n in input_names)
    return spark.createDataFrame(rows, schema)


def fit_stages(stages: Sequence, df: DataFrame) -> PipelineModel:
    """Fit stages in order (like ``Pipeline.fit``) and return one flat
    ``PipelineModel``; nested pipeline models are spliced in, so the result
    holds only savable JVM stages when the inputs do."""
    fitted: list[Transformer] = []
    current = df
    for stage in stages:
        if callable(stage) and not isinstance(stage, (Estimator, Transformer)):
            model = stage(current)
        elif isinstance(stage, Estimator):
            model = stage.fit(current)
        else:
            model = stage
        parts = model.stages if isinstance(model, PipelineModel) else [model]
        for p in parts:
            current = p.transform(current)
            fitted.append(p)
    return PipelineModel(fitted)
