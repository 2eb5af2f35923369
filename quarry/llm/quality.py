"""Document quality from a classifier and from the site's own record."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import qcol
from quarry.llm.expressions import let, spaced_words
from quarry.llm.posteriors import add_level
from quarry.session import ensure_checkpoint_dir


def text_features(text: Column) -> dict[str, Column]:
    """Shares of capitals, digits and marks, word lengths and variety of a text."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))

    def share(chars: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, chars, ""))) / n

    return {
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": share("0123456789"),
        "bars": share("|<>{}[]\\"),
        "symbols": share("#*$%&@^~_=+"),
        "stress": share("!?"),
        "stops": share(".,;:"),
        "blanks": share(" \n\t"),
        "length": F.log1p(F.length(text)),
        "variety": let(spaced_words(text), lambda w: F.size(F.array_distinct(w)) / F.greatest(F.size(w), F.lit(1))),
    }


def _log_odds(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(rate / (1 - rate))


def document_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """``id_col``, ``evidence``, ``site_rate``, ``quality`` and ``kept`` for every document.

    ``evidence`` is a logistic classifier's probability that the text is good,
    learnt from all labelled documents.  A path of a host expects the mean
    evidence of its documents; few documents count little, and the path's rate
    shrinks to the host's and the host's to the global rate, as far as groups
    of that level resemble each other.  ``quality`` adds what the site says
    beyond the global rate to the document's own evidence, in log-odds; the
    document's own share is left out of its site's rate.  ``kept`` is
    ``quality >= 0.5``.

    NULL texts count as empty.  NULL hosts and paths form groups of their own.
    Without labels of both kinds, all evidence is 0.5 and everything stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = text_features(qcol(text_col))
    measured = docs.select(
        qcol(id_col).alias("id"), qcol(host_col).alias("host"), qcol(path_col).alias("path"), *[c.alias(k) for k, c in features.items()]
    ).checkpoint()
    known = labels.select(qcol(id_col).alias("id"), qcol(label_col).cast("double").alias("label")).dropna()
    labelled = VectorAssembler(inputCols=list(features), outputCol="features").transform(measured.join(known, "id"))
    evidence = F.lit(0.5)
    if labelled.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(labelled.select("features", "label"))
        total = F.lit(float(model.intercept))
        for name, weight in zip(features, model.coefficients, strict=True):
            total = total + F.col(name) * float(weight)
        evidence = 1 / (1 + F.exp(-total))
    scored = measured.select("id", "host", "path", evidence.alias("evidence")).checkpoint()

    sites = scored.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count("*").cast("double").alias("total")).checkpoint()
    seen = sites.agg(F.sum("good").alias("good"), F.sum("total").alias("total")).first()
    overall = ((seen.good or 0.0) + 1) / ((seen.total or 0.0) + 2)
    rates = sites.withColumn("overall", F.lit(overall))
    rates = add_level(rates, ["host"], "overall", "host_rate")
    rates = add_level(rates, ["host", "path"], "host_rate", "path_rate").select(
        F.col("host").alias("site_host"), F.col("path").alias("site_path"), "path_rate", "path_rate_weight"
    )
    weight = F.col("path_rate_weight")
    site = (F.col("path_rate") * weight - F.col("evidence")) / (weight - 1)
    quality = 1 / (1 + F.exp(-(_log_odds(F.col("evidence")) + _log_odds(F.col("site_rate")) - _log_odds(F.lit(overall)))))
    return (
        scored.join(rates, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")))
        .select("id", "evidence", site.alias("site_rate"))
        .select(F.col("id").alias(id_col), "evidence", "site_rate", quality.alias("quality"), (quality >= 0.5).alias("kept"))
    )
