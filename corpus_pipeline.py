"""Clean a table of documents for training and encode what is left.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
tables, and works on everything that the stage before it kept.  All but the
last return the columns of ``docs``.

A document without text goes through all stages.  Documents are told apart by
``doc_id``: rows that share one stay or go together, and rows without one are
never taken for a copy or a benchmark passage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_hits
from quarry.llm.lines import drop_boilerplate
from quarry.llm.near_duplicates import near_duplicate_classes
from quarry.llm.pieces import Vocabulary, encode_pieces
from quarry.llm.toxicity import toxicity_score, train_toxicity
from quarry.session import path_exists, publish, scratch_path
from quarry.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    weights = train_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity_score(spark, weights, F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that a source repeats on many of its pages."""
    kept = drop_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    extra = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark item."""
    hits = benchmark_hits(docs, read_table(spark, root, "benchmark"))
    return docs.join(hits.where(F.size("spans") > 0).select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn every text into piece ids."""
    return encode_pieces(docs, Vocabulary.load()).select("doc_id", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result before the next stage reads it.

    The results stay in the folder ``out``, one folder per stage.  Called again
    with the same ``out``, a run that was cut off goes on after the last stage
    that it finished.
    """
    out = out or scratch_path(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        if not path_exists(spark, path):
            staged = f"{out}/unfinished/{uuid.uuid4().hex}"
            stage(spark, docs, root).write.parquet(staged)
            publish(spark, staged, path)
        docs = spark.read.parquet(path)
    return docs
