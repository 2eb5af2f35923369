"""Jobs over the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet`` per
table, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.archive import read_archive, write_archive
from quarry.llm.decontamination import benchmark_hits, contamination_report
from quarry.llm.divergence import source_divergence
from quarry.llm.licenses import license_notices
from quarry.llm.lines import drop_boilerplate
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicate_classes
from quarry.llm.pieces import Vocabulary, encode_pieces
from quarry.llm.quality import document_quality
from quarry.llm.rules import adaptive_quality
from quarry.llm.toxicity import toxicity_score, train_toxicity
from quarry.llm.url_filter import judge_urls, url_host, url_path
from quarry.session import scratch_path
from quarry.sources import read_table

#: Addresses that the crawl always takes or never takes.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text and from its source and language section."""
    return document_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document's notices name, with the best containment and the first place of each."""
    found = license_notices(read_table(spark, root, "documents")).withColumn("license", F.substring_index("license", " ", 1))
    return found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page, by rule or by its host's record.

    A page's address ends in the id of the document that it shows, whose
    quality label is the page's outcome.
    """
    pages = read_table(spark, root, "pages")
    shown = pages.select(
        url_host(F.col("url")).alias("host"), F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("bigint").alias("doc_id")
    )
    outcomes = shown.join(read_table(spark, root, "labels"), "doc_id").select("host", F.col("quality").alias("good"))
    return judge_urls(pages, outcomes, URL_RULES)


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    return encode_pieces(read_table(spark, root, "documents"), Vocabulary.load()).withColumn("n_pieces", F.size("piece_ids"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_boilerplate(read_table(spark, root, "documents")).select("doc_id", "source", "text")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = train_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(spark, weights, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back and report its records."""
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, root, "pages"), path)
    return read_archive(spark, path).select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it is usual for its language and source."""
    return adaptive_quality(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's wording departs from its language and from the language's other sources."""
    return source_divergence(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often every document goes into a mix that gives sources the weights 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, root, "documents"))
