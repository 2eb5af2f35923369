"""The corpus pipeline: what each stage does, odd rows, and going on after a stop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.pieces import Vocabulary, decode_pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
BANNER = "subscribe to our letter for more offers like this one and never miss any of them again"


def words(rng, n):
    return " ".join(f"{rng.choice('bcdfg')}{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean, toxic (with invented insults), copies, banners, benchmark passages and odd rows."""
    rng = random.Random(8)
    question = words(rng, 25)
    texts = {i: words(rng, 60) for i in range(400)}
    toxic = [i for i in texts if i % 4 == 1]
    for i in toxic:
        texts[i] = f"blorp {texts[i]} you snarg blorp"
    for i in (0, 2, 4, 6, 8, 10, 12):
        texts[i] += f"\n{BANNER}"
    texts[1000], texts[1002] = texts[20], texts[22] + " end"
    texts[1004] = f"{words(rng, 20)} {question} {words(rng, 20)}"
    texts |= {1006: None, 1008: ""}
    rows = [(i, t, "en", "site", None if t is None else len(t)) for i, t in texts.items()]
    rows += [(None, words(rng, 30), None, None, None), (1010, words(rng, 30), None, "site", 7), (1010, words(rng, 30), "en", None, 7)]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts if i < 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q", question), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_take_effect_and_keep_clean_documents(spark, tables, tmp_path, monkeypatch):
    out = str(tmp_path / "run")
    encoded = corpus_pipeline.run(spark, tables, out)
    kept = {r.doc_id: r.decoded for r in decode_pieces(encoded, Vocabulary.load()).collect()}
    clean = {i for i in range(400) if i % 4 != 1} | {1006, 1008, 1010, None}
    assert set(kept) == clean and encoded.count() == len(clean) + 1
    assert kept[1006] is None and kept[1008] == ""
    assert not any(BANNER in (t or "") for t in kept.values())

    stages = sorted(p.name for p in (tmp_path / "run").iterdir() if p.name != "unfinished")
    assert [s.split("-", 1)[1].replace("-", " ") for s in stages] == [name for name, _ in corpus_pipeline.STAGES]
    for stage in stages[:-1]:
        held = spark.read.parquet(f"{out}/{stage}")
        assert held.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    cut = spark.read.parquet(f"{out}/{stages[1]}")
    assert cut.where("doc_id < 13 AND n_chars != length(text)").isEmpty()


def test_a_stopped_run_goes_on(spark, tables, tmp_path, monkeypatch):
    calls = []

    def stage(name, fails=()):
        def apply(spark, docs, root):
            calls.append(name)
            if name in fails:
                raise RuntimeError("stopped")
            return docs.withColumn(name, F.lit(1))

        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", ["b"])])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    assert corpus_pipeline.run(spark, tables, str(tmp_path)).columns[-3:] == ["a", "b", "c"]
    assert calls == ["a", "b", "b", "c"]


def test_empty_tables_pass_through_every_stage(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables)
        assert result.count() == 0
    assert "piece_ids" in result.columns
