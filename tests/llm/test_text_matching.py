"""Near duplicates, decontamination, toxicity and piece encoding."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.decontamination import benchmark_hits, contamination_report
from quarry.llm.near_duplicates import SIMILARITY, alignment, labelled_shingles, near_duplicate_classes, shingle_bitmap
from quarry.llm.pieces import MARK, Vocabulary, decode_pieces, encode_pieces
from quarry.llm import pieces, toxicity
from quarry.llm.toxicity import toxicity_score, train_toxicity
from quarry.llm.words import Words

SCHEMA = "doc_id long, text string, class_id string, id long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(5000)) for _ in range(n))


def test_words_match_the_pattern():
    texts = ["", None, "A-b c_d\x00e 9x", "Ünder ÄB c—d", "end", "…", "ÀÉ" * 50 + " z"]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = Words(text)
        assert words.spelled(0, len(words)) == [w.encode() for w in pattern.findall(lower)]
        assert len(set(words.codes.tolist())) == len(set(pattern.findall(lower)))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5), (8, 7)], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in [8, *range(200, 260)]}}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, None, "", "", "one two", "one two", "one two three", "!!"]
    for size in (8, 60, 300):
        base = sentence(rng, size).split()
        for edits in (0, 1, 1, 2, 3, 6, 12, 25):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    passage = sentence(rng, 40)
    texts += [f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}" for _ in range(12)]
    texts += ["again and again and again and again and again " * 50] * 3 + [sentence(rng, 20_000)]
    shingles = [labelled_shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if a is not None and (a == texts[j] or (len(shingles[i]) and alignment(shingles[i], shingles[j]) >= SIMILARITY)):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {i: find(i) for i in range(len(texts))}


def test_short_texts_with_one_more_word_are_linked(spark):
    rng = random.Random(5)
    texts = []
    for i in range(600):
        words = sentence(rng, 8 + i % 30).split()
        texts += [" ".join(words), " ".join([*words, "more"])]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_bitmaps_never_overstate_differences():
    rng = random.Random(5)
    words = [f"w{rng.randrange(400)}" for _ in range(900)]
    for edits in (0, 1, 20, 300):
        other = list(words)
        for at in rng.sample(range(len(words)), edits):
            other[at] = "new"
        a, b = " ".join(words), " ".join(other)
        lacking = sum(int(n).bit_count() for n in (shingle_bitmap(a) & ~shingle_bitmap(b)).view(np.uint64))
        assert lacking <= len(np.setdiff1d(labelled_shingles(a), labelled_shingles(b)))
        assert (lacking > 0) == (edits > 0)
    assert not shingle_bitmap(None).any()


def test_near_duplicates_of_empty_and_repeated_rows(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f"])
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    assert near_duplicate_classes(docs.union(docs)).count() == 4
    assert near_duplicate_classes(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == 2


def test_decontamination_matches_plain_python(spark):
    rng = random.Random(5)
    items = [("q2", sentence(rng, 30)), ("q10", sentence(rng, 12)), ("short", "Left alone"), ("q3", None), ("q4", ""), (None, "nobody knows")]
    items += [items[0], ("q11", items[0][1].upper())]
    cut = items[0][1].split()
    texts = [None, "", "left, ALONE left", "nobody knows", sentence(rng, 5000), " ".join(cut[:9]), "x " + "-".join(cut[4:15]) + " y"]
    texts += [f"{sentence(rng, 50)} {items[0][1]} {sentence(rng, 5)} {items[1][1]}"]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = [pattern.findall((t or "").lower()) for t in texts]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in contamination_report(benchmark_hits(documents(spark, texts), benchmark)).collect()}
    for number, words in enumerate(split):
        hit, names = set(), set()
        for name, text in items:
            own = pattern.findall((text or "").lower())
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= {name} - {None}
        r = got[number]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(names), bool(hit))
    empty = benchmark_hits(documents(spark, texts), benchmark.limit(0))
    assert contamination_report(empty).where("contaminated OR n_hit > 0").count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    texts, labels = [], []
    for _ in range(900):
        # Made-up insults stand for toxic words.
        toxic = rng.random() < 0.3
        text = rng.choices(words, k=rng.randrange(5, 80)) + rng.choices(["blorp", "snarg"], k=2) * toxic
        rng.shuffle(text)
        texts.append(" ".join(text))
        labels.append(int(toxic))
    docs = documents(spark, [*texts, None, ""])
    known = spark.createDataFrame([(i, t) for i, t in enumerate(labels) if i % 5] + [(0, None), (None, 1)], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity_score(spark, train_toxicity(docs, known), F.col("text")).alias("score")).collect()
    held_out = [(r.score >= 0.5) == labels[r.doc_id] for r in scored if r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean(held_out) > 0.97
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 902
    assert not train_toxicity(docs, known.limit(0)).any()


def test_toxicity_weights_do_not_follow_the_files(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_ROWS", 40)
    rng = random.Random(5)
    docs = documents(spark, [" ".join(rng.choices("abcdefgh", k=20)) for _ in range(200)])
    known = docs.select("doc_id", F.col("text").startswith("a").cast("int").alias("toxic"))
    few, many = (train_toxicity(docs.repartition(n), known.repartition(n)) for n in (3, 7))
    assert few.any() and np.allclose(few, many, atol=1e-12)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_pieces_equal_the_library_and_decode(spark, vocabulary):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    texts = ["", " ", "  two  blanks ", "line\nbreak\ttab", "漢字 ‱ \U0001f600", "</s> <unk> <0x0A>", "aaaaaaaaaaaa" * 20, "é" * 5000]
    texts += ["".join(rng.choices("etaoin shrdlu.,THE", k=rng.randrange(60))) for _ in range(400)]
    texts += [sentence(rng, 3000)]
    encoded = decode_pieces(encode_pieces(documents(spark, [*texts, None]), vocabulary), vocabulary)
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(texts):
        assert rows[i].piece_ids == model.encode(text)
        assert rows[i].decoded == text and rows[i].restored
    assert rows[len(texts)].piece_ids is None and rows[len(texts)].decoded is None


def test_long_words_are_forgotten_in_time(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_LETTERS", 10_000)
    encoder, rng = pieces.Encoder(vocabulary), random.Random(4)
    again = "".join(rng.choices("漢字仮名交", k=400))
    first = encoder([again])
    for _ in range(100):
        encoder(["".join(rng.choices("漢字仮名交", k=400))])
        assert sum(map(len, [*encoder._ids, *encoder._older])) <= 11_000
    assert encoder([again]) == first


def test_highest_score_wins_in_unigram_models():
    rng = random.Random(2)
    pieces = {MARK: -3.0, "a": -2.0, "b": -2.5} | {"".join(rng.choices("ab", k=rng.randrange(2, 5))): -rng.uniform(2, 7) for _ in range(12)}
    small = Vocabulary({p: (i, s) for i, (p, s) in enumerate(pieces.items())}, {}, 99, merges=False)

    def best(word):
        if not word:
            return 0.0
        return max(pieces[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in pieces)

    words = sorted({MARK + "".join(rng.choices("ab", k=rng.randrange(1, 11))) for _ in range(60)})
    for word, parts in small.encoder.segment(words):
        assert "".join(parts) == word
        assert sum(pieces[p] for p in parts) == pytest.approx(best(word))
    assert np.frombuffer(small.encoder(["c"])[0], np.int32).tolist() == [0, 99]
