"""Source divergence against plain Python with whole integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import divergence
from quarry.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
A_TO_Z = {i: i + 32 for i in range(65, 91)}


def plain_divergence(rows, least, top=10):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(A_TO_Z))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        total = sum(groups.values(), Counter())

        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        of, q = {s: shares(c) for s, c in groups.items()}, shares(total)
        for s, p in of.items():
            pairs = [(-sum(gap(p[t], r[t]) for t in kept), o.encode(), o) for o, r in of.items() if o != s]
            terms = [(-gap(p[t], q[t]), t.encode(), t) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items)]
    return sorted(out)


def made_up(seed, n, sources):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ab", "zé", "￮", "\U0001f600", "q") for b in "abcdefghij"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(n)]
    return [(t, draw.choice(["en", "dé"]), f"s{draw.randrange(sources)}") for t in texts]


ODD = [
    (None, None, None),
    ("", "en", ""),
    ("12 34 -- !", "en", "no terms"),
    ("alone", "xx", "one"),
    ("Same same\x00SAME " * 3000, "en", "s1"),
]


@pytest.mark.parametrize("tile, slice_terms", [(256, 4096), (3, 7)])
def test_matches_plain_integers(spark, monkeypatch, tile, slice_terms):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(divergence, "SLICE_TERMS", slice_terms)
    rows = [*made_up(1, 300, 8), *ODD]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("code", F.lit(1))
    assert sorted(map(tuple, source_divergence(docs.repartition(5), min_documents=3).collect())) == plain_divergence(rows, 3)


def test_terms_that_share_a_digest_are_told_apart(spark):
    rows = made_up(2, 120, 3)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    found = source_divergence(docs, min_documents=5, digest=lambda term: F.xxhash64(term) % 8)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 5)


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 5)
    text = "One two, three2four-- fünf"
    assert sum(divergence._pieces(text), []) == [t.encode() for t in TERM.findall(text.translate(A_TO_Z))]


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
