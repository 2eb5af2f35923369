"""Source mixing: targets against plain Python, rates against the conditions that make them best."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import _tilts, mix_sources

SCHEMA = "doc_id long, text string, source string, size int"


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = {s for s in names if not sizes[s]}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and left * weight[s] > most * sizes[s] * rest}
        if not over:
            return {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        full |= over


def made_up(seed, groups):
    draw = random.Random(seed)
    rows = [(" \t".join(["wörd"] * min(int(draw.lognormvariate(4, 1.2)), 5000)), s) for s, n in groups.items() for _ in range(n)]
    rows += [("one two three\n", "a")] * 500 + [(None, "a"), ("", "only empty"), ("  \n", None)]
    return [(i, text, source, 7) for i, (text, source) in enumerate(rows)]


@pytest.mark.parametrize("seed, groups", [(1, {"a": 900, "b": 300, "c": 20, "É": 200, "é": 5, "￮": 90, "\U0001f600": 60, None: 150}), (2, {"b": 40})])
def test_sources_come_near_their_targets(spark, seed, groups):
    rows = made_up(seed, groups)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in mix_sources(docs.repartition(7)).collect()}
    assert len(got) == len(rows)
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text, _, _ in rows]
    sizes, taken = defaultdict(int), defaultdict(int)
    for (i, _, source, _), n in zip(rows, words):
        sizes[source] += n
        taken[source] += got[i].taken
        assert got[i].size == n and got[i].taken == n * got[i].copies and 0 <= got[i].copies <= 3
    targets = plain_targets(sizes)
    for i, _, source, _ in rows:
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(targets[source])
    smallest = {s: min(n for n, r in zip(words, rows) if r[2] == s and n or 10**9) for s in sizes if sizes[s]}
    for s in smallest:
        assert abs(taken[s] - targets[s]) <= max(0.001 * targets[s], smallest[s])
    again = {r.doc_id: r for r in mix_sources(docs.coalesce(1).orderBy(F.desc("doc_id"))).collect()}
    assert again == got


def test_rates_depart_least_from_one(spark):
    # Two documents' rates can change without changing their words; at the best rates no such change lowers the entropy.
    sizes, counts, target = np.array([1, 10, 200, 3000]), np.array([500, 80, 9, 2]), 6000.0
    rows = [(1, int(s), int(n), target, int(sizes @ counts), float(sizes @ counts / counts.sum())) for s, n in zip(sizes, counts)]
    cells = spark.createDataFrame(rows, "number long, size long, n long, target double, source_size long, mean double")
    tilt = _tilts(cells, 3).first().tilt
    rate = np.minimum(3, np.exp(tilt * sizes / rows[0][5]))
    assert rate @ (sizes * counts) == pytest.approx(target, rel=1e-5)
    free = rate < 3
    slopes = np.log(rate[free]) / sizes[free]
    assert slopes == pytest.approx(slopes[0])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, " ", "a", 1)], SCHEMA)
    assert [(r.size, r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0.0, 0)] * 2
    assert mix_sources(docs.limit(0)).count() == 0
