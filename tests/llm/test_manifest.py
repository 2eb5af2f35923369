"""The dataset manifest against a tree that plain Python builds level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import check_copy, dataset_manifest, folded_root, siblings

FIELDS = ["doc_id", "text", "lang"]


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def climb(nodes, fanout):
    """The root over some digests, and for each of them its siblings from the bottom up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for start in runs:
            for k in range(start, min(start + fanout, len(nodes))):
                for i in members[k]:
                    paths[i] += nodes[start:k] + nodes[k + 1 : start + fanout]
        members = [sum(members[s : s + fanout], []) for s in runs]
        nodes = [digest(nodes[s : s + fanout]) for s in runs]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf(r) for r in groups[g]], fanout) for g in langs]
    root, tops = climb([t[0] for t in trees], fanout)
    return sorted(
        (leaf(row), subroot, root, "".join([*path, *top]))
        for g, (subroot, paths), top in zip(langs, trees, tops)
        for row, path in zip(groups[g], paths)
    )


# Rows made up for the test: a large group, single rows, NULLs and text of several bytes a letter.
ROWS = [
    *((i * 7 % 101 + 2**60, f"text {i}", "en") for i in range(101)),
    *((i, "ü" * i, "dé") for i in range(1, 6)),
    (3, None, None),
    (4, "", None),
    (9, "alone", ""),
    (None, "no id", "zz"),
    (-5, "a:b", "zz"),
]


@pytest.mark.parametrize("fanout, levels", [(2, 2), (2, 10), (3, 1), (5, 2)])
def test_manifest_matches_a_plain_tree(spark, fanout, levels):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumns({"leaf": F.lit(1), "tree": F.lit("x")})
    rows = dataset_manifest(docs.repartition(5), FIELDS, fanout=fanout, block_levels=levels)
    got = rows.select("leaf", "subroot", "root", siblings(F.col("proof")), folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(ROWS, fanout)
    assert all(r.folded == r.root for r in got)


def test_changed_and_missing_rows_of_a_copy_fail(spark):
    rows = [*(r for r in ROWS if r[2] is not None), ROWS[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    copy = docs.where("doc_id IS NULL OR doc_id != 5").withColumn("text", F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text")))
    checked = check_copy(docs, copy, FIELDS, block_levels=3)
    assert checked.count() == len(rows)
    assert {(r.doc_id, r.folded_root is None) for r in checked.where("NOT verified").collect()} == {(4, False), (5, True)}


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "only", "en")], "doc_id long, text string, lang string")
    row = dataset_manifest(docs, FIELDS).first()
    assert row.leaf == row.subroot == row.root == leaf((1, "only", "en")) and row.proof == []
    assert dataset_manifest(docs.limit(0), FIELDS).count() == 0
