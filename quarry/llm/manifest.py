"""Merkle manifest of a dataset: one digest for all rows and a proof for each.

The rows of every group are the leaves of a hash tree, and the groups' roots
are the leaves of the tree above them.  Runs of ``fanout`` neighbours are
hashed into one node until a single node is left.

A task builds the subtree over one block of leaves.  The blocks then exchange
the roots of their subtrees like a butterfly network: in every round, each
joins the ``fanout`` blocks that stand at the same place of neighbouring
subtrees, learns their digests and hashes the common ancestor by itself.
After the last round every block knows the path from its own root to the top,
so nothing has to be sent back down the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import qcol
from quarry.operators.ranking import ordinal_rank
from quarry.session import ensure_checkpoint_dir

#: Stands for the proven digest in a step of a proof.
OWN = "*"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from the bottom up and from left to right."""
    return F.translate(F.array_join(proof, ""), OWN, "")


def block_steps(leaves: list[str], fanout: int, levels: int) -> tuple[str, list[list[str]]]:
    """The root of a block after ``levels`` levels, and for every level each node's step of a proof."""
    steps, nodes = [], leaves
    for _ in range(levels):
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append(["".join([*run[:i], OWN, *run[i + 1 :]]) for run in runs for i in range(len(run))])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], steps


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``block``, the tree's ``root`` and the ``path`` from each block to it.

    ``blocks`` has the root ``node`` of every block, numbered from 0 in each
    tree.  Trees are filled up to a power of ``fanout`` with empty blocks,
    which pass digests on.
    """
    sizes = blocks.groupBy("tree").agg((F.max("block") + 1).alias("blocks"))
    most = sizes.agg(F.max("blocks")).first()[0] or 0
    rounds = next(r for r in range(64) if fanout**r >= most)
    full = F.lit(1).cast("bigint")
    for r in range(rounds):
        full = F.when(F.col("blocks") > fanout**r, F.lit(fanout ** (r + 1))).otherwise(full)
    empty = sizes.where(F.col("blocks") < full).select("tree", F.explode(F.sequence("blocks", full - 1)).alias("block"), F.lit(None).cast("string").alias("node"))
    held = blocks.select("tree", "block", "node").union(empty).join(sizes, "tree").withColumn("path", F.array().cast("array<string>"))
    for r in range(rounds):
        width = fanout**r
        place = F.floor(F.col("block") / width) % fanout
        across = Window.partitionBy("tree", (F.col("block") - place * width).alias("first"))
        held = held.withColumn("place", place).withColumn("run", F.array_sort(F.collect_list(F.struct("place", "node")).over(across)))
        known = F.filter("run", lambda n: n["node"].isNotNull())
        ancestor = F.when(F.size(known) > 0, F.sha2(F.array_join(F.transform(known, lambda n: n["node"]), ""), 256))
        step = F.array_join(F.transform("run", lambda n: F.when(n["place"] == F.col("place"), F.lit(OWN)).otherwise(n["node"])), "")
        held = held.select(
            "tree",
            "block",
            "blocks",
            F.when(F.col("blocks") > width, ancestor).otherwise(F.col("node")).alias("node"),
            F.when(F.col("blocks") > width, F.array_append("path", step)).otherwise(F.col("path")).alias("path"),
        )
    return held.where(F.col("block") < F.col("blocks")).select("tree", "block", F.col("node").alias("root"), "path")


def _leaves(docs: DataFrame, fields: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    group = qcol(group_col).cast("string")
    return docs.select(
        qcol(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),  # NULL sorts before all texts
        record_digest(*[qcol(f) for f in fields]).alias("leaf"),
    )


def _proven(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``leaves`` with the columns ``subroot``, ``root`` and ``proof`` in place of ``tree``."""
    ensure_checkpoint_dir(leaves.sparkSession)
    size = fanout**block_levels
    at = F.col("position") - 1
    placed = (
        ordinal_rank(leaves.checkpoint(), "id", ["tree"])
        .withColumns({"block": F.floor(at / size), "place": at % size})
        .drop("position")
        .checkpoint()
    )

    def subtree(block: pa.Table) -> tuple[str, list[list[str]]]:
        # Only the first block of a tree can be its only one, and then it is as high as its leaves need.
        alone = block["block"][0].as_py() == 0
        levels = next(k for k in range(block_levels + 1) if fanout**k >= len(block)) if alone else block_levels
        return block_steps(block["leaf"].to_pylist(), fanout, levels)

    def block_root(block: pa.Table) -> pa.Table:
        node, _ = subtree(block.sort_by("place"))
        return block.select(["tree", "block"]).slice(0, 1).append_column("node", pa.array([node]))

    roots = placed.groupBy("tree", "block").applyInArrow(block_root, "tree string, block bigint, node string")
    groups = _exchange(roots.checkpoint(), fanout).checkpoint()
    subroots = groups.where("block = 0").select(F.col("tree").alias("group"), F.col("root").alias("node"))
    numbered = ordinal_rank(subroots, "group").select(F.lit("").alias("tree"), (F.col("position") - 1).alias("block"), "group", "node").checkpoint()
    top = _exchange(numbered, fanout).select("block", F.col("root").alias("top"), F.col("path").alias("above"))
    above = numbered.join(top, "block").select(F.col("group").alias("tree"), "top", "above")
    paths = groups.join(above, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "above").alias("path"))

    kept = [c for c in placed.columns if c not in ("tree", "block", "place")]

    def prove(block: pa.Table, path: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        _, steps = subtree(block)
        subroot, root, to_top = (path[c][0].as_py() for c in ("subroot", "root", "path"))
        proofs = [[*(step[i // fanout**k] for k, step in enumerate(steps)), *to_top] for i in range(len(block))]
        found = {"subroot": [subroot] * len(block), "root": [root] * len(block), "proof": pa.array(proofs, pa.list_(pa.string()))}
        return pa.table({c: block[c] for c in kept} | found)

    schema = T.StructType([*placed.select(*kept).schema, *T.StructType.fromDDL("subroot string, root string, proof array<string>")])
    return placed.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(prove, schema)


def dataset_manifest(
    docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "lang", fanout: int = 2, block_levels: int = 10
) -> DataFrame:
    """``id_col``, the row's digest ``leaf``, its group's ``subroot``, the ``root`` of all rows and the ``proof`` of each row.

    Leaves hold ``fields`` and stand in the order of ``id_col`` in their group;
    groups stand in the order of ``group_col``, NULL first.  A step of a proof
    is a run of digests with ``*`` in place of the one that it proves.  A
    group's only row is its root, and so is the root of a single group.

    Rows that repeat an id are all leaves, in an order that follows from their
    digests.  NULL fields and empty ones have different digests.  The manifest
    of an empty table is empty.
    """
    return _proven(_leaves(docs, fields, id_col, group_col), fanout, block_levels).withColumnRenamed("id", id_col)


def check_copy(
    docs: DataFrame,
    copy: DataFrame,
    fields: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    fanout: int = 2,
    block_levels: int = 10,
) -> DataFrame:
    """The manifest of ``docs`` with the root that each row of ``copy`` leads to, and whether that is the real one.

    Adds ``folded_root`` and ``verified`` to :func:`dataset_manifest`.  Rows
    that the copy lacks have a NULL root and fail.  If rows of the copy repeat
    an id, the one with the smallest digest is compared.
    """
    received = copy.select(qcol(id_col).alias("copied"), record_digest(*[qcol(f) for f in fields]).alias("digest"))
    received = received.groupBy("copied").agg(F.min("digest").alias("received"))
    both = _leaves(docs, fields, id_col, group_col).join(received, F.col("id").eqNullSafe(F.col("copied")), "left").drop("copied")
    folded = folded_root(F.col("received"), F.col("proof"))
    return (
        _proven(both, fanout, block_levels)
        .select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", folded.alias("folded_root"))
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    )
