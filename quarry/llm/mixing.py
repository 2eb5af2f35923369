"""Mix sources to target weights by entropy balancing.

Every source gets a share of all words.  Of all rates at which its documents
could be taken to fill that share, the chosen ones depart least from taking
each document once, in relative entropy.  They have the form exp(tilt * size),
with one tilt per source that solves a convex problem by Newton's method.
Rates are then rounded into whole copies.

A rate follows from a document's source and size alone, so all steps work on
the number of documents per source and size.  A source of W words has at most
sqrt(2 * W) sizes, and every Newton step is one aggregation over them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import qcol
from quarry.operators.ranking import hash_rank, null_safe_join, ordinal_rank
from quarry.session import ensure_checkpoint_dir

#: Shares of a source's target by which its rates and its whole copies may miss it.
RATE_ERROR, COPY_ERROR = 1e-6, 1e-3


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """``source``, its ``number``, its ``source_size`` and its ``target``, from the ``source`` and ``size`` of documents.

    Sources in the order of their names, NULL last, take the ``weights`` in
    turn.  No target is above ``most`` times the source's size; what is left
    over goes to the other sources by their weights.
    """
    ranked = ordinal_rank(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source", output="number").checkpoint()
    n, named = ranked.agg(F.count("*"), F.count("source")).first()
    number = F.when(F.col("source").isNull(), F.lit(n)).otherwise(F.col("number") - (n - named)).cast("bigint")
    sources = ranked.withColumn("number", number).withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights)))
    level, limit = 0.0, most * F.col("source_size")
    while True:  # the level rises while it lifts further sources above their limits
        over = limit < level * F.col("weight")
        row = sources.agg(F.sum("source_size"), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        words, full, open_weight = (x or 0 for x in row)
        if not open_weight or (higher := (words - full) / open_weight) <= level:
            break
        level = higher
    return sources.select("source", "number", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def _tilts(cells: DataFrame, most: int) -> DataFrame:
    """The ``tilt`` of every source ``number``, from its ``cells`` of ``n`` documents of one ``size``.

    Newton's steps stay between bounds that close in on the solution.
    """
    x = F.col("size") / F.col("mean")
    state = cells.groupBy("number").agg(
        (F.ln(F.least(F.lit(1.0), F.first("target") / F.first("source_size"))) / F.min(x)).alias("low"),
        (math.log(most) / F.min(x)).alias("high"),
        F.lit(0.0).alias("tilt"),
        F.lit(False).alias("done"),
    ).checkpoint()
    while not state.where("NOT done").isEmpty():
        rate = F.exp(F.least(F.col("tilt") * x, F.lit(math.log(most))))
        words = F.col("n") * F.col("size") * rate
        step = cells.join(state.where("NOT done"), "number").groupBy("number").agg(
            (F.sum(words) - F.first("target")).alias("excess"),
            F.sum(F.when(rate < most, words * x)).alias("slope"),
            *[F.first(c).alias(c) for c in ("target", "low", "high", "tilt")],
        )
        bounded = step.withColumns({
            "low": F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high")),
            "next": F.col("tilt") - F.try_divide("excess", "slope"),
        })
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        middle = (F.col("low") + F.col("high")) / 2
        done = (F.abs("excess") <= RATE_ERROR * F.col("target")) | (middle <= F.col("low")) | (middle >= F.col("high"))
        tilt = F.when(done, F.col("tilt")).when(inside, F.col("next")).otherwise(middle)
        state = bounded.select("number", "low", "high", tilt.alias("tilt"), done.alias("done")).union(state.where("done")).checkpoint()
    return state.select("number", "tilt")


def _whole_copies(cells: DataFrame, most: int) -> DataFrame:
    """``cells`` with the whole number ``copies`` of documents to take from each, in place of ``rate``.

    Rounding the running sum of copies, from the largest size down, misses a
    target by half of the largest document at most.  Then the largest size that
    fits into what is missing, or into what is too much, gives or takes copies,
    until every source is near its target or no size fits.
    """
    so_far = Window.partitionBy("number").orderBy(F.desc("size"))
    running = F.round(F.sum(F.col("n") * F.col("rate")).over(so_far))
    cells = cells.withColumn("running", running.cast("bigint"))
    copies = F.col("running") - F.lag("running", 1, 0).over(so_far)
    cells = cells.withColumn("copies", F.least(copies, most * F.col("n"))).drop("running", "rate").checkpoint()
    while True:
        missing = cells.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
        room = F.when(F.col("missing") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.abs("missing") > COPY_ERROR * F.col("target")) & (room > 0) & (F.col("size") <= F.abs("missing"))
        change = F.signum("missing") * F.least(room, F.floor(F.abs("missing") / F.col("size")))
        chosen = cells.join(missing, "number").where(fits).groupBy("number").agg(F.max(F.struct("size", change.cast("bigint").alias("change"))).alias("at"))
        chosen = chosen.select("number", "at.size", "at.change").checkpoint()
        if chosen.isEmpty():
            return cells
        changed = F.col("copies") + F.coalesce("change", F.lit(0))
        cells = cells.join(chosen, ["number", "size"], "left").withColumn("copies", changed).drop("change").checkpoint()


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``id_col``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` of every document.

    Sizes count words, which are runs of characters other than blanks, tabs and
    line breaks.  ``target`` is the source's (see :func:`source_targets`), and
    ``taken`` are the words that the mix takes from the document, in 0 to
    ``most`` whole copies.  Which documents of one source and size get one copy
    more follows from a hash of their ids, so reruns agree.

    NULL texts have no words, and documents without words are taken once.  A
    NULL source is a source of its own; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(qcol(text_col), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")
    sized = docs.select(qcol(id_col).alias("id"), qcol(source_col).cast("string").alias("source"), size.alias("size")).checkpoint()
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = source_targets(counts.select("source", (F.col("size") * F.col("n")).alias("size")), weights, most).checkpoint()

    cells = null_safe_join(counts.where("size > 0"), sources, ["source"])
    cells = cells.withColumn("mean", F.sum(F.col("size") * F.col("n")).over(Window.partitionBy("number")) / F.sum("n").over(Window.partitionBy("number"))).checkpoint()
    tilt = F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(math.log(most)))
    rate = F.when(F.col("target") >= most * F.col("source_size"), F.lit(float(most))).otherwise(F.exp(tilt))
    rated = cells.join(_tilts(cells, most), "number").select("number", "size", "n", "target", rate.alias("rate"))
    dealt = _whole_copies(rated, most).select("number", "size", "n", F.col("copies").alias("cell_copies"))

    placed = null_safe_join(sized, sources, ["source"]).withColumn("hash", F.xxhash64("id"))
    ranked = hash_rank(placed, "hash", ["number", "size"]).join(dealt, ["number", "size"], "left")
    more = (F.col("position") <= F.col("cell_copies") % F.col("n")).cast("bigint")
    copies = F.coalesce(F.floor(F.col("cell_copies") / F.col("n")) + more, F.lit(1))
    return ranked.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
