"""How far the wording of each source departs from its language and from other sources.

Terms travel as 64-bit digests.  One pass over the texts writes a table with a
row per term, language and task; its columns of counts are all that later steps
read from it.  The column of spelled terms is read for frequent digests alone,
and its smallest and largest text per digest tell whether two terms share one,
in which case they get digests of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import qcol
from quarry.operators.ranking import ordinal_rank
from quarry.session import ensure_checkpoint_dir, scratch_path

#: Counts per term and source that a task holds before it writes them out (about 200 MB).
HELD_TERMS = 1_000_000
#: Kept terms that every task may receive (about 50 MB); more of them are joined through a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bytes of one text that are split at once.
PIECE = 1 << 20
#: Terms and sources that one task compares at once.
SLICE_TERMS, TILE_SOURCES = 4_096, 256

# Letters and all bytes of characters outside ASCII stay, A-Z lower-cased; the rest separates terms.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _pieces(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    data, start = text.encode().translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every term of a language its documents, its occurrences and how these are spread over sources.

    A row without a term names all sources that a language has.
    """
    held: dict[str, tuple[Counter, dict[str, Counter]]] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for lang, (documents, by_source) in held.items():
            row_of = {term: i for i, term in enumerate(documents, 1)}
            lengths = [len(counts) for counts in by_source.values()]
            rows = np.fromiter(chain(repeat(0, len(lengths)), *(map(row_of.__getitem__, counts) for counts in by_source.values())), np.int32)
            n = np.fromiter(chain(repeat(0, len(lengths)), *(counts.values() for counts in by_source.values())), np.int64)
            sources = np.concatenate([np.arange(len(lengths)), np.repeat(np.arange(len(lengths)), lengths)])
            order = np.argsort(rows, kind="stable")
            starts = np.searchsorted(rows[order], np.arange(len(documents) + 2))
            names = pa.DictionaryArray.from_arrays(pa.array(sources[order]), pa.array(list(by_source))).cast(pa.string())
            uses = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays([names, pa.array(n[order])], ["source", "n"]))
            columns = {
                "lang": pa.repeat(lang, len(uses)),
                "term": pa.array([None, *documents], pa.string()),
                "documents": pa.array([0, *documents.values()]),
                "occurrences": pa.array(np.add.reduceat(n[order], starts[:-1])),
                "uses": uses,
            }
            yield from pa.table(columns).to_batches(max_chunksize=50_000)

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            documents, by_source = held.setdefault(lang, (Counter(), {}))
            occurrences = by_source.setdefault(source, Counter())
            size -= len(occurrences)
            seen: set[bytes] = set()
            for terms in _pieces(text):
                occurrences.update(terms)
                seen.update(terms)
            documents.update(seen)
            size += len(occurrences)
            if size > HELD_TERMS:
                yield from told()
                held.clear()
                size = 0
    yield from told()


def _sent(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a table of columns, of which later steps read what they need."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, plus 1.  Counts times a billion need more than 64 bits."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div cast({total} + 2 * {terms} AS decimal(20, 0))")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _compare_tiles(rows: pa.Table) -> pa.Table:
    """For each two sources of two tiles, their summed gaps over the terms of one slice."""
    tile, number, share, code = (rows[c].to_numpy() for c in ("tile", "number", "share", "code"))
    spelled = rows["is_term"].to_numpy()
    codes, term = np.unique(code[spelled], return_inverse=True)

    def dense(t: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of a tile's sources, and a row of their terms' shares for each."""
        base = ~spelled & (tile == t)
        order = np.argsort(number[base])
        numbers = number[base][order]
        shares = np.repeat(share[base][order][:, None], len(codes), axis=1)
        own = tile[spelled] == t
        shares[np.searchsorted(numbers, number[spelled][own]), term[own]] = share[spelled][own]
        return numbers, shares

    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    one, p = dense(low)
    other, q = (one, p) if low == high else dense(high)
    value = np.array([((row - q) ** 2 // (row + q)).sum(axis=1) for row in p], np.int64).reshape(-1)
    a, b = np.repeat(one, len(other)), np.tile(other, len(one))
    different = a < b
    langs = pa.repeat(rows["lang"][0], int(different.sum()))
    return pa.table({"lang": langs, "a": a[different], "b": b[different], "value": value[different], "terms": np.full(len(langs), len(codes))})


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = 10,
    top: int = 10,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of what sets sources apart.

    A term is a run of letters and characters outside ASCII, with A-Z
    lower-cased.  A language keeps the terms that stand in ``min_documents`` of
    its documents or more.  With a term's smoothed share p in one place and q
    in another, in billionths, their gap is (p - q)**2 / (p + q), rounded down.

    Part ``pair`` ranks the other sources of the language by their gaps summed
    over all kept terms.  Part ``term`` ranks the ``top`` terms that the source
    uses more than its language does, by their gap.  Equal values stand in the
    order of the items.

    NULL texts, languages and sources count as empty strings.  A source
    without terms takes part in all pairs; a language that keeps no term has
    gaps of 0.  A language's only source has no pairs, and an empty table no
    rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(*[F.coalesce(qcol(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    counted = texts.mapInArrow(_tally, "lang string, term string, documents bigint, occurrences bigint, uses array<struct<source: string, n: bigint>>")
    table = _written(counted.withColumn("code", F.when(F.col("term").isNotNull(), digest(F.col("term")))), "terms")

    seed = 0
    while True:
        coded = table.where("code IS NOT NULL")
        by_lang = coded.groupBy("lang", "code").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("in_lang"))
        kept = by_lang.where(F.col("documents") >= min_documents).select("lang", "code", "in_lang").checkpoint()
        known = _sent(kept)
        spelled = coded.select("lang", "code", "term").join(known, ["lang", "code"], "left_semi").select("code", "term").distinct()
        texts_of = spelled.groupBy("code").agg(F.min("term").alias("term"), F.max("term").alias("last")).checkpoint()
        shared = texts_of.where("term != last")
        if shared.isEmpty():
            break
        seed += 1
        new = F.when(F.col("last").isNotNull(), F.xxhash64(F.lit(seed), "term")).otherwise(F.col("code"))
        table = table.join(shared.select("code", "last"), "code", "left").withColumn("code", new).drop("last")

    cells = _written(
        coded.select("lang", "code", "uses")
        .join(known, ["lang", "code"])
        .select("lang", "code", "in_lang", F.inline("uses"))
        .groupBy("lang", "source", "code")
        .agg(F.sum("n").alias("n"), F.first("in_lang").alias("in_lang")),
        "term-counts",
    )
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = ordinal_rank(table.where("code IS NULL").select("lang", F.inline("uses")).select("lang", "source").distinct(), "source", ["lang"], "number")
    sources = numbered.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    sources = sources.withColumns({"tile": F.floor((F.col("number") - 1) / TILE_SOURCES), "none": F.lit(0)})
    # Without terms there is nothing to compare, and the share is never used.
    sources = sources.withColumn("absent", F.when(F.col("terms") > 0, _share("none", "total", "terms")).otherwise(F.lit(1))).drop("none").checkpoint()

    shares = (
        cells.join(sources, ["lang", "source"])
        .withColumns({"share": _share("n", "total", "terms"), "lang_share": _share("in_lang", "lang_total", "terms")})
        .select("lang", "source", "code", "share", "lang_share", "tile", "number", "terms")
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    usual = shares.where("share > lang_share").select("lang", "source", "code", _gap("share", "lang_share").alias("value"))
    leading = usual.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    named = leading.join(texts_of, "code").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    terms = named.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    slices = F.floor(F.col("terms") / SLICE_TERMS) + 1
    most = sources.groupBy("lang").agg((F.max("tile") + 1).alias("tiles"))
    placed = ["lang", "tile", "number"]
    present = shares.select(*placed, F.pmod("code", slices).alias("slice"), "code", F.lit(True).alias("is_term"), "share")
    base = sources.select(*placed, F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)).alias("slice"), F.lit(0).alias("code"), F.lit(False), F.col("absent"))
    meeting = present.union(base).join(most, "lang").withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
    meeting = meeting.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other", "tiles")
    summed = (
        meeting.groupBy("lang", "slice", "low", "high")
        .applyInArrow(_compare_tiles, "lang string, a bigint, b bigint, value bigint, terms bigint")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"), F.sum("terms").alias("seen"))
    )
    one, two = (
        sources.select("lang", F.col("number").alias(n), F.col("source").alias(f"source_{n}"), F.col("absent").alias(f"absent_{n}"), F.col("terms").alias(f"terms_{n}"))
        for n in "ab"
    )
    unseen = (F.col("terms_a") - F.col("seen")) * _gap("absent_a", "absent_b")
    pairs = summed.join(one, ["lang", "a"]).join(two, ["lang", "b"]).select("lang", "source_a", "source_b", (F.col("value") + unseen).alias("value"))
    both = pairs.select("*", F.explode(F.array(F.struct("source_a", F.col("source_b").alias("item")), F.struct(F.col("source_b").alias("source_a"), F.col("source_a").alias("item")))).alias("way"))
    pairs = both.select("lang", F.col("way.source_a").alias("source"), F.lit("pair").alias("part"), F.col("way.item").alias("item"), "value")
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(terms)
