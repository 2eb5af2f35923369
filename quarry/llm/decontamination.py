"""Find passages of benchmark items in training documents.

The benchmark's word windows form a hash set that every task receives.  Each
document is scanned once: its windows are looked up by code, every hit is
verified word by word, and the hit words are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import qcol
from quarry.llm.words import Words, window_codes

#: Benchmark words that one broadcast set may hold (about 100 MB); larger benchmarks are scanned in several sets.
BLOCK_WORDS = 1_000_000

_HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("ends", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class WindowSet:
    """All windows of some benchmark items, looked up by code and verified by words."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int) -> None:
        self.items = [(item, words) for item, text in items if len(words := Words(text))]
        found: dict[int, list[np.ndarray]] = {}
        for number, (_, words) in enumerate(self.items):
            size = min(width, len(words))
            codes = window_codes(words.codes, size)
            found.setdefault(size, []).append(
                np.rec.fromarrays([codes, np.full(len(codes), number), np.arange(len(codes))], names="code,item,at")
            )
        self.by_size = {}
        for size, parts in found.items():
            windows = np.concatenate(parts)
            windows = windows[np.argsort(windows["code"], kind="stable")]
            # One bit per code's lowest 20 bits rules out nearly all words of a clean document.
            seen = np.zeros(1 << 20, bool)
            seen[windows["code"] & np.uint64(0xFFFFF)] = True
            self.by_size[size] = (windows, seen)

    def scan(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Word count, merged hit ranges (start, end) and the ids of the items found."""
        words = Words(text)
        hit = np.zeros(len(words) + 1, np.int32)
        items = set()
        for size, (windows, seen) in self.by_size.items():
            own = window_codes(words.codes, size)
            places = np.flatnonzero(seen[own & np.uint64(0xFFFFF)])
            firsts, lasts = (np.searchsorted(windows["code"], own[places], side) for side in ("left", "right"))
            for k in np.flatnonzero(firsts < lasts):
                start = places[k]
                for _, number, at in windows[firsts[k] : lasts[k]]:
                    item, item_words = self.items[number]
                    if item_words.spelled(at, at + size) == words.spelled(start, start + size):
                        hit[start] += 1
                        hit[start + size] -= 1
                        items.add(item)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0, [0]]).astype(np.int8)))
        return len(words), edges[::2].tolist(), edges[1::2].tolist(), sorted(items - {None})


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
) -> DataFrame:
    """For every document ``n_words``, its hit word ranges ``spans`` and the ``items`` found in it.

    A window is ``width`` consecutive words of an item; an item of fewer words
    is one window.  ``spans`` are (start, end) word positions, end excluded,
    one struct per stretch of hits and per set of the benchmark.  Rows of the
    benchmark with the same id are one item; hits of an item without an id
    count, but it can't be named.  NULL and empty texts have no words; an
    empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(qcol(item_col).cast("string").alias("item"), qcol(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // (6 * BLOCK_WORDS)) + 1
    block_of = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))

    def scanned(block: int) -> Column:
        rows = items.where(block_of == block).collect()
        held = spark.sparkContext.broadcast(([tuple(r) for r in rows], width))

        @F.pandas_udf(_HITS)
        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            windows = WindowSet(*held.value)
            for texts in batches:
                yield pd.DataFrame([windows.scan(t) for t in texts], columns=_HITS.names)

        return scan("text")

    texts = docs.select(qcol(id_col).alias("id"), qcol(text_col).alias("text"))
    found = texts.select("id", *[scanned(b).alias(f"block_{b}") for b in range(blocks)])
    parts = [F.col(f"block_{b}") for b in range(blocks)]
    return found.select(
        F.col("id").alias(id_col),
        parts[0]["n_words"].alias("n_words"),
        F.concat(*[F.arrays_zip(p["starts"].alias("start"), p["ends"].alias("end")) for p in parts]).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*[p["items"] for p in parts]))).alias("items"),
    )


def contamination_report(hits: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Hit words, number and digest of the items found, and a verdict for every row of :func:`benchmark_hits`."""
    covered = F.size(
        F.array_distinct(
            F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
        )
    )
    return hits.select(
        qcol(id_col),
        "n_words",
        covered.cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
