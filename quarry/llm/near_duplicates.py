"""Group near-duplicate texts with order-sensitive MinHash.

A text is a sequence of five-word shingles, each labelled with its occurrence
number.  One sketch entry takes the few shingles with the smallest hashes and
codes them in text order, so two texts share an entry only if they hold the
same shingles in the same order.  Short texts have single shingles as entries,
enough of them that two similar ones always share one.  Texts that share an
entry are candidates, and a banded alignment of their shingles decides.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import qcol
from quarry.llm.components import connected_components
from quarry.llm.words import mix, shingle_codes
from quarry.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Two long texts of similarity s share an entry with a chance of about s**SAMPLED, so at 0.8 they
#: miss all ENTRIES entries about once in 3,000 pairs, and once in 1,700 if they are just over SHORT.
SAMPLED = 5
ENTRIES = 20
#: Texts of up to so many shingles find each other by single shingles, without a miss.
SHORT = 30
#: Size of a text's bitmap of shingles, in 64-bit numbers.
BITMAP_LONGS = 16
_SEEDS = mix(np.arange(1, ENTRIES + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def labelled_shingles(text: str | None) -> np.ndarray:
    """Codes of (shingle, occurrence number) in text order; all are distinct."""
    codes = shingle_codes(text, SHINGLE)
    ranked = np.sort(codes)
    new = np.ones(len(codes), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return codes
    order = np.argsort(codes, kind="stable")
    places = np.arange(len(codes))
    occurrence = np.empty(len(codes), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return np.where(occurrence > 0, mix(codes + occurrence * _STEP), codes)


def order_sketch(text: str | None) -> list[int]:
    """One signed 64-bit code per sketch entry, then the number of shingles; empty for a text without words."""
    shingles = labelled_shingles(text)
    if not len(shingles):
        return []
    n = len(shingles)
    singles = []
    if n <= SHORT:
        # A similar text lacks at most n - least of the shingles, so both have one of their n - least + 1 smallest in common.
        least = math.ceil(SIMILARITY * n - 1e-9)
        singles = np.sort(mix(shingles))[: n - least + 1].view(np.int64).tolist()
        if n <= SIMILARITY * SHORT:  # all similar texts are short as well
            return [*singles, n]
    places = np.uint64((1 << max(24, n.bit_length())) - 1)
    entries = []
    for seeds in np.array_split(_SEEDS, min(ENTRIES, 1 + n // 50_000)):
        # The hash decides in the upper bits; the lower bits carry the shingle's place along.
        hashes = (seeds[:, None] * shingles) & ~places | np.arange(n, dtype=np.uint64)
        chosen = np.sort(np.partition(hashes, SAMPLED - 1, axis=1)[:, :SAMPLED] & places, axis=1)
        codes = seeds
        for column in shingles[chosen].T:
            codes = codes * _STEP + column
        entries.append(codes)
    return [*singles, *mix(np.concatenate(entries)).view(np.int64).tolist(), n]


def shingle_bitmap(text: str | None) -> np.ndarray:
    """A bitmap with one bit set for each of the text's labelled shingles, some of which share one."""
    bits = np.zeros(64 * BITMAP_LONGS, bool)
    bits[mix(labelled_shingles(text)) % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def _longest_rise(values: np.ndarray) -> int:
    """Length of the longest strictly rising subsequence."""
    if (values[1:] > values[:-1]).all():
        return len(values)
    ends: list[int] = []
    for v in values.tolist():
        at = bisect_left(ends, v)
        ends[at : at + 1] = [v]
    return len(ends)


def alignment(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Shared labelled shingles of two texts over all of theirs, with regard to order.

    Shared are those in the longest chain that keeps the order in both texts
    and stays in the band of shifts that texts of the given similarity can
    have.  Texts that don't reach it even without regard to order get 0.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    if len(in_a) < similarity * (total - len(in_a)):
        return 0.0
    band = total * (1 - similarity) / (1 + similarity) + 1
    near = np.abs(in_a - in_b) <= band
    chain = _longest_rise(in_b[near][np.argsort(in_a[near])])
    return chain / max(total - chain, 1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _sketch(texts: pd.Series) -> pd.Series:
    return texts.map(order_sketch)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: labelled_shingles(t).view(np.int64))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bitmap(texts: pd.Series) -> pd.Series:
    return texts.map(shingle_bitmap)


@F.pandas_udf(T.BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    found, last, held = [], None, None
    for x, y in zip(a, b, strict=True):
        if x != last:  # the pairs of one text mostly follow each other
            last, held = x, labelled_shingles(x)
        found.append(alignment(held, labelled_shingles(y)) >= SIMILARITY)
    return pd.Series(found, dtype=bool)


def _shared_at_most(one: str, other: str) -> Column:
    """Upper bound of the shingles of text ``one`` that text ``other`` has too: each bit that ``other`` lacks stands for one it lacks."""
    lacking = F.zip_with(f"bitmap_{one}", f"bitmap_{other}", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
    return F.col(f"size_{one}") - F.aggregate(lacking, F.lit(0), lambda total, n: total + n)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar."""
    left, right = (texts.select(F.col("text_key").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(right, "b").join(left, "a").where(_similar("text_a", "text_b")).select("a", "b")


def _unlinked_pairs(crowded: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts that share an entry, are in different components and may be similar enough.

    Texts of n and m shingles of the given similarity s share at least
    s * (n + m) / (1 + s) of them.  Shingles that no other text in question has
    can't be among those, which limits the sizes of a text's partners.  A text
    goes on only if an entry holds such a partner, so a large group of copies
    with a few stragglers isn't expanded into pairs.  Bitmaps of the shingles
    then rule out most pairs before any text is sent to another.
    """
    placed = crowded.where("n > 2").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    placed = placed.select("code", "text_key", F.coalesce("root", "text_key").alias("root"))
    several = placed.groupBy("code").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = placed.join(several.select("code"), "code").checkpoint()

    shingled = texts.join(rest.select("text_key").distinct(), "text_key").select("text_key", F.explode(_shingles("text")).alias("shingle"))
    held = shingled.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("text_key").alias("text_key"))
    own = held.where("texts = 1").groupBy("text_key").agg(F.count("*").alias("own"))
    sizes = rest.select("text_key").distinct().join(crowded.select("text_key", "size").distinct(), "text_key")
    size = F.col("size")
    reach = (1 + SIMILARITY) / SIMILARITY * (size - F.coalesce("own", F.lit(0))) - size
    limits = sizes.join(own, "text_key", "left").select("text_key", "size", (reach + 1e-6).alias("reach"))
    bounded = rest.join(limits, "text_key").checkpoint()

    by_size = (
        bounded.groupBy("code", F.floor(F.log("size") * 200).alias("band"))
        .agg(F.min("size").alias("least"), F.max("size").alias("most"), F.min("root").alias("low"), F.max("root").alias("high"))
        .groupBy("code")
        .agg(F.collect_list(F.struct("least", "most", "low", "high")).alias("bands"))
    )
    partner = F.exists(
        "bands",
        lambda b: (b["least"] <= F.col("reach")) & (b["most"] >= SIMILARITY * size) & ((b["low"] != F.col("root")) | (b["high"] != F.col("root"))),
    )
    hopeful = bounded.join(by_size, "code").where(partner).drop("bands").checkpoint()
    held = hopeful.groupBy("text_key", "root", "size", "reach").agg(F.sort_array(F.collect_list("code")).alias("held"))
    bitmaps = texts.join(held.select("text_key"), "text_key").select("text_key", _bitmap("text").alias("bitmap"))
    # A pair that shares several entries appears at the first of them alone.
    at_entry = held.join(bitmaps, "text_key").select("*", F.posexplode("held").alias("place", "code")).select(
        "text_key", "root", "size", "reach", "bitmap", "code", F.slice("held", F.lit(1), F.col("place")).alias("earlier")
    )
    one, other = (
        at_entry.select("code", *[F.col(c).alias(f"{c}_{side}") for c in ("text_key", "root", "size", "reach", "bitmap", "earlier")])
        for side in "ab"
    )
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("size_a") + F.col("size_b")) - 1e-6
    return (
        one.join(other, "code")
        .where("text_key_a < text_key_b AND root_a != root_b AND size_a <= reach_b AND size_b <= reach_a")
        .where(~F.arrays_overlap("earlier_a", "earlier_b"))
        .where(F.least(_shared_at_most("a", "b"), _shared_at_most("b", "a")) >= needed)
        .select(F.col("text_key_a").alias("a"), F.col("text_key_b").alias("b"))
        .checkpoint()
    )


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id`` of every document: the smallest id among the texts linked to it.

    Texts are linked if they are equal or their aligned shingles have a
    similarity of 0.8 or more; classes join whatever is linked, directly or
    through others.  Equal texts are compared once.  A NULL text is in a class
    of its own; texts without words are linked only to equal ones.

    A sketch entry shared by many texts is not expanded into all their pairs.
    Each text is first compared with the entry's hub, the text that shares most
    entries with others, as an original does among its edited copies.  Pairs
    that this leaves in different classes are compared as well, unless their
    sizes and rare shingles rule out a link.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        qcol(id_col).alias("id"), qcol(text_col).alias("text"), F.unhex(F.sha1(qcol(text_col))).alias("text_key")
    )
    sketched = texts.select("id", "text_key", _sketch("text").alias("sketch")).checkpoint()
    distinct = (
        sketched.where("text_key IS NOT NULL")
        .groupBy("text_key")
        .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    )
    # The last element is the number of shingles.
    entries = distinct.where(F.size("sketch") > 0).select(
        "text_key", "id", F.element_at("sketch", -1).alias("size"), F.explode(F.slice("sketch", F.lit(1), F.size("sketch") - 1)).alias("code")
    )
    shared = entries.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    crowded = entries.join(shared, "code").checkpoint()

    involved = crowded.select(F.col("text_key").alias("key"), F.col("id").alias("first_id")).distinct()
    compared = (
        texts.join(involved, (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("first_id")))
        .select("text_key", "text")
        .checkpoint()
    )
    company = crowded.groupBy("text_key").agg(F.sum("n").alias("company"))
    hubs = (
        crowded.join(company, "text_key").groupBy("code").agg(F.max(F.struct("company", "text_key"))["text_key"].alias("hub"))
    )
    stars = crowded.join(hubs, "code").where("text_key != hub").select(F.col("hub").alias("a"), F.col("text_key").alias("b"))
    roots = connected_components(_linked(stars.distinct(), compared))
    missing = _unlinked_pairs(crowded, roots, compared)
    if not missing.isEmpty():
        roots = connected_components(roots.toDF("a", "b").union(_linked(missing, compared)))

    rooted = distinct.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "id", F.coalesce("root", "text_key").alias("root")
    )
    classes = rooted.groupBy("root").agg(F.min("id").alias("class_id"))
    named = rooted.join(classes, "root").select("text_key", "class_id")
    return (
        sketched.select("id", "text_key")
        .join(named, "text_key", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
    )
