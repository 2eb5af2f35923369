"""Toxicity scores from a sparse linear model over hashed word patterns.

Features are the words, word pairs and one-word-gap pairs (skip-grams) that a
text holds, hashed into a fixed number of slots.  FTRL-proximal training keeps
a learning rate per slot and sets weak slots to exactly 0, so the model is a
short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.functions import qcol
from quarry.llm.words import Words, mix

BITS = 20
ALPHA, BETA, L2 = 1.0, 1.0, 0.1
#: The L1 penalty is this times the root of the number of training rows: what chance alone adds to a slot grows like that.
L1_BY_ROOT = 0.04
EPOCHS = 4
#: Labelled documents that one task trains on, all held in its memory.
SHARD_ROWS = 20_000
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def feature_slots(text: str | None) -> np.ndarray:
    """Slots of a text's words, word pairs and skip-grams, in text order and as often as they occur."""
    c = Words(text).codes
    grams = np.concatenate([c, mix(c[:-1] * _PAIR + c[1:]), mix(c[:-2] * _SKIP + c[2:])])
    # Slot 0 is the intercept's.
    return np.maximum(grams >> np.uint64(64 - BITS), np.uint64(1)).astype(np.int32)


def _distinct(slots: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int32), np.unique(slots)])


class FtrlProximal:
    """Logistic regression with per-coordinate rates and L1 sparsity."""

    def __init__(self, rows: int) -> None:
        self.l1 = L1_BY_ROOT * np.sqrt(rows)
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        active = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, active / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    def learn(self, slots: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self.n[slots] = n + gradient**2


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, int]]:
    for b in batches:
        for shard, text, label in zip(b["shard"], b["text"], b["label"], strict=True):
            yield shard, _distinct(feature_slots(text)), label


def _train_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weights of each shard's model; the rows of a shard follow each other."""
    for _, examples in groupby(_examples(batches), key=lambda example: example[0]):
        rows = [(slots, label) for _, slots, label in examples]
        model = FtrlProximal(len(rows))
        order = np.random.default_rng(0)
        for _ in range(EPOCHS):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        w = model.weights()
        slots = np.flatnonzero(w)
        yield pd.DataFrame({"slot": np.append(slots, -1), "weight": np.append(w[slots], 1.0)})


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 100_000
) -> np.ndarray:
    """Weights by slot, learnt from about ``max_rows`` labelled documents at most, chosen by a hash of the id.

    Every shard of ``SHARD_ROWS`` documents trains a model of its own, and the
    models are averaged.  Rows without a label are left out.  Without any
    labelled document all weights are 0, which scores every text 0.5.
    """
    known = labels.select(qcol(id_col).alias("id"), qcol(label_col).cast("int").alias("label")).dropna()
    n = known.count()
    share = min(1.0, max_rows / max(n, 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = docs.select(qcol(id_col).alias("id"), qcol(text_col).alias("text"))
    shards = max(1, round(share * n / SHARD_ROWS))
    parts = (
        texts.join(F.broadcast(chosen), "id")  # at most about max_rows pairs of numbers
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "id", "text")  # a model depends on its rows and their order
        .mapInPandas(_train_shards, "slot int, weight double")
        .groupBy("slot")
        .agg(F.sum("weight").alias("weight"))
        .collect()  # at most one row per slot
    )
    weights = np.zeros(1 << BITS)
    trained = next((r.weight for r in parts if r.slot == -1), 1.0)
    for r in parts:
        if r.slot >= 0:
            weights[r.slot] = r.weight / trained
    return weights


def toxicity_score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """A text's score from 0 to 1; higher is more likely toxic.

    NULL and empty texts have the intercept alone to go by.
    """
    slots = np.flatnonzero(weights).astype(np.int32)
    sent = spark.sparkContext.broadcast((slots, weights[slots].astype(np.float32)))

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = np.zeros(1 << BITS, np.float32)
        held[sent.value[0]] = sent.value[1]
        for texts in batches:
            weighty = (slots[held[slots] != 0] for slots in map(feature_slots, texts))
            total = np.array([held[_distinct(slots)].sum(dtype=np.float64) for slots in weighty])
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)
