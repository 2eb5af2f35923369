"""Many penalised logistic fits from a few passes over the data.

A Newton step needs the gradient and the curvature of the log-loss at the
current coefficients.  One aggregation sums both for all fits of a grid, so
the number of Spark jobs is that of the steps (about ten to thirty) and
doesn't grow with the grid.  The penalised steps are then solved on these
small sums by coordinate descent, for all fits together.

The objective is MLlib ``LogisticRegression``'s with ``standardization=False``::

    mean log-loss + reg * enp * |w|_1 + reg * (1 - enp) / 2 * |w|^2

with an intercept that has no penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import qcol

#: Rows whose probabilities under all fits are in memory at once.
BLOCK_ROWS = 1_000
MAX_STEPS = 200
TOLERANCE = 1e-7
#: Log-loss of a row that a fit holds for all but impossible.
WORST_LOSS = -np.log(1e-15)
#: A penalty that no coefficient can bear.
UNUSED = 1e300


def design(df: DataFrame, features: str, label: str) -> DataFrame:
    """Columns ``x`` (the features after a constant 1) and ``y`` of the rows to fit or score."""
    return df.select(F.concat(F.array(F.lit(1.0)), vector_to_array(qcol(features))).alias("x"), qcol(label).cast("double").alias("y"))


def _summed(rows: DataFrame, block_sums, fits: int) -> np.ndarray:
    """The sum over all rows of ``block_sums(x, y)``, which gives one line of numbers per fit."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1)
                sums = block_sums(x, part.column(1).to_numpy())
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(fits), pa.int32()), pa.array(list(total))], ["fit", "sums"])

    parts = rows.mapInArrow(partial, "fit int, sums array<double>").select("fit", F.posexplode("sums").alias("at", "value"))
    summed = parts.groupBy("fit", "at").agg(F.sum("value").alias("value")).toPandas()  # a few numbers per fit
    out = np.zeros((fits, int(summed["at"].max()) + 1))
    out[summed["fit"], summed["at"]] = summed["value"]
    return out


def _loss_and_chance(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-loss of the scores ``z``, one column per fit, and the probabilities of class 1, from one exponential each."""
    small = np.exp(-np.abs(z))
    loss = np.maximum(z, 0) + np.log(1 + small) - y[:, None] * z
    return loss, np.where(z >= 0, 1, small) / (1 + small)


def losses(rows: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Mean log-loss over ``rows`` (see :func:`design`) of every line of ``coefficients``, in one pass."""

    def block(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        loss = np.minimum(_loss_and_chance(x @ coefficients.T, y)[0], WORST_LOSS)
        return np.column_stack([loss.sum(0), np.full(len(coefficients), len(y))])

    sums = _summed(rows, block, len(coefficients))
    return sums[:, 0] / sums[:, 1]


def _expand(rows: DataFrame, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean log-loss at every line of ``coefficients`` with its gradient and curvature."""
    d = coefficients.shape[1]
    upper = np.triu_indices(d)

    def block(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        loss, p = _loss_and_chance(x @ coefficients.T, y)
        products = x[:, upper[0]] * x[:, upper[1]]
        return np.column_stack([np.full(len(coefficients), len(y)), loss.sum(0), (p - y[:, None]).T @ x, (p * (1 - p)).T @ products])

    sums = _summed(rows, block, len(coefficients))
    means = sums[:, 1:] / sums[:, :1]
    curvature = np.zeros((len(coefficients), d, d))
    curvature[:, upper[0], upper[1]] = curvature[:, upper[1], upper[0]] = means[:, 1 + d :]
    return means[:, 0], means[:, 1 : 1 + d], curvature


def _smooth_steps(at: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """:func:`_step` for fits without an L1 penalty, solved exactly, since coordinate descent is slow on nearly dependent features."""
    new = np.zeros_like(at)
    for f, used in enumerate(l1 == 0):
        system = curvature[f][np.ix_(used, used)] + np.diag(l2[f, used])
        new[f, used] = at[f, used] - np.linalg.lstsq(system, gradient[f, used] + l2[f, used] * at[f, used], rcond=1e-14)[0]
    return new


def _step(at: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Coefficients that minimise each fit's quadratic model plus its penalty."""
    new, slope = at.copy(), gradient.copy()
    diagonal = np.einsum("fjj->fj", curvature) + l2 + 1e-12
    for _ in range(2_000):
        largest = 0.0
        for j in range(at.shape[1]):
            aim = new[:, j] - (slope[:, j] + l2[:, j] * new[:, j]) / diagonal[:, j]
            value = np.sign(aim) * np.maximum(np.abs(aim) - l1[:, j] / diagonal[:, j], 0)
            change = value - new[:, j]
            slope += change[:, None] * curvature[:, j]
            new[:, j] = value
            largest = max(largest, np.max(np.abs(change) / (1 + np.abs(value))))
        if largest < TOLERANCE / 100:
            break
    return new


def fit_paths(rows: DataFrame, settings: list[tuple[float, float]], used: np.ndarray | None = None) -> np.ndarray:
    """Intercept and coefficients, one line per (reg, enp) of ``settings``.

    ``used`` may name the features of each fit, one line of booleans per fit;
    the coefficients of the others stay 0.

    ``rows`` come from :func:`design`; cache them, since every step reads them
    once.  A step that makes a fit worse is halved until it doesn't.
    """
    reg, enp = np.array(settings, float).T
    d = len(rows.first()["x"])
    penalised = np.arange(d) > 0
    l1, l2 = (reg * enp)[:, None] * penalised, (reg * (1 - enp))[:, None] * penalised

    if used is not None:
        l1[:, 1:][~used] = UNUSED
    smooth = ((l1 == 0) | (l1 == UNUSED)).all(1)

    held = np.zeros((len(settings), d))
    trial = held.copy()
    value = np.full(len(settings), np.inf)
    gradient, curvature = np.zeros((len(settings), d)), np.zeros((len(settings), d, d))
    open_fits = np.arange(len(settings))
    for _ in range(MAX_STEPS):
        t = trial[open_fits]
        loss, g, h = _expand(rows, t)
        loss = loss + (l1[open_fits] * np.abs(t) + l2[open_fits] / 2 * t**2).sum(1)
        better = loss <= value[open_fits] + 1e-13
        done = open_fits[better]
        held[done], value[done], gradient[done], curvature[done] = t[better], loss[better], g[better], h[better]
        worse = open_fits[~better]
        trial[worse] = (trial[worse] + held[worse]) / 2
        for solve, fits in ((_smooth_steps, done[smooth[done]]), (_step, done[~smooth[done]])):
            if len(fits):
                trial[fits] = solve(held[fits], gradient[fits], curvature[fits], l1[fits], l2[fits])
        moved = np.abs(trial[open_fits] - held[open_fits]).max(1) > TOLERANCE * (1 + np.abs(held[open_fits]).max(1))
        # Classes that the features tell apart without fail have no finite fit, and a loss near 0 soon.
        open_fits = open_fits[moved & (value[open_fits] > 1e-9)]
        if not len(open_fits):
            break
    return held
