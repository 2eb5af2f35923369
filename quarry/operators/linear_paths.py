"""Many penalised least-squares fits from one pass over the data.

For least squares, ridge, lasso and elastic net the fit depends on the data
only through a few moments: the count, the sums of features and label, and
the sums of their cross-products.  :func:`fold_moments` computes those
moments for every fold in one grouped aggregation (plain ``sum`` columns,
whole-stage code generated, partial aggregation before the shuffle), so a
grid of G penalties over k folds costs k passes instead of G x k model fits
and G x k scoring passes.  Each grid point is then solved on the d x d
moment matrices by coordinate descent, which needs no further Spark job.

The objective is MLlib ``LinearRegression``'s with ``standardization=False``
and the normal-equation solver::

    1/(2n) sum (y - b - x'w)^2 + reg * enp * |w|_1 + reg * (1 - enp) / (2 s) * |w|^2

where ``s`` is the population deviation of the training label.  Held-out
squared error is also exact from the held-out fold's moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: float
    sx: np.ndarray
    sy: float
    syy: float
    sxx: np.ndarray
    sxy: np.ndarray

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.syy + o.syy, self.sxx + o.sxx, self.sxy + o.sxy)

    def mapped(self, a: np.ndarray, shift: np.ndarray) -> "Moments":
        """The moments that the features ``a @ (x - shift)`` have on the same rows."""
        sx = self.sx - self.n * shift
        sxx = self.sxx - np.outer(self.sx, shift) - np.outer(shift, self.sx) + self.n * np.outer(shift, shift)
        return Moments(self.n, a @ sx, self.sy, self.syy, a @ sxx @ a.T, a @ (self.sxy - self.sy * shift))


def fold_moments(df: DataFrame, group: str, features: str | Sequence[str], label: str, d: int | None = None) -> dict[int, Moments]:
    """Count, sums and cross-product sums of ``features`` (a vector of size
    ``d``, or a list of columns) and ``label`` per value of ``group``, from one
    aggregation.  Only (d + 1)(d + 2)/2 numbers per group reach the driver."""
    if isinstance(features, str):
        held = [vector_to_array(F.col(features)).alias("_x")]
        x = [F.col("_x")[j] for j in range(d)]
    else:
        d = len(features)
        held = [F.col(f"`{c}`").cast("double").alias(f"_x{j}") for j, c in enumerate(features)]
        x = [F.col(f"_x{j}") for j in range(d)]
    arr = df.select(F.col(group).alias("_grp"), *held, F.col(f"`{label}`").cast("double").alias("_y"))
    y = F.col("_y")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[j]).alias(f"sx{j}") for j in range(d)]
    aggs += [F.sum(x[j] * y).alias(f"sxy{j}") for j in range(d)]
    aggs += [F.sum(x[j] * x[k]).alias(f"sxx{j}_{k}") for j in range(d) for k in range(j, d)]
    out = {}
    for r in arr.groupBy("_grp").agg(*aggs).collect():
        sxx = np.zeros((d, d))
        for j in range(d):
            for k in range(j, d):
                sxx[j, k] = sxx[k, j] = r[f"sxx{j}_{k}"]
        out[int(r["_grp"])] = Moments(
            float(r["n"]), np.array([r[f"sx{j}"] for j in range(d)], dtype=float), float(r["sy"]), float(r["syy"]),
            sxx, np.array([r[f"sxy{j}"] for j in range(d)], dtype=float),
        )
    return out


def solve(
    m: Moments, reg: float, enp: float, tol: float = 1e-10, max_iter: int = 5000, start: np.ndarray | None = None
) -> tuple[float, np.ndarray]:
    """Intercept and coefficients minimising the objective above.

    ``start`` warm-starts the descent (for example from the previous point of
    a penalty path).  Coordinate descent finds the active set and signs; the active
    coefficients are then solved exactly from the optimality conditions
    ``(C_AA + l2 I) w_A = c_A - l1 sign(w_A)`` and accepted when every
    inactive coordinate satisfies ``|c_j - C_jA w_A| <= l1``.
    """
    n = m.n
    xbar, ybar = m.sx / n, m.sy / n
    cov = m.sxx / n - np.outer(xbar, xbar)
    c = m.sxy / n - xbar * ybar
    sd = float(np.sqrt(max(m.syy / n - ybar * ybar, 0.0)))
    l1 = reg * enp
    l2 = reg * (1.0 - enp) / sd if sd > 0 else 0.0
    d = len(c)
    scale = max(1.0, float(np.max(np.abs(np.diag(cov)))))
    live = np.diag(cov) > 1e-12 * scale
    if l1 == 0.0:
        w = np.zeros(d)
        idx = np.flatnonzero(live)
        if len(idx):
            w[idx] = np.linalg.lstsq(cov[np.ix_(idx, idx)] + l2 * np.eye(len(idx)), c[idx], rcond=None)[0]
        return float(ybar - xbar @ w), w
    cl = cov.tolist()
    cv = c.tolist()
    diag = [cl[j][j] + l2 for j in range(d)]
    w = [0.0] * d if start is None else [float(v) if live[j] else 0.0 for j, v in enumerate(start)]
    grad = (c - cov @ np.array(w)).tolist()  # c - C w
    for sweep in range(1, max_iter + 1):
        delta = 0.0
        for j in range(d):
            if not live[j]:
                continue
            rho = grad[j] + cl[j][j] * w[j]
            new = (rho - l1 if rho > l1 else rho + l1 if rho < -l1 else 0.0) / diag[j]
            step = new - w[j]
            if step != 0.0:
                row = cl[j]
                for k in range(d):
                    grad[k] -= row[k] * step
                w[j] = new
                delta = max(delta, abs(step))
        if delta <= tol * max(1.0, max(abs(v) for v in w)):
            break
        if sweep % 5 == 0:
            exact = _polish(cov, c, np.array(w), live, l1, l2)
            if exact is not None:
                return float(ybar - xbar @ exact), exact
    w = np.array(w)
    exact = _polish(cov, c, w, live, l1, l2)
    if exact is not None:
        w = exact
    return float(ybar - xbar @ w), w


def least_squares(m: Moments) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of the fit without a penalty.

    A feature that never varies gets 0; among dependent features the smallest
    coefficients on the scale of standard deviations are taken.
    """
    mean = m.sx / m.n
    covariance = m.sxx / m.n - np.outer(mean, mean)
    sd = np.sqrt(np.maximum(np.diag(covariance), 0))
    scale = np.where(sd > 1e-9 * np.maximum(np.abs(mean), 1e-300), sd, np.inf)
    w = np.linalg.lstsq(covariance / np.outer(scale, scale), (m.sxy / m.n - mean * m.sy / m.n) / scale, rcond=1e-11)[0] / scale
    return m.sy / m.n - w @ mean, w


def _polish(cov, c, w, live, l1: float, l2: float):
    """Exact solution for the active set and signs of ``w``, or None when the
    optimality conditions do not hold for it."""
    act = np.flatnonzero(w != 0.0)
    if not len(act):
        return None
    sign = np.sign(w[act])
    try:
        exact = np.linalg.solve(cov[np.ix_(act, act)] + l2 * np.eye(len(act)), c[act] - l1 * sign)
    except np.linalg.LinAlgError:
        return None
    if not np.all(np.sign(exact) == sign):
        return None
    rest = np.setdiff1d(np.flatnonzero(live), act)
    if len(rest) and not np.all(np.abs(c[rest] - cov[np.ix_(rest, act)] @ exact) <= l1 * (1 + 1e-9)):
        return None
    out = np.zeros(len(c))
    out[act] = exact
    return out


def squared_error(m: Moments, b: float, w: np.ndarray) -> float:
    """Mean of (y - b - x'w)^2 over the rows summarised by ``m``."""
    sse = m.syy - 2 * b * m.sy - 2 * w @ m.sxy + m.n * b * b + 2 * b * (w @ m.sx) + w @ m.sxx @ w
    return float(max(sse, 0.0) / m.n)


def path_errors(train: Moments, test: Moments | None, settings: Sequence[tuple[float, float]]) -> list[float]:
    """Held-out mean squared error of every ``(reg, enp)``, fitted to ``train``.

    Each mix's penalties are walked from strong to weak, and every solve starts
    from the previous solution.
    """
    errors = [0.0] * len(settings)
    before, w = None, None
    for j in sorted(range(len(settings)), key=lambda j: (settings[j][1], -settings[j][0])):
        reg, enp = settings[j]
        b, w = solve(train, reg, enp, start=w if enp == before else None)
        before = enp
        errors[j] = squared_error(test, b, w) if test is not None else float("nan")
    return errors
