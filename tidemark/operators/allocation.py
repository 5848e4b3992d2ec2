"""Portfolio weights from return moments.

Spark reduces the return history to moments (means and a covariance
table); each (portfolio, date) problem is then small, N x N over its own
instruments, and is solved inside one grouped pandas task with NumPy.
The largest Sharpe ratio and mean-variance weights are found by an active-set
method that ends on the optimality conditions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added to each symbol's scaled variance of 1, so that symbols which replicate each other have one solution.
RIDGE = 1e-10


def clip_psd(cov: np.ndarray) -> np.ndarray:
    """Symmetrise and set negative eigenvalues to 0."""
    sym = (cov + cov.T) / 2
    vals, vecs = np.linalg.eigh(sym)
    return (vecs * np.maximum(vals, 0.0)) @ vecs.T


def sharpe(w: np.ndarray, mu: np.ndarray, cov: np.ndarray, rf: float) -> float:
    vol = float(np.sqrt(max(w @ cov @ w, 0.0)))
    if vol == 0:
        return np.inf if w @ mu - rf > 0 else -np.inf
    return float((w @ mu - rf) / vol)


def nonnegative_optimum(gain: np.ndarray, cov: np.ndarray, invested: bool = False) -> np.ndarray:
    """The x >= 0 with the largest gain'x - x'cov x / 2, for a positive definite ``cov``; if ``invested``, of those that sum to 1.

    Solves for the free entries alone, frees the one with the steepest slope and
    fixes those that would turn negative at 0, until no fixed entry has a rising slope.
    """
    x = np.zeros(len(gain))
    free = np.zeros(len(gain), dtype=bool)
    best, price = 0.0, 0.0  # price: what a further unit of the sum is worth
    if invested:
        start = int(np.argmax(gain - np.diag(cov) / 2))
        x[start], free[start] = 1.0, True
        best, price = gain[start] - cov[start, start] / 2, gain[start] - cov[start, start]
    barred = np.zeros(len(gain), dtype=bool)  # freed in vain since the last gain: their slope is rounding
    tolerance = 1e-10 * np.abs(gain).max()
    while True:
        slope = np.where(free | barred, -np.inf, gain - cov @ x - price)
        enter = int(np.argmax(slope))
        if slope[enter] <= tolerance:
            return x
        trial, active, trial_price = x.copy(), free.copy(), 0.0
        active[enter] = True
        while active.any():
            target = np.zeros(len(gain))
            unpriced, per_price = np.linalg.solve(cov[np.ix_(active, active)], np.stack([gain[active], np.ones(active.sum())], 1)).T
            trial_price = (unpriced.sum() - 1) / per_price.sum() if invested else 0.0
            target[active] = unpriced - trial_price * per_price
            falling = active & (target <= 0)
            if not falling.any():
                trial = target
                break
            reach = np.full(len(gain), np.inf)
            reach[falling] = trial[falling] / np.maximum(trial[falling] - target[falling], np.finfo(float).tiny)
            trial = trial + reach.min() * (target - trial)
            active &= reach > reach.min()
            trial[~active] = 0.0
        value = gain @ trial - trial @ cov @ trial / 2
        if value > best:
            x, free, best, price = trial, active, value, trial_price
            barred[:] = False
        else:
            barred[enter] = True


def max_sharpe(mu: np.ndarray, cov: np.ndarray, rf: float) -> np.ndarray:
    """Long-only, fully invested weights with the largest (w'mu - rf) / sqrt(w' cov w).

    If a mean exceeds ``rf``, the weights are those of the best x >= 0 for
    x'(mu - rf) - x'cov x / 2, whose scale is free.  Otherwise the ratio is largest at a single symbol.
    """
    cov = clip_psd(cov)
    excess = mu - rf
    var = np.diag(cov)
    risky = var > len(mu) * np.finfo(float).eps * var.sum()  # below that, a variance is rounding
    w = np.zeros(len(mu))
    if np.any(excess[~risky] > 0):  # a return above rf without risk
        w[np.argmax(np.where(risky, -np.inf, excess))] = 1.0
    elif np.any(excess > 0):
        vol = np.sqrt(var[risky])
        scaled = cov[np.ix_(risky, risky)] / np.outer(vol, vol)
        scaled[np.diag_indices_from(scaled)] += RIDGE
        w[risky] = nonnegative_optimum(excess[risky] / vol, scaled) / vol
        w /= w.sum()
    else:
        w[np.argmax(np.where(risky, excess / np.sqrt(np.where(risky, var, 1.0)), -np.inf))] = 1.0
    return w


def mean_variance(mu: np.ndarray, cov: np.ndarray, gamma: float) -> np.ndarray:
    """Long-only, fully invested weights maximising w'mu - gamma w' cov w.

    Without risk aversion, or without risk, the best single symbol is the maximum.
    """
    cov = clip_psd(cov)
    risk = 2 * gamma * cov
    level = np.trace(risk) / len(mu)
    if level <= 0:
        return np.eye(len(mu))[np.argmax(mu - gamma * np.diag(cov))]
    w = nonnegative_optimum(mu, risk + RIDGE * level * np.eye(len(mu)), invested=True)
    return w / w.sum()


def packed_moments(pairs: DataFrame) -> DataFrame:
    """A row per symbol ``a`` with its mean ``mu`` and ``covs``, its covariances with itself and each later symbol in order.

    ``pairs`` has (a, b, cov, mu_a) for every pair a <= b.  The whole matrix then reaches the task that solves it as
    plain numbers, without the names of each pair.
    """
    row = F.array_sort(F.collect_list(F.struct("b", "cov")))
    return pairs.groupBy("a").agg(F.first("mu_a").alias("mu"), F.transform(row, lambda x: x["cov"]).alias("covs"))


def unpacked_moments(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Symbols, mean vector and covariance matrix from the rows of ``packed_moments``; unknown means are 0, unknown covariances NaN."""
    pdf = pdf.sort_values("a")
    cov = np.zeros((len(pdf), len(pdf)))
    for i, row in enumerate(pdf["covs"]):
        cov[i, i:] = cov[i:, i] = np.asarray(row, dtype=float)
    return list(pdf["a"]), np.nan_to_num(pdf["mu"].to_numpy(dtype=float), posinf=np.inf, neginf=-np.inf), cov


def moments_frame(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Symbols, mean vector and covariance matrix from long rows (a, b, cov, mu_a)."""
    symbols = sorted(set(pdf["a"]).union(pdf["b"]))
    pos = {s: i for i, s in enumerate(symbols)}
    n = len(symbols)
    cov = np.zeros((n, n))
    mu = np.zeros(n)
    for a, b, c in zip(pdf["a"], pdf["b"], pdf["cov"]):
        v = 0.0 if c is None or np.isnan(c) else float(c)
        cov[pos[a], pos[b]] = cov[pos[b], pos[a]] = v
    for a, m in zip(pdf["a"], pdf["mu_a"]):
        if m is not None and not np.isnan(m):
            mu[pos[a]] = float(m)
    return symbols, mu, cov
