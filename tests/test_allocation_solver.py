"""Maximum-Sharpe and mean-variance weights meet the optimality conditions at any size of the universe."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.operators.allocation import max_sharpe, mean_variance, sharpe


def moments(n: int, days: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    scale = np.geomspace(0.0003, 0.06, n)  # from short bonds to small companies
    x = 0.0003 + scale * (0.02 + 0.7 * rng.normal(size=(days, 1)) + 0.7 * rng.normal(size=(days, n)))
    return x.mean(axis=0) * 252, np.cov(x.T) * 252


@pytest.mark.parametrize("n, days", [(2, 300), (12, 300), (13, 300), (60, 1000), (400, 1000)])
def test_no_weights_have_a_sharpe_ratio_over_a_thousandth_larger(n, days):
    mu, cov = moments(n, days, n)
    w = max_sharpe(mu, cov, 0.02)
    assert w.min() >= 0 and w.sum() == pytest.approx(1)
    # For w'cov w = v and ratio s, every x >= 0 has x'(mu - rf) <= s x'cov w / sqrt(v) + x'slope, so slope <= 0 proves the maximum.
    reached = sharpe(w, mu, cov, 0.02)
    assert reached > 0
    slope = (mu - 0.02) - reached * (cov @ w) / np.sqrt(w @ cov @ w)
    assert (slope / np.sqrt(np.diag(cov))).max() < 1e-6 * reached


def test_means_below_the_free_rate_give_the_best_symbol():
    mu, cov = np.array([0.01, 0.0, 0.015]), np.diag([0.04, 0.09, 0.01])
    assert max_sharpe(mu, cov, 0.02).tolist() == [1.0, 0.0, 0.0]


def test_symbols_that_repeat_each_other_and_flat_ones():
    mu, cov = np.array([0.1, 0.1, 0.0]), np.array([[0.04, 0.04, 0.0], [0.04, 0.04, 0.0], [0.0, 0.0, 0.0]])
    w = max_sharpe(mu, cov, 0.02)
    assert w[:2].sum() == pytest.approx(1) and sharpe(w, mu, cov, 0.02) == pytest.approx(0.4)


@pytest.mark.parametrize("n", [1, 2, 15, 120])
@pytest.mark.parametrize("gamma", [0.01, 1.0, 5.0, 300.0])
def test_mean_variance_weights_meet_the_optimality_conditions(n, gamma):
    mu, cov = (m / 252 for m in moments(n + 1, 300, n))
    mu, cov = mu[:n], cov[:n, :n]
    w = mean_variance(mu, cov, gamma)
    assert w.min() >= 0 and w.sum() == pytest.approx(1)
    # The objective is concave, so no weights gain more than the steepest slope over the slope at w.
    slope = mu - 2 * gamma * (cov @ w)
    assert slope.max() - slope @ w < 1e-9


def test_mean_variance_without_risk_or_aversion_takes_the_best_symbol():
    mu, cov = np.array([0.01, 0.03, 0.02]), np.diag([0.1, 0.4, 0.1])
    assert mean_variance(mu, cov, 0.0).tolist() == [0.0, 1.0, 0.0]
    assert mean_variance(mu, np.zeros((3, 3)), 2.0).tolist() == [0.0, 1.0, 0.0]
