"""Signals and alerts of long bar series, whole and in pieces."""

from __future__ import annotations

import time
from types import SimpleNamespace

import numpy as np
import pandas as pd

from tidemark.streaming import bars


def run(step, pieces):
    """Feed the pieces to ``step`` one by one with the state that it keeps between them."""
    state = SimpleNamespace(exists=False, get=None)

    def update(value):
        state.exists, state.get = True, value
    state.update = update
    return pd.concat([out for piece in pieces for out in step(("P/Q", "v"), iter([piece]), state)], ignore_index=True)


def series(rows):
    """Hourly closes made up for the test."""
    steps = np.random.default_rng(1).normal(0, 0.01, rows)
    return pd.DataFrame({"ts": pd.date_range("1990-01-01", periods=rows, freq="h"), "close": 100 * np.exp(np.cumsum(steps - steps.mean()))})


def test_pieces_give_the_rows_of_the_whole_series():
    rows = series(300)
    for step in (bars._signal_rows, bars._alert_rows(0.05, 24)):
        pieces = [rows[:3], rows[3:40], rows[30:41], rows[41:170], rows[170:]]
        pd.testing.assert_frame_equal(run(step, pieces), run(step, [rows]), check_exact=True)
    alerts = run(bars._alert_rows(0.05, 24), [rows])
    last = rows.close.rolling(24, min_periods=1)
    expected = (last.max() - last.min()) / last.mean()
    assert np.allclose(alerts.range_vol, expected[expected > 0.05])


def test_a_long_series_takes_seconds():
    rows = series(300_000)
    start = time.process_time()
    assert len(run(bars._signal_rows, [rows])) == len(rows)
    run(bars._alert_rows(0.05, 24), [rows])
    assert time.process_time() - start < 5
