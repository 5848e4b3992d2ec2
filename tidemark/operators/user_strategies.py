"""User strategies written as plain pandas functions over a symbol's history.

Each strategy sees all bars up to and including the current one (or the last
``lookback`` of them, where it asks for less) and returns -1, 0 or +1.  Strategies run per symbol in
one grouped pandas task; an exception in one strategy on one bar becomes an
error entry for that row and never stops the other strategies or bars.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

SeriesStrategy = Callable[[pd.DataFrame], int]

OUTPUT_SCHEMA = "symbol string, ts date, strategy string, signal int, error string"


def _runner(strategies: dict[str, SeriesStrategy], lookback: int | None):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts").reset_index(drop=True)
        rows = []
        for i in range(len(pdf)):
            history = pdf.iloc[0 if lookback is None else max(0, i - lookback + 1):i + 1]
            for name, fn in strategies.items():
                try:
                    value = int(fn(history))
                    if value not in (-1, 0, 1):
                        raise ValueError(f"signal {value} is not -1, 0 or 1")
                    rows.append((pdf["symbol"].iloc[i], pdf["ts"].iloc[i], name, value, None))
                except Exception as exc:
                    rows.append((pdf["symbol"].iloc[i], pdf["ts"].iloc[i], name, None,
                                 f"{type(exc).__name__}: {exc}"))
        return pd.DataFrame(rows, columns=["symbol", "ts", "strategy", "signal", "error"])
    return run


def run_series_strategies(bars: DataFrame, strategies: dict[str, SeriesStrategy], lookback: int | None = None) -> DataFrame:
    """Signals of every strategy on every bar, with the error text where a strategy failed."""
    cols = ["symbol", "ts", "open", "high", "low", "close", "volume"]
    return bars.select(*cols).groupBy("symbol").applyInPandas(_runner(strategies, lookback), OUTPUT_SCHEMA)


def momentum_strategy(history: pd.DataFrame, n: int = 10) -> int:
    """+1 when the close is above the close n bars back, -1 below, 0 otherwise or without history."""
    if len(history) <= n:
        return 0
    now, then = history["close"].iloc[-1], history["close"].iloc[-1 - n]
    return 1 if now > then else (-1 if now < then else 0)


def breakout_strategy(history: pd.DataFrame, n: int = 20) -> int:
    """+1 on a close above the prior n-bar high, -1 below the prior low; needs n prior bars."""
    if len(history) <= n:
        raise ValueError(f"needs {n + 1} bars, has {len(history)}")
    prior = history.iloc[-1 - n:-1]
    close = history["close"].iloc[-1]
    if close > prior["high"].max():
        return 1
    if close < prior["low"].min():
        return -1
    return 0
