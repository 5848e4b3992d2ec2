"""Streaming hourly bars from ticks, and per-bar signals and alerts on the closed bars.

Bars: ticks that arrive more than ``lateness`` after their trade time are
dropped for good; replays are removed by tick_id within the watermark (a
replay older than the watermark is late and dropped too); the remaining
ticks are aggregated into UTC hours, and an hour is written once the
watermark (largest trade time seen minus ``lateness``) passes its end, so a
written bar is final.

Signals and alerts keep per-(pair, venue) state across micro-batches with
``applyInPandasWithState``: the last closes needed by the longest window and
the number of bars seen, so the state is bounded per key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions.columns import usable_price

BAR_COLUMNS = ["symbol", "venue", "ts", "open", "high", "low", "close", "volume", "trades"]


def counted_ticks(ticks: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """Ticks that count: on time (received within the lateness), first copy of each tick_id, usable."""
    on_time = (F.unix_micros("received_at") - F.unix_micros("ts")) <= lateness_minutes * 60_000_000
    watermarked = ticks.withWatermark("ts", f"{lateness_minutes} minutes")
    return (watermarked.filter(on_time)
                       .dropDuplicatesWithinWatermark(["tick_id"])
                       .filter(usable_price("price") & F.col("size").isNotNull()))


def closed_bars(ticks: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """Final hourly OHLCV bars per (symbol, venue) from a tick stream (append mode)."""
    t = counted_ticks(ticks, lateness_minutes).withColumn("_order", F.struct("ts", "tick_id"))
    agg = t.groupBy(F.window("ts", "1 hour").alias("w"), "symbol", "venue").agg(
        F.min_by("price", "_order").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_order").alias("close"), F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"))
    return agg.select("symbol", "venue", F.col("w.start").alias("ts"), "open", "high", "low", "close", "volume",
                      "trades")


SIGNAL_SCHEMA = ("symbol string, venue string, ts timestamp, sma20 double, sma50 double, trend_signal int, "
                 "rsi double, rsi_signal int")
SIGNAL_STATE = "closes array<double>, seen long, last_ts timestamp"


def _windows(values: np.ndarray, n: int) -> np.ndarray:
    """Each n neighbouring values as a row of its own."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(values, n))


def _last(values: np.ndarray, rows: int) -> np.ndarray:
    """The last ``rows`` of ``values``, with NaN in front where there are fewer, for the ``rows`` newest bars of a series."""
    found = values[-rows:]
    return np.concatenate([np.full(rows - len(found), np.nan), found])


def _simple_rsi(closes: np.ndarray, n: int = 14) -> np.ndarray:
    """Simple RSI of the last n deltas of each bar from the n-th on; the first delta is 0, and flat windows have none."""
    deltas = _windows(np.diff(closes, prepend=closes[0]), n)
    gain, loss = (sum(np.maximum(sign * deltas, 0.0).T) / n for sign in (1, -1))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(loss > 0, 100.0 - 100.0 / (1.0 + gain / loss), np.where(gain > 0, 100.0, np.nan))


def _new_bars(batches: Iterator[pd.DataFrame], last_ts) -> pd.DataFrame | None:
    """Bars later than the last one seen, in order and once each; None without any rows."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    bars = pd.concat(frames).sort_values("ts").drop_duplicates("ts")
    return bars if last_ts is None else bars[bars["ts"] > last_ts]


def _signal_rows(key, batches: Iterator[pd.DataFrame], state):
    closes, seen, last_ts = state.get if state.exists else ([], 0, None)
    bars = _new_bars(batches, last_ts)
    if bars is None or bars.empty:
        return
    rows = len(bars)
    # The state holds more closes than any window needs, so only the first bar of a series has no delta.
    closes = np.concatenate([np.asarray(closes, dtype=float), bars["close"].to_numpy(float)])
    sma20, sma50 = (_last(_windows(closes, n).mean(axis=1) if len(closes) >= n else closes[:0], rows) for n in (20, 50))
    rsi = _last(_simple_rsi(closes) if len(closes) >= 14 else closes[:0], rows)
    state.update((closes[-51:].tolist(), int(seen) + rows, bars["ts"].iloc[-1]))
    yield pd.DataFrame({"symbol": key[0], "venue": key[1], "ts": bars["ts"].to_numpy(), "sma20": sma20, "sma50": sma50,
                        "trend_signal": np.where(sma20 > sma50, 1, -1), "rsi": rsi,
                        "rsi_signal": np.where(rsi > 70, -1, np.where(rsi < 30, 1, 0))})


def bar_signals(bars: DataFrame) -> DataFrame:
    """Trend (SMA 20 vs 50) and simple 14-bar RSI signals on each closed bar, keyed by (symbol, venue)."""
    return bars.groupBy("symbol", "venue").applyInPandasWithState(
        _signal_rows, SIGNAL_SCHEMA, SIGNAL_STATE, "append", GroupStateTimeout.NoTimeout)


ALERT_SCHEMA = "symbol string, venue string, ts timestamp, range_vol double"
ALERT_STATE = "closes array<double>, last_ts timestamp"


def _alert_rows(limit: float, n: int):
    def run(key, batches: Iterator[pd.DataFrame], state):
        closes, last_ts = state.get if state.exists else ([], None)
        bars = _new_bars(batches, last_ts)
        if bars is None or bars.empty:
            return
        rows = len(bars)
        closes = np.concatenate([np.asarray(closes, dtype=float), bars["close"].to_numpy(float)])
        # Until n closes are known, a window holds all of them.
        short = [closes[:i] for i in range(1, min(n, len(closes) + 1))]
        whole = _windows(closes, n) if len(closes) >= n else np.empty((0, n))
        mean, top, low = (np.concatenate([[f(w) for w in short], f(whole, axis=1)])[-rows:] for f in (np.mean, np.max, np.min))
        range_vol = np.divide(top - low, mean, out=np.full(rows, np.nan), where=mean != 0)
        state.update((closes[-n:].tolist(), bars["ts"].iloc[-1]))
        found = range_vol > limit
        if found.any():
            yield pd.DataFrame({"symbol": key[0], "venue": key[1], "ts": bars["ts"].to_numpy()[found], "range_vol": range_vol[found]})
    return run


def volatility_alerts(bars: DataFrame, limit: float = 0.05, n: int = 24) -> DataFrame:
    """Alert rows for closed bars whose range over the last n closes exceeds ``limit`` of their mean."""
    return bars.groupBy("symbol", "venue").applyInPandasWithState(
        _alert_rows(limit, n), ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
