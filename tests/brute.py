"""Plain-Python row loops that restate each job's definition, used as test oracles."""

from __future__ import annotations

import math

import pandas as pd


def clean_bars(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.rename(columns={"stock_symbol": "symbol", "trade_date": "ts"}).drop_duplicates(["symbol", "ts"])
    df = df[df["close"].notna() & (df["close"] > 0)]
    return df.sort_values(["symbol", "ts"]).reset_index(drop=True)


def mean(xs):
    return sum(xs) / len(xs)


def crossover_signals(closes, short=20, long=50):
    out, prev_state = [], None
    for i in range(len(closes)):
        rn = i + 1
        s = round(mean(closes[max(0, i - short + 1):i + 1]), 9)
        lg = round(mean(closes[max(0, i - long + 1):i + 1]), 9)
        state = 1 if (s > lg and rn > short) else 0
        sig = 0 if prev_state is None else state - prev_state
        if rn < long:
            sig = 0
        out.append(sig)
        prev_state = state
    return out


def simple_rsi(closes, n=14):
    out = []
    deltas = [0.0] + [closes[i] - closes[i - 1] for i in range(1, len(closes))]
    for i in range(len(closes)):
        if i + 1 < n:
            out.append(None)
            continue
        window = deltas[i - n + 1:i + 1]
        g = mean([max(d, 0.0) for d in window])
        lo = mean([max(-d, 0.0) for d in window])
        if lo == 0 and g > 0:
            out.append(100.0)
        elif lo == 0 and g == 0:
            out.append(None)
        else:
            out.append(100 - 100 / (1 + g / lo))
    return out


def rsi_signals(closes, n=14, overbought=70, oversold=30):
    out = []
    for r in simple_rsi(closes, n):
        if r is None:
            out.append(0)
        elif r > overbought:
            out.append(-1)
        elif r < oversold:
            out.append(1)
        else:
            out.append(0)
    return out


def long_flat(closes, sigs, cash=10000.0):
    units, trades = 0.0, 0
    for c, s in zip(closes, sigs):
        if s == 1 and units == 0 and cash > 0:
            units, cash, trades = cash / c, 0.0, trades + 1
        elif s == -1 and units > 0:
            cash, units, trades = units * c, 0.0, trades + 1
    final = cash + units * closes[-1]
    return final, (final / 10000.0 - 1) * 100, trades


def wilder(closes, highs, lows, n=14):
    """rsi, atr, adx lists by the Wilder definitions."""
    m = len(closes)
    rsi, atr, adx = [None] * m, [None] * m, [None] * m
    ag = al = a = 0.0
    gs = ls = ts_ = 0.0
    s_tr = s_p = s_m = 0.0
    dxs, adx_v = 0.0, 0.0
    for i in range(1, m):
        r = i + 1
        d = closes[i] - closes[i - 1]
        gain, loss = max(d, 0.0), max(-d, 0.0)
        tr = max(highs[i] - lows[i], abs(highs[i] - closes[i - 1]), abs(lows[i] - closes[i - 1]))
        up, down = highs[i] - highs[i - 1], lows[i - 1] - lows[i]
        pdm = up if up > max(down, 0) else 0.0
        mdm = down if down > max(up, 0) else 0.0
        if r <= n + 1:
            gs += gain
            ls += loss
            ts_ += tr
            if r == n + 1:
                ag, al, a = gs / n, ls / n, ts_ / n
        else:
            ag = (ag * (n - 1) + gain) / n
            al = (al * (n - 1) + loss) / n
            a = (a * (n - 1) + tr) / n
        if r >= n + 1:
            rsi[i] = (100.0 if ag > 0 else 0.0) if al == 0 else 100 - 100 / (1 + ag / al)
            atr[i] = a
        if r <= n:
            s_tr += tr
            s_p += pdm
            s_m += mdm
        else:
            s_tr = s_tr - s_tr / n + tr
            s_p = s_p - s_p / n + pdm
            s_m = s_m - s_m / n + mdm
            dp = 100 * s_p / s_tr if s_tr else 0.0
            dm = 100 * s_m / s_tr if s_tr else 0.0
            dx = 100 * abs(dp - dm) / (dp + dm) if dp + dm else 0.0
            if r <= 2 * n:
                dxs += dx
                if r == 2 * n:
                    adx_v = dxs / n
            else:
                adx_v = (adx_v * (n - 1) + dx) / n
            if r >= 2 * n:
                adx[i] = adx_v
    return rsi, atr, adx


def close_enough(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
