"""Path-dependent ledgers: positions and cash that depend on earlier decisions.

These are sequential within a key (a symbol, a portfolio or an account), so
they run as ordered scans (``scan.ordered_scan``): parallel across keys,
streaming through each key's rows in time order with bounded memory.
Signals and prices are computed beforehand with windows; the scan only
carries the state that a window cannot express.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.operators.scan import ordered_scan


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def stop_take_positions(signals: DataFrame, keys: list[str], size: float = 0.1, stop: float = 0.02,
                        take: float = 0.05, cost_rate: float = 0.001) -> DataFrame:
    """Positions held until the price moves ``-stop`` or ``+take`` from entry, with per-bar costs.

    Input columns: keys, ts, close, raw (+1/-1).  The first row shows raw x
    size but opens nothing.  When flat, a row opens raw x size at its close;
    when open, a move beyond either level (direction ignored) flattens the
    position on that row.  cost = |change of position| x close x rate.
    """
    key_types = [signals.schema[k].dataType for k in keys]
    schema = _schema([(k, t) for k, t in zip(keys, key_types)] +
                     [("ts", signals.schema["ts"].dataType), ("position", T.DoubleType()),
                      ("cost", T.DoubleType()), ("total_cost", T.DoubleType())])

    def step(seg: pd.DataFrame, state):
        s = state or {"first": True, "open": False, "entry": 0.0, "pos": 0.0, "total": 0.0}
        closes = seg["close"].to_numpy(dtype=float)
        raws = seg["raw"].to_numpy(dtype=float)
        pos_out, cost_out, total_out = [], [], []
        for c, raw in zip(closes, raws):
            if s["first"]:
                s["first"] = False
                s["pos"] = raw * size
                pos_out.append(s["pos"])
                cost_out.append(None)
                total_out.append(None)
                continue
            prev = s["pos"]
            if not s["open"]:
                s["pos"], s["entry"], s["open"] = raw * size, c, True
            else:
                change = (c - s["entry"]) / s["entry"]
                if change <= -stop or change >= take:
                    s["pos"], s["open"] = 0.0, False
            cost = abs(s["pos"] - prev) * c * cost_rate
            s["total"] += cost
            pos_out.append(s["pos"])
            cost_out.append(cost)
            total_out.append(s["total"])
        out = seg[keys + ["ts"]].copy()
        out["position"] = pos_out
        out["cost"] = pd.array(cost_out, dtype="Float64")
        out["total_cost"] = pd.array(total_out, dtype="Float64")
        return out, s

    return ordered_scan(signals.select(*keys, "ts", "close", "raw"), keys, ["ts"], step, schema)


def whole_share_ledger(signals: DataFrame, keys: list[str], cash: float = 100000.0) -> DataFrame:
    """Whole-share paper trading on a +1/-1 signal; the first row never trades.

    +1 with no shares buys floor(cash / close); -1 with shares sells all.
    Output per row: shares, cash and total value after the row's action.
    """
    key_types = [signals.schema[k].dataType for k in keys]
    schema = _schema([(k, t) for k, t in zip(keys, key_types)] +
                     [("ts", signals.schema["ts"].dataType), ("shares", T.LongType()),
                      ("cash", T.DoubleType()), ("total_value", T.DoubleType())])

    def step(seg: pd.DataFrame, state):
        s = state or {"first": True, "cash": float(cash), "shares": 0}
        closes = seg["close"].to_numpy(dtype=float)
        sigs = seg["signal"].to_numpy()
        shares_out, cash_out, value_out = [], [], []
        for c, sig in zip(closes, sigs):
            if s["first"]:
                s["first"] = False
            elif sig == 1 and s["shares"] == 0:
                n = math.floor(s["cash"] / c)
                s["shares"], s["cash"] = n, s["cash"] - n * c
            elif sig == -1 and s["shares"] > 0:
                s["cash"], s["shares"] = s["cash"] + s["shares"] * c, 0
            shares_out.append(s["shares"])
            cash_out.append(s["cash"])
            value_out.append(s["cash"] + s["shares"] * c)
        out = seg[keys + ["ts"]].copy()
        out["shares"] = np.array(shares_out, dtype="int64")
        out["cash"] = cash_out
        out["total_value"] = value_out
        return out, s

    return ordered_scan(signals.select(*keys, "ts", "close", "signal"), keys, ["ts"], step, schema)


def transition_table(signals: DataFrame, keys: list[str], cash: float = 10000.0) -> DataFrame:
    """Replay a +1/-1/0 action log as a whole-share episode and record each step's reward.

    Input: keys, ts, close, next_close, signal.  Action 1 (signal +1) buys
    floor(cash / close) if flat, 2 (signal -1) sells all, 0 holds.  reward =
    (next_close / close - 1) x shares after the action; the last row of each
    key has no next close and is dropped.
    """
    key_types = [signals.schema[k].dataType for k in keys]
    schema = _schema([(k, t) for k, t in zip(keys, key_types)] +
                     [("ts", signals.schema["ts"].dataType), ("action", T.IntegerType()),
                      ("shares", T.LongType()), ("cash", T.DoubleType()), ("reward", T.DoubleType())])

    def step(seg: pd.DataFrame, state):
        s = state or {"cash": float(cash), "shares": 0}
        rows = []
        for c, nxt, sig in zip(seg["close"].to_numpy(dtype=float), seg["next_close"].to_numpy(dtype=float),
                               seg["signal"].to_numpy()):
            action = 1 if sig == 1 else (2 if sig == -1 else 0)
            if action == 1 and s["shares"] == 0:
                n = math.floor(s["cash"] / c)
                s["shares"], s["cash"] = n, s["cash"] - n * c
            elif action == 2 and s["shares"] > 0:
                s["cash"], s["shares"] = s["cash"] + s["shares"] * c, 0
            reward = (nxt / c - 1) * s["shares"] + 0.0 if not np.isnan(nxt) else np.nan
            rows.append((action, s["shares"], s["cash"], reward, not np.isnan(nxt)))
        out = seg[keys + ["ts"]].copy()
        out["action"] = np.array([r[0] for r in rows], dtype="int32")
        out["shares"] = np.array([r[1] for r in rows], dtype="int64")
        out["cash"] = [r[2] for r in rows]
        out["reward"] = [r[3] for r in rows]
        keep = np.array([r[4] for r in rows], dtype=bool)
        return out[keep], s

    return ordered_scan(signals.select(*keys, "ts", "close", "next_close", "signal"), keys, ["ts"], step, schema)


def guarded_trades(decisions: DataFrame, keys: list[str], balance: float, day_loss: float = 0.05) -> DataFrame:
    """Trade each series' decisions with one position at a time, stops and a daily loss halt.

    Input columns: keys, ts, day, open, low, close, decision, quantity (sized for
    ``balance``) and stop.  An open position is sold when a bar reaches its
    stop, at the stop or a lower open, or else at the close of a bar that decides to sell.  A
    flat series buys on a buy decision, its quantity in proportion to the balance it has by
    then, unless the losses realised since the day began exceed ``day_loss``
    of that day's first balance.  Every input row comes back with its trade, if any.
    """
    added = [("side", T.StringType()), ("traded", T.DoubleType()), ("price", T.DoubleType()), ("profit", T.DoubleType()),
             ("halted", T.BooleanType())]
    schema = T.StructType([*decisions.schema.fields, *_schema(added).fields])
    used = ["day", "open", "low", "close", "decision", "quantity", "stop"]

    def step(seg: pd.DataFrame, state):
        s = state or {"balance": balance, "held": 0.0, "paid": 0.0, "stop": 0.0, "day": None, "start": balance, "lost": 0.0}
        rows = []
        for day, open_, low, close, decision, quantity, stop in seg[used].itertuples(index=False):
            if day != s["day"]:
                s.update(day=day, start=s["balance"], lost=0.0)
            trade = (None, None, None, None)
            stopped = s["held"] > 0 and low <= s["stop"]
            if stopped or s["held"] > 0 and decision == "sell":
                price = min(open_, s["stop"]) if stopped else close
                profit = s["held"] * (price - s["paid"])
                trade = ("SELL", s["held"], price, profit)
                s["balance"] += profit
                s["lost"] += max(0.0, -profit)
                s["held"] = 0.0
            halted = s["lost"] > day_loss * s["start"]
            if trade[0] is None and not s["held"] and not halted and decision == "buy" and quantity > 0:
                s.update(held=quantity * s["balance"] / balance, paid=close, stop=stop)
                trade = ("BUY", s["held"], close, None)
            rows.append((*trade, halted))
        out = pd.DataFrame(rows, columns=[name for name, _ in added], index=seg.index)
        return pd.concat([seg, out.astype({"traded": float, "price": float, "profit": float})], axis=1), s

    return ordered_scan(decisions, keys, ["ts"], step, schema)


def shared_cash_ledger(scores: DataFrame, portfolio_keys: list[str], cash: float = 1_000_000.0,
                       fraction: float = 0.1, arranged: bool = False) -> DataFrame:
    """One cash pool trading all symbols of a portfolio, by date and then symbol.

    Input: portfolio keys, ts, symbol, close, score.  score > 0 and cash >
    close buys floor(fraction x cash / close) more shares; score < 0 sells
    all shares of the symbol.  One output row per date: cash after the date,
    holdings marked at each symbol's latest close, and equity.  Holdings are
    never added back to cash.  State is the cash and one share count and
    last close per symbol, so memory is bounded by the universe, not history.

    Where ``close`` is an array, each of its places is a portfolio of its own that
    trades by the same scores; cash, holdings and equity are then arrays too.  ``arranged``
    says that each portfolio's rows already lie in one task, by date and symbol.
    """
    if isinstance(scores.schema["close"].dataType, T.ArrayType):
        return _side_by_side_ledgers(scores, portfolio_keys, cash, fraction, arranged)
    key_types = [scores.schema[k].dataType for k in portfolio_keys]
    schema = _schema([(k, t) for k, t in zip(portfolio_keys, key_types)] +
                     [("ts", scores.schema["ts"].dataType), ("cash", T.DoubleType()),
                      ("holdings_value", T.DoubleType()), ("equity", T.DoubleType())])

    def day_row(key, s):
        value = sum(s["shares"][sym] * s["last"][sym] for sym in s["shares"])
        row = dict(zip(portfolio_keys, key))
        row.update({"ts": s["day"], "cash": s["cash"], "holdings_value": float(value),
                    "equity": s["cash"] + float(value)})
        return row

    def step(seg: pd.DataFrame, state):
        s = state or {"cash": float(cash), "shares": {}, "last": {}, "day": None}
        key = tuple(seg.iloc[0][k] for k in portfolio_keys)
        rows = []
        for day, sym, c, score in zip(seg["ts"], seg["symbol"], seg["close"].to_numpy(dtype=float),
                                      seg["score"].to_numpy()):
            if s["day"] is not None and day != s["day"]:
                rows.append(day_row(key, s))
            s["day"] = day
            s["last"][sym] = c
            held = s["shares"].get(sym, 0)
            if score > 0 and s["cash"] > c:
                n = math.floor(fraction * s["cash"] / c)
                s["shares"][sym] = held + n
                s["cash"] -= n * c
            elif score < 0 and held > 0:
                s["cash"] += held * c
                s["shares"][sym] = 0
            else:
                s["shares"].setdefault(sym, held)
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields]), s

    def finish(key, s):
        if s is None or s["day"] is None:
            return None
        return pd.DataFrame([day_row(key, s)], columns=[f.name for f in schema.fields])

    cols = portfolio_keys + ["ts", "symbol", "close", "score"]
    return ordered_scan(scores.select(*cols), portfolio_keys, ["ts", "symbol"], step, schema, finish=finish, arranged=arranged)


def _side_by_side_ledgers(scores: DataFrame, keys: list[str], cash: float, fraction: float, arranged: bool) -> DataFrame:
    """``shared_cash_ledger`` for many portfolios at once, one for each place of the array ``close``."""
    amounts = ["cash", "holdings_value", "equity"]
    schema = _schema([(k, scores.schema[k].dataType) for k in [*keys, "ts"]] + [(a, T.ArrayType(T.DoubleType())) for a in amounts])

    def day_row(key, s):
        value = (s["shares"] * s["last"]).sum(axis=0)
        return (*key, s["day"], s["cash"].copy(), value, s["cash"] + value)

    def step(seg: pd.DataFrame, state):
        closes = np.stack(seg["close"].to_numpy())
        none = np.zeros((0, closes.shape[1]))
        s = state or {"cash": np.full(closes.shape[1], float(cash)), "shares": none, "last": none, "at": {}, "day": None}
        key, rows, at = tuple(seg.iloc[0][k] for k in keys), [], s["at"]
        # Nothing is bought without a price: the number in its place is above any cash.
        prices = np.where(np.isfinite(closes), closes, 1e300)
        for day, sym, c, price, score in zip(seg["ts"], seg["symbol"], closes, prices, seg["score"].to_numpy()):
            if day != s["day"]:
                if s["day"] is not None:
                    rows.append(day_row(key, s))
                s["day"] = day
            i = at.setdefault(sym, len(at))
            if i == len(s["last"]):
                # Room for as many symbols again; those without a row yet have no shares and no value.
                s["shares"], s["last"] = (np.concatenate([a, np.zeros((max(i, 16), len(c)))]) for a in (s["shares"], s["last"]))
            s["last"][i] = c
            if score > 0:
                bought = s["cash"] * fraction
                bought /= price
                np.floor(bought, out=bought)
                bought *= s["cash"] > price
                s["shares"][i] += bought
                bought *= price
                s["cash"] -= bought
            elif score < 0:
                s["cash"] += s["shares"][i] * price
                s["shares"][i] = 0.0
        return pd.DataFrame(rows, columns=schema.names), s

    def finish(key, s):
        return pd.DataFrame([day_row(key, s)], columns=schema.names)

    cols = [*keys, "ts", "symbol", "close", "score"]
    return ordered_scan(scores.select(*cols), keys, ["ts", "symbol"], step, schema, finish=finish, arranged=arranged)


def order_acceptance(orders: DataFrame) -> DataFrame:
    """Paper-trading acceptance per account, in ts order with ties by trade_id.

    Input: trade_id, account_id, symbol, ts, side (normalised or NULL when
    invalid), quantity, price, initial_capital.  Cash and holdings are shared
    across venues; a BUY needs quantity x price <= cash, a SELL quantity <=
    the holding.  Rejections change nothing.
    """
    schema = _schema([("trade_id", T.LongType()), ("account_id", T.LongType()), ("symbol", T.StringType()),
                      ("accepted", T.BooleanType()), ("cash_after", T.DoubleType()),
                      ("holding_after", T.DoubleType())])

    def step(seg: pd.DataFrame, state):
        s = state or {"cash": None, "hold": {}}
        if s["cash"] is None:
            cap = seg["initial_capital"].iloc[0]
            s["cash"] = 0.0 if pd.isna(cap) else float(cap)
        acc, cash_after, hold_after = [], [], []
        for sym, side, q, p in zip(seg["symbol"], seg["side"], seg["quantity"].to_numpy(dtype=float),
                                   seg["price"].to_numpy(dtype=float)):
            held = s["hold"].get(sym, 0.0)
            ok = False
            if side == "BUY" and q * p <= s["cash"]:
                s["cash"] -= q * p
                held += q
                ok = True
            elif side == "SELL" and q <= held:
                held -= q
                s["cash"] += q * p
                ok = True
            s["hold"][sym] = held
            acc.append(ok)
            cash_after.append(s["cash"])
            hold_after.append(held)
        out = seg[["trade_id", "account_id", "symbol"]].copy()
        out["accepted"] = acc
        out["cash_after"] = cash_after
        out["holding_after"] = hold_after
        return out, s

    cols = ["trade_id", "account_id", "symbol", "ts", "side", "quantity", "price", "initial_capital"]
    return ordered_scan(orders.select(*cols), ["account_id"], ["ts", "trade_id"], step, schema)


def roi_milestones(values: DataFrame, keys: list[str], step_up: float = 0.1) -> DataFrame:
    """Emit when value >= baseline x (1 + step_up); the baseline then moves to that value.

    Input: keys, ts, value.  The baseline starts at the first value.
    """
    key_types = [values.schema[k].dataType for k in keys]
    schema = _schema([(k, t) for k, t in zip(keys, key_types)] +
                     [("ts", values.schema["ts"].dataType), ("value", T.DoubleType()),
                      ("previous_baseline", T.DoubleType())])

    def step(seg: pd.DataFrame, state):
        s = state or {"base": None}
        rows = []
        for i, (ts, v) in enumerate(zip(seg["ts"], seg["value"].to_numpy(dtype=float))):
            if s["base"] is None:
                s["base"] = v
                continue
            if np.isnan(v):
                continue
            if s["base"] > 0 and v >= s["base"] * (1 + step_up):
                rows.append(tuple(seg.iloc[i][k] for k in keys) + (ts, v, s["base"]))
                s["base"] = v
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields]), s

    return ordered_scan(values.select(*keys, "ts", "value"), keys, ["ts"], step, schema)
