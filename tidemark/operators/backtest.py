"""All-in / all-out backtests derived from signal columns.

A long-flat strategy holds after a bar exactly when the last non-zero signal
up to that bar is +1 (a +1 while holding and a -1 while flat do nothing), so
the position comes from one running window and each trade is a change of it.
The cash arithmetic then runs over the trade rows only, in time order, as a
JVM ``aggregate``: units = cash / buy price; cash = units x sell price.  The
number of trade rows of a series is bounded by its number of bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import running, series_window

SYMBOL = ["symbol"]


def with_long_flat_position(signals: DataFrame, keys: list[str] = SYMBOL, signal: str = "signal",
                            name: str = "held") -> DataFrame:
    """held = True after a bar when the last non-zero signal so far is +1."""
    w = series_window(keys)
    last_nonzero = F.last(F.when(F.col(signal) != 0, F.col(signal)), ignorenulls=True).over(running(w))
    return signals.withColumn(name, F.coalesce(last_nonzero == 1, F.lit(False)))


def _with_trade_flags(signals: DataFrame, keys: list[str], signal: str) -> DataFrame:
    w = series_window(keys)
    held = with_long_flat_position(signals, keys, signal)
    prev = F.coalesce(F.lag("held", 1).over(w), F.lit(False))
    return held.withColumn("_trade", F.col("held") != prev)


def long_flat_trades(signals: DataFrame, keys: list[str] = SYMBOL, signal: str = "signal",
                     price: str = "close") -> DataFrame:
    """One row per trade: keys, ts, side ('buy' or 'sell') and price."""
    flagged = _with_trade_flags(signals, keys, signal)
    return (flagged.filter("_trade")
                   .select(*keys, "ts", F.when(F.col("held"), "buy").otherwise("sell").alias("side"),
                           F.col(price).alias("price")))


def _ledger(trades_array, cash: float):
    """Sequential cash/units replay over trades sorted by time, with the post-sale peak and drawdown."""
    init = F.struct(F.lit(float(cash)).alias("cash"), F.lit(0.0).alias("units"),
                    F.lit(None).cast("double").alias("peak"), F.lit(0.0).alias("max_dd"),
                    F.lit(0).cast("long").alias("sells"))

    def merge(acc, t):
        buy = t["side"] == "buy"
        sale_cash = acc["units"] * t["price"]
        peak = F.when(acc["peak"].isNull(), sale_cash).otherwise(F.greatest(acc["peak"], sale_cash))
        dd = F.when(peak > 0, (peak - sale_cash) / peak).otherwise(F.lit(0.0))
        return F.when(buy, F.struct(F.lit(0.0).alias("cash"), (acc["cash"] / t["price"]).alias("units"),
                                    acc["peak"].alias("peak"), acc["max_dd"].alias("max_dd"),
                                    acc["sells"].alias("sells"))) \
                .otherwise(F.struct(sale_cash.alias("cash"), F.lit(0.0).alias("units"), peak.alias("peak"),
                                    F.greatest(acc["max_dd"], dd).alias("max_dd"),
                                    (acc["sells"] + 1).alias("sells")))

    return F.aggregate(trades_array, init, merge)


def _replayed(signals: DataFrame, keys: list[str], signal: str, price: str, cash: float) -> DataFrame:
    flagged = _with_trade_flags(signals, keys, signal)
    trade = F.struct("ts", F.when(F.col("held"), "buy").otherwise("sell").alias("side"),
                     F.col(price).alias("price"))
    per_key = flagged.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_trade"), trade))).alias("_trades"),
        F.max_by(F.col(price), F.col("ts")).alias("last_price"))
    return per_key.withColumn("_end", _ledger(F.col("_trades"), cash))


def backtest_summary(signals: DataFrame, keys: list[str] = SYMBOL, signal: str = "signal",
                     price: str = "close", cash: float = 10000.0) -> DataFrame:
    """Final balance (open position marked at the last close), return in percent and trade count."""
    out = _replayed(signals, keys, signal, price, cash)
    final = F.col("_end.cash") + F.col("_end.units") * F.col("last_price")
    return out.select(*keys, final.alias("final_balance"),
                      ((final / cash - 1) * 100).alias("return_pct"),
                      F.size("_trades").cast("long").alias("num_trades"))


def closed_trade_drawdown(signals: DataFrame, keys: list[str] = SYMBOL, signal: str = "signal",
                          price: str = "close", cash: float = 10000.0) -> DataFrame:
    """Sells and the largest fall (>= 0) from the running peak of the post-sale cash balance."""
    out = _replayed(signals, keys, signal, price, cash)
    return out.select(*keys, F.col("_end.sells").alias("sells"), F.col("_end.max_dd").alias("max_drawdown"))


def strategy_returns(positions: DataFrame, keys: list[str] = SYMBOL, position: str = "position",
                     name: str = "strategy_ret") -> DataFrame:
    """Previous bar's position x this bar's return; shorts allowed."""
    w = series_window(keys)
    return positions.withColumn(name, F.lag(position, 1).over(w) * F.col("ret"))


def backtest_summaries(signals: DataFrame, keys: list[str], signal_cols: dict[str, str], price: str = "close",
                       cash: float = 10000.0, name_col: str = "strategy") -> DataFrame:
    """Long/flat backtest summaries of several signal columns of the same bars, in one pass.

    All positions and trade flags come from windows over one partitioning and
    one sort; a single aggregate per key collects every strategy's trades.
    Output: keys, ``name_col``, final_balance, return_pct, num_trades.
    """
    w = series_window(keys)
    out = signals
    aggs = []
    for name, col in signal_cols.items():
        last_nonzero = F.last(F.when(F.col(col) != 0, F.col(col)), ignorenulls=True).over(running(w))
        out = out.withColumn(f"_held_{name}", F.coalesce(last_nonzero == 1, F.lit(False)))
        prev = F.coalesce(F.lag(f"_held_{name}", 1).over(w), F.lit(False))
        out = out.withColumn(f"_trade_{name}", F.col(f"_held_{name}") != prev)
        trade = F.struct("ts", F.when(F.col(f"_held_{name}"), "buy").otherwise("sell").alias("side"),
                         F.col(price).alias("price"))
        aggs.append(F.array_sort(F.collect_list(F.when(F.col(f"_trade_{name}"), trade))).alias(f"_trades_{name}"))
    per_key = out.groupBy(*keys).agg(*aggs, F.max_by(F.col(price), F.col("ts")).alias("last_price"))
    rows = []
    for name in signal_cols:
        end = _ledger(F.col(f"_trades_{name}"), cash)
        final = end["cash"] + end["units"] * F.col("last_price")
        rows.append(F.struct(F.lit(name).alias(name_col), final.alias("final_balance"),
                             ((final / cash - 1) * 100).alias("return_pct"),
                             F.size(f"_trades_{name}").cast("long").alias("num_trades")))
    return per_key.select(*keys, F.inline(F.array(*rows)))
