"""Strategy evaluation jobs: ledgers, fills, parameter sweeps, stress scenarios and
the strategy registry, all over the clean daily bars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import running, series_window
from tidemark.operators import backtest, ledgers, scenarios, signals
from tidemark.operators.indicators import rsi_simple
from tidemark.sources.daily_bars import load_daily_bars


def price_above_sma_fills(spark: SparkSession, root: str, n: int = 20, fee: float = 0.001) -> DataFrame:
    """One-unit fills of a close-above-SMA strategy, at the next bar's open with a commission.

    The state turns long when close > SMA and flat when close < SMA (equal or
    NULL keeps it); each change orders one unit, filled at the next open.
    """
    bars = load_daily_bars(spark, root)
    w = series_window(["symbol"])
    from tidemark.operators.indicators import sma
    out = bars.withColumn("_sma", sma("close", n, w))
    vote = F.when(F.col("close") > F.col("_sma"), 1).when(F.col("close") < F.col("_sma"), 0)
    out = out.withColumn("_state", F.coalesce(F.last(vote, ignorenulls=True).over(running(w)), F.lit(0)))
    out = (out.withColumn("_prev", F.coalesce(F.lag("_state", 1).over(w), F.lit(0)))
              .withColumn("fill_ts", F.lead("ts", 1).over(w))
              .withColumn("price", F.lead("open", 1).over(w)))
    fills = out.filter((F.col("_state") != F.col("_prev")) & F.col("fill_ts").isNotNull())
    return fills.select("symbol", F.col("ts").alias("signal_ts"), "fill_ts",
                        F.when(F.col("_state") == 1, "buy").otherwise("sell").alias("side"),
                        "price", (F.col("price") * fee).alias("commission"))


def stop_take_positions(spark: SparkSession, root: str) -> DataFrame:
    """10% trend positions held until a 2% stop or 5% take level, with 0.1% transaction costs."""
    bars = signals.ma_trend_signal(load_daily_bars(spark, root), name="raw")
    return ledgers.stop_take_positions(bars, ["symbol"])


def whole_share_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Whole-share paper trading per equity from 100,000 cash on the 20/50 trend signal."""
    bars = signals.ma_trend_signal(load_daily_bars(spark, root))
    return ledgers.whole_share_ledger(bars, ["symbol"])


def transition_table(spark: SparkSession, root: str) -> DataFrame:
    """The RSI action log replayed as a whole-share episode per equity, with each step's reward."""
    bars = signals.rsi_level_signal(load_daily_bars(spark, root))
    bars = bars.withColumn("next_close", F.lead("close", 1).over(series_window(["symbol"])))
    return ledgers.transition_table(bars, ["symbol"])


def shared_cash_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One 1,000,000 cash pool trading every equity by date on trend scores, with daily equity."""
    bars = signals.ma_trend_signal(load_daily_bars(spark, root), name="score")
    return ledgers.shared_cash_ledger(bars, []).select("ts", "cash", "holdings_value", "equity")


RSI_GRID = {"period": [7, 14, 21], "overbought": [70, 75, 80], "oversold": [20, 25, 30]}


def grid_search_rsi(spark: SparkSession, root: str, grid: dict[str, list[int]] | None = None) -> DataFrame:
    """Mean backtest return across equities of every RSI parameter combination, best one marked.

    One RSI column per distinct period is computed in a single window pass;
    the grid is then expanded per bar (a fixed, small factor) and each
    combination is backtested as its own series key.
    """
    grid = grid or RSI_GRID
    bars = load_daily_bars(spark, root)
    w = series_window(["symbol"])
    for p in grid["period"]:
        bars = bars.withColumn(f"_rsi{p}", rsi_simple("close", p, w))
    combos = [F.struct(F.lit(p).alias("period"), F.lit(o).alias("overbought"), F.lit(s).alias("oversold"))
              for p in grid["period"] for o in grid["overbought"] for s in grid["oversold"]]
    expanded = bars.withColumn("_c", F.explode(F.array(*combos))).select("*", "_c.*").drop("_c")
    rsi = F.lit(None).cast("double")
    for p in grid["period"]:
        rsi = F.when(F.col("period") == p, F.col(f"_rsi{p}")).otherwise(rsi)
    sig = expanded.withColumn("signal", F.when(rsi > F.col("overbought"), -1)
                              .when(rsi < F.col("oversold"), 1).otherwise(0))
    keys = ["symbol", "period", "overbought", "oversold"]
    summary = backtest.backtest_summary(sig, keys)
    means = summary.groupBy("period", "overbought", "oversold").agg(F.avg("return_pct").alias("mean_return_pct"))
    # 27 rows: one global ordering picks the best, ties to the earliest combination.
    best = F.row_number().over(Window.orderBy(F.col("mean_return_pct").desc_nulls_last(),
                                              "period", "overbought", "oversold"))
    return means.withColumn("is_best", best == 1).select(
        F.col("period").cast("int"), F.col("overbought").cast("int"), F.col("oversold").cast("int"),
        "mean_return_pct", "is_best")


def refine_search_ma(spark: SparkSession, root: str, short_range: tuple[int, int] = (10, 50),
                     long_range: tuple[int, int] = (20, 200)) -> DataFrame:
    """Integer short/long windows of the crossover that maximise the mean backtest return.

    Rounds of candidates are scored in one Spark job each (coarse grid,
    then finer steps around the best); the winner is re-scored with the
    plain crossover backtest so the reported objective is exact.
    """
    bars = load_daily_bars(spark, root).select("symbol", "ts", "close")
    short, long = scenarios.search_crossover_windows(bars, short_range, long_range)
    sig = signals.ma_crossover_signal(bars, short=short, long=long)
    result = backtest.backtest_summary(sig).agg(F.avg("return_pct").alias("mean_return_pct"))
    return result.select(F.lit(short).cast("int").alias("short_window"),
                         F.lit(long).cast("int").alias("long_window"), "mean_return_pct")


def condition_stress_test(spark: SparkSession, root: str, runs: int = 100, seed: int = 7) -> DataFrame:
    """Both strategy backtests under shocked closes, 100 runs per condition, summarised per symbol."""
    return scenarios.condition_stress(load_daily_bars(spark, root), runs=runs, seed=seed)


StrategyFn = Callable[[DataFrame], DataFrame]


def crossover_strategy(bars: DataFrame) -> DataFrame:
    return signals.ma_crossover_signal(bars)


def rsi_strategy(bars: DataFrame) -> DataFrame:
    return signals.rsi_level_signal(bars)


BUILT_IN_STRATEGIES: dict[str, StrategyFn] = {"ma_crossover": crossover_strategy, "rsi": rsi_strategy}


def run_strategies(bars: DataFrame, registry: dict[str, StrategyFn] | None = None) -> DataFrame:
    """Signals of every registered strategy in long form (symbol, ts, strategy, signal).

    A strategy is a DataFrame function that adds an integer ``signal``
    column to the bars; a user entry under a built-in name replaces it.
    Each strategy runs through ``transform`` on the same bars, so all of
    them share one scan and one partitioning.
    """
    strategies = dict(BUILT_IN_STRATEGIES)
    strategies.update(registry or {})
    parts = []
    for name, fn in strategies.items():
        out = bars.transform(fn).select("symbol", "ts", F.lit(name).alias("strategy"),
                                        F.col("signal").cast("int").alias("signal"))
        parts.append(out)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def apply_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Built-in crossover and RSI signals for every clean bar, in long form."""
    return run_strategies(load_daily_bars(spark, root))


def equity_curve(spark: SparkSession, root: str, short: int = 20, long: int = 50) -> DataFrame:
    """Per bar: the 20/50 trend position's return and its running compounded equity (from 1).

    strategy_ret = previous bar's position x this bar's return (NULL on the
    first bar); equity = running product of (1 + strategy_ret), skipping NULLs;
    drawdown = equity / running peak - 1.
    """
    from tidemark.operators.indicators import with_returns
    bars = signals.ma_trend_signal(with_returns(load_daily_bars(spark, root)), short=short, long=long,
                                   name="position")
    w = series_window(["symbol"])
    s = F.lag("position", 1).over(w) * F.col("ret")
    out = bars.withColumn("strategy_ret", s)
    growth = F.coalesce(1 + F.col("strategy_ret"), F.lit(1.0))
    out = out.withColumn("equity", F.product(growth).over(running(w)))
    out = out.withColumn("drawdown", F.col("equity") / F.max("equity").over(running(w)) - 1)
    return out.select("symbol", "ts", "position", "strategy_ret", "equity", "drawdown")


def transaction_costs(spark: SparkSession, root: str, rate: float = 0.001) -> DataFrame:
    """Per bar: cost of changing the 10% stop/take position (|change| x close x rate) and its running total."""
    bars = signals.ma_trend_signal(load_daily_bars(spark, root), name="raw")
    return ledgers.stop_take_positions(bars, ["symbol"], cost_rate=rate).select(
        "symbol", "ts", "position", "cost", "total_cost")
