"""Daily equity bar jobs: loading, indicators, signals and strategy backtests.

Each job takes ``(spark, root)``, where ``root`` holds the landed tables as
``<name>.parquet``, and returns a DataFrame.  All of them start from the clean
daily bars and window per symbol over ``ts``, so one shuffle on the symbol
serves every indicator of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import backtest, indicators, signals
from tidemark.operators.recurrences import with_recurrences
from tidemark.sources.daily_bars import BAR_COLUMNS, load_daily_bars


def load_daily_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily bar table every other daily job reads, written with its quarantine."""
    from tidemark.sources.daily_bars import quarantined_daily_bars
    from tidemark.sources.sinks import publish
    from tidemark.sources.tables import read_table
    raw = read_table(spark, root, "daily_bars")
    clean = load_daily_bars(spark, root).select(*BAR_COLUMNS)
    return publish(spark, clean, "clean_daily_bars", extra={"quarantine": quarantined_daily_bars(raw)})


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log close-to-close returns per bar; NULL on each symbol's first bar."""
    bars = indicators.with_returns(load_daily_bars(spark, root))
    return bars.select("symbol", "ts", "close", "ret", "log_ret")


def trend_features(spark: SparkSession, root: str) -> DataFrame:
    """SMA 20/50/200 (full windows), close / SMA50 and 10-bar mean return."""
    out = indicators.with_trend_features(load_daily_bars(spark, root))
    return out.select("symbol", "ts", "sma20", "sma50", "sma200", "price_to_sma50", "momentum10")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar sample deviation of returns and of closes."""
    out = indicators.with_rolling_volatility(load_daily_bars(spark, root))
    return out.select("symbol", "ts", "ret_std20", "price_std20")


def rsi_wilder(spark: SparkSession, root: str) -> DataFrame:
    """Wilder-smoothed 14-bar RSI."""
    return with_recurrences(load_daily_bars(spark, root)).select("symbol", "ts", "rsi")


def ema_macd(spark: SparkSession, root: str) -> DataFrame:
    """EMA 12/26, MACD histogram form and the seeded MACD line."""
    return with_recurrences(load_daily_bars(spark, root)).select(
        "symbol", "ts", "ema12", "ema26", "macd_hist", "macd_line")


def atr_adx(spark: SparkSession, root: str) -> DataFrame:
    """Average true range and average directional index, 14 bars, Wilder smoothing."""
    return with_recurrences(load_daily_bars(spark, root)).select("symbol", "ts", "atr", "adx")


def bollinger_squeeze(spark: SparkSession, root: str) -> DataFrame:
    """Five-bar Bollinger bands, relative width and its 252-bar percentile rank."""
    out = indicators.with_bollinger(load_daily_bars(spark, root))
    return out.select("symbol", "ts", "middle", "upper", "lower", "width", "squeeze_rank")


def volume_indicators(spark: SparkSession, root: str) -> DataFrame:
    """On-balance volume and the 14-bar money flow index."""
    out = indicators.with_volume_indicators(load_daily_bars(spark, root))
    return out.select("symbol", "ts", "obv", "mfi")


def trailing_stop(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 5% stop from the highest close so far, and the bars below it."""
    out = indicators.with_trailing_stop(load_daily_bars(spark, root))
    return out.select("symbol", "ts", "stop", "forced_exit")


def rolling_beta(spark: SparkSession, root: str) -> DataFrame:
    """252-bar beta of each equity to the equal-weight index of all equities."""
    out = indicators.with_rolling_beta(indicators.with_returns(load_daily_bars(spark, root)))
    return out.select("symbol", "ts", "market_ret", "beta")


def regime_band(spark: SparkSession, root: str) -> DataFrame:
    """Bull / Bear / Neutral by the bar's return against the trailing 252-bar mean +/- deviation."""
    out = indicators.with_regime_band(indicators.with_returns(load_daily_bars(spark, root)))
    return out.select("symbol", "ts", "regime")


def ma_crossover_backtest(spark: SparkSession, root: str, short: int = 20, long: int = 50,
                          cash: float = 10000.0) -> DataFrame:
    """What a short/long moving-average crossover, all in and all out, returned per equity."""
    sig = signals.ma_crossover_signal(load_daily_bars(spark, root), short=short, long=long)
    return backtest.backtest_summary(sig, cash=cash)


def rsi_backtest(spark: SparkSession, root: str, n: int = 14, overbought: float = 70,
                 oversold: float = 30, cash: float = 10000.0) -> DataFrame:
    """What an RSI level strategy (buy below oversold, sell above overbought) returned per equity."""
    sig = signals.rsi_level_signal(load_daily_bars(spark, root), n=n, overbought=overbought,
                                   oversold=oversold)
    return backtest.backtest_summary(sig, cash=cash)


def closed_trade_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall from peak of the post-sale balance in the crossover backtest."""
    sig = signals.ma_crossover_signal(load_daily_bars(spark, root))
    return backtest.closed_trade_drawdown(sig)


def weighted_vote(spark: SparkSession, root: str) -> DataFrame:
    """0.3 x crossover signal + 0.3 x RSI signal (the model vote is absent and adds 0)."""
    sig = signals.both_strategy_signals(load_daily_bars(spark, root))
    vote = signals.weighted_vote({"ma": F.col("ma_signal"), "rsi": F.col("rsi_signal")})
    return sig.select("symbol", "ts", vote.alias("vote"))


def adaptive_signal(spark: SparkSession, root: str) -> DataFrame:
    """Each bar, follow whichever of the crossover and RSI strategies scored best over 30 bars."""
    bars = indicators.with_returns(load_daily_bars(spark, root))
    sig = signals.both_strategy_signals(bars)
    sig = sig.withColumnRenamed("ma_signal", "ma_crossover").withColumnRenamed("rsi_signal", "rsi")
    out = signals.adaptive_choice(sig, ["ma_crossover", "rsi"])
    return out.select("symbol", "ts", "chosen", "signal", "score")
