"""Window indicators over bar series.

Every function takes a bar DataFrame with key columns ``keys`` (default
``symbol``), an order column ``ts`` and a ``close`` (plus high, low, volume
where named) and adds columns.  Windows count rows, never calendar time, and
each series is partitioned by its key, so all indicators sharing a key reuse
one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import running, safe_div, series_window, trailing

SYMBOL = ["symbol"]


def with_row_number(bars: DataFrame, keys: list[str] = SYMBOL, order: str = "ts", name: str = "rn") -> DataFrame:
    return bars.withColumn(name, F.row_number().over(series_window(keys, order)))


def with_returns(bars: DataFrame, keys: list[str] = SYMBOL, periods: int = 1, price: str = "close",
                 order: str = "ts") -> DataFrame:
    """ret = close / close ``periods`` rows earlier - 1; log_ret = ln(close / previous close)."""
    w = series_window(keys, order)
    prev = F.lag(price, periods).over(w)
    prev1 = F.lag(price, 1).over(w)
    return (bars.withColumn("ret", safe_div(F.col(price), prev) - 1)
                .withColumn("log_ret", F.log(safe_div(F.col(price), prev1))))


def sma(price: str, n: int, w: Window, full: bool = True) -> Column:
    """Trailing mean of the last n rows; NULL until n rows exist when ``full``."""
    mean = F.avg(price).over(trailing(w, n))
    if not full:
        return mean
    return F.when(F.count(price).over(trailing(w, n)) == n, mean)


def rolling_std(c: str, n: int, w: Window) -> Column:
    """Sample deviation of the last n rows, NULL until n non-NULL values are in the frame."""
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.stddev_samp(c).over(frame))


def with_trend_features(bars: DataFrame, keys: list[str] = SYMBOL) -> DataFrame:
    """sma20, sma50, sma200, price_to_sma50 and momentum10 (mean of the last 10 returns)."""
    w = series_window(keys)
    out = bars
    if "ret" not in bars.columns:
        out = with_returns(out, keys)
    return (out.withColumn("sma20", sma("close", 20, w))
               .withColumn("sma50", sma("close", 50, w))
               .withColumn("sma200", sma("close", 200, w))
               .withColumn("price_to_sma50", safe_div(F.col("close"), F.col("sma50")))
               .withColumn("momentum10", F.when(F.count("ret").over(trailing(w, 10)) == 10,
                                                F.avg("ret").over(trailing(w, 10)))))


def with_rolling_volatility(bars: DataFrame, keys: list[str] = SYMBOL, n: int = 20) -> DataFrame:
    """ret_std20 (deviation of returns) and price_std20 (deviation of closes), not annualised."""
    w = series_window(keys)
    out = bars if "ret" in bars.columns else with_returns(bars, keys)
    return (out.withColumn(f"ret_std{n}", rolling_std("ret", n, w))
               .withColumn(f"price_std{n}", rolling_std("close", n, w)))


def rsi_simple(close: str, n: int, w: Window) -> Column:
    """RSI on plain means of gains and losses over the last n rows.

    delta is 0 on the first row; 100 when only losses are 0; NULL when both
    means are 0 or fewer than n rows exist.
    """
    delta = F.coalesce(F.col(close) - F.lag(close, 1).over(w), F.lit(0.0))
    frame = trailing(w, n)
    gain = F.avg(F.greatest(delta, F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-delta, F.lit(0.0))).over(frame)
    enough = F.count(close).over(frame) == n
    value = (F.when((loss == 0) & (gain > 0), F.lit(100.0))
              .when((loss == 0) & (gain == 0), F.lit(None).cast("double"))
              .otherwise(100 - 100 / (1 + gain / loss)))
    return F.when(enough, value)


def with_bollinger(bars: DataFrame, keys: list[str] = SYMBOL, n: int = 5, k: float = 2.0,
                   rank_window: int = 252) -> DataFrame:
    """Bands of mean +/- k population deviations; relative width and its trailing percentile rank.

    The rank counts widths below, plus half of (ties including itself + 1),
    over the last ``rank_window`` widths, so ties take the average rank.
    """
    w = series_window(keys)
    frame = trailing(w, n)
    # Moments of the sorted window: equal sets of closes give bit-identical bands
    # and widths whatever their order, so ties in the width rank are exact ties.
    out = bars.withColumn("_win", F.array_sort(F.collect_list("close").over(frame)))
    full = F.size("_win") == n
    middle = F.aggregate("_win", F.lit(0.0), lambda acc, x: acc + x) / n
    out = out.withColumn("_mid", F.when(full, middle))
    var = F.aggregate("_win", F.lit(0.0), lambda acc, x: acc + (x - F.col("_mid")) * (x - F.col("_mid"))) / n
    dev = F.sqrt(var)
    out = (out.withColumn("middle", F.col("_mid"))
              .withColumn("upper", F.when(full, F.col("_mid") + k * dev))
              .withColumn("lower", F.when(full, F.col("_mid") - k * dev))
              .drop("_win", "_mid"))
    out = out.withColumn("width", safe_div(F.col("upper") - F.col("lower"), F.col("middle")))
    widths = F.collect_list("width").over(trailing(w, rank_window))
    out = out.withColumn("_widths", widths)
    below = F.size(F.filter("_widths", lambda x: x < F.col("width")))
    equal = F.size(F.filter("_widths", lambda x: x == F.col("width")))
    rank = (below + (equal + 1) / 2.0) / rank_window
    return (out.withColumn("squeeze_rank", F.when((F.size("_widths") == rank_window) & F.col("width").isNotNull(), rank))
               .drop("_widths"))


def with_volume_indicators(bars: DataFrame, keys: list[str] = SYMBOL, n: int = 14) -> DataFrame:
    """On-balance volume and the n-bar money flow index (NULL volume counts 0)."""
    w = series_window(keys)
    vol = F.coalesce(F.col("volume").cast("double"), F.lit(0.0))
    prev_close = F.lag("close", 1).over(w)
    signed = (F.when(prev_close.isNull(), vol)
               .when(F.col("close") > prev_close, vol)
               .when(F.col("close") < prev_close, -vol)
               .otherwise(F.lit(0.0)))
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    out = bars.withColumn("_tp", tp).withColumn("_flow", F.col("_tp") * vol)
    prev_tp = F.lag("_tp", 1).over(w)
    out = (out.withColumn("obv", F.sum(signed).over(running(w)))
              .withColumn("_pos", F.when(F.col("_tp") > prev_tp, F.col("_flow")).otherwise(0.0))
              .withColumn("_neg", F.when(F.col("_tp") < prev_tp, F.col("_flow")).otherwise(0.0))
              .withColumn("_rn", F.row_number().over(w)))
    frame = trailing(w, n)
    pos = F.sum("_pos").over(frame)
    neg = F.sum("_neg").over(frame)
    mfi = F.when(pos + neg == 0, F.lit(0.0)).otherwise(100 * pos / (pos + neg))
    return out.withColumn("mfi", F.when(F.col("_rn") > n, mfi)).drop("_tp", "_flow", "_pos", "_neg", "_rn")


def with_trailing_stop(bars: DataFrame, keys: list[str] = SYMBOL, pct: float = 0.05) -> DataFrame:
    """Stop = highest close so far x (1 - pct); a close below it forces an exit. Never resets."""
    w = series_window(keys)
    return (bars.withColumn("stop", F.max("close").over(running(w)) * (1 - pct))
                .withColumn("forced_exit", F.col("close") < F.col("stop")))


def with_range_volatility(bars: DataFrame, keys: list[str], n: int = 24) -> DataFrame:
    """(max - min) / mean of the last n closes; partial frames count."""
    frame = trailing(series_window(keys), n)
    return bars.withColumn("range_vol", safe_div(F.max("close").over(frame) - F.min("close").over(frame),
                                                 F.avg("close").over(frame)))


def market_index(returns: DataFrame, date: str = "ts") -> DataFrame:
    """Equal-weight market return per date: mean of all non-NULL returns that date."""
    return returns.groupBy(date).agg(F.avg("ret").alias("market_ret"))


def with_rolling_beta(returns: DataFrame, keys: list[str] = SYMBOL, n: int = 252) -> DataFrame:
    """Beta of ret to the equal-weight market over the last n rows having both returns.

    The index has one row per trading date, so its size is bounded by the
    calendar, not by the number of instruments; it is broadcast.
    """
    index = market_index(returns)
    joined = returns.join(index, "ts", "left")
    w = series_window(keys)
    frame = trailing(w, n)
    both = F.col("ret").isNotNull() & F.col("market_ret").isNotNull()
    m = F.when(both, F.col("market_ret"))
    r = F.when(both, F.col("ret"))
    pairs = F.count(m).over(frame)
    var = F.var_samp(m).over(frame)
    cov = F.covar_samp(r, m).over(frame)
    return joined.withColumn("beta", F.when((pairs == n) & (var != 0), cov / var))


def with_regime_band(returns: DataFrame, keys: list[str] = SYMBOL, n: int = 252) -> DataFrame:
    """Bull above mean + deviation of the last n returns, Bear below mean - deviation, else Neutral."""
    frame = trailing(series_window(keys), n)
    m = F.avg("ret").over(frame)
    s = F.stddev_samp("ret").over(frame)
    full = F.count("ret").over(frame) == n
    regime = (F.when(~full | F.col("ret").isNull(), "Neutral")
               .when(F.col("ret") > m + s, "Bull")
               .when(F.col("ret") < m - s, "Bear")
               .otherwise("Neutral"))
    return returns.withColumn("regime", regime)
