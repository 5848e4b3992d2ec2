"""Return statistics, value at risk and pairwise moments.

Per-key statistics are plain aggregates (partial aggregation before the
shuffle).  Pairwise covariance is a matrix product in tiles: each task
multiplies two blocks of symbols over one span of dates, so no row is ever
emitted per pair and per date and no task holds the whole matrix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import running, safe_div, series_window

PERIODS_PER_YEAR = 252


def trade_stats(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Total profit (NULL as 0), count, share of all trades with profit > 0, share of closed trades won."""
    wins = F.count_if(F.col("profit") > 0)
    closed = F.count_if(F.col("profit").isNotNull() & (F.col("profit") != 0))
    return trades.groupBy(*keys).agg(
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.count(F.lit(1)).alias("num_trades"),
        wins.alias("_wins"), closed.alias("_closed")).select(
        *keys, "total_profit", "num_trades",
        F.coalesce(safe_div(F.col("_wins").cast("double"), F.col("num_trades").cast("double")), F.lit(0.0)).alias("win_rate"),
        F.coalesce(safe_div(F.col("_wins").cast("double"), F.col("_closed").cast("double")), F.lit(0.0)).alias("closed_win_rate"))


def curve_stats(series: DataFrame, keys: list[str], ret: str, level: str, periods: int = PERIODS_PER_YEAR,
                rf: float = 0.0) -> DataFrame:
    """Sharpe, Sortino, drawdown and Calmar of one return series per key.

    ``ret`` is the per-period return (NULL rows are skipped in the moments),
    ``level`` the equity or value curve whose running peak defines drawdown.
    total_return is last level / first level - 1.
    """
    w = series_window(keys)
    with_peak = series.withColumn("_dd", safe_div(F.col(level), F.max(level).over(running(w))) - 1)
    excess = F.col(ret) - rf / periods
    agg = with_peak.groupBy(*keys).agg(
        F.max_by(F.col(level), F.col("ts")).alias("_last"),
        F.min_by(F.col(level), F.col("ts")).alias("_first"),
        F.avg(excess).alias("_mean_excess"),
        F.avg(ret).alias("_mean"),
        F.stddev_samp(ret).alias("_std"),
        # least() skips NULLs, so NULL returns are kept out of the downside mean explicitly.
        F.avg(F.when(F.col(ret).isNotNull(), F.pow(F.least(F.col(ret), F.lit(0.0)), 2))).alias("_down"),
        F.count(ret).alias("_n"),
        F.min("_dd").alias("max_drawdown"))
    total = safe_div(F.col("_last"), F.col("_first")) - 1
    root = float(np.sqrt(periods))
    annual = F.pow(1 + F.col("total_return"), F.lit(float(periods)) / F.col("_n")) - 1
    return (agg.withColumn("total_return", total)
               .select(*keys, "total_return",
                       (root * safe_div(F.col("_mean_excess"), F.col("_std"))).alias("sharpe"),
                       (root * safe_div(F.col("_mean"), F.sqrt("_down"))).alias("sortino"),
                       "max_drawdown",
                       F.when(F.col("_n") > 0, safe_div(annual, F.abs(F.col("max_drawdown")))).alias("calmar")))


def historical_var(returns: DataFrame, keys: list[str], ret: str = "ret", confidence: float = 0.95,
                   horizon: int = 1, rank_error: float | None = None) -> DataFrame:
    """Per key: n, the (1 - confidence) percentile of returns (linear interpolation) x sqrt(horizon), and
    the mean of returns at or below it.  NULL returns are skipped.

    With ``rank_error`` the percentile comes from mergeable sketches instead of each key's sorted returns: it is a
    return whose rank is off by at most that share of the key's returns.  For keys too large to be sorted in one task.
    """
    p = 1.0 - confidence
    clean = returns.filter(F.col(ret).isNotNull())
    if rank_error is not None:
        sketch = F.percentile_approx(ret, F.lit(p), F.lit(math.ceil(1 / rank_error))) * math.sqrt(horizon)
        levels = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), sketch.alias("var"))
        tail = (clean.join(levels, keys).filter(F.col(ret) <= F.col("var")).groupBy(*keys).agg(F.avg(ret).alias("es")))
        return levels.join(tail, keys, "left").select(*keys, "n", "var", "es")
    w = Window.partitionBy(*keys)
    with_var = clean.withColumn("_var", F.percentile(F.col(ret), F.lit(p)).over(w) * float(np.sqrt(horizon)))
    return with_var.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_var").alias("var"),
        F.avg(F.when(F.col(ret) <= F.col("_var"), F.col(ret))).alias("es"))


def symbol_index(returns: DataFrame, key: str = "symbol") -> DataFrame:
    """Dense 0-based index per distinct symbol; one row per instrument of the universe."""
    distinct = returns.select(key).distinct()
    return distinct.withColumn("idx", F.dense_rank().over(Window.orderBy(key)) - 1)


_MOMENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("span", T.LongType()), ("ia", T.IntegerType()), ("ib", T.IntegerType()), ("n", T.LongType()),
    ("sa", T.DoubleType()), ("sb", T.DoubleType()), ("sab", T.DoubleType()), ("saa", T.DoubleType()),
    ("sbb", T.DoubleType())]])


def _tile_products(tile: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums over common dates for each pair of a row block and a column block of symbols, within one span of dates."""
    span, row_block, col_block = tile
    pdf = pdf.sort_values("idx")
    dates = np.unique(np.concatenate([np.asarray(d, dtype="int64") for d in pdf["dates"]]))

    def dense(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = pdf[pdf["block"] == block]
        x, m = np.zeros((len(dates), len(rows))), np.zeros((len(dates), len(rows)))
        for k, (d, r) in enumerate(zip(rows["dates"], rows["rets"])):
            at = np.searchsorted(dates, np.asarray(d, dtype="int64"))
            x[at, k], m[at, k] = np.asarray(r, dtype=float), 1.0
        return rows["idx"].to_numpy(), x, m

    ia, xa, ma = dense(row_block)
    ib, xb, mb = (ia, xa, ma) if row_block == col_block else dense(col_block)
    i, j = np.nonzero(ia[:, None] <= ib[None, :])
    sums = {"n": (ma.T @ mb).round().astype("int64"), "sa": xa.T @ mb, "sb": ma.T @ xb, "sab": xa.T @ xb,
            "saa": (xa * xa).T @ mb, "sbb": ma.T @ (xb * xb)}
    return pd.DataFrame({"span": span, "ia": ia[i].astype("int32"), "ib": ib[j].astype("int32"),
                         **{name: total[i, j] for name, total in sums.items()}})


def pairwise_moments(returns: DataFrame, key: str = "symbol", periods: int = PERIODS_PER_YEAR,
                     block_symbols: int = 512, span_days: int = 4096) -> DataFrame:
    """Sample covariance (x periods) and Pearson correlation for each pair a <= b over common dates.

    Input: (symbol, ts, ret) with NULL returns allowed, one row per symbol and date.  A matrix product in tiles: each
    tile multiplies two blocks of ``block_symbols`` symbols over ``span_days`` calendar days in one task, so a task's
    memory depends neither on the size of the universe nor on the length of the history.  Symbols travel as one packed
    row per span, once for each tile that needs them.  A pair without a common date has n_obs 0 and no covariance.
    """
    index = symbol_index(returns.select(key), key)
    clean = returns.filter(F.col("ret").isNotNull())
    first = clean.agg(F.min(F.to_date("ts")).alias("first"))
    dated = clean.join(first, how="inner", on=F.lit(True)).select(
        key, F.floor(F.date_diff(F.to_date("ts"), "first") / span_days).cast("long").alias("span"),
        F.struct(F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), "ret").alias("point"))
    # A symbol without returns in the first span still gets an empty row there, so that every pair comes out.
    marks = index.select(key, F.lit(0).cast("long").alias("span"), F.lit(None).cast(dated.schema["point"].dataType).alias("point"))
    packed = dated.unionByName(marks).groupBy(key, "span").agg(F.collect_list("point").alias("points"))
    block = F.floor(F.col("idx") / block_symbols).cast("int")
    last = index.agg(F.floor(F.max("idx") / block_symbols).cast("int").alias("last"))
    tiles = (packed.join(index, key).join(last, how="inner", on=F.lit(True))
                   .select("idx", "span", block.alias("block"), F.col("points.at").alias("dates"), F.col("points.ret").alias("rets"),
                           F.explode(F.sequence(F.lit(0), "last")).alias("other"))
                   .withColumn("row_block", F.least("block", "other")).withColumn("col_block", F.greatest("block", "other")))
    parts = tiles.groupBy("span", "row_block", "col_block").applyInPandas(_tile_products, _MOMENT_SCHEMA)
    # Partial sums are added in date order, so the result does not depend on shuffle arrival order.
    cols = ["n", "sa", "sb", "sab", "saa", "sbb"]
    ordered = parts.groupBy("ia", "ib").agg(F.array_sort(F.collect_list(F.struct("span", *cols))).alias("_p"))

    def field_sum(c):
        return F.aggregate("_p", F.lit(0).cast("long") if c == "n" else F.lit(0.0), lambda acc, x: acc + x[c])

    sums = ordered.select("ia", "ib", *[field_sum(c).alias(c) for c in cols])
    n = F.col("n").cast("double")
    cov_raw = F.when(F.col("n") >= 2, (F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1))
    var_a = (F.col("saa") - F.col("sa") * F.col("sa") / n) / (n - 1)
    var_b = (F.col("sbb") - F.col("sb") * F.col("sb") / n) / (n - 1)
    corr = F.when((var_a > 0) & (var_b > 0), cov_raw / F.sqrt(var_a * var_b))
    names_a = index.select(F.col("idx").alias("ia"), F.col(key).alias("a"))
    names_b = index.select(F.col("idx").alias("ib"), F.col(key).alias("b"))
    return (sums.join(names_a, "ia").join(names_b, "ib")
                .select("a", "b", F.col("n").alias("n_obs"), (cov_raw * periods).alias("cov"),
                        F.when(cov_raw.isNotNull() & (F.col("a") == F.col("b")) & corr.isNotNull(), F.lit(1.0))
                         .when(cov_raw.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr")))


def annual_means(returns: DataFrame, key: str = "symbol", periods: int = PERIODS_PER_YEAR) -> DataFrame:
    return returns.groupBy(key).agg((F.avg("ret") * periods).alias("mu"))


def alternative_data_features(images: DataFrame, spend: DataFrame, key: str = "symbol") -> DataFrame:
    """Mean pixel value of each symbol's images and mean daily growth of its card spend.

    images: (symbol, pixels array<double>) with any number of images per
    symbol; spend: (symbol, ts, spend) daily series.  Pixel means are exact
    sums and counts over the known pixels of all images; growth is spend / previous spend - 1 per
    symbol in date order, averaged over the days that have a previous value.
    """
    known = F.filter(F.coalesce("pixels", F.array().cast("array<double>")), lambda x: x.isNotNull() & ~F.isnan(x))
    px = (images.select(key, known.alias("_px"))
                .select(key, F.aggregate("_px", F.lit(0.0), lambda acc, x: acc + x).alias("_s"), F.size("_px").alias("_n"))
                .groupBy(key).agg(safe_div(F.sum("_s"), F.sum("_n")).alias("mean_pixel")))
    w = series_window([key])
    growth = (spend.withColumn("_g", safe_div(F.col("spend"), F.lag("spend", 1).over(w)) - 1)
                   .groupBy(key).agg(F.avg("_g").alias("spend_growth")))
    return px.join(growth, key, "full")
