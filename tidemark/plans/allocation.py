"""Allocation jobs: maximum-Sharpe and mean-variance weights, Ledoit-Wolf shrinkage and the
portfolio-weighted backtest return."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import safe_div
from tidemark.operators import allocation, indicators, metrics
from tidemark.plans.accounts import held_moments, latest_holdings
from tidemark.plans.equity_bars import ma_crossover_backtest, rsi_backtest
from tidemark.plans.equity_research import covariance_matrix
from tidemark.session import stored
from tidemark.sources.daily_bars import load_daily_bars
from tidemark.sources.tables import read_table

RISK_FREE = 0.02

_WEIGHTS = T.StructType([T.StructField(n, t, True) for n, t in [
    ("symbol", T.StringType()), ("weight", T.DoubleType()), ("port_return", T.DoubleType()),
    ("port_vol", T.DoubleType()), ("sharpe", T.DoubleType())]])


def _solve_max_sharpe(rf: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        symbols, mu, cov = allocation.unpacked_moments(pdf)
        cov = allocation.clip_psd(np.where(np.isnan(cov), 0.0, cov))
        w = allocation.max_sharpe(mu, cov, rf)
        ret = float(w @ mu)
        vol = float(np.sqrt(max(w @ cov @ w, 0.0)))
        sr = (ret - rf) / vol if vol > 0 else None
        return pd.DataFrame({"symbol": symbols, "weight": w, "port_return": ret, "port_vol": vol, "sharpe": sr})
    return solve


def max_sharpe_rows(moments: DataFrame, rf: float = RISK_FREE) -> DataFrame:
    """Weights from a table of all pairs a <= b (a, b, cov, mu_a), solved as one problem in one grouped task."""
    return (allocation.packed_moments(moments).withColumn("_portfolio", F.lit(0))
                      .groupBy("_portfolio").applyInPandas(_solve_max_sharpe(rf), _WEIGHTS))


def max_sharpe_weights(spark: SparkSession, root: str) -> DataFrame:
    """Long-only weights summing to one with the largest annualised Sharpe ratio (2% risk-free)."""
    return max_sharpe_rows(covariance_matrix(spark, root))


def complete_returns(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Returns on the dates where every symbol has a non-NULL return, and the symbols of the universe.

    Both are read many times by what follows, so they are stored: a task would else hold the sorts of every reading at once.
    """
    rets = stored(indicators.with_returns(load_daily_bars(spark, root)).select("symbol", "ts", "ret"), "returns")
    symbols = rets.select("symbol").distinct()
    present = rets.filter(F.col("ret").isNotNull())
    full_dates = present.groupBy("ts").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") == symbols.count())
    return stored(present.join(full_dates.select("ts"), "ts"), "complete-returns"), symbols


def shrunk_covariance_rows(complete: DataFrame, symbols: DataFrame, periods: int = 252) -> DataFrame:
    """Ledoit-Wolf shrinkage toward a scaled identity over complete dates, for all pairs a <= b of ``symbols``.

    S (population) comes from a tiled matrix product; the dispersion term uses
    sum_t ||x_t x_t' - S||^2 = sum_t ||x_t||^4 - T ||S||^2, so only per-date
    sums of squares are needed besides S.  With fewer than two complete dates every pair has NULL values.
    """
    w_all = complete.groupBy("symbol").agg(F.avg("ret").alias("_m"))
    centred = stored(complete.join(w_all, "symbol").select("symbol", "ts", (F.col("ret") - F.col("_m")).alias("x")), "centred-returns")
    quartic = (centred.groupBy("ts").agg(F.sum(F.col("x") * F.col("x")).alias("_sq"))
                      .agg(F.sum(F.col("_sq") * F.col("_sq")).alias("q4"), F.count(F.lit(1)).alias("t")))
    pairs = metrics.pairwise_moments(centred.select("symbol", "ts", F.col("x").alias("ret")), periods=1)
    same = F.col("a") == F.col("b")
    s = stored(pairs.crossJoin(quartic).select("a", "b", "q4", "t", (F.col("cov") * (F.col("t") - 1) / F.col("t")).alias("s")),
               "pair-moments")
    mean = s.filter(same).agg(F.avg("s").alias("m"), F.count(F.lit(1)).alias("n"))
    # A pair a < b stands for two cells of the matrix.
    off = F.when(same, F.col("s") - F.col("m")).otherwise(F.col("s") * F.sqrt(F.lit(2.0)))
    cell = F.when(same, F.col("s")).otherwise(F.col("s") * F.sqrt(F.lit(2.0)))
    sums = s.crossJoin(mean).agg(F.sum(off * off).alias("d2"), F.sum(cell * cell).alias("s2"), F.max("q4").alias("q4"),
                                 F.max("t").alias("t"), F.max("m").alias("m"), F.max("n").alias("n"))
    spread = safe_div(F.col("q4") - F.col("t") * F.col("s2"), F.col("t") * F.col("t"))  # both terms times n
    shrinkage = F.when(F.col("d2") == 0, 0.0).when(spread >= F.col("d2"), 1.0).otherwise(safe_div(spread, F.col("d2")))
    delta = sums.select("m", shrinkage.alias("shrinkage"))
    every = symbols.select(F.col("symbol").alias("a")).join(symbols.select(F.col("symbol").alias("b")), F.col("a") <= F.col("b"))
    target = F.when(same, F.col("shrinkage") * F.col("m")).otherwise(0.0)
    shrunk = ((1 - F.col("shrinkage")) * F.col("s") + target) * periods
    return (every.join(s.select("a", "b", "s"), ["a", "b"], "left").crossJoin(delta)
                 .select("a", "b", shrunk.alias("shrunk_cov"), "shrinkage"))


def shrunk_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Ledoit-Wolf shrunk covariance of daily returns, annualised, over dates where every equity trades."""
    return shrunk_covariance_rows(*complete_returns(spark, root))


def shrunk_sharpe_weights(spark: SparkSession, root: str, rf: float = RISK_FREE, periods: int = 252) -> DataFrame:
    """Maximum-Sharpe weights from compounded annual growth and the shrunk covariance, cleaned.

    Weights are NULL where the covariance is, with fewer than two complete dates.
    """
    complete, universe = complete_returns(spark, root)
    growth = complete.groupBy("symbol").agg(F.product(1 + F.col("ret")).alias("_g"), F.count(F.lit(1)).alias("_t"))
    growth = growth.select(F.col("symbol").alias("a"),
                           (F.pow(F.col("_g"), F.lit(float(periods)) / F.col("_t")) - 1).alias("mu_a"))
    shrunk = shrunk_covariance_rows(complete, universe).withColumnRenamed("shrunk_cov", "cov")
    table = shrunk.join(growth, "a", "left")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        symbols, mu, cov = allocation.unpacked_moments(pdf)
        if np.isnan(cov).any():
            return pd.DataFrame({"symbol": symbols, "weight": None, "sharpe": None})
        cov = allocation.clip_psd(cov)
        w = allocation.max_sharpe(mu, cov, rf)
        w = np.where(w < 1e-4, 0.0, w)
        w = np.round(w, 5)
        vol = float(np.sqrt(max(w @ cov @ w, 0.0)))
        sr = float((w @ mu - rf) / vol) if vol > 0 else None
        return pd.DataFrame({"symbol": symbols, "weight": w, "sharpe": sr})

    return (allocation.packed_moments(table).withColumn("_g", F.lit(0))
                      .groupBy("_g").applyInPandas(solve, "symbol string, weight double, sharpe double"))


def mean_variance_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per account, long-only weights over current holdings maximising w'mu - risk aversion x w'cov w.

    Moments are daily (not annualised): each symbol's mean return and the
    pairwise sample covariances over common dates.  Each account's problem is
    K x K over its own holdings and is solved in one grouped task.
    """
    bars = load_daily_bars(spark, root)
    rets = indicators.with_returns(bars).select("symbol", "ts", "ret")
    mu = rets.groupBy("symbol").agg(F.avg("ret").alias("mu"), F.count("ret").alias("n_ret"))
    holdings = latest_holdings(spark, root)
    cov = held_moments(holdings, rets)
    both = cov.unionByName(cov.filter(F.col("a") != F.col("b"))
                              .select(F.col("b").alias("a"), F.col("a").alias("b"), "n_obs", "cov", "corr"))
    held = holdings.filter(F.col("quantity") != 0).select("account_id", "symbol")
    gamma = read_table(spark, root, "accounts").select("account_id", F.col("risk_aversion").alias("gamma"))
    ha = held.select("account_id", F.col("symbol").alias("a"))
    hb = held.select("account_id", F.col("symbol").alias("b"))
    pairs = (ha.join(hb, "account_id").join(both, ["a", "b"], "left")
               .join(mu.select(F.col("symbol").alias("a"), F.col("mu").alias("mu_a"), "n_ret"), "a", "left")
               .join(gamma, "account_id", "left"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        account = pdf["account_id"].iloc[0]
        symbols = sorted(set(pdf["a"]))
        failed = (pdf["n_ret"].isna().any() or (pdf["n_ret"] < 2).any() or pdf["cov"].isna().any()
                  or pdf["gamma"].isna().any())
        if not failed:
            _, mu_v, cov_m = allocation.moments_frame(pdf)
            w = allocation.mean_variance(mu_v, cov_m, float(pdf["gamma"].iloc[0]))
            if np.all(np.isfinite(w)):
                return pd.DataFrame({"account_id": account, "symbol": symbols, "weight": w, "status": "optimal"})
        return pd.DataFrame({"account_id": account, "symbol": symbols, "weight": None, "status": "failed"})

    schema = "account_id long, symbol string, weight double, status string"
    return pairs.select("account_id", "a", "b", "cov", "mu_a", "n_ret", "gamma").groupBy("account_id").applyInPandas(
        solve, schema)


def weighted_backtest_return(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the crossover and RSI backtest returns per equity, weighted by maximum-Sharpe weights."""
    ma = ma_crossover_backtest(spark, root).select("symbol", F.col("return_pct").alias("_ma"))
    rsi = rsi_backtest(spark, root).select("symbol", F.col("return_pct").alias("_rsi"))
    weights = max_sharpe_weights(spark, root).select("symbol", "weight")
    avg = (F.col("_ma") + F.col("_rsi")) / 2
    return (ma.join(rsi, "symbol").join(weights, "symbol", "left")
              .select("symbol", avg.alias("avg_return_pct"), "weight",
                      (avg * F.col("weight") + 0.0).alias("weighted_return_pct")))


def portfolio_statistics(weights: DataFrame, moments: DataFrame, rf: float = RISK_FREE,
                         portfolio: str = "portfolio") -> DataFrame:
    """Expected return w'mu, volatility sqrt(w' cov w) and Sharpe (return - rf) / volatility per portfolio.

    weights: (portfolio, symbol, weight); moments: pair table (a, b, cov, mu_a) with a <= b.  The quadratic
    form joins the weights to both ends of every pair of the portfolio's own symbols.
    """
    cov = moments.select("a", "b", "cov")
    both = cov.unionByName(cov.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"),
                                                                        F.col("a").alias("b"), "cov"))
    mu = moments.filter(F.col("a") == F.col("b")).select(F.col("a").alias("symbol"), F.col("mu_a").alias("mu"))
    ret = weights.join(mu, "symbol").groupBy(portfolio).agg(F.sum(F.col("weight") * F.col("mu")).alias("port_return"))
    wa = weights.select(portfolio, F.col("symbol").alias("a"), F.col("weight").alias("wa"))
    wb = weights.select(portfolio, F.col("symbol").alias("b"), F.col("weight").alias("wb"))
    var = (wa.join(wb, portfolio).join(both, ["a", "b"])
             .groupBy(portfolio).agg(F.sum(F.col("wa") * F.col("wb") * F.col("cov")).alias("_var")))
    vol = F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))
    return (ret.join(var, portfolio)
               .select(portfolio, "port_return", vol.alias("port_vol"),
                       F.when(vol > 0, (F.col("port_return") - rf) / vol).alias("sharpe")))


def portfolio_stats(spark: SparkSession, root: str) -> DataFrame:
    """Return, volatility and Sharpe of the equal-weight and the maximum-Sharpe equity portfolios."""
    moments = covariance_matrix(spark, root)
    symbols = moments.filter(F.col("a") == F.col("b")).select(F.col("a").alias("symbol"))
    # One row per instrument of the universe: the equal weight is 1 / universe size.
    equal = symbols.withColumn("weight", F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    best = max_sharpe_rows(moments).select("symbol", "weight")
    weights = (equal.withColumn("portfolio", F.lit("equal_weight"))
                    .unionByName(best.withColumn("portfolio", F.lit("max_sharpe"))))
    return portfolio_statistics(weights, moments)
