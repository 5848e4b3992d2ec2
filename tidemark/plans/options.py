"""Option-chain jobs: at-the-money implied volatility and delta hedges of holdings."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.joins import asof_join
from tidemark.plans.accounts import latest_holdings
from tidemark.sources.daily_bars import load_daily_bars
from tidemark.sources.tables import read_table


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with kind lower-cased and one row per (symbol, quote_date, expiry, kind, strike)."""
    return (quotes.withColumn("kind", F.lower(F.trim("kind")))
                  .dropDuplicates(["symbol", "quote_date", "expiry", "kind", "strike"]))


def atm_rows(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Per (symbol, quote_date) with a spot: nearest expiry, nearest call and put strikes, their IV, skew.

    spot is the latest clean close on or before the quote date (as-of join);
    the nearest strike breaks ties toward the lower strike.
    """
    q = clean_quotes(quotes)
    dates = q.select("symbol", "quote_date").distinct()
    spot = asof_join(dates, bars.select("symbol", "ts", "close"), ["symbol"], "quote_date", "ts", ["close"])
    spot = spot.filter(F.col("close").isNotNull()).select("symbol", "quote_date", F.col("close").alias("spot"))
    expiry = (q.filter(F.col("expiry") >= F.col("quote_date")).groupBy("symbol", "quote_date")
               .agg(F.min("expiry").alias("expiry")))
    base = spot.join(expiry, ["symbol", "quote_date"], "left")
    near = q.join(base.select("symbol", "quote_date", "expiry", "spot"), ["symbol", "quote_date", "expiry"])
    dist = F.struct(F.abs(F.col("strike") - F.col("spot")), F.col("strike"))
    picks = near.groupBy("symbol", "quote_date").agg(
        F.min_by(F.when(F.col("kind") == "call", F.struct("strike", "implied_vol")),
                 F.when(F.col("kind") == "call", dist)).alias("c"),
        F.min_by(F.when(F.col("kind") == "put", F.struct("strike", "implied_vol")),
                 F.when(F.col("kind") == "put", dist)).alias("p"))
    out = base.join(picks, ["symbol", "quote_date"], "left")
    return out.select("symbol", "quote_date", "spot", "expiry",
                      F.col("c.strike").alias("call_strike"), F.col("c.implied_vol").alias("call_iv"),
                      F.col("p.strike").alias("put_strike"), F.col("p.implied_vol").alias("put_iv"),
                      (F.col("p.implied_vol") - F.col("c.implied_vol")).alias("skew"))


def atm_implied_vol(spark: SparkSession, root: str) -> DataFrame:
    """At-the-money call and put implied volatility and skew per equity and quote date."""
    return atm_rows(read_table(spark, root, "option_quotes"), load_daily_bars(spark, root))


@F.pandas_udf(T.DoubleType())
def standard_normal_cdf(x: pd.Series) -> pd.Series:
    """Standard normal CDF through the error function, exact to double precision."""
    erf = np.vectorize(math.erf, otypes=[float])
    values = x.to_numpy(dtype=float, na_value=np.nan)
    out = 0.5 * (1.0 + erf(values / math.sqrt(2.0)))
    return pd.Series(np.where(np.isnan(values), np.nan, out))


def delta_hedge(spark: SparkSession, root: str, days: float = 30.0, rf: float = 0.02) -> DataFrame:
    """Option contracts that delta-hedge each current holding, from at-the-money implied volatility."""
    atm = atm_rows(read_table(spark, root, "option_quotes"), load_daily_bars(spark, root))
    holdings = latest_holdings(spark, root).select("account_id", "symbol", "quantity", "as_of")
    # One look-up and one delta per symbol and date, however many accounts hold it.
    joined = asof_join(holdings.select("symbol", "as_of").distinct(), atm.select("symbol", "quote_date", "call_iv", "put_iv"), ["symbol"], "as_of",
                       "quote_date", ["call_iv", "put_iv"])
    sigma = (F.col("call_iv") + F.col("put_iv")) / 2
    t = days / 365.0
    d1 = (rf + sigma * sigma / 2) * t / (sigma * math.sqrt(t))
    out = joined.withColumn("sigma", sigma).withColumn("_d1", F.when(F.col("sigma") > 0, d1))
    out = out.withColumn("delta", standard_normal_cdf(F.col("_d1")))
    out = out.withColumn("delta", F.when(~F.isnan("delta"), F.col("delta")))
    out = holdings.join(out.select("symbol", "as_of", "sigma", "delta"), ["symbol", "as_of"])
    return out.select("account_id", "symbol", "sigma", "delta",
                      F.when(F.col("delta") != 0, 0.0 - F.col("quantity") / (100 * F.col("delta"))).alias("contracts"))
