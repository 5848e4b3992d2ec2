"""Trade surveillance: position-limit breaches, wash sales, buying after volume spikes and
pump-and-dump patterns, each as a findings table and all of them as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import normalized_side, series_window, trailing, utc_date
from tidemark.operators import indicators
from tidemark.operators.joins import day_bucket_matches, daily_asof
from tidemark.plans.accounts import position_breaches
from tidemark.sources.daily_bars import load_daily_bars
from tidemark.sources.tables import read_table


def _sided_trades(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "trades").withColumn("side", normalized_side("side"))
    return t.filter(F.col("side").isNotNull()).withColumn("day", utc_date("ts"))


def wash_sales(spark: SparkSession, root: str, bars_after: int = 30) -> DataFrame:
    """Buys within 30 trading bars from an account's last sale of the same equity (no loss test).

    A trade's bar number is that of the latest clean bar on or before its
    UTC date, found by a calendar-expanded equi-join; the last sale per (account, symbol)
    is then matched to later buys by an equi-join on that pair.
    """
    bars = indicators.with_row_number(load_daily_bars(spark, root)).select("symbol", "ts", "rn")
    t = _sided_trades(spark, root).select("trade_id", "account_id", "symbol", "ts", "side", "day")
    numbered = daily_asof(t, bars, ["symbol"], "day", ["rn"]).filter(F.col("rn").isNotNull())
    sells = numbered.filter(F.col("side") == "SELL")
    last_sell = (sells.groupBy("account_id", "symbol")
                      .agg(F.max_by(F.struct("trade_id", "ts", "rn"), F.struct("ts", "trade_id")).alias("s"))
                      .select("account_id", "symbol", F.col("s.trade_id").alias("sell_trade_id"),
                              F.col("s.ts").alias("sell_ts"), F.col("s.rn").alias("sell_rn")))
    buys = numbered.filter(F.col("side") == "BUY")
    flagged = (buys.join(last_sell, ["account_id", "symbol"])
                   .filter((F.col("rn") >= F.col("sell_rn")) & (F.col("rn") <= F.col("sell_rn") + bars_after - 1)
                           & (F.col("ts") >= F.col("sell_ts"))))
    return flagged.select(F.col("trade_id").alias("buy_trade_id"), "sell_trade_id", "account_id", "symbol",
                          F.col("ts").alias("buy_ts"))


def volume_spike_buys(spark: SparkSession, root: str, n: int = 20, days_after: int = 5) -> DataFrame:
    """Volume spikes (above the 20-bar mean + 2 deviations) followed within five days by buying."""
    bars = load_daily_bars(spark, root)
    w = trailing(series_window(["symbol"]), n)
    full = F.count("volume").over(w) == n
    spike = F.col("volume") > F.avg("volume").over(w) + 2 * F.stddev_samp("volume").over(w)
    flagged = bars.withColumn("_spike", F.when(full, spike).otherwise(F.lit(False)))
    spikes = flagged.filter("_spike").select("symbol", "ts", "volume")
    buys = _sided_trades(spark, root).filter(F.col("side") == "BUY")
    matched = day_bucket_matches(buys, spikes, ["symbol"], "ts", "day", 0, days_after, "n_buys")
    return matched.filter(F.col("n_buys") > 0).select("symbol", "ts", "volume", "n_buys")


def pump_and_dump(spark: SparkSession, root: str, move: float = 0.1) -> DataFrame:
    """Large one-day moves with a sale in the day before (or on it) and a buy on it or the day after."""
    rets = indicators.with_returns(load_daily_bars(spark, root))
    moves = rets.filter(F.abs("ret") > move).select("symbol", "ts", "ret")
    t = _sided_trades(spark, root)
    with_sells = day_bucket_matches(t.filter(F.col("side") == "SELL"), moves, ["symbol"], "ts", "day", -1, 0,
                                    "n_sells")
    both = day_bucket_matches(t.filter(F.col("side") == "BUY"), with_sells, ["symbol"], "ts", "day", 0, 1, "n_buys")
    return both.filter((F.col("n_sells") > 0) & (F.col("n_buys") > 0)).select("symbol", "ts", "ret", "n_sells",
                                                                              "n_buys")


def compliance_findings(spark: SparkSession, root: str) -> DataFrame:
    """All four surveillance rules as one findings table (rule, account, symbol, day, trade, observed)."""
    pos = position_breaches(spark, root).select(
        F.lit("position_limit").alias("rule"), "account_id", "symbol", F.col("as_of").alias("day"),
        F.lit(None).cast("long").alias("trade_id"), F.col("quantity").alias("observed"))
    wash = wash_sales(spark, root).select(
        F.lit("wash_sale").alias("rule"), "account_id", "symbol", utc_date("buy_ts").alias("day"),
        F.col("buy_trade_id").alias("trade_id"), F.lit(None).cast("double").alias("observed"))
    spikes = volume_spike_buys(spark, root).select(
        F.lit("volume_spike").alias("rule"), F.lit(None).cast("long").alias("account_id"), "symbol",
        F.col("ts").alias("day"), F.lit(None).cast("long").alias("trade_id"),
        F.col("volume").cast("double").alias("observed"))
    pumps = pump_and_dump(spark, root).select(
        F.lit("pump_and_dump").alias("rule"), F.lit(None).cast("long").alias("account_id"), "symbol",
        F.col("ts").alias("day"), F.lit(None).cast("long").alias("trade_id"), F.col("ret").alias("observed"))
    return pos.unionByName(wash).unionByName(spikes).unionByName(pumps)


def compliance_check(spark: SparkSession, root: str) -> DataFrame:
    """The daily regulatory check: every finding of the four rules as one table.

    The findings are kept under the run date (the latest bar date), so a
    rerun for the same date replaces its findings and leaves those of other dates.
    """
    from tidemark.sources.sinks import current_parts, replace_part, table_place
    findings = compliance_findings(spark, root)
    run_date = load_daily_bars(spark, root).agg(F.max("ts")).collect()[0][0]
    dated = findings.withColumn("run_date", F.lit(run_date).cast("date"))
    place = table_place(spark, root, "compliance_findings")
    replace_part(dated, place, str(run_date))
    kept = current_parts(spark, place, dated.schema)
    return kept.filter(F.col("run_date").eqNullSafe(F.lit(run_date).cast("date"))).select(*findings.columns)
