"""Landed crypto feeds: raw ticks, exchange candle pages and exchange balance snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import hour_start, nan_to_null, usable_price
from tidemark.sources.tables import read_table

CANDLE_COLUMNS = ["symbol", "venue", "ts", "open", "high", "low", "close", "volume"]


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks counted once per tick_id (replays are identical rows) with a usable price."""
    return ticks.dropDuplicates(["tick_id"]).filter(usable_price("price"))


def hourly_bars(ticks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hourly OHLCV bars from clean ticks with a non-NULL size; empty hours give no row.

    open is the earliest tick (ties to the smaller tick_id), close the latest
    (ties to the larger tick_id).  The aggregate is partial before the
    shuffle, so a hot pair costs one small buffer per task.
    """
    keys = keys or ["symbol", "venue"]
    t = (ticks.filter(F.col("size").isNotNull())
              .withColumn("_order", F.struct(F.col("ts"), F.col("tick_id")))
              .withColumn("ts", hour_start("ts")))
    return t.groupBy(*keys, "ts").agg(
        F.min_by("price", "_order").alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_order").alias("close"),
        F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"))


def resample_tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per pair and venue from the raw tick table."""
    bars = hourly_bars(clean_ticks(read_table(spark, root, "ticks")))
    return bars.select("symbol", "venue", "ts", "open", "high", "low", "close", "volume", "trades")


def _latest_candles(candles: DataFrame) -> DataFrame:
    payload = F.struct(*[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]], F.col("volume"))
    latest = candles.groupBy("symbol", "venue", "open_ms").agg(F.max_by(payload, "fetched_at").alias("x"))
    return latest.select("symbol", "venue", F.timestamp_millis("open_ms").alias("ts"), "x.*")


def _candle_problem() -> F.Column:
    o, h, lo, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    return (F.when(c.isNull(), "close is missing")
             .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), "price is not positive")
             .when(h < lo, "high below low")
             .when(h < F.greatest(o, c), "high below open or close")
             .when(lo > F.least(o, c), "low above open or close")
             .when(v < 0, "negative volume"))


def clean_candles(candles: DataFrame) -> DataFrame:
    """One bar per (symbol, venue, ts): the latest fetch of each candle, invalid ones dropped."""
    latest = _latest_candles(candles)
    return latest.filter(_candle_problem().isNull()).select(*CANDLE_COLUMNS)


def quarantined_candles(candles: DataFrame) -> DataFrame:
    """Latest copies that fail validation, with the reason."""
    latest = _latest_candles(candles).withColumn("reason", _candle_problem())
    return latest.filter(F.col("reason").isNotNull())


def load_candles(spark: SparkSession, root: str) -> DataFrame:
    return clean_candles(read_table(spark, root, "candles"))


def write_candle_bars(bars: DataFrame, path: str) -> None:
    """Write hourly bars partitioned by date; a rerun replaces the dates it writes."""
    (bars.withColumn("date", F.to_date("ts"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(path))


def current_balances(balances: DataFrame) -> DataFrame:
    """Latest snapshot per (account, venue, asset); asset trimmed and upper-cased; NULL totals ignored."""
    b = (balances.withColumn("asset", F.upper(F.trim("asset")))
                 .filter(F.col("total").isNotNull()))
    cur = b.groupBy("account_id", "venue", "asset").agg(F.max_by(F.struct("total", "as_of"), "as_of").alias("x"))
    return cur.select("account_id", "venue", "asset", F.col("x.total").alias("total"), F.col("x.as_of").alias("as_of"))
