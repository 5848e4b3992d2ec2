"""Readers and writers for the file formats trading jobs exchange: vendor CSV bars, exchange
OHLCV arrays, JSON snapshots, CSV order logs and bar files.

Every reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.daily_bars import clean_daily_bars

VENDOR_CSV_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()), T.StructField("StockSymbol", T.StringType()),
    T.StructField("Open", T.DoubleType()), T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()), T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType())])


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Vendor CSV bars with a header (one or many symbols) as clean daily bars."""
    raw = spark.read.schema(VENDOR_CSV_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    vendor = raw.filter(F.col("Date").isNotNull()).select(
        F.col("Date").alias("trade_date"), F.col("StockSymbol").alias("stock_symbol"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").alias("volume"))
    return clean_daily_bars(vendor)


def normalize_ohlcv(raw: DataFrame, array_col: str = "row", keys: list[str] | None = None) -> DataFrame:
    """Exchange OHLCV arrays [epoch ms, open, high, low, close, volume] as typed bars."""
    keys = keys or []
    a = F.col(array_col)
    return raw.select(*keys, F.timestamp_millis(a.getItem(0).cast("long")).alias("ts"),
                      *[a.getItem(i).cast("double").alias(n)
                        for i, n in enumerate(["open", "high", "low", "close", "volume"], start=1)])


def backfill_bars(bars: DataFrame, start: str, end: str, keys: list[str] | None = None,
                  fetched: str | None = None) -> DataFrame:
    """Bars of overlapping landed pages in [start, end]: one row per key and ts, pages' overshoot trimmed.

    Of several copies of a bar the one with the latest ``fetched`` column is kept; without that column they must be equal.
    """
    keys = [*(keys or ["symbol", "venue"]), "ts"]
    inside = bars.filter(F.col("ts").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    if fetched is None:
        return inside.dropDuplicates(keys)
    latest = inside.groupBy(*keys).agg(F.max_by(F.struct(*bars.columns), fetched).alias("bar"))
    return latest.select("bar.*")


def load_panel(bars: DataFrame, symbols: list[str] | None = None, venues: list[str] | None = None) -> DataFrame:
    """The bars of the requested symbols and venues (all when not given); filters reach the scan."""
    out = bars
    if symbols:
        out = out.filter(F.col("symbol").isin(*symbols))
    if venues and "venue" in bars.columns:
        out = out.filter(F.col("venue").isin(*venues))
    return out


def between_dates(bars: DataFrame, start: str, end: str, col: str = "ts") -> DataFrame:
    """Rows with ``col`` in [start, end], both ends included."""
    return bars.filter(F.col(col).between(F.lit(start).cast(bars.schema[col].dataType),
                                          F.lit(end).cast(bars.schema[col].dataType)))


FUNDAMENTALS_JSON = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("as_of", T.DateType()),
    T.StructField("trailingPE", T.DoubleType()), T.StructField("priceToBook", T.DoubleType()),
    T.StructField("dividendYield", T.DoubleType()), T.StructField("bookValue", T.DoubleType()),
    T.StructField("debtToEquity", T.DoubleType())])

OPTIONS_JSON = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("quote_date", T.DateType()),
    T.StructField("expiry", T.DateType()), T.StructField("kind", T.StringType()),
    T.StructField("strike", T.DoubleType()), T.StructField("impliedVolatility", T.DoubleType())])


def read_fundamental_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """JSON valuation snapshots; an absent field reads as NULL."""
    raw = spark.read.schema(FUNDAMENTALS_JSON).json(path)
    return raw.select("symbol", "as_of", F.col("trailingPE").alias("trailing_pe"),
                      F.col("priceToBook").alias("price_to_book"), F.col("dividendYield").alias("dividend_yield"),
                      F.col("bookValue").alias("book_value"), F.col("debtToEquity").alias("debt_to_equity"))


def read_option_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """JSON option chains (calls and puts with strike and implied volatility)."""
    raw = spark.read.schema(OPTIONS_JSON).json(path)
    return raw.select("symbol", "quote_date", "expiry", F.lower("kind").alias("kind"), "strike",
                      F.col("impliedVolatility").alias("implied_vol"))


ORDER_LOG_CSV = T.StructType([
    T.StructField("time", T.StringType()), T.StructField("strategy", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("side", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("multiplier", T.IntegerType()), T.StructField("time_in_force", T.StringType()),
    T.StructField("asset.strike", T.DoubleType()), T.StructField("asset.multiplier", T.IntegerType()),
    T.StructField("asset.asset_type", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("filled_quantity", T.DoubleType()), T.StructField("trade_cost", T.DoubleType())])


def read_order_log_csv(spark: SparkSession, path: str, account_id: int) -> DataFrame:
    """A broker's CSV order log in the order_events layout (dotted names renamed, blanks as NULL)."""
    raw = spark.read.schema(ORDER_LOG_CSV).option("header", True).csv(path)
    return raw.select(F.col("time").alias("event_time"), "strategy", F.lit(account_id).cast("long").alias("account_id"),
                      "symbol", "side", F.col("type").alias("order_type"), "status", "multiplier", "time_in_force",
                      F.col("`asset.strike`").alias("asset_strike"),
                      F.col("`asset.multiplier`").alias("asset_multiplier"),
                      F.col("`asset.asset_type`").alias("asset_type"), "price", "filled_quantity", "trade_cost")


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Bars as CSV files with a header; a rerun replaces the folder."""
    bars.write.mode("overwrite").option("header", True).csv(path)
