"""Crypto jobs over ticks, exchange candles and balance snapshots: hourly bars, status
views, range volatility, the price circuit breaker and balance-based positions,
valuation and rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import running, safe_div, series_window, utc_date
from tidemark.operators import indicators
from tidemark.sources.market_feeds import clean_ticks, current_balances, load_candles
from tidemark.sources.tables import read_table


def ingest_exchange_candles(spark: SparkSession, root: str) -> DataFrame:
    """Candle pages landed as one clean hourly bar table (latest fetch per candle, invalid ones out).

    The bars are written partitioned by UTC date and the rejected candles, with
    their reason, beside them; a rerun replaces both.
    """
    from tidemark.functions.columns import utc_date
    from tidemark.sources.market_feeds import quarantined_candles
    from tidemark.sources.sinks import publish
    bars = load_candles(spark, root).withColumn("date", utc_date("ts"))
    bad = quarantined_candles(read_table(spark, root, "candles"))
    out = publish(spark, bars, "hourly_bars", partition_by=["date"], extra={"quarantine": bad})
    return out.drop("date")


def missing_candles(bars: DataFrame, page: int = 1000) -> DataFrame:
    """Fetch requests of at most ``page`` candles that cover every hour without a bar, per pair and venue.

    A series reaches from its own first bar to the latest hour of any bar.
    Requests of a gap are full but for the last.  A series has one row per
    hour at most, so its window is bounded by the calendar.
    """
    hours = bars.select("symbol", "venue", F.floor(F.unix_seconds("ts") / 3600).alias("hour")).distinct()
    latest = hours.agg(F.max("hour")).first()[0]
    following = F.coalesce(F.lead("hour").over(series_window(["symbol", "venue"], "hour")), F.lit(latest) + 1)
    gaps = hours.withColumn("end", following - 1).filter("end > hour")
    starts = gaps.withColumn("start", F.explode(F.sequence(F.col("hour") + 1, F.col("end"), F.lit(page).cast("long"))))
    last = F.least(F.col("start") + page - 1, F.col("end"))
    return starts.select("symbol", "venue", F.timestamp_seconds(F.col("start") * 3600).alias("from_ts"),
                         F.timestamp_seconds(last * 3600).alias("to_ts"), (last - F.col("start") + 1).alias("candles"))


def candle_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """The hourly candles to fetch again: missing from the feed or rejected, as page-sized requests."""
    return missing_candles(load_candles(spark, root))


def latest_bars(spark: SparkSession, root: str, recent: int = 24, window: int = 100) -> DataFrame:
    """Status view per pair and venue: latest bar, its close, the last 24 closes and bars available."""
    bars = load_candles(spark, root)
    w = Window.partitionBy("symbol", "venue").orderBy(F.col("ts").desc())
    ranked = bars.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= window)
    agg = ranked.groupBy("symbol", "venue").agg(
        F.max_by(F.struct("ts", "close"), "ts").alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("_k") <= recent, F.struct("ts", "close")))).alias("_recent"),
        F.count(F.lit(1)).cast("int").alias("bars_available"))
    return agg.select("symbol", "venue", F.col("last.ts").alias("ts"), F.col("last.close").alias("close"),
                      F.transform("_recent", lambda x: x["close"]).alias("recent_closes"), "bars_available")


def range_volatility(spark: SparkSession, root: str) -> DataFrame:
    """(max - min) / mean of the last 24 hourly closes per pair and venue, partial windows allowed."""
    bars = indicators.with_range_volatility(load_candles(spark, root), ["symbol", "venue"])
    return bars.select("symbol", "venue", "ts", "range_vol")


def previous_tick(ticks: DataFrame, key: str = "symbol") -> DataFrame:
    """Each tick with the price of the previous tick of its key (ordered by ts, then tick_id).

    The window runs per (key, UTC day), so one busy pair is spread over as
    many tasks as it has days; the first tick of a day takes the last price
    of the key's latest earlier day from a small per-day table.
    """
    t = ticks.withColumn("day", utc_date("ts"))
    order = F.struct("ts", "tick_id")
    within = Window.partitionBy(key, "day").orderBy("ts", "tick_id")
    t = t.withColumn("ref_price", F.lag("price", 1).over(within))
    daily = t.groupBy(key, "day").agg(F.max_by("price", order).alias("_day_last"))
    daily = daily.withColumn("_carry", F.lag("_day_last", 1).over(series_window([key], "day")))
    t = t.join(daily.select(key, "day", "_carry"), [key, "day"], "left")
    return t.withColumn("ref_price", F.coalesce("ref_price", "_carry")).drop("_carry")


def circuit_breaker(spark: SparkSession, root: str, limit: float = 0.1, block_hours: int = 1) -> DataFrame:
    """Prints more than 10% away from the previous print of the pair block it for an hour.

    Each breach blocks until its own ts + 1 hour; a breach inside a block
    restarts the hour, which is the same as taking each breach's own end.
    """
    ticks = clean_ticks(read_table(spark, root, "ticks")).select("tick_id", "symbol", "ts", "price")
    t = previous_tick(ticks)
    breach = F.abs(F.col("price") / F.col("ref_price") - 1) > limit
    return (t.filter(F.col("ref_price").isNotNull() & breach)
             .select("symbol", "ts", "tick_id", "price", "ref_price",
                     (F.col("ts") + F.expr(f"INTERVAL {block_hours} HOURS")).alias("blocked_until")))


def traded_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks").select("symbol").distinct()


def positions_from_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per account and traded pair, the summed current balance of the pair's base asset (0 if none).

    Every account with balances gets a row for every traded pair: the pair
    list (the traded universe) is broadcast to the accounts.
    """
    cur = current_balances(read_table(spark, root, "balances"))
    accounts = read_table(spark, root, "balances").select("account_id").distinct()
    pairs = traded_pairs(spark, root).withColumn("asset", F.split("symbol", "/").getItem(0))
    held = cur.groupBy("account_id", "asset").agg(F.sum("total").alias("quantity"))
    grid = accounts.join(pairs, how="inner", on=F.lit(True))
    return (grid.join(held, ["account_id", "asset"], "left")
                .select("account_id", "symbol", F.coalesce("quantity", F.lit(0.0)).alias("quantity")))


def last_prices(ticks: DataFrame) -> DataFrame:
    """Latest usable price per pair over all venues (ties to the larger tick_id)."""
    return ticks.groupBy("symbol").agg(F.max_by("price", F.struct("ts", "tick_id")).alias("price"))


def price_at(points: DataFrame, ticks: DataFrame, point_keys: list[str], point_ts: str = "as_of") -> DataFrame:
    """Last usable tick price of ``symbol`` at or before each point's time, over all venues.

    Points and ticks meet inside their UTC day in a running ``last`` window
    per (pair, day), so a busy pair is spread over its days; a point with no
    tick earlier that day takes the last price of the pair's latest earlier
    day from a per-day table (one row per pair and day).
    """
    t = ticks.withColumn("day", utc_date("ts"))
    p = points.withColumn("day", utc_date(point_ts))
    ident = F.struct(*[F.col(k) for k in point_keys])
    merged = (t.select("symbol", "day", F.col("ts").alias("_t"), F.lit(0).alias("_side"), F.col("tick_id").alias("_o"),
                       "price", F.lit(None).cast(p.select(ident.alias("x")).schema["x"].dataType).alias("_id"))
               .unionByName(p.select("symbol", "day", F.col(point_ts).alias("_t"), F.lit(1).alias("_side"),
                                     F.lit(None).cast("long").alias("_o"), F.lit(None).cast("double").alias("price"),
                                     ident.alias("_id"))))
    w = Window.partitionBy("symbol", "day").orderBy("_t", "_side", "_o")
    same_day = (merged.withColumn("_found", F.last("price", ignorenulls=True).over(running(w)))
                      .filter(F.col("_side") == 1).select("_id", "_found"))
    daily = t.groupBy("symbol", "day").agg(F.max_by("price", F.struct("ts", "tick_id")).alias("_day_last"))
    days = (p.select("symbol", "day", F.lit(0).alias("_side"), F.lit(None).cast("double").alias("_day_last"))
             .distinct()
             .unionByName(daily.select("symbol", "day", F.lit(1).alias("_side"), "_day_last")))
    wd = series_window(["symbol"], ["day", "_side"])
    earlier = (days.withColumn("_prev_last", F.last("_day_last", ignorenulls=True).over(running(wd)))
                   .filter(F.col("_side") == 0).select("symbol", "day", "_prev_last"))
    out = (p.withColumn("_id", ident).join(same_day, "_id", "left")
            .join(earlier, ["symbol", "day"], "left"))
    return out.withColumn("price", F.coalesce("_found", "_prev_last")).drop("_found", "_prev_last", "_id", "day")


def portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Each account's current balances valued at the pair price at each snapshot's time, with ROI."""
    cur = current_balances(read_table(spark, root, "balances"))
    ticks = clean_ticks(read_table(spark, root, "ticks"))
    non_cash = cur.filter(F.col("asset") != "USDT").withColumn("symbol", F.concat("asset", F.lit("/USDT")))
    priced = price_at(non_cash, ticks, ["account_id", "venue", "asset"])
    cash = cur.filter(F.col("asset") == "USDT").withColumn("symbol", F.lit(None).cast("string")) \
              .withColumn("price", F.lit(1.0))
    rows = priced.unionByName(cash)
    per_account = rows.groupBy("account_id").agg(
        F.sum(F.when(F.col("price").isNotNull(), F.col("total") * F.col("price"))).alias("value"),
        F.count_if(F.col("price").isNull()).alias("unpriced"))
    accounts = read_table(spark, root, "accounts").select("account_id", "initial_capital")
    return (per_account.join(accounts, "account_id", "left")
                       .select("account_id", F.coalesce("value", F.lit(0.0)).alias("value"),
                               F.col("unpriced").cast("long"),
                               (safe_div(F.coalesce("value", F.lit(0.0)), F.col("initial_capital")) - 1).alias("roi")))


def rebalance_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders moving each account's crypto holdings to equal weights of its equity (cash + holdings)."""
    cur = current_balances(read_table(spark, root, "balances"))
    held = cur.groupBy("account_id", "asset").agg(F.sum("total").alias("quantity"))
    prices = last_prices(clean_ticks(read_table(spark, root, "ticks")))
    prices = prices.withColumn("asset", F.split("symbol", "/").getItem(0)).filter(F.col("symbol").endswith("/USDT"))
    cash = held.filter(F.col("asset") == "USDT").select("account_id", F.col("quantity").alias("cash"))
    pos = (held.filter((F.col("asset") != "USDT") & (F.col("quantity") > 0))
               .join(prices, "asset"))
    acct = Window.partitionBy("account_id")
    pos = (pos.join(cash, "account_id", "left")
              .withColumn("capital", F.coalesce("cash", F.lit(0.0)) + F.sum(F.col("quantity") * F.col("price")).over(acct))
              .withColumn("k", F.count(F.lit(1)).over(acct)))
    target = F.col("capital") / F.col("k") / F.col("price")
    order = target - F.col("quantity")
    orders = pos.select("account_id", "symbol", "quantity", "price", target.alias("target"), order.alias("order_qty"),
                        F.when(order > 0, "buy").when(order < 0, "sell").otherwise("none").alias("side"))
    from tidemark.sources.sinks import publish
    return publish(spark, orders, "rebalance_orders")
