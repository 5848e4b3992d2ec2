"""Streaming jobs run over landed tables: each reads its input as a stream, writes to a
checkpointed sink, and returns the sink's final table.

Sinks and checkpoints live in a fresh folder under the session's checkpoint
location; ``run_dir`` lets a caller reuse one, which is how a stopped job is
restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import normalized_side, utc_date
from tidemark.plans.accounts import daily_loss_rows, hourly_performance_rows
from tidemark.session import path_exists, scratch_path, stored
from tidemark.sources.daily_bars import clean_daily_bars
from tidemark.sources.market_feeds import resample_tick_bars
from tidemark.sources.sinks import replace_part, table_place
from tidemark.sources.tables import read_table
from tidemark.streaming import bars as bar_streams
from tidemark.streaming.runner import read_stream, recompute_partitions, run_foreach_batch, run_to_sink, stream_path


def tick_bars_run(spark: SparkSession, ticks_path: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the tick-to-bar stream; returns the closed bars written so far."""
    ticks = read_stream(spark, ticks_path, "ticks", max_files)
    run_to_sink(bar_streams.closed_bars(ticks), run_dir + "/bars", run_dir + "/bars_ckpt")
    return spark.read.schema(_bar_schema()).parquet(run_dir + "/bars")


def _bar_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("symbol", T.StringType()), T.StructField("venue", T.StringType()),
                         T.StructField("ts", T.TimestampType()), T.StructField("open", T.DoubleType()),
                         T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
                         T.StructField("close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
                         T.StructField("trades", T.LongType())])


def bar_consumers_run(spark: SparkSession, run_dir: str) -> None:
    """Run (or resume) the signal and volatility-alert streams over the closed bars."""
    bars = spark.readStream.schema(_bar_schema()).parquet(run_dir + "/bars")
    run_to_sink(bar_streams.bar_signals(bars), run_dir + "/signals", run_dir + "/signals_ckpt")
    bars = spark.readStream.schema(_bar_schema()).parquet(run_dir + "/bars")
    run_to_sink(bar_streams.volatility_alerts(bars), run_dir + "/alerts", run_dir + "/alerts_ckpt")


def stream_tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Closed hourly bars kept current from the tick stream (late ticks and replays dropped)."""
    run_dir = scratch_path(spark, "tick-stream")
    return tick_bars_run(spark, stream_path(spark, root, "ticks"), run_dir)


def late_bar_corrections(streamed: DataFrame, full: DataFrame) -> DataFrame:
    """Bars of ``full`` that count more ticks than those of ``streamed``, beside the old values; NULL where there was no bar."""
    values = ["open", "high", "low", "close", "volume", "trades"]
    none = F.lit(None).cast(full.select(F.struct(*values).alias("b")).schema["b"].dataType)
    keys = ["symbol", "venue", "ts"]
    both = (streamed.select(*keys, F.struct(*values).alias("old"), none.alias("new"))
                    .union(full.select(*keys, none.alias("old"), F.struct(*values).alias("new"))))
    bars = both.groupBy(*keys).agg(F.first("old", True).alias("old"), F.first("new", True).alias("new"))
    late = F.col("new.trades") - F.coalesce("old.trades", F.lit(0))
    return bars.filter(late > 0).select(*keys, late.alias("late_ticks"), *[F.col(f"old.{c}").alias(f"old_{c}") for c in values[:-1]],
                                        *[F.col(f"new.{c}").alias(c) for c in values])


def correct_late_bars(spark: SparkSession, root: str, lateness_minutes: int = 10) -> DataFrame:
    """Hourly bars that the stream closed before late ticks came, with their old and their full values.

    The table ``hourly_bars`` then holds the streamed bars with the full ones in their place, and ``bar_corrections`` the
    rows returned.  Only hours that the stream has closed count.  A rerun replaces both tables with the same rows.
    """
    ticks = read_table(spark, root, "ticks")
    closed = ticks.agg(F.max("ts").alias("latest"))
    full = (resample_tick_bars(spark, root).join(closed, how="inner", on=F.lit(True))
            .filter(F.col("ts") + F.make_dt_interval(hours=F.lit(1), mins=F.lit(lateness_minutes)) <= F.col("latest")).drop("latest"))
    streamed = stream_tick_bars(spark, root)
    fixes = stored(late_bar_corrections(streamed, full), "bar-corrections")
    # NULL keys are equal here, as in the bars themselves.
    untouched = streamed.join(fixes.select("symbol", "venue", "ts").alias("f"), how="left_anti", on=[
        streamed[c].eqNullSafe(F.col(f"f.{c}")) for c in ("symbol", "venue", "ts")])
    replace_part(untouched.unionByName(fixes.select(*streamed.columns)), table_place(spark, root, "hourly_bars"), "bars")
    corrections = fixes.drop("trades")
    replace_part(corrections, table_place(spark, root, "bar_corrections"), "corrections")
    return corrections


def stream_signals(spark: SparkSession, root: str) -> DataFrame:
    """Trend and RSI signals on every closed hourly bar of the tick stream."""
    run_dir = scratch_path(spark, "tick-stream")
    tick_bars_run(spark, stream_path(spark, root, "ticks"), run_dir)
    bar_consumers_run(spark, run_dir)
    return spark.read.schema(bar_streams.SIGNAL_SCHEMA).parquet(run_dir + "/signals")


def stream_volatility_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when the range of the last 24 hourly closes exceeds 5% of their mean, as bars close."""
    run_dir = scratch_path(spark, "tick-stream")
    tick_bars_run(spark, stream_path(spark, root, "ticks"), run_dir)
    bar_consumers_run(spark, run_dir)
    return spark.read.schema(bar_streams.ALERT_SCHEMA).parquet(run_dir + "/alerts")


def loss_halt_run(spark: SparkSession, trades_path: str, accounts: DataFrame, run_dir: str,
                  max_files: int | None = None, limit: float = 0.05) -> DataFrame:
    """Run (or resume) the daily loss halt over a trade stream; one row per halted account and day.

    Trades are stored by UTC day; each batch recomputes the days it touched
    from every stored trade of those days (each trade_id counted once).
    """
    trades = read_stream(spark, trades_path, "trades", max_files).withColumn("day", utc_date("ts"))
    handler = recompute_partitions(run_dir + "/trades", run_dir + "/halts", "day",
                                   lambda stored: daily_loss_rows(stored.drop("day"), accounts, limit))
    run_foreach_batch(trades, handler, run_dir + "/halts_ckpt")
    return _read_or_empty(spark, run_dir + "/halts",
                          "account_id long, halt_ts timestamp, loss double, limit_amount double, day date").select(
        "account_id", "day", "halt_ts", "loss", "limit_amount")


def daily_loss_halt_stream(spark: SparkSession, root: str) -> DataFrame:
    """Accounts halted for the rest of a UTC day once realised losses exceed 5% of capital (as a stream)."""
    run_dir = scratch_path(spark, "loss-halt")
    return loss_halt_run(spark, stream_path(spark, root, "trades"), read_table(spark, root, "accounts"), run_dir)


def performance_run(spark: SparkSession, trades_path: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) hourly running trade statistics; stored and recomputed per account."""
    trades = read_stream(spark, trades_path, "trades", max_files)
    handler = recompute_partitions(run_dir + "/trades", run_dir + "/perf", "account_id",
                                   lambda stored: hourly_performance_rows(stored))
    run_foreach_batch(trades, handler, run_dir + "/perf_ckpt")
    return _read_or_empty(spark, run_dir + "/perf",
                          "hour timestamp, total_profit double, num_trades long, win_rate double, "
                          "account_id long").select("account_id", "hour", "total_profit", "num_trades", "win_rate")


def stream_performance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly running profit, trade count and win rate per account from the trade stream."""
    run_dir = scratch_path(spark, "performance")
    return performance_run(spark, stream_path(spark, root, "trades"), run_dir)


def stop_alert_rows(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """First clean bar after each trade's UTC date whose close crosses the trade's stop."""
    from tidemark.operators.touches import first_touch_by_month
    t = (trades.withColumn("side", normalized_side("side"))
               .filter(F.col("side").isNotNull() & F.col("stop_loss").isNotNull())
               .dropDuplicates(["trade_id"]))
    buy = F.col("side") == "BUY"
    events = t.select(F.col("trade_id").alias("event_id"), "symbol", utc_date("ts").alias("day"),
                      F.when(buy, F.col("stop_loss")).alias("down_level"), F.lit("stop").alias("down_kind"),
                      F.when(~buy, F.col("stop_loss")).alias("up_level"), F.lit("stop").alias("up_kind"),
                      F.lit("stop").alias("tie_kind"), F.lit(None).cast("date").alias("until"))
    b = bars.select("symbol", F.col("ts").alias("day"), "open", "close")
    hits = first_touch_by_month(b, events, "symbol", "close", "close")
    return (hits.join(t.select(F.col("trade_id").alias("event_id"), "symbol"), "event_id")
                .select(F.col("event_id").alias("trade_id"), "symbol", F.col("hit_day").alias("hit_ts"),
                        F.col("hit_close").alias("close")))


def stop_alerts_run(spark: SparkSession, trades_path: str, bars_path: str, run_dir: str,
                    max_files: int | None = None) -> DataFrame:
    """Run (or resume) stop alerts over two streams; stored and recomputed per symbol.

    Trades and raw bars are both appended to one store keyed by symbol, so a
    bar arriving before or after a trade gives the same final alert.
    """
    trades = read_stream(spark, trades_path, "trades", max_files).select(
        "symbol", F.to_json(F.struct("trade_id", "ts", "side", "stop_loss")).alias("trade"),
        F.lit(None).cast("string").alias("bar"))
    raw_bars = read_stream(spark, bars_path, "daily_bars", max_files).select(
        F.col("stock_symbol").alias("symbol"), F.lit(None).cast("string").alias("trade"),
        F.to_json(F.struct("trade_date", "stock_symbol", "open", "high", "low", "close", "volume")).alias("bar"))
    both = trades.unionByName(raw_bars)

    def recompute(stored: DataFrame) -> DataFrame:
        from tidemark.sources.tables import SCHEMAS
        t_schema = "trade_id long, ts timestamp, side string, stop_loss double"
        t = (stored.filter(F.col("trade").isNotNull())
                   .select("symbol", F.from_json("trade", t_schema).alias("x")).select("symbol", "x.*"))
        raw = (stored.filter(F.col("bar").isNotNull())
                     .select(F.from_json("bar", SCHEMAS["daily_bars"]).alias("x")).select("x.*"))
        return stop_alert_rows(t, clean_daily_bars(raw))

    handler = recompute_partitions(run_dir + "/store", run_dir + "/alerts", "symbol", recompute)
    run_foreach_batch(both, handler, run_dir + "/alerts_ckpt")
    return _read_or_empty(spark, run_dir + "/alerts", "trade_id long, hit_ts date, close double, symbol string").select(
        "trade_id", "symbol", "hit_ts", "close")


def stream_stop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert the first time a daily close crosses an open trade's stop, from trade and bar streams."""
    run_dir = scratch_path(spark, "stop-alerts")
    return stop_alerts_run(spark, stream_path(spark, root, "trades"), stream_path(spark, root, "daily_bars"), run_dir)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def breaker_run(spark: SparkSession, ticks_path: str, run_dir: str, max_files: int | None = None,
                limit: float = 0.1) -> DataFrame:
    """Run (or resume) the price circuit breaker over a tick stream.

    Ticks are stored by (symbol, UTC day).  A batch recomputes the days it
    touched and, for each, the next stored day of the pair (whose first
    print's reference may have changed); each recomputation reads those days
    plus the pair's latest earlier day for the carried price.  Late and
    repeated ticks therefore give the same final breaches as the batch job.
    """
    from pyspark.sql import Window
    from tidemark.plans.crypto import previous_tick
    from tidemark.sources.market_feeds import clean_ticks
    store, out = run_dir + "/ticks", run_dir + "/breaches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty():
            return
        batch.withColumn("day", utc_date("ts")).write.mode("append").partitionBy("symbol", "day").parquet(store)
        stored = session.read.parquet(store)
        days = stored.select("symbol", "day").distinct()
        w = Window.partitionBy("symbol").orderBy("day")
        days = (days.withColumn("prev_day", F.lag("day", 1).over(w))
                    .withColumn("next_day", F.lead("day", 1).over(w)))
        touched = batch.select("symbol", utc_date("ts").alias("day")).distinct()
        targets = (touched.join(days, ["symbol", "day"])
                          .select("symbol", F.explode(F.array_compact(F.array("day", "next_day"))).alias("day"))
                          .distinct())
        needed = (targets.join(days, ["symbol", "day"])
                         .select("symbol", F.explode(F.array_compact(F.array("day", "prev_day"))).alias("day"))
                         .distinct())
        ticks = clean_ticks(stored.join(needed, ["symbol", "day"]).drop("day")).select("tick_id", "symbol", "ts",
                                                                                       "price")
        priced = previous_tick(ticks).join(targets, ["symbol", "day"])
        breach = F.abs(F.col("price") / F.col("ref_price") - 1) > limit
        result = (priced.filter(F.col("ref_price").isNotNull() & breach)
                        .select("symbol", "day", "ts", "tick_id", "price", "ref_price",
                                (F.col("ts") + F.expr("INTERVAL 1 HOURS")).alias("blocked_until")))
        # Write every target day, also those left without breaches, so stale rows are replaced.
        empty_days = targets.join(result.select("symbol", "day").distinct(), ["symbol", "day"], "left_anti")
        placeholders = empty_days.select("symbol", "day", F.lit(None).cast("timestamp").alias("ts"),
                                         F.lit(None).cast("long").alias("tick_id"),
                                         F.lit(None).cast("double").alias("price"),
                                         F.lit(None).cast("double").alias("ref_price"),
                                         F.lit(None).cast("timestamp").alias("blocked_until"))
        (result.unionByName(placeholders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("symbol", "day").parquet(out))

    run_foreach_batch(read_stream(spark, ticks_path, "ticks", max_files), handle, run_dir + "/ckpt")
    return _read_or_empty(spark, out, "ts timestamp, tick_id long, price double, ref_price double, "
                                      "blocked_until timestamp, symbol string, day date").filter(
        F.col("tick_id").isNotNull()).select("symbol", "ts", "tick_id", "price", "ref_price", "blocked_until")


def stream_circuit_breaker(spark: SparkSession, root: str) -> DataFrame:
    """Circuit-breaker breaches from the tick stream; the final table equals the batch definition."""
    run_dir = scratch_path(spark, "circuit-breaker")
    return breaker_run(spark, stream_path(spark, root, "ticks"), run_dir)
