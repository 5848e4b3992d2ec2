"""End-to-end runs that chain the jobs: the research run, the live signal loop, and the
stream-driven risk monitor, model refresh and rebalance loop.

Each run writes its stage tables under a fresh folder in the checkpoint
location and returns a table describing what it produced.  Stream-driven
runs keep their own store of the rows seen so far, recompute from it on
every micro-batch, and write each batch's outputs under its batch id, so a
replayed batch overwrites rather than duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import sizing
from tidemark.functions.columns import series_window, utc_date
from tidemark.operators import indicators, ledgers, metrics, signals
from tidemark.operators.direction_trees import fit_direction_trees
from tidemark.operators.walk_forward import predict_ahead
from tidemark.session import path_exists, scratch_path, stored
from tidemark.sources.daily_bars import clean_daily_bars
from tidemark.sources.sinks import publish
from tidemark.sources.tables import TableRoot
from tidemark.streaming.runner import read_stream, run_foreach_batch, stream_path

Job = Callable[[SparkSession, str], DataFrame]


def _manifest(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "stage string, rows long, path string")


def research_run(spark: SparkSession, root: str) -> DataFrame:
    """The research system end to end: each stage's table is written and listed with its row count.

    Stages: clean bars, features, regime model, volatility model, allocation,
    fat-tail stress, compliance, next-open backtest fills, orders, monitoring.
    """
    from tidemark.plans import accounts, allocation, equity_bars, equity_research, models, signal_research
    from tidemark.plans import strategy_runs, surveillance
    stages: list[tuple[str, Job]] = [
        ("bars", equity_bars.load_daily_bars_job),
        ("features", equity_research.feature_table),
        ("regimes", models.regime_classifier),
        ("volatility", models.garch_forecast),
        ("allocation", allocation.shrunk_sharpe_weights),
        ("stress", signal_research.fat_tail_stress_test),
        ("compliance", surveillance.compliance_check),
        ("backtest", strategy_runs.price_above_sma_fills),
        ("orders", accounts.signals_to_orders),
        ("monitoring", accounts.threshold_alerts),
    ]
    base = scratch_path(spark, "research-run")
    produced = []
    for name, job in stages:
        path = f"{base}/{name}"
        job(spark, root).write.mode("overwrite").parquet(path)
        produced.append((name, spark.read.parquet(path).count(), path))
    return _manifest(spark, produced)


def _raw_bar_store_append(batch: DataFrame, store: str) -> None:
    """Append vendor bar rows later than each symbol's last stored date (new symbols whole)."""
    spark = batch.sparkSession
    fresh = batch
    if path_exists(spark, store):
        stored = spark.read.schema(batch.schema).parquet(store)
        latest = stored.groupBy("stock_symbol").agg(F.max("trade_date").alias("_latest"))
        fresh = (batch.join(latest, "stock_symbol", "left")
                      .filter(F.col("_latest").isNull() | (F.col("trade_date") > F.col("_latest")))
                      .drop("_latest"))
    fresh.select(*batch.columns).write.mode("append").parquet(store)


def monitor_run(spark: SparkSession, root: str, bars_path: str, run_dir: str, max_files: int | None = None) -> None:
    """Run (or resume) the risk monitor over a stream of vendor daily bars."""
    from tidemark.plans import accounts
    store = run_dir + "/bar_store"
    tables = TableRoot(root, {"daily_bars": store})
    outputs: dict[str, Job] = {
        "orders": accounts.signals_to_orders,
        "cuts": accounts.exposure_reductions,
        "performance": accounts.performance_report,
        "alerts": accounts.threshold_alerts,
    }

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _raw_bar_store_append(batch, store)
        for name, job in outputs.items():
            job(batch.sparkSession, tables).write.mode("overwrite").parquet(f"{run_dir}/{name}/batch_id={batch_id}")

    run_foreach_batch(read_stream(spark, bars_path, "daily_bars", max_files), handle, run_dir + "/ckpt")


def stream_risk_monitor(spark: SparkSession, root: str) -> DataFrame:
    """On each batch of new bars: append them, then recompute orders, exposure cuts, performance and alerts.

    Returns the latest batch's outputs in long form (kind, account, symbol, detail as JSON).
    """
    run_dir = scratch_path(spark, "risk-monitor")
    monitor_run(spark, root, stream_path(spark, root, "daily_bars"), run_dir)
    parts = []
    for kind in ["orders", "cuts", "performance", "alerts"]:
        df = spark.read.parquet(f"{run_dir}/{kind}")
        last = df.agg(F.max("batch_id")).collect()[0][0]
        cols = [c for c in df.columns if c != "batch_id"]
        sym = F.col("symbol") if "symbol" in cols else F.lit(None).cast("string")
        parts.append(df.filter(F.col("batch_id") == last).select(
            F.col("batch_id").cast("long"), F.lit(kind).alias("kind"), "account_id", sym.alias("symbol"),
            F.to_json(F.struct(*cols)).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFRESH_FEATURES = ["open", "high", "low", "close", "volume", "ret", "symbol_number"]


def weekly_training_rows(bars: DataFrame, weeks: DataFrame, history: int) -> DataFrame:
    """What a model of each week may learn from: the last ``history`` labelled bars of every symbol up to its end.

    ``weeks`` has ``week`` and ``newest`` (last day).  A bar is labelled by the next
    one, so only bars with a next bar by then take part.
    """
    w = series_window(["symbol"])
    numbered = (indicators.with_returns(bars).withColumn("n", F.row_number().over(w))
                .withColumn("label", (F.lead("close").over(w) > F.col("close")).cast("int"))
                .withColumn("symbol_number", F.pmod(F.crc32("symbol"), F.lit(1024)).cast("double"))
                .withColumn("week", iso_week("ts")))
    # The last bar of each symbol by the end of each week, also in weeks when it doesn't trade.
    last = numbered.groupBy("symbol", "week").agg(F.max("n").alias("n"))
    every = numbered.select("symbol").distinct().crossJoin(F.broadcast(weeks.select("week").distinct())).withColumn("asked", F.lit(True))
    ends = (every.unionByName(last, allowMissingColumns=True).groupBy("symbol", "week").agg(F.max("n").alias("n"), F.max("asked").alias("asked"))
                 .withColumn("n", F.max("n").over(Window.partitionBy("symbol").orderBy("week"))).filter("asked AND n > 1"))
    window = ends.select("symbol", F.col("week").alias("model_week"), F.explode(F.sequence(F.greatest(F.lit(1), F.col("n") - history), F.col("n") - 1)).alias("n"))
    return numbered.join(window, ["symbol", "n"]).withColumn("volume", F.col("volume").cast("double")).select(
        F.col("model_week").alias("week"), *REFRESH_FEATURES, "label")


def iso_week(ts: str) -> Column:
    """ISO year and week as one number, such as 202101."""
    return F.expr(f"extract(YEAROFWEEK FROM {ts}) * 100 + weekofyear({ts})").cast("int")


def refresh_run(spark: SparkSession, bars_path: str, run_dir: str, history: int = 252,
                max_files: int | None = None, trees: int = 100) -> None:
    """Refit the direction models for every ISO week that a batch brings or goes on with; each refit is a published version.

    A week's models learn from the last ``history`` bars of each symbol up to its end.  All
    weeks of a batch are fitted in one Spark job.  A week that arrives in two batches gets a second version, fitted on all
    of it.  ``versions`` lists the published ones; the models themselves lie in ``models``, by batch.
    """
    store, versions = run_dir + "/bar_store", run_dir + "/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty():
            return
        _raw_bar_store_append(batch, store)
        bars = clean_daily_bars(session.read.schema(batch.schema).parquet(store))
        weeks = bars.groupBy(iso_week("ts").alias("week")).agg(F.max("ts").alias("newest"))
        if path_exists(session, versions):
            done = session.read.parquet(versions).select("week", F.col("trained_through").alias("newest"))
            weeks = weeks.join(done, ["week", "newest"], "left_anti").join(done.agg(F.max("week").alias("last")), F.col("week") >= F.col("last")).drop("last")
        weeks = stored(weeks, "refresh-weeks")
        fitted = fit_direction_trees(weekly_training_rows(bars, weeks, history), "week", REFRESH_FEATURES, trees)
        models = f"{run_dir}/models/batch_id={batch_id}"
        fitted.write.mode("overwrite").parquet(models)
        published = session.read.schema(fitted.schema).parquet(models).join(weeks, "week").select(
            F.lit(batch_id).cast("long").alias("batch_id"), "week", F.col("newest").alias("trained_through"), "train_rows", F.lit(models).alias("path"))
        published.coalesce(1).write.mode("append").parquet(versions)

    run_foreach_batch(read_stream(spark, bars_path, "daily_bars", max_files), handle, run_dir + "/ckpt")


def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    """Weekly refits of the direction models as daily bars stream in; one row per published version."""
    run_dir = scratch_path(spark, "model-refresh")
    refresh_run(spark, stream_path(spark, root, "daily_bars"), run_dir)
    return spark.read.parquet(run_dir + "/versions")


def live_signal_loop(spark: SparkSession, root: str, balance: float = 100000.0, stop_pct: float = 0.02) -> DataFrame:
    """The live loop over the tick stream: closed hourly bars, a model, a blended decision, size and guards.

    Per closed bar of each pair and venue: trend and RSI signals; an up-probability
    from a logistic model refitted as time goes on, always on earlier bars; a blended score
    and decision; a risk-based size at a 2% stop; a guard flag when a price
    breach blocked the pair in the hour before the bar's close; and the trade made, if any,
    with its profit.  A series that lost over 5% in a UTC day buys nothing more on that day.  Trades and
    their statistics per pair and venue are written beside the returned table.
    """
    from tidemark.plans.crypto import circuit_breaker
    from tidemark.streaming.jobs import stream_tick_bars
    bars = stream_tick_bars(spark, root)
    w = series_window(["symbol", "venue"])
    feats = indicators.with_returns(bars, ["symbol", "venue"])
    feats = signals.ma_trend_signal(feats, ["symbol", "venue"], name="trend")
    feats = signals.rsi_level_signal(feats, ["symbol", "venue"], name="rsi_signal", rsi_name="rsi")
    rises = (F.lead("close", 1).over(w) > F.col("close")).cast("int")
    feats = stored(feats.withColumn("label", rises).fillna({"ret": 0.0, "rsi": 50.0}), "live-features")
    data = VectorAssembler(inputCols=["ret", "rsi", "trend"], outputCol="features").transform(feats)
    ahead = predict_ahead(data, LogisticRegression(), vector_to_array("probability")[1], ["symbol", "venue"], "label", save=scratch_path(spark, "live-models"))
    scored = feats.join(ahead.withColumnRenamed("ahead", "prob_up"), ["symbol", "venue", "ts"])
    ensemble = F.when(F.col("prob_up") > 0.5, 1).otherwise(0)
    score, decision = signals.blend_decision(ensemble, F.col("prob_up"), F.col("rsi_signal"), F.col("trend"),
                                             F.col("trend"))
    # A breach blocks [ts, ts + 1h): it overlaps its own hour bar and the next one.
    from tidemark.functions.columns import hour_start
    breaches = circuit_breaker(spark, root).select("symbol", hour_start("ts").alias("_h"))
    blocked_hours = (breaches.withColumn("ts", F.explode(F.array(F.col("_h"), F.col("_h") + F.expr("INTERVAL 1 HOUR"))))
                             .select("symbol", "ts").distinct().withColumn("blocked", F.lit(True)))
    out = (scored.join(blocked_hours, ["symbol", "ts"], "left")
                 .withColumn("blocked", F.coalesce("blocked", F.lit(False)))
                 .withColumn("score", score).withColumn("decision", decision))
    stop = F.col("close") * (1 - stop_pct)
    qty = sizing.size_by_risk(F.lit(balance), F.col("close"), stop)
    decided = out.select("symbol", "venue", "ts", utc_date("ts").alias("day"), "open", "low", "close", "prob_up", "score",
                         F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.col("decision")).alias("decision"),
                         F.when(~F.col("blocked") & (F.col("decision") != "hold"), qty).alias("quantity"),
                         F.when(~F.col("blocked") & (F.col("decision") != "hold"), stop).alias("stop"), "blocked")
    loop = publish(spark, ledgers.guarded_trades(decided, ["symbol", "venue"], balance).drop("day", "open", "low"), "live_decisions")
    trades = loop.filter("side is not null").select("symbol", "venue", "ts", "side", F.col("traded").alias("quantity"), "price", "profit")
    publish(spark, trades, "live_trades", extra={"statistics": metrics.trade_stats(trades, ["symbol", "venue"])})
    return loop


def rebalance_run(spark: SparkSession, root: str, balances_path: str, run_dir: str,
                  max_files: int | None = None) -> None:
    """Run (or resume) the rebalance loop over a stream of balance snapshots."""
    from tidemark.plans.crypto import rebalance_orders
    store = run_dir + "/balance_store"
    tables = TableRoot(root, {"balances": store})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("append").parquet(store)
        orders = rebalance_orders(batch.sparkSession, tables)
        orders.write.mode("overwrite").parquet(f"{run_dir}/orders/batch_id={batch_id}")

    run_foreach_batch(read_stream(spark, balances_path, "balances", max_files), handle, run_dir + "/ckpt")


def rebalance_loop(spark: SparkSession, root: str) -> DataFrame:
    """Rebalance orders recomputed on every batch of balance snapshots; the latest batch's orders."""
    run_dir = scratch_path(spark, "rebalance-loop")
    rebalance_run(spark, root, stream_path(spark, root, "balances"), run_dir)
    orders = spark.read.parquet(run_dir + "/orders")
    last = orders.agg(F.max("batch_id")).collect()[0][0]
    return orders.filter(F.col("batch_id") == last)
