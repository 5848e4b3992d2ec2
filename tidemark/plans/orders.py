"""Order-log jobs: parsed events, running positions from fills and bracket exits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators.prefix_scan import with_running_sums
from tidemark.operators.touches import first_touch_by_month
from tidemark.sources.daily_bars import load_daily_bars
from tidemark.sources.order_log import load_order_events


def ingest_order_log(spark: SparkSession, root: str) -> DataFrame:
    """The broker order log as typed UTC events with a sequence number, beside its quarantine.

    Both are kept in one table per log: a rerun adds the lines that came since, and no line twice.
    """
    from tidemark.sources.order_log import EVENT_COLUMNS, quarantined_order_lines
    from tidemark.sources.sinks import append_new_rows, table_place
    from tidemark.sources.tables import read_table
    append_new_rows(quarantined_order_lines(read_table(spark, root, "order_events")), table_place(spark, root, "order_quarantine"))
    # Numbers depend on all lines of an account and instant, so they are given after the lines are stored.
    lines = append_new_rows(load_order_events(spark, root).drop("seq"), table_place(spark, root, "order_events"))
    rest = [c for c in EVENT_COLUMNS if c not in ("account_id", "ts", "seq")]
    order = Window.partitionBy("account_id", "ts").orderBy(*rest)
    return lines.withColumn("seq", F.row_number().over(order).cast("long")).select(*EVENT_COLUMNS)


def fill_positions(spark: SparkSession, root: str) -> DataFrame:
    """Running position and cash flow per account and symbol from every fill in the log."""
    fills = load_order_events(spark, root).filter(F.col("status") == "fill")
    signed = F.when(F.col("side") == "buy", F.col("filled_quantity")).otherwise(-F.col("filled_quantity"))
    flows = fills.select("account_id", "symbol", "ts", signed.alias("q"),
                         (-(signed * F.col("price")) - F.coalesce("trade_cost", F.lit(0.0))).alias("cf"))
    per_ts = flows.groupBy("account_id", "symbol", "ts").agg(F.sum("q").alias("net_quantity"),
                                                             F.sum("cf").alias("_cf"))
    totals = with_running_sums(per_ts, ["account_id", "symbol"], {"position": "net_quantity", "cash_flow": "_cf"}, ["ts"])
    return totals.select("account_id", "symbol", "ts", "net_quantity", "position", "cash_flow")


def bracket_exits(spark: SparkSession, root: str, take_pct: float = 0.20, stop_pct: float = 0.05) -> DataFrame:
    """Where each market entry's 20% take or 5% stop bracket exits on later daily bars.

    Longs stop when a bar's low reaches the stop (filled at the lower of open
    and stop) and take when its high reaches the take (higher of open and
    take); shorts mirror this.  A reversal (the next market fill on the other
    side for the account, strategy and symbol) cancels the bracket from its
    date on; a bar touching both levels is a stop.
    """
    events = load_order_events(spark, root)
    entries = events.filter((F.col("status") == "fill") & (F.col("order_type") == "market"))
    grp = ["account_id", "strategy", "symbol"]
    w = Window.partitionBy(*grp).orderBy(-F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    # From the last fill backwards the frame only ever grows, so each fill is added once.
    next_sell = F.min(F.when(F.col("side") == "sell", F.col("ts"))).over(w)
    next_buy = F.min(F.when(F.col("side") == "buy", F.col("ts"))).over(w)
    long = F.col("side") == "buy"
    e = (entries.withColumn("_reversal", F.when(long, next_sell).otherwise(next_buy))
                .withColumn("event_id", F.struct("account_id", "ts", "seq", "strategy", "symbol"))
                .withColumn("take_price", F.when(long, F.col("price") * (1 + take_pct))
                            .otherwise(F.col("price") * (1 - take_pct)))
                .withColumn("stop_price", F.when(long, F.col("price") * (1 - stop_pct))
                            .otherwise(F.col("price") * (1 + stop_pct))))
    touch_events = e.select(
        "event_id", "symbol", utc_date("ts").alias("day"),
        F.when(long, F.col("stop_price")).otherwise(F.col("take_price")).alias("down_level"),
        F.when(long, F.lit("stop")).otherwise(F.lit("take")).alias("down_kind"),
        F.when(long, F.col("take_price")).otherwise(F.col("stop_price")).alias("up_level"),
        F.when(long, F.lit("take")).otherwise(F.lit("stop")).alias("up_kind"),
        F.lit("stop").alias("tie_kind"), utc_date("_reversal").alias("until"))
    bars = load_daily_bars(spark, root).select("symbol", F.col("ts").alias("day"), "open", "high", "low", "close")
    hits = first_touch_by_month(bars, touch_events, "symbol", "low", "high")
    out = e.join(hits, "event_id", "left")
    stop_fill = F.when(long, F.least("hit_open", "stop_price")).otherwise(F.greatest("hit_open", "stop_price"))
    take_fill = F.when(long, F.greatest("hit_open", "take_price")).otherwise(F.least("hit_open", "take_price"))
    return out.select("account_id", "strategy", "symbol", F.col("ts").alias("entry_ts"), "side",
                      F.col("price").alias("entry_price"), F.col("filled_quantity").alias("quantity"),
                      "stop_price", "take_price", F.col("hit_kind").alias("exit_kind"),
                      F.col("hit_day").alias("exit_ts"),
                      F.when(F.col("hit_kind") == "stop", stop_fill)
                       .when(F.col("hit_kind") == "take", take_fill).alias("exit_price"))
