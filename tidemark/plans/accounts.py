"""Account jobs over reported trades, holdings and risk settings: trade statistics, P&L,
order acceptance, sizing, exit levels, portfolio repricing and risk limits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (hour_start, normalized_side, running, safe_div, series_window, utc_date)
from tidemark.functions import sizing
from tidemark.operators import indicators, ledgers, metrics
from tidemark.operators.joins import daily_asof
from tidemark.operators.prefix_scan import with_previous
from tidemark.operators.touches import first_touch_by_month
from tidemark.session import path_exists, scratch_path
from tidemark.sources.daily_bars import load_daily_bars
from tidemark.sources.tables import read_table


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def latest_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Each account's holdings rows at its latest as_of."""
    h = read_table(spark, root, "holdings").dropDuplicates(["account_id", "as_of", "symbol"])
    latest = F.max("as_of").over(Window.partitionBy("account_id"))
    return h.withColumn("_latest", latest).filter(F.col("as_of") == F.col("_latest")).drop("_latest")


def last_closes(bars: DataFrame) -> DataFrame:
    """Per symbol: ts, close, volume of its latest clean bar."""
    return bars.groupBy("symbol").agg(F.max("ts").alias("last_ts"),
                                      F.max_by("close", "ts").alias("last_close"),
                                      F.max_by("volume", "ts").alias("last_volume"))


# ---- trade statistics and P&L -------------------------------------------------------------

def trade_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total profit, trade count, win rate over all trades and over closed trades, per account."""
    stats = metrics.trade_stats(_trades(spark, root), ["account_id"])
    accounts = _accounts(spark, root).select("account_id")
    out = accounts.join(stats, "account_id", "left")
    return out.select("account_id", F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"),
                      F.coalesce("num_trades", F.lit(0)).cast("long").alias("num_trades"),
                      F.coalesce("win_rate", F.lit(0.0)).alias("win_rate"),
                      F.coalesce("closed_win_rate", F.lit(0.0)).alias("closed_win_rate"))


def trade_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Profit credited to each trade that reverses the previous trade's side, per account and symbol."""
    t = _trades(spark, root).withColumn("side", normalized_side("side")).filter(F.col("side").isNotNull())
    t = with_previous(t, ["account_id", "symbol"], {"prev_side": "side", "prev_price": "price"}, ["ts", "trade_id"])
    prev_side, prev_price = F.col("prev_side"), F.col("prev_price")
    reversal = prev_side.isNotNull() & (prev_side != F.col("side"))
    pnl = (F.when(reversal & (F.col("side") == "SELL"), (F.col("price") - prev_price) * F.col("quantity"))
            .when(reversal, (prev_price - F.col("price")) * F.col("quantity"))
            .otherwise(F.lit(0.0)))
    return t.select("trade_id", "account_id", "symbol", "ts", "side", pnl.alias("pnl"))


def fifo_lots(trades: DataFrame) -> DataFrame:
    """Match each sale to the oldest open purchases of its account and symbol, one row per sale and lot.

    Purchases lie end to end on an axis of shares bought.  Sales lie on the same axis,
    each where the one before ended, as far as shares are held; what
    overlaps is a matched lot.  The shares held are the net of all trades since it was last at
    its lowest, so a sale without shares never uses up a later purchase.  All
    of it are running sums over one shuffle by account and symbol.  Quantities count to 9 decimals.
    """
    number = F.col("quantity")
    t = (trades.withColumn("side", normalized_side("side"))
               .filter(F.col("side").isNotNull() & (number > 0) & (number < float("inf")))
               .select("trade_id", "account_id", "symbol", "ts", "side", "price", number.cast("decimal(38,9)").alias("q")))
    keys = ["account_id", "symbol"]
    w = running(series_window(keys, ["ts", "trade_id"]))
    buy, none = F.col("side") == "BUY", F.lit(0).cast("decimal(38,9)")
    t = (t.withColumn("bought", F.sum(F.when(buy, F.col("q")).otherwise(none)).over(w))
          .withColumn("net", F.sum(F.when(buy, F.col("q")).otherwise(-F.col("q"))).over(w)))
    t = t.withColumn("sold", F.col("bought") - F.col("net") + F.least(none, F.min("net").over(w)))
    t = t.withColumn("matched", F.col("sold") - F.coalesce(F.lag("sold").over(series_window(keys, ["ts", "trade_id"])), none))
    trade = F.struct("trade_id", "ts", "price")
    t = (t.withColumn("at", F.when(buy, F.col("bought")).otherwise(F.col("sold")))
          .withColumn("purchase", F.when(buy, trade)).withColumn("sale", F.when(~buy & (F.col("matched") > 0), trade)))
    # Seen from the far end, the last purchase and sale that end at or beyond a place are those that cover it.
    back = Window.partitionBy(*keys).orderBy(F.desc("at"))
    part = F.struct(F.last("sale", True).over(back).alias("sale"), F.last("purchase", True).over(back).alias("purchase"),
                    (F.col("at") - F.coalesce(F.lead("at").over(back), none)).alias("quantity"))
    rest = F.struct(F.when(~buy, trade).alias("sale"), F.lit(None).cast(t.schema["purchase"].dataType).alias("purchase"),
                    (F.col("q") - F.col("matched")).alias("quantity"))
    t = t.select(*keys, part.alias("part"), rest.alias("rest"))
    open_lot = F.col("part.purchase").isNull()
    lots = F.array(F.when(~open_lot, F.col("part")), F.col("rest"))
    return (t.select(*keys, F.explode(lots).alias("lot")).select(*keys, "lot.*")
             .filter("sale is not null and quantity > 0").withColumn("quantity", F.col("quantity").cast("double")))


def fifo_realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Realised gain and holding time of every lot sold, oldest purchases first; shares sold without a lot have neither."""
    gain = F.col("quantity") * (F.col("sale.price") - F.col("purchase.price"))
    return fifo_lots(_trades(spark, root)).select(
        F.col("sale.trade_id").alias("sell_trade_id"), F.col("purchase.trade_id").alias("buy_trade_id"), "account_id", "symbol",
        F.col("sale.ts").alias("sell_ts"), "quantity", gain.alias("gain"),
        F.date_diff(utc_date("sale.ts"), utc_date("purchase.ts")).alias("holding_days"))


def valid_large_orders(spark: SparkSession, root: str, limit: float = 1000.0) -> DataFrame:
    """valid: lower-cased side is buy or sell (white space counts); large: notional above the limit."""
    t = _trades(spark, root)
    return t.select("trade_id", F.coalesce(F.lower("side").isin("buy", "sell"), F.lit(False)).alias("valid"),
                    F.coalesce(F.col("quantity") * F.col("price") > limit, F.lit(False)).alias("large"))


def order_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each account's orders in time order against shared cash and holdings."""
    t = _trades(spark, root).withColumn("side", normalized_side("side"))
    caps = _accounts(spark, root).select("account_id", "initial_capital")
    return ledgers.order_acceptance(t.join(caps, "account_id", "left"))


def trade_report_rows(trades: DataFrame) -> DataFrame:
    """Trades in report form: side trimmed and upper-cased, whole-share quantity (half to even).

    A trade whose side is neither buy nor sell has no side and quantity here; ``rejected`` holds it as it came.
    """
    side = normalized_side("side")
    return trades.select("trade_id", "ts", "symbol", side.alias("side"),
                         F.when(side.isNotNull(), F.bround("quantity", 0)).cast("long").alias("quantity"), "price",
                         F.when(side.isNull(), F.struct(*trades.columns)).alias("rejected"))


def append_trade_report(trades: DataFrame, report_dir: str, ledger_dir: str, rejected_dir: str) -> int:
    """Append unreported valid trades to a headerless CSV report, exactly once per trade_id.

    Each append is a numbered batch: its report lines go to
    ``report_dir/batch=<n>``, trades with an unknown side as they came to
    ``rejected_dir/batch=<n>``, and all their ids to ``ledger_dir/batch=<n>``,
    each written in overwrite mode, the ledger last.  A batch counts as
    done once its ledger part exists; an interrupted append is redone under
    the same number with the same rows, so a retry or restart neither skips
    nor repeats a trade.  Returns the number of rows appended.
    """
    spark = trades.sparkSession
    rows = trade_report_rows(trades)
    last, fresh = None, rows
    if path_exists(spark, ledger_dir):  # any failed read of an existing ledger must stop the append
        done = spark.read.parquet(ledger_dir)
        last = done.agg(F.max("batch")).collect()[0][0]
        fresh = rows.join(done.select("trade_id"), "trade_id", "left_anti")
    batch = 0 if last is None else int(last) + 1
    fresh = fresh.dropDuplicates(["trade_id"]).cache()
    n, valid = fresh.agg(F.count("*"), F.count("side")).first()
    if n:
        (fresh.filter("side is not null")
              .select(F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").alias("ts"), "symbol", "side",
                      "quantity", "price")
              .write.mode("overwrite").option("header", False).csv(f"{report_dir}/batch={batch}"))
        fresh.filter("side is null").select("rejected.*").write.mode("overwrite").parquet(f"{rejected_dir}/batch={batch}")
        fresh.drop("rejected").write.mode("overwrite").parquet(f"{ledger_dir}/batch={batch}")
    fresh.unpersist()
    return valid


def trade_report_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the valid trades to a headerless report twice; the second append adds nothing.

    Returns the rows recorded as appended, one per valid trade.
    """
    base = scratch_path(spark, "trade-report")
    places = base + "/report", base + "/appended", base + "/rejected"
    trades = _trades(spark, root)
    append_trade_report(trades, *places)
    append_trade_report(trades, *places)
    return spark.read.parquet(places[1]).filter("side is not null").select("trade_id", "ts", "symbol", "side", "quantity", "price")


# ---- sizing and exits ---------------------------------------------------------------------

def position_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Position sizes per trade by stop risk, by volatility and by cash fraction."""
    t = _trades(spark, root).withColumn("day", utc_date("ts"))
    caps = _accounts(spark, root).select("account_id", F.col("initial_capital").alias("balance"))
    vol = indicators.with_rolling_volatility(load_daily_bars(spark, root)).select("symbol", "ts", "ret_std20")
    t = daily_asof(t.select("trade_id", "account_id", "symbol", "day", "price", "stop_loss"), vol,
                   ["symbol"], "day", ["ret_std20"])
    t = t.join(caps, "account_id", "left")
    bal, price = F.col("balance"), F.col("price")
    return t.select("trade_id",
                    sizing.size_by_risk(bal, price, F.col("stop_loss")).alias("by_risk"),
                    sizing.size_by_volatility(bal, F.col("ret_std20"), price).alias("by_volatility"),
                    sizing.size_by_cash(bal, price).alias("by_cash"))


def exit_levels(spark: SparkSession, root: str, pct: float = 0.01, reward: float = 2.0) -> DataFrame:
    """Stop and take levels per trade at 1% risk and 2:1 reward; first later close exiting a long."""
    t = _trades(spark, root).withColumn("side", normalized_side("side")).filter(F.col("side").isNotNull())
    stop, take = sizing.exit_levels(F.col("price"), F.col("side"), pct, reward)
    t = t.withColumn("stop", stop).withColumn("take", take).withColumn("day", utc_date("ts"))
    bars = load_daily_bars(spark, root).select("symbol", F.col("ts").alias("day"), "open", "close")
    buys = t.filter(F.col("side") == "BUY")
    events = buys.select(F.col("trade_id").alias("event_id"), "symbol", "day",
                         F.col("stop").alias("down_level"), F.lit("stop").alias("down_kind"),
                         F.col("take").alias("up_level"), F.lit("take").alias("up_kind"),
                         F.lit("stop").alias("tie_kind"), F.lit(None).cast("date").alias("until"))
    hits = first_touch_by_month(bars, events, "symbol", "close", "close")
    return (t.join(hits.withColumnRenamed("event_id", "trade_id"), "trade_id", "left")
             .select("trade_id", "side", "stop", "take", F.col("hit_day").alias("exit_ts")))


# ---- daily and hourly trade statistics ----------------------------------------------------

def adapt_weights(spark: SparkSession, root: str) -> DataFrame:
    """Model weights shifted each trading day by the account's cumulative win rate, renormalised.

    Multiplying by 1.1 or 0.9 and renormalising is scale-free, so after a
    good days and b bad days the ensemble weight is proportional to
    0.3 x (1.1 / 0.9) ** (a - b) against the unchanged others.
    """
    t = _trades(spark, root).withColumn("day", utc_date("ts"))
    daily = t.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("n"),
                                               F.count_if(F.col("profit") > 0).alias("wins"))
    w = running(series_window(["account_id"], "day"))
    daily = daily.withColumn("win_rate", F.sum("wins").over(w) / F.sum("n").over(w))
    good = F.when(F.col("win_rate") >= 0.5, 1).otherwise(-1)
    daily = daily.withColumn("_net", F.sum(good).over(w))
    ratio = F.exp(F.least(F.greatest(F.col("_net") * math.log(1.1 / 0.9), F.lit(-700.0)), F.lit(700.0)))
    ens = 0.3 * ratio
    total = ens + 0.7
    return daily.select("account_id", "day", "win_rate", (ens / total).alias("w_ensemble"),
                        (F.lit(0.2) / total).alias("w_sequence"), (F.lit(0.2) / total).alias("w_policy"),
                        (F.lit(0.3) / total).alias("w_adaptive"))


def daily_loss_rows(trades: DataFrame, accounts: DataFrame, limit: float = 0.05) -> DataFrame:
    """First trade of each account and UTC day at which the day's summed losses exceed the limit."""
    t = trades.dropDuplicates(["trade_id"]).withColumn("day", utc_date("ts"))
    w = Window.partitionBy("account_id", "day").orderBy("ts", "trade_id")
    loss = F.when(F.col("profit") < 0, -F.col("profit")).otherwise(F.lit(0.0))
    t = t.withColumn("_cum", F.sum(loss).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    t = t.join(accounts.select("account_id", (F.col("initial_capital") * limit).alias("limit_amount")), "account_id")
    over = t.filter(F.col("_cum") > F.col("limit_amount"))
    first = Window.partitionBy("account_id", "day").orderBy("ts", "trade_id")
    return (over.withColumn("_k", F.row_number().over(first)).filter(F.col("_k") == 1)
                .select("account_id", "day", F.col("ts").alias("halt_ts"), F.col("_cum").alias("loss"),
                        "limit_amount"))


def daily_loss_halt(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an account halts: realised losses that day above 5% of capital."""
    return daily_loss_rows(_trades(spark, root), _accounts(spark, root))


def hourly_performance_rows(trades: DataFrame) -> DataFrame:
    """Per account and UTC hour with trades: running profit, count and win rate up to the hour's end."""
    t = trades.dropDuplicates(["trade_id"]).withColumn("hour", hour_start("ts"))
    hourly = t.groupBy("account_id", "hour").agg(F.sum(F.coalesce("profit", F.lit(0.0))).alias("p"),
                                                 F.count(F.lit(1)).alias("n"),
                                                 F.count_if(F.col("profit") > 0).alias("wins"))
    w = running(series_window(["account_id"], "hour"))
    return hourly.select("account_id", "hour", F.sum("p").over(w).alias("total_profit"),
                         F.sum("n").over(w).cast("long").alias("num_trades"),
                         (F.sum("wins").over(w) / F.sum("n").over(w)).alias("win_rate"))


def stream_performance_batch(spark: SparkSession, root: str) -> DataFrame:
    return hourly_performance_rows(_trades(spark, root))


# ---- repriced portfolios ------------------------------------------------------------------

def value_series(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Daily value of each account's holdings: sum of quantity x latest close on or before the date.

    Dates are all dates with a clean bar, from the first date on which every
    held symbol has had a bar.  Each holding contributes a change only on its
    own bars (quantity x close change), and a running sum carries the value
    across dates where it has none, so no dates x symbols grid is built.
    """
    w = series_window(["symbol"])
    deltas = (bars.select("symbol", "ts", "close")
                  .withColumn("_d", F.col("close") - F.coalesce(F.lag("close", 1).over(w), F.lit(0.0))))
    firsts = bars.groupBy("symbol").agg(F.min("ts").alias("_first"))
    h = holdings.filter(F.col("quantity") != 0).select("account_id", "symbol", "quantity")
    start = (h.join(firsts, "symbol", "left").groupBy("account_id")
              .agg(F.max("_first").alias("_start"), F.count_if(F.col("_first").isNull()).alias("_missing"))
              .filter(F.col("_missing") == 0))
    contrib = (h.join(deltas, "symbol")
                .groupBy("account_id", "ts").agg(F.sum(F.col("quantity") * F.col("_d")).alias("_dv")))
    dates = bars.select("ts").distinct()
    axis = start.join(dates, F.col("ts") >= F.col("_start")).select("account_id", "ts")
    series = axis.join(contrib, ["account_id", "ts"], "left")
    wa = series_window(["account_id"])
    # Contributions before the start date are folded into the first value.
    early = (contrib.join(start, "account_id").filter(F.col("ts") < F.col("_start"))
                    .groupBy("account_id").agg(F.sum("_dv").alias("_early")))
    series = series.join(early, "account_id", "left")
    value = (F.sum(F.coalesce("_dv", F.lit(0.0))).over(running(wa)) + F.coalesce("_early", F.lit(0.0)))
    return series.select("account_id", "ts", value.alias("value"))


def value_returns(values: DataFrame) -> DataFrame:
    w = series_window(["account_id"])
    prev = F.lag("value", 1).over(w)
    return values.withColumn("r", F.when(prev != 0, F.col("value") / prev - 1))


def performance_report(spark: SparkSession, root: str, periods: int = 252, rf: float = 0.02) -> DataFrame:
    """Current holdings repriced through history: total return, Sharpe, Sortino, drawdown, Calmar."""
    series = value_returns(value_series(latest_holdings(spark, root), load_daily_bars(spark, root)))
    return metrics.curve_stats(series.withColumnRenamed("account_id", "account_id"), ["account_id"], "r", "value",
                               periods=periods, rf=rf)


def portfolio_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on the last date of each repriced portfolio: drawdown, volatility, traded volume."""
    bars = load_daily_bars(spark, root)
    holdings = latest_holdings(spark, root)
    series = value_returns(value_series(holdings, bars))
    w = series_window(["account_id"])
    series = (series.withColumn("_peak", F.max("value").over(running(w)))
                    .withColumn("_vol", F.when(F.count("r").over(w.rowsBetween(-19, 0)) == 20,
                                               F.stddev_samp("r").over(w.rowsBetween(-19, 0)))))
    last = series.groupBy("account_id").agg(F.max_by(F.struct("value", "_peak", "_vol"), "ts").alias("x"))
    last = last.select("account_id", (safe_div(F.col("x.value"), F.col("x._peak")) - 1).alias("drawdown"),
                       F.col("x._vol").alias("vol"))
    volume = (holdings.filter(F.col("quantity") != 0).join(last_closes(bars), "symbol")
                      .groupBy("account_id").agg(F.sum(F.coalesce("last_volume", F.lit(0))).cast("double")
                                                 .alias("volume")))
    stats = last.join(volume, "account_id", "left")
    rules = F.array(
        F.struct(F.lit("drawdown").alias("rule"), F.col("drawdown").alias("observed"), F.lit(-0.1).alias("threshold"),
                 (F.col("drawdown") < -0.1).alias("hit")),
        F.struct(F.lit("volatility").alias("rule"), F.col("vol").alias("observed"), F.lit(0.03).alias("threshold"),
                 (F.col("vol") > 0.03).alias("hit")),
        F.struct(F.lit("low_volume").alias("rule"), F.col("volume").alias("observed"),
                 F.lit(1000000.0).alias("threshold"), (F.col("volume") < 1000000).alias("hit")))
    out = stats.select("account_id", F.explode(rules).alias("a"))
    return (out.filter(F.coalesce(F.col("a.hit"), F.lit(False)))
               .select("account_id", "a.rule", "a.observed", "a.threshold"))


def roi_milestones(spark: SparkSession, root: str, step_up: float = 0.1) -> DataFrame:
    """Each time an account's repriced portfolio gains another 10% over the last milestone."""
    series = value_series(latest_holdings(spark, root), load_daily_bars(spark, root))
    return ledgers.roi_milestones(series, ["account_id"], step_up)


def position_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Holdings rows whose absolute quantity exceeds the account's position limit."""
    h = read_table(spark, root, "holdings").dropDuplicates(["account_id", "as_of", "symbol"])
    limits = _accounts(spark, root).select("account_id", F.col("max_position_size").alias("limit_size"))
    return (h.join(limits, "account_id")
             .filter(F.abs("quantity") > F.col("limit_size"))
             .select("account_id", "symbol", "as_of", "quantity", "limit_size"))


# ---- value-weighted risk ------------------------------------------------------------------

def held_values(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Holdings with last close, market value and value weight within the account."""
    h = holdings.join(last_closes(bars), "symbol", "left")
    h = h.withColumn("mv", F.col("quantity") * F.col("last_close"))
    # An ordered, whole-partition frame fixes the summation order of the gross value.
    whole = Window.partitionBy("account_id").orderBy("symbol").rowsBetween(Window.unboundedPreceding,
                                                                           Window.unboundedFollowing)
    gross = F.sum(F.abs("mv")).over(whole)
    return h.withColumn("w", safe_div(F.col("mv"), gross))


def portfolio_var(weights: DataFrame, bars: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Historical VaR of each account's value-weighted daily return (missing returns count 0)."""
    rets = indicators.with_returns(bars).select("symbol", "ts", "ret")
    held = weights.filter(F.col("quantity") != 0).select("account_id", "symbol", "w")
    daily = (held.join(rets, "symbol")
                 .groupBy("account_id", "ts")
                 .agg(F.sum(F.coalesce(F.col("w"), F.lit(0.0)) * F.coalesce(F.col("ret"), F.lit(0.0))).alias("port_ret")))
    return daily.groupBy("account_id").agg(F.percentile("port_ret", F.lit(1 - confidence)).alias("var"))


def var_scale(spark: SparkSession, root: str, cap: float = 0.02) -> DataFrame:
    """Scale positions down when the 95% historical VaR of the value-weighted portfolio exceeds 2%."""
    bars = load_daily_bars(spark, root)
    weights = held_values(latest_holdings(spark, root), bars)
    var = portfolio_var(weights, bars)
    out = weights.join(var, "account_id", "left")
    factor = F.when(F.abs("var") > cap, cap / F.abs("var")).otherwise(F.lit(1.0))
    return out.select("account_id", "symbol", "var", factor.alias("factor"),
                      (F.col("quantity") * factor).alias("scaled_quantity"))


def _account_risk(spark: SparkSession, root: str):
    bars = load_daily_bars(spark, root)
    holdings = latest_holdings(spark, root)
    weights = held_values(holdings, bars)
    var = portfolio_var(weights, bars)
    accounts = _accounts(spark, root)
    pnl = F.coalesce(F.col("quantity") * (F.col("last_close") - F.col("avg_cost")), F.lit(0.0))
    roc = (weights.groupBy("account_id").agg(F.sum(pnl).alias("_pnl"))
                  .join(accounts, "account_id")
                  .select("account_id", (F.col("_pnl") / F.col("initial_capital")).alias("roc"),
                          "max_drawdown", "max_position_ratio", "var_limit"))
    weight = safe_div(F.abs("mv"), F.sum(F.abs("mv")).over(Window.partitionBy("account_id")))
    positions = weights.withColumn("weight", weight)
    return bars, positions, roc.join(var, "account_id", "left")


def exposure_reductions(spark: SparkSession, root: str) -> DataFrame:
    """Cut positions when return on capital, a position's weight or VaR breaks the account's limits."""
    _, positions, acct = _account_risk(spark, root)
    p = positions.join(acct, "account_id", "left")
    q0 = F.col("quantity")
    ret_rule = F.coalesce(F.col("roc") < F.col("max_drawdown"), F.lit(False))
    w_rule = F.coalesce(F.col("weight") > F.col("max_position_ratio"), F.lit(False))
    var_rule = F.coalesce(F.col("var_limit").isNotNull() & (F.abs("var") > F.col("var_limit")), F.lit(False))
    q1 = F.when(ret_rule & (q0 > 0), q0 - F.floor(q0 / 2))
    p = p.withColumn("_r1", ret_rule & (q0 > 0)).withColumn("_q1", F.coalesce(q1, q0))
    q1c = F.col("_q1")
    p = p.withColumn("_r2", w_rule).withColumn("_q2", F.when(w_rule, q1c - F.when(q1c >= 0, F.floor(q1c / 2))
                                                             .otherwise(F.ceil(q1c / 2))).otherwise(q1c))
    q2c = F.col("_q2")
    p = p.withColumn("_r3", var_rule & (q2c > 0)).withColumn("_q3", F.when(F.col("_r3"), q2c - F.floor(q2c / 2))
                                                             .otherwise(q2c))
    rules = F.concat_ws(",", F.when(F.col("_r1"), "return"), F.when(F.col("_r2"), "weight"),
                        F.when(F.col("_r3"), "var"))
    return p.select("account_id", "symbol", "quantity", F.col("_q3").cast("double").alias("final_quantity"),
                    rules.alias("rules"))


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per breached monitoring threshold: account loss and VaR, per-symbol volatility and volume."""
    bars, positions, acct = _account_risk(spark, root)
    vol = indicators.with_rolling_volatility(bars).groupBy("symbol").agg(
        F.max_by("ret_std20", "ts").alias("ret_std20"), F.max_by("volume", "ts").alias("volume"))
    held = positions.filter(F.col("quantity") != 0).select("account_id", "symbol").join(vol, "symbol", "left")
    sym_rules = held.select("account_id", "symbol", F.explode(F.array(
        F.struct(F.lit("volatility").alias("rule"), F.col("ret_std20").alias("observed"),
                 F.lit(0.03).alias("threshold"), (F.col("ret_std20") > 0.03).alias("hit")),
        F.struct(F.lit("low_volume").alias("rule"), F.col("volume").cast("double").alias("observed"),
                 F.lit(1000000.0).alias("threshold"), (F.col("volume") < 1000000).alias("hit")))).alias("a"))
    acct_rules = acct.select("account_id", F.lit(None).cast("string").alias("symbol"), F.explode(F.array(
        F.struct(F.lit("loss").alias("rule"), F.col("roc").alias("observed"), F.lit(-0.1).alias("threshold"),
                 (F.col("roc") < -0.1).alias("hit")),
        F.struct(F.lit("var").alias("rule"), F.abs("var").alias("observed"), F.col("var_limit").alias("threshold"),
                 (F.abs("var") > F.col("var_limit")).alias("hit")))).alias("a"))
    both = sym_rules.unionByName(acct_rules)
    alerts = (both.filter(F.coalesce(F.col("a.hit"), F.lit(False)))
                  .select("account_id", "symbol", "a.rule", "a.observed", "a.threshold"))
    from tidemark.sources.sinks import publish
    return publish(spark, alerts, "threshold_alerts")


def haircut_correlated(holdings: DataFrame, corr: DataFrame, limit: float = 0.7, cut: float = 0.8) -> DataFrame:
    """k = other held symbols of the account with corr > limit; factor = cut ** (k + 1) when k >= 1, else 1.

    holdings: (account_id, symbol, quantity); corr: pairs (a, b, corr) in either order.
    """
    pairs = corr.filter(F.col("a") != F.col("b")).select("a", "b", "corr")
    both_ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "corr")).distinct()
    held = holdings.filter(F.col("quantity") != 0)
    peers = (holdings.join(both_ways.filter(F.col("corr") > limit), holdings["symbol"] == both_ways["a"])
                     .join(held.select("account_id", F.col("symbol").alias("b")), ["account_id", "b"])
                     .groupBy("account_id", "symbol").agg(F.count(F.lit(1)).alias("k")))
    out = holdings.join(peers, ["account_id", "symbol"], "left").withColumn("k", F.coalesce("k", F.lit(0)).cast("int"))
    factor = F.when(F.col("k") >= 1, F.pow(F.lit(cut), F.col("k") + 1)).otherwise(F.lit(1.0))
    return out.select("account_id", "symbol", "k", factor.alias("factor"),
                      (F.col("quantity") * factor).alias("adjusted_quantity"))


def correlation_haircut(spark: SparkSession, root: str, limit: float = 0.7, cut: float = 0.8) -> DataFrame:
    """Cut holdings correlated above 0.7 with k >= 1 other holdings of the account by 0.8 ** (k + 1)."""
    rets = indicators.with_returns(load_daily_bars(spark, root)).select("symbol", "ts", "ret")
    holdings = latest_holdings(spark, root).select("account_id", "symbol", "quantity")
    return haircut_correlated(holdings, held_moments(holdings, rets).select("a", "b", "corr"), limit, cut)


def held_moments(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Daily pairwise moments of the symbols that some account holds, not of the whole universe."""
    held = holdings.filter(F.col("quantity") != 0).select("symbol").distinct()
    return metrics.pairwise_moments(returns.join(held, "symbol", "left_semi"), periods=1)


def account_moments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Value weights of held symbols, daily means, and pairwise daily covariances of the symbols held."""
    bars = load_daily_bars(spark, root)
    rets = indicators.with_returns(bars).select("symbol", "ts", "ret")
    holdings = latest_holdings(spark, root)
    mu = rets.groupBy("symbol").agg(F.avg("ret").alias("mu"))
    return held_values(holdings, bars), mu, held_moments(holdings, rets)


def _ordered_sum(term):
    """Sum of struct field ``x`` over a group, in the sort order of the struct's leading fields."""
    return F.aggregate(F.array_sort(F.collect_list(term)), F.lit(0.0), lambda acc, t: acc + t["x"])


def monte_carlo_var(spark: SparkSession, root: str, draws: int = 10000, seed: int = 11) -> DataFrame:
    """Monte Carlo 95% VaR and CVaR of each account's value-weighted portfolio from normal draws."""
    from tidemark.operators.scenarios import monte_carlo_draws
    weights, mu, cov = account_moments(spark, root)
    held = weights.filter(F.col("quantity") != 0).select("account_id", "symbol", "w")
    # Sums run over terms sorted by symbol, so m and s are bit-identical whatever the partitioning.
    m = held.join(mu, "symbol").groupBy("account_id").agg(
        _ordered_sum(F.struct("symbol", (F.col("w") * F.col("mu")).alias("x"))).alias("m"))
    both = cov.unionByName(cov.filter(F.col("a") != F.col("b"))
                              .select(F.col("b").alias("a"), F.col("a").alias("b"), "n_obs", "cov", "corr"))
    ha = held.select("account_id", F.col("symbol").alias("a"), F.col("w").alias("wa"))
    hb = held.select("account_id", F.col("symbol").alias("b"), F.col("w").alias("wb"))
    quad = (ha.join(hb, "account_id").join(both, ["a", "b"], "left")
              .groupBy("account_id").agg(_ordered_sum(F.struct(
                  "a", "b", (F.col("wa") * F.col("wb") * F.coalesce("cov", F.lit(0.0))).alias("x"))).alias("v")))
    params = m.join(quad, "account_id").withColumn("s", F.sqrt(F.greatest(F.col("v"), F.lit(0.0))))
    draws_df = monte_carlo_draws(params.select("account_id", "m", "s"), ["account_id"], draws, seed)
    wv = Window.partitionBy("account_id")
    d = draws_df.withColumn("_var", F.percentile("x", F.lit(0.05)).over(wv))
    return d.groupBy("account_id").agg(F.first("m").alias("m"), F.first("s").alias("s"), F.first("_var").alias("var"),
                                       F.avg(F.when(F.col("x") <= F.col("_var"), F.col("x"))).alias("cvar"))


def signals_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """Volatility-sized buys for flat accounts and full sells for long ones, from each symbol's latest score.

    Only symbols with a positive score meet the accounts, to be bought; those
    with a negative one are looked up among the holdings, to be sold.
    """
    from tidemark.plans.equity_research import regime_score_rows
    scored = regime_score_rows(load_daily_bars(spark, root))
    latest = scored.groupBy("symbol").agg(F.max_by(F.struct("ts", "score_confirmed", "close", "ret_std20"), "ts")
                                          .alias("x")).select("symbol", "x.*")
    accounts = _accounts(spark, root).select("account_id", "initial_capital", "risk_per_trade", "max_position_size")
    holdings = latest_holdings(spark, root).filter(F.col("quantity") != 0).select("account_id", "symbol", "quantity")
    buys = (accounts.join(latest.filter("score_confirmed > 0"), how="inner", on=F.lit(True))
                    .join(holdings, ["account_id", "symbol"], "left"))
    sells = (holdings.join(latest.filter("score_confirmed < 0"), "symbol").join(accounts, "account_id"))
    pairs = buys.unionByName(sells)
    raw_size = F.floor(safe_div(F.col("initial_capital") * F.col("risk_per_trade"),
                                F.col("ret_std20") * F.col("close")))
    # least() skips NULLs; a missing volatility must give no size, not the cap.
    size = F.when(raw_size.isNotNull(), F.least(raw_size, F.col("max_position_size")))
    buy = (F.col("score_confirmed") > 0) & F.col("quantity").isNull() & (size >= 1)
    sell = (F.col("score_confirmed") < 0) & (F.col("quantity") > 0)
    orders = pairs.withColumn("_size", size).select(
        "account_id", "symbol", "ts",
        F.when(buy, "BUY").when(sell, "SELL").alias("side"),
        F.when(buy, F.col("_size")).when(sell, F.col("quantity")).cast("long").alias("quantity"),
        F.col("close").alias("price"))
    from tidemark.sources.sinks import publish
    return publish(spark, orders.filter(F.col("side").isNotNull()), "orders")
