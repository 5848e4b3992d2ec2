"""Composite decision jobs: blended and composite signals, the factor overlay, user series
strategies, the news-driven order book and the fat-tail path stress test."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import series_window, trailing
from tidemark.operators import indicators, ledgers, scenarios, signals
from tidemark.operators.scan import ordered_scan
from tidemark.operators.walk_forward import predict_ahead
from tidemark.operators.user_strategies import breakout_strategy, momentum_strategy, run_series_strategies
from tidemark.plans.equity_research import clean_fundamentals, regime_score_rows, with_bar_windows, with_fundamentals
from tidemark.plans.news import pooled_sentiment_rows, scored_headlines
from tidemark.session import stored
from tidemark.sources.daily_bars import load_daily_bars


def _predicted_returns(bars: DataFrame) -> DataFrame:
    """Bars with ``pred_ret``: the next return as a pooled least-squares model of earlier bars foretells it; null before the first model."""
    feats = indicators.with_trend_features(indicators.with_returns(bars)).fillna({"ret": 0.0, "momentum10": 0.0})
    feats = feats.withColumn("p2s", F.coalesce("price_to_sma50", F.lit(1.0)))
    labelled = feats.withColumn("next_ret", F.lead("close").over(series_window(["symbol"])) / F.col("close") - 1)
    data = VectorAssembler(inputCols=["ret", "momentum10", "p2s"], outputCol="features").transform(labelled)
    ahead = predict_ahead(data, LinearRegression(labelCol="next_ret"), F.col("prediction"), ["symbol"], "next_ret")
    return feats.join(ahead.withColumnRenamed("ahead", "pred_ret"), ["symbol", "ts"])


def composite_signal(spark: SparkSession, root: str) -> DataFrame:
    """sign(model vote + 0.5 x mean-reversion vote + 0.5 x momentum vote) per bar.

    The model vote is the sign of a pooled linear next-return prediction
    (+1 above 0, else -1) by a model fitted on earlier bars only, and missing before the first one; reversion votes +1 below 0.95 x SMA50 and -1
    above 1.05 x; momentum votes by the sign of the 10-bar mean return.
    """
    pred = _predicted_returns(load_daily_bars(spark, root))
    vote = F.when(F.col("pred_ret").isNotNull(), signals.prediction_signal(F.col("pred_ret")))
    rev = F.when(F.col("price_to_sma50") < 0.95, 1).when(F.col("price_to_sma50") > 1.05, -1).otherwise(0)
    mom = F.when(F.col("momentum10") > 0, 1).otherwise(-1)
    return pred.select("symbol", "ts", "pred_ret", vote.alias("model_vote"), rev.cast("int").alias("reversion_vote"),
                       mom.cast("int").alias("momentum_vote"),
                       signals.composite_signal(vote.cast("double"), F.col("price_to_sma50"),
                                                F.col("momentum10")).alias("signal"))


def sequence_probabilities(bars: DataFrame) -> DataFrame:
    """Up-probability per bar from a logistic model of the ten bars before it, fitted on earlier bars only.

    The model sees each bar's open, high, low and close relative to the last
    close of the window.  Bars with a shorter history get no row; those before the first model have no probability.
    """
    last = F.element_at("seq", -1)[3]
    relative = F.flatten(F.transform("seq", lambda bar: F.transform(F.slice(bar, 1, 4), lambda x: F.coalesce(x / last - 1, F.lit(0.0)))))
    rises = (F.lead("close").over(series_window(["symbol"])) > F.col("close")).cast("int")
    windows = with_bar_windows(bars).withColumn("label", rises).filter(F.size("seq") == 10)
    data = windows.select("symbol", "ts", "label", array_to_vector(relative).alias("features"))
    return predict_ahead(data, LogisticRegression(regParam=1e-4), vector_to_array("probability")[1], ["symbol"], "label").withColumnRenamed("ahead", "sequence")


def blend_signal(spark: SparkSession, root: str) -> DataFrame:
    """Blend of ensemble, sequence, policy and adaptive votes with the trend into buy, sell or hold.

    Components per bar: ensemble = 1 when the pooled return model predicts a
    rise, else 0; sequence = the up-probability of a model of the last ten bars (0 without them);
    policy = the RSI action (+1 buy, -1 sell, 0 hold); adaptive = the
    adaptive crossover/RSI signal; trend = +1 / -1 by SMA 20 vs 50.
    """
    bars = load_daily_bars(spark, root)
    pred = _predicted_returns(bars).select("symbol", "ts", "pred_ret")
    base = indicators.with_returns(bars)
    sig = signals.both_strategy_signals(base)
    sig = signals.ma_trend_signal(sig, name="trend")
    sig = sig.withColumnRenamed("ma_signal", "ma_crossover").withColumnRenamed("rsi_signal", "rsi")
    sig = signals.adaptive_choice(sig, ["ma_crossover", "rsi"]).withColumnRenamed("signal", "adaptive")
    joined = sig.join(pred, ["symbol", "ts"], "left").join(sequence_probabilities(bars), ["symbol", "ts"], "left")
    ensemble = F.when(F.col("pred_ret") > 0, 1).otherwise(0)
    score, decision = signals.blend_decision(ensemble, F.col("sequence"), F.col("rsi"), F.col("adaptive"), F.col("trend"))
    return joined.select("symbol", "ts", ensemble.cast("int").alias("ensemble"), "sequence", F.col("rsi").alias("policy"),
                         "adaptive", "trend", score.alias("score"), decision.alias("decision"))


def factor_overlay(spark: SparkSession, root: str, n: int = 252) -> DataFrame:
    """The confirmed regime score adjusted by news sentiment, valuation and factor strength.

    + sign of the pooled headline sentiment; +1 when trailing P/E < 15 and
    -1 when > 30 (point-in-time fundamentals); +1 each when the value and
    momentum exposures exceed their own trailing 252-bar means.
    """
    bars = load_daily_bars(spark, root)
    scored = regime_score_rows(bars)
    w = series_window(["symbol"])
    dollar = F.col("close") * F.col("volume")
    scored = with_fundamentals(scored, clean_fundamentals(spark, root))
    scored = (scored.withColumn("value_f", F.when(F.col("volume") > 0, F.col("book_value") / dollar))
                    .withColumn("momentum_f", (F.col("close") / F.lag("close", 252).over(w) - 1)
                                - (F.col("close") / F.lag("close", 20).over(w) - 1)))
    frame = trailing(w, n)
    scored = (scored.withColumn("_vm", F.avg("value_f").over(frame))
                    .withColumn("_mm", F.avg("momentum_f").over(frame)))
    sentiment = pooled_sentiment_rows(scored_headlines(spark, root), bars.select("symbol", "ts"))
    out = scored.join(sentiment.select("symbol", "ts", "sentiment"), ["symbol", "ts"], "left")
    sent = F.when(F.col("sentiment") == "positive", 1).when(F.col("sentiment") == "negative", -1).otherwise(0)
    pe = F.when(F.col("trailing_pe") < 15, 1).when(F.col("trailing_pe") > 30, -1).otherwise(0)
    value = F.when(F.col("value_f") > F.col("_vm"), 1).otherwise(0)
    mom = F.when(F.col("momentum_f") > F.col("_mm"), 1).otherwise(0)
    overlay = F.col("score_confirmed") + sent + pe + value + mom
    return out.select("symbol", "ts", F.col("score_confirmed").alias("base_score"), sent.alias("sentiment_vote"),
                      pe.alias("valuation_vote"), value.alias("value_vote"), mom.alias("momentum_vote"),
                      overlay.cast("int").alias("overlay_score"))


def apply_series_strategy(spark: SparkSession, root: str, lookback: int = 60) -> DataFrame:
    """User pandas strategies run on each equity's history up to each bar, failures isolated per strategy."""
    strategies = {"momentum": momentum_strategy, "breakout": breakout_strategy}
    return run_series_strategies(load_daily_bars(spark, root), strategies, lookback)


def news_sentiment_orders(spark: SparkSession, root: str, threshold: float = 0.999, cash: float = 100000.0,
                          fraction: float = 0.5, take: float = 0.20, stop: float = 0.05) -> DataFrame:
    """The news bot per equity: daily pooled sentiment turned into cash-sized orders with brackets.

    On a day whose pooled probability exceeds the threshold and where cash
    exceeds the price, a positive reading buys and a negative one sells
    short, quantity = cash x fraction / price rounded half to even; an
    opposite position is closed first, a repeat adds a lot.  Each entry
    carries 20% take and 5% stop levels, which close it on the first later bar
    that reaches one (the stop if both), before that day's news is
    acted on.  The ledger runs per symbol.
    """
    bars = load_daily_bars(spark, root)
    pooled = pooled_sentiment_rows(scored_headlines(spark, root), bars.select("symbol", "ts"))
    days = bars.select("symbol", "ts", "open", "high", "low", "close").join(pooled, ["symbol", "ts"])
    return news_bot_orders(days, threshold, cash, fraction, take, stop)


def bracket_exit(side: int, stop: float, take: float, open_: float, high: float, low: float) -> tuple[str, float] | None:
    """Which level of a long (+1) or short (-1) position a bar reaches, the stop first, and the price it fills at."""
    if (low <= stop) if side > 0 else (high >= stop):
        return "stop", min(open_, stop) if side > 0 else max(open_, stop)
    if (high >= take) if side > 0 else (low <= take):
        return "take", max(open_, take) if side > 0 else min(open_, take)
    return None


def news_bot_orders(days: DataFrame, threshold: float, cash: float, fraction: float, take: float, stop: float) -> DataFrame:
    """Orders of the news bot on daily bars with their pooled ``probability`` and ``sentiment``."""
    columns = ["symbol", "ts", "open", "high", "low", "close", "probability", "sentiment"]
    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("ts", T.DateType()),
                           T.StructField("action", T.StringType()), T.StructField("side", T.StringType()),
                           T.StructField("quantity", T.LongType()), T.StructField("price", T.DoubleType()),
                           T.StructField("take_price", T.DoubleType()), T.StructField("stop_price", T.DoubleType())])

    def step(seg: pd.DataFrame, state):
        s = state or {"cash": float(cash), "lots": []}  # open lots: signed quantity, stop, take
        rows = []
        for sym, ts, open_, high, low, price, prob, sent in seg[columns].itertuples(index=False):
            held = []
            for lot in s["lots"]:
                qty, sp, tp = lot
                hit = bracket_exit(qty, sp, tp, open_, high, low)
                if hit is None:
                    held.append(lot)
                    continue
                rows.append((sym, ts, hit[0], "sell" if qty > 0 else "buy", abs(qty), hit[1], None, None))
                s["cash"] += qty * hit[1]
            s["lots"] = held
            if prob is None or prob <= threshold or sent == "neutral" or not s["cash"] > price:
                continue
            want = 1 if sent == "positive" else -1
            pos = sum(lot[0] for lot in s["lots"])
            if pos * want < 0:
                rows.append((sym, ts, "close", "buy" if pos < 0 else "sell", abs(pos), price, None, None))
                s["cash"] += pos * price
                s["lots"] = []
            qty = int(round(s["cash"] * fraction / price))
            if qty <= 0:
                continue
            side = "buy" if want > 0 else "sell"
            tp = price * (1 + take) if want > 0 else price * (1 - take)
            sp = price * (1 - stop) if want > 0 else price * (1 + stop)
            rows.append((sym, ts, "entry", side, qty, price, tp, sp))
            s["lots"].append((want * qty, sp, tp))
            s["cash"] -= want * qty * price
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields]), s

    return ordered_scan(days.select(*columns), ["symbol"], ["ts"], step, schema)


def fat_tail_stress_test(spark: SparkSession, root: str, paths: int = 1000, bins: int = 20, seed: int = 5
                         ) -> DataFrame:
    """Student-t return paths per symbol replayed through the shared-cash ledger, summarised.

    r = mean + 2 x deviation x t(3) per path, symbol and bar (floored at
    -99%); prices compound from each symbol's first close; the historical
    20/50 trend scores are kept.  Per path the ledger's final equity gives
    the path return; the output is a histogram of path returns with their
    mean, 5% VaR and CVaR on every row.
    """
    bars = indicators.with_returns(load_daily_bars(spark, root))
    scored = signals.ma_trend_signal(bars, name="score")
    stats = bars.groupBy("symbol").agg(F.avg("ret").alias("mu"), F.stddev_samp("ret").alias("sd"),
                                       F.min_by("close", "ts").alias("first_close"))
    sim = scenarios.fat_tail_returns(stats, scored.select("symbol", "ts", "score"), paths=paths, seed=seed)
    equity = ledgers.shared_cash_ledger(sim.select("path", "ts", "symbol", "close", "score"), ["path"], arranged=True)
    ends = stored(equity.groupBy("path").agg(F.max_by("equity", "ts").alias("_ends")), "path-ends")
    final = (ends.select(F.explode("_ends").alias("_end"))
                 .select((F.nanvl("_end", F.lit(None).cast("double")) / 1_000_000.0 - 1).alias("path_return")))
    wp = Window.partitionBy(F.lit(0))
    final = (final.withColumn("var", F.percentile("path_return", F.lit(0.05)).over(wp))
                  .withColumn("mean_return", F.avg("path_return").over(wp))
                  .withColumn("lo", F.min("path_return").over(wp))
                  .withColumn("hi", F.max("path_return").over(wp)))
    width = (F.col("hi") - F.col("lo")) / bins
    bucket = F.least(F.floor((F.col("path_return") - F.col("lo")) / F.when(width > 0, width)), F.lit(bins - 1))
    final = final.withColumn("bucket", F.coalesce(bucket, F.lit(0)).cast("int"))
    summary = final.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("paths"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.first("mean_return").alias("mean_return"), F.first("var").alias("var"))
    cvar = final.filter(F.col("path_return") <= F.col("var")).agg(F.avg("path_return").alias("cvar"))
    out = summary.join(cvar, how="inner", on=F.lit(True))
    lower = F.col("lo") + (F.col("hi") - F.col("lo")) / bins * F.col("bucket")
    upper = F.col("lo") + (F.col("hi") - F.col("lo")) / bins * (F.col("bucket") + 1)
    return out.select("bucket", lower.alias("lower"), upper.alias("upper"), F.col("paths").cast("long"),
                      "mean_return", "var", "cvar")
