"""Per-bar trading signals.

Every signal is emitted for every bar (not just the last one), so a backtest
is a window over the signal column rather than a replay of growing prefixes.
Keys are caller-supplied: add ``condition``, ``run`` or parameter columns to
evaluate many scenarios in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import series_window, trailing
from tidemark.operators.indicators import rsi_simple, sma

SYMBOL = ["symbol"]


def ma_crossover_signal(bars: DataFrame, keys: list[str] = SYMBOL, short: int = 20, long: int = 50,
                        price: str = "close", name: str = "signal") -> DataFrame:
    """Change of the crossover state: +1 when the short mean crosses above the long one.

    Means use partial windows (the last min(rn, n) rows); the state is 1 when
    the short mean, rounded to 9 places, exceeds the rounded long mean and more
    than ``short`` rows exist.  The signal is 0 on the first row and before
    ``long`` rows exist.
    """
    w = series_window(keys)
    out = bars.withColumn("_rn", F.row_number().over(w))
    s = F.round(F.avg(price).over(trailing(w, short)), 9)
    lg = F.round(F.avg(price).over(trailing(w, long)), 9)
    out = out.withColumn("_state", F.when((s > lg) & (F.col("_rn") > short), 1).otherwise(0))
    change = F.col("_state") - F.coalesce(F.lag("_state", 1).over(w), F.col("_state"))
    return (out.withColumn(name, F.when(F.col("_rn") < long, 0).otherwise(change).cast("int"))
               .drop("_rn", "_state"))


def rsi_level_signal(bars: DataFrame, keys: list[str] = SYMBOL, n: int = 14, overbought: float = 70,
                     oversold: float = 30, price: str = "close", name: str = "signal",
                     rsi_name: str | None = None) -> DataFrame:
    """-1 above ``overbought``, +1 below ``oversold``, else 0, on the simple n-bar RSI."""
    w = series_window(keys)
    tmp = "__rsi_level"
    out = bars.withColumn(tmp, rsi_simple(price, n, w))
    out = out.withColumn(name, level_signal(F.col(tmp), overbought, oversold))
    if rsi_name:
        return out.withColumnRenamed(tmp, rsi_name)
    return out.drop(tmp)


def level_signal(rsi: Column, overbought: float, oversold: float) -> Column:
    return F.when(rsi > overbought, -1).when(rsi < oversold, 1).otherwise(0).cast("int")


def ma_trend_signal(bars: DataFrame, keys: list[str] = SYMBOL, short: int = 20, long: int = 50,
                    name: str = "signal", price: str = "close") -> DataFrame:
    """+1 when the full-window short mean exceeds the long mean, else -1 (also while either is NULL)."""
    w = series_window(keys)
    fast, slow = sma(price, short, w), sma(price, long, w)
    return bars.withColumn(name, F.when(fast > slow, 1).otherwise(-1).cast("int"))


def both_strategy_signals(bars: DataFrame, keys: list[str] = SYMBOL) -> DataFrame:
    """Crossover signal as ``ma_signal`` and RSI level signal as ``rsi_signal``."""
    out = ma_crossover_signal(bars, keys, name="ma_signal")
    return rsi_level_signal(out, keys, name="rsi_signal")


def adaptive_choice(signals: DataFrame, strategies: list[str], keys: list[str] = SYMBOL,
                    lookback: int = 30) -> DataFrame:
    """Follow the strategy whose mean of signal x same-bar return over the last ``lookback`` rows is best.

    ``strategies`` names signal columns in priority order; the first wins ties.
    A NULL return counts 0 and partial windows are allowed.
    """
    w = trailing(series_window(keys), lookback)
    ret = F.coalesce(F.col("ret"), F.lit(0.0))
    scored = signals
    for s in strategies:
        scored = scored.withColumn(f"_score_{s}", F.avg(F.col(s) * ret).over(w))
    chosen = F.lit(strategies[0])
    signal = F.col(strategies[0])
    score = F.col(f"_score_{strategies[0]}")
    for s in strategies[1:]:
        better = F.col(f"_score_{s}") > score
        chosen = F.when(better, F.lit(s)).otherwise(chosen)
        signal = F.when(better, F.col(s)).otherwise(signal)
        score = F.when(better, F.col(f"_score_{s}")).otherwise(score)
    return (scored.withColumn("chosen", chosen).withColumn("signal", signal.cast("int"))
                  .withColumn("score", score).drop(*[f"_score_{s}" for s in strategies]))


DEFAULT_VOTE_WEIGHTS = {"ma": 0.3, "rsi": 0.3, "ml": 0.4}


def weighted_vote(votes: dict[str, Column], weights: dict[str, float] | None = None) -> Column:
    """Sum of weight x vote; absent or unknown names add 0 and weights are not renormalised."""
    weights = DEFAULT_VOTE_WEIGHTS if weights is None else weights
    total = F.lit(0.0)
    for name, vote in votes.items():
        if name in weights:
            total = total + F.lit(weights[name]) * F.coalesce(vote.cast("double"), F.lit(0.0))
    return total


def prediction_signal(predicted_return: Column) -> Column:
    """+1 when the predicted return is positive, else -1."""
    return F.when(predicted_return > 0, 1).otherwise(-1).cast("int")


def composite_signal(prediction: Column, price_to_sma: Column, momentum: Column) -> Column:
    """sign(prediction + 0.5 x mean-reversion vote + 0.5 x momentum vote)."""
    reversion = F.when(price_to_sma < 0.95, 1).when(price_to_sma > 1.05, -1).otherwise(0)
    mom = F.when(momentum > 0, 1).otherwise(-1)
    return F.signum(F.coalesce(prediction, F.lit(0.0)) + 0.5 * reversion + 0.5 * mom).cast("int")


def blend_decision(ensemble: Column, sequence_prob: Column, policy: Column, adaptive: Column,
                   trend: Column, weights: dict[str, float] | None = None) -> tuple[Column, Column]:
    """Blend of model outputs and the trend signal; returns (score, decision).

    Weights: ensemble 0.3, sequence 0.2, policy 0.2, adaptive 0.3 and a fixed
    0.2 on the trend.  A score above 0.5 buys, below -0.5 sells, else holds.
    """
    w = {"ensemble": 0.3, "sequence": 0.2, "policy": 0.2, "adaptive": 0.3, "trend": 0.2}
    w.update(weights or {})
    parts = [(ensemble, w["ensemble"]), (sequence_prob, w["sequence"]), (policy, w["policy"]),
             (adaptive, w["adaptive"]), (trend, w["trend"])]
    score = F.lit(0.0)
    for c, weight in parts:
        score = score + F.lit(weight) * F.coalesce(c.cast("double"), F.lit(0.0))
    decision = F.when(score > 0.5, "buy").when(score < -0.5, "sell").otherwise("hold")
    return score, decision


def regime_scores(regime: Column, rsi: Column, macd: Column, adx: Column, mfi: Column,
                  squeeze_rank: Column) -> tuple[Column, Column]:
    """(score_basic, score_confirmed): indicator conditions that fit the bar's regime.

    A comparison with NULL counts as false.
    """
    def hit(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)

    bull, bear = regime == "Bull", regime == "Bear"
    basic = (F.when(bull, hit(rsi < 30) + hit(macd > 0))
              .when(bear, -hit(rsi > 70) - hit(macd < 0))
              .otherwise(0))
    confirmed = (F.when(bull, hit((rsi < 30) & (mfi < 20)) + hit((macd > 0) & (adx > 25)) + hit(squeeze_rank < 0.2))
                  .when(bear, -hit((rsi > 70) & (mfi > 80)) - hit((macd < 0) & (adx > 25)) - hit(squeeze_rank < 0.2))
                  .otherwise(0))
    return basic.cast("int"), confirmed.cast("int")
