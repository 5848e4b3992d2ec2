"""Position sizing, exit levels, market impact and option delta as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import normal_cdf, safe_div


def size_by_risk(balance: Column, price: Column, stop: Column, risk: float = 0.01, cap: float = 0.1) -> Column:
    """min(balance x risk / |price - stop|, cap x balance / price); NULL without a usable stop."""
    distance = F.abs(price - stop)
    by_risk = safe_div(balance * risk, distance)
    by_cash = safe_div(cap * balance, price)
    return F.when(stop.isNotNull() & (distance != 0) & by_risk.isNotNull() & by_cash.isNotNull(),
                  F.least(by_risk, by_cash))


def size_by_volatility(value: Column, vol: Column, price: Column, risk: float = 0.02,
                       max_shares: int = 10000) -> Column:
    """min(trunc(value x risk / (vol x price)), max_shares) whole shares; NULL when vol is NULL or 0."""
    raw = safe_div(value * risk, vol * price)
    whole = F.when(raw >= 0, F.floor(raw)).otherwise(F.ceil(raw))
    return F.when(vol.isNotNull() & (vol != 0) & whole.isNotNull(), F.least(whole, F.lit(max_shares))).cast("long")


def size_by_cash(cash: Column, price: Column, fraction: float = 0.5) -> Column:
    """cash x fraction / price rounded to whole shares, halves to even."""
    return F.bround(safe_div(cash * fraction, price), 0).cast("long")


def exit_levels(entry: Column, side: Column, pct: float = 0.01, reward: float = 2.0) -> tuple[Column, Column]:
    """(stop, take): BUY stop entry x (1 - pct), take entry + reward x risk; SELL mirrored."""
    buy = side == "BUY"
    stop = F.when(buy, entry * (1 - pct)).otherwise(entry * (1 + pct))
    take = F.when(buy, entry + reward * (entry - stop)).otherwise(entry - reward * (stop - entry))
    return stop, take


def market_impact(quantity: Column, adv: Column, vol: Column, k: float = 0.1) -> Column:
    """k x vol x sqrt(quantity / adv)."""
    return k * vol * F.sqrt(safe_div(quantity, adv))


def option_delta(sigma: Column, days: float = 30.0, rf: float = 0.02) -> Column:
    """N(d1) at the money: d1 = (rf + sigma^2 / 2) T / (sigma sqrt(T)), T = days / 365."""
    t = days / 365.0
    d1 = safe_div((rf + sigma * sigma / 2) * t, sigma * F.sqrt(F.lit(t)))
    return normal_cdf(d1)
