"""Physical plans: filters and columns reach the scan, window-only jobs stay in the JVM, and
per-series windows never gather all bars into one partition."""

from __future__ import annotations

import pytest

from tidemark.plans import accounts, crypto, equity_bars, equity_research, surveillance


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WINDOW_ONLY = [equity_bars.bar_returns, equity_bars.trend_features, equity_bars.rolling_volatility,
               equity_bars.bollinger_squeeze, equity_bars.volume_indicators, equity_bars.rolling_beta,
               equity_bars.regime_band, equity_bars.ma_crossover_backtest, equity_bars.rsi_backtest,
               equity_research.next_bar_labels, equity_research.time_splits, surveillance.pump_and_dump,
               accounts.trade_pnl, crypto.circuit_breaker]


@pytest.mark.parametrize("job", WINDOW_ONLY, ids=[j.__name__ for j in WINDOW_ONLY])
def test_window_jobs_have_no_python_stage_or_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan


def test_daily_bar_scan_is_pruned_and_filtered(spark, sf001):
    df = equity_bars.bar_returns(spark, sf001)
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(close), GreaterThan(close,0.0)]" in scan
    assert "ReadSchema: struct<trade_date:date,stock_symbol:string,close:double>" in scan


def test_one_shuffle_serves_dedupe_and_windows(spark, sf001):
    plan = _plan(equity_bars.trend_features(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_trade_scan_prunes_columns(spark, sf001):
    plan = _plan(accounts.valid_large_orders(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<trade_id:bigint,side:string,quantity:double,price:double>" in scan
