"""Jobs against independent DuckDB statements of the same definitions, on the landed tables."""

from __future__ import annotations

import pytest

from tests.sql_oracle import compare
from tidemark.plans import accounts, crypto, equity_bars, equity_research, news, orders, strategy_runs, surveillance
from tidemark.plans import reference_sql as q
from tidemark.sources import market_feeds

CASES = [
    ("load_daily_bars", equity_bars.load_daily_bars_job, q.CLEAN_DAILY_BARS_SQL, ["symbol", "ts"]),
    ("bar_returns", equity_bars.bar_returns, q.BAR_RETURNS_SQL, ["symbol", "ts"]),
    ("trend_features", equity_bars.trend_features, q.TREND_FEATURES_SQL, ["symbol", "ts"]),
    ("rolling_volatility", equity_bars.rolling_volatility, q.ROLLING_VOLATILITY_SQL, ["symbol", "ts"]),
    ("trailing_stop", equity_bars.trailing_stop, q.TRAILING_STOP_SQL, ["symbol", "ts"]),
    ("regime_band", equity_bars.regime_band, q.REGIME_BAND_SQL, ["symbol", "ts"]),
    ("next_bar_labels", equity_research.next_bar_labels, q.NEXT_BAR_LABELS_SQL, ["symbol", "ts"]),
    ("var_shortfall", equity_research.var_shortfall, q.VAR_SHORTFALL_SQL, ["symbol"]),
    ("liquidity_impact", equity_research.liquidity_impact, q.LIQUIDITY_IMPACT_SQL, ["trade_id"]),
    ("trade_stats", accounts.trade_stats, q.TRADE_STATS_SQL, ["account_id"]),
    ("trade_pnl", accounts.trade_pnl, q.TRADE_PNL_SQL, ["trade_id"]),
    ("valid_large_orders", accounts.valid_large_orders, q.VALID_LARGE_ORDERS_SQL, ["trade_id"]),
    ("position_breaches", accounts.position_breaches, q.POSITION_BREACHES_SQL, ["account_id", "symbol", "as_of"]),
    ("resample_tick_bars", market_feeds.resample_tick_bars, q.RESAMPLE_TICK_BARS_SQL, ["symbol", "venue", "ts"]),
    ("ingest_exchange_candles", crypto.ingest_exchange_candles, q.INGEST_EXCHANGE_CANDLES_SQL,
     ["symbol", "venue", "ts"]),
    ("fill_positions", orders.fill_positions, q.FILL_POSITIONS_SQL, ["account_id", "symbol", "ts"]),
    ("positions_from_balances", crypto.positions_from_balances, q.POSITIONS_FROM_BALANCES_SQL,
     ["account_id", "symbol"]),
    ("range_volatility", crypto.range_volatility, q.RANGE_VOLATILITY_SQL, ["symbol", "venue", "ts"]),
    ("latest_bars", crypto.latest_bars, q.LATEST_BARS_SQL, ["symbol", "venue"]),
    ("align_returns", equity_research.align_returns, q.ALIGN_RETURNS_SQL, ["ts", "symbol"]),
    ("time_splits", equity_research.time_splits, q.TIME_SPLITS_SQL, ["symbol", "ts", "scheme"]),
    ("price_above_sma_fills", strategy_runs.price_above_sma_fills, q.PRICE_ABOVE_SMA_FILLS_SQL,
     ["symbol", "signal_ts"]),
    ("pump_and_dump", surveillance.pump_and_dump, q.PUMP_AND_DUMP_SQL, ["symbol", "ts"]),
    ("volume_spike_buys", surveillance.volume_spike_buys, q.VOLUME_SPIKE_BUYS_SQL, ["symbol", "ts"]),
    ("news_polarity", news.news_polarity, q.NEWS_POLARITY_SQL, ["symbol"]),
    ("trade_report_append", accounts.trade_report_append, q.TRADE_REPORT_APPEND_SQL, ["trade_id"]),
    ("exit_levels", accounts.exit_levels, q.EXIT_LEVELS_SQL, ["trade_id"]),
    ("var_scale", accounts.var_scale, q.VAR_SCALE_SQL, ["account_id", "symbol"]),
    ("adapt_weights", accounts.adapt_weights, q.ADAPT_WEIGHTS_SQL, ["account_id", "day"]),
    ("whole_share_ledger", strategy_runs.whole_share_ledger, q.WHOLE_SHARE_LEDGER_SQL, ["symbol", "ts"]),
    ("stop_take_positions", strategy_runs.stop_take_positions, q.STOP_TAKE_POSITIONS_SQL, ["symbol", "ts"]),
    ("ma_crossover_backtest", equity_bars.ma_crossover_backtest, q.MA_CROSSOVER_BACKTEST_SQL, ["symbol"]),
    ("rsi_backtest", equity_bars.rsi_backtest, q.RSI_BACKTEST_SQL, ["symbol"]),
    ("transition_table", strategy_runs.transition_table, q.TRANSITION_TABLE_SQL, ["symbol", "ts"]),
    ("volume_indicators", equity_bars.volume_indicators, q.VOLUME_INDICATORS_SQL, ["symbol", "ts"]),
    ("rolling_beta", equity_bars.rolling_beta, q.ROLLING_BETA_SQL, ["symbol", "ts"]),
    ("covariance_matrix", equity_research.covariance_matrix, q.COVARIANCE_MATRIX_SQL, ["a", "b"]),
    ("bollinger_squeeze", equity_bars.bollinger_squeeze, q.BOLLINGER_SQUEEZE_SQL, ["symbol", "ts"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, scale, name, job, sql, keys):
    import os
    root = os.path.join(data_root, scale)
    compare(job(spark, root), root, sql, keys)
