"""Reusable DataFrame operators: indicators, signals, backtests, ledgers, joins, metrics and models."""
