"""Declared schemas of the landed market tables and a reader for them.

Every source is read with its schema spelled out, never inferred, so a file
with a drifted type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _TS, _DT, _I = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.DateType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ticks": _schema(("tick_id", _L), ("symbol", _S), ("venue", _S), ("ts", _TS), ("price", _D),
                     ("size", _D), ("side", _S), ("received_at", _TS)),
    "candles": _schema(("symbol", _S), ("venue", _S), ("timeframe", _S), ("open_ms", _L), ("open", _D),
                       ("high", _D), ("low", _D), ("close", _D), ("volume", _D), ("fetched_at", _TS)),
    "daily_bars": _schema(("trade_date", _DT), ("stock_symbol", _S), ("open", _D), ("high", _D),
                          ("low", _D), ("close", _D), ("volume", _L)),
    "trades": _schema(("trade_id", _L), ("account_id", _L), ("symbol", _S), ("ts", _TS), ("side", _S),
                      ("quantity", _D), ("price", _D), ("profit", _D), ("stop_loss", _D), ("venue", _S)),
    "order_events": _schema(("event_time", _S), ("strategy", _S), ("account_id", _L), ("symbol", _S),
                            ("side", _S), ("order_type", _S), ("status", _S), ("multiplier", _I),
                            ("time_in_force", _S), ("asset_strike", _D), ("asset_multiplier", _I),
                            ("asset_type", _S), ("price", _D), ("filled_quantity", _D), ("trade_cost", _D)),
    "accounts": _schema(("account_id", _L), ("account_name", _S), ("base_currency", _S),
                        ("initial_capital", _D), ("risk_aversion", _D), ("risk_per_trade", _D),
                        ("max_position_size", _L), ("max_position_ratio", _D), ("max_drawdown", _D),
                        ("var_limit", _D), ("monitoring_interval", _I), ("opened_at", _TS)),
    "balances": _schema(("account_id", _L), ("venue", _S), ("asset", _S), ("total", _D), ("as_of", _TS)),
    "holdings": _schema(("account_id", _L), ("symbol", _S), ("quantity", _D), ("avg_cost", _D), ("as_of", _DT)),
    "news": _schema(("news_id", _L), ("symbol", _S), ("fetched_at", _TS), ("payload", _S)),
    "headline_logits": _schema(("news_id", _L), ("article_no", _I), ("positive", _D), ("negative", _D),
                               ("neutral", _D)),
    "fundamentals": _schema(("symbol", _S), ("as_of", _DT), ("trailing_pe", _D), ("price_to_book", _D),
                            ("dividend_yield", _D), ("book_value", _D), ("debt_to_equity", _D)),
    "option_quotes": _schema(("symbol", _S), ("quote_date", _DT), ("expiry", _DT), ("kind", _S),
                             ("strike", _D), ("implied_vol", _D), ("open_interest", _L)),
    "satellite_images": _schema(("image_id", _L), ("symbol", _S), ("taken_at", _TS), ("height", _I), ("width", _I),
                                ("pixels", T.ArrayType(_D))),
    "card_spend": _schema(("symbol", _S), ("spend_date", _DT), ("amount", _D)),
}


class TableRoot(str):
    """A landing folder whose listed tables are read from other locations instead.

    Long-running jobs use it to point one table at a live store (for example
    the bar history a monitor keeps appending to) while every other table is
    still read from the landing folder.
    """

    overrides: dict[str, str]

    def __new__(cls, root: str, overrides: dict[str, str] | None = None):
        obj = super().__new__(cls, root)
        obj.overrides = dict(overrides or {})
        return obj


def table_path(root: str, name: str) -> str:
    overrides = getattr(root, "overrides", {})
    if name in overrides:
        return overrides[name]
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
