"""Broker order log: typed UTC events with a sequence number, malformed lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

EVENT_COLUMNS = ["account_id", "ts", "seq", "strategy", "symbol", "side", "order_type", "status", "time_in_force",
                 "price", "filled_quantity", "trade_cost"]


def _parsed(log: DataFrame) -> DataFrame:
    ts = F.try_to_timestamp(F.col("event_time"), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    problem = (F.when(ts.isNull(), "event_time does not parse")
                .when(~F.coalesce(F.col("side").isin("buy", "sell"), F.lit(False)), "unknown side")
                .when(~F.coalesce(F.col("status").isin("new", "fill", "canceled"), F.lit(False)), "unknown status")
                .when((F.col("status") == "fill") & (F.col("price").isNull() | F.col("filled_quantity").isNull()),
                      "fill without price or quantity"))
    return log.withColumn("ts", ts).withColumn("reason", problem)


def parse_order_log(log: DataFrame) -> DataFrame:
    """Valid lines with ts in UTC and a seq making (account_id, ts, seq) unique.

    Identical lines are all kept (the log has no order id); seq numbers the
    lines of one account and instant in a fixed order of their contents.
    """
    valid = _parsed(log).filter(F.col("reason").isNull())
    w = Window.partitionBy("account_id", "ts").orderBy(
        "strategy", "symbol", "side", "order_type", "status", "time_in_force",
        F.col("price").asc_nulls_first(), F.col("filled_quantity").asc_nulls_first(),
        F.col("trade_cost").asc_nulls_first())
    return valid.withColumn("seq", F.row_number().over(w).cast("long")).select(*EVENT_COLUMNS)


def quarantined_order_lines(log: DataFrame) -> DataFrame:
    return _parsed(log).filter(F.col("reason").isNotNull())


def load_order_events(spark: SparkSession, root: str) -> DataFrame:
    return parse_order_log(read_table(spark, root, "order_events"))
