"""Vendor daily equity bars into the clean bar series every daily query uses.

Clean bars: one row per (symbol, ts); exact repeats count once; rows without
a usable close (NULL, NaN or not positive) go to a quarantine.  Missing
sessions are not filled, so calendars stay unequal across symbols, and all
windows downstream count rows, not days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import usable_price
from tidemark.sources.tables import read_table

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]
#: Bars that a task takes, about; their sorts and sums all lie in its memory at once.
TASK_BARS = 25_000


def _renamed(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("stock_symbol").alias("symbol"), F.col("trade_date").alias("ts"),
                      "open", "high", "low", "close", "volume")


def _deduplicated(raw: DataFrame) -> DataFrame:
    # Hash on the symbol alone: the dedupe is satisfied by it and every
    # per-symbol window downstream reuses the same partitioning, one shuffle.
    # A given number of partitions isn't merged, so a task's share doesn't grow with the table.
    tasks = -(-raw.count() // TASK_BARS)
    bars = _renamed(raw)
    dealt = bars.repartition(tasks, "symbol") if tasks > 1 else bars.repartition("symbol")
    return dealt.dropDuplicates(["symbol", "ts"])


def clean_daily_bars(raw: DataFrame) -> DataFrame:
    """Clean bars from raw vendor rows (``daily_bars`` schema).

    Rows sharing (symbol, date) are exact copies, so the close test can run
    before the deduplication, where it reaches the Parquet scan as a pushed
    filter.
    """
    usable = raw.filter(usable_price("close"))
    return _deduplicated(usable).select(*BAR_COLUMNS)


def quarantined_daily_bars(raw: DataFrame) -> DataFrame:
    """Deduplicated rows whose close is unusable, with the reason."""
    bars = _deduplicated(raw)
    reason = (F.when(F.col("close").isNull(), "close is NULL")
              .when(F.isnan("close"), "close is NaN")
              .otherwise("close is not positive"))
    return bars.filter(~usable_price("close")).withColumn("reason", reason)


def load_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Read ``daily_bars`` under ``root`` and return the clean bars."""
    return clean_daily_bars(read_table(spark, root, "daily_bars"))


def write_clean_bars(bars: DataFrame, path: str) -> None:
    """Persist clean bars partitioned by year; a rerun replaces, never appends."""
    (bars.withColumn("year", F.year("ts"))
     .write.mode("overwrite").partitionBy("year").parquet(path))
