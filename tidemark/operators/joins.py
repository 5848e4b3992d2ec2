"""Time-aware joins: as-of lookups, append-only merges and bucketed interval matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import running, series_window


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
              columns: list[str], prefix: str = "", include_equal: bool = True,
              right_order: list[str] | None = None) -> DataFrame:
    """Attach to each left row the right row with the latest ``right_ts`` at or before ``left_ts``.

    Both sides are unioned on the key and one running ``last(ignorenulls)``
    window carries the latest right row forward, so there is no range join
    and no row explosion; right rows sort before left rows on equal times
    when ``include_equal``.  ``right_order`` breaks ties between right rows
    (the last one wins).  All looked-up columns come from that one right row.
    """
    right_order = right_order or []
    side_rank = 0 if include_equal else 2
    payload = F.struct(*[F.col(c) for c in columns], F.col(right_ts).alias("__asof_ts"))
    r = right.select(*keys, F.col(right_ts).alias("__t"), F.lit(side_rank).alias("__side"),
                     *[F.col(c).alias(f"__o{i}") for i, c in enumerate(right_order)],
                     payload.alias("__payload"))
    left_cols = left.columns
    packed_left = F.struct(*[F.col(c) for c in left_cols])
    order_pads = [F.lit(None).cast(right.schema[c].dataType).alias(f"__o{i}") for i, c in enumerate(right_order)]
    lf = left.select(*keys, F.col(left_ts).alias("__t"), F.lit(1).alias("__side"), *order_pads,
                     F.lit(None).cast(payload_type(right, columns, right_ts)).alias("__payload"),
                     packed_left.alias("__left"))
    r = r.withColumn("__left", F.lit(None).cast(left.select(packed_left.alias("x")).schema["x"].dataType))
    both = r.unionByName(lf)
    w = series_window(keys, ["__t", "__side"] + [f"__o{i}" for i in range(len(right_order))])
    carried = both.withColumn("__found", F.last("__payload", ignorenulls=True).over(running(w)))
    rows = carried.filter(F.col("__side") == 1)
    out = rows.select(*[F.col(f"__left.{c}").alias(c) for c in left_cols],
                      *[F.col(f"__found.{c}").alias(prefix + c) for c in columns],
                      F.col("__found.__asof_ts").alias(prefix + right_ts + "_matched"))
    return out


def payload_type(right: DataFrame, columns: list[str], right_ts: str):
    probe = right.select(F.struct(*[F.col(c) for c in columns], F.col(right_ts).alias("__asof_ts")).alias("p"))
    return probe.schema["p"].dataType


def append_later_rows(history: DataFrame, batch: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """Rows of ``batch`` later than the latest ``ts`` stored for their key (all rows for a new key)."""
    latest = history.groupBy(*keys).agg(F.max(ts).alias("__latest"))
    return (batch.join(latest, keys, "left")
                 .filter(F.col("__latest").isNull() | (F.col(ts) > F.col("__latest")))
                 .drop("__latest"))


def day_bucket_matches(events: DataFrame, points: DataFrame, keys: list[str], point_day: str,
                       event_day: str, lo_days: int, hi_days: int, name: str) -> DataFrame:
    """Count, per point, the events of the same key whose day lies in [point_day + lo, point_day + hi].

    The window is a handful of days, so each event is exploded to the days
    whose window it falls in and matched by an equi-join on (key, day):
    no range join, and the expansion is bounded by the window length.
    """
    offsets = F.sequence(F.lit(-hi_days), F.lit(-lo_days))
    expanded = (events.select(*keys, F.col(event_day).alias("__eday"))
                      .withColumn("__off", F.explode(offsets))
                      .select(*keys, F.date_add("__eday", F.col("__off")).alias("__pday")))
    counts = expanded.groupBy(*keys, "__pday").agg(F.count(F.lit(1)).alias(name))
    return (points.join(counts, [*(points[k] == counts[k] for k in keys), points[point_day] == counts["__pday"]],
                        "left")
                  .select(points["*"], F.coalesce(counts[name], F.lit(0)).cast("long").alias(name)))


def daily_asof(points: DataFrame, bars: DataFrame, keys: list[str], point_day: str, columns: list[str],
               bar_day: str = "ts") -> DataFrame:
    """Attach the latest daily bar on or before each point's day, by an equi-join.

    Each bar is expanded to the calendar days it stays the latest one (up to
    the day before the key's next bar, and for the last bar up to the latest
    point day), giving one row per key and calendar day.  Points then join on
    (key, day), so a key with very many points is spread across tasks like
    any hash join instead of sitting in one window partition.
    """
    horizon = points.agg(F.max(point_day).alias("__h"))
    w = series_window(keys, bar_day)
    spans = (bars.select(*keys, bar_day, *columns)
                 .withColumn("__next", F.lead(bar_day, 1).over(w))
                 .join(horizon, how="inner", on=F.lit(True)))
    last_day = F.coalesce(F.date_sub("__next", 1), F.greatest(F.col(bar_day), F.col("__h")))
    days = spans.withColumn("__day", F.explode(F.sequence(F.col(bar_day), last_day)))
    lookup = days.select(*keys, F.col("__day").alias(point_day), *[F.col(c).alias(c) for c in columns])
    return points.join(lookup, [*keys, point_day], "left")
