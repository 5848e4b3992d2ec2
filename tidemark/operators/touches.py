"""First-touch search: for each open level (a stop, a take, an alert), the first later bar
that crosses it.

Bars and levels of one key are merged in time order and scanned once.  Open
levels wait in two heaps, one ordered by the level a falling price hits and
one by the level a rising price hits, so each bar only looks at levels it
actually crosses and each level leaves its heap once:
O((bars + levels) log levels) per key instead of a join of every level with
every later bar.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scan import ordered_scan

TOUCH_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("hit_kind", T.StringType(), True),
    T.StructField("hit_day", T.DateType(), True),
    T.StructField("hit_open", T.DoubleType(), True),
    T.StructField("hit_close", T.DoubleType(), True),
])


def first_touch(bars: DataFrame, events: DataFrame, key: str, down_col: str, up_col: str) -> DataFrame:
    """First bar after each event's day that crosses one of its levels.

    bars: key, day, open, close, and the columns ``down_col`` / ``up_col``.
    events: event_id, key, day, down_level, down_kind, up_level, up_kind,
    tie_kind, until (exclusive last day, may be NULL).  A bar on day d
    triggers the down level when bar[down_col] <= down_level and the up
    level when bar[up_col] >= up_level; only bars dated after the event's
    day count.  When both trigger on one bar, ``tie_kind`` wins.
    Output: one row per event that is hit (event_id, hit_kind, hit_day,
    hit_open, hit_close).
    """
    # Bar rows carry event_id 0 rather than NULL: a nullable integer column
    # reaches pandas as float64, which cannot hold every 64-bit id exactly.
    b = bars.select(F.col(key).alias("k"), F.col("day"), F.lit(0).alias("kind"),
                    F.lit(0).cast("long").alias("event_id"),
                    F.col("open").cast("double").alias("open"), F.col("close").cast("double").alias("close"),
                    F.col(down_col).cast("double").alias("down_v"), F.col(up_col).cast("double").alias("up_v"),
                    F.lit(None).cast("double").alias("down_level"), F.lit(None).cast("string").alias("down_kind"),
                    F.lit(None).cast("double").alias("up_level"), F.lit(None).cast("string").alias("up_kind"),
                    F.lit(None).cast("string").alias("tie_kind"), F.lit(None).cast("date").alias("until"))
    e = events.select(F.col(key).alias("k"), F.col("day"), F.lit(1).alias("kind"),
                      F.col("event_id").cast("long"), F.lit(None).cast("double").alias("open"),
                      F.lit(None).cast("double").alias("close"), F.lit(None).cast("double").alias("down_v"),
                      F.lit(None).cast("double").alias("up_v"), F.col("down_level").cast("double"),
                      F.col("down_kind").cast("string"), F.col("up_level").cast("double"),
                      F.col("up_kind").cast("string"), F.col("tie_kind").cast("string"),
                      F.col("until").cast("date"))
    # Bars sort before events of the same day, so an event only sees later days.
    merged = b.unionByName(e)

    def step(seg: pd.DataFrame, state):
        s = state or {"down": [], "up": [], "expiry": [], "info": {}, "done": set()}
        hits = []
        for row in seg.itertuples(index=False):
            if row.kind == 1:
                eid = int(row.event_id)
                s["info"][eid] = (row.down_kind, row.up_kind, row.tie_kind)
                if row.down_level is not None and not pd.isna(row.down_level):
                    heapq.heappush(s["down"], (-float(row.down_level), eid))
                if row.up_level is not None and not pd.isna(row.up_level):
                    heapq.heappush(s["up"], (float(row.up_level), eid))
                if row.until is not None and not pd.isna(row.until):
                    heapq.heappush(s["expiry"], (row.until, eid))
                continue
            day = row.day
            while s["expiry"] and s["expiry"][0][0] <= day:
                _, eid = heapq.heappop(s["expiry"])
                if eid not in s["done"]:
                    s["done"].add(eid)
                    s["info"].pop(eid, None)
            fired: dict[int, set] = {}
            if not pd.isna(row.down_v):
                while s["down"] and -s["down"][0][0] >= row.down_v:
                    _, eid = heapq.heappop(s["down"])
                    if eid not in s["done"]:
                        fired.setdefault(eid, set()).add("down")
            if not pd.isna(row.up_v):
                while s["up"] and s["up"][0][0] <= row.up_v:
                    _, eid = heapq.heappop(s["up"])
                    if eid not in s["done"]:
                        fired.setdefault(eid, set()).add("up")
            for eid, sides in fired.items():
                down_kind, up_kind, tie_kind = s["info"].pop(eid, (None, None, None))
                if len(sides) == 2:
                    kind = tie_kind
                else:
                    kind = down_kind if "down" in sides else up_kind
                s["done"].add(eid)
                hits.append((eid, kind, day, row.open, row.close))
        out = pd.DataFrame(hits, columns=["event_id", "hit_kind", "hit_day", "hit_open", "hit_close"])
        if len(out):
            out["event_id"] = out["event_id"].astype(np.int64)
        return out, s

    return ordered_scan(merged, ["k"], ["day", "kind", "event_id"], step, TOUCH_SCHEMA)


def first_touch_by_month(bars: DataFrame, events: DataFrame, key: str, down_col: str, up_col: str) -> DataFrame:
    """Same result as ``first_touch``, computed with joins over monthly summaries.

    Each key's bars are summarised per calendar month (lowest ``down_col``,
    highest ``up_col``).  An event looks at the summaries of the months after
    its own and up to its ``until`` month (at most the calendar span, a
    bounded expansion) to find the first month that can cross one of its
    levels; its actual bars are then read only in its own month and in that
    month.  Everything is an equi-join on (key, month), so a key with very
    many events is spread across tasks instead of being scanned in one.
    """
    b = bars.select(F.col(key).alias("k"), "day", F.col("open").cast("double").alias("open"),
                    F.col("close").cast("double").alias("close"),
                    F.col(down_col).cast("double").alias("down_v"), F.col(up_col).cast("double").alias("up_v"))
    b = b.withColumn("month", F.trunc("day", "month"))
    summary = b.groupBy("k", "month").agg(F.min("down_v").alias("lo"), F.max("up_v").alias("hi"))
    last_month = summary.groupBy("k").agg(F.max("month").alias("last_month"))
    e = (events.select("event_id", F.col(key).alias("k"), "day", "down_level", "down_kind", "up_level", "up_kind",
                       "tie_kind", "until")
               .withColumn("own", F.trunc("day", "month"))
               .join(last_month, "k"))
    end = F.least(F.col("last_month"), F.coalesce(F.trunc("until", "month"), F.col("last_month")))
    nxt = F.add_months("own", 1)
    later = (e.withColumn("_end", end)
              .select("event_id", "k", "own", "_end", "down_level", "up_level",
                      F.explode(F.sequence(nxt, F.greatest(F.col("_end"), nxt), F.expr("INTERVAL 1 MONTH")))
                       .alias("month"))
              .filter(F.col("month") <= F.col("_end"))
              .join(summary, ["k", "month"])
              .filter((F.col("lo") <= F.col("down_level")) | (F.col("hi") >= F.col("up_level")))
              .groupBy("event_id").agg(F.min("month").alias("first_month")))
    candidates = (e.join(later, "event_id", "left")
                   .withColumn("month", F.explode(F.array_compact(F.array("own", "first_month")))))
    hits = (candidates.join(b.withColumnRenamed("day", "bar_day"), ["k", "month"])
                      .filter((F.col("bar_day") > F.col("day"))
                              & (F.col("until").isNull() | (F.col("bar_day") < F.col("until"))))
                      .withColumn("_down", F.coalesce(F.col("down_v") <= F.col("down_level"), F.lit(False)))
                      .withColumn("_up", F.coalesce(F.col("up_v") >= F.col("up_level"), F.lit(False)))
                      .filter(F.col("_down") | F.col("_up")))
    kind = (F.when(F.col("_down") & F.col("_up"), F.col("tie_kind"))
             .when(F.col("_down"), F.col("down_kind")).otherwise(F.col("up_kind")))
    first = hits.groupBy("event_id").agg(F.min_by(F.struct(kind.alias("hit_kind"), F.col("bar_day").alias("hit_day"),
                                                           F.col("open").alias("hit_open"),
                                                           F.col("close").alias("hit_close")),
                                                  "bar_day").alias("h"))
    return first.select("event_id", "h.hit_kind", "h.hit_day", "h.hit_open", "h.hit_close")
