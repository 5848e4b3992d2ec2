"""Scenarios and parameter sweeps: shocked prices, simulated paths, Monte Carlo draws and
rounds of crossover-window candidates.

Random draws come from a hash of (seed, scenario, symbol, ts, salt), never
from ``rand``, so they do not depend on partitioning or task retries, and a
lost executor recomputes exactly the same numbers.  Scenario rows are
generated lazily per bar and aggregated without being written.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import running, series_window
from tidemark.operators import backtest, signals

TWO_53 = float(2 ** 53)


def hashed_uniform(*parts: Column | str | int) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of the given values."""
    cols = [F.lit(p) if isinstance(p, int) else (F.col(p) if isinstance(p, str) else p) for p in parts]
    h = F.pmod(F.xxhash64(*cols), F.lit(2 ** 53).cast("long")).cast("double")
    return (h + 0.5) / TWO_53


def hashed_normal(*parts: Column | str | int) -> Column:
    """A standard normal draw by Box-Muller over two hashed uniforms."""
    u1 = hashed_uniform(*parts, 1)
    u2 = hashed_uniform(*parts, 2)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def hashed_student_t(df_: int, *parts: Column | str | int) -> Column:
    """Student-t draw with ``df_`` degrees of freedom from df_ + 1 hashed normals."""
    z = hashed_normal(*parts, 100)
    chi = None
    for k in range(df_):
        term = F.pow(hashed_normal(*parts, 200 + k), 2)
        chi = term if chi is None else chi + term
    return z / F.sqrt(chi / df_)


DETERMINISTIC_CONDITIONS = ["normal", "bull", "bear", "bull_ramp", "bear_ramp"]


def shock_factor(condition: Column, rn: Column, n: Column, noise: Column) -> Column:
    """Close multiplier per condition: level shocks, linear ramps to the level on the last bar, or noise."""
    ramp = F.when(n > 1, (rn - 1) / (n - 1)).otherwise(F.lit(0.0))
    return (F.when(condition == "normal", F.lit(1.0))
             .when(condition == "bull", F.lit(1.2))
             .when(condition == "bear", F.lit(0.8))
             .when(condition == "bull_ramp", 1.0 + 0.2 * ramp)
             .when(condition == "bear_ramp", 1.0 - 0.2 * ramp)
             .otherwise(1.0 + 0.02 * noise))


def condition_stress(bars: DataFrame, runs: int = 100, seed: int = 7) -> DataFrame:
    """Crossover and RSI backtests under shocked closes, summarised per (symbol, strategy, condition).

    The volatile condition draws a fresh N(0, 0.02) shock per run, symbol and
    bar.  The runs of the other conditions see the same prices, so they share
    one backtest, whose result then stands for each of them.
    """
    whole = Window.partitionBy("symbol")
    base = (bars.select("symbol", "ts", "close")
                .withColumn("_rn", F.row_number().over(series_window(["symbol"])))
                .withColumn("_n", F.count(F.lit(1)).over(whole)))
    scen = F.array(*[F.struct(F.lit(c).alias("condition"), F.lit(0).alias("run")) for c in DETERMINISTIC_CONDITIONS],
                   *[F.struct(F.lit("volatile").alias("condition"), F.lit(r).alias("run")) for r in range(runs)])
    expanded = base.withColumn("_s", F.explode(scen)).select("*", "_s.*").drop("_s")
    noise = hashed_normal(F.lit(seed), F.col("run"), F.col("symbol"), F.col("ts").cast("string"))
    shocked = expanded.withColumn("close", F.col("close") * shock_factor(F.col("condition"), F.col("_rn"),
                                                                          F.col("_n"), noise))
    keys = ["symbol", "condition", "run"]
    crossed = signals.ma_crossover_signal(shocked, keys, name="_ma")
    both = signals.rsi_level_signal(crossed, keys, name="_rsi_signal")
    results = backtest.backtest_summaries(both, keys, {"ma_crossover": "_ma", "rsi": "_rsi_signal"})
    alike = F.sequence(F.lit(0), F.when(F.col("condition") == "volatile", 0).otherwise(runs - 1))
    summary = results.withColumn("_alike", F.explode(alike)).groupBy("symbol", "strategy", "condition").agg(
        F.count("_alike").alias("runs"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.stddev_pop("return_pct").alias("std_return_pct"),
        F.min("return_pct").alias("min_return_pct"),
        F.max("return_pct").alias("max_return_pct"))
    return summary


def _candidate_scores(bars: DataFrame, prefix: DataFrame, candidates: list[tuple[int, int]]) -> DataFrame:
    """Mean crossover return across symbols for each (short, long), windows from prefix sums."""
    combos = F.array(*[F.struct(F.lit(s).alias("short"), F.lit(lg).alias("long")) for s, lg in candidates])
    rows = bars.withColumn("_c", F.explode(combos)).select("*", "_c.*").drop("_c")
    ps = prefix.select("symbol", F.col("_rn").alias("_rs"), F.col("_cum").alias("_cum_s"))
    pl = prefix.select("symbol", F.col("_rn").alias("_rl"), F.col("_cum").alias("_cum_l"))
    rows = (rows.withColumn("_rs", F.col("_rn") - F.col("short"))
                .withColumn("_rl", F.col("_rn") - F.col("long"))
                .join(ps, ["symbol", "_rs"], "left")
                .join(pl, ["symbol", "_rl"], "left"))
    mean_s = (F.col("_cum") - F.coalesce("_cum_s", F.lit(0.0))) / F.least(F.col("_rn"), F.col("short"))
    mean_l = (F.col("_cum") - F.coalesce("_cum_l", F.lit(0.0))) / F.least(F.col("_rn"), F.col("long"))
    keys = ["symbol", "short", "long"]
    w = series_window(keys)
    state = F.when((F.round(mean_s, 9) > F.round(mean_l, 9)) & (F.col("_rn") > F.col("short")), 1).otherwise(0)
    rows = rows.withColumn("_state", state)
    change = F.col("_state") - F.coalesce(F.lag("_state", 1).over(w), F.col("_state"))
    sig = rows.withColumn("signal", F.when(F.col("_rn") < F.col("long"), 0).otherwise(change))
    summary = backtest.backtest_summary(sig, keys)
    return summary.groupBy("short", "long").agg(F.avg("return_pct").alias("objective"))


def search_crossover_windows(bars: DataFrame, short_range: tuple[int, int], long_range: tuple[int, int]
                             ) -> tuple[int, int]:
    """Best (short, long) by rounds: a coarse grid, then finer steps around the incumbent.

    Each round is one Spark job; only the per-candidate objectives (a few
    hundred numbers) come back to steer the next round.
    """
    w = series_window(["symbol"])
    based = (bars.withColumn("_rn", F.row_number().over(w))
                 .withColumn("_cum", F.sum("close").over(running(w))))
    prefix = based.select("symbol", "_rn", "_cum")
    s_lo, s_hi = short_range
    l_lo, l_hi = long_range
    seen: dict[tuple[int, int], float] = {}

    def evaluate(cands):
        fresh = sorted({c for c in cands if c not in seen and s_lo <= c[0] <= s_hi and l_lo <= c[1] <= l_hi
                        and c[0] < c[1]})
        if fresh:
            for r in _candidate_scores(based, prefix, fresh).collect():
                seen[(int(r["short"]), int(r["long"]))] = r["objective"] if r["objective"] is not None else -1e300
        return max(seen.items(), key=lambda kv: (kv[1], -kv[0][0], -kv[0][1]))[0]

    coarse = [(s, lg) for s in range(s_lo, s_hi + 1, 10) for lg in range(l_lo, l_hi + 1, 20)]
    best = evaluate(coarse)
    for s_step, l_step, s_span, l_span in [(2, 5, 8, 20), (1, 1, 2, 5)]:
        s0, l0 = best
        cands = [(s, lg) for s in range(s0 - s_span, s0 + s_span + 1, s_step)
                 for lg in range(l0 - l_span, l0 + l_span + 1, l_step)]
        best = evaluate(cands)
    return best


def monte_carlo_draws(params: DataFrame, keys: list[str], draws: int = 10000, seed: int = 11) -> DataFrame:
    """``draws`` normal portfolio returns per key from columns m (mean) and s (deviation)."""
    idx = params.withColumn("_draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
    z = hashed_normal(F.lit(seed), *[F.col(k).cast("string") for k in keys], F.col("_draw"))
    return idx.withColumn("x", F.col("m") + F.col("s") * z)


#: Simulated paths that lie side by side in one row and share a task.
PATHS_TOGETHER = 42
#: Rows simulated at once, few enough for their numbers to stay in a core's cache.
ROWS_TOGETHER = 64
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def _turned(h: np.ndarray, by: int) -> np.ndarray:
    high = h << np.uint64(by)
    h >>= np.uint64(64 - by)
    h |= high
    return h


def _spread(h: np.ndarray) -> np.ndarray:
    for by, times in ((33, PRIMES[1]), (29, PRIMES[2])):
        h ^= h >> np.uint64(by)
        h *= times
    h ^= h >> np.uint64(32)
    return h


def hashed_text(text: bytes, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of up to 31 bytes under each of many seeds: a link of the chain of hashes behind ``hashed_uniform``."""
    one, two, three, four, five = PRIMES
    with np.errstate(over="ignore"):
        h, at = seeds + (five + np.uint64(len(text))), 0
        for size, by, times, plus in ((8, 27, one, four), (4, 23, two, three), (1, 11, one, np.uint64(0))):
            while len(text) - at >= size:
                part = np.array([int.from_bytes(text[at:at + size], "little")], dtype=np.uint64)
                h ^= _turned(part * two, 31) * one if size == 8 else part * (one if size == 4 else five)
                h = _turned(h, by) * times + plus
                at += size
        return _spread(h)


def hashed_numbers(numbers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of 32-bit whole numbers from 0 under seeds of a matching shape."""
    h = (seeds + (PRIMES[4] + np.uint64(4))) ^ (numbers.astype(np.uint64) * PRIMES[0])
    h = _turned(h, 23)
    h *= PRIMES[1]
    h += PRIMES[2]
    return _spread(h)


def student_t_draws(dof: int, seeds: np.ndarray) -> np.ndarray:
    """The draws of ``hashed_student_t`` for values whose chained hashes are ``seeds``."""
    salts = np.array([100, *range(200, 200 + dof)]).reshape(-1, *[1] * seeds.ndim)
    salted = hashed_numbers(salts, seeds)
    first, second = (((hashed_numbers(np.array(i), salted) & np.uint64(2 ** 53 - 1)).view(np.int64) + 0.5) / TWO_53 for i in (1, 2))
    normal = np.sqrt(-2.0 * np.log(first)) * np.cos(2.0 * math.pi * second)
    return normal[0] / np.sqrt((normal[1:] ** 2).sum(axis=0) / dof)


def fat_tail_returns(stats: DataFrame, bars: DataFrame, paths: int = 1000, seed: int = 5, dof: int = 3,
                     floor: float = -0.99) -> DataFrame:
    """Simulated closes: r = mean + 2 sd x t(dof) per path, symbol and bar; price = first close x prod(1 + r).

    ``stats`` holds per symbol mu, sd and first_close; ``bars`` the bar
    calendar (symbol, ts, score), with one row per symbol and ts, whose historical scores are kept.
    The result has a row per bar and block of paths: ``path`` is the first of the block and
    the array ``close`` holds a price for each.  Each block lies in one task, by ts and symbol, so a
    ledger can follow in the same task and no simulated price is shuffled.
    """
    firsts = F.sequence(F.lit(0), F.lit(paths - 1), F.lit(PATHS_TOGETHER))
    rows = bars.join(stats, "symbol").select(F.explode(firsts).alias("path"), "ts", "symbol", "score", F.col("ts").cast("string").alias("text"),
                                             *[F.col(c).cast("double") for c in ("mu", "sd", "first_close")])
    # By number, not by hash: a task that drew two blocks would sort twice the bars.
    block = F.floor(F.col("path") / PATHS_TOGETHER).cast("int")
    dealt = rows.repartitionById(-(-paths // PATHS_TOGETHER), block).sortWithinPartitions("path", "ts", "symbol")
    schema = T.StructType([*rows.select("path", "ts", "symbol", "score").schema.fields, T.StructField("close", T.ArrayType(T.DoubleType()))])

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, width, hashes, grown = None, 0, {}, {}
        for batch in batches:
            path, text, symbol = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("path", "text", "symbol"))
            mu, sd, start = (batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("mu", "sd", "first_close"))
            changes = np.flatnonzero((path[1:] != path[:-1]) | (text[1:] != text[:-1])) + 1
            starts = np.union1d(changes, np.arange(0, len(path), ROWS_TOGETHER)).astype(int)
            closes = []
            for at in map(slice, starts, [*starts[1:], len(path)]):
                if path[at.start] != first:
                    first, hashes, grown = path[at.start], {}, {}
                    width = min(PATHS_TOGETHER, paths - first)
                    begun = [xxhash.xxh64_intdigest(struct.pack("<i", p), xxhash.xxh64_intdigest(struct.pack("<i", seed), 42))
                             for p in range(first, first + width)]
                names = symbol[at]
                for name in names:
                    if name not in hashes:
                        hashes[name] = np.array([xxhash.xxh64_intdigest(name.encode(), h) for h in begun], dtype=np.uint64)
                        grown[name] = np.ones(width)
                draws = student_t_draws(dof, hashed_text(text[at.start].encode(), np.stack([hashes[name] for name in names])))
                level = np.stack([grown[name] for name in names]) * (1 + np.maximum(mu[at] + 2 * sd[at] * draws, floor))
                grown.update(zip(names, level))
                closes.append(start[at] * level)
            sizes = np.concatenate([[0], *[np.full(len(c), c.shape[1]) for c in closes]]).cumsum()
            prices = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([c.ravel() for c in closes] or [np.zeros(0)])))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in schema.names[:-1]], prices], names=schema.names)

    return dealt.mapInArrow(simulate, schema)
