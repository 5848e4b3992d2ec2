"""Simulated return paths side by side: the draws, the compounded closes and the ledgers that trade on them."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import running, series_window
from tidemark.operators import ledgers, scenarios


@pytest.fixture(scope="module")
def market(spark):
    """Bars of three symbols, one with a long name and one with a single bar (so without a deviation), and their moments."""
    long = "A-SYMBOL-OF-MORE-THAN-THIRTY-ONE-BYTES"
    rows = [(s, date(2024, 1, 1) + timedelta(days=i), [1, 1, -1, 0][(i + len(s)) % 4]) for s, n in (("A", 90), (long, 70)) for i in range(n)]
    bars = spark.createDataFrame([*rows, ("LATE", date(2024, 5, 1), 1)], "symbol string, ts date, score int")
    stats = spark.createDataFrame([("A", 0.001, 0.02, 50.0), (long, 0.0, 0.05, 9.0), ("LATE", None, None, 5.0)],
                                  "symbol string, mu double, sd double, first_close double")
    return bars, stats


def one_by_one(bars, stats, paths):
    """The same paths by column expressions, a row for each path, symbol and bar."""
    rows = bars.join(stats, "symbol").withColumn("path", F.explode(F.sequence(F.lit(0), F.lit(paths - 1))))
    t = scenarios.hashed_student_t(3, F.lit(5), F.col("path"), F.col("symbol"), F.col("ts").cast("string"))
    raw = F.col("mu") + 2 * F.col("sd") * t
    r = F.when(raw.isNotNull(), F.greatest(raw, F.lit(-0.99)))
    return rows.withColumn("close", F.col("first_close") * F.product(1 + r).over(running(series_window(["path", "symbol"]))))


def test_blocks_of_paths_hold_the_closes_of_single_paths(spark, market):
    paths = scenarios.PATHS_TOGETHER + 3
    want = {(r.path, r.symbol, r.ts): r.close for r in one_by_one(*market, paths).collect()}
    got = {(r.path + i, r.symbol, r.ts): c for r in scenarios.fat_tail_returns(market[1], market[0], paths).collect() for i, c in enumerate(r.close)}
    assert got.keys() == want.keys()
    for key, close in want.items():
        assert got[key] == pytest.approx(np.nan if close is None else close, rel=1e-9, nan_ok=True)


def test_ledgers_side_by_side_equal_single_ones(spark, market):
    paths, bars = 5, market[0].filter("symbol <> 'LATE'")
    want = ledgers.shared_cash_ledger(one_by_one(bars, market[1], paths), ["path"]).collect()
    blocks = scenarios.fat_tail_returns(market[1], bars, paths)
    for rows, arranged in ((blocks, True), (blocks.repartition(3), False)):
        got = {r.ts: r for r in ledgers.shared_cash_ledger(rows, ["path"], arranged=arranged).collect()}
        assert len(want) == paths * len(got)
        for r in want:
            at = got[r.ts]
            assert (at.cash[r.path], at.holdings_value[r.path], at.equity[r.path]) == pytest.approx((r.cash, r.holdings_value, r.equity), rel=1e-9)


def test_simulated_closes_are_not_shuffled(spark, market):
    blocks = scenarios.fat_tail_returns(market[1], market[0], 50)
    plan = ledgers.shared_cash_ledger(blocks, ["path"], arranged=True)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan[:plan.index("MapInArrow")]
