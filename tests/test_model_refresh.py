from __future__ import annotations

import tempfile
from datetime import date, timedelta

import numpy as np
import pytest

from tidemark.operators import direction_trees
from tidemark.operators.direction_trees import fit_boosted, fit_direction_trees, fit_forest, score_direction_trees
from tidemark.plans.runs import refresh_run
from tidemark.sources.tables import SCHEMAS


def write_bars(spark, path, days, columns="trade_date date, stock_symbol string, open double, high double, low double, close double, volume long"):
    # Made-up prices that fall in the first week.
    bars = [(d, s, 9.0, 9.0, 9.0, 20.0 - i if i < 5 else 15.0 + i % 3, 100) for s in "AB" for i, d in days]
    rows = spark.createDataFrame(bars, columns)
    rows.select(*[rows[f.name].cast(f.dataType) for f in SCHEMAS["daily_bars"]]).coalesce(1).write.mode("append").parquet(path)


def test_every_week_gets_a_version_and_a_continued_week_another(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = list(enumerate(d for i in range(19) if (d := date(2020, 12, 21) + timedelta(days=i)).weekday() < 5))
    write_bars(spark, run + "/bars", days[:12])  # ends on a Tuesday
    refresh_run(spark, run + "/bars", run, history=6, trees=2)
    versions = lambda: sorted((r.week, r.trained_through, r.train_rows) for r in spark.read.parquet(run + "/versions").collect())
    first = [(202052, date(2020, 12, 25), 8), (202053, date(2021, 1, 1), 12), (202101, date(2021, 1, 5), 12)]
    assert versions() == first
    write_bars(spark, run + "/bars", days[12:])
    refresh_run(spark, run + "/bars", run, history=6, trees=2)
    assert versions() == first + [(202101, date(2021, 1, 8), 12)]
    assert spark.read.parquet(run + "/models").count() == 4


@pytest.mark.parametrize("rows", [400, 3000])
def test_trees_learn_a_planted_rule(rows):
    rng = np.random.default_rng(rows)
    x = rng.standard_normal((2 * rows, 4))
    label = ((x[:, 0] > 0.3) ^ (x[:, 2] < -0.2)).astype(float)
    forest = fit_forest(x[:rows], label[:rows], 40, 1).predict(x[rows:])
    start, trees = fit_boosted(x[:rows], label[:rows], 40, 1)
    assert forest.min() >= 0 and forest.max() <= 1 + 1e-9
    assert np.mean((forest > 0.5) == label[rows:]) > 0.85
    assert np.mean((start + trees.predict(x[rows:]) > 0) == label[rows:]) > 0.93


def test_each_group_has_its_own_model(spark):
    rng = np.random.default_rng(2)
    data = [(g, float(a), None if i == 0 else 1.0, int((a > 0) == (g == 1))) for g in (1, 2) for i, a in enumerate(rng.standard_normal(200))]
    rows = spark.createDataFrame(data + [(3, 1.0, 1.0, 1)], "g int, a double, b double, label int")
    models = fit_direction_trees(rows.filter("g < 3"), "g", ["a", "b"], trees=10)
    found = score_direction_trees(rows, models, "g", ["a", "b"]).collect()
    assert len(found) == 401 and all((r.prob_up is None) == (r.g == 3) for r in found)
    assert np.mean([(r.prob_up > 0.5) == r.label for r in found if r.g < 3]) > 0.97
    alone = fit_direction_trees(rows.filter("g = 2").repartition(5), "g", ["a", "b"], trees=10).first()
    assert alone == models.filter("g = 2").first()


def test_a_tree_sums_up_at_most_half_of_the_rows_below_its_root(monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((5000, 3))
    read, sums = [], direction_trees._histograms
    monkeypatch.setattr(direction_trees, "_histograms", lambda codes, node, *rest: read.append(len(node)) or sums(codes, node, *rest))
    data = direction_trees.binned(x)
    feature, threshold, leaf = direction_trees.grow(data, x[:, 0] * x[:, 1] + x[:, 2], None, None)
    assert read[0] == 5000 and len(read) == direction_trees.DEPTH and max(read[1:]) <= 2500
    # Each split is the best one by sums over all rows of its node.
    node, y = np.zeros(5000, dtype=int), x[:, 0] * x[:, 1] + x[:, 2]
    for _ in range(direction_trees.DEPTH):
        for k in np.unique(node):
            own = node == k
            error = lambda f, t: sum(((y[s] - y[s].mean()) ** 2).sum() for s in (own & (x[:, f] <= t), own & (x[:, f] > t)) if s.any())
            assert error(feature[k], threshold[k]) == pytest.approx(min(error(f, t) for f in range(3) for t in data.edges[f]))
        node = 2 * node + 1 + (x[np.arange(5000), feature[node]] > threshold[node])
    assert (node - (2 ** direction_trees.DEPTH - 1) == leaf).all()
