"""Tables with one fixed place: reruns replace their part or add only what is new."""

from __future__ import annotations

from collections import Counter

import pytest

from tidemark.plans.orders import ingest_order_log
from tidemark.plans.surveillance import compliance_check
from tidemark.sources.sinks import append_new_rows, current_parts, replace_part, table_place
from tidemark.sources.tables import TableRoot, read_table


def test_parts_are_replaced_alone_and_repeated_rows_added_once(spark, tmp_path):
    place = str(tmp_path / "t")
    rows = lambda *x: spark.createDataFrame([(i,) for i in x], "i int")
    assert current_parts(spark, place, rows(1).schema).count() == 0
    replace_part(rows(1, 2), place, "monday")
    replace_part(rows(3), place, "tuesday")
    replace_part(rows(4, 4), place, "monday")
    assert sorted(r.i for r in current_parts(spark, place, rows(1).schema).collect()) == [3, 4, 4]
    replace_part(rows(1).limit(0), place, "tuesday")
    for _ in range(2):
        assert sorted(r.i for r in append_new_rows(rows(4, 4, 4, 5), place).collect()) == [4, 4, 4, 5]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_compliance_rerun_leaves_one_copy(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    first = Counter(compliance_check(spark, root).collect())
    assert Counter(compliance_check(spark, root).collect()) == first


def test_order_log_grows_by_new_lines_only(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    log = read_table(spark, root, "order_events").limit(300).cache()
    landing = TableRoot(str(tmp_path), {"order_events": str(tmp_path / "log")})
    log.limit(200).write.parquet(landing.overrides["order_events"])
    once = ingest_order_log(spark, landing).count()
    assert ingest_order_log(spark, landing).count() == once
    log.write.mode("overwrite").parquet(landing.overrides["order_events"])
    found = ingest_order_log(spark, landing)
    from tidemark.sources.order_log import load_order_events
    assert Counter(found.drop("seq").collect()) == Counter(load_order_events(spark, landing).drop("seq").collect())
    assert found.select("account_id", "ts", "seq").distinct().count() == found.count() > once
