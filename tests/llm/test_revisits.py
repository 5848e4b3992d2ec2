from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, at timestamp, kind string, status int, headers map<string,string>, payload_digest string, page string, day int"
START = datetime(2024, 3, 1)


def test_canonical_url(spark):
    same = ["http://www.Site.org/a/?b=2&a=1#x", "https://site.org:443/a?a=1&utm_source=f&b=2", "site.org/a?a=1&&b=2", " https://u:p@www2.site.org/a/?gclid=z&b=2&a=1"]
    other = ["http://site.org/A?a=1&b=2", "http://site.org/a?a=1", "http://site.org:8080/a?a=1&b=2", "http://site.org/a?a=1&b=2&ref=main", "", "http://"]
    df = spark.createDataFrame([(u,) for u in same + other], "u string").select("u", canonical_url(F.col("u")).alias("c"))
    got = {r.u: r.c for r in df.collect()}
    assert {got[u] for u in same} == {"site.org/a?a=1&b=2"}
    assert not {got[u] for u in other} & {got[same[0]]}


def test_matches_equal_a_scan_of_all_earlier_records(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        kind = rng.choice(["response", "revisit", "revisit"])
        headers = rng.choice([None, {}, {"ETag": rng.choice(['"a"', 'W/"a"', '"b"'])}, {"Last-Modified": rng.choice("xy")}, {"etag": '"a"', "Expires": str(i), "Content-Length": str(i)}])
        at = None if rng.random() < 0.02 else START + timedelta(hours=rng.randrange(24 * 6) if i % 3 else 5)
        url = None if rng.random() < 0.02 else f"http://site.org/{rng.randrange(12) if i % 2 else 0}"
        rows.append((f"r{i:04}", url, at, kind, rng.choice([200, 200, 404]) if kind == "response" else 304, headers, f"d{i}", "x", 1))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"}
    for name, url, at, kind, _, headers, *_ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and r[4] == 200 and url and at and r[1] == url and r[2] and r[2] < at]
        if not earlier:
            assert got[name].outcome == "unmatched" and got[name].response_id is None
            continue
        best = max(earlier, key=lambda r: (r[2], r[0]))
        mine, old = ({k.lower(): v for k, v in (h or {}).items()} for h in (headers, best[5]))
        tags = [h["etag"].removeprefix("W/") for h in (mine, old) if "etag" in h]
        dates = [h["last-modified"] for h in (mine, old) if "last-modified" in h]
        same = tags[0] == tags[1] if len(tags) == 2 else dates[0] == dates[1] if len(dates) == 2 else None
        assert got[name].outcome == {True: "resolved", False: "changed", None: "unverified"}[same]
        if same is not False:
            assert (got[name].response_id, got[name].payload_digest, got[name].status) == (best[0], best[6], 200)
            assert got[name].headers == old | {k: v for k, v in mine.items() if k != "content-length"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
