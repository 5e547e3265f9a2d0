"""Erasure of departed users, build lineage and position weather."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.picks import latest_earlier
from ledgerline.plans import erasure, lineage, positions
from tests.compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, root):
    folder = os.path.join(root, request.param)
    return folder, duck(folder)


def test_receipt_and_remaining_rows(spark, data, tmp_path):
    folder, con = data
    receipt = erasure.erase_departed_users(spark, folder, str(tmp_path / "kept"))
    assert_same(receipt, con, erasure.ERASURE_RECEIPT_SQL)
    removed = receipt.agg(F.sum("profile_rows"), F.sum("post_rows")).first()
    for name, gone in zip(("user_profiles", "user_posts"), removed):
        before, after = (spark.read.parquet(f"{d}/{name}.parquet") for d in (folder, tmp_path / "kept"))
        assert before.count() - after.count() == (gone or 0) and after.exceptAll(before).isEmpty()
        assert after.join(receipt, "user_id", "left_semi").isEmpty()
    assert erasure.erase_departed_users(spark, str(tmp_path / "kept")).isEmpty()


def test_shared_status_rows_stay(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    # made-up users: 1 left and shares an e-mail with 2; 3 and 4 left and share one
    profiles = spark.createDataFrame([(1, "A@x", old), (1, "b@x", old), (2, "a@x ", new), (3, "c@x", old), (4, "C@x", old), (None, "d@x", old)],
                                     "user_id long, email string, loaded_at timestamp")
    posts = spark.createDataFrame([(1, "p"), (2, "q"), (None, "r")], "user_id long, title string")
    status = spark.createDataFrame([("a@x",), (" B@x",), ("c@x",), ("C@X",), ("d@x",), (None,)], "email string")
    done = erasure.erase_departed(profiles, posts, status)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in done.receipt.collect()) == [(1, 2, 1, 1), (3, 1, 0, 2), (4, 1, 0, 2)]
    assert {r["email"] for r in done.status.collect()} == {"a@x", "d@x", None}
    assert done.profiles.count() == 2 and done.posts.count() == 2


def test_build_lineage(spark, data):
    folder, con = data
    assert_same(lineage.build_input_lineage(spark, folder), con, lineage.BUILD_INPUTS_SQL)


def test_latest_earlier_equals_a_plain_search(spark):
    left = [(k, t, i) for i, (k, t) in enumerate([(1, 5), (1, 5), (1, 0), (2, 9), (3, 1), (1, 99)])]
    right = [(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (1, 6, "c"), (2, 10, "d"), (1, None, "e")]
    found = latest_earlier(spark.createDataFrame(left, "k int, t int, i int"), spark.createDataFrame(right, "k int, at int, v string"),
                           ["k"], "t", "at", ["v"])
    want = []
    for k, t, i in left:
        same = [(a, v) for q, a, v in right if q == k and a is not None]
        want.append((i, max((r for r in same if r[0] <= t), default=None), sum(a > t for a, _ in same)))
    assert sorted((r["i"], r["earlier"] and tuple(r["earlier"]), r["later_earlier"]) for r in found.collect()) == want


def test_weather_is_asked_once_per_place(spark):
    body = '{"iss_position": {"latitude": "%s", "longitude": "7.5"}, "timestamp": %d}'
    at = dt.datetime(2024, 1, 1)
    rows = [(1, at, 200, body % ("10.0", 100)), (2, at, 503, None), (3, at, 200, body % ("10.0", 160)), (4, at, 200, body % ("x", 220)),
            (5, at, 200, body % ("11", 280)), (6, at + dt.timedelta(1), 200, body % ("12", 280)), (7, at, 200, '{"iss'), (1, at, 200, body % ("10.0", 100))]
    found = positions.located(spark.createDataFrame(rows, "payload_id long, fetched_at timestamp, http_status int, body string"))

    def fetch(row, attempt):
        if row["latitude"] == 12:
            return 404, None
        return (503, None) if attempt == 1 else (200, '{"timezone": "GMT", "current": {"temperature_2m": 3.5}}')

    got = positions.position_weather(found, found.select(*positions.PLACE).distinct(), fetch, backoff=(0.0,))
    assert sorted((r["position_id"], r["weather_status"], r["attempts"], r["temperature_c"] and float(r["temperature_c"]), r["weather_code"])
                  for r in got.collect()) == [(1, 200, 2, 3.5, None), (3, 200, 2, 3.5, None), (6, 404, 1, None, None)]
