"""Operators on small rows built here, covering the awkward cases (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.dimensional import closed_history
from ledgerline.operators.joins import DuplicateKeyError, key_overlap, version_join
from ledgerline.operators.keys import dense_keys
from ledgerline.operators.loading import (
    add_columns, change_summary, delete_where, insert_if_absent, merge_rows, update_where, upsert,
)
from ledgerline.operators.picks import earliest_per_key, latest_per_key, lookup_one
from ledgerline.operators.quality import (
    QualityGateError, broken_rules, column_profile, format_violations, quality_gate, relationship_orphans,
)

SCHEMA = "k long, v string, t long"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_latest_wins_null_overwrites_and_batches_commute(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA)
    batch = spark.createDataFrame([(1, None, 2), (3, "c", 2), (3, "d", 3)], SCHEMA)  # repeated key in a batch
    out = upsert(target, batch, ["k"], ["t"])
    assert rows(out, "k", "v", "t") == [(1, None, 2), (2, "b", 1), (3, "d", 3)]
    assert rows(upsert(upsert(None, batch, ["k"], ["t"]), target, ["k"], ["t"]), "k", "v", "t") == rows(out, "k", "v", "t")
    empty = spark.createDataFrame([], SCHEMA)
    assert rows(upsert(target, empty, ["k"], ["t"]), "k", "v", "t") == rows(target, "k", "v", "t")
    assert rows(upsert(empty, batch, ["k"], ["t"]), "k", "v", "t") == [(1, None, 2), (3, "d", 3)]


def test_insert_if_absent_keeps_first_write(spark):
    target = spark.createDataFrame([(1, "a", 5)], SCHEMA)
    batch = spark.createDataFrame([(1, "z", 1), (2, "y", 2), (2, "x", 2)], SCHEMA)
    assert rows(insert_if_absent(target, batch, ["k"], ["t", "v"]), "k", "v") == [(1, "a"), (2, "x")]


def test_picks_and_lookup_one(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, None, 1), (2, "c", None)], SCHEMA)
    assert rows(latest_per_key(df, ["k"], ["t"]), "k", "v") == [(1, "b"), (2, None)]
    assert rows(earliest_per_key(df.where("t IS NOT NULL"), ["k"], ["t"]), "k", "v") == [(1, "a"), (2, None)]
    base = spark.createDataFrame([(1,), (3,)], "k long")
    assert rows(lookup_one(base, df, ["k"], ["t"], ["v"], latest=True), "k", "v") == [(1, "b"), (3, None)]


def test_update_and_delete_leave_unknown_rows(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 9)], SCHEMA)
    up = update_where(df, F.col("t") < 5, {"v": F.lit("low")})
    assert rows(up, "k", "v") == [(1, "low"), (2, "b"), (3, "c")]
    assert rows(delete_where(df, F.col("t") > 5), "k") == [(1,), (2,)]


def test_merge_updates_inserts_and_rejects_duplicates(spark):
    target = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 2)], SCHEMA)
    source = spark.createDataFrame([(1, "n"), (9, "new")], "k long, v string")
    out = merge_rows(target, source, "k", ["v"])
    assert rows(out, "k", "v", "t") == [(1, "n", 1), (1, "n", 1), (2, "b", 2), (9, "new", None)]
    with pytest.raises(DuplicateKeyError):
        merge_rows(target, spark.createDataFrame([(1, "x"), (1, "y")], "k long, v string"), "k", ["v"])


def test_change_summary_compares_nulls_as_equal(spark):
    before = spark.createDataFrame([(1, None, 1), (2, "b", 1), (3, "c", 1)], SCHEMA)
    after = spark.createDataFrame([(1, None, 2), (2, "B", 1), (4, "d", 1)], SCHEMA)
    r = change_summary(before, after, ["k"], ignore=["t"]).first()
    assert (r["inserted"], r["updated"], r["deleted"], r["unchanged"]) == (1, 1, 1, 1)


def test_dense_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 2000).select(F.format_string("m%05d", (F.col("id") * 7919) % 2000).alias("m")).repartition(13)
    keyed = dense_keys(df, ["m"], "key")
    got = sorted((r["key"], r["m"]) for r in keyed.collect())
    assert [k for k, _ in got] == list(range(1, 2001))
    assert [m for _, m in got] == sorted(m for _, m in got)


def test_closed_history_changes_to_and_from_null(spark):
    pts = spark.createDataFrame([(1, dt.date(2024, 1, 1), "A"), (1, dt.date(2024, 1, 5), None),
                                 (1, dt.date(2024, 1, 9), None), (1, dt.date(2024, 1, 12), "A")],
                                "c long, d date, city string")
    versions, date_map = closed_history(pts, ["c"], "d", "city")
    got = rows(versions, "version_no", "city", "valid_from", "valid_to", "is_current")
    assert got == [(1, "A", dt.date(2024, 1, 1), dt.date(2024, 1, 4), False),
                   (2, None, dt.date(2024, 1, 5), dt.date(2024, 1, 11), False),
                   (3, "A", dt.date(2024, 1, 12), dt.date(9999, 12, 31), True)]
    assert rows(date_map, "d", "version_no")[2] == (dt.date(2024, 1, 9), 2)


def test_version_join_on_boundaries(spark):
    dim = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 4)),
                                 (1, 2, dt.date(2024, 1, 5), dt.date(9999, 12, 31))],
                                "c long, version_no int, valid_from date, valid_to date")
    fact = spark.createDataFrame([(1, dt.date(2024, 1, 4)), (1, dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 5))],
                                 "c long, d date")
    out = version_join(fact, dim, ["c"], "d", "valid_from", "valid_to")
    assert rows(out, "c", "d", "version_no") == [(1, dt.date(2024, 1, 4), 1), (1, dt.date(2024, 1, 5), 2),
                                                 (2, dt.date(2024, 1, 5), None)]


def test_key_overlap_and_relationships(spark):
    a = spark.createDataFrame([(" A@x ",), ("b@x",), (None,)], "e string")
    b = spark.createDataFrame([("a@X",), ("c@x",)], "e string")
    from ledgerline.functions.text import normalized
    o = key_overlap(a, normalized("e"), b, normalized("e"), "key")
    assert rows(o, "key", "side") == [("a@x", "both"), ("b@x", "left_only"), ("c@x", "right_only")]
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id long, parent long")
    parent = spark.createDataFrame([(10,)], "pid long")
    assert rows(relationship_orphans(child, "parent", parent, "pid"), "id") == [(3,)]
    assert rows(relationship_orphans(child, "parent", parent, "pid", null_is_orphan=True), "id") == [(2,), (3,)]


def test_quality_helpers(spark):
    df = spark.createDataFrame([(1, "a@b", -1.0), (2, "nope", None), (None, None, 3.0)], "id long, email string, x double")
    tagged = df.select("id", broken_rules({"neg": F.col("x") < 0, "no_id": F.col("id").isNull()}).alias("r"))
    got = {r["id"]: r["r"] for r in tagged.collect()}
    assert got == {1: ["neg"], 2: [], None: ["no_id"]}
    assert [r["id"] for r in format_violations(df, "email", "@").collect()] == [2]
    with pytest.raises(QualityGateError):
        quality_gate(df.where("id = 2"), "ids")
    prof = {r["column_name"]: r for r in column_profile(df, {"id": "bigint", "email": "string", "x": "int"}, ["id"]).collect()}
    assert prof["id"]["nulls_ok"] is False and prof["x"]["type_ok"] is False and prof["email"]["distinct_count"] == 2


def test_add_columns_is_idempotent(spark):
    df = spark.createDataFrame([(1,)], "k long")
    once = add_columns(df, {"flag": F.lit(False)})
    assert add_columns(once, {"flag": F.lit(True)}).first()["flag"] is False
