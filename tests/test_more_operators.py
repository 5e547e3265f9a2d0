"""Smaller operators: bands, missing flags, catalog tables, full refresh, type-2 changes, attribute sales."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from ledgerline.functions.numeric import bucketize, flag_missing
from ledgerline.operators.dimensional import scd2_apply
from ledgerline.operators.loading import full_refresh, merge_rows
from ledgerline.plans import star
from ledgerline.sources.tables import save_table


def test_bands_and_missing_flags(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, None), (7.0, 3), (None, 4)], "d double, x int")
    got = [tuple(r) for r in df.select(bucketize("d", [2, 5], ["short", "medium", "long"]), flag_missing("d", "x")).collect()]
    assert got == [("short", False), ("medium", True), ("long", False), ("long", True)]


def test_full_refresh_and_catalog_table(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    path = str(tmp_path / "t")
    assert full_refresh(df, path, when).count() == 2 and full_refresh(df, path, when).count() == 2
    t = save_table(df, "gold", "refresh_check", path=str(tmp_path / "gold_t"))
    assert t.count() == 2 and spark.catalog.tableExists("gold.refresh_check")


def test_scd2_apply_closes_and_opens_versions(spark):
    d = dt.date
    dim = spark.createDataFrame([(1, 10, "Tartu", d(2024, 1, 1), d(9999, 12, 31), True),
                                 (2, 20, "Narva", d(2024, 1, 1), d(9999, 12, 31), True)],
                                "ck long, cid long, city string, valid_from date, valid_to date, is_current boolean")
    changes = spark.createDataFrame([(10, "Tallinn", d(2024, 3, 1)), (10, "Pärnu", d(2024, 3, 5)), (20, "Narva", d(2024, 3, 1)),
                                     (30, "Viljandi", d(2024, 3, 2))], "cid long, city string, changed_on date")
    out = scd2_apply(dim, changes, ["cid"], ["city"], "changed_on", "ck")
    got = sorted((r["ck"], r["cid"], r["city"], r["valid_from"], r["valid_to"], r["is_current"]) for r in out.collect())
    assert got == [(1, 10, "Tartu", d(2024, 1, 1), d(2024, 3, 4), False),
                   (2, 20, "Narva", d(2024, 1, 1), d(9999, 12, 31), True),
                   (3, 10, "Pärnu", d(2024, 3, 5), d(9999, 12, 31), True),
                   (4, 30, "Viljandi", d(2024, 3, 2), d(9999, 12, 31), True)]


def test_sales_by_attributes_matches_fixed_reports(spark, root):
    sales = spark.read.parquet(os.path.join(root, "sf0.001", "sales_export.parquet"))
    s = star.build_star(sales)
    by_cat = {r["product_category"]: r["total_sales"] for r in star.sales_by_attributes(s, ["product_category"]).collect()}
    fixed = {r["product_category"]: r["total_sales"] for r in star.category_sales(s).collect()}
    assert by_cat == fixed
    two = star.sales_by_attributes(s, ["customer_segment", "day_name"])
    assert two.agg(F.sum("line_count")).first()[0] == sales.count()


def test_merging_a_few_rows_looks_up_only_their_keys(spark, capsys):
    target = spark.range(200_000).withColumn("fare", F.lit(1.0))
    source = spark.createDataFrame([(5, 2.0), (-1, 9.0)], "id long, fare double")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "100KB")
    try:
        merged = merge_rows(target, source, "id", ["fare"])
        rows = merged.collect()
        merged.explain()
    finally:
        spark.conf.set(threshold, before)
    assert len(rows) == 200_001 and sorted(tuple(r) for r in rows if r["fare"] != 1.0) == [(-1, 9.0), (5, 2.0)]
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert re.search(r"BroadcastHashJoin .*LeftSemi", final)  # the source's few keys go to the target, not the other way round
