"""Daily shop order load: flattening, staging, enrichment, the sales mart and its maintenance."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import shop
from tests.compare import assert_same, duck

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def data(request, root):
    folder = os.path.join(root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("fn, sql", [
    (shop.flatten_order_payloads, shop.ORDER_VERSIONS_SQL),
    (shop.stage_shop_orders, shop.STAGED_ORDERS_SQL),
    (shop.orders_enriched, shop.ORDERS_ENRICHED_SQL),
    (shop.missing_member_gate, shop.MISSING_MEMBERS_SQL),
    (shop.daily_sales_grain_check, shop.SALES_GRAIN_SQL),
    (shop.lookup_key_check, shop.LOOKUP_KEYS_SQL),
    (shop.order_source_freshness, shop.SOURCE_FRESHNESS_SQL),
    (shop.run_history_report, shop.RUN_HISTORY_SQL),
    (shop.pending_build_dates, shop.PENDING_DATES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_against_reference_sql(spark, data, fn, sql):
    folder, con = data
    assert_same(fn(spark, folder), con, sql)


def test_daily_product_sales(spark, data):
    folder, con = data
    assert_same(shop.daily_product_sales(spark, folder), con, shop.DAILY_PRODUCT_SALES_SQL, exclude=["rebuilt_at"])


def test_rebuild_day_replaces_only_that_day(spark, data):
    folder, con = data
    day, cutoff = dt.date(2023, 1, 3), dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)
    out = shop.rebuild_sales_day(spark, folder, day, cutoff).drop("rebuilt_at")
    payloads = spark.read.parquet(f"{folder}/order_payloads.parquet")
    products = spark.read.parquet(f"{folder}/shop_products.parquet")
    stores = spark.read.parquet(f"{folder}/shop_stores.parquet")
    stale = shop.build_daily_sales(payloads.where(F.col("fetched_at") < F.lit(cutoff)), products, stores)
    fresh = shop.build_daily_sales(payloads, products, stores)
    want = stale.where(F.col("sales_date") != day).unionByName(fresh.where(F.col("sales_date") == day)).drop("rebuilt_at")
    assert out.exceptAll(want).isEmpty() and want.exceptAll(out).isEmpty()


def test_replacing_a_day_that_lost_its_orders_empties_it(spark, tmp_path):
    path = str(tmp_path / "sales")
    rows = spark.createDataFrame([(dt.date(2023, 1, 1), "a", 1), (dt.date(2023, 1, 2), "b", 2)],
                                 "sales_date date, k string, n int")
    rows.write.partitionBy("sales_date").parquet(path)
    from ledgerline.operators.loading import replace_partitions
    replace_partitions(spark, rows.limit(0), path, "sales_date", [dt.date(2023, 1, 2)])
    def back():
        return spark.read.schema("k string, n int, sales_date date").parquet(path)
    assert sorted(r["k"] for r in back().collect()) == ["a"]
    replace_partitions(spark, rows.limit(0), path, "sales_date", [dt.date(2023, 1, 2)])
    assert back().count() == 1


def test_backfill_equals_day_by_day_and_rejects_bad_bounds(spark, data):
    folder, _ = data
    start, end = dt.date(2023, 1, 2), dt.date(2023, 1, 4)
    all_at_once = shop.backfill_sales_range(spark, folder, start, end).drop("rebuilt_at")
    one_by_one = None
    for d in [start + dt.timedelta(days=i) for i in range(3)]:
        one_by_one = shop.rebuild_sales_day(spark, folder, d) if one_by_one is None else one_by_one
    cutoff = dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)
    payloads = spark.read.parquet(f"{folder}/order_payloads.parquet")
    products = spark.read.parquet(f"{folder}/shop_products.parquet")
    stores = spark.read.parquet(f"{folder}/shop_stores.parquet")
    stale = shop.build_daily_sales(payloads.where(F.col("fetched_at") < F.lit(cutoff)), products, stores)
    fresh = shop.build_daily_sales(payloads, products, stores)
    in_range = F.col("sales_date").between(start, end)
    want = stale.where(~in_range).unionByName(fresh.where(in_range)).drop("rebuilt_at")
    assert all_at_once.exceptAll(want).isEmpty() and want.exceptAll(all_at_once).isEmpty()
    with pytest.raises(ValueError):
        shop.backfill_sales_range(spark, folder, end, start)
    with pytest.raises(ValueError):
        shop.backfill_sales_range(spark, folder, dt.date(2022, 12, 1), end)


def test_daily_order_load_is_idempotent_and_matches_the_mart(spark, data, tmp_path):
    folder, con = data
    wh = str(tmp_path / "wh")
    s, e, b = dt.date(2023, 1, 1), dt.date(2023, 1, 10), dt.date(2023, 1, 8)
    first = shop.daily_order_load(spark, folder, s, e, b, warehouse=wh).drop("rebuilt_at")
    sql = shop.DAILY_PRODUCT_SALES_SQL.replace(
        "FROM order_payloads WHERE http_status = 200",
        "FROM order_payloads WHERE request_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-08' AND http_status = 200")
    assert_same(first, con, sql)
    first_rows = sorted(first.collect())
    second = shop.daily_order_load(spark, folder, s, e, b, warehouse=wh).drop("rebuilt_at")
    assert sorted(second.collect()) == first_rows
    log = spark.read.parquet(f"{wh}/run_log")
    def built(step):
        return {r[0].day for r in log.where(f"step_name = '{step}' AND status = 'success'").select("logical_date").collect()}
    assert built("build_analytics") == set(range(1, 8)) and built("build_open_day") == {8}


def test_daily_order_load_rebuilds_open_and_late_changed_days(spark, root, tmp_path):
    folder = os.path.join(root, "sf0.001")
    s, e = dt.date(2023, 1, 1), dt.date(2023, 1, 10)
    part = str(tmp_path / "part")
    os.makedirs(part)
    for table in ("shop_products", "shop_stores"):
        os.symlink(f"{folder}/{table}.parquet", f"{part}/{table}.parquet")
    payloads = spark.read.parquet(f"{folder}/order_payloads.parquet")
    noon = F.lit(dt.datetime(2023, 1, 4, 12, tzinfo=dt.timezone.utc))
    payloads.where(F.col("fetched_at") < noon).write.parquet(f"{part}/order_payloads.parquet")
    wh = str(tmp_path / "wh")
    early = shop.daily_order_load(spark, part, s, e, dt.date(2023, 1, 4), warehouse=wh).agg(F.sum("order_count")).first()[0]
    late = shop.daily_order_load(spark, folder, s, e, dt.date(2023, 1, 6), warehouse=wh).drop("rebuilt_at")
    once = shop.daily_order_load(spark, folder, s, e, dt.date(2023, 1, 6), warehouse=str(tmp_path / "once")).drop("rebuilt_at")
    assert sorted(late.collect()) == sorted(once.collect()) and late.agg(F.sum("order_count")).first()[0] > early


def test_unreadable_log_stops_the_job(spark, root, tmp_path):
    wh = tmp_path / "wh"
    (wh / "run_log").mkdir(parents=True)
    (wh / "run_log" / "part-0.parquet").write_bytes(b"not a table")  # made-up damage
    with pytest.raises(Exception):
        shop.daily_order_load(spark, os.path.join(root, "sf0.001"), warehouse=str(wh))
    assert not (wh / "daily_product_sales").exists()


def test_missing_members_stop_the_build_when_asked(spark, root, tmp_path):
    wh = str(tmp_path / "wh")
    with pytest.raises(shop.QualityGateError):
        shop.daily_order_load(spark, os.path.join(root, "sf0.01"), warehouse=wh, gate="stop")
    assert spark.read.parquet(f"{wh}/run_log").where("status = 'error'").count() > 0


def test_staging_is_order_independent(spark, data):
    folder, _ = data
    payloads = spark.read.parquet(f"{folder}/order_payloads.parquet")
    versions = shop.order_versions(shop.flatten_orders(payloads, distinct=False))
    once = shop.stage_orders(versions)
    late, early = versions.where("loaded_at >= '2023-01-05'"), versions.where("loaded_at < '2023-01-05'")
    reversed_order = shop.stage_orders(early, shop.stage_orders(late))
    twice = shop.stage_orders(versions, once)
    assert once.exceptAll(reversed_order).isEmpty() and reversed_order.exceptAll(once).isEmpty()
    assert once.exceptAll(twice).isEmpty() and twice.count() == once.count()


def test_pending_dates_edge_cases(spark):
    from ledgerline.plans.shop import RUN_LOG_SCHEMA, pending_dates
    now = dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(1, "r", "build_analytics", dt.date(2023, 1, 1), 1, "success", 5, None, now, now),
            (2, "r", "build_analytics", dt.date(2023, 1, 2), 1, "error", 0, None, now, now),
            (3, "r", "load_orders", dt.date(2023, 1, 3), 1, "success", 5, None, now, now),
            (4, "r", "build_analytics", None, 1, "success", 5, None, now, now),
            (5, "r", "Build_Analytics", dt.date(2023, 1, 4), 1, "success", 5, None, now, now)]
    log = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    got = [r[0] for r in pending_dates(spark, log, dt.date(2023, 1, 1), dt.date(2023, 1, 10), dt.date(2023, 1, 5))
           .orderBy("pending_date").collect()]
    assert got == [dt.date(2023, 1, 2), dt.date(2023, 1, 3), dt.date(2023, 1, 4)]
    done = spark.createDataFrame([(i, "r", "build_analytics", dt.date(2023, 1, i), 1, "success", 1, None, now, now)
                                  for i in range(1, 5)], RUN_LOG_SCHEMA)
    got = [r[0] for r in pending_dates(spark, done, dt.date(2023, 1, 1), dt.date(2023, 1, 10), dt.date(2023, 1, 5)).collect()]
    assert got == [dt.date(2023, 1, 5)]
    assert pending_dates(spark, done, dt.date(2023, 1, 1), dt.date(2023, 1, 3), dt.date(2023, 1, 5)).isEmpty()


def test_daily_order_load_resumes_after_a_stop(spark, data, tmp_path):
    folder, _ = data
    s, e = dt.date(2023, 1, 1), dt.date(2023, 1, 10)
    stopped = str(tmp_path / "stopped")
    shop.daily_order_load(spark, folder, s, e, dt.date(2023, 1, 4), warehouse=stopped)
    resumed = shop.daily_order_load(spark, folder, s, e, dt.date(2023, 1, 8), warehouse=stopped).drop("rebuilt_at")
    once = shop.daily_order_load(spark, folder, s, e, dt.date(2023, 1, 8), warehouse=str(tmp_path / "once"))
    assert sorted(resumed.collect()) == sorted(once.drop("rebuilt_at").collect())
    log = spark.read.parquet(f"{stopped}/run_log").where("step_name = 'build_analytics'")
    assert {r[0] for r in log.select("logical_date").distinct().collect()} == {s + dt.timedelta(days=i) for i in range(7)}


def test_daily_order_load_with_nothing_to_build(spark, root, tmp_path):
    out = shop.daily_order_load(spark, os.path.join(root, "sf0.001"), dt.date(2023, 1, 5), dt.date(2023, 1, 6),
                                dt.date(2023, 1, 1), warehouse=str(tmp_path / "wh"))
    assert out.isEmpty() and out.columns == [f.name for f in shop.DAILY_SALES_SCHEMA.fields]
