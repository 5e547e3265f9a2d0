"""The star that is stored and extended month by month."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import star, star_store
from tests.compare import assert_same, duck


def rows(df):
    return sorted(map(str, df.collect()))


def test_monthly_report_and_history(spark, root, tmp_path):
    folder = os.path.join(root, "odd")
    sales = spark.read.parquet(f"{folder}/sales_export.parquet")
    stored = star_store.load_months(spark, sales, str(tmp_path / "star"))
    assert_same(stored.load_report(), duck(folder), star_store.MONTHLY_LOAD_SQL)
    history = star.customer_city_history_query(spark, folder)
    assert rows(stored.customers().select(*history.columns)) == rows(history)
    latest = star.customer_dimension(sales).select("customer_id", "first_name", "last_name", "customer_segment")
    assert rows(stored.customers().where("is_current").select(*latest.columns)) == rows(latest)
    assert rows(stored.dates()) == rows(star.sales_date_dimension(sales))
    assert stored.facts().where("store_key IS NULL OR product_key IS NULL OR customer_key IS NULL").isEmpty()


def test_keys_stay_and_a_repeated_month_changes_nothing(spark, tmp_path):
    line = lambda order, day, store, customer, city, pay="card": (
        order, day, dt.datetime(day.year, day.month, day.day, 9), store, "Tartu", "South", f"P{order % 2}", "Home", "B", customer,
        f"Name {customer}", None, city, pay, 2, Decimal("1.50"))
    schema = ("order_id long, order_date date, order_ts timestamp_ntz, store_name string, store_city string, store_region string, "
              "product_name string, product_category string, product_brand string, customer_id long, customer_name string, "
              "customer_segment string, customer_city string, payment_type string, quantity int, unit_price decimal(10,2)")
    # made-up sales: customer 1 moves twice within February, and a store that sorts first appears late
    january = [line(1, dt.date(2024, 1, 3), "M", 1, "Tartu"), line(2, dt.date(2024, 1, 9), "N", 2, "Narva", None)]
    february = [line(3, dt.date(2024, 2, 1), "A", 1, "Narva"), line(4, dt.date(2024, 2, 5), "M", 1, "Tartu"),
                line(5, dt.date(2024, 2, 5), "M", 3, "Tartu", "cash")]
    load = lambda lines: stored.load(spark.createDataFrame(lines, schema), lines[0][1].replace(day=1))
    tables = lambda: {**{n: rows(stored.members(n)) for n in star_store.MEMBERS}, "customers": rows(stored.customers()),
                      "facts": rows(stored.facts())}
    stored = star_store.StoredStar(spark, str(tmp_path / "star"))
    load(january)
    before = {n: set(t) for n, t in tables().items()}
    load(february)
    after = tables()
    assert all(before[n] <= set(after[n]) for n in star_store.MEMBERS) and before["facts"] <= set(after["facts"])
    moves = stored.customers().where("customer_id = 1").orderBy("version_no").select("customer_city", "valid_from", "valid_to")
    assert [tuple(r) for r in moves.collect()] == [
        ("Tartu", dt.date(2024, 1, 3), dt.date(2024, 1, 31)), ("Narva", dt.date(2024, 2, 1), dt.date(2024, 2, 4)),
        ("Tartu", dt.date(2024, 2, 5), dt.date(9999, 12, 31))]
    for lines in (january, february, january):
        load(lines)
        assert tables() == after
    assert star_store.StoredStar(spark, stored.root).facts().agg(F.sum("total_amount")).first()[0] == 15


def test_a_month_is_read_by_every_task_that_reads_the_export(spark, tmp_path, monkeypatch):
    # made-up sales: 24 months in four files, each with lines of every month
    orders = spark.range(384).select(F.col("id").alias("order_id"), F.expr("add_months(DATE'2023-01-01', int(id div 16))").alias("order_date"))
    for k in range(4):
        orders.where(F.col("order_id") % 4 == k).coalesce(1).write.mode("append").parquet(str(tmp_path / "sales"))
    tasks = {}
    monkeypatch.setattr(star_store.StoredStar, "load", lambda self, lines, month: tasks.update(
        {month: (lines.count(), lines.select(F.spark_partition_id()).distinct().count())}))
    star_store.load_months(spark, spark.read.parquet(str(tmp_path / "sales")), str(tmp_path / "star"))
    assert len(tasks) == 24 and set(tasks.values()) == {(16, 4)}
