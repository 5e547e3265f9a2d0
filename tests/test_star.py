"""Star schema from the flat export: dimensions, fact, reports, history and the normalised route."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import star
from tests.compare import assert_same, duck

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def data(request, root):
    folder = os.path.join(root, request.param)
    return folder, duck(folder)


CASES = [
    (star.star_schema_build, star.STAR_FACT_SQL),
    (star.date_dimension_query, star.DATE_DIMENSION_SQL),
    (star.product_dimension_query, star.PRODUCT_DIMENSION_SQL),
    (star.customer_dimension_query, star.CUSTOMER_DIMENSION_SQL),
    (star.snowflake_product_dimension, star.SNOWFLAKE_PRODUCT_SQL),
    (star.sales_by_category, star.SALES_BY_CATEGORY_SQL),
    (star.daily_store_sales_query, star.DAILY_STORE_SALES_SQL),
    (star.top_products_query, star.TOP_PRODUCTS_SQL),
    (star.payment_mix_query, star.PAYMENT_MIX_SQL),
    (star.segment_summary_query, star.SEGMENT_SUMMARY_SQL),
    (star.segment_category_sales_query, star.SEGMENT_CATEGORY_SALES_SQL),
    (star.time_of_day_sales_query, star.TIME_OF_DAY_SALES_SQL),
    (star.sales_running_total, star.SALES_RUNNING_TOTAL_SQL),
    (star.product_revenue_rank_query, star.PRODUCT_REVENUE_RANK_SQL),
    (star.sales_rollup_query, star.SALES_ROLLUP_SQL),
    (star.customer_city_history_query, star.CUSTOMER_CITY_HISTORY_SQL),
    (star.sales_by_customer_version_query, star.SALES_BY_CUSTOMER_VERSION_SQL),
    (star.sales_with_customer_version_query, star.SALES_WITH_CUSTOMER_VERSION_SQL),
    (star.customer_city_scd3_query, star.CUSTOMER_CITY_SCD3_SQL),
    (star.sales_csv_roundtrip, star.SALES_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data, fn, sql):
    folder, con = data
    assert_same(fn(spark, folder), con, sql)


def test_normalised_route_builds_the_same_star(spark, data):
    folder, _ = data
    flat = star.star_schema_build(spark, folder)
    oltp = star.star_from_normalized(spark, folder)
    assert flat.exceptAll(oltp).isEmpty() and oltp.exceptAll(flat).isEmpty()


def test_fact_joins_back_to_its_lines(spark, data):
    folder, _ = data
    sales = spark.read.parquet(f"{folder}/sales_export.parquet")
    s = star.build_star(sales)
    back = (s.fact.join(s.dates, "date_key").join(s.stores, "store_key").join(s.products, "product_key")
            .join(s.customers.select("customer_key", "customer_id"), "customer_key").join(s.payments, "payment_key")
            .select(F.col("full_date").alias("order_date"), *star.STORE_KEY, *star.PRODUCT_KEY, "customer_id",
                    F.when(F.col("payment_key") == -1, None).otherwise(F.col("payment_type")).alias("payment_type"),
                    "order_id", "quantity", "unit_price"))
    want = sales.select(back.columns)
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_snowflake_gives_the_same_totals(spark, data):
    folder, _ = data
    sales = spark.read.parquet(f"{folder}/sales_export.parquet")
    s = star.build_star(sales)
    snow, _, _ = star.snowflake_products(s.products)
    a = s.fact.join(s.products, "product_key").groupBy(F.col("product_category").alias("c")).agg(F.sum("total_amount").alias("v"))
    b = s.fact.join(snow, "product_key").groupBy(F.col("category").alias("c")).agg(F.sum("total_amount").alias("v"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rollup_levels_add_up(spark, data):
    folder, _ = data
    r = star.sales_rollup_query(spark, folder)
    by_level = {row["grouping_level"]: row["s"] for row in r.groupBy("grouping_level").agg(F.sum("total_sales").alias("s")).collect()}
    assert by_level[0] == by_level[1] == by_level[2]


def test_history_has_one_open_version_and_no_overlaps(spark, data):
    folder, _ = data
    h = star.customer_city_history_query(spark, folder)
    assert h.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n != 1").isEmpty()
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.version_no") < F.col("b.version_no"))
                     & (F.col("a.valid_to") >= F.col("b.valid_from")))
    assert overlap.isEmpty()


def test_product_with_two_brands_fails(spark):
    from ledgerline.operators.dimensional import ConflictingAttributeError
    rows = spark.createDataFrame([("Home", "Lamp", "A"), ("Home", "Lamp", "B")],
                                 "product_category string, product_name string, product_brand string")
    with pytest.raises(ConflictingAttributeError):
        star.product_dimension(rows).collect()


def test_customer_names_split_and_collapse(spark):
    import datetime as dt
    # Made-up export lines: odd spacing, one- and three-word names, a later move.
    rows = [(1, dt.datetime(2024, 1, 1, 9), "  Mari   Anne  Kask ", None, "Tartu"),
            (2, dt.datetime(2024, 2, 1, 9), "Mari Anne Kask", "Premium", "Pärnu"),
            (3, dt.datetime(2024, 1, 5, 9), "Guest", None, "Tallinn")]
    df = spark.createDataFrame([(o, ts, n, s, c, 10 if o < 3 else 11) for o, ts, n, s, c in rows],
                               "order_id long, order_ts timestamp_ntz, customer_name string, customer_segment string, "
                               "customer_city string, customer_id long")
    got = {r["customer_id"]: r for r in star.customer_dimension(df).collect()}
    assert (got[10]["first_name"], got[10]["last_name"], got[10]["customer_segment"], got[10]["customer_city"]) == \
        ("Mari", "Anne Kask", "Premium", "Pärnu")
    assert (got[11]["first_name"], got[11]["last_name"], got[11]["customer_segment"]) == ("Guest", None, None)
    assert [got[10]["customer_key"], got[11]["customer_key"]] == [1, 2]


def test_fact_is_not_shuffled_to_small_dimensions(spark, data, monkeypatch):
    folder, _ = data
    sales = spark.read.parquet(f"{folder}/sales_export.parquet")

    def joins(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        return plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin")

    assert joins(star.build_star(sales).fact) == 0
    monkeypatch.setattr("ledgerline.operators.keys.BROADCAST_BYTES", 0)
    assert joins(star.build_star(sales).fact_with("store", "product", "customer")) > 0
