"""Named star tables: full refresh from CSV, and a column added between two loads."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import sales_tables
from ledgerline.sources.tables import add_table_column
from tests.compare import assert_same, duck

STAR_TABLES = ["dim_date", "dim_store", "dim_product", "dim_customer", "dim_payment", "fact_sales"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, root):
    folder = os.path.join(root, request.param)
    return folder, duck(folder)


def test_key_figures_and_a_second_refresh(spark, data):
    folder, con = data
    sizes = []
    for _ in range(2):
        report = sales_tables.sales_kpi_refresh(spark, folder, "kpi_test")
        assert_same(report, con, sales_tables.SALES_KPI_SQL)
        sizes.append([spark.table(f"kpi_test.{t}").count() for t in STAR_TABLES])
    assert sizes[0] == sizes[1] and sizes[0][-1] == con.sql("SELECT count(*) FROM sales_export").fetchall()[0][0]


def test_old_facts_show_the_default_time(spark, data):
    folder, con = data
    assert_same(sales_tables.sales_time_key_migration(spark, folder, "migration_test"), con, sales_tables.SALES_BY_HOUR_SQL)
    before = spark.table("migration_test.fact_sales").count()
    assert not add_table_column(spark, "migration_test.fact_sales", "time_key", "INT", "5")
    assert spark.table("migration_test.fact_sales").where("time_key = 5 AND date_key < 20240101").isEmpty()
    assert spark.table("migration_test.fact_sales").count() == before
