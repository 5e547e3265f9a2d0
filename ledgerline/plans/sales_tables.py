"""The sales star as named catalog tables: full refresh with key figures, and a change of schema between loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dimensional import time_dimension
from ledgerline.plans.reference_sql import cents_sql, half_up_sql
from ledgerline.plans.star import FACT_COLUMNS, build_star
from ledgerline.session import new_work_dir
from ledgerline.sources.files import csv_infer_scan, csv_write
from ledgerline.sources.tables import add_table_column, read_table, save_table

KPI_SCHEMA = "sales_reporting"
MIGRATION_SCHEMA = "sales_migration"
TIME_KNOWN_FROM = dt.date(2024, 1, 1)
UNKNOWN_TIME_KEY = -1


def _create_schema(spark: SparkSession, schema: str) -> None:
    """A schema whose tables live below the shared work folder."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{new_work_dir(spark, schema)}'")


def scan_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sales CSV with types found from its values; money becomes exact and times of sale become wall time."""
    found = csv_infer_scan(spark, path)
    return found.withColumns({"unit_price": F.col("unit_price").cast("decimal(10,2)"),
                              "order_ts": F.col("order_ts").cast("timestamp_ntz")})


def refresh_star_tables(sales: DataFrame, schema: str) -> None:
    """Replace the five dimensions and the fact of ``schema`` in full.

    Every refresh writes new files and then renews the names, so readers of the
    old tables finish on the old files.
    """
    spark = sales.sparkSession
    _create_schema(spark, schema)
    folder = new_work_dir(spark, f"{schema}_tables")
    for name, df in build_star(sales).tables().items():
        save_table(df, schema, name, f"{folder}/{name}")


def monthly_sales_kpis(spark: SparkSession, schema: str) -> DataFrame:
    """Sales, orders and customers per calendar month with the change from the month before, from the named tables."""
    facts = spark.table(f"{schema}.fact_sales").join(spark.table(f"{schema}.dim_date").select("date_key", "full_date"), "date_key").join(
        spark.table(f"{schema}.dim_customer").select("customer_key", "customer_id"), "customer_key")
    months = facts.groupBy(F.trunc("full_date", "month").alias("sales_month")).agg(
        F.count_distinct("order_id").alias("sale_count"), F.count_distinct("customer_id").alias("customer_count"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_sales"))
    before = months.select(F.add_months("sales_month", 1).alias("sales_month"), F.col("total_sales").alias("before"))
    change = F.round(F.lit(100) * (F.col("total_sales") - F.col("before")) / F.when(F.col("before") != 0, F.col("before")), 1)
    return months.join(before, "sales_month", "left").select(
        "sales_month", "sale_count", "customer_count", "total_sales",
        F.round(F.col("total_sales") / F.col("sale_count"), 2).cast("decimal(18,2)").alias("avg_sale_value"),
        change.cast("decimal(12,1)").alias("sales_change_pct"))


def sales_kpi_refresh(spark: SparkSession, source_dir: str, schema: str = KPI_SCHEMA) -> DataFrame:
    """Export the sales as CSV, rebuild the named star tables from it, and report key figures per month."""
    path = f"{new_work_dir(spark, 'sales_csv')}/sales_export"
    csv_write(read_table(spark, source_dir, "sales_export"), path)
    refresh_star_tables(scan_sales_csv(spark, path), schema)
    return monthly_sales_kpis(spark, schema)


def migrate_sales_time_key(sales: DataFrame, schema: str, known_from: dt.date = TIME_KNOWN_FROM) -> str:
    """Load the fact in two steps with a new column in between; returns the table's name.

    Facts before ``known_from`` are stored without a time key.  The column is
    then added to the stored table, and later facts are appended with theirs.
    """
    spark = sales.sparkSession
    _create_schema(spark, schema)
    fact = build_star(sales).fact
    later = F.col("date_key") >= int(known_from.strftime("%Y%m%d"))
    save_table(fact.where(~later).select(*FACT_COLUMNS), schema, "fact_sales", f"{new_work_dir(spark, schema)}/fact_sales")
    add_table_column(spark, f"{schema}.fact_sales", "time_key", "INT", str(UNKNOWN_TIME_KEY))
    save_table(fact.where(later).select(*FACT_COLUMNS, "time_key"), schema, "fact_sales", mode="append")
    return f"{schema}.fact_sales"


def sales_by_hour(facts: DataFrame) -> DataFrame:
    """Facts and sales per time key with the hour's attributes; the unknown time has a row of its own."""
    hours = F.broadcast(time_dimension(facts.sparkSession))  # 24 rows
    totals = facts.groupBy("time_key").agg(F.count("*").alias("line_count"), F.sum("total_amount").cast("decimal(18,2)").alias("total_sales"))
    return totals.join(hours, "time_key", "left").select(
        "time_key", "hour", F.coalesce("day_part", F.lit("Unknown")).alias("day_part"),
        F.col("is_business_hours").alias("is_business_hour"), "line_count", "total_sales")


def sales_time_key_migration(spark: SparkSession, source_dir: str, schema: str = MIGRATION_SCHEMA) -> DataFrame:
    """Add a time key to the stored fact between two loads and report sales by hour over all facts."""
    return sales_by_hour(spark.table(migrate_sales_time_key(read_table(spark, source_dir, "sales_export"), schema)))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

SALES_KPI_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, count(DISTINCT order_id) AS sale_count,
         count(DISTINCT customer_id) AS customer_count,
         CAST(sum(CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS total_sales
  FROM sales_export GROUP BY 1)
SELECT m.*, {half_up_sql(cents_sql("m.total_sales"), "m.sale_count", 2, "DECIMAL(18,2)")} AS avg_sale_value,
       CASE WHEN p.total_sales <> 0 THEN {half_up_sql("(1000 * " + cents_sql("m.total_sales - p.total_sales") + ")",
                                                      cents_sql("p.total_sales"), 1, "DECIMAL(12,1)")} END AS sales_change_pct
FROM m LEFT JOIN m p ON p.sales_month = m.sales_month - INTERVAL 1 MONTH
"""

SALES_BY_HOUR_SQL = f"""
WITH f AS (
  SELECT CASE WHEN order_date < DATE '{TIME_KNOWN_FROM}' THEN NULL ELSE CAST(hour(order_ts) AS INTEGER) END AS h,
         CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS t FROM sales_export)
SELECT coalesce(h + 1, {UNKNOWN_TIME_KEY}) AS time_key, h AS hour,
       CASE WHEN h IS NULL THEN 'Unknown' WHEN h BETWEEN 6 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 13 THEN 'noon'
            WHEN h BETWEEN 14 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END AS day_part,
       h BETWEEN 8 AND 17 AS is_business_hour, count(*) AS line_count, CAST(sum(t) AS DECIMAL(18,2)) AS total_sales
FROM f GROUP BY h
"""
