"""A sales star that is kept and extended month by month.

:class:`StoredStar` holds the dimensions and the fact of the flat sales export
below one folder.  A month's load adds the members it meets for the first time,
versions the customers who moved, and stores the month's facts under the keys
that members and versions keep for good.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_key
from ledgerline.functions.text import collapse_spaces, first_word, word_remainder
from ledgerline.operators.dimensional import date_dimension_of, extend_history, new_members
from ledgerline.operators.joins import version_join
from ledgerline.operators.loading import write_table
from ledgerline.plans.star import (
    CUSTOMER_CITY_HISTORY_SQL, FACT_COLUMNS, PRODUCT_KEY, STORE_KEY, UNKNOWN_PAYMENT, UNKNOWN_PAYMENT_KEY,
    customer_city_points, line_total,
)
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import VersionedTable, path_exists, read_table

MEMBERS = {
    "dim_store": ("store_key", STORE_KEY, []),
    "dim_product": ("product_key", PRODUCT_KEY, ["product_brand"]),
    "dim_payment": ("payment_key", ["payment_type"], []),
}
LATEST = "struct<order_ts: timestamp_ntz, order_id: bigint, value: string>"
CUSTOMERS = (f"customer_key bigint, customer_id bigint, version_no int, customer_city string, valid_from date, valid_to date, "
             f"is_current boolean, name {LATEST}, segment {LATEST}")


class StoredStar:
    """Tables of one star below ``root``; members are appended, customers change from state to state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.customer_states = VersionedTable(spark, f"{root}/dim_customer", CUSTOMERS)

    def members(self, name: str) -> DataFrame:
        """Store, product or payment members with the ``load_month`` that brought them."""
        key, natural, attrs = MEMBERS[name]
        schema = ", ".join([f"{key} bigint", *(f"{c} string" for c in natural + attrs), "load_month date"])
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def customers(self) -> DataFrame:
        """One row per version of a customer's city; name and segment are the latest known."""
        name = collapse_spaces("name.value")
        return self.customer_states.read().select(
            "customer_key", "customer_id", first_word(name).alias("first_name"), word_remainder(name).alias("last_name"),
            F.col("segment.value").alias("customer_segment"), "customer_city", "version_no", "valid_from", "valid_to", "is_current")

    def payments(self) -> DataFrame:
        unknown = self.spark.createDataFrame([(UNKNOWN_PAYMENT_KEY, UNKNOWN_PAYMENT)], "payment_key bigint, payment_type string")
        return self.members("dim_payment").select("payment_key", "payment_type").unionByName(unknown)

    def dates(self) -> DataFrame:
        """Every day from the first to the last fact."""
        days = self.facts().agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).where("lo IS NOT NULL")
        return date_dimension_of(days.selectExpr(
            "explode(sequence(to_date(cast(lo AS string), 'yyyyMMdd'), to_date(cast(hi AS string), 'yyyyMMdd'))) AS full_date"))

    def facts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/fact_sales")

    def load(self, lines: DataFrame, month: dt.date) -> None:
        """Add one month of export lines; a month that was loaded before leaves every table as it is."""
        for name, (key, natural, attrs) in MEMBERS.items():
            batch = lines.groupBy(*natural).agg(*[F.max(a).alias(a) for a in attrs]) if attrs else lines.select(*natural).distinct()
            new_members(self.members(name), batch.dropna(subset=natural), natural, key).write.mode("append").parquet(
                f"{self.root}/{name}/load_month={month}")
        known = lines.join(self._version_customers(lines), ["customer_id", "order_date"], "left")
        for name, (key, natural, _) in MEMBERS.items():
            known = known.join(self.members(name).select(key, *natural), natural, "left")
        facts = known.withColumns({"date_key": date_key("order_date"), "total_amount": line_total(),
                                   "payment_key": F.coalesce("payment_key", F.lit(UNKNOWN_PAYMENT_KEY)).cast("long")})
        facts.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/fact_sales/load_month={month}")

    def _version_customers(self, lines: DataFrame) -> DataFrame:
        """Store the customers' next state and return the version key of each customer and date in ``lines``."""
        stored = self.customer_states.read()
        points = customer_city_points(lines)
        versions = extend_history(stored, points, ["customer_id"], "order_date", "customer_city", "customer_key")

        def latest(column: str):
            value = F.struct("order_ts", "order_id", F.col(column).alias("value"))
            return F.max(F.when(F.col(column).isNotNull(), value))

        before = stored.groupBy("customer_id").agg(F.max("name").alias("old_name"), F.max("segment").alias("old_segment"))
        seen = lines.groupBy("customer_id").agg(latest("customer_name").alias("new_name"), latest("customer_segment").alias("new_segment"))
        described = versions.join(seen.join(before, "customer_id", "left"), "customer_id").withColumns({
            c: F.greatest(f"old_{c}", f"new_{c}") for c in ("name", "segment")})
        others = stored.join(seen.select("customer_id"), "customer_id", "left_anti")
        self.customer_states.replace(others.unionByName(described.select(*stored.columns)))
        found = version_join(points, self.customer_states.read(), ["customer_id"], "order_date", "valid_from", "valid_to")
        return found.select("customer_id", "order_date", "customer_key")

    def load_report(self) -> DataFrame:
        """What each month added: members, moves, facts and sales."""
        def first_seen(name: str, column: str) -> DataFrame:
            return self.members(name).groupBy("load_month").agg(F.count("*").alias(column))

        moves = self.customers().groupBy(F.trunc("valid_from", "month").alias("load_month")).agg(
            F.count_if(F.col("version_no") == 1).alias("new_customers"), F.count_if(F.col("version_no") > 1).alias("customer_changes"))
        months = self.facts().groupBy("load_month").agg(
            F.count("*").alias("fact_rows"), F.sum("total_amount").cast("decimal(18,2)").alias("total_sales"))
        counts = ["new_stores", "new_products", "new_customers", "customer_changes"]
        for part in (first_seen("dim_store", counts[0]), first_seen("dim_product", counts[1]), moves):
            months = months.join(part, "load_month", "left")
        return months.fillna(0, counts).select("load_month", *counts, "fact_rows", "total_sales")


def load_months(spark: SparkSession, sales: DataFrame, root: str) -> StoredStar:
    """Load an export into the star below ``root`` month by month, oldest first.

    The export is first split by month, so that each load reads only its own lines.
    Every task writes its share of a month to a file of its own, so several tasks read the month.
    """
    split = f"{new_work_dir(spark, 'sales_by_month')}/lines"
    write_table(sales.withColumn("load_month", F.trunc("order_date", "month")), split, ["load_month"])
    lines = spark.read.parquet(split)
    star = StoredStar(spark, root)
    for (month,) in lines.select("load_month").distinct().orderBy("load_month").collect():
        star.load(lines.where(F.col("load_month") == F.lit(month)).drop("load_month"), month)
    return star


def star_monthly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a stored star from the whole export, one month at a time, and report what each month added."""
    return load_months(spark, read_table(spark, source_dir, "sales_export"), new_work_dir(spark, "stored_star")).load_report()


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

MONTHLY_LOAD_SQL = f"""
WITH lines AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM sales_export),
stores AS (SELECT m, count(*) AS n FROM (SELECT min(m) AS m FROM lines GROUP BY store_name, store_city, store_region) GROUP BY m),
products AS (SELECT m, count(*) AS n FROM (SELECT min(m) AS m FROM lines GROUP BY product_category, product_name) GROUP BY m),
moves AS (SELECT CAST(date_trunc('month', valid_from) AS DATE) AS m, count(*) FILTER (WHERE version_no = 1) AS n,
                 count(*) FILTER (WHERE version_no > 1) AS changes FROM ({CUSTOMER_CITY_HISTORY_SQL}) GROUP BY 1)
SELECT l.m AS load_month, coalesce(any_value(s.n), 0) AS new_stores, coalesce(any_value(p.n), 0) AS new_products,
       coalesce(any_value(c.n), 0) AS new_customers, coalesce(any_value(c.changes), 0) AS customer_changes, count(*) AS fact_rows,
       CAST(sum(CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS total_sales
FROM lines l LEFT JOIN stores s ON s.m = l.m LEFT JOIN products p ON p.m = l.m LEFT JOIN moves c ON c.m = l.m
GROUP BY l.m
"""
