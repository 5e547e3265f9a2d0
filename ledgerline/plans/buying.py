"""How customers buy: whether they come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.reference_sql import half_up_sql
from ledgerline.plans.star import line_total
from ledgerline.sources.tables import read_table


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of these customers bought, and for how much.

    Every cohort has a row for each month up to the last of the sales.  Lines
    are summed per customer and month before anything is joined.
    """
    months = sales.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum(line_total()).alias("sales"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "customer_id").groupBy("cohort_month", since).agg(
        F.count("*").alias("active_customers"), F.sum("sales").alias("sales"))
    last = F.months_between(sales.agg(F.max(F.trunc("order_date", "month"))).scalar(), "cohort_month").cast("int")
    cohorts = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = cohorts.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
    bought = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", bought.alias("active_customers"),
        F.round((100 * bought).cast("decimal(20,0)") / F.col("cohort_size"), 1).cast("decimal(5,1)").alias("retention_pct"),
        F.coalesce("sales", F.lit(0)).cast("decimal(18,2)").alias("total_sales"))


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how many orders, and how many times more than by chance.

    A product counts once per order.  Orders of one product give no pair but
    count towards the chance.
    """
    items = sales.select("order_id", "product_name").distinct()
    orders = items.groupBy("product_name").agg(F.count("*").alias("orders"))
    pairs = items.select("order_id", F.col("product_name").alias("product_a")).join(
        items.select("order_id", F.col("product_name").alias("product_b")), "order_id").where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count("*").alias("order_count"))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_name").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    total = sales.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("order_count") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(read_table(spark, source_dir, "sales_export"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return bought_together(read_table(spark, source_dir, "sales_export"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m,
                  CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS t FROM sales_export),
f AS (SELECT customer_id, min(m) AS c FROM l GROUP BY customer_id),
g AS (SELECT c, count(*) AS n, unnest(generate_series(0, datediff('month', c, (SELECT max(m) FROM l)))) AS k FROM f GROUP BY c),
a AS (SELECT c, datediff('month', c, m) AS k, count(DISTINCT customer_id) AS n, sum(t) AS t FROM l JOIN f USING (customer_id) GROUP BY ALL)
SELECT g.c AS cohort_month, CAST(g.k AS INTEGER) AS months_since, g.n AS cohort_size, coalesce(a.n, 0) AS active_customers,
       {half_up_sql("(1000 * coalesce(a.n, 0))", "g.n", 1, "DECIMAL(5,1)")} AS retention_pct,
       CAST(coalesce(a.t, 0) AS DECIMAL(18,2)) AS total_sales
FROM g LEFT JOIN a ON a.c = g.c AND a.k = g.k
"""

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_name AS p FROM sales_export), n AS (SELECT p, count(*) AS n FROM i GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS order_count, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM sales_export) / (any_value(x.n) * any_value(y.n)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.p < b.p JOIN n x ON x.p = a.p JOIN n y ON y.p = b.p GROUP BY a.p, b.p
"""
