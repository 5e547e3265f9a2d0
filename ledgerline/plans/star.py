"""Star and snowflake schemas from the flat sales export, and their reports.

:func:`build_star` models ``sales_export`` (one row per product line of a
sale) as five dimensions with dense surrogate keys and a fact table.  The
reports join the fact back to the dimensions it needs.  Dimensions are measured
as they are numbered: small ones are broadcast, so the fact is not shuffled on
keys with few values; the rest are shuffled, and AQE splits a skewed customer
partition (one guest account holds a large share of the lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import date_key, day_name
from ledgerline.functions.numeric import mean_half_up
from ledgerline.functions.text import collapse_spaces, first_word, word_remainder
from ledgerline.operators.dimensional import (
    build_dimension, closed_history, date_dimension_of, time_dimension,
)
from ledgerline.operators.joins import broadcast_small
from ledgerline.operators.keys import dense_keys
from ledgerline.operators.loading import write_counted
from ledgerline.plans.reference_sql import cents_sql, half_up_sql
from ledgerline.session import new_work_dir
from ledgerline.sources.files import csv_load, csv_write
from ledgerline.sources.tables import read_table

UNKNOWN_PAYMENT_KEY = -1
UNKNOWN_PAYMENT = "Unknown"

FACT_COLUMNS = ["date_key", "store_key", "product_key", "customer_key", "payment_key", "order_id",
                "quantity", "unit_price", "total_amount"]
STORE_KEY = ["store_name", "store_city", "store_region"]
PRODUCT_KEY = ["product_category", "product_name"]

MONEY = T.DecimalType(12, 2)
SUM_MONEY = T.DecimalType(18, 2)


class Star:
    """A star over the flat export, built lazily: each dimension is numbered on first use.

    Every export line matches exactly one member of each dimension (members
    are taken from the same lines), so a report that reads one dimension
    needs only that dimension's keys on the fact.
    """

    DIMENSIONS = ("store", "product", "customer", "payment")

    def __init__(self, sales: DataFrame):
        self.sales = sales
        self._dims: dict[str, DataFrame] = {}

    def _dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            build = {"store": store_dimension, "product": product_dimension, "customer": customer_dimension,
                     "payment": payment_dimension, "date": sales_date_dimension}[name]
            self._dims[name] = build(self.sales)
        return self._dims[name]

    @property
    def dates(self) -> DataFrame:
        return self._dim("date")

    @property
    def stores(self) -> DataFrame:
        return self._dim("store")

    @property
    def products(self) -> DataFrame:
        return self._dim("product")

    @property
    def customers(self) -> DataFrame:
        return self._dim("customer")

    @property
    def payments(self) -> DataFrame:
        return self._dim("payment")

    def fact_with(self, *dims: str) -> DataFrame:
        """Fact rows carrying the surrogate keys of ``dims`` (plus date and time keys)."""
        lines = self.sales.select(
            date_key("order_date").alias("date_key"), (F.hour("order_ts") + 1).alias("time_key"),
            *STORE_KEY, *PRODUCT_KEY, "customer_id", "payment_type", "order_id", "quantity", "unit_price",
            line_total().alias("total_amount"))
        if "store" in dims:
            lines = lines.join(self.stores, STORE_KEY)
        if "product" in dims:
            lines = lines.join(self.products.select("product_key", *PRODUCT_KEY), PRODUCT_KEY)
        if "customer" in dims:
            lines = lines.join(self.customers.select("customer_key", "customer_id"), "customer_id")
        if "payment" in dims:
            known = self.payments.where(F.col("payment_key") != UNKNOWN_PAYMENT_KEY)
            lines = lines.join(known, "payment_type", "left").withColumn(
                "payment_key", F.coalesce("payment_key", F.lit(UNKNOWN_PAYMENT_KEY)).cast("long"))
        keys = [f"{d}_key" for d in self.DIMENSIONS if d in dims]
        return lines.select("date_key", "time_key", *keys, "order_id", "quantity", "unit_price", "total_amount")

    @property
    def fact(self) -> DataFrame:
        return self.fact_with(*self.DIMENSIONS).select(*FACT_COLUMNS, "time_key")

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dates, "dim_store": self.stores, "dim_product": self.products,
                "dim_customer": self.customers, "dim_payment": self.payments,
                "fact_sales": self.fact.select(*FACT_COLUMNS)}


def line_total(qty="quantity", price="unit_price"):
    """Line amount ``round(quantity * unit_price, 2)`` in decimals."""
    return F.round(F.col(qty) * F.col(price), 2).cast(MONEY)


def product_dimension(sales: DataFrame) -> DataFrame:
    """Products keyed by (category, name) as exact text; one brand per member."""
    dim = build_dimension(sales.select(*PRODUCT_KEY, F.col("product_brand").alias("brand")),
                          PRODUCT_KEY, "product_key", ["brand"])
    return dim.select("product_key", "product_category", "product_name", "brand")


def customer_dimension(sales: DataFrame) -> DataFrame:
    """Type-1 customers: attributes of the latest line (order_ts, then order_id).

    Among tied lines the greatest value wins; the segment is the latest
    non-null one.  Names are collapsed and split into the first word and the
    remainder.
    """
    def latest(c):
        return F.max_by(F.col(c), F.struct("order_ts", "order_id", c))

    seg = F.col("customer_segment")
    members = sales.groupBy("customer_id").agg(
        latest("customer_name").alias("_name"),
        latest("customer_city").alias("customer_city"),
        F.max_by(seg, F.when(seg.isNotNull(), F.struct("order_ts", "order_id", seg))).alias("customer_segment"),
    ).withColumn("_name", collapse_spaces("_name"))
    keyed = dense_keys(members, ["customer_id"], "customer_key")
    return keyed.select("customer_key", "customer_id", first_word("_name").alias("first_name"),
                        word_remainder("_name").alias("last_name"), "customer_segment", "customer_city")


def store_dimension(sales: DataFrame) -> DataFrame:
    return build_dimension(sales, STORE_KEY, "store_key")


def payment_dimension(sales: DataFrame) -> DataFrame:
    spark = sales.sparkSession
    known = build_dimension(sales.where(F.col("payment_type").isNotNull()), ["payment_type"], "payment_key")
    unknown = spark.createDataFrame([(UNKNOWN_PAYMENT_KEY, UNKNOWN_PAYMENT)], "payment_key bigint, payment_type string")
    return broadcast_small(known.unionByName(unknown))


def sales_date_dimension(sales: DataFrame) -> DataFrame:
    """Every day from the first to the last sale date, including days without sales."""
    bounds = sales.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return date_dimension_of(days)


def build_star(sales: DataFrame) -> Star:
    """Dimensions and fact of the export; repeated lines stay separate facts."""
    return Star(sales)


def snowflake_products(products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split category and brand out of the product dimension; product keys stay."""
    categories = build_dimension(products.select(F.col("product_category").alias("category")),
                                 ["category"], "category_key")
    brands = build_dimension(products.select("brand"), ["brand"], "brand_key")
    snow = (products.join(categories, products.product_category == categories.category)
            .join(brands, "brand")
            .select("product_key", "product_name", "category_key", "category", "brand_key", "brand"))
    return snow, categories, brands


# ---------------------------------------------------------------- reports

def sales_by_attributes(star: Star, attrs: list[str]) -> DataFrame:
    """Lines, quantity and sales by any dimension attributes (category, segment, weekday, ...)."""
    owners = {"product": ["product_category", "product_name", "brand"], "store": STORE_KEY,
              "customer": ["customer_segment", "customer_city", "first_name", "last_name"],
              "payment": ["payment_type"], "date": ["full_date", "year", "quarter", "month", "day_name", "is_weekend"]}
    needed = [d for d, cols in owners.items() if d != "date" and any(a in cols for a in attrs)]
    f = star.fact_with(*needed)
    for d in needed:
        dim = {"product": star.products, "store": star.stores, "customer": star.customers, "payment": star.payments}[d]
        f = f.join(dim.select(f"{d}_key", *[a for a in attrs if a in dim.columns]), f"{d}_key")
    if any(a in owners["date"] for a in attrs):
        f = f.join(star.dates.select("date_key", *[a for a in attrs if a in owners["date"]]), "date_key")
    return f.groupBy(*attrs).agg(F.count(F.lit(1)).alias("line_count"),
                                 F.sum("quantity").cast("long").alias("total_quantity"), _sum_money().alias("total_sales"))


def _sum_money(c="total_amount", t=SUM_MONEY):
    return F.sum(c).cast(t)


def category_sales(star: Star) -> DataFrame:
    f = star.fact_with("product").join(star.products.select("product_key", "product_category"), "product_key")
    return f.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("quantity").cast("long").alias("total_quantity"),
        _sum_money().alias("total_sales"), mean_half_up("total_amount", 2).cast(MONEY).alias("avg_sale"))


def daily_store_sales(star: Star) -> DataFrame:
    f = (star.fact_with("store").join(star.dates.select("date_key", "full_date"), "date_key")
         .join(star.stores.select("store_key", "store_name", "store_city"), "store_key"))
    return f.groupBy(F.col("full_date").alias("sales_date"), "store_name", "store_city").agg(
        F.count_distinct("order_id").alias("sale_count"), F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"), _sum_money().alias("total_sales"),
    ).select("sales_date", day_name("sales_date").alias("day_name"), "store_name", "store_city", "sale_count",
             "line_count", "total_quantity", "total_sales")


def product_revenue(star: Star) -> DataFrame:
    f = star.fact_with("product").groupBy("product_key").agg(_sum_money().alias("revenue"),
                                             F.sum("quantity").cast("long").alias("total_quantity"))
    return f.join(star.products, "product_key")


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, numbered 1..k (a top-k report)."""
    order = [F.col("revenue").desc(), F.col("product_name").asc(), F.col("product_category").asc()]
    top = product_revenue(star).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "product_name", "product_category", "brand", "total_quantity", "revenue")


def payment_mix(star: Star) -> DataFrame:
    f = star.fact_with("payment").join(star.payments, "payment_key")
    g = f.groupBy("payment_type").agg(F.count(F.lit(1)).alias("sale_count"), _sum_money().alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    return g.withColumn("share_pct", F.round(F.lit(100) * F.col("total_sales") / grand, 1).cast(T.DecimalType(5, 1)))


def segment_summary(star: Star) -> DataFrame:
    f = star.fact_with("customer").join(star.customers.select("customer_key", "customer_segment"), "customer_key")
    g = f.groupBy("customer_segment").agg(
        F.count_distinct("customer_key").alias("customers"), F.count(F.lit(1)).alias("sale_count"),
        _sum_money().alias("total_sales"), mean_half_up("total_amount", 2).cast(MONEY).alias("avg_sale"))
    return g.withColumn("sales_per_customer",
                        F.round(F.col("total_sales") / F.col("customers"), 2).cast(SUM_MONEY))


def segment_category_sales(star: Star) -> DataFrame:
    f = (star.fact_with("customer", "product").join(star.customers.select("customer_key", "customer_segment"), "customer_key")
         .join(star.products.select("product_key", "product_category"), "product_key"))
    return f.groupBy("customer_segment", "product_category").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("long").alias("total_quantity"),
        _sum_money().alias("total_sales"))


def time_of_day_sales(star: Star) -> DataFrame:
    """Sales per store and part of day, with each part's share of the store."""
    hours = F.broadcast(time_dimension(star.sales.sparkSession))  # 24 rows
    f = (star.fact_with("store").join(hours, "time_key")
         .join(star.stores.select("store_key", "store_name"), "store_key"))
    g = f.groupBy("store_name", "day_part").agg(
        F.count(F.lit(1)).alias("line_count"), _sum_money().alias("total_sales"),
        F.coalesce(F.sum(F.when(F.col("is_business_hours"), F.col("total_amount"))), F.lit(0)).cast(SUM_MONEY)
        .alias("business_hours_sales"))
    store_total = F.sum("total_sales").over(Window.partitionBy("store_name"))
    return g.withColumn("store_share_pct",
                        F.round(F.lit(100) * F.col("total_sales") / store_total, 1).cast(T.DecimalType(5, 1)))


def running_region_sales(star: Star) -> DataFrame:
    """Daily sales per region with the cumulative total; one window row per region and day."""
    f = (star.fact_with("store").join(star.dates.select("date_key", "full_date"), "date_key")
         .join(star.stores.select("store_key", "store_region"), "store_key"))
    daily = f.groupBy("store_region", F.col("full_date").alias("sales_date")).agg(_sum_money().alias("daily_sales"))
    w = Window.partitionBy("store_region").orderBy("sales_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_sales", F.sum("daily_sales").over(w).cast(T.DecimalType(20, 2)))


def product_revenue_rank(star: Star) -> DataFrame:
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc())
    return product_revenue(star).select("product_category", "product_name", "revenue",
                                        F.rank().over(w).cast("int").alias("category_rank"))


def sales_rollup(star: Star) -> DataFrame:
    """Category x region cells, category subtotals and a grand total, by grouping level."""
    f = (star.fact_with("product", "store").join(star.products.select("product_key", "product_category"), "product_key")
         .join(star.stores.select("store_key", "store_region"), "store_key"))
    g = f.rollup("product_category", "store_region").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"), F.sum("total_amount").cast(T.DecimalType(20, 2))
        .alias("total_sales"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("grouping_level"), "product_category", "store_region", "line_count",
                    "total_quantity", "total_sales")


# ---------------------------------------------------------------- history

def customer_city_points(sales: DataFrame) -> DataFrame:
    """One city per customer and order date: the greatest city text of that date."""
    return sales.groupBy("customer_id", "order_date").agg(F.max("customer_city").alias("customer_city"))


def customer_city_history(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closed-interval type-2 history of customer city and the date -> version map."""
    versions, date_map = closed_history(customer_city_points(sales), ["customer_id"], "order_date", "customer_city")
    return versions.select("customer_id", "version_no", "customer_city", "valid_from", "valid_to",
                           "is_current"), date_map


def sales_by_customer_version(sales: DataFrame) -> DataFrame:
    """Lines and sales per city version; versions without lines get 0.

    Lines are first summed per customer and date (map-side partial
    aggregation), then matched to versions by an equi-join on (customer,
    date) through the date map, so no fact row is paired with every
    version of its customer.
    """
    history, date_map = customer_city_history(sales)
    per_day = sales.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(line_total()).alias("_s"))
    per_version = (per_day.join(date_map, ["customer_id", "order_date"])
                   .groupBy("customer_id", "version_no").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    out = history.join(per_version, ["customer_id", "version_no"], "left")
    return out.select(
        "customer_id", "version_no", "customer_city",
        F.when(F.col("is_current"), "active").otherwise("historic").alias("status"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("_s", F.lit(0)).cast(SUM_MONEY).alias("total_sales"))


def sales_with_customer_version(sales: DataFrame) -> DataFrame:
    history, date_map = customer_city_history(sales)
    out = (sales.join(date_map, ["customer_id", "order_date"], "left")
           .join(history.select("customer_id", "version_no", F.col("customer_city").alias("version_city")),
                 ["customer_id", "version_no"], "left"))
    return out.select("order_id", "order_date", "customer_id", "customer_city", "product_name", "quantity",
                      "version_no", "version_city")


def customer_city_scd3(sales: DataFrame) -> DataFrame:
    """First city (type 0), current and previous city (type 3) per customer."""
    history, _ = customer_city_history(sales)
    closed = ~F.col("is_current")
    return history.groupBy("customer_id").agg(
        F.min_by("customer_city", "version_no").alias("first_city"),
        F.max_by("customer_city", "version_no").alias("current_city"),
        F.max_by(F.when(closed, F.col("customer_city")), F.when(closed, F.col("version_no"))).alias("previous_city"),
        (F.count(F.lit(1)) - 1).cast("int").alias("changes"))


# ---------------------------------------------------------------- normalised route

def normalize_export(sales: DataFrame) -> dict[str, DataFrame]:
    """Split the export into operational tables: category, product, customer,
    address, store, payment method, order header, order line and payment."""
    categories = build_dimension(sales.select(F.col("product_category").alias("category_name")),
                                 ["category_name"], "category_id")
    products = (build_dimension(sales.select(*PRODUCT_KEY, "product_brand"), PRODUCT_KEY, "product_id",
                                ["product_brand"])
                .join(sales.groupBy(*PRODUCT_KEY).agg(F.min("unit_price").alias("base_price")), PRODUCT_KEY)
                .join(categories, F.col("product_category") == F.col("category_name"))
                .select("product_id", "category_id", "product_name", F.col("product_brand").alias("brand"),
                        "base_price"))
    cust = customer_dimension(sales)
    addresses = build_dimension(sales.select("customer_id", F.col("customer_city").alias("city")),
                                ["customer_id", "city"], "address_id")
    customers = (cust.join(addresses, (cust.customer_id == addresses.customer_id)
                           & (cust.customer_city == addresses.city))
                 .select(cust.customer_id, "first_name", "last_name", F.col("customer_segment").alias("segment"),
                         F.col("address_id").alias("primary_address_id")))
    stores = build_dimension(sales, STORE_KEY, "store_id").select(
        "store_id", F.col("store_name").alias("name"), F.col("store_city").alias("city"),
        F.col("store_region").alias("region"))
    methods = build_dimension(sales.where(F.col("payment_type").isNotNull()).select(
        F.col("payment_type").alias("method_name")), ["method_name"], "payment_method_id")
    header_cols = ["order_id", "order_date", "order_ts", *STORE_KEY, "customer_id", "payment_type"]
    headers_raw = build_dimension(sales.select(*header_cols), header_cols, "header_id")
    headers = (headers_raw.join(stores, (headers_raw.store_name == stores.name) & (headers_raw.store_city == stores.city)
                                & (headers_raw.store_region == stores.region))
               .join(methods, headers_raw.payment_type == methods.method_name, "left")
               .select("header_id", "order_id", "order_date", "order_ts", "customer_id", "store_id",
                       "payment_method_id"))
    keyed = sales.join(headers_raw, [sales[c].eqNullSafe(headers_raw[c]) for c in header_cols])
    keyed = keyed.select(headers_raw["header_id"], *[sales[c] for c in PRODUCT_KEY], "quantity", "unit_price",
                         "total_amount")
    lines = (keyed.join(products.join(categories, "category_id").select(
                 "product_id", F.col("category_name").alias("product_category"), "product_name"), PRODUCT_KEY)
             .select("header_id", "product_id", "quantity", "unit_price", "total_amount"))
    payments = lines.groupBy("header_id").agg(F.sum("total_amount").alias("amount")).join(
        headers.select("header_id", "payment_method_id"), "header_id")
    return {"product_category": categories, "product": products, "customer": customers,
            "customer_address": addresses, "store": stores, "payment_method": methods,
            "sales_order_header": headers, "sales_order_detail": lines, "payment_transaction": payments}


def flat_from_normalized(t: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the export's modelling columns from the operational tables by a chain of joins."""
    line = t["sales_order_detail"]
    out = (line.join(t["sales_order_header"], "header_id")
           .join(t["customer"], "customer_id")
           .join(t["customer_address"].select("address_id", F.col("city").alias("customer_city")),
                 F.col("primary_address_id") == F.col("address_id"))
           .join(t["store"], "store_id")
           .join(t["product"].select("product_id", "category_id", "product_name", "brand"), "product_id")
           .join(t["product_category"], "category_id")
           .join(t["payment_method"], "payment_method_id", "left"))
    return out.select(
        "order_id", "order_date", "order_ts", F.col("name").alias("store_name"), F.col("city").alias("store_city"),
        F.col("region").alias("store_region"), "product_name", F.col("category_name").alias("product_category"),
        F.col("brand").alias("product_brand"), "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        F.col("segment").alias("customer_segment"), "customer_city",
        F.col("method_name").alias("payment_type"), "quantity", "unit_price", "total_amount")


# ---------------------------------------------------------------- queries of (spark, source_dir)

def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_export")


def _star(spark: SparkSession, source_dir: str) -> Star:
    return build_star(_sales(spark, source_dir))


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five dimensions and the fact, record their row counts, return the fact."""
    star = _star(spark, source_dir)
    work = new_work_dir(spark, "star")
    counts = [(name, write_counted(df, f"{work}/{name}")) for name, df in star.tables().items()]
    spark.createDataFrame(counts, "table_name string, row_count bigint").write.mode("overwrite").parquet(
        f"{work}/row_counts")
    return spark.read.parquet(f"{work}/fact_sales").select(*FACT_COLUMNS)


def date_dimension_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_date_dimension(_sales(spark, source_dir))


def product_dimension_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_dimension(_sales(spark, source_dir))


def customer_dimension_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_dimension(_sales(spark, source_dir))


def time_dimension_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hours of the day with their attributes; a sale whose hour has no row fails the job."""
    hours = time_dimension(spark)
    lost = _sales(spark, source_dir).select(F.hour("order_ts").alias("hour")).join(F.broadcast(hours), "hour", "left_anti")
    if not lost.isEmpty():
        raise ValueError("sales outside the time dimension")
    return hours.select("time_key", "hour", F.lit("00-59").alias("minute_block"), "day_part",
                        F.col("is_business_hours").alias("is_business_hour"))


def snowflake_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    snow, categories, brands = snowflake_products(product_dimension(_sales(spark, source_dir)))
    work = new_work_dir(spark, "snowflake")
    categories.write.mode("overwrite").parquet(f"{work}/dim_category")
    brands.write.mode("overwrite").parquet(f"{work}/dim_brand")
    return snow


def sales_by_category(spark, source_dir):
    return category_sales(_star(spark, source_dir))


def daily_store_sales_query(spark, source_dir):
    return daily_store_sales(_star(spark, source_dir))


def top_products_query(spark, source_dir):
    return top_products(_star(spark, source_dir))


def payment_mix_query(spark, source_dir):
    return payment_mix(_star(spark, source_dir))


def segment_summary_query(spark, source_dir):
    return segment_summary(_star(spark, source_dir))


def segment_category_sales_query(spark, source_dir):
    return segment_category_sales(_star(spark, source_dir))


def time_of_day_sales_query(spark, source_dir):
    return time_of_day_sales(_star(spark, source_dir))


def sales_running_total(spark, source_dir):
    return running_region_sales(_star(spark, source_dir))


def product_revenue_rank_query(spark, source_dir):
    return product_revenue_rank(_star(spark, source_dir))


def sales_rollup_query(spark, source_dir):
    return sales_rollup(_star(spark, source_dir))


def customer_city_history_query(spark, source_dir):
    return customer_city_history(_sales(spark, source_dir))[0]


def sales_by_customer_version_query(spark, source_dir):
    return sales_by_customer_version(_sales(spark, source_dir))


def sales_with_customer_version_query(spark, source_dir):
    return sales_with_customer_version(_sales(spark, source_dir))


def customer_city_scd3_query(spark, source_dir):
    return customer_city_scd3(_sales(spark, source_dir))


def normalize_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the operational tables and return their row counts."""
    tables = normalize_export(_sales(spark, source_dir))
    work = new_work_dir(spark, "oltp")
    counts = [(name, write_counted(df, f"{work}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def star_from_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star's fact built from the operational tables; equals :func:`star_schema_build`."""
    flat = flat_from_normalized(normalize_export(_sales(spark, source_dir)))
    return build_star(flat).fact.select(*FACT_COLUMNS)


def sales_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the sales lines as ``;``-separated Windows-1257 CSV and load them back typed, fail-fast."""
    sales = _sales(spark, source_dir)
    path = f"{new_work_dir(spark, 'csv_export')}/sales_export"
    csv_write(sales, path, sep=";", encoding="windows-1257")
    return csv_load(spark, path, sales.schema, sep=";", encoding="windows-1257")


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

# Export lines with the modelled line amount.
_LINES = "SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS t FROM sales_export"

# Customer dimension: latest line's attributes, latest non-null segment, split names.
CUSTOMER_DIMENSION_SQL = """
WITH latest AS (
  SELECT customer_id,
         arg_max(customer_name, (order_ts, order_id, customer_name)) AS name,
         arg_max(customer_city, (order_ts, order_id, customer_city)) AS customer_city,
         arg_max(customer_segment, (order_ts, order_id, customer_segment))
           FILTER (WHERE customer_segment IS NOT NULL) AS customer_segment
  FROM sales_export GROUP BY customer_id
), named AS (SELECT *, trim(regexp_replace(name, '\\s+', ' ', 'g')) AS cname FROM latest)
SELECT CAST(dense_rank() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
       split_part(cname, ' ', 1) AS first_name,
       CASE WHEN strpos(cname, ' ') > 0 THEN substr(cname, strpos(cname, ' ') + 1) END AS last_name,
       customer_segment, customer_city
FROM named
"""

PRODUCT_DIMENSION_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY product_category, product_name) AS BIGINT) AS product_key,
       product_category, product_name, max(product_brand) AS brand
FROM sales_export GROUP BY product_category, product_name
"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales_export),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b WHERE lo IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       CAST(dayofyear(full_date) AS INTEGER) AS day_of_year, CAST(week(full_date) AS INTEGER) AS iso_week,
       CAST(isodow(full_date) AS INTEGER) AS iso_weekday, strftime(full_date, '%A') AS day_name,
       strftime(full_date, '%B') AS month_name, isodow(full_date) >= 6 AS is_weekend
FROM d
"""

STAR_FACT_SQL = """
WITH stores AS (
  SELECT *, dense_rank() OVER (ORDER BY store_name, store_city, store_region) AS store_key
  FROM (SELECT DISTINCT store_name, store_city, store_region FROM sales_export)
), products AS (
  SELECT *, dense_rank() OVER (ORDER BY product_category, product_name) AS product_key
  FROM (SELECT DISTINCT product_category, product_name FROM sales_export)
), customers AS (
  SELECT customer_id, dense_rank() OVER (ORDER BY customer_id) AS customer_key
  FROM (SELECT DISTINCT customer_id FROM sales_export)
), payments AS (
  SELECT payment_type, dense_rank() OVER (ORDER BY payment_type) AS payment_key
  FROM (SELECT DISTINCT payment_type FROM sales_export WHERE payment_type IS NOT NULL)
)
SELECT CAST(strftime(s.order_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(st.store_key AS BIGINT) AS store_key,
       CAST(p.product_key AS BIGINT) AS product_key, CAST(c.customer_key AS BIGINT) AS customer_key,
       CAST(coalesce(pm.payment_key, -1) AS BIGINT) AS payment_key, s.order_id, s.quantity, s.unit_price,
       CAST(round(s.quantity * s.unit_price, 2) AS DECIMAL(12,2)) AS total_amount
FROM sales_export s
JOIN stores st USING (store_name, store_city, store_region)
JOIN products p USING (product_category, product_name)
JOIN customers c USING (customer_id)
LEFT JOIN payments pm USING (payment_type)
"""

SNOWFLAKE_PRODUCT_SQL = f"""
WITH p AS ({PRODUCT_DIMENSION_SQL})
SELECT product_key, product_name,
       CAST(dense_rank() OVER (ORDER BY product_category) AS BIGINT) AS category_key, product_category AS category,
       CAST(dense_rank() OVER (ORDER BY brand) AS BIGINT) AS brand_key, brand
FROM p
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT product_category, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(t) AS DECIMAL(18,2)) AS total_sales,
       {half_up_sql(cents_sql("sum(t)"), "count(*)", 2, "DECIMAL(12,2)")} AS avg_sale
FROM ({_LINES}) GROUP BY product_category
"""

DAILY_STORE_SALES_SQL = f"""
SELECT order_date AS sales_date, strftime(order_date, '%A') AS day_name, store_name, store_city,
       count(DISTINCT order_id) AS sale_count, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(t) AS DECIMAL(18,2)) AS total_sales
FROM ({_LINES}) GROUP BY order_date, store_name, store_city
"""

TOP_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT product_name, product_category, max(product_brand) AS brand, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(t) AS DECIMAL(18,2)) AS revenue
  FROM ({_LINES}) GROUP BY product_category, product_name
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name, product_category) AS INTEGER) AS position,
       product_name, product_category, brand, total_quantity, revenue
FROM r ORDER BY revenue DESC, product_name, product_category LIMIT 10
"""

PAYMENT_MIX_SQL = f"""
WITH g AS (
  SELECT coalesce(payment_type, 'Unknown') AS payment_type, count(*) AS sale_count,
         CAST(sum(t) AS DECIMAL(18,2)) AS total_sales
  FROM ({_LINES}) GROUP BY 1
)
SELECT payment_type, sale_count, total_sales,
       {half_up_sql("1000 * " + cents_sql("total_sales"), cents_sql("sum(total_sales) OVER ()"), 1, "DECIMAL(5,1)")}
         AS share_pct
FROM g
"""

SEGMENT_SUMMARY_SQL = f"""
WITH c AS ({CUSTOMER_DIMENSION_SQL}),
f AS (SELECT l.*, c.customer_segment AS seg FROM ({_LINES}) l JOIN c USING (customer_id)),
g AS (SELECT seg AS customer_segment, count(DISTINCT customer_id) AS customers, count(*) AS sale_count,
             CAST(sum(t) AS DECIMAL(18,2)) AS total_sales,
             {half_up_sql(cents_sql("sum(t)"), "count(*)", 2, "DECIMAL(12,2)")} AS avg_sale
      FROM f GROUP BY seg)
SELECT customer_segment, customers, sale_count, total_sales, avg_sale,
       {half_up_sql(cents_sql("total_sales"), "customers", 2, "DECIMAL(18,2)")} AS sales_per_customer
FROM g
"""

SEGMENT_CATEGORY_SALES_SQL = f"""
WITH c AS ({CUSTOMER_DIMENSION_SQL})
SELECT c.customer_segment, l.product_category, count(*) AS line_count, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.t) AS DECIMAL(18,2)) AS total_sales
FROM ({_LINES}) l JOIN c USING (customer_id) GROUP BY 1, 2
"""

TIME_OF_DAY_SALES_SQL = f"""
WITH l AS (
  SELECT *, hour(order_ts) AS h,
         CASE WHEN hour(order_ts) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(order_ts) BETWEEN 12 AND 13 THEN 'noon'
              WHEN hour(order_ts) BETWEEN 14 AND 17 THEN 'afternoon' WHEN hour(order_ts) BETWEEN 18 AND 22 THEN 'evening'
              ELSE 'night' END AS day_part
  FROM ({_LINES})
), g AS (
  SELECT store_name, day_part, count(*) AS line_count, CAST(sum(t) AS DECIMAL(18,2)) AS total_sales,
         CAST(coalesce(sum(t) FILTER (WHERE h BETWEEN 8 AND 17), 0) AS DECIMAL(18,2)) AS business_hours_sales
  FROM l GROUP BY store_name, day_part
)
SELECT store_name, day_part, line_count, total_sales, business_hours_sales,
       {half_up_sql("1000 * " + cents_sql("total_sales"), cents_sql("sum(total_sales) OVER (PARTITION BY store_name)"), 1,
                     "DECIMAL(5,1)")} AS store_share_pct
FROM g
"""

SALES_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT store_region, order_date AS sales_date, CAST(sum(t) AS DECIMAL(18,2)) AS daily_sales
           FROM ({_LINES}) GROUP BY 1, 2)
SELECT store_region, sales_date, daily_sales,
       CAST(sum(daily_sales) OVER (PARTITION BY store_region ORDER BY sales_date ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(20,2)) AS running_sales
FROM d
"""

PRODUCT_REVENUE_RANK_SQL = f"""
WITH r AS (SELECT product_category, product_name, CAST(sum(t) AS DECIMAL(18,2)) AS revenue
           FROM ({_LINES}) GROUP BY 1, 2)
SELECT product_category, product_name, revenue,
       CAST(rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS INTEGER) AS category_rank
FROM r
"""

SALES_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(product_category, store_region) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS grouping_level,
       product_category, store_region, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(t) AS DECIMAL(20,2)) AS total_sales
FROM ({_LINES}) GROUP BY ROLLUP (product_category, store_region)
"""

CUSTOMER_CITY_HISTORY_SQL = """
WITH pts AS (SELECT customer_id, order_date, max(customer_city) AS city FROM sales_export GROUP BY 1, 2),
f AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(city) OVER w IS NOT DISTINCT FROM city THEN 0 ELSE 1 END AS new
  FROM pts WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
v AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS version_no FROM f),
vs AS (SELECT customer_id, version_no, city, order_date AS valid_from FROM v WHERE new = 1)
SELECT customer_id, CAST(version_no AS INTEGER) AS version_no, city AS customer_city, valid_from,
       coalesce(CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM vs WINDOW w AS (PARTITION BY customer_id ORDER BY version_no)
"""

SALES_BY_CUSTOMER_VERSION_SQL = f"""
WITH h AS ({CUSTOMER_CITY_HISTORY_SQL})
SELECT h.customer_id, h.version_no, h.customer_city,
       CASE WHEN h.is_current THEN 'active' ELSE 'historic' END AS status,
       count(l.customer_id) AS line_count, CAST(coalesce(sum(l.t), 0) AS DECIMAL(18,2)) AS total_sales
FROM h LEFT JOIN ({_LINES}) l
  ON l.customer_id = h.customer_id AND l.order_date BETWEEN h.valid_from AND h.valid_to
GROUP BY h.customer_id, h.version_no, h.customer_city, h.is_current
"""

SALES_WITH_CUSTOMER_VERSION_SQL = f"""
WITH h AS ({CUSTOMER_CITY_HISTORY_SQL})
SELECT s.order_id, s.order_date, s.customer_id, s.customer_city, s.product_name, s.quantity, h.version_no,
       h.customer_city AS version_city
FROM sales_export s LEFT JOIN h ON s.customer_id = h.customer_id AND s.order_date BETWEEN h.valid_from AND h.valid_to
"""

CUSTOMER_CITY_SCD3_SQL = f"""
WITH h AS ({CUSTOMER_CITY_HISTORY_SQL})
SELECT customer_id, arg_min(customer_city, version_no) AS first_city, arg_max(customer_city, version_no) AS current_city,
       arg_max(customer_city, version_no) FILTER (WHERE NOT is_current) AS previous_city,
       CAST(count(*) - 1 AS INTEGER) AS changes
FROM h GROUP BY customer_id
"""

SALES_CSV_ROUNDTRIP_SQL = "SELECT * FROM sales_export"
