"""Data tests and quality reports over the raw and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import (
    column_profile, describe_columns, null_counts, outside_values, quarantine_split, range_violations,
    violation_counts, with_status,
)
from ledgerline.operators.loading import write_counted
from ledgerline.plans import shop, users
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table

RAW_TABLES = ["order_payloads", "shop_products", "shop_stores", "sales_export", "taxi_trips", "user_profiles",
              "user_status", "user_posts", "weather_daily", "country_payloads", "run_log"]

# Agreed schema of the user profile loads: column -> Spark type, and the columns that must be filled.
USER_PROFILE_CONTRACT = {
    "user_id": "bigint", "uuid": "string", "first_name": "string", "last_name": "string", "email": "string",
    "street": "string", "city": "string", "state": "string", "country": "string", "postcode": "string",
    "registered_at": "timestamp", "loaded_at": "timestamp",
}
USER_PROFILE_REQUIRED = ["city", "country", "email", "first_name", "last_name", "loaded_at", "registered_at",
                         "state", "street", "user_id"]

# Accepted codes: run log statuses, and taxi payment type codes 1 to 6.
RUN_STATUSES = ["success", "error", "skipped"]
PAYMENT_CODES = ["1", "2", "3", "4", "5", "6"]

TRIP_MEASURES = ["trip_distance", "fare_amount", "total_amount", "passenger_count"]


def trip_rules():
    """Row rules of a trip, in report order; NULL in a compared column is no violation."""
    return {
        "null_pickup_zip": F.col("pickup_zip").isNull(),
        "non_positive_distance": F.col("trip_distance") <= 0,
        "non_positive_fare": F.col("fare_amount") <= 0,
        "dropoff_not_after_pickup": F.col("dropoff_ts") <= F.col("pickup_ts"),
        "null_passenger_count": F.col("passenger_count").isNull(),
    }


def trip_quality(trips: DataFrame) -> DataFrame:
    """Violations per rule in one pass: trips are reduced per id (partially, map-side),
    which also yields the rows of repeated ids."""
    rules = trip_rules()
    per_id = trips.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    names = [*rules, "repeated_trip_id"]
    agg = per_id.agg(F.sum("_rows").alias("_total"), *[F.sum(n).alias(n) for n in rules],
                     F.sum(F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0)).alias("repeated_trip_id"))
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("violations"))
                      for n in names])
    out = agg.select(F.inline(pairs), F.coalesce("_total", F.lit(0)).cast("long").alias("total_rows"))
    return with_status(out.select("rule", "total_rows", "violations"), "violations")


def trip_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_columns(read_table(spark, source_dir, "taxi_trips"), TRIP_MEASURES)


def trip_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_quality(read_table(spark, source_dir, "taxi_trips"))


def quarantine_bad_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows to silver, broken rows to quarantine; the two counts add up to the input."""
    trips = read_table(spark, source_dir, "taxi_trips")
    work = new_work_dir(spark, "trip_quarantine")
    clean, bad = quarantine_split(trips, trip_rules())
    n_clean = write_counted(clean, f"{work}/silver")
    n_bad = write_counted(bad, f"{work}/quarantine")
    if n_clean + n_bad != trips.count():
        raise AssertionError("clean and quarantined rows do not add up to the input")
    quarantined = spark.read.parquet(f"{work}/quarantine")
    return quarantined.select("trip_id", "pickup_ts", "dropoff_ts", "trip_distance", "fare_amount", "pickup_zip",
                              "passenger_count", "broken_rules")


def column_profile_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(read_table(spark, source_dir, "user_profiles"), USER_PROFILE_CONTRACT, USER_PROFILE_REQUIRED)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the raw tables in one job (a union of one-row aggregates)."""
    parts = [read_table(spark, source_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_values_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return outside_values(read_table(spark, source_dir, "run_log"), "status", RUN_STATUSES, "run_log.status") \
        .unionByName(outside_values(read_table(spark, source_dir, "taxi_trips"), "payment_type", PAYMENT_CODES,
                                    "taxi_trips.payment_type"))


def range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    w = read_table(spark, source_dir, "weather_daily")
    t = read_table(spark, source_dir, "taxi_trips")
    p = read_table(spark, source_dir, "user_posts")
    return range_violations(w, {
        "weather_daily.temp_max_c": (F.col("temp_max_c"), -60, 60),
        "weather_daily.min_le_max": (F.col("temp_min_c") - F.col("temp_max_c"), -100, 0),
    }).unionByName(range_violations(t, {"taxi_trips.passenger_count": (F.col("passenger_count"), 1, 9)})) \
        .unionByName(range_violations(p, {"user_posts.title_length": (F.char_length("title"), 1, 200)}))


def not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    staged_orders = shop.stage_orders(shop.order_versions(shop.flatten_orders(
        read_table(spark, source_dir, "order_payloads"), distinct=False)))
    staged_users = users.stage_users(read_table(spark, source_dir, "user_profiles"))
    return null_counts(staged_orders, ["order_id", "order_date", "store_id", "product_id", "quantity"],
                       "stage_shop_orders") \
        .unionByName(null_counts(staged_users, ["uuid", "email"], "stage_users")) \
        .unionByName(null_counts(read_table(spark, source_dir, "user_posts"), ["post_id"], "user_posts"))


def rule_report(df: DataFrame, rules) -> DataFrame:
    """Row count and violations per named rule, each OK or WARNING."""
    return with_status(violation_counts(df, rules), "violations")


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

TRIP_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count({m}) AS n, avg({m}) AS mean, stddev_samp({m}) AS stddev, "
    f"CAST(min({m}) AS DOUBLE) AS min_value, CAST(max({m}) AS DOUBLE) AS max_value FROM taxi_trips"
    for m in TRIP_MEASURES)

_TRIP_RULES_SQL = {
    "null_pickup_zip": "pickup_zip IS NULL",
    "non_positive_distance": "trip_distance <= 0",
    "non_positive_fare": "fare_amount <= 0",
    "dropoff_not_after_pickup": "dropoff_ts <= pickup_ts",
    "null_passenger_count": "passenger_count IS NULL",
}

TRIP_QUALITY_REPORT_SQL = "WITH t AS (SELECT * FROM taxi_trips), n AS (SELECT count(*) AS total FROM t)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, n.total AS total_rows, (SELECT count(*) FROM t WHERE coalesce({cond}, false)) AS violations, "
        f"CASE WHEN (SELECT count(*) FROM t WHERE coalesce({cond}, false)) = 0 THEN 'OK' ELSE 'WARNING' END AS status FROM n"
        for name, cond in _TRIP_RULES_SQL.items()) + """
UNION ALL
SELECT 'repeated_trip_id', n.total, coalesce(r.v, 0), CASE WHEN coalesce(r.v, 0) = 0 THEN 'OK' ELSE 'WARNING' END
FROM n, (SELECT sum(c) AS v FROM (SELECT count(*) AS c FROM t GROUP BY trip_id HAVING count(*) > 1)) r
"""

QUARANTINE_BAD_TRIPS_SQL = """
SELECT * FROM (
  SELECT trip_id, pickup_ts, dropoff_ts, trip_distance, fare_amount, pickup_zip, passenger_count,
         list_filter([""" + ", ".join(f"CASE WHEN coalesce({c}, false) THEN '{n}' END" for n, c in _TRIP_RULES_SQL.items()) + \
    """], lambda x: x IS NOT NULL) AS broken_rules
  FROM taxi_trips) WHERE len(broken_rules) > 0
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

ACCEPTED_VALUES_SQL = """
SELECT 'run_log.status' AS rule, status AS value, count(*) AS occurrences FROM run_log
WHERE status IS NOT NULL AND status NOT IN ('success', 'error', 'skipped') GROUP BY status
UNION ALL
SELECT 'taxi_trips.payment_type', payment_type, count(*) FROM taxi_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN ('1', '2', '3', '4', '5', '6') GROUP BY payment_type
"""

RANGE_CHECK_SQL = """
SELECT 'weather_daily.temp_max_c' AS rule, count(*) FILTER (WHERE NOT (temp_max_c BETWEEN -60 AND 60)) AS violations FROM weather_daily
UNION ALL
SELECT 'weather_daily.min_le_max', count(*) FILTER (WHERE NOT (temp_min_c - temp_max_c BETWEEN -100 AND 0)) FROM weather_daily
UNION ALL
SELECT 'taxi_trips.passenger_count', count(*) FILTER (WHERE NOT (passenger_count BETWEEN 1 AND 9)) FROM taxi_trips
UNION ALL
SELECT 'user_posts.title_length', count(*) FILTER (WHERE NOT (length(title) BETWEEN 1 AND 200)) FROM user_posts
"""

NOT_NULL_CHECK_SQL = f"""
WITH s AS ({shop.STAGED_ORDERS_SQL}),
u AS (SELECT DISTINCT ON (uuid) * FROM user_profiles WHERE uuid IS NOT NULL ORDER BY uuid, loaded_at DESC)
SELECT 'stage_shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM s
UNION ALL SELECT 'stage_shop_orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM s
UNION ALL SELECT 'stage_shop_orders', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM s
UNION ALL SELECT 'stage_shop_orders', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM s
UNION ALL SELECT 'stage_shop_orders', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM s
UNION ALL SELECT 'stage_users', 'uuid', count(*) FILTER (WHERE uuid IS NULL) FROM u
UNION ALL SELECT 'stage_users', 'email', count(*) FILTER (WHERE email IS NULL) FROM u
UNION ALL SELECT 'user_posts', 'post_id', count(*) FILTER (WHERE post_id IS NULL) FROM user_posts
"""
