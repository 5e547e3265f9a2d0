"""Taxi trip jobs: medallion layers, daily metrics, windows, layouts and table versions.

``taxi_trips`` is the largest table.  Every job here is a scan plus
partially aggregated group-bys or windows over pre-aggregated rows; the one
row-level ordered window (:func:`fare_lag`) is range-partitioned so that a
busy day is spread over many tasks.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import whole_seconds
from ledgerline.operators.loading import delete_where, merge_rows, update_where, write_counted
from ledgerline.operators.windows import sequential_lag, top_n_per_group
from ledgerline.plans.reference_sql import half_up_sql
from ledgerline.session import new_work_dir
from ledgerline.sources.files import compact_files, partition_stats, write_partitioned
from ledgerline.sources.tables import read_table

TRIP_COLUMNS = ["trip_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "fare_amount",
                "total_amount", "payment_type", "pickup_zip", "dropoff_zip"]

# Unit factors: miles to kilometres, dollars to euros.
KM_PER_MILE = 1.60934
EUR_PER_USD = 0.92
FARE_FLOOR = 2.50
MAX_TRIP_MILES = 50
LONG_TRIP_MILES = 10

# English weekday names, Sunday first (numbered 1 to 7 like ``dayofweek``).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def pickup_date(col: str = "pickup_ts"):
    return F.to_date(col)


def _round(c, n: int):
    return F.round(c, n).cast("double")


def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "taxi_trips")


def year_filter(df: DataFrame, year: int, col: str = "pickup_ts") -> DataFrame:
    """Rows of one calendar year, as a range predicate the Parquet scan can push down."""
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return df.where((F.col(col) >= lo) & (F.col(col) < hi))


# ---------------------------------------------------------------- medallion

def bronze(trips: DataFrame, year: int) -> DataFrame:
    return year_filter(trips, year)


def silver(bronze_rows: DataFrame) -> DataFrame:
    """Valid trips, typed: positive fare and distance, drop-off after pickup."""
    valid = bronze_rows.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                              & (F.col("dropoff_ts") > F.col("pickup_ts")))
    pay = F.col("payment_type")
    minutes = (whole_seconds("dropoff_ts") - whole_seconds("pickup_ts")) / F.lit(60.0)
    return valid.select(
        "trip_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "fare_amount", "total_amount",
        F.when(pay.rlike("^[0-9]+$"), pay.try_cast("int")).alias("payment_type"),
        minutes.cast("double").alias("trip_minutes"))


def gold_daily(silver_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return silver_rows.groupBy(pickup_date().alias("pickup_date"), *extra).agg(
        F.count(F.lit(1)).alias("trip_count"),
        _round(F.sum("total_amount"), 2).alias("total_revenue"),
        _round(F.avg("total_amount"), 2).alias("avg_revenue_per_trip"),
        _round(F.avg("trip_minutes"), 1).alias("avg_trip_minutes"),
        _round(F.avg("trip_distance"), 2).alias("avg_trip_distance"))


def write_layers(spark: SparkSession, trips: DataFrame, year: int) -> tuple[str, DataFrame, DataFrame, dict]:
    """Write bronze and silver for one year; return their paths' folder, frames and row counts."""
    work = new_work_dir(spark, f"trips_{year}")
    nb = write_counted(bronze(trips, year), f"{work}/bronze")
    b = spark.read.parquet(f"{work}/bronze")
    ns = write_counted(silver(b), f"{work}/silver")
    s = spark.read.parquet(f"{work}/silver")
    return work, b, s, {"bronze_rows": nb, "silver_rows": ns, "rows_dropped": nb - ns}


# ---------------------------------------------------------------- summaries

def band_summary(trips: DataFrame) -> DataFrame:
    d = F.col("trip_distance")
    band = F.when(d < 2, "0-2 mi").when(d < 5, "2-5 mi").otherwise("5+ mi")
    meaningful = trips.where(F.col("pickup_zip").isNotNull() & (d > 0) & (F.col("fare_amount") > 0))
    return meaningful.groupBy("pickup_zip", band.alias("distance_band")).agg(
        F.count(F.lit(1)).alias("trip_count"), _round(F.avg("trip_distance"), 2).alias("avg_trip_distance"),
        _round(F.avg("fare_amount"), 2).alias("avg_fare_amount"))


def daily_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"), _round(F.avg("fare_amount"), 2).alias("avg_fare"),
        _round(F.sum("fare_amount"), 2).alias("total_fare"), _round(F.avg("trip_distance"), 2).alias("avg_distance"))


# The same daily summary in SQL, over a view named ``trips``.
DAILY_TRIP_SUMMARY_SPARK_SQL = """
SELECT to_date(pickup_ts) AS pickup_date,
       count(*) AS trip_count,
       CAST(round(avg(fare_amount), 2) AS DOUBLE) AS avg_fare,
       CAST(round(sum(fare_amount), 2) AS DOUBLE) AS total_fare,
       CAST(round(avg(trip_distance), 2) AS DOUBLE) AS avg_distance
FROM trips
GROUP BY to_date(pickup_ts)
"""


SMALL_LIST = 10_000  # dates that are sent to every task; longer lists are joined by shuffle


def holiday_comparison(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trips and mean fare on holidays against other days; ``holidays`` has ``holiday_date``."""
    days = holidays.select(F.col("holiday_date").alias("_d")).distinct().withColumn("_h", F.lit(True))
    if days.count() <= SMALL_LIST:
        days = F.broadcast(days)
    flagged = trips.join(days, pickup_date() == F.col("_d"), "left")
    return flagged.groupBy(F.coalesce("_h", F.lit(False)).alias("is_holiday")).agg(
        F.count(F.lit(1)).alias("trips"), _round(F.avg("fare_amount"), 2).alias("avg_fare"))


def weekday_enrichment(trips: DataFrame) -> DataFrame:
    """Weekday number (Sunday = 1) and name through a seven-row lookup."""
    spark = trips.sparkSession
    lookup = spark.createDataFrame(list(enumerate(WEEKDAYS, start=1)), "weekday_number int, weekday_name string")
    dated = trips.select("trip_id", pickup_date().alias("pickup_date"))
    return (dated.join(F.broadcast(lookup), F.dayofweek("pickup_date") == F.col("weekday_number"))
            .select("trip_id", "pickup_date", "weekday_number", "weekday_name"))


def top_fares(trips: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(trips.withColumn("pickup_date", pickup_date()), ["pickup_date"],
                             [F.col("fare_amount").desc(), F.col("pickup_ts").asc(), F.col("trip_id").asc()], n,
                             "fare_rank")
    return ranked.select("pickup_date", "fare_rank", "trip_id", "pickup_ts", "fare_amount")


def fare_lag(trips: DataFrame) -> DataFrame:
    rows = trips.select(pickup_date().alias("pickup_date"), "trip_id", "pickup_ts", "fare_amount")
    lagged = sequential_lag(rows, ["pickup_date"], ["pickup_ts", "trip_id"], "fare_amount", "prev_fare")
    return lagged.withColumn("fare_delta", F.col("fare_amount") - F.col("prev_fare"))


def first_last(trips: DataFrame) -> DataFrame:
    """First and last trip per day by pickup time, as partial aggregates."""
    key = F.struct("pickup_ts", "trip_id")
    g = trips.groupBy(pickup_date().alias("pickup_date")).agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("trip_count"))
    return g.select("pickup_date", F.col("_first.trip_id").alias("first_trip_id"),
                    F.col("_first.pickup_ts").alias("first_pickup_ts"), F.col("_last.trip_id").alias("last_trip_id"),
                    F.col("_last.pickup_ts").alias("last_pickup_ts"), "trip_count")


def zip_day_analytics(trips: DataFrame) -> DataFrame:
    """Windows over (zip, day) counts: at most one row per zip and day enters a window."""
    daily = (trips.where(F.col("pickup_zip").isNotNull())
             .groupBy("pickup_zip", pickup_date().alias("pickup_date")).agg(F.count(F.lit(1)).alias("trip_count")))
    by_date = Window.partitionBy("pickup_zip").orderBy("pickup_date")
    by_busy = Window.partitionBy("pickup_zip").orderBy(F.col("trip_count").desc())
    return daily.select(
        "pickup_zip", "pickup_date", "trip_count", F.dense_rank().over(by_busy).cast("int").alias("busy_rank"),
        F.lead("trip_count").over(by_date).alias("next_day_count"),
        F.avg("trip_count").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("running_avg"))


def metric_units(trips: DataFrame) -> DataFrame:
    conv = trips.select(pickup_date().alias("pickup_date"),
                        (F.col("trip_distance") * F.lit(KM_PER_MILE)).alias("distance_km"),
                        (F.col("fare_amount") * F.lit(EUR_PER_USD)).alias("fare_eur"))
    return conv.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("distance_km").alias("total_km"),
        F.sum("fare_eur").alias("total_fare_eur"), F.avg("distance_km").alias("avg_km"))


def fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per day (rank error about 1/accuracy)."""
    g = trips.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("pickup_date", "trip_count", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))


def distinct_zips(trips: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct pickup and drop-off zips per day.

    By default the count is exact and computed in two aggregations, the
    first one combined map-side, so only distinct (day, zip) pairs are
    shuffled; zip codes are few per day, so this costs no more than a
    sketch.  With ``rsd`` it uses HyperLogLog++ instead, for keys with very
    many values per group (small groups may then be off by a few values).
    """
    day = pickup_date().alias("pickup_date")
    if rsd is not None:
        return trips.groupBy(day).agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.approx_count_distinct("pickup_zip", rsd).alias("pickup_zips"),
            F.approx_count_distinct("dropoff_zip", rsd).alias("dropoff_zips"))
    counts = trips.groupBy(day).agg(F.count(F.lit(1)).alias("trip_count"))
    zips = (trips.select(pickup_date().alias("pickup_date"), F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("pickup_zip").alias("zip")),
        F.struct(F.lit(1).alias("side"), F.col("dropoff_zip").alias("zip")))).alias("z"))
        .where(F.col("z.zip").isNotNull()).select("pickup_date", "z.side", "z.zip").distinct()
        .groupBy("pickup_date").agg(F.count_if(F.col("side") == 0).alias("pickup_zips"),
                                    F.count_if(F.col("side") == 1).alias("dropoff_zips")))
    out = counts.join(zips, "pickup_date", "left")
    return out.select("pickup_date", "trip_count", F.coalesce("pickup_zips", F.lit(0)).alias("pickup_zips"),
                      F.coalesce("dropoff_zips", F.lit(0)).alias("dropoff_zips"))


def fare_floor(trips: DataFrame) -> DataFrame:
    return update_where(trips, F.col("fare_amount") < FARE_FLOOR, {"fare_amount": F.lit(FARE_FLOOR)})


def drop_long_trips(trips: DataFrame) -> DataFrame:
    return delete_where(trips, F.col("trip_distance") > MAX_TRIP_MILES)


def merge_fares(trips: DataFrame, batch: DataFrame) -> DataFrame:
    """Fare corrections: matching ids get the new fare, unknown ids are inserted."""
    return merge_rows(trips, batch.select("trip_id", "fare_amount"), "trip_id", ["fare_amount"])


def write_version(df: DataFrame, table_path: str, version: int) -> DataFrame:
    """Write one version of a table to its own folder; earlier versions stay readable."""
    path = f"{table_path}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_version(spark: SparkSession, table_path: str, version: int, base: DataFrame | None = None) -> DataFrame:
    """One version of a table; version 0 is the untouched ``base`` when one is given."""
    if version == 0 and base is not None:
        return base
    return spark.read.parquet(f"{table_path}/version={version}")


# ---------------------------------------------------------------- queries of (spark, source_dir)

def trip_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Band summary saved as a gold table and read back."""
    path = f"{new_work_dir(spark, 'gold')}/trip_band_summary"
    band_summary(_trips(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_trip_summary(spark, source_dir):
    return daily_summary(_trips(spark, source_dir))


def daily_trip_summary_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily summary written in Spark SQL; equals :func:`daily_trip_summary`."""
    _trips(spark, source_dir).createOrReplaceTempView("trips")
    return spark.sql(DAILY_TRIP_SUMMARY_SPARK_SQL)


def weekday_trip_enrichment(spark, source_dir):
    return weekday_enrichment(_trips(spark, source_dir))


def trips_silver(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    _, _, s, _ = write_layers(spark, _trips(spark, source_dir), year)
    return s


def trips_gold_daily(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    work, _, s, _ = write_layers(spark, _trips(spark, source_dir), year)
    gold_daily(s).write.mode("overwrite").parquet(f"{work}/gold_daily")
    return spark.read.parquet(f"{work}/gold_daily")


def trips_gold_by_distance_flag(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    work, _, s, _ = write_layers(spark, _trips(spark, source_dir), year)
    flagged = s.withColumn("is_airport_trip", F.col("trip_distance") > LONG_TRIP_MILES)
    flagged.write.mode("overwrite").parquet(f"{work}/silver_flagged")
    gold = gold_daily(spark.read.parquet(f"{work}/silver_flagged"), ("is_airport_trip",))
    gold.write.mode("overwrite").parquet(f"{work}/gold_by_flag")
    return spark.read.parquet(f"{work}/gold_by_flag")


def layer_row_reconciliation(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Rows lost from bronze to silver, and the gold total that must equal silver."""
    work, _, s, counts = write_layers(spark, _trips(spark, source_dir), year)
    gold_total = gold_daily(s).agg(F.sum("trip_count")).first()[0] or 0
    nb, nd = counts["bronze_rows"], counts["rows_dropped"]
    exact = F.lit(nd).cast("decimal(20,0)") * 100 / F.lit(nb).cast("decimal(20,0)") if nb else F.lit(0)
    pct = F.round(exact, 2).cast("decimal(5,2)")
    return spark.range(1).select(
        F.lit(nb).cast("long").alias("bronze_rows"), F.lit(counts["silver_rows"]).cast("long").alias("silver_rows"),
        F.lit(nd).cast("long").alias("rows_dropped"), F.lit(gold_total).cast("long").alias("gold_trip_total"),
        pct.alias("dropped_pct"))


def top_fares_per_day(spark, source_dir):
    return top_fares(_trips(spark, source_dir))


def trip_fare_lag(spark, source_dir):
    return fare_lag(_trips(spark, source_dir))


def first_last_trip_per_day(spark, source_dir):
    return first_last(_trips(spark, source_dir))


def trip_window_analytics(spark, source_dir):
    return zip_day_analytics(_trips(spark, source_dir))


def trips_metric_units(spark, source_dir):
    return metric_units(_trips(spark, source_dir))


def approx_daily_fare_quantiles(spark, source_dir):
    return fare_quantiles(_trips(spark, source_dir))


def approx_distinct_zips_per_day(spark, source_dir):
    return distinct_zips(_trips(spark, source_dir))


def _year_month_layout(spark: SparkSession, source_dir: str) -> str:
    path = f"{new_work_dir(spark, 'trips_by_month')}/trips"
    trips = _trips(spark, source_dir).withColumns({
        "pickup_year": F.year("pickup_ts").cast("int"), "pickup_month": F.month("pickup_ts").cast("int")})
    write_partitioned(trips, path, ["pickup_year", "pickup_month"])
    return path


def partitioned_trip_scan(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Write the year/month layout, then read one month; only its directory is listed and read."""
    path = _year_month_layout(spark, source_dir)
    df = spark.read.parquet(path).where((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    return df.select(*TRIP_COLUMNS, "pickup_year", "pickup_month")


def partition_file_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return partition_stats(spark, _year_month_layout(spark, source_dir), ["pickup_year", "pickup_month"])


def compact_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the many small files of the year/month layout into a few sorted files."""
    src = _year_month_layout(spark, source_dir)
    dst = f"{new_work_dir(spark, 'trips_compacted')}/trips"
    return compact_files(spark, src, dst, ["pickup_ts"], columns=TRIP_COLUMNS).select(*TRIP_COLUMNS)


def _record(spark: SparkSession, table: str, version: int, operation: str, rows: int) -> None:
    spark.createDataFrame([(version, operation, rows)], "version int, operation string, rows_affected long") \
        .write.mode("append").parquet(f"{table}_history")


def fare_floor_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare floor written as version 1 of the trip table (version 0 is the source); changed rows recorded."""
    trips = _trips(spark, source_dir)
    table = f"{new_work_dir(spark, 'trip_versions')}/trips"
    updated = write_version(fare_floor(trips), table, 1)
    _record(spark, table, 1, "fare_floor_update", trips.where(F.col("fare_amount") < FARE_FLOOR).count())
    return updated


def delete_long_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long trips deleted as version 1 (version 0 is the source); deleted rows recorded."""
    trips = _trips(spark, source_dir)
    table = f"{new_work_dir(spark, 'trip_versions')}/trips"
    kept = write_version(drop_long_trips(trips), table, 1)
    _record(spark, table, 1, "delete_long_trips", trips.where(F.col("trip_distance") > MAX_TRIP_MILES).count())
    return kept


def trip_versions(spark: SparkSession, trips: DataFrame, batch_of, table: str) -> None:
    """Versions 1..3 after the source (version 0): fare floor, long trips deleted, corrections merged.

    ``batch_of`` builds the correction batch from version 2's trips.
    """
    write_version(fare_floor(trips), table, 1)
    write_version(drop_long_trips(read_version(spark, table, 1)), table, 2)
    v2 = read_version(spark, table, 2)
    write_version(merge_fares(v2, batch_of(v2)), table, 3)


def as_of_version(spark: SparkSession, table: str, version: int, base: DataFrame | None = None) -> DataFrame:
    """Rows of one version with that version's row count on every row."""
    rows = read_version(spark, table, version, base)
    n = rows.count()
    return rows.select("trip_id", "pickup_ts", "fare_amount", "trip_distance", F.lit(n).cast("long").alias("version_rows"))




# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

TRIP_BAND_SUMMARY_SQL = """
SELECT pickup_zip,
       CASE WHEN trip_distance < 2 THEN '0-2 mi' WHEN trip_distance < 5 THEN '2-5 mi' ELSE '5+ mi' END AS distance_band,
       count(*) AS trip_count, round(avg(trip_distance), 2) AS avg_trip_distance, round(avg(fare_amount), 2) AS avg_fare_amount
FROM taxi_trips WHERE pickup_zip IS NOT NULL AND trip_distance > 0 AND fare_amount > 0
GROUP BY 1, 2
"""

DAILY_TRIP_SUMMARY_SQL = """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count, round(avg(fare_amount), 2) AS avg_fare,
       round(sum(fare_amount), 2) AS total_fare, round(avg(trip_distance), 2) AS avg_distance
FROM taxi_trips GROUP BY 1
"""

WEEKDAY_TRIP_ENRICHMENT_SQL = """
SELECT trip_id, CAST(pickup_ts AS DATE) AS pickup_date, CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS weekday_number,
       strftime(pickup_ts, '%A') AS weekday_name
FROM taxi_trips
"""

# Silver trips of 2024 (the default year).
TRIPS_SILVER_SQL = """
SELECT trip_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, fare_amount, total_amount,
       CASE WHEN regexp_full_match(payment_type, '[0-9]+') THEN TRY_CAST(payment_type AS INTEGER) END AS payment_type,
       (epoch(date_trunc('second', dropoff_ts)) - epoch(date_trunc('second', pickup_ts))) / 60.0 AS trip_minutes
FROM taxi_trips
WHERE pickup_ts >= TIMESTAMP '2024-01-01' AND pickup_ts < TIMESTAMP '2025-01-01'
  AND fare_amount > 0 AND trip_distance > 0 AND dropoff_ts > pickup_ts
"""

TRIPS_GOLD_DAILY_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count, round(sum(total_amount), 2) AS total_revenue,
       round(avg(total_amount), 2) AS avg_revenue_per_trip, round(avg(trip_minutes), 1) AS avg_trip_minutes,
       round(avg(trip_distance), 2) AS avg_trip_distance
FROM ({TRIPS_SILVER_SQL}) GROUP BY 1
"""

TRIPS_GOLD_BY_DISTANCE_FLAG_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, trip_distance > 10 AS is_airport_trip, count(*) AS trip_count,
       round(sum(total_amount), 2) AS total_revenue, round(avg(total_amount), 2) AS avg_revenue_per_trip,
       round(avg(trip_minutes), 1) AS avg_trip_minutes, round(avg(trip_distance), 2) AS avg_trip_distance
FROM ({TRIPS_SILVER_SQL}) GROUP BY 1, 2
"""

LAYER_ROW_RECONCILIATION_SQL = f"""
WITH b AS (SELECT count(*) AS n FROM taxi_trips WHERE pickup_ts >= TIMESTAMP '2024-01-01' AND pickup_ts < TIMESTAMP '2025-01-01'),
s AS (SELECT count(*) AS n FROM ({TRIPS_SILVER_SQL}))
SELECT b.n AS bronze_rows, s.n AS silver_rows, b.n - s.n AS rows_dropped, s.n AS gold_trip_total,
       CASE WHEN b.n = 0 THEN CAST(0 AS DECIMAL(5,2))
            ELSE {half_up_sql("CAST(10000 * (b.n - s.n) AS HUGEINT)", "b.n", 2, "DECIMAL(5,2)")} END AS dropped_pct
FROM b, s
"""

TOP_FARES_PER_DAY_SQL = """
SELECT * FROM (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date,
         CAST(row_number() OVER (PARTITION BY CAST(pickup_ts AS DATE) ORDER BY fare_amount DESC, pickup_ts, trip_id)
              AS INTEGER) AS fare_rank,
         trip_id, pickup_ts, fare_amount
  FROM taxi_trips) WHERE fare_rank <= 3
"""

TRIP_FARE_LAG_SQL = """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, trip_id, pickup_ts, fare_amount,
       lag(fare_amount) OVER w AS prev_fare, fare_amount - lag(fare_amount) OVER w AS fare_delta
FROM taxi_trips WINDOW w AS (PARTITION BY CAST(pickup_ts AS DATE) ORDER BY pickup_ts, trip_id)
"""

FIRST_LAST_TRIP_PER_DAY_SQL = """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, arg_min(trip_id, (pickup_ts, trip_id)) AS first_trip_id,
       min(pickup_ts) AS first_pickup_ts, arg_max(trip_id, (pickup_ts, trip_id)) AS last_trip_id,
       max(pickup_ts) AS last_pickup_ts, count(*) AS trip_count
FROM taxi_trips GROUP BY 1
"""

TRIP_WINDOW_ANALYTICS_SQL = """
WITH d AS (SELECT pickup_zip, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count
           FROM taxi_trips WHERE pickup_zip IS NOT NULL GROUP BY 1, 2)
SELECT pickup_zip, pickup_date, trip_count,
       CAST(dense_rank() OVER (PARTITION BY pickup_zip ORDER BY trip_count DESC) AS INTEGER) AS busy_rank,
       lead(trip_count) OVER (PARTITION BY pickup_zip ORDER BY pickup_date) AS next_day_count,
       avg(trip_count) OVER (PARTITION BY pickup_zip ORDER BY pickup_date ROWS UNBOUNDED PRECEDING) AS running_avg
FROM d
"""

TRIPS_METRIC_UNITS_SQL = """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count, sum(trip_distance * 1.60934) AS total_km,
       sum(fare_amount * 0.92) AS total_fare_eur, avg(trip_distance * 1.60934) AS avg_km
FROM taxi_trips GROUP BY 1
"""

# January 2024 (the default month) of the year/month layout.
PARTITIONED_TRIP_SCAN_SQL = """
SELECT *, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month
FROM taxi_trips WHERE year(pickup_ts) = 2024 AND month(pickup_ts) = 1
"""

COMPACT_TRIP_FILES_SQL = "SELECT * FROM taxi_trips"

FARE_FLOOR_UPDATE_SQL = """
SELECT * REPLACE (CASE WHEN fare_amount < 2.5 THEN 2.5 ELSE fare_amount END AS fare_amount) FROM taxi_trips
"""

DELETE_LONG_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE NOT coalesce(trip_distance > 50, false)"
