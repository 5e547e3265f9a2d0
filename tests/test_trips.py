"""Taxi trip jobs: layers, daily metrics, windows, layouts, table versions and quality rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import checks, trips
from tests.compare import assert_same, duck

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def data(request, root):
    folder = os.path.join(root, request.param)
    return folder, duck(folder)


CASES = [
    (trips.trip_band_summary, trips.TRIP_BAND_SUMMARY_SQL),
    (trips.daily_trip_summary, trips.DAILY_TRIP_SUMMARY_SQL),
    (trips.daily_trip_summary_sql, trips.DAILY_TRIP_SUMMARY_SQL),
    (trips.weekday_trip_enrichment, trips.WEEKDAY_TRIP_ENRICHMENT_SQL),
    (trips.trips_silver, trips.TRIPS_SILVER_SQL),
    (trips.trips_gold_daily, trips.TRIPS_GOLD_DAILY_SQL),
    (trips.trips_gold_by_distance_flag, trips.TRIPS_GOLD_BY_DISTANCE_FLAG_SQL),
    (trips.layer_row_reconciliation, trips.LAYER_ROW_RECONCILIATION_SQL),
    (trips.top_fares_per_day, trips.TOP_FARES_PER_DAY_SQL),
    (trips.trip_fare_lag, trips.TRIP_FARE_LAG_SQL),
    (trips.first_last_trip_per_day, trips.FIRST_LAST_TRIP_PER_DAY_SQL),
    (trips.trip_window_analytics, trips.TRIP_WINDOW_ANALYTICS_SQL),
    (trips.trips_metric_units, trips.TRIPS_METRIC_UNITS_SQL),
    (trips.partitioned_trip_scan, trips.PARTITIONED_TRIP_SCAN_SQL),
    (trips.compact_trip_files, trips.COMPACT_TRIP_FILES_SQL),
    (trips.fare_floor_update, trips.FARE_FLOOR_UPDATE_SQL),
    (trips.delete_long_trips, trips.DELETE_LONG_TRIPS_SQL),
    (checks.trip_describe, checks.TRIP_DESCRIBE_SQL),
    (checks.trip_quality_report, checks.TRIP_QUALITY_REPORT_SQL),
    (checks.quarantine_bad_trips, checks.QUARANTINE_BAD_TRIPS_SQL),
    (checks.table_row_counts, checks.TABLE_ROW_COUNTS_SQL),
    (checks.accepted_values_check, checks.ACCEPTED_VALUES_SQL),
    (checks.range_check, checks.RANGE_CHECK_SQL),
    (checks.not_null_check, checks.NOT_NULL_CHECK_SQL),
]


# Means rounded to 1 or 2 places may be one unit apart exactly at a rounding boundary.
ROUNDED = {trips.trip_band_summary, trips.daily_trip_summary, trips.daily_trip_summary_sql, trips.trips_gold_daily,
           trips.trips_gold_by_distance_flag}


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data, fn, sql):
    folder, con = data
    assert_same(fn(spark, folder), con, sql, abs_tol=0.1000001 if fn in ROUNDED else 1e-9)


def test_distributed_lag_handles_a_hot_group(spark):
    from ledgerline.operators.windows import sequential_lag
    # One group holds most rows and spans many range partitions.
    rows = spark.range(0, 5000).select((F.col("id") % 7 == 0).cast("int").alias("g"), F.col("id").alias("o"),
                                       (F.col("id") * 3).alias("v"))
    got = sequential_lag(rows.repartition(16), ["g"], ["o"], "v", "prev").collect()
    by_group = {}
    for r in sorted(got, key=lambda r: (r["g"], r["o"])):
        expect = by_group.get(r["g"])
        assert r["prev"] == expect
        by_group[r["g"]] = r["v"]


def test_top_fares_plan_limits_before_the_shuffle(spark, data):
    folder, _ = data
    plan = trips.top_fares_per_day(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_approximate_quantiles_within_rank_error(spark, data):
    folder, _ = data
    q = {r["pickup_date"]: r for r in trips.approx_daily_fare_quantiles(spark, folder).collect()}
    fares = {}
    for r in spark.read.parquet(f"{folder}/taxi_trips.parquet").select(F.to_date("pickup_ts").alias("d"), "fare_amount").collect():
        fares.setdefault(r["d"], []).append(r["fare_amount"])
    for d, values in fares.items():
        values.sort()
        n = len(values)
        assert q[d]["trip_count"] == n
        for col, p in (("fare_p50", 0.5), ("fare_p90", 0.9)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q[d][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_zips_within_five_percent(spark, data):
    folder, con = data
    got = {r["pickup_date"]: r for r in trips.approx_distinct_zips_per_day(spark, folder).collect()}
    exact = con.sql("SELECT CAST(pickup_ts AS DATE), count(*), count(DISTINCT pickup_zip), count(DISTINCT dropoff_zip) "
                    "FROM taxi_trips GROUP BY 1").fetchall()
    for d, n, p, q in exact:
        assert got[d]["trip_count"] == n
        for est, true in ((got[d]["pickup_zips"], p), (got[d]["dropoff_zips"], q)):
            assert est == true if true == 0 else abs(est - true) <= 0.05 * true


def test_partition_scan_reads_only_its_month(spark, data):
    folder, _ = data
    df = trips.partitioned_trip_scan(spark, folder, 2024, 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_year" in plan
    months = spark.read.parquet(f"{folder}/taxi_trips.parquet").select(
        F.year("pickup_ts").alias("y"), F.month("pickup_ts").alias("m")).distinct().collect()
    total = sum(trips.partitioned_trip_scan(spark, folder, r["y"], r["m"]).count() for r in months[:3])
    assert total == sum(spark.read.parquet(f"{folder}/taxi_trips.parquet").where(
        (F.year("pickup_ts") == r["y"]) & (F.month("pickup_ts") == r["m"])).count() for r in months[:3])


def test_partition_stats_count_rows_and_files(spark, data):
    folder, _ = data
    stats = trips.partition_file_stats(spark, folder)
    assert stats.where("file_count < 1 OR total_bytes <= 0").isEmpty()
    assert stats.agg(F.sum("row_count")).first()[0] == spark.read.parquet(f"{folder}/taxi_trips.parquet").count()


def test_silver_payment_codes_and_minutes(spark):
    rows = [(1, dt.datetime(2024, 5, 1, 10, 0, 0, 900000), dt.datetime(2024, 5, 1, 10, 1, 0, 100000), 1, 1.0, 5.0, 6.0, "CSH"),
            (2, dt.datetime(2024, 5, 1, 10, 0, 0), dt.datetime(2024, 5, 1, 10, 30, 0), 1, 2.0, 9.0, 10.0, "2"),
            (3, dt.datetime(2024, 5, 1, 10, 0, 0), dt.datetime(2024, 5, 1, 9, 0, 0), 1, 2.0, 9.0, 10.0, "1")]
    df = spark.createDataFrame(rows, "trip_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, "
                                     "trip_distance double, fare_amount double, total_amount double, payment_type string")
    got = {r["trip_id"]: r for r in trips.silver(trips.bronze(df, 2024)).collect()}
    assert set(got) == {1, 2}
    assert got[1]["payment_type"] is None and got[2]["payment_type"] == 2
    assert got[1]["trip_minutes"] == 1.0 and got[2]["trip_minutes"] == 30.0
