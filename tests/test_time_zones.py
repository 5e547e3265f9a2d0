"""Results must not depend on the session time zone: dates come from the data's own clock."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import shop, star, trips, users


def _snapshot(spark, folder):
    out = {}
    out["sales"] = sorted(tuple(r) for r in shop.daily_product_sales(spark, folder).drop("rebuilt_at").collect())
    out["versions"] = sorted(tuple(r) for r in shop.flatten_order_payloads(spark, folder)
                             .select("payload_id", "position", F.unix_micros("source_updated_at")).collect())
    out["activity"] = sorted(tuple(r) for r in users.post_activity_daily(spark, folder).collect())
    out["history"] = sorted(tuple(r) for r in users.user_snapshot_history(spark, folder)
                            .select("uuid", "version_no", F.unix_micros("valid_from"), F.unix_micros("valid_to")).collect())
    out["hours"] = sorted(tuple(r) for r in star.time_of_day_sales_query(spark, folder).collect())
    out["silver"] = sorted(tuple(r) for r in trips.trips_silver(spark, folder).select("trip_id", "trip_minutes").collect())
    return out


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_follow_the_session_zone(spark, root, zone):
    folder = os.path.join(root, "sf0.001")
    utc = _snapshot(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = _snapshot(spark, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key in utc:
        assert utc[key] == other[key], key
