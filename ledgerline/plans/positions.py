"""Positions of a tracked object with the weather there, asked from a second API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.bodies import is_complete_json
from ledgerline.operators.flatten import POSITION_SCHEMA
from ledgerline.operators.picks import latest_per_key
from ledgerline.sources.http import Fetcher, http_fetch

PLACE = ["latitude", "longitude"]
WEATHER = "struct<timezone: string, current: struct<temperature_2m: double, wind_speed_10m: double, weather_code: int>>"


def located(payloads: DataFrame) -> DataFrame:
    """One row per second with a readable position; a refined answer for the same second replaces the first."""
    body = F.from_json("body", POSITION_SCHEMA)
    rows = payloads.where((F.col("http_status") == 200) & is_complete_json(F.col("body"))).select("payload_id", "fetched_at", body.alias("b")).select(
        F.col("payload_id").alias("position_id"), F.timestamp_seconds("b.timestamp").alias("observed_at"),
        *[F.col(f"b.iss_position.{c}").try_cast("decimal(8,4)").alias(c) for c in PLACE], "fetched_at")
    return latest_per_key(rows.dropna(subset=["observed_at", *PLACE]), ["observed_at"], ["fetched_at", "position_id"]).drop("fetched_at")


def position_weather(positions: DataFrame, requests: DataFrame, fetch: Fetcher, **fetch_options) -> DataFrame:
    """Ask for the weather once per distinct place and join the readings back to all positions there.

    ``requests`` has one row per place with whatever ``fetch`` needs.  A place
    without an answer, or an answer without a reading, leaves nulls; the status
    and the number of attempts tell which.  Positions are never lost or doubled.
    """
    wanted = requests.join(positions.select(*PLACE).distinct(), PLACE, "left_semi")
    answers = http_fetch(wanted, fetch, keep=PLACE, **fetch_options).withColumn("w", F.from_json("body", WEATHER))
    readings = answers.select(
        *PLACE, F.col("status").alias("weather_status"), "attempts", F.col("w.timezone").alias("timezone"),
        F.col("w.current.temperature_2m").cast("decimal(5,1)").alias("temperature_c"),
        F.col("w.current.wind_speed_10m").cast("decimal(5,1)").alias("wind_speed_kmh"), F.col("w.current.weather_code").alias("weather_code"))
    return positions.join(readings, PLACE, "left")
