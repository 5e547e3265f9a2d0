"""Which response each daily build could use, and which days need a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.picks import latest_earlier
from ledgerline.sources.tables import read_table


def build_inputs(log: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per successful daily build with the newest response of its day fetched before it started.

    ``later_responses`` counts those that came afterwards; they call for a
    rebuild of the day unless a later build exists.
    """
    builds = log.where("step_name = 'build_analytics' AND status = 'success' AND logical_date IS NOT NULL").select(
        F.col("id").alias("build_id"), "run_id", "logical_date", "started_at")
    responses = payloads.where("http_status = 200").select(
        "payload_id", F.col("request_date").alias("logical_date"), "fetched_at").dropDuplicates(["payload_id"])
    traced = latest_earlier(builds, responses, ["logical_date"], "started_at", "fetched_at", ["payload_id"], "response")
    last = traced.groupBy("logical_date").agg(F.max(F.struct("started_at", "build_id")).alias("last"))
    return traced.join(last, "logical_date").select(
        "build_id", "run_id", "logical_date", "started_at", F.col("response.payload_id").alias("input_payload_id"),
        F.col("response.fetched_at").alias("input_fetched_at"), F.col("later_response").alias("later_responses"),
        ((F.col("later_response") > 0) & (F.col("last.build_id") == F.col("build_id"))).alias("needs_rebuild"))


def build_input_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_inputs(read_table(spark, source_dir, "run_log"), read_table(spark, source_dir, "order_payloads"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

BUILD_INPUTS_SQL = """
WITH b AS (SELECT id AS build_id, run_id, logical_date, started_at FROM run_log
           WHERE step_name = 'build_analytics' AND status = 'success' AND logical_date IS NOT NULL),
r AS (SELECT DISTINCT payload_id, request_date, fetched_at FROM order_payloads WHERE http_status = 200),
t AS (SELECT b.*, (SELECT payload_id FROM r WHERE request_date = logical_date AND fetched_at <= started_at
                   ORDER BY fetched_at DESC, payload_id DESC LIMIT 1) AS input_payload_id,
             (SELECT max(fetched_at) FROM r WHERE request_date = logical_date AND fetched_at <= started_at) AS input_fetched_at,
             (SELECT count(*) FROM r WHERE request_date = logical_date AND fetched_at > started_at) AS later_responses FROM b)
SELECT *, later_responses > 0 AND row_number() OVER (PARTITION BY logical_date ORDER BY started_at DESC, build_id DESC) = 1
       AS needs_rebuild FROM t
"""
