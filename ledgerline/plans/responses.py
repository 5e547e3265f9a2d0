"""Unreadable API responses: nothing that a load cannot parse is lost without a trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.bodies import NEEDED, unreadable_reason
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table


def unreadable_responses(payloads: DataFrame, source: str) -> DataFrame:
    """Successful responses of one source that its load cannot read, one row each, with their body and the reason."""
    key = payloads.columns[0]
    return payloads.where("http_status = 200").select(
        F.lit(source).alias("source_table"), F.col(key).cast("string").alias("response_key"), "fetched_at",
        unreadable_reason(F.col("body"), source).alias("reason"), "body").where(
        "reason is not null").dropDuplicates(["response_key"])


def response_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """List unreadable responses of all sources; their bodies and the count per source are kept as tables."""
    warehouse = warehouse or new_work_dir(spark, "response_quarantine")
    first, *others = [unreadable_responses(read_table(spark, source_dir, s), s) for s in NEEDED]
    for other in others:
        first = first.unionByName(other)
    first.write.parquet(f"{warehouse}/quarantine")
    held = spark.read.schema(first.schema).parquet(f"{warehouse}/quarantine")
    held.groupBy("source_table", "reason").count().write.parquet(f"{warehouse}/counts")
    return held.drop("body")
