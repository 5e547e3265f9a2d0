"""Erase the personal data of users who left, and keep a receipt that names nobody."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalized
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table

ACTIVE_FROM = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


@dataclass
class Erasure:
    """The tables without the departed users' rows, and one receipt row per departed user."""

    profiles: DataFrame
    posts: DataFrame
    status: DataFrame
    receipt: DataFrame


def erase_departed(profiles: DataFrame, posts: DataFrame, status: DataFrame, active_from: dt.datetime = ACTIVE_FROM) -> Erasure:
    """Remove all rows of users without a profile load at or after ``active_from``.

    Posts go by user id, account status rows by e-mail (spaces trimmed, any
    case).  A status row whose e-mail an active user also has is shared and
    stays.  Rows without a user id or e-mail belong to nobody and stay.
    """
    users = profiles.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max("loaded_at").alias("last_seen_at"), F.count("*").alias("profile_rows"))
    departed = users.where(F.coalesce(F.col("last_seen_at") < F.lit(active_from).cast("timestamp"), F.lit(False)))
    owners = profiles.select("user_id", normalized("email").alias("email_key")).where("email_key IS NOT NULL").distinct().join(
        departed.select("user_id", F.lit(True).alias("left")), "user_id", "left")
    free = owners.groupBy("email_key").agg(F.bool_and(F.coalesce("left", F.lit(False))).alias("free")).where("free").select("email_key")
    keyed = status.withColumn("email_key", normalized("email"))
    gone = departed.select("user_id")
    removed_status = keyed.groupBy("email_key").agg(F.count("*").alias("status_rows")).join(free, "email_key").join(
        owners.where("left").select("user_id", "email_key"), "email_key").groupBy("user_id").agg(F.sum("status_rows").alias("status_rows"))
    removed_posts = posts.join(gone, "user_id", "left_semi").groupBy("user_id").agg(F.count("*").alias("post_rows"))
    receipt = departed.join(removed_posts, "user_id", "left").join(removed_status, "user_id", "left").select(
        "user_id", "last_seen_at", "profile_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("post_rows", "status_rows")])
    return Erasure(profiles.join(gone, "user_id", "left_anti").select(*profiles.columns),
                   posts.join(gone, "user_id", "left_anti").select(*posts.columns),
                   keyed.join(free, "email_key", "left_anti").select(*status.columns), receipt)


def erase_departed_users(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the three tables without the users who left, store the receipt and return it."""
    warehouse = warehouse or new_work_dir(spark, "erasure")
    names = ("user_profiles", "user_posts", "user_status")
    kept = erase_departed(*[read_table(spark, source_dir, name) for name in names])
    for name, df in zip(names, (kept.profiles, kept.posts, kept.status)):
        df.write.parquet(f"{warehouse}/{name}.parquet")
    kept.receipt.write.parquet(f"{warehouse}/receipt")
    return spark.read.parquet(f"{warehouse}/receipt")


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

ERASURE_RECEIPT_SQL = f"""
WITH u AS (SELECT user_id, max(loaded_at) AS last_seen_at, count(*) AS profile_rows FROM user_profiles GROUP BY user_id),
d AS (SELECT * FROM u WHERE last_seen_at < TIMESTAMPTZ '{ACTIVE_FROM.isoformat(" ")}'),
e AS (SELECT DISTINCT user_id, lower(trim(email)) AS k FROM user_profiles),
s AS (SELECT e.user_id, count(*) AS n FROM e JOIN user_status st ON lower(trim(st.email)) = e.k
      WHERE e.user_id IN (SELECT user_id FROM d)
        AND NOT EXISTS (SELECT 1 FROM e o WHERE o.k = e.k AND o.user_id NOT IN (SELECT user_id FROM d)) GROUP BY e.user_id)
SELECT d.user_id, d.last_seen_at, d.profile_rows,
       (SELECT count(*) FROM user_posts p WHERE p.user_id = d.user_id) AS post_rows, coalesce(s.n, 0) AS status_rows
FROM d LEFT JOIN s USING (user_id)
"""
