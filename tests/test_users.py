"""User integration: staging laws, address snapshot, marts, incremental summaries and data tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import users
from ledgerline.sources.tables import VersionedTable
from tests.compare import assert_same, duck

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def data(request, root):
    folder = os.path.join(root, request.param)
    return folder, duck(folder)


CASES = [
    (users.stage_users_query, users.STAGE_USERS_SQL),
    (users.stage_posts_query, users.STAGE_POSTS_SQL),
    (users.user_snapshot_history, users.SNAPSHOT_SQL),
    (users.users_as_of, users.USERS_AS_OF_SQL),
    (users.user_load_change_summary, users.USER_LOAD_CHANGE_SUMMARY_SQL),
    (users.user_profile_status, users.USER_PROFILE_STATUS_SQL),
    (users.email_key_overlap, users.EMAIL_KEY_OVERLAP_SQL),
    (users.profile_status_summary, users.PROFILE_STATUS_SUMMARY_SQL),
    (users.dim_users_query, users.DIM_USERS_SQL),
    (users.fct_posts_query, users.FCT_POSTS_SQL),
    (users.user_post_summary, users.USER_POST_SUMMARY_SQL),
    (users.user_post_summary_incremental, users.USER_POST_SUMMARY_SQL),
    (users.post_activity_daily, users.POST_ACTIVITY_DAILY_SQL),
    (users.user_activity_report, users.USER_ACTIVITY_REPORT_SQL),
    (users.orphan_posts_check, users.ORPHAN_POSTS_SQL),
    (users.invalid_email_check, users.INVALID_EMAIL_SQL),
    (users.user_model_tests_query, users.USER_MODEL_TESTS_SQL),
    (users.user_integration_run, users.USER_ACTIVITY_REPORT_SQL),
]


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data, fn, sql):
    folder, con = data
    assert_same(fn(spark, folder), con, sql)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _loads(profiles):
    return sorted(r[0] for r in profiles.select(F.date_trunc("day", "loaded_at").alias("d")).distinct().collect())


def test_staging_one_load_at_a_time_equals_all_at_once(spark, data):
    folder, _ = data
    p = spark.read.parquet(f"{folder}/user_profiles.parquet")
    staged = None
    for day in _loads(p):
        batch = p.where(F.date_trunc("day", "loaded_at") == F.lit(day))
        staged = users.stage_users(batch, staged).checkpoint()
    assert _same(staged, users.stage_users(p))
    assert _same(users.stage_users(p, staged), staged)


def test_snapshot_extended_load_by_load_equals_full_and_rerun_adds_nothing(spark, data):
    folder, _ = data
    p = spark.read.parquet(f"{folder}/user_profiles.parquet")
    history = None
    for day in _loads(p):
        history = users.extend_snapshot(history, p.where(F.date_trunc("day", "loaded_at") == F.lit(day))).checkpoint()
    full = users.extend_snapshot(None, p)
    assert _same(history, full)
    assert _same(users.extend_snapshot(full, p), full)
    assert full.groupBy("uuid").agg(F.count_if(F.col("valid_to") == F.lit(users.OPEN_END))
                                    .alias("n")).where("n != 1").isEmpty()


def test_posts_first_copy_wins_in_any_batch_order(spark, data):
    folder, _ = data
    posts = spark.read.parquet(f"{folder}/user_posts.parquet")
    cut = F.lit("2024-06-01").cast("timestamp")
    early, late = posts.where(F.col("loaded_at") < cut), posts.where(F.col("loaded_at") >= cut)
    assert _same(users.stage_posts(late, users.stage_posts(early)), users.stage_posts(posts))


def test_integration_run_in_batches_equals_one_run(spark, data, tmp_path):
    folder, _ = data
    edges = [None, dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc), None]
    batched = users.user_integration_run(spark, folder, warehouse=str(tmp_path / "a"),
                                         batches=list(zip(edges[:-1], edges[1:])))
    once = users.user_integration_run(spark, folder, warehouse=str(tmp_path / "b"))
    assert _same(batched, once)
    tests = VersionedTable(spark, str(tmp_path / "b" / "test_results"), "test_name string, failures bigint, status string").read()
    assert tests.count() == 7


def test_integration_run_continues_from_its_stored_tables(spark, data, tmp_path):
    folder, _ = data
    early, kept = str(tmp_path / "early"), str(tmp_path / "kept")
    for name in ("user_profiles", "user_posts"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(
            F.col("loaded_at") < F.lit("2024-03-01").cast("timestamp")).write.parquet(f"{early}/{name}.parquet")
    users.user_integration_run(spark, early, warehouse=kept)
    report = users.user_integration_run(spark, folder, warehouse=kept)
    assert _same(report, users.user_activity_report(spark, folder))
    log = VersionedTable(spark, f"{kept}/load_log", users.LOAD_LOG)
    assert log.version == 2 and log.read().count() == 6
    again = users.user_integration_run(spark, folder, warehouse=kept)
    assert again.inputFiles() == report.inputFiles()
    assert VersionedTable(spark, f"{kept}/load_log", users.LOAD_LOG).version == 2


def test_title_case_and_name_cleaning(spark):
    from ledgerline.functions.text import title_case
    df = spark.createDataFrame([("  anna-liisa ",), ("o'CONNELL",), ("õie",), (None,)], "n string")
    got = [r[0] for r in df.select(title_case(F.trim("n"))).collect()]
    assert got == ["Anna-Liisa", "O'Connell", "Õie", None]


def test_incremental_summary_counts_every_batch(spark):
    # Made-up users and posts: one user posts in two batches, one never posts.
    dim = spark.createDataFrame([("u1", 1, "A", "B"), ("u2", 2, "C", "D")],
                                "user_key string, user_id long, first_name string, last_name string")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    posts = spark.createDataFrame([(1, 1, 10, t1), (2, 1, 20, t2)],
                                  "post_id long, user_id long, body_length int, loaded_at timestamp")
    first = users.add_post_counts(None, posts.where(F.col("loaded_at") <= F.lit(t1)))
    final = users.summary_of_counts(dim, users.add_post_counts(first.checkpoint(), posts.where(F.col("loaded_at") > F.lit(t1))))
    assert _same(final, users.post_summary(dim, posts))
    got = {r["user_key"]: (r["total_posts"], r["avg_post_length"]) for r in final.collect()}
    assert got == {"u1": (2, 15.0), "u2": (0, None)}
