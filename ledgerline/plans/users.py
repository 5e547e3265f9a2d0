"""User integration: profile loads and post batches to staged tables, an
address snapshot, user and post marts, and their data tests.

Staging is order-independent: upserts and insert-if-absent picks use a total
order over target and batch together, so loading the batches one at a time,
all at once or again gives the same tables.  The snapshot is extended from
its open versions, so a rerun over the same loads adds no versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import utc_date
from ledgerline.functions.text import normalized, title_case
from ledgerline.operators.joins import key_overlap
from ledgerline.operators.loading import change_summary, insert_if_absent, upsert, write_counted
from ledgerline.operators.picks import latest_per_key
from ledgerline.plans.reference_sql import title_case_sql
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import VersionedTable, read_table

USER_COLUMNS = ["uuid", "user_id", "first_name", "last_name", "email", "street", "city", "state", "country",
                "postcode", "registered_at", "loaded_at"]
ADDRESS = ["city", "street", "state", "country"]
SNAPSHOT_COLUMNS = ["uuid", "version_no", "first_name", "last_name", "email", "street", "city", "state", "country",
                    "registered_at", "valid_from", "valid_to"]
OPEN_END = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
POST_COLUMNS = ["post_id", "user_id", "title", "body", "loaded_at"]


def _open_end():
    """The validity end of an open version, 9999-12-31 00:00 UTC, whatever the session zone."""
    return F.lit(OPEN_END).cast("timestamp")


# ---------------------------------------------------------------- staging

def stage_users(profiles: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Type-1 upsert by uuid: the latest load wins, NULLs included; NULL uuids are left out."""
    batch = profiles.where(F.col("uuid").isNotNull()).select(*USER_COLUMNS)
    return upsert(staged, batch, ["uuid"], ["loaded_at"])


def stage_posts(posts: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Insert if absent by post id: the earliest landed copy wins (smallest body on ties)."""
    batch = posts.where(F.col("post_id").isNotNull()).select(*POST_COLUMNS)
    return insert_if_absent(staged, batch, ["post_id"], ["loaded_at", "body"])


def extend_snapshot(history: DataFrame | None, profiles: DataFrame) -> DataFrame:
    """Type-2 snapshot on address changes with half-open validity timestamps.

    A version opens on a user's first load and whenever city, street, state
    or country differs from the open version (NULLs equal).  With a stored
    ``history``, only loads after each user's latest version start are
    examined, seeded with the open version, so reruns add nothing.
    """
    rows = latest_per_key(profiles.where(F.col("uuid").isNotNull()).select(*USER_COLUMNS), ["uuid", "loaded_at"], [])
    rows = rows.select("uuid", "first_name", "last_name", "email", *ADDRESS, "registered_at", "loaded_at",
                       F.lit(None).cast("int").alias("_seed"))
    closed = None
    if history is not None:
        starts = history.groupBy("uuid").agg(F.max("valid_from").alias("_start"))
        rows = rows.join(starts, "uuid", "left").where(F.col("_start").isNull() | (F.col("loaded_at") > F.col("_start"))).drop("_start")
        open_rows = history.where(F.col("valid_to") == _open_end())
        seeds = open_rows.select("uuid", "first_name", "last_name", "email", *ADDRESS, "registered_at",
                                 F.col("valid_from").alias("loaded_at"), F.col("version_no").alias("_seed"))
        rows = seeds.unionByName(rows)
        closed = history.where(F.col("valid_to") != _open_end()).select(*SNAPSHOT_COLUMNS)
    w = Window.partitionBy("uuid").orderBy("loaded_at")
    same = F.lit(True)
    for c in ADDRESS:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    flagged = rows.withColumn("_new", F.when(F.row_number().over(w) == 1, True).otherwise(~same))
    base = F.coalesce(F.first("_seed", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1))
    versions = flagged.where("_new").withColumn("_base", base)
    wv = Window.partitionBy("uuid").orderBy("loaded_at")
    versions = versions.withColumns({
        "version_no": (F.col("_base") + F.row_number().over(wv) - 1).cast("int"),
        "valid_from": F.col("loaded_at"),
        "valid_to": F.coalesce(F.lead("loaded_at").over(wv), _open_end()),
    }).select(*SNAPSHOT_COLUMNS)
    return versions if closed is None else closed.unionByName(versions)


def snapshot_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    t = F.lit(at).cast("timestamp")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to") > t)).select(
        "uuid", "version_no", "first_name", "last_name", "email", "street", "city", "state", "country", "valid_from")


# Declared schema of a user API response: ``{results: [...]}`` with nested objects.
PROFILE_RESPONSE_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StructType([
    T.StructField("login", T.StructType([T.StructField("uuid", T.StringType())])),
    T.StructField("name", T.StructType([T.StructField("first", T.StringType()), T.StructField("last", T.StringType())])),
    T.StructField("email", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("street", T.StructType([T.StructField("number", T.IntegerType()),
                                              T.StructField("name", T.StringType())])),
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()), T.StructField("postcode", T.StringType())])),
    T.StructField("registered", T.StructType([T.StructField("date", T.StringType())])),
])))])


def flatten_profiles(responses: DataFrame) -> DataFrame:
    """One typed row per element of ``results``; street is number, a space, then the name.

    ``responses`` holds ``body`` (the JSON text) and ``loaded_at`` (the fetch time).
    """
    r = F.col("r")
    loc = r.getField("location")
    street = loc.getField("street")
    rows = responses.select("loaded_at", F.explode(F.from_json("body", PROFILE_RESPONSE_SCHEMA).getField("results")).alias("r"))
    return rows.select(
        r.getField("login").getField("uuid").alias("uuid"), r.getField("name").getField("first").alias("first_name"),
        r.getField("name").getField("last").alias("last_name"), r.getField("email").alias("email"),
        F.concat_ws(" ", street.getField("number").cast("string"), street.getField("name")).alias("street"),
        loc.getField("city").alias("city"), loc.getField("state").alias("state"),
        loc.getField("country").alias("country"), loc.getField("postcode").alias("postcode"),
        r.getField("registered").getField("date").cast("timestamp").alias("registered_at"), "loaded_at")


# ---------------------------------------------------------------- marts

def dim_users(staged: DataFrame) -> DataFrame:
    first = title_case(F.trim("first_name"))
    last = title_case(F.trim("last_name"))
    return staged.select(
        F.col("uuid").alias("user_key"), "user_id", first.alias("first_name"), last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"), F.lower(F.trim("email")).alias("email"),
        *[F.trim(c).alias(c) for c in ["street", "city", "state", "country", "postcode"]],
        "registered_at", "loaded_at")


def _author_per_user_id(dim: DataFrame) -> DataFrame:
    """One dimension row per source user id (the latest load), so joins never multiply posts."""
    one = latest_per_key(dim.select("user_id", "user_key", "full_name", "loaded_at"), ["user_id"], ["loaded_at"])
    return one.select("user_id", "user_key", F.col("full_name").alias("author_name"))


def fct_posts(staged_posts: DataFrame, dim: DataFrame) -> DataFrame:
    body = F.trim("body")
    posts = staged_posts.select("post_id", "user_id", F.trim("title").alias("title"), body.alias("body"),
                                F.char_length(body).cast("int").alias("body_length"), "loaded_at")
    out = posts.join(_author_per_user_id(dim), "user_id", "left")
    return out.select("post_id", "user_id", "user_key", "author_name", "title", "body", "body_length", "loaded_at")


def _post_metrics(posts: DataFrame, by: str) -> DataFrame:
    return posts.groupBy(by).agg(F.count(F.lit(1)).alias("total_posts"), F.avg("body_length").alias("_avg"),
                                 F.max("loaded_at").alias("_last"))


def post_summary(dim: DataFrame, posts: DataFrame) -> DataFrame:
    """Per user: posts, unrounded mean body length and last load; 0 posts when none."""
    m = _post_metrics(posts, "user_id")
    out = dim.join(m, "user_id", "left")
    return out.select("user_key", "first_name", "last_name",
                      F.coalesce("total_posts", F.lit(0)).cast("long").alias("total_posts"),
                      F.col("_avg").cast("double").alias("avg_post_length"),
                      F.col("_last").alias("last_post_loaded_at"))


def add_post_counts(stored: DataFrame | None, posts: DataFrame) -> DataFrame:
    """Posts, characters and last load per user id: the stored totals plus those of newly staged posts."""
    fresh = posts.groupBy("user_id").agg(F.count("*").alias("posts"), F.coalesce(F.sum("body_length"), F.lit(0)).alias("chars"),
                                         F.count("body_length").alias("bodies"), F.max("loaded_at").alias("last_post_loaded_at"))
    if stored is None:
        return fresh
    return stored.unionByName(fresh).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("posts", "chars", "bodies")], F.max("last_post_loaded_at").alias("last_post_loaded_at"))


def summary_of_counts(dim: DataFrame, counts: DataFrame) -> DataFrame:
    """The summary of :func:`post_summary` from stored totals."""
    return dim.join(counts, "user_id", "left").select(
        "user_key", "first_name", "last_name", F.coalesce("posts", F.lit(0)).alias("total_posts"),
        (F.col("chars").cast("double") / F.when(F.col("bodies") > 0, F.col("bodies"))).alias("avg_post_length"), "last_post_loaded_at")


def post_activity(posts: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Posts, rounded mean length and total characters per user and UTC load date."""
    users = latest_per_key(staged_users.select("user_id", "uuid", "loaded_at"), ["user_id"], ["loaded_at"])
    body_len = F.char_length(F.trim("body"))
    p = posts.select("user_id", utc_date("loaded_at").alias("load_date"), body_len.alias("_len"))
    j = p.join(users.select("user_id", F.col("uuid").alias("user_key")), "user_id", "left")
    return j.groupBy("user_key", "load_date").agg(
        F.count(F.lit(1)).alias("posts_count"), F.round(F.avg("_len"), 0).cast("long").alias("avg_body_length"),
        F.sum("_len").cast("long").alias("total_body_chars"))


def activity_report(dim: DataFrame, history: DataFrame, posts: DataFrame) -> DataFrame:
    """Current and previous address with post metrics per user."""
    is_open = F.col("valid_to") == _open_end()
    addr = history.groupBy("uuid").agg(
        F.max_by(F.when(is_open, F.struct("city", "country")), F.when(is_open, F.col("valid_from"))).alias("_cur"),
        F.max_by(F.when(~is_open, F.struct("city", "country")), F.when(~is_open, F.col("valid_from"))).alias("_prev"))
    m = posts.groupBy("user_key").agg(F.count(F.lit(1)).alias("_n"), F.avg("body_length").alias("_avg"),
                                      F.max("loaded_at").alias("last_post_at"))
    out = dim.join(addr, dim.user_key == addr.uuid, "left").join(m, "user_key", "left")
    return out.select(
        "user_key", "full_name", "email", F.col("_cur.city").alias("current_city"),
        F.col("_cur.country").alias("current_country"), F.col("_prev.city").alias("previous_city"),
        F.col("_prev.country").alias("previous_country"), F.coalesce("_n", F.lit(0)).cast("long").alias("total_posts"),
        F.coalesce(F.round("_avg", 0), F.lit(0)).cast("long").alias("avg_post_length"), "last_post_at",
        "registered_at")


def profile_status(staged: DataFrame, status: DataFrame) -> DataFrame:
    """Users left-joined to status rows on normalised email; two matching rows give two rows."""
    s = status.select(normalized("email").alias("email_key"), F.col("email").alias("status_email"),
                      "account_status", "source_system", F.col("updated_at").alias("status_updated_at"))
    u = staged.select("uuid", "user_id", normalized("email").alias("email_key"))
    j = u.join(s, "email_key", "left")
    return j.select("uuid", "user_id", "email_key", "status_email", "account_status", "source_system",
                    "status_updated_at", F.col("status_email").isNull().alias("status_missing"))


def status_summary(joined: DataFrame) -> DataFrame:
    """Users and rows per normalised status and per source system, as grouping sets."""
    g = joined.withColumn("_status", normalized("account_status")).groupingSets(
        [["_status"], ["source_system"]], "_status", "source_system").agg(
        F.grouping_id().alias("_gid"), F.count_distinct("uuid").alias("users"), F.count(F.lit(1)).alias("rows"))
    by_status = F.col("_gid") == 1
    return g.select(F.when(by_status, "account_status").otherwise("source_system").alias("dimension"),
                    F.when(by_status, F.col("_status")).otherwise(F.col("source_system")).alias("value"),
                    "users", "rows")


def email_overlap(staged: DataFrame, status: DataFrame) -> DataFrame:
    o = key_overlap(staged, normalized("email"), status, normalized("email"), "email_key")
    return o.select("email_key", F.when(F.col("side") == "left_only", "users_only")
                    .when(F.col("side") == "right_only", "status_only").otherwise("both").alias("side"))


def user_model_tests(dim: DataFrame, posts: DataFrame) -> DataFrame:
    """Failing-row counts of the generic tests on the user models."""
    def dup_rows(df, col):
        return df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1").agg(
            F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    d = dim.agg(F.count_if(F.col("user_key").isNull()), F.count_if(F.col("email").isNull())).first()
    p_null = posts.agg(F.count_if(F.col("post_id").isNull())).first()[0]
    orphans = posts.where(F.col("user_key").isNotNull()).join(dim.select("user_key"), "user_key", "left_anti").count()
    results = [("dim_users.user_key not_null", d[0]), ("dim_users.user_key unique", dup_rows(dim, "user_key")),
               ("dim_users.email not_null", d[1]), ("fct_posts.post_id not_null", p_null),
               ("fct_posts.post_id unique", dup_rows(posts, "post_id")),
               ("fct_posts.user_key relationships dim_users", orphans)]
    spark = dim.sparkSession
    return spark.createDataFrame([(n, int(f)) for n, f in results], "test_name string, failures bigint").withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# ---------------------------------------------------------------- queries of (spark, source_dir)

def _profiles(spark, source_dir):
    return read_table(spark, source_dir, "user_profiles")


def _posts(spark, source_dir):
    return read_table(spark, source_dir, "user_posts")


def _marts(spark, source_dir):
    staged = stage_users(_profiles(spark, source_dir))
    dim = dim_users(staged)
    return staged, dim, fct_posts(stage_posts(_posts(spark, source_dir)), dim)


def stage_users_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every load; write the table and one load-log row with its row count."""
    work = new_work_dir(spark, "users")
    rows = write_counted(stage_users(_profiles(spark, source_dir)), f"{work}/stage_users")
    spark.createDataFrame([("stage_users", rows)], "table_name string, row_count bigint").withColumn(
        "logged_at", F.current_timestamp()).write.mode("append").parquet(f"{work}/load_log")
    return spark.read.parquet(f"{work}/stage_users")


def stage_posts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'users')}/stage_posts"
    stage_posts(_posts(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'users')}/snapshot"
    extend_snapshot(None, _profiles(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def users_as_of(spark: SparkSession, source_dir: str,
                at: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return snapshot_as_of(extend_snapshot(None, _profiles(spark, source_dir)), at)


def user_load_change_summary(spark: SparkSession, source_dir: str,
                             t1: dt.datetime = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc),
                             t2: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    p = _profiles(spark, source_dir)
    before = stage_users(p.where(F.col("loaded_at") <= F.lit(t1).cast("timestamp")))
    after = stage_users(p.where(F.col("loaded_at") <= F.lit(t2).cast("timestamp")))
    return change_summary(before, after, ["uuid"], ignore=["loaded_at"])


def user_profile_status(spark, source_dir):
    return profile_status(stage_users(_profiles(spark, source_dir)), read_table(spark, source_dir, "user_status"))


def email_key_overlap(spark, source_dir):
    return email_overlap(stage_users(_profiles(spark, source_dir)), read_table(spark, source_dir, "user_status"))


def profile_status_summary(spark, source_dir):
    return status_summary(user_profile_status(spark, source_dir))


def dim_users_query(spark, source_dir):
    return dim_users(stage_users(_profiles(spark, source_dir)))


def fct_posts_query(spark, source_dir):
    return _marts(spark, source_dir)[2]


def user_post_summary(spark, source_dir):
    _, dim, posts = _marts(spark, source_dir)
    return post_summary(dim, posts)


def load_days(posts: DataFrame) -> list[dt.date]:
    """The post load runs, as UTC load dates (one small row per run)."""
    return sorted(r[0] for r in posts.select(utc_date("loaded_at").alias("d")).distinct().collect())


def _new_posts_by_run(spark: SparkSession, raw: DataFrame, work: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield (run index, posts that run brought), appending each run's new posts to the stored ones.

    A run reads its own batch and the ids stored so far; posts that were
    landed before are left out, and nothing stored is written again.
    """
    path = f"{work}/stage_posts"
    for i, day in enumerate(load_days(raw)):
        fresh = stage_posts(raw.where(utc_date("loaded_at") == F.lit(day)))
        if i:
            fresh = fresh.join(spark.read.parquet(path).select("post_id"), "post_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{path}/run={i}")
        yield i, spark.read.parquet(f"{path}/run={i}")


def user_post_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep post totals per user run by run; each run adds only the posts that it brought."""
    dim = dim_users(stage_users(_profiles(spark, source_dir)))
    work = new_work_dir(spark, "post_summary")
    counts = None
    for i, fresh in _new_posts_by_run(spark, _posts(spark, source_dir), work):
        posts = fresh.select("user_id", F.char_length(F.trim("body")).alias("body_length"), "loaded_at")
        add_post_counts(counts, posts).write.mode("overwrite").parquet(f"{work}/counts/run={i}")
        counts = spark.read.parquet(f"{work}/counts/run={i}")
    if counts is None:
        return post_summary(dim, fct_posts(stage_posts(_posts(spark, source_dir)), dim))
    return summary_of_counts(dim, counts)


def post_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintained run by run: a run adds the rows of its own load date and reads no earlier posts."""
    staged_users = stage_users(_profiles(spark, source_dir))
    path = new_work_dir(spark, "post_activity")
    empty = post_activity(_posts(spark, source_dir).limit(0), staged_users)
    runs = []
    for i, fresh in _new_posts_by_run(spark, _posts(spark, source_dir), path):
        runs.append(f"{path}/activity/run={i}")
        post_activity(fresh, staged_users).write.mode("overwrite").parquet(runs[-1])
    return spark.read.schema(empty.schema).parquet(*runs) if runs else empty


def user_activity_report(spark, source_dir):
    _, dim, posts = _marts(spark, source_dir)
    return activity_report(dim, extend_snapshot(None, _profiles(spark, source_dir)), posts)


def orphan_posts_check(spark, source_dir):
    return _marts(spark, source_dir)[2].where(F.col("user_key").isNull()).select("post_id", "user_id", "loaded_at")


def invalid_email_check(spark, source_dir):
    dim = dim_users(stage_users(_profiles(spark, source_dir)))
    return dim.where(F.col("email").isNotNull() & ~F.col("email").contains("@")).select("user_key", "email")


def user_model_tests_query(spark, source_dir):
    _, dim, posts = _marts(spark, source_dir)
    return user_model_tests(dim, posts)


LOAD_LOG = "table_name string, version int, row_count bigint, loaded_at timestamp"


def _newest_load(*tables: DataFrame) -> int | None:
    """The latest ``loaded_at`` among all rows of some tables, in microseconds since 1970."""
    first, *others = [t.select("loaded_at") for t in tables]
    for other in others:
        first = first.unionByName(other)
    return first.agg(F.unix_micros(F.max("loaded_at"))).first()[0]


def user_integration_run(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         batches: Sequence[tuple[dt.datetime | None, dt.datetime | None]] | None = None) -> DataFrame:
    """The whole user job; returns the activity report and keeps every product below ``warehouse``.

    A run continues from the stored tables: it reads only loads newer than the
    newest one in the load log, and without any it changes nothing.  The log is
    written last, so after a failure the next run repeats the unfinished loads,
    which leaves the same tables.  ``batches`` are (after, up to) load-time
    windows to process instead, in order; use them for loads that land late.
    """
    warehouse = warehouse or new_work_dir(spark, "user_warehouse")
    profiles, posts = _profiles(spark, source_dir), _posts(spark, source_dir)
    
    def table(name: str, like: DataFrame) -> VersionedTable:
        return VersionedTable(spark, f"{warehouse}/{name}", like.schema)

    staged_users, staged_posts = table("stage_users", stage_users(profiles)), table("stage_posts", stage_posts(posts))
    snapshot = table("snapshot", extend_snapshot(None, profiles))
    log = VersionedTable(spark, f"{warehouse}/load_log", LOAD_LOG)
    loads, known = [], _newest_load(log.read())
    for after, up_to in batches or [(None if known is None else F.timestamp_micros(F.lit(known)), None)]:
        inside = F.lit(True)
        if after is not None:
            inside &= F.col("loaded_at") > F.lit(after).cast("timestamp")
        if up_to is not None:
            inside &= F.col("loaded_at") <= F.lit(up_to).cast("timestamp")
        new_profiles, new_posts = profiles.where(inside), posts.where(inside)
        newest = _newest_load(new_profiles, new_posts)
        if newest is None:
            continue
        for target, state in ((staged_users, stage_users(new_profiles, staged_users.read())),
                              (staged_posts, stage_posts(new_posts, staged_posts.read())),
                              (snapshot, extend_snapshot(snapshot.read(), new_profiles))):
            target.replace(state)
            loads.append((target.path.rsplit("/", 1)[-1], target.version, target.read().count(), newest))

    def keep(name: str, df: DataFrame) -> DataFrame:
        product = table(name, df)
        if loads or not product.version:
            product.replace(df)
        return product.read()

    dim = keep("dim_users", dim_users(staged_users.read()))
    facts = keep("fct_posts", fct_posts(staged_posts.read(), dim))
    keep("user_post_summary", post_summary(dim, facts))
    keep("post_activity_daily", post_activity(staged_posts.read(), staged_users.read()))
    bad_emails = dim.agg(F.lit("dim_users.email valid").alias("test_name"),
                         F.count_if(F.col("email").isNotNull() & ~F.col("email").contains("@")).alias("failures"))
    keep("test_results", user_model_tests(dim, facts).unionByName(bad_emails.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))))
    report = keep("user_activity_report", activity_report(dim, snapshot.read(), facts))
    if loads:
        done = spark.createDataFrame(loads, "table_name string, version int, row_count bigint, newest bigint")
        log.replace(log.read().unionByName(done.withColumn("loaded_at", F.timestamp_micros("newest")).drop("newest")))
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

STAGE_USERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY loaded_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM user_profiles WHERE uuid IS NOT NULL)) WHERE rn = 1
"""

STAGE_POSTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY loaded_at, body) AS rn
  FROM user_posts WHERE post_id IS NOT NULL) WHERE rn = 1
"""

SNAPSHOT_SQL = """
WITH r AS (SELECT DISTINCT uuid, first_name, last_name, email, street, city, state, country, registered_at, loaded_at
           FROM user_profiles WHERE uuid IS NOT NULL),
f AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN lag(city) OVER w IS NOT DISTINCT FROM city AND lag(street) OVER w IS NOT DISTINCT FROM street
                  AND lag(state) OVER w IS NOT DISTINCT FROM state AND lag(country) OVER w IS NOT DISTINCT FROM country
                 THEN 0 ELSE 1 END AS new
  FROM r WINDOW w AS (PARTITION BY uuid ORDER BY loaded_at)
), v AS (SELECT * FROM f WHERE new = 1)
SELECT uuid, CAST(row_number() OVER w AS INTEGER) AS version_no, first_name, last_name, email, street, city, state, country,
       registered_at, loaded_at AS valid_from,
       coalesce(lead(loaded_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
FROM v WINDOW w AS (PARTITION BY uuid ORDER BY loaded_at)
"""

# The snapshot as of the default instant 2024-01-01 00:00 UTC.
USERS_AS_OF_SQL = f"""
SELECT uuid, version_no, first_name, last_name, email, street, city, state, country, valid_from
FROM ({SNAPSHOT_SQL})
WHERE valid_from <= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND valid_to > TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

_STAGED_AT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY loaded_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM user_profiles WHERE uuid IS NOT NULL AND loaded_at <= TIMESTAMPTZ '{at}')) WHERE rn = 1
"""

# Changes between the default instants 2023-09-01 and 2024-03-01 UTC.
USER_LOAD_CHANGE_SUMMARY_SQL = f"""
WITH b AS ({_STAGED_AT.format(at="2023-09-01 00:00:00+00")}), a AS ({_STAGED_AT.format(at="2024-03-01 00:00:00+00")}),
j AS (
  SELECT b.uuid AS bu, a.uuid AS au,
         (b.user_id, b.first_name, b.last_name, b.email, b.street, b.city, b.state, b.country, b.postcode, b.registered_at)
           IS DISTINCT FROM
         (a.user_id, a.first_name, a.last_name, a.email, a.street, a.city, a.state, a.country, a.postcode, a.registered_at)
           AS changed
  FROM b FULL OUTER JOIN a ON a.uuid = b.uuid
)
SELECT count(*) FILTER (WHERE bu IS NULL) AS inserted, count(*) FILTER (WHERE bu IS NOT NULL AND au IS NOT NULL AND changed) AS updated,
       count(*) FILTER (WHERE au IS NULL) AS deleted,
       count(*) FILTER (WHERE bu IS NOT NULL AND au IS NOT NULL AND NOT changed) AS unchanged
FROM j
"""

USER_PROFILE_STATUS_SQL = f"""
SELECT u.uuid, u.user_id, lower(trim(u.email)) AS email_key, s.email AS status_email, s.account_status, s.source_system,
       s.updated_at AS status_updated_at, s.email IS NULL AS status_missing
FROM ({STAGE_USERS_SQL}) u LEFT JOIN user_status s ON lower(trim(s.email)) = lower(trim(u.email))
"""

EMAIL_KEY_OVERLAP_SQL = f"""
WITH l AS (SELECT DISTINCT lower(trim(email)) AS k FROM ({STAGE_USERS_SQL}) WHERE email IS NOT NULL),
r AS (SELECT DISTINCT lower(trim(email)) AS k FROM user_status WHERE email IS NOT NULL)
SELECT coalesce(l.k, r.k) AS email_key,
       CASE WHEN l.k IS NOT NULL AND r.k IS NOT NULL THEN 'both' WHEN l.k IS NOT NULL THEN 'users_only' ELSE 'status_only' END AS side
FROM l FULL OUTER JOIN r ON l.k = r.k
"""

PROFILE_STATUS_SUMMARY_SQL = f"""
WITH p AS ({USER_PROFILE_STATUS_SQL})
SELECT CASE WHEN grouping(lower(trim(account_status))) = 0 THEN 'account_status' ELSE 'source_system' END AS dimension,
       CASE WHEN grouping(lower(trim(account_status))) = 0 THEN lower(trim(account_status)) ELSE source_system END AS value,
       count(DISTINCT uuid) AS users, count(*) AS rows
FROM p GROUP BY GROUPING SETS ((lower(trim(account_status))), (source_system))
"""

DIM_USERS_SQL = f"""
WITH s AS ({STAGE_USERS_SQL}),
t AS (SELECT *, {title_case_sql("trim(first_name)")} AS fn, {title_case_sql("trim(last_name)")} AS ln FROM s)
SELECT uuid AS user_key, user_id, fn AS first_name, ln AS last_name, fn || ' ' || ln AS full_name,
       lower(trim(email)) AS email, trim(street) AS street, trim(city) AS city, trim(state) AS state,
       trim(country) AS country, trim(postcode) AS postcode, registered_at, loaded_at
FROM t
"""

FCT_POSTS_SQL = f"""
WITH d AS ({DIM_USERS_SQL}),
a AS (SELECT user_id, arg_max(user_key, (loaded_at, user_key, full_name)) AS user_key,
             arg_max(full_name, (loaded_at, user_key, full_name)) AS author_name FROM d GROUP BY user_id)
SELECT p.post_id, p.user_id, a.user_key, a.author_name, trim(p.title) AS title, trim(p.body) AS body,
       CAST(length(trim(p.body)) AS INTEGER) AS body_length, p.loaded_at
FROM ({STAGE_POSTS_SQL}) p LEFT JOIN a USING (user_id)
"""

USER_POST_SUMMARY_SQL = f"""
WITH d AS ({DIM_USERS_SQL}), f AS ({FCT_POSTS_SQL}),
m AS (SELECT user_id, count(*) AS n, avg(body_length) AS av, max(loaded_at) AS last FROM f GROUP BY user_id)
SELECT d.user_key, d.first_name, d.last_name, coalesce(m.n, 0) AS total_posts, m.av AS avg_post_length,
       m.last AS last_post_loaded_at
FROM d LEFT JOIN m USING (user_id)
"""

POST_ACTIVITY_DAILY_SQL = f"""
WITH u AS (SELECT user_id, arg_max(uuid, (loaded_at, uuid)) AS user_key FROM ({STAGE_USERS_SQL}) GROUP BY user_id),
p AS (SELECT user_id, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, length(trim(body)) AS len
      FROM ({STAGE_POSTS_SQL}))
SELECT u.user_key, p.load_date, count(*) AS posts_count,
       CAST((2 * sum(p.len) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_body_length,
       CAST(sum(p.len) AS BIGINT) AS total_body_chars
FROM p LEFT JOIN u USING (user_id) GROUP BY u.user_key, p.load_date
"""

USER_ACTIVITY_REPORT_SQL = f"""
WITH d AS ({DIM_USERS_SQL}), f AS ({FCT_POSTS_SQL}), h AS ({SNAPSHOT_SQL}),
cur AS (SELECT uuid, city, country FROM h WHERE valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00'),
prev AS (SELECT uuid, arg_max(city, valid_from) AS city, arg_max(country, valid_from) AS country
         FROM h WHERE valid_to <> TIMESTAMPTZ '9999-12-31 00:00:00+00' GROUP BY uuid),
m AS (SELECT user_key, count(*) AS n, sum(body_length) AS total, max(loaded_at) AS last FROM f GROUP BY user_key)
SELECT d.user_key, d.full_name, d.email, cur.city AS current_city, cur.country AS current_country,
       prev.city AS previous_city, prev.country AS previous_country, coalesce(m.n, 0) AS total_posts,
       CAST(coalesce((2 * m.total + m.n) // (2 * m.n), 0) AS BIGINT) AS avg_post_length, m.last AS last_post_at,
       d.registered_at
FROM d LEFT JOIN cur ON cur.uuid = d.user_key LEFT JOIN prev ON prev.uuid = d.user_key LEFT JOIN m ON m.user_key = d.user_key
"""

ORPHAN_POSTS_SQL = f"""
SELECT post_id, user_id, loaded_at FROM ({FCT_POSTS_SQL}) WHERE user_key IS NULL
"""

INVALID_EMAIL_SQL = f"""
SELECT user_key, email FROM ({DIM_USERS_SQL}) WHERE email IS NOT NULL AND strpos(email, '@') = 0
"""

USER_MODEL_TESTS_SQL = f"""
WITH d AS ({DIM_USERS_SQL}), f AS ({FCT_POSTS_SQL}),
r AS (
  SELECT 'dim_users.user_key not_null' AS test_name, (SELECT count(*) FROM d WHERE user_key IS NULL) AS failures
  UNION ALL SELECT 'dim_users.user_key unique',
    (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM d WHERE user_key IS NOT NULL GROUP BY user_key HAVING count(*) > 1))
  UNION ALL SELECT 'dim_users.email not_null', (SELECT count(*) FROM d WHERE email IS NULL)
  UNION ALL SELECT 'fct_posts.post_id not_null', (SELECT count(*) FROM f WHERE post_id IS NULL)
  UNION ALL SELECT 'fct_posts.post_id unique',
    (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM f WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(*) > 1))
  UNION ALL SELECT 'fct_posts.user_key relationships dim_users',
    (SELECT count(*) FROM f WHERE user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM d WHERE user_key IS NOT NULL))
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""
