"""Daily shop order load: API responses to staged orders to the daily sales mart.

Flow: ``order_payloads`` (one row per HTTP response) -> :func:`flatten_orders`
(one row per order element) -> :func:`stage_orders` (latest version per
order id) -> :func:`enrich_orders` (lookups on normalised ids) ->
:func:`daily_sales` (one row per day, store and product) -> written
partitioned by ``sales_date``; single days are replaced in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.bodies import is_complete_json
from ledgerline.functions.dates import date_series, hours_between
from ledgerline.functions.text import normalized
from ledgerline.operators.joins import duplicated_keys, normalized_lookup_join
from ledgerline.operators.loading import append_rows, read_partitioned, replace_partitions, upsert
from ledgerline.operators.quality import QualityGateError
from ledgerline.session import new_work_dir
from ledgerline.sources.files import write_partitioned
from ledgerline.sources.tables import path_exists, read_table

# Declared schema of a successful order API response body.
ORDER_BODY_SCHEMA = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("orders", T.ArrayType(T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price_eur", T.DecimalType(10, 2)),
        T.StructField("source_updated_at", T.StringType()),
    ]))),
])

# Labels for members missing from the lookups.
UNKNOWN_STORE = "Unknown store"
UNKNOWN_REGION = "Unknown region"
UNKNOWN_PRODUCT = "Unknown product"
UNASSIGNED_CATEGORY = "Unassigned"

DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("sales_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("gross_sales_eur", T.DecimalType(12, 2)),
    T.StructField("rebuilt_at", T.TimestampType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

STAGED_COLUMNS = ["order_id", "order_date", "store_id", "product_id", "quantity", "unit_price_eur",
                  "source_updated_at", "loaded_at"]

# Tie-breakers carried in the stored staging table so that later batches are
# ordered against it exactly as in one load.
_LINEAGE = ["source_payload_id", "source_position"]


def flatten_orders(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per order element of every successful response.

    Ids are kept exactly as sent; the order date is the requested business
    day, never a date inside the payload.  ``distinct`` drops landed copies
    of a response (they share ``payload_id``); picks downstream do not need
    it, because copies are identical.  Bodies that are not one complete JSON
    value give no rows; the response quarantine lists them.
    """
    ok = payloads.where((F.col("http_status") == 200) & is_complete_json(F.col("body")))
    exploded = ok.select(
        "payload_id", "request_date", "fetched_at",
        F.posexplode(F.from_json("body", ORDER_BODY_SCHEMA).getField("orders")).alias("position", "o"),
    )
    rows = exploded.select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        "request_date", "fetched_at",
        F.col("o.order_id").alias("order_id"),
        F.col("o.store_id").alias("store_id"),
        F.col("o.product_id").alias("product_id"),
        F.col("o.quantity").alias("quantity"),
        F.col("o.unit_price_eur").alias("unit_price_eur"),
        F.col("o.source_updated_at").cast("timestamp").alias("source_updated_at"),
    )
    return rows.dropDuplicates(["payload_id", "position"]) if distinct else rows


def order_versions(flat: DataFrame) -> DataFrame:
    """Order versions in staging shape, with their lineage tie-breakers."""
    return flat.select(
        "order_id", F.col("request_date").alias("order_date"), "store_id", "product_id", "quantity",
        "unit_price_eur", "source_updated_at", F.col("fetched_at").alias("loaded_at"),
        F.col("payload_id").alias("source_payload_id"), F.col("position").alias("source_position"),
    )


def stage_orders(versions: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Upsert order versions: per order id the latest ``source_updated_at`` wins,
    then the later fetch, the larger payload id and the larger position.
    A NULL in the kept version stays NULL."""
    return upsert(staged, versions, ["order_id"],
                  ["source_updated_at", "loaded_at", "source_payload_id", "source_position"])


def enrich_orders(staged: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Staged orders with product and store attributes and a rounded line total."""
    with_product = normalized_lookup_join(
        staged, "product_id", products, "product_id", {"product_name": "product_name", "category": "category"})
    with_store = normalized_lookup_join(
        with_product, "store_id", stores, "store_id",
        {"store_name": "store_name", "city": "store_city", "region": "region"})
    total = F.round(F.col("quantity") * F.col("unit_price_eur"), 2).cast(T.DecimalType(12, 2))
    return with_store.withColumn("total_amount_eur", total).select(
        "order_id", "order_date", "store_id", "store_name", "store_city", "region", "product_id",
        "product_name", "category", "quantity", "unit_price_eur", "total_amount_eur", "source_updated_at",
        "loaded_at",
    )


def daily_sales(enriched: DataFrame, rebuilt_at: Column | None = None) -> DataFrame:
    """Orders, quantity and gross sales per day, store and product (raw ids)."""
    rebuilt_at = F.current_timestamp() if rebuilt_at is None else rebuilt_at
    grouped = enriched.groupBy("order_date", "store_id", "product_id").agg(
        F.any_value("store_name", True).alias("store_name"),
        F.any_value("region", True).alias("region"),
        F.any_value("product_name", True).alias("product_name"),
        F.any_value("category", True).alias("category"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.sum("total_amount_eur"), F.lit(0)).alias("_gross"),
    )
    return grouped.select(
        F.col("order_date").alias("sales_date"),
        "store_id",
        F.coalesce("store_name", F.lit(UNKNOWN_STORE)).alias("store_name"),
        F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"),
        "product_id",
        F.coalesce("product_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
        F.coalesce("category", F.lit(UNASSIGNED_CATEGORY)).alias("category"),
        "order_count",
        "total_quantity",
        F.round("_gross", 2).cast(T.DecimalType(12, 2)).alias("gross_sales_eur"),
        rebuilt_at.cast("timestamp").alias("rebuilt_at"),
    )


def missing_members(staged: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Staged orders whose store or product id matches no lookup row (NULL ids count)."""
    p = products.select(normalized("product_id").alias("_pk")).distinct().withColumn("_p", F.lit(True))
    s = stores.select(normalized("store_id").alias("_sk")).distinct().withColumn("_s", F.lit(True))
    j = (staged.withColumns({"_pk": normalized("product_id"), "_sk": normalized("store_id")})
         .join(p, "_pk", "left").join(s, "_sk", "left"))
    no_store, no_product = F.col("_s").isNull(), F.col("_p").isNull()
    return j.where(no_store | no_product).select(
        "order_id", "order_date", "store_id", "product_id",
        F.when(no_store & no_product, "both").when(no_store, "store").otherwise("product").alias("missing"),
    )


def sales_grain_violations(sales: DataFrame) -> DataFrame:
    """Day, store and product combinations that occur twice after normalising ids."""
    return (sales.groupBy("sales_date", normalized("store_id").alias("store_key"),
                          normalized("product_id").alias("product_key"))
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def lookup_key_violations(lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Normalised lookup keys occurring on more than one row, per named lookup."""
    parts = [duplicated_keys(df, normalized(col)).select(F.lit(name).alias("lookup"), "key_value", "occurrences")
             for name, (df, col) in lookups.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(payloads: DataFrame, now: dt.datetime, max_age_hours: float) -> DataFrame:
    """One row: latest successful response, its age and whether it is stale."""
    ok = F.col("http_status") == 200
    agg = payloads.agg(
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_success_at"),
        F.max(F.when(ok, F.col("request_date"))).alias("last_request_date"),
    )
    age = hours_between(F.lit(now).cast("timestamp"), F.col("last_success_at"))
    return agg.select(
        "last_success_at", "last_request_date", age.alias("age_hours"),
        F.coalesce(age > F.lit(float(max_age_hours)), F.lit(True)).alias("is_stale"),
    )


def run_history(log: DataFrame) -> DataFrame:
    """Latest status, attempts, rows and time spent per step and logical day."""
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    agg = log.groupBy("step_name", "logical_date").agg(
        F.max_by(F.struct("status", "rows_loaded"), F.struct("started_at", "id")).alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_distinct("run_id").alias("runs"),
        F.sum(secs).cast("double").alias("seconds_spent"),
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"),
    )
    return agg.select(
        "step_name", "logical_date", F.col("_last.status").alias("last_status"),
        F.col("_last.rows_loaded").alias("last_rows_loaded"), "attempts", "successes", "errors", "runs",
        "seconds_spent", "first_started_at", "last_finished_at",
    )


def pending_dates(spark: SparkSession, log: DataFrame, start: dt.date, end: dt.date,
                  business_date: dt.date) -> DataFrame:
    """Days from ``start`` to ``min(end, business_date - 1)`` without a successful build.

    When none is pending and the business date lies in range, the business
    date itself is returned (the open day is refreshed).
    """
    last = min(end, business_date - dt.timedelta(days=1))
    schema = T.StructType([T.StructField("pending_date", T.DateType())])
    done = (log.where((F.col("step_name") == "build_analytics") & (F.col("status") == "success")
                      & F.col("logical_date").isNotNull())
            .select(F.col("logical_date").alias("pending_date")))
    if start <= last:
        candidates = spark.range(1).select(F.explode(date_series(F.lit(start), F.lit(last))).alias("pending_date"))
        pending = candidates.join(done, "pending_date", "left_anti")
    else:
        pending = spark.createDataFrame([], schema)
    if pending.isEmpty() and start <= business_date <= end:
        return spark.createDataFrame([(business_date,)], schema)
    return pending


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "order_payloads"), read_table(spark, source_dir, "shop_products"),
            read_table(spark, source_dir, "shop_stores"))


def build_daily_sales(payloads: DataFrame, products: DataFrame, stores: DataFrame,
                      rebuilt_at: Column | None = None) -> DataFrame:
    staged = stage_orders(order_versions(flatten_orders(payloads, distinct=False)))
    return daily_sales(enrich_orders(staged, products, stores), rebuilt_at)


def write_daily_sales(sales: DataFrame, path: str) -> None:
    write_partitioned(sales, path, ["sales_date"])


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in DAILY_SALES_SCHEMA.fields]
    return read_partitioned(spark, path, DAILY_SALES_SCHEMA).select(*cols)


def rebuild_day(spark: SparkSession, target_path: str, payloads: DataFrame, products: DataFrame,
                stores: DataFrame, days: Sequence[dt.date], rebuilt_at: Column | None = None) -> None:
    """Replace the given days of the sales table with a fresh build from ``payloads``."""
    fresh = build_daily_sales(payloads, products, stores, rebuilt_at)
    replace_partitions(spark, fresh.where(F.col("sales_date").isin(list(days))), target_path, "sales_date", days)


def validate_range(start: dt.date, end: dt.date, range_start: dt.date, range_end: dt.date) -> None:
    if start > end:
        raise ValueError(f"backfill start {start} is after end {end}")
    for d in (start, end):
        if not (range_start <= d <= range_end):
            raise ValueError(f"backfill bound {d} lies outside the source range {range_start}..{range_end}")


def _stale_target(spark, payloads, products, stores, cutoff: dt.datetime, path: str) -> None:
    before = payloads.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))
    write_daily_sales(build_daily_sales(before, products, stores), path)


def _log_rows(run_id: str, step: str, counts: dict, started: dt.datetime, status: str = "success",
              message: str | None = None, first_id: int = 1) -> list[dict]:
    now = dt.datetime.now(dt.timezone.utc)
    return [dict(id=first_id + i, run_id=run_id, step_name=step, logical_date=day, attempt_no=1, status=status,
                 rows_loaded=int(n), message=message, started_at=started, finished_at=now)
            for i, (day, n) in enumerate(sorted(counts.items(), key=lambda kv: (kv[0] is None, kv[0])))]


class StepLog:
    """Appends the rows of each step to the run log as soon as the step ends, well or not."""

    def __init__(self, spark: SparkSession, path: str, run_id: str, next_id: int):
        self.spark, self.path, self.run_id, self.next_id = spark, path, run_id, next_id
        self.started = dt.datetime.now(dt.timezone.utc)

    def done(self, step: str, counts: dict, message: str | None = None, status: str = "success") -> None:
        rows = _log_rows(self.run_id, step, counts, self.started, status, message, self.next_id)
        if rows:
            append_rows(self.spark, rows, RUN_LOG_SCHEMA, self.path)
        self.next_id += len(rows)

    @contextmanager
    def attempt(self, step: str, days: Sequence[dt.date]) -> Iterator[None]:
        """Log an error for every day of the step if it fails, and let the error through."""
        self.started = dt.datetime.now(dt.timezone.utc)
        try:
            yield
        except Exception as error:
            self.done(step, dict.fromkeys(days, 0), str(error)[:500], "error")
            raise


def _last_built_staging(spark: SparkSession, log: DataFrame) -> DataFrame | None:
    """Staged orders of the last run that also built its days.

    A run that failed after staging is passed over, so that the days its
    responses changed still count as changed.
    """
    good = log.where(F.col("status") == "success")
    built = good.where(F.col("step_name").isin("build_analytics", "build_open_day")).select("run_id").distinct()
    last = (good.where(F.col("step_name") == "load_orders").join(built, "run_id", "left_semi")
            .orderBy(F.col("finished_at").desc(), F.col("id").desc()).select("message").limit(1).collect())
    return spark.read.parquet(last[0][0]) if last else None


def _next_log_id(spark: SparkSession, log_path: str) -> int:
    return (_read_log(spark, log_path).agg(F.max("id")).first()[0] or 0) + 1


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The run log, empty before the first run; an unreadable log is an error."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def _changed_days(staged: DataFrame, before: DataFrame) -> DataFrame:
    """Order dates, old and new, of staged orders that are new or differ from the state before."""
    facts = [c for c in STAGED_COLUMNS if c not in ("order_id", "loaded_at", "source_updated_at")]
    old = before.select("order_id", F.col("order_date").alias("old_date"), F.struct(*facts).alias("old"))
    new = staged.select("order_id", "order_date", F.struct(*facts).alias("new"))
    changed = new.join(old, "order_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select(F.explode(F.array("order_date", "old_date")).alias("day")).where("day is not null").distinct()


def _day_counts(df: DataFrame, day_col: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(day_col).count().collect()}


# ---- queries of (spark, source_dir)

def flatten_order_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order element of every distinct successful response, typed."""
    return flatten_orders(read_table(spark, source_dir, "order_payloads"))


def stage_shop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged orders table after loading every response; written, then read back."""
    staged = stage_orders(order_versions(flatten_orders(read_table(spark, source_dir, "order_payloads"), False)))
    path = new_work_dir(spark, "staged_orders")
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*STAGED_COLUMNS)


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    payloads, products, stores = _inputs(spark, source_dir)
    staged = stage_orders(order_versions(flatten_orders(payloads, False)))
    return enrich_orders(staged.select(*STAGED_COLUMNS, *_LINEAGE), products, stores)


def daily_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship mart, written partitioned by ``sales_date``.

    The mart is materialised once with a reliable checkpoint; the day layout
    is written from it and the same rows are returned, so one build serves
    both without listing every day directory again.
    """
    path = new_work_dir(spark, "daily_product_sales")
    sales = build_daily_sales(*_inputs(spark, source_dir)).checkpoint()
    write_daily_sales(sales, path)
    return sales.select(*[f.name for f in DAILY_SALES_SCHEMA.fields])


def rebuild_sales_day(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2023, 1, 3),
                      cutoff: dt.datetime = dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Sales table built from responses fetched before ``cutoff``, then day ``day`` rebuilt from all."""
    payloads, products, stores = _inputs(spark, source_dir)
    path = new_work_dir(spark, "daily_product_sales")
    _stale_target(spark, payloads, products, stores, cutoff, path)
    rebuild_day(spark, path, payloads, products, stores, [day])
    return read_daily_sales(spark, path)


def backfill_sales_range(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2023, 1, 2),
                         end: dt.date = dt.date(2023, 1, 5), range_start: dt.date = dt.date(2023, 1, 1),
                         range_end: dt.date = dt.date(2023, 1, 31),
                         cutoff: dt.datetime = dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rebuild ``start..end`` in one job after validating the bounds; one log row per day."""
    validate_range(start, end, range_start, range_end)
    payloads, products, stores = _inputs(spark, source_dir)
    work = new_work_dir(spark, "backfill")
    path, log_path = f"{work}/daily_product_sales", f"{work}/run_log"
    _stale_target(spark, payloads, products, stores, cutoff, path)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    started = dt.datetime.now(dt.timezone.utc)
    rebuild_day(spark, path, payloads, products, stores, days)
    counts = {d: 0 for d in days}
    sales = read_daily_sales(spark, path).where(F.col("sales_date").between(start, end))
    counts.update(_day_counts(sales, "sales_date"))
    append_rows(spark, _log_rows(uuid.uuid4().hex, "build_analytics", counts, started, message="backfill"),
                RUN_LOG_SCHEMA, log_path)
    return read_daily_sales(spark, path)


def missing_member_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    payloads, products, stores = _inputs(spark, source_dir)
    staged = stage_orders(order_versions(flatten_orders(payloads, False)))
    return missing_members(staged.select(*STAGED_COLUMNS), products, stores)


def daily_sales_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_grain_violations(daily_product_sales(spark, source_dir))


def lookup_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_key_violations({
        "shop_products": (read_table(spark, source_dir, "shop_products"), "product_id"),
        "shop_stores": (read_table(spark, source_dir, "shop_stores"), "store_id"),
        "user_status": (read_table(spark, source_dir, "user_status"), "email"),
    })


def order_source_freshness(spark: SparkSession, source_dir: str,
                           now: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                           max_age_hours: float = 48.0) -> DataFrame:
    return source_freshness(read_table(spark, source_dir, "order_payloads"), now, max_age_hours)


def pending_build_dates(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2023, 1, 1),
                        end: dt.date = dt.date(2023, 1, 31), business_date: dt.date = dt.date(2023, 1, 20)) -> DataFrame:
    return pending_dates(spark, read_table(spark, source_dir, "run_log"), start, end, business_date)


def run_history_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_history(read_table(spark, source_dir, "run_log"))


def daily_order_load(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2023, 1, 1),
                     end: dt.date = dt.date(2023, 1, 10), business_date: dt.date = dt.date(2023, 1, 8),
                     warehouse: str | None = None, gate: str = "warn") -> DataFrame:
    """The whole daily job over every pending day, in one build.

    Pending days come from this job's own run log, so a rerun after a stop
    resumes with the days not yet built.  The open business day is built too but
    logged apart, so it stays pending until it closes; days of orders that a
    late response changed are built again.  Staged orders are upserted into a
    new version of the staging table each run; built days are replaced in
    the partitioned sales table.  ``gate='stop'`` fails the build when staged
    orders reference unknown members; ``'warn'`` logs their count and builds
    with unknown labels.
    """
    warehouse = warehouse or new_work_dir(spark, "shop_warehouse")
    log_path, sales_path = f"{warehouse}/run_log", f"{warehouse}/daily_product_sales"
    payloads, products, stores = _inputs(spark, source_dir)
    log = _read_log(spark, log_path)
    days = sorted(r[0] for r in pending_dates(spark, log, start, end, business_date).collect())
    last_day = min(end, business_date)
    if start <= business_date <= end and business_date not in days:
        days.append(business_date)
    run_id, next_id = uuid.uuid4().hex, _next_log_id(spark, log_path)
    if not days and log.isEmpty():
        return spark.createDataFrame([], DAILY_SALES_SCHEMA)

    steps = StepLog(spark, log_path, run_id, next_id)
    with steps.attempt("extract_orders", days):
        batch = payloads.where(F.col("request_date").between(start, last_day))
        versions = order_versions(flatten_orders(batch, distinct=False)).checkpoint()
        steps.done("extract_orders", _day_counts(versions, "order_date"))

    with steps.attempt("load_orders", days):
        staged_prev = _last_built_staging(spark, log)
        staged_path = f"{warehouse}/staged_orders/{run_id}"
        stage_orders(versions, staged_prev).write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        if staged_prev is not None:
            days = sorted({*days, *(r[0] for r in _changed_days(staged, staged_prev).collect())})
        steps.done("load_orders", _day_counts(staged.where(F.col("order_date").isin(days)), "order_date"), staged_path)

    with steps.attempt("build_analytics", days):
        missing = missing_members(staged.select(*STAGED_COLUMNS), products, stores).count()
        if missing and gate == "stop":
            raise QualityGateError(f"{missing} staged orders reference unknown stores or products")
        fresh = daily_sales(enrich_orders(staged.select(*STAGED_COLUMNS), products, stores))
        replace_partitions(spark, fresh.where(F.col("sales_date").isin(days)), sales_path, "sales_date", days)
        built = {d: 0 for d in days}
        built.update(_day_counts(read_daily_sales(spark, sales_path).where(F.col("sales_date").isin(days)), "sales_date"))
        note = f"{missing} orders with unknown members" if missing else None
        steps.done("build_analytics", {d: n for d, n in built.items() if d < business_date}, note)
        steps.done("build_open_day", {d: n for d, n in built.items() if d >= business_date}, note)
    return read_daily_sales(spark, sales_path)


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

# Every order element of every distinct successful response.
ORDER_VERSIONS_SQL = """
WITH ok AS (
  SELECT DISTINCT ON (payload_id) payload_id, request_date, fetched_at, body
  FROM order_payloads WHERE http_status = 200 AND body IS NOT NULL
), parsed AS (
  SELECT payload_id, request_date, fetched_at,
         json_transform(body, '{"orders":[{"order_id":"VARCHAR","store_id":"VARCHAR","product_id":"VARCHAR",
           "quantity":"INTEGER","unit_price_eur":"DECIMAL(10,2)","source_updated_at":"VARCHAR"}]}').orders AS orders
  FROM ok
), exploded AS (
  SELECT payload_id, request_date, fetched_at, orders,
         unnest(generate_series(0, len(orders) - 1)) AS pos
  FROM parsed WHERE len(orders) > 0
)
SELECT payload_id, CAST(pos AS INTEGER) AS position, request_date, fetched_at,
       orders[pos + 1].order_id AS order_id, orders[pos + 1].store_id AS store_id,
       orders[pos + 1].product_id AS product_id, orders[pos + 1].quantity AS quantity,
       orders[pos + 1].unit_price_eur AS unit_price_eur,
       CAST(orders[pos + 1].source_updated_at AS TIMESTAMPTZ) AS source_updated_at
FROM exploded
"""

# The staged orders: the latest version per order id.
STAGED_ORDERS_SQL = f"""
WITH versions AS ({ORDER_VERSIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY source_updated_at DESC, fetched_at DESC, payload_id DESC, position DESC) AS rn
  FROM versions
)
SELECT order_id, request_date AS order_date, store_id, product_id, quantity, unit_price_eur,
       source_updated_at, fetched_at AS loaded_at
FROM ranked WHERE rn = 1
"""

# Staged orders with lookup attributes on normalised ids and the rounded line total.
ORDERS_ENRICHED_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT s.order_id, s.order_date, s.store_id, st.store_name, st.city AS store_city, st.region,
       s.product_id, p.product_name, p.category, s.quantity, s.unit_price_eur,
       CAST(round(s.quantity * s.unit_price_eur, 2) AS DECIMAL(12,2)) AS total_amount_eur,
       s.source_updated_at, s.loaded_at
FROM staged s
LEFT JOIN shop_products p ON lower(trim(p.product_id)) = lower(trim(s.product_id))
LEFT JOIN shop_stores st ON lower(trim(st.store_id)) = lower(trim(s.store_id))
"""

# The daily sales mart without its build clock.
DAILY_PRODUCT_SALES_SQL = f"""
WITH e AS ({ORDERS_ENRICHED_SQL})
SELECT order_date AS sales_date, store_id,
       coalesce(any_value(store_name), 'Unknown store') AS store_name,
       coalesce(any_value(region), 'Unknown region') AS region,
       product_id,
       coalesce(any_value(product_name), 'Unknown product') AS product_name,
       coalesce(any_value(category), 'Unassigned') AS category,
       count(*) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(total_amount_eur), 0) AS DECIMAL(12,2)) AS gross_sales_eur
FROM e GROUP BY order_date, store_id, product_id
"""

MISSING_MEMBERS_SQL = f"""
WITH s AS ({STAGED_ORDERS_SQL}),
f AS (
  SELECT s.*,
         NOT EXISTS (SELECT 1 FROM shop_stores t WHERE lower(trim(t.store_id)) = lower(trim(s.store_id))) AS no_store,
         NOT EXISTS (SELECT 1 FROM shop_products p WHERE lower(trim(p.product_id)) = lower(trim(s.product_id))) AS no_product
  FROM s
)
SELECT order_id, order_date, store_id, product_id,
       CASE WHEN no_store AND no_product THEN 'both' WHEN no_store THEN 'store' ELSE 'product' END AS missing
FROM f WHERE no_store OR no_product
"""

SALES_GRAIN_SQL = f"""
WITH d AS ({DAILY_PRODUCT_SALES_SQL})
SELECT sales_date, lower(trim(store_id)) AS store_key, lower(trim(product_id)) AS product_key, count(*) AS row_count
FROM d GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LOOKUP_KEYS_SQL = """
SELECT 'shop_products' AS lookup, lower(trim(product_id)) AS key_value, count(*) AS occurrences
FROM shop_products WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'shop_stores', lower(trim(store_id)), count(*) FROM shop_stores WHERE store_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'user_status', lower(trim(email)), count(*) FROM user_status WHERE email IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

# Freshness at the default clock (2025-01-01 UTC) with a 48-hour limit.
SOURCE_FRESHNESS_SQL = """
WITH a AS (
  SELECT max(fetched_at) FILTER (WHERE http_status = 200) AS last_success_at,
         max(request_date) FILTER (WHERE http_status = 200) AS last_request_date
  FROM order_payloads
)
SELECT last_success_at, last_request_date,
       (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_success_at)) / 3600000000.0 AS age_hours,
       coalesce((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_success_at)) / 3600000000.0 > 48, true) AS is_stale
FROM a
"""

RUN_HISTORY_SQL = """
SELECT step_name, logical_date,
       arg_max(status, (started_at, id)) AS last_status,
       arg_max(rows_loaded, (started_at, id)) AS last_rows_loaded,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(DISTINCT run_id) AS runs,
       CAST(sum(epoch_us(finished_at) - epoch_us(started_at)) AS DOUBLE) / 1e6 AS seconds_spent,
       min(started_at) AS first_started_at, max(finished_at) AS last_finished_at
FROM run_log GROUP BY step_name, logical_date
"""

# Pending days for the default range 2023-01-01..2023-01-31 and business date 2023-01-20.
PENDING_DATES_SQL = """
WITH candidates AS (
  SELECT CAST(d AS DATE) AS pending_date
  FROM generate_series(DATE '2023-01-01', least(DATE '2023-01-31', DATE '2023-01-20' - INTERVAL 1 DAY), INTERVAL 1 DAY) g(d)
), pending AS (
  SELECT pending_date FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM run_log l WHERE l.step_name = 'build_analytics' AND l.status = 'success'
                    AND l.logical_date = c.pending_date)
)
SELECT pending_date FROM pending
UNION ALL
SELECT DATE '2023-01-20' WHERE NOT EXISTS (SELECT 1 FROM pending)
"""
