"""Order API responses as a stream: parse, enrich, store, deduplicate, refresh the daily mart.

Every query reads ``order_payloads`` files with a declared schema and runs
with a checkpoint, so a stopped query resumes where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.joins import normalized_lookup_join
from ledgerline.operators.loading import replace_partitions
from ledgerline.operators.picks import earliest_per_key
from ledgerline.sources.tables import path_exists
from ledgerline.plans import shop

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

VERSION_COLUMNS = ["payload_id", "position", "request_date", "fetched_at", "order_id", "store_id", "product_id",
                   "quantity", "unit_price_eur", "source_updated_at"]
VERSION_KEY = ["order_id", "source_updated_at"]
DEDUP_COLUMNS = ["order_id", "source_updated_at", "payload_id", "position", "fetched_at", "request_date", "store_id",
                 "product_id", "quantity", "unit_price_eur"]
DEDUP_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("source_updated_at", T.TimestampType()),
    T.StructField("payload_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("request_date", T.DateType()),
    T.StructField("store_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price_eur", T.DecimalType(10, 2)),
])


def payload_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed response files, oldest first, a bounded number per micro-batch; ``None`` takes all that are new."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def raw_versions(stream: DataFrame) -> DataFrame:
    """Order versions of the stream as parsed, landed copies included."""
    return shop.flatten_orders(stream, distinct=False).select(*VERSION_COLUMNS)


def parsed_versions(stream: DataFrame, delay: str = "30 days") -> DataFrame:
    """Order versions of the stream; landed copies of a response are dropped within ``delay``.

    Copies share ``fetched_at``, so keeping it in the key lets the state of
    a response expire once the watermark passes it.
    """
    return (raw_versions(stream).withWatermark("fetched_at", delay)
            .dropDuplicates(["payload_id", "position", "fetched_at"]).select(*VERSION_COLUMNS))


def enrich_versions(versions: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stream-static joins on normalised ids; unmatched ids keep NULL attributes."""
    with_store = normalized_lookup_join(versions, "store_id", stores, "store_id",
                                        {"store_name": "store_name", "region": "region"})
    out = normalized_lookup_join(with_store, "product_id", products, "product_id",
                                 {"product_name": "product_name", "category": "category"})
    return out.select("payload_id", "position", "request_date", "order_id", "store_id", "product_id", "quantity",
                      "unit_price_eur", "source_updated_at", "store_name", "region", "product_name", "category")


def to_table(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream to a Parquet table; the checkpoint makes restarts exactly-once."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class FirstCopies:
    """``foreachBatch`` handler: append each version's earliest copy, unless one was stored before.

    The table is partitioned by epoch and fetch day and is itself the memory
    of what was seen: a batch is compared only with days that lie within
    ``delay`` before its first fetch, so older ones drop out of every later
    lookup.  A retried epoch writes its own folder again and looks only at
    earlier epochs.
    """

    def __init__(self, path: str, delay: dt.timedelta):
        self.path, self.delay = path, delay

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        first = earliest_per_key(batch.select(*DEDUP_COLUMNS), VERSION_KEY, ["fetched_at", "payload_id", "position"])
        if epoch and path_exists(spark, self.path):
            since = batch.agg(F.to_date(F.min("fetched_at") - F.lit(self.delay))).first()[0]
            seen = read_first_copies(spark, self.path, DEDUP_COLUMNS + ["epoch", "fetched_on"]).where(
                (F.col("epoch") < epoch) & (F.col("fetched_on") >= F.lit(since)))
            same = [first[k].eqNullSafe(seen[k]) for k in VERSION_KEY]
            first = first.join(seen, same, "left_anti")
        first.withColumn("fetched_on", F.to_date("fetched_at")).write.mode("overwrite").partitionBy("fetched_on").parquet(
            f"{self.path}/epoch={epoch}")


def read_first_copies(spark: SparkSession, path: str, columns: list[str] = DEDUP_COLUMNS) -> DataFrame:
    schema = T.StructType([*DEDUP_SCHEMA.fields, T.StructField("epoch", T.LongType()), T.StructField("fetched_on", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*columns)


def dedup_to_table(versions: DataFrame, path: str, checkpoint: str,
                   delay: dt.timedelta = dt.timedelta(days=30)) -> StreamingQuery:
    """Store one row per (order_id, source_updated_at): its earliest-fetched copy.

    ``versions`` comes from :func:`raw_versions`; copies arrive in fetch order,
    at most ``delay`` after the first.  Read with :func:`read_first_copies`.
    """
    return (versions.writeStream.foreachBatch(FirstCopies(path, delay)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


class OpenDayRefresh:
    """``foreachBatch`` handler: upsert a micro-batch into staging, rebuild the days it touched.

    Staged orders lie in buckets by a hash of their id.  An epoch writes new
    versions of the buckets it touches and leaves the files of all others.  A
    retried epoch starts again from the versions before it, so running a
    micro-batch twice leaves the same tables.  Days are those of the touched
    orders before and after the upsert, so an order that moved to another day
    rebuilds both.
    """

    def __init__(self, warehouse: str, products: DataFrame, stores: DataFrame, buckets: int = 64):
        self.warehouse, self.products, self.stores, self.buckets = warehouse, products, stores, buckets
        self.sales_path = f"{warehouse}/daily_product_sales"
        self.commits = f"{warehouse}/staging_commits"

    def staged_files(self, spark: SparkSession, epoch: int) -> dict[int, str]:
        """The folder of every bucket's newest version before ``epoch``."""
        if not path_exists(spark, self.commits):  # no commit yet
            return {}
        newest = spark.read.parquet(self.commits).where(F.col("epoch") < epoch).groupBy("bucket").agg(F.max("epoch"))
        return {bucket: f"{self.warehouse}/staged_orders/epoch={last}/bucket={bucket}" for bucket, last in newest.collect()}

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")
        versions = shop.order_versions(shop.flatten_orders(batch, distinct=False)).persist()
        touched = sorted(r[0] for r in versions.select(bucket).distinct().collect())
        if not touched:
            versions.unpersist()
            return
        files = self.staged_files(spark, epoch)

        def staged(paths: list[str]) -> DataFrame | None:
            return spark.read.schema(versions.schema).parquet(*paths) if paths else None

        before = staged([files[b] for b in touched if b in files])
        path = f"{self.warehouse}/staged_orders/epoch={epoch}"
        (shop.stage_orders(versions, before).withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "order_date")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        files |= {b: f"{path}/bucket={b}" for b in touched}
        after, ids = staged(list(files.values())), versions.select("order_id").distinct()
        changed = staged([files[b] for b in touched]).join(ids, "order_id", "left_semi").select("order_date")
        if before is not None:
            changed = changed.unionByName(before.join(ids, "order_id", "left_semi").select("order_date"))
        days = sorted(r[0] for r in changed.distinct().collect())
        fresh = shop.daily_sales(shop.enrich_orders(
            after.where(F.col("order_date").isin(days)).select(*shop.STAGED_COLUMNS), self.products, self.stores))
        replace_partitions(spark, fresh, self.sales_path, "sales_date", days)
        spark.createDataFrame([(epoch, b) for b in touched], "epoch long, bucket int").write.mode("append").parquet(self.commits)
        versions.unpersist()


def open_day_refresh(stream: DataFrame, warehouse: str, checkpoint: str, products: DataFrame,
                     stores: DataFrame) -> StreamingQuery:
    handler = OpenDayRefresh(warehouse, products, stores)
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
