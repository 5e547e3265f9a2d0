"""File sources and sinks: CSV dialects, JSON, partitioned Parquet layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_write(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Write CSV with a header, quoting where needed and doubling inner quotes.

    Leading and trailing spaces are kept (the writer trims them by default),
    and wall-clock timestamps keep their microseconds.
    """
    if encoding.lower() not in ("utf-8", "utf8"):
        df.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    (df.write.mode("overwrite")
     .option("header", True).option("sep", sep).option("encoding", encoding)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def csv_load(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """Typed CSV load with a header; a malformed row fails the load."""
    if encoding.lower() not in ("utf-8", "utf8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return (spark.read.schema(schema)
            .option("header", True).option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path))


def csv_infer_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Query a CSV with a header and doubled inner quotes; types are found from the values in a first pass."""
    return (spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
            .option("quote", '"').option("escape", '"').csv(path))


def json_load(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """JSON files holding one object or an array of objects; all-NULL rows (``null`` files) dropped.

    Partition columns named by the folders are added; unreadable JSON fails the load.
    """
    broken = F.col("_unread")
    df = (spark.read.schema(T.StructType([*schema.fields, T.StructField("_unread", T.StringType())]))
          .option("multiLine", multiline).option("columnNameOfCorruptRecord", "_unread").json(path))
    readable = F.when(broken.isNull(), True).when(broken.rlike(r"^\s*(null)?\s*$"), False).otherwise(
        F.raise_error(F.concat(F.lit("unreadable JSON: "), F.left(broken, F.lit(200)))).cast("boolean"))
    return df.where(readable).drop("_unread").dropna(how="all", subset=schema.fieldNames())


def writer_tasks(spark: SparkSession) -> int:
    """Number of tasks for a partitioned write: the session's shuffle parallelism.

    An explicit count keeps adaptive execution from folding a small shuffle
    into one task that would then write every partition directory in turn.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """One directory per partition value; a value with many rows is written by several tasks.

    Rows are dealt in ranges of partition value and row hash, so tasks get equal
    shares however unequal the partitions are.
    """
    df.repartitionByRange(writer_tasks(df.sparkSession), *by, F.xxhash64(*df.columns)).write.mode("overwrite").partitionBy(*by).parquet(path)


def partition_stats(spark: SparkSession, path: str, by: Sequence[str]) -> DataFrame:
    """Files, bytes and rows per partition of a partitioned Parquet layout."""
    per_file = (spark.read.parquet(path)
                .select(*by, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))
                .groupBy(*by, "_file").agg(F.first("_size").alias("_size"), F.count(F.lit(1)).alias("_rows")))
    return per_file.groupBy(*by).agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("_size").cast("long").alias("total_bytes"),
        F.sum("_rows").cast("long").alias("row_count"))


def file_count_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of data files and their total size under a Parquet path."""
    row = (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
           .groupBy("f").agg(F.first("s").alias("s")).agg(F.count(F.lit(1)), F.sum("s")).first())
    return int(row[0]), int(row[1] or 0)


def compact_files(spark: SparkSession, src: str, dst: str, sort_by: Sequence[str],
                  columns: Sequence[str] | None = None, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite a Parquet table as fewer files, each sorted by ``sort_by``; rows unchanged.

    The file count is the data size over ``target_file_bytes``, and always
    below the input's file count when that is above one.
    """
    files, size = file_count_and_bytes(spark, src)
    n = max(1, min(files - 1, -(-size // target_file_bytes))) if files > 1 else 1
    df = spark.read.parquet(src)
    if columns is not None:
        df = df.select(*columns)
    df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
