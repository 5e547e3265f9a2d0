"""External databases through Spark's JDBC source and sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, split_col: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table in ``partitions`` parallel range splits on a numeric ``split_col``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_col is not None:
        reader = (reader.option("partitionColumn", split_col).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 10_000,
               truncate: bool = False, partitions: int | None = None, properties: dict | None = None) -> None:
    """Insert rows in batches; ``truncate`` keeps the table definition on overwrite."""
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batchsize).option("truncate", truncate))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
