"""Loads that compute the next state of a table.

Parquet files are immutable, so every operator returns the next state as a
DataFrame; writers put it in a new location or overwrite named partitions.
Reruns with the same input give the same state (idempotent loads).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.joins import DuplicateKeyError, duplicated_keys
from ledgerline.operators.picks import earliest_per_key, latest_per_key
from ledgerline.session import checkpoint_root
from ledgerline.sources.files import writer_tasks


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Type-1 upsert: per key, the row with the greatest ``order`` among target and batch.

    Because the pick is a total order over target and batch together, loading
    batches one at a time, all at once, twice, or out of order gives the same
    table.
    """
    rows = batch if target is None else target.unionByName(batch)
    return latest_per_key(rows, keys, order)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[Column | str]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: new keys of the batch are added, existing rows stay."""
    first = earliest_per_key(batch, keys, order)
    if target is None:
        return first
    return target.unionByName(first.join(target.select(*keys), list(keys), "left_anti"))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Conditional update in one projection; a NULL predicate leaves the row as it is."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def merge_rows(target: DataFrame, source: DataFrame, on: str, update: Sequence[str]) -> DataFrame:
    """``MERGE``: update ``update`` columns of matching target rows, insert the rest.

    Inserted rows carry only the source's columns; every other column is
    NULL.  A source holding one key twice is an error, since a target row
    would then have two updates.
    """
    if not duplicated_keys(source, on).isEmpty():
        raise DuplicateKeyError(f"merge source holds a {on} more than once")
    src = source.select(on, *[F.col(c).alias(f"_new_{c}") for c in update])
    present = src.withColumn("_hit", F.lit(True))
    matched = target.join(present, on, "left")
    updated = matched.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
        if c in update else F.col(c)
        for c in target.columns
    ])
    found = target.select(on).join(source.select(on), on, "left_semi").distinct()  # as few as the source's keys
    inserts = source.join(found, on, "left_anti")
    filled = inserts.select(*[
        F.col(c).cast(target.schema[c].dataType).alias(c) if c in inserts.columns
        else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in target.columns
    ])
    return updated.unionByName(filled)


def change_summary(before: DataFrame, after: DataFrame, keys: Sequence[str],
                   ignore: Sequence[str] = ()) -> DataFrame:
    """One row: keys inserted, updated, deleted and unchanged between two states.

    Both states must hold one row per key.  Rows are compared on every column
    except ``ignore``, with NULLs equal.
    """
    cols = [c for c in before.columns if c not in keys and c not in ignore]
    b = before.select(*keys, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, list(keys), "full_outer")
    both = F.col("_in_b") & F.col("_in_a")
    return j.agg(
        F.count_if(F.col("_in_a") & F.col("_in_b").isNull()).alias("inserted"),
        F.count_if(both & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("updated"),
        F.count_if(F.col("_in_b") & F.col("_in_a").isNull()).alias("deleted"),
        F.count_if(both & F.col("_a").eqNullSafe(F.col("_b"))).alias("unchanged"),
    )


def add_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add columns that are missing, filled with their default; existing ones stay."""
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet, optionally laid out in one directory per partition value."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _part_text(value) -> str:
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, part_col: str,
                       values: Sequence) -> None:
    """Replace the named partitions of a partitioned Parquet table, leaving the rest.

    Partitions that receive rows are rewritten by one dynamic-overwrite job.
    A named partition that receives no rows is overwritten with an empty
    file set, so a day whose orders vanished ends with no rows (a dynamic
    overwrite alone would keep its old files).  The rows are computed once,
    and a partition with many rows is written by several tasks.
    """
    checkpoint_root(spark)
    wanted = {_part_text(v) for v in values}
    rows = (rows.where(F.col(part_col).isin(list(values))) if values else rows.limit(0)).checkpoint()
    present = {_part_text(r[0]) for r in rows.select(part_col).distinct().collect()}
    if present:
        (rows.repartitionByRange(writer_tasks(spark), part_col, F.xxhash64(*rows.columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part_col).parquet(path))
    data_schema = T.StructType([f for f in rows.schema.fields if f.name != part_col])
    for value in sorted(wanted - present):
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{part_col}={value}")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)


def append_rows(spark: SparkSession, rows: list[dict], schema: T.StructType, path: str) -> None:
    """Append a few metadata rows (run log entries) to a Parquet table."""
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.mode(
        "append").parquet(path)


def full_refresh(df: DataFrame, path: str, loaded_at) -> DataFrame:
    """Truncate and reload with one load stamp; a rerun leaves the same rows."""
    stamped = df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    stamped.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> int:
    """Write Parquet and return the number of rows written, observed during the write itself."""
    from pyspark.sql import Observation

    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])
