"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the members are range-partitioned on the sort order and
materialised once with a reliable checkpoint (range bounds are sampled, so
the partitioning must not be recomputed).  Each partition's row count is
collected -- one small number per partition -- and turned into an offset;
a key is the partition's offset plus the row's position inside its sorted
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.joins import BROADCAST_BYTES, row_bytes
from ledgerline.session import checkpoint_root


def dense_keys(df: DataFrame, order: Sequence[Column | str], key_name: str, start: int = 1,
               conflict: Column | None = None) -> DataFrame:
    """Number distinct rows ``start, start+1, ...`` in ascending ``order``.

    ``order`` must be a total order over the rows (natural keys are unique
    after ``distinct``); ties would get arbitrary but distinct numbers.
    ``conflict`` is an optional boolean column; if it is true on any row,
    :class:`ValueError` is raised, from the same job that counts partitions.
    That job also measures the rows: few enough are marked for broadcast joins,
    since Spark cannot see that a checkpointed dimension is small.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    source = df if conflict is None else df.withColumn("_conflict", conflict)
    ranged = source.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    positioned = ranged.withColumns({
        "_pid": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id(),
    })
    positioned = positioned.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33))
    flag = F.count_if("_conflict") if conflict is not None else F.lit(0)
    stats = sorted(tuple(r) for r in positioned.groupBy("_pid").agg(
        F.count(F.lit(1)), flag, F.sum(row_bytes(df))).collect())
    if any(bad for _, _, bad, _ in stats):
        raise ValueError(f"conflicting rows while numbering {key_name}")
    offsets, running = [], 0
    for pid, n, _, _ in stats:
        offsets.append((pid, running))
        running += n
    schema = T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    keyed = positioned.join(F.broadcast(offset_df), "_pid")  # one row per partition
    keyed = keyed.select(
        (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long").alias(key_name),
        *[F.col(c) for c in df.columns],
    )
    return F.broadcast(keyed) if sum(size for *_, size in stats) <= BROADCAST_BYTES else keyed


def dense_rank_keys(df: DataFrame, order: Sequence[str], key_name: str, partition: Sequence[str]) -> DataFrame:
    """Dense rank within each partition group; for groups known to be small."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(key_name, F.dense_rank().over(w).cast("long"))


def next_keys(df: DataFrame, stored: DataFrame, key_name: str) -> DataFrame:
    """Number rows above the greatest key of ``stored``, in one pass and with gaps.

    Tasks number their rows on their own, so a recomputation may number them
    otherwise: write the result once and read the keys from there.
    """
    top = F.coalesce(stored.agg(F.max(key_name)).scalar(), F.lit(0))
    return df.withColumn(key_name, top + 1 + F.monotonically_increasing_id())
