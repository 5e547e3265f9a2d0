"""Window operators that stay distributed when one group is very large.

A window partitioned by a coarse key (a day) sends the whole group to one
task.  :func:`sequential_lag` instead range-partitions on the full sort
order, so a hot group is spread over many partitions; the lag is taken
inside each partition, and the first row of a group in a partition takes
the last value of the same group in the previous partition (one boundary
row per partition and group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def sequential_lag(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                   out: str = "prev_value") -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same group in ``order``.

    NULL on a group's first row.  ``order`` must make rows of a group
    totally ordered up to identical copies.
    """
    group, order = list(group), list(order)
    checkpoint_root(df.sparkSession)
    keys = [*group, *order]
    ranged = df.repartitionByRange(*keys).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *group).orderBy(*order)
    local = ranged.withColumns({"_prev": F.lag(value).over(w), "_rn": F.row_number().over(w)})
    last = ranged.groupBy("_pid", *group).agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    carry = last.select("_pid", *group, F.lag("_last").over(Window.partitionBy(*group).orderBy("_pid")).alias("_carry"))
    joined = local.join(carry, ["_pid", *group], "left")
    result = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out, result).select(*df.columns, out)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int, rank_col: str) -> DataFrame:
    """First ``n`` rows per group by ``order``, numbered from 1.

    The rank filter sits directly on the window, so Spark plans a partial
    group limit before the shuffle: each map task forwards at most ``n`` rows
    per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
