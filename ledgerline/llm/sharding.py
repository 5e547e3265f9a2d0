"""Uniform random shards of exact sizes.

Every row gets a shard and a slot in it as if the whole table had been
shuffled, while each row moves once.  The number of rows that each input
partition sends to each shard is drawn first, from the multivariate
hypergeometric law that a full shuffle would follow; this matrix fixes the
shard sizes exactly.  A partition then permutes its rows and deals them out by
its line of the matrix, and each shard permutes what it received.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

BLOCK_ROWS = 2_000  # rows of a shard that one window sorts
FEW = 8             # rows dealt one by one


def deal(room: np.ndarray, rows: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``rows`` land in each shard when places are drawn from ``room`` without replacement.

    Every place is first taken with the same chance, independently.  Places
    taken that way are a uniform choice of their number, so what is missing is
    drawn from the free places, and what is too much from the taken ones.  This
    follows the multivariate hypergeometric law at every table size.
    """
    if rows <= FEW:
        taken = np.zeros_like(room)
        for _ in range(rows):
            taken[np.searchsorted((room - taken).cumsum(), rng.integers((room - taken).sum()), side="right")] += 1
        return taken
    taken = rng.binomial(room, rows / room.sum())
    missing = rows - int(taken.sum())
    return taken + deal(room - taken, missing, rng) if missing >= 0 else taken - deal(taken, -missing, rng)


def exchange_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; column sums differ by one at most."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    room = (sum(partition_rows) + np.arange(shards)[::-1]) // shards
    for k, rows in enumerate(partition_rows):
        matrix[k] = deal(room, rows, rng)
        room = room - matrix[k]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` uniformly at random, shard sizes at most one apart.

    Returns ``row`` (a struct of the input's columns, so no name can clash),
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0.  Equal
    rows are dealt separately; an empty table gives no rows.
    """
    rows = stored(df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), F.spark_partition_id().alias("part"),
                            F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)).alias("place")), "rows")
    counts = dict(rows.groupBy("part").count().collect())  # one small number per partition
    parts = sorted(counts)
    matrix = exchange_matrix([counts[p] for p in parts], shards, seed)
    borders = dict(zip(parts, matrix.cumsum(1)))

    def shard_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, dealt = None, None
        for part, place in batches:
            found = np.empty(len(part), np.int32)
            for p in part.unique():
                if p != last:
                    order = np.random.default_rng([seed, p]).permutation(counts[p])
                    last, dealt = p, np.searchsorted(borders[p], order, side="right")
                here = (part == p).to_numpy()
                found[here] = dealt[place.to_numpy()[here]]
            yield pd.Series(found)

    blocks = max(1, sum(counts.values()) // (shards * BLOCK_ROWS))
    sent = rows.withColumn("shard", F.pandas_udf(shard_of, "int")("part", "place")).withColumn(
        "random", F.xxhash64(F.lit(seed), "part", "place")).withColumn("block", F.pmod("random", F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = sent.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    shuffled = Window.partitionBy("shard", "block").orderBy("random", "part", "place")
    return sent.join(first, ["shard", "block"]).select(
        "row", "shard", (F.col("first") + F.row_number().over(shuffled) - 1).alias("slot"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 16 shards, with size and checksum of each text."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    text = F.coalesce("row.text", F.lit(""))
    return shuffle_into_shards(documents).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
