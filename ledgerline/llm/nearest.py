"""Exact top-k search by inner product with one KD-tree per shard of vectors.

A shard's tree splits at the median of its widest dimension and keeps the
tight bounding box of every node.  No vector in a box can score higher with a
query than the box's best corner, so nodes are visited best first and the
search stops at the first bound below the query's k-th score.  A query first
searches the shard it lives in; its k-th score from there then bounds the
search of all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.sources.tables import read_table

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 64
EXACT = 2.0**52  # inner products below this are exact in doubles


class BoxTree:
    """Median splits over the rows of ``vectors``; ``low`` and ``high`` are the boxes of its nodes."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.children, low, high = [np.arange(len(vectors))], [None], [], []
        node = 0
        while node < len(self.rows):
            rows = self.rows[node]
            inside = vectors[rows]
            low.append(inside.min(0))
            high.append(inside.max(0))
            spread = high[-1] - low[-1]
            if len(rows) > LEAF_ROWS and spread.size and spread.max() > 0:
                order = np.argsort(inside[:, int(np.argmax(spread))], kind="stable")
                self.children[node] = len(self.rows)
                for half in (order[: len(rows) // 2], order[len(rows) // 2:]):
                    self.rows.append(rows[half])
                    self.children.append(None)
            node += 1
        self.low, self.high = np.array(low), np.array(high)


def search_tree(tree: BoxTree, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                floors: list, k: int) -> list[tuple]:
    """(query, id, score) of each query's ``k`` best rows that reach its floor; ties go to the smaller id."""
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    found = []
    for query_id, query, bound, floor in zip(query_ids, queries, bounds, floors):
        best, waiting = [], [(-bound[0], 0)]
        while waiting:
            least, node = heapq.heappop(waiting)
            if floor is not None and -least < floor:
                break
            if (child := tree.children[node]) is not None:
                heapq.heappush(waiting, (-bound[child], child))
                heapq.heappush(waiting, (-bound[child + 1], child + 1))
                continue
            rows = tree.rows[node]
            scores = vectors[rows] @ query
            if floor is not None:
                rows, scores = rows[scores >= floor], scores[scores >= floor]
            best = sorted([*best, *((-s, i) for s, i in zip(scores, ids[rows]) if i != query_id)])[:k]
            if len(best) == k:
                floor = -best[-1][0]
        found += [(query_id, i, int(-s)) for s, i in best]
    return found


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                        vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """Each query row's ``k`` best other rows by inner product of ``floor(scale * x)`` components.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; fewer rows where
    fewer candidates exist.  Rows with a null id, a null vector or a null or
    non-finite component take no part; a repeated id counts once, with its
    smallest vector; vectors are only compared with those of their own length.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.groupBy(F.col(id_col).cast("long").alias("id"), is_query.alias("asks")).agg(
        F.min(F.col(vector_col).cast("array<double>")).alias("vector"))
    size, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-size // SHARD_ROWS) or 1, -(-asking // QUERY_ROWS) or 1
    rows = rows.withColumn("home", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn(
        "dims", F.size("vector"))
    queries = rows.where("asks").drop("asks").withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(asked):
            inside = np.floor(scale * np.stack(data["vector"].to_list()))
            wanted = np.floor(scale * np.stack(asked["query_vector"].to_list()))
            most = max(np.abs(inside).max(initial=0), np.abs(wanted).max(initial=0))
            if most * most * max(1, inside.shape[1]) >= EXACT:  # whole numbers of any size
                inside, wanted = (np.array([[int(x) for x in v] for v in m], object) for m in (inside, wanted))
            floors = [None if pd.isna(f) else int(f) for f in asked["query_floor"]]
            found = search_tree(BoxTree(inside), data["id"].to_numpy(), inside, asked["query_id"].to_numpy(), wanted, floors, k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    def searched(asked: DataFrame) -> DataFrame:
        """``asked`` names the ``shard`` each query goes to; each task gets one shard and one block of queries."""
        data = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
            F.col("home").alias("shard"), "block", "dims", "id", "vector")
        wanted = asked.select(*[F.col(c).alias(f"query_{c}") for c in ("shard", "block", "dims", "id", "vector", "floor")])
        return data.groupBy("shard", "block", "dims").cogroup(
            wanted.groupBy("query_shard", "query_block", "query_dims")).applyInPandas(
            search, "query_id long, id long, score long")

    at_home = searched(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("long")))
    floors = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    away = queries.join(floors.withColumnRenamed("query_id", "id"), "id", "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return at_home.union(searched(away)).withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    found = top_k_inner_product(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
