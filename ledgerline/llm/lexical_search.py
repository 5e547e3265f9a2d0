"""Ranked lexical search: the best documents for each item of a query set.

A document scores the sum of its terms' impacts; an impact grows with the
term's rarity and frequency and falls with the document's length.  Documents
are read once to keep the terms that some item asks for.  Each task then
indexes its documents in shards: one posting list per term, and over all lists
a sparse table that gives the greatest impact of any run of postings in two
look-ups.

An item searches intervals of documents, best first.  The sum of its terms'
greatest impacts inside an interval bounds every score there.  The most
promising intervals are split at the document with the greatest single impact,
which gets its exact score, and what remains on both sides is bounded anew.
The search ends when no interval can reach the item's k-th score, which is
carried from shard to shard.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

BLOCK_TERMS = 200_000   # terms of the items searched together; more items make further blocks
SHARD_ROWS = 16_384     # documents of one index
SPLITS = 64             # intervals split at a time
PLACE = (1 << 32) - 1   # low half of a packed posting: the greater, the earlier the document

# ASCII letters in lower case and digits stay, other ASCII characters separate terms, all else is part of a term.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes | str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ImpactIndex:
    """Posting lists of one shard; ``ids`` ascend, ``rows`` and ``terms`` name a posting's document and term."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids = ids
        keys = terms.astype(np.int64) * len(ids) + rows
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        level = np.append(impacts[order] << 32 | PLACE - rows[order], 0)
        self.levels = [level]
        while (step := 1 << (len(self.levels) - 1)) * 2 <= len(ids):
            level = level.copy()
            level[:-step] = np.maximum(level[:-step], level[step:])
            self.levels.append(level)
        self.levels = np.stack(self.levels)

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest packed posting of each run ``start:end``, 0 for an empty one."""
        size = end - start
        depth = np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1
        both = np.maximum(self.levels[depth, start], self.levels[depth, np.maximum(end - (1 << depth), 0)])
        return np.where(size > 0, both, 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Merge the shard's documents into ``best``, the ``k`` best (-score, id) so far."""
        lists = terms[:, None] * len(self.ids)
        waiting = self._bounded(np.zeros(1, np.int64), np.searchsorted(self.keys, lists),
                                np.searchsorted(self.keys, lists + len(self.ids)), weights)
        while True:
            if len(best) == k:  # an equal score counts only for a smaller id
                bound, low = waiting[:2]
                waiting = _picked(waiting, (bound > -best[-1][0]) | (bound == -best[-1][0]) & (self.ids[low] < best[-1][1]))
            if not len(waiting[0]):
                return best
            order = np.argsort(-waiting[0], kind="stable")
            _, low, split, start, end = _picked(waiting, order[:SPLITS])
            keys = lists + split
            place = np.searchsorted(self.keys, keys)
            holds = self.keys[place] == keys
            scores = (np.where(holds, self.levels[0][place] >> 32, 0) * weights[:, None]).sum(0)
            best = sorted([*best, *zip((-scores).tolist(), self.ids[split].tolist())])[:k]
            halves = self._bounded(np.concatenate([low, split + 1]), np.hstack([start, place + holds]),
                                   np.hstack([place, end]), weights)
            waiting = [np.concatenate(parts, axis=-1) for parts in zip(_picked(waiting, order[SPLITS:]), halves)]

    def _bounded(self, low: np.ndarray, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Intervals that hold a posting: bound, first document, splitting document, and one run per term."""
        top = self.greatest(start, end)
        parts = (top >> 32) * weights[:, None]
        split = PLACE - (top[parts.argmax(0), np.arange(top.shape[1])] & PLACE)
        bound = parts.sum(0)
        return _picked([bound, low, split, start, end], bound > 0)


def _picked(intervals: list[np.ndarray], which: np.ndarray) -> list[np.ndarray]:
    return [part[..., which] for part in intervals]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with an ``id``: its number of terms ``n``, and the ``terms`` of the vocabulary with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                seen = Counter(words)
                known = seen.keys() & vocabulary.keys()
                sizes.append(len(words))
                terms += [vocabulary[t] for t in known]
                counts += [seen[t] for t in known]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists],
                                             ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def _item_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """Terms per item id, in blocks of about ``BLOCK_TERMS``; rows of one id count as one item."""
    block, size, last = {}, 0, None
    for item, text in items.orderBy("id").toLocalIterator():
        if item != last and size >= BLOCK_TERMS:
            yield block
            block, size = {}, 0
        found = set(terms_of(text))
        block[item] = block.get(item, set()) | found
        size, last = size + len(found), item
    yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best-scoring documents of every item: ``item_id``, ``rank`` from 1, ``id`` and ``score``.

    A term's weight is ``w = floor(1000 ln((2N+2)/(2df+1)))`` for ``N``
    documents that hold any term and ``df`` that hold this one.  A document of
    ``n`` terms, with ``m = 10 + 90 n N div L`` for ``L`` terms in all
    documents, scores the sum of ``w * (10^9 tf div (1000 tf + 8 m))``.  Only
    scores above 0 count, and equal scores rank by ascending id.

    Ids are whole numbers.  Rows with a null id take no part; rows of one item
    id are one item; documents of one id are ranked each for itself.  Null
    texts and texts without terms match nothing.  Further columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id IS NOT NULL")
    items = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("id IS NOT NULL")
    found = spark.createDataFrame([], "item_id long, id long, score long")
    for block in _item_blocks(items):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        if vocabulary:
            asked = {item: np.array(sorted(vocabulary[t] for t in terms), np.int64) for item, terms in block.items() if terms}
            found = found.union(_search(stored(_postings(docs, vocabulary), "postings"), asked, len(vocabulary), k))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "item_id", "rank", "id", "score")


def _search(postings: DataFrame, asked: dict[int, np.ndarray], terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item among those of every task."""
    documents, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(terms, np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([term_weight(documents, int(df)) for df in holding], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {item: [] for item in asked}
        for shard in _shards(batches):
            ids, n = shard["id"].to_numpy(), shard["n"].to_numpy()
            order = np.argsort(ids, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            lists = shard["terms"].combine_chunks()
            rows = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            tf = shard["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            short = 10 + 90 * n * documents // max(length, 1)
            index = ImpactIndex(ids[order], place[rows], lists.flatten().to_numpy(),
                                1_000_000_000 * tf // (1000 * tf + 8 * short[rows]))
            for item, wanted in asked.items():
                kept[item] = index.search(wanted, weights[wanted], k, kept[item])
        rows = [(item, i, -score) for item, found in kept.items() for score, i in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
                                         ["item_id", "id", "score"])

    return postings.where("size(terms) > 0").mapInArrow(best, "item_id long, id long, score long")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small batches to tables of about ``SHARD_ROWS`` rows."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= SHARD_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def benchmark_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
