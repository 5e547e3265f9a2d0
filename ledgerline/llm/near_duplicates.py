"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of the XXH64
hashes of its word shingles.  Documents whose fingerprints differ in few bits
are linked, and linked documents form one group.

Linking works on distinct fingerprints, so exact copies cost nothing.  Two
fingerprints within ``d`` bits agree on all but ``d`` of any blocks the bits
are cut into, so they meet in a bucket of agreeing blocks.  Inside a bucket a
table of Hamming distances to many pivot fingerprints comes first: by the
triangle inequality two fingerprints can't be closer than their largest
difference in any pivot's column, which discards most pairs before the
survivors are compared bit by bit.  Buckets beyond ``CELL_ROWS`` are cut into
pairs of slots that separate tasks compare, so no pair is lost and no task
holds a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

BITS = 64
SEED = 42
CELL_ROWS = 4096        # fingerprints of one slot of a bucket
BUCKET_ROWS = 1024      # expected fingerprints of a bucket, from which finer buckets are used
PIVOTS = np.random.default_rng(7).integers(0, 2**63, 24, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: ASCII letters lower-cased, words split at ASCII white space.

    Repeated shingles vote repeatedly.  A text of fewer words is one shingle;
    a text without words (or a null) has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int = 4) -> DataFrame:
    """Per row: ``id``, ``text_hash`` (of the raw text) and ``print``, its fingerprint as a signed long."""
    kind = df.schema[id_col].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(2)
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found.view(np.int64))],
                                             ["id", "text_hash", "print"])

    rows = df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                     F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(prints, f"id {kind}, text_hash long, print long")


def _block_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks such that any two of ``count`` fingerprints within ``max_bits`` agree under one of them.

    The bits are cut into more than ``max_bits`` blocks; a mask covers all but
    ``max_bits`` of them.  More blocks give longer masks and smaller buckets.
    """
    blocks = max_bits + 1
    while blocks < BITS and count / 2 ** (BITS * (blocks - max_bits) / blocks) > BUCKET_ROWS:
        blocks += 1
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _link_sorted(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of one cell within ``max_bits``; rows are sorted by cell.

    Compares each row with the row ``k`` places on, for growing ``k``, while
    both lie in one cell.  Rows already linked through others are skipped, so
    the result is a star per linked set and never all its pairs.
    """
    n = len(prints)
    table = np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    root = np.arange(n)
    first, k = np.arange(n), 0
    while True:
        k += 1
        first = first[: np.searchsorted(first, n - k)]
        first = first[cells[first] == cells[first + k]]
        if not len(first):
            break
        i = first[root[first] != root[first + k]]
        for distances in table:
            if not len(i):
                break
            i = i[np.abs(distances[i] - distances[i + k]) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + k]) <= max_bits]
        a, b = i, i + k
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(up := root[root], root):
                root = up
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    moved = np.flatnonzero(root != np.arange(n))
    return prints[moved], prints[root[moved]]


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (column ``print``, distinct) within ``max_bits`` bits.

    Two fingerprints are connected through these edges exactly if a chain of
    fingerprints within ``max_bits`` of one another joins them.
    """
    masks = _block_masks(prints.count(), max_bits)
    keyed = prints.select("print", F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks]))).select(
        "print", F.xxhash64("pos", F.col("print").bitwiseAND(F.col("col"))).alias("bucket"))
    hot = keyed.groupBy("bucket").count().where(F.col("count") > CELL_ROWS).select(
        "bucket", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("slots"))
    slot = F.pmod(F.xxhash64("print", F.lit(1)), F.col("slots")).cast("int")
    others = F.sequence(F.lit(0), F.col("slots") - 1)
    cells = keyed.join(hot, "bucket", "left").select(
        "print", "bucket", F.when(F.col("slots").isNull(), F.array(F.lit(0))).otherwise(
            F.transform(others, lambda o: F.least(o, slot) * F.col("slots") + F.greatest(o, slot))).alias("pairs"))
    cells = cells.select("print", F.explode("pairs").alias("pair"), "bucket").select(
        F.xxhash64("bucket", "pair").alias("cell"), "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64), np.empty(0, np.uint64)]

        def edges(cell, prints):
            a, b = _link_sorted(cell, prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            cell = np.concatenate([rest[0], batch.column(0).to_numpy()])
            found = np.concatenate([rest[1], batch.column(1).to_numpy().view(np.uint64)])
            cut = np.searchsorted(cell, cell[-1]) if len(cell) else 0
            yield edges(cell[:cut], found[:cut])
            rest = [cell[cut:], found[cut:]]
        yield edges(*rest)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """Group near-duplicate documents: ``id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``root`` per row.

    ``component_id`` is the smallest id of the group, null only if every id in
    it is null.  ``root``, the group's smallest fingerprint, tells groups apart
    even if ids repeat.  Rows keep their number: repeated rows, null ids and null texts
    (fingerprint zero) are grouped like any other.  An empty table gives no rows.
    """
    rows = stored(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(similar_fingerprints(prints.select("print"), max_bits))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", F.coalesce("root", "print").alias("root"), "first_id")
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(components, "root").select("print", "component_id", "root")
    return rows.join(groups, "print").select(
        "id", "text_hash", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "root")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The document with the smallest id stays; among rows of that id, the one
    with the smallest text hash.  Rows equal in id and text count as one.
    """
    groups = stored(near_duplicate_groups(df, id_col, text_col, shingle_words=shingle_words, max_bits=max_bits)
                    .groupBy("id", "text_hash", "root").agg(F.count("*").alias("copies")), "groups")
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_hash"))
    kept = groups.groupBy("root").agg(first.alias("kept")).select("kept.id", "kept.text_hash")
    kept = kept.join(groups.select("id", "text_hash", "copies"),
                     kept["id"].eqNullSafe(groups["id"]) & (kept["text_hash"] == groups["text_hash"])).select(
        kept["id"].alias("_kept_id"), kept["text_hash"].alias("_kept_text"), F.col("copies").alias("_kept_copies"))
    joined = df.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.xxhash64(text_col) == F.col("_kept_text")))
    single = joined.where("_kept_copies = 1").select(*[df[c] for c in df.columns])
    if kept.where("_kept_copies > 1").isEmpty():
        return single
    return single.unionByName(joined.where("_kept_copies > 1").select(*[df[c] for c in df.columns])
                              .dropDuplicates([id_col, text_col]))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")
