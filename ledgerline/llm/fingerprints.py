"""Compact fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash: every shingle of five words is hashed once, and its
hash's high bits choose one of ``BINS`` bins, which keep their smallest hash.
A bin that no shingle reaches copies one that was reached; bins are tried in an
order of its own, the same for every text, so copies agree between texts as
often as the bins they come from.  Each bin's hash is mixed with the bin's
number, so copies of one hash don't all agree by chance with copies of another,
and its low ``BITS`` bits are stored, side by side.  Different hashes agree in
them once in ``2^BITS``, which :func:`likeness` takes off again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5
BINS = 512
BITS = 4

# random odd factors per word of a shingle and per bin, and per bin a random order of all bins
FACTORS = np.random.default_rng(3).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BIN_FACTORS = np.random.default_rng(4).integers(0, 2**63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PROBES = np.random.default_rng(5).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
TRIED = [np.ascontiguousarray(PROBES[:, :count]) for count in (8, 64, BINS)]  # few bins are tried at first


def shingle_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per shingle: ASCII letters lower-cased, words split at ASCII white space.

    A text of fewer words is one shingle, and so is a text without words.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.full(size, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for i, factor in enumerate(FACTORS[:len(words)]):
        mixed += hashes[i:i + size] * factor
    for shift in (33, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ mixed >> np.uint64(32)


@lru_cache(maxsize=8)  # neighbouring rows often hold the same text
def fingerprint(text: bytes) -> bytes:
    """``BINS * BITS`` bits for a UTF-8 text; equal texts have equal fingerprints."""
    hashes = np.sort(shingle_hashes(text))
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, kept = np.zeros(BINS, bool), np.zeros(BINS, np.uint64)
    filled[bins[first]] = True
    kept[bins[first]] = hashes[first]
    empty = np.flatnonzero(~filled)
    for probes in TRIED:
        if not len(empty):
            break
        tried = probes[empty]
        source = tried[np.arange(len(empty)), filled[tried].argmax(1)]
        found = filled[source]
        kept[empty[found]] = kept[source[found]]
        empty = empty[~found]
    kept *= BIN_FACTORS
    low = (kept >> np.uint64(32)).astype(np.uint8)
    return np.packbits(np.unpackbits(low[:, None], axis=1, count=BITS, bitorder="little")).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles (Jaccard similarity) of two fingerprints, 0 to 1."""
    differing = np.unpackbits(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)).reshape(-1, BITS).any(1)
    chance = 2.0 ** -BITS
    return max(0.0, float(1 - differing.mean() - chance) / (1 - chance))


def with_fingerprints(df: DataFrame, texts: Mapping[str, str], alike: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add a binary fingerprint per entry of ``texts`` (new column: text column); text columns are dropped.

    An entry of ``alike`` (new column: two fingerprint columns) adds the
    likeness of two of them.  A null text counts as empty.  Rows and their
    order stay, and so do all other columns; a new column replaces one of the
    same name.
    """
    alike = alike or {}
    new, places = [*texts, *alike], [[list(texts).index(c) for c in pair] for pair in alike.values()]
    kept = [c for c in df.columns if c not in new and c not in texts.values()]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(c, T.BinaryType()) for c in texts]
                          + [T.StructField(c, T.DoubleType()) for c in alike])
    inputs = [F.coalesce(F.col(c), F.lit("")).cast("binary").alias(f"text {i}") for i, c in enumerate(texts.values())]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [[fingerprint(text.as_py()) for text in row] for row in zip(*batch.columns[len(kept):])]
            columns = [pa.array([p[i] for p in prints], pa.binary()) for i in range(len(texts))]
            columns += [pa.array([likeness(p[i], p[j]) for p in prints], pa.float64()) for i, j in places]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *columns], [*kept, *new])

    return df.select(*kept, *inputs).mapInArrow(add, schema)


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`likeness` of two stored fingerprint columns; null if one is null."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype="float64")
