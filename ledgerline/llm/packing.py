"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence is cut into full pieces and a rest; every
other document stays whole.  Packing needs only the histogram of piece
lengths, which has at most one entry per possible length whatever the size of
the corpus.  The plan is a list of patterns (a few lengths that share one
sequence) with repeat counts:

1. patterns of one to four lengths that fill a sequence are enumerated;
2. non-negative least squares fits their repeat counts to the histogram;
3. counts are rounded down and held within the histogram;
4. what remains is packed by best fit, again as patterns with repeats.

Each piece then finds its place from its length and its rank among the pieces
of that length, without any piece passing through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 600_000
STOPS = '.,;:!?"#$%&*()-'  # punctuation that may end a word
FIT_STEPS = 300
BLEND = 24      # partner lengths tried for the second and third place of a pattern


class _ByteLetters(dict):
    """Letters as the vocabulary spells them, found on first use."""

    def __init__(self, tokenizer):
        super().__init__()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self._split(chr(code))[0][0]
        return self[code]


class WordTokenizer:
    """Token ids of a text as little-endian unsigned 32-bit bytes.

    For byte-level vocabularies that ignore case and never join a letter with
    white space or punctuation: the ids of a text are those of its words in
    order, so a distinct word is encoded once, and again only after
    ``CACHED_WORDS`` others.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _ByteLetters(self._tokenizer)
        self._known: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and is_normalized("NFC", word):  # only merges are left to do
            ids = [t.id for t in self._merge(word.translate(self._letters))]
        else:
            ids = self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def _learn(self, word: str) -> bytes:
        known = self._known
        stem = word.rstrip(STOPS)
        if not stem[-1:].lower().isalpha():
            stem = word
        parts = []
        for part in (stem.lower() if stem.isascii() else stem, word[len(stem):]):
            if part and (ids := known.get(part)) is None:
                ids = known[part] = self._ids(part)
            parts.append(ids if part else b"")
        known[word] = b"".join(parts)
        return known[word]

    def encode(self, text: str) -> bytes:
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known, learn = self._known.get, self._learn
        return b"".join([known(w) or learn(w) for w in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer with its known words, shared by the tasks of one Python worker."""
    return WordTokenizer(path)


def token_pieces(df: DataFrame, id_col: str, text_col: str, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """Cut each document's ids, ended by ``end_id``, into pieces of at most ``length``.

    ``lane`` and ``lane_rank`` number the pieces of one length within a task;
    they hold only for the written result.
    """
    kind = df.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        lane, ranks = TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            for part in range(0, len(batch), 512):
                ids, texts = (c.slice(part, 512) for c in batch.columns)
                rows = []
                for k, text in enumerate(texts):
                    tokens = tokenizer.encode(text.as_py() or "") + end
                    for piece, start in enumerate(range(0, len(tokens), 4 * length)):
                        found = tokens[start:start + 4 * length]
                        size = len(found) // 4
                        rows.append((k, piece, start // 4, size, found, ranks[size]))
                        ranks[size] += 1
                k, piece, start, size, found, rank = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(k)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(found, pa.binary()), pa.array([lane] * len(k), pa.int32()),
                     pa.array(rank, pa.int64())], ["id", "piece", "start", "length", "ids", "lane", "lane_rank"])

    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids binary, lane int, lane_rank long")


def fill_patterns(present: np.ndarray, length: int) -> np.ndarray:
    """Patterns of one to four of the ``present`` lengths (descending, zero for an empty place) that fill a sequence.

    The last place takes the longest present length that fits.
    """
    fits = np.zeros(length + 1, np.int64)
    fits[present] = present
    fits = np.maximum.accumulate(fits)
    spread = np.unique(present[np.linspace(0, len(present) - 1, BLEND).astype(int)])
    one = np.stack([present, *[np.zeros_like(present)] * 3], 1)
    found = []
    for places in range(3):
        rest = length - one.sum(1)
        full = one.copy()
        full[:, places + 1] = fits[rest]
        found.append(full)
        if places == 2:
            break
        one = np.repeat(one, len(spread), 0)
        one[:, places + 1] = np.tile(spread, len(one) // len(spread))
        one = one[one.sum(1) < length]
    every = -np.sort(-np.concatenate(found), 1)
    every = every[every.sum(1) >= length - 1]
    return np.unique(every, axis=0)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths sum to the histogram.

    Multiplicative updates keep the repeats non-negative and lower the squared
    error at every step.
    """
    used = (patterns > 0).astype(float)

    def lengths_of(repeats):
        return np.bincount(patterns.ravel(), (used * repeats[:, None]).ravel(), len(histogram))

    def pull(values):
        return (values[patterns] * used).sum(1)

    target = pull(histogram.astype(float))
    repeats = np.where(target > 0, histogram.sum() / (4.0 * max(1, len(patterns))), 0.0)
    for _ in range(FIT_STEPS):
        repeats *= target / np.maximum(pull(lengths_of(repeats)), 1e-12)
    return repeats


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with repeat counts that use every piece of ``histogram`` (count by length) once."""
    length, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(pattern: tuple[int, ...], most: int | None = None) -> None:
        sizes, times = np.unique(pattern, return_counts=True)
        repeats = int((left[sizes] // times).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats > 0:
            left[sizes] -= repeats * times
            plan.append((pattern, repeats))

    if left[length]:
        take((length,))
    present = np.flatnonzero(left)
    if len(present):
        patterns = fill_patterns(present, length)
        if len(patterns):
            repeats = np.floor(fit_counts(patterns, left)).astype(np.int64)
            for k in np.argsort(-repeats, kind="stable"):
                if repeats[k] < 1:
                    break
                take(tuple(int(x) for x in patterns[k] if x), int(repeats[k]))
    while left.any():
        pattern, space, spare = [], length, left.copy()
        while len(fitting := np.flatnonzero(spare[:space + 1])):
            size = int(fitting[-1])
            times = int(min(spare[size], space // size))
            pattern += [size] * times
            spare[size] -= times
            space -= times * size
        take(tuple(pattern))
    return plan


def place_pieces(plan: list[tuple[tuple[int, ...], int]], length: int):
    """A function of (lengths, ranks) that gives each piece its sequence and its offset there."""
    rows, sequences, used = [], 0, [0] * (length + 1)
    for pattern, repeats in plan:
        offset = 0
        for size in pattern:
            rows.append((size, used[size], sequences, offset))
            used[size] += repeats
            offset += size
        sequences += repeats
    size, rank, sequence, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    keys = size * 2**48 + rank

    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        k = np.searchsorted(keys, sizes.to_numpy() * 2**48 + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[k] + ranks.to_numpy() - rank[k], "offset": offset[k]})

    return place


def pack_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, tokenizer_path: str | None = None,
                   length: int = 2048, end_id: int = 0, content: Column | None = None) -> DataFrame:
    """Pack documents into as few sequences of at most ``length`` tokens as the plan finds.

    Returns one row per piece: ``id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), and its
    place ``sequence_id``, ``offset``.  A null or empty text is one piece
    holding only ``end_id``; repeated rows are packed each; an empty table
    gives no rows.  ``content``, an expression over ``ids``, is returned in
    their place (with its own name) and computed before any row moves, so a
    checksum spares the shuffle of all ids.  ``tokenizer_path`` defaults to the word-level vocabulary in
    the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    content = F.col("ids") if content is None else content
    pieces = stored(token_pieces(df, id_col, text_col, path, length, end_id).select(
        "id", "piece", "start", "length", F.struct(content).alias("content"), "lane", "lane_rank"), "pieces")
    lanes = pieces.groupBy("length", "lane").count()
    histogram = np.zeros(length + 1, np.int64)
    for row in lanes.groupBy("length").agg(F.sum("count").alias("pieces")).collect():  # at most ``length`` rows
        histogram[row["length"]] = row["pieces"]
    place = F.pandas_udf(place_pieces(packing_plan(histogram), length), "sequence_id long, offset long")
    earlier = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    first = lanes.select("length", "lane", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_rank"))
    return pieces.join(first, ["length", "lane"]).withColumn(
        "place", place("length", F.col("first_rank") + F.col("lane_rank"))).select(
        "id", "piece", "start", "length", "content.*", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, source_dir, "documents"), content=F.crc32("ids").alias("ids_crc32"))
    return packed.withColumnRenamed("id", "doc_id")
