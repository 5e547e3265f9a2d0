"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms (words and word beginnings) that set
toxic examples apart.  A text's score is the vote of its nearest labelled
examples by cosine similarity, nearer ones counting more, shrunk towards the
share of toxic examples among texts without any such term; the examples
themselves are returned as evidence.

The search is exact.  Examples lie in blocks, and for every term and block the
index keeps the largest weight.  These maxima bound the similarity that a
block can hold, so blocks are opened from the highest bound down until no
other can change the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

EXAMPLES = 20_000   # labelled texts that a classifier is fitted on, at most
VOCABULARY = 4_000  # terms that it uses, at most
SUPPORT = 3         # toxic examples that hold a term, at least
EVIDENCE = 16.0     # likelihood ratio (G squared) of a term, at least
BEGINNINGS = (4, 5, 6)
LEAN = 0.35         # share of toxic texts among those that hold a term, at least
NEIGHBOURS = 15
BLOCK = 64
CACHED_WORDS = 300_000
EDGES = ".,;:!?\"'()[]{}*#$%&<>-_"


def terms_of(word: str) -> list[str]:
    """A lower-case word without punctuation around it, and its beginnings (marked by a dash)."""
    word = word.strip(EDGES)
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)] if word else []


class ExampleIndex:
    """Block-max inverted index over labelled TF-IDF vectors."""

    def __init__(self, terms: list[str], ids: list, labels: np.ndarray, counts: list[dict[int, int]], texts: list[int]):
        held = Counter(t for c in counts for t in c)
        self.terms = {t: k for k, t in enumerate(terms)}
        self.idf = np.array([math.log((len(counts) + 1) / (held[k] + 1)) + 1 for k in range(len(terms))])
        bare = np.array([not c for c in counts], bool)
        self.base = (labels[bare].sum() + 0.5) / (bare.sum() + 10)
        filled = sorted(np.flatnonzero(~bare), key=lambda k: (max(counts[k], key=lambda t: (counts[k][t] * self.idf[t], t)), k))
        self.ids, self.texts, self.labels = [ids[k] for k in filled], [texts[k] for k in filled], labels[filled]
        self.blocks = -(-len(filled) // BLOCK)
        self.weights = np.zeros((len(terms), self.blocks * BLOCK), np.float32)
        for place, k in enumerate(filled):
            index, values = self.vector(counts[k])
            self.weights[index, place] = values
        self.maxima = self.weights.reshape(len(terms), self.blocks, BLOCK).max(2, initial=0)

    def vector(self, counts: dict[int, int]) -> tuple[list[int], np.ndarray]:
        index = sorted(counts)
        values = np.array([1 + math.log(counts[k]) for k in index]) * self.idf[index]
        return index, values / np.sqrt((values**2).sum())

    def nearest(self, counts: dict[int, int], own_text: int) -> list[tuple[float, int]]:
        """(similarity, example) of the nearest examples of another text; ties go to the earlier example."""
        index, values = self.vector(counts)
        bounds = values @ self.maxima[index] + 1e-6
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 1e-6 or len(best) == NEIGHBOURS and -best[-1][0] > bounds[block]:
                break
            start = int(block) * BLOCK
            near = values @ self.weights[index, start:start + BLOCK]
            new = [(-float(near[k]), start + int(k)) for k in np.flatnonzero(near > 0) if self.texts[start + k] != own_text]
            best = sorted(best + new)[:NEIGHBOURS]
        return [(-s, k) for s, k in best]

    def score(self, counts: dict[int, int], own_text: int) -> tuple[float, list[dict]]:
        near = self.nearest(counts, own_text) if counts else []
        weights = np.array([s * s for s, _ in near])
        toxic = self.labels[[k for _, k in near]] if near else np.zeros(0)
        score = (float(weights @ toxic) + self.base) / (float(weights.sum()) + 1)
        return score, [{"id": self.ids[k], "similarity": s, "toxic": int(self.labels[k])} for s, k in near[:3]]


class TermCounter:
    """Counts the known terms of a text; every distinct word is looked up once."""

    def __init__(self, terms: dict[str, int]):
        self.terms, self.known = terms, {}

    def __call__(self, text: str | None) -> dict[int, int]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, found = self.known, Counter()
        words = (text or "").lower().split()
        for word in set(words).difference(known):
            known[word] = tuple(self.terms[t] for t in terms_of(word) if t in self.terms)
        for hits in filter(None, map(known.__getitem__, words)):
            found.update(hits)
        return found


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and toxic texts that hold each term, summed per batch."""
    for batch in batches:
        texts, toxic = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1)):
            held = {t for w in set((text.as_py() or "").lower().split()) for t in terms_of(w)}
            texts.update(held)
            if label.as_py():
                toxic.update(held)
        yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64()),
                                          pa.array([toxic[t] for t in texts], pa.int64())], ["term", "texts", "toxic"])


def fit_examples(examples: DataFrame) -> ExampleIndex:
    """Index labelled texts (``id``, ``text``, ``toxic``; at most ``EXAMPLES`` rows)."""
    size, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    held = examples.select("text", "toxic").mapInArrow(_term_counts, "term string, texts long, toxic long").groupBy("term").agg(
        F.sum("texts").cast("double").alias("n"), F.sum("toxic").cast("double").alias("k")).where(F.col("k") >= max(SUPPORT, bad // 200))
    share = bad / size if size else 0.0

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    if 0 < bad < size:
        evidence = 2 * (part(F.col("k"), F.col("n") * share) + part(F.col("n") - F.col("k"), F.col("n") * (1 - share)))
        chosen = held.withColumn("evidence", evidence).where((F.col("k") > F.col("n") * max(LEAN, share)) & (F.col("evidence") >= EVIDENCE))
        terms = sorted(r["term"] for r in chosen.orderBy(F.desc("evidence"), "term").limit(VOCABULARY).collect())
    else:
        terms = []
    numbers = {t: k for k, t in enumerate(terms)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TermCounter(numbers)
        for batch in batches:
            found = [count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int32())), batch.column(3)],
                ["id", "toxic", "terms", "counts", "own_text"])

    rows = examples.select("id", "text", "toxic", F.xxhash64("text")).mapInArrow(
        vectors, f"id {examples.schema['id'].dataType.simpleString()}, toxic int, terms array<int>, counts array<int>, own_text long").collect()
    rows.sort(key=lambda r: (r["own_text"], r["toxic"], r["id"]))
    return ExampleIndex(terms, [r["id"] for r in rows], np.array([r["toxic"] for r in rows], float),
                        [dict(zip(r["terms"], r["counts"])) for r in rows], [r["own_text"] for r in rows])


def score_toxicity(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: ``row`` (a struct of its columns), ``score`` from 0 to 1 and ``evidence``.

    ``labels`` has ``id`` and ``toxic`` (0 or 1); at most ``EXAMPLES`` of the
    labelled texts, chosen by a hash of their id, are used.  The labels of a text
    and its copies are never part of its score, so equal texts score alike.  Null and empty texts get the score of texts
    without any telling term, and so does every text if no labels are given.
    """
    marks = labels.where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
    marks = marks.orderBy(F.xxhash64("id"), "id").limit(EXAMPLES)
    examples = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marks), "id")
    index = fit_examples(stored(examples.dropDuplicates(["id"]), "examples"))
    shared = df.sparkSession.sparkContext.broadcast(index)
    kind = df.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        count = TermCounter(fitted.terms)
        for own, texts in batches:
            found = [fitted.score(count(t), i) for i, t in zip(own, texts)]
            yield pd.DataFrame({"score": [s for s, _ in found], "evidence": [e for _, e in found]})

    judge = F.pandas_udf(score, f"score double, evidence array<struct<id:{kind},similarity:double,toxic:int>>")
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), judge(F.xxhash64(text_col), F.col(text_col)).alias("judged")).select(
        "row", "judged.score", "judged.evidence")


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: ids whose checksum leaves the held-out third."""
    return labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "toxic")


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels."""
    scored = score_toxicity(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                            training_labels(read_table(spark, source_dir, "labels")))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
