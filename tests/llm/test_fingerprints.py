"""Estimated likeness against the true share of common shingles."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import BINS, BITS, fingerprint, fingerprint_likeness, with_fingerprints


def shared(a: str, b: str) -> float:
    sets = []
    for text in (a, b):
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_estimates_follow_the_true_similarity(spark):
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    pairs = []
    for size in [1, 3, 5, 6, 8, 12, 40, 300, 2000] * 12:
        base = words(size)
        pairs.append((" ".join(base), " ".join(base[:round(size * rng.random())] + words(size // 3))))
    df = with_fingerprints(spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "id int, a string, b string, text string"),
                           {"fa": "a", "fb": "b"}, {"near": ("fa", "fb")})
    assert df.columns == ["id", "text", "fa", "fb", "near"]
    found = {r["id"]: r["near"] for r in df.collect()}
    assert found == {r[0]: r[1] for r in df.select("id", fingerprint_likeness("fa", "fb")).collect()}
    errors = np.array([found[i] - shared(a, b) for i, (a, b) in enumerate(pairs)])
    assert abs(errors).max() < 0.15 and abs(errors.mean()) < 0.01


def test_different_texts_of_one_shingle_are_unlike():
    rng = random.Random(3)
    prints = [np.unpackbits(np.frombuffer(fingerprint(rng.randbytes(8).hex().encode()), np.uint8)).reshape(-1, BITS) for _ in range(300)]
    agreeing = [(a == b).all(1).mean() for a, b in zip(prints, prints[1:])]
    assert abs(np.mean(agreeing) - 2.0**-BITS) < 0.01 and max(agreeing) < 0.15


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a  B "), (6, "long " * 200_000)]
    df = with_fingerprints(spark.createDataFrame(rows, "id int, text string"), {"text": "text"})
    found = {r["id"]: bytes(r["text"]) for r in df.collect()}
    assert found[1] == found[2] == found[3] != found[4] == found[5]
    assert {len(f) for f in found.values()} == {BINS * BITS // 8}
    assert df.limit(0).count() == 0
    assert df.select(fingerprint_likeness("text", F.lit(None).cast("binary")).alias("l")).where("l IS NOT NULL").isEmpty()
