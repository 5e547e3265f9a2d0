"""Toxicity scores: exact neighbours, held-out accuracy, and no use of a row's own label."""

from __future__ import annotations

import math

import numpy as np

from ledgerline.llm import toxicity

# Mild made-up insults stand for toxic words.
BAD = ["blorghead", "snivelwort", "grumblefink"]


def made_up_texts(n):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "ri", "du", "pe", "vo")]
    rows = []
    for i in range(n):
        toxic = int(i % 5 == 0)
        text = list(rng.choice(words, int(rng.integers(10, 80))))
        for _ in range(3 * toxic):
            text.insert(int(rng.integers(len(text))), str(rng.choice(BAD)) + str(rng.choice(["", ".", "en"])))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_texts(400)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(1000, None, None), (1001, "", 0.1), (1002, "x " * 50_000, 0.1),
                                                                      (None, "blorghead " * 3, 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2] + [(i, y) for i, _, y in rows if i % 4 == 0] + [(7777, 1), (None, 1), (3, None)],
                                   "id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    scores = {r["row"]["doc_id"]: r["score"] for r in got}
    assert len(got) == 404 and all(0 <= s <= 1 for s in scores.values())
    truth = {i: y for i, _, y in rows if i % 4 == 2}
    assert all((scores[i] >= 0.7) == bool(y) for i, y in truth.items())
    assert scores[1000] == scores[1001] == scores[1002] < 0.2 and scores[None] > 0.7
    assert all(e["id"] != r["row"]["doc_id"] for r in got for e in r["evidence"])
    none = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert len({r["score"] for r in none}) == 1 and toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_block_maxima_lose_no_neighbour():
    rng = np.random.default_rng(6)
    terms = [f"t{k}" for k in range(30)]
    counts = [{int(t): int(rng.integers(1, 4)) for t in rng.choice(30, int(rng.integers(0, 6)), replace=False)} for _ in range(700)]
    index = toxicity.ExampleIndex(terms, list(range(700)), rng.integers(0, 2, 700).astype(float), counts, list(range(700)))

    def cosine(a, b):
        va, vb = (dict(zip(*index.vector(c))) for c in (a, b))
        return sum(va[t] * vb.get(t, 0.0) for t in va)

    for own in range(0, 700, 50):
        if counts[own]:
            want = sorted((cosine(counts[own], c) for k, c in enumerate(counts) if c and k != own), reverse=True)[:toxicity.NEIGHBOURS]
            got = [s for s, _ in index.nearest(counts[own], own)]
            assert all(math.isclose(a, b, abs_tol=1e-5) for a, b in zip(got, want)) and len(got) == len(want)


def test_equal_texts_score_alike(spark):
    rows = made_up_texts(200)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000 + i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "id long, toxic int")
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(scores[i] == scores[1000 + i] for i, _, _ in rows)
