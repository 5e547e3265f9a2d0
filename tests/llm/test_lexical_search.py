"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import rank_documents, terms_of


def every_score(docs, items, k):
    docs = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    holding = Counter(t for _, terms in docs for t in terms)
    number, length = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms_of(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for i, counts in docs:
            m = 10 + 90 * sum(counts.values()) * number // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if counts[t])
            scores += [(-score, i)] if score > 0 else []
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows, block_terms", [(16384, 200_000), (20, 5)])
def test_equals_scoring_every_document(spark, monkeypatch, shard_rows, block_terms):
    monkeypatch.setattr(lexical_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "SPLITS", 3)
    rng = random.Random(4)
    words = [f"w{int(rng.expovariate(0.05))}" for _ in range(4000)]
    text = lambda most: " ".join(rng.choices(words, k=rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(400)]
    docs += [(400 + i, docs[i % 7][1]) for i in range(60)] + [docs[3], (3, "w1 w2"), (900, None), (901, ""), (902, " .,!"),
             (903, "W1 W2,w3"), (904, "w5 " * 30_000), (None, "w1 w1")]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "?!"), (22, "nowhere"), (None, "w1"), (3, "w9 w8"), (23, "Ä w5")]
    spread = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, item_id string").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, id int")
    assert sorted(tuple(r) for r in rank_documents(spread, asked, 4).collect()) == every_score(docs, items, 4)


def test_terms_split_at_ascii_marks_and_keep_other_letters():
    assert terms_of("Ab-c_D ÉÉ9\tx\x7fy z") == [b"ab", b"c", b"d", "ÉÉ9".encode(), b"x", "y z".encode()]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(none, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
