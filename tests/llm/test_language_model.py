"""Language model: counts and seating against plain versions, and better than the add-one baseline on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_model as lm


@pytest.mark.parametrize("frequent", [200_000, 3])
def test_counts_and_base_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    texts = ["the cat sat", "The cat sat on the mat", None, "", "Ünique wörd", "the the the", "the the the", "x " * 20_000, "new words only"]
    df = spark.createDataFrame([(i if i != 3 else None, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r["id"]: r for r in lm.score_corpus(df, F.coalesce(F.col("doc_id") == 8, F.lit(False))).collect()}
    words = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    seen = Counter(w for i, ws in enumerate(words) if i != 8 for w in ws)
    total = sum(seen.values())
    assert len(got) == len(texts)
    for i, ws in enumerate(words):
        r = got[i if i != 3 else None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws), rel_tol=1e-9)
        assert -1e9 < r["score"] < 0
    assert lm.score_corpus(df.limit(0), F.lit(False)).count() == 0
    assert lm.score_corpus(df, F.lit(True)).where("n_known = 0").count() == len(texts)


def test_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.5, 60) if x < 500) for _ in range(50)]
    rows = [(i, t.encode(), False) for i, t in enumerate(texts)]
    model = lm.LanguageModel(spark.createDataFrame(rows, "id int, text binary, held boolean"))
    shares = {r["word"]: r["share"] for r in model.words.collect()}
    assert math.isclose(sum(shares.values()) + model.unknown, 1, rel_tol=1e-9)
    for batch in model.pairs.toArrow().combine_chunks().to_batches():
        pairs = lm.Pairs(batch)
        customers, kept, fresh = model.house.predict(pairs, rng)
        assert len(customers) == len(shares) and customers.min() > 0
        assert np.allclose(np.bincount(pairs.row, kept) + fresh, 1, atol=0.05)


def test_the_word_before_is_the_context(spark):
    # Made-up texts: every word before ends alike, and only the whole word tells what follows.
    rows = [(i, f"k{i % 20}ing v{i % 20}", False) for i in range(2000)]
    rows += [(5000, "k3ing v3", True), (5001, "k4ing v3", True), (5002, "k3ing v4", True)]
    df = spark.createDataFrame(rows, "doc_id int, text string, out boolean")
    got = {r["id"]: r["score"] for r in lm.score_corpus(df, F.col("out")).where("id >= 5000").collect()}
    assert got[5000] > got[5001] + 1 and got[5000] > got[5002] + 1


def test_groups_of_a_frequent_context_give_the_same_scores(spark, monkeypatch):
    texts = [f"a w{i % 7} a x{i % 5} b{i % 300}" for i in range(900)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scores = []
    for size in (20_000, 50):
        monkeypatch.setattr(lm, "GROUP", size)
        scores.append({r["id"]: (r["n_known"], r["base_score"], r["score"]) for r in lm.score_corpus(df, F.col("doc_id") % 7 == 2).collect()})
    for i, (known, base, score) in scores[0].items():
        assert scores[1][i][0] == known and math.isclose(scores[1][i][1], base) and math.isclose(scores[1][i][2], score, rel_tol=0.1)
    assert math.isclose(*(sum(s[2] for s in part.values()) for part in scores), rel_tol=0.05)


def test_reseating_draws_tables_as_they_are_likely():
    n, weight, rng = 6, 0.8, np.random.default_rng(3)
    ways = {1: 1.0}     # of seating n customers at k tables
    for size in range(1, n):
        ways = {k: ways.get(k - 1, 0) + (size - lm.DISCOUNT * k) * ways.get(k, 0) for k in range(1, size + 2)}
    likely = np.array([ways[k] * weight**k for k in range(1, n + 1)])
    customers = np.full(200_000, n)
    seats = lm.propose_tables(customers, np.float64(weight), rng)
    for _ in range(12):
        seats = lm.reseat(seats, customers, np.float64(weight), rng)
    assert np.allclose(np.bincount(seats[0], minlength=n + 1)[1:] / len(customers), likely / likely.sum(), atol=0.005)


def test_seating_follows_the_expected_number_of_tables():
    rng = np.random.default_rng(1)
    tables = lm.seat_tables(np.full(4000, 40), np.float64(0.9), rng)
    expected, held = 1.0, np.ones(200_000)
    for n in range(1, 40):
        held += rng.random(len(held)) < 0.9 / (0.9 + n - lm.DISCOUNT * held)
    assert abs(tables.mean() - held.mean()) < 0.1 and expected <= tables.min()


def test_held_out_documents_beat_the_baseline(spark, root):
    rows = lm.document_likelihood(spark, f"{root}/sf0.01").collect()
    held = [r for r in rows if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2) for r in rows)
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_words_are_split_at_ascii_white_space_only():
    texts = [b" a  B\x0b\x0cc\r\n d \x1c e\x85 ", b"", None, b"  ", b"\xff\xfe X", "ÉA b".encode()]
    words, sizes = lm.split_words(pa.array([b"skipped", *texts], pa.binary()).slice(1))
    want = [(t or b"").lower().split() for t in texts]
    assert words.view(pa.binary()).to_pylist() == [w for ws in want for w in ws] and sizes.tolist() == [len(ws) + 1 for ws in want]


def test_each_token_is_kept_once(spark):
    # Made-up texts whose pairs of words hardly repeat.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 3000, 500)) for _ in range(400)]
    model = lm.LanguageModel(spark.createDataFrame([(i, t.encode(), False) for i, t in enumerate(texts)], "id int, text binary, held boolean"))
    rows = model.groups.where("pairs IS NOT NULL").collect()
    assert sum(lm.unpacked(r["pairs"])["customers"].sum() for r in rows) == model.tokens == 400 * 501
    assert sum(len(r["pairs"]) + len(r["seats"]) for r in rows) < 12 * model.tokens
