"""Exact neighbours against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import nearest


def brute_force(rows, step, k):
    kept = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = min(kept.get(i, v), v)
    kept = {i: [math.floor(256 * float(x)) for x in v] for i, v in kept.items()}
    found = []
    for q, v in kept.items():
        if q % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in kept.items() if i != q and len(w) == len(v))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows", [8192, 60])
def test_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 20)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.3, (6, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(0, 0.05, 8)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(30)]  # ties
    rows += [(400, None), (405, [1.0, None]), (410, [math.nan] * 8), (415, [math.inf] * 8), (None, [0.0] * 8),
             (420, []), (425, [1.0, 2.0]), (426, [2.0, 2.0]), (430, [3e9] * 8), rows[5], (5, rows[9][1])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = nearest.top_k_inner_product(df, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 5, 5)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.top_k_inner_product(df, F.col("vec_id") % 5 == 0).count() == 0
