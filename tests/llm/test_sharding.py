"""Shards: exact sizes, gapless slots, every row once, and a uniform shuffle."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from ledgerline.llm import sharding


def test_sizes_slots_and_rows(spark):
    rows = [(i % 40 if i % 7 else None, "text" if i % 3 else None, "clash") for i in range(203)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = sharding.shuffle_into_shards(df, 16).collect()
    assert Counter(tuple(r["row"]) for r in got) == Counter(rows)
    sizes = Counter(r["shard"] for r in got)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(size))
    assert sharding.shuffle_into_shards(df.limit(0)).count() == 0
    assert sharding.shuffle_into_shards(df.limit(3)).count() == 3


def test_slots_run_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 10)
    got = sharding.shuffle_into_shards(spark.range(1000), 4).collect()
    for shard in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(250))
    order = np.array([r["row"]["id"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))])
    assert abs(np.corrcoef(order, np.arange(1000))[0, 1]) < 0.15


def test_matrix_follows_the_hypergeometric_law():
    draws = np.array([sharding.exchange_matrix([30, 50, 20], 4, s) for s in range(3000)])
    assert (draws.sum(2) == [30, 50, 20]).all() and (draws.sum(1) == 25).all()
    variance = 30 * 0.25 * 0.75 * (100 - 30) / 99
    assert abs(draws[:, 0, 0].var() / variance - 1) < 0.1 and abs(draws[:, 0, 0].mean() - 7.5) < 0.15
    sizes = sharding.exchange_matrix([33, 51, 20, 7, 0, 100, 1], 16, 0).sum(0)
    assert sizes.sum() == 212 and sizes.max() - sizes.min() <= 1


def test_every_outcome_has_its_exact_chance():
    room, rng = np.array([9, 5, 4]), np.random.default_rng(3)
    seen = Counter(tuple(sharding.deal(room, 10, rng).tolist()) for _ in range(40_000))
    for (a, b, c), times in seen.items():
        chance = math.comb(9, a) * math.comb(5, b) * math.comb(4, c) / math.comb(18, 10)
        assert a + b + c == 10 and abs(times - 40_000 * chance) < 5 * math.sqrt(40_000 * chance) + 1


def test_the_law_holds_for_tables_of_trillions_of_rows():
    rows = [10**12, 3 * 10**12, 7]
    draws = np.array([sharding.exchange_matrix(rows, 4, s) for s in range(2000)])
    assert (draws.sum(2) == rows).all() and (draws.sum(1) == 10**12 + np.array([2, 2, 2, 1])).all()
    variance = 10**12 * 0.25 * 0.75 * 0.75
    assert abs(draws[:, 0, 0].var() / variance - 1) < 0.15
