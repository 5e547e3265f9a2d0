"""Near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from ledgerline.llm import near_duplicates as nd
from ledgerline.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, max_bits):
    """Smallest id reachable over fingerprints within ``max_bits``, by comparing all pairs."""
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if bin(prints[i] ^ prints[j]).count("1") <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def texts():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(12)]
    near = [b.replace(b.split()[k], "changed", 1) for b in base[:6] for k in (3, 40)]
    odd = [None, "", "  \n\t ", "one", "One", "ONE two THREE", "Ä é x y z", "é", "a b c d", "x " * 30_000]
    return base + base[:4] + near + odd


def test_fingerprints_and_groups_equal_the_plain_version(spark):
    rows = [(i * 3 % 101, t, "kept out") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["id"]: (r["fingerprint"], r["component_id"]) for r in nd.near_duplicate_groups(df).collect()}
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    labels = plain_components([r[0] for r in rows], prints, 4)
    assert got == {r[0]: (f"{p:016x}", c) for r, p, c in zip(rows, prints, labels)}


@pytest.mark.parametrize("cell_rows", [4096, 5])
def test_links_within_hot_buckets(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nd, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 2**62))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(64, int(rng.integers(0, 7)), replace=False)) for _ in range(60)}
    prints |= {int(x) for x in rng.integers(0, 2**62, 40)}
    prints = sorted(p - 2**64 if p >> 63 else p for p in prints)
    edges = nd.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    want = plain_components(prints, [p % 2**64 for p in prints], 4)
    assert [roots.get(p, p) for p in prints] == want


def test_finer_blocks_for_more_fingerprints():
    assert len(nd._block_masks(1000, 4)) == 5
    masks = nd._block_masks(10**9, 4)
    assert len(masks) > 5
    rng = np.random.default_rng(1)
    for _ in range(200):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, 7), (300, 301), (301, 300)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {301: 300}


def test_one_document_of_each_group_stays(spark):
    copy = " ".join(f"w{i}" for i in range(50))
    rows = [(5, copy, "a"), (2, copy, "b"), (2, copy, "b"), (9, "other words here", "c"), (None, "", "d"),
            (None, None, "e"), (None, "no id at all", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = sorted((r["component_id"] for r in nd.drop_near_duplicates(df).collect()))
    assert kept[:2] == ["b", "c"] and kept[-1] == "f" and len(kept) == 4
    assert nd.drop_near_duplicates(df.limit(0)).columns == df.columns and nd.drop_near_duplicates(df.limit(0)).count() == 0


def test_groups_that_share_an_id_stay_apart(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    df = spark.createDataFrame([(1, one), (1, other), (2, one), (3, other)], "doc_id long, text string")
    assert sorted(tuple(r) for r in nd.drop_near_duplicates(df).collect()) == sorted([(1, one), (1, other)])
