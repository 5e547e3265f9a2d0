"""Packing: exact ids, whole coverage, no overlap, and few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing

ODD = [None, "", " ", "one", "Don't STOP!! it's", "a\x1cb \x85 c", "İ. ẞ, x́. Σας, é́,", "x\n\ny. \n z", "<|endoftext|> a",
       "word " * 5000, "9" * 3000, "ﬁ ﬀ. ½ Ⅷ", "same text", "same text", "a.b,c;d e*** f,***"]


@lru_cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


def reference_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def check_layout(rows, length):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length
    return len(by_sequence)


@pytest.mark.parametrize("length", [16, 2048])
def test_pieces_hold_every_id_once(spark, length):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(df, length=length).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["id"], r["piece"])):
        assert r["start"] == len(found[r["id"]]) and len(r["ids"]) == 4 * r["length"]
        found[r["id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert dict(found) == {k: reference_ids(t) for k, t in enumerate(ODD)}
    check_layout(rows, length)


def test_plan_uses_the_histogram_and_comes_close_to_the_bound():
    rng = np.random.default_rng(2)
    for sizes in (rng.integers(1, 2049, 5000), np.full(999, 700), rng.lognormal(6, 1, 20_000).astype(int).clip(1, 2048)):
        histogram = np.bincount(sizes, minlength=2049)
        plan = packing.packing_plan(histogram)
        used = np.zeros(2049, int)
        for pattern, repeats in plan:
            assert sum(pattern) <= 2048
            np.add.at(used, list(pattern), repeats)
        assert (used == histogram).all()
        least = max(-(-int(sizes.sum()) // 2048), -(-int((sizes > 682).sum()) // 2))
        assert sum(r for _, r in plan) <= 1.02 * least


def test_documents_table(spark, root):
    rows = packing.packed_documents(spark, f"{root}/sf0.001").collect()
    texts = dict(spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows[:300]:
        ids = reference_ids(texts[r["doc_id"]])[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert check_layout(rows, 2048) <= 1.01 * sum(r["length"] for r in rows) / 2048 + 1


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
