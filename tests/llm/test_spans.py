"""Many matches in one text."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from ledgerline.llm.spans import pattern_spans


def test_texts_of_many_matches(spark):
    texts = ["é a1 " * n for n in (0, 1, 2, 3, 4, 5, 9, 10, 100)] + ["a1", "xa1", "a1x", "a22 " * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    spans = pattern_spans(F.col("text"), "a[0-9]+", lambda value: value != "a3")
    started = time.monotonic()
    found = dict(df.select("id", F.transform(spans, lambda s: F.struct(s["start"], s["end"]))).collect())
    assert time.monotonic() - started < 60
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i]] == [m.span() for m in re.finditer("a[0-9]+", text)]
