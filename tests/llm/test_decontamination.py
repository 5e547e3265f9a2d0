"""Benchmark leaks: exact, re-parameterised and inconsistent copies, against a plain search."""

from __future__ import annotations

from ledgerline.llm import decontamination as dc

ITEM = "If Anna buys 12 apples for 3 dollars and then Anna sells 5 apples to Boris, how much money is left over?"
RENAMED = "If Clara buys 77 apples for 9 euros and then Clara sells 4 apples to David, how much money is left over?"
MIXED = "If Clara buys 77 apples for 9 euros and then Edgar sells 77 apples to Clara, how much money is left over?"
FILLER = " ".join(f"filler{i}x word{i}y" for i in range(60))


def test_leaks_with_consistent_values_are_found(spark):
    texts = [ITEM, f"{FILLER} {RENAMED} {FILLER}", f"{FILLER}\n{ITEM.lower()}", MIXED, FILLER, None, "", "If Anna buys 12 apples",
             ITEM, "a " * 50_000 + ITEM]
    docs = spark.createDataFrame([(i if i != 8 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short to tell"), (4, "")], "item_id long, text string")
    got = {r["id"]: (r["item"], r["changed"]) for r in dc.contaminated_documents(docs, items).collect()}
    assert set(got) == {0, 1, 2, None, 9} and got[0] == (1, 0) and got[1][1] >= 5
    kept = dc.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 7]
    assert dc.drop_contaminated(docs.limit(0), items).count() == 0
    assert dc.drop_contaminated(docs, items.limit(0)).count() == len(texts)


def test_short_sentences_with_other_names_and_numbers_are_found(spark):
    item = "Anna has 12 apples. Boris has 5 apples. Clara has 3 apples. How many are there?"
    renamed = "David has 31 apples. Edgar has 8 apples. Fiona has 4 apples. How many are there?"
    short = "we count red and blue stones here"
    docs = spark.createDataFrame([(i, f"{'x ' * i}{renamed}") for i in range(4)] + [(4 + i, f"{'x ' * i}{short} today") for i in range(4)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, f"{short} today")], "item_id long, text string")
    got = {(r["id"], r["item"]) for r in dc.contaminated_documents(docs, items).collect()}
    assert got == {(i, 1 + i // 4) for i in range(8)}


def test_numbers_may_coincide_but_names_may_not(spark):
    item = "Then Anna puts 3 apples and 5 pears into the basket that Boris has brought along"
    texts = ["Then Clara puts 4 apples and 4 pears into the basket that David has brought along",
             "Then Clara puts 4 apples and 6 pears into the basket that Clara has brought along"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r["id"] for r in dc.contaminated_documents(docs, items).collect()] == [0]


def test_every_passage_of_the_benchmark_is_found(spark, root):
    folder = f"{root}/sf0.01"
    clean = lambda t: " ".join((t or "").lower().split())
    items = {r["item_id"]: clean(r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    items = {i: t for i, t in items.items() if len(t.split()) >= 12}
    want = {(r["doc_id"], i) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
            for i, t in items.items() if f" {t} " in f" {clean(r['text'])} "}
    got = {(r["doc_id"], i) for r in dc.leaked_benchmark_items(spark, folder).collect() for i in r["item_ids"]}
    assert want and want <= got and len(got) <= 1.5 * len(want)


def test_short_items_are_found_unchanged_only(spark):
    texts = [f"{FILLER} Name the 7 hills of Rome {FILLER}", "Name the 7 hills of Rome", "Name the 9 hills of Rome", "Name the 7 hills near Rome",
             "Who wrote it?", "so who wrote it? nobody"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Name the 7 hills of Rome"), (2, "Who wrote it?"), (3, "so who wrote it?")], "item_id long, text string")
    found = dc.contaminated_documents(docs, items)
    assert {(r["id"], r["item"]) for r in found.collect()} == {(0, 1), (1, 1), (5, 3)}
