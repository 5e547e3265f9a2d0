"""Personal data against plain regular expressions. Every address and number here is made up for the test."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ledgerline.llm import personal_data
from ledgerline.llm.spans import spans_text

TEXTS = [None, "", "plain words", "é a.b@mail.example.com, x@y, a@b.c_d@e.f.g. @@ a@b..c a@-.-", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.255 1.2.3",
         "4111 1111 1111 1111 and 4111-1111-1111-1112 12 4111111111111111 4111111111111111", "+1 (386) 555-3733 +123 +1 23456789) x +49.30.1234567-",
         "𝒳𝒳 +12345678901234567 10.0.0.1:80", "9" * 20_000, "a" * 50_000, "1 " * 20_000, "a.b" * 9000 + "@x.org", "1." * 9000, "mail+tag%x@a-b.co\n@c.d"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p[-9:]) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    if "@" not in text:
        kinds = kinds[1:]  # a long run without the sign would take quadratic time
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, keep in kinds for m in re.finditer(p, text) if keep(m[0]))


def test_entities_equal_plain_expressions(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = dict(personal_data.find_personal_data(df).select("row.doc_id", spans_text(F.col("base"))).collect())
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_documents(spark, root):
    folder = f"{root}/sf0.001"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = {r["doc_id"]: r["base_sha256"] for r in personal_data.document_personal_data(spark, folder).collect()}
    assert got == {i: hashlib.sha256(plain(t).encode()).hexdigest() for i, t in texts.items()}


def test_words_that_disclose_an_entity_go_with_it(spark):
    rows = [(i, f"day {i} the Zorbla of team{i} a@mail.example.com wrote x{i} on the list", "k") for i in range(5)]
    rows += [(9, "day 1 the list was long and the team wrote", "k"), (8, None, "k"), (7, "", "k"), (7, "", "k")]
    rows += [(20 + i, f"the {i} list of day on wrote", "k") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, base string")
    clean = personal_data.sanitise(df)
    assert clean.columns == df.columns
    got = sorted(map(tuple, clean.collect()), key=str)
    want = [(i, f"day {i} the [TERM] of team{i} [EMAIL] wrote x{i} on the list", "k") for i in range(5)] + rows[5:]
    assert got == sorted(want, key=str)
    assert personal_data.sanitise(df.limit(0)).count() == 0


def test_disclosing_words_go_from_the_whole_document(spark):
    far = " ".join(["the list of day on wrote"] * 10)
    rows = [(i, f"Zorbla+\\E day {i} {far} a@mail.example.com {far} zorbla+\\e on") for i in range(4)]
    rows += [(20 + i, f"the {i} list of day on wrote") for i in range(60)]
    got = dict(personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: t.replace("Zorbla+\\E", "[TERM]").replace("zorbla+\\e", "[TERM]").replace("a@mail.example.com", "[EMAIL]")
                   for i, t in rows}


def test_copies_do_not_count_against_a_disclosing_word(spark):
    rows = [(i, f"Zorbla a@mail.example.com wrote {i}") for i in [0, 1, *[2] * 100]]
    rows += [(200 + i, f"somebody wrote {i % 7} today") for i in range(900)]
    got = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("text like '[TERM] [EMAIL] wrote%'").count() == 102


def test_overlapping_spans_leave_one_mark(spark):
    spans = F.array(*[F.struct(F.lit(s).cast("long").alias("start"), F.lit(e).cast("long").alias("end"), F.lit(k).alias("kind"))
                      for s, e, k in ((4, 8, "phone"), (2, 6, "card"), (9, 10, "ip"))])
    assert spark.range(1).select(personal_data.sanitised_text(F.lit("0123456789ab"), spans)).first()[0] == "01[CARD]8[IP]ab"
