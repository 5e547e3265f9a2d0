"""Secret scans against plain regular expressions. Every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import re

from ledgerline.llm import secrets
from ledgerline.llm.spans import spans_text
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MADE_UP = "Zk3xQ9vLm2Tb7RwP1sYd8NcF"
TEXTS = [None, "", "nothing here", "password=abc12345 é PASSWORD : 'short' token=secret=abcdefghij", "𝒳 token=api_key:abcdefgh12",
         "api_key= \"0123456789abcdef0123456789abcdef\"", "AKIAABCDEFGH1234 AKIAABC xAKIAAKIAABCDEFGHIJ", "é" * 9 + "f" * 40,
         "a" * 31 + " " + "b" * 32 + "." + "0" * 33, f"key {MADE_UP} end", "passwd=" * 3000, "ab " * 40_000 + "secret:hunter2hunter2",
         "token=\n12345678", "token==12345678", "TOKEN  =  12345678"]


def plain(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def test_known_secrets_equal_plain_expressions(spark):
    df = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, spans string")
    got = dict(secrets.find_secrets(df).select("id", spans_text(F.col("base"))).collect())
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_documents(spark, root):
    folder = f"{root}/sf0.001"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = {r["doc_id"]: r["base_sha256"] for r in secrets.document_secrets(spark, folder).collect()}
    assert got == {i: hashlib.sha256(plain(t).encode()).hexdigest() for i, t in texts.items()}


def test_ownership_separates_examples_from_live_values(spark):
    copied = "Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8"
    rows = [(i, f"see {copied} in the manual", f"owner{i}") for i in range(4)]
    rows += [(10, f"mine is {MADE_UP}", "owner1"), (11, f"again {MADE_UP} twice {MADE_UP}", "owner1"), (11, "password=abc12345", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted((r["id"], r["spans"], r["live"]) for r in secrets.find_secrets(df).select(
        "id", spans_text(F.col("spans")).alias("spans"), "live").collect())
    assert got == [(0, "", 0), (1, "", 0), (2, "", 0), (3, "", 0), (10, "token:8:32", 1),
                   (11, "assign:0:17", 1), (11, "token:6:30,token:37:61", 2)]
    assert secrets.find_secrets(df.limit(0)).count() == 0
