"""Secrets in texts, told apart from published examples by who holds them.

Credentials of known shape are always reported.  Other long random-looking
tokens are candidates: hashes of all candidates are counted over the corpus by
distinct repositories and owners.  A value that many owners hold is a copied
example; one that a single owner holds looks live and is reported too.  Every
span is labelled by the same counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import count_kind, of_kind, pattern_spans, spans_text
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+"


def known_secrets(text: Column) -> Column:
    """Spans of credential assignments, cloud access keys and long hexadecimal values, by start, then kind."""
    value = lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 8
    return F.array_sort(F.concat(
        of_kind("assign", 0, pattern_spans(text, ASSIGN, value)),
        of_kind("access", 1, pattern_spans(text, ACCESS, lambda v: F.length(v) >= 16, F.contains(text, F.lit("AKIA")))),
        of_kind("hex", 2, pattern_spans(text, HEX, lambda v: F.length(v) >= 32, text.rlike("[0-9a-f]{32}")))),
        _by_start)


def _by_start(a: Column, b: Column) -> Column:
    return (F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
            .otherwise(F.signum(a["rank"] - b["rank"]).cast("int")))


def random_tokens(text: Column) -> Column:
    """Long tokens that mix digits and letters in many changes, such as keys of unknown services."""
    changes = lambda v: F.length(F.regexp_replace(v, "[0-9]++|[a-z]++|[A-Z]++|[^0-9A-Za-z]++", "#"))
    return of_kind("token", 3, pattern_spans(text, TOKEN, lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]") & (changes(v) >= 6)))


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, repository_col: str = "source",
                 owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """Secrets of every row: ``id``, ``base`` and ``spans`` (arrays by start, then kind).

    ``spans`` adds to the base spans the random-looking tokens outside them that
    fewer than ``example_owners`` owners and repositories hold.  ``live`` counts
    the spans so held.  A null or empty text has no spans; a null owner counts
    as one owner; rows keep their number.
    """
    text = F.col(text_col)
    rows = df.select(F.col(id_col).alias("id"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
                     known_secrets(text).alias("base"), random_tokens(text).alias("tokens"))
    outside = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))
    rows = stored(rows.select("id", "repository", "owner", "base", F.concat("base", outside).alias("all"),
                              F.monotonically_increasing_id().alias("row")), "secrets")
    found = rows.select("row", "repository", "owner", F.explode("all").alias("span")).withColumn(
        "hash", F.sha2(F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", ASSIGN, 2))
                       .otherwise(F.col("span.value")), 256))
    holders = found.groupBy("hash", "repository", "owner").agg(F.lit(1).alias("one")).groupBy("hash").agg(
        F.greatest(F.count_distinct(F.coalesce("owner", F.lit(""))),
                   F.count_distinct(F.coalesce("repository", F.lit("")))).alias("holders"))
    judged = found.join(holders, "hash").withColumn("live", F.col("holders") < example_owners)
    judged = judged.where((F.col("span.rank") < 3) | F.col("live")).groupBy("row").agg(
        F.collect_list("span").alias("spans"), F.count_if("live").alias("live"))
    return rows.join(judged, "row", "left").select(
        "id", "base", F.array_sort(F.coalesce("spans", "base"), _by_start).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("live"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, as counts, places and a checksum of the places of known kinds."""
    return find_secrets(read_table(spark, source_dir, "documents")).select(
        F.col("id").alias("doc_id"), *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"), "live")
