"""Find personal data, and the words that would give it away, and remove both.

E-mail and IP addresses, card and phone numbers are protected entities.  A
word that shares documents with an entity can reveal it too.  How much it
reveals is measured over the whole corpus: the pointwise mutual information of
word and entity, as a share of the entity's information content.  A word that
occurs with one entity and hardly anywhere else discloses nearly all of it;
common words disclose nothing.  Entities are replaced by their kind, disclosing
words by a general placeholder, wherever they stand in the entity's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import count_kind, of_kind, pattern_spans, spans_text
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

# Equal to the plain patterns; possessive loops and run starts keep very long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
SPACE = r"[\x20\x09-\x0D]++"
SUPPORT = 3         # distinct texts in which a word must accompany an entity
DISCLOSED = 0.8     # share of an entity's information from which a word is removed


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + F.when(
        i % 2 == 0, doubled(F.substring(digits, i, F.lit(1)).cast("int"))).otherwise(
        F.substring(digits, i, F.lit(1)).cast("int")))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _small_parts(value: Column) -> Column:
    """Every part of an address is at most 255, however many zeros it begins with."""
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def personal_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers, by kind, then start."""
    return F.concat(
        of_kind("email", 0, pattern_spans(text, EMAIL, hint=F.contains(text, F.lit("@")))),
        of_kind("ip", 1, pattern_spans(text, IP, _small_parts)),
        of_kind("card", 2, pattern_spans(text, CARD, _passes_luhn, text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"))),
        of_kind("phone", 3, pattern_spans(text, PHONE, lambda v: F.length(_digits(v)).between(9, 15),
                                          F.contains(text, F.lit("+")))))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), SPACE), lambda w: w != ""))


def disclosing_words(mentions: DataFrame, texts: DataFrame, text_col: str) -> DataFrame:
    """Rows ``number``, ``word``: words that disclose an entity of that document.

    ``mentions`` has ``number``, ``text`` and ``entities`` (distinct hashes) of
    every document that holds entities.  Copies of a text count once where word
    and entity meet, and so never against the word; elsewhere every document
    that holds the word counts.
    """
    keyed = mentions.select("number", F.xxhash64("text").alias("copy"), F.explode("entities").alias("entity"))
    entities = keyed.groupBy("entity", "copy").agg(F.count("*").alias("rows")).groupBy("entity").agg(
        F.count("*").alias("entity_count"), F.sum("rows").alias("entity_rows")).where(F.col("entity_count") >= SUPPORT)
    total = texts.count()
    # A word can disclose an entity only if at most so many documents hold it: those of the entity, and a few others.
    content = F.log(F.lit(total) / F.col("entity_count"))
    most = F.col("entity_rows") + F.col("entity_count") * F.exp((1 - DISCLOSED) * content)
    known = stored(keyed.join(entities.where(content > 0).withColumn("most", most), "entity"), "known_entities")
    limit = known.agg(F.max("most")).first()[0]
    if limit is None:
        return known.select("number", F.col("entity").alias("word"))
    words = texts.select(F.explode(_distinct_words(F.col(text_col))).alias("word")).groupBy("word").agg(
        F.count("*").alias("word_rows")).where(F.col("word_rows").between(SUPPORT, limit))
    held = mentions.join(known.select("number").distinct(), "number", "left_semi").select(
        "number", F.explode(_distinct_words(F.col("text"))).alias("word"))
    pairs = stored(held.join(words, "word").join(known, "number").where(F.col("word_rows") <= F.col("most")).select(
        "number", "copy", "entity", "entity_count", "word", "word_rows"), "companions")
    counted = pairs.groupBy("entity", "word", "copy").agg(
        F.count("*").alias("rows"), F.first("entity_count").alias("entity_count"), F.first("word_rows").alias("word_rows")).groupBy(
        "entity", "word").agg(F.count("*").alias("together"), F.sum("rows").alias("rows"),
                              F.first("entity_count").alias("entity_count"), F.first("word_rows").alias("word_rows"))
    word_count = F.col("together") + F.col("word_rows") - F.col("rows")
    shared = F.log(F.col("together") * total / (F.col("entity_count") * word_count))
    disclosing = counted.where((F.col("together") >= SUPPORT) & (shared >= DISCLOSED * content)).select("entity", "word")
    return pairs.join(disclosing, ["entity", "word"], "left_semi").select("number", "word").distinct()


def _term_pattern(text: Column, terms: Column) -> Column:
    """Pattern of all whole words of ``text`` whose lower case is among ``terms``."""
    found = F.filter(F.array_distinct(F.split(text, SPACE)), lambda w: F.array_contains(terms, F.lower(w)))
    quoted = F.transform(found, lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))


def find_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Personal data of every row: ``row`` (a struct of the input's columns), ``base`` and ``spans``.

    ``base`` holds the entities and ``spans`` adds the disclosing words of the
    document (kind ``term``), both by kind, then start.  Rows keep their number; a
    null or empty text has no spans.
    """
    text = F.col(text_col)
    row = F.struct(*[df[c] for c in df.columns]).alias("row")
    marked = df.select(row, personal_spans(text).alias("base"))
    clean = marked.where(F.size("base") == 0)
    held = stored(marked.where(F.size("base") > 0).withColumn("number", F.monotonically_increasing_id()), "entities")
    mentions = held.select("number", F.col(f"row.{text_col}").alias("text"), F.array_distinct(
        F.transform("base", lambda b: F.sha2(b["value"], 256))).alias("entities"))
    terms = disclosing_words(mentions, df, text_col).groupBy("number").agg(F.collect_set("word").alias("terms"))
    inner = F.col(f"row.{text_col}")
    places = F.filter(of_kind("term", len(KINDS), pattern_spans(inner, F.col("pattern"))),
                      lambda w: ~F.exists("base", lambda b: (w["start"] < b["end"]) & (b["start"] < w["end"])))
    found = held.join(terms, "number", "left").withColumn("pattern", _term_pattern(inner, F.col("terms"))).select(
        "row", "base", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", places)).alias("spans"))
    return found.unionByName(clean.withColumn("spans", F.col("base")))


def sanitised_text(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans leave one mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"].alias("kind"))))
    piece = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state["text"], piece(state["at"], span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], new).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(ordered, start, step, lambda s: F.concat(s["text"], piece(s["at"], F.length(text).cast("bigint"))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def sanitise(df: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with personal data in ``text_col`` replaced by placeholders."""
    found = find_personal_data(df, text_col)
    return found.select(*[sanitised_text(F.col(f"row.{c}"), F.col("spans")).alias(c) if c == text_col
                          else F.col("row").getField(c).alias(c) for c in df.columns])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document, as counts, places and a checksum of the places of known kinds."""
    return find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
