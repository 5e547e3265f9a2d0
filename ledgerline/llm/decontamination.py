"""Find documents that contain benchmark items, even with their numbers and names changed.

Texts become templates: numbers, names and units turn into typed placeholders
and other words into lower case.  Every window of the templates of items and
documents is hashed.  The hashes are joined, and places where at least
``HITS`` windows line up are checked word by word: enough words must
agree (all of a short item, unchanged), and the values behind the placeholders must translate consistently (one
value of the item always becomes the same value in the document, and two names
never become one; numbers and units may coincide).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

WINDOW = 4
HITS = 2            # windows that line up before words are compared
AGREEING = 8        # words on one line that must agree, and
AGREEING_SHARE = 16  # one word in so many of a long item
SPACE = r"[\x20\x09-\x0D]+"
UNITS = ("mm cm m km g kg mg l ml s sec min h hr hrs day days hour hours minute minutes second seconds week weeks month "
         "months year years km/h mph mile miles foot feet inch inches pound pounds ounce ounces dollar dollars euro euros "
         "cent cents percent meter meters litre litres liter liters gram grams degree degrees")
OPENERS = ("A An The This That These Those There Here I You He She It We They My Your His Her Its Our Their If When While "
           "After Before Since Because Then Now How What Which Who Whose Where Why In On At By For From To Of With And Or But "
           "So As Each Every All Both Some Many Most One Two Three Is Are Was Were Do Does Did Can Could Will Would Should "
           "Has Have Had Find Calculate Given Suppose Let Not No")     # begin sentences without being names


def words_of(text: Column) -> Column:
    """Words of a text; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def template_of(text: Column) -> Column:
    """The words of a text with numbers, names and units as ``<n>``, ``<name>`` and ``<unit>``, others in lower case.

    A name is a capitalised word after a word that does not end a sentence, or
    one that begins a sentence and is no common opener; a unit counts only after
    a number.
    """
    numbers = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<!\S)[^\s\p{L}0-9]*+[0-9][^\s\p{L}]*+(?!\S)", "<n>")
    opener = rf"(?:{'|'.join(OPENERS.split())})(?![\p{{L}}'-])"
    names = F.regexp_replace(numbers, rf"(?=\p{{Lu}})(?:(?<=[\p{{Ll}}>,;]\x20)|(?<![^\x20\x09-\x0D])(?<!\p{{Lu}}\x20)(?!{opener}))"
                                      r"\p{Lu}[\p{L}'-]*+", "<name>")
    units = F.regexp_replace(F.lower(names), rf"(?<=<n>\x20)(?:{'|'.join(UNITS.split())})(?![\p{{L}}/])", "<unit>")
    return F.filter(F.split(units, SPACE), lambda w: w != "")


def _windows(template: Column) -> Column:
    """Hashes of the windows of a stored ``template`` column (an expression would be worked out anew per window)."""
    starts = F.when(F.size(template) >= WINDOW, F.sequence(F.lit(1), F.size(template) - WINDOW + 1))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(template, i, WINDOW)).alias("hash")))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items found in them.

    Returns ``id``, ``text_hash`` (of the document's text), ``item``, ``words``
    (agreeing words) and ``changed`` (placeholder values that differ).  Items
    shorter than ``AGREEING`` words are found only where all their words recur
    unchanged; those shorter than ``WINDOW`` words occur anywhere and are never
    found.  Null and empty texts match nothing; equal rows give one pair.
    """
    keyed = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item"), template_of(F.col(item_text_col)).alias("item_template"),
        words_of(F.col(item_text_col)).alias("item_words")).where(F.size("item_template") >= WINDOW)
    needed = F.least(F.lit(HITS), F.size("item_template") - WINDOW + 1).alias("needed")
    theirs = items.select("item", needed, F.explode(_windows(F.col("item_template"))).alias("w")).select(
        "item", "needed", F.col("w.at").alias("item_at"), "w.hash")
    templates = keyed.select("id", "text_hash", template_of(F.col("text")).alias("template"))
    ours = templates.select("id", "text_hash", F.explode(_windows(F.col("template"))).alias("w")).select(
        "id", "text_hash", F.col("w.at").alias("at"), "w.hash")
    lines = ours.join(theirs, "hash").groupBy("id", "text_hash", "item", "needed", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.count_distinct("at").alias("hits")).where(F.col("hits") >= F.col("needed"))
    lines = stored(lines.select(F.col("id").alias("line_id"), F.col("text_hash").alias("line_hash"), "item", "shift"), "lines")

    found = keyed.join(lines, F.col("id").eqNullSafe(F.col("line_id")) & (F.col("text_hash") == F.col("line_hash")))
    found = found.select("id", "text_hash", "item", "shift", template_of(F.col("text")).alias("template"),
                         words_of(F.col("text")).alias("words")).join(items, "item")
    both = F.sequence(F.greatest(F.lit(1), 1 - F.col("shift")),
                      F.least(F.size("item_template"), F.size("template") - F.col("shift")))
    same = F.filter(both, lambda i: F.get("item_template", i - 1) == F.get("template", i + F.col("shift") - 1))
    values = lambda placeholder: F.array_distinct(F.transform(
        F.filter("same", lambda i: F.get("item_template", i - 1).startswith(placeholder)),
        lambda i: F.struct(F.get("item_words", i - 1).alias("item"), F.get("words", i + F.col("shift") - 1).alias("here"))))
    checked = found.withColumn("same", same).withColumn("slots", values("<")).withColumn("names", values("<name>"))
    consistent = (F.size(F.array_distinct("slots.item")) == F.size("slots")) & (
        F.size(F.array_distinct("names.here")) == F.size("names"))
    changed = F.size(F.filter("slots", lambda s: F.lower(s["item"]) != F.lower(s["here"])))
    length = F.size("item_template")
    enough = F.when(length < AGREEING, (F.size("same") == length) & (changed == 0)).otherwise(
        F.size("same") >= F.greatest(F.lit(AGREEING), length / AGREEING_SHARE))
    return checked.where(enough & consistent).groupBy("id", "text_hash", "item").agg(
        F.max(F.size("same")).alias("words"), F.min(F.size(F.filter("slots", lambda s: s["item"] != s["here"]))).alias("changed"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows, with all their columns, whose text contains no benchmark item."""
    found = stored(contaminated_documents(documents, benchmark, id_col, text_col).select(
        F.col("id").alias("_found_id"), F.col("text_hash").alias("_found_text")).distinct(), "contaminated")
    return documents.join(found, F.col(id_col).eqNullSafe(F.col("_found_id")) & (F.xxhash64(text_col) == F.col("_found_text")),
                          "left_anti")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains benchmark items, with those items."""
    found = contaminated_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.groupBy(F.col("id").alias("doc_id"), "text_hash").agg(
        F.sort_array(F.collect_set("item")).alias("item_ids"), F.max("words").alias("words"),
        F.max("changed").alias("changed")).drop("text_hash")
