"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``:

1. toxicity: documents that score as toxic go;
2. near duplicates: one document of each group stays;
3. benchmark decontamination: documents that contain benchmark items go;
4. personal data: it is replaced by placeholders, and the documents stay;
5. packing: documents become token pieces with their place in a sequence.

All stages but the last return the columns of ``docs``.  Null and empty texts
pass the first four stages like others; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import sanitise
from ledgerline.llm.storage import stored
from ledgerline.llm.toxicity import score_toxicity, training_labels
from ledgerline.sources.tables import read_table

TOXIC_FROM = 0.7


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    scored = score_toxicity(docs, training_labels(read_table(spark, source_dir, "labels")))
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    clean = sanitise(docs)
    if "n_chars" not in docs.columns:
        return clean
    size = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), size))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
