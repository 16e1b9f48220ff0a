"""Turn raw documents into packed training sequences.

Each stage is a function of (spark, docs, folder), where ``docs`` has the
columns of ``documents`` and ``folder`` holds the tables beside it.  A stage's
result is written to the session's shared work folder and read again by the
next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm import ngram_join, packing, quality, secret_scan, substring_dedup
from regulus.llm.storage import free_name, numbered, put_back, set_apart, stored

#: Documents are near copies if they share this percentage of their n-grams of so many words.
COPY_GRAM, COPY_PERCENT = 5, 80


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't read like those labelled good, and those without text."""
    return quality.keep_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without words are no copies of each other.  A document without an
    id goes if its group has one with an id; of repeated rows one stays.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    groups = ngram_join.link_texts(rows, gram=COPY_GRAM, percent=COPY_PERCENT, id_column=row)
    named = rows.select(F.col(row).alias("at"), "doc_id").join(groups.select(F.col(row).alias("at"), "component_id"), "at")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at"))["at"]
    kept = named.groupBy("component_id").agg(first.alias(row)).select(row)
    return rows.join(kept, row, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that stand in several places out of the texts; a null text becomes empty."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    left = substring_dedup.remove_repeats(rows, id_column=row, respace=False).select(row, "text")
    return rows.drop("text").join(left, row).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; a null text stays null."""
    ledger, versions = secret_scan.scan_versions(set_apart(docs, "text"))
    found = secret_scan.findings_by_path(versions, ledger)
    texts = put_back(found.withColumn("text", secret_scan.masked(F.col("text"), F.col("findings"))), "text")
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and place them in sequences of one length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the placed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
