"""Each operator applied to the tables of a folder, one ``(spark, folder)`` function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm import (
    bpe, ngram_join, packing, personal_data, quality, secret_scan, source_divergence, spans, substring_dedup, url_filter, vantage_trees, vector_dedup, vector_search)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and the spans found."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    ledger, versions = secret_scan.scan_versions(documents)
    found = secret_scan.findings_by_path(versions.select("doc_id", "blob"), ledger)
    findings, kinds = F.col("findings"), ("assign", "access", "hex")
    return found.select("doc_id", *(spans.count_of(findings, k).alias(f"n_{k}") for k in kinds),
                        F.sha2(spans.listed(findings, kinds), 256).alias("base_sha256"), spans.listed(findings).alias("spans"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in the packed training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and the spans found."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    findings, kinds = F.col("findings"), ("email", "ip", "card", "phone")
    return found.select("doc_id", *(spans.count_of(findings, k).alias(f"n_{k}") for k in kinds),
                        F.sha2(spans.listed(findings, kinds), 256).alias("base_sha256"), spans.listed(findings).alias("spans"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may use each page, by rule or by the page's path template."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that read like those labelled good."""
    return quality.select_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; the smallest id of each group is kept."""
    linked = vector_dedup.link_vectors(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return vector_search.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.link_texts(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings, by cosine, of every fiftieth one."""
    return vantage_trees.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source lies from the other sources of its language, and its typical terms."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))
