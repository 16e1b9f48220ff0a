"""Select documents that read like known good text, by importance resampling.

Two bag-of-n-grams models are counted over hashed words and word pairs: one of
good documents, one of all text.  A document's log weight is the log of the
ratio of its likelihoods, shifted so that labelled good and bad documents part
at zero.  Gumbel noise is added and the documents with the highest sums are
kept, as many as the ratio itself accepts: a draw without replacement in
proportion to the weights.

Defined cases: a null or empty text has no n-grams and a log weight of zero
less the noise's share: it is rejected.  Labels without a document, null labels
and repeated labels are harmless (a document labelled both ways counts as bad).
Without good labels every document with text is kept.  Repeated rows get equal
weights and are kept or rejected together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulus.llm.storage import put_back, set_apart, stored
from regulus.llm.words import chunks, gram_hashes, mix, read_words

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 16
#: Labelled documents used at most to fit and to set the threshold.
MAX_LABELLED = 20_000
#: Share of labelled good documents that the threshold must accept.
GOOD_ACCEPTED = 0.998


@dataclass
class RatioModel:
    """Log ratio of target to raw text per bucket, and the mean ratio per n-gram where good and bad part."""

    log_ratio: np.ndarray
    threshold: float


def document_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of each text, and where each text's begin.

    A word that repeats the one before it makes the same pair whichever word it is.
    """
    words = read_words(texts, punctuation=True)
    single = words.hashes
    pairs = gram_hashes(single, 2)
    pairs[single[1:] == single[:-1]] = np.uint64(1)
    last = words.first[1:][words.first[1:] > words.first[:-1]] - 1  # pairs don't cross texts
    grams = np.empty(2 * len(single), np.uint64)
    grams[::2] = single
    grams[1:-1:2] = mix(pairs)
    grams[2 * last + 1] = mix(single[last] ^ np.uint64(7))  # the last word stands as the end of its text
    return (grams % np.uint64(BUCKETS)).astype(np.int64), words.first * 2


def gram_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts per bucket over all texts and over the good ones, of (text, quality) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = np.asarray(batch["quality"].fill_null(0)) == 1
            for a, b in chunks(batch["text"]):
                grams, first = document_grams(batch["text"][a:b])
                total[0] += np.bincount(grams, minlength=BUCKETS)
                total[1] += np.bincount(grams[np.repeat(good[a:b], np.diff(first))], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "n", "good"])

    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, good in rows.mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect():
        raw[bucket], target[bucket] = n, good
    return raw, target


def mean_ratios(rows: DataFrame, log_ratio: np.ndarray, *, keep_text: bool = False) -> DataFrame:
    """Add ``grams`` and ``ratio`` (mean log ratio) to rows with a ``text``, which is dropped unless ``keep_text``."""
    kept = [f for f in rows.schema.fields if keep_text or f.name != "text"]
    table = rows.sparkSession.sparkContext.broadcast(log_ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                grams, first = document_grams(batch["text"][a:b])
                up, n = np.concatenate([[0.0], np.cumsum(table.value[grams])]), np.diff(first)
                mean = (up[first[1:]] - up[first[:-1]]) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays([*(batch[f.name][a:b] for f in kept), pa.array(n), pa.array(mean)],
                                                 [*(f.name for f in kept), "grams", "ratio"])

    return rows.mapInArrow(score, T.StructType([*kept, T.StructField("grams", T.LongType()), T.StructField("ratio", T.DoubleType())]))


def fit_ratio(documents: DataFrame, labels: DataFrame, *, max_labelled: int = MAX_LABELLED) -> RatioModel:
    """Count both models and set the threshold, on (id, text) and (id, quality) rows.

    The model of raw text is counted over all documents; the one of good text
    over the good ones among ``max_labelled`` labelled documents.
    """
    sample = (labels.where("id is not null and quality is not null").groupBy("id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    labelled = documents.join(F.broadcast(sample), "id", "left").select("text", "quality")
    raw, target = gram_counts(labelled)
    if not target.any():
        return RatioModel(np.zeros(BUCKETS), -1.0)
    # Both models share one smoothing: a pseudo-count in proportion to the raw text.
    prior = (raw + 1) / (raw.sum() + BUCKETS)
    log_ratio = np.log((target + prior * BUCKETS * 0.01) / (target.sum() + BUCKETS * 0.01)) - np.log(prior)
    known = mean_ratios(labelled.where("quality is not null"), log_ratio).where("grams > 0").select("quality", "ratio").collect()
    good = np.sort([r["ratio"] for r in known if r["quality"] == 1])
    bad = np.sort([r["ratio"] for r in known if r["quality"] != 1])
    low = good[int(len(good) * (1 - GOOD_ACCEPTED))]
    below = bad[bad < low]
    return RatioModel(log_ratio, float((low + below[-1]) / 2 if len(below) else low - 0.01))


def noisy_key(log_weight: Column, row_id: Column, seed: int) -> Column:
    """The log weight with Gumbel noise that depends on the row's id and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11) + F.lit(0.5)) / float(1 << 53)
    return log_weight - F.log(-F.log(uniform))


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Draw ``k`` of (id, log_weight) rows without replacement, in proportion to the weights.

    The noise depends on the row's id and the seed alone.  Rows equal to the
    last one drawn are drawn as well.
    """
    keyed = stored(weighted.withColumn("key", noisy_key(F.col("log_weight"), F.col("id"), seed)), "sample")
    if k <= 0:
        return keyed.limit(0)
    low, high = keyed.agg(F.min("key"), F.max("key")).first()
    bins, above = 4096, 0  # rows known to lie above the range that holds the k-th key
    while low is not None and low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1))
        inside = keyed.where(F.col("key").between(low, high))
        counts = sorted(((r["bin"], r["count"], r["low"], r["high"]) for r in inside.groupBy(place.alias("bin")).agg(
            F.count("*").alias("count"), F.min("key").alias("low"), F.max("key").alias("high")).collect()), reverse=True)
        for _, n, low, high in counts:
            if above + n >= k:
                break
            above += n
        else:
            break
    return keyed.where(F.col("key") >= F.lit(low))


def _weigh(rows: DataFrame, labels: DataFrame, id_column: str, quality_column: str, max_labelled: int) -> tuple[RatioModel, Column]:
    """The fitted model of (id, text) rows, and the log weight of rows that ``mean_ratios`` has scored with it."""
    model = fit_ratio(rows, labels.select(F.col(id_column).alias("id"), F.col(quality_column).alias("quality")), max_labelled=max_labelled)
    return model, ((F.col("ratio") - model.threshold) * F.col("grams")).alias("log_weight")


def _draw(rows: DataFrame, model: RatioModel, log_weight: Column, seed: int) -> DataFrame:
    weighted = stored(mean_ratios(rows, model.log_ratio).where("grams > 0").select("id", log_weight), "weights")
    return gumbel_top_k(weighted, weighted.where("log_weight >= 0").count(), seed)


def select_documents(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     quality_column: str = "quality", max_labelled: int = MAX_LABELLED, seed: int = 0) -> DataFrame:
    """Return the id column, ``log_weight`` and ``key`` (with noise) of the documents that are kept."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    model, log_weight = _weigh(rows, labels, id_column, quality_column, max_labelled)
    return _draw(rows, model, log_weight, seed).withColumnRenamed("id", id_column)


def keep_documents(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   quality_column: str = "quality", max_labelled: int = MAX_LABELLED, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` that are kept, in full.

    Texts are scored a second time, against the lowest key drawn, so that none
    is shuffled.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    model, log_weight = _weigh(rows, labels, id_column, quality_column, max_labelled)
    lowest = _draw(rows, model, log_weight, seed).agg(F.min("key")).first()[0]
    if lowest is None:
        return documents.limit(0)
    apart = set_apart(documents.withColumnRenamed(text_column, "text"), "text")
    key = noisy_key(log_weight, F.col("row")[id_column], seed)
    scored = mean_ratios(apart, model.log_ratio, keep_text=True).where("grams > 0")
    kept = scored.where(key >= lowest - 1e-9 * max(1, abs(lowest)))  # sums may differ in their last digits
    return put_back(kept, "text").withColumnRenamed("text", text_column).select(documents.columns)
