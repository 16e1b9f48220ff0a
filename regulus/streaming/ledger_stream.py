"""Structured Streaming versions of the reports.

The ledger arrives as Parquet files in a landing folder; account, customer,
branch and details tables are static.  Each micro-batch is handed to
``foreachBatch`` and runs the same batch code as the nightly job: it
combines the ledger per account before joining and splits hot accounts off.

The static side is prepared once when a stream starts: the account links a
micro-batch needs (account to branch, or account to customer) are staged as
a table bucketed by ``account_id``, with as many buckets as the session has
shuffle partitions.  A micro-batch then shuffles only its own rows into the
buckets and reads the links where they lie, instead of shuffling the whole
account table again for every batch.

Exactly-once output across restarts rests on two things: the checkpoint,
which makes Spark replay an unfinished micro-batch with the same files, and
idempotent sinks keyed by the micro-batch id:

* totals are merged with ``merge_totals``, which records the last merged
  batch id with the table and skips a replayed batch;
* extract rows are added with ``append_batch``, which writes each batch into
  its own partition and records completed batches, so a replayed batch
  either is skipped or replaces what its failed run left.

The markers are micro-batch ids, which restart from 0 with a new checkpoint;
a checkpoint therefore belongs to its output tables.  Each output table
records its checkpoint as its owner, and a stream started over with a fresh
checkpoint is refused rather than silently skipping its batches.

Late ledger rows (older booking dates) are ordinary rows here: totals are not
windowed by date, so no watermark applies and no row is dropped for lateness.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regulus.operators.skew import split_hot_join
from regulus.plans import checks as C
from regulus.plans import jobs as J
from regulus.plans import reports as R
from regulus.sources import schemas as S
from regulus.sources.publish import append_batch, publish_table

# Stands for a missing transaction id where the corrections keep amounts by id.
NO_ID = -2**63


def ledger_stream(spark: SparkSession, landing: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """The ledger as a stream of Parquet files under ``landing`` (a folder or glob).

    Files are taken in arrival order; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(S.SOURCE_MODELS[S.LEDGER])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return S.as_source(reader.parquet(landing), S.LEDGER)


def stage_links(spark: SparkSession, links: DataFrame, table: str) -> DataFrame:
    """Stage account links bucketed by account_id; returns the staged table."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    publish_table(links, table, bucket_by=(buckets, "account_id"))
    return spark.table(table)


def _batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _run(stream: DataFrame, handler, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def stream_branch_totals(spark: SparkSession, landing: str, accounts: DataFrame,
                         branches: DataFrame, table: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         until_done: bool = True) -> StreamingQuery:
    """Keep the branch totals table current as ledger files arrive."""
    links = stage_links(spark, R.account_branches(accounts, branches), f"{table}__links")

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = R.totals_from_links(R.ledger_per_account(batch), links)
        J.merge_totals(batch.sparkSession, table, totals, _batch_key(batch_id), owner=checkpoint)

    return _run(ledger_stream(spark, landing, files_per_batch), handle, checkpoint, until_done)


def stream_branch_summary(spark: SparkSession, landing: str, accounts: DataFrame,
                          branches: DataFrame, details: DataFrame, totals_table: str,
                          summary_table: str, checkpoint: str,
                          files_per_batch: int | None = None,
                          until_done: bool = True) -> StreamingQuery:
    """Keep the branch summary table current as ledger files arrive.

    Each micro-batch merges its totals into ``totals_table`` (exactly once)
    and republishes ``summary_table`` from the stored totals and the details.
    """
    links = stage_links(spark, R.account_branches(accounts, branches), f"{totals_table}__links")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals = R.totals_from_links(R.ledger_per_account(batch), links)
        J.merge_totals(session, totals_table, totals, _batch_key(batch_id), owner=checkpoint)
        summary = R.enrich(session.table(totals_table).select(*S.TOTALS_COLUMNS), details)
        publish_table(summary, summary_table)

    return _run(ledger_stream(spark, landing, files_per_batch), handle, checkpoint, until_done)


def stream_customer_transactions(spark: SparkSession, landing: str, customers: DataFrame,
                                 accounts: DataFrame, table: str, checkpoint: str,
                                 files_per_batch: int | None = None,
                                 until_done: bool = True) -> StreamingQuery:
    """Append the customer transaction extract as ledger files arrive, exactly once."""
    customer_links = R.customer_accounts(customers, accounts).select(
        "account_id", "customer_id", "name")
    links = stage_links(spark, customer_links, f"{table}__links")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (hot-key count, then the join); keep it for the
        # handler.  A lost executor recomputes its blocks from the batch's files.
        entries = batch.select("transaction_id", "account_id", "amount", "transaction_type",
                               "transaction_date").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = split_hot_join(entries, links, "account_id", "inner").select(
                *S.EXTRACT_COLUMNS)
            append_batch(rows, table, _batch_key(batch_id), batch_column="stream_batch",
                         owner=checkpoint)
        finally:
            entries.unpersist()

    return _run(ledger_stream(spark, landing, files_per_batch), handle, checkpoint, until_done)


def stream_unreported_transactions(spark: SparkSession, landing: str, accounts: DataFrame,
                                   customers: DataFrame, branches: DataFrame, table: str,
                                   checkpoint: str, files_per_batch: int | None = None,
                                   until_done: bool = True) -> StreamingQuery:
    """Keep the quarantine list of ledger entries that a report drops, as files arrive.

    The per-account match flags (does an account row with a known customer,
    or with a known branch, exist) are staged once, bucketed by account_id;
    each micro-batch appends its entries that miss either report, exactly once.
    """
    stats = C.account_match_stats(accounts, customers, branches).select(
        "account_id",
        (F.col("customer_pairs") > 0).alias("_in_aml"),
        (F.col("branch_pairs") > 0).alias("_in_bs"))
    flags = stage_links(spark, stats, f"{table}__links")

    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(*S.SOURCE_MODELS[S.LEDGER].names).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            joined = split_hot_join(entries, flags, "account_id", "left")
            in_aml = F.coalesce(F.col("_in_aml"), F.lit(False))
            in_bs = F.coalesce(F.col("_in_bs"), F.lit(False))
            rows = (joined.where(~in_aml | ~in_bs)
                    .select(*S.SOURCE_MODELS[S.LEDGER].names, in_aml.alias("in_aml"),
                            in_bs.alias("in_branch_summary")))
            append_batch(rows, table, _batch_key(batch_id), batch_column="stream_batch",
                         owner=checkpoint)
        finally:
            entries.unpersist()

    return _run(ledger_stream(spark, landing, files_per_batch), handle, checkpoint, until_done)


def stream_corrections(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None,
                       until_done: bool = True) -> StreamingQuery:
    """Report ledger entries sent again with another amount, with the delivery that brings it.

    The different amounts of every transaction id are kept in ``<table>__amounts``, bucketed
    by id: no id is forgotten, however late its correction comes.  A micro-batch moves only
    its own rows, and meets the earlier amounts where they lie.  It adds the ids that it
    brought and that have several amounts by then; ``corrections`` reads the latest state of each.
    """
    known, buckets = f"{table}__amounts", int(spark.conf.get("spark.sql.shuffle.partitions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch_id)
        sent = batch.select(F.coalesce("transaction_id", F.lit(NO_ID)).alias("id"), "amount")
        append_batch(sent.repartition(buckets, "id").distinct(), known, key, batch_column="stream_batch",
                     owner=checkpoint, bucket_by=(buckets, "id"))
        amounts = batch.sparkSession.table(known).where(F.col("stream_batch") <= key)
        brought = amounts.where(F.col("stream_batch") == key).select("id")
        rows = (amounts.join(brought.hint("shuffle_hash"), "id", "left_semi")
                .select("id", "amount").distinct().groupBy("id")
                .agg(F.count(F.lit(1)).alias("versions"), F.min("amount").alias("lowest_amount"),
                     F.max("amount").alias("highest_amount"))
                .where("versions > 1").withColumn("transaction_id", F.nullif("id", F.lit(NO_ID)))
                .select("transaction_id", "versions", "lowest_amount", "highest_amount"))
        append_batch(rows, table, key, batch_column="stream_batch", owner=checkpoint)

    return _run(ledger_stream(spark, landing, files_per_batch), handle, checkpoint, until_done)


def corrections(spark: SparkSession, table: str) -> DataFrame:
    """One row per corrected transaction id: number of different amounts, lowest and highest.

    A state that a later micro-batch repeats without a further amount is the same row.
    """
    reported = spark.table(table).drop("stream_batch")
    latest = F.max_by(F.struct(*reported.columns), "versions").alias("latest")
    return reported.groupBy("transaction_id").agg(latest).select("latest.*")
