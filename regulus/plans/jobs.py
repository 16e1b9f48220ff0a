"""The batch jobs: staging, the nightly reporting run and its publishing variants.

Each job takes the sources as DataFrames and the names of the tables to
publish, so the same code serves JDBC, catalog and file sources.  Failures
raise; a job never reports success after a failed write.

Each query here has a ``*_SQL`` constant beside it: the same result stated in
plain SQL over tables named after the sources, which the tests run with
DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.plans import checks as C
from regulus.plans import reports as R
from regulus.plans.restatement import branch_totals_restatement
from regulus.plans.sketches import monthly_branch_sketches, rolling_branch_activity
from regulus.session import fresh_location, shared_work_dir
from regulus.sources import schemas as S
from regulus.sources.publish import (
    OWNER, append_batch, check_owner, publish_path, publish_table, publish_tables,
    replace_partitions, restore_interrupted, restore_interrupted_path, table_exists, table_property)
from regulus.sources.readers import SourceSet, read_stored_report
from regulus.sources.runs import editions, publish_run, read_run

log = logging.getLogger(__name__)

EXTRACT_REPORT = "aml_customer_transactions"
SUMMARY_REPORT = "branch_summary_report"


class ReportingRunError(RuntimeError):
    """The reporting run failed; ``published`` names the reports already replaced."""

    def __init__(self, message: str, published: list[str]):
        super().__init__(message)
        self.published = published


class DetailsGateError(RuntimeError):
    """Branch details break the declared model; the summary was not published."""

    def __init__(self, blocking: list[str], report: DataFrame):
        super().__init__("branch summary not published; blocking rules: " + ", ".join(blocking))
        self.blocking = blocking
        self.report = report


def stage_sources(spark: SparkSession, sources: Mapping[str, DataFrame],
                  namespace: str) -> dict[str, DataFrame]:
    """Write each source, as read with its declared model, to a staged table.

    Nothing is filtered, repaired or deduplicated.  Later reports of the run
    read the staged copies, so they all see one snapshot even when the
    sources are live, and a lost executor re-reads the copy rather than the
    source.  The copies are written side by side and published together: a
    failed copy leaves the earlier snapshot in place.
    """
    publish_tables(spark, [(df, f"{namespace}.{name}") for name, df in sources.items()])
    return {name: spark.table(f"{namespace}.{name}") for name in sources}


def staged_row_counts(staged: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of staged copies; Parquet answers counts from footers."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in staged.items()]
    return reduce(DataFrame.unionByName, parts)


STAGE_SOURCE_SNAPSHOT_SQL = """
SELECT 'cust_master' AS table_name, count(*) AS row_count FROM cust_master
UNION ALL SELECT 'acct_master', count(*) FROM acct_master
UNION ALL SELECT 'txn_ledger', count(*) FROM txn_ledger
UNION ALL SELECT 'branch_master', count(*) FROM branch_master
UNION ALL SELECT 'branch_ops_details', count(*) FROM branch_ops_details
"""


def publication_log(extract: DataFrame, summary: DataFrame) -> DataFrame:
    """(report, row_count, total_amount) of both reports, read back from where they were published."""
    parts = [published.agg(F.lit(report).alias("report"),
                           F.count(F.lit(1)).alias("row_count"),
                           F.sum(amount).cast(S.GRAND_MONEY).alias("total_amount"))
             for report, published, amount in ((EXTRACT_REPORT, extract, "amount"),
                                               (SUMMARY_REPORT, summary, "total_amount"))]
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class RunTargets:
    """Where and how a reporting run publishes.

    ``wide`` publishes the wide branch summary (manager name and raw flag
    kept) instead of the six-column one; ``fmt`` is the table format.
    """

    extract: str
    summary: str
    staging_namespace: str | None = None
    wide: bool = False
    fmt: str = "parquet"


def run_regulatory_reporting(spark: SparkSession, sources: SourceSet,
                             targets: RunTargets) -> DataFrame:
    """The nightly job: read the five sources once, publish the extract, then the summary.

    With a staging namespace the sources are staged first, so both reports
    come from the same snapshot.  On failure a ``ReportingRunError`` names
    the reports already published.  Returns the publication log.
    """
    published: list[str] = []
    try:
        src = sources.as_dict()
        if targets.staging_namespace:
            src = stage_sources(spark, src, targets.staging_namespace)
        extract = R.aml_customer_transactions(src[S.CUSTOMERS], src[S.ACCOUNTS], src[S.LEDGER])
        publish_table(extract, targets.extract, fmt=targets.fmt)
        published.append(EXTRACT_REPORT)
        summary = R.branch_summary(src[S.LEDGER], src[S.ACCOUNTS], src[S.BRANCHES],
                                   src[S.DETAILS], wide=targets.wide)
        publish_table(summary, targets.summary, fmt=targets.fmt)
        published.append(SUMMARY_REPORT)
    except Exception as exc:
        log.error("reporting run failed; already published: %s", published or "none")
        raise ReportingRunError(
            f"reporting run failed; already published: {published or 'none'}", published) from exc
    return publication_log(spark.table(targets.extract), spark.table(targets.summary))


REGULATORY_REPORTING_RUN_SQL = """
SELECT 'aml_customer_transactions' AS report, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM (""" + R.AML_CUSTOMER_TRANSACTIONS_SQL + """)
UNION ALL
SELECT 'branch_summary_report', count(*), CAST(sum(total_amount) AS DECIMAL(38,2))
FROM (""" + R.BRANCH_SUMMARY_REPORT_SQL + """)
"""


def publish_both(spark: SparkSession, extract: DataFrame, summary: DataFrame, folder: str,
                 fmt: str = "parquet") -> DataFrame:
    """Publish both reports below ``folder`` so that readers never see one new and the other stale.

    Both become current in one step (see ``regulus.sources.runs``); read them
    with ``read_run``.  Returns the publication log.
    """
    publish_run(spark, {EXTRACT_REPORT: extract, SUMMARY_REPORT: summary}, folder, fmt)
    current = read_run(spark, folder)
    return publication_log(current[EXTRACT_REPORT], current[SUMMARY_REPORT])


def archive_year_end(spark: SparkSession, sources: SourceSet, folder: str, year: int) -> None:
    """Publish both reports as they stood at the end of ``year``, as that year's edition.

    The run sees ledger rows dated up to the year's last day and undated ones.
    Both reports become the year's current edition in one step; other years'
    editions stay as they are, also if this run fails.
    """
    date = F.col("transaction_date")
    ledger = sources.ledger.where(date.isNull() | (date <= F.lit(f"{year:04d}-12-31").cast("date")))
    reports = {
        EXTRACT_REPORT: R.aml_customer_transactions(sources.customers, sources.accounts, ledger),
        SUMMARY_REPORT: R.branch_summary(ledger, sources.accounts, sources.branches, sources.details)}
    publish_run(spark, reports, folder, edition=f"{year:04d}")


def archive_year_ends(spark: SparkSession, sources: SourceSet, folder: str) -> DataFrame:
    """Archive every year end found in the ledger, oldest first; returns the archive's log."""
    years = sources.ledger.select(F.year("transaction_date").alias("y")).where("y is not null").distinct()
    for year in sorted(r["y"] for r in years.collect()):
        archive_year_end(spark, sources, folder, year)
    return archive_log(spark, folder)


def archive_log(spark: SparkSession, folder: str) -> DataFrame:
    """(run_year, report, row_count, total_amount) of every archived report, read back from the archive.

    A single report is read with ``read_run(spark, folder, edition="2023")[EXTRACT_REPORT]``.
    """
    logs = []
    for edition in editions(spark, folder):
        current = read_run(spark, folder, edition)
        log = publication_log(current[EXTRACT_REPORT], current[SUMMARY_REPORT])
        logs.append(log.select(F.lit(int(edition)).alias("run_year"), "*"))
    return reduce(DataFrame.unionByName, logs)


YEAR_END_REPORT_ARCHIVE_SQL = """
WITH years AS (SELECT DISTINCT year(transaction_date) AS y FROM txn_ledger WHERE transaction_date IS NOT NULL),
seen AS (SELECT y, t.* FROM years JOIN txn_ledger t
         ON t.transaction_date IS NULL OR year(t.transaction_date) <= y),
summary AS (
  SELECT y, b.branch_id, b.branch_name, sum(t.amount) AS total_amount
  FROM seen t JOIN acct_master a ON t.account_id = a.account_id
  JOIN branch_master b ON a.branch_id = b.branch_id GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS run_year, 'aml_customer_transactions' AS report,
       count(t.transaction_id) AS row_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_amount
FROM years LEFT JOIN (
  SELECT t.* FROM seen t JOIN acct_master a ON t.account_id = a.account_id
  JOIN cust_master c ON a.customer_id = c.customer_id) t USING (y) GROUP BY y
UNION ALL
SELECT CAST(y AS INTEGER), 'branch_summary_report', count(s.branch_id), CAST(sum(s.total_amount) AS DECIMAL(38,2))
FROM years LEFT JOIN (
  SELECT s.* FROM summary s LEFT JOIN branch_ops_details d ON s.branch_id = d.branch_id) s USING (y) GROUP BY y
"""


def publish_restatement(spark: SparkSession, sources: SourceSet, restated_table: str,
                        review_table: str) -> DataFrame:
    """Publish the restated branch totals together with the entries under dispute; returns the totals."""
    restated, review = branch_totals_restatement(sources.ledger, sources.accounts, sources.branches)
    publish_tables(spark, [(restated, restated_table), (review, review_table)])
    return spark.table(restated_table)


def publish_branch_sketches(spark: SparkSession, sources: SourceSet, table: str) -> DataFrame:
    """Store the monthly summaries per branch; returns what they say of each month's last twelve months."""
    publish_table(monthly_branch_sketches(sources.ledger, sources.accounts, sources.branches), table)
    return rolling_branch_activity(spark.table(table))


def gate_report(details: DataFrame) -> DataFrame:
    """The five validation rules with ``blocking`` set where a rule is broken."""
    return C.validate_details(details).withColumn("blocking", F.col("violations") > 0)


GATED_BRANCH_SUMMARY_PUBLISH_SQL = """
SELECT rule, violations, violations > 0 AS blocking FROM (""" + \
    C.BRANCH_DETAILS_VALIDATION_SQL + """)
"""


def publish_summary_if_valid(spark: SparkSession, sources: SourceSet, target: str) -> DataFrame:
    """Publish the branch summary only when the branch details break no rule.

    Raises ``DetailsGateError`` (carrying the rule report) and leaves the
    published table unchanged when any rule blocks.  The details are read once:
    the summary is built from the copy that was checked.
    """
    checked = fresh_location(spark, "checked-details")
    sources.details.write.parquet(checked)
    details = spark.read.parquet(checked)
    report = gate_report(details)
    blocking = [r["rule"] for r in report.where(F.col("blocking")).select("rule").collect()]
    if blocking:
        log.warning("branch summary not published; blocking rules: %s", sorted(blocking))
        raise DetailsGateError(sorted(blocking), report)
    summary = R.branch_summary(sources.ledger, sources.accounts, sources.branches, details)
    publish_table(summary, target)
    return report


def enrich_stored_summary(spark: SparkSession, table: str, details: DataFrame) -> DataFrame:
    """Add region and last audit date to a stored branch summary, in place.

    Stored figures are kept as stored; transactions are not rescanned.
    Detail columns from an earlier run are replaced, so a second run with
    one details row per branch changes nothing.  A failed run leaves the
    stored table as it was.
    """
    restore_interrupted(spark, table)
    stored = spark.table(table)
    enriched = R.enrich(stored, details, how="left")
    publish_table(enriched.select(*S.SUMMARY_COLUMNS), table)
    return spark.table(table)


def enrich_stored_summary_at(spark: SparkSession, path: str, details: DataFrame,
                             fmt: str = "parquet") -> DataFrame:
    """Enrich a stored branch summary kept as files at ``path``, writing back to ``path``.

    The result is written beside the path and swapped in; the replaced files
    are kept beside it (see ``publish_path``).
    """
    restore_interrupted_path(spark, path)
    stored = read_stored_report(spark, path, fmt)
    enriched = R.enrich(stored, details, how="left").select(*S.SUMMARY_COLUMNS)
    publish_path(enriched, path, fmt)
    return read_stored_report(spark, path, fmt)


ENRICH_STORED_SUMMARY_SQL = """
SELECT p.branch_id, p.branch_name, p.total_transactions, p.total_amount,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS region,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS last_audit_date
FROM branch_summary_prior p LEFT JOIN branch_ops_details d ON p.branch_id = d.branch_id
"""


def reload_summary(spark: SparkSession, sources: SourceSet, table: str) -> DataFrame:
    """Full reload of the published summary in the declared six-column target model.

    Nothing is carried over from the old table: content and layout are
    replaced, and the old table stays readable if the reload fails.
    """
    summary = R.branch_summary(sources.ledger, sources.accounts, sources.branches,
                               sources.details)
    publish_table(R.conformed_summary(summary), table)
    return spark.table(table)


def publish_details_quarantine(spark: SparkSession, details: DataFrame, clean_table: str,
                               quarantine_table: str) -> DataFrame:
    """Write clean and quarantined details rows to two tables together; return the quarantine."""
    clean, quarantined = C.quarantine_details(details)
    publish_tables(spark, [(clean, clean_table), (quarantined, quarantine_table)])
    return spark.table(quarantine_table)


def publish_unreported(spark: SparkSession, sources: SourceSet, table: str) -> DataFrame:
    """Write the ledger rows that a report drops as a quarantine table; return it."""
    rows = C.unreported_transactions(sources.ledger, sources.accounts, sources.customers,
                                     sources.branches)
    publish_table(rows, table)
    return spark.table(table)


# Table property recording the last batch merged into stored totals.
MERGED_THROUGH = "regulus.merged_through"


def merge_totals(spark: SparkSession, table: str, batch_totals: DataFrame,
                 batch_key: str, owner: str | None = None) -> bool:
    """Merge one batch's branch totals into a stored totals table, once.

    Batches are merged in ascending ``batch_key`` order; a batch whose key is
    not above the recorded one was merged before and is skipped (returns
    False).  The merge adds figures per (branch_id, branch_name), NULL names
    included, and inserts new keys; a total stays NULL until a non-null
    amount arrives.  The new table and its batch marker are published together.
    With ``owner`` (a stream's checkpoint), only that writer may merge into
    the table.
    """
    restore_interrupted(spark, table)
    check_owner(spark, table, owner)
    done = table_property(spark, table, MERGED_THROUGH)
    if done is not None and batch_key <= done:
        return False
    incoming = batch_totals.select(*S.TOTALS_COLUMNS)
    combined = incoming
    if table_exists(spark, table):
        combined = spark.table(table).select(*S.TOTALS_COLUMNS).unionByName(incoming)
    merged = (combined.groupBy("branch_id", "branch_name")
              .agg(F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                   F.sum("total_amount").cast(S.TOTAL_MONEY).alias("total_amount")))
    props = {MERGED_THROUGH: batch_key}
    if owner is not None:
        props[OWNER] = owner
    publish_table(merged, table, properties=props)
    return True


# Batch key of the ledger rows without a booking date.
UNDATED_BATCH = "~undated"


def ledger_batch_key() -> Column:
    """The monthly delivery batch of a ledger row: 'YYYY-MM', or the undated batch."""
    return F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit(UNDATED_BATCH))


def ledger_batch(ledger: DataFrame, batch_key: str) -> DataFrame:
    """The ledger rows of one monthly batch; the date filter reaches the Parquet scan."""
    if batch_key == UNDATED_BATCH:
        return ledger.where(F.col("transaction_date").isNull())
    start = F.to_date(F.lit(batch_key + "-01"))
    return ledger.where((F.col("transaction_date") >= start)
                        & (F.col("transaction_date") < F.add_months(start, 1)))


def merge_months(spark: SparkSession, sources: SourceSet, table: str) -> DataFrame:
    """Merge the ledger into stored branch totals, one booking month after the other.

    Undated rows come last.  The table records the last month merged into it,
    so after a stop the next run goes on with the first month that is missing,
    and a run over months already merged changes nothing.  Only the rows of
    missing months are read.  For deliveries with late rows of earlier months
    use ``merge_ledger_by_month``.
    """
    ledger = sources.ledger
    for key in sorted(r[0] for r in ledger.select(ledger_batch_key()).distinct().collect()):
        if key > (table_property(spark, table, MERGED_THROUGH) or ""):
            batch = R.branch_totals(ledger_batch(ledger, key), sources.accounts, sources.branches)
            merge_totals(spark, table, batch, key)
    if not table_exists(spark, table):  # an empty ledger
        publish_table(R.branch_totals(ledger, sources.accounts, sources.branches), table)
    return spark.table(table).select(*S.TOTALS_COLUMNS)


def merge_ledger_by_month(spark: SparkSession, sources: SourceSet, table: str,
                          months: Iterable[str] | None = None) -> DataFrame:
    """Maintain stored branch totals by the months that a ledger delivery touches.

    Figures are kept per month and branch in ``<table>__by_month``.  A delivered
    month replaces what was stored for it, so late rows, new months and reruns
    all end in the right totals; the totals are the sum over the months.
    ``months`` names the months delivered ('YYYY-MM', or ``UNDATED_BATCH`` for
    rows without a booking date), whose ledger rows alone are read; the ledger
    must hold them in full.  By default every month is read and replaced.
    """
    shared_work_dir(spark)
    by_month = f"{table}__by_month"
    restore_interrupted(spark, table)
    ledger, wanted = sources.ledger, None
    if months is not None:
        wanted = sorted(set(months))
        parts = [ledger_batch(ledger, key) for key in wanted]
        ledger = reduce(DataFrame.unionByName, parts) if parts else ledger.limit(0)
    per_account = R.ledger_per_account(ledger.withColumn("_batch", ledger_batch_key()), "_batch")
    monthly = (R.totals_by_branch(per_account, sources.accounts, sources.branches, "_batch")
               .select(*S.TOTALS_COLUMNS, F.col("_batch").alias("month")))
    replace_partitions(monthly, by_month, "month", wanted)
    totals = (spark.table(by_month).groupBy("branch_id", "branch_name")
              .agg(F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                   F.sum("total_amount").cast(S.TOTAL_MONEY).alias("total_amount")))
    publish_table(totals, table)
    return spark.table(table).select(*S.TOTALS_COLUMNS)


def load_extract_batch(spark: SparkSession, ledger_rows: DataFrame, batch_key: str,
                       customers: DataFrame, accounts: DataFrame, table: str) -> bool:
    """Append the extract rows of one ledger delivery to the extract table, exactly once."""
    rows = R.aml_customer_transactions(customers, accounts, ledger_rows)
    return append_batch(rows, table, batch_key)


def loaded_extract(spark: SparkSession, table: str) -> DataFrame:
    """The incrementally loaded extract without its batch bookkeeping column."""
    return spark.table(table).select(*S.EXTRACT_COLUMNS)
