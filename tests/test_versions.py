"""Kept versions of the reports: the archive of year ends, and what changed between versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regulus.operators.bags import bag_difference
from regulus.plans import jobs as J
from regulus.plans import reports as R
from regulus.plans import versions as V
from regulus.session import fresh_location
from regulus.sources import schemas as S
from regulus.sources.readers import Sources, read_sources
from regulus.sources.runs import editions, read_run
from tests import fixture as FX
from tests.conftest import assert_same_bag

LEDGER = [*FX.LEDGER, (20, 10, FX.D("3.00"), "FEE", FX.day("2022-12-31")), (21, 11, FX.D("4.00"), "FEE", None)]


def with_ledger(s, ledger):
    return Sources(ledger=ledger, accounts=s.accounts, customers=s.customers, branches=s.branches, details=s.details)


def test_archive_keeps_every_year_end(spark):
    folder, s = fresh_location(spark, "archive"), FX.sources(spark, ledger=LEDGER)
    log = {(r[0], r[1]): tuple(r)[2:] for r in J.archive_year_ends(spark, s, folder).collect()}
    assert log == {(2022, J.EXTRACT_REPORT): (2, FX.D("7.00")), (2022, J.SUMMARY_REPORT): (2, FX.D("7.00")),
                   (2024, J.EXTRACT_REPORT): (9, FX.D("133.75")), (2024, J.SUMMARY_REPORT): (4, FX.D("138.75"))}
    later = spark.newSession()  # the archive needs no catalog
    assert editions(later, folder) == ["2022", "2024"]
    assert read_run(later, folder, "2022")[J.EXTRACT_REPORT].count() == 2

    corrected = with_ledger(s, s.ledger.where("transaction_id <> 20"))
    J.archive_year_end(spark, corrected, folder, 2022)
    broken = with_ledger(s, s.ledger.withColumn("amount", F.raise_error(F.lit("extract truncated")).cast("decimal(18,2)")))
    with pytest.raises(Exception):
        J.archive_year_end(spark, broken, folder, 2024)
    after = {(r[0], r[1]): tuple(r)[2:] for r in J.archive_log(spark, folder).collect()}
    assert after == log | {(2022, J.EXTRACT_REPORT): (1, FX.D("4.00")), (2022, J.SUMMARY_REPORT): (1, FX.D("4.00"))}


def test_missing_edition_is_named(spark):
    folder = fresh_location(spark, "archive")
    J.archive_year_end(spark, FX.sources(spark), folder, 2024)
    with pytest.raises(LookupError, match="2021"):
        read_run(spark, folder, "2021")


def test_version_diff_reads_only_what_differs(spark, small_dir, capsys):
    s, folder = read_sources(spark, small_dir), fresh_location(spark, "versions")
    extract = R.aml_customer_transactions(s.customers, s.accounts, s.ledger)
    march = F.coalesce(F.col("transaction_date").between("2024-03-01", "2024-03-09"), F.lit(False))
    swapped = extract.where(march).withColumns({"name": F.col("transaction_type"), "transaction_type": F.lit(None).cast("string")})
    V.publish_extract_version(spark, extract, folder, "new")
    V.publish_extract_version(spark, extract.where(~march).unionByName(swapped), folder, "old")
    columns = list(S.EXTRACT_COLUMNS)
    diff = V.version_diff(spark, folder, "old", "new")
    old, new = (V.read_extract_version(spark, folder, v) for v in ("old", "new"))
    assert_same_bag(diff, bag_difference(old, new, columns).collect())
    assert {r[0] for r in V.changed_parts(spark, folder, "old", "new").select("month").collect()} == {"2024-03"}
    diff.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.count("(month#") >= 2 and "= 2024-03" in plan.split("PartitionFilters")[1].splitlines()[0]
    other = F.when(F.col("change") == "lost", "gained").otherwise("lost")
    assert_same_bag(V.version_diff(spark, folder, "new", "old"), diff.withColumn("change", other).collect())
    assert V.version_diff(spark, folder, "new", "new").isEmpty()
