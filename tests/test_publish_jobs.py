"""Publishing: replacement, failure safety, exactly-once batches and the job's error handling."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regulus.plans import jobs as J
from regulus.plans import reports as R
from regulus.session import fresh_location, fresh_namespace
from regulus.sources import publish
from regulus.sources import schemas as S
from regulus.sources.publish import (
    LAST_BATCH, VERSION, PublishError, append_batch, loaded_batches, publish_path, publish_table,
    publish_tables, replaced_versions, restore_interrupted, table_property)
from regulus.sources.readers import Sources, read_path, read_sources
from regulus.sources.runs import read_run
from tests import fixture as FX
from tests.conftest import assert_same_bag, duck_rows


@pytest.fixture
def ns(spark):
    return fresh_namespace(spark, "test")


def tables_in(spark, ns):
    """Published names; every other table must be a version that one of them shows or showed."""
    tables = {t.name: t.tableType for t in spark.catalog.listTables(ns)}
    published = sorted(name for name, kind in tables.items() if kind == "VIEW")
    versions = {table_property(spark, f"{ns}.{name}", VERSION) for name in published}
    replaced = {v for name in published for v in replaced_versions(spark, f"{ns}.{name}")}
    assert set(tables) - set(published) == versions | replaced
    assert all(publish._made[ns, v] is not None for v in replaced)
    return published


def test_publish_replaces_content_and_layout(spark, ns):
    t = f"{ns}.summary"
    publish_table(spark.range(3).withColumn("a", F.lit(1)), t)
    publish_table(spark.range(5).withColumn("b", F.lit("x")).withColumn("c", F.lit(2.0)), t)
    assert spark.table(t).columns == ["id", "b", "c"]
    assert spark.table(t).count() == 5
    assert tables_in(spark, ns) == ["summary"]


def test_failed_write_keeps_previous_table(spark, ns):
    t = f"{ns}.summary"
    publish_table(spark.range(3), t)
    broken = spark.range(10).withColumn("x", F.raise_error(F.lit("source went away")))
    with pytest.raises(PublishError):
        publish_table(broken, t)
    assert sorted(r.id for r in spark.table(t).collect()) == [0, 1, 2]
    assert tables_in(spark, ns) == ["summary"]


def test_in_place_rewrite_reads_the_old_table(spark, ns):
    t = f"{ns}.summary"
    publish_table(spark.range(4), t)
    publish_table(spark.table(t).withColumn("double", F.col("id") * 2), t)
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [
        (0, 0), (1, 2), (2, 4), (3, 6)]


def test_publish_tables_all_or_nothing(spark, ns):
    a, b = f"{ns}.a", f"{ns}.b"
    publish_tables(spark, [(spark.range(1), a), (spark.range(2), b)])
    broken = spark.range(3).withColumn("x", F.raise_error(F.lit("second report failed")))
    with pytest.raises(PublishError):
        publish_tables(spark, [(spark.range(7), a), (broken, b)])
    assert spark.table(a).count() == 1 and spark.table(b).count() == 2
    assert tables_in(spark, ns) == ["a", "b"]


def test_publish_path_swaps_and_keeps_previous(spark):
    path = fresh_location(spark, "stored")
    publish_path(spark.range(2), path)
    retired = publish_path(spark.range(6), path)
    assert spark.read.parquet(path).count() == 6
    assert spark.read.parquet(retired).count() == 2


def test_append_batch_exactly_once(spark, ns):
    t = f"{ns}.extract"
    assert append_batch(spark.range(3), t, "000001")
    assert not append_batch(spark.range(3), t, "000001")
    assert append_batch(spark.range(2), t, "000002")
    assert spark.table(t).count() == 5
    assert loaded_batches(spark, t) == {"000001", "000002"}


def test_merge_totals_skips_merged_batches(spark, ns):
    s = FX.sources(spark)
    t = f"{ns}.totals"
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    assert J.merge_totals(spark, t, totals, "2024-01")
    assert not J.merge_totals(spark, t, totals, "2024-01")
    assert not J.merge_totals(spark, t, totals, "2023-12")
    got = {r["branch_id"]: (r["total_transactions"], r["total_amount"])
           for r in spark.table(t).collect()}
    assert got[100] == (4, FX.D("84.50")) and got[400] == (1, None)
    assert J.merge_totals(spark, t, totals, "2024-02")
    got = {r["branch_id"]: (r["total_transactions"], r["total_amount"])
           for r in spark.table(t).collect()}
    assert got[100] == (8, FX.D("169.00")) and got[400] == (2, None)


def test_enrich_stored_summary_is_idempotent(spark, ns):
    s = FX.sources(spark)
    t = f"{ns}.stored"
    publish_table(R.branch_totals(s.ledger, s.accounts, s.branches), t)
    first = sorted(tuple(r) for r in J.enrich_stored_summary(spark, t, s.details).collect())
    second = sorted(tuple(r) for r in J.enrich_stored_summary(spark, t, s.details).collect())
    assert first == second
    assert spark.table(t).columns == list(S.SUMMARY_COLUMNS)


def test_gate_blocks_and_keeps_previous(spark, ns):
    t = f"{ns}.summary"
    publish_table(spark.range(1), t)
    s = FX.sources(spark)
    with pytest.raises(J.DetailsGateError) as blocked:
        J.publish_summary_if_valid(spark, s, t)
    assert blocked.value.blocking == ["invalid_is_active"]
    assert spark.table(t).columns == ["id"]
    clean = [d for d in FX.DETAILS if d[4] in ("Y", "N")]
    report = J.publish_summary_if_valid(spark, FX.sources(spark, details=clean), t)
    assert not any(r["blocking"] for r in report.collect())
    assert spark.table(t).columns == list(S.SUMMARY_COLUMNS)


def test_run_names_reports_already_published(spark, ns):
    s = FX.sources(spark)
    bad = s.details.withColumn("region", F.raise_error(F.lit("details unreadable")))
    broken = Sources(ledger=s.ledger, accounts=s.accounts, customers=s.customers,
                     branches=s.branches, details=bad)
    targets = J.RunTargets(extract=f"{ns}.extract", summary=f"{ns}.summary")
    with pytest.raises(J.ReportingRunError) as failed:
        J.run_regulatory_reporting(spark, broken, targets)
    assert failed.value.published == ["aml_customer_transactions"]
    assert "aml_customer_transactions" in str(failed.value)


def test_run_twice_gives_same_tables(spark, ns):
    s = FX.sources(spark)
    targets = J.RunTargets(extract=f"{ns}.extract", summary=f"{ns}.summary",
                           staging_namespace=ns)
    first = sorted(tuple(r) for r in J.run_regulatory_reporting(spark, s, targets).collect())
    extract = sorted(tuple(r) for r in spark.table(targets.extract).collect())
    second = sorted(tuple(r) for r in J.run_regulatory_reporting(spark, s, targets).collect())
    assert first == second
    assert extract == sorted(tuple(r) for r in spark.table(targets.extract).collect())
    assert first == [("aml_customer_transactions", 7, FX.D("126.75")),
                     ("branch_summary_report", 4, FX.D("131.75"))]


def test_declared_model_rejects_missing_and_uncastable(spark):
    path = fresh_location(spark, "raw")
    spark.createDataFrame([(1, "x")], "branch_id int, branch_name string") \
        .write.parquet(path + "/missing")
    with pytest.raises(ValueError):
        read_path(spark, path + "/missing", S.DETAILS)
    spark.createDataFrame([("abc", "x")], "branch_id string, branch_name string") \
        .write.parquet(path + "/uncastable")
    with pytest.raises(Exception):
        read_path(spark, path + "/uncastable", S.BRANCHES).collect()


def test_stage_sources_keeps_every_row(spark, ns, odd_dir):
    from regulus.sources.readers import read_sources
    src = read_sources(spark, odd_dir).as_dict()
    staged = J.stage_sources(spark, src, ns)
    counts = {r["table_name"]: r["row_count"] for r in J.staged_row_counts(staged).collect()}
    assert counts == {name: df.count() for name, df in src.items()}
    assert staged[S.LEDGER].exceptAll(src[S.LEDGER]).count() == 0


def test_fresh_names_are_unique(spark):
    assert fresh_namespace(spark, "x") != fresh_namespace(spark, "x")


def run_command(folder, cwd):
    """The command in a process of its own, as a nightly schedule starts it."""
    root = str(Path(__file__).parents[1])
    env = os.environ | {"PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": (
        f"--master local[2] --conf spark.ui.enabled=false --conf spark.checkpoint.dir={cwd}/work pyspark-shell")}
    return subprocess.run([sys.executable, "-m", "regulus", "--sources", folder, "--output", f"{cwd}/reports",
                           "--shuffle-partitions", "4"], cwd=cwd, env=env, capture_output=True, text=True)


def test_command_runs_every_night(spark, small_dir, tmp_path):
    first, second = run_command(small_dir, tmp_path), run_command(small_dir, tmp_path)
    assert (first.returncode, second.returncode) == (0, 0), second.stderr[-2000:]
    assert "aml_customer_transactions:" in first.stdout and first.stdout == second.stdout
    reports = read_run(spark, f"{tmp_path}/reports")
    assert_same_bag(reports["branch_summary_report"], duck_rows(R.BRANCH_SUMMARY_REPORT_SQL, small_dir))
    assert_same_bag(reports["aml_customer_transactions"], duck_rows(R.AML_CUSTOMER_TRANSACTIONS_SQL, small_dir))


def test_command_refuses_a_catalog_that_forgets(spark, small_dir, capsys):
    from regulus import cli
    assert cli.main(["--sources", small_dir, "--database", "reporting"]) == 2
    assert "--output" in capsys.readouterr().err


def test_command_reports_a_failed_run(spark, small_dir, tmp_path, capsys):
    from regulus import cli
    assert cli.main(["--sources", small_dir, "--output", f"{tmp_path}/r", "--format", "unknown"]) == 1
    assert "previous reports stay current" in capsys.readouterr().err


def test_enrich_stored_summary_at_a_path(spark):
    s = FX.sources(spark)
    path = fresh_location(spark, "stored-summary")
    R.branch_totals(s.ledger, s.accounts, s.branches).write.parquet(path)
    first = sorted(tuple(r) for r in J.enrich_stored_summary_at(spark, path, s.details).collect())
    again = sorted(tuple(r) for r in J.enrich_stored_summary_at(spark, path, s.details).collect())
    assert first == again and len(first) == 4
    assert spark.read.parquet(path).columns == list(S.SUMMARY_COLUMNS)


def test_missing_delta_package_is_reported(spark, ns):
    with pytest.raises(PublishError, match="Delta"):
        publish_table(spark.range(1), f"{ns}.t", fmt="delta")


@pytest.mark.parametrize("stop", ["summary", "interrupt"])
def test_readers_see_both_reports_of_one_run(spark, monkeypatch, stop):
    s = FX.sources(spark)
    folder = fresh_location(spark, "reports")
    extract = R.aml_customer_transactions(s.customers, s.accounts, s.ledger)
    summary = R.branch_summary(s.ledger, s.accounts, s.branches, s.details)
    J.publish_both(spark, extract, summary, folder)
    before = {name: df.count() for name, df in read_run(spark, folder).items()}
    with monkeypatch.context() as m:
        if stop == "interrupt":  # both are written, and the driver stops before they become current
            m.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
            broken = summary
        else:
            broken = summary.withColumn("region", F.raise_error(F.lit("details went away")))
        with pytest.raises(BaseException):
            J.publish_both(spark, extract.limit(1), broken, folder)
    assert {name: df.count() for name, df in read_run(spark, folder).items()} == before
    J.publish_both(spark, extract.limit(1), summary, folder)
    assert read_run(spark, folder)["aml_customer_transactions"].count() == 1


def test_stream_keeps_only_its_last_batch(spark, ns):
    t = f"{ns}.extract"
    assert append_batch(spark.range(3), t, "000001", owner="checkpoint")
    assert append_batch(spark.range(2), t, "000002", owner="checkpoint")
    assert not append_batch(spark.range(2), t, "000001", owner="checkpoint")
    assert not append_batch(spark.range(2), t, "000002", owner="checkpoint")
    assert spark.table(t).count() == 5
    assert table_property(spark, t, LAST_BATCH) == "000002"


def test_run_can_publish_the_wide_summary(spark, ns):
    s = FX.sources(spark)
    targets = J.RunTargets(extract=f"{ns}.extract", summary=f"{ns}.summary", wide=True)
    J.run_regulatory_reporting(spark, s, targets)
    assert spark.table(targets.summary).columns == list(S.WIDE_SUMMARY_COLUMNS)


def test_failed_batch_leaves_nothing_and_can_be_rerun(spark, ns):
    t = f"{ns}.extract"
    assert append_batch(spark.range(3), t, "000001")
    failing = spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id"))
                                        .otherwise(F.raise_error(F.lit("delivery cut off"))))
    with pytest.raises(Exception):
        append_batch(failing, t, "000002")
    assert spark.table(t).count() == 3
    assert loaded_batches(spark, t) == {"000001"}
    assert append_batch(spark.range(5), t, "000002")
    assert spark.table(t).count() == 8


def test_failed_merge_keeps_stored_totals(spark, ns):
    s = FX.sources(spark)
    t = f"{ns}.totals"
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    J.merge_totals(spark, t, totals, "2024-01")
    before = sorted(tuple(r) for r in spark.table(t).collect())
    broken = totals.withColumn("total_amount", F.raise_error(F.lit("ledger unreadable")))
    with pytest.raises(PublishError):
        J.merge_totals(spark, t, broken, "2024-02")
    assert sorted(tuple(r) for r in spark.table(t).collect()) == before
    assert J.merge_totals(spark, t, totals, "2024-02")


def test_run_reports_a_failed_staging(spark, ns):
    s = FX.sources(spark)
    bad_ledger = s.ledger.withColumn("amount", F.raise_error(F.lit("extract truncated")))
    broken = Sources(ledger=bad_ledger, accounts=s.accounts, customers=s.customers,
                     branches=s.branches, details=s.details)
    targets = J.RunTargets(extract=f"{ns}.extract", summary=f"{ns}.summary",
                           staging_namespace=ns)
    with pytest.raises(J.ReportingRunError) as failed:
        J.run_regulatory_reporting(spark, broken, targets)
    assert failed.value.published == []


def test_a_plain_table_gives_way_to_a_published_one(spark, ns):
    t = f"{ns}.summary"
    spark.range(3).write.saveAsTable(t)
    # Simulate a driver lost right after the plain table was retired.
    spark.sql(f"ALTER TABLE {t} RENAME TO {t}__retired_0123456789ab")
    assert restore_interrupted(spark, t)
    assert spark.table(t).count() == 3
    spark.sql(f"ALTER TABLE {t} RENAME TO {t}__retired_0123456789ab")
    publish_table(spark.range(5), t)
    publish_table(spark.range(6), t)
    assert spark.table(t).count() == 6


class Interrupted:
    """Stops the driver with an interrupt before or after the ``nth`` switch of a published name."""

    def __init__(self, monkeypatch, when, nth=1):
        self.real, self.when, self.left = publish._show, when, nth
        monkeypatch.setattr(publish, "_show", self)

    def __call__(self, *args):
        self.left -= 1
        if self.left == 0 and self.when == "before":
            raise KeyboardInterrupt
        self.real(*args)
        if self.left == 0:
            raise KeyboardInterrupt


@pytest.mark.parametrize("when", ["before", "after"])
def test_interrupted_jobs_leave_the_old_tables_and_can_be_rerun(spark, ns, monkeypatch, when):
    s = FX.sources(spark)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    jobs = {
        "merged": lambda t: J.merge_totals(spark, t, totals, "2024-02"),
        "enriched": lambda t: J.enrich_stored_summary(spark, t, s.details),
        "reloaded": lambda t: J.reload_summary(spark, s, t),
    }
    for name, job in jobs.items():
        t = f"{ns}.{name}"
        J.merge_totals(spark, t, totals, "2024-01")
        old = sorted(tuple(r) for r in spark.table(t).collect())
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            Interrupted(m, when)
            job(t)
        assert sorted(tuple(r) for r in spark.table(t).collect()) == old
        job(t)
    assert tables_in(spark, ns) == sorted(jobs)
    north = {name: spark.table(f"{ns}.{name}").where("branch_id = 100").first() for name in jobs}
    assert north["merged"]["total_transactions"] == 8
    assert north["enriched"]["region"] == north["reloaded"]["region"] == "Upland"


def test_an_interrupt_between_two_names_brings_both_back(spark, ns, monkeypatch):
    a, b = f"{ns}.a", f"{ns}.b"
    publish_tables(spark, [(spark.range(1), a), (spark.range(2), b)])
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        Interrupted(m, "before", nth=2)
        publish_tables(spark, [(spark.range(7), a), (spark.range(8), b)])
    assert (spark.table(a).count(), spark.table(b).count()) == (1, 2)
    assert tables_in(spark, ns) == ["a", "b"]


def test_a_partitioned_table_can_be_published_again(spark, ns):
    t = f"{ns}.parts"
    for n in (4, 6):
        publish_table(spark.range(n).withColumn("part", F.col("id") % 2), t, partition_by=["part"])
        assert spark.table(t).count() == n


def test_a_view_of_someone_else_is_not_replaced(spark, ns):
    spark.sql(f"CREATE VIEW {ns}.own AS SELECT 1 AS one")
    with pytest.raises(PublishError, match="not published here"):
        publish_table(spark.range(1), f"{ns}.own")
    assert spark.table(f"{ns}.own").columns == ["one"]


def test_files_left_missing_by_a_killed_driver_come_back(spark):
    s = FX.sources(spark)
    path = fresh_location(spark, "stored-summary")
    R.branch_totals(s.ledger, s.accounts, s.branches).write.parquet(path)
    Path(path.removeprefix("file:")).rename(f"{path.removeprefix('file:')}.previous-20240101T000000")
    assert J.enrich_stored_summary_at(spark, path, s.details).count() == 4


def test_monthly_merge_takes_new_late_and_undated_rows(spark, ns, small_dir):
    sources = read_sources(spark, small_dir)
    late = F.coalesce(F.pmod(F.xxhash64("transaction_id"), F.lit(20)) == 0, F.lit(False))
    date = F.col("transaction_date")
    first = sources.ledger.where((date < "2024-07-01") & ~late | date.isNull() & ~late)
    t = f"{ns}.monthly"
    partly = Sources(ledger=first, accounts=sources.accounts, customers=sources.customers,
                     branches=sources.branches, details=sources.details)
    assert_same_bag(J.merge_ledger_by_month(spark, partly, t),
                    R.branch_totals(first, sources.accounts, sources.branches).collect())
    touched = [r[0] for r in sources.ledger.where((date >= "2024-07-01") | late)
               .select(J.ledger_batch_key()).distinct().collect()]
    whole = R.branch_totals(sources.ledger, sources.accounts, sources.branches).collect()
    assert_same_bag(J.merge_ledger_by_month(spark, sources, t, touched), whole)
    assert_same_bag(J.merge_ledger_by_month(spark, sources, t, touched[:2]), whole)


def test_an_open_report_survives_later_publications(spark, ns):
    t = f"{ns}.summary"
    publish_table(spark.range(3), t)
    reader = spark.table(t)
    publish_table(spark.range(5), t)
    publish_table(spark.range(7), t)
    assert (reader.count(), spark.table(t).count()) == (3, 7)
    assert len(replaced_versions(spark, t)) == 2
    spark.conf.set(publish.KEEP_SETTING, "0")
    try:
        publish_table(spark.range(9), t)
    finally:
        spark.conf.unset(publish.KEEP_SETTING)
    assert replaced_versions(spark, t) == [] and spark.table(t).count() == 9


def test_monthly_merge_resumes_with_the_first_missing_month(spark, ns, small_dir, monkeypatch):
    sources, t = read_sources(spark, small_dir), f"{ns}.totals"
    merged, merge = [], J.merge_totals

    def stopped(spark, table, totals, key, owner=None):
        if len(merged) == 3:
            raise KeyboardInterrupt
        merged.append(key)
        return merge(spark, table, totals, key, owner)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(J, "merge_totals", stopped)
        J.merge_months(spark, sources, t)
    assert merged == ["2023-01", "2023-02", "2023-03"]
    monkeypatch.setattr(J, "merge_totals", lambda *a, **k: merged.append(a[3]) or merge(*a, **k))
    whole = R.branch_totals(sources.ledger, sources.accounts, sources.branches).collect()
    assert_same_bag(J.merge_months(spark, sources, t), whole)
    assert merged == sorted(set(merged)) and merged[-1] == J.UNDATED_BATCH
    count = len(merged)
    assert_same_bag(J.merge_months(spark, sources, t), whole)
    assert len(merged) == count
