"""Streaming reports over ledger files that arrive in two waves (a restart in between)."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from regulus.plans import reports as R
from regulus.session import fresh_location, fresh_namespace
from regulus.sources import schemas as S
from regulus.sources.readers import read_sources, table_path
from regulus.streaming import ledger_stream as ST
from tests.conftest import assert_same_bag, duck_rows

WAVES = 4


@pytest.fixture
def landing(spark, small_dir):
    """The ledger cut into WAVES files of consecutive stored rows."""
    folder = fresh_location(spark, "landing")
    os.makedirs(folder)
    table = pq.read_table(table_path(small_dir, S.LEDGER))
    step = -(-table.num_rows // WAVES)
    parts = []
    for i in range(WAVES):
        part = os.path.join(folder, f"pending-{i}.parquet")
        pq.write_table(table.slice(i * step, step), part)
        parts.append(part)
    return folder, parts


def deliver(parts, upto):
    for i, part in enumerate(parts[:upto]):
        target = os.path.join(os.path.dirname(part), f"txn_ledger-{i:03d}.parquet")
        if os.path.exists(part):
            os.rename(part, target)


def test_branch_totals_survive_a_restart(spark, small_dir, landing):
    folder, parts = landing
    s = read_sources(spark, small_dir)
    ns = fresh_namespace(spark, "stream")
    table, ck = f"{ns}.totals", fresh_location(spark, "checkpoint")
    pattern = f"{folder}/txn_ledger-*.parquet"
    deliver(parts, 2)
    ST.stream_branch_totals(spark, pattern, s.accounts, s.branches, table, ck, files_per_batch=1)
    deliver(parts, WAVES)
    ST.stream_branch_totals(spark, pattern, s.accounts, s.branches, table, ck, files_per_batch=1)
    assert_same_bag(spark.table(table).select(*S.TOTALS_COLUMNS),
                    duck_rows(R.BRANCH_TOTALS_SQL, small_dir))


def test_summary_and_extract_survive_a_restart(spark, small_dir, landing):
    folder, parts = landing
    s = read_sources(spark, small_dir)
    ns = fresh_namespace(spark, "stream")
    pattern = f"{folder}/txn_ledger-*.parquet"
    ck1, ck2 = fresh_location(spark, "checkpoint"), fresh_location(spark, "checkpoint")
    for upto in (1, WAVES):
        deliver(parts, upto)
        ST.stream_branch_summary(spark, pattern, s.accounts, s.branches, s.details,
                                 f"{ns}.totals", f"{ns}.summary", ck1, files_per_batch=2)
        ST.stream_customer_transactions(spark, pattern, s.customers, s.accounts,
                                        f"{ns}.extract", ck2, files_per_batch=1)
    assert_same_bag(spark.table(f"{ns}.summary").select(*S.SUMMARY_COLUMNS),
                    duck_rows(R.BRANCH_SUMMARY_REPORT_SQL, small_dir))
    assert_same_bag(spark.table(f"{ns}.extract").select(*S.EXTRACT_COLUMNS),
                    duck_rows(R.AML_CUSTOMER_TRANSACTIONS_SQL, small_dir))


def test_restart_after_a_failed_batch_counts_every_row_once(spark, small_dir, landing):
    folder, parts = landing
    s = read_sources(spark, small_dir)
    ns = fresh_namespace(spark, "stream")
    table, ck = f"{ns}.totals", fresh_location(spark, "checkpoint")
    pattern = f"{folder}/txn_ledger-*.parquet"
    deliver(parts, WAVES)
    second = os.path.join(folder, "txn_ledger-001.parquet")
    good = open(second, "rb").read()
    with open(second, "wb") as f:
        f.write(b"not a parquet file")  # deliberately corrupted delivery, made up for the test
    with pytest.raises(Exception):
        ST.stream_branch_totals(spark, pattern, s.accounts, s.branches, table, ck,
                                files_per_batch=1)
    with open(second, "wb") as f:
        f.write(good)
    ST.stream_branch_totals(spark, pattern, s.accounts, s.branches, table, ck, files_per_batch=1)
    assert_same_bag(spark.table(table).select(*S.TOTALS_COLUMNS),
                    duck_rows(R.BRANCH_TOTALS_SQL, small_dir))


def test_a_new_checkpoint_cannot_take_over_a_table(spark, small_dir, landing):
    from regulus.sources.publish import PublishError
    folder, parts = landing
    s = read_sources(spark, small_dir)
    ns = fresh_namespace(spark, "stream")
    table = f"{ns}.totals"
    pattern = f"{folder}/txn_ledger-*.parquet"
    deliver(parts, WAVES)
    ST.stream_branch_totals(spark, pattern, s.accounts, s.branches, table,
                            fresh_location(spark, "checkpoint"))
    with pytest.raises(Exception) as refused:
        ST.stream_branch_totals(spark, pattern, s.accounts, s.branches, table,
                                fresh_location(spark, "checkpoint"))
    assert "maintained by" in str(refused.value) or isinstance(refused.value, PublishError)


def test_unreported_list_survives_a_restart(spark, small_dir, landing):
    from regulus.plans import checks as C
    folder, parts = landing
    s = read_sources(spark, small_dir)
    ns = fresh_namespace(spark, "stream")
    table, ck = f"{ns}.unreported", fresh_location(spark, "checkpoint")
    pattern = f"{folder}/txn_ledger-*.parquet"
    for upto in (2, WAVES):
        deliver(parts, upto)
        ST.stream_unreported_transactions(spark, pattern, s.accounts, s.customers, s.branches,
                                          table, ck, files_per_batch=1)
    cols = list(S.SOURCE_MODELS[S.LEDGER].names) + ["in_aml", "in_branch_summary"]
    assert_same_bag(spark.table(table).select(*cols),
                    duck_rows(C.UNREPORTED_TRANSACTIONS_SQL, small_dir))


def test_corrections_are_reported_once_across_restarts(spark):
    """The amounts of an id arrive two deliveries apart, with a restart in between."""
    from tests import fixture as FX
    landing, ck = fresh_location(spark, "landing"), fresh_location(spark, "checkpoint")
    table = f"{fresh_namespace(spark, 'stream')}.corrections"
    entry = lambda i, amount: (i, 10, amount and FX.D(amount), "FEE", None)
    waves = [([entry(1, "1.00"), entry(2, "2.00"), entry(3, "3.00")], []),
             ([entry(2, "2.00"), entry(3, None)], [(3, 2, FX.D("3.00"), FX.D("3.00"))]),
             ([entry(1, "-5.00"), entry(3, None)], [(1, 2, FX.D("-5.00"), FX.D("1.00")), (3, 2, FX.D("3.00"), FX.D("3.00"))]),
             ([entry(1, "7.00")], [(1, 3, FX.D("-5.00"), FX.D("7.00")), (3, 2, FX.D("3.00"), FX.D("3.00"))])]
    for rows, expected in waves:
        FX.frame(spark, S.LEDGER, rows).coalesce(1).write.mode("append").parquet(landing)
        ST.stream_corrections(spark, landing, table, ck, files_per_batch=1)
        assert_same_bag(ST.corrections(spark, table), expected)


def test_amounts_for_corrections_are_kept_in_a_table_not_in_memory(spark):
    """Ids grow without end, so the stream holds no state; a missing id is an id like others."""
    from tests import fixture as FX
    landing, ck = fresh_location(spark, "landing"), fresh_location(spark, "checkpoint")
    table = f"{fresh_namespace(spark, 'stream')}.corrections"
    for amount in ("1.00", "2.00"):
        rows = [(i, 10, FX.D(amount), "FEE", None) for i in (None, 1)]
        FX.frame(spark, S.LEDGER, rows).coalesce(1).write.mode("append").parquet(landing)
        query = ST.stream_corrections(spark, landing, table, ck, files_per_batch=1)
        assert not query.lastProgress["stateOperators"]
    assert spark.table(f"{table}__amounts").count() == 4
    assert_same_bag(ST.corrections(spark, table), [(i, 2, FX.D("1.00"), FX.D("2.00")) for i in (None, 1)])
