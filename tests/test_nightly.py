"""Both reports kept current from the changes of single nights, against reports over whole tables."""

from __future__ import annotations

import random

import pytest

from regulus.plans import nightly
from regulus.plans import reports as R
from regulus.session import fresh_namespace
from regulus.sources import schemas as S
from tests import fixture as FX
from tests.conftest import assert_same_bag

ROWS = {S.LEDGER: [*FX.LEDGER, FX.LEDGER[0], FX.LEDGER[0]], S.ACCOUNTS: [*FX.ACCOUNTS, FX.ACCOUNTS[0]], S.CUSTOMERS: FX.CUSTOMERS,
        S.BRANCHES: [*FX.BRANCHES, (100, "North II")], S.DETAILS: FX.DETAILS}


def altered(table, row, rng):
    """The row with one value replaced, as sources correct it."""
    row = list(row)
    if table == S.LEDGER:
        row[2] = rng.choice([None, FX.D("7.25"), FX.D("-3.00")])
    elif table == S.ACCOUNTS:
        row[rng.choice([1, 2])] = rng.choice([1, 2, 100, 200, 300, None])
    elif table == S.DETAILS:
        row[4] = rng.choice(["Y", "N", None])
    else:
        row[1] = rng.choice(["Renamed", None])
    return tuple(row)


def assert_reports(spark, database, rows):
    s = {t: FX.frame(spark, t, r) for t, r in rows.items()}
    extract = R.aml_customer_transactions(s[S.CUSTOMERS], s[S.ACCOUNTS], s[S.LEDGER])
    summary = R.branch_summary(s[S.LEDGER], s[S.ACCOUNTS], s[S.BRANCHES], s[S.DETAILS])
    for name, whole in ((nightly.EXTRACT, extract), (nightly.SUMMARY, summary)):
        published = spark.table(f"{database}.{name}")
        assert [(f.name, f.dataType) for f in published.schema] == [(f.name, f.dataType) for f in whole.schema]
        assert_same_bag(published, whole.collect())


def test_every_night_equals_a_full_reload(spark):
    rng, database = random.Random(1), fresh_namespace(spark, "nightly")
    state = {t: [] for t in ROWS}
    for night in range(3):
        after = {}
        for table, rows in ROWS.items():  # the first night brings most rows; later ones add, drop and correct some
            stay = [altered(table, r, rng) if rng.random() < 0.3 else r for r in state[table] if rng.random() < 0.8]
            after[table] = stay + [r for r in rows if rng.random() < (0.3 if night else 0.9)]
        changes = {t: nightly.changes_between(FX.frame(spark, t, state[t]), FX.frame(spark, t, after[t])) for t in ROWS}
        assert nightly.apply_night(spark, database, f"night-{night}", changes)
        state = after
        assert_reports(spark, database, state)
    assert not nightly.apply_night(spark, database, "night-2", changes)
    assert_reports(spark, database, state)


def came(spark, rows, copies=1):
    return {t: FX.frame(spark, t, r).selectExpr("*", f"{copies} AS copies") for t, r in rows.items()}


def test_last_amounts_and_last_rows_go(spark):
    database = fresh_namespace(spark, "nightly")
    ledger = [(1, 10, FX.D("5.00"), "FEE", None), (2, 10, None, "FEE", None)]
    rows = {S.LEDGER: ledger, S.ACCOUNTS: [(10, 1, 100)], S.CUSTOMERS: [(1, "Ada")], S.BRANCHES: [(100, "North")]}
    totals = lambda: [tuple(r)[:4] for r in spark.table(f"{database}.{nightly.SUMMARY}").collect()]
    nightly.apply_night(spark, database, "1", came(spark, rows))
    assert totals() == [(100, "North", 2, FX.D("5.00"))]
    nightly.apply_night(spark, database, "2", came(spark, {S.LEDGER: ledger[:1]}, -1))
    assert totals() == [(100, "North", 1, None)]
    nightly.apply_night(spark, database, "3", came(spark, {S.LEDGER: ledger[1:]}, -1))
    assert totals() == [] and spark.table(f"{database}.{nightly.EXTRACT}").count() == 0


def test_a_night_cut_off_is_finished_by_its_next_delivery(spark, monkeypatch):
    database, first = fresh_namespace(spark, "nightly"), came(spark, ROWS)
    nightly.apply_night(spark, database, "1", first)
    more = came(spark, {S.CUSTOMERS: [(1, "Ada again")], S.LEDGER: FX.LEDGER[:2]})
    for step in ("_extract_changes", "_branch_changes", "_summary"):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(nightly, step, lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
            nightly.apply_night(spark, database, "2", more)
    assert_reports(spark, database, ROWS)
    with pytest.raises(ValueError, match="night 2"):
        nightly.apply_night(spark, database, "3", first)
    assert nightly.apply_night(spark, database, "2", more)
    assert_reports(spark, database, {**ROWS, S.CUSTOMERS: [*FX.CUSTOMERS, (1, "Ada again")], S.LEDGER: [*ROWS[S.LEDGER], *FX.LEDGER[:2]]})


def test_other_tables_and_names_are_refused(spark):
    with pytest.raises(ValueError):
        nightly.apply_night(spark, "any", "1", {S.PRIOR_SUMMARY: spark.range(1)})
    with pytest.raises(ValueError):
        nightly.apply_night(spark, "any", "it's", {})


def test_entries_of_other_accounts_are_left_out_before_the_join(spark):
    ledger, accounts = spark.range(1, 5001).withColumnRenamed("id", "account_id"), spark.createDataFrame([(1,), (70,), (5000,)], "account_id long")
    found = [r[0] for r in nightly._entries_of(ledger, accounts).collect()]
    assert {1, 70, 5000} <= set(found) and len(found) == len(set(found)) < 10


def test_moved_accounts_leave_the_extract_alone(spark):
    database = fresh_namespace(spark, "nightly")
    nightly.apply_night(spark, database, "1", came(spark, ROWS))
    moved = [(*FX.ACCOUNTS[0], -1), (*FX.ACCOUNTS[0][:2], 300, 1)]
    model = "account_id long, customer_id long, branch_id int, copies int"
    nightly.apply_night(spark, database, "2", {S.ACCOUNTS: spark.createDataFrame(moved, model)})
    assert spark.table(f"{database}.{nightly.EXTRACT}_changes").where("load_batch = '2'").isEmpty()
    assert_reports(spark, database, {**ROWS, S.ACCOUNTS: [moved[1][:3], *ROWS[S.ACCOUNTS][1:]]})


def test_nights_taken_before_links_were_kept(spark):
    database = fresh_namespace(spark, "nightly")
    nightly.apply_night(spark, database, "1", came(spark, ROWS))
    for table in ("account_links_changes", "account_links_changes__batches"):
        spark.sql(f"DROP TABLE {database}.{table}")
    nightly.apply_night(spark, database, "2", came(spark, {S.LEDGER: FX.LEDGER[:2]}))
    assert_reports(spark, database, {**ROWS, S.LEDGER: [*ROWS[S.LEDGER], *FX.LEDGER[:2]]})
