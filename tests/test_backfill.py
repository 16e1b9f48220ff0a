"""The extract built from deliveries of its three sources, in any order and after failures."""

from __future__ import annotations

import random

import pytest

from regulus.plans import backfill
from regulus.plans import reports as R
from regulus.session import fresh_location, fresh_namespace
from regulus.sources import schemas as S
from tests import fixture as FX
from tests.conftest import assert_same_bag

# Repeats that arrive apart from each other multiply extract rows, as in one table.
ROWS = {
    S.LEDGER: [*FX.LEDGER, FX.LEDGER[0], (1, 10, FX.D("101.00"), "DEPOSIT", None)],
    S.ACCOUNTS: [*FX.ACCOUNTS, FX.ACCOUNTS[0], (10, 2, 200), (12, None, 300)],
    S.CUSTOMERS: FX.CUSTOMERS,
}


def frames(spark, rows):
    return {table: FX.frame(spark, table, rows[table]) for table in backfill.TABLES}


def whole(spark, rows):
    s = frames(spark, rows)
    return R.aml_customer_transactions(s[S.CUSTOMERS], s[S.ACCOUNTS], s[S.LEDGER]).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_size_of_deliveries_do_not_matter(spark, seed):
    rng, database = random.Random(seed), fresh_namespace(spark, "backfill")
    deliveries, so_far = [], {table: [] for table in backfill.TABLES}
    for table, rows in ROWS.items():
        rows = rng.sample(rows, len(rows))
        cut = rng.randint(0, len(rows))
        deliveries += [(table, "a", rows[:cut]), (table, "b", rows[cut:])]
    rng.shuffle(deliveries)
    for table, key, rows in deliveries:
        assert backfill.deliver(spark, database, table, key, FX.frame(spark, table, rows))
        so_far[table] += rows
        assert_same_bag(backfill.delivered_extract(spark, database), whole(spark, so_far))
    table, key, rows = deliveries[0]
    assert not backfill.deliver(spark, database, table, key, FX.frame(spark, table, rows))
    assert_same_bag(backfill.delivered_extract(spark, database), whole(spark, ROWS))


def test_a_delivery_cut_off_is_finished_before_the_next(spark, monkeypatch):
    database, tables = fresh_namespace(spark, "backfill"), frames(spark, ROWS)
    backfill.deliver(spark, database, S.LEDGER, "1", tables[S.LEDGER])
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(backfill, "_joined", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        backfill.deliver(spark, database, S.ACCOUNTS, "1", tables[S.ACCOUNTS])
    backfill.deliver(spark, database, S.CUSTOMERS, "1", tables[S.CUSTOMERS])
    assert_same_bag(backfill.delivered_extract(spark, database), whole(spark, ROWS))
    assert not backfill.deliver(spark, database, S.ACCOUNTS, "1", tables[S.ACCOUNTS])


def test_late_accounts_skip_other_entries(spark, capsys):
    """Only ledger entries in the range of the accounts concerned are read again."""
    sources = frames(spark, ROWS)
    path = fresh_location(spark, "ledger")
    sources[S.LEDGER].write.parquet(path)
    sources[S.LEDGER] = spark.read.parquet(path)
    sources[S.ACCOUNTS] = sources[S.ACCOUNTS].where("account_id in (12, 14)")
    backfill._joined(S.ACCOUNTS, sources).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(account_id,12)" in plan and "LessThanOrEqual(account_id,14)" in plan


def test_other_tables_are_refused(spark):
    with pytest.raises(ValueError):
        backfill.deliver(spark, "any", S.BRANCHES, "1", FX.frame(spark, S.BRANCHES, FX.BRANCHES))
