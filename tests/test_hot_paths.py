"""The row-level reports with so many shuffle partitions that the suspense account is split."""

from __future__ import annotations

import pytest

from regulus.operators import skew
from regulus.plans import checks as C
from regulus.plans import reports as R
from regulus.sources.readers import read_sources
from tests.conftest import assert_same_bag, duck_rows, scale_dir


@pytest.fixture
def small_shares(spark, monkeypatch):
    monkeypatch.setattr(skew, "reads_little", lambda df: False)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_row_level_reports_with_hot_accounts(spark, small_shares, scale):
    folder = scale_dir(scale)
    s = read_sources(spark, folder)
    assert not skew.hot_keys(s.ledger, "account_id").isEmpty()
    assert_same_bag(R.aml_customer_transactions(s.customers, s.accounts, s.ledger),
                    duck_rows(R.AML_CUSTOMER_TRANSACTIONS_SQL, folder))
    assert_same_bag(R.branch_transaction_detail(s.ledger, s.accounts, s.branches),
                    duck_rows(R.BRANCH_TRANSACTION_DETAIL_SQL, folder))
    assert_same_bag(C.unreported_transactions(s.ledger, s.accounts, s.customers, s.branches),
                    duck_rows(C.UNREPORTED_TRANSACTIONS_SQL, folder))
    assert_same_bag(C.reconcile(s.ledger, s.accounts, s.customers, s.branches),
                    duck_rows(C.SOURCE_RECONCILIATION_SQL, folder))
