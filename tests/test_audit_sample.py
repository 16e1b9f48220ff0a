"""The laws of the audit sample; its rows are compared with SQL in ``test_against_sql``."""

from __future__ import annotations

from pyspark.sql import functions as F

from regulus.plans import audit_sample
from regulus.sources.readers import read_sources


def test_every_branch_gets_all_points_and_its_largest_entries(spark, small_dir):
    s = read_sources(spark, small_dir)
    drawn = audit_sample.draw_audit_sample(s.ledger, s.accounts, s.branches).collect()
    shares = {}
    for r in drawn:
        shares[r["branch_id"], r["branch_name"]] = shares.get((r["branch_id"], r["branch_name"]), 0) + r["selections"]
    assert set(shares.values()) == {25}
    detail = audit_sample.branch_transaction_detail(s.ledger, s.accounts, s.branches)
    totals = {(r[0], r[1]): r[2] for r in detail.groupBy("branch_id", "branch_name").agg(F.sum(F.abs("amount"))).collect()}
    large = [r["transaction_id"] for r in detail.where("amount is not null").collect()
             if r["amount"] and abs(r["amount"]) * 25 >= totals[r["branch_id"], r["branch_name"]]]
    assert large and set(large) <= {r["transaction_id"] for r in drawn}


def test_slices_do_not_change_the_draw(spark, small_dir, monkeypatch):
    s = read_sources(spark, small_dir)
    draw = lambda ledger: sorted(map(str, audit_sample.draw_audit_sample(ledger, s.accounts, s.branches).collect()))
    fine = draw(s.ledger)
    monkeypatch.setattr(audit_sample, "SLICES", 3)
    assert draw(s.ledger.orderBy("amount")) == fine


def test_an_empty_ledger_gives_no_rows(spark, small_dir):
    s = read_sources(spark, small_dir)
    assert audit_sample.draw_audit_sample(s.ledger.limit(0), s.accounts, s.branches).count() == 0
