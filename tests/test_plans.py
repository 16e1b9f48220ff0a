"""Physical plans: pruned and filtered scans, no Python on the data path, no cartesian products."""

from __future__ import annotations

import pytest

from regulus.plans import catalog as Q

PLANNED = [
    Q.branch_totals, Q.branch_summary, Q.customer_transactions_report, Q.branch_type_totals,
    Q.source_reconciliation, Q.summary_compatibility_diff, Q.prior_summary_drift,
    Q.customer_transaction_totals, Q.customer_branch_totals, Q.source_key_profile,
    Q.ledger_id_repeats, Q.top_accounts_by_activity, Q.approx_branch_amount_quantiles,
    Q.approx_branch_distinct_accounts, Q.dormant_accounts, Q.orphan_accounts,
    Q.branch_details_validation, Q.region_summary, Q.customer_account_counts,
]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_no_python_and_no_cartesian(spark, small_dir, query, capsys):
    text = plan_text(query(spark, small_dir), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert node not in text, node


def test_branch_totals_reads_two_ledger_columns(spark, small_dir, capsys):
    text = plan_text(Q.branch_totals(spark, small_dir), capsys)
    assert "ReadSchema: struct<account_id:bigint,amount:decimal(18,2)>" in text
    assert "PushedFilters: [IsNotNull(account_id)]" in text
    assert text.count("Exchange") - text.count("BroadcastExchange") <= 4


def test_monthly_batch_filter_reaches_the_scan(spark, small_dir, capsys):
    from regulus.plans.jobs import ledger_batch
    from regulus.sources.readers import read_sources
    batch = ledger_batch(read_sources(spark, small_dir).ledger, "2024-03")
    text = plan_text(batch, capsys)
    assert "GreaterThanOrEqual(transaction_date,2024-03-01)" in text


def test_ledger_scan_reads_key_range_slices(spark, small_dir, capsys):
    text = plan_text(Q.partitioned_ledger_scan(spark, small_dir), capsys)
    assert "Union" in text
    tree = text.split("\n\n")[0]
    assert tree.count("Scan parquet") == Q.LEDGER_SCAN_SLICES
    assert "GreaterThanOrEqual(transaction_id," in text and "LessThan(transaction_id," in text


def test_bucketed_links_are_not_shuffled(spark, small_dir, capsys):
    from regulus.plans import reports as R
    from regulus.session import fresh_namespace
    from regulus.sources.readers import read_sources
    from regulus.streaming.ledger_stream import stage_links
    s = read_sources(spark, small_dir)
    links = stage_links(spark, R.account_branches(s.accounts, s.branches),
                        f"{fresh_namespace(spark, 'plan')}.links")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(R.totals_from_links(R.ledger_per_account(s.ledger), links), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    tree = text.split("\n\n")[0]
    assert "SortMergeJoin" in tree
    assert tree.count("Exchange") == 2
    assert "Bucketed: true" in text


def test_branch_tables_are_broadcast_while_small(spark, small_dir, capsys):
    text = plan_text(Q.branch_summary(spark, small_dir), capsys)
    tree = text.split("\n\n")[0]
    assert "BroadcastHashJoin" in tree
    assert "CartesianProduct" not in tree
    details = [block for block in text.split("\n\n") if "BroadcastExchange" in block]
    assert details


def ledger_scans(text) -> int:
    return sum("ReadSchema" in line and "transaction_id" in line for line in text.splitlines())


def test_extract_reads_the_ledger_once_and_moves_none_of_it(spark, small_dir, capsys):
    text = plan_text(Q.customer_transactions_report(spark, small_dir), capsys)
    assert ledger_scans(text) == 1 and text.count("account_id:bigint") == 2
    assert "_salts" not in text


def test_large_extract_reads_the_ledger_twice(spark, small_dir, capsys, monkeypatch):
    """Once for the account numbers, to find hot ones, and once for the rows."""
    from regulus.operators import skew
    counted = []
    count = skew.hot_keys
    monkeypatch.setattr(skew, "reads_little", lambda df: False)
    monkeypatch.setattr(skew, "hot_keys", lambda df, key: counted.append(key) or count(df, key))
    text = plan_text(Q.customer_transactions_report(spark, small_dir), capsys)
    assert ledger_scans(text) == 1 and counted == ["customer_id", "account_id"]


def test_ledger_rows_are_grouped_in_parts_of_bounded_size(spark, small_dir, monkeypatch):
    """The more a table holds, the more parts group its rows, whatever Spark would join together."""
    import os
    from regulus.operators import skew
    from regulus.sources.readers import read_sources
    ledger = read_sources(spark, small_dir).ledger
    size = os.path.getsize(f"{small_dir}/txn_ledger.parquet")
    monkeypatch.setattr(skew, "PART_BYTES", size // 20)
    parts = skew.parts_of(ledger)
    assert parts in (20, 21)
    for query in (Q.ledger_id_repeats, Q.source_key_profile):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(transaction_id" in plan and f", {parts}), REPARTITION_BY_NUM" in plan
