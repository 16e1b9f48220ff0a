"""The reports on the hand-sized fixture and its one-change variants."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from regulus.plans import analytics as A
from regulus.plans import checks as C
from regulus.plans import reports as R
from tests import fixture as FX
from tests.fixture import D, day

EXPECTED_EXTRACT = [
    (1, "Ada", 10, 1, D("100.00"), "DEPOSIT", day("2024-01-01")),
    (1, "Ada", 10, 2, D("-25.50"), "REVERSAL", day("2024-01-02")),
    (1, "Ada", 10, 3, None, "FEE", day("2024-01-03")),
    (1, "Ada", 11, 4, D("40.00"), "WITHDRAWAL", day("2024-01-04")),
    (2, "Ben", 12, 5, D("7.25"), "DEPOSIT", day("2024-01-05")),
    (2, "Ben", 14, 7, D("5.00"), "DEPOSIT", day("2024-01-07")),
    (2, "Ben", 16, 10, None, "FEE", day("2024-01-10")),
]

EXPECTED_WIDE = [
    (100, "North", 4, D("84.50"), "Upland", "Dee", day("2023-06-01"), "Y"),
    (200, "South", 1, D("40.00"), None, "Eli", None, "N"),
    (300, "East", 1, D("7.25"), None, None, None, None),
    (400, "West", 1, None, None, "Flo", None, "y"),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def summary_of(wide_rows):
    return Counter((r[0], r[1], r[2], r[3], r[4], r[6]) for r in wide_rows)


def totals_of(wide_rows):
    return Counter(r[:4] for r in wide_rows)


def test_extract(spark):
    s = FX.sources(spark)
    out = R.aml_customer_transactions(s.customers, s.accounts, s.ledger)
    assert out.columns == ["customer_id", "name", "account_id", "transaction_id", "amount",
                           "transaction_type", "transaction_date"]
    assert rows(out) == Counter(EXPECTED_EXTRACT)


def test_branch_reports(spark):
    s = FX.sources(spark)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    assert totals.schema["total_amount"].dataType.simpleString() == "decimal(28,2)"
    assert rows(totals) == totals_of(EXPECTED_WIDE)
    wide = R.branch_summary(s.ledger, s.accounts, s.branches, s.details, wide=True)
    assert rows(wide) == Counter(EXPECTED_WIDE)
    summary = R.branch_summary(s.ledger, s.accounts, s.branches, s.details)
    assert summary.columns == ["branch_id", "branch_name", "total_transactions",
                               "total_amount", "region", "last_audit_date"]
    assert rows(summary) == summary_of(EXPECTED_WIDE)
    matched = R.branch_summary(s.ledger, s.accounts, s.branches, s.details, how="inner")
    assert rows(matched) == Counter({k: v for k, v in summary_of(EXPECTED_WIDE).items()
                                     if k[0] != 300})


def test_conformed_summary_is_double(spark):
    s = FX.sources(spark)
    conformed = R.conformed_summary(R.branch_summary(s.ledger, s.accounts, s.branches,
                                                     s.details))
    assert [f.dataType.simpleString() for f in conformed.schema] == [
        "int", "string", "bigint", "double", "string", "date"]
    got = {r["branch_id"]: r["total_amount"] for r in conformed.collect()}
    assert got == {100: 84.5, 200: 40.0, 300: 7.25, 400: None}


def test_validation_flags_lower_case_flag(spark):
    s = FX.sources(spark)
    got = {r["rule"]: r["violations"] for r in C.validate_details(s.details).collect()}
    assert got == {"null_branch_id": 0, "repeated_branch_id": 0, "invalid_is_active": 1,
                   "region_too_long": 0, "manager_too_long": 0}


def test_reconciliation_buckets(spark):
    s = FX.sources(spark)
    got = {(r["report"], r["bucket"]): (r["row_count"], r["amount"])
           for r in C.reconcile(s.ledger, s.accounts, s.customers, s.branches).collect()}
    assert got == {
        ("aml_customer_transactions", "source"): (10, D("139.75")),
        ("aml_customer_transactions", "no_account"): (2, D("3.00")),
        ("aml_customer_transactions", "no_customer"): (1, D("10.00")),
        ("aml_customer_transactions", "matched"): (7, D("126.75")),
        ("aml_customer_transactions", "reported"): (7, D("126.75")),
        ("branch_summary_report", "source"): (10, D("139.75")),
        ("branch_summary_report", "no_account"): (2, D("3.00")),
        ("branch_summary_report", "no_branch"): (1, D("5.00")),
        ("branch_summary_report", "matched"): (7, D("131.75")),
        ("branch_summary_report", "reported"): (7, D("131.75")),
    }


def test_compatibility_diffs(spark):
    s = FX.sources(spark)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    assert C.compatibility_diff(totals, R.enrich(totals, s.details)).count() == 0
    lost = C.compatibility_diff(totals, R.enrich(totals, s.details, how="inner")).collect()
    assert [(r["change"], r["branch_id"]) for r in lost] == [("lost", 300)]


def test_second_details_row_repeats_the_branch(spark):
    details = FX.DETAILS + [(100, "Upland", "Ivo", day("2023-06-02"), "N")]
    s = FX.sources(spark, details=details)
    out = R.branch_summary(s.ledger, s.accounts, s.branches, s.details).collect()
    assert len(out) == 5
    north = sorted((r["region"] or "", r["total_transactions"], r["total_amount"])
                   for r in out if r["branch_id"] == 100)
    assert north == [("", 4, D("84.50")), ("Upland", 4, D("84.50"))]


def test_repeated_account_multiplies(spark):
    s = FX.sources(spark, accounts=FX.ACCOUNTS + [(10, 1, 100)])
    assert R.aml_customer_transactions(s.customers, s.accounts, s.ledger).count() == 10
    north = [r for r in R.branch_totals(s.ledger, s.accounts, s.branches).collect()
             if r["branch_id"] == 100]
    assert [(r["total_transactions"], r["total_amount"]) for r in north] == [(7, D("159.00"))]


def test_branch_code_under_two_names(spark):
    s = FX.sources(spark, branches=FX.BRANCHES + [(100, "North II")])
    out = R.branch_summary(s.ledger, s.accounts, s.branches, s.details).collect()
    assert len(out) == 5
    assert sorted((r["branch_name"], r["total_transactions"], r["total_amount"])
                  for r in out if r["branch_id"] == 100) == [
        ("North", 4, D("84.50")), ("North II", 4, D("84.50"))]


def test_null_branch_name_is_a_group(spark):
    branches = [(b, None if b == 300 else n) for b, n in FX.BRANCHES]
    s = FX.sources(spark, branches=branches)
    out = {r["branch_id"]: r for r in R.branch_totals(s.ledger, s.accounts, s.branches).collect()}
    assert out[300]["branch_name"] is None and out[300]["total_transactions"] == 1


def test_only_exact_y_is_active(spark):
    for flag in (None, "Y ", "y", "1"):
        details = [(b, r, m, d, flag if b == 100 else f) for b, r, m, d, f in FX.DETAILS]
        s = FX.sources(spark, details=details)
        out = [r for r in R.branch_summary(s.ledger, s.accounts, s.branches, s.details).collect()
               if r["branch_id"] == 100]
        assert [(r["region"], r["last_audit_date"]) for r in out] == [(None, None)]


def test_empty_ledger_gives_empty_reports_with_schemas(spark):
    s = FX.sources(spark, ledger=[])
    extract = R.aml_customer_transactions(s.customers, s.accounts, s.ledger)
    summary = R.branch_summary(s.ledger, s.accounts, s.branches, s.details)
    assert extract.count() == 0 and summary.count() == 0
    assert len(extract.columns) == 7 and len(summary.columns) == 6


def test_empty_details(spark):
    s = FX.sources(spark, details=[])
    summary = R.branch_summary(s.ledger, s.accounts, s.branches, s.details).collect()
    assert len(summary) == 4 and all(r["region"] is None for r in summary)
    matched = R.branch_summary(s.ledger, s.accounts, s.branches, s.details, how="inner")
    assert matched.count() == 0


def test_extra_source_columns_change_nothing(spark):
    s = FX.sources(spark)
    with_region = s.branches.withColumn("region", s.branches.branch_name)
    totals = R.branch_totals(s.ledger, s.accounts, with_region)
    out = R.enrich(totals, s.details)
    assert rows(out) == summary_of(EXPECTED_WIDE)


def test_enrich_twice_equals_once(spark):
    s = FX.sources(spark)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    once = R.enrich(totals, s.details)
    assert rows(R.enrich(once, s.details)) == rows(once)


def test_region_summary_and_inactive(spark):
    s = FX.sources(spark)
    summary = R.branch_summary(s.ledger, s.accounts, s.branches, s.details)
    assert [tuple(r) for r in A.region_summary(summary).collect()] == [
        ("Upland", 1, 4, Decimal("84.50"))]
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    inactive = sorted(r["branch_id"] for r in A.inactive_branch_activity(totals, s.details)
                      .collect())
    assert inactive == [200, 400]
    assert [r["branch_id"] for r in A.branches_without_details(totals, s.details).collect()] \
        == [300]


def test_unreported_and_orphans(spark):
    s = FX.sources(spark)
    got = {r["transaction_id"]: (r["in_aml"], r["in_branch_summary"]) for r in
           C.unreported_transactions(s.ledger, s.accounts, s.customers, s.branches).collect()}
    assert got == {6: (False, True), 7: (True, False), 8: (False, False), 9: (False, False)}
    orphans = {r["account_id"]: (r["missing_customer"], r["missing_branch"])
               for r in C.orphan_accounts(s.accounts, s.customers, s.branches).collect()}
    assert orphans == {13: (True, False), 14: (False, True)}


def test_upper_case_source_columns_map_to_the_model(spark):
    from regulus.sources import schemas as S
    from regulus.sources.readers import Sources
    s = FX.sources(spark)
    shouted = {name: df.toDF(*[c.upper() for c in df.columns]) for name, df in s.as_dict().items()}
    conformed = Sources(ledger=S.as_source(shouted[S.LEDGER], S.LEDGER),
                        accounts=S.as_source(shouted[S.ACCOUNTS], S.ACCOUNTS),
                        customers=S.as_source(shouted[S.CUSTOMERS], S.CUSTOMERS),
                        branches=S.as_source(shouted[S.BRANCHES], S.BRANCHES),
                        details=S.as_source(shouted[S.DETAILS], S.DETAILS))
    assert conformed.ledger.columns == list(S.SOURCE_MODELS[S.LEDGER].names)
    out = R.branch_summary(conformed.ledger, conformed.accounts, conformed.branches,
                           conformed.details, wide=True)
    assert rows(out) == Counter(EXPECTED_WIDE)


def test_keys_arriving_as_decimals_are_cast(spark):
    from regulus.sources import schemas as S
    raw = spark.createDataFrame([(D("10"), D("1"), D("100"))],
                                "account_id decimal(38,10), customer_id decimal(38,10), "
                                "branch_id decimal(38,10)")
    acc = S.as_source(raw, S.ACCOUNTS)
    assert [f.dataType.simpleString() for f in acc.schema] == ["bigint", "bigint", "int"]
    assert tuple(acc.first()) == (10, 1, 100)


def test_dates_arriving_as_timestamps_are_cast(spark):
    import datetime as dt
    from regulus.sources import schemas as S
    raw = spark.createDataFrame(
        [(1, 10, D("5.00"), "DEPOSIT", dt.datetime(2024, 3, 1, 0, 0))],
        "transaction_id bigint, account_id bigint, amount decimal(18,2), "
        "transaction_type string, transaction_date timestamp_ntz")
    ledger = S.as_source(raw, S.LEDGER)
    assert ledger.schema["transaction_date"].dataType.simpleString() == "date"
    assert ledger.first()["transaction_date"] == dt.date(2024, 3, 1)
