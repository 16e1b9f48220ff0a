"""Spelling variants of customer names against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from regulus.plans import catalog as Q
from regulus.plans.name_variants import customer_name_variants, folded
from tests.conftest import scale_dir


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows):
    names = [(i, f) for i, n in rows if (f := folded(n))]
    found = []
    for i, name in names:
        same = [j for j, other in names if j != i and other == name]
        close = [j for j, other in names if near(name, other)]
        if same or close:
            found.append((i, len(same), len(close), min(same + close)))
    return sorted(found)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abB é", k=rng.randint(0, 5))) for _ in range(300)]
    texts += [None, "", " ́", "x" * 450, "x" * 449 + "y", "x" * 451, "\U0001f600a", "\U0001f601a", "á b", "ÁB"]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    frame = spark.createDataFrame(rows, "customer_id bigint, name string")
    assert sorted(tuple(r) for r in customer_name_variants(frame).collect()) == expected(rows)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_variants_in_the_customer_table(spark, scale):
    rows = [tuple(r) for r in spark.read.parquet(f"{scale_dir(scale)}/cust_master.parquet").select("customer_id", "name").collect()]
    assert sorted(tuple(r) for r in Q.customer_name_variants(spark, scale_dir(scale)).collect()) == expected(rows)


def test_no_customers(spark):
    assert customer_name_variants(spark.createDataFrame([], "customer_id bigint, name string")).count() == 0
