"""Keys and links found in the sources against a search through all column sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from regulus.plans.dependencies import source_dependency_profile

SCHEMAS = {"left": "a int, b int, c string, d string", "right": "e int, f string, g int", "none": "h int"}


def plain_profile(tables, columns):
    found, keys = [], []
    for name, rows in tables.items():
        smaller = []
        for size in range(1, len(columns[name]) + 1):
            for s in combinations(range(len(columns[name])), size):
                violations = len(rows) - len({tuple(r[i] for i in s) for r in rows})
                if violations <= 0.1 * len(rows) and not any(set(k) < set(s) for k in smaller):
                    smaller.append(s)
                    found.append(("key", name, ",".join(columns[name][i][0] for i in s), None, len(rows), violations))
        keys += [(name, s[0]) for s in smaller if len(s) == 1]
    for name, rows in tables.items():
        for i, (column, kind) in enumerate(columns[name]):
            for other, k in keys:
                values = [r[i] for r in rows if r[i] is not None]
                missing = sum(v not in {r[k] for r in tables[other]} for v in values)
                if other != name and columns[other][k][1] == kind and values and missing <= 0.1 * len(values):
                    found.append(("link", name, column, f"{other}.{columns[other][k][0]}", len(values), missing))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_profile_equals_plain_search(spark, seed):
    rng = random.Random(seed)
    value = lambda n: rng.choice([None, *range(n)])
    text = lambda n: rng.choice([None, *(f"t{i}" for i in range(n))])
    tables = {"left": [(value(30), value(9), text(6), text(9)) for _ in range(60)],
              "right": [(i, f"t{i % 38}", value(4)) for i in range(40)], "none": []}
    columns = {name: [tuple(c.split()) for c in schema.split(", ")] for name, schema in SCHEMAS.items()}
    got = source_dependency_profile({name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()})
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, plain_profile(tables, columns)))


def test_stored_tables_are_counted_in_parts_of_bounded_size(spark, small_dir, monkeypatch):
    """The settings hold while column sets are counted, and the session's own return afterwards."""
    import os
    from regulus.operators import skew
    from regulus.sources.readers import read_sources
    ledger, name = read_sources(spark, small_dir).ledger, "spark.sql.shuffle.partitions"
    monkeypatch.setattr(skew, "PART_BYTES", os.path.getsize(f"{small_dir}/txn_ledger.parquet") // 20)
    before, parts = spark.conf.get(name), skew.parts_of(ledger)
    with skew.grouped_in_parts(ledger):
        assert spark.conf.get(name) == str(parts) and parts >= 20
        assert ledger.groupBy("transaction_id").count().rdd.getNumPartitions() == parts
    assert spark.conf.get(name) == before
