"""Which columns identify the rows of each source, and which link the sources.

The sources declare neither keys nor references, and hold repeated rows and
unknown values.  So both are looked for in the data, and hold if few rows
violate them.

Keys: the distinct combinations of all candidate column sets of a table are
counted together, one column more each time.  A set is left out if it contains a
key, or if its columns have too few values to tell enough rows apart.  Links: all
columns of one type are grouped by value together, once, which shows for every
pair of columns how many rows lack a partner.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.operators.skew import grouped_in_parts

# Share of rows that may violate a key or link.
TOLERATED = 0.1

PROFILE = ("kind string, table_name string, column_names string, refers_to string, "
           "checked bigint, violations bigint")


def distinct_counts(df: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """How many different rows each set of columns has (NULL equals NULL)."""
    names = sorted({c for s in sets for c in s})
    groups = df.groupingSets([[F.col(c) for c in s] for s in sets], *names).agg(F.grouping_id().alias("_set"))
    with grouped_in_parts(df):
        counted = {r["_set"]: r["count"] for r in groups.groupBy("_set").count().collect()}
    number = lambda s: sum((c not in s) << (len(names) - 1 - i) for i, c in enumerate(names))
    return {s: counted.get(number(s), 0) for s in sets}


def find_keys(df: DataFrame, tolerated: float = TOLERATED) -> tuple[int, dict[tuple[str, ...], int]]:
    """The number of rows, and the smallest column sets that identify them with their violations."""
    rows, keys, values = df.count(), {}, {}
    for size in range(1, len(df.columns) + 1):
        sets = [s for s in combinations(df.columns, size) if not any(set(k) <= set(s) for k in keys)
                and (size == 1 or rows - prod(max(1, values[c]) for c in s) <= tolerated * rows)]
        if sets:
            counts = distinct_counts(df, sets)
            values |= {s[0]: n for s, n in counts.items() if size == 1}
            keys |= {s: rows - n for s, n in counts.items() if rows - n <= tolerated * rows}
    return rows, keys


def find_links(tables: Mapping[str, DataFrame], keys: list[tuple[str, str]],
               tolerated: float = TOLERATED) -> list[tuple[tuple[str, str], tuple[str, str], int, int]]:
    """(column, key, checked, violations) of the columns whose values nearly all stand in a key of another table."""
    by_type: dict[str, list[tuple[str, str]]] = {}
    for table, df in tables.items():
        for field in df.schema.fields:
            by_type.setdefault(field.dataType.simpleString(), []).append((table, field.name))
    links = []
    for columns in by_type.values():
        pairs = [(c, k) for k in keys if k in columns for c in columns if c[0] != k[0]]
        if not pairs:
            continue
        used = sorted({c for pair in pairs for c in pair})
        values = None
        for i, (table, column) in enumerate(used):
            part = (tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
                    .agg(F.count(F.lit(1)).alias("n")).withColumn("column", F.lit(i)))
            values = part if values is None else values.unionByName(part)
        rows = lambda i: F.coalesce(F.sum(F.when(F.col("column") == i, F.col("n"))), F.lit(0)).alias(f"n{i}")
        by_value = values.groupBy("value").agg(*(rows(i) for i in range(len(used))))
        lacking = lambda c, k: F.sum(F.when(F.col(f"n{used.index(k)}") == 0, F.col(f"n{used.index(c)}")).otherwise(0))
        with grouped_in_parts(by_value):
            found = by_value.agg(*(f for c, k in pairs for f in (F.sum(f"n{used.index(c)}"), lacking(c, k)))).first()
        for (c, k), checked, violations in zip(pairs, found[::2], found[1::2]):
            if checked and violations <= tolerated * checked:
                links.append((c, k, checked, violations))
    return links


def source_dependency_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key and link of the tables, with the rows checked and those that violate it."""
    found, single = [], []
    for table, df in tables.items():
        rows, keys = find_keys(df)
        found += [("key", table, ",".join(k), None, rows, violations) for k, violations in keys.items()]
        single += [(table, k[0]) for k in keys if len(k) == 1]
    for (table, column), key, checked, violations in find_links(tables, single):
        found.append(("link", table, column, ".".join(key), checked, violations))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, PROFILE)
