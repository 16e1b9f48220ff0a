"""Skew-aware joins, key-range slices and bag differences against plain Spark."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from regulus.operators.bags import bag_difference
from regulus.operators.skew import hot_keys, split_hot_join
from regulus.sources.readers import key_range_slices


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def skewed(spark):
    """A third of the rows on key 1, NULL keys, and a partner side with repeated keys."""
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1))
         .when(F.col("id") % 97 == 5, F.lit(None))
         .otherwise(F.col("id") % 50).cast("long").alias("k"),
        F.col("id").alias("v"))
    small = spark.createDataFrame(
        [(1, "hot-a"), (1, "hot-b"), (2, "two"), (7, "seven"), (None, "null"), (999, "none")],
        "k long, w string")
    return big, small


def test_hot_keys_finds_the_heavy_key(skewed):
    big, _ = skewed
    assert [r["k"] for r in hot_keys(big, "k").collect()] == [1]


def test_all_hot_keys_are_found(spark, many_partitions):
    """1,500 keys with 3 rows each stand above an even share, 3,000 single rows below it."""
    rows = spark.range(7500).select(
        F.when(F.col("id") < 4500, F.col("id") % 1500).otherwise(F.col("id")).alias("k"))
    assert hot_keys(rows, "k").count() == 1500


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def shuffled(spark):
    """Neither broadcasts nor adaptive changes, as with tables of any size."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_equals_plain_join(skewed, how):
    big, small = skewed
    got = split_hot_join(big, small, "k", how)
    assert got.columns == big.join(small, "k", how).columns
    assert bag(got) == bag(big.join(small, "k", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_of_empty_tables(skewed, how):
    big, small = skewed
    assert split_hot_join(big.limit(0), small, "k", how).count() == 0
    assert bag(split_hot_join(big, small.limit(0), "k", how)) == bag(
        big.join(small.limit(0), "k", how))


@pytest.mark.parametrize("key", ["k = 1", "k is null"])
def test_no_key_gathers_in_one_task(skewed, shuffled, key):
    big, small = skewed
    big = big.withColumn("k", F.when(F.col("v") % 3 != 1, F.col("k")))  # a third without a key
    joined = split_hot_join(big, small, "k", "left").where(key)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 1 and max(per_task) < 0.7 * sum(per_task)


def test_key_slices_hold_every_row_once(spark):
    df = spark.range(-20, 140).select(
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id")).alias("k"))
    parts = key_range_slices(df, "k", 0, 100, 4)
    assert len(parts) == 4
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    assert bag(union) == bag(df)


def test_bag_difference_counts_surplus_copies(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "d")], "k int, v string")
    got = bag(bag_difference(before, after, ["k", "v"]))
    assert got == Counter({("lost", 1, "a"): 1, ("lost", 3, "c"): 1, ("gained", 3, "d"): 1})


def test_partitioned_jdbc_read_needs_bounds(spark):
    from regulus.sources.readers import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://unused", "txn_ledger", "txn_ledger",
                  partition_column="transaction_id")
