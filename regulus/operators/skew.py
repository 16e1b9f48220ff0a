"""Joins that stay balanced when one key holds a large share of the rows.

The ledger has hot keys: a suspense account may carry a tenth, or in the worst
case a third, of all entries.  A plain shuffle join sends every row of such a
key to one task.  ``split_hot_join`` spreads the rows of a hot key over several
salts, chosen by a hash of the whole row, and repeats that key's partner rows
once per salt.

A key is hot when it holds more rows than one shuffle partition would get if
all rows were dealt out evenly.  So there are always fewer hot keys than
shuffle partitions, whatever the size of the table, and the list of them can be
broadcast.  One small job counts them, from the key column alone and combined
before its shuffle.  Where the other side is read from tables small enough to
broadcast, nothing is counted and nothing split: no row of the large side moves.

Rows without a key match nothing.  An inner join drops them before its shuffle;
a left join keeps them, spread over all salts.

The salt is a hash of the row's values, so a recomputed task (after a lost
executor) puts every row into the same place again.

Aggregating reports do not need this: they combine the ledger per account
before any join (partial aggregation folds a hot key into one row per map
task), see ``regulus.plans.reports.ledger_per_account``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Bytes of stored input whose rows one task groups at once; sizes from which on Spark knows none.
PART_BYTES = 8 << 20
UNKNOWN_BYTES = 1 << 60
STORED = ("LogicalRelation", "HiveTableRelation")


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, ``_salts``) of the keys with more rows than an even share of a shuffle partition.

    ``_salts`` is the number of such shares that the key's rows fill.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    seen = Observation()
    largest = (counts.observe(seen, F.sum("_n").alias("rows"))
               .orderBy(F.desc("_n")).limit(partitions).collect())
    share = (seen.get["rows"] or 0) / partitions
    hot = [(row[0], -int(-row[1] // share)) for row in largest if row[1] > share]
    return spark.createDataFrame(hot, f"`{key}` {df.schema[key].dataType.simpleString()}, _salts int")


def _tables(df: DataFrame) -> list[tuple[str, int]]:
    """Kind and size in bytes, as Spark estimates it, of everything that ``df`` is built from."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [(leaves.apply(i).nodeName(), int(str(leaves.apply(i).stats().sizeInBytes()))) for i in range(leaves.size())]


def reads_little(df: DataFrame) -> bool:
    """Whether the tables that ``df`` is built from are together small enough to broadcast."""
    size = sum(size for _, size in _tables(df))
    return size <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def parts_of(df: DataFrame) -> int | None:
    """How many parts of ``PART_BYTES`` the stored tables of ``df`` fill, one per core at least.

    None if it also reads rows of another kind, whose size is a guess.
    """
    tables = _tables(df)
    size = sum(size for _, size in tables)
    if size >= UNKNOWN_BYTES or any(kind not in STORED for kind, _ in tables):
        return None
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES))


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by keys without frequent values, into more parts the more it reads.

    Spark joins small shuffle partitions up to a size on disk, which unpacked and
    grouped can be many times as large.  These parts stay as they are.
    """
    parts = parts_of(df)
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


@contextmanager
def grouped_in_parts(df: DataFrame) -> Iterator[None]:
    """Let the actions in the block read and group ``df`` in parts of bounded size.

    Unlike ``dealt_by`` this combines rows before they move, so values may be frequent.
    """
    conf, parts = df.sparkSession.conf, parts_of(df)
    settings = {} if parts is None else {
        "spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": str(PART_BYTES)}
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def split_hot_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   keys_from: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` with hot keys of ``big`` split.

    ``how`` is ``inner`` or ``left`` (``big`` on the left).  The result equals
    ``big.join(small, key, how)`` as a bag, row for row and with the same
    columns; only the physical plan differs.  ``keys_from`` is a cheaper table
    than ``big`` that holds the keys in the same shares, to count them there.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    if reads_little(small):
        return big.join(small, key, how)
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(big if keys_from is None else keys_from, key))
    salts = F.when(F.col(key).isNull(), F.lit(partitions)).otherwise(
        F.coalesce("_salts", F.lit(1)))
    row = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.pmod(row, salts).cast("int")).drop("_salts"))
    every = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    salted_small = small.join(hot, key, "left").withColumn("_salt", F.explode(every)).drop("_salts")
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
