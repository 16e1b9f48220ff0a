"""Readers for the source tables: files, catalog tables and JDBC.

Every reader returns the table projected to its declared model
(``regulus.sources.schemas``), so the reports see fixed names and types
whatever the storage delivers.  Reads are lazy; nothing is scanned until an
action, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.sources import schemas as S


def read_path(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a source stored as files at ``path`` with its declared model."""
    return S.as_source(spark.read.format(fmt).load(path), table)


def read_stored_report(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read a published report as stored, from a catalog name or a storage path.

    No model is imposed: a stored report may still have an older layout;
    ``regulus.plans.reports.conform_stored_summary`` presents it in the target model.
    """
    if "/" in location or ":" in location:
        return spark.read.format(fmt).load(location)
    return spark.table(location)


def read_jdbc(
    spark: SparkSession,
    url: str,
    dbtable: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetchsize: int = 10000,
) -> DataFrame:
    """Read a database table over JDBC with its declared model.

    Without a partition column the whole table arrives through one
    connection and one task.  With ``partition_column`` and bounds, Spark
    opens ``num_partitions`` connections, each reading one stride of the key
    range; the bounds set the stride only, rows outside them land in the
    first and last slice, so no row is lost.  Each slice is its own query, so
    a table that changes during the read is not one snapshot unless the
    database is asked for one (for example a flashback or snapshot-isolated
    ``dbtable`` subquery).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    reader = reader.option("fetchsize", str(fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return S.as_source(reader.load(), table)


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, tuple[str, str | None]],
    properties: Mapping[str, str] | None = None,
    snapshot_query: str = "SELECT current_scn AS snapshot FROM v$database",
    as_of: str = "AS OF SCN {snapshot}",
    bounds: Mapping[str, tuple[int, int, int]] | None = None,
) -> dict[str, DataFrame]:
    """Read several database tables, in parallel slices, as of one point in time.

    Parallel JDBC slices are separate queries, so a live table can change
    between them.  A database with flashback queries (Oracle's ``AS OF SCN``,
    say) can answer every slice of every table as of the same moment: the
    snapshot number is read once with ``snapshot_query``, and each table is
    read through a ``dbtable`` subquery carrying the ``as_of`` clause.
    ``tables`` maps a source name to (database table, partition column or
    None); ``bounds`` gives (lower, upper, slices) per partitioned source.
    """
    props = dict(properties or {})
    marker = (spark.read.format("jdbc").option("url", url).option("query", snapshot_query)
              .options(**props).load().first())
    snapshot = marker[0]
    clause = as_of.format(snapshot=snapshot)
    out = {}
    for name, (db_table, column) in tables.items():
        dbtable = f"(SELECT * FROM {db_table} {clause}) snapshot_{name}"
        lower, upper, slices = (bounds or {}).get(name, (None, None, None))
        out[name] = read_jdbc(spark, url, dbtable, name, props,
                              partition_column=column if slices else None,
                              lower_bound=lower, upper_bound=upper, num_partitions=slices)
    return out


def key_range_slices(
    df: DataFrame, column: str, lower: int, upper: int, slices: int
) -> list[DataFrame]:
    """Split a scan into ``slices`` disjoint ranges of an integer key.

    The ranges follow the JDBC convention: the first slice also takes every
    key below ``lower`` and the NULL keys, the last every key from its start
    upwards, so together the slices hold each row exactly once.  Each slice
    is a filtered scan; on Parquet the filter is pushed into the reader and
    skips row groups outside the range.
    """
    if slices < 1:
        raise ValueError("need at least one slice")
    key = F.col(column)
    stride = max(1, -(-(upper - lower) // slices))
    bounds = [lower + i * stride for i in range(1, slices)]
    parts = []
    for i in range(slices):
        conds = []
        if i > 0:
            conds.append(key >= F.lit(bounds[i - 1]))
        if i < slices - 1:
            conds.append(key < F.lit(bounds[i]))
        if not conds:
            parts.append(df)
            continue
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        if i == 0:
            cond = cond | key.isNull()
        parts.append(df.where(cond))
    return parts


def read_path_in_key_slices(
    spark: SparkSession, path: str, table: str, column: str, slices: int,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a file source as the union of key-range slices.

    The key bounds come from the min and max of the column, which Parquet
    answers largely from footer statistics.
    """
    df = read_path(spark, path, table, fmt)
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return df
    parts = key_range_slices(df, column, int(lo), int(hi) + 1, slices)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


class SourceSet:
    """The five job sources, each with its declared model."""

    ledger: DataFrame
    accounts: DataFrame
    customers: DataFrame
    branches: DataFrame
    details: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            S.LEDGER: self.ledger, S.ACCOUNTS: self.accounts,
            S.CUSTOMERS: self.customers, S.BRANCHES: self.branches,
            S.DETAILS: self.details,
        }


@dataclass(frozen=True)
class Sources(SourceSet):
    """Sources given as DataFrames (from JDBC, the catalog, or built in memory)."""

    ledger: DataFrame
    accounts: DataFrame
    customers: DataFrame
    branches: DataFrame
    details: DataFrame


class FolderSources(SourceSet):
    """Sources in a folder of Parquet extracts, each read when first used."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _read(self, table: str) -> DataFrame:
        return read_table_from_folder(self._spark, self._folder, table)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read(S.LEDGER)

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read(S.ACCOUNTS)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read(S.CUSTOMERS)

    @cached_property
    def branches(self) -> DataFrame:
        return self._read(S.BRANCHES)

    @cached_property
    def details(self) -> DataFrame:
        return self._read(S.DETAILS)


def table_path(folder: str, table: str) -> str:
    """Where a source table lies in a folder of Parquet extracts."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table_from_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_path(spark, table_path(folder, table), table)


def read_sources(spark: SparkSession, folder: str) -> FolderSources:
    """The five job sources in a folder of Parquet extracts, read on first use."""
    return FolderSources(spark, folder)
