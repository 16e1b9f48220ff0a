"""Publishing report tables so that readers never see a half-written table.

Without a transactional table format, an overwrite drops the old data before
the new data exists: a failed job leaves no table, and overwriting a table
from a plan that reads it destroys its input.  Here every publication writes a
table of its own, a version, and the published name is a view on the current
version.  Making a version current replaces the view, which is one catalog
call: readers see all old or all new, whenever a run fails or is killed.

A replaced version stays readable for queries that have begun to read it.  A
later publication by the same process drops it once it was replaced longer ago
than ``spark.regulus.keepReplacedSeconds`` (a day by default), so a stream
doesn't pile versions up.  Versions left by earlier processes belong to their
owner; ``replaced_versions`` lists them.

With ``fmt='delta'`` (when the Delta package is installed) the table format's
own atomic overwrite is used instead.

Small facts about a publication (which batches a table holds, say) are kept
as properties of the view, so data and bookkeeping change together.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """A publication failed; the previously published table is still in place."""


def _split(name: str) -> tuple[str | None, str]:
    db, _, table = name.rpartition(".")
    return (db or None), table


def _quote(db: str | None, table: str) -> str:
    return f"`{db}`.`{table}`" if db else f"`{table}`"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A table property of a published table, or None when the table or key is absent."""
    if not table_exists(spark, name):
        return None
    db, table = _split(name)
    for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(db, table)}").collect():
        if row[0] == key:
            return row[1]
    return None


def _property_list(properties: Mapping[str, str]) -> str:
    return ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())


def _set_properties(spark: SparkSession, qualified: str, properties: Mapping[str, str]) -> None:
    if properties:
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({_property_list(properties)})")


def _is_missing_format(exc: Exception) -> bool:
    return "DATA_SOURCE_NOT_FOUND" in str(exc)


def _write_delta(df: DataFrame, name: str, partition_by, properties) -> None:
    writer = df.write.format("delta").mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(name)
    except Exception as exc:
        if _is_missing_format(exc):
            raise PublishError(
                "format 'delta' was requested but the Delta package is not installed; "
                "publish with fmt='parquet' or add the package") from exc
        raise
    db, table = _split(name)
    _set_properties(df.sparkSession, _quote(db, table), properties or {})


def publish_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: Iterable[str] | None = None,
    properties: Mapping[str, str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> None:
    """Replace the catalog table ``name`` with ``df``, content and layout.

    The previous table stays readable until the new content is fully written.
    ``df`` may read from ``name`` itself (an in-place rewrite): the new
    content is written elsewhere before the old table is touched.
    ``bucket_by=(n, column)`` stores the table in ``n`` buckets of ``column``,
    so later joins on that column shuffle only their other side.
    """
    if fmt.lower() == "delta":
        _write_delta(df, name, partition_by, properties)
        return
    publish_tables(df.sparkSession, [(df, name, fmt, partition_by, properties, bucket_by)])


def publish_tables(spark: SparkSession, items) -> None:
    """Replace several catalog tables together.

    ``items`` holds tuples (df, name[, fmt[, partition_by[, properties[, bucket_by]]]]).
    Every new table is written in full before any published name is touched;
    the names then switch back to back, and if one fails or is interrupted,
    those already switched go back.  Where a killed driver must not leave a
    mixed set either, publish with ``regulus.sources.runs``.
    """
    items = list(items)

    def stage(item):
        df, name, *rest = item
        fmt = rest[0] if len(rest) > 0 and rest[0] else "parquet"
        parts = rest[1] if len(rest) > 1 else None
        props = rest[2] if len(rest) > 2 else None
        buckets = rest[3] if len(rest) > 3 else None
        return _stage(df, name, fmt, parts, props, buckets)

    # The staging writes are independent Spark jobs; submitting them together
    # lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(len(items), 8))) as pool:
        futures = [pool.submit(stage, item) for item in items]
        wait(futures)
    staged = [f.result() for f in futures if f.exception() is None]
    failures = [f.exception() for f in futures if f.exception() is not None]
    if failures:
        for st in staged:
            _drop(spark, st.db, st.version)
        log.error("writing %s failed; published tables unchanged",
                  ", ".join(str(item[1]) for item in items))
        raise PublishError("writing the new tables failed; published tables unchanged") \
            from failures[0]
    _switch_all(spark, staged)


# Property of a published view naming the version that it shows.
VERSION = "regulus.version"
# Versions written by this process, which alone it may drop, and when each was replaced.
_made: dict[tuple[str | None, str], float | None] = {}

# Seconds for which a replaced version stays readable, and the setting that changes them.
KEEP_REPLACED = 24 * 3600
KEEP_SETTING = "spark.regulus.keepReplacedSeconds"


@dataclass
class _Staged:
    name: str
    db: str | None
    table: str
    version: str
    properties: Mapping[str, str]


def _drop(spark: SparkSession, db: str | None, version: str) -> None:
    """Drop a version if this process made it."""
    if (db, version) in _made:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(db, version)}")
        del _made[db, version]


def _drop_expired(spark: SparkSession) -> None:
    """Drop this process's versions that were replaced longer ago than they are kept."""
    oldest = time.monotonic() - float(spark.conf.get(KEEP_SETTING, str(KEEP_REPLACED)))
    for (db, version), replaced in list(_made.items()):
        if replaced is not None and replaced <= oldest:
            _drop(spark, db, version)


def replaced_versions(spark: SparkSession, name: str) -> list[str]:
    """Stored versions of a published table other than the current one."""
    db, table = _split(name)
    scope = f" IN `{db}`" if db else ""
    stored = spark.sql(f"SHOW TABLES{scope} LIKE '{table}__v_*'").collect()
    return sorted({r["tableName"] for r in stored} - {table_property(spark, name, VERSION)})


def _stage(df: DataFrame, name: str, fmt: str, partition_by, properties,
           bucket_by=None) -> _Staged:
    db, table = _split(name)
    st = _Staged(name, db, table, f"{table}__v_{uuid.uuid4().hex[:12]}", properties or {})
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
    _made[db, st.version] = None
    try:
        writer.saveAsTable(f"{db}.{st.version}" if db else st.version)
    except BaseException:
        _drop(df.sparkSession, db, st.version)
        raise
    return st


def restore_interrupted(spark: SparkSession, name: str) -> bool:
    """Put back a plain table that was retired but not yet replaced by a view.

    Only the first publication over a table that something else created
    renames it (to ``<name>__retired_<token>``).  If the driver died right
    after that, the table is renamed back and True is returned.  With several
    retired tables the choice is left to an operator and an error is raised.
    """
    if table_exists(spark, name):
        return False
    db, table = _split(name)
    scope = f" IN `{db}`" if db else ""
    pattern = f"{table}__retired_*"
    leftovers = [r["tableName"] for r in
                 spark.sql(f"SHOW TABLES{scope} LIKE '{pattern}'").collect()]
    if not leftovers:
        return False
    if len(leftovers) > 1:
        raise PublishError(f"{name} is missing and several retired versions exist: "
                           f"{sorted(leftovers)}; restore one by hand")
    spark.sql(f"ALTER TABLE {_quote(db, leftovers[0])} RENAME TO `{table}`")
    log.warning("restored %s from %s after an interrupted swap", name, leftovers[0])
    return True


def _show(spark: SparkSession, st: _Staged, version: str, properties: Mapping[str, str]) -> None:
    """Make ``version`` the one that the published name shows, in one catalog call."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(st.db, st.table)} "
              f"TBLPROPERTIES ({_property_list({**properties, VERSION: version})}) "
              f"AS SELECT * FROM {_quote(st.db, version)}")


def _is_view(spark: SparkSession, name: str) -> bool:
    return table_exists(spark, name) and spark.catalog.getTable(name).tableType == "VIEW"


def _shown(spark: SparkSession, st: _Staged) -> dict[str, str] | None:
    """Properties of the published view, its version among them; None if there is no view yet."""
    if not _is_view(spark, st.name):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(st.db, st.table)}").collect()
    found = {r[0]: r[1] for r in rows if r[0].startswith("regulus.")}
    if VERSION not in found:
        raise PublishError(f"{st.name} is a view that was not published here; choose another name")
    return found


def _put_back(spark: SparkSession, st: _Staged, shown: Mapping[str, str] | None) -> None:
    """Make a name show again what it showed before this publication."""
    if shown:
        _show(spark, st, shown[VERSION], shown)
        return
    if _is_view(spark, st.name):
        spark.sql(f"DROP VIEW {_quote(st.db, st.table)}")
    restore_interrupted(spark, st.name)


def _switch_all(spark: SparkSession, staged: list[_Staged]) -> None:
    before: list[tuple[_Staged, dict[str, str] | None]] = []
    try:
        for st in staged:
            restore_interrupted(spark, st.name)
            before.append((st, _shown(spark, st)))
            if before[-1][1] is None and table_exists(spark, st.name):  # a plain table has the name
                retired = f"{st.table}__retired_{uuid.uuid4().hex[:12]}"
                spark.sql(f"ALTER TABLE {_quote(st.db, st.table)} RENAME TO {_quote(st.db, retired)}")
            _show(spark, st, st.version, st.properties)
    except BaseException as exc:  # an interrupt must not leave one table new and another old
        for st, shown in reversed(before):
            _put_back(spark, st, shown)
        for st in staged:
            _drop(spark, st.db, st.version)
        if isinstance(exc, PublishError) or not isinstance(exc, Exception):
            raise
        raise PublishError("switching to the new tables failed; the previous ones are back") \
            from exc
    for st, shown in before:
        log.info("published %s", st.name)
        if shown and (st.db, shown[VERSION]) in _made:
            _made[st.db, shown[VERSION]] = time.monotonic()
    _drop_expired(spark)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and its path type; PySpark has no public rename."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), new_path


def restore_interrupted_path(spark: SparkSession, path: str) -> bool:
    """Put back the files at ``path`` if a driver died between the two renames of ``publish_path``."""
    base = path.rstrip("/")
    fs, new_path = _file_system(spark, base)
    if fs.exists(new_path(base)):
        return False
    kept = sorted(str(f.getPath()) for f in fs.globStatus(new_path(f"{base}.previous-*")) or [])
    return bool(kept) and fs.rename(new_path(kept[-1]), new_path(base))


def publish_path(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the files at ``path`` with ``df``, keeping the old files readable until then.

    The new content is written to a sibling folder first, then the folders are
    swapped with two renames, on any file system Spark can write to.  The
    replaced content is kept beside the path (the returned folder) for the
    caller's retention policy.  A path left missing by a killed driver is put
    back first.
    """
    spark = df.sparkSession
    token = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"  # sorts by time
    base = path.rstrip("/")
    restore_interrupted_path(spark, base)
    staging, retired = f"{base}.staging-{token}", f"{base}.previous-{token}"
    df.write.format(fmt).mode("errorifexists").save(staging)
    fs, new_path = _file_system(spark, base)
    had_old = fs.exists(new_path(base))
    if had_old and not fs.rename(new_path(base), new_path(retired)):
        raise PublishError(f"could not retire {path}; it is unchanged")
    if not fs.rename(new_path(staging), new_path(base)):
        if had_old:
            fs.rename(new_path(retired), new_path(base))
        raise PublishError(f"could not move the new content into {path}; it is unchanged")
    return retired if had_old else ""


# Table property naming the writer (a stream's checkpoint) that owns a table.
OWNER = "regulus.owner"


def check_owner(spark: SparkSession, name: str, owner: str | None) -> None:
    """Refuse to write a table that another writer maintains.

    Batch markers are only meaningful for the writer that produced them (a
    stream's micro-batch ids restart with a new checkpoint), so a table
    records its owner and only that owner may add to it.
    """
    if owner is None:
        return
    current = table_property(spark, name, OWNER)
    if current is not None and current != owner:
        raise PublishError(f"{name} is maintained by {current}; write to a new table instead")


# Table property holding the last batch that a stream has added.
LAST_BATCH = "regulus.last_batch"


def append_batch(df: DataFrame, name: str, batch_key: str, batch_column: str = "load_batch",
                 owner: str | None = None, bucket_by: tuple[int, str] | None = None) -> bool:
    """Add one delivery batch to a partitioned table, exactly once.

    The batch lands in its own partition ``batch_column = batch_key``.  It is
    recorded after the write commits; a recorded batch is skipped before
    anything is read (returns False), and a batch whose earlier run failed is
    written again, replacing whatever that run left in its partition.  Spark's
    dynamic partition overwrite stages the files and moves them in at commit,
    so a failed write adds nothing.

    Deliveries may come in any order and are recorded in ``<name>__batches``.
    A stream (``owner`` is its checkpoint) adds ascending keys, of which only
    the last is kept.  ``bucket_by`` is the layout of a new table, as in ``publish_table``.
    """
    spark = df.sparkSession
    check_owner(spark, name, owner)
    if owner is None:
        if batch_key in loaded_batches(spark, name):
            return False
    elif batch_key <= (table_property(spark, name, LAST_BATCH) or ""):
        return False
    rows = df.withColumn(batch_column, F.lit(batch_key))
    if not table_exists(spark, name):  # empty first, so that a failed first batch can be retried
        writer = rows.limit(0).write.format("parquet").option("compression", "zstd").mode("errorifexists").partitionBy(batch_column)
        if bucket_by:
            writer = writer.bucketBy(bucket_by[0], bucket_by[1])
        writer.saveAsTable(name)
    _overwrite_partitions(rows, name)
    if owner is None:
        spark.createDataFrame([(batch_key,)], "batch string").coalesce(1) \
            .write.mode("append").saveAsTable(f"{name}__batches")
    else:
        db, table = _split(name)
        _set_properties(spark, _quote(db, table), {LAST_BATCH: batch_key, OWNER: owner})
    return True


def _overwrite_partitions(df: DataFrame, name: str) -> None:
    spark = df.sparkSession
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic",
                "spark.sql.maxConcurrentOutputFileWriters": "1"}  # rows are sorted only if a task has several partitions
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def replace_partitions(df: DataFrame, name: str, column: str,
                       keys: Iterable[str] | None = None) -> None:
    """Replace the partitions ``keys`` (by default all) of a table by the rows of ``df``.

    A partition for which ``df`` has no rows is dropped.  The table is created
    if it is missing; it is never renamed, as its partitions keep their places.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        df.limit(0).write.format("parquet").partitionBy(column).saveAsTable(name)
    stored = {r[0] for r in spark.table(name).select(column).distinct().collect()}
    _overwrite_partitions(df, name)
    emptied = (stored if keys is None else stored & set(keys))
    if emptied:
        emptied -= {r[0] for r in df.select(column).distinct().collect()}
    db, table = _split(name)
    for key in sorted(emptied):
        spark.sql(f"ALTER TABLE {_quote(db, table)} "
                  f"DROP IF EXISTS PARTITION (`{column}` = '{key}')")


def loaded_batches(spark: SparkSession, name: str) -> set[str]:
    """Keys of the deliveries that ``append_batch`` has completed for a table."""
    batches = f"{name}__batches"
    return {r[0] for r in spark.table(batches).collect()} if table_exists(spark, batches) else set()
