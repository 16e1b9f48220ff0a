"""What changed between two published versions of the customer transaction extract.

Versions are nearly equal, and large.  Each is stored by booking month together
with digests of its parts (a month and a share of the transaction ids).  Parts
with equal digests are equal, so only the others are read and compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.operators.bags import bag_difference
from regulus.sources import schemas as S
from regulus.sources.runs import publish_run, read_run

ROWS, DIGESTS = "extract", "digests"
# Parts of a month.
SHARES = 256
PART = ("month", "share")


def _with_parts(extract: DataFrame) -> DataFrame:
    month = F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit("undated"))
    share = F.pmod(F.xxhash64("transaction_id"), F.lit(SHARES)).cast("int")
    return extract.select(*S.EXTRACT_COLUMNS).withColumns({"share": share, "month": month})


def part_digests(parts: DataFrame) -> DataFrame:
    """Row count and two sums of row hashes for every part, whatever the order of its rows."""
    missing = [F.col(c).isNull() for c in S.EXTRACT_COLUMNS]  # a NULL alone leaves a hash as it is
    sums = {f"sum_{seed}": F.sum(F.xxhash64(F.lit(seed), *S.EXTRACT_COLUMNS, *missing).cast("decimal(20,0)"))
            for seed in (1, 2)}
    return parts.groupBy(*PART).agg(F.count(F.lit(1)).alias("rows"), *(s.alias(n) for n, s in sums.items()))


def publish_extract_version(spark: SparkSession, extract: DataFrame, folder: str, version: str) -> None:
    """Publish the extract as ``version``; other versions in the folder stay readable."""
    parts = _with_parts(extract)
    publish_run(spark, {ROWS: parts}, folder, edition=f"{version}/{ROWS}", partition_by="month")
    stored = read_run(spark, folder, f"{version}/{ROWS}")[ROWS]
    publish_run(spark, {DIGESTS: part_digests(stored)}, folder, edition=f"{version}/{DIGESTS}")


def read_extract_version(spark: SparkSession, folder: str, version: str) -> DataFrame:
    return read_run(spark, folder, f"{version}/{ROWS}")[ROWS].select(*S.EXTRACT_COLUMNS)


def changed_parts(spark: SparkSession, folder: str, before: str, after: str) -> DataFrame:
    """The parts (month, share) whose rows differ between two versions."""
    old, new = (read_run(spark, folder, f"{v}/{DIGESTS}")[DIGESTS] for v in (before, after))
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select(*PART).distinct()


def version_diff(spark: SparkSession, folder: str, before: str, after: str) -> DataFrame:
    """One row per surplus occurrence: ``lost`` if ``before`` holds it, ``gained`` if ``after`` does."""
    parts = changed_parts(spark, folder, before, after)
    months = sorted(r["month"] for r in parts.select("month").distinct().collect())
    sides = []
    for version in (before, after):
        rows = read_run(spark, folder, f"{version}/{ROWS}")[ROWS].where(F.col("month").isin(months))
        sides.append(rows.join(parts, list(PART), "left_semi"))
    return bag_difference(*sides, list(S.EXTRACT_COLUMNS))
