"""Reports published together, as runs below one folder.

Every run writes its reports to places of its own.  One small file, added to
``<folder>/published`` at the very end, makes the run the current one, so
readers get all reports of one run, whenever a run fails or is killed.  Nothing
is renamed, replaced or removed, and no catalog is needed; old runs stay until
their owner clears them.

A run may belong to an edition, the year end that it reports on for example.
Each edition has a current run of its own, so publishing one again leaves the
others as they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "run string, format string, reports array<string>, edition string"


def publish_run(spark: SparkSession, reports: Mapping[str, DataFrame], folder: str,
                fmt: str = "parquet", edition: str | None = None, partition_by: str | None = None) -> str:
    """Write all ``reports`` and make them current in one step; returns the run's name.

    ``partition_by`` names a column by whose values the files are laid out.
    """
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    for name, report in reports.items():
        writer = report.write.format(fmt)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(f"{folder}/runs/{run}/{name}")
    entry = spark.createDataFrame([(run, fmt, list(reports), edition)], _PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return run


def _published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_PUBLISHED).parquet(f"{folder}/published")


def editions(spark: SparkSession, folder: str) -> list[str]:
    """All editions with a published run, in order."""
    rows = _published(spark, folder).where("edition is not null").select("edition").distinct().collect()
    return sorted(r["edition"] for r in rows)


def read_run(spark: SparkSession, folder: str, edition: str | None = None) -> dict[str, DataFrame]:
    """The reports of the current run (of an edition, if given) by name, all of the same run."""
    published = _published(spark, folder)
    if edition is not None:
        published = published.where(F.col("edition") == edition)
    current = published.orderBy(F.desc("run")).first()
    if current is None:
        raise LookupError(f"{folder} has no published run" + (f" of edition {edition}" if edition else ""))
    return {name: spark.read.format(current["format"]).load(
        f"{folder}/runs/{current['run']}/{name}") for name in current["reports"]}
