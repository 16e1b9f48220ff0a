"""Command-line entry of the nightly reporting job, for ``spark-submit``.

    zip -r regulus.zip regulus
    spark-submit --py-files regulus.zip regulus/cli.py \\
        --sources s3://bank/extract/2024-12-31 --output s3://bank/reports

Sources are read from a folder of Parquet extracts (one ``<table>.parquet``
per source).  With ``--output`` both reports become current together in that
folder (read them with ``regulus.sources.runs.read_run``).  With ``--database``
the job stages the sources and replaces ``<database>.aml_customer_transactions``
and then ``<database>.branch_summary_report``, which needs a persistent catalog.
The publication log is printed.  A failure exits with status 1 and names the
reports already published.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from regulus.plans import jobs as J
from regulus.plans import reports as R
from regulus.session import cluster_settings
from regulus.sources.readers import SourceSet, read_sources


def print_log(log: DataFrame) -> None:
    for row in log.collect():
        print(f"{row['report']}: {row['row_count']} rows, total {row['total_amount']}")


def publish_to_folder(spark: SparkSession, sources: SourceSet, folder: str, wide: bool,
                      fmt: str) -> int:
    extract = R.aml_customer_transactions(sources.customers, sources.accounts, sources.ledger)
    summary = R.branch_summary(sources.ledger, sources.accounts, sources.branches,
                               sources.details, wide=wide)
    try:
        print_log(J.publish_both(spark, extract, summary, folder, fmt))
    except Exception as failed:
        print(f"reporting run failed; the previous reports stay current: {failed}",
              file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Publish the regulatory reports.")
    parser.add_argument("--sources", required=True, help="folder of Parquet source extracts")
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--output", help="folder to publish into")
    place.add_argument("--database", help="database to publish into, in a persistent catalog")
    parser.add_argument("--staging", default=None,
                        help="database for the staged source snapshot (omit to read sources "
                             "directly, when they are an immutable snapshot already)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--wide", action="store_true",
                        help="publish the wide branch summary (manager name and raw flag)")
    parser.add_argument("--format", default="parquet", help="table format, e.g. parquet or delta")
    args = parser.parse_args(argv)
    if args.output and args.staging:
        parser.error("--staging needs --database: with --output the sources must be a snapshot")

    builder = SparkSession.builder.appName("regulatory-reporting")
    settings = cluster_settings(args.shuffle_partitions or 2000)
    if args.shuffle_partitions is None:
        settings.pop("spark.sql.shuffle.partitions")
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sources = read_sources(spark, args.sources)
    if args.output:
        return publish_to_folder(spark, sources, args.output, args.wide, args.format)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory" \
            and not spark.conf.get("spark.sql.catalog.spark_catalog", None):
        print("this session's catalog forgets its tables when it ends: set "
              "spark.sql.catalogImplementation=hive, or publish with --output", file=sys.stderr)
        return 2
    for db in filter(None, (args.database, args.staging)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    targets = J.RunTargets(extract=f"{args.database}.aml_customer_transactions",
                           summary=f"{args.database}.branch_summary_report",
                           staging_namespace=args.staging, wide=args.wide,
                           fmt=args.format)
    try:
        print_log(J.run_regulatory_reporting(spark, sources, targets))
    except J.ReportingRunError as failed:
        print(f"reporting run failed; already published: {failed.published or 'none'}",
              file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
