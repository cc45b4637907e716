"""The published offset report of all jobs, rebuilt for chosen jobs only.

    python -m offsetlens.plans.backfill ROOT REPORT [--job NAME ...]

Without ``--job`` the whole tree at ROOT is published.  With it, only the named jobs' directories
are read and only their rows replaced, for example after broken files were delivered again.

Every run adds one folder ``_batch=<n>`` under REPORT in a single rename, so a run that fails leaves the
report as it was, and rows of other jobs are never written again.  Besides a job's report rows it
holds one row that only names the job.  Of each job, the latest folder that names it counts; a job
whose files are gone or broken then has no rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetlens.operators.parse import REPORT_COLUMNS, analyze_files, commits_from_analysis, invalid_files, to_report
from offsetlens.sources.log_tree import read_log_tree
from offsetlens.storage import materialize, mkdirs
from offsetlens.streaming.log_stream import next_batch, write_once

PUBLISHED_SCHEMA = (
    "jobName STRING, datetimeUtc STRING, topicName STRING, topicPartition STRING, currentOffset STRING, _batch BIGINT"
)


def publish_jobs(files: DataFrame, jobs: DataFrame | None, report: str) -> DataFrame:
    """Replace the rows of ``jobs`` (``jobName``) in ``report`` by those of their ``files``; return the invalid ones.

    ``files`` is a log tree that holds no other jobs.  Without ``jobs``, all that have files are replaced.
    """
    spark = files.sparkSession
    mkdirs(spark, report)
    analysis = analyze_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        invalid = materialize(invalid_files(analysis))  # first, so that both sides of the union find the parse stored
        rows = to_report(commits_from_analysis(analysis), keep=["jobName"])
        named = (analysis if jobs is None else jobs).select("jobName").distinct()
        write_once(rows.unionByName(named, allowMissingColumns=True), report, next_batch(spark, report))
        return invalid
    finally:
        analysis.unpersist()


def read_published(spark: SparkSession, report: str) -> DataFrame:
    """``jobName`` and the report columns of every commit entry as last published for its job."""
    rows = spark.read.schema(PUBLISHED_SCHEMA).parquet(report)
    latest = rows.where("topicName IS NULL").groupBy("jobName").agg(F.max("_batch").alias("_batch"))
    return rows.where("topicName IS NOT NULL").join(latest, ["jobName", "_batch"]).select("jobName", *REPORT_COLUMNS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Publish the offset report of a log tree, or renew it for some jobs")
    parser.add_argument("root", help="folder holding one directory per job")
    parser.add_argument("report", help="folder of the published report")
    parser.add_argument("--job", action="append", help="renew only this directory (repeatable)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("report-backfill").getOrCreate()
    files = read_log_tree(spark, args.root, args.job)
    jobs = None if args.job is None else spark.createDataFrame([(name,) for name in args.job], "jobName STRING")
    for row in publish_jobs(files, jobs, args.report).toLocalIterator():
        print(f"invalid: {row['path']} ({row['reason']})", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
