"""Written outputs read back unchanged, and streams independent of micro-batch sizes and restarts."""

from __future__ import annotations

import datetime as dt
import os

from compare import normalized
from pyspark.sql import functions as F

from offsetlens.operators import parse
from offsetlens.plans import jobs
from offsetlens.sources import tables


def test_report_for_jobs_unions_to_the_whole_report(spark, sf0001):
    all_jobs = [r.jobName for r in jobs.extract_job_name(spark, sf0001).select("jobName").distinct().collect()]
    half = len(all_jobs) // 2
    parts = [jobs.report_for_jobs(spark, sf0001, all_jobs[:half]), jobs.report_for_jobs(spark, sf0001, all_jobs[half:])]
    union = normalized(tuple(r) for p in parts for r in p.collect())
    whole = parse.to_report(jobs.commit_table(spark, sf0001), keep=["jobName"])
    assert union == normalized(tuple(r) for r in whole.collect())


def _split_deliveries(spark, data_dir, folder, parts):
    """Write log_files as several Parquet files, in stored order, one per arrival batch."""
    rows = tables.log_files(spark, data_dir).withColumn("_i", F.monotonically_increasing_id())
    bounds = rows.agg(F.min("_i"), F.max("_i")).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    for k in range(parts):
        lo = bounds[0] + k * width
        part = rows.where((F.col("_i") >= lo) & (F.col("_i") < lo + width)).drop("_i")
        part.coalesce(1).write.parquet(f"{folder}/batch-{k:03d}")
        produced = [n for n in os.listdir(f"{folder}/batch-{k:03d}") if n.endswith(".parquet")]
        os.rename(f"{folder}/batch-{k:03d}/{produced[0]}", f"{folder}/log_files-{k:03d}.parquet")
