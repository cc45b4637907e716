"""Ready-to-run jobs over a data folder of delivered tables.

Each function takes a session and the folder holding ``log_files.parquet``,
``job_dirs.parquet``, ``topic_lists.parquet``, ``generation_requests.parquet`` and ``topic_offsets.parquet``
and returns the DataFrame of one report.  Jobs that write (CSV, partitioned
tables, log trees, streams) write into a fresh run folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetlens.functions.lines import is_commit, is_metadata
from offsetlens.functions.paths import job_name
from offsetlens.operators import analytics, broker, generate, history, lines, ordinal, parse, planning, progress
from offsetlens.operators import repair, summaries, tree
from offsetlens.plans import backfill
from offsetlens.plans import generation as gen_plan
from offsetlens.plans import tables as table_plan
from offsetlens.sources import csv as csv_io
from offsetlens.sources import tables
from offsetlens.storage import materialize, run_folder
from offsetlens.streaming import log_stream

REPORT_COLUMNS = parse.REPORT_COLUMNS
PUBLISHED_AT = _dt.datetime(2025, 4, 1, tzinfo=_dt.timezone.utc)


def _tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree.latest_log_tree(tables.log_files(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.log_lines(_tree(spark, data_dir))


def _commits(spark: SparkSession, data_dir: str, with_source: bool = False) -> DataFrame:
    return parse.commit_table(_tree(spark, data_dir), with_source=with_source)


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.topic_table(tables.topic_lists(spark, data_dir))


# --- the tree and its parse --------------------------------------------------------


def latest_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree(spark, data_dir)


def quarantine_invalid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.invalid_files(parse.analyze_files(_tree(spark, data_dir)))


def commit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _commits(spark, data_dir)


def offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.offset_report(tables.log_files(spark, data_dir))


def report_in_time_zone(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    return parse.offset_report(tables.log_files(spark, data_dir), tz)


def report_for_jobs(spark: SparkSession, data_dir: str, jobs: list[str] | None = None) -> DataFrame:
    """Report rows of the chosen job directories only; the scan skips other directories."""
    if jobs is None:
        jobs = ["job1", "job2", "job 7+x%", "Job12", "no-such-job"]
    files = tree.files_in_dirs(tables.log_files(spark, data_dir), jobs)
    commits = parse.commit_table(tree.latest_log_tree(files))
    return parse.to_report(commits, keep=["jobName"])


# --- lines and fields --------------------------------------------------------------


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.source_file_lineage(_tree(spark, data_dir))


def extract_job_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.job_names(_tree(spark, data_dir))


def filter_metadata_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.metadata_lines(_lines(spark, data_dir))


def filter_commit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.commit_lines(_lines(spark, data_dir))


def parse_batch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.batch_metadata(_lines(spark, data_dir))


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.batch_times(_lines(spark, data_dir))


def format_batch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.formatted_batch_times(_lines(spark, data_dir))


def extract_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.topics(_lines(spark, data_dir))


def extract_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.partitions(_lines(spark, data_dir))


def extract_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.offsets(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.tokenized(_lines(spark, data_dir))


def extract_positional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.positional_fields(lines.tokenized(_lines(spark, data_dir)))


def line_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_kind_counts(_lines(spark, data_dir))


def version_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.version_line_check(_tree(spark, data_dir))


# --- ordering ----------------------------------------------------------------------


def line_scan_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordinal.with_row_index(_lines(spark, data_dir), ["sourcePath", "lineNo"], "scanOrder")


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _tree(spark, data_dir).select("path", "modification_time")
    return ordinal.with_row_index(paths, ["path"], "rowIndex")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    is_left = is_metadata(F.col("value"))
    paired = ordinal.zip_by_position(
        _lines(spark, data_dir).where(is_left | is_commit(F.col("value"))), is_left, ["sourcePath", "lineNo"]
    )
    return paired.select(
        "position",
        F.col("left.sourcePath").alias("metaPath"), F.col("left.value").alias("metaValue"),
        F.col("right.sourcePath").alias("commitPath"), F.col("right.value").alias("commitValue"),
    )


# --- summaries ---------------------------------------------------------------------


def job_last_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.job_last_commit(_commits(spark, data_dir, with_source=True))


def stale_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.stale_jobs(_commits(spark, data_dir))


def job_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.job_topic_summary(_commits(spark, data_dir))


def topic_partition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _topics(spark, data_dir).where(F.col("listName") == "topics")
    return summaries.topic_partition_coverage(_commits(spark, data_dir, with_source=True), catalog)


def partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.partition_gaps(_commits(spark, data_dir))


def batch_time_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_time_disagreement(_commits(spark, data_dir))


def unknown_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.unknown_topics(_commits(spark, data_dir), _topics(spark, data_dir))


def empty_job_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.empty_job_dirs(tables.job_dirs(spark, data_dir), _tree(spark, data_dir))


def partition_offset_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.partition_offset_lag(_commits(spark, data_dir))


def _all_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.commit_table(tree.distinct_versions(tables.log_files(spark, data_dir)))


def consumer_lag_by_batch_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.consumer_lag_by_batch_hour(_all_commits(spark, data_dir))


def job_topic_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.job_topic_churn(_all_commits(spark, data_dir))


def top_topics_by_files(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return summaries.top_topics_by_files(_commits(spark, data_dir), k)


def daily_topic_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_topic_commits(_commits(spark, data_dir))


def job_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.job_topic_matrix(_commits(spark, data_dir))


def small_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.small_file_profile(_tree(spark, data_dir))


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tree(spark, data_dir)
    return summaries.parse_error_summary(parse.invalid_files(parse.analyze_files(t)), t)


# --- delivery history --------------------------------------------------------------


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.duplicate_log_files(tables.log_files(spark, data_dir))


def rewritten_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rewritten_log_files(tables.log_files(spark, data_dir))


def offset_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.offset_regressions(tables.log_files(spark, data_dir))


def offset_progress_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.offset_progress_rate(tables.log_files(spark, data_dir))


def _version_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_commits(tables.log_files(spark, data_dir))


def rewind_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.rewind_episodes(_version_commits(spark, data_dir))


def late_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_log_files(tables.log_files(spark, data_dir))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.quarantine_trend(tables.log_files(spark, data_dir))


def _moment(spark: SparkSession, data_dir: str, fraction: float) -> _dt.datetime:
    """A moment ``fraction`` of the way through the deliveries' write times."""
    bounds = tables.log_files(spark, data_dir).agg(
        F.min(F.unix_micros("modification_time")).alias("lo"),
        F.max(F.unix_micros("modification_time")).alias("hi"),
    ).first()
    micros = int(bounds["lo"] + (bounds["hi"] - bounds["lo"]) * fraction)
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def commits_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    moment = as_of or _moment(spark, data_dir, 0.5)
    return history.commits_as_of(tables.log_files(spark, data_dir), moment)


def commit_changes_between(spark: SparkSession, data_dir: str, t1=None, t2=None) -> DataFrame:
    first = t1 or _moment(spark, data_dir, 0.5)
    second = t2 or _moment(spark, data_dir, 0.9)
    return history.commit_changes_between(tables.log_files(spark, data_dir), first, second)


def commit_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the commit history table and return it read back."""
    out = run_folder(spark, "commit-history")
    history.commit_history(tables.log_files(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def upsert_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the commits of all file versions into a fresh table of latest offsets."""
    table = run_folder(spark, "partition-offsets")
    entries = history.partition_offset_entries(tables.log_files(spark, data_dir))
    return table_plan.merge_partition_offsets(entries, table)


# --- the broker's own offsets ------------------------------------------------------


def broker_lag_at_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker.broker_lag_at_commit(_commits(spark, data_dir, with_source=True), tables.topic_offsets(spark, data_dir))


def plan_job_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each job's restart offsets and the list of jobs that lose records; return the whole plan."""
    offsets = upsert_partition_offsets(spark, data_dir)
    restarts = materialize(broker.job_restarts(offsets, tables.topic_offsets(spark, data_dir)))
    out = run_folder(spark, "job-restarts")
    broker.restart_documents(restarts).write.json(f"{out}/restart-offsets")
    broker.jobs_losing_records(restarts).write.json(f"{out}/jobs-losing-records")
    return restarts


def catch_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.catch_up_forecast(_version_commits(spark, data_dir), tables.topic_offsets(spark, data_dir))


def balanced_worker_plan(spark: SparkSession, data_dir: str, workers: int = 64) -> DataFrame:
    """Deal all restarts to workers and write each worker's list of partitions; return the whole plan."""
    restarts = broker.job_restarts(upsert_partition_offsets(spark, data_dir), tables.topic_offsets(spark, data_dir))
    plan = materialize(planning.balanced_worker_plan(restarts, workers))
    lists = plan.drop("backlog").hint("rebalance", "worker")
    lists.write.partitionBy("worker").json(run_folder(spark, "worker-lists"))
    return plan


def plan_topic_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write what can be deleted of each topic, and the invalid log files, whose jobs may need more; return the plan."""
    parsed = run_folder(spark, "parsed-versions")  # the offsets and the invalid files come from one parse
    history.analyze_versions(tables.log_files(spark, data_dir)).write.parquet(parsed)
    versions = spark.read.parquet(parsed)
    commits = parse.commits_from_analysis(versions, "drop", keep=["path", "modification_time"])
    offsets = table_plan.merge_partition_offsets(history.distinct_entries(commits), run_folder(spark, "partition-offsets"))
    restarts = broker.restarts_with_reading(offsets, tables.topic_offsets(spark, data_dir))
    plan = materialize(planning.topic_purge_plan(restarts))
    out = run_folder(spark, "topic-purge")
    planning.purge_documents(plan).write.json(f"{out}/purge-before")
    parse.invalid_files(versions.where("isLatest")).write.json(f"{out}/invalid-files")
    return plan


def topic_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker.topic_volume_by_day(tables.topic_offsets(spark, data_dir))


# --- analytics ---------------------------------------------------------------------


def approx_distinct_jobs_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_jobs_per_topic(_commits(spark, data_dir))


def approx_offset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_offset_quantiles(_commits(spark, data_dir))


def sample_log_files(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return analytics.sample_log_files(_tree(spark, data_dir), fraction, seed)


def topic_consumer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.topic_consumer_components(_commits(spark, data_dir))


def job_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.job_activity_sessions(_commits(spark, data_dir))


# --- outputs -----------------------------------------------------------------------


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "report-csv")
    csv_io.write_csv(offset_report(spark, data_dir), out)
    return csv_io.read_csv_strings(spark, out, REPORT_COLUMNS)


def report_partitioned_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "report-by-topic-day")
    rows = table_plan.report_with_dates(_commits(spark, data_dir), parse.to_report)
    table_plan.write_report_by_topic_day(rows, out)
    return table_plan.read_report_by_topic_day(spark, out)


def compact_logs_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = run_folder(spark, "compacted-commits")
    table_plan.compact_log_tree(_tree(spark, data_dir), table)
    return table_plan.read_compacted(spark, table)


def backfill_job_reports(
    spark: SparkSession, data_dir: str, published_at: _dt.datetime = PUBLISHED_AT, jobs: list[str] | None = None
) -> DataFrame:
    """Publish the report as of ``published_at``, then renew it for ``jobs``; return the published report.

    Without ``jobs``, those are renewed that had an invalid file at that time.
    """
    report = run_folder(spark, "published-report")
    files = tables.log_files(spark, data_dir)
    name = job_name(F.col("path")).alias("jobName")
    then = tree.read_files(tree.tree_as_of(files, published_at))
    invalid = backfill.publish_jobs(then, None, report)
    chosen = invalid.select(name) if jobs is None else spark.createDataFrame([(j,) for j in jobs], "jobName STRING")
    chosen = materialize(chosen.distinct())
    theirs = files.withColumn("jobName", name).join(chosen, "jobName", "left_semi").drop("jobName")
    invalid_now = backfill.publish_jobs(tree.latest_log_tree(theirs), chosen, report)
    invalid_now.write.json(run_folder(spark, "invalid-files"))
    return backfill.read_published(spark, report)


def repair_broken_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild broken files from their siblings and write the repaired tree; return the repair list."""
    from offsetlens.sources.log_tree import write_log_tree

    t = _tree(spark, data_dir).cache()
    repairs = repair.repair_broken_logs(t).cache()
    write_log_tree(repair.repaired_tree(t, repairs), run_folder(spark, "repaired-tree"))
    return repairs


# --- generation --------------------------------------------------------------------


def topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _topics(spark, data_dir)


def validate_generation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.validate_requests(tables.generation_requests(spark, data_dir), _topics(spark, data_dir))


def synthesize_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    topics = _topics(spark, data_dir)
    validated = generate.validate_requests(tables.generation_requests(spark, data_dir), topics)
    return generate.synthesize_commits(validated, topics)


def render_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.render_log_records(_commits(spark, data_dir))


def append_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.append_jobs(tables.job_dirs(spark, data_dir), _topics(spark, data_dir))


def log_tree_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "request-trees")
    gen_plan.write_request_trees(synthesize_commits(spark, data_dir), root)
    return gen_plan.read_request_trees(spark, root)


def generate_log_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "generated-trees")
    summary, _ = gen_plan.generate_log_trees(
        spark, tables.generation_requests(spark, data_dir), tables.topic_lists(spark, data_dir), root
    )
    return summary


# --- streams -----------------------------------------------------------------------


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_stream.log_file_stream(spark, data_dir, pattern="log_files.parquet")


def streaming_dedup_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-dedup")
    log_stream.run_dedup(_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return log_stream.read_files_output(spark, f"{run}/out", tables.LOG_FILES_SCHEMA)


def streaming_late_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-late-alerts")
    log_stream.run_late_alerts(_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return log_stream.read_files_output(spark, f"{run}/out", log_stream.ALERT_SCHEMA)


def incremental_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "incremental-report")
    log_stream.run_incremental_report(_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return log_stream.read_files_output(spark, f"{run}/out", log_stream.INCREMENTAL_SCHEMA)


def streaming_hourly_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-hourly")
    log_stream.run_hourly_commit_counts(_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return log_stream.read_hourly_commit_counts(spark, f"{run}/out")


def streaming_latest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-latest")
    log_stream.run_latest_offsets(_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return log_stream.read_latest_offsets(spark, f"{run}/out")


def silent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-silences")
    log_stream.run_silent_jobs(_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return log_stream.read_silent_jobs(spark, f"{run}/out")


def streaming_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-lag")
    log_stream.run_latest_offsets(_stream(spark, data_dir), f"{run}/offsets", f"{run}/offsets-checkpoint")
    readings = log_stream.broker_reading_stream(spark, data_dir, pattern="topic_offsets.parquet")
    log_stream.run_end_offsets(readings, f"{run}/ends", f"{run}/ends-checkpoint")
    return log_stream.read_consumer_lag(spark, f"{run}/offsets", f"{run}/ends")


def streaming_commit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-ingest")
    log_stream.run_commit_ingest(_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return log_stream.read_current_commits(spark, f"{run}/out")
