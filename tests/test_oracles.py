"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from offsetlens.operators import generate_sql, history_sql, lines_sql, parse, summaries_sql, tree
from offsetlens.plans import jobs

CASES = {
    "latest_log_tree": (jobs.latest_log_tree, tree.LATEST_LOG_TREE_SQL),
    "quarantine_invalid_logs": (jobs.quarantine_invalid_logs, parse.QUARANTINE_SQL),
    "commit_table": (jobs.commit_table, parse.COMMIT_TABLE_SQL),
    "offset_report": (jobs.offset_report, parse.OFFSET_REPORT_SQL),
    "report_in_time_zone": (jobs.report_in_time_zone, summaries_sql.REPORT_IN_NEW_YORK_SQL),
    "report_for_jobs": (jobs.report_for_jobs, summaries_sql.REPORT_FOR_JOBS_SQL),
    "scan_log_lines": (jobs.scan_log_lines, parse.SCAN_LOG_LINES_SQL),
    "source_file_lineage": (jobs.source_file_lineage, lines_sql.SOURCE_FILE_LINEAGE_SQL),
    "extract_job_name": (jobs.extract_job_name, lines_sql.EXTRACT_JOB_NAME_SQL),
    "filter_metadata_lines": (jobs.filter_metadata_lines, lines_sql.FILTER_METADATA_LINES_SQL),
    "filter_commit_lines": (jobs.filter_commit_lines, lines_sql.FILTER_COMMIT_LINES_SQL),
    "parse_batch_metadata": (jobs.parse_batch_metadata, lines_sql.PARSE_BATCH_METADATA_SQL),
    "epoch_ms_to_timestamp": (jobs.epoch_ms_to_timestamp, lines_sql.EPOCH_MS_TO_TIMESTAMP_SQL),
    "format_batch_time": (jobs.format_batch_time, lines_sql.FORMAT_BATCH_TIME_SQL),
    "extract_topic": (jobs.extract_topic, lines_sql.EXTRACT_TOPIC_SQL),
    "extract_partition": (jobs.extract_partition, lines_sql.EXTRACT_PARTITION_SQL),
    "extract_offset": (jobs.extract_offset, lines_sql.EXTRACT_OFFSET_SQL),
    "tokenize_lines": (jobs.tokenize_lines, lines_sql.TOKENIZE_LINES_SQL),
    "extract_positional_fields": (jobs.extract_positional_fields, lines_sql.EXTRACT_POSITIONAL_FIELDS_SQL),
    "line_kind_counts": (jobs.line_kind_counts, lines_sql.LINE_KIND_COUNTS_SQL),
    "version_line_check": (jobs.version_line_check, lines_sql.VERSION_LINE_CHECK_SQL),
    "line_scan_order": (jobs.line_scan_order, lines_sql.LINE_SCAN_ORDER_SQL),
    "dense_row_index": (jobs.dense_row_index, lines_sql.DENSE_ROW_INDEX_SQL),
    "zip_by_position": (jobs.zip_by_position, lines_sql.ZIP_BY_POSITION_SQL),
    "job_last_commit": (jobs.job_last_commit, summaries_sql.JOB_LAST_COMMIT_SQL),
    "stale_jobs": (jobs.stale_jobs, summaries_sql.STALE_JOBS_SQL),
    "job_topic_summary": (jobs.job_topic_summary, summaries_sql.JOB_TOPIC_SUMMARY_SQL),
    "topic_partition_coverage": (jobs.topic_partition_coverage, summaries_sql.TOPIC_PARTITION_COVERAGE_SQL),
    "partition_gaps": (jobs.partition_gaps, summaries_sql.PARTITION_GAPS_SQL),
    "batch_time_disagreement": (jobs.batch_time_disagreement, summaries_sql.BATCH_TIME_DISAGREEMENT_SQL),
    "unknown_topics": (jobs.unknown_topics, summaries_sql.UNKNOWN_TOPICS_SQL),
    "empty_job_dirs": (jobs.empty_job_dirs, summaries_sql.EMPTY_JOB_DIRS_SQL),
    "top_topics_by_files": (jobs.top_topics_by_files, summaries_sql.TOP_TOPICS_BY_FILES_SQL),
    "partition_offset_lag": (jobs.partition_offset_lag, summaries_sql.PARTITION_OFFSET_LAG_SQL),
    "daily_topic_commits": (jobs.daily_topic_commits, summaries_sql.DAILY_TOPIC_COMMITS_SQL),
    "job_topic_matrix": (jobs.job_topic_matrix, summaries_sql.JOB_TOPIC_MATRIX_SQL),
    "small_file_profile": (jobs.small_file_profile, summaries_sql.SMALL_FILE_PROFILE_SQL),
    "parse_error_summary": (jobs.parse_error_summary, summaries_sql.PARSE_ERROR_SUMMARY_SQL),
    "job_activity_sessions": (jobs.job_activity_sessions, summaries_sql.JOB_ACTIVITY_SESSIONS_SQL),
    "render_log_records": (jobs.render_log_records, summaries_sql.RENDER_LOG_RECORDS_SQL),
    "csv_export_roundtrip": (jobs.csv_export_roundtrip, parse.OFFSET_REPORT_SQL),
    "report_partitioned_by_topic_day": (jobs.report_partitioned_by_topic_day, summaries_sql.REPORT_BY_TOPIC_DAY_SQL),
    "compact_logs_to_table": (jobs.compact_logs_to_table, summaries_sql.COMPACTED_COMMITS_SQL),
    "streaming_commit_ingest": (jobs.streaming_commit_ingest, summaries_sql.COMMITS_WITH_SOURCE_SQL),
    "duplicate_log_files": (jobs.duplicate_log_files, history_sql.DUPLICATE_LOG_FILES_SQL),
    "rewritten_log_files": (jobs.rewritten_log_files, history_sql.REWRITTEN_LOG_FILES_SQL),
    "late_log_files": (jobs.late_log_files, history_sql.LATE_LOG_FILES_SQL),
    "quarantine_trend": (jobs.quarantine_trend, history_sql.QUARANTINE_TREND_SQL),
    "streaming_late_file_alerts": (jobs.streaming_late_file_alerts, history_sql.STREAMING_LATE_FILE_ALERTS_SQL),
    "offset_progress_rate": (jobs.offset_progress_rate, history_sql.OFFSET_PROGRESS_RATE_SQL),
    "offset_regressions": (jobs.offset_regressions, history_sql.OFFSET_REGRESSIONS_SQL),
    "upsert_partition_offsets": (jobs.upsert_partition_offsets, history_sql.UPSERT_PARTITION_OFFSETS_SQL),
    "streaming_latest_offsets": (jobs.streaming_latest_offsets, history_sql.UPSERT_PARTITION_OFFSETS_SQL),
    "incremental_offset_report": (jobs.incremental_offset_report, history_sql.INCREMENTAL_REPORT_SQL),
    "commit_history_scd2": (jobs.commit_history_scd2, history_sql.COMMIT_HISTORY_SQL),
    "commits_as_of": (jobs.commits_as_of, history_sql.COMMITS_AS_OF_MIDPOINT_SQL),
    "commit_changes_between": (jobs.commit_changes_between, history_sql.COMMIT_CHANGES_BETWEEN_SQL),
    "streaming_dedup_log_files": (jobs.streaming_dedup_log_files, history_sql.STREAMING_DEDUP_SQL),
    "streaming_hourly_commit_counts": (
        jobs.streaming_hourly_commit_counts, history_sql.STREAMING_HOURLY_COMMIT_COUNTS_SQL,
    ),
    "topic_table": (jobs.topic_table, generate_sql.TOPIC_TABLE_SQL),
    "validate_generation_requests": (jobs.validate_generation_requests, generate_sql.VALIDATE_GENERATION_REQUESTS_SQL),
}

# The odd tables (nulls, repeated rows and keys) exercise the parse and the audits.
ODD_CASES = [
    "quarantine_invalid_logs", "commit_table", "offset_report", "scan_log_lines", "extract_partition",
    "job_last_commit", "partition_gaps", "unknown_topics", "duplicate_log_files", "offset_regressions",
    "upsert_partition_offsets", "validate_generation_requests",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf0001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_on_odd_tables(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql)
