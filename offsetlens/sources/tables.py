"""Loading the delivered tables from a data folder of Parquet files.

``log_files`` holds one row per delivered log file (path relative to the log
root, modification time, size and whole text); ``job_dirs`` the directories
under the root; ``topic_lists`` the topic-list files; ``generation_requests``
the requests to generate log trees; ``topic_offsets`` the broker's own offsets.  Each table is ``<folder>/<name>.parquet``.
Reads name their columns so that Parquet scans only what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_FILES_SCHEMA = "path STRING, modification_time TIMESTAMP, length BIGINT, content STRING"
JOB_DIRS_SCHEMA = "dir_name STRING, created_at TIMESTAMP"
TOPIC_LISTS_SCHEMA = "list_name STRING, content STRING, updated_at TIMESTAMP"
GENERATION_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, jobs_text STRING, partitions_text STRING, "
    "topic_list STRING, seed BIGINT"
)
TOPIC_OFFSETS_SCHEMA = (
    "reading_id BIGINT, measured_at TIMESTAMP, topic_name STRING, topic_partition BIGINT, "
    "start_offset BIGINT, end_offset BIGINT"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered log file version, copies included."""
    return read_table(spark, data_dir, "log_files").select(
        "path", "modification_time", "length", "content"
    )


def job_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_dirs").select("dir_name", "created_at")


def topic_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_lists").select("list_name", "content", "updated_at")


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of a topic partition's oldest and next offset at the broker."""
    return read_table(spark, data_dir, "topic_offsets").select(
        "reading_id", "measured_at", "topic_name", "topic_partition", "start_offset", "end_offset"
    )


def generation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generation_requests").select(
        "request_id", "requested_at", "jobs_text", "partitions_text", "topic_list", "seed"
    )
