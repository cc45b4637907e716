"""Line-level views of a log tree: scanned lines, their kinds and parsed fields.

All are narrow transformations of the line table (``sourcePath, lineNo,
value``): filters, regular expressions and generators that run in the scan's
tasks without any shuffle, except the two counts of ``line_kind_counts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.functions.commits import (
    commit_body,
    commit_topic,
    decimal_bigint,
    decimal_int,
    is_readable_commit,
    raw_offsets,
    raw_partitions,
    split_tokens,
)
from offsetlens.functions.lines import is_commit, is_metadata, line_kind, split_lines
from offsetlens.functions.metadata import parse_metadata
from offsetlens.functions.paths import dir_part, job_name, name_part
from offsetlens.functions.times import epoch_ms_to_timestamp, format_batch_time
from offsetlens.operators.parse import log_lines
from offsetlens.operators.tree import read_files

LINE_KEY = ["sourcePath", "lineNo"]


def source_file_lineage(files: DataFrame) -> DataFrame:
    """One row per read file: sourcePath, jobName, fileName and lineCount (0 when empty)."""
    return read_files(files).select(
        F.col("path").alias("sourcePath"),
        dir_part(F.col("path")).alias("jobName"),
        name_part(F.col("path")).alias("fileName"),
        F.size(split_lines(F.col("content"))).cast("int").alias("lineCount"),
    )


def job_names(files: DataFrame) -> DataFrame:
    """sourcePath and jobName (parent directory) of every read file."""
    return read_files(files).select(
        F.col("path").alias("sourcePath"), job_name(F.col("path")).alias("jobName")
    )


def metadata_lines(lines: DataFrame) -> DataFrame:
    """Lines whose very first character is '{'; nothing is parsed."""
    return lines.where(is_metadata(F.col("value")))


def commit_lines(lines: DataFrame) -> DataFrame:
    """Lines starting with a straight or left typographic double quote."""
    return lines.where(is_commit(F.col("value")))


def batch_metadata(lines: DataFrame) -> DataFrame:
    """Watermark and batch timestamp of every metadata line, by key, in either spelling."""
    meta = parse_metadata(F.col("value"))
    return metadata_lines(lines).select(
        *LINE_KEY,
        meta["batchWatermarkMs"].alias("batchWatermarkMs"),
        meta["batchTimestampMs"].alias("batchTimestampMs"),
    )


def batch_times(lines: DataFrame) -> DataFrame:
    """Metadata batch timestamps as UTC wall-clock TIMESTAMP_NTZ values."""
    return batch_metadata(lines).select(
        *LINE_KEY,
        "batchTimestampMs",
        epoch_ms_to_timestamp(F.col("batchTimestampMs")).alias("batchTime"),
    )


def formatted_batch_times(lines: DataFrame) -> DataFrame:
    """Batch times as report text, six fraction digits, none on whole seconds."""
    return batch_times(lines).select(*LINE_KEY, format_batch_time(F.col("batchTime")).alias("datetimeUtc"))


def topics(lines: DataFrame) -> DataFrame:
    """Topic of every commit line, whatever its spacing or quote style."""
    return commit_lines(lines).select(*LINE_KEY, commit_topic(F.col("value")).alias("topicName"))


def entries(lines: DataFrame) -> DataFrame:
    """One row per map entry of every readable commit line, with raw and typed values."""
    body = commit_body(F.col("value"))
    pairs = F.when(
        is_readable_commit(F.col("value")), F.arrays_zip(raw_partitions(body), raw_offsets(body))
    )
    return (
        commit_lines(lines)
        .select(*LINE_KEY, F.posexplode(pairs).alias("_pos", "_entry"))
        .select(
            *LINE_KEY,
            (F.col("_pos") + 1).cast("int").alias("entryNo"),
            decimal_int(F.col("_entry").getField("0")).alias("topicPartition"),
            decimal_bigint(F.col("_entry").getField("1")).alias("currentOffset"),
        )
    )


def partitions(lines: DataFrame) -> DataFrame:
    return entries(lines).select(*LINE_KEY, "entryNo", "topicPartition")


def offsets(lines: DataFrame) -> DataFrame:
    return entries(lines).select(*LINE_KEY, "entryNo", "currentOffset")


def tokenized(lines: DataFrame) -> DataFrame:
    """Commit lines split at every single space, empty tokens kept."""
    return commit_lines(lines).select(*LINE_KEY, split_tokens(F.col("value")).alias("tokens"))


def positional_fields(tokens: DataFrame) -> DataFrame:
    """Tokens 0, 1 and 3 as columns; null when a line has fewer tokens."""
    return tokens.select(
        *LINE_KEY,
        F.get("tokens", 0).alias("token0"),
        F.get("tokens", 1).alias("token1"),
        F.get("tokens", 3).alias("token3"),
    )


def line_kind_counts(lines: DataFrame) -> DataFrame:
    """Lines and distinct files per line kind (blank, metadata, commit, version, other)."""
    return (
        lines.select("sourcePath", line_kind(F.col("value")).alias("kind"))
        .groupBy("kind")
        .agg(F.count("*").alias("lines"), F.countDistinct("sourcePath").alias("files"))
    )


def version_line_check(files: DataFrame) -> DataFrame:
    """Non-empty read files whose first line is not exactly 'v1'."""
    first = F.try_element_at(split_lines(F.col("content")), F.lit(1))
    return (
        read_files(files)
        .select(F.col("path").alias("sourcePath"), first.alias("firstLine"))
        .where(F.col("firstLine").isNotNull() & (F.col("firstLine") != "v1"))
    )


__all__ = [
    "log_lines",
    "source_file_lineage",
    "job_names",
    "metadata_lines",
    "commit_lines",
    "batch_metadata",
    "batch_times",
    "formatted_batch_times",
    "topics",
    "entries",
    "partitions",
    "offsets",
    "tokenized",
    "positional_fields",
    "line_kind_counts",
    "version_line_check",
]
