"""Delivery history: copies, rewrites, lateness, snapshots and per-version commits.

Queries here look at every *version* of a file, a distinct (path,
modification_time), not just the latest.  Versions are clustered by path once
(``versions_by_path``); the version dedupe and all per-path windows that
follow (previous and next version) reuse that one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.operators.parse import analyze_files, commit_table, commits_from_analysis, filter_once
from offsetlens.operators.tree import read_files, tree_as_of


def versions_by_path(log_files: DataFrame) -> DataFrame:
    """Distinct versions of every path, hash-partitioned by path for later windows."""
    copies = Window.partitionBy("path", "modification_time").orderBy("modification_time")
    return (
        log_files.repartition("path")
        .withColumn("_next", F.lead(F.lit(1)).over(copies))
        .where(F.col("_next").isNull())
        .drop("_next")
    )


def version_commits(log_files: DataFrame) -> DataFrame:
    """Commit rows of every valid version of a read file, with path and modification_time."""
    analysis = analyze_files(read_files(versions_by_path(log_files)), keep=["modification_time"])
    return commits_from_analysis(analysis, "drop", keep=["path", "modification_time"])


def analyze_versions(log_files: DataFrame) -> DataFrame:
    """``analyze_files`` of every version, with its modification_time and whether it ``isLatest`` of its path."""
    in_order = Window.partitionBy("path").orderBy("modification_time")
    versions = read_files(versions_by_path(log_files)).withColumn("isLatest", F.lead(F.lit(1)).over(in_order).isNull())
    return analyze_files(versions, keep=["modification_time", "isLatest"])


def duplicate_log_files(log_files: DataFrame) -> DataFrame:
    """Groups of identical deliveries with more than one row: path, time, copies.

    Rows equal in path and modification_time are copies of one another, so
    the group key leaves the file text out of the shuffle.
    """
    return (
        log_files.groupBy("path", "modification_time")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def rewritten_log_files(log_files: DataFrame) -> DataFrame:
    """Paths written more than once: versions, first and last write, size changes."""
    return (
        log_files.groupBy("path")
        .agg(
            F.countDistinct("modification_time").alias("versions"),
            F.min("modification_time").alias("firstModified"),
            F.max("modification_time").alias("lastModified"),
            (F.min("length") != F.max("length")).alias("lengthChanged"),
        )
        .where(F.col("versions") >= 2)
    )


def offset_regressions(log_files: DataFrame) -> DataFrame:
    """Entries whose offset fell between consecutive valid versions of a path.

    Valid versions are numbered per path in write order; an entry regressed
    when the version numbered one lower holds the same topic partition at a
    higher offset.  Every step after the version dedupe reuses its
    partitioning by path, so the query shuffles once.
    """
    analysis = analyze_files(read_files(versions_by_path(log_files)), keep=["modification_time"])
    valid = filter_once(analysis, F.col("reason").isNull())
    in_order = Window.partitionBy("path").orderBy("modification_time")
    numbered = valid.withColumn("_seq", F.row_number().over(in_order))
    best = (
        commits_from_analysis(numbered, "drop", keep=["path", "modification_time", "_seq"])
        .groupBy("path", "_seq", "modification_time", "topicName", "topicPartition")
        .agg(F.max("currentOffset").alias("_offset"))
    )
    per_entry = Window.partitionBy("path", "topicName", "topicPartition").orderBy("_seq")
    paired = best.select(
        "path", "topicName", "topicPartition", "_seq", "_offset", "modification_time",
        F.lag("_seq").over(per_entry).alias("_prev_seq"),
        F.lag("_offset").over(per_entry).alias("_prev_offset"),
        F.lag("modification_time").over(per_entry).alias("_prev_modified"),
    )
    return paired.where(
        (F.col("_prev_seq") == F.col("_seq") - 1) & (F.col("_offset") < F.col("_prev_offset"))
    ).select(
        "path",
        "topicName",
        "topicPartition",
        F.col("_prev_modified").alias("earlierModified"),
        F.col("modification_time").alias("laterModified"),
        F.col("_prev_offset").alias("earlierOffset"),
        F.col("_offset").alias("laterOffset"),
    )


def offset_progress_rate(log_files: DataFrame) -> DataFrame:
    """Offset growth between successive batch times of each job, topic and partition."""
    best = (
        version_commits(log_files)
        .groupBy("jobName", "topicName", "topicPartition", "batchTimestampMs")
        .agg(F.max("currentOffset").alias("_offset"))
    )
    following = Window.partitionBy("jobName", "topicName", "topicPartition").orderBy("batchTimestampMs")
    pairs = best.select(
        "jobName",
        "topicName",
        "topicPartition",
        F.col("batchTimestampMs").alias("fromBatchTimestampMs"),
        F.lead("batchTimestampMs").over(following).alias("toBatchTimestampMs"),
        F.col("_offset").alias("_from_offset"),
        F.lead("_offset").over(following).alias("_to_offset"),
    ).where(F.col("toBatchTimestampMs").isNotNull())
    delta = F.col("_to_offset") - F.col("_from_offset")
    seconds = (F.col("toBatchTimestampMs") - F.col("fromBatchTimestampMs")) / F.lit(1000.0)
    return pairs.select(
        "jobName", "topicName", "topicPartition", "fromBatchTimestampMs", "toBatchTimestampMs",
        delta.alias("offsetDelta"), (delta / seconds).cast("double").alias("ratePerSecond"),
    )


def modification_ms(column: str = "modification_time"):
    """Whole milliseconds since 1970 of a timestamp (microseconds divided, rounded down)."""
    return F.floor(F.unix_micros(F.col(column)) / 1000).cast("bigint")


def file_delays(log_files: DataFrame) -> DataFrame:
    """Per distinct version of a read file with one parsed metadata line: delay in ms."""
    analysis = analyze_files(read_files(versions_by_path(log_files)), keep=["modification_time"])
    one_meta = filter_once(
        analysis.select("path", "modification_time", "metadataLines", "batchTimestampMs"),
        (F.col("metadataLines") == 1) & F.col("batchTimestampMs").isNotNull(),
    )
    return one_meta.select(
        "path",
        "modification_time",
        "batchTimestampMs",
        F.try_subtract(modification_ms(), F.col("batchTimestampMs")).alias("delayMs"),
    )


def late_log_files(log_files: DataFrame, threshold_ms: int = 3600000) -> DataFrame:
    """Versions written more than ``threshold_ms`` after their batch time, or before it."""
    kind = F.when(F.col("delayMs") > threshold_ms, F.lit("late")).when(
        F.col("delayMs") < 0, F.lit("early")
    )
    return (
        file_delays(log_files)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
    )


def commits_as_of(log_files: DataFrame, as_of) -> DataFrame:
    """The commit table, with sources, of the tree as it stood at ``as_of``."""
    return commit_table(tree_as_of(log_files, as_of), with_source=True)


def _snapshot_keys(commits: DataFrame) -> DataFrame:
    best = F.max(F.struct("currentOffset", "batchTimestampMs"))
    return commits.groupBy("sourcePath", "topicName", "topicPartition").agg(best.alias("_best"))


def commit_changes_between(log_files: DataFrame, t1, t2) -> DataFrame:
    """Commits added, removed or changed between the trees at ``t1`` and ``t2``."""
    old = _snapshot_keys(commits_as_of(log_files, t1)).withColumnRenamed("_best", "_old")
    new = _snapshot_keys(commits_as_of(log_files, t2)).withColumnRenamed("_best", "_new")
    both = old.join(new, ["sourcePath", "topicName", "topicPartition"], "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("_old") != F.col("_new"), F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "sourcePath", "topicName", "topicPartition", "change",
        F.col("_old.currentOffset").alias("oldOffset"),
        F.col("_new.currentOffset").alias("newOffset"),
        F.col("_old.batchTimestampMs").alias("oldBatchTimestampMs"),
        F.col("_new.batchTimestampMs").alias("newBatchTimestampMs"),
    )


def commit_history(log_files: DataFrame) -> DataFrame:
    """Validity intervals of each file's commits, one per written version (type-2 history).

    A version's interval closes at the next version of the same path, valid
    or not; the latest stays open (``validTo`` null, ``isCurrent`` true).
    """
    versions = read_files(versions_by_path(log_files))
    following = Window.partitionBy("path").orderBy("modification_time")
    intervals = versions.withColumn("_valid_to", F.lead("modification_time").over(following))
    analysis = analyze_files(intervals, keep=["modification_time", "_valid_to"])
    rows = commits_from_analysis(analysis, "drop", keep=["path", "modification_time", "_valid_to"])
    return (
        rows.groupBy("path", "modification_time", "_valid_to", "topicName", "topicPartition")
        .agg(F.max("currentOffset").alias("currentOffset"), F.max("batchTimestampMs").alias("batchTimestampMs"))
        .select(
            F.col("path").alias("sourcePath"),
            "topicName",
            "topicPartition",
            "currentOffset",
            "batchTimestampMs",
            F.col("modification_time").alias("validFrom"),
            F.col("_valid_to").alias("validTo"),
            F.col("_valid_to").isNull().alias("isCurrent"),
        )
    )


PARTITION_KEY = ["jobName", "topicName", "topicPartition"]


def partition_offset_entries(log_files: DataFrame) -> DataFrame:
    """Distinct commit entries (key, path, modification_time, offset, batch time) of valid versions."""
    return distinct_entries(version_commits(log_files))


def distinct_entries(commits: DataFrame) -> DataFrame:
    """The entries of ``partition_offset_entries`` among the ``commits`` of file versions."""
    return commits.select(
        *PARTITION_KEY, "path", "modification_time", "currentOffset", "batchTimestampMs"
    ).distinct()


def latest_partition_offsets(entries: DataFrame) -> DataFrame:
    """Winner per job, topic and partition: latest batch time, then write time, then offset."""
    winner = F.max(F.struct("batchTimestampMs", "modification_time", "currentOffset"))
    return entries.groupBy(*PARTITION_KEY).agg(
        winner.alias("_w"), F.count("*").alias("versions")
    ).select(
        *PARTITION_KEY,
        F.col("_w.currentOffset").alias("currentOffset"),
        F.col("_w.batchTimestampMs").alias("batchTimestampMs"),
        F.col("_w.modification_time").alias("modification_time"),
        "versions",
    )


def quarantine_trend(log_files: DataFrame) -> DataFrame:
    """Invalid file versions per reason and UTC write date, with the jobs they touch.

    Shows when a collector started delivering broken files.  Every distinct
    version of a read file counts once, on the UTC date of its modification
    time (computed from epoch microseconds, whatever the session time zone).
    """
    analysis = analyze_files(read_files(versions_by_path(log_files)), keep=["modification_time"])
    invalid = filter_once(analysis.select("path", "jobName", "modification_time", "reason"), F.col("reason").isNotNull())
    written = F.date_from_unix_date(F.floor(F.unix_micros("modification_time") / 86400000000).cast("int"))
    return invalid.groupBy(written.alias("modifiedDate"), "reason").agg(
        F.count("*").alias("files"), F.countDistinct("jobName").alias("jobs")
    )
