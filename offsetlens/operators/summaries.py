"""Audits and summaries over typed commits and the log tree.

Every summary is a grouped aggregation that Spark plans with map-side partial
aggregation, so a hot key (one topic holding a large share of all commits)
is combined inside each task before the shuffle.  Distinct counts become a
two-level aggregation on (group, value).  Scalars such as "the greatest batch
time" are one-row aggregates joined back by broadcast, a size known to be one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.functions.times import epoch_ms_to_timestamp
from offsetlens.functions.paths import dir_part
from offsetlens.functions.times import utc_date
from offsetlens.operators.ranges import explode_range
from offsetlens.operators.tree import read_files
from offsetlens.storage import materialize


def job_last_commit(commits: DataFrame) -> DataFrame:
    """Per job: latest batch time and distinct topics, partitions, files; commit rows.

    ``commits`` carries ``sourcePath`` (commit table with sources).
    """
    return commits.groupBy("jobName").agg(
        F.max("batchTimestampMs").alias("lastBatchTimestampMs"),
        F.countDistinct("topicName").alias("topics"),
        F.countDistinct("topicName", "topicPartition").alias("partitions"),
        F.countDistinct("sourcePath").alias("files"),
        F.count("*").alias("commits"),
    )


def stale_jobs(
    commits: DataFrame, as_of_ms: int | None = None, threshold_ms: int = 604800000
) -> DataFrame:
    """Jobs whose latest commit lies more than ``threshold_ms`` before ``as_of_ms``.

    ``as_of_ms`` defaults to the greatest batch time among all commits.
    """
    last = commits.groupBy("jobName").agg(F.max("batchTimestampMs").alias("lastBatchTimestampMs"))
    if as_of_ms is None:
        newest = commits.agg(F.max("batchTimestampMs").alias("_as_of"))
        last = last.crossJoin(F.broadcast(newest))
    else:
        last = last.withColumn("_as_of", F.lit(as_of_ms).cast("bigint"))
    lag = F.col("_as_of") - F.col("lastBatchTimestampMs")
    return last.where(lag > threshold_ms).select(
        "jobName", "lastBatchTimestampMs", lag.alias("lagMs")
    )


def job_topic_summary(commits: DataFrame) -> DataFrame:
    """Per job and topic: partition count and range, offset range and sum, batch time range."""
    return commits.groupBy("jobName", "topicName").agg(
        F.countDistinct("topicPartition").alias("partitions"),
        F.min("topicPartition").alias("minPartition"),
        F.max("topicPartition").alias("maxPartition"),
        F.min("currentOffset").alias("minOffset"),
        F.max("currentOffset").alias("maxOffset"),
        F.sum(F.col("currentOffset").cast("decimal(38,0)")).cast("decimal(38,0)").alias("sumOffset"),
        F.min("batchTimestampMs").alias("minBatchTimestampMs"),
        F.max("batchTimestampMs").alias("maxBatchTimestampMs"),
    )


def topic_partition_coverage(commits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per topic: jobs, partitions, files and rows, and whether ``catalog`` names it.

    ``commits`` carries ``sourcePath``; ``catalog`` has a ``topicName`` column.
    """
    per_topic = commits.groupBy("topicName").agg(
        F.countDistinct("jobName").alias("jobs"),
        F.countDistinct("topicPartition").alias("partitions"),
        F.max("topicPartition").alias("maxPartition"),
        F.countDistinct("sourcePath").alias("files"),
        F.count("*").alias("commits"),
    )
    known = catalog.select("topicName").distinct().withColumn("_known", F.lit(True))
    return per_topic.join(known, "topicName", "left").select(
        "topicName", "jobs", "partitions", "maxPartition", "files", "commits",
        F.coalesce(F.col("_known"), F.lit(False)).alias("inCatalog"),
    )


def partition_gaps(commits: DataFrame) -> DataFrame:
    """Partition numbers missing strictly inside each job and topic's partition range.

    Consecutive distinct partitions with a step above one bound a gap; gaps
    are expanded by :func:`explode_range`, so one huge gap is spread over tasks.
    """
    present = commits.select("jobName", "topicName", "topicPartition").distinct()
    ordered = Window.partitionBy("jobName", "topicName").orderBy("topicPartition")
    steps = present.withColumn("_next", F.lead("topicPartition").over(ordered)).where(
        F.col("_next") - F.col("topicPartition") > 1
    )
    gaps = explode_range(
        steps.select("jobName", "topicName", "topicPartition", "_next"),
        F.col("topicPartition") + 1,
        F.col("_next") - 1,
        "_missing",
    )
    return gaps.select(
        "jobName", "topicName", F.col("_missing").cast("int").alias("missingPartition")
    )


def batch_time_disagreement(commits: DataFrame) -> DataFrame:
    """Job-topic groups with more than one batch time: one row per group and time."""
    per_time = commits.groupBy("jobName", "topicName", "batchTimestampMs").agg(
        F.countDistinct("topicPartition").alias("partitions")
    )
    group = Window.partitionBy("jobName", "topicName")
    return (
        per_time.withColumn("groupTimes", F.count("*").over(group))
        .where(F.col("groupTimes") > 1)
        .select("jobName", "topicName", "batchTimestampMs", "partitions", "groupTimes")
    )


def fold_case(text: Column) -> Column:
    """``text`` without case differences, by Unicode simple case folding: its length stays.

    The dotless i is a letter of its own there, although its capital is I.
    """

    def one(char: Column, other: Column) -> Column:
        return F.when((F.length(other) == 1) & (char != "\u0131"), other).otherwise(char)

    characters = F.regexp_extract_all(text, F.lit("(?s)(.)"), F.lit(1))
    upper = F.transform(characters, lambda c: one(c, F.upper(c)))
    return F.array_join(F.transform(upper, lambda c: one(c, F.lower(c))), "")


def unknown_topics(commits: DataFrame, listed: DataFrame) -> DataFrame:
    """Commit topics that no list names exactly, and whether one matches ignoring case."""
    names = listed.select("topicName").distinct()
    per_topic = commits.groupBy("topicName").agg(
        F.countDistinct("jobName").alias("jobs"), F.count("*").alias("commits")
    )
    unknown = per_topic.join(names, "topicName", "left_anti")
    folded = names.select(fold_case(F.col("topicName")).alias("_folded")).distinct().withColumn(
        "_case_match", F.lit(True)
    )
    return unknown.join(folded, fold_case(unknown["topicName"]) == folded["_folded"], "left").select(
        "topicName", "jobs", "commits",
        F.coalesce(F.col("_case_match"), F.lit(False)).alias("caseMatch"),
    )


def empty_job_dirs(job_dirs: DataFrame, tree: DataFrame) -> DataFrame:
    """Directories under the root holding no ``name.txt`` file directly inside them."""
    held = read_files(tree.select("path")).select(dir_part(F.col("path")).alias("dir_name")).distinct()
    return job_dirs.join(held, "dir_name", "left_anti").select("dir_name", "created_at")


def top_topics_by_files(commits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` topics with the most commit rows; ties broken by name (UTF-8 bytes)."""
    counts = commits.groupBy("topicName").agg(F.count("*").alias("commits"))
    total = commits.agg(F.count("*").alias("_total"))
    top = counts.orderBy(F.col("commits").desc(), F.col("topicName").asc()).limit(k)
    rank = Window.orderBy(F.col("commits").desc(), F.col("topicName").asc())
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "topicName",
        "commits",
        (F.col("commits") / F.col("_total")).cast("double").alias("share"),
    )


def daily_topic_commits(commits: DataFrame) -> DataFrame:
    """Commits, active jobs and the highest offset per UTC batch date and topic."""
    return (
        commits.withColumn("batchDate", utc_date(F.col("batchTimestampMs")))
        .groupBy("batchDate", "topicName")
        .agg(
            F.count("*").alias("commits"),
            F.countDistinct("jobName").alias("jobs"),
            F.max("currentOffset").alias("maxOffset"),
        )
    )


def job_topic_matrix(commits: DataFrame) -> DataFrame:
    """One row per job: a map from each topic it commits to onto its row count, and the total.

    The map holds one entry per distinct topic of a job, so its size is
    bounded by the topic count, not by the number of commit rows.
    """
    per_pair = commits.groupBy("jobName", "topicName").agg(F.count("*").alias("_n"))
    return per_pair.groupBy("jobName").agg(
        F.map_from_entries(F.collect_list(F.struct("topicName", "_n"))).alias("topicCounts"),
        F.sum("_n").alias("total"),
    )


def small_file_profile(tree: DataFrame) -> DataFrame:
    """Per job directory: file count, total, smallest, largest and mean size, empty files."""
    return (
        read_files(tree.select("path", "length"))
        .groupBy(dir_part(F.col("path")).alias("jobName"))
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("totalBytes"),
            F.min("length").alias("minBytes"),
            F.max("length").alias("maxBytes"),
            F.sum(F.when(F.col("length") == 0, 1).otherwise(0)).cast("bigint").alias("emptyFiles"),
        )
        .select(
            "jobName", "files", "totalBytes", "minBytes", "maxBytes",
            (F.col("totalBytes") / F.col("files")).cast("double").alias("avgBytes"),
            "emptyFiles",
        )
    )


def parse_error_summary(invalid: DataFrame, tree: DataFrame) -> DataFrame:
    """Invalid files per reason, the jobs they touch, and their share of all read files."""
    total = read_files(tree.select("path")).agg(F.count("*").alias("_read"))
    return (
        invalid.groupBy("reason")
        .agg(F.count("*").alias("files"), F.countDistinct(dir_part(F.col("path"))).alias("jobs"))
        .crossJoin(F.broadcast(total))
        .select("reason", "files", "jobs", (F.col("files") / F.col("_read")).cast("double").alias("share"))
    )


def partition_offset_lag(commits: DataFrame) -> DataFrame:
    """How far each job trails the highest offset any job committed for the same topic partition.

    One row per (job, topic, partition): the job's highest offset and the
    batch time of its latest commit there, the partition's highest offset over
    all jobs (``frontierOffset``) and the difference (``lagOffsets``, 0 for the
    leader).  The frontier is an aggregate joined back on (topic, partition),
    which adaptive execution splits when one partition key is very common.
    """
    per_job = commits.groupBy("jobName", "topicName", "topicPartition").agg(
        F.max("currentOffset").alias("currentOffset"),
        F.max("batchTimestampMs").alias("batchTimestampMs"),
    )
    per_job = materialize(per_job)  # used twice; the logs are parsed once
    frontier = per_job.groupBy("topicName", "topicPartition").agg(F.max("currentOffset").alias("frontierOffset"))
    return per_job.join(frontier, ["topicName", "topicPartition"]).select(
        "jobName", "topicName", "topicPartition", "currentOffset", "batchTimestampMs", "frontierOffset",
        (F.col("frontierOffset") - F.col("currentOffset")).alias("lagOffsets"),
    )


def consumer_lag_by_batch_hour(commits: DataFrame) -> DataFrame:
    """Per UTC batch hour, how far each job trails the highest offset of the same topic partition.

    ``commits`` holds those of all file versions.  They are reduced to one row per job,
    partition and hour before the comparison.
    """
    hour = F.col("batchTimestampMs") - F.pmod("batchTimestampMs", F.lit(3600000))
    keys = ["batchHour", "topicName", "topicPartition"]
    per_job = commits.withColumn("batchHour", epoch_ms_to_timestamp(hour)).groupBy(*keys, "jobName").agg(
        F.max("currentOffset").alias("currentOffset")
    )
    together = Window.partitionBy(*keys)
    return per_job.withColumn("maxOffset", F.max("currentOffset").over(together)).select(
        "batchHour", "jobName", "topicName", "topicPartition", "currentOffset", "maxOffset",
        (F.col("maxOffset") - F.col("currentOffset")).alias("lag"),
        F.count("*").over(together).alias("jobs"),
    )


def job_topic_churn(commits: DataFrame) -> DataFrame:
    """Topics that a job started or stopped committing to from one of its batch dates to the next.

    ``commits`` holds those of all file versions.
    """
    day = F.to_date(epoch_ms_to_timestamp(F.col("batchTimestampMs")))
    # Used twice below; without this the logs would be parsed for each use.
    topics = materialize(commits.select("jobName", "topicName", day.alias("date")).distinct())
    in_order = Window.partitionBy("jobName").orderBy("date")
    dates = topics.select("jobName", "date").distinct().select(
        "jobName", "date", F.lag("date").over(in_order).alias("before"), F.lead("date").over(in_order).alias("after")
    )
    of_topic = Window.partitionBy("jobName", "topicName").orderBy("date")
    seen = topics.join(dates, ["jobName", "date"]).select(
        "*", F.lag("date").over(of_topic).alias("had"), F.lead("date").over(of_topic).alias("has")
    )
    started = seen.where("before IS NOT NULL AND NOT (had <=> before)").select(
        "jobName", F.col("before").alias("fromDate"), F.col("date").alias("toDate"), "topicName", F.lit("started").alias("change")
    )
    stopped = seen.where("after IS NOT NULL AND NOT (has <=> after)").select(
        "jobName", F.col("date").alias("fromDate"), F.col("after").alias("toDate"), "topicName", F.lit("stopped").alias("change")
    )
    return started.unionByName(stopped)
