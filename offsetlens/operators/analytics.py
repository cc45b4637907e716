"""Approximate counts, quantiles, sampling, job coupling and activity sessions.

Sketches (HyperLogLog, quantile summaries) are mergeable aggregation buffers,
so they are built per task and merged after the shuffle: a topic with a third
of all rows costs no more than any other.  The sample is a hash of the seed
and the path, so it does not depend on partitioning.  Connected components
link all jobs that share a topic, directly or through others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.operators.components import connected_components
from offsetlens.operators.tree import read_files
from offsetlens.storage import checkpoint_root, materialize

# HyperLogLog register count 2^14: about 0.8% relative standard error.  Below
# a few hundred distinct values the sketch stays in its exact list/set modes.
HLL_LG_K = 14
# Quantile summaries keep a rank error of 1/accuracy of the row count.
QUANTILE_ACCURACY = 10000


def approx_distinct_jobs_per_topic(commits: DataFrame) -> DataFrame:
    """Estimated distinct jobs per topic (HyperLogLog sketch) and exact commit rows."""
    return commits.groupBy("topicName").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("jobName", HLL_LG_K))).cast("double").alias("jobs"),
        F.count("*").alias("commits"),
    )


def approx_offset_quantiles(commits: DataFrame) -> DataFrame:
    """Median and 99th percentile of offsets per topic, within a 1/10000 rank error."""
    q = F.percentile_approx("currentOffset", [0.5, 0.99], QUANTILE_ACCURACY)
    return commits.groupBy("topicName").agg(F.count("*").alias("commits"), q.alias("_q")).select(
        "topicName", "commits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def sample_log_files(tree: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each read file kept independently with probability ``fraction``, reproducibly.

    The draw is the top 53 bits of a 64-bit hash of (seed, path) as a number
    in [0, 1); the same seed and path always give the same decision.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), F.col("path")), 11) / F.lit(
        float(1 << 53)
    )
    return read_files(tree).where(u < fraction).select("path", "modification_time", "content")


def topic_consumer_components(commits: DataFrame) -> DataFrame:
    """Connected components of the job-topic graph, labelled by their smallest job name."""
    spark = commits.sparkSession
    checkpoint_root(spark)
    edges = materialize(commits.select("jobName", "topicName").distinct())
    # Jobs are linked to the smallest job of each topic, which connects them as the topic does.
    first = edges.groupBy("topicName").agg(F.min("jobName").alias("first"))
    linked = connected_components(edges.join(first, "topicName"), "jobName", "first")
    jobs = edges.select(F.col("jobName")).distinct()
    labels = materialize(
        jobs.join(linked, jobs["jobName"] == linked["node"], "left")
        .select("jobName", F.coalesce("component", "jobName").alias("label"))
    )
    per_component = (
        edges.join(labels, "jobName")
        .groupBy("label")
        .agg(
            F.countDistinct("jobName").alias("componentJobs"),
            F.countDistinct("topicName").alias("componentTopics"),
        )
    )
    return labels.join(per_component, "label").select(
        "jobName", F.col("label").alias("componentId"), "componentJobs", "componentTopics"
    )


def job_activity_sessions(commits: DataFrame, gap_ms: int = 21600000) -> DataFrame:
    """Activity sessions per job: runs of batch times with steps of at most ``gap_ms``.

    Rows are first reduced to distinct (job, batch time) with their commit
    counts, so the window only sees one row per batch time.
    """
    times = commits.groupBy("jobName", "batchTimestampMs").agg(F.count("*").alias("_commits"))
    ordered = Window.partitionBy("jobName").orderBy("batchTimestampMs")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.col("batchTimestampMs") - F.lag("batchTimestampMs").over(ordered)
    starts = times.withColumn("_start", F.when(step.isNull() | (step > gap_ms), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_start").over(running))
    return numbered.groupBy("jobName", "_session").agg(
        F.min("batchTimestampMs").alias("sessionStartMs"),
        F.max("batchTimestampMs").alias("sessionEndMs"),
        F.count("*").alias("batches"),
        F.sum("_commits").alias("commits"),
    ).drop("_session")
