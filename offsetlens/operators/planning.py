"""Plans made from job restarts: work for a fixed number of workers, and records that can go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.operators.ordinal import with_row_index


def balanced_worker_plan(restarts: DataFrame, workers: int = 64) -> DataFrame:
    """Each row of ``restarts`` with the ``worker`` (from 1) that reads it.

    Rows are ranked by backlog and dealt out like cards, every other round in reverse.  So workers get
    equally many rows, or one fewer, and their backlogs differ by no more than the largest
    single one: what one worker gets more in a round lies between that round's backlogs, and rounds
    do not overlap.  Ranking needs no single task, so any number of rows can be dealt.
    """
    ranked = with_row_index(
        restarts.select(
            "jobName", "topicName", "topicPartition", "restartOffset", "backlog",
            (-F.coalesce("backlog", F.lit(0))).alias("_smallness"),
        ),
        ["_smallness", "jobName", "topicName", "topicPartition"],
        "_rank",
    )
    place = F.pmod(F.col("_rank") - 1, F.lit(workers))
    backwards = F.pmod(F.floor((F.col("_rank") - 1) / workers), F.lit(2)) == 1
    worker = F.when(backwards, workers - place).otherwise(place + 1).cast("int")
    return ranked.select("jobName", "topicName", "topicPartition", "restartOffset", "backlog", worker.alias("worker"))


def topic_purge_plan(restarts: DataFrame) -> DataFrame:
    """Up to which offset the records of each topic partition can be deleted.

    ``restarts`` carries the broker's ``startOffset`` and ``endOffset``.  No job that has committed to a
    partition needs a record below ``purgeBefore``; ``holdingJob`` needs the one at it first.
    Partitions that no reading covers are left out, so nothing of them is deleted.
    """
    known = restarts.where("status != 'unknown'")
    first_needed = F.min(F.struct("restartOffset", "jobName"))
    return (
        known.groupBy("topicName", "topicPartition")
        .agg(
            F.count("*").alias("jobs"), first_needed.alias("first"),
            F.max("startOffset").alias("start"), F.max("endOffset").alias("end"),
        )
        .withColumn("purgeBefore", F.least("first.restartOffset", "end"))
        .select(
            "topicName", "topicPartition", "jobs", "purgeBefore", F.col("first.jobName").alias("holdingJob"),
            (F.col("purgeBefore") - F.col("start")).alias("purgeable"),
        )
    )


def purge_documents(plan: DataFrame) -> DataFrame:
    """One document per topic: up to which offset each partition can be deleted."""
    entry = F.struct(F.col("topicPartition").cast("string"), "purgeBefore")
    return plan.groupBy("topicName").agg(F.map_from_entries(F.collect_list(entry)).alias("purgeBefore"))
