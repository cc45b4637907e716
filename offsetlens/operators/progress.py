"""How jobs move along a topic partition: speed, rewinds, silences and forecasts.

A job's *points* on a topic partition are its batch times with the greatest offset committed
at each.  All reports here look at points in order of batch time, so repeated deliveries and
rewritten files with the same commit change nothing.  Commits are reduced to points before any
window sees them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.operators.broker import broker_lag_at_commit
from offsetlens.storage import materialize

POSITION = ["jobName", "topicName", "topicPartition"]


def offset_points(commits: DataFrame) -> DataFrame:
    """The greatest ``currentOffset`` per job, topic, partition and batch time."""
    return commits.groupBy(*POSITION, "batchTimestampMs").agg(F.max("currentOffset").alias("currentOffset"))


def rewind_episodes(commits: DataFrame) -> DataFrame:
    """Where jobs went back and read records again: one row per episode.

    An episode runs from the first offset below the highest one before it until an
    offset reaches that height again; ``caughtUpMs`` is null while that has not happened.
    """
    in_order = Window.partitionBy(*POSITION).orderBy("batchTimestampMs")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    behind = F.coalesce(F.col("currentOffset") < F.col("high"), F.lit(False))
    return (
        offset_points(commits)
        .withColumn("high", F.max("currentOffset").over(earlier))
        .withColumn("next", F.lead("batchTimestampMs").over(in_order))
        .withColumn("behind", behind)
        # An episode is what lies between two points that are not behind.
        .withColumn("episode", F.sum(F.when(F.col("behind"), 0).otherwise(1)).over(in_order))
        .where("behind")
        .groupBy(*POSITION, "episode")
        .agg(
            F.min("batchTimestampMs").alias("rewoundMs"),
            F.max("high").alias("highOffset"),
            F.min("currentOffset").alias("lowOffset"),
            F.max_by("next", "batchTimestampMs").alias("caughtUpMs"),
        )
        .select(
            *POSITION, "rewoundMs", "highOffset", "lowOffset",
            (F.col("highOffset") - F.col("lowOffset")).alias("rereadRecords"), "caughtUpMs",
        )
    )


def _growth(points: DataFrame, key: list[str], time: str, value: str, per_second: int) -> DataFrame:
    """Per ``key``: the ``rate`` at which ``value`` grew, over the steps in which it did not fall.

    With it come the number of ``points``, the latest ``time`` and the ``value`` there.
    """
    in_order = Window.partitionBy(*key).orderBy(time)
    change, passed = F.col(value) - F.lag(value).over(in_order), F.col(time) - F.lag(time).over(in_order)
    steps = points.select(*key, time, value, change.alias("change"), passed.alias("passed"))
    grown = F.col("change") >= 0
    seconds = F.sum(F.when(grown, F.col("passed"))) / F.lit(float(per_second))
    return steps.groupBy(*key).agg(
        (F.sum(F.when(grown, F.col("change").cast("decimal(38,0)"))).cast("double") / seconds).alias("rate"),
        F.count("*").alias("points"),
        F.max_by(value, time).alias(value),
        F.max(time).alias(time),
    )


def catch_up_forecast(commits: DataFrame, readings: DataFrame) -> DataFrame:
    """When each job reaches the end of each topic partition that it reads.

    The job's speed and the partition's growth are averages over their whole history, without
    the steps that went back.  The lag is that of the job's latest commit, against the
    last broker reading before it and what was written since at the partition's usual rate.
    Only partitions with at least two batch times have a row.
    """
    speeds = _growth(offset_points(commits), POSITION, "batchTimestampMs", "currentOffset", 1000)
    speeds = materialize(speeds.where("points > 1"))  # used twice; the logs are parsed once
    latest = speeds.select(F.lit(None).cast("string").alias("sourcePath"), *POSITION, "batchTimestampMs", "currentOffset")
    partition = ["topic_name", "topic_partition"]
    answered = (
        readings.where("end_offset >= 0")
        .groupBy(*partition, F.unix_micros("measured_at").alias("micros"))
        .agg(F.max_by("end_offset", "reading_id").alias("end_offset"))
    )
    growth = _growth(answered, partition, "micros", "end_offset", 1_000_000).select(
        F.col("topic_name").alias("topicName"), F.col("topic_partition").alias("_partition"), F.col("rate").alias("writeRate")
    )
    since = F.col("batchTimestampMs") / F.lit(1e3) - F.unix_micros("measuredAt") / F.lit(1e6)
    lag, read, write = F.col("lag"), F.col("readRate"), F.col("writeRate")
    status = (
        F.when(lag.isNull(), "unknown").when(lag <= 0, "caught_up").when(read.isNull(), "unknown")
        .when(read > write, "catching_up").otherwise("falling_behind")
    )
    left = F.when(F.col("status") == "catching_up", lag / (read - write)).when(F.col("status") == "caught_up", 0.0)
    return (
        broker_lag_at_commit(latest, readings).drop("lag")
        .join(speeds.select(*POSITION, F.col("rate").alias("readRate")), POSITION)
        .withColumn("_partition", F.col("topicPartition").cast("bigint"))
        .join(growth, ["topicName", "_partition"], "left")
        .withColumn("lag", F.col("endOffset") + write * since - F.col("currentOffset"))
        .withColumn("status", status)
        .select(*POSITION, "batchTimestampMs", "readRate", "writeRate", "lag", "status", left.alias("secondsLeft"))
    )


class RunningMedian:
    """The lower median of all numbers added so far."""

    def __init__(self) -> None:
        self.lower: list[int] = []
        self.upper: list[int] = []

    def __len__(self) -> int:
        return len(self.lower) + len(self.upper)

    def add(self, number: int) -> None:
        moved = -heapq.heappushpop(self.lower, -number)
        heapq.heappush(self.upper, moved)
        if len(self.upper) > len(self.lower):
            heapq.heappush(self.lower, -heapq.heappop(self.upper))

    def value(self) -> int:
        return -self.lower[0]


def _silences(times: int, least_steps: int):
    """Steps longer than ``times`` the usual one, from rows sorted by job and batch time; the last step is open."""
    schema = pa.schema([("jobName", pa.string()), ("silentSinceMs", pa.int64()), ("resumedMs", pa.int64()), ("usualMs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        job, last, median = None, None, RunningMedian()
        for batch in batches:
            found = []
            for name, ms in zip(*(batch.column(c).to_pylist() for c in ("jobName", "batchTimestampMs")), strict=True):
                if name != job:
                    if len(median) >= least_steps:
                        found.append((job, last, None, median.value()))
                    job, median = name, RunningMedian()
                else:
                    if len(median) >= least_steps and ms - last > times * median.value():
                        found.append((job, last, ms, median.value()))
                    median.add(ms - last)
                last = ms
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)
        if len(median) >= least_steps:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (job, last, None, median.value()), strict=True))], schema)

    return run, "jobName string, silentSinceMs long, resumedMs long, usualMs long"


def silent_jobs(batch_times: DataFrame, times: int = 3, least_steps: int = 3) -> DataFrame:
    """Silences of jobs that last more than ``times`` their usual step between batch times.

    ``batch_times`` has ``jobName`` and ``batchTimestampMs``, repeats allowed.  A job's usual step is
    the lower median of its steps up to the silence, of which there must be ``least_steps``.  A silence
    after a job's last batch is still open: it has no ``resumedMs`` and lasts until the latest batch of all jobs.
    """
    by_job = batch_times.select("jobName", "batchTimestampMs").distinct().repartition("jobName")
    silences, columns = _silences(times, least_steps)
    found = by_job.sortWithinPartitions("jobName", "batchTimestampMs").mapInArrow(silences, columns)
    now = by_job.agg(F.max("batchTimestampMs").alias("now"))  # of the same shuffled rows, so the table is read once
    lasted: Column = F.coalesce("resumedMs", "now") - F.col("silentSinceMs")
    return (
        found.join(F.broadcast(now))  # one row
        .withColumn("silentMs", lasted)
        .where(F.col("silentMs") > times * F.col("usualMs"))
        .select("jobName", "silentSinceMs", "resumedMs", "silentMs", "usualMs")
    )
