"""Committed offsets against the offsets that the broker reported.

The broker is asked now and then for the oldest and the next offset of each
topic partition.  The reports here relate these readings to what jobs have
committed, and to each other.  Readings without an answer (null or negative
offsets) take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offsetlens.storage import materialize

DAY_MICROS = 86_400_000_000
#: Commits and readings of a partition are matched in slices of 2^26 ms (about 19 hours),
#: so that a partition with very many commits is spread over tasks.
SLICE_BITS = 26


def _whole_ms(time: Column) -> Column:
    """The first whole epoch millisecond that is not before ``time``."""
    micros = F.unix_micros(time)
    rest = F.pmod(-micros, F.lit(1000))
    return ((micros + rest) / 1000).cast("bigint")


def broker_lag_at_commit(commits: DataFrame, readings: DataFrame) -> DataFrame:
    """How far each commit trailed the broker's end offset at its batch time.

    The last reading of the partition not later than the batch time counts; of
    several at one instant, the one with the greatest id.  Without one, the
    last three columns are null.  ``commits`` carries ``sourcePath``.
    """
    commit_columns = ["sourcePath", "jobName", "topicName", "topicPartition", "currentOffset", "batchTimestampMs"]
    reading = F.struct("measured_at", "reading_id", "end_offset")
    answered = readings.where("end_offset >= 0").select(
        F.col("topic_name").alias("topic"),
        F.col("topic_partition").alias("partition"),
        _whole_ms(F.col("measured_at")).alias("ms"),
        reading.alias("reading"),
    )
    # Used twice below, like the readings; those are cheap to read again, but these are parsed from logs.
    committed = materialize(commits.select(
        F.col("topicName").alias("topic"),
        F.col("topicPartition").cast("bigint").alias("partition"),
        F.col("batchTimestampMs").alias("ms"),
        F.struct(*commit_columns).alias("commit"),
    ))
    events = answered.unionByName(committed, allowMissingColumns=True).withColumn("slice", F.shiftright("ms", SLICE_BITS))
    key = ["topic", "partition", "slice"]
    earlier = Window.partitionBy("topic", "partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy(*key).agg(F.max("reading").alias("newest")).select(
        *key, F.last("newest", ignorenulls=True).over(earlier).alias("before")
    )
    so_far = Window.partitionBy(*key).orderBy("ms", F.col("commit").isNotNull(), "reading").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = events.withColumn("within", F.last("reading", ignorenulls=True).over(so_far)).where("commit IS NOT NULL")
    return within.join(before, key, "left").withColumn("fit", F.coalesce("within", "before")).select(
        "commit.*",
        F.col("fit.measured_at").alias("measuredAt"),
        F.col("fit.end_offset").alias("endOffset"),
        (F.col("fit.end_offset") - F.col("commit.currentOffset")).alias("lag"),
    )


RESTART_COLUMNS = [
    "jobName", "topicName", "topicPartition", "committedOffset", "status", "restartOffset", "lostRecords", "backlog",
]


def job_restarts(offsets: DataFrame, readings: DataFrame) -> DataFrame:
    """From which offset each job resumes every topic partition, and what is lost already.

    ``offsets`` holds the latest committed offset per job, topic and partition.
    A job that trails the broker's oldest record has lost what lies between
    (``expired``).  One that is ahead of a later reading has read a topic that
    was made anew since (``ahead``).  Both restart at the oldest record.
    """
    return restarts_with_reading(offsets, readings).select(*RESTART_COLUMNS)


def restarts_with_reading(offsets: DataFrame, readings: DataFrame) -> DataFrame:
    """``job_restarts`` with ``startOffset`` and ``endOffset`` of the reading that applies."""
    latest = (
        readings.where("0 <= start_offset AND start_offset <= end_offset")
        .groupBy(F.col("topic_name").alias("topicName"), F.col("topic_partition").alias("topicPartition"))
        .agg(F.max(F.struct("measured_at", "reading_id", "start_offset", "end_offset")).alias("broker"))
    )
    committed, start, end = F.col("currentOffset"), F.col("broker.start_offset"), F.col("broker.end_offset")
    measured_later = _whole_ms(F.col("broker.measured_at")) > F.col("batchTimestampMs")
    status = (
        F.when(F.col("broker").isNull(), "unknown")
        .when(committed < start, "expired")
        .when((committed > end) & measured_later, "ahead")
        .otherwise("resume")
    )
    restart = F.when(F.col("status").isin("expired", "ahead"), start).otherwise(committed)
    lost = F.when(F.col("status") == "expired", start - committed).when(F.col("status") == "resume", 0)
    return (
        offsets.join(latest, ["topicName", "topicPartition"], "left")
        .withColumn("status", status)
        .select(
            "jobName", "topicName", F.col("topicPartition").cast("int").alias("topicPartition"),
            committed.alias("committedOffset"), "status", restart.alias("restartOffset"),
            lost.cast("bigint").alias("lostRecords"),
            F.when(end.isNotNull(), F.greatest(end - restart, F.lit(0))).cast("bigint").alias("backlog"),
            start.alias("startOffset"), end.alias("endOffset"),
        )
    )


def restart_documents(restarts: DataFrame) -> DataFrame:
    """One document per job: its restart offsets by topic and partition."""
    by_partition = F.map_from_entries(F.collect_list(F.struct(F.col("topicPartition").cast("string"), "restartOffset")))
    topics = restarts.groupBy("jobName", "topicName").agg(by_partition.alias("offsets"))
    return topics.groupBy("jobName").agg(
        F.map_from_entries(F.collect_list(F.struct("topicName", "offsets"))).alias("topics")
    )


def jobs_losing_records(restarts: DataFrame) -> DataFrame:
    """Jobs that restart behind expired records, with the partitions and records lost."""
    return restarts.where("lostRecords > 0").groupBy("jobName").agg(
        F.count("*").alias("partitions"), F.sum(F.col("lostRecords").cast("decimal(38,0)")).alias("lostRecords")
    )


def topic_volume_by_day(readings: DataFrame) -> DataFrame:
    """Records written to each topic per UTC day, estimated from successive readings.

    What a partition's end offset grows between two readings is spread evenly
    over the time between them.  A falling end offset means that the topic was
    made anew and has grown from zero.
    """
    instants = (
        readings.where("end_offset >= 0")
        .groupBy("topic_name", "topic_partition", F.unix_micros("measured_at").alias("until"))
        .agg(F.max(F.struct("reading_id", "end_offset")).alias("reading"))
        .select("topic_name", "topic_partition", "until", "reading.end_offset")
    )
    order = Window.partitionBy("topic_name", "topic_partition").orderBy("until")
    end, last = F.col("end_offset"), F.col("last")
    day_of = lambda micros: F.floor((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int")
    intervals = (
        instants.withColumn("since", F.lag("until").over(order))
        .withColumn("last", F.lag("end_offset").over(order))
        .where("since IS NOT NULL")
        .withColumn("growth", F.when(end < last, end).otherwise(end - last))
        .withColumn("day", F.explode(F.sequence(day_of(F.col("since")), day_of(F.col("until") - 1))))
    )
    midnight = F.col("day").cast("bigint") * DAY_MICROS
    spent = F.least("until", midnight + DAY_MICROS) - F.greatest("since", midnight)
    share = F.col("growth") * (spent / (F.col("until") - F.col("since")))
    return (
        intervals.groupBy("day", "topic_name", "topic_partition").agg(F.sum(share).alias("records"))
        .groupBy(F.date_from_unix_date("day").alias("day"), F.col("topic_name").alias("topicName"))
        .agg(F.sum("records").alias("records"), F.count("*").alias("partitions"))
    )
