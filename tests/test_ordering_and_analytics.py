"""Dense numbering, zipping, sketches, sampling, components and sessions against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from offsetlens.operators import analytics, ordinal
from offsetlens.plans import jobs


def test_row_index_equals_rank_for_any_partitioning(spark):
    df = spark.range(0, 5000).select(F.format_string("k%07d", (F.col("id") * 7919) % 5000).alias("key"))
    for partitions in (1, 3, 16):
        rows = ordinal.with_row_index(df, ["key"], partitions=partitions).collect()
        assert sorted(r.rowIndex for r in rows) == list(range(1, 5001))
        assert all(r.rowIndex == int(r.key[1:]) + 1 for r in rows)


def test_row_index_orders_by_utf8_bytes(spark):
    keys = ["b", "a", "Z", "é", "ab", "éz", "\U0001f600"]
    df = spark.createDataFrame([(k,) for k in keys], "key STRING")
    got = [r.key for r in ordinal.with_row_index(df, ["key"]).orderBy("rowIndex").collect()]
    assert got == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_zip_drops_the_longer_tail(spark):
    rows = [(i, f"l{i}") for i in range(5)] + [(i, f"r{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "i INT, name STRING")
    for is_left in (F.col("name").startswith("l"), F.col("name").startswith("r")):
        zipped = ordinal.zip_by_position(df, is_left, ["i"]).collect()
        got = sorted((r.position, *sorted([r.left["name"], r.right["name"]])) for r in zipped)
        assert got == [(1, "l0", "r0"), (2, "l1", "r1"), (3, "l2", "r2")]


def _commits(spark, rows):
    return spark.createDataFrame(
        rows, "jobName STRING, topicName STRING, topicPartition INT, currentOffset BIGINT, "
        "batchWatermarkMs BIGINT, batchTimestampMs BIGINT",
    )


def test_approx_distinct_is_exact_for_small_and_close_for_large(spark):
    rows = [(f"job{j}", "small", 1, 1, 0, 0) for j in range(57)]
    rows += [(f"job{j}", "large", 1, 1, 0, 0) for j in range(20000)]
    got = {r.topicName: r.jobs for r in analytics.approx_distinct_jobs_per_topic(_commits(spark, rows)).collect()}
    assert got["small"] == 57.0
    assert abs(got["large"] - 20000) <= 0.05 * 20000


def test_quantiles_within_rank_error(spark, sf001):
    commits = jobs.commit_table(spark, sf001)
    offsets = defaultdict(list)
    for r in commits.select("topicName", "currentOffset").collect():
        offsets[r.topicName].append(r.currentOffset)
    for r in analytics.approx_offset_quantiles(commits).collect():
        values = sorted(offsets[r.topicName])
        n = len(values)
        assert r.commits == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_sample_is_reproducible_and_sized(spark, sf001):
    tree = jobs.latest_log_tree(spark, sf001)
    n = jobs.source_file_lineage(spark, sf001).count()
    a = {r.path for r in analytics.sample_log_files(tree, 0.05, 1).collect()}
    b = {r.path for r in analytics.sample_log_files(tree.repartition(7), 0.05, 1).collect()}
    assert a == b
    assert abs(len(a) - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)
    c = {r.path for r in analytics.sample_log_files(tree, 0.05, 2).collect()}
    assert c != a


def test_components_match_union_find(spark):
    edges = [("j1", "a"), ("j2", "a"), ("j2", "b"), ("j3", "b"), ("j4", "c"), ("j5", "d"), ("j6", "d"), ("j0", "e")]
    rows = [(j, t, 1, 1, 0, 0) for j, t in edges]
    got = {r.jobName: (r.componentId, r.componentJobs, r.componentTopics)
           for r in analytics.topic_consumer_components(_commits(spark, rows)).collect()}
    assert got["j1"] == got["j2"] == got["j3"] == ("j1", 3, 2)
    assert got["j4"] == ("j4", 1, 1)
    assert got["j5"] == got["j6"] == ("j5", 2, 1)
    assert got["j0"] == ("j0", 1, 1)


def test_sessions_split_at_long_gaps(spark):
    hour = 3600000
    rows = [("j", "t", 1, 1, 0, ts) for ts in (0, hour, 2 * hour, 20 * hour, 20 * hour, 21 * hour, 40 * hour)]
    got = sorted(tuple(r) for r in analytics.job_activity_sessions(_commits(spark, rows)).collect())
    assert got == [("j", 0, 2 * hour, 3, 3), ("j", 20 * hour, 21 * hour, 2, 3), ("j", 40 * hour, 40 * hour, 1, 1)]
