"""Commits against broker readings, with expected rows written out."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from offsetlens.operators import broker
from offsetlens.plans import jobs

DAY = 86_400_000
READINGS = (
    "reading_id LONG, measured_at TIMESTAMP, topic_name STRING, topic_partition LONG, start_offset LONG, end_offset LONG"
)


def _at(ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def test_each_commit_takes_the_last_reading_before_it(spark):
    readings = [
        (1, _at(1000), "t", 0, 0, 10), (3, _at(2000), "t", 0, 0, 30), (2, _at(2000), "t", 0, 0, 99),
        (4, _at(3000.001), "t", 0, 0, 40), (5, _at(2500), "t", 0, None, None), (6, _at(2500), "t", 0, -1, -1),
        (7, _at(0), "T", 0, 0, 7),
    ]
    times = {999: None, 1000: 10, 1999: 10, 2000: 30, 3000: 30, 3001: 40, 9 * DAY: 40, 2**63 - 1: 40, -(2**63): None}
    rows = [("p", "j", "t", 0, 25, ms) for ms in times] + [("p", "j", "t", 0, 25, 1000), ("q", "j", "u", 0, 1, 5000)]
    commits = spark.createDataFrame(
        rows,
        "sourcePath STRING, jobName STRING, topicName STRING, topicPartition INT, currentOffset LONG, batchTimestampMs LONG",
    )
    got = broker.broker_lag_at_commit(commits, spark.createDataFrame(readings, READINGS)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = times[r["batchTimestampMs"]] if r["topicName"] == "t" else None
        assert (r["endOffset"], r["lag"]) == (want, None if want is None else want - 25), r


def test_restarts_follow_the_latest_usable_reading(spark):
    readings = [
        (1, _at(5000), "t", 0, 50, 90), (2, _at(9000), "t", 0, 95, 90), (3, _at(5000), "t", 1, 0, 90), (4, _at(5000), "t", 2, 3, 90),
        (5, _at(1000), "t", 3, 0, 90),
    ]
    offsets = [("j", "t", p, o, 1000) for p, o in enumerate([20, 60, 100, 100, 5])]
    table = spark.createDataFrame(
        offsets, "jobName STRING, topicName STRING, topicPartition INT, currentOffset LONG, batchTimestampMs LONG"
    )
    got = broker.job_restarts(table, spark.createDataFrame(readings, READINGS))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (0, 20, "expired", 50, 30, 40), (1, 60, "resume", 60, 0, 30), (2, 100, "ahead", 3, None, 87),
        (3, 100, "resume", 100, 0, 0), (4, 5, "unknown", 5, None, None),
    ]
    (document,) = broker.restart_documents(got).toJSON().collect()
    assert json.loads(document) == {"jobName": "j", "topics": {"t": {"0": 50, "1": 60, "2": 3, "3": 100, "4": 5}}}
    assert [tuple(r) for r in broker.jobs_losing_records(got).collect()] == [("j", 1, 30)]


def test_growth_is_spread_over_the_days_between_readings(spark):
    readings = [
        (1, _at(DAY / 2), "t", 0, 0, 100), (2, _at(2 * DAY), "t", 0, 0, 400), (3, _at(2 * DAY), "t", 1, 0, 5),
        (4, _at(2.5 * DAY), "t", 0, 0, 40), (5, _at(2.5 * DAY), "t", 0, 0, 50), (6, _at(2.6 * DAY), "t", 0, 0, None),
    ]
    got = broker.topic_volume_by_day(spark.createDataFrame(readings, READINGS)).collect()
    assert sorted((r["day"], r["topicName"], round(r["records"], 6), r["partitions"]) for r in got) == [
        (date(1970, 1, 1), "t", 100, 1), (date(1970, 1, 2), "t", 200, 1), (date(1970, 1, 3), "t", 50, 1),
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reports_cover_all_commits(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert jobs.broker_lag_at_commit(spark, data).count() == jobs.commit_table(spark, data).count()
    assert jobs.plan_job_restarts(spark, data).count() == jobs.upsert_partition_offsets(spark, data).count()
    assert jobs.topic_volume_by_day(spark, data).where("records < 0").count() == 0
