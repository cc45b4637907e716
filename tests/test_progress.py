"""Rewinds, forecasts and silences of jobs, worker and purge plans, with expected rows written out."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone
from statistics import median_low

import pytest

from offsetlens.operators import broker, planning, progress
from offsetlens.plans import backfill, jobs
from offsetlens.sources.tables import LOG_FILES_SCHEMA

COMMITS = "jobName STRING, topicName STRING, topicPartition INT, currentOffset LONG, batchTimestampMs LONG"
READINGS = (
    "reading_id LONG, measured_at TIMESTAMP, topic_name STRING, topic_partition LONG, start_offset LONG, end_offset LONG"
)


def _at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def _series(spark, **offsets: list[int]):
    """One partition per job, committed at 1000, 2000, ... ms."""
    rows = [(job, "t", 0, o, 1000 * (i + 1)) for job, series in offsets.items() for i, o in enumerate(series)]
    return spark.createDataFrame(rows, COMMITS)


def test_a_rewind_lasts_until_its_height_is_reached_again(spark):
    commits = _series(
        spark, steady=[1, 1, 5], twice=[10, 4, 6, 3, 10, 9, 30], open=[8, 9, 2, 7], back_to_back=[5, 1, 5, 1, 6]
    )
    lower = spark.createDataFrame([("steady", "t", 0, 0, 3000), ("steady", "T", 0, 0, 9000)], COMMITS)
    got = progress.rewind_episodes(commits.union(lower).union(commits)).collect()
    assert sorted((r["jobName"], *tuple(r)[3:]) for r in got) == [
        ("back_to_back", 2000, 5, 1, 4, 3000),
        ("back_to_back", 4000, 5, 1, 4, 5000),
        ("open", 3000, 9, 2, 7, None),
        ("twice", 2000, 10, 3, 7, 5000),
        ("twice", 6000, 10, 9, 1, 7000),
    ]


def test_forecasts_compare_reading_and_writing_speed(spark):
    commits = _series(
        spark, fast=[0, 10, 5, 25], slow=[0, 1, 2, 3], ahead=[0, 900], back=[9, 8], once=[1]
    )
    unread = spark.createDataFrame([("fast", "u", 0, 1, 1000), ("fast", "u", 0, 2, 2000)], COMMITS)
    readings = [
        (1, _at(0), "t", 0, 0, 40), (2, _at(2), "t", 0, 0, 99), (3, _at(2), "t", 0, 0, 50), (5, _at(2.5), "t", 0, None, None),
        (4, _at(3), "t", 0, 0, 45), (6, _at(13), "t", 0, 0, 95), (7, _at(0), "u", 0, 0, 9),
    ]
    got = progress.catch_up_forecast(commits.union(unread), spark.createDataFrame(readings, READINGS)).collect()
    # Written: 10 in 2 s, a fall that does not count, 50 in 10 s; so 5 a second.  At 4 s the end is 45 + 5.
    assert sorted((r["jobName"], r["topicName"], *tuple(r)[3:]) for r in got) == [
        ("ahead", "t", 2000, 900.0, 5.0, 50 - 900.0, "caught_up", 0.0),
        ("back", "t", 2000, None, 5.0, 42.0, "unknown", None),
        ("fast", "t", 4000, 15.0, 5.0, 25.0, "catching_up", 2.5),
        ("fast", "u", 2000, 1.0, None, None, "unknown", None),
        ("slow", "t", 4000, 1.0, 5.0, 47.0, "falling_behind", None),
    ]


def test_silences_are_measured_by_a_jobs_own_steps(spark):
    steps = {"late": [10, 20, 10, 31, 10], "even": [10, 10, 10, 10, 10, 10], "few": [1, 1, 99], "quiet": [5, 7, 5, 5, 30]}
    rows = [(job, 100 + sum(s[:i])) for job, s in steps.items() for i in range(len(s) + 1)]
    got = progress.silent_jobs(spark.createDataFrame([*rows, *rows], "jobName STRING, batchTimestampMs LONG"))
    # The latest batch of all is few's, at 201; late's last one is at 181, even's at 160, quiet's at 152.
    assert sorted(tuple(r) for r in got.collect()) == [
        ("even", 160, None, 41, 10), ("late", 140, 171, 31, 10), ("quiet", 122, 152, 30, 5), ("quiet", 152, None, 49, 5),
    ]
    assert progress.silent_jobs(got.selectExpr("jobName", "usualMs AS batchTimestampMs").limit(0)).count() == 0


def test_running_median():
    random.seed(2)
    median, seen = progress.RunningMedian(), []
    for _ in range(300):
        seen.append(random.randint(0, 40))
        median.add(seen[-1])
        assert median.value() == median_low(seen) and len(median) == len(seen)


@pytest.mark.parametrize("workers", [1, 3, 64])
def test_workers_get_even_shares(spark, workers):
    random.seed(workers)
    backlogs = [None, None, 0, 10**12, *(int(random.paretovariate(0.5)) for _ in range(150))]
    rows = [(f"j{i % 7}", "t", i, 5, b) for i, b in enumerate(backlogs)]
    columns = "jobName STRING, topicName STRING, topicPartition INT, restartOffset LONG, backlog LONG"
    plans = [
        {tuple(r) for r in planning.balanced_worker_plan(spark.createDataFrame(given, columns), workers).collect()}
        for given in (rows, rows[::-1])
    ]
    assert plans[0] == plans[1] and {r[:5] for r in plans[0]} == set(rows)
    counts, sums = [0] * workers, [0] * workers
    for *_, backlog, worker in plans[0]:
        counts[worker - 1] += 1
        sums[worker - 1] += backlog or 0
    assert max(counts) - min(counts) <= 1 and max(sums) - min(sums) <= 10**12


def test_only_records_that_all_jobs_have_read_can_go(spark):
    readings = [(1, _at(5), "t", 0, 50, 90), (2, _at(5), "t", 1, 50, 90), (3, _at(5), "t", 3, 0, 9)]
    offsets = [
        ("b", "t", 0, 70, 1000), ("a", "t", 0, 70, 1000), ("c", "t", 0, 80, 1000), ("a", "t", 1, 95, 9000),
        ("a", "t", 2, 10, 1000), ("a", "T", 0, 60, 1000), ("late", "t", 3, 4, 1000),
    ]
    restarts = broker.restarts_with_reading(spark.createDataFrame(offsets, COMMITS), spark.createDataFrame(readings, READINGS))
    plan = planning.topic_purge_plan(restarts)
    assert sorted(tuple(r) for r in plan.collect()) == [
        ("t", 0, 3, 70, "a", 20), ("t", 1, 1, 90, "a", 40), ("t", 3, 1, 4, "late", 4),
    ]
    (document,) = planning.purge_documents(plan).toJSON().collect()
    assert json.loads(document) == {"topicName": "t", "purgeBefore": {"0": 70, "1": 90, "3": 4}}


def _log(offset: int | str, ms: int = 1000) -> str:
    return f"v1\n{{'batchWatermarkMs': 0, 'batchTimestampMs': {ms}}}\n\"t\": {{\"0\" : \"{offset}\"}}\n"


def test_backfill_renews_only_the_named_jobs(spark, tmp_path, capsys):
    """Made-up logs; an offset of "n/a" is corrupted on purpose."""
    root, report = tmp_path / "logs", str(tmp_path / "report")

    def put(job: str, offset: int | str) -> None:
        (root / job).mkdir(parents=True, exist_ok=True)
        (root / job / "log.txt").write_text(_log(offset))

    def published() -> set[tuple[str, str]]:
        return {(r["jobName"], r["currentOffset"]) for r in backfill.read_published(spark, report).collect()}

    for job, offset in {"a": 1, "b": "n/a", "c": 3, "d": 4}.items():
        put(job, offset)
    assert _publish(spark, root, report) == [("b/log.txt", "commit_parse")]
    assert published() == {("a", "1"), ("c", "3"), ("d", "4")}
    before = {f: os.stat(f).st_mtime_ns for f in (tmp_path / "report").rglob("*.parquet")}

    for job, offset in {"a": 10, "b": 20, "c": "n/a", "e": 50, "d": 40}.items():
        put(job, offset)
    expected = {("a", "1"), ("b", "20"), ("d", "4"), ("e", "50")}
    for _ in range(2):
        assert _publish(spark, root, report, ["b", "c", "e", "unknown"]) == [("c/log.txt", "commit_parse")]
        assert published() == expected
    assert {f: os.stat(f).st_mtime_ns for f in before} == before
    _publish(spark, root, report, ["a"])
    assert published() == expected - {("a", "1")} | {("a", "10")}


def _publish(spark, root, report: str, names: list[str] | None = None) -> list[tuple]:
    files = backfill.read_log_tree(spark, str(root), names)
    chosen = files.selectExpr("split(path, '/')[0] AS jobName") if names is None else spark.createDataFrame(
        [(n,) for n in names], "jobName STRING"
    )
    return [tuple(r) for r in backfill.publish_jobs(files, chosen, report).collect()]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_jobs_run_over_all_tables(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert jobs.rewind_episodes(spark, data).where("rereadRecords <= 0 OR caughtUpMs <= rewoundMs").count() == 0
    assert jobs.catch_up_forecast(spark, data).where("status IS NULL").count() == 0
    assert jobs.silent_jobs(spark, data).where("silentMs <= 3 * usualMs").count() == 0
    assert jobs.balanced_worker_plan(spark, data).count() == jobs.plan_job_restarts(spark, data).count()
    assert jobs.plan_topic_purge(spark, data).where("purgeable < 0").count() == 0
    now = jobs.backfill_job_reports(spark, data, jobs.PUBLISHED_AT, [])
    assert now.count() == jobs.commits_as_of(spark, data, jobs.PUBLISHED_AT).count()
