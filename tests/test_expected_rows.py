"""Audit and history reports over one small log tree, with every expected row written out.

The logs are made up; some are broken, copied or rewritten on purpose.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from offsetlens.plans import jobs

HOUR = 3_600_000
START = datetime(2025, 3, 1, tzinfo=timezone.utc)
T0 = int(START.timestamp() * 1000)


def _at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _log(topic: str, hours: float, **offsets: int | str) -> str:
    entries = ", ".join(f'"{p[1:]}" : "{o}"' for p, o in offsets.items())
    return f"v1\n{{'batchWatermarkMs': 0, 'batchTimestampMs': {T0 + int(hours * HOUR)}}}\n\"{topic}\": {{{entries}}}\n"


#: path, hours from the start to the write, content.
FILES = [
    ("job1/loga0.txt", 1, _log("a", 1, p0=10)),
    ("job1/loga0.txt", 30, _log("a", 30, p0=7)),
    ("job1/loga3.txt", 30, _log("a", 30, p3=5, p4=6)),
    ("job1/logb0.txt", 2, _log("b", 1, p0=100)),
    ("job1/logb0.txt", 2, _log("b", 1, p0=100)),
    ("job2/loga0.txt", 3, _log("a", 2, p0=20)),
    ("job2/loga1.txt", 3, _log("a", 3, p1=1)),
    ("job2/logA0.txt", 3, _log("A", 3, p0=1)),
    ("job2/bad.txt", 4, _log("a", 4, p9="n/a")),
    ("job2/bad2.txt", 4, "v1\n{oops\n"),
    ("job3/logc0.txt", 5, _log("c", 5.5, p0=1)),
    ("job3/logc0.txt", 40, "v2\n"),
    ("old/logb7.txt", 0.5, _log("b", -200, p7=3)),
    ("notes.txt", 5, "not a log"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("small-tree"))

    def write(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    files = [(p, _at(h), len(c.encode()), c) for p, h, c in FILES]
    write("log_files", files, "path STRING, modification_time TIMESTAMP, length LONG, content STRING")
    write("job_dirs", [(d, _at(0)) for d in ("job1", "job2", "job3", "job4", "archive")], "dir_name STRING, created_at TIMESTAMP")
    write("topic_lists", [("topics", "a\nd b", _at(0))], "list_name STRING, content STRING, updated_at TIMESTAMP")
    return folder


def _ms(hours: float) -> int:
    return T0 + int(hours * HOUR)


def _sizes(job: str) -> tuple:
    """Files, all bytes, fewest and most bytes, their mean and empty files of a job's latest versions."""
    sizes = [len(c) for c in {p: c for p, _, c in FILES if p.startswith(job)}.values()]
    return len(sizes), sum(sizes), min(sizes), max(sizes), sum(sizes) / len(sizes), 0


FIRST, SECOND, OLD = date(2025, 3, 1), date(2025, 3, 2), date(2025, 2, 20)

#: At the moments that the two snapshot reports choose, 20 and 36 hours from the start, job3's file is still whole.
EXPECTED = {
    "job_last_commit": {
        ("job1", _ms(30), 2, 4, 3, 4), ("job2", _ms(3), 2, 3, 3, 3), ("old", _ms(-200), 1, 1, 1, 1),
    },
    "stale_jobs": {("old", _ms(-200), 230 * HOUR)},
    "job_topic_summary": {
        ("job1", "a", 3, 0, 4, 5, 7, 18, _ms(30), _ms(30)), ("job1", "b", 1, 0, 0, 100, 100, 100, _ms(1), _ms(1)),
        ("job2", "A", 1, 0, 0, 1, 1, 1, _ms(3), _ms(3)), ("job2", "a", 2, 0, 1, 1, 20, 21, _ms(2), _ms(3)),
        ("old", "b", 1, 7, 7, 3, 3, 3, _ms(-200), _ms(-200)),
    },
    "topic_partition_coverage": {("A", 1, 1, 0, 1, 1, False), ("a", 2, 4, 4, 4, 5, True), ("b", 2, 2, 7, 2, 2, True)},
    "partition_gaps": {("job1", "a", 1), ("job1", "a", 2)},
    "batch_time_disagreement": {("job2", "a", _ms(2), 1, 2), ("job2", "a", _ms(3), 1, 2)},
    "unknown_topics": {("A", 1, 1, True)},
    "empty_job_dirs": {("job4", _at(0)), ("archive", _at(0))},
    "top_topics_by_files": {(1, "a", 5, 5 / 8), (2, "b", 2, 2 / 8), (3, "A", 1, 1 / 8)},
    "daily_topic_commits": {
        (OLD, "b", 1, 1, 3), (FIRST, "A", 1, 1, 1), (FIRST, "a", 2, 1, 20), (FIRST, "b", 1, 1, 100), (SECOND, "a", 3, 1, 7),
    },
    "job_topic_matrix": {("job1", (("a", 3), ("b", 1)), 4), ("job2", (("A", 1), ("a", 2)), 3), ("old", (("b", 1),), 1)},
    "partition_offset_lag": {
        ("job1", "a", 0, 7, _ms(30), 20, 13), ("job1", "a", 3, 5, _ms(30), 5, 0), ("job1", "a", 4, 6, _ms(30), 6, 0),
        ("job1", "b", 0, 100, _ms(1), 100, 0), ("job2", "A", 0, 1, _ms(3), 1, 0), ("job2", "a", 0, 20, _ms(2), 20, 0),
        ("job2", "a", 1, 1, _ms(3), 1, 0), ("old", "b", 7, 3, _ms(-200), 3, 0),
    },
    "small_file_profile": {(job, *_sizes(job)) for job in ("job1", "job2", "job3", "old")},
    "parse_error_summary": {("commit_parse", 1, 1, 1 / 10), ("metadata_parse", 1, 1, 1 / 10)},
    "quarantine_trend": {(FIRST, "commit_parse", 1, 1), (FIRST, "metadata_parse", 1, 1)},
    "duplicate_log_files": {("job1/logb0.txt", _at(2), 2)},
    "rewritten_log_files": {
        ("job1/loga0.txt", 2, _at(1), _at(30), True), ("job3/logc0.txt", 2, _at(5), _at(40), True),
    },
    "late_log_files": {
        ("old/logb7.txt", _at(0.5), _ms(-200), int(200.5 * HOUR), "late"),
        ("job3/logc0.txt", _at(5), _ms(5.5), -HOUR // 2, "early"),
    },
    "offset_regressions": {("job1/loga0.txt", "a", 0, _at(1), _at(30), 10, 7)},
    "offset_progress_rate": {("job1", "a", 0, _ms(1), _ms(30), -3, -3 / (29 * 3600))},
    "commits_as_of": {
        ("job1/loga0.txt", "job1", "a", 0, 10, 0, _ms(1)), ("job1/logb0.txt", "job1", "b", 0, 100, 0, _ms(1)),
        ("job2/loga0.txt", "job2", "a", 0, 20, 0, _ms(2)), ("job2/loga1.txt", "job2", "a", 1, 1, 0, _ms(3)),
        ("job2/logA0.txt", "job2", "A", 0, 1, 0, _ms(3)), ("job3/logc0.txt", "job3", "c", 0, 1, 0, _ms(5.5)),
        ("old/logb7.txt", "old", "b", 7, 3, 0, _ms(-200)),
    },
    "commit_changes_between": {
        ("job1/loga0.txt", "a", 0, "changed", 10, 7, _ms(1), _ms(30)),
        ("job1/loga3.txt", "a", 3, "added", None, 5, None, _ms(30)),
        ("job1/loga3.txt", "a", 4, "added", None, 6, None, _ms(30)),
    },
    "commit_history_scd2": {
        ("job1/loga0.txt", "a", 0, 10, _ms(1), _at(1), _at(30), False),
        ("job1/loga0.txt", "a", 0, 7, _ms(30), _at(30), None, True),
        ("job1/loga3.txt", "a", 3, 5, _ms(30), _at(30), None, True),
        ("job1/loga3.txt", "a", 4, 6, _ms(30), _at(30), None, True),
        ("job1/logb0.txt", "b", 0, 100, _ms(1), _at(2), None, True),
        ("job2/loga0.txt", "a", 0, 20, _ms(2), _at(3), None, True),
        ("job2/loga1.txt", "a", 1, 1, _ms(3), _at(3), None, True),
        ("job2/logA0.txt", "A", 0, 1, _ms(3), _at(3), None, True),
        ("job3/logc0.txt", "c", 0, 1, _ms(5.5), _at(5), _at(40), False),
        ("old/logb7.txt", "b", 7, 3, _ms(-200), _at(0.5), None, True),
    },
}


def _plain(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return tuple(sorted(value.items())) if isinstance(value, dict) else value


@pytest.mark.parametrize("name", EXPECTED)
def test_report_has_exactly_the_expected_rows(spark, tables, name):
    got = [tuple(map(_plain, r)) for r in getattr(jobs, name)(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == EXPECTED[name]
