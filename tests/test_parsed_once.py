"""Reports that use their commits twice keep them, instead of parsing the logs again."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from offsetlens.functions.metadata import parse_metadata
from offsetlens.operators import history, parse, progress, summaries
from offsetlens.plans import backfill, jobs
from offsetlens.sources.tables import LOG_FILES_SCHEMA, TOPIC_OFFSETS_SCHEMA

COMMITS = "jobName STRING, topicName STRING, topicPartition INT, currentOffset BIGINT, batchTimestampMs BIGINT"


@pytest.mark.parametrize("report, rows", [
    (summaries.job_topic_churn, 2),
    (summaries.partition_offset_lag, 2),
])
def test_commits_are_not_read_again(spark, tmp_path, report, rows):
    commits = [("j", "t", 1, 5, 0), ("j", "u", 1, 7, 86_400_000)]
    spark.createDataFrame(commits, COMMITS).write.parquet(str(tmp_path / "commits"))
    result = report(spark.read.parquet(str(tmp_path / "commits")))
    assert result.inputFiles() == []
    assert result.count() == rows


def test_the_json_of_a_metadata_line_is_read_once(spark):
    lines = spark.createDataFrame([("{'batchWatermarkMs': 0, 'batchTimestampMs': 5}",), ("{'a': 1} {",), (None,)], "line STRING")
    parsed = lines.select(parse_metadata(F.col("line")).alias("meta"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [tuple(r["meta"]) for r in parsed.collect()] == [(0, 5), (None, None), (None, None)]


def test_a_forecast_keeps_one_row_per_partition(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(progress, "materialize", lambda df: kept.append(df.count()) or df)
    commits = spark.createDataFrame([("j", "t", 1, 5 * i, 1000 * i) for i in range(9)], COMMITS)
    readings = spark.createDataFrame([(1, datetime(1970, 1, 1, tzinfo=timezone.utc), "t", 1, 0, 90)], TOPIC_OFFSETS_SCHEMA)
    (row,) = progress.catch_up_forecast(commits, readings).collect()
    assert kept == [1] and (row["batchTimestampMs"], row["readRate"]) == (8000, 5.0)


def test_a_purge_plan_parses_each_version_once(spark, tmp_path, monkeypatch):
    """Made-up logs; an offset of "n/a" is corrupted on purpose."""
    files = []
    for path, hour, offset in [("a/x.txt", 1, "5"), ("a/x.txt", 2, "n/a"), ("b/x.txt", 1, "n/a"), ("b/x.txt", 2, "7")]:
        text = f"v1\n{{'batchWatermarkMs': 0, 'batchTimestampMs': {hour}}}\n\"t\": {{\"0\" : \"{offset}\"}}\n"
        files.append((path, datetime(2025, 3, 1, hour, tzinfo=timezone.utc), len(text), text))
    spark.createDataFrame(files, LOG_FILES_SCHEMA).write.parquet(str(tmp_path / "log_files.parquet"))
    readings = [(1, datetime(2025, 3, 1, tzinfo=timezone.utc), "t", 0, 1, 90)]
    spark.createDataFrame(readings, TOPIC_OFFSETS_SCHEMA).write.parquet(str(tmp_path / "topic_offsets.parquet"))
    parses, analyze = [], parse.analyze_files
    for module in (history, parse):
        monkeypatch.setattr(module, "analyze_files", lambda *a, **k: parses.append(1) or analyze(*a, **k))
    monkeypatch.setattr(jobs, "run_folder", lambda _, name: str(tmp_path / "out" / name))
    plan = jobs.plan_topic_purge(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in plan] == [("t", 0, 2, 5, "a", 4)]
    invalid = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "out" / "topic-purge" / "invalid-files")).collect()]
    assert invalid == [{"path": "a/x.txt", "reason": "commit_parse"}]
    assert len(parses) == 1


def test_publishing_all_jobs_reads_their_files_once(spark, tmp_path):
    """Made-up logs; an offset of "n/a" is corrupted on purpose."""
    text, report = "v1\n{'batchWatermarkMs': 0, 'batchTimestampMs': 5}\n\"t\": {\"0\" : \"%s\"}\n", str(tmp_path / "report")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def publish(contents: dict[str | None, str | None]) -> tuple[list[tuple], list[tuple]]:
        rows = [(path, datetime(2025, 3, 1, tzinfo=timezone.utc), 9, content) for path, content in contents.items()]
        files = spark.createDataFrame(rows, LOG_FILES_SCHEMA).mapInArrow(counted, LOG_FILES_SCHEMA)
        invalid = backfill.publish_jobs(files, None, report).collect()
        published = backfill.read_published(spark, report).select("jobName", "currentOffset").collect()
        return sorted(map(tuple, invalid)), sorted(map(tuple, published))

    first = {"a/x.txt": text % 1, "a/y.txt": text % 1, "b/x.txt": text % 2, "c/x.txt": text % 3, "top.txt": text % 4, None: text % 5}
    assert publish(first) == ([], [("a", "1"), ("a", "1"), ("b", "2"), ("c", "3")])
    assert read.value == 6
    later = {"a/x.txt": text % "n/a", "b/x.txt": None, "d/x.txt": text % 6}
    assert publish(later) == ([("a/x.txt", "commit_parse"), ("b/x.txt", "metadata_parse")], [("c", "3"), ("d", "6")])
    assert read.value == 9


def test_silences_and_the_latest_batch_time_come_from_one_read(spark, tmp_path):
    steps = [("j", 10 * i) for i in range(5)] + [("k", 500), ("n", None)]
    spark.createDataFrame([*steps, *steps], "jobName STRING, batchTimestampMs BIGINT").write.parquet(str(tmp_path / "times"))
    silences = progress.silent_jobs(spark.read.parquet(str(tmp_path / "times")))
    assert [tuple(r) for r in silences.collect()] == [("j", 40, None, 460, 10)]
    plan = silences._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
