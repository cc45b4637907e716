"""Streams read a table that is stored as a folder of several files like one stored as a single file."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from compare import normalized

from offsetlens.plans import jobs
from offsetlens.sources.tables import LOG_FILES_SCHEMA, TOPIC_OFFSETS_SCHEMA


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> tuple[str, str]:
    """The same made-up tables twice: each in one file, and each as a folder of three files."""
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    files = []
    for i, hour in enumerate([0, 1, 2, 3, 4, 40, 41]):
        written = start + timedelta(hours=hour + 2 * (i % 2))
        ms = int((start + timedelta(hours=hour)).timestamp() * 1000)
        text = f"v1\n{{'batchWatermarkMs': 0, 'batchTimestampMs': {ms}}}\n\"t\": {{\"{i % 3}\" : \"{i * 10}\"}}\n"
        files += [(f"j/a{i % 3}.txt", written, len(text), text)] * (1 + i % 2)
    readings = [(i, start + timedelta(hours=i), "t", i % 2, 0, 100 + i) for i in range(6)]
    one, parts = (tmp_path_factory.mktemp(n) for n in ("one", "parts"))
    for name, rows, schema in (("log_files", files, LOG_FILES_SCHEMA), ("topic_offsets", readings, TOPIC_OFFSETS_SCHEMA)):
        table = spark.createDataFrame(rows, schema)
        table.repartition(3).write.parquet(str(parts / f"{name}.parquet"))
        table.coalesce(1).write.parquet(str(one / "written" / name))
        (part,) = (one / "written" / name).glob("*.parquet")
        os.rename(part, one / f"{name}.parquet")
    return str(one), str(parts)


@pytest.mark.parametrize("name", [
    "incremental_offset_report",
    "silent_jobs",
    "streaming_commit_ingest",
    "streaming_consumer_lag",
    "streaming_dedup_log_files",
    "streaming_hourly_commit_counts",
    "streaming_latest_offsets",
    "streaming_late_file_alerts",
])
def test_tables_in_parts_are_streamed(spark, stored, name):
    one, parts = (normalized(getattr(jobs, name)(spark, folder).collect()) for folder in stored)
    assert one and parts == one
