"""Input that real log trees hold now and then: very wide lines, odd bytes, odd names, long chains."""

from __future__ import annotations

import os

from offsetlens.functions.metadata import parse_metadata
from offsetlens.operators import analytics, parse, summaries, tree
from pyspark.sql import functions as F

FILES = "path STRING, modification_time TIMESTAMP, length BIGINT, content STRING"
METADATA = "{'batchWatermarkMs': 0, 'batchTimestampMs': 1626616200136}"


def test_a_line_with_twenty_thousand_entries_is_parsed(spark):
    entries = ", ".join(f'"{i}" : "{i}"' for i in range(20_000))
    text = f'v1\n{METADATA}\n"a": {{{entries}}}\n'
    files = spark.createDataFrame([("job1/a.txt", None, len(text), text)], FILES)
    assert parse.commit_table(files).count() == 20_000


def test_metadata_is_exactly_one_object(spark):
    lines = [METADATA, METADATA + " junk}", METADATA * 2, f"{METADATA},{METADATA}", METADATA[:-1] + ", 'x': 'a b'}", "{oops", None]
    rows = spark.createDataFrame(list(enumerate(lines)), "i INT, line STRING")
    got = rows.select("i", parse_metadata(F.col("line"))["batchTimestampMs"].alias("ms")).orderBy("i").collect()
    assert [r["ms"] is not None for r in got] == [True, False, False, False, True, False, False]


def test_long_chains_of_jobs_are_one_component(spark):
    rows = [(f"job{i:04}", f"topic{i + k}") for i in range(500) for k in (0, 1)] + [("other", "own")]
    got = analytics.topic_consumer_components(spark.createDataFrame(rows, "jobName STRING, topicName STRING")).collect()
    assert {(r["componentId"], r["componentJobs"]) for r in got} == {("job0000", 500), ("other", 1)}
    assert len(got) == 501


def test_long_lists_of_directories_still_filter_the_scan(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/log_files.parquet")
    chosen = tree.files_in_dirs(files, [f"job{i}" for i in range(500)])
    assert "StringStartsWith(path" in chosen._jdf.queryExecution().executedPlan().toString()


def test_case_folds_by_character(spark):
    pairs = [("ſet", "SET", True), ("οδος", "ΟΔΟΣ", True), ("straße", "STRASSE", False), ("ı", "I", False), ("😀a\n", "😀A\n", True), ("", "", True)]
    rows = spark.createDataFrame(pairs, "a STRING, b STRING, same BOOLEAN")
    folded = rows.select("a", "same", (summaries.fold_case(F.col("a")) == summaries.fold_case(F.col("b"))).alias("got"))
    assert all(r["same"] == r["got"] for r in folded.collect())
