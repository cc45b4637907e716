"""Parsing log files: lines, validity, commits and the offset report.

Each file is parsed inside the task that read it, as one row: its text is split
into an array of lines, metadata and commit lines are picked out with array
filters, and the commit lines are parsed by regular expressions.  Validity is
decided per file before any row is produced, so a broken file never leaks a
partial result.  No shuffle, no Python: the whole parse is one codegen stage.

A file is *invalid* for the first reason that applies:

``metadata_count``  not exactly one metadata line (a file with neither
                    metadata nor commit lines is not invalid: it has no rows)
``metadata_parse``  the metadata line is not an object with integer
                    ``batchWatermarkMs`` and ``batchTimestampMs`` within years 1-9999
``no_commit``       no commit line
``commit_parse``    some commit line is not a quoted topic with a non-empty map
                    of quoted partitions (INT) to quoted offsets (BIGINT)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offsetlens.functions.commits import (
    commit_line_is_valid,
    decimal_bigint,
    decimal_int,
    valid_line_entries,
    valid_line_topic,
)
from offsetlens.functions.lines import is_commit, is_metadata, split_lines
from offsetlens.functions.metadata import metadata_is_valid, parse_metadata
from offsetlens.functions.paths import job_name
from offsetlens.functions.times import format_epoch_ms
from offsetlens.operators.tree import latest_log_tree, read_files

COMMIT_COLUMNS = [
    "jobName",
    "topicName",
    "topicPartition",
    "currentOffset",
    "batchWatermarkMs",
    "batchTimestampMs",
]
REPORT_COLUMNS = ["datetimeUtc", "topicName", "topicPartition", "currentOffset"]


def log_lines(files: DataFrame) -> DataFrame:
    """One row per line of every read file: sourcePath, lineNo (from 1), value."""
    return read_files(files).select(
        F.col("path").alias("sourcePath"),
        F.posexplode(split_lines(F.col("content"))).alias("_pos", "value"),
    ).select("sourcePath", (F.col("_pos") + 1).cast("int").alias("lineNo"), "value")


def analyze_files(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per read file: reason (null when valid), batch metadata and its commit lines.

    Columns: ``path``, ``jobName``, the ``keep`` columns, ``reason``,
    ``metadataLines`` (their count), ``batchWatermarkMs``, ``batchTimestampMs`` and ``commitLines`` (the commit
    lines in file order).  Validity uses flat array tests only; commit rows are
    produced later by :func:`commits_from_analysis` with generators.
    """
    keep = [c for c in (keep or []) if c != "path"]
    split = read_files(files).select("path", *keep, split_lines(F.col("content")).alias("_lines"))
    picked = split.select(
        "path",
        *keep,
        F.filter("_lines", is_metadata).alias("_metas"),
        F.filter("_lines", is_commit).alias("commitLines"),
    )
    parsed = picked.select(
        "path",
        *keep,
        F.size("_metas").alias("_n_meta"),
        parse_metadata(F.try_element_at("_metas", F.lit(1))).alias("_meta"),
        "commitLines",
        F.forall("commitLines", commit_line_is_valid).alias("_commits_ok"),
    )
    n_meta, n_commit = F.col("_n_meta"), F.size("commitLines")
    meta = F.col("_meta")
    reason = (
        F.when((n_meta == 0) & (n_commit == 0), F.lit(None).cast("string"))
        .when(n_meta != 1, F.lit("metadata_count"))
        .when(~metadata_is_valid(meta), F.lit("metadata_parse"))
        .when(n_commit == 0, F.lit("no_commit"))
        .when(~F.col("_commits_ok"), F.lit("commit_parse"))
    )
    return parsed.select(
        "path",
        job_name(F.col("path")).alias("jobName"),
        *keep,
        reason.alias("reason"),
        n_meta.alias("metadataLines"),
        meta["batchWatermarkMs"].alias("batchWatermarkMs"),
        meta["batchTimestampMs"].alias("batchTimestampMs"),
        "commitLines",
    )


def filter_once(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows of ``df`` where ``condition`` holds, computing ``df`` only once.

    A plain filter on a computed column is pushed below the projection that
    computes it, so the parse would run once in the filter and again in the
    projection.  A generator is a barrier to that pushdown: each row yields
    itself when the condition holds and nothing otherwise.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select("*", keep.alias("_keep")).drop("_keep")


def invalid_files(analysis: DataFrame) -> DataFrame:
    """The quarantine list: one row per invalid file, path and reason."""
    return filter_once(analysis.select("path", "reason"), F.col("reason").isNotNull())


def _valid_commit_lines(on_error: str) -> Column:
    """The file's commit lines when it is valid; null (no rows) or an error otherwise."""
    lines = F.col("commitLines")
    if on_error == "drop":
        return F.when(F.col("reason").isNull(), lines)
    if on_error == "fail":
        message = F.concat(F.lit("invalid log file "), F.col("path"), F.lit(": "), F.col("reason"))
        return F.when(F.col("reason").isNull(), lines).otherwise(
            F.raise_error(message).cast("array<string>")
        )
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def commits_from_analysis(
    analysis: DataFrame, on_error: str = "drop", keep: list[str] | None = None, every_file: bool = False
) -> DataFrame:
    """Commit rows of the valid files, one per entry (``keep`` columns first, e.g. ``path``).

    With ``every_file``, a file without commit rows has one row with a null topic, partition and offset.

    The validity test gates the generator's input instead of a separate
    filter, so the optimizer never evaluates the file checks twice.  Lines
    reaching the generators are valid, so topics and entries are cut out with
    plain string functions.
    """
    keep = keep or []
    explode = F.explode_outer if every_file else F.explode
    meta_cols = ["jobName", "batchWatermarkMs", "batchTimestampMs"]
    lines = analysis.select(
        *keep, *meta_cols, explode(_valid_commit_lines(on_error)).alias("_line")
    ).select(*keep, *meta_cols, "_line", valid_line_topic(F.col("_line")).alias("topicName"))
    entries = lines.select(
        *keep,
        *meta_cols,
        "topicName",
        explode(valid_line_entries(F.col("_line"), F.col("topicName"))).alias("_entry"),
    )
    return entries.select(
        *keep,
        "jobName",
        "topicName",
        decimal_int(F.substring_index("_entry", ":", 1)).alias("topicPartition"),
        decimal_bigint(F.substring_index("_entry", ":", -1)).alias("currentOffset"),
        "batchWatermarkMs",
        "batchTimestampMs",
    )


def commit_table(files: DataFrame, on_error: str = "drop", with_source: bool = False) -> DataFrame:
    """Typed commits of every valid read file of ``files`` (a log tree).

    One row per entry of every commit line; a second commit line or a second
    entry gives more rows with the same metadata.  ``on_error="fail"`` raises
    an error naming the first invalid file met instead of skipping it.
    """
    keep = ["path"] if with_source else []
    rows = commits_from_analysis(analyze_files(files), on_error, keep)
    if with_source:
        rows = rows.withColumnRenamed("path", "sourcePath")
    return rows


def to_report(commits: DataFrame, tz: str = "UTC", keep: list[str] | None = None) -> DataFrame:
    """The offset report of typed commits: four strings per commit row."""
    keep = keep or []
    return commits.select(
        *keep,
        format_epoch_ms(F.col("batchTimestampMs"), tz).alias("datetimeUtc"),
        "topicName",
        F.col("topicPartition").cast("string").alias("topicPartition"),
        F.col("currentOffset").cast("string").alias("currentOffset"),
    )


def offset_report(log_files: DataFrame, tz: str = "UTC") -> DataFrame:
    """Which offset each topic partition had read, and when: the flagship report."""
    return to_report(commit_table(latest_log_tree(log_files)), tz)


# DuckDB statement of the parse: the log tree, its read files, lines, per-file
# validity and commit rows.  Queries append their own SELECT to these CTEs.
# The parse is written over ``read_tree``, a relation of read files (path,
# modification_time, length, content); ``<<FILES>>`` chooses it.
TREE_FILES_SQL = r"""
tree AS (
  SELECT path, modification_time, length, content FROM log_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
),
read_tree AS (
  SELECT * FROM tree WHERE regexp_full_match(path, '[^/]+/[^/]*\.txt')
)"""

# Every distinct version of a read file; its key is the path followed by
# chr(1) and the modification time in microseconds.
VERSION_FILES_SQL = r"""
read_tree AS (
  SELECT DISTINCT path || chr(1) || CAST(epoch_us(modification_time) AS VARCHAR) AS path,
         modification_time, length, content
  FROM log_files WHERE regexp_full_match(path, '[^/]+/[^/]*\.txt')
)"""

PARSE_TEMPLATE_SQL = r"""
WITH <<FILES>>,
split AS (
  SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
    ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS ls
  FROM read_tree
),
lines AS (
  SELECT path AS sourcePath, CAST(unnest(generate_series(1, len(ls))) AS INTEGER) AS lineNo,
         unnest(ls) AS value
  FROM split
),
meta_lines AS (
  SELECT sourcePath, lineNo, value,
    CASE WHEN regexp_matches(value, '^\{.*\}\s*$') AND json_valid(replace(value, '''', '"'))
         THEN replace(value, '''', '"') END AS j
  FROM lines WHERE starts_with(value, '{')
),
meta_parsed AS (
  SELECT sourcePath, lineNo, value,
    CASE WHEN json_type(j, '$.batchWatermarkMs') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.batchWatermarkMs') AS BIGINT) END AS batchWatermarkMs,
    CASE WHEN json_type(j, '$.batchTimestampMs') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.batchTimestampMs') AS BIGINT) END AS batchTimestampMs
  FROM meta_lines
),
commit_lines AS (
  SELECT sourcePath, lineNo, value,
    regexp_matches(value, '^(?:"([^"]*)"|“([^”]*)”)\s*:\s*\{(.*)\}\s*$') AS topic_ok,
    regexp_extract(value, '^(?:"([^"]*)"|“([^”]*)”)\s*:\s*\{(.*)\}\s*$', 3) AS body
  FROM lines WHERE starts_with(value, '"') OR starts_with(value, '“')
),
commit_parsed AS (
  SELECT sourcePath, lineNo, value,
    CASE WHEN topic_ok THEN CASE WHEN starts_with(value, '"')
      THEN regexp_extract(value, '^"([^"]*)"', 1) ELSE regexp_extract(value, '^“([^”]*)”', 1) END END AS topicName,
    topic_ok AND regexp_matches(body,
      '^\s*["“”][^"“”]*["“”]\s*:\s*["“”][^"“”]*["“”](?:\s*,\s*["“”][^"“”]*["“”]\s*:\s*["“”][^"“”]*["“”])*\s*$') AS readable,
    regexp_extract_all(body, '["“”]([^"“”]*)["“”]\s*:\s*["“”]([^"“”]*)["“”]', 1) AS raw_p,
    regexp_extract_all(body, '["“”]([^"“”]*)["“”]\s*:\s*["“”]([^"“”]*)["“”]', 2) AS raw_o
  FROM commit_lines
),
entries AS (
  SELECT sourcePath, lineNo, topicName,
    CAST(unnest(generate_series(1, len(raw_p))) AS INTEGER) AS entryNo,
    unnest(raw_p) AS rp, unnest(raw_o) AS ro
  FROM commit_parsed WHERE readable
),
typed_entries AS (
  SELECT *, CASE WHEN regexp_full_match(rp, '[0-9]+') THEN TRY_CAST(rp AS INTEGER) END AS topicPartition,
            CASE WHEN regexp_full_match(ro, '[0-9]+') THEN TRY_CAST(ro AS BIGINT) END AS currentOffset
  FROM entries
),
line_ok AS (
  SELECT c.sourcePath, c.lineNo,
    coalesce(c.readable AND len(c.raw_p) > 0
      AND NOT EXISTS (SELECT 1 FROM typed_entries t WHERE t.sourcePath = c.sourcePath AND t.lineNo = c.lineNo
                      AND (t.topicPartition IS NULL OR t.currentOffset IS NULL)), false) AS ok
  FROM commit_parsed c
),
file_stats AS (
  SELECT r.path, r.modification_time, r.length,
    (SELECT count(*) FROM meta_parsed m WHERE m.sourcePath = r.path) AS n_meta,
    (SELECT count(*) FROM line_ok c WHERE c.sourcePath = r.path) AS n_commit,
    (SELECT bool_and(ok) FROM line_ok c WHERE c.sourcePath = r.path) AS commits_ok,
    (SELECT any_value(batchWatermarkMs) FROM meta_parsed m WHERE m.sourcePath = r.path) AS batchWatermarkMs,
    (SELECT any_value(batchTimestampMs) FROM meta_parsed m WHERE m.sourcePath = r.path) AS batchTimestampMs
  FROM read_tree r
),
file_reasons AS (
  SELECT path, modification_time, length, split_part(path, '/', 1) AS jobName, batchWatermarkMs,
    batchTimestampMs, n_meta, n_commit,
    CASE WHEN n_meta = 0 AND n_commit = 0 THEN NULL
         WHEN n_meta <> 1 THEN 'metadata_count'
         WHEN batchWatermarkMs IS NULL OR batchTimestampMs IS NULL
              OR batchTimestampMs NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'metadata_parse'
         WHEN n_commit = 0 THEN 'no_commit'
         WHEN NOT commits_ok THEN 'commit_parse' END AS reason
  FROM file_stats
),
commits AS (
  SELECT f.path AS sourcePath, f.modification_time, f.jobName, t.topicName, t.topicPartition,
         t.currentOffset, f.batchWatermarkMs, f.batchTimestampMs
  FROM file_reasons f JOIN typed_entries t ON t.sourcePath = f.path
  WHERE f.reason IS NULL
),
report AS (
  SELECT sourcePath, modification_time, jobName, batchTimestampMs,
    CASE WHEN batchTimestampMs % 1000 = 0 THEN strftime(make_timestamp(batchTimestampMs * 1000), '%Y-%m-%d %H:%M:%S')
         ELSE strftime(make_timestamp(batchTimestampMs * 1000), '%Y-%m-%d %H:%M:%S.%f') END AS datetimeUtc,
    topicName, CAST(topicPartition AS VARCHAR) AS topicPartition, CAST(currentOffset AS VARCHAR) AS currentOffset
  FROM commits
)
"""

PARSE_CTES_SQL = PARSE_TEMPLATE_SQL.replace("<<FILES>>", TREE_FILES_SQL)
VERSION_PARSE_CTES_SQL = PARSE_TEMPLATE_SQL.replace("<<FILES>>", VERSION_FILES_SQL)

COMMIT_TABLE_SQL = PARSE_CTES_SQL + """
SELECT jobName, topicName, topicPartition, currentOffset, batchWatermarkMs, batchTimestampMs FROM commits
"""

OFFSET_REPORT_SQL = PARSE_CTES_SQL + """
SELECT datetimeUtc, topicName, topicPartition, currentOffset FROM report
"""

QUARANTINE_SQL = PARSE_CTES_SQL + """
SELECT path, reason FROM file_reasons WHERE reason IS NOT NULL
"""

SCAN_LOG_LINES_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, value FROM lines
"""
