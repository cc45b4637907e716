"""DuckDB statements of the line-level queries, over the parse CTEs of the log tree."""

from offsetlens.operators.parse import PARSE_CTES_SQL

SOURCE_FILE_LINEAGE_SQL = PARSE_CTES_SQL + """
SELECT path AS sourcePath, split_part(path, '/', 1) AS jobName, split_part(path, '/', 2) AS fileName,
       CAST(len(ls) AS INTEGER) AS lineCount
FROM split
"""

EXTRACT_JOB_NAME_SQL = PARSE_CTES_SQL + """
SELECT path AS sourcePath, split_part(path, '/', 1) AS jobName FROM read_tree
"""

FILTER_METADATA_LINES_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, value FROM lines WHERE starts_with(value, '{')
"""

FILTER_COMMIT_LINES_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, value FROM lines WHERE starts_with(value, '"') OR starts_with(value, '“')
"""

PARSE_BATCH_METADATA_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, batchWatermarkMs, batchTimestampMs FROM meta_parsed
"""

EPOCH_MS_TO_TIMESTAMP_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, batchTimestampMs,
  CASE WHEN batchTimestampMs BETWEEN -62135596800000 AND 253402300799999
       THEN make_timestamp(batchTimestampMs * 1000) END AS batchTime
FROM meta_parsed
"""

FORMAT_BATCH_TIME_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo,
  CASE WHEN NOT batchTimestampMs BETWEEN -62135596800000 AND 253402300799999 THEN NULL
       WHEN batchTimestampMs % 1000 = 0 THEN strftime(make_timestamp(batchTimestampMs * 1000), '%Y-%m-%d %H:%M:%S')
       ELSE strftime(make_timestamp(batchTimestampMs * 1000), '%Y-%m-%d %H:%M:%S.%f') END AS datetimeUtc
FROM meta_parsed
"""

EXTRACT_TOPIC_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, topicName FROM commit_parsed
"""

EXTRACT_PARTITION_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, entryNo, topicPartition FROM typed_entries
"""

EXTRACT_OFFSET_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, entryNo, currentOffset FROM typed_entries
"""

TOKENIZE_LINES_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, string_split(value, ' ') AS tokens
FROM lines WHERE starts_with(value, '"') OR starts_with(value, '“')
"""

EXTRACT_POSITIONAL_FIELDS_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, t[1] AS token0, t[2] AS token1, t[4] AS token3
FROM (SELECT sourcePath, lineNo, string_split(value, ' ') AS t FROM lines
      WHERE starts_with(value, '"') OR starts_with(value, '“'))
"""

LINE_KIND_COUNTS_SQL = PARSE_CTES_SQL + r"""
SELECT kind, count(*) AS lines, count(DISTINCT sourcePath) AS files
FROM (SELECT sourcePath,
        CASE WHEN regexp_full_match(value, '[\s\v]*') THEN 'blank'
             WHEN starts_with(value, '{') THEN 'metadata'
             WHEN starts_with(value, '"') OR starts_with(value, '“') THEN 'commit'
             WHEN regexp_full_match(value, 'v[0-9]+') THEN 'version'
             ELSE 'other' END AS kind
      FROM lines)
GROUP BY kind
"""

VERSION_LINE_CHECK_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, value AS firstLine FROM lines WHERE lineNo = 1 AND value <> 'v1'
"""

LINE_SCAN_ORDER_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, lineNo, value, row_number() OVER (ORDER BY sourcePath, lineNo) AS scanOrder FROM lines
"""

DENSE_ROW_INDEX_SQL = PARSE_CTES_SQL + """
SELECT path, modification_time, row_number() OVER (ORDER BY path) AS rowIndex FROM tree
"""

ZIP_BY_POSITION_SQL = PARSE_CTES_SQL + """
, m AS (SELECT sourcePath, value, row_number() OVER (ORDER BY sourcePath, lineNo) AS k
        FROM lines WHERE starts_with(value, '{')),
c AS (SELECT sourcePath, value, row_number() OVER (ORDER BY sourcePath, lineNo) AS k
      FROM lines WHERE starts_with(value, '"') OR starts_with(value, '“'))
SELECT m.k AS position, m.sourcePath AS metaPath, m.value AS metaValue,
       c.sourcePath AS commitPath, c.value AS commitValue
FROM m JOIN c ON m.k = c.k
"""
