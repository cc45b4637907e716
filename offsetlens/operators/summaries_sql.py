"""DuckDB statements of the commit summaries and tree audits."""

from offsetlens.operators.parse import PARSE_CTES_SQL

# Topic lists split at runs of ASCII blanks and Unicode space separators.
TOPICS_CTE_SQL = r"""
, topic_names AS (
  SELECT DISTINCT list_name AS listName, name AS topicName
  FROM (SELECT list_name, unnest(regexp_split_to_array(content, '[\s\v\p{Zs}]+')) AS name FROM topic_lists)
  WHERE name <> ''
)
"""

JOB_LAST_COMMIT_SQL = PARSE_CTES_SQL + """
SELECT jobName, max(batchTimestampMs) AS lastBatchTimestampMs, count(DISTINCT topicName) AS topics,
       count(DISTINCT (topicName, topicPartition)) AS partitions, count(DISTINCT sourcePath) AS files,
       count(*) AS commits
FROM commits GROUP BY jobName
"""

STALE_JOBS_SQL = PARSE_CTES_SQL + """
SELECT jobName, last AS lastBatchTimestampMs, (SELECT max(batchTimestampMs) FROM commits) - last AS lagMs
FROM (SELECT jobName, max(batchTimestampMs) AS last FROM commits GROUP BY jobName)
WHERE (SELECT max(batchTimestampMs) FROM commits) - last > 604800000
"""

JOB_TOPIC_SUMMARY_SQL = PARSE_CTES_SQL + """
SELECT jobName, topicName, count(DISTINCT topicPartition) AS partitions, min(topicPartition) AS minPartition,
       max(topicPartition) AS maxPartition, min(currentOffset) AS minOffset, max(currentOffset) AS maxOffset,
       CAST(sum(CAST(currentOffset AS HUGEINT)) AS DECIMAL(38,0)) AS sumOffset,
       min(batchTimestampMs) AS minBatchTimestampMs, max(batchTimestampMs) AS maxBatchTimestampMs
FROM commits GROUP BY jobName, topicName
"""

TOPIC_PARTITION_COVERAGE_SQL = PARSE_CTES_SQL + TOPICS_CTE_SQL + """
SELECT c.topicName, count(DISTINCT jobName) AS jobs, count(DISTINCT topicPartition) AS partitions,
       max(topicPartition) AS maxPartition, count(DISTINCT sourcePath) AS files, count(*) AS commits,
       bool_or(t.topicName IS NOT NULL) AS inCatalog
FROM commits c LEFT JOIN (SELECT topicName FROM topic_names WHERE listName = 'topics') t
  ON c.topicName = t.topicName
GROUP BY c.topicName
"""

PARTITION_GAPS_SQL = PARSE_CTES_SQL + """
SELECT jobName, topicName, CAST(unnest(generate_series(p + 1, nxt - 1)) AS INTEGER) AS missingPartition
FROM (SELECT jobName, topicName, topicPartition AS p,
             lead(topicPartition) OVER (PARTITION BY jobName, topicName ORDER BY topicPartition) AS nxt
      FROM (SELECT DISTINCT jobName, topicName, topicPartition FROM commits))
WHERE nxt - p > 1
"""

BATCH_TIME_DISAGREEMENT_SQL = PARSE_CTES_SQL + """
SELECT jobName, topicName, batchTimestampMs, partitions, groupTimes FROM (
  SELECT jobName, topicName, batchTimestampMs, count(DISTINCT topicPartition) AS partitions,
         count(*) OVER (PARTITION BY jobName, topicName) AS groupTimes
  FROM commits GROUP BY jobName, topicName, batchTimestampMs)
WHERE groupTimes > 1
"""

UNKNOWN_TOPICS_SQL = PARSE_CTES_SQL + TOPICS_CTE_SQL + """
SELECT topicName, count(DISTINCT jobName) AS jobs, count(*) AS commits,
       EXISTS (SELECT 1 FROM topic_names t WHERE lower(t.topicName) = lower(c.topicName)) AS caseMatch
FROM commits c
WHERE topicName NOT IN (SELECT topicName FROM topic_names)
GROUP BY topicName
"""

EMPTY_JOB_DIRS_SQL = PARSE_CTES_SQL + """
SELECT dir_name, created_at FROM job_dirs
WHERE dir_name NOT IN (SELECT split_part(path, '/', 1) FROM read_tree)
"""

TOP_TOPICS_BY_FILES_SQL = PARSE_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, topicName) AS INTEGER) AS rank, topicName, n AS commits,
       n / (SELECT count(*) FROM commits) AS share
FROM (SELECT topicName, count(*) AS n FROM commits GROUP BY topicName)
ORDER BY n DESC, topicName LIMIT 10
"""

DAILY_TOPIC_COMMITS_SQL = PARSE_CTES_SQL + """
SELECT CAST(make_timestamp(batchTimestampMs * 1000) AS DATE) AS batchDate, topicName, count(*) AS commits,
       count(DISTINCT jobName) AS jobs, max(currentOffset) AS maxOffset
FROM commits GROUP BY 1, 2
"""

JOB_TOPIC_MATRIX_SQL = PARSE_CTES_SQL + """
SELECT jobName, map(list(topicName), list(n)) AS topicCounts, sum(n) AS total
FROM (SELECT jobName, topicName, count(*) AS n FROM commits GROUP BY 1, 2)
GROUP BY jobName
"""

SMALL_FILE_PROFILE_SQL = PARSE_CTES_SQL + """
SELECT split_part(path, '/', 1) AS jobName, count(*) AS files, sum(length) AS totalBytes,
       min(length) AS minBytes, max(length) AS maxBytes, sum(length) / count(*) AS avgBytes,
       count(*) FILTER (WHERE length = 0) AS emptyFiles
FROM read_tree GROUP BY 1
"""

PARSE_ERROR_SUMMARY_SQL = PARSE_CTES_SQL + """
SELECT reason, count(*) AS files, count(DISTINCT jobName) AS jobs,
       count(*) / (SELECT count(*) FROM read_tree) AS share
FROM file_reasons WHERE reason IS NOT NULL GROUP BY reason
"""

REPORT_FOR_JOBS_SQL = PARSE_CTES_SQL + """
SELECT jobName, datetimeUtc, topicName, topicPartition, currentOffset FROM report
WHERE jobName IN ('job1', 'job2', 'job 7+x%', 'Job12', 'no-such-job')
"""

REPORT_IN_NEW_YORK_SQL = PARSE_CTES_SQL + """
SELECT CASE WHEN batchTimestampMs % 1000 = 0 THEN strftime(t, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(t, '%Y-%m-%d %H:%M:%S.%f') END AS datetimeUtc,
       topicName, topicPartition, currentOffset
FROM (SELECT *, timezone('America/New_York', make_timestamptz(batchTimestampMs * 1000)) AS t FROM report)
"""

COMMITS_WITH_SOURCE_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, jobName, topicName, topicPartition, currentOffset, batchWatermarkMs, batchTimestampMs
FROM commits
"""

COMPACTED_COMMITS_SQL = PARSE_CTES_SQL + """
SELECT sourcePath, jobName, topicName, topicPartition, currentOffset, batchWatermarkMs, batchTimestampMs,
       CAST(make_timestamp(batchTimestampMs * 1000) AS DATE) AS batchDate
FROM commits
"""

REPORT_BY_TOPIC_DAY_SQL = PARSE_CTES_SQL + """
SELECT topicName, CAST(make_timestamp(batchTimestampMs * 1000) AS DATE) AS batchDate, datetimeUtc,
       topicPartition, currentOffset
FROM report
"""

JOB_ACTIVITY_SESSIONS_SQL = PARSE_CTES_SQL + """
, times AS (SELECT jobName, batchTimestampMs, count(*) AS n FROM commits GROUP BY 1, 2),
steps AS (SELECT *, CASE WHEN batchTimestampMs - lag(batchTimestampMs) OVER w > 21600000
                          OR lag(batchTimestampMs) OVER w IS NULL THEN 1 ELSE 0 END AS s
          FROM times WINDOW w AS (PARTITION BY jobName ORDER BY batchTimestampMs)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY jobName ORDER BY batchTimestampMs) AS g FROM steps)
SELECT jobName, min(batchTimestampMs) AS sessionStartMs, max(batchTimestampMs) AS sessionEndMs,
       count(*) AS batches, sum(n) AS commits
FROM numbered GROUP BY jobName, g
"""

RENDER_LOG_RECORDS_SQL = PARSE_CTES_SQL + """
SELECT jobName || '/log' || topicName || CAST(topicPartition AS VARCHAR) || '.txt' AS sourcePath,
       'v1' || chr(10) || '{''batchWatermarkMs'': ' || CAST(batchWatermarkMs AS VARCHAR)
       || ', ''batchTimestampMs'': ' || CAST(batchTimestampMs AS VARCHAR) || '}' || chr(10)
       || '"' || topicName || '": {"' || CAST(topicPartition AS VARCHAR) || '" : "'
       || CAST(currentOffset AS VARCHAR) || '"}' || chr(10) AS value
FROM commits
"""

PARTITION_OFFSET_LAG_SQL = PARSE_CTES_SQL + """
, per_job AS (SELECT jobName, topicName, topicPartition, max(currentOffset) AS currentOffset,
                     max(batchTimestampMs) AS batchTimestampMs FROM commits GROUP BY 1, 2, 3)
SELECT jobName, topicName, topicPartition, currentOffset, batchTimestampMs,
       max(currentOffset) OVER (PARTITION BY topicName, topicPartition) AS frontierOffset,
       max(currentOffset) OVER (PARTITION BY topicName, topicPartition) - currentOffset AS lagOffsets
FROM per_job
"""
