"""DuckDB statements of the delivery-history queries, over every version of a file."""

from offsetlens.operators.parse import VERSION_PARSE_CTES_SQL

# In the version CTEs a file key is path || chr(1) || modification time in
# microseconds; split_part(key, chr(1), 1) gives the path back.

DUPLICATE_LOG_FILES_SQL = """
SELECT path, modification_time, count(*) AS copies FROM log_files
GROUP BY path, modification_time HAVING count(*) > 1
"""

REWRITTEN_LOG_FILES_SQL = """
SELECT path, count(DISTINCT modification_time) AS versions, min(modification_time) AS firstModified,
       max(modification_time) AS lastModified, min(length) <> max(length) AS lengthChanged
FROM log_files GROUP BY path HAVING count(DISTINCT modification_time) >= 2
"""

LATE_LOG_FILES_SQL = VERSION_PARSE_CTES_SQL + """
SELECT split_part(path, chr(1), 1) AS path, modification_time, batchTimestampMs,
       epoch_us(modification_time) // 1000 - batchTimestampMs AS delayMs,
       CASE WHEN epoch_us(modification_time) // 1000 - batchTimestampMs > 3600000 THEN 'late' ELSE 'early' END AS kind
FROM file_reasons
WHERE n_meta = 1 AND batchTimestampMs IS NOT NULL
  AND (epoch_us(modification_time) // 1000 - batchTimestampMs > 3600000
       OR epoch_us(modification_time) // 1000 - batchTimestampMs < 0)
"""

STREAMING_LATE_FILE_ALERTS_SQL = VERSION_PARSE_CTES_SQL + """
SELECT split_part(path, chr(1), 1) AS path, modification_time, batchTimestampMs,
       epoch_us(modification_time) // 1000 - batchTimestampMs AS delayMs
FROM file_reasons
WHERE n_meta = 1 AND batchTimestampMs IS NOT NULL
  AND epoch_us(modification_time) // 1000 - batchTimestampMs > 3600000
"""

OFFSET_PROGRESS_RATE_SQL = VERSION_PARSE_CTES_SQL + """
, best AS (SELECT jobName, topicName, topicPartition, batchTimestampMs, max(currentOffset) AS o
           FROM commits GROUP BY 1, 2, 3, 4),
pairs AS (SELECT jobName, topicName, topicPartition, batchTimestampMs AS f, o AS fo,
                 lead(batchTimestampMs) OVER w AS t, lead(o) OVER w AS tofs
          FROM best WINDOW w AS (PARTITION BY jobName, topicName, topicPartition ORDER BY batchTimestampMs))
SELECT jobName, topicName, topicPartition, f AS fromBatchTimestampMs, t AS toBatchTimestampMs,
       tofs - fo AS offsetDelta, CAST(tofs - fo AS DOUBLE) / ((t - f) / 1000.0) AS ratePerSecond
FROM pairs WHERE t IS NOT NULL
"""

OFFSET_REGRESSIONS_SQL = VERSION_PARSE_CTES_SQL + """
, valid AS (SELECT split_part(path, chr(1), 1) AS p, modification_time AS m,
                   lag(modification_time) OVER (PARTITION BY split_part(path, chr(1), 1) ORDER BY modification_time) AS prev
            FROM file_reasons WHERE reason IS NULL),
best AS (SELECT split_part(sourcePath, chr(1), 1) AS p, modification_time AS m, topicName, topicPartition,
                max(currentOffset) AS o FROM commits GROUP BY 1, 2, 3, 4)
SELECT l.p AS path, l.topicName, l.topicPartition, e.m AS earlierModified, l.m AS laterModified,
       e.o AS earlierOffset, l.o AS laterOffset
FROM best l JOIN valid v ON v.p = l.p AND v.m = l.m
JOIN best e ON e.p = l.p AND e.m = v.prev AND e.topicName = l.topicName AND e.topicPartition = l.topicPartition
WHERE l.o < e.o
"""

UPSERT_PARTITION_OFFSETS_SQL = VERSION_PARSE_CTES_SQL + """
, merged_entries AS (SELECT DISTINCT jobName, topicName, topicPartition, split_part(sourcePath, chr(1), 1) AS p,
                     modification_time, currentOffset, batchTimestampMs FROM commits)
SELECT jobName, topicName, topicPartition,
       arg_max(currentOffset, (batchTimestampMs, modification_time, currentOffset)) AS currentOffset,
       max(batchTimestampMs) AS batchTimestampMs,
       arg_max(modification_time, (batchTimestampMs, modification_time, currentOffset)) AS modification_time,
       count(*) AS versions
FROM merged_entries GROUP BY 1, 2, 3
"""

INCREMENTAL_REPORT_SQL = VERSION_PARSE_CTES_SQL + """
SELECT split_part(sourcePath, chr(1), 1) AS path, modification_time, datetimeUtc, topicName, topicPartition,
       currentOffset
FROM report
"""

COMMIT_HISTORY_SQL = VERSION_PARSE_CTES_SQL + """
, versions AS (SELECT split_part(path, chr(1), 1) AS p, modification_time AS m, reason,
                      lead(modification_time) OVER (PARTITION BY split_part(path, chr(1), 1)
                                                    ORDER BY modification_time) AS nxt
               FROM file_reasons)
SELECT v.p AS sourcePath, c.topicName, c.topicPartition, max(c.currentOffset) AS currentOffset,
       max(c.batchTimestampMs) AS batchTimestampMs, v.m AS validFrom, v.nxt AS validTo, v.nxt IS NULL AS isCurrent
FROM versions v JOIN commits c ON split_part(c.sourcePath, chr(1), 1) = v.p AND c.modification_time = v.m
WHERE v.reason IS NULL
GROUP BY v.p, c.topicName, c.topicPartition, v.m, v.nxt
"""

STREAMING_DEDUP_SQL = """
SELECT DISTINCT path, modification_time, length, content FROM log_files
"""

STREAMING_HOURLY_COMMIT_COUNTS_SQL = VERSION_PARSE_CTES_SQL + """
SELECT date_trunc('hour', make_timestamp(batchTimestampMs * 1000)) AS windowStart, topicName,
       count(*) AS commits, count(DISTINCT jobName) AS jobs
FROM commits
WHERE epoch_us(modification_time) // 1000 - batchTimestampMs <= 259200000
GROUP BY 1, 2
"""

# Moments a fraction of the way through the deliveries' write times, computed
# as the jobs compute them (double arithmetic on microseconds, rounded down).
_MOMENTS_SQL = """
, bounds AS (SELECT min(epoch_us(modification_time)) AS lo, max(epoch_us(modification_time)) AS hi FROM log_files),
moments AS (SELECT make_timestamptz(CAST(floor(lo + (hi - lo) * 0.5) AS BIGINT)) AS t1,
                   make_timestamptz(CAST(floor(lo + (hi - lo) * 0.9) AS BIGINT)) AS t2 FROM bounds),
chosen1 AS (SELECT path AS key FROM file_reasons, moments WHERE modification_time <= t1
            QUALIFY row_number() OVER (PARTITION BY split_part(path, chr(1), 1) ORDER BY modification_time DESC) = 1),
chosen2 AS (SELECT path AS key FROM file_reasons, moments WHERE modification_time <= t2
            QUALIFY row_number() OVER (PARTITION BY split_part(path, chr(1), 1) ORDER BY modification_time DESC) = 1)
"""

COMMITS_AS_OF_MIDPOINT_SQL = VERSION_PARSE_CTES_SQL + _MOMENTS_SQL + """
SELECT split_part(sourcePath, chr(1), 1) AS sourcePath, jobName, topicName, topicPartition, currentOffset,
       batchWatermarkMs, batchTimestampMs
FROM commits JOIN chosen1 ON commits.sourcePath = chosen1.key
"""

COMMIT_CHANGES_BETWEEN_SQL = VERSION_PARSE_CTES_SQL + _MOMENTS_SQL + """
, old_keys AS (SELECT split_part(sourcePath, chr(1), 1) AS sp, topicName, topicPartition,
                      max((currentOffset, batchTimestampMs)) AS b
               FROM commits JOIN chosen1 ON commits.sourcePath = chosen1.key GROUP BY 1, 2, 3),
new_keys AS (SELECT split_part(sourcePath, chr(1), 1) AS sp, topicName, topicPartition,
                    max((currentOffset, batchTimestampMs)) AS b
             FROM commits JOIN chosen2 ON commits.sourcePath = chosen2.key GROUP BY 1, 2, 3)
SELECT coalesce(o.sp, n.sp) AS sourcePath, coalesce(o.topicName, n.topicName) AS topicName,
       coalesce(o.topicPartition, n.topicPartition) AS topicPartition,
       CASE WHEN o.sp IS NULL THEN 'added' WHEN n.sp IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.b[1] AS oldOffset, n.b[1] AS newOffset, o.b[2] AS oldBatchTimestampMs, n.b[2] AS newBatchTimestampMs
FROM old_keys o FULL OUTER JOIN new_keys n
  ON o.sp = n.sp AND o.topicName = n.topicName AND o.topicPartition = n.topicPartition
WHERE o.sp IS NULL OR n.sp IS NULL OR o.b <> n.b
"""

QUARANTINE_TREND_SQL = VERSION_PARSE_CTES_SQL + """
SELECT DATE '1970-01-01' + CAST(epoch_us(modification_time) // 86400000000 AS INTEGER) AS modifiedDate, reason,
       count(*) AS files, count(DISTINCT jobName) AS jobs
FROM file_reasons WHERE reason IS NOT NULL GROUP BY 1, 2
"""
