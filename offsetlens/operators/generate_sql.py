"""DuckDB statements of the topic-list and request-validation queries."""

TOPIC_TABLE_SQL = r"""
SELECT DISTINCT list_name AS listName, name AS topicName
FROM (SELECT list_name, unnest(regexp_split_to_array(content, '[\s\v\p{Zs}]+')) AS name FROM topic_lists)
WHERE name <> ''
"""

VALIDATE_GENERATION_REQUESTS_SQL = r"""
WITH topics AS (""" + TOPIC_TABLE_SQL + r"""),
per_list AS (SELECT listName, count(DISTINCT topicName) AS n FROM topics GROUP BY 1),
typed AS (
  SELECT request_id, topic_list, seed,
    CASE WHEN regexp_full_match(regexp_replace(jobs_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{1,10}')
          AND TRY_CAST(regexp_replace(jobs_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) BETWEEN 1 AND 2147483647
         THEN CAST(regexp_replace(jobs_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS jobs,
    CASE WHEN regexp_full_match(regexp_replace(partitions_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{1,10}')
          AND TRY_CAST(regexp_replace(partitions_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) BETWEEN 1 AND 2147483647
         THEN CAST(regexp_replace(partitions_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS bound
  FROM generation_requests
)
SELECT request_id AS requestId, jobs, bound AS partitionsBound, topic_list AS topicList,
       CAST(coalesce(n, 0) AS INTEGER) AS topics, coalesce(seed, 42) AS seedUsed,
       CASE WHEN jobs IS NULL THEN 'jobs' WHEN bound IS NULL THEN 'partitions'
            WHEN coalesce(n, 0) = 0 THEN 'topic_list' END AS reason,
       jobs IS NOT NULL AND bound IS NOT NULL AND coalesce(n, 0) > 0 AS valid
FROM typed LEFT JOIN per_list ON per_list.listName = typed.topic_list
"""
