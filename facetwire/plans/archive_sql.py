"""DuckDB reference queries for `facetwire.plans.archive`."""

from facetwire.plans import shared_sql as shared
from facetwire.plans.shared_sql import DAY, DECODED_TWEETS, JSON_OBJECT, PROFILE

ARCHIVE_LINE_AUDIT = f"""
WITH classed AS (
    SELECT 'tweets' AS archive, file_day, line,
        CASE WHEN line = '' THEN 'empty' WHEN doc IS NULL THEN 'malformed' WHEN {shared.HAS_REQUIRED_FIELDS} THEN 'ok'
            ELSE 'incomplete' END AS class
    FROM (SELECT *, {JSON_OBJECT} AS doc FROM tweet_lines)
    UNION ALL
    SELECT 'rss', file_day, line,
        CASE WHEN line = '' THEN 'empty' WHEN undated IS NULL THEN 'malformed'
            WHEN NOT undated AND stated_day IS NULL THEN 'incomplete' ELSE 'ok' END
    FROM rss_lines LEFT JOIN {shared.PARSED_LINES} USING (line))
SELECT archive, file_day, count(*) AS n_lines, count(DISTINCT line) AS n_distinct,
    count(*) FILTER (class = 'empty') AS n_empty, count(*) FILTER (class = 'malformed') AS n_malformed,
    count(*) FILTER (class = 'incomplete') AS n_incomplete, count(*) FILTER (class = 'ok') AS n_ok
FROM classed GROUP BY ALL
"""

TWEET_FIELD_CENSUS = rf"""
SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
    CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type) END AS json_type,
    count(DISTINCT nth) AS n_lines, min(file_day) AS first_day, max(file_day) AS last_day
FROM (SELECT row_number() OVER () AS nth, file_day, {JSON_OBJECT} AS doc FROM tweet_lines), json_tree(doc) AS node
WHERE node.fullkey <> '$' GROUP BY 1, 2
"""

ARCHIVE_COVERAGE = f"""
WITH daily AS (
    SELECT report, file_day, count(*) AS filed, count(DISTINCT id) AS ids,
        count(DISTINCT id) FILTER (file_day = first_day) AS fresh, count(*) FILTER ({DAY} < file_day) AS late,
        max(file_day - {DAY})::INT AS max_delay_days
    FROM (SELECT *, min(file_day) OVER (PARTITION BY report, id) AS first_day FROM tweets) GROUP BY ALL),
span AS (SELECT unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS file_day FROM tweets),
runs AS (
    SELECT *, file_day - row_number() OVER (PARTITION BY report, filed IS NULL ORDER BY file_day)::INT AS run
    FROM (SELECT * FROM (SELECT DISTINCT report FROM tweets), span) LEFT JOIN daily USING (report, file_day))
SELECT report, file_day, coalesce(filed, 0) AS n_rows, coalesce(ids, 0) AS n_ids, coalesce(fresh, 0) AS n_new,
    coalesce(late, 0) AS n_late, max_delay_days,
    if(filed IS NULL, count(*) OVER (PARTITION BY report, filed IS NULL, run), 0)::INT AS gap_days
FROM runs
"""

FILING_DELAYS = f"""
SELECT DISTINCT report, delay_days, count(*) OVER (PARTITION BY report, delay_days) AS n,
    cume_dist() OVER (PARTITION BY report ORDER BY delay_days) AS share_filed
FROM (SELECT report, id, min(file_day - {DAY})::INT AS delay_days FROM tweets GROUP BY report, id)
"""

TWEET_ARCHIVE_MERGE = f"""
SELECT report, id, file_day,
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY report, id) THEN 'updated'
        ELSE 'inserted' END AS action,
    created_at, user_id, text
FROM (SELECT *, true AS is_stored FROM tweets UNION ALL BY NAME SELECT *, false AS is_stored FROM {DECODED_TWEETS})
QUALIFY row_number() OVER (
    PARTITION BY report, id
    ORDER BY file_day DESC, is_stored DESC, created_at DESC, user_id DESC, text DESC NULLS LAST) = 1
"""

USERS_DETAILS_UPSERT = f"""
SELECT user_id, tweet_id, {PROFILE},
    CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER (PARTITION BY user_id) = 2 THEN 'updated'
        ELSE 'inserted' END AS action
FROM (
    SELECT *, true AS is_stored FROM known_users
    UNION ALL BY NAME SELECT *, false AS is_stored FROM {shared.LATEST_PROFILES})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY tweet_id DESC, is_stored DESC) = 1
"""

_STORED_AND_INCOMING_TWEETS = (
    f"(SELECT * FROM tweets UNION ALL BY NAME SELECT * FROM {DECODED_TWEETS})"
)
FACET_COUNTS_MERGE = f"""
SELECT facet, item, coalesce(earlier.n, 0) AS n_before, merged.n
FROM {shared.tweet_facets(_STORED_AND_INCOMING_TWEETS)} AS merged LEFT JOIN {shared.tweet_facets(min_count=1)} AS earlier USING (facet, item)
"""

TWEET_DELETIONS_JOB = f"""
WITH withdrawn AS (
    SELECT DISTINCT try_cast(doc ->> '$.delete.statusId' AS BIGINT) AS gone
    FROM (SELECT {JSON_OBJECT} AS doc FROM tweet_lines) WHERE json_type(doc, '$.delete.statusId') LIKE '%BIGINT')
SELECT origin, report, file_day, count(*) AS n_before, count(*) - count(gone) AS n_after,
    list_sort(list_distinct(list(gone))) AS removed_ids
FROM (
    SELECT 'stored' AS origin, report, file_day, id FROM tweets
    UNION ALL SELECT 'delivered', report, file_day, id FROM {DECODED_TWEETS})
LEFT JOIN withdrawn ON id = gone GROUP BY ALL
"""
