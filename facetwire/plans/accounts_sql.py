"""DuckDB reference queries for `facetwire.plans.accounts`."""

from facetwire.plans.shared_sql import DAY, LATEST_PROFILES, NEWEST_PROFILE_FIRST, lower

USERS_DETAILS = f"SELECT * FROM {LATEST_PROFILES}"

USER_ACTIVITY_SUMMARY = f"""
WITH volume AS (
    SELECT user_id, count(DISTINCT id) AS n_tweets,
        count(DISTINCT id) FILTER (in_reply_to_screen_name IS NOT NULL) AS n_replies,
        count(DISTINCT id) FILTER (regexp_matches(text, 'https?://')) AS n_with_link,
        count(DISTINCT {DAY})::INT AS active_days
    FROM tweets GROUP BY user_id),
runs AS (
    SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS run
    FROM (SELECT DISTINCT user_id, {DAY} AS day FROM tweets)),
streaks AS (
    SELECT user_id, max(days)::INT AS longest_streak
    FROM (SELECT user_id, run, count(*) AS days FROM runs GROUP BY ALL) GROUP BY user_id),
gaps AS (
    SELECT user_id, posted - lag(posted) OVER (PARTITION BY user_id ORDER BY posted) AS gap
    FROM (SELECT user_id, id, min(created_at) AS posted FROM tweets GROUP BY ALL))
SELECT * FROM volume JOIN streaks USING (user_id)
JOIN (SELECT user_id, median(gap) AS median_gap_ms FROM gaps GROUP BY user_id) USING (user_id)
"""

USER_PROFILE_HISTORY = f"""
WITH daily AS (
    SELECT user_id, file_day, author.name, author.screen_name, author.location, author.description
    FROM tweets WHERE author IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, file_day ORDER BY {NEWEST_PROFILE_FIRST}) = 1),
changes AS (
    SELECT *, json_array(name, screen_name, location, description)::VARCHAR AS profile FROM daily
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY file_day))
SELECT user_id, row_number() OVER by_day::INT AS version, name, screen_name, location, description,
    file_day AS valid_from, lead(file_day) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY user_id ORDER BY file_day)
"""

SHARED_SCREEN_NAMES = f"""
SELECT account, user_id, count(DISTINCT id) AS n_tweets, min(file_day) AS first_day, max(file_day) AS last_day,
    count(*) OVER (PARTITION BY account) AS n_holders
FROM (SELECT *, {lower("author.screen_name")} AS account FROM tweets)
WHERE account <> '' GROUP BY account, user_id QUALIFY n_holders > 1
"""

FOLLOWER_GROWTH = """
WITH readings AS (
    SELECT user_id, file_day, first(author.followers_count ORDER BY id DESC, author.followers_count DESC) AS reading
    FROM tweets WHERE author.followers_count IS NOT NULL GROUP BY ALL)
SELECT user_id, count(*)::INT AS n_days, min(file_day) AS first_day, max(file_day) AS last_day,
    arg_min(reading, file_day) AS first_count, arg_max(reading, file_day) AS last_count,
    (last_count - first_count) / (last_day - first_day) AS gain_per_day, greatest(max(fall), 0) AS max_drop
FROM (SELECT *, lag(reading) OVER (PARTITION BY user_id ORDER BY file_day) - reading AS fall FROM readings)
GROUP BY user_id HAVING n_days >= 2
"""

AUTHOR_RETENTION = f"""
WITH weekly AS (SELECT DISTINCT report, user_id, date_trunc('week', {DAY})::DATE AS week FROM tweets),
members AS (SELECT report, user_id, min(week) AS cohort_week FROM weekly WHERE report LIKE 'searches/%' GROUP BY ALL),
followed AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week) FROM weekly) - cohort_week) // 7))::INT AS weeks_after
    FROM members)
SELECT f.report, cohort_week, weeks_after, count(*) AS cohort_size, count(w.week) AS n_active,
    count(w.week) / count(*) AS share
FROM followed f
LEFT JOIN weekly w ON w.report = f.report AND w.user_id = f.user_id AND w.week = cohort_week + 7 * weeks_after
GROUP BY ALL
"""

SEARCH_AUDIENCE_OVERLAP = """
WITH searches AS (
    SELECT report, list(DISTINCT user_id) AS users, list(DISTINCT id) AS ids
    FROM tweets WHERE report LIKE 'searches/%' GROUP BY report)
SELECT a.report AS report_a, b.report AS report_b, len(a.users) AS users_a, len(b.users) AS users_b,
    len(list_intersect(a.users, b.users)) AS shared_users, len(list_intersect(a.ids, b.ids)) AS shared_tweets,
    shared_users / (users_a + users_b - shared_users) AS jaccard
FROM searches a JOIN searches b ON a.report < b.report
"""

MENTION_EDGES = f"""
WITH edge AS (
    SELECT {lower("author.screen_name")} AS src, {lower("m.screen_name")} AS dst, count(DISTINCT id) AS n,
        min(created_at) AS first_at, max(created_at) AS last_at
    FROM tweets, unnest(user_mention_entities) AS _(m)
    WHERE src <> '' AND dst <> '' AND src <> dst GROUP BY ALL)
SELECT e.src, e.dst, e.n, coalesce(back.n, 0) AS n_back, e.first_at, e.last_at
FROM edge e LEFT JOIN edge back ON back.src = e.dst AND back.dst = e.src
"""

MUTUAL_MENTION_GROUPS = f"""
WITH RECURSIVE link AS MATERIALIZED (SELECT src, dst FROM ({MENTION_EDGES}) WHERE n_back > 0),
reach(origin, account) AS (
    SELECT src, src FROM link GROUP BY src HAVING src < min(dst)
    UNION SELECT origin, dst FROM reach JOIN link ON src = account),
named AS (SELECT account, min(origin) AS group_name FROM reach GROUP BY account)
SELECT account, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, partners
FROM named JOIN (SELECT src AS account, count(*) AS partners FROM link GROUP BY src) USING (account)
"""

TIMELINE_MENTION_DISTANCE = f"""
WITH RECURSIVE link AS MATERIALIZED ({MENTION_EDGES}),
reached(account, hops, nearest) USING KEY (account) AS (
    SELECT DISTINCT {lower("report[11:]")}, 0, {lower("report[11:]")} FROM tweets WHERE report LIKE 'timelines/_%'
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest) FROM reached JOIN link ON src = account
    WHERE dst NOT IN (SELECT account FROM recurring.reached) GROUP BY dst)
SELECT * FROM reached
"""

REPLY_THREADS = """
WITH RECURSIVE post AS MATERIALIZED (
    SELECT id, min(in_reply_to_status_id) FILTER (in_reply_to_status_id < id) AS parent FROM tweets GROUP BY id),
placed(id, root_id, depth, cut_off) AS (
    SELECT id, id, 0, parent IS NOT NULL FROM post WHERE parent IS NULL OR parent NOT IN (SELECT id FROM post)
    UNION ALL SELECT post.id, root_id, depth + 1, cut_off FROM placed JOIN post ON post.parent = placed.id)
SELECT id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS thread_size, cut_off FROM placed
"""

REPLY_RESPONSE_TIMES = """
WITH post AS (
    SELECT id, min(created_at) AS posted, min(user_id) AS user_id, min(in_reply_to_status_id) AS parent
    FROM tweets GROUP BY id),
waits AS (
    SELECT p.id, min(r.posted - p.posted) AS wait
    FROM post p JOIN post r ON r.parent = p.id AND r.user_id <> p.user_id AND r.posted >= p.posted GROUP BY p.id)
SELECT report, count(*) AS n_tweets, count(wait) AS n_answered,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_ms,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_wait_ms
FROM (SELECT DISTINCT report, id FROM tweets) LEFT JOIN waits USING (id) GROUP BY report
"""
