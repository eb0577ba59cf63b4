"""DuckDB SQL equivalents of the results returned by `facetwire.plans.tweets`."""

from facetwire.plans import shared_sql as shared
from facetwire.plans.shared_sql import DAY, TAGS, distinct_posts, tweet_facets, words

TWEET_FACETS = f"SELECT * FROM {tweet_facets()}"

FACETS_BY_REPORT = f"SELECT * FROM {tweet_facets(keys='report,')}"

DISTINCT_TWEETS = f"""
SELECT id, created_at, screen_name, text, source, lang, in_reply_to_screen_name,
    len(hashtag_entities)::INT AS n_hashtags, len(user_mention_entities)::INT AS n_mentions,
    len(media_entities)::INT AS n_media, copies
FROM {distinct_posts()}
"""

WORD_COUNTS = f"""
SELECT word, count(*) AS n, count(DISTINCT post) AS n_posts
FROM (SELECT post, unnest({words("text")}) AS word FROM (SELECT row_number() OVER () AS post, text FROM {distinct_posts()}))
GROUP BY word HAVING n >= 2
"""

CLIENT_APP_COUNTS = f"""
SELECT {shared.APP_NAME} AS app, count(*) AS n, count(DISTINCT screen_name) AS n_users,
    count(*) / (SELECT count(*) FROM {distinct_posts()}) AS share
FROM {distinct_posts()} GROUP BY app HAVING length(app) >= 3 AND n >= 2
"""

DISTINCTIVE_WORDS = f"""
WITH counts AS (
    SELECT report, word, count(*) AS n
    FROM (SELECT report, unnest({words("text")}) AS word FROM {distinct_posts(keys="report,")}) GROUP BY ALL),
scored AS (
    SELECT *, round(n * ln((SELECT count(DISTINCT report) FROM tweets) / n_reports), 6) AS score
    FROM counts JOIN (SELECT word, count(*) AS n_reports FROM counts GROUP BY word) USING (word))
SELECT report, row_number() OVER (PARTITION BY report ORDER BY score DESC, word)::INT AS rank,
    word, n, n_reports, score
FROM scored WHERE n >= 2 AND score > 0 QUALIFY rank <= 20
"""

TOP_RETWEETS = """
SELECT report, row_number() OVER (PARTITION BY report ORDER BY n DESC, original_author, body)::INT AS rank,
    * EXCLUDE (report)
FROM (
    SELECT report, lower(text[5:strpos(text, ': ') - 1]) AS original_author,
        substr(text, strpos(text, ': ') + 2) AS body, count(DISTINCT id) AS n, count(DISTINCT user_id) AS n_users,
        min(created_at) AS first_at, max(created_at) AS last_at
    FROM tweets WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: ') GROUP BY ALL)
WHERE n >= 2 QUALIFY rank <= 20
"""

MEDIA_SPREAD = """
SELECT url, count(DISTINCT id) AS n_tweets, count(DISTINCT user_id) AS n_users,
    count(DISTINCT report) AS n_reports, min(created_at) AS first_at, max(created_at) AS last_at,
    first(id ORDER BY created_at, id, user_id) AS first_tweet_id,
    first(user_id ORDER BY created_at, id, user_id) AS first_user_id,
    count(DISTINCT id) FILTER (age < 86400000) AS n_first_day
FROM (
    SELECT m.media_url_https AS url, id, user_id, report, created_at,
        created_at - min(created_at) OVER (PARTITION BY m.media_url_https) AS age
    FROM tweets, unnest(media_entities) AS _(m))
WHERE url <> '' GROUP BY url HAVING n_tweets >= 2
"""

LINKED_SITES = rf"""
WITH sites AS (
    SELECT DISTINCT report, id, regexp_extract(lower(link), '^https?://(www\.)?([a-z0-9-]+(\.[a-z0-9-]+)+)', 2) AS site
    FROM {shared.TWEET_LINKS})
SELECT report, row_number() OVER (PARTITION BY report ORDER BY n DESC, site)::INT AS rank, site, n
FROM (SELECT report, site, count(*) AS n FROM sites GROUP BY ALL) WHERE site <> '' AND n >= 2 QUALIFY rank <= 20
"""

TWEET_LISTING = f"""
SELECT id, screen_name, {shared.clean_text("raw")} AS text,
    'https://twitter.com/' || screen_name || '/status/' || id AS url,
    '<a href="' || url || '">' || screen_name || '</a>: ' || text AS html
FROM (SELECT DISTINCT id, author.screen_name, text AS raw FROM tweets)
"""

MEDIA_LISTING = f"""
SELECT report, row_number() OVER (PARTITION BY report ORDER BY n DESC, item)::INT AS rank, item AS url, n,
    '<p><img src="' || item || '" /></p>' AS html
FROM ({FACETS_BY_REPORT}) WHERE facet = 'media' QUALIFY rank <= 6
"""

TOP_USERS_DICTIONARY_ORDER = f"""
SELECT report, facet,
    row_number() OVER (PARTITION BY report, facet ORDER BY n DESC, icu_sort_key(lower(item), 'en'), item)::INT AS rank,
    item, n
FROM ({FACETS_BY_REPORT}) WHERE facet IN ('users', 'users_mentions') QUALIFY rank <= 20
"""

_MONTHLY = "(SELECT *, date_trunc('month', file_day)::DATE AS month FROM tweets)"
PANEL_RANK_CHANGES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report, month, facet ORDER BY n DESC, item)::INT AS rank
    FROM {tweet_facets(_MONTHLY, "report, month,")} WHERE facet IN ('hashtags', 'users', 'users_mentions')),
earlier AS (
    SELECT report, (month + INTERVAL 1 MONTH)::DATE AS month, facet, item, rank AS prev_rank, n AS prev_n FROM ranked),
months AS (SELECT DISTINCT report, month FROM {_MONTHLY}),
compared AS (SELECT b.* FROM months a JOIN months b ON a.report = b.report AND a.month + INTERVAL 1 MONTH = b.month)
SELECT report, strftime(month, '%Y/%m') AS period, facet, item, rank, n, prev_rank, prev_n,
    CASE WHEN prev_rank IS NULL OR prev_rank > 20 THEN 'entered' WHEN rank IS NULL OR rank > 20 THEN 'left'
        WHEN rank < prev_rank THEN 'up' WHEN rank > prev_rank THEN 'down' ELSE 'same' END AS move
FROM (SELECT * FROM ranked FULL JOIN earlier USING (report, month, facet, item)) JOIN compared USING (report, month)
WHERE rank <= 20 OR prev_rank <= 20
"""

TOP_MENTIONS_WITH_PROFILES = f"""
WITH mentioned AS (
    SELECT report, row_number() OVER (PARTITION BY report ORDER BY n DESC, item)::INT AS rank, item, n
    FROM ({FACETS_BY_REPORT}) WHERE facet = 'users_mentions' QUALIFY rank <= 20)
SELECT mentioned.*, user_id, name, location, followers_count
FROM mentioned LEFT JOIN {shared.LATEST_PROFILES} ON {shared.lower("screen_name")} = {shared.lower("item")}
QUALIFY row_number() OVER (PARTITION BY report, rank ORDER BY tweet_id DESC, user_id DESC) = 1
"""

HASHTAG_CONCENTRATION = f"""
WITH panel AS (
    SELECT report, row_number() OVER (PARTITION BY report ORDER BY n DESC, item)::INT AS rank, item AS tag, n
    FROM ({FACETS_BY_REPORT}) WHERE facet = 'hashtags' QUALIFY rank <= 20),
authors AS (
    SELECT report, {shared.lower("h.text")} AS tag, screen_name, count(*) AS uses
    FROM {distinct_posts(keys="report,")}, unnest(hashtag_entities) AS _(h) WHERE screen_name IS NOT NULL GROUP BY ALL)
SELECT report, rank, tag, n, count(uses) AS n_authors, first(screen_name ORDER BY uses DESC, screen_name) AS top_author,
    max(uses) / n AS top_author_share
FROM panel LEFT JOIN authors USING (report, tag) GROUP BY report, rank, tag, n
"""

TRENDING_HASHTAGS = f"""
WITH daily AS (SELECT day, tag, count(DISTINCT id) AS n FROM {TAGS} GROUP BY ALL),
scored AS (
    SELECT d.day, d.tag, d.n, coalesce(sum(p.n), 0)::BIGINT AS prior_n, (7 * d.n + 7) / (prior_n + 7) AS score
    FROM daily d LEFT JOIN daily p ON p.tag = d.tag AND d.day - p.day BETWEEN 1 AND 7
    WHERE d.n >= 2 GROUP BY d.day, d.tag, d.n)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, tag)::INT AS rank, tag, n, prior_n, score
FROM scored QUALIFY rank <= 20
"""

HASHTAG_PAIRS = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS total FROM (SELECT DISTINCT id, tag FROM {TAGS}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n, a.total AS n_a, b.total AS n_b,
    count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.total * b.total) AS lift
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.total, b.total HAVING n >= 2
"""

PERIOD_SELECTION = f"""
WITH volumes AS (
    SELECT request_id, count(DISTINCT file_day) AS files, count(*) AS selected, count(DISTINCT id) AS ids
    FROM {shared.REQUESTED_TWEETS} GROUP BY request_id)
SELECT request_id, yyyy || '/' || mm || if(dd = '*', '', '/' || dd) AS period,
    'Twitter/' || report || ' ' || period AS title,
    string_split(report, '/')[-1] || '_' || replace(period, '/', '-') || '.html' AS page_name,
    coalesce(files, 0) AS n_files, coalesce(selected, 0) AS n_rows, coalesce(ids, 0) AS n_ids
FROM report_requests LEFT JOIN volumes USING (request_id)
"""

TWEETS_BY_LOCAL_DAY = f"""
SELECT *, sum(n) OVER (PARTITION BY zone ORDER BY day)::BIGINT AS running_n
FROM (
    SELECT zone, timezone(zone, timezone('UTC', epoch_ms(created_at)))::DATE AS day, count(*) AS n
    FROM {distinct_posts()}, (VALUES ('UTC'), ('Europe/Paris'), ('America/New_York')) AS zones(zone) GROUP BY ALL)
"""

ACTIVITY_BY_HOUR = """
WITH counts AS (
    SELECT report, isodow(epoch_ms(created_at)) AS weekday, hour(epoch_ms(created_at)) AS hour, count(*) AS tweets
    FROM (SELECT DISTINCT report, id, created_at FROM tweets) GROUP BY ALL),
week AS (SELECT * FROM (SELECT DISTINCT report FROM tweets), range(1, 8) AS d(weekday), range(24) AS h(hour))
SELECT report, weekday::INT AS weekday, hour::INT AS hour, coalesce(tweets, 0) AS n,
    n / sum(tweets) OVER (PARTITION BY report) AS share
FROM week LEFT JOIN counts USING (report, weekday, hour)
"""

VOLUME_ROLLUP = f"""
SELECT CASE grouping(report, month, day)
        WHEN 7 THEN 'all' WHEN 5 THEN 'month' WHEN 3 THEN 'report' WHEN 1 THEN 'report_month' ELSE 'report_day'
    END AS level,
    report, month, day, count(*) AS n_rows, count(DISTINCT id) AS n_tweets, count(DISTINCT user_id) AS n_authors,
    count(DISTINCT id) FILTER (in_reply_to_screen_name IS NOT NULL) AS n_replies
FROM (SELECT *, {DAY} AS day, strftime(day, '%Y/%m') AS month FROM tweets)
GROUP BY GROUPING SETS ((), (month), (report), (report, month), (report, month, day)) HAVING n_rows > 0
"""

VOLUME_SPIKES = f"""
WITH daily AS (SELECT report, {DAY} AS day, count(DISTINCT id) AS ids FROM tweets GROUP BY ALL),
calendar AS (
    SELECT report, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY report),
series AS (SELECT report, day, coalesce(ids, 0) AS n FROM calendar LEFT JOIN daily USING (report, day)),
history AS (
    SELECT d.*, p.n AS earlier, median(p.n) OVER (PARTITION BY d.report, d.day) AS baseline
    FROM series d JOIN series p ON p.report = d.report AND d.day - p.day BETWEEN 1 AND 14),
judged AS (
    SELECT report, day, n, baseline, median(abs(earlier - baseline)) AS spread
    FROM history GROUP BY ALL HAVING count(*) = 14),
leaders AS (
    SELECT report, day, first(tag ORDER BY ids DESC, tag) AS top_tag
    FROM (SELECT report, day, tag, count(DISTINCT id) AS ids FROM {TAGS} GROUP BY ALL) GROUP BY ALL)
SELECT * FROM judged LEFT JOIN leaders USING (report, day) WHERE n - baseline > 3 * greatest(spread, 1)
"""
