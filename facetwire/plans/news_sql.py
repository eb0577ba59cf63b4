"""DuckDB reference queries for `facetwire.plans.news`."""

from facetwire.plans import shared_sql as shared
from facetwire.plans.shared_sql import ALL_ITEMS, DAY, news, words

NEWS_LISTING = f"""
SELECT file_day,
    concat('<h2>', title, ' (', category, ')</h2><i>', source, ', ', pub_date, '</i><br />', description,
        ' <a href=' || nullif(link, '') || '>details</a>') AS html
FROM {news()} WHERE title <> ''
"""

_MONTHLY_LINES = """(
    SELECT strftime(file_day, '%Y/%m') AS period, line, min(file_day) AS file_day FROM rss_lines GROUP BY ALL)"""
RSS_MONTH_FACETS = (
    f"SELECT * FROM {shared.news_facets(news(_MONTHLY_LINES), 'period,')}"
)

NEWS_LINK_HISTORY = f"""
WITH linked AS MATERIALIZED (SELECT * FROM {news()} WHERE link <> ''),
spans AS (
    SELECT link, min(file_day) AS first_day, max(file_day) AS last_day, count(DISTINCT file_day)::INT AS n_days,
        count(DISTINCT json_array(title, description))::INT AS n_versions
    FROM linked GROUP BY link),
latest AS (
    SELECT link, title, description, category, source FROM linked
    QUALIFY row_number() OVER (
        PARTITION BY link ORDER BY file_day DESC, title DESC NULLS LAST, description DESC NULLS LAST,
            category DESC NULLS LAST, source DESC NULLS LAST) = 1)
SELECT * FROM spans JOIN latest USING (link)
"""

FEED_HEALTH = f"""
SELECT source, count(*) AS n_news, count(DISTINCT file_day)::INT AS n_days,
    count(*) FILTER (coalesce(title, '') = '') AS n_no_title, count(*) FILTER (coalesce(link, '') = '') AS n_no_link,
    count(*) FILTER (undated) AS n_no_date, count(*) FILTER (pub_date IS NULL) AS n_bad_date,
    median(file_day - pub_date) FILTER (NOT undated) AS median_delay_days,
    ((SELECT max(file_day) FROM rss_lines) - max(file_day))::INT AS silent_days
FROM {news()} GROUP BY source
"""

SYNDICATED_HEADLINES = f"""
SELECT array_to_string({words("title")}, ' ') AS headline, count(DISTINCT source) AS n_sources,
    count(DISTINCT nullif(link, '')) AS n_links, min(file_day) AS first_day, max(file_day) AS last_day,
    first(source ORDER BY file_day, source) AS first_source
FROM {news()} WHERE source <> '' GROUP BY headline HAVING headline <> '' AND n_sources >= 2
"""

NEWS_SHARED_IN_TWEETS = f"""
SELECT link, first_day, count(DISTINCT id) AS n_tweets, count(DISTINCT user_id) AS n_users,
    min(created_at) AS first_tweet_at
FROM (SELECT link, min(file_day) AS first_day FROM {news()} WHERE link <> '' GROUP BY link)
LEFT JOIN {shared.TWEET_LINKS} USING (link) GROUP BY ALL
"""

KEYWORD_ITEMS = f"SELECT * FROM {shared.KEYWORD_ITEMS}"

KEYWORD_REPORT_PANELS = "SELECT * FROM " + shared.panels(
    counts=shared.KEYWORD_FACETS,
    reports="(SELECT DISTINCT word FROM watch_words)",
    keys="word,",
    layout="(VALUES ('Top words', 'words'), ('Top sources', 'sources'), ('news by day', 'days'))",
    top="20",
)

_ORIGIN_COUNTS = "count(*) FILTER (origin = 'tweet'), count(*) FILTER (origin = 'rss')"
KEYWORD_SHARE_OF_VOICE = f"""
WITH found(word, day, n_tweets, n_news) AS (
    SELECT word, try_cast(day AS DATE), {_ORIGIN_COUNTS} FROM {shared.KEYWORD_ITEMS} GROUP BY ALL),
totals(day, all_tweets, all_news) AS (SELECT try_cast(day AS DATE), {_ORIGIN_COUNTS} FROM {ALL_ITEMS} GROUP BY ALL)
SELECT *, n_tweets / nullif(all_tweets, 0) AS tweet_share, n_news / nullif(all_news, 0) AS news_share
FROM found JOIN totals USING (day)
"""

KEYWORD_LEAD_LAG = f"""
WITH found(word, day, tweets, news) AS (
    SELECT word, try_cast(day AS DATE), {_ORIGIN_COUNTS} FROM {shared.KEYWORD_ITEMS} GROUP BY ALL),
watched AS (SELECT DISTINCT word FROM watch_words),
span AS (SELECT unnest(generate_series(min({DAY}), max({DAY}), INTERVAL 1 DAY))::DATE AS day FROM tweets),
series AS MATERIALIZED (
    SELECT word, day, coalesce(tweets, 0) AS tweets, coalesce(news, 0) AS news
    FROM (SELECT * FROM watched, span) LEFT JOIN found USING (word, day)),
paired AS (SELECT a.word, b.day - a.day AS lag_days, a.news, b.tweets FROM series a JOIN series b USING (word))
SELECT word, lag_days::INT AS lag_days, count(news)::INT AS n_days,
    if(min(news) < max(news) AND min(tweets) < max(tweets), round(corr(news, tweets), 9) + 0, NULL) AS correlation
FROM (SELECT * FROM watched, range(-3, 4) AS lags(lag_days)) LEFT JOIN paired USING (word, lag_days) GROUP BY ALL
"""

KEYWORD_ASSOCIATED_WORDS = f"""
WITH found AS MATERIALIZED {shared.KEYWORD_ITEMS},
background AS MATERIALIZED {ALL_ITEMS},
together AS (
    SELECT word, term, count(*) AS n
    FROM (SELECT word, unnest(list_distinct({words("text")})) AS term FROM found) GROUP BY ALL),
usual AS (
    SELECT term, count(*) AS n_all
    FROM (SELECT unnest(list_distinct({words("text")})) AS term FROM background) GROUP BY ALL),
scored AS (
    SELECT word, term, n, n_all, (n * total - m * n_all) / total AS excess
    FROM together JOIN usual USING (term) JOIN (SELECT word, count(*) AS m FROM found GROUP BY word) USING (word),
        (SELECT count(*) AS total FROM background))
SELECT word, row_number() OVER (PARTITION BY word ORDER BY excess DESC, term)::INT AS rank, term, n, n_all, excess
FROM scored WHERE n >= 2 AND excess > 0 AND term <> {shared.lower("word")} QUALIFY rank <= 20
"""
