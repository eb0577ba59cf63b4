"""DuckDB SQL fragments shared by multiple queries. Relations are parenthesised subqueries."""

from __future__ import annotations

SPACES = r"\pZ\t-\r\x1c-\x1f\x{85}"
DAY = "epoch_ms(created_at)::DATE"
PROFILE = """name, screen_name, location, description, followers_count, friends_count, favourites_count,
    statuses_count, lang, bigger_profile_image_url_https"""


def lower(text: str) -> str:
    """Build a full Unicode lowercase expression; DuckDB's `lower` does not special-case dotted I or final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'SS'))"


def clean_text(text: str) -> str:
    return f"""replace(translate({text}, '"''' || chr(10) || chr(9) || chr(13), '     '), '  ', ' ')"""


def words(text: str) -> str:
    without_urls = f"regexp_replace({text}, 'http?://.+', '', 'g')"
    normalized = rf"""translate({lower(without_urls)}, '0123456789!"#''(),-./:?@\', repeat(' ', 24))"""
    return f"regexp_extract_all({normalized}, '[^{SPACES}]{{3,}}')"


def distinct_posts(source: str = "tweets", keys: str = "") -> str:
    """Build a subquery that deduplicates posts and counts their occurrences.

    Throughout this module, `keys` is either empty or a comma-separated column list with a trailing comma.
    """
    return f"""(
        SELECT {keys} id, created_at, author.screen_name AS screen_name, text, source, lang,
            in_reply_to_screen_name, hashtag_entities, user_mention_entities, media_entities, count(*) AS copies
        FROM {source} GROUP BY ALL)"""


APP_NAME = r"regexp_replace(source, '<a href=.+>(.+)</a>', '\1', 'g')"


def tweet_facets(source: str = "tweets", keys: str = "", min_count: int = 2) -> str:
    return f"""(
        WITH post AS MATERIALIZED {distinct_posts(source, keys)}
        SELECT {keys} facet, item, count(*) AS n
        FROM (
            SELECT {keys} 'tweets_by_day' AS facet, {DAY}::VARCHAR AS item FROM post
            UNION ALL SELECT {keys} 'hashtags', {lower("h.text")} FROM post, unnest(hashtag_entities) AS _(h)
            UNION ALL SELECT {keys} 'langs', lang FROM post
            UNION ALL SELECT {keys} 'reply_to_user', in_reply_to_screen_name FROM post
            UNION ALL SELECT {keys} 'sources', {APP_NAME} FROM post
            UNION ALL SELECT {keys} 'words', unnest({words("text")}) FROM post
            UNION ALL SELECT {keys} 'users', screen_name FROM post
            UNION ALL SELECT {keys} 'users_mentions', m.screen_name FROM post, unnest(user_mention_entities) AS _(m)
            UNION ALL SELECT {keys} 'media', m.media_url_https FROM post, unnest(media_entities) AS _(m))
        WHERE length(item) >= if(facet = 'langs', 2, 3)
        GROUP BY ALL HAVING count(*) >= {min_count})"""


def news_facets(source: str, keys: str) -> str:
    return f"""(
        SELECT {keys} facet, item, count(*) AS n
        FROM (
            SELECT {keys} unnest(['language', 'source', 'category', 'pubDate']) AS facet,
                unnest([language, source, category, pub_date::VARCHAR]) AS item
            FROM {source})
        GROUP BY ALL)"""


TWEET_PANELS = """(VALUES
    ('Top Hashtags', 'hashtags'), ('Top Mentions', 'users_mentions'), ('Top users', 'users'),
    ('Reply to users', 'reply_to_user'), ('Top sources', 'sources'), ('Languages', 'langs'),
    ('Top Media', 'media'), ('tweets by day', 'tweets_by_day'))"""


def panels(counts: str, reports: str, keys: str, layout: str, top: str) -> str:
    """Build a subquery of ranked panel items. `reports` has one row per report; `top` may reference its columns."""
    return f"""(
        WITH wanted AS (SELECT * FROM {reports}, {layout} AS layout(panel, facet)),
        ranked AS (
            SELECT {keys} panel, item, n,
                row_number() OVER (
                    PARTITION BY {keys} panel
                    ORDER BY if(panel LIKE '% by day', 0, n) DESC, item NULLS LAST, n DESC) AS place
            FROM wanted JOIN {counts} USING ({keys} facet)
            QUALIFY panel LIKE '% by day' OR coalesce(place <= if(panel = 'Top Media', 6, {top}), true))
        SELECT {keys} panel, coalesce(place, 1)::INT AS rank, item, n
        FROM wanted LEFT JOIN ranked USING ({keys} panel))"""


def news_panels(counts: str) -> str:
    """Build a complete SELECT statement for the report title and panels of each day in the news archive."""
    layout = """(VALUES ('Top Languages', 'language'), ('Top Sources', 'source'), ('Top categories', 'category'),
        ('news by day', 'pubDate'))"""
    ranked = panels(
        counts,
        "(SELECT DISTINCT file_day FROM rss_lines)",
        "file_day,",
        layout,
        top="10",
    )
    return f"SELECT file_day, strftime(file_day, 'Web News %Y/%m/%d') AS title, panel, rank, item, n FROM {ranked}"


TAGS = f"""(
    SELECT id, report, created_at, file_day, {DAY} AS day, {lower("h.text")} AS tag
    FROM tweets, unnest(hashtag_entities) AS _(h) WHERE h.text IS NOT NULL)"""

TWEET_LINKS = f"""(
    SELECT * FROM (SELECT *, unnest(regexp_split_to_array(text, '[{SPACES}]')) AS link FROM tweets)
    WHERE link LIKE 'http://%' OR link LIKE 'https://%')"""

NEWEST_PROFILE_FIRST = "id DESC, file_day DESC, " + ", ".join(
    f"author.{field.strip()} DESC NULLS LAST" for field in PROFILE.split(",")
)
LATEST_PROFILES = f"""(
    SELECT id AS tweet_id, user_id, author.* FROM tweets
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_PROFILE_FIRST}) = 1)"""

REQUESTED_TWEETS = """(
    SELECT request_id, t.* FROM report_requests r JOIN tweets t
    ON t.report = r.report AND strftime(file_day, '%Y') = yyyy AND strftime(file_day, '%m') = mm
        AND dd IN ('*', strftime(file_day, '%d')))"""

JSON_OBJECT = "CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END::JSON"
HAS_REQUIRED_FIELDS = " AND ".join(
    f"json_type(doc, '{path}') LIKE '%BIGINT' AND try_cast(doc ->> '{path}' AS BIGINT) IS NOT NULL"
    for path in ("$.id", "$.createdAt", "$.user.id")
)


def _entities(name: str, fields: str) -> str:
    offsets = "'start': (e ->> 'start')::INT, 'end': (e ->> 'end')::INT"
    return f"[if(e IS NULL, NULL, {{{fields}, {offsets}}}) FOR e IN (doc -> '{name}')::JSON[]]"


_HASHTAG_FIELDS = "'text': e ->> 'text'"
_MENTION_FIELDS = "'screen_name': e ->> 'screenName', 'name': e ->> 'name', 'id': (e ->> 'id')::BIGINT"
_MEDIA_FIELDS = "'media_url_https': e ->> 'mediaURLHttps', 'media_url': e ->> 'mediaURL', 'id': (e ->> 'id')::BIGINT"
DECODED_TWEETS = f"""(
    SELECT (doc ->> 'id')::BIGINT AS id, (doc ->> 'createdAt')::BIGINT AS created_at,
        doc ->> 'text' AS text, doc ->> 'lang' AS lang, doc ->> 'source' AS source,
        doc ->> 'inReplyToScreenName' AS in_reply_to_screen_name,
        (doc ->> 'inReplyToStatusId')::BIGINT AS in_reply_to_status_id,
        {_entities("hashtagEntities", _HASHTAG_FIELDS)} AS hashtag_entities,
        {_entities("userMentionEntities", _MENTION_FIELDS)} AS user_mention_entities,
        {_entities("mediaEntities", _MEDIA_FIELDS)} AS media_entities,
        (u ->> 'id')::BIGINT AS user_id,
        {{'name': u ->> 'name', 'screen_name': u ->> 'screenName', 'location': u ->> 'location',
            'description': u ->> 'description', 'followers_count': (u ->> 'followersCount')::BIGINT,
            'friends_count': (u ->> 'friendsCount')::BIGINT, 'favourites_count': (u ->> 'favouritesCount')::BIGINT,
            'statuses_count': (u ->> 'statusesCount')::BIGINT, 'lang': u ->> 'lang',
            'bigger_profile_image_url_https': u ->> 'biggerProfileImageURLHttps'}} AS author,
        report, file_day
    FROM (SELECT report, file_day, {JSON_OBJECT} AS doc, doc -> 'user' AS u FROM tweet_lines)
    WHERE {HAS_REQUIRED_FIELDS})"""


def _child_text(tag_name: str) -> str:
    first_text = f"arg_min(text, child) FILTER (name = '{tag_name}')"
    return f"if({first_text} IS NULL, '', nullif({first_text}, ''))"


# One row per distinct well-formed line. DuckDB has no XML reader, so lines are tokenized into tags,
# entities and text, and the running nesting depth assigns each token to its child element.
PARSED_LINES = rf"""(
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS nth, line FROM (SELECT DISTINCT line FROM rss_lines)),
    token AS (
        SELECT nth, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (
            SELECT nth, regexp_extract_all(line, '(?s)<!\[CDATA\[.*?\]\]>|<[^<>]*>|&#?\w+;|[^<&]+|.') AS tokens
            FROM numbered)),
    typed AS (
        SELECT nth, place, regexp_extract(token, '^</?([\w:.-]+)', 1) AS name,
            CASE WHEN name = '' OR token LIKE '%/>' THEN 0 WHEN token LIKE '</%' THEN -1 ELSE 1 END AS step,
            CASE WHEN token LIKE '<![CDATA[%]]>' THEN token[10:-4]
                WHEN token LIKE '&#x%' THEN chr(('0' || token[3:-2])::INT)
                WHEN token LIKE '&#%' THEN chr(token[3:-2]::INT)
                WHEN token LIKE '&%' THEN
                    MAP {{'&lt;': '<', '&gt;': '>', '&amp;': '&', '&quot;': '"', '&apos;': ''''}}[token]
                WHEN token NOT LIKE '<%' THEN token END AS text
        FROM token),
    deep AS (SELECT *, sum(step) OVER (PARTITION BY nth ORDER BY place) - (step = 1)::INT AS depth FROM typed),
    nested AS (
        SELECT *,
            count(*) FILTER (depth = 1 AND name <> '' AND step >= 0) OVER (PARTITION BY nth ORDER BY place) AS child,
            lag(name) OVER (PARTITION BY nth, depth ORDER BY place) AS opened
        FROM deep),
    well_formed AS (
        SELECT nth FROM nested GROUP BY nth
        HAVING sum(step) = 0 AND min(depth) = 0 AND bool_and(name <> '' OR text IS NOT NULL)
            AND bool_and(step >= 0 OR name = opened) AND bool_and(depth > 0 OR name <> '' OR trim(text) = '')
            AND count(*) FILTER (depth = 0 AND name <> '' AND step >= 0) = 1),
    children AS (
        SELECT nth, child, arg_min(name, place) AS name,
            coalesce(string_agg(text, '' ORDER BY place) FILTER (depth = 2), '') AS text
        FROM nested SEMI JOIN well_formed USING (nth) GROUP BY nth, child),
    fields AS (
        SELECT nth, {_child_text("rss_language")} AS language, {_child_text("rss_source")} AS source,
            {_child_text("rss_category")} AS category, {_child_text("pubDate")} AS stated, {_child_text("title")} AS title,
            {_child_text("link")} AS link, {_child_text("description")} AS description
        FROM children GROUP BY nth)
    SELECT line, language, source, category, coalesce(length(stated) < 6, true) AS undated,
        if(regexp_full_match(stated[6:16], '\d\d \w+ \d{{4}}'), try_strptime(stated[6:16], '%d %b %Y')::DATE, NULL)
            AS stated_day,
        regexp_replace(title, '[\t\n''"]', ' ', 'g') AS title, link,
        regexp_replace(regexp_replace(description, '<.*?>', '', 'g'), '[\t\n''"]', ' ', 'g') AS description
    FROM fields JOIN numbered USING (nth))"""


def news(lines: str = "(SELECT DISTINCT file_day, line FROM rss_lines)") -> str:
    return f"(SELECT *, if(undated, file_day, stated_day) AS pub_date FROM {lines} JOIN {PARSED_LINES} USING (line))"


ALL_ITEMS = f"""(
    SELECT 'tweet' AS origin, {DAY}::VARCHAR AS day, 'twitter/' || screen_name AS source,
        'https://twitter.com/' || screen_name || '/status/' || id AS link, {clean_text("raw")} AS text, raw
    FROM (SELECT DISTINCT created_at, author.screen_name, id, text AS raw FROM tweets WHERE text IS NOT NULL)
    UNION ALL
    SELECT 'rss', if(undated, 'no date', stated_day::VARCHAR), source, link,
        concat({clean_text("title")}, ': ', {clean_text("description")}), line
    FROM {PARSED_LINES})"""

KEYWORD_ITEMS = f"""(
    SELECT word, origin, day, source, link, text
    FROM (SELECT *, {upper("raw")} AS searched FROM {ALL_ITEMS}), (SELECT DISTINCT word FROM watch_words)
    WHERE if(origin = 'tweet', searched LIKE '%' || {upper("word")} || '%', contains(searched, {upper("word")})))"""

KEYWORD_FACETS = f"""(
    WITH found AS MATERIALIZED {KEYWORD_ITEMS}
    SELECT word, facet, item, count(*) AS n
    FROM (
        SELECT word, 'words' AS facet, unnest({words("text")}) AS item FROM found
        UNION ALL SELECT word, 'days', day FROM found
        UNION ALL SELECT word, 'sources', source FROM found)
    WHERE length(item) >= 3 GROUP BY ALL HAVING count(*) >= 2)"""
