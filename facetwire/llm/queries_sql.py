"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
), records AS (
    SELECT *, payload_bytes >= 100 AND page_id <> first_page AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_page, NULL) AS refers_to,
       coalesce(replace(replace(url, chr(13), '%0D'), chr(10), '%0A'), 'about:blank') AS url, true AS digest_matches
FROM records
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EXACT_COPIES = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM squeezed
"""
