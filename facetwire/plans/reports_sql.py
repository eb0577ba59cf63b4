"""DuckDB SQL equivalents of the results returned by `facetwire.plans.reports`."""

from facetwire.plans import shared_sql as shared
from facetwire.plans.shared_sql import TWEET_PANELS, panels, tweet_facets

TWEET_REPORT_JOB = "SELECT * FROM " + panels(
    counts=tweet_facets(shared.REQUESTED_TWEETS, "request_id,"),
    reports="report_requests",
    keys="request_id,",
    layout=TWEET_PANELS,
    top="top_n",
)

_TIMELINES = """(
    SELECT *, report[11:] AS account, strftime(file_day, '%Y/%m') AS period
    FROM tweets WHERE report LIKE 'timelines/%')"""
TIMELINE_REPORTS_JOB = "SELECT * FROM " + panels(
    counts=tweet_facets(_TIMELINES, "account, period,"),
    reports=f"(SELECT DISTINCT account, period FROM {_TIMELINES})",
    keys="account, period,",
    layout=TWEET_PANELS,
    top="NULL",
)

RSS_REPORT_JOB = shared.news_panels(shared.news_facets(shared.news(), "file_day,"))

KEYWORD_EXTRACT_JOB = f"SELECT * FROM {shared.KEYWORD_FACETS}"

_FIELDS = ", ".join(
    f"{field.strip()}::VARCHAR"
    for field in f"tweet_id, user_id, {shared.PROFILE}".split(",")
)
_PROFILE_LINE = rf"""
    array_to_string([regexp_replace(coalesce(field, 'None'), '[\t\r\n]', ' ', 'g') FOR field IN [{_FIELDS}]], chr(9))"""
USERS_DETAILS_TSV = (
    f"SELECT user_id, {_PROFILE_LINE} AS line FROM {shared.LATEST_PROFILES}"
)

REPORT_PROFILES_JOB = f"""
SELECT report, period, user_id, tweet_id, {_PROFILE_LINE} AS line
FROM (
    SELECT report, concat_ws('/', yyyy, mm, nullif(dd, '*')) AS period, id AS tweet_id, user_id, author.*
    FROM {shared.REQUESTED_TWEETS} JOIN report_requests USING (request_id, report)
    QUALIFY row_number() OVER (PARTITION BY report, period, user_id ORDER BY {shared.NEWEST_PROFILE_FIRST}) = 1)
"""

TIMELINE_HTML_PAGES = f"""
SELECT account, period, account || '_' || replace(period, '/', '-') || '.html' AS page_name,
    'Twitter/timelines/' || account || ' ' || period AS title, panel AS section, count(n) AS n_entries,
    if(panel = 'Top Media', count(n), coalesce(sum(n), 0))::BIGINT AS n_total, min(item) FILTER (rank = 1) AS first_item
FROM ({TIMELINE_REPORTS_JOB}) GROUP BY account, period, panel
"""
