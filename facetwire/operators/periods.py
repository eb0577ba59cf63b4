"""Resolve report requests to periods and select the matching archive rows.

A request specifies a report and a day, or a whole month if its day is *. These values are compared
with the archive's folder names as strings, so an unpadded month such as "3" matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    last_day,
    lit,
    nullif,
    sequence,
    substring_index,
    translate,
    when,
)

from facetwire.functions.formats import render_template
from facetwire.operators.skew import skew_aware_join
from facetwire.session import INLINE_VALUES, get_size_limit
from facetwire.sources.lines import WHOLE_MONTH

PERIOD_KEYS = ("report", "yyyy", "mm", "dd")
# Beyond this many requested folders, listing the whole archive is faster than looking each one up.
MAX_LISTED_FOLDERS = 100_000

# Title and file name templates for published tweet reports.
REPORT_TITLE = "Twitter/{report} {period}"
PAGE_NAME = "{name}_{period}.html"


def period() -> Column:
    """Format a request's period as yyyy/mm or yyyy/mm/dd."""
    return concat_ws("/", "yyyy", "mm", nullif(col("dd"), lit(WHOLE_MONTH)))


def hyphenate_period(period_text: Column) -> Column:
    """Replace a period's slashes with hyphens for use in file and folder names."""
    return translate(period_text, "/", "-")


def with_report_names(requests: DataFrame) -> DataFrame:
    """Add each request's `period`, `title` and `page_name`."""
    page_name = render_template(
        PAGE_NAME,
        name=substring_index("report", "/", -1),
        period=hyphenate_period(period()),
    )
    return requests.withColumns(
        {
            "period": period(),
            "title": render_template(REPORT_TITLE, period=period()),
            "page_name": page_name,
        }
    )


def _periods_with_days(requests: DataFrame) -> DataFrame:
    """Return the distinct periods that are a valid day or month, each with an array of its `days`."""
    is_whole_month = col("dd") == WHOLE_MONTH
    date_text = concat_ws(
        "-", "yyyy", "mm", when(is_whole_month, "01").otherwise(col("dd"))
    )
    start_date = when(
        date_text.rlike(r"\A\d{4}-\d\d-\d\d\z"), date_text.try_cast("date")
    )
    days = sequence(
        start_date, when(is_whole_month, last_day(start_date)).otherwise(start_date)
    )
    return (
        requests.select(*PERIOD_KEYS)
        .distinct()
        .withColumn("days", days)
        .dropna(subset="days")
    )


def _collect_if_small(periods: DataFrame, max_rows: int) -> list[Row] | None:
    period_rows = periods.take(max_rows + 1)
    return period_rows if len(period_rows) <= max_rows else None


def collect_periods(requests: DataFrame) -> list[Row] | None:
    """Collect the `PERIOD_KEYS` of each requested period, or return None above `MAX_LISTED_FOLDERS` periods."""
    return _collect_if_small(
        _periods_with_days(requests).drop("days"), MAX_LISTED_FOLDERS
    )


def select_periods(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each row once per requested period it falls in, with that period's `PERIOD_KEYS`.

    Requests are deduplicated by period, so a row is selected at most twice: for its day and for
    its month. A short list of periods is also pushed down as a filter so that the scan can prune
    partitions and row groups.
    """
    join_keys = ["report", "file_day"]
    periods = _periods_with_days(requests)
    period_days = periods.select(*PERIOD_KEYS, explode("days").alias("file_day"))
    period_rows = _collect_if_small(
        periods, get_size_limit(requests.sparkSession, INLINE_VALUES)
    )
    if period_rows is None:
        return skew_aware_join(tweets, period_days, join_keys)
    reports = {row.report for row in period_rows}
    days = {day for row in period_rows for day in row.days}
    is_requested = col("report").isin(sorted(reports)) & col("file_day").isin(
        sorted(days)
    )
    return tweets.filter(is_requested).join(broadcast(period_days), join_keys)
