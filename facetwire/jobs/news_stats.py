"""Write daily statistics for the raw news archive as TSV. A rerun overwrites the partitions for its days.

<target>/facets/file_day=<day>/facet=<name>/   n and item, sorted by n descending
<target>/news/file_day=<day>/                  the seven fields of each news item
<target>/bad_lines/file_day=<day>/             Parquet: malformed lines with file and reason
"""

from __future__ import annotations

import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetwire.functions.formats import tsv_line
from facetwire.operators.facets import count_news_facets
from facetwire.scratch import materialize
from facetwire.session import run_concurrently
from facetwire.sinks.quarantine import set_aside
from facetwire.sinks.text_files import write_facets, write_lines
from facetwire.sources.lines import filter_valid_lines
from facetwire.sources.news_archive import (
    NEWS_FIELDS,
    distinct_file_days,
    deduplicate_daily_lines,
    parse_news_lines,
    read_news_lines,
)


class NewsStats(NamedTuple):
    counts: DataFrame
    listing: DataFrame
    n_bad_lines: int


def get_previous_day(run_date: datetime.date | None = None) -> tuple[str, str, str]:
    """Return (year, month, day) for the day before `run_date`, which defaults to today in UTC."""
    previous_day = (
        run_date or datetime.datetime.now(datetime.UTC).date()
    ) - datetime.timedelta(days=1)
    return f"{previous_day.year:04d}", f"{previous_day:%m}", f"{previous_day:%d}"


def run_news_stats(
    spark: SparkSession,
    source: str,
    target: str,
    year: str | None = None,
    month: str | None = None,
    day: str | None = None,
    run_date: datetime.date | None = None,
) -> NewsStats:
    """Process one daily file, or a whole month if `day` is *. Defaults to the day before `run_date`."""
    period = (year, month, day) if day else get_previous_day(run_date)
    if not all(period):
        raise ValueError("a day needs its year and month")
    return write_news_stats(read_news_lines(spark, source, period), target)


def write_news_stats(lines: DataFrame, target: str) -> NewsStats:
    """Compute and write statistics separately for each day with input lines or a source file."""
    parsed = materialize(parse_news_lines(deduplicate_daily_lines(lines)))
    days = distinct_file_days(lines)
    news = filter_valid_lines(parsed)
    listing = news.select(
        "file_day", tsv_line(*NEWS_FIELDS, blanked="\t\n").alias("line")
    )

    def write_counts() -> DataFrame:
        counts = materialize(count_news_facets(news, ["file_day"]))
        write_facets(counts, f"{target}/facets", days, blanked="\t\n\r")
        return counts

    counts, n_bad_lines, _ = run_concurrently(
        lines.sparkSession,
        write_counts,
        partial(set_aside, parsed, f"{target}/bad_lines", days),
        partial(write_lines, listing, col("line"), f"{target}/news", days),
    )
    return NewsStats(counts, listing, n_bad_lines)
