"""Build tweet report panels for any number of searches, timelines and periods in a single run.

    <target>/facets/report=<report>/period=<period>/                  all facet counts
    <target>/panels/report=<report>/period=<period>/request_id=<id>/  panels, in a single file
    <target>/tweets/report=<report>/period=<period>/                  tweet listing, if requested
    <target>/bad_lines/file_day=<day>/                                raw lines that are not valid tweets

A run overwrites only the partitions for its own reports and periods. Monthly (2024-03) and daily
(2024-03-05) periods are sibling partitions, so a monthly run preserves existing daily outputs.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, substr, when

from facetwire.analytics.listings import build_tweet_listing
from facetwire.functions.dates import month_period
from facetwire.operators.facets import TWEET_FACETS, WORDS, count_tweet_facets
from facetwire.operators.panels import (
    PICTURES,
    TOP_TWEET_ITEMS,
    TWEET_SERIES,
    build_panels,
    fill_empty_panels,
    rank_panels,
    tweet_panels,
)
from facetwire.operators.periods import (
    PERIOD_KEYS,
    hyphenate_period,
    collect_periods,
    period,
    select_periods,
)
from facetwire.operators.ranking import GROUP_LIMIT_THRESHOLD
from facetwire.operators.skew import SkewAwareJoin, skew_aware_join
from facetwire.scratch import materialize
from facetwire.session import run_concurrently
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sinks.quarantine import decode_and_quarantine_tweets
from facetwire.sources.lines import read_lines
from facetwire.sources.tables import SCHEMAS, TIMELINES
from facetwire.sources.tweet_archive import read_tweet_lines, with_report_and_day

PANEL_FACETS = tuple(facet for facet in TWEET_FACETS if facet is not WORDS)
PANEL_ORDER = ("panel", "rank")


class TweetReports(NamedTuple):
    """`panels` are keyed by request_id and `listing` by the `PERIOD_KEYS` of the `requests`."""

    requests: DataFrame
    panels: DataFrame
    listing: DataFrame


def create_single_request(
    spark: SparkSession,
    report: str,
    year: str,
    month: str,
    day: str,
    top: int | None,
    with_tweets: bool,
) -> DataFrame:
    return spark.createDataFrame(
        [(1, report, year, month, day, top, with_tweets)], SCHEMAS["report_requests"]
    )


def read_requested_tweets(archive: str, requests: DataFrame, target: str) -> DataFrame:
    """Read only the raw archive files covered by `requests`, decoding each tweet once."""
    return decode_and_quarantine_tweets(
        read_tweet_lines(requests.sparkSession, archive, collect_periods(requests)),
        target,
    )


def read_timelines(
    spark: SparkSession, archive: str, target: str, year: str = "*", month: str = "*"
) -> DataFrame:
    """Read all timeline tweets from a raw archive, for one month or all months (the default)."""
    lines = read_lines(spark, [f"{archive}/{TIMELINES}*/{year}/{month}"])
    return decode_and_quarantine_tweets(with_report_and_day(lines, archive), target)


def rank_periods(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank each requested period once. Only periods with a large or unlimited `top_n` need a full sort."""
    top_n = col("top_n")
    needs_full_sort = top_n.isNull() | (
        top_n > int(counts.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD))
    )
    max_top_n = requests.agg(F.max(when(~needs_full_sort, top_n))).first()[0] or 0
    periods = requests.groupBy(*PERIOD_KEYS).agg(
        bool_or(needs_full_sort).alias("long_list")
    )
    is_unlimited = col("long_list") & (col("facet") != PICTURES.facet)
    return rank_panels(
        skew_aware_join(counts, periods, PERIOD_KEYS),
        PERIOD_KEYS,
        tweet_panels(max_top_n),
        is_unlimited,
    )


def _build_request_panels(counts: DataFrame, requests: DataFrame) -> DataFrame:
    top_n = col("top_n")
    ranked = rank_periods(counts, requests)
    is_included = (
        col("panel").isin(TWEET_SERIES.title, PICTURES.title)
        | top_n.isNull()
        | (col("rank") <= top_n)
    )
    joined = SkewAwareJoin.measure(counts, requests, PERIOD_KEYS).join(ranked, requests)
    top_items = joined.filter(is_included).select(
        "request_id", *PANEL_ORDER, "item", "n"
    )
    return materialize(
        fill_empty_panels(top_items, requests.select("request_id"), tweet_panels())
    )


def _build_request_listing(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    return build_tweet_listing(
        select_periods(tweets, requests.filter("with_tweets")), *PERIOD_KEYS
    )


def _with_period_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("period", hyphenate_period(period())).drop("yyyy", "mm", "dd")


def build_tweet_reports(tweets: DataFrame, requests: DataFrame) -> TweetReports:
    """Build a report for each request without writing any output."""
    counts = materialize(
        count_tweet_facets(select_periods(tweets, requests), PERIOD_KEYS, PANEL_FACETS)
    )
    return TweetReports(
        requests,
        _build_request_panels(counts, requests),
        _build_request_listing(tweets, requests),
    )


def write_tweet_reports(
    tweets: DataFrame, requests: DataFrame, target: str
) -> TweetReports:
    """Build and write a report for each request."""
    spark = tweets.sparkSession
    request_partitions = _with_period_partition(requests).select(
        "report", "period", "request_id"
    )
    overwrite_scope = request_partitions.drop("request_id").distinct()

    def write_table(df: DataFrame, name: str, *keys: str, **options) -> None:
        PartitionedTable(
            spark,
            f"{target}/{name}",
            df.schema,
            [*overwrite_scope.columns, *keys],
            **options,
        ).replace(df, overwrite_scope)

    def write_request_panels(counts: DataFrame) -> DataFrame:
        panels = _build_request_panels(counts, requests)
        write_table(
            skew_aware_join(panels, request_partitions, ["request_id"]),
            "panels",
            "request_id",
            order=PANEL_ORDER,
            one_file=True,
        )
        return panels

    counts, listing = run_concurrently(
        spark,
        lambda: materialize(
            count_tweet_facets(select_periods(tweets, requests), PERIOD_KEYS)
        ),
        lambda: materialize(_build_request_listing(tweets, requests)),
    )
    panels, *_ = run_concurrently(
        spark,
        partial(write_request_panels, counts),
        partial(write_table, _with_period_partition(counts), "facets", order=["facet"]),
        partial(write_table, _with_period_partition(listing), "tweets", order=["id"]),
    )
    return TweetReports(requests, panels, listing)


def run_tweet_report(
    spark: SparkSession,
    archive: str,
    target: str,
    year: str,
    month: str,
    day: str,
    report: str,
    top: int | None = TOP_TWEET_ITEMS,
    with_tweets: bool = False,
) -> TweetReports:
    """Write one daily report from the raw archive, or a monthly one if `day` is *. `top=None` includes all items."""
    request = create_single_request(spark, report, year, month, day, top, with_tweets)
    return write_tweet_reports(
        read_requested_tweets(archive, request, target), request, target
    )


def run_timeline_reports(
    spark: SparkSession, archive: str, target: str, year: str = "*", month: str = "*"
) -> DataFrame:
    """Write reports for every timeline in the raw archive, for one month or all months (the default)."""
    return write_timeline_reports(
        read_timelines(spark, archive, target, year, month), target
    )


def write_timeline_reports(tweets: DataFrame, target: str) -> DataFrame:
    """Write and return the monthly panels for every timeline in `tweets`, with no top-N limit.

    Output goes to `<target>/panels/period=<month>/`, overwriting existing panels for the same account and month.
    """
    keys = ["account", "period"]
    timelines = tweets.filter(col("report").startswith(TIMELINES)).withColumns(
        {
            "account": substr("report", lit(len(TIMELINES) + 1)),
            "period": month_period("file_day"),
        }
    )
    counts = materialize(count_tweet_facets(timelines, keys, PANEL_FACETS))
    return save_panels(
        build_panels(counts, timelines.select(*keys).distinct(), tweet_panels(None)),
        "account",
        target,
    )


def save_panels(panels: DataFrame, report_col: str, target: str) -> DataFrame:
    """Overwrite stored panels only for the (`report_col`, `period`) pairs present in `panels`.

    There are too many timelines to partition by name, so they are sorted by name within each period partition.
    """
    panels = materialize(panels)
    output = panels.withColumn("period", hyphenate_period(col("period")))
    table = PartitionedTable(
        panels.sparkSession,
        f"{target}/panels",
        panels.schema,
        ["period"],
        [report_col, *PANEL_ORDER],
    )
    table.replace(output, output.select(report_col, "period").distinct())
    return panels
