"""The command line: `python -m facetwire <command> --help` describes each job."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from facetwire.analytics.quality import audit_lines
from facetwire.jobs import merge
from facetwire.jobs.compaction import CompactedArchives
from facetwire.jobs.daily_facets import DAYS_PER_BATCH, Backfill, PeriodFacets
from facetwire.jobs.deletions import RetainedTweets
from facetwire.jobs.ingest import (
    ingest_news,
    ingest_news_lines,
    ingest_tweet_lines,
    ingest_tweets,
)
from facetwire.jobs.keyword_extract import run_keyword_extract
from facetwire.jobs.news_report import REPORT_TITLE, run_news_report
from facetwire.jobs.news_stats import run_news_stats, write_news_stats
from facetwire.jobs.pages import publish_news_pages, publish_tweet_pages
from facetwire.jobs.period_stats import write_requested_stats
from facetwire.jobs.saved_report import (
    publish_news_stats,
    publish_tweet_stats,
    run_saved_news_report,
    run_saved_report,
)
from facetwire.jobs.timeline_pages import run_timeline_pages
from facetwire.jobs.tweet_report import (
    read_requested_tweets,
    run_timeline_reports,
    run_tweet_report,
    create_single_request,
)
from facetwire.jobs.tweet_stats import run_tweet_stats
from facetwire.operators.facets import MIN_COUNT
from facetwire.operators.keywords import create_watch_words_df
from facetwire.operators.panels import TOP_NEWS_ITEMS, TOP_TWEET_ITEMS
from facetwire.operators.posts import get_latest_profiles
from facetwire.plans import accounts, archive, estimates, news, reports, tweets
from facetwire.session import build_session
from facetwire.sinks.mail import mail_pages
from facetwire.sinks.quarantine import decode_and_quarantine_tweets
from facetwire.sources.lines import bad_lines
from facetwire.sources.news_archive import read_news_lines
from facetwire.sources.tables import read_table, register_tables
from facetwire.sources.tweet_archive import (
    parse_tweets,
    parse_tweet_lines,
    read_tweet_lines,
)
from facetwire.streaming.base import await_queries
from facetwire.streaming.counts import DailyPanels, FacetCounts, HashtagWindows
from facetwire.streaming.inputs import (
    FILES_PER_BATCH,
    list_archived_days,
    read_news_archive_stream,
    read_tweet_archive_stream,
)
from facetwire.streaming.news import (
    LINK_SALT_BUCKETS,
    KeywordAlerts,
    NewItems,
    NewsTweetMatches,
)
from facetwire.streaming.users import LatestProfiles, PostingSessions

log = logging.getLogger(__name__)

NAMED_QUERIES = {
    name: query
    for module in (tweets, accounts, news, archive, reports, estimates)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}

# Each streaming job with the inputs that its `start` takes.
STREAMS = {
    "facets": (FacetCounts, ["tweet_lines"]),
    "daily-panels": (DailyPanels, ["tweets"]),
    "hashtag-windows": (HashtagWindows, ["tweets"]),
    "profiles": (LatestProfiles, ["tweets"]),
    "sessions": (PostingSessions, ["tweets"]),
    "new-items": (NewItems, ["news_lines"]),
    "keyword-alerts": (KeywordAlerts, ["tweets", "news_lines", "words"]),
    "matches": (NewsTweetMatches, ["tweets", "news_lines", "salts"]),
}


def _top(text: str) -> int | None:
    return None if text in ("", "all") else int(text)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _email_if_requested(
    pages: DataFrame, args: Namespace, subject: str = "title"
) -> None:
    if args.email:
        log.info(
            "mailed %d page(s)",
            mail_pages(pages, args.email, args.sender, args.smtp_host, subject),
        )


def tweet_stats(spark: SparkSession, args: Namespace) -> None:
    """Count the facets of raw tweet files, and save them with the users' profiles."""
    run_tweet_stats(spark, args.source, args.target, args.tweets, args.min_count)


def news_stats(spark: SparkSession, args: Namespace) -> None:
    """Count the facets of daily news files, by default yesterday's, and save them with the news."""
    if args.all_days:
        write_news_stats(read_news_lines(spark, args.source), args.target)
    else:
        run_news_stats(
            spark,
            args.source,
            args.target,
            args.year,
            args.month,
            args.day,
            args.run_date,
        )


def keyword_extract(spark: SparkSession, args: Namespace) -> None:
    """Save the tweets and news that mention each word, with their counts."""
    extract = run_keyword_extract(
        spark, args.tweet_source, args.news_source, args.target, args.word
    )
    log.info(
        "skipped %d news line(s) and %d tweet line(s)",
        extract.n_malformed_lines,
        extract.n_bad_tweet_lines,
    )


def tweet_report(spark: SparkSession, args: Namespace) -> None:
    """Build the report of one search or timeline for a day, or with day * for a month."""
    period = (args.year, args.month, args.day)
    built = run_tweet_report(
        spark, args.archive, args.target, *period, args.report, args.top, args.tweets
    )
    if args.site:
        _email_if_requested(publish_tweet_pages(built, args.site), args)


def timeline_reports(spark: SparkSession, args: Namespace) -> None:
    """Build the monthly reports of every timeline in the archive."""
    run_timeline_reports(spark, args.archive, args.target, args.year, args.month)


def timeline_pages(spark: SparkSession, args: Namespace) -> None:
    """Publish the monthly page of every timeline in the archive, and save its facets and profiles."""
    options = args.year, args.month, args.top, args.tweets
    _email_if_requested(
        run_timeline_pages(spark, args.archive, args.target, args.site, *options).pages,
        args,
        "subject",
    )


def report_stats(spark: SparkSession, args: Namespace) -> None:
    """Save the facet files and profiles of one search or timeline for a day, or with day * for a month."""
    request = create_single_request(
        spark, args.report, args.year, args.month, args.day, None, args.tweets
    )
    write_requested_stats(
        read_requested_tweets(args.archive, request, args.target), request, args.target
    )


def news_report(spark: SparkSession, args: Namespace) -> None:
    """Build the news report of a day, or with day * of each day of a month."""
    built = run_news_report(
        spark,
        args.archive,
        args.target,
        args.year,
        args.month,
        args.day,
        args.news,
        args.top,
    )
    if args.site:
        _email_if_requested(publish_news_pages(built, args.site), args)


def saved_report(spark: SparkSession, args: Namespace) -> None:
    """Build tweet report panels from saved facet files."""
    log.info(
        "skipped %d line(s)",
        run_saved_report(spark, args.source, args.target, args.top).n_skipped_lines,
    )


def saved_news_report(spark: SparkSession, args: Namespace) -> None:
    """Build news report panels from the output of news-stats."""
    run_saved_news_report(
        spark, args.source, args.target, args.title, args.top, args.news, args.date
    )


def tweet_page(spark: SparkSession, args: Namespace) -> None:
    """Turn the output of tweet-stats into an HTML page."""
    publish_tweet_stats(
        spark, args.title, args.source, args.page, args.top, args.tweets
    )


def news_page(spark: SparkSession, args: Namespace) -> None:
    """Turn one day (yyyy-mm-dd) of the output of news-stats into an HTML page."""
    publish_news_stats(
        spark, args.title, args.source, args.date, args.page, args.top, args.news
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw archives into typed Parquet tables."""
    if args.tweet_archive:
        ingest_tweets(spark, args.tweet_archive, args.target)
        if args.keep_lines:
            ingest_tweet_lines(spark, args.tweet_archive, args.target)
    if args.news_archive:
        ingest_news(spark, args.news_archive, args.target)
        if args.keep_lines:
            ingest_news_lines(spark, args.news_archive, args.target)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Count the repeated and the bad lines of both raw archives."""
    lines = read_tweet_lines(spark, args.tweet_archive), read_news_lines(
        spark, args.news_archive
    )
    _write_or_show(audit_lines(*lines, strict=args.strict), args.output)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Pack the daily files of both raw archives into a few large files per month, and check them."""
    packed = CompactedArchives(spark, args.target).pack(
        args.tweet_archive, args.news_archive, args.month
    )
    log.info("packed and checked %d daily file(s)", packed.count())


def apply_deletions(spark: SparkSession, args: Namespace) -> None:
    """Add a raw delivery to a tweet table, and remove from both what its deletion notices withdraw."""
    stored = read_table(spark, args.tables, "tweets") if args.tables else None
    deletions = RetainedTweets(spark, args.target).load(
        read_tweet_lines(spark, args.archive), stored
    )
    log.info("%d line(s) were neither a tweet nor a notice", deletions.n_bad_lines)
    _write_or_show(deletions.account, args.output)


def merge_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a raw delivery into the stored tweets, profiles and facet counts."""
    delivered = decode_and_quarantine_tweets(
        read_tweet_lines(spark, args.archive), args.target
    )
    merge.merge_tweets(delivered, args.target)
    merge.merge_profiles(get_latest_profiles(delivered), args.target)
    merge.merge_facet_counts(delivered, args.target)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Write the facets of every daily file that is not finished yet."""
    archived = read_table(spark, args.tables, "tweets")
    Backfill(spark, args.target).run(
        archived, args.first_day, args.last_day, args.days_per_step
    )


def refresh_periods(spark: SparkSession, args: Namespace) -> None:
    """Recount the days of posting that got rows in files from a given day on; without one, all."""
    archived = read_table(spark, args.tables, "tweets")
    arrived = (
        archived.filter(archived.file_day >= args.filed_since)
        if args.filed_since
        else None
    )
    PeriodFacets(spark, args.target).refresh(archived, arrived)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current as files arrive in the raw archives."""

    def given(option: str):
        value = getattr(args, option)
        if not value:
            raise SystemExit(f"{args.stream} needs --{option.replace('_', '-')}")
        return value

    kind, needed = STREAMS[args.stream]
    job = kind(spark, args.target, args.interval)
    inputs = {
        "tweet_lines": lambda day: read_tweet_archive_stream(
            spark, given("tweet_archive"), day, args.files_per_batch
        ),
        "tweets": lambda day: parse_tweets(inputs["tweet_lines"](day)),
        "news_lines": lambda day: read_news_archive_stream(
            spark, given("news_archive"), day, args.files_per_batch
        ),
        "words": lambda day: create_watch_words_df(spark, given("word")),
        "salts": lambda day: args.link_salts,
    }

    def streams_of(day: datetime.date | None) -> list:
        return [inputs[name](day) for name in needed]

    all_days = streams_of(None)
    if job.needs_day_order:
        job.catch_up(
            list_archived_days(
                spark, *filter(None, (args.tweet_archive, args.news_archive))
            ),
            streams_of,
        )
    queries = job.start(*all_days)
    if "tweets" in needed:
        queries.append(
            job.set_aside(
                bad_lines(parse_tweet_lines(inputs["tweet_lines"](None))), "bad_lines"
            )
        )
    await_queries(queries)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    _write_or_show(NAMED_QUERIES[args.name](spark, args.tables), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on a folder of tables."""
    register_tables(spark, args.tables)
    _write_or_show(spark.sql(args.statement), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="facetwire", description="Reports on archives of tweets and RSS news."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    date = datetime.date.fromisoformat

    def command(
        action: Callable,
        *required: str,
        top: int | None = None,
        listing: str | None = None,
    ):
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action)
        for name in required:
            sub.add_argument(f"--{name}", required=True)
        if top:
            sub.add_argument(
                "--top", type=_top, default=top, help="rows per panel, or 'all'"
            )
        if listing:
            sub.add_argument(
                f"--{listing}", action="store_true", help=f"also list the {listing}"
            )
        return sub

    def with_output(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--output",
            help="a new folder for the result; without one its first rows are shown",
        )
        return sub

    def with_mail(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--email", help="also mail the published pages to this address"
        )
        sub.add_argument("--sender", default="facetwire@localhost")
        sub.add_argument("--smtp-host", default="localhost")
        return sub

    sub = command(tweet_stats, "source", "target", listing="tweets")
    sub.add_argument(
        "--min-count", type=int, default=MIN_COUNT, help="leave out rarer items"
    )

    sub = command(news_stats, "source", "target")
    for name in ("--year", "--month", "--day"):
        sub.add_argument(name)
    sub.add_argument(
        "--run-date",
        type=date,
        help="the day after the one to process; by default today",
    )
    sub.add_argument("--all-days", action="store_true")

    sub = command(keyword_extract, "tweet-source", "news-source", "target")
    sub.add_argument("--word", action="append", required=True, help="may be repeated")

    period = ("year", "month", "day")
    for sub in (
        command(
            tweet_report,
            "archive",
            "target",
            *period,
            "report",
            top=TOP_TWEET_ITEMS,
            listing="tweets",
        ),
        command(
            news_report,
            "archive",
            "target",
            *period,
            top=TOP_NEWS_ITEMS,
            listing="news",
        ),
    ):
        with_mail(sub).add_argument(
            "--site", help="also publish HTML pages in this folder"
        )
    command(report_stats, "archive", "target", *period, "report", listing="tweets")

    pages = with_mail(
        command(timeline_pages, "archive", "target", "site", listing="tweets")
    )
    pages.add_argument("--top", type=_top, help="rows per panel; by default all")
    for sub in (pages, command(timeline_reports, "archive", "target")):
        sub.add_argument("--year", default="*")
        sub.add_argument("--month", default="*")

    sub = command(
        saved_news_report, "source", "target", top=TOP_NEWS_ITEMS, listing="news"
    )
    sub.add_argument(
        "--title", default=REPORT_TITLE, help="{period} stands for the day"
    )
    sub.add_argument(
        "--date", default="*", help="one day, as yyyy-mm-dd; by default all"
    )

    command(saved_report, "source", "target", top=TOP_TWEET_ITEMS)
    command(
        tweet_page, "title", "source", "page", top=TOP_TWEET_ITEMS, listing="tweets"
    )
    command(
        news_page, "title", "source", "date", "page", top=TOP_NEWS_ITEMS, listing="news"
    )

    sub = command(ingest, "target")
    sub.add_argument("--tweet-archive")
    sub.add_argument("--news-archive")
    sub.add_argument(
        "--keep-lines",
        action="store_true",
        help="also store the raw lines, which many queries read",
    )

    sub = with_output(command(audit, "tweet-archive", "news-archive"))
    sub.add_argument(
        "--strict", action="store_true", help="fail if any line is malformed"
    )

    command(compact, "tweet-archive", "news-archive", "target").add_argument(
        "--month", help="as yyyy-mm"
    )
    command(merge_delivery, "archive", "target")
    sub = with_output(command(apply_deletions, "archive", "target"))
    sub.add_argument("--tables", help="also take over the tweets table of this folder")

    sub = command(backfill, "tables", "target")
    sub.add_argument("--first-day", type=date)
    sub.add_argument("--last-day", type=date)
    sub.add_argument(
        "--days-per-step",
        type=int,
        default=DAYS_PER_BATCH,
        help="the most days that a stop can cost",
    )

    command(refresh_periods, "tables", "target").add_argument(
        "--filed-since", type=date
    )

    sub = command(follow, "target")
    sub.add_argument("stream", choices=STREAMS)
    sub.add_argument("--tweet-archive")
    sub.add_argument("--news-archive")
    sub.add_argument("--word", action="append", help="may be repeated")
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    sub.add_argument(
        "--link-salts",
        type=int,
        default=LINK_SALT_BUCKETS,
        help="tasks that share a link in matches; the same at every start",
    )
    sub.add_argument(
        "--interval",
        help="such as '5 minutes'; without one the job ends when it has caught up",
    )

    with_output(command(query, "tables")).add_argument(
        "name", choices=sorted(NAMED_QUERIES), metavar="name"
    )
    with_output(command(sql, "tables")).add_argument("statement")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(arguments)
    if getattr(args, "email", None) and not args.site:
        parser.error("--email needs --site")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("facetwire").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
