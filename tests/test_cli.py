"""End-to-end CLI tests, from raw archives to output. Email addresses are fake and SMTP is mocked."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from facetwire.cli import STREAMS, main
from facetwire.jobs.daily_facets import Backfill, PeriodFacets
from facetwire.sinks.commits import UpsertTable
from facetwire.streaming.news import KeywordAlerts
from tests.builders import item, read_text_lines, tweet, write_file, write_tweet_archive

MARCH_DATE_ARGS = "--year 2024 --month 03 --day"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands {tweets} and {news} to small archives and {out} to a temp directory."""
    rows = [
        tweet(n, text="tram ride", tags=["tram"], report="timelines/_bex")
        for n in range(2)
    ]
    write_file(tmp_path / "rss/2024/03/01.gz", [item()])
    paths = {
        "tweets": write_tweet_archive(tmp_path / "twitter", rows),
        "news": tmp_path / "rss",
        "out": tmp_path,
    }
    return lambda command: main(
        [argument.format(**paths) for argument in command.split()]
    )


def test_tweet_page_renders_saved_stats(run, tmp_path):
    run("tweet-stats --source {tweets} --target {out}/stats --tweets")
    for title in ("Draft", "Trams"):
        run(
            f"tweet-page --title {title} --source {{out}}/stats --page {{out}}/site/trams.html --top all --tweets"
        )
    page = (tmp_path / "site/trams.html").read_text()
    assert (
        "<h1>Trams</h1>" in page
        and "<td>tram</td><td>2</td>" in page
        and "/alda/status/1" in page
    )


def test_news_page_renders_saved_stats(run, tmp_path):
    run("news-stats --source {news} --target {out}/stats --run-date 2024-03-02")
    run(
        "news-page --title News --source {out}/stats --date 2024-03-01 --page {out}/news.html --news"
    )
    page = (tmp_path / "news.html").read_text()
    assert (
        "<td>post</td><td>1</td>" in page and "<h2>Tram line opens (city)</h2>" in page
    )


def test_reports_are_published_and_emailed(run, tmp_path):
    publish_args = "--site {out}/site --email reader@post.example"
    with patch("smtplib.SMTP") as mock_smtp:
        run(
            f"tweet-report --archive {{tweets}} --target {{out}}/a {MARCH_DATE_ARGS} * --report timelines/_bex {publish_args}"
        )
        run(
            f"news-report --archive {{news}} --target {{out}}/b {MARCH_DATE_ARGS} 01 {publish_args}"
        )
    messages = [
        call.args[0] for call in mock_smtp().__enter__().send_message.call_args_list
    ]
    assert [message["Subject"] for message in messages] == [
        "Twitter/timelines/_bex 2024/03",
        "Web News 2024/03/01",
    ]
    for message, path in zip(
        messages, ["timelines/_bex_2024-03.html", "2024-03-01_web_news.html"]
    ):
        assert (
            next(message.iter_attachments()).get_content()
            == (tmp_path / "site" / path).read_text()
        )


def test_timeline_pages_writes_page_and_stats_and_sends_email(run, tmp_path):
    with patch("smtplib.SMTP") as mock_smtp:
        run(
            "timeline-pages --archive {tweets} --target {out}/a --site {out}/site --tweets --email reader@post.example"
        )
    page = (tmp_path / "site/timelines/_bex/2024/03/_bex_2024-03.html").read_text()
    assert (
        "<h1>Twitter/timelines/_bex 2024/03</h1>" in page
        and "<td>tram</td><td>2</td>" in page
    )
    assert page.count("/alda/status/") == 2
    assert (
        mock_smtp().__enter__().send_message.call_args.args[0]["Subject"]
        == "timelines__bex"
    )
    partition_path = "report=timelines%2F_bex/period=2024-03"
    assert read_text_lines(tmp_path / "a/facets" / partition_path / "facet=words") == [
        "2\tride",
        "2\ttram",
    ]
    assert read_text_lines(tmp_path / "a/users_details" / partition_path) == [
        "1\t1\tNone\talda" + "\tNone" * 8
    ]


@pytest.mark.parametrize(
    ("name", "total", "expected"),
    [
        ("sessions", "sum(n_tweets)", 4),
        ("hashtag-windows", "sum(n)", 4 * 4),
        ("matches", "count(*)", 4),
    ],
)
def test_follow_drops_no_rows_when_archive_is_written_in_report_order(
    spark, run, tmp_path, name, total, expected
):
    files = [(f"timelines/{account}", day) for account in "ab" for day in (1, 20)]
    post = {"text": "https://post.example/1", "tags": ["tram"]}
    write_tweet_archive(
        tmp_path / "copy",
        [tweet(n, day, report=report, **post) for n, (report, day) in enumerate(files)],
    )
    write_file(
        tmp_path / "copy/timelines/c/2024/03/01.json", ["made-up line that is no JSON"]
    )
    write_file(tmp_path / "rss/2024/03/20.gz", [item()])
    run(
        f"follow {name} --tweet-archive {{out}}/copy --news-archive {{news}} --target {{out}}/a --files-per-batch 2"
    )
    assert (
        STREAMS[name][0](spark, f"{tmp_path}/a").read().selectExpr(total).first()[0]
        == expected
    )
    assert spark.read.parquet(f"{tmp_path}/a/bad_lines").count() == 1


def test_follow_matches_rejects_zero_or_changed_salt_count(run, tmp_path):
    command = "follow matches --tweet-archive {tweets} --news-archive {news} --target {out}/a --link-salts "
    with pytest.raises(ValueError, match="salts"):
        run(command + "0")
    run(command + "3")
    with pytest.raises(ValueError, match="salts"):
        run(command + "4")


def test_archive_maintenance_and_saved_stats_commands(spark, run, tmp_path):
    run(
        "compact --tweet-archive {tweets} --news-archive {news} --target {out}/packed --month 2024-03"
    )
    run(
        "apply-deletions --archive {tweets} --target {out}/retained --output {out}/account"
    )
    run(
        f"report-stats --archive {{tweets}} --target {{out}}/stats {MARCH_DATE_ARGS} 01 --report timelines/_bex"
    )
    run(
        "saved-news-report --source {out}/nothing --target {out}/news --date 2024-03-01"
    )
    assert spark.read.parquet(f"{tmp_path}/packed").count() == 3
    assert spark.read.parquet(f"{tmp_path}/account").first().n_after == 2
    assert spark.read.text(f"{tmp_path}/stats/users_details").count() == 1
    assert spark.read.parquet(f"{tmp_path}/news/panels").count() == 4


def test_ingested_tables_support_queries_sql_and_daily_counts(spark, run, tmp_path):
    run(
        "ingest --tweet-archive {tweets} --news-archive {news} --target {out}/tables --keep-lines"
    )
    run("query news_listing --tables {out}/tables --output {out}/listing")
    main(
        [
            "sql",
            "SELECT line FROM tweet_lines",
            "--tables",
            f"{tmp_path}/tables",
            "--output",
            f"{tmp_path}/lines",
        ]
    )
    run("backfill --tables {out}/tables --target {out}/daily")
    run(
        "refresh-periods --tables {out}/tables --target {out}/periods --filed-since 2024-03-01"
    )
    assert spark.read.parquet(f"{tmp_path}/listing").count() == 1
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 2
    assert Backfill(spark, f"{tmp_path}/daily").ledger().first().n_facet_rows == 5
    assert PeriodFacets(spark, f"{tmp_path}/periods").read().count() == 5


def test_other_commands_on_raw_archives(spark, run, tmp_path):
    run(
        "keyword-extract --tweet-source {tweets} --news-source {news} --target {out}/words --word tram"
    )
    run("timeline-reports --archive {tweets} --target {out}/timelines")
    run(
        "audit --tweet-archive {tweets} --news-archive {news} --strict --output {out}/audit"
    )
    run("merge-delivery --archive {tweets} --target {out}/store")
    run(
        "follow keyword-alerts --tweet-archive {tweets} --news-archive {news} --word tram --target {out}/alerts"
    )
    assert read_text_lines(tmp_path / "words/facets/word=tram/facet=days") == [
        "3\t2024-03-01"
    ]
    assert spark.read.parquet(f"{tmp_path}/timelines/panels").first().account == "_bex"
    assert sorted(
        row.n_ok for row in spark.read.parquet(f"{tmp_path}/audit").collect()
    ) == [1, 2]
    assert (
        UpsertTable(spark, f"{tmp_path}/store/tweets", ["report", "id"]).read().count()
        == 2
    )
    assert KeywordAlerts(spark, f"{tmp_path}/alerts").read().first()[2:] == (2, 1, 2)


@pytest.mark.parametrize(
    "command",
    [
        "follow facets --target {out}",
        f"news-report --archive {{news}} --target {{out}} {MARCH_DATE_ARGS} 01 --email a",
    ],
)
def test_rejects_commands_with_missing_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command)
