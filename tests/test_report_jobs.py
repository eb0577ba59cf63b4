"""Tests for report jobs over raw archives and saved statistics, and for their HTML output."""

from __future__ import annotations

import re
from html import unescape

from facetwire.jobs.news_report import run_news_report
from facetwire.jobs.pages import publish_tweet_pages
from facetwire.jobs.period_stats import read_period_profiles, write_requested_stats
from facetwire.jobs.saved_report import run_saved_news_report, run_saved_report
from facetwire.jobs.tweet_report import (
    build_tweet_reports,
    run_timeline_reports,
    run_tweet_report,
)
from facetwire.plans import news_sql, reports, reports_sql
from tests.builders import (
    get_part_file_mtimes,
    item,
    table,
    read_text_lines,
    tweet,
    write_file,
    write_tweet_archive,
)
from tests.compare import to_multiset, run_sql

TAGGED_TWEETS = [
    tweet(n, day, text=f"post {n}", tags=["tram", "rain"])
    for n, day in enumerate([1, 1, 2, 2])
]


def panel(df, title: str) -> list[tuple]:
    return [
        tuple(row)
        for row in df.filter(df.panel == title)
        .orderBy("rank")
        .select("item", "n")
        .collect()
    ]


def test_monthly_report_preserves_daily_reports_and_rerun_overwrites_its_partition(
    spark, tmp_path
):
    archive = write_tweet_archive(tmp_path / "in", TAGGED_TWEETS)
    target = tmp_path / "out"
    month_partition = "report=searches%2Fbikes/period=2024-03"

    daily_report = run_tweet_report(
        spark, archive, str(target), "2024", "03", "01", "searches/bikes"
    )
    assert panel(daily_report.panels, "Top Hashtags") == [("rain", 2), ("tram", 2)]
    assert panel(daily_report.panels, "Top Media") == [(None, None)]
    assert not get_part_file_mtimes(target / "tweets")
    daily_mtimes = get_part_file_mtimes(target)

    run_tweet_report(
        spark,
        archive,
        str(target),
        "2024",
        "03",
        "*",
        "searches/bikes",
        None,
        with_tweets=True,
    )
    assert spark.read.parquet(str(target / "tweets")).count() == 4
    run_tweet_report(
        spark, archive, str(target), "2024", "03", "*", "searches/bikes", top=1
    )

    assert daily_mtimes.items() <= get_part_file_mtimes(target).items()
    assert len(get_part_file_mtimes(target / "panels" / month_partition)) == 1
    monthly_df = spark.read.parquet(str(target / "panels")).filter("period = '2024-03'")
    assert panel(monthly_df, "Top Hashtags") == [("rain", 4)]
    assert panel(monthly_df, "tweets by day") == [("2024-03-01", 2), ("2024-03-02", 2)]
    assert spark.read.parquet(str(target / "tweets")).isEmpty()


def test_timelines_are_discovered_and_overwritten_per_account(spark, tmp_path):
    def build_timeline(account: str, tag: str) -> list[dict]:
        return [tweet(n, report=f"timelines/{account}", tags=[tag]) for n in range(2)]

    first_archive = write_tweet_archive(
        tmp_path / "first",
        TAGGED_TWEETS + build_timeline("_bex", "old") + build_timeline("Dov", "old"),
    )
    run_timeline_reports(spark, first_archive, str(tmp_path))
    run_timeline_reports(
        spark,
        write_tweet_archive(tmp_path / "second", build_timeline("Dov", "new")),
        str(tmp_path),
    )

    hashtags_df = spark.read.parquet(str(tmp_path / "panels")).filter(
        "panel = 'Top Hashtags'"
    )
    assert to_multiset(hashtags_df.select("account", "item")) == to_multiset(
        [("_bex", "old"), ("Dov", "new")]
    )


def test_news_report_overwrites_day_partition_and_optionally_lists_news(
    spark, tmp_path
):
    archive = tmp_path / "in"
    target = tmp_path / "out"
    write_file(archive / "2024/03/01.gz", [item(), item("", rss_source="bugle")])
    write_file(archive / "2024/03/02.gz", ["made-up line that is no XML"])
    run_news_report(spark, str(archive), str(target), "2024", "03", "*")
    assert not get_part_file_mtimes(target / "news")
    other_day_mtimes = get_part_file_mtimes(target / "panels/file_day=2024-03-02")

    run_news_report(
        spark, str(archive), str(target), "2024", "03", "01", with_news=True, top=1
    )

    sources_df = (
        spark.read.parquet(str(target / "panels"))
        .filter("panel = 'Top Sources'")
        .select("title", "item")
    )
    assert to_multiset(sources_df) == to_multiset(
        [("Web News 2024/03/01", "bugle"), ("Web News 2024/03/02", None)]
    )
    assert (
        get_part_file_mtimes(target / "panels/file_day=2024-03-02") == other_day_mtimes
    )
    assert [row.html for row in spark.read.parquet(str(target / "news")).collect()] == [
        "<h2>Tram line opens (city)</h2><i>post, 2024-03-01</i><br />First ride"
        " <a href=https://post.example/1>details</a>"
    ]


def test_saved_report_handles_missing_empty_and_malformed_facets(spark, tmp_path):
    period_dir = tmp_path / "in/timelines/alda/2023/12"
    write_file(
        period_dir / "hashtags/part-00000",
        ["2\tNA", "no count", "7\tNone", "", "2\tNA"],
    )
    write_file(period_dir / "media/part-00000", [])
    (period_dir / "users").mkdir()

    report = run_saved_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert report.n_skipped_lines == 2
    assert panel(report.panels, "Top Hashtags") == [("None", 7), ("NA", 2), ("NA", 2)]
    assert panel(report.panels, "Top Media") == [(None, None)]
    assert spark.read.parquet(str(tmp_path / "out/panels")).count() == 3 + 7


def test_period_stats_rebuild_panels_and_are_overwritten_per_period(spark, tmp_path):
    def write_stats(rows: list[dict], day: str) -> None:
        request_df = table(
            spark,
            "report_requests",
            [(1, "searches/bikes", "2024", "03", day, 1, day == "*")],
        )
        write_requested_stats(table(spark, "tweets", rows), request_df, str(tmp_path))

    write_stats(TAGGED_TWEETS, "01")
    write_stats(TAGGED_TWEETS, "*")
    listing_dir = tmp_path / "tweets/report=searches%2Fbikes/period=2024-03"
    assert (
        len(read_text_lines(listing_dir)) == 4
        and len(get_part_file_mtimes(tmp_path / "tweets")) == 1
    )
    rebuilt_df = run_saved_report(
        spark, f"{tmp_path}/facets", f"{tmp_path}/out"
    ).panels.filter("report = 'searches/bikes'")
    assert panel(rebuilt_df.filter("period = '2024/03'"), "Top Hashtags") == [
        ("rain", 4),
        ("tram", 4),
    ]

    write_stats([], "*")
    assert to_multiset(
        read_period_profiles(spark, str(tmp_path)).select("period", "tweet_id")
    ) == to_multiset([("2024/03/01", 1)])
    assert read_text_lines(listing_dir) == []


def test_saved_news_facets_are_read_verbatim(spark, tmp_path):
    write_file(
        tmp_path / "in/facets/file_day=2024-03-01/facet=source/part-0",
        ["2\tNone", "2\t", '3\t "a"'],
    )
    write_file(
        tmp_path / "in/news/file_day=2024-03-01/part-0",
        ["en\tpost\tNone\t2024-03-01\tRain\t\tWet"],
    )

    panels_df = run_saved_news_report(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", "News of {period}", with_news=True
    )

    assert panel(panels_df, "Top Sources") == [(' "a"', 3), ("", 2), ("None", 2)]
    assert panel(panels_df, "Top Languages") == [(None, None)]
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/panels").select("title")
    ) == {("News of 2024/03/01",): 6}
    entry_html = spark.read.parquet(f"{tmp_path}/out/news").first().html
    assert entry_html == "<h2>Rain (None)</h2><i>post, 2024-03-01</i><br />Wet"


def test_pages_escape_all_text_and_paginate_long_listings(spark, tmp_path, either_size):
    # Inject a synthetic XSS payload into every field that is rendered on a page.
    payload = '"><script>x</script>'
    report = f"../{payload}"
    rows = [
        tweet(
            n,
            by=payload,
            text=f"{payload} #{n}",
            tags=[payload],
            media=[payload],
            report=report,
        )
        for n in range(7)
    ]
    requests = [
        (1, report, "2024", "03", "*", 20, True),
        (2, report, "2024", "03", "*", 20, False),
    ]
    tweet_reports = build_tweet_reports(
        table(spark, "tweets", rows), table(spark, "report_requests", requests)
    )

    pages = (
        publish_tweet_pages(tweet_reports, str(tmp_path / "site"), rows_per_page=3)
        .orderBy("request_id", "page")
        .collect()
    )

    assert [(page.request_id, page.page) for page in pages] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
    ]
    assert {tmp_path / "site" / page.path for page in pages} == set(
        tmp_path.rglob("*.html")
    )
    assert all(
        (tmp_path / "site" / page.path).read_text() == page.html + "\n"
        for page in pages
    )
    assert not any("<script" in page.html for page in pages)
    assert [
        int(n) for page in pages for n in re.findall(r" #(\d)</p>", page.html)
    ] == list(range(7))
    assert [">next<" in page.html for page in pages] == [True, True, False, False]
    assert "<svg" in pages[0].html and "<img" in pages[0].html

    publish_tweet_pages(tweet_reports, str(tmp_path / "site"), rows_per_page=7)
    assert all(
        'http-equiv="refresh"' in (tmp_path / "site" / page.path).read_text()
        for page in pages[1:3]
    )


def test_non_latin_search_names_get_distinct_page_paths(spark, tmp_path):
    for report in ("searches/кот", "searches/кит"):
        request_df = table(
            spark, "report_requests", [(1, report, "2024", "03", "*", 20, False)]
        )
        publish_tweet_pages(
            build_tweet_reports(table(spark, "tweets", []), request_df), str(tmp_path)
        )
    assert len(list(tmp_path.glob("searches/*.html"))) == 2


def extract_item_counts(html: str) -> list[tuple]:
    """Return an (item, count) pair for each table row and chart bar in an HTML page."""
    matches = re.findall(r"(?s)<td>([^<]*)</td><td>(\d+)<", html) + re.findall(
        r'(?s)"><title>([^<]*): (\d+)<', html
    )
    return [(unescape(name), int(n)) for name, n in matches]


def test_tweet_pages_match_panel_rows(spark, odd_dir):
    pages = reports.report_html_pages(spark, odd_dir).collect()
    expected_sql = f"SELECT request_id, item, n FROM ({reports_sql.TWEET_REPORT_JOB}) WHERE n > 0 AND panel <> 'Top Media'"
    assert to_multiset((page.request_id,) for page in pages) == to_multiset(
        run_sql(odd_dir, "SELECT request_id FROM report_requests")
    )
    assert to_multiset(
        (page.request_id, *pair)
        for page in pages
        for pair in extract_item_counts(page.html)
    ) == to_multiset(run_sql(odd_dir, expected_sql))


def test_news_pages_match_panel_rows_and_include_all_listed_articles(spark, odd_dir):
    pages = reports.news_html_pages(spark, odd_dir).collect()
    expected_sql = f"SELECT file_day, coalesce(item, ''), n FROM ({reports_sql.RSS_REPORT_JOB}) WHERE n > 0"
    assert to_multiset(
        (page.file_day, *pair)
        for page in pages
        for pair in extract_item_counts(page.html)
    ) == to_multiset(run_sql(odd_dir, expected_sql))
    assert sum(page.html.count("<article>") for page in pages) == len(
        run_sql(odd_dir, news_sql.NEWS_LISTING)
    )


def test_each_watch_word_has_a_page_matching_its_panels(spark, odd_dir):
    pages = reports.keyword_html_pages(spark, odd_dir).collect()
    expected_sql = (
        f"SELECT word, item, n FROM ({news_sql.KEYWORD_REPORT_PANELS}) WHERE n > 0"
    )
    assert to_multiset((page.word,) for page in pages) == to_multiset(
        run_sql(odd_dir, "SELECT DISTINCT word FROM watch_words")
    )
    assert to_multiset(
        (page.word, *pair) for page in pages for pair in extract_item_counts(page.html)
    ) == to_multiset(run_sql(odd_dir, expected_sql))
