"""Tests for named queries on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from facetwire.analytics.census import TOO_DEEP
from facetwire.cli import NAMED_QUERIES
from facetwire.sources.tables import SCHEMAS
from tests.builders import make_arrow_table, item, march_date, tweet
from tests.compare import to_multiset


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its rows without the shared `report` column."""

    def run_query(query_name: str, **tables: list):
        for table_name in SCHEMAS:
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])),
                tmp_path / f"{table_name}.parquet",
            )
        return to_multiset(
            NAMED_QUERIES[query_name](spark, str(tmp_path)).drop("report")
        )

    return run_query


def test_spike_requires_fourteen_prior_days_and_more_than_three_deviations(result):
    daily_counts = dict.fromkeys(range(1, 14), 1) | {14: 9, 15: 4, 16: 5}
    rows = [
        tweet(day * 10 + n, day, tags=["b", "A", None])
        for day, n_tweets in daily_counts.items()
        for n in range(n_tweets)
    ]
    assert result("volume_spikes", tweets=rows * 2) == to_multiset(
        [(march_date(16), 5, 1.0, 0.0, "a")]
    )


def test_lag_is_positive_when_news_leads_tweets_by_one_day(result):
    rows = [
        tweet(1, 1, text="calm"),
        tweet(2, 2, text="tram"),
        tweet(3, 3, text="calm"),
    ]
    news_rows = [(item(), march_date(1)), (item(pubDate=None), march_date(3))]
    expected_lags = [
        (-3, 0, None),
        (-2, 1, None),
        (-1, 2, None),
        (0, 3, -0.5),
        (1, 2, 1.0),
        (2, 1, None),
        (3, 0, None),
    ]
    actual = result(
        "keyword_lead_lag", tweets=rows, rss_lines=news_rows, watch_words=[("tram",)]
    )
    assert actual == to_multiset(("tram", *lag) for lag in expected_lags)


def test_user_posting_interval_includes_zero_gaps_and_requires_two_tweets(result):
    rows = [
        tweet(1),
        tweet(1, in_reply_to_screen_name=""),
        tweet(2, text="HTTP://a"),
        tweet(3, 2, text="xhttps://"),
    ]
    rows += [tweet(4, 4), tweet(5, 9), tweet(6, user_id=2)]
    expected = [(1, 5, 1, 1, 4, 2, 1.5 * 86_400_000), (2, 1, 0, 0, 1, 1, None)]
    assert result("user_activity_summary", tweets=rows) == to_multiset(expected)


def test_rank_changes_track_entries_exits_and_moves_between_consecutive_months(result):
    tags_by_day = {1: ["aaa", "bbb", "ccc"], 32: ["aaa", "ccc", "ddd"], 100: ["eee"]}
    rows = [
        tweet(day * 10 + n, day, by=None, tags=tags)
        for day, tags in tags_by_day.items()
        for n in range(2)
    ]
    expected_changes = [("aaa", 1, 2, 1, 2, "same"), ("bbb", None, None, 2, 2, "left")]
    expected_changes += [
        ("ccc", 2, 2, 3, 2, "up"),
        ("ddd", 3, 2, None, None, "entered"),
    ]
    assert result("panel_rank_changes", tweets=rows) == to_multiset(
        ("2024/04", "hashtags", *change) for change in expected_changes
    )


def test_feed_health_distinguishes_missing_from_unparseable_and_null_from_empty(result):
    lines = [
        (item(), 0),
        (item(""), 3),
        (item(pubDate=None, link=None), 3),
        (item(pubDate="some day soon"), 3),
    ]
    lines += [(item(rss_source=""), 5), (item(rss_source=None, pubDate=None), 4)]
    expected = [
        ("post", 4, 2, 1, 1, 1, 1, 0.5, 2),
        (None, 1, 1, 0, 0, 0, 0, 4.0, 0),
        ("", 1, 1, 0, 0, 1, 0, None, 1),
    ]
    assert result(
        "feed_health", rss_lines=[(line, march_date(day)) for line, day in lines] * 2
    ) == to_multiset(expected)


def test_field_census_counts_lines_traverses_nested_fields_and_flags_excessive_depth(
    result,
):
    lines = [
        '{"a":[1,2.5,"{\\"x\\":1}",null,[{"B":{"c":true}}]]}',
        '{"\\u0061" : "true"}',
        '{"a":1} x',
    ]
    lines += ["[1]", "{}", "", '{"a":' * 12_000 + "1" + "}" * 12_000, '{"a":' * 12_000]
    expected_fields = [
        ("a", "array"),
        ("a", "string"),
        ("a[][]", "object"),
        ("a[][].B", "object"),
        ("a[][].B.c", "boolean"),
    ]
    expected_fields += [
        *(("a[]", json_type) for json_type in ("number", "string", "null", "array")),
        (None, TOO_DEEP),
    ]
    actual = result(
        "tweet_field_census",
        tweet_lines=[(line, "x", march_date(day)) for line in lines for day in (1, 3)],
    )
    assert actual == to_multiset(
        (*field, 2, march_date(1), march_date(3)) for field in expected_fields
    )


def test_linked_sites_count_once_per_tweet_and_break_ties_by_name(result):
    texts = [
        "https://WWW.b.example/1 https://b.example/2 http://a.example",
        "http://b.example http://a.example:80",
    ]
    rows = [
        tweet(n, text=text)
        for n, text in enumerate([*texts, "https://once.example", None])
    ]
    assert result("linked_sites", tweets=rows * 2) == to_multiset(
        [(1, "a.example", 2), (2, "b.example", 2)]
    )


def test_top_hashtag_author_excludes_null_names(result):
    rows = [
        tweet(n, by=name, tags=["Tram"])
        for n, name in enumerate(["bex", "alda", None, None])
    ]
    assert result("hashtag_concentration", tweets=rows * 2) == to_multiset(
        [(1, "tram", 4, 2, "alda", 0.25)]
    )


def test_shared_screen_names_ignore_case_and_exclude_null_or_empty_names(result):
    rows = [
        tweet(n, n, by=name, user_id=n)
        for n, name in enumerate(["alda", "ALDA", "bex", "", "", None, None], 1)
    ]
    expected = [
        ("alda", 1, 2, march_date(1), march_date(9), 2),
        ("alda", 2, 1, march_date(2), march_date(2), 2),
    ]
    assert result(
        "shared_screen_names", tweets=[*rows, tweet(9, 9)] * 2
    ) == to_multiset(expected)


def test_filing_delay_uses_earliest_file_day(result):
    rows = [
        tweet(1),
        tweet(1, file_day=march_date(9)),
        tweet(2),
        tweet(3, file_day=march_date(3)),
        tweet(4, file_day=march_date(0)),
    ]
    assert result("filing_delays", tweets=rows) == to_multiset(
        [(-1, 1, 0.25), (0, 2, 0.75), (2, 1, 1.0)]
    )
