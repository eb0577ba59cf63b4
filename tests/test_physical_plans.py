"""Test the physical plan properties that determine performance on large archives."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from facetwire.analytics import census
from facetwire.jobs.tweet_report import rank_periods
from facetwire.operators.facets import count_tweet_facets
from facetwire.operators.periods import PERIOD_KEYS, select_periods
from facetwire.plans import accounts, news, tweets
from facetwire.sources.tables import read_table
from facetwire.sources.tweet_archive import parse_tweets


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


def test_facets_use_one_scan_and_two_shuffles_with_partial_aggregation(
    spark, sample_dir, plan_of
):
    operators = steps(plan_of(tweets.facets_by_report(spark, sample_dir)))
    assert operators.count("Scan") == 1
    assert [
        prev_op for prev_op, op in zip(operators, operators[1:]) if op == "Exchange"
    ] == ["HashAggregate"] * 2


def test_facets_prune_author_struct_to_screen_name(spark, sample_dir, plan_of):
    assert "author:struct<screen_name:string>" in plan_of(
        tweets.tweet_facets(spark, sample_dir)
    )


def test_text_column_is_not_shuffled_when_words_are_not_counted(
    spark, sample_dir, plan_of
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        plan_of(tweets.tweets_by_local_day(spark, sample_dir)),
    )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(
        steps(plan_of(tweets.media_listing(spark, sample_dir)))
    )


def test_period_limits_are_applied_before_shuffle_despite_unbounded_request(
    spark, sample_dir, plan_of
):
    requests = read_table(spark, sample_dir, "report_requests")
    counts = count_tweet_facets(
        select_periods(read_table(spark, sample_dir, "tweets"), requests), PERIOD_KEYS
    )
    assert not requests.where("top_n IS NULL").isEmpty()
    assert "WindowGroupLimit Exchange" in " ".join(
        steps(plan_of(rank_periods(counts, requests)))
    )


def test_latest_profiles_use_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(accounts.users_details(spark, sample_dir))
    assert (
        "partial_max" in plan
        and steps(plan).count("Exchange") == 1
        and "text" not in plan
    )


def test_report_and_day_filters_are_pushed_down(spark, sample_dir, plan_of):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: (.*)", plan_of(tweets.period_selection(spark, sample_dir))
        )
    )
    assert "In(report" in pushed_filters and "In(file_day" in pushed_filters


def test_json_field_profiling_uses_no_python_udfs(spark, odd_dir, plan_of):
    with patch.object(
        census, "materialize", wraps=census.materialize
    ) as materialize_spy:
        result = census.profile_json_fields(read_table(spark, odd_dir, "tweet_lines"))
    plans = [
        plan_of(df)
        for df in (result, *(call.args[0] for call in materialize_spy.call_args_list))
    ]
    assert materialize_spy.called and not re.search(
        "Python|Pandas|Arrow", "".join(plans)
    )


def test_each_line_is_parsed_once(spark, sample_dir, plan_of):
    assert plan_of(news.news_listing(spark, sample_dir)).count("from_xml(") == 1
    assert (
        plan_of(parse_tweets(read_table(spark, sample_dir, "tweet_lines"))).count(
            "from_json(StructField(id"
        )
        == 1
    )


def test_keyword_matching_scans_each_archive_once(spark, sample_dir, plan_of):
    operators = steps(plan_of(news.keyword_items(spark, sample_dir)))
    assert operators.count("Scan") == 2 and not any(
        "Join" in op or "Python" in op for op in operators
    )
