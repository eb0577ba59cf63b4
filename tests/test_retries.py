"""Tests that retrying partially completed tasks does not lose or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from facetwire.analytics.rankings import rank_changes
from facetwire.jobs.news_stats import write_news_stats
from facetwire.sinks.commits import AppendOnlyTable
from facetwire.sources.tables import read_table
from tests.builders import with_first_attempt_failure
from tests.compare import to_multiset


def test_commit_contains_each_row_exactly_once_after_retry(spark, tmp_path):
    df = spark.range(50_000, numPartitions=2)
    assert to_multiset(
        AppendOnlyTable(spark, str(tmp_path))
        .write(with_first_attempt_failure(df), 0)
        .select("id")
    ) == to_multiset(df)


def test_text_output_contains_each_line_exactly_once_after_retry(
    spark, odd_dir, tmp_path
):
    def write_and_read_back(lines_df: DataFrame, target: str):
        write_news_stats(lines_df, target)
        return to_multiset(spark.read.text(f"{target}/news")), to_multiset(
            spark.read.text(f"{target}/facets")
        )

    lines_df = read_table(spark, odd_dir, "rss_lines")
    assert write_and_read_back(
        with_first_attempt_failure(lines_df), f"{tmp_path}/retried"
    ) == write_and_read_back(lines_df, f"{tmp_path}/unbroken")


def test_ranks_of_split_groups_are_unchanged_after_retry(spark, odd_dir, as_if_large):
    tweets_df = read_table(spark, odd_dir, "tweets")
    assert to_multiset(
        rank_changes(with_first_attempt_failure(tweets_df))
    ) == to_multiset(rank_changes(tweets_df))
