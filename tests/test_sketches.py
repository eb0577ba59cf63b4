"""Tests comparing sketch estimates with exact values, including inputs that exceed sketch capacity."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from facetwire.analytics import sketches
from facetwire.operators.keywords import create_watch_words_df
from facetwire.plans import estimates
from facetwire.plans import shared_sql as shared
from tests.builders import march_date, table, tweet
from tests.compare import run_sql

EXACT_AUTHORS_SQL = """
    SELECT report, coalesce(day, month), count(DISTINCT user_id), count(*)
    FROM (SELECT *, strftime(file_day, '%Y/%m/%d') AS day, strftime(file_day, '%Y/%m') AS month FROM tweets)
    GROUP BY ROLLUP (report, month, day)"""
EXACT_WORDS_SQL = f"""
    SELECT lang, word, count(*), sum(count(*)) OVER (PARTITION BY lang)
    FROM (SELECT lang, unnest({shared.words("text")}) AS word FROM {shared.distinct_posts()}) GROUP BY lang, word"""
SORTED_FOLLOWERS_SQL = """
    SELECT report, list(followers ORDER BY followers)
    FROM (SELECT report, id, max(author.followers_count) AS followers FROM tweets GROUP BY ALL)
    WHERE followers IS NOT NULL GROUP BY report"""
AUDIENCES_SQL = f"""
    SELECT word, list(DISTINCT user_id) FROM tweets
    JOIN watch_words ON {shared.upper("text")} LIKE '%' || {shared.upper("word")} || '%' GROUP BY word"""


def generate_tweets(spark, count: int, **column_exprs: str):
    """Generate tweets with sequential IDs from 0, overriding columns with SQL expressions over `id`."""
    tweets_df = table(spark, "tweets", [tweet(0)]).withColumn(
        "id", explode(sequence(lit(0), lit(count - 1)))
    )
    return tweets_df.repartition(8).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def test_author_estimates_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    estimated = {
        (row.report, row.period): row
        for row in estimates.approx_authors_rollup(spark, data_dir).collect()
    }
    exact = run_sql(data_dir, EXACT_AUTHORS_SQL)
    assert len(estimated) == len(exact)
    for report, period, n_authors, n_rows in exact:
        assert estimated[report, period][-2:] == (
            pytest.approx(n_authors, rel=0.03, abs=1),
            n_rows,
        )


def test_stored_sketches_merge_across_runs_without_double_counting_authors(
    spark, tmp_path
):
    for day in (1, 2, 2):
        tweets_df = generate_tweets(
            spark,
            100_000,
            user_id=f"id + {day * 50_000}",
            file_day=f"DATE '{march_date(day)}'",
        )
        sketches_df = sketches.write_author_sketches(tweets_df, str(tmp_path))
    grand_total = (
        sketches.roll_up_author_sketches(sketches_df).filter("level = 'all'").first()
    )
    assert (grand_total.authors, grand_total.n_rows) == (
        pytest.approx(150_000, rel=0.03),
        200_000,
    )
    assert all(len(row.authors) < 20_000 for row in sketches_df.collect())


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    estimated = {
        (row.lang, row.word): row
        for row in estimates.approx_frequent_words(spark, data_dir).collect()
    }
    for lang, word, n, total in run_sql(data_dir, EXACT_WORDS_SQL):
        if estimate_row := estimated.pop((lang, word), None):
            assert n >= 0.001 * total and estimate_row[-2:] == (
                pytest.approx(n, abs=0.001 * total),
                total,
            )
        else:
            assert n < 0.002 * total
    assert not estimated


def test_frequent_words_are_detected_when_vocabulary_exceeds_sketch_capacity(spark):
    unique_word_expr = (
        "translate(format_string('x%06d', id), '0123456789', 'abcdefghij')"
    )
    text_expr = f"CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1100 = 1 THEN 'seldom' ELSE {unique_word_expr} END"
    (row,) = sketches.estimate_frequent_words(
        generate_tweets(spark, 200_000, text=text_expr)
    ).collect()
    assert row == (None, "often", pytest.approx(400, abs=200), 200_000)


def test_follower_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sorted_followers = dict(run_sql(data_dir, SORTED_FOLLOWERS_SQL))
    rows = estimates.approx_follower_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (report, p) for report in sorted(sorted_followers) for p in (50, 90, 99)
    ]
    for report, percentile, followers, n in rows:
        min_rank = math.floor((percentile - 0.5) * n / 100)
        max_rank = math.ceil((percentile + 0.5) * n / 100)
        assert (
            n == len(sorted_followers[report])
            and followers in sorted_followers[report][max(min_rank, 1) - 1 : max_rank]
        )


def test_audience_overlap_for_every_keyword_pair(spark, data_dir):
    audiences = {word: set(users) for word, users in run_sql(data_dir, AUDIENCES_SQL)}
    rows = estimates.approx_keyword_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for word_a, word_b, *estimated in rows:
        exact = [
            len(audiences[word_a] | audiences[word_b]),
            len(audiences[word_a] & audiences[word_b]),
        ]
        assert estimated == pytest.approx(exact, abs=max(1, 0.05 * exact[0]))


def test_audience_overlap_when_input_exceeds_sketch_capacity(spark):
    tweets_df = generate_tweets(
        spark,
        150_000,
        user_id="id",
        text="elt(1 + id % 3, 'tram', 'bus', 'tram or bus')",
    )
    (row,) = sketches.keyword_audience_overlap(
        tweets_df, create_watch_words_df(spark, ["tram", "bus", "ferry"])
    ).collect()
    assert row == (
        "bus",
        "tram",
        pytest.approx(150_000, abs=7500),
        pytest.approx(50_000, abs=7500),
    )
