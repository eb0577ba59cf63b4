"""Test the shared operators on both the small-table and large-table code paths."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from facetwire.analytics.hashtags import hashtag_pairs
from facetwire.operators import pairs
from facetwire.operators.facets import TWEET_FACETS, count_tweet_facets
from facetwire.operators.keywords import WatchList, create_watch_words_df
from facetwire.operators.panels import build_panels, news_panels
from facetwire.operators.periods import select_periods
from facetwire.operators.posts import (
    POST_COLUMNS,
    deduplicate_posts,
    get_latest_profiles,
)
from facetwire.operators.ranking import (
    count_desc_order,
    histogram_median,
    rank_all,
    top_k,
)
from facetwire.operators.skew import SkewAwareJoin, detect_hot_keys, skew_aware_join
from facetwire.session import BROADCAST_BYTES, TINY_BYTES
from facetwire.sources.tables import read_table
from tests.builders import (
    with_task_failure,
    march_date,
    profile,
    settings,
    table,
    tweet,
)
from tests.compare import to_multiset


def make_skewed_df(spark, n_rows: int):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and the rest have unique keys."""
    return spark.range(n_rows, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def test_detect_hot_keys_returns_only_keys_above_skew_threshold(spark):
    df = make_skewed_df(spark, 600_000)
    assert list(detect_hot_keys(df, ["key"])) == [
        df.filter("key = 0").select(xxhash64("key")).first()[0]
    ]
    assert detect_hot_keys(df.filter("key > 0"), ["key"]) == {}
    with settings(spark, {TINY_BYTES: -1}):
        assert detect_hot_keys(make_skewed_df(spark, 600), ["key"]) == {}


def test_detect_hot_keys_skips_scan_with_precomputed_counts(spark):
    counts = spark.createDataFrame(
        [(0, 40_000), (0, 40_000), (1, 40_000), (None, 1)], "key bigint, n_rows bigint"
    )
    hot_keys = detect_hot_keys(
        with_task_failure(make_skewed_df(spark, 600_000)), ["key"], counts
    )
    assert list(hot_keys) == [counts.select(xxhash64("key")).first()[0]]


def test_measure_skips_scan_for_tiny_inputs(spark):
    failing_df = with_task_failure(make_skewed_df(spark, 600))
    assert SkewAwareJoin.measure(failing_df, failing_df, ["key"]) == SkewAwareJoin(
        ["key"]
    )


def test_skew_aware_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark, 3000)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = skew_aware_join(df, spark.range(3000).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 3000 / 4


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    df = make_skewed_df(spark, 600_000)
    lookup_df = spark.range(1000).toDF("key")
    assert SkewAwareJoin.measure(df, lookup_df, ["key"]).broadcast
    with settings(spark, {BROADCAST_BYTES: 10_000}):
        salted_join = SkewAwareJoin.measure(df, lookup_df, ["key"])
    assert salted_join.hot and not salted_join.broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, either_size, how):
    keys = [1] * 40 + [2] * 9 + [None] * 9 + [3]
    df = spark.createDataFrame(
        [(key, n % 7) for n, key in enumerate(keys)], "k int, v int"
    )
    lookup_df = spark.createDataFrame(
        [(1, "one"), (1, "uno"), (3, None), (4, "four"), (None, "null")],
        "k int, s string",
    )
    assert to_multiset(skew_aware_join(df, lookup_df, ["k"], how)) == to_multiset(
        df.join(lookup_df, ["k"], how)
    )


def test_ranks_are_consecutive_within_each_group(spark, either_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 8 + [None, f"g{n}"]),
            f"i{rng.randrange(99)}",
            rng.randrange(5),
        )
        for n in range(400)
    ]
    counts = spark.createDataFrame(rows, "group string, item string, n int")
    rank_by_group = Counter()
    expected = []
    for group, name, n in sorted(rows, key=lambda row: (-row[2], row[1])):
        rank_by_group[group] += 1
        expected.append((group, name, n, rank_by_group[group]))
    assert to_multiset(rank_all(counts, ["group"], count_desc_order())) == to_multiset(
        expected
    )
    assert to_multiset(top_k(counts, ["group"], count_desc_order(), 3)) == to_multiset(
        row for row in expected if row[3] <= 3
    )
    assert to_multiset(
        top_k(counts, ["group"], count_desc_order(), 5000)
    ) == to_multiset(expected)


def test_histogram_median_is_exact(spark):
    groups = {
        "one": [4],
        "even": [1, 2, 2, 8, 9, 9],
        "tied": [1, 5, 5, 5],
        "odd": [-3, 0, 7],
    }
    rows = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    medians = histogram_median(
        spark.createDataFrame(rows, "key string, value int, n bigint"), ["key"], "value"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_count_pairs_handles_sets_larger_than_tile_size(spark):
    sets = [
        (list(range(pairs.TILE_SIZE + 40)), 1),
        ([3, pairs.TILE_SIZE + 1], 5),
        ([7], 9),
        ([], 9),
    ]
    expected = Counter()
    for members, n in sets:
        expected.update(dict.fromkeys(combinations(members, 2), n))
    pair_counts = pairs.count_pairs(
        spark.createDataFrame(sets, "members array<int>, n bigint"), ["n"]
    )
    assert to_multiset(pair_counts) == to_multiset(
        (*pair, n) for pair, n in expected.items()
    )


def test_hashtag_pairs_does_not_truncate_long_tag_lists(spark, either_size):
    shared_tags = [f"tag{n:03d}" for n in range(pairs.TILE_SIZE + 4)]
    rows = [
        tweet(n, tags=shared_tags + [f"only{n}x{k}" for k in range(500)])
        for n in range(2)
    ] + [tweet(2, tags=["x"])]
    assert to_multiset(hashtag_pairs(table(spark, "tweets", rows))) == to_multiset(
        (*p, 2, 2, 2, 1.5) for p in combinations(shared_tags, 2)
    )


@pytest.mark.parametrize("columns", [POST_COLUMNS, ["lang"]])
def test_deduplicate_posts_compares_only_post_columns(spark, columns):
    duplicates = [
        tweet(1),
        tweet(1, report="x"),
        tweet(1, file_day=march_date(9)),
        tweet(1, author=profile(followers_count=4)),
    ]
    tag_lists = [
        None,
        [None],
        [{"text": None}],
        [{"text": "a", "start": 1}],
        [{"text": "a", "end": 1}],
    ]
    distinct_rows = [
        tweet(1, text=""),
        tweet(1, author=None),
        *(tweet(1, hashtag_entities=tags) for tags in tag_lists),
    ]
    assert deduplicate_posts(
        table(spark, "tweets", duplicates + distinct_rows), columns=columns
    ).count() == 1 + len(distinct_rows)


def test_single_pass_facet_counts_match_per_facet_counts(spark, odd_dir):
    tweets = read_table(spark, odd_dir, "tweets")
    expected = sum(
        (
            to_multiset(count_tweet_facets(tweets, facets=[facet]))
            for facet in TWEET_FACETS
        ),
        Counter(),
    )
    assert (
        to_multiset(count_tweet_facets(tweets.union(tweets).repartition(5))) == expected
    )


def test_facet_counts_apply_thresholds(spark):
    rows = [
        tweet(
            1,
            by="al",
            text="Rain rain once",
            lang="en",
            tags=["Tram", "ab", None],
            mentions=["Bex", "bex"],
        ),
        tweet(
            2, by="al", lang="en", tags=["TRAM", "ab", None], user_mention_entities=None
        ),
    ]
    expected = [
        ("tweets_by_day", "2024-03-01", 2),
        ("words", "rain", 2),
        ("langs", "en", 2),
        ("hashtags", "tram", 2),
    ]
    assert to_multiset(count_tweet_facets(table(spark, "tweets", rows))) == to_multiset(
        expected
    )


def test_latest_profile_takes_all_fields_from_latest_tweet(spark):
    rows = [
        tweet(9, author=profile("new")),
        tweet(9, author=profile("newer", location=None), file_day=march_date(2)),
        tweet(8, author=profile("old", location="Oslo"), file_day=march_date(30)),
    ]
    latest = get_latest_profiles(table(spark, "tweets", rows))
    assert to_multiset(
        latest.select("tweet_id", "screen_name", "location")
    ) == to_multiset([(9, "newer", None)])


@pytest.mark.parametrize(
    ("wildcards", "expected"),
    [
        (
            True,
            {
                "B\nike": ["b%ke", "b_ike"],
                "straße c\\d": ["STRASSE", "c\\d"],
                "b%ke d'or": ["b%ke", "d'or"],
            },
        ),
        (
            False,
            {
                "B\nike": [],
                "straße c\\d": ["STRASSE", "c\\d"],
                "b%ke d'or": ["b%ke", "d'or"],
            },
        ),
    ],
)
def test_watch_list_matching_is_case_insensitive(
    spark, either_size, wildcards, expected
):
    watch_list = WatchList(
        create_watch_words_df(
            spark, ["b%ke", "b_ike", "STRASSE", "c\\d", "d'or", "d'or", "' OR 1=1 --"]
        )
    )
    texts = spark.createDataFrame(
        [(text,) for text in [*expected, "", None]], "text string"
    )
    assert dict(
        watch_list.with_matches(texts, "text", wildcards).collect()
    ) == expected | {"": [], None: []}


def test_select_periods_compares_date_parts_as_strings(spark, either_size):
    tweets = table(
        spark,
        "tweets",
        [tweet(1, 5), tweet(2, 31), tweet(3, 32), tweet(4, 5, report="other")],
    )
    periods = [
        ("03", "05"),
        ("03", "05"),
        ("03", "*"),
        ("3", "*"),
        ("03", "5"),
        ("02", "31"),
        ("03", "05 "),
    ]
    requests = [
        (n, "searches/bikes", "2024", *period, 20, False)
        for n, period in enumerate(periods)
    ]
    selected = select_periods(tweets, table(spark, "report_requests", requests))
    assert to_multiset(selected.select("id", "mm", "dd")) == to_multiset(
        [(1, "03", "05"), (1, "03", "*"), (2, "03", "*")]
    )


def test_build_panels_limits_and_sorts_rows_and_keeps_empty_panels(spark):
    rows = [("source", name, 2) for name in ("b", None, "a")] + [
        ("pubDate", "03-02", 9),
        ("pubDate", "03-01", 1),
    ]
    counts = spark.createDataFrame(
        rows, "facet string, item string, n bigint"
    ).withColumn("id", lit(0))
    assert to_multiset(
        build_panels(counts, spark.range(1), news_panels(top=2)).drop("id")
    ) == to_multiset(
        [
            ("news by day", 1, "03-01", 1),
            ("news by day", 2, "03-02", 9),
            ("Top Sources", 1, "a", 2),
            ("Top Sources", 2, "b", 2),
            ("Top Languages", 1, None, None),
            ("Top categories", 1, None, None),
        ]
    )
