"""Tests for streaming jobs, including restarts after a failure between writing a batch and checkpointing it."""

from __future__ import annotations

import datetime
import os
import random
import time
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from facetwire.functions.dates import utc_day
from facetwire.operators.facets import HASHTAGS, MENTIONS, USERS, count_tweet_facets
from facetwire.operators.keywords import WatchList, create_watch_words_df
from facetwire.operators.posts import get_latest_profiles
from facetwire.operators.ranking import count_desc_order, top_k
from facetwire.scratch import get_checkpoint_dir
from facetwire.sinks.commits import UpsertTable
from facetwire.sources.tables import read_table
from facetwire.sources.tweet_archive import parse_tweets
from facetwire.streaming.base import (
    OutOfOrderError,
    StreamingJob,
    deduplicate_locally,
    await_queries,
)
from facetwire.streaming.counts import DailyPanels, FacetCounts, HashtagWindows
from facetwire.streaming.inputs import read_table_stream
from facetwire.streaming.news import (
    LINK_SALT_BUCKETS,
    KeywordAlerts,
    NewItems,
    NewsTweetMatches,
)
from facetwire.streaming.users import LatestProfiles, PostingSessions
from tests.builders import make_arrow_table, at, item, march_date, tweet
from tests.compare import to_multiset


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory for table streams that deliver the given batches of rows in order."""

    def create_stream(table_name: str, *batches: list):
        (tmp_path / table_name).mkdir()
        for batch_index, rows in enumerate(batches):
            path = tmp_path / table_name / f"{batch_index}.parquet"
            pq.write_table(make_arrow_table(table_name, rows), path)
            os.utime(path, (time.time() - 100 + batch_index,) * 2)
        return read_table_stream(
            spark, str(tmp_path / table_name), table_name, files_per_batch=1
        )

    return create_stream


def make_unordered_batches(data_dir: str, table_name: str) -> list[list]:
    rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    return [rows[:10], rows[10:70], rows[70:]]


def run_with_batch_failure(start_job, *streams) -> list:
    """Fail the second micro-batch after its writes complete, then restart the job to replay it."""
    original_for_each_batch = StreamingJob._for_each_batch

    def failing_for_each_batch(job, stream_df, process_batch, *mode_args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

        return original_for_each_batch(job, stream_df, process_then_fail, *mode_args)

    with (
        patch.object(StreamingJob, "_for_each_batch", failing_for_each_batch),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        await_queries(start_job(*streams))
    checkpoint_dir = Path(get_checkpoint_dir(streams[0].sparkSession))
    paths_before_restart = set(checkpoint_dir.iterdir())
    queries = start_job(*streams)
    await_queries(queries)
    assert (
        set(checkpoint_dir.iterdir()) == paths_before_restart
    ), "a stream that leaves scratch tables behind would fill the disk"
    return queries


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_facet_counts_match_batch_results(spark, odd_dir, arriving, tmp_path):
    job = FacetCounts(spark, f"{tmp_path}/out")
    lines_df = read_table(spark, odd_dir, "tweet_lines")
    run_with_batch_failure(
        job.start,
        arriving("tweet_lines", *make_unordered_batches(odd_dir, "tweet_lines")),
    )
    assert to_multiset(job.read()) == to_multiset(
        count_tweet_facets(parse_tweets(lines_df), ["report"])
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/bad_lines").count()
        == lines_df.count() - parse_tweets(lines_df).count()
    )


def test_latest_profiles_match_batch_results(spark, odd_dir, arriving, tmp_path):
    job = LatestProfiles(spark, f"{tmp_path}/out")
    run_with_batch_failure(
        job.start, arriving("tweets", *make_unordered_batches(odd_dir, "tweets"))
    )
    assert to_multiset(job.read()) == to_multiset(
        get_latest_profiles(read_table(spark, odd_dir, "tweets"))
    )


def test_item_entering_daily_top_k_late_has_full_count(spark, arriving, tmp_path):
    filler_tweets = [tweet(n, tags=[f"tag{k}" for k in range(25)]) for n in range(3)]
    batches = [
        filler_tweets + [tweet(10, tags=["zebra"])],
        filler_tweets + [tweet(11, tags=["Zebra"]), tweet(20, 2), tweet(21, 2)],
    ]
    batches.append(
        [tweet(n, tags=["zebra"], file_day=march_date(30)) for n in (11, 12)]
    )
    job = DailyPanels(spark, f"{tmp_path}/out")
    run_with_batch_failure(job.start, arriving("tweets", *batches))

    tweets_df = spark.read.parquet(f"{tmp_path}/tweets").withColumn(
        "day", utc_day("created_at")
    )
    counts_df = count_tweet_facets(tweets_df, ["day"], [HASHTAGS, MENTIONS, USERS])
    assert to_multiset(job.read()) == to_multiset(
        top_k(counts_df, ["day", "facet"], count_desc_order(), 20).select(
            *job.read().columns
        )
    )
    assert (march_date(1), "hashtags", 1, "zebra", 4) in to_multiset(job.read())


def test_hashtag_windows_count_on_time_rows_and_evict_closed_windows(
    spark, arriving, tmp_path
):
    make_tagged_tweet = partial(tweet, tags=["Tram", "tram", None])
    batches = [
        [
            make_tagged_tweet(1, created_at=at(1, 0)),
            make_tagged_tweet(2, 90, file_day=march_date(1)),
        ],
        [
            make_tagged_tweet(1, created_at=at(1, 0), file_day=march_date(3)),
            tweet(3, 3, created_at=at(3, 23, 59, 59_999)),
        ],
        [tweet(4, 3)],
        [
            make_tagged_tweet(5, created_at=at(1, 6), file_day=march_date(3)),
            make_tagged_tweet(6, created_at=at(1, 0), file_day=march_date(3)),
        ],
        [make_tagged_tweet(7, file_day=march_date(4)), make_tagged_tweet(8, 40)],
    ]
    job = HashtagWindows(spark, f"{tmp_path}/out")
    counts_query, _ = run_with_batch_failure(job.start, arriving("tweets", *batches))

    midnight = datetime.datetime(2024, 3, 1)
    expected = {-18: 2, -12: 3, -6: 3, 0: 3}
    assert to_multiset(job.read()) == to_multiset(
        (midnight + datetime.timedelta(hours=h), "tram", n) for h, n in expected.items()
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/too_late").select("id")
    ) == to_multiset([(7,)])
    # Only the two latest tweets remain in state, each with one deduplication row and four window rows.
    assert count_state_rows(counts_query) == 2 * (1 + 4)


def test_out_of_order_tweet_merges_two_sessions(spark, arriving, tmp_path):
    def make_tweet(tweet_id: int, *time_parts: int, filed: int = 1, **columns) -> dict:
        return tweet(tweet_id, filed, created_at=at(*time_parts), **columns)

    batches = [
        [
            make_tweet(1, 1, 10),
            make_tweet(2, 1, 11),
            make_tweet(3, 1, 11, 30, 1),
            make_tweet(4, 1, 10, user_id=2),
        ],
        [make_tweet(1, 1, 10, filed=3), make_tweet(5, 3, 23, 50, filed=3)],
        [
            make_tweet(6, 1, 10, 30, filed=3),
            make_tweet(7, 4, 0, 10, filed=4),
            make_tweet(8, 1, 11, 15, filed=4),
        ],
        [make_tweet(9, 20, filed=20)],
    ]
    job = PostingSessions(spark, f"{tmp_path}/out")
    run_with_batch_failure(job.start, arriving("tweets", *batches))

    assert to_multiset(job.read()) == to_multiset(
        [
            (1, at(1, 10), at(1, 11), 3),
            (1, at(1, 11, 30, 1), at(1, 11, 30, 1), 1),
            (1, at(3, 23, 50), at(4, 0, 10), 2),
            (1, at(20), at(20), 1),
            (2, at(1, 10), at(1, 10), 1),
        ]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/too_late").select("id")
    ) == to_multiset([(8,)])


def test_news_items_are_deduplicated_and_keep_first_seen_day(spark, arriving, tmp_path):
    undated_item = item("A", pubDate=None)
    edited_item = item("A, edited")
    synthetic_malformed_line = "<item>"
    batches = [
        [
            (undated_item, march_date(2)),
            (undated_item, march_date(1)),
            (synthetic_malformed_line, march_date(1)),
        ],
        [
            (undated_item, march_date(3)),
            (edited_item, march_date(3)),
            (edited_item, march_date(3)),
        ],
        [(undated_item, march_date(900)), (edited_item, march_date(900))],
    ]
    job = NewItems(spark, f"{tmp_path}/out")
    run_with_batch_failure(job.start, arriving("rss_lines", *batches))
    published_df = job.read().select("first_day", "pub_date", "title")
    assert to_multiset(published_df) == to_multiset(
        [
            (march_date(1), march_date(1), "A"),
            (march_date(3), march_date(1), "A, edited"),
        ]
    )
    assert to_multiset(job.quarantine.read().select("line")) == to_multiset(
        [(synthetic_malformed_line,)]
    )


@pytest.mark.parametrize("other_words", [1, 1000])
def test_alerts_count_distinct_items_across_both_streams(
    spark, arriving, tmp_path, other_words
):
    make_keyword_tweet = partial(tweet, text="on the TRAM")
    tweet_stream = arriving(
        "tweets",
        [make_keyword_tweet(1)],
        [make_keyword_tweet(1), make_keyword_tweet(2, 2)],
        [make_keyword_tweet(3, author=None, file_day=march_date(50))],
    )
    news_stream = arriving(
        "rss_lines",
        [(item(pubDate=None), march_date(1))],
        [(item(), march_date(1)), (item(), march_date(2))],
    )
    job = KeywordAlerts(spark, f"{tmp_path}/out")
    watch_words_df = create_watch_words_df(
        spark, ["tram", "tram", *(f"bus{n}" for n in range(other_words))]
    )
    run_with_batch_failure(
        partial(job.start, watch_words=watch_words_df), tweet_stream, news_stream
    )
    assert to_multiset(job.read()) == to_multiset([("tram", march_date(1), 2, 1, 2)])
    assert Counter(row.origin for row in job.items.read().collect()) == {
        "tweet": 3,
        "rss": 2,
    }


def test_alerts_search_each_text_once_and_read_counts_once_per_batch(
    spark, arriving, tmp_path
):
    tweet_stream = arriving(
        "tweets", *([tweet(n, text="on the tram")] for n in range(3))
    )
    news_stream = arriving("rss_lines", [(item(), march_date(1))])
    job = KeywordAlerts(spark, f"{tmp_path}/out")
    with (
        patch.object(
            WatchList, "mentioning", autospec=True, side_effect=WatchList.mentioning
        ) as search_spy,
        patch.object(
            UpsertTable, "read", autospec=True, side_effect=UpsertTable.read
        ) as read_spy,
    ):
        await_queries(
            job.start(tweet_stream, news_stream, create_watch_words_df(spark, ["tram"]))
        )
    assert [call.args[2] for call in search_spy.call_args_list] == ["text", "line"]
    assert [call.kwargs["before"] for call in read_spy.call_args_list] == [1, 2]
    assert to_multiset(job.read()) == to_multiset([("tram", march_date(1), 3, 1, 2)])


def test_alerts_handle_edge_cases_and_upsert_only_changed_rows(
    spark, arriving, tmp_path, either_size
):
    # The texts, malformed lines and timestamp before year 1 are synthetic.
    make_keyword_tweet = partial(tweet, text="on the tram")
    tweet_stream = arriving(
        "tweets",
        [
            make_keyword_tweet(1),
            make_keyword_tweet(1),
            make_keyword_tweet(2, by="bex"),
            make_keyword_tweet(3, 2),
            make_keyword_tweet(4, 3),
            make_keyword_tweet(5, 3),
            tweet(6),
        ],
        [make_keyword_tweet(1), tweet(7, text="")],
        [
            make_keyword_tweet(1, text="off the tram"),
            make_keyword_tweet(8, 2, author=None),
            make_keyword_tweet(9, created_at=-(10**14)),
        ],
    )
    news_stream = arriving(
        "rss_lines",
        [
            (line, march_date(1))
            for line in (item(rss_source=""), "<item>tram", "", None)
        ],
    )
    job = KeywordAlerts(spark, f"{tmp_path}/out")
    await_queries(
        job.start(tweet_stream, news_stream, create_watch_words_df(spark, ["tram"]))
    )
    expected_alerts = [
        (march_date(1), 3, 1, 2, 2),
        (march_date(2), 2, 0, 1, 2),
        (march_date(3), 2, 0, 1, 0),
    ]
    assert to_multiset(job.table.read().drop("word")) == to_multiset(expected_alerts)
    sources_df = (
        job.by_source.read()
        .filter(col("day") == march_date(1))
        .select("source", "commit")
    )
    assert to_multiset(sources_df) == to_multiset(
        [("twitter/alda", 2), ("twitter/bex", 0), ("", 0)]
    )


def test_rows_behind_watermark_raise_out_of_order_error(spark, arriving, tmp_path):
    tweet_stream = arriving("tweets", [tweet(1, 20)], [tweet(2, 20)], [tweet(3, 1)])
    with pytest.raises(OutOfOrderError, match="1 row"):
        await_queries(PostingSessions(spark, f"{tmp_path}/out").start(tweet_stream))


@pytest.mark.parametrize("behind", ["tweets", "rss_lines"])
def test_tweets_join_articles_when_either_stream_lags(
    spark, arriving, tmp_path, behind
):
    link = "https://post.example/1"
    make_link_tweet = partial(tweet, text=f"read {link} {link}")
    batches = {
        "tweets": [
            [
                make_link_tweet(1, 8, created_at=at(9, 0, 0, -1)),
                make_link_tweet(2, 9, created_at=at(9, 0)),
            ],
            [
                make_link_tweet(2, 11, created_at=at(9, 0)),
                make_link_tweet(3, 13, created_at=at(10)),
                make_link_tweet(4, 13),
            ],
            [
                make_link_tweet(5, 14, created_at=at(15, 0, 0, -1)),
                make_link_tweet(6, 15, created_at=at(15, 0)),
            ],
            [make_link_tweet(7, 60)],
        ],
        "rss_lines": [
            [(item(), march_date(10))],
            [(item(), march_date(11))],
            [(item(link="https://other"), march_date(60))],
        ],
    }
    batches[behind] = [[], [], *batches[behind]]
    job = NewsTweetMatches(spark, f"{tmp_path}/out")
    (query,) = run_with_batch_failure(
        job.start,
        *(
            arriving(table_name, *table_batches)
            for table_name, table_batches in batches.items()
        ),
    )

    matches_df = job.read().filter(col("link") == link).select("tweet_id", "news_day")
    assert to_multiset(matches_df) == to_multiset(
        [(2, march_date(10)), (4, march_date(10)), (5, march_date(11))]
    )
    # Only the last day's tweet and article remain in state, plus one copy of the article per salt bucket.
    assert count_state_rows(query) == 2 + LINK_SALT_BUCKETS


def test_deduplicate_locally_keeps_hot_key_once_per_partition_and_preserves_other_rows(
    spark,
):
    skewed_df = spark.range(3000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS id"
    )
    unique_rows = [(n,) for n in range(2, 3000) if n % 3]
    assert to_multiset(deduplicate_locally(skewed_df, ["id"])) == to_multiset(
        [*[(0,)] * 4, (None,), *unique_rows]
    )
