"""Idempotency and failure recovery tests for ingest, merge and refresh jobs. Malformed lines are synthetic."""

from __future__ import annotations

import re
import zlib
from unittest.mock import patch

import pytest
from pyspark.sql.functions import udf

from facetwire.analytics.quality import MalformedLineError, audit_lines
from facetwire.functions.dates import utc_day
from facetwire.jobs import merge
from facetwire.jobs.compaction import CompactionMismatchError, CompactedArchives
from facetwire.jobs.daily_facets import Backfill, PeriodFacets
from facetwire.jobs.deletions import RetainedTweets
from facetwire.jobs.ingest import ingest_news, ingest_tweets
from facetwire.operators.facets import count_tweet_facets
from facetwire.session import ROWS_PER_TASK
from facetwire.sinks.commits import AppendOnlyTable, UpsertTable
from facetwire.sources.lines import read_lines
from facetwire.sources.tables import read_table
from tests.builders import (
    with_task_failure,
    get_part_file_mtimes,
    item,
    to_json_line,
    march_date,
    profile,
    settings,
    stop_at,
    table,
    tweet,
    write_file,
    write_tweet_archive,
)
from tests.compare import to_multiset


def test_reingesting_tweet_file_replaces_only_its_rows(spark, tmp_path):
    archive_dir = write_tweet_archive(
        tmp_path / "in", [tweet(1), tweet(2, report="searches/tram"), tweet(3, day=2)]
    )
    ingest_tweets(spark, archive_dir, str(tmp_path))
    mtimes_before = get_part_file_mtimes(tmp_path / "tweets.parquet")
    write_tweet_archive(tmp_path / "in", [tweet(4), tweet(4)])
    write_file(tmp_path / "in/searches/bikes/2024/03/02.json.gz", ['{"limit": 3}'])

    ingest_result = ingest_tweets(
        spark, archive_dir, str(tmp_path), [("searches/bikes", "2024", "03", "*")]
    )

    assert to_multiset(spark.sql("SELECT id FROM archived_tweets")) == to_multiset(
        [(2,), (4,), (4,)]
    )
    assert to_multiset(
        read_table(spark, str(tmp_path), "tweets").select("id")
    ) == to_multiset([(2,), (4,), (4,)])
    assert spark.read.parquet(f"{tmp_path}/tweets.parquet").count() == 3
    assert (
        len(
            mtimes_before.items()
            & get_part_file_mtimes(tmp_path / "tweets.parquet").items()
        )
        == 1
    )
    assert ingest_result.n_bad_lines == 1
    assert (
        spark.read.parquet(str(tmp_path / "bad_tweet_lines")).first().reason
        == "incomplete"
    )

    write_file(tmp_path / "in/searches/bikes/2024/03/01.json.gz", [])
    assert to_multiset(
        ingest_tweets(spark, archive_dir, str(tmp_path)).table.select("id")
    ) == to_multiset([(2,)])


def test_reingesting_news_day_replaces_its_rows(spark, tmp_path):
    archive_dir = tmp_path / "in"
    write_file(archive_dir / "2024/03/01.gz", [item("Old"), "<item>"])
    write_file(archive_dir / "2024/03/02.gz", [item("Kept"), item("Kept")])
    assert ingest_news(spark, str(archive_dir), str(tmp_path)).n_bad_lines == 1
    write_file(archive_dir / "2024/03/01.gz", [item("New")])
    ingest_result = ingest_news(
        spark, str(archive_dir), str(tmp_path), ("2024", "03", "01")
    )
    assert to_multiset(ingest_result.table.select("file_day", "title")) == to_multiset(
        [(march_date(1), "New"), (march_date(2), "Kept")]
    )
    write_file(archive_dir / "2024/03/01.gz", [])
    assert (
        ingest_news(
            spark, str(archive_dir), str(tmp_path), ("2024", "03", "01")
        ).table.count()
        == 1
    )


def test_recompaction_replaces_only_given_month_and_raises_on_data_loss(
    spark, tmp_path
):
    write_file(tmp_path / "tweets/timelines/_bex/2024/03/01.json", ["", "{", "{"])
    write_file(tmp_path / "news/2024/04/02.gz", ["é"])
    store = CompactedArchives(spark, f"{tmp_path}/out")
    source_dirs = (f"{tmp_path}/tweets", f"{tmp_path}/news")
    assert ("rss", "", march_date(33), 1, 2, zlib.crc32("é".encode())) in to_multiset(
        store.pack(*source_dirs)
    )
    april_mtimes = get_part_file_mtimes(tmp_path / "out/archive=rss")

    write_file(tmp_path / "tweets/timelines/_bex/2024/03/02.json.gz", ["later"])
    store.pack(*source_dirs, month="2024-03")
    assert to_multiset(
        store.read("tweets", "2024-03", "timelines/_bex").select("line")
    ) == {("",): 1, ("{",): 2, ("later",): 1}
    assert store.read("tweets", "2024-03-02", "timelines/_bex").count() == 1
    assert get_part_file_mtimes(tmp_path / "out/archive=rss") == april_mtimes

    write_file(tmp_path / "news/2024/04/02.gz", ["è"])
    with patch.object(store.table, "replace"), pytest.raises(CompactionMismatchError):
        store.pack(*source_dirs)


def test_compaction_reads_each_line_once_to_write_and_once_to_verify(
    spark, tmp_path, either_size
):
    # The lines and the file with no date in its path are synthetic.
    write_file(tmp_path / "tweets/searches/bikes/2024/03/01.json", ["", "{", "{"])
    write_file(tmp_path / "tweets/searches/bikes/2024/03/01.2.json.gz", ["{"] * 4)
    write_file(tmp_path / "news/2024/04/02.gz", [])
    write_file(tmp_path / "news/stray.xml", [""])
    n_lines_read = spark.sparkContext.accumulator(0)
    count_line_udf = udf(
        lambda line: n_lines_read.add(1) is None, "boolean"
    ).asNondeterministic()

    def read_and_count_lines(*args, **kwargs):
        return read_lines(*args, **kwargs).filter(count_line_udf("line"))

    with patch("facetwire.sources.lines.read_lines", read_and_count_lines):
        summary_df = CompactedArchives(spark, f"{tmp_path}/out").pack(
            f"{tmp_path}/tweets", f"{tmp_path}/news"
        )
    expected_tweet_summary = (
        "tweets",
        "searches/bikes",
        march_date(1),
        7,
        6,
        6 * zlib.crc32(b"{"),
    )
    assert to_multiset(summary_df) == to_multiset(
        [expected_tweet_summary, ("rss", "", None, 1, 0, 0)]
    )
    assert n_lines_read.value == 2 * 8


def test_deleted_tweet_is_removed_and_never_reinserted(spark, tmp_path):
    def make_batch(day: int, *lines: str):
        return table(
            spark,
            "tweet_lines",
            [(line, "searches/bikes", march_date(day)) for line in lines],
        )

    large_id = 2**62 + 1
    store = RetainedTweets(spark, str(tmp_path))
    delete_template = '{"delete": {"statusId": %s}}'
    existing_df = table(
        spark, "tweets", [tweet(1), tweet(1), tweet(large_id, 2), tweet(3)]
    )
    first_load = store.load(
        make_batch(
            1,
            delete_template % 1,
            delete_template % '"3"',
            delete_template % "3.0",
            delete_template % 3 + "}",
        ),
        existing_df,
    )
    assert to_multiset(first_load.account.drop("origin", "report")) == to_multiset(
        [(march_date(1), 3, 1, [1]), (march_date(2), 1, 1, [])]
    )
    assert first_load.n_bad_lines == 3

    store.load(
        make_batch(
            5,
            delete_template % large_id,
            to_json_line(tweet(1)),
            to_json_line(tweet(large_id - 1)),
        )
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/tweets").select("id")
    ) == to_multiset([(3,), (large_id - 1,)])


def test_strict_audit_raises_on_malformed_lines_but_allows_empty_lines(spark):
    tweet_lines_df = table(
        spark, "tweet_lines", [("", "x", march_date(1)), ("{}", "x", march_date(1))]
    )
    assert (
        audit_lines(
            tweet_lines_df,
            table(spark, "rss_lines", [(item(), march_date(1))]),
            strict=True,
        ).count()
        == 2
    )
    with pytest.raises(MalformedLineError, match="rss"):
        audit_lines(
            tweet_lines_df,
            table(spark, "rss_lines", [("<item>", march_date(1))]),
            strict=True,
        )


def test_merge_tweets_keeps_latest_record_and_is_idempotent(spark, tmp_path):
    merge.merge_tweets(
        table(spark, "tweets", [tweet(n, 2, text="stored") for n in (1, 2, 3)]),
        str(tmp_path),
    )
    incoming_df = table(
        spark, "tweets", [tweet(n, n, text="delivered") for n in (1, 2, 3, 4)]
    )
    expected_texts = {1: "stored", 2: "stored", 3: "delivered", 4: "delivered"}
    for expected_actions in (["kept", "kept", "updated", "inserted"], ["kept"] * 4):
        merged_df = merge.merge_tweets(incoming_df, str(tmp_path))
        assert to_multiset(merged_df.select("id", "text", "action")) == to_multiset(
            zip(expected_texts, expected_texts.values(), expected_actions)
        )


def test_failed_upsert_leaves_existing_profiles_readable(spark, tmp_path):
    existing_df = table(
        spark, "known_users", [{"user_id": 1, "tweet_id": 5, **profile("old")}]
    )
    updates_df = table(
        spark, "known_users", [{"user_id": 1, "tweet_id": 6, **profile(None)}]
    )
    merge.merge_profiles(existing_df, str(tmp_path))
    with pytest.raises(Exception, match="stopped on purpose"):
        merge.merge_profiles(
            with_task_failure(updates_df.repartition(2)), str(tmp_path)
        )
    assert (
        UpsertTable(spark, f"{tmp_path}/users", ["user_id"]).read().first().screen_name
        == "old"
    )
    assert to_multiset(
        merge.merge_profiles(updates_df, str(tmp_path)).select("screen_name", "action")
    ) == to_multiset([(None, "updated")])


def test_batch_is_counted_once_after_failure_and_replay(spark, tmp_path):
    def merge_batch(*tweet_ids: int) -> list[tuple]:
        counts_df = merge.merge_facet_counts(
            table(spark, "tweets", [tweet(n, tags=["tram"]) for n in tweet_ids]),
            str(tmp_path),
        )
        return [
            (row.n_before, row.n)
            for row in counts_df.filter("facet = 'hashtags'").collect()
        ]

    assert merge_batch(1) == []
    with stop_at(UpsertTable, "upsert"):
        merge_batch(1, 2)
    assert merge_batch(1, 2) == [(1, 2)]
    assert merge_batch(1, 2) == [(2, 2)]


def test_late_tweets_refresh_only_affected_periods(spark, tmp_path, either_size):
    initial_rows = [
        tweet(n, day, report=report)
        for report in "ab"
        for day in (1, 2)
        for n in (day * 10, day * 10 + 1)
    ]
    late_df = table(spark, "tweets", [tweet(99, 2, report="a", file_day=march_date(9))])
    all_tweets_df = table(spark, "tweets", initial_rows).union(late_df)
    store = PeriodFacets(spark, str(tmp_path))
    store.refresh(table(spark, "tweets", initial_rows))
    first_run_rows = to_multiset(store.read())

    with stop_at(AppendOnlyTable, "write", call=2):
        store.refresh(all_tweets_df, late_df)
    assert to_multiset(store.read()) == first_run_rows

    assert store.refresh(all_tweets_df, late_df) == 2
    assert store.refresh(all_tweets_df, late_df.limit(0)) == 3
    user_counts_df = (
        store.read().filter("facet = 'users'").select("report", "day", "n", "run")
    )
    unchanged_rows = [
        ("a", march_date(1), 2, 1),
        ("b", march_date(1), 2, 1),
        ("b", march_date(2), 2, 1),
    ]
    assert to_multiset(user_counts_df) == to_multiset(
        [*unchanged_rows, ("a", march_date(2), 3, 2)]
    )


def make_small_periods(spark) -> list[dict]:
    """Build one period per core, each with four rows including one duplicate."""
    days = range(10, 10 + spark.sparkContext.defaultParallelism)
    return [tweet(n % 3, day, text="on the tram") for day in days for n in range(4)]


def test_periods_are_counted_in_one_shuffle(spark, tmp_path, capsys):
    with (
        settings(spark, {ROWS_PER_TASK: 4}),
        patch.object(
            AppendOnlyTable, "write", autospec=True, side_effect=AppendOnlyTable.write
        ) as write_spy,
    ):
        PeriodFacets(spark, str(tmp_path)).refresh(
            table(spark, "tweets", make_small_periods(spark))
        )
    write_spy.call_args_list[0].args[1].explain()
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", capsys.readouterr().out
    ) == [PeriodFacets.KEYS]


def test_skewed_periods_stay_distributed_and_edge_cases_are_counted_correctly(
    spark, tmp_path, either_size
):
    # The texts, null reports and null timestamps are synthetic.
    large_period_rows = [
        tweet(n % 3, text="tram tram", report=report)
        for report in ("a", None)
        for n in range(9)
    ]
    small_period_rows = [
        tweet(1, 2),
        tweet(1, 2),
        tweet(1, 2, text=""),
        tweet(2, 2, author=None, hashtag_entities=None),
    ]
    small_period_rows += [
        tweet(1, created_at=None),
        tweet(2, created_at=None),
        *make_small_periods(spark),
    ]
    tweets_df = table(spark, "tweets", large_period_rows + small_period_rows)
    store = PeriodFacets(spark, str(tmp_path))
    with (
        settings(spark, {ROWS_PER_TASK: 4}),
        patch("facetwire.jobs.daily_facets.discard"),
        patch(
            "facetwire.jobs.daily_facets.count_tweet_facets", wraps=count_tweet_facets
        ) as count_spy,
    ):
        store.refresh(tweets_df)
    assert [call.args[0].count() for call in count_spy.call_args_list] == [
        len(small_period_rows),
        len(large_period_rows),
    ]

    store.refresh(tweets_df.limit(0))
    expected_df = count_tweet_facets(
        tweets_df.withColumn("day", utc_day("created_at")), PeriodFacets.KEYS
    )
    assert to_multiset(
        AppendOnlyTable(spark, f"{tmp_path}/facets").read().drop("commit")
    ) == to_multiset(expected_df)
    assert to_multiset(store.read().drop("run")) == to_multiset(expected_df.dropna())


def test_read_skips_runs_compacted_into_snapshot(spark, tmp_path):
    store = PeriodFacets(spark, str(tmp_path), compact_after=2)
    for day, n_tweets in [(1, 2), (2, 2), (1, 3)]:
        store.refresh(table(spark, "tweets", [tweet(n, day) for n in range(n_tweets)]))
    user_counts_df = store.read().filter("facet = 'users'").select("day", "n", "run")
    assert to_multiset(user_counts_df) == to_multiset(
        [(march_date(1), 3, 3), (march_date(2), 2, 2)]
    )
    assert all(
        "/snapshots/" in file or "/0000000003-" in file
        for file in user_counts_df.inputFiles()
    )


def test_backfill_resumes_without_reprocessing_or_duplicating_days(spark, tmp_path):
    tweets_df = table(
        spark, "tweets", [tweet(n, 1 + n % 4, tags=["tram"]) for n in range(7)] * 2
    )
    uninterrupted_rows = to_multiset(
        Backfill(spark, f"{tmp_path}/unbroken").run(tweets_df)
    )

    with stop_at(AppendOnlyTable, "write", call=2):
        Backfill(spark, str(tmp_path)).run(tweets_df, days_per_step=1)
    completed_day_mtimes = get_part_file_mtimes(tmp_path / "facets/file_day=2024-03-01")
    assert completed_day_mtimes and get_part_file_mtimes(
        tmp_path / "facets/file_day=2024-03-02"
    )

    resumed_job = Backfill(spark, str(tmp_path))
    assert (
        resumed_job.run(
            tweets_df, first_day=march_date(3), last_day=march_date(3)
        ).count()
        == 2
    )
    assert to_multiset(resumed_job.run(tweets_df)) == uninterrupted_rows
    assert to_multiset(resumed_job.facets.read()) == to_multiset(
        count_tweet_facets(tweets_df, Backfill.KEYS)
    )
    assert (
        get_part_file_mtimes(tmp_path / "facets/file_day=2024-03-01")
        == completed_day_mtimes
    )
