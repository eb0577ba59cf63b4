"""Tests for jobs that aggregate raw archives into tab-separated statistics. Malformed lines are synthetic."""

from __future__ import annotations

import datetime

import pytest

from facetwire.jobs.keyword_extract import run_keyword_extract
from facetwire.jobs.news_stats import get_previous_day, run_news_stats
from facetwire.jobs.tweet_stats import run_tweet_stats
from tests.builders import (
    get_part_file_mtimes,
    item,
    to_json_line,
    march_date,
    profile,
    read_text_lines,
    tweet,
    write_file,
    write_tweet_archive,
)
from tests.compare import to_multiset


def test_tweet_stats_writes_expected_outputs(spark, tmp_path):
    first_line = to_json_line(
        tweet(1, text="rain on\tthe 'tram'", tags=["Tram", "rain"])
    )
    second_line = to_json_line(
        tweet(2, text="rain rain", tags=["tram"], author=profile(location="Oslo\nNord"))
    )
    write_file(
        tmp_path / "in/searches/bikes/2024/03/01.json.gz",
        [first_line, first_line, first_line[:30], "", second_line],
    )
    target = tmp_path / "out"

    stats = run_tweet_stats(
        spark,
        f"{tmp_path}/in/searches/bikes/2024/03/*.gz",
        str(target),
        True,
        min_count=1,
    )

    assert read_text_lines(target / "facets/facet=hashtags") == ["2\ttram", "1\train"]
    assert read_text_lines(target / "facets/facet=words") == [
        "3\train",
        "1\tthe",
        "1\ttram",
    ]
    assert read_text_lines(target / "users_details") == [
        "2\t1\tNone\talda\tOslo Nord" + "\tNone" * 7
    ]
    assert sorted(read_text_lines(target / "tweets")) == [
        "rain on the tram \talda\t1",
        "rain rain\talda\t2",
    ]
    bad_lines_df = spark.read.parquet(str(target / "bad_lines"))
    assert stats.n_bad_lines == 2
    assert to_multiset(bad_lines_df.select("reason", "line")) == to_multiset(
        [("malformed", first_line[:30]), ("empty", "")]
    )
    assert all(
        row.file.endswith("/2024/03/01.json.gz") for row in bad_lines_df.collect()
    )


def test_tweet_stats_reads_uncompressed_files_and_overwrites_only_its_own_output(
    spark, tmp_path
):
    source = tmp_path / "01.json"
    target = tmp_path / "out"
    write_file(source, [to_json_line(tweet(n, tags=["tram"])) for n in range(5)])
    run_tweet_stats(spark, str(source), str(target), with_tweets=True)
    assert read_text_lines(target / "facets/facet=hashtags") == ["5\ttram"]

    write_file(source, [to_json_line(tweet(1))])
    assert run_tweet_stats(spark, str(source), str(target)).counts.isEmpty()
    assert (
        read_text_lines(target / "facets/facet=hashtags")
        == read_text_lines(target / "tweets")
        == []
    )

    write_file(tmp_path / "other/tweets/mine.txt", ["not from this job"])
    with pytest.raises(FileExistsError):
        run_tweet_stats(spark, str(source), str(tmp_path / "other"))


@pytest.mark.parametrize("now", [[], ["feed timed out"]])
def test_rerun_without_valid_news_clears_stale_output(spark, tmp_path, now):
    for lines in ([item()], now):
        write_file(tmp_path / "in/2024/03/01", lines)
        run_news_stats(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", run_date=march_date(2)
        )
    assert (
        spark.read.text(f"{tmp_path}/out/news").isEmpty()
        and spark.read.text(f"{tmp_path}/out/facets").isEmpty()
    )


def test_get_previous_day_handles_month_and_year_boundaries():
    assert get_previous_day(march_date(1)) == ("2024", "02", "29")
    assert get_previous_day(datetime.date(2024, 1, 1)) == ("2023", "12", "31")


def test_news_stats_defaults_to_previous_day_and_overwrites_only_its_partition(
    spark, tmp_path
):
    source, target = tmp_path / "in", tmp_path / "out"
    lines = [
        item(),
        item(),
        item("Rain", rss_category=""),
        item("Sun", rss_category=""),
        "feed timed out",
    ]
    write_file(source / "2024/03/01.gz", lines)
    write_file(source / "2024/03/02.gz", [item("Later")])

    stats = run_news_stats(spark, str(source), str(target), run_date=march_date(2))
    category_dir = target / "facets/file_day=2024-03-01/facet=category"
    assert stats.n_bad_lines == 1
    assert read_text_lines(category_dir) == ["2\tNone", "1\tcity"]
    assert not (target / "news/file_day=2024-03-02").exists()

    run_news_stats(spark, str(source), str(target), "2024", "03", "02")
    other_day_mtimes = get_part_file_mtimes(target / "facets/file_day=2024-03-02")
    write_file(
        source / "2024/03/01.gz", [item("A\tb", link="x&#9;y", description="c&#13;d")]
    )
    run_news_stats(spark, str(source), str(target), "2024", "03", "01")

    assert read_text_lines(category_dir) == ["1\tcity"]
    assert read_text_lines(target / "news/file_day=2024-03-01") == [
        "en\tpost\tcity\t2024-03-01\tA b\tx y\tc\rd"
    ]
    assert spark.read.parquet(str(target / "bad_lines")).isEmpty()
    assert (
        get_part_file_mtimes(target / "facets/file_day=2024-03-02") == other_day_mtimes
    )


def test_keyword_extract_partitions_output_by_word(spark, tmp_path):
    tweet_archive = write_tweet_archive(
        tmp_path / "tweets",
        [tweet(1, text="new TRAM\nline"), tweet(2, text="l'or/../x")],
    )
    write_file(tmp_path / "tweets/searches/bikes/2024/03/02.json", ["{"])
    write_file(
        tmp_path / "news/2024/03/01.gz",
        [item(), item(pubDate=None), item("tram & bus"), item("Rain"), "", ""],
    )
    target = tmp_path / "out"

    result = run_keyword_extract(
        spark,
        tweet_archive,
        str(tmp_path / "news"),
        str(target),
        ["tram", "l'or/../x", "nothing"],
    )

    assert result.n_malformed_lines == 3 and result.n_bad_tweet_lines == 1
    assert sorted(read_text_lines(target / "news/word=tram")) == [
        "2024-03-01\tpost\thttps://post.example/1\tTram line opens: First ride",
        "2024-03-01\ttwitter/alda\thttps://twitter.com/alda/status/1\tnew TRAM line",
        "no date\tpost\thttps://post.example/1\tTram line opens: First ride",
    ]
    assert read_text_lines(target / "facets/word=tram/facet=words")[:3] == [
        "3\tline",
        "3\ttram",
        "2\tfirst",
    ]
    assert read_text_lines(target / "facets/word=tram/facet=days") == ["2\t2024-03-01"]
    assert read_text_lines(target / "facets/word=tram/facet=sources") == ["2\tpost"]
    assert len(list((target / "news").glob("word=l_or_x-*"))) == 1
