"""Tests for reading and parsing raw archives. The malformed lines are synthetic test data."""

from __future__ import annotations

import json
import random
from xml.etree import ElementTree

import pytest

from facetwire.sources import lines as files
from facetwire.sources.facet_files import parse_facet_lines, read_facet_lines
from facetwire.sources.news_archive import parse_news_lines, read_news_lines
from facetwire.sources.tables import TWEET_COLUMNS, read_table
from facetwire.sources.tweet_archive import (
    parse_tweets,
    parse_tweet_lines,
    read_tweet_lines,
)
from tests.builders import (
    item,
    to_json_line,
    march_date,
    table,
    tweet,
    write_file,
    write_tweet_archive,
)
from tests.compare import to_multiset


def parse_and_collect(spark, parse_fn, lines: list[str]) -> dict:
    df = spark.createDataFrame(
        [(line, line, march_date(9)) for line in lines],
        "line string, raw string, file_day date",
    )
    return {row.raw: row for row in parse_fn(df).collect()}


def generate_corrupt_lines(line: str, fragments: list[str], count: int) -> list[str]:
    """Return every truncation of `line`, plus copies with a random fragment inserted or substituted."""
    rng = random.Random(3)
    offsets = [
        rng.choice([0, len(line), rng.randrange(len(line)), rng.randrange(len(line))])
        for _ in range(count)
    ]
    mutations = [
        line[:offset]
        + rng.choice(fragments)
        + line[offset + rng.choice([0, 0, 1, 5]) :]
        for offset in offsets
    ]
    return sorted({*mutations, *(line[:end] for end in range(len(line)))})


def test_tweet_archive_round_trip_preserves_all_columns(spark, odd_dir, tmp_path):
    tweets_df = read_table(spark, odd_dir, "tweets").dropna(subset="author")
    archive = write_tweet_archive(
        tmp_path, [row.asDict(recursive=True) for row in tweets_df.collect()]
    )
    parsed_df = parse_tweets(read_tweet_lines(spark, archive))
    assert parsed_df.columns == list(TWEET_COLUMNS)
    assert sorted(parsed_df.toJSON().collect()) == sorted(tweets_df.toJSON().collect())


def expected_tweet_error(line: str) -> str | None:
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return files.MALFORMED if line else files.EMPTY
    if not isinstance(record, dict):
        return files.MALFORMED
    user = record["user"] if isinstance(record.get("user"), dict) else {}
    required_values = [record.get("id"), record.get("createdAt"), user.get("id")]
    return (
        None
        if all(
            type(value) is int and -(2**63) <= value < 2**63
            for value in required_values
        )
        else files.INCOMPLETE
    )


def test_tweet_line_validation_matches_strict_json_parser(spark):
    valid_line = to_json_line(tweet(2**62, text='a "b" }', tags=["x"]))
    fragments = [
        "",
        " ",
        "\t",
        "\r",
        "}",
        "{",
        "]",
        ",",
        '"',
        "'",
        "\\",
        "0",
        ".5",
        "NaN",
        "null",
        "{}",
        valid_line,
    ]
    lines = [
        *generate_corrupt_lines(valid_line, fragments, 1500),
        "{}",
        " { } ",
        "}",
        " } ",
        f"[{valid_line}]",
        '{"id":1,"createdAt":2,"user":3}',
    ]
    lines += [
        valid_line[:-1] + ',"_closed":"x","_unread":"x"}',
        valid_line[:-1] + ',"_closed":true} junk}',
    ]
    actual_errors = {
        line: row.problem
        for line, row in parse_and_collect(spark, parse_tweet_lines, lines).items()
    }
    assert actual_errors == {line: expected_tweet_error(line) for line in lines}


def test_type_mismatch_in_optional_field_does_not_invalidate_tweet(spark):
    line = '{"hashtagEntities":"x","inReplyToStatusId":[1],"user":{"followersCount":"9k","id":3},"id":1,"createdAt":2}'
    row = parse_and_collect(spark, parse_tweet_lines, [line])[line]
    assert (row.problem, row.id, row.created_at, row.user_id, row.hashtag_entities) == (
        None,
        1,
        2,
        3,
        None,
    )


def news_link(line: str) -> tuple:
    try:
        link = ElementTree.fromstring(line).find("link")
    except ElementTree.ParseError:
        return (files.MALFORMED if line else files.EMPTY,)
    return (
        (None,)
        if link is not None and len(link)
        else (None, "" if link is None else link.text)
    )


def test_news_line_parsing_matches_xml_parser(spark):
    valid_line = item(
        "A &amp; B",
        description="<![CDATA[<b>x</b>]]>",
        pubDate=None,
        rss_language=None,
        rss_category=None,
    )
    fragments = [
        "",
        " ",
        "<",
        ">",
        "&",
        "&nbsp;",
        "&#233;",
        "&#1;",
        "]]>",
        "<br/>",
        "<b>",
        "</item>",
        "<item>",
        valid_line,
    ]
    fragments += [
        "<!-- c -->",
        "<link/>",
        "<link> </link>",
        "<![CDATA[</item>]]>",
        ' a="1"',
        "<item></item>",
    ]
    lines = [
        *generate_corrupt_lines(valid_line, fragments, 1500),
        "<item/>",
        "<entry><link>x</link></entry>",
        '<?xml version="1.0"?>' + valid_line,
    ]
    rows = parse_and_collect(spark, parse_news_lines, lines)
    expected = {line: news_link(line) for line in lines}
    assert {
        line: (row.problem, row.link)[: len(expected[line])]
        for line, row in rows.items()
    } == expected


@pytest.mark.parametrize(
    ("line", "field", "expected"),
    [
        (item(" first </title><title>second"), "title", " first "),
        (item(None, image="<title>logo</title>"), "title", ""),
        (item(""), "title", None),
        (item("null"), "title", "null"),
        (item(description="&lt;p&gt;it's&#10;&lt;/p&gt;"), "description", "it s "),
        (item(pubDate=None), "pub_date", march_date(9)),
        (item(pubDate="Tue, "), "pub_date", march_date(9)),
        (item(pubDate="Tue, 5 Mar 2024"), "pub_date", None),
        ('<item><link rel="self">x</link></item>', "link", "x"),
        ("<item><Title>WRONG</Title><title>right</title></item>", "title", "right"),
        ("<item><LINK>x</LINK><pubdate/></item>", "link", ""),
        (item("<![CDATA[<Link>]]>"), "title", "<Link>"),
        ('<item a=">"/>', "problem", None),
    ],
)
def test_parses_news_field(spark, line, field, expected):
    assert parse_and_collect(spark, parse_news_lines, [line])[line][field] == expected


def test_reads_only_files_for_requested_periods(spark, tmp_path):
    rows = [
        tweet(1, 1),
        tweet(2, 10),
        tweet(3, 33),
        tweet(4, 1, report="timelines/_b[e]x"),
        tweet(5, 1, report="x/y"),
    ]
    archive = write_tweet_archive(tmp_path, rows)
    periods = [
        ("searches/bikes", "2024", "03", "01"),
        ("searches/bikes", "2024", "03", "1"),
        ("searches/bikes", "2024", "4", "*"),
        ("timelines/_b[e]x", "2024", "03", "*"),
        ("timelines/_b[e]x", "2024", "03", "01"),
    ]
    lines_df = read_tweet_lines(spark, archive, periods)
    assert len(lines_df.inputFiles()) == 2
    assert to_multiset(parse_tweets(lines_df).select("id", "report")) == to_multiset(
        [(1, "searches/bikes"), (4, "timelines/_b[e]x")]
    )


def test_reads_reports_with_hidden_file_prefixes_or_special_characters(spark, tmp_path):
    reports = [
        "searches/.net",
        "timelines/_bex",
        "searches/a=b",
        "searches/50% & more",
        "searches/кот",
    ]
    archive = write_tweet_archive(
        tmp_path, [tweet(1, report=report) for report in reports]
    )
    assert to_multiset(
        read_tweet_lines(spark, archive).select("report")
    ) == to_multiset((report,) for report in reports)


def test_files_of_every_size_are_read_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "TINY_FILE_BYTES", 100)
    monkeypatch.setattr(files, "LARGE_FILE_BYTES", 2000)
    line_counts = {1: 1, 2: 200, 3: 5000}
    for day, n_lines in line_counts.items():
        write_file(
            tmp_path / f"2024/03/{day:02d}.gz", [f"a\r{i}" for i in range(n_lines)]
        )
    daily_counts_df = read_news_lines(spark, str(tmp_path)).groupBy("file_day").count()
    assert to_multiset(daily_counts_df) == to_multiset(
        (march_date(day), n_lines) for day, n_lines in line_counts.items()
    )


def test_missing_archive_raises_but_missing_day_returns_empty(spark, tmp_path):
    assert read_news_lines(spark, str(tmp_path), ("2024", "03", "01")).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_news_lines(spark, str(tmp_path / "nowhere"))


def test_facet_line_keys_are_derived_from_directory_path(spark, tmp_path):
    write_file(tmp_path / "timelines/_bex/2023/12/users/part-00000", ["2\tNone"])
    write_file(
        tmp_path / "searches/c++/2023/12/05/facets/facet=words/part-0.txt", ["3\ta\tb"]
    )
    expected = [
        ("2\tNone", "timelines/_bex", "2023/12", "users"),
        ("3\ta\tb", "searches/c++", "2023/12/05", "words"),
    ]
    assert to_multiset(read_facet_lines(spark, str(tmp_path))) == to_multiset(expected)


def test_facet_item_includes_all_text_after_first_tab(spark):
    expected = {
        "007\t007": (7, "007"),
        '3\t "a"\t': (3, ' "a"\t'),
        "3\t": (None, None),
        "٣\tx": (None, None),
    }
    lines_df = table(
        spark, "facet_lines", [(line, line, "2023/12", "users") for line in expected]
    )
    assert {
        row.report: (row.n, row.item) for row in parse_facet_lines(lines_df).collect()
    } == expected
