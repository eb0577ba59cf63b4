"""Table-driven tests for column expressions."""

from __future__ import annotations

import datetime
import sys

from pyspark.sql.functions import col

from facetwire.functions import dates, formats, text
from tests.builders import at, march_date


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn("value")).collect()) == cases


def test_clean_text_replaces_quotes_and_line_breaks_and_halves_runs_of_spaces(spark):
    cases = {
        'it\'s "so"': "it s so ",
        "a\r\nb\tc": "a b c",
        "a   b    c": "a  b  c",
        " kept  ": " kept  ",
        "": "",
        None: None,
    }
    assert_maps(spark, text.clean_text, cases)


def test_clean_news_field_keeps_carriage_returns_and_runs_of_spaces(spark):
    assert_maps(
        spark, text.clean_news_field, {"a\r\n'b'\t\"c\"": "a\r  b   c ", None: None}
    )


def test_strip_html_removes_only_single_line_tags(spark):
    cases = {
        "<p>a</p>": "a",
        "1 < 2 <b> 3": "1  3",
        "<a\nb>c": "<a\nb>c",
        "<a\rb >c": "c",
        "<>": "",
        None: None,
    }
    assert_maps(spark, text.strip_html, cases)


def test_app_name_extracts_last_anchor_text(spark):
    cases = {
        '<a href="x" rel="nofollow">Desk</a>': "Desk",
        '<a href="x">Desk</a> via <a href="y">Relay</a>': "Relay",
        'by <a href="x">$1 \\ app</a>!': "by $1 \\ app!",
        '<a href="x">One</a>\n<a href="y">Two</a>': "One\nTwo",
        '<a href="x"></a>': '<a href="x"></a>',
        "web": "web",
        None: None,
    }
    assert_maps(spark, text.app_name, cases)


def test_words_strips_links_digits_and_punctuation(spark):
    cases = {
        "The CAT, the cat.": ["the", "cat", "the", "cat"],
        "see http://x.example/a and more\nnext line": ["see", "next", "line"],
        "see htt://x rest\rstill": ["see"],
        "HTTP://Big.example https://t.co/abc": [
            "http",
            "big",
            "example",
            "https",
            "abc",
        ],
        "http://": ["http"],
        "abc123def well-known C++ r&d a_b": [
            "abc",
            "def",
            "well",
            "known",
            "c++",
            "r&d",
            "a_b",
        ],
        "🚲🚲 🚲🚲🚲 ab": ["🚲🚲🚲"],
        "ΟΔΟΣ İz": ["οδος", "i̇z"],
        "": [],
        None: None,
    }
    assert_maps(spark, text.words, cases)


def test_words_splits_on_same_whitespace_as_python(spark):
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    non_whitespace = ["​", "᠎", "﻿", "\x1b"]
    cases = {f"abc{char}def": ["abc", "def"] for char in whitespace} | {
        f"ab{char}": [f"ab{char}"] for char in non_whitespace
    }
    assert_maps(spark, text.words, cases)


def test_words_tokenizes_very_long_text(spark):
    long_word = "a🚲" * 100_000
    assert_maps(
        spark, text.words, {f"{long_word} {'x ' * 100_000}end": [long_word, "end"]}
    )


def test_links_extracts_whole_tokens_starting_with_url_scheme(spark):
    cases = {
        "http://a.example, https://b.example/?q=1 x": [
            "http://a.example,",
            "https://b.example/?q=1",
        ],
        "xhttp://a.example (http://a.example) HTTP://a.example": [],
        "http://a http://a": ["http://a"],
        None: None,
    }
    assert_maps(spark, text.links, cases)


def test_digest_distinguishes_nulls_empty_values_and_columns(spark):
    rows = [
        (None, None),
        ("", None),
        (None, []),
        (None, [None]),
        (None, [""]),
        ("a", []),
        (None, ["a"]),
    ]
    digests = spark.createDataFrame(rows, "a string, b array<string>").select(
        text.digest("a", "b")
    )
    assert digests.distinct().count() == len(rows)


def test_utc_day_changes_at_utc_midnight(spark):
    cases = {
        at(2, 0, 0, -1): march_date(1),
        at(2, 0): march_date(2),
        -1: datetime.date(1969, 12, 31),
    }
    assert_maps(spark, dates.utc_day, cases, "bigint")


def test_local_day_follows_daylight_saving_time(spark):
    cases = {
        at(30, 22, 30): march_date(30),
        at(31, 21, 59): march_date(31),
        at(31, 22): march_date(32),
    }
    assert_maps(
        spark,
        lambda timestamp: dates.local_day(timestamp, "Europe/Paris"),
        cases,
        "bigint",
    )


def test_publication_day_parses_only_two_digit_days(spark):
    cases = {
        "Tue, 05 Mar 2024 23:59:00 -0900": march_date(5),
        "xxxxx05 mAR 2024": march_date(5),
        "Tue, 5 Mar 2024 10:00:00 GMT": None,
        "Sat, 31 Feb 2024": None,
        "Tue, 05 Mrz 2024": None,
        "2024-03-05T10:00:00Z": None,
        None: None,
    }
    assert_maps(spark, lambda col_name: dates.publication_day(col(col_name)), cases)


def test_tsv_line_writes_null_as_none_and_replaces_embedded_delimiters(spark):
    df = spark.createDataFrame(
        [(2**60 + 1, None, "", 'a\tb\r\n"c"')], "a bigint, b string, c string, d string"
    )
    assert (
        df.select(formats.tsv_line(*df.columns)).first()[0]
        == f'{2**60 + 1}\tNone\t\ta b  "c"'
    )


def test_escape_html_escapes_ampersands_once(spark):
    assert_maps(
        spark,
        formats.escaped,
        {'<a b="c">&lt;': "&lt;a b=&quot;c&quot;&gt;&amp;lt;", None: ""},
    )


def test_folder_names_are_safe_and_distinct(spark):
    words = [
        "bike",
        "Bike",
        "../up",
        "a/b",
        "a_b",
        "",
        " ",
        "d'or",
        "кот",
        "_x",
        "x" * 500,
        "x" * 501,
    ]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    names = [row[0] for row in df.select(formats.folder_name(col("word"))).collect()]
    assert names[0] == "bike"
    assert len({name.lower() for name in names}) == len(words)
    assert all(
        0 < len(name) < 100
        and not set(name) - set("abcdefghijklmnopqrstuvwxyz0123456789_-")
        for name in names
    )
