"""Formatting expressions for URLs, HTML snippets, TSV lines and file names."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    right,
    sha2,
    when,
)

from facetwire.functions.text import replace_with_spaces

# Templates for published links and listing entries.
TWEET_URL = "https://twitter.com/{screen_name}/status/{id}"
TWEET_HTML = '<a href="{url}">{screen_name}</a>: {text}'
MEDIA_HTML = '<p><img src="{url}" /></p>'
NEWS_HTML = (
    "<h2>{title} ({category})</h2><i>{source}, {pub_date}</i><br />{description}"
)
NEWS_LINK_HTML = " <a href={link}>details</a>"

NULL_FIELD = "None"
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}
MAX_NAME_LENGTH = 40
HASH_LENGTH = 12


def render_template(template: str, **values: Column) -> Column:
    """Replace each {name} with the given value, or else the column of that name. Return null if any is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(values.get(name, col(name)).cast("string"))
    return concat(*parts)


def string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def escape_html(text: Column) -> Column:
    for char, entity in HTML_ESCAPES.items():
        text = replace(text, lit(char), lit(entity))
    return text


def escaped(column: str) -> Column:
    """HTML-escape a column, converting nulls to empty strings."""
    return escape_html(string_or_empty(column))


def tsv_line(*columns: str, blanked: str = "\t\n\r") -> Column:
    """Join fields with tabs. Fields are not quoted, so characters in `blanked` are replaced with spaces."""
    fields = (
        coalesce(col(column).cast("string"), lit(NULL_FIELD)) for column in columns
    )
    return concat_ws("\t", *(replace_with_spaces(field, blanked) for field in fields))


def file_name(text: Column, safe_chars: str = "A-Za-z0-9_-") -> Column:
    """Convert text to a collision-resistant name that is safe on any file system.

    Short text containing only `safe_chars` is used as is; anything else gets a readable stem and a hash suffix.
    """
    is_safe = text.rlike(rf"\A[{safe_chars}]{{1,{MAX_NAME_LENGTH}}}\z")
    stem = right(
        regexp_replace(lower(text), f"[^{safe_chars}]+", "_"),
        lit(MAX_NAME_LENGTH - HASH_LENGTH),
    )
    return when(is_safe, text).otherwise(
        concat_ws("-", stem, left(sha2(text, 256), lit(HASH_LENGTH)))
    )


def folder_name(keyword: Column) -> Column:
    """Return a keyword's output folder name, avoiding collisions between keywords that differ only in case."""
    return file_name(keyword, "a-z0-9")
