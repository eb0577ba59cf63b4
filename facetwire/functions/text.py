"""Cleaning and tokenization of tweet and news text. Null text stays null throughout."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
)

# The patterns that define words, app names and markup. Changing one changes published counts.
# Character classes list each character, since Java matches those ten times faster than ranges.
WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
DIGITS_AND_PUNCTUATION = r"""0123456789!"#'(),\-./:?@\\"""
WORD = f"[^{DIGITS_AND_PUNCTUATION}{WHITE_SPACE}]{{3,}}"
LINK_TO_END_OF_LINE = r"http?://[^\n]+"
APP_ANCHOR = r"<a href=.+>(.+)</a>"
HTML_TAG = r"<[^>\n]*>"


def replace_with_spaces(text: Column | str, substrings: Iterable[str]) -> Column:
    """Replace each substring with a space, in the given order."""
    for substring in substrings:
        text = replace(text, lit(substring), lit(" "))
    return text


def clean_text(text: Column | str) -> Column:
    """Replace quotes, tabs and line breaks with spaces, then each pair of spaces with a single space."""
    return replace_with_spaces(text, ['"', "'", "\n", "\t", "\r", "  "])


def clean_news_field(text: Column | str) -> Column:
    """Replace quotes, tabs and line feeds with spaces, preserving carriage returns and repeated spaces."""
    return replace_with_spaces(text, ['"', "'", "\n", "\t"])


def strip_html(text: Column | str) -> Column:
    """Remove HTML tags, except those that span multiple lines."""
    return regexp_replace(text, HTML_TAG, "")


def app_name(source: Column | str) -> Column:
    """Extract the text of the last anchor in a tweet's source, or return the source unchanged if it has none."""
    # (?d) makes the line feed the only character that the dot does not match.
    return regexp_replace(source, "(?d)" + APP_ANCHOR, "$1")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving their order.

    A word is three or more characters delimited by digits, punctuation or whitespace. A plain http
    link is removed along with the rest of its line.
    """
    without_links = regexp_replace(text, LINK_TO_END_OF_LINE, "")
    return regexp_extract_all(lower(without_links), lit(WORD), 0)


def links(text: Column | str) -> Column:
    """Extract the distinct whitespace-delimited tokens that start with http:// or https://."""
    url_pattern = f"http(?<![^{WHITE_SPACE}]http)s?://[^{WHITE_SPACE}]*"
    return array_distinct(regexp_extract_all(text, lit(url_pattern), 0))


def digest(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to use in place of wide values. Null and empty values hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))
