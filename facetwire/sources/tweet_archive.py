"""Reader for the raw tweet archive: JSON lines, plain or compressed, in `<report>/<yyyy>/<mm>/<dd>.json.gz`."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    substring,
    when,
)

from facetwire import folders
from facetwire.operators.columns import with_column_evaluated_once
from facetwire.sources import lines as files
from facetwire.sources.tables import TWEET_COLUMNS, TWEET_TYPES

# Entity and profile fields must be in the same order as in the tweets table, since structs are cast by position.
TWEET_JSON_SCHEMA = """
    id bigint, createdAt bigint, text string, lang string, source string,
    inReplyToScreenName string, inReplyToStatusId bigint,
    hashtagEntities array<struct<text string, start int, end int>>,
    userMentionEntities array<struct<screenName string, name string, id bigint, start int, end int>>,
    mediaEntities array<struct<mediaURLHttps string, mediaURL string, id bigint, start int, end int>>,
    user struct<id bigint, name string, screenName string, location string, description string,
        followersCount bigint, friendsCount bigint, favouritesCount bigint, statusesCount bigint,
        lang string, biggerProfileImageURLHttps string>
"""
JSON_PATHS = {
    "id": "id",
    "created_at": "createdAt",
    "text": "text",
    "lang": "lang",
    "source": "source",
    "in_reply_to_screen_name": "inReplyToScreenName",
    "in_reply_to_status_id": "inReplyToStatusId",
    "hashtag_entities": "hashtagEntities",
    "user_mention_entities": "userMentionEntities",
    "media_entities": "mediaEntities",
    "user_id": "user.id",
}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unread",
}
# The name is randomized so that it cannot collide with a field in the input.
SENTINEL_FIELD = f"_closed_{secrets.token_hex(8)}"
VALIDATION_FIELDS = f"{SENTINEL_FIELD} boolean, _unread string"
UP_TO_LAST_BRACE_PATTERN = r"(?s)\A(.*)\}[ \t\r\n]*\z"
EMPTY_OBJECT_PATTERN = r"\A[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"


def with_report_and_day(lines: DataFrame, root: str) -> DataFrame:
    """Add `report` and `file_day` columns parsed from each file path relative to the archive root."""
    report = regexp_extract(
        files.relative_path(lines.sparkSession, root),
        r"(?s)\A/(.*)" + files.DATED_FILE,
        1,
    )
    return lines.withColumns({"report": report, "file_day": files.parse_file_day()})


def read_tweet_lines(
    spark: SparkSession,
    root: str,
    periods: Iterable[tuple[str, str, str, str]] | None = None,
) -> DataFrame:
    """Read raw lines from the whole archive, or from the given (report, yyyy, mm, dd or *) periods."""
    if periods is None:
        patterns = files.archive_globs(spark, root)
    else:
        requested_periods = set(map(tuple, periods))
        patterns = [
            files.period_glob(f"{root}/{folders.escape_glob(report)}", year, month, day)
            for report, year, month, day in sorted(requested_periods)
            if day == files.WHOLE_MONTH
            or (report, year, month, files.WHOLE_MONTH) not in requested_periods
        ]
    return with_report_and_day(files.read_lines(spark, patterns), root)


def _append_sentinel_field(line: Column) -> Column:
    """Insert a sentinel field before the closing brace, or return null if the line doesn't end in one.

    Spark stops parsing after the first JSON value, so it only reaches the sentinel if that value
    spans the whole line.
    """
    # Dropping the last byte is cheap, whereas a regex or character count scans the whole line.
    without_last_byte = substring(line.cast("binary"), 1, octet_length(line) - 1).cast(
        "string"
    )
    before_last_brace = nullif(
        regexp_extract(line, UP_TO_LAST_BRACE_PATTERN, 1), lit("")
    )
    body = when(line.endswith("}"), without_last_byte).otherwise(before_last_brace)
    return concat(body, lit(f',"{SENTINEL_FIELD}":true}}'))


def _is_fully_parsed(parsed: Column) -> Column:
    return coalesce(parsed[SENTINEL_FIELD] & parsed["_unread"].isNull(), lit(False))


def is_json_object(line: Column) -> Column:
    """Check whether a line consists of exactly one complete JSON object."""
    parsed = from_json(
        _append_sentinel_field(line), VALIDATION_FIELDS, STRICT_JSON_OPTIONS
    )
    return parsed.eqNullSafe(struct(lit(True), lit(None).cast("string"))) | line.rlike(
        EMPTY_OBJECT_PATTERN
    )


def parse_tweet_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into the tweets table columns, setting `problem` and `bad_line` for invalid lines.

    A valid line is a single JSON object with integer id, createdAt and user.id. A type mismatch in
    any other field yields null and does not invalidate the line.
    """
    line, tweet = col("line"), col("tweet")
    parsed = from_json(
        _append_sentinel_field(line),
        f"{TWEET_JSON_SCHEMA}, {VALIDATION_FIELDS}",
        STRICT_JSON_OPTIONS,
    )
    has_required_fields = (
        tweet["id"].isNotNull()
        & tweet["createdAt"].isNotNull()
        & tweet["user"]["id"].isNotNull()
    )
    problem = (
        when(line == "", files.EMPTY)
        # Reparse only the lines that failed, to distinguish syntax errors from type mismatches.
        .when(~_is_fully_parsed(tweet) & ~is_json_object(line), files.MALFORMED).when(
            ~has_required_fields, files.INCOMPLETE
        )
    )
    validated_df = with_column_evaluated_once(
        with_column_evaluated_once(lines, "tweet", parsed), "problem", problem
    )
    return validated_df.select(
        *(
            col(f"tweet.{path}").cast(TWEET_TYPES[name]).alias(name)
            for name, path in JSON_PATHS.items()
        ),
        tweet["user"].dropFields("id").cast(TWEET_TYPES["author"]).alias("author"),
        *lines.drop("line").columns,
        "problem",
        when(col("problem").isNotNull(), line).alias("bad_line"),
    )


def parse_tweets(lines: DataFrame) -> DataFrame:
    """Parse valid lines into rows of the tweets table, including duplicates."""
    return files.filter_valid_lines(parse_tweet_lines(lines)).select(*TWEET_COLUMNS)
