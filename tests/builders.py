"""Test data builders and fault injection helpers. All accounts, texts and addresses are synthetic."""

from __future__ import annotations

import datetime
import gzip
import json
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from facetwire.session import BROADCAST_BYTES, INLINE_VALUES, ROWS_PER_TASK, TINY_BYTES
from facetwire.sources.tables import PROFILE_FIELDS, SCHEMAS

# Force small inputs onto the large-table code paths: disable broadcasts, salt keys, and join instead of inlining lists.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: -1,
    ROWS_PER_TASK: 4,
    INLINE_VALUES: 0,
    TINY_BYTES: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
JSON_FIELD_NAMES = {
    "media_url_https": "mediaURLHttps",
    "media_url": "mediaURL",
    "bigger_profile_image_url_https": "biggerProfileImageURLHttps",
}


def march_date(day: int) -> datetime.date:
    """Return the date for a day number, where day 1 is 2024-03-01."""
    return datetime.date(2024, 3, 1) + datetime.timedelta(days=day - 1)


def at(day: int, hour: int = 12, minute: int = 0, ms: int = 0) -> int:
    utc_time = datetime.datetime.combine(
        march_date(day), datetime.time(hour, minute), datetime.UTC
    )
    return int(utc_time.timestamp()) * 1000 + ms


def profile(screen_name: str | None = "alda", **fields) -> dict:
    return dict.fromkeys(PROFILE_FIELDS) | {"screen_name": screen_name} | fields


def tweet(
    tweet_id: int,
    day: int = 1,
    by: str = "alda",
    tags=(),
    mentions=(),
    media=(),
    **columns,
) -> dict:
    return {
        "id": tweet_id,
        "created_at": at(day),
        "text": None,
        "lang": None,
        "source": None,
        "in_reply_to_screen_name": None,
        "in_reply_to_status_id": None,
        "hashtag_entities": [{"text": tag} for tag in tags],
        "user_mention_entities": [{"screen_name": name} for name in mentions],
        "media_entities": [{"media_url_https": url} for url in media],
        "user_id": 1,
        "author": profile(by),
        "report": "searches/bikes",
        "file_day": march_date(day),
    } | columns


def _camel_case_keys(value):
    if isinstance(value, list):
        return [_camel_case_keys(element) for element in value]
    if not isinstance(value, dict):
        return value

    def to_camel_case(key: str) -> str:
        first, *rest = key.split("_")
        return JSON_FIELD_NAMES.get(key, first + "".join(map(str.title, rest)))

    return {to_camel_case(key): _camel_case_keys(field) for key, field in value.items()}


def to_json_line(row: dict, **options) -> str:
    fields = {
        key: value
        for key, value in row.items()
        if key not in ("user_id", "author", "report", "file_day")
    }
    return json.dumps(
        _camel_case_keys(
            fields | {"user": {"id": row["user_id"], **(row["author"] or {})}}
        ),
        **options,
    )


def item(title: str = "Tram line opens", **children: str | None) -> str:
    """Build an RSS item line, omitting child elements set to None."""
    defaults = {
        "title": title,
        "description": "First ride",
        "pubDate": "Fri, 01 Mar 2024 10:00:00 GMT",
        "link": "https://post.example/1",
        "rss_source": "post",
        "rss_language": "en",
        "rss_category": "city",
    }
    elements = {
        name: text for name, text in (defaults | children).items() if text is not None
    }
    return (
        "<item>"
        + "".join(f"<{name}>{text}</{name}>" for name, text in elements.items())
        + "</item>"
    )


def make_arrow_table(name: str, rows: list) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples using the schema of the named library table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_file(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_tweet_archive(root: Path, rows: list[dict]) -> str:
    files: dict[Path, list[str]] = {}
    for row in rows:
        files.setdefault(
            root / row["report"] / f"{row['file_day']:%Y/%m/%d}.json.gz", []
        ).append(to_json_line(row))
    for path, lines in files.items():
        write_file(path, lines)
    return str(root)


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of a folder's part files in file name order."""
    return (
        b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def get_part_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each part file's modification time, for checking that a folder was not rewritten."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily set Spark config values. On exit they revert to their defaults, not their previous values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails any task that reads its rows."""
    return df.where(
        assert_true(spark_partition_id() < 0, "stopped on purpose").isNull()
    )


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail on their first attempt, after yielding one Arrow batch."""

    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("stopped on purpose")

    return df.mapInArrow(fail_after_first_batch, df.schema)


@contextmanager
def stop_at(owner: type, method: str, call: int = 1):
    """Inject a failure just before the given call to a method, and assert that the enclosed job raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise InterruptedError("stopped on purpose")
        return original(*args)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
