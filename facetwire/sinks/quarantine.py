"""Quarantine invalid archive lines for inspection instead of failing the job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from facetwire.scratch import materialize
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sources.lines import bad_lines, filter_valid_lines
from facetwire.sources.tweet_archive import parse_tweet_lines

log = logging.getLogger(__name__)


def set_aside(parsed: DataFrame, path: str, scope: DataFrame | None = None) -> int:
    """Quarantine invalid lines with their source and rejection reason, and return their count.

    `parsed` should already be materialized. With a `scope`, which must include `file_day`, only
    the quarantined lines in that scope are overwritten. Otherwise all of them are.
    """
    invalid_df = bad_lines(parsed)
    if scope is None:
        invalid_df.write.parquet(path, "overwrite")
    else:
        PartitionedTable(
            parsed.sparkSession, path, invalid_df.schema, ["file_day"]
        ).replace(invalid_df, scope)
    invalid_count = invalid_df.count()
    log.info("set %d bad line(s) aside in %s", invalid_count, path)
    return invalid_count


def decode_and_quarantine_tweets(lines: DataFrame, target: str) -> DataFrame:
    """Parse raw lines once and return valid tweets. Invalid lines are counted and written to `<target>/bad_lines`."""
    parsed = materialize(parse_tweet_lines(lines))
    set_aside(
        parsed, f"{target}/bad_lines", parsed.select("report", "file_day").distinct()
    )
    return filter_valid_lines(parsed)
