"""Readers for saved listings and facet counts (headerless `count<TAB>item` files, one directory per facet)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    translate,
    when,
)

from facetwire.functions.formats import NULL_FIELD
from facetwire.sources import lines as files

FACET_LINE_PATTERN = r"(?s)\A([0-9]{1,18})\t(.*)\z"
FACET_FOLDER_PATTERN = r"(?s)/(?:facet=)?([^/]*)/[^/]*\z"
REPORT_PERIOD_PATTERN = (
    r"(?s)\A(?:/(.*?))??/(\d{4}/\d\d(?:/\d\d)?)(?:/facets)?/[^/]*/[^/]*\z"
)
PARTITIONED_PATH_PATTERN = r"(?s)/report=([^/]*)/period=([^/]*)/[^/]*/[^/]*\z"
DAY_PARTITION_PATTERN = r"(?s).*/file_day=([^/]*)/"


def read_facet_lines(
    spark: SparkSession, source: str, required: bool = True
) -> DataFrame:
    """Read the lines under `source`, deriving `report`, `period` and `facet` from the file paths.

    `source` contains `<report>/<yyyy>/<mm>[/<dd>]` or `report=<report>/period=<period>` directories,
    or the facets of a single report, in which case report and period are empty. Facet directories
    are named `<facet>` or `facet=<facet>`.
    """
    path = files.relative_path(spark, source)
    is_partitioned = path.rlike(PARTITIONED_PATH_PATTERN)
    report = when(
        is_partitioned,
        files.percent_decode(regexp_extract(path, PARTITIONED_PATH_PATTERN, 1)),
    )
    period = when(
        is_partitioned,
        translate(regexp_extract(path, PARTITIONED_PATH_PATTERN, 2), "-", "/"),
    )
    return files.read_lines(
        spark, files.archive_globs(spark, source) if required else [source]
    ).select(
        "line",
        report.otherwise(regexp_extract(path, REPORT_PERIOD_PATTERN, 1)).alias(
            "report"
        ),
        period.otherwise(regexp_extract(path, REPORT_PERIOD_PATTERN, 2)).alias(
            "period"
        ),
        regexp_extract(path, FACET_FOLDER_PATTERN, 1).alias("facet"),
    )


def read_daily_facet_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the lines under `file_day=<day>/facet=<facet>` directories, with both partition columns."""
    facet = regexp_extract("file", FACET_FOLDER_PATTERN, 1).alias("facet")
    return files.read_lines(spark, [pattern]).select(
        "line", parse_partition_day(), facet
    )


def parse_facet_lines(lines: DataFrame, empty_items: bool = False) -> DataFrame:
    """Parse `line` into `n` and `item`. Both are null if the line does not match `count<TAB>item`.

    The item is the rest of the line verbatim: quotes, tabs and values like None have no special meaning.
    """
    is_valid = col("line").rlike(FACET_LINE_PATTERN)
    if not empty_items:
        is_valid &= regexp_extract("line", FACET_LINE_PATTERN, 2) != ""
    return lines.withColumns(
        {
            "n": when(
                is_valid,
                regexp_extract("line", FACET_LINE_PATTERN, 1).try_cast("bigint"),
            ),
            "item": when(is_valid, regexp_extract("line", FACET_LINE_PATTERN, 2)),
        }
    ).drop("line")


def parse_partition_day() -> Column:
    """Parse the `file_day` partition value from the `file` path, or return null if there is none."""
    return (
        regexp_extract("file", DAY_PARTITION_PATTERN, 1)
        .try_cast("date")
        .alias("file_day")
    )


def read_listing(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    null: str | None = NULL_FIELD,
) -> DataFrame:
    """Read a saved listing as string columns plus `file_day`. Malformed lines and missing paths yield no rows."""
    rows = files.read_lines(spark, [path]).withColumn("fields", split("line", "\t"))
    columns = (
        nullif(get("fields", i), lit(null)).alias(name)
        for i, name in enumerate(column_names)
    )
    return rows.filter(size("fields") == len(column_names)).select(
        parse_partition_day(), *columns
    )
