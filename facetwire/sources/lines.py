"""Read line-delimited text files and extract metadata from their paths."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    translate,
    url_decode,
)

from facetwire import folders

# Rejection reasons for the `problem` column, which is null for valid lines.
EMPTY = "empty"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"

WHOLE_MONTH = "*"
DATED_FILE = r"/(\d{4}/\d\d/\d\d)[^/]*\z"
MAX_NAMED_FILES = 1000
LOOKUPS_AT_ONCE = 32
TINY_FILE_BYTES = 256 * 1024
LARGE_FILE_BYTES = 64 * 1024 * 1024


def archive_globs(spark: SparkSession, root: str) -> list[str]:
    """Return glob patterns covering every directory under `root`, which must exist.

    Spark skips directories starting with an underscore or a dot unless a pattern points inside
    them, and account and search names may start with either.
    """
    if not folders.has_match(spark, root):
        raise FileNotFoundError(root)
    year = "[0-9]" * 4
    return [root, f"{root}/[_.]*/{year}", f"{root}/[^_.]*/[_.]*/{year}"]


def period_glob(base_dir: str, year: str, month: str, day: str) -> str:
    """Build the glob for one day's or one month's files. A day may have multiple parts, e.g. 05.2.gz."""
    stem = folders.escape_glob(day)
    name = "*" if day == WHOLE_MONTH else f"{{{stem},{stem}[^0-9]*}}"
    return f"{base_dir}/{folders.escape_glob(year)}/{folders.escape_glob(month)}/{name}"


def _decode_file_uri(uri_col: str) -> Column:
    return percent_decode(col(uri_col)).alias("file")


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded path or directory name."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def lines_with_file(text: DataFrame) -> DataFrame:
    """Select each `line` and its source `file` from a batch or streaming text scan."""
    return text.select(
        col("value").alias("line"), _decode_file_uri("_metadata.file_path")
    )


def list_input_files(lines: DataFrame) -> DataFrame:
    """Return one row per input `file` of `lines`, including empty files."""
    spark = lines.sparkSession
    jvm = lines.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        lines._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris, spark).select(_decode_file_uri("value"))


def read_lines(
    spark: SparkSession, patterns: Iterable[str], deal_out: bool = True
) -> DataFrame:
    """Recursively read plain and compressed text files under `patterns`, ignoring patterns with no match.

    Gzip files are not splittable and tiny files leave tasks almost empty, so lines from large gzip
    files and tiny files are rebalanced before parsing. Disable `deal_out` if the caller shuffles anyway.
    """
    patterns = list(patterns)
    with ThreadPoolExecutor(LOOKUPS_AT_ONCE) as pool:
        matched_globs = list(
            compress(patterns, pool.map(partial(folders.has_match, spark), patterns))
        )
    if not matched_globs:
        return spark.range(0).select(lit("").alias("line"), lit("").alias("file"))
    if (
        len(matched_globs) == 1
        and folders.count_glob_matches(spark, matched_globs[0]) <= MAX_NAMED_FILES
    ):
        # Expand a single glob here: Spark first treats it as a directory and logs a stack trace when that fails.
        matched_globs = [
            folders.escape_glob(path)
            for path in folders.matches(spark, matched_globs[0])
        ]
    text = spark.read.text(matched_globs, lineSep="\n", recursiveFileLookup=True)
    if not deal_out:
        return lines_with_file(text)
    size = col("_metadata.file_size")
    needs_rebalance = (size < TINY_FILE_BYTES) | (
        col("_metadata.file_name").endswith(".gz") & (size > LARGE_FILE_BYTES)
    )
    return lines_with_file(text.filter(~needs_rebalance)).union(
        lines_with_file(text.filter(needs_rebalance)).hint("rebalance")
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return the `file` path relative to `root`, with a leading slash."""
    path = regexp_replace("file", r"\A[^:/]+:(//[^/]*)?", "")
    return substr(
        path, lit(len(folders.get_absolute_path(spark, root).rstrip("/")) + 1)
    )


def parse_file_day() -> Column:
    """Parse the date from a `file` path ending in yyyy/mm/dd plus a suffix. Other paths yield null."""
    return translate(regexp_extract("file", DATED_FILE, 1), "/", "-").try_cast("date")


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNull()).drop("problem", "bad_line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason and any available source metadata."""
    source_cols = [
        column for column in ("file", "report", "file_day") if column in parsed.columns
    ]
    return parsed.filter(col("problem").isNotNull()).select(
        *source_cols, col("problem").alias("reason"), col("bad_line").alias("line")
    )
