"""Data quality checks for the archives: invalid lines, coverage gaps and ingestion delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from facetwire.functions.dates import utc_day
from facetwire.operators.columns import scalar_aggregate
from facetwire.scratch import materialize
from facetwire.sources.lines import EMPTY, INCOMPLETE, MALFORMED
from facetwire.sources.news_archive import parse_news_lines
from facetwire.sources.tweet_archive import parse_tweet_lines


class MalformedLineError(ValueError):
    """Raised when a strict audit finds non-empty lines that are not valid JSON or XML."""


def audit_lines(
    tweet_lines: DataFrame, news_lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Count total, distinct, empty, malformed, incomplete and valid lines per archive and day.

    A news line is incomplete if its date cannot be parsed. With `strict`, any malformed line raises an error.
    """

    def count_copies(lines: DataFrame) -> DataFrame:
        return lines.groupBy("file_day", "line").agg(count("*").alias("copies"))

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    problem = col("problem")
    tweets = parse_tweet_lines(count_copies(tweet_lines)).withColumn(
        "archive", lit("tweets")
    )
    news = parse_news_lines(count_copies(news_lines)).withColumns(
        {
            "archive": lit("rss"),
            "problem": coalesce(problem, when(col("pub_date").isNull(), INCOMPLETE)),
        }
    )
    columns = ["archive", "file_day", "problem", "copies"]
    audit = (
        tweets.select(*columns)
        .union(news.select(*columns))
        .groupBy("archive", "file_day")
        .agg(
            F.sum("copies").alias("n_lines"),
            count("*").alias("n_distinct"),
            *(
                count_lines_where(problem == kind).alias(f"n_{kind}")
                for kind in (EMPTY, MALFORMED, INCOMPLETE)
            ),
            count_lines_where(problem.isNull()).alias("n_ok"),
        )
    )
    if strict:
        audit = materialize(audit)
        failure = (
            audit.filter(col("n_malformed") > 0).orderBy("file_day", "archive").first()
        )
        if failure:
            raise MalformedLineError(
                f"{failure.n_malformed} malformed {failure.archive} line(s) on {failure.file_day}"
            )
    return audit


def archive_coverage(tweets: DataFrame) -> DataFrame:
    """Return ingested, new and late-arriving counts per report and calendar day, with the length of any gap."""
    delay = datediff("file_day", utc_day("created_at"))
    is_new = col("file_day") == F.min("file_day").over(
        Window.partitionBy("report", "id")
    )
    daily = materialize(
        tweets.groupBy("report", "id", "file_day")
        .agg(
            count("*").alias("rows"),
            count_if(delay > 0).alias("late"),
            F.max(delay).alias("delay"),
        )
        .withColumn("is_new", is_new)
        .groupBy("report", "file_day")
        .agg(
            F.sum("rows").alias("n_rows"),
            count("*").alias("n_ids"),
            count_if("is_new").alias("n_new"),
            F.sum("late").alias("n_late"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    date_spine = (
        daily.select("report")
        .distinct()
        .withColumn(
            "days",
            scalar_aggregate(daily, sequence(F.min("file_day"), F.max("file_day"))),
        )
        .select("report", explode("days").alias("file_day"))
    )
    # Gaps and islands: all days in a gap share the same running count of days with data.
    is_empty = col("n_rows").isNull()
    gap_days = when(
        is_empty, count_if(is_empty).over(Window.partitionBy("report", "filed_days"))
    ).otherwise(0)
    return (
        date_spine.join(daily, ["report", "file_day"], "left")
        .withColumn(
            "filed_days",
            count("n_rows").over(Window.partitionBy("report").orderBy("file_day")),
        )
        .select(*daily.columns, gap_days.cast("int").alias("gap_days"))
        .fillna(0, ["n_rows", "n_ids", "n_new", "n_late"])
    )


def filing_delays(tweets: DataFrame) -> DataFrame:
    """Count each report's tweets by the number of days between posting and first ingestion.

    `share_filed` is the cumulative share ingested within that delay. It shows how long to wait before
    a daily report is final, and how much late data a streaming watermark would drop.
    """
    delay = F.min(datediff("file_day", utc_day("created_at"))).alias("delay_days")
    delays = (
        tweets.groupBy("report", "id")
        .agg(delay)
        .groupBy("report", "delay_days")
        .agg(count("*").alias("n"))
    )
    report_window = Window.partitionBy("report")
    return delays.withColumn(
        "share_filed",
        F.sum("n").over(report_window.orderBy("delay_days"))
        / F.sum("n").over(report_window),
    )
