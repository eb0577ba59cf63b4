"""Feed, article and headline analytics. Queries take the raw lines of the news archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from facetwire.functions.dates import month_period
from facetwire.functions.text import digest, words
from facetwire.operators.columns import scalar_aggregate, with_column_evaluated_once
from facetwire.operators.facets import count_news_facets
from facetwire.operators.posts import explode_links
from facetwire.operators.ranking import histogram_median
from facetwire.scratch import materialize
from facetwire.sources.news_archive import daily_news, decode_news


def _is_blank(column: str) -> Column:
    return col(column).isNull() | (col(column) == "")


def filter_news_with_link(news: DataFrame) -> DataFrame:
    """Keep the news items whose link is neither null nor empty."""
    return news.filter(~_is_blank("link"))


def count_monthly_facets(lines: DataFrame) -> DataFrame:
    """Count news facets per month, deduplicating lines within each month."""
    monthly_lines = lines.groupBy(month_period("file_day").alias("period"), "line").agg(
        F.min("file_day").alias("file_day")
    )
    return count_news_facets(decode_news(monthly_lines), ["period"])


def get_latest_articles(lines: DataFrame) -> DataFrame:
    """Return the latest article version per link, with its date range, days seen and version count."""
    return (
        filter_news_with_link(daily_news(lines))
        .groupBy("link", digest("title", "description").alias("version"))
        .agg(
            collect_set("file_day").alias("days"),
            F.max(
                struct("file_day", "title", "description", "category", "source")
            ).alias("latest"),
        )
        .select("link", "latest", posexplode("days").alias("nth", "file_day"))
        .withColumn("latest", when(col("nth") == 0, col("latest")))
        .groupBy("link")
        .agg(
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
            size(collect_set("file_day")).alias("n_days"),
            count("latest").cast("int").alias("n_versions"),
            F.max("latest").alias("latest"),
        )
        .select(
            "*",
            "latest.title",
            "latest.description",
            "latest.category",
            "latest.source",
        )
        .drop("latest")
    )


def count_article_shares(tweets: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the distinct tweets and users that link to each article."""
    articles = (
        filter_news_with_link(daily_news(lines))
        .groupBy("link")
        .agg(F.min("file_day").alias("first_day"))
    )
    share_counts = (
        explode_links(tweets)
        .groupBy("link")
        .agg(
            count_distinct("id").alias("n_tweets"),
            count_distinct("user_id").alias("n_users"),
            F.min("created_at").alias("first_tweet_at"),
        )
    )
    return articles.join(share_counts, "link", "left").fillna(
        0, ["n_tweets", "n_users"]
    )


def feed_health(lines: DataFrame) -> DataFrame:
    """Summarize each feed's volume, missing fields, unparseable dates, median delay and days since last seen."""
    delay = when(~col("undated"), datediff("file_day", "pub_date"))
    quality_checks = {
        "n_no_title": _is_blank("title"),
        "n_no_link": _is_blank("link"),
        "n_no_date": col("undated"),
        "n_bad_date": col("pub_date").isNull(),
    }
    # A null source counts as a feed too; wrapping it in a struct makes the join key null-safe.
    daily = materialize(
        daily_news(lines)
        .groupBy(struct("source").alias("feed"), "file_day", delay.alias("delay"))
        .agg(
            count("*").alias("n"),
            *(
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    feed_stats = daily.groupBy("feed").agg(
        F.sum("n").alias("n_news"),
        count_distinct("file_day").cast("int").alias("n_days"),
        *(F.sum(name).alias(name) for name in quality_checks),
        F.max("file_day").alias("last_day"),
    )
    delay_histogram = (
        daily.dropna(subset="delay").groupBy("feed", "delay").agg(F.sum("n").alias("n"))
    )
    return feed_stats.join(
        histogram_median(delay_histogram, ["feed"], "delay"), "feed", "left"
    ).select(
        "feed.source",
        "n_news",
        "n_days",
        *quality_checks,
        col("median").alias("median_delay_days"),
        datediff(scalar_aggregate(lines, F.max("file_day")), "last_day").alias(
            "silent_days"
        ),
    )


def find_syndicated_headlines(lines: DataFrame) -> DataFrame:
    """Find headlines in two or more feeds, ignoring case and punctuation, and the first feed to carry each."""
    news_with_source = (
        daily_news(lines)
        .filter(~_is_blank("source"))
        .select("file_day", "source", "link", "title")
    )
    return (
        with_column_evaluated_once(
            news_with_source, "headline", array_join(words("title"), " ")
        )
        .filter(~_is_blank("headline"))
        .groupBy("headline")
        .agg(
            count_distinct("source").alias("n_sources"),
            count_distinct(nullif("link", lit(""))).alias("n_links"),
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
            F.min(struct("file_day", "source"))["source"].alias("first_source"),
        )
        .filter(col("n_sources") > 1)
    )
