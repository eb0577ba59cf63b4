"""Tweet volume over time.

Windows in this module run over daily or hourly aggregates, so partition sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from facetwire.functions.dates import (
    HOUR_MS,
    local_day,
    month_period,
    time_bucket,
    utc_day,
)
from facetwire.operators.periods import PERIOD_KEYS, select_periods, with_report_names
from facetwire.operators.posts import deduplicate_posts, explode_hashtags
from facetwire.operators.ranking import count_desc_order, top_k
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize

HOURS_PER_WEEK = 7 * 24
ROLLUP_LEVELS = {
    "all": (),
    "month": ("month",),
    "report": ("report",),
    "report_month": ("report", "month"),
    "report_day": ("report", "month", "day"),
}


def request_volumes(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's period, title and page name, with its file, row and distinct ID counts."""
    volumes = (
        select_periods(tweets.select("report", "file_day", "id"), requests)
        .groupBy(*PERIOD_KEYS)
        .agg(
            # A period has at most 31 days, so its daily files can be counted with a bitmask.
            bit_count(bit_or(expr("shiftleft(1L, day(file_day))")))
            .cast("bigint")
            .alias("n_files"),
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_ids"),
        )
    )
    joined = with_report_names(requests).join(volumes, list(PERIOD_KEYS), "left")
    return joined.select(
        "request_id", "period", "title", "page_name", "n_files", "n_rows", "n_ids"
    ).fillna(0)


def posts_by_local_day(tweets: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Count distinct posts per local day in each time zone, with a running total."""
    days = (
        struct(lit(zone).alias("zone"), local_day("created_at", zone).alias("day"))
        for zone in time_zones
    )
    posts = deduplicate_posts(tweets, columns=["created_at"])
    counts = (
        posts.select(inline(array(*days)))
        .groupBy("zone", "day")
        .agg(count("*").alias("n"))
    )
    return counts.withColumn(
        "running_n", F.sum("n").over(Window.partitionBy("zone").orderBy("day"))
    )


def activity_by_hour(tweets: DataFrame) -> DataFrame:
    """Return each report's tweet count and share for all 168 UTC hours of the week."""
    hour_of_week = weekday(utc_day("created_at")) * 24 + pmod(
        time_bucket("created_at", HOUR_MS), 24
    )
    histograms = (
        tweets.select("report", "id", "created_at")
        .distinct()
        .groupBy("report", hour_of_week.cast("int").alias("slot"))
        .count()
        .groupBy("report")
        .agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
            F.sum("count").alias("total"),
        )
    )
    slot = col("slot")
    n_tweets = zeroifnull(try_element_at("by_slot", slot))
    return histograms.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "report",
        (slot / 24 + 1).cast("int").alias("weekday"),
        (slot % 24).alias("hour"),
        n_tweets.alias("n"),
        (n_tweets / col("total")).alias("share"),
    )


def volume_rollup(tweets: DataFrame) -> DataFrame:
    """Compute exact row, tweet, author and reply counts at each of the `ROLLUP_LEVELS`.

    Tweets and authors are pre-aggregated to one row each per report and day, then expanded to the
    coarser levels and deduplicated again.
    """
    keys = ROLLUP_LEVELS["report_day"]
    entity_ids = posexplode(array("id", "user_id")).alias("kind", "member")
    daily_counts = (
        tweets.select(
            "report",
            utc_day("created_at").alias("day"),
            "in_reply_to_screen_name",
            entity_ids,
        )
        .groupBy("report", "day", "kind", "member")
        .agg(
            count("*").alias("rows"), count("in_reply_to_screen_name").alias("replies")
        )
        .withColumn("month", month_period("day"))
    )
    grouping_sets = (
        struct(
            lit(level).alias("level"),
            *(when(lit(key in level_keys), col(key)).alias(key) for key in keys),
        )
        for level, level_keys in ROLLUP_LEVELS.items()
    )
    is_tweet = col("kind") == 0
    return (
        daily_counts.select(
            inline(array(*grouping_sets)), "kind", "member", "rows", "replies"
        )
        .groupBy("level", *keys, "kind", "member")
        .agg(F.sum("rows").alias("rows"), F.sum("replies").alias("replies"))
        .groupBy("level", *keys)
        .agg(
            F.sum(when(is_tweet, col("rows"))).alias("n_rows"),
            count_if(is_tweet).alias("n_tweets"),
            count_if(~is_tweet).alias("n_authors"),
            count_if(is_tweet & (col("replies") > 0)).alias("n_replies"),
        )
    )


def count_daily_tweets(tweets: DataFrame) -> DataFrame:
    """Count distinct tweets per report and UTC day as `n`, omitting days without tweets."""
    return tweets.groupBy("report", utc_day("created_at").alias("day")).agg(
        count_distinct("id").alias("n")
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, ((size - 1) / 2).cast("int"))
        + get(sorted_values, (size / 2).cast("int"))
    ) / 2


def volume_spikes(
    tweets: DataFrame, lookback_days: int = 14, mad_threshold: float = 3.0
) -> DataFrame:
    """Detect daily volume spikes per report, and attach the top hashtag of each spike day.

    The baseline is the median of the preceding days and the spread is their median absolute
    deviation (MAD), so one spike does not mask the next.
    """
    by_day = Window.partitionBy("report").orderBy("day")
    # Fill date gaps: expand each day with tweets to cover the empty days before the next one.
    fill_end = coalesce(date_sub(lead("day").over(by_day), 1), "day")
    daily_counts = (
        count_daily_tweets(tweets)
        .withColumn("days", sequence("day", fill_end))
        .select("report", "n", posexplode("days").alias("offset", "day"))
        .select(
            "report", "day", when(col("offset") == 0, col("n")).otherwise(0).alias("n")
        )
    )
    spikes = materialize(
        daily_counts.withColumn(
            "history", collect_list("n").over(by_day.rowsBetween(-lookback_days, -1))
        )
        .filter(F.size("history") == lookback_days)
        .withColumn("baseline", _median(col("history")))
        .withColumn(
            "spread",
            _median(transform("history", lambda n: F.abs(n - col("baseline")))),
        )
        .filter(
            col("n") - col("baseline") > mad_threshold * greatest("spread", lit(1.0))
        )
        .drop("history")
    )
    keys = ["report", "day"]
    tweets_with_day = tweets.select(
        "report", utc_day("created_at").alias("day"), "id", "hashtag_entities"
    )
    tag_counts = (
        explode_hashtags(
            skew_aware_join(tweets_with_day, spikes.select(*keys), keys, "left_semi")
        )
        .groupBy(*keys, col("tag").alias("top_tag"))
        .agg(count_distinct("id").alias("n"))
    )
    return spikes.join(
        top_k(tag_counts, keys, count_desc_order("top_tag"), 1).select(
            *keys, "top_tag"
        ),
        keys,
        "left",
    )
