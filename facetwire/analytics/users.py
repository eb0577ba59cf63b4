"""Author analytics over time: posting frequency, profile history, follower growth and retention.

A single automated account can heavily skew the data. Windows partitioned by user therefore run
over that user's daily or hourly rows, never over individual tweets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    lower,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    zeroifnull,
)

from facetwire.functions.dates import HOUR_MS, time_bucket, utc_day, week_start
from facetwire.operators.columns import scalar_aggregate
from facetwire.operators.pairs import pair_summaries, count_pairs
from facetwire.operators.ranking import histogram_median, latest_per_key
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize
from facetwire.sources.tables import SEARCHES

VERSIONED_FIELDS = ("name", "screen_name", "location", "description")


def _gap_histogram(posts: DataFrame) -> DataFrame:
    """Count how often each `gap` between consecutive post timestamps occurs per user.

    Gaps are computed within each hour, then across hours using only each hour's first and last timestamps.
    A user's gaps sum to at most the archive's time span, which keeps their cardinality low.
    """
    timestamps = posts.groupBy("user_id", "at").agg(count("*").alias("tweets"))
    by_hour = Window.partitionBy("user_id", time_bucket("at", HOUR_MS)).orderBy("at")
    with_neighbours = timestamps.withColumns(
        {"before": lag("at").over(by_hour), "after": lead("at").over(by_hour)}
    )
    posted_at = col("at")
    is_first_in_hour = col("before").isNull()

    is_hour_boundary = is_first_in_hour | col("after").isNull()
    previous_boundary_at = lag("at").over(Window.partitionBy("user_id").orderBy("at"))
    with_previous = with_neighbours.filter(~is_hour_boundary).union(
        with_neighbours.filter(is_hour_boundary).withColumn(
            "before", coalesce("before", previous_boundary_at)
        )
    )
    gaps = array(
        struct(
            (posted_at - col("before")).alias("gap"), lit(1).cast("bigint").alias("n")
        ),
        struct(lit(0).cast("bigint").alias("gap"), (col("tweets") - 1).alias("n")),
    )
    return (
        with_previous.select("user_id", inline(gaps))
        .filter(col("gap").isNotNull() & (col("n") > 0))
        .groupBy("user_id", "gap")
        .agg(F.sum("n").alias("n"))
    )


def summarize_activity(tweets: DataFrame) -> DataFrame:
    """Summarize each author's volume, active days and median posting gap, to help spot automated accounts."""
    has_link = col("text").contains("http://") | col("text").contains("https://")
    posts = materialize(
        tweets.groupBy("user_id", "id").agg(
            F.min("created_at").alias("at"),
            bool_or(col("in_reply_to_screen_name").isNotNull()).alias("is_reply"),
            bool_or(has_link).alias("has_link"),
        )
    )
    volume = posts.groupBy("user_id").agg(
        count("*").alias("n_tweets"),
        count_if("is_reply").alias("n_replies"),
        count_if("has_link").alias("n_with_link"),
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streak_stats = (
        tweets.select("user_id", utc_day("created_at").alias("day"))
        .distinct()
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").cast("int").alias("active_days"),
            F.max("count").cast("int").alias("longest_streak"),
        )
    )
    gap_stats = histogram_median(
        _gap_histogram(posts), ["user_id"], "gap"
    ).withColumnRenamed("median", "median_gap_ms")
    return volume.join(streak_stats, "user_id").join(gap_stats, "user_id", "left")


def build_profile_history(tweets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's `VERSIONED_FIELDS`, with each version valid until the next."""
    profile = struct(*(f"author.{field}" for field in VERSIONED_FIELDS)).alias(
        "profile"
    )
    # These are the leading fields of the profile struct, so they suffice to break ties between duplicate tweets.
    snapshots = tweets.filter(col("author").isNotNull()).select(
        "user_id", "file_day", "id", profile
    )
    by_day = Window.partitionBy("user_id").orderBy("file_day")
    return (
        latest_per_key(snapshots, ["user_id", "file_day"], ["id", "profile"])
        .withColumn("changed", ~col("profile").eqNullSafe(lag("profile").over(by_day)))
        .filter("changed")
        .select(
            "user_id",
            row_number().over(by_day).alias("version"),
            "profile.*",
            col("file_day").alias("valid_from"),
            lead("file_day").over(by_day).alias("valid_to"),
        )
    )


def shared_screen_names(tweets: DataFrame) -> DataFrame:
    """Find screen names used by multiple users, with the date range in which each user posted under them.

    Panels and the mention graph are keyed by screen name, so they aggregate these users as one.
    """
    name_usage = materialize(
        tweets.filter(col("author.screen_name") != "")
        .groupBy(lower("author.screen_name").alias("account"), "user_id")
        .agg(
            count_distinct("id").alias("n_tweets"),
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
        )
    )
    users_per_name = name_usage.groupBy("account").agg(count("*").alias("n_holders"))
    return skew_aware_join(
        name_usage, users_per_name.filter(col("n_holders") > 1), ["account"]
    )


def follower_growth(tweets: DataFrame) -> DataFrame:
    """Compute follower growth for users whose follower count was fetched on two or more days."""
    snapshots = tweets.select(
        "user_id", "file_day", "id", col("author.followers_count").alias("followers")
    )
    daily_counts = latest_per_key(
        snapshots.dropna(subset="followers"),
        ["user_id", "file_day"],
        ["id", "followers"],
    )
    follower_drop = lag("followers").over(
        Window.partitionBy("user_id").orderBy("file_day")
    ) - col("followers")
    user_stats = (
        daily_counts.withColumn("fall", follower_drop)
        .groupBy("user_id")
        .agg(
            count("*").cast("int").alias("n_days"),
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
            min_by("followers", "file_day").alias("first_count"),
            max_by("followers", "file_day").alias("last_count"),
            F.max("fall").alias("fall"),
        )
    )
    gain_per_day = (col("last_count") - col("first_count")) / datediff(
        "last_day", "first_day"
    )
    return (
        user_stats.filter(col("n_days") > 1)
        .withColumns(
            {"gain_per_day": gain_per_day, "max_drop": greatest("fall", lit(0))}
        )
        .drop("fall")
    )


def author_retention(tweets: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per search, grouping authors by the week of their first tweet."""
    weekly_active = (
        tweets.filter(col("report").startswith(SEARCHES))
        .select("report", "user_id", week_start(utc_day("created_at")).alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("report", "user_id"))
        )
        .groupBy("report", "cohort_week", "week")
        .count()
    )
    cohorts = weekly_active.groupBy("report", "cohort_week").agg(
        map_from_entries(collect_list(struct("week", "count"))).alias("by_week"),
        F.max("count").alias("cohort_size"),
    )
    last_week = scalar_aggregate(tweets, week_start(F.max(utc_day("created_at"))))
    week = date_add("cohort_week", col("weeks_after") * 7)
    return (
        cohorts.withColumn(
            "weeks", (datediff(last_week, "cohort_week") / 7).cast("int")
        )
        .withColumn("weeks_after", explode(sequence(lit(0), "weeks")))
        .withColumn("n_active", zeroifnull(try_element_at("by_week", week)))
        .withColumn("share", col("n_active") / col("cohort_size"))
        .select(
            "report", "cohort_week", "weeks_after", "cohort_size", "n_active", "share"
        )
    )


def audience_overlap(tweets: DataFrame) -> DataFrame:
    """Count the authors and tweets shared by each pair of searches.

    Authors and tweets are pre-aggregated by the set of searches they appear in, so pairs are
    generated from far fewer rows.
    """
    is_user = col("kind") == 0
    search_sets = materialize(
        tweets.filter(col("report").startswith(SEARCHES))
        .select("report", posexplode(array("user_id", "id")).alias("kind", "member"))
        .groupBy("kind", "member")
        .agg(sort_array(collect_set("report")).alias("members"))
        .groupBy("members")
        .agg(
            count_if(is_user).alias("shared_users"),
            count_if(~is_user).alias("shared_tweets"),
        )
    )
    by_search = search_sets.select(
        explode("members").alias("report"), "shared_users"
    ).groupBy("report")
    overlaps = count_pairs(
        search_sets, ["shared_users", "shared_tweets"]
    ).withColumnsRenamed({"a": "report_a", "b": "report_b"})
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        pair_summaries(by_search.agg(F.sum("shared_users").alias("users")), "report")
        .join(overlaps, ["report_a", "report_b"], "left")
        .fillna(0)
        .withColumn("jaccard", col("shared_users") / union_size)
    )
