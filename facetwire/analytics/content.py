"""Tweet content analytics: posts, words, apps, retweets, media and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    length,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
)

from facetwire.functions.dates import DAY_MS
from facetwire.functions.text import app_name, words
from facetwire.operators.columns import scalar_aggregate, with_column_evaluated_once
from facetwire.operators.facets import MIN_COUNT, MIN_LENGTH
from facetwire.operators.posts import (
    POST_COLUMNS,
    deduplicate_posts,
    select_posts,
    explode_links,
    explode_words,
)
from facetwire.operators.ranking import count_desc_order, top_k
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize

RETWEET_PATTERN = r"(?s)\ART @([A-Za-z0-9_]+): (.*)"
DOMAIN_PATTERN = r"\Ahttps?://(?:www\.)?([a-z0-9-]++(?:\.[a-z0-9-]++)++)"


def deduplicate_posts_with_counts(tweets: DataFrame) -> DataFrame:
    """Deduplicate posts, returning each with its entity counts and the number of rows merged into it."""
    deduplicated = (
        select_posts(tweets).groupBy(*POST_COLUMNS).agg(count("*").alias("copies"))
    )
    return deduplicated.select(
        *(column for column in POST_COLUMNS if not column.endswith("_entities")),
        array_size("hashtag_entities").alias("n_hashtags"),
        array_size("user_mention_entities").alias("n_mentions"),
        array_size("media_entities").alias("n_media"),
        "copies",
    )


def word_counts(tweets: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Count each word's occurrences (`n`) and the posts that contain it (`n_posts`)."""
    # Sorting makes a post's repeated words adjacent, so posts can be counted in the same pass.
    posts = with_column_evaluated_once(
        deduplicate_posts(tweets), "words", sort_array(words("text"))
    )
    occurrences = posts.select("words", posexplode("words").alias("at", "word"))
    is_first = ~col("word").eqNullSafe(get("words", col("at") - 1))
    counts = occurrences.groupBy("word").agg(
        count("*").alias("n"), count_if(is_first).alias("n_posts")
    )
    return counts.filter(col("n") >= min_count)


def app_counts(tweets: DataFrame) -> DataFrame:
    """Count posts and authors per client app, and compute each app's share of all posts."""
    apps = materialize(
        deduplicate_posts(tweets, columns=["source", "screen_name"])
        .groupBy(app_name("source").alias("app"))
        .agg(count("*").alias("n"), count_distinct("screen_name").alias("n_users"))
    )
    eligible_apps = apps.filter((length("app") >= MIN_LENGTH) & (col("n") >= MIN_COUNT))
    return eligible_apps.withColumn(
        "share", col("n") / scalar_aggregate(apps, F.sum("n"))
    )


def distinctive_words(tweets: DataFrame, top: int = 20) -> DataFrame:
    """Return each report's top words by TF-IDF, treating each report as one document."""
    occurrences = explode_words(deduplicate_posts(tweets, "report"))
    term_freq = materialize(
        occurrences.groupBy("report", "word").agg(count("*").alias("n"))
    )
    doc_freq = term_freq.groupBy("word").agg(count("*").alias("n_reports"))
    total_reports = scalar_aggregate(tweets, count_distinct("report"))
    tf_idf = F.round(col("n") * log(total_reports / col("n_reports")), 6)
    scored = skew_aware_join(
        term_freq.filter(col("n") >= MIN_COUNT), doc_freq, ["word"]
    ).withColumn("score", tf_idf)
    ranked = top_k(
        scored.filter(col("score") > 0), ["report"], [desc("score"), "word"], top
    )
    return ranked.select("report", "rank", "word", "n", "n_reports", "score")


def top_retweets(tweets: DataFrame, top: int = 20) -> DataFrame:
    """Return each report's most retweeted messages. The original tweet need not be in the archive."""
    retweets = tweets.filter(
        col("text").startswith("RT @") & col("text").rlike(RETWEET_PATTERN)
    )
    messages = retweets.groupBy(
        "report",
        lower(regexp_extract("text", RETWEET_PATTERN, 1)).alias("original_author"),
        regexp_extract("text", RETWEET_PATTERN, 2).alias("body"),
    ).agg(
        count_distinct("id").alias("n"),
        count_distinct("user_id").alias("n_users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    ranked = top_k(
        messages.filter(col("n") >= MIN_COUNT),
        ["report"],
        [desc("n"), "original_author", "body"],
        top,
    )
    return ranked.select(
        "report",
        "rank",
        "original_author",
        "body",
        "n",
        "n_users",
        "first_at",
        "last_at",
    )


def media_spread(tweets: DataFrame) -> DataFrame:
    """Return the first poster, reach and first-24-hour tweet count of each image in two or more tweets."""
    url = explode("media_entities.media_url_https").alias("url")
    tweet_media = tweets.select(url, "created_at", "id", "user_id", "report")
    shares = materialize(tweet_media.filter(col("url") != "").distinct())
    media_stats = materialize(
        shares.groupBy("url")
        .agg(
            count_distinct("id").alias("n_tweets"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("report").alias("n_reports"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .filter(col("n_tweets") >= MIN_COUNT)
    )
    first_day_stats = (
        skew_aware_join(
            shares.drop("report"), media_stats.select("url", "first_at"), ["url"]
        )
        .filter(col("created_at") - col("first_at") < DAY_MS)
        .groupBy("url")
        .agg(
            F.min(struct("created_at", "id", "user_id")).alias("first"),
            count_distinct("id").alias("n"),
        )
    )
    return media_stats.join(first_day_stats, "url").select(
        *media_stats.columns,
        col("first.id").alias("first_tweet_id"),
        col("first.user_id").alias("first_user_id"),
        col("n").alias("n_first_day"),
    )


def linked_sites(tweets: DataFrame, top: int = 20) -> DataFrame:
    """Return each report's top linked domains by tweet count. No facet covers these."""
    sites = explode_links(tweets).select(
        "report", regexp_extract(lower("link"), DOMAIN_PATTERN, 1).alias("site"), "id"
    )
    counts = sites.groupBy("report", "site").agg(count_distinct("id").alias("n"))
    eligible_sites = counts.filter((col("site") != "") & (col("n") >= MIN_COUNT))
    return top_k(eligible_sites, ["report"], count_desc_order("site"), top).select(
        "report", "rank", "site", "n"
    )
