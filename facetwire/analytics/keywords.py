"""Analytics for tracked keywords across tweets and news."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lit,
    lower,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from facetwire.functions.dates import utc_day
from facetwire.functions.text import words
from facetwire.operators.columns import scalar_aggregate
from facetwire.operators.facets import KEYWORD_FACETS, MIN_COUNT, count_facets
from facetwire.operators.keywords import (
    filter_dated_items,
    items_with_background,
    match_keyword_items,
    origin_counts,
    explode_matched_words,
)
from facetwire.operators.panels import TOP_TWEET_ITEMS, build_panels, keyword_panels
from facetwire.operators.ranking import top_k
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, since products of large counts overflow 64-bit integers."""
    return count.cast("decimal(19,0)")


def build_keyword_reports(
    tweets: DataFrame,
    news_lines: DataFrame,
    watch_words: DataFrame,
    top: int = TOP_TWEET_ITEMS,
) -> DataFrame:
    """Build a report per keyword with its top words, top sources and daily time series."""
    counts = count_facets(
        match_keyword_items(tweets, news_lines, watch_words), KEYWORD_FACETS, ["word"]
    )
    return build_panels(
        materialize(counts), watch_words.select("word").distinct(), keyword_panels(top)
    )


def share_of_voice(
    tweets: DataFrame, news_lines: DataFrame, watch_words: DataFrame
) -> DataFrame:
    """Compute each keyword's daily share of all tweets and of all news items."""
    items = filter_dated_items(
        explode_matched_words(items_with_background(tweets, news_lines, watch_words))
    )
    daily = materialize(items.groupBy("word", "day").agg(*origin_counts()))
    totals = (
        daily.filter(col("word").isNull())
        .drop("word")
        .toDF("day", "all_tweets", "all_news")
    )
    return skew_aware_join(daily.dropna(subset="word"), totals, ["day"]).select(
        *daily.columns,
        "all_tweets",
        "all_news",
        try_divide("n_tweets", "all_tweets").alias("tweet_share"),
        try_divide("n_news", "all_news").alias("news_share"),
    )


def lead_lag_correlation(
    tweets: DataFrame, news_lines: DataFrame, watch_words: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between each keyword's daily news and tweet counts at each lag.

    A peak at a positive lag means that news leads tweets.
    """
    first_day, span_days = (
        tweets.select(utc_day("created_at").alias("day"))
        .agg(
            unix_date(F.min("day")),
            zeroifnull(datediff(F.max("day"), F.min("day")) + 1),
        )
        .first()
    )
    series = (
        filter_dated_items(match_keyword_items(tweets, news_lines, watch_words))
        .withColumn("day", unix_date("day") - lit(first_day))
        .filter(col("day").between(0, span_days - 1))
        .groupBy("word", "day")
        .agg(*origin_counts())
    )
    lags = explode(sequence(lit(-max_lag), lit(max_lag))).alias("lag_days")
    day = col("day")
    lag = col("lag_days")
    zero = lit(0).cast("bigint")
    # Key both counts of each lagged pair by the news day. Days without items contribute zero to every sum.
    aligned_counts = array(
        struct(day.alias("day"), col("n_news").alias("x"), zero.alias("y")),
        struct((day - lag).alias("day"), zero.alias("x"), col("n_tweets").alias("y")),
    )
    x = _to_decimal(col("x"))
    y = _to_decimal(col("y"))
    sums = (
        series.select("*", lags)
        .select("word", "lag_days", inline(aligned_counts))
        .filter(day.between(0, span_days - 1) & (day + lag).between(0, span_days - 1))
        .groupBy("word", "lag_days", "day")
        .agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
        .groupBy("word", "lag_days")
        .agg(
            *(
                F.sum(term).alias(name)
                for name, term in dict(x=x, y=y, xx=x * x, yy=y * y, xy=x * y).items()
            )
        )
    )
    n = greatest(span_days - F.abs(lag), lit(0))

    def scaled_covariance(a: str, b: str) -> Column:
        return (n * col(a + b) - col(a) * col(b)).cast("double")

    correlation = try_divide(
        scaled_covariance("x", "y"),
        sqrt(scaled_covariance("x", "x") * scaled_covariance("y", "y")),
    )
    return (
        watch_words.select("word")
        .distinct()
        .select("word", lags)
        .join(sums, ["word", "lag_days"], "left")
        .select(
            "word",
            "lag_days",
            n.alias("n_days"),
            F.round(correlation, 9).alias("correlation"),
        )
    )


def associated_words(
    tweets: DataFrame, news_lines: DataFrame, watch_words: DataFrame, top: int = 20
) -> DataFrame:
    """Return each keyword's most overrepresented terms, ranked by observed minus expected co-occurrences."""
    # Append a null term to every item so that a single aggregation yields both counts and totals.
    terms = concat(array_distinct(words("text")), array(lit(None).cast("string")))
    counts = materialize(
        items_with_background(tweets, news_lines, watch_words)
        .select("words", explode(terms).alias("term"))
        .select(explode("words").alias("word"), "term")
        .groupBy("word", "term")
        .agg(F.count("*").alias("n"))
    )
    is_all_words = col("word").isNull()
    is_all_terms = col("term").isNull()
    total_items = scalar_aggregate(
        counts.filter(is_all_words & is_all_terms), F.max("n")
    )
    word_totals = counts.filter(~is_all_words & is_all_terms).select(
        "word", col("n").alias("n_items")
    )
    term_totals = counts.filter(is_all_words & (col("n") >= MIN_COUNT)).select(
        "term", col("n").alias("n_all")
    )

    cooccurrences = counts.filter(
        (col("term") != lower("word")) & (col("n") >= MIN_COUNT)
    )
    scaled_excess = _to_decimal(col("n")) * _to_decimal(total_items) - _to_decimal(
        col("n_items")
    ) * _to_decimal(col("n_all"))
    scored = (
        skew_aware_join(
            skew_aware_join(cooccurrences, word_totals, ["word"]), term_totals, ["term"]
        )
        .withColumn("excess", scaled_excess.cast("double") / total_items)
        .filter(col("excess") > 0)
    )
    ranked = top_k(scored, ["word"], [desc("excess"), "term"], top)
    return ranked.select("word", "rank", "term", "n", "n_all", "excess")
