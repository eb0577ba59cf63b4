"""Daily tweet volume forecasts per report, backtested on a holdout period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    map_from_entries,
    percentile,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from facetwire.analytics.volume import count_daily_tweets
from facetwire.operators.columns import scalar_aggregate
from facetwire.scratch import materialize

# Weights are integers that decay from this value on the latest training day down to 1.
WEIGHT_SCALE = 1000


def forecast_volume(
    tweets: DataFrame, horizon_days: int = 7, half_life_days: float = 14
) -> DataFrame:
    """Return `actual` and `forecast` tweet counts per report for the archive's last `horizon_days`.

    The forecast is the report's recent level times a day-of-week factor. Factors are pooled across
    reports, since most are too small to show weekly seasonality on their own. Both components are
    weighted medians, so past spikes do not inflate the forecast. All training days contribute, with
    weights that halve every `half_life_days`. Holdout days are excluded from training.
    """
    daily_counts = materialize(count_daily_tweets(tweets))
    decay_weight = ceil(
        WEIGHT_SCALE * F.pow(0.5, (col("age") - horizon_days) / half_life_days)
    )
    series = materialize(
        daily_counts.select("report")
        .distinct()
        .withColumn(
            "days",
            scalar_aggregate(
                daily_counts, reverse(sequence(F.min("day"), F.max("day")))
            ),
        )
        .select("report", posexplode("days").alias("age", "day"))
        .join(daily_counts, ["report", "day"], "left")
        .fillna(0, ["n"])
    )
    train_df = series.filter(col("age") >= horizon_days)
    holdout_df = series.filter(col("age") < horizon_days)

    daily_totals = train_df.groupBy("day", "age").agg(F.sum("n").alias("n"))
    smoothed_median = (percentile("n", 0.5, decay_weight) + 1).alias("usual")
    weekday_medians = daily_totals.groupBy(weekday("day").alias("weekday")).agg(
        smoothed_median
    )
    factor_map = scalar_aggregate(
        weekday_medians, map_from_entries(collect_list(struct("weekday", "usual")))
    )
    factor = when(
        size(factor_map) == 7, try_element_at(factor_map, weekday("day"))
    ).otherwise(1.0)

    levels = train_df.groupBy("report").agg(
        percentile(col("n") / factor, 0.5, decay_weight).alias("level")
    )
    return holdout_df.join(levels, "report", "left").select(
        "report",
        "day",
        col("n").alias("actual"),
        (zeroifnull("level") * factor).alias("forecast"),
    )
