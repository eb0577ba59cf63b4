"""Report panels: the top items of a facet, or its daily counts in chronological order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lit,
    when,
)

from facetwire.operators.ranking import rank_all, top_k

TOP_TWEET_ITEMS = 20
TOP_NEWS_ITEMS = 10
TOP_PICTURES = 6


@dataclass(frozen=True)
class Panel:
    """A report panel limited to `top` rows, or unlimited if None. A series is ordered by item, not by count."""

    title: str
    facet: str
    top: int | None = None
    series: bool = False


TWEET_SERIES = Panel("tweets by day", "tweets_by_day", series=True)
PICTURES = Panel("Top Media", "media", TOP_PICTURES)


def tweet_panels(top: int | None = TOP_TWEET_ITEMS) -> list[Panel]:
    """Return the panels of a tweet report in display order."""
    return [
        TWEET_SERIES,
        Panel("Top Hashtags", "hashtags", top),
        Panel("Top Mentions", "users_mentions", top),
        Panel("Top users", "users", top),
        Panel("Reply to users", "reply_to_user", top),
        Panel("Top sources", "sources", top),
        Panel("Languages", "langs", top),
        PICTURES,
    ]


def news_panels(top: int | None = TOP_NEWS_ITEMS) -> list[Panel]:
    return [
        Panel("news by day", "pubDate", series=True),
        Panel("Top Languages", "language", top),
        Panel("Top Sources", "source", top),
        Panel("Top categories", "category", top),
    ]


def keyword_panels(top: int | None = TOP_TWEET_ITEMS) -> list[Panel]:
    return [
        Panel("news by day", "days", series=True),
        Panel("Top words", "words", top),
        Panel("Top sources", "sources", top),
    ]


def _select_panel_counts(counts: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Filter counts to the panels' facets and add each panel's title, row limit and series flag."""
    facet = col("facet")
    return counts.filter(facet.isin([panel.facet for panel in panels])).withColumns(
        {
            "panel": coalesce(
                *(when(facet == panel.facet, panel.title) for panel in panels)
            ),
            "top": coalesce(
                *(when(facet == panel.facet, panel.top) for panel in panels)
            ),
            "series": facet.isin([panel.facet for panel in panels if panel.series]),
        }
    )


def rank_panels(
    counts: DataFrame,
    keys: Sequence[str],
    panels: Sequence[Panel],
    skip_limit: Column | None = None,
) -> DataFrame:
    """Rank facet counts per panel, returning the keys, panel, rank, item and n.

    Groups matching `skip_limit` are ranked in full, regardless of their panel's `top`.
    `counts` may be scanned more than once, so it should be cheap to recompute.
    """
    order = [when(~col("series"), col("n")).desc(), asc_nulls_last("item"), desc("n")]
    group_keys = [*keys, "panel"]
    panel_counts = _select_panel_counts(counts, panels)
    is_unlimited = col("facet").isin(
        [panel.facet for panel in panels if panel.top is None]
    )
    if skip_limit is not None:
        is_unlimited |= skip_limit
    limits = [panel.top for panel in panels if panel.top is not None]
    ranked_dfs = []
    if limits:
        ranked_dfs.append(
            top_k(
                panel_counts.filter(~is_unlimited), group_keys, order, max(limits)
            ).filter(col("rank") <= col("top"))
        )
    if skip_limit is not None or len(limits) < len(panels):
        ranked_dfs.append(
            rank_all(panel_counts.filter(is_unlimited), group_keys, order)
        )
    first, *others = (df.select(*group_keys, "rank", "item", "n") for df in ranked_dfs)
    return first.union(others[0]) if others else first


def fill_empty_panels(
    ranked: DataFrame, reports: DataFrame, panels: Sequence[Panel]
) -> DataFrame:
    """Add a placeholder row (rank 1, null item and n) for each empty panel of each report.

    `reports` holds one row of keys per report.
    """
    titles = array(*(lit(panel.title) for panel in panels))
    placeholders = reports.select(
        "*", explode(titles).alias("panel"), lit(1).alias("rank")
    )
    return placeholders.join(ranked, placeholders.columns, "full")


def build_panels(
    counts: DataFrame, reports: DataFrame, panels: Sequence[Panel]
) -> DataFrame:
    """Build all panels, including empty ones, for each row of keys in `reports`."""
    return fill_empty_panels(
        rank_panels(counts, reports.columns, panels), reports, panels
    )
