"""Headerless TSV output. Large directories contain several part files, to be read in filename order.

With a scope, a writer overwrites only that scope's partitions. Otherwise it overwrites everything.
Input to a partitioned write is scanned more than once, so it should be cheap to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from facetwire.functions.formats import tsv_line
from facetwire.operators.ranking import count_desc_order
from facetwire.operators.skew import detect_hot_keys
from facetwire.sinks.partitions import (
    rebalance_for_write,
    repartition_by_keys,
    overwrite_partitions,
)


def write_lines(
    rows: DataFrame, line: Column, path: str, scope: DataFrame | None = None
) -> None:
    """Write one line per row."""
    if scope is None:
        rows.select(line).write.mode("overwrite").text(path)
        return
    keys = scope.columns
    overwrite_partitions(
        rebalance_for_write(rows.select(*keys, line.alias("line")), keys),
        path,
        keys,
        scope,
        "text",
    )


def write_facets(
    counts: DataFrame, path: str, scope: DataFrame | None = None, blanked: str = "\n"
) -> None:
    """Write `n<TAB>item` lines in descending count order, with one `facet=<name>` directory per facet.

    The item is the last field, so `blanked` does not need to include tabs.
    """
    keys = ["facet"] if scope is None else [*scope.columns, "facet"]
    if detect_hot_keys(counts, keys):
        sorted_df = counts.orderBy(*keys, *count_desc_order())
    else:
        sorted_df = repartition_by_keys(counts, keys).sortWithinPartitions(
            *keys, *count_desc_order()
        )
    lines = sorted_df.select(
        *keys, tsv_line("n", "item", blanked=blanked).alias("line")
    )
    if scope is None:
        lines.write.partitionBy(*keys).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).text(path)
    else:
        overwrite_partitions(lines, path, keys, scope, "text")
