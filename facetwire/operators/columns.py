"""Small helpers for deriving columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream transformations.

    Spark inlines an ordinary column's expression into every filter that references it, which can
    parse the same line several times. Generator output is never inlined.
    """
    return df.select("*", explode(array(value)).alias(name))


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in other queries."""
    return df.agg(aggregate).scalar()
