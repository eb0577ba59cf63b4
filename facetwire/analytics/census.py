"""Schema inference and schema drift profiling for the raw tweet archive, with no predefined fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    inline_outer,
    left,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from facetwire.operators.columns import with_column_evaluated_once
from facetwire.scratch import materialize
from facetwire.sources.tweet_archive import is_json_object

_INSIDE_STRING = r'(?:[^"\\]++|\\.)*+'
KEY_OR_STRING = rf'("{_INSIDE_STRING}"\s*+:)|("){_INSIDE_STRING}(")'
ALL_BUT_BRACKETS = rf'"{_INSIDE_STRING}"|[^"\[\]{{}}]++'
FIELDS = "array<struct<path string, json_type string>>"
LEVELS_PER_STEP = 3
# Maximum nesting depth supported by Spark's JSON reader.
MAX_NESTING = 1000
TOO_DEEP = "too deep"


def profile_json_fields(tweet_lines: DataFrame) -> DataFrame:
    """Return every JSON field path and type at any depth, with its line count and first and last day seen.

    Each line is traversed breadth-first within its row, and only counts are shuffled. The few lines
    nested deeper than one step covers carry over to the next. Possibly valid lines that exceed Spark's
    nesting limit are counted in a separate row, with a null path and the type `TOO_DEEP`.
    """
    line = col("line")
    # Blank out string values so that each value's type can be inferred from its text.
    root = _make_node(
        lit(None).cast("string"), regexp_replace(line, KEY_OR_STRING, "$1$2$3")
    )
    too_deep_marker = array(struct(lit(None), lit(TOO_DEEP))).cast(FIELDS)
    pending = with_column_evaluated_once(
        tweet_lines, "valid", is_json_object(line)
    ).select(
        "file_day",
        lit(1).alias("n"),
        when(col("valid"), array(root)).otherwise(array()).alias("open"),
        when(~col("valid") & _may_exceed_max_nesting(line), too_deep_marker)
        .otherwise(array())
        .alias("found"),
    )
    is_finished, step_counts = size("open") == 0, []
    while not step_counts or not pending.isEmpty():
        for _ in range(LEVELS_PER_STEP):
            pending = _expand_next_level(pending)
        traversal_state = when(~is_finished, struct("open", "found")).alias("rest")
        fields = pending.select(
            "file_day",
            "n",
            traversal_state,
            inline_outer(when(is_finished, col("found"))),
        )
        step_counts.append(
            materialize(
                fields.groupBy("file_day", "path", "json_type", "rest").agg(
                    F.sum("n").alias("n")
                )
            )
        )
        pending = (
            step_counts[-1].dropna(subset="rest").select("file_day", "n", "rest.*")
        )
    return (
        reduce(DataFrame.union, step_counts)
        .dropna(subset="json_type")
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("n_lines"),
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
        )
    )


def _make_node(path: Column, text: Column) -> Column:
    return struct(path.alias("path"), text.alias("text"))


def _expand_next_level(df: DataFrame) -> DataFrame:
    """Add the children of the `open` nodes to `found`, and replace `open` with the child objects and arrays."""
    expanded = with_column_evaluated_once(
        df, "children", flatten(transform("open", _child_nodes))
    )
    child_fields = transform(
        "children", lambda node: struct(node["path"], _json_type(node["text"]))
    ).cast(FIELDS)
    containers = F.filter(
        "children", lambda node: left(node["text"], lit(1)).isin("{", "[")
    )
    return expanded.select(
        "file_day",
        "n",
        containers.alias("open"),
        array_union("found", child_fields).alias("found"),
    )


def _child_nodes(node: Column) -> Column:
    path, text = node["path"], node["text"]
    members = transform(
        map_entries(from_json(text, "map<string, string>")),
        lambda member: _make_node(concat_ws(".", path, member["key"]), member["value"]),
    )
    elements = transform(
        from_json(text, "array<string>"),
        lambda value: _make_node(concat(path, lit("[]")), value),
    )
    return when(text.startswith("["), elements).otherwise(members)


def _json_type(text: Column) -> Column:
    return (
        when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _may_exceed_max_nesting(line: Column) -> Column:
    brackets = regexp_replace(line, ALL_BUT_BRACKETS, "")
    n_opening = regexp_count(brackets, lit(r"[\[{]"))
    return (
        (octet_length(line) > 2 * MAX_NESTING)
        & (n_opening > MAX_NESTING)
        & (2 * n_opening == length(brackets))
    )
