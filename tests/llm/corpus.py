"""Helpers for building small test corpora. All words, pages and turns in these tests are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de fi go ku la me ni po ru sé tü".split(), repeat=3)
]
# Synthetic placeholders for abusive words.
INSULTS = ("zork", "zlag", "zworp", "zib")


def make_text(seed: int, num_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def make_toxic_text(seed: int, num_words: int = 60) -> str:
    first, second = random.Random(seed).sample(INSULTS, 2)
    return f"{make_text(seed, num_words // 2)} {first}! {make_text(-seed - 1, num_words // 2)} {second.upper()}"


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, columns that collide with internal names, a column with a dotted name, and a map."""
    extra_columns = (
        lit("given").alias(name)
        for name in (*names, "row", "key", "draw", "rank", "_salt", "a.b")
    )
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("notes"))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()
