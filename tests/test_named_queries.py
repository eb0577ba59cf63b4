"""Compare each exact named query with its reference SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import SparkSession

from facetwire.cli import NAMED_QUERIES
from tests.builders import LARGE_DATA_CONF, settings
from tests.compare import assert_matches_sql

STATEMENTS = {
    name: getattr(statements, name.upper())
    for name, query in NAMED_QUERIES.items()
    if not query.__module__.endswith("estimates")
    and hasattr(statements := import_module(f"{query.__module__}_sql"), name.upper())
}


def compare(spark: SparkSession, data_dir: str, name: str) -> None:
    result = NAMED_QUERIES[name](spark, data_dir)
    plan = result._jdf.queryExecution().simpleString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert_matches_sql(result, data_dir, STATEMENTS[name])


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Yield futures for the selected comparisons, run concurrently because a tiny query leaves most cores idle."""
    large_data_session = spark.newSession()
    inputs = {
        "sample_tables": (spark, sample_dir),
        "odd_rows_as_if_large": (large_data_session, odd_dir),
    }
    selected = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with settings(large_data_session, LARGE_DATA_CONF), ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                compare, *inputs[case["data"]], case["name"]
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_tables", "odd_rows_as_if_large"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
