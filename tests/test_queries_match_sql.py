"""Test that every query with a reference SQL statement exactly matches DuckDB's result for it."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from shelfscope.cli import JOBS
from shelfscope.plans.statements import PACKAGE_FOLDER, build_query
from tests.support.compare import assert_matches_sql

QUERIES = sorted({path.stem for path in PACKAGE_FOLDER.rglob("*.sql")} & set(JOBS))


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir", "sample_dir"])
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run one dataset's selected comparisons concurrently, as planning dominates small queries."""
    input_dir = request.getfixturevalue(request.param)
    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    query_names = [
        c.params["name"] for c in callspecs if c.params["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, input_dir), build_query(name), input_dir)

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
