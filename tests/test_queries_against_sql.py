"""Compare every query expressible in plain SQL against its reference SQL run in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketmart.models.calendar import dim_time
from marketmart.plain_sql import statement_names
from marketmart.registry import QUERIES
from tests.support import assert_same_rows, run_reference_sql

EXACT_MATCH_QUERIES = sorted(QUERIES.keys() & statement_names())


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the selected queries concurrently, since they mostly sit idle on small inputs."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_dim_time_matches_reference_sql(spark, empty_dir):
    assert_same_rows(dim_time(spark), run_reference_sql("dim_time", empty_dir))


def test_assert_same_rows_detects_value_mismatch(spark, empty_dir):
    with pytest.raises(AssertionError):
        assert_same_rows(
            dim_time(spark).replace(31, 30), run_reference_sql("dim_time", empty_dir)
        )
