"""Tests that each query with reference SQL returns the same rows in Spark and DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, connect_duckdb
from tests.conftest import NO_BROADCAST, session_with
from tillroll.cli import discover_queries
from tillroll.queries import sql

QUERIES = discover_queries()
# Run edge-case data without broadcasts to cover large-data code paths, in a non-default time zone.
SETTINGS = {
    "small_data": {},
    "odd_data": NO_BROADCAST | {"spark.sql.session.timeZone": "Pacific/Auckland"},
}


def compare(spark, name, data_dir):
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(
            QUERIES[name](spark, data_dir), connection.sql(sql.render_statement(name))
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, as one query on small tables leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare,
            session_with(spark, SETTINGS[case["tables"]]),
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", sorted(sql.names() & QUERIES.keys()))
def test_query_matches_duckdb_reference(comparisons, name, tables):
    comparisons[name, tables].result()
