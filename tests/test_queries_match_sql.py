"""Check that every query with an exact result returns the same rows as its reference SQL in DuckDB."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from strongroom.audit import sql as audit_sql
from strongroom.catalog import all_queries
from strongroom.ingest import sql as ingest_sql
from strongroom.marts import sql as marts_sql
from strongroom.streaming import sql as streaming_sql
from strongroom.vault import sql as vault_sql
from tests.builders import to_multiset, connect_duckdb

QUERIES = all_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (ingest_sql, vault_sql, audit_sql, marts_sql, streaming_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
# Names of the Spark session and data directory fixtures for each case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "tangled": ("strained_spark", "tangled_dir"),
    "empty": ("spark", "empty_dir"),
}


def both_results(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Counter, Counter]:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(STATEMENTS[name])
        return to_multiset(
            QUERIES[name](spark, data_dir), *expected.columns
        ), to_multiset(expected.fetchall())


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(7)
    yield {
        (p["case"], p["name"]): pool.submit(
            both_results, *map(request.getfixturevalue, CASES[p["case"]]), p["name"]
        )
        for p in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(results, case, name):
    actual, expected = results[case, name].result()
    assert not actual - expected
    assert not expected - actual
    assert expected or case == "empty"
