"""Test queries against their reference SQL, if any, on sample and edge-case data, and all queries on empty input."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cartwake.queries.registry import QUERIES
from tests.comparing import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected tests' queries. Small queries are latency-bound, so they run concurrently."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, results, name, folder):
    result = results[name, folder].result()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_STATEMENTS[name], request.getfixturevalue(folder))


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, folder):
    result = results[name, folder].result()
    if name == "gold_publish":
        assert result["row_count"].to_pylist() == [0] * 11
    else:
        assert result.num_rows == 0


def test_every_sql_statement_has_registered_query():
    modules = {inspect.getmodule(query) for query in QUERIES.values()}
    constants = {
        name for module in modules for name in vars(module) if name.endswith("_SQL")
    }
    assert constants == {f"{name.upper()}_SQL" for name in SQL_STATEMENTS}


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
