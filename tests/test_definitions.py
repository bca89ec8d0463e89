"""Every exact query returns what its plain SQL definition returns in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollcall.definitions import definition, find_definition_files
from rollcall.registry import all_queries
from tests.comparison import assert_same_rows, records, run_sql

QUERIES = all_queries()
EXACT_QUERY_NAMES = sorted(QUERIES.keys() & find_definition_files().keys())


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """The future rows of the selected queries. Small jobs mostly wait, so several run at once."""

    def run(name):
        return records(QUERIES[name](spark.newSession(), folder))

    selected = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_query_matches_its_definition.__name__
    )
    threads = ThreadPoolExecutor(4)
    yield {name: threads.submit(run, name) for name in selected}
    threads.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_its_definition(results, folder, empty_data, name):
    expected = run_sql(folder, definition(name))
    assert expected or folder == empty_data
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - EXACT_QUERY_NAMES))
def test_other_queries_give_no_rows_without_data(spark, empty_data, name):
    assert records(QUERIES[name](spark, empty_data)) == []
