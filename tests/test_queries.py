"""Every batch query with an exact result matches its brute-force implementation on the edge-case dataset."""

import inspect

import pytest

from sitewarden.plans import cameras, federation, learning, messaging, reports, safety
from tests.support import (
    assert_rows_equal,
    get_brute_force_impl,
    collect_records,
    run_concurrently,
)

QUERIES = [
    query
    for module in (cameras, safety, reports, messaging, federation, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith(("_", "stream_"))
    and get_brute_force_impl(query)
]


@pytest.fixture(scope="module")
def results(request, spark, awkward):
    yield from run_concurrently(
        request, "query", lambda query: collect_records(query(spark, awkward.folder))
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_brute_force(query, results, awkward):
    expected = get_brute_force_impl(query)(awkward)
    assert expected
    assert_rows_equal(results[query].result(), expected)
