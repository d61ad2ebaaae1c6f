"""Queries that also have a SQL definition return the same rows as DuckDB on the sample dataset."""

from pathlib import Path

import duckdb
import pytest

from sitewarden.plans import cameras, federation, messaging, reports, safety, sql
from tests.brute_force.fleet import to_records
from tests.support import assert_rows_equal, collect_records, run_concurrently

QUERIES = {
    file.stem: getattr(module, file.stem)
    for file in sorted(Path(sql.__file__).parent.glob("*.sql"))
    for module in (cameras, federation, messaging, reports, safety)
    if hasattr(module, file.stem)
}


@pytest.fixture(scope="module")
def results(request, spark, sample):
    yield from run_concurrently(
        request,
        "name",
        lambda name: collect_records(QUERIES[name](spark, sample.folder)),
    )


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for file in Path(sample.folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        yield connection


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb(name, results, database):
    expected = to_records(database.sql(sql.load_statement(name)).to_arrow_table())
    assert expected
    assert_rows_equal(results[name].result(), expected)
