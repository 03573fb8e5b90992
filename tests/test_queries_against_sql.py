"""Check that every query with reference SQL returns the same result as that SQL."""

import pytest

from quarterbook.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_sql, get_reference_sql, started_together


@pytest.fixture(scope="module")
def results(request, spark, rough_dir):
    def run_query(name):
        df = QUERIES[name](spark, rough_dir)
        return df.columns, df.collect()

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, rough_dir, name):
    expected_columns, expected_rows = run_sql(rough_dir, get_reference_sql(name))
    columns, rows = results[name].result()
    assert expected_rows
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
