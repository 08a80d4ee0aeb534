"""Each query with a reference statement in SQL matches it on DuckDB over
the same tables, on the regular and the dirty tables."""

import pytest

from gridlens.catalog import jobs
from gridlens.plans.oracle import all_sql

from compare import assert_same_rows, duckdb_rows

CASES = sorted(all_sql())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("root_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, root_fixture):
    root = request.getfixturevalue(root_fixture)
    cols, expected = duckdb_rows(root, all_sql()[name])
    got = jobs()[name](spark, root)
    assert got.columns == cols
    assert_same_rows(got, cols, expected)
