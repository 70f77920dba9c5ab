"""Each job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from bullion import jobs, oracle
from tests.compare import assert_same_rows, duck

STATEMENTS = oracle.all_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    got = getattr(jobs, name)(spark, root)
    expected = duck(root, STATEMENTS[name])
    assert_same_rows(got, expected)
