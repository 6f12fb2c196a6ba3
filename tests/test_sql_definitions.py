"""Check that each query with a SQL definition returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from laborlake.queries import jobs, market, salaries, skills, text, warehouse
from laborlake.queries.definitions import sql_definition
from tests.support import assert_same_rows, run_sql

DEFINED_QUERIES = [
    getattr(module, path.stem)
    for module in (warehouse, text, salaries, skills, market, jobs)
    for path in sorted(Path(module.__file__).parent.glob("*.sql"))
    if hasattr(module, path.stem)
]


@pytest.mark.parametrize("query", DEFINED_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, query, folder):
    assert_same_rows(
        query(spark, folder), run_sql(folder, sql_definition(query.__name__))
    )
