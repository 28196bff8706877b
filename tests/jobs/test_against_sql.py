"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

import sys

import pytest

from arpent.jobs.registry import get_table_jobs
from tests.helpers import assert_same_rows

JOBS = get_table_jobs()
STATEMENTS = {
    name: getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if statement]
)
def test_job_matches_reference_sql(spark, territory, name):
    result_df = JOBS[name](spark, territory.folder)
    expected = territory.sql(STATEMENTS[name])
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
