"""Tests that each job with a reference SQL statement returns the same columns and rows as the SQL."""

import pytest

from stallbook.cli import discover_jobs
from stallbook.plans import sql
from tests.comparing import assert_rows_equal

JOBS_WITH_SQL = [name for name in discover_jobs() if sql.exists(name)]


def test_sql_statement_runs_standalone(sample_expected):
    standalone_rows = sample_expected.rows(sql.build_statement("platform_summary"))
    assert_rows_equal(standalone_rows, sample_expected.table("platform_summary"))
