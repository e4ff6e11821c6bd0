"""Every job with a reference statement returns the statement's rows, on regular and
odd data (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from newsprism import jobs
from newsprism.reference_sql import reference_sql
from tests.compare import assert_same

#: Columns left out of the comparison for a job (none: tie rules are explicit).
OPEN_COLUMNS: dict[str, list[str]] = {}

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, base_dir)
    assert_same(df, base_dir, STATEMENTS[name], OPEN_COLUMNS.get(name))
