"""Each job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from comparison import duck, rows_equal
from tillwise import jobs
from tillwise.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(REFERENCE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, data_dir).collect()
    ok, message = rows_equal(got, expected)
    assert ok, f"{name}: {message}"
