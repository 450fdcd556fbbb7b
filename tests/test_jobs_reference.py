"""Every job that has reference SQL, against DuckDB, on the sf0.01 and odd tables."""

import pytest

from eventmarts.plans import jobs, reference_sql
from tests.helpers import assert_same, duck

NAMES = sorted(reference_sql.BY_JOB)


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, request, name, where):
    d = request.getfixturevalue(where)
    got = getattr(jobs, name)(spark, d)
    assert_same(got, duck(d, reference_sql.BY_JOB[name]))
