"""Silver, funnel mart and alert mart against the reference SQL."""

import pytest

from eventmarts.plans import jobs, reference_sql
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_silver_matches_reference(spark, request, where):
    d = request.getfixturevalue(where)
    assert_same(jobs.silver_build(spark, d), duck(d, reference_sql.SILVER_BUILD))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_funnel_matches_reference(spark, request, where):
    d = request.getfixturevalue(where)
    assert_same(jobs.funnel_mart_build(spark, d), duck(d, reference_sql.FUNNEL_MART_BUILD))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_alerts_match_reference(spark, request, where):
    d = request.getfixturevalue(where)
    got = jobs.fraud_mart_build(spark, d)
    assert_same(got, duck(d, reference_sql.FRAUD_MART_BUILD))
