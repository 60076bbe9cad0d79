"""Every job with reference SQL returns what the SQL returns (DuckDB)."""

import pytest

from churnkit.plans import  requests
from tests.compare import duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_approx_cardinality_within_five_percent(spark, medium_dir):
    from churnkit.plans.requests_sql import EXACT_DAILY_DISTINCT_SQL
    exact = {(d, c): n for d, c, n in duck(medium_dir).execute(EXACT_DAILY_DISTINCT_SQL).fetchall()}
    got = requests.approx_category_cardinality(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.day, r.column_name)]
        assert abs(r.approx_distinct - n) <= 0.05 * n
