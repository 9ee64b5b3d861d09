"""Every query with reference SQL equals it on the smallest input folder."""

import pytest

from compare import compare, duck
from railstats.plans import jobs
from railstats.plans.oracles import oracle_queries

QUERIES = oracle_queries()


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, data_dir, con, name):
    ok, msg = compare(getattr(jobs, name)(spark, data_dir), con, QUERIES[name])
    assert ok, msg
