"""Every job with cross-check SQL returns exactly the rows the SQL states, on two ledgers."""

import pytest

from tests.compare import assert_same
from vatledger import jobs
from vatledger.crosscheck_sql import crosscheck_sql
from vatledger.streaming import jobs as stream_jobs

SQL = crosscheck_sql()


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_crosscheck_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_crosscheck_sql_on_odd_rows(spark, odd, name):
    assert_same(job(name)(spark, odd), SQL[name], odd)
