"""Every query that has reference SQL returns exactly the SQL's rows."""

import pytest

from postlake.plans.sql import reference_sql
from tests.helpers import duck_connect, norm_rows, query_function

CASES = sorted(reference_sql().items())


@pytest.fixture(scope="module")
def duck(sf001):
    con = duck_connect(sf001)
    yield con
    con.close()


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, duck, name, sql):
    got = query_function(name)(spark, sf001)
    want = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert got.columns == cols
    assert norm_rows(got.collect()) == norm_rows(want)
