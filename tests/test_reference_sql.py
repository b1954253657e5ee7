"""Each job compared with its reference SQL on DuckDB, on the sf0.01 lake and
on the small lake with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from barlake.queries import catalog
from compare import assert_same_rows, duck_lake

CASES = sorted(catalog.reference_sql().items())


@pytest.fixture(scope="module")
def ducks(lake_small, lake_odd):
    return {"sf0.01": (lake_small, duck_lake(lake_small)), "odd": (lake_odd, duck_lake(lake_odd))}


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, ducks, lake, name, sql):
    path, con = ducks[lake]
    job = catalog.jobs()[name]
    assert_same_rows(job(spark, path), con, sql, rel=catalog.tolerance(name))
