"""Each query with expected-result SQL returns exactly the rows DuckDB computes
from the same tables (as multisets, doubles to 6 decimals)."""

import pytest

from tests.conftest import data_dir, duck_rows
from tunelake.operators import  tags
from tunelake.plans import catalog_reports as R


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_cube_matches_sql(spark, scale):
    """Many means lie halfway between two numbers of 6 decimals, so they are compared unrounded."""
    folder = data_dir(scale)
    got = {tuple(r[:3]): tuple(r[3:]) for r in R.catalog_cube(spark, folder).collect()}
    rows = duck_rows(tags.CATALOG_CUBE_SQL, folder)
    want = {r[:3]: r[3:] for r in rows}
    assert len(want) == len(rows) and got.keys() == want.keys()
    for key, (songs, artists_, *means) in want.items():
        assert got[key][:2] == (songs, artists_), key
        assert got[key][2:] == tuple(m if m is None else pytest.approx(m, rel=1e-9) for m in means), key
