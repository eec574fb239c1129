"""Every report with reference SQL returns the same rows as the SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from spotline.jobs import batch
from spotline.plans import reference_sql

from .helpers import duck_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    tables_dir = request.getfixturevalue(f"{which}_dir")
    job = getattr(batch, name)
    got = job(spark, tables_dir)
    cols, want = duck_rows(SQL[name], tables_dir)
    assert got.columns == cols
    have = spark_rows(got)
    assert len(have) == len(want)
    assert have == want
