"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from carelake.operators.reference_sql import REFERENCE_SQL
from carelake.plans import jobs
from tests.frames import diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    import os

    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, source)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(source), REFERENCE_SQL[name], cols)
    report = diff(got, want)
    assert not report, f"{name} on {folder}:\n{report}"
