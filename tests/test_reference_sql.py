"""Every job with reference SQL returns exactly the rows DuckDB computes from it.

Staged tables and marts that the SQL reads come from the library; ``test_fixture`` holds them against hand-worked rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispatchlens import jobs
from dispatchlens.plans.sql import available, models_read, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", [n for n in available() if hasattr(jobs, n)])
def test_job_matches_reference_sql(spark, folder_of, name, folder):
    path = folder_of(folder)
    job = getattr(jobs, name)
    df = job(spark, path)
    con = duck_for(path)
    for model in models_read(name):
        rows = getattr(jobs, model)(spark, path)
        times = {c: F.col(c).cast("timestamp_ntz") for c, kind in rows.dtypes if kind == "timestamp"}
        con.register(model, rows.withColumns(times).toArrow())
    expected = con.sql(reference_sql(name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())
