"""Every job with reference SQL gives the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from pickwise import jobs
from pickwise.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    cols, ref = duckdb_rows(path, ORACLES[name])
    assert df.columns == cols
    only_spark, only_ref = diff(df.collect(), ref)
    assert not only_spark and not only_ref, (list(only_spark)[:3], list(only_ref)[:3])
