"""Every table job against the DuckDB statement of its expected rows."""

import os

import pytest

from termsim.plans import sql
from termsim.plans import table_queries as tq
from termsim.testing.compare import differences, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    got = getattr(tq, name)(spark, tables).toPandas()
    expected = duckdb_rows(sql.load(name), tables)
    assert differences(got, expected) == []
