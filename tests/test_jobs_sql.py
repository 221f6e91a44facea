"""Every job with a SQL statement of its result returns the same rows as
DuckDB running that statement over the same tables."""

from __future__ import annotations

import pytest

from eventlake import jobs, jobs_sql
from tests.conftest import assert_same_rows, data_dir, duck

CHECKED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, duck(root), getattr(jobs_sql, name.upper() + "_SQL"))
