"""Each job with expected-result SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from classlake.plans.catalog import JOBS
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

SQL_DIR = Path(__file__).resolve().parent.parent / "classlake" / "plans" / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, name, folder):
    where = data_dir(folder)
    if not os.path.isdir(where):
        pytest.skip(f"no {folder} data")
    df = JOBS[name](spark, where)
    got = df.collect()
    con = duckdb_over(where)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    want = cur.fetchall()
    cols = [d[0] for d in cur.description]
    assert df.columns == cols
    assert_same_rows(got, want, cols)
