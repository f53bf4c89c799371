"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

from classlake.sources.tables import COURSE_SCHEMAS, SAMPLE_SCHEMAS


def duckdb_over(data_dir: str):
    """A DuckDB connection with one view per table of the data folder."""
    con = duckdb.connect()
    for name in list(COURSE_SCHEMAS) + list(SAMPLE_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return ("json", _norm(json.loads(v), digits))
        except ValueError:
            return v
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalised(rows, digits=12):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, columns, digits=12):
    a = normalised(spark_rows, digits)
    b = normalised(duck_rows, digits)
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} DuckDB rows over {columns}\n"
            f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}")
