"""Literals and quoted fields of any length."""

from __future__ import annotations

from classlake.functions.course import statement_fingerprint
from classlake.sources.roster import parse_roster


def test_fingerprint_of_a_long_literal(spark):
    long_ = "x" * 500_000
    rows = [(f"SELECT '{long_}', 'it''s', 5;",), ("select 'a' 'b",)]
    got = spark.createDataFrame(rows, "statement string").select(statement_fingerprint("statement").alias("f")).collect()
    assert [r.f for r in got] == ["select ?, ?, ?", "select ? ?"]


def test_roster_line_with_a_long_quoted_field(spark):
    name = "a, b" * 100_000
    lines = spark.createDataFrame([(1, 2, f'ann,"{name}",ann@school.example,3,2026-09-01')],
                                  "upload_id long, line_no int, line string")
    accepted, rejected = parse_roster(lines)
    assert rejected.count() == 0
    assert accepted.first().full_name == name
