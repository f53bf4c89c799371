"""Reports that are stored and read back by part: search index, history, attendance, usage cube, JSON members."""

from __future__ import annotations

import contextlib
import io
import json
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from classlake.plans import activity, attendance, history, search
from classlake.sources.store import save_divided_table
from classlake.sources.tables import load
from tests.compare import duckdb_over
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def plain_search(bodies: dict[int, str], mode: str, text: str) -> dict[int, tuple[int, int]]:
    wanted, out = [w.lower() for w in re.findall(r"\w+", text)], {}
    for script, body in bodies.items():
        found = [w.lower() for w in re.findall(r"\w+", body)]
        if mode == "any":
            hits = [i for i, w in enumerate(found, 1) if w in wanted]
        else:
            hits = [i + 1 for i in range(len(found)) if wanted and found[i:i + len(wanted)] == wanted]
        if hits:
            out[script] = len(hits), hits[0]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_searches_equal_plain_scan(spark, folder):
    searches = [*search.SEARCHES, ("any", "select SELECT"), ("phrase", "count(*) FROM"), ("phrase", "1, 1"), ("any", "--"),
                ("phrase", ";"), ("phrase", "no such words"), ("any", "привет или")]
    got = search.script_search_index(spark, data_dir(folder), searches).collect()
    bodies = {r.script_id: r.body for r in load(spark, data_dir(folder), "scripts").collect()}
    want = {(mode, text, script, *hit) for mode, text in searches for script, hit in plain_search(bodies, mode, text).items()}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert "SelectedBucketsCount: 1 out of 32" in plan(search.search(spark.table("script_words"), [("any", "having")]))


def test_history_is_read_by_month_or_learner(spark):
    history.learner_history(spark, data_dir("sf0.001"))
    stored = spark.table("learner_history")
    assert "SelectedBucketsCount: 1 out of 32" in plan(stored.filter("learner_id = 1").groupBy("learner_id").count())
    assert re.search(r"PartitionFilters: \[[^\n]*month", plan(stored.filter("month = '2026-10'")))
    other = save_divided_table(spark, load(spark, data_dir("sf0.001"), "learners"), "learners_divided", "learner_id", history.GROUPS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.join(other, "learner_id")
        assert "Exchange" not in plan(joined) and joined.count() == stored.join(F.broadcast(other), "learner_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_attendance_is_the_same_however_batches_are_cut(spark):
    """Random days of three learners, in batches of any order, some taken in twice."""
    rng = random.Random(8)
    rows = [(rng.randint(1, 3), date(2026, 12, 20) + timedelta(days=rng.randint(0, 40))) for _ in range(90)]
    log = spark.createDataFrame(rows, "learner_id long, day date").withColumn("started_at", F.col("day").cast("timestamp_ntz"))
    whole = sorted(map(tuple, attendance.book(attendance.take_in(spark, log, name="whole_book")).collect()))
    state = None
    for part in [2, 0, 2, 1]:
        batch = log.filter(F.pmod(F.hash("learner_id", "day"), F.lit(3)) == part)
        state = attendance.take_in(spark, batch, state, "cut_book")
    assert sorted(map(tuple, attendance.book(state).collect())) == whole
    for learner, active, longest, start, last in whole:
        days = {day for who, day in rows if who == learner}
        runs = {day: next(n for n in range(99) if day + timedelta(days=n) not in days) for day in days}
        assert (active, longest, last) == (len(days), max(runs.values()), max(days))
        assert start == min(day for day, n in runs.items() if n == longest)


def test_usage_cube_adds_up(spark):
    """Statements are exact at every level, and distinct learners within five per cent or one."""
    got = {tuple(r)[:4]: (r.statements, r.learners) for r in activity.usage_cube(spark, data_dir("sf0.01")).collect()}
    want = duckdb_over(data_dir("sf0.01")).execute("""
        WITH s AS (SELECT DISTINCT log_seq, learner_id, session_id, date_trunc('week', started_at)::DATE AS week_start FROM statement_log),
        j AS (SELECT week_start, cohort_id, client.app AS app, learner_id FROM s LEFT JOIN learners USING (learner_id) LEFT JOIN db_sessions USING (session_id))
        SELECT grouping(week_start, cohort_id, app)::INT, week_start, cohort_id, app, count(*), count(DISTINCT learner_id)
        FROM j GROUP BY CUBE (week_start, cohort_id, app)""").fetchall()
    assert len(got) == len(want)
    for *key, n, learners in want:
        assert got[tuple(key)][0] == n and abs(got[tuple(key)][1] - learners) <= max(1, 0.05 * learners)


def plain_members(value, path: str = "$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for name, inner in value.items() if isinstance(value, dict) else []:
        yield from plain_members(inner, f"{path}.{name}")
    for inner in value if isinstance(value, list) else []:
        yield from plain_members(inner, f"{path}[*]")
