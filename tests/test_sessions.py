"""Attaching loose statements to sessions: hand-made overlaps, open sessions and ties."""

from __future__ import annotations

import datetime as dt
import random
import re

from classlake.plans.repairs import error_repairs
from classlake.plans.sessions import statements_in_sessions
from classlake.sources.tables import declared_schema
from tests.test_plans import plan_text


def brute(stmts, sessions):
    out = {}
    for seq, lid, t in stmts:
        best = None
        for sid, slid, c, d in sessions:
            if slid == lid and c <= t and (d is None or t < d):
                if best is None or (c, sid) > best:
                    best = (c, sid)
        out[seq] = best[1] if best else None
    return out


def test_statements_in_sessions_brute_force(spark, tmp_path):
    # Made-up sessions: overlapping, multi-day, never closed, ending before
    # they start, sharing a start time; statements with no session id.
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 10, 1)
    sessions, stmts = [], []
    for sid in range(1, 120):
        lid = 1 if sid % 3 else rnd.randint(2, 6)
        c = t0 + dt.timedelta(minutes=rnd.randint(0, 6 * 24 * 60))
        kind = rnd.random()
        if kind < 0.15:
            d = None
        elif kind < 0.2:
            d = c - dt.timedelta(minutes=5)
        else:
            d = c + dt.timedelta(minutes=rnd.randint(1, 3000))
        sessions.append((1000 + sid, lid, c, d))
    sessions.append((2000, 1, sessions[0][2], None))
    for seq in range(1, 400):
        lid = 1 if seq % 2 else rnd.randint(2, 7)
        stmts.append((seq, lid, t0 + dt.timedelta(minutes=rnd.randint(0, 7 * 24 * 60))))
    folder = str(tmp_path / "s")
    log_schema = declared_schema("statement_log")
    log_rows = [(seq, None, lid, t, t, 1.0, 1, None, "SELECT", False, "select 1", None) for seq, lid, t in stmts]
    spark.createDataFrame(log_rows, log_schema).write.parquet(folder + "/statement_log.parquet")
    sess_rows = [(sid, lid, "student", None, None, c, d) for sid, lid, c, d in sessions]
    spark.createDataFrame(sess_rows, declared_schema("db_sessions")).write.parquet(folder + "/db_sessions.parquet")
    got = {r["log_seq"]: r["session_id"] for r in statements_in_sessions(spark, folder).collect()}
    assert got == brute(stmts, sessions)


def test_blocks_of_time_are_not_broadcast(spark, small):
    plan = plan_text(statements_in_sessions(spark, small))
    assert "SortMergeJoin Inner" in plan and "BroadcastHashJoin Inner" not in plan


def test_repairs_sort_words_only_and_count_copies_once(spark, tmp_path):
    # Made-up session: two tries that fail, a different query, the one that works; every row comes twice.
    t0 = dt.datetime(2026, 10, 1)
    tries = [("42601", "select a frm t"), ("42601", "select a from from t"), (None, "select b"), (None, "SELECT a FROM t;")]
    rows = [(seq, 7, 1, t0 + dt.timedelta(seconds=seq // 2), t0, 1.0, 1, state, "SELECT", False, text, None)
            for seq, (state, text) in enumerate(tries)]
    folder = str(tmp_path / "r")
    spark.createDataFrame(rows + rows, declared_schema("statement_log")).write.parquet(folder + "/statement_log.parquet")
    found = error_repairs(spark, folder)
    assert sorted(map(tuple, found.collect())) == [(0, 1, "42601", 3, 2, 1.0), (1, 1, "42601", 3, 1, 1.0)]
    assert not re.search(r"Keys \[\d+\]: \[[^\n]*statement#", plan_text(found))
