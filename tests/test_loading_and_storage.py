"""Roster parsing, approximate and sampled results, storage round trips and named views."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
import re
import subprocess
import sys
import textwrap

import pandas as pd
import pytest
from pyspark.sql import functions as F

from classlake.plans import activity, grading, maintenance, scripts
from classlake.sources.roster import parse_roster
from classlake.sources.tables import SchemaMismatch, load
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def table(folder, name):
    return pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")


def parse_date(text):
    for shape, fmt in [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}\.\d{2}\.\d{4}", "%d.%m.%Y")]:
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def roster_rows(lines):
    accepted = []
    for up, no, line in lines:
        if no == 1:
            continue
        fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True), [])
        if len(fields) != 5:
            continue
        login, name, email, cohort, day = (f.strip() for f in fields)
        if not login:
            continue
        if cohort and not re.fullmatch(r"[+-]?[0-9]+", cohort):
            continue
        d = parse_date(day)
        if d is None:
            continue
        accepted.append((up, no, login, name, email or None, int(cohort) if cohort else None, d))
    return accepted


@pytest.mark.parametrize("folder", FOLDERS)
def test_roster_csv_load(spark, folder):
    r = table(folder, "roster_lines")
    want = sorted(roster_rows(zip(r["upload_id"], r["line_no"], r["line"])))
    got = sorted(tuple(x) for x in maintenance.roster_csv_load(spark, data_dir(folder)).collect())
    assert got == want


def test_roster_rejects_with_reason(spark):
    # Made-up roster lines: header with a byte-order mark, quoted comma, bad rows.
    lines = [(1, 1, "﻿login,full_name,email,cohort_id,enrolled_on"),
             (1, 2, 'ab_c,"Lee, Ann",ab@x.org,12,2026-09-01'),
             (1, 3, ""), (1, 4, "only,three,fields"), (1, 5, "x,Y,,n/a,2026-09-01"),
             (1, 6, "y,Z,,,31.02.2026"), (1, 7, ' z ,"Q ""R""",, 7 ,01.10.2026  ')]
    acc, rej = parse_roster(spark.createDataFrame(lines, "upload_id long, line_no int, line string"))
    assert [tuple(r) for r in acc.orderBy("line_no").collect()] == [
        (1, 2, "ab_c", "Lee, Ann", "ab@x.org", 12, dt.date(2026, 9, 1)),
        (1, 7, "z", 'Q "R"', None, 7, dt.date(2026, 10, 1))]
    assert {r["line_no"]: r["reason"] for r in rej.collect()} == {
        3: "empty line", 4: "expected 5 fields", 5: "cohort_id is not an integer",
        6: "enrolled_on is not a valid date"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_roster_logins_and_enrolment(spark, folder):
    r = table(folder, "roster_lines")
    acc = roster_rows(zip(r["upload_id"], r["line_no"], r["line"]))
    learners = table(folder, "learners")
    known = {x.strip().lower() for x in learners["login"]}
    counts = {}
    for row in acc:
        k = row[2].strip().lower()
        if k not in known:
            counts[k] = counts.get(k, 0) + 1
    got = {x["login"]: x["appearances"] for x in maintenance.roster_logins_not_enrolled(spark, data_dir(folder)).collect()}
    assert got == counts
    nxt = maintenance.enrolled_learners(spark, data_dir(folder))
    top = int(learners["learner_id"].max())
    new = nxt.filter(F.col("learner_id") > top).orderBy("learner_id").collect()
    firsts = {}
    for row in sorted(acc):
        k = row[2].strip().lower()
        if k not in known and k not in firsts:
            firsts[k] = row
    assert [(x["login"], x["perm_mask"]) for x in new] == [(v[2], 1) for v in sorted(firsts.values())]
    assert [x["learner_id"] for x in new] == list(range(top + 1, top + 1 + len(new)))
    assert nxt.count() == len(learners) + len(new)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_learners(spark, folder):
    log = table(folder, "statement_log")
    exact = log.groupby(log["started_at"].dt.date)["learner_id"].nunique().to_dict()
    got = {r["day"]: r["approx_learners"] for r in activity.approx_daily_learners(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] >= 1 and abs(got[day] - n) <= 0.08 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_duration_quantiles(spark, folder):
    log = table(folder, "statement_log").drop_duplicates("log_seq")
    got = {r["command"]: r for r in activity.approx_duration_quantiles(spark, data_dir(folder)).collect()}
    for cmd, g in log.groupby("command", dropna=False):
        vals = sorted(g["duration_ms"].dropna())
        row = got[None if pd.isna(cmd) else cmd]
        for p, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            if not vals:
                assert row[name] is None
                continue
            n = len(vals)
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_sample(spark, folder):
    n_all = len(table(folder, "statement_log"))
    a = activity.statement_sample(spark, data_dir(folder))
    rows = a.collect()
    assert abs(len(rows) - 0.01 * n_all) <= 4 * math.sqrt(0.0099 * n_all)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, activity.statement_sample(spark, data_dir(folder)).collect()))
    full = load(spark, data_dir(folder), "statement_log")
    assert a.exceptAll(full).count() == 0


def test_grade_board_csv_export_round_trip(spark, sf001):
    board = grading.grade_board_with_names(spark, sf001)
    back = grading.grade_board_csv_export(spark, sf001)
    assert back.schema.simpleString() == board.schema.simpleString()
    assert back.exceptAll(board).count() == 0 and board.exceptAll(back).count() == 0


def test_schema_check_fails_on_mismatch(spark, tmp_path):
    # A made-up table stored with a wrong column type.
    spark.createDataFrame([(1, "x")], "cohort_id string, name string").write.parquet(str(tmp_path / "cohorts.parquet"))
    with pytest.raises(SchemaMismatch):
        load(spark, str(tmp_path), "cohorts")
    with pytest.raises(Exception):
        load(spark, str(tmp_path), "tasks")


def test_late_submission_view_is_evaluated_on_use(spark, sf001):
    view = scripts.late_submission_view(spark, sf001)
    before = view.count()
    assert before > 0
    # Moving every deadline far ahead must empty the view without redefining it.
    load(spark, sf001, "tasks").withColumn("due_at", F.lit(dt.datetime(2099, 1, 1))).createOrReplaceTempView("tasks")
    assert spark.table("late_submissions").count() == 0
    load(spark, sf001, "tasks").createOrReplaceTempView("tasks")
    assert spark.table("late_submissions").count() == before


def test_sqlstate_category_function_is_callable_from_sql(spark, sf001):
    activity.sqlstate_category_function(spark, sf001)
    got = spark.sql("SELECT sqlstate_category(c) FROM VALUES (NULL), ('00000'), ('42601'), ('42P01'), "
                    "('23505'), ('22012'), ('57014') t(c)").collect()
    assert [r[0] for r in got] == ["ok", "ok", "syntax", "missing object", "constraint", "data", "other"]


def test_bootstrap_registers_tables(spark, sf001):
    report = maintenance.course_tables_bootstrap(spark, sf001).collect()
    assert len(report) == 9
    assert spark.table("grades").count() == len(table("sf0.01", "grades"))


def test_grade_board_persist_survives_restart(spark, sf001):
    first = grading.grade_board_persist(spark, sf001)
    again = grading.grade_board_persist(spark, sf001)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    expected = sorted(tuple(r) for r in first.collect())
    store = spark.conf.get("spark.classlake.store.dir")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.warehouse.dir", {store + '/wh2'!r}).getOrCreate())
        spark.conf.set("spark.classlake.store.dir", {store!r})
        from classlake.sources.store import open_named_table
        rows = sorted(tuple(r) for r in open_named_table(spark, "grade_board").collect())
        print(repr(rows))
    """)
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    from decimal import Decimal  # used by eval of the printed rows
    rows = eval(out.stdout.strip().splitlines()[-1], {"Decimal": Decimal})
    assert rows == expected


def test_refresh_replaces_contents(spark, sf001):
    a = maintenance.refresh_cohort_activity(spark, sf001)
    b = maintenance.refresh_cohort_activity(spark, sf001)
    assert b.count() == a.count() == spark.table("cohort_activity").count()


def test_statement_log_ingest_rerun_replaces_partitions(spark, sf001):
    a = maintenance.statement_log_ingest(spark, sf001).count()
    b = maintenance.statement_log_ingest(spark, sf001).count()
    assert a == b


def test_named_table_never_replaces_a_foreign_table(spark):
    from classlake.sources.store import save_named_table
    # A made-up managed table owned by someone else under the name we would use.
    spark.sql("CREATE TABLE foreign_board (x INT) USING parquet")
    spark.sql("INSERT INTO foreign_board VALUES (1)")
    with pytest.raises(ValueError):
        save_named_table(spark, spark.range(3), "foreign_board")
    assert spark.table("foreign_board").count() == 1


def test_ingest_returns_only_its_own_input(spark, sf001, small):
    maintenance.statement_log_ingest(spark, sf001)
    got = maintenance.statement_log_ingest(spark, small)
    want = spark.read.parquet(f"{small}/statement_log.parquet").select("log_seq", "session_id").distinct()
    known = spark.read.parquet(f"{small}/db_sessions.parquet").select("session_id")
    kept = want.filter("session_id is null").union(want.join(known, "session_id", "left_semi").select("log_seq", "session_id"))
    assert sorted(r.log_seq for r in got.select("log_seq").collect()) == sorted(r.log_seq for r in kept.collect())


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def drawn():
        return sorted(r.log_seq for r in activity.statement_sample(spark, sf001).select("log_seq").collect())
    before, size = drawn(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert before and drawn() == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
