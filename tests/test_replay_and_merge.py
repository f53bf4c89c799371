"""Saved scripts as jobs, scripts tried before a push, and account merges that take effect at once or not at all."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from classlake.plans import grading, maintenance, scripts
from classlake.sources import store
from classlake.sources.tables import load
from tests.conftest import data_dir


def replay_folder(spark, tmp_path, bodies: dict[int, str]) -> str:
    """A data folder whose scripts have the given bodies; the other tables are sample data."""
    small = data_dir("sf0.001")
    for name in ("cohorts", "tasks", "learners", "db_sessions", "statement_log", "grades", "grade_changes", "roster_lines"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    one = load(spark, small, "scripts").limit(1).drop("script_id", "body")
    rows = spark.createDataFrame(list(bodies.items()), "script_id long, body string")
    rows.crossJoin(one).select(*load(spark, small, "scripts").columns).write.parquet(f"{tmp_path}/scripts.parquet")
    return str(tmp_path)


def test_replay_returns_the_last_query_that_works(spark, tmp_path):
    """Made-up scripts."""
    where = replay_folder(spark, tmp_path, {
        9: "select 1 + 1", 7: "-- smoke test\nSELECT 1+1; -- done\nselect * from no_such_table",
        1: "create table t (a int); values (5); /* not this */ update t set a = 1",
        2: "select 7 as a, null as a, 'x;y' as `b.c`; insert into t values (1);\n-- note\nWith q as (select 1/0) select * from q",
        3: "select count(*) > 0, 'insert into' from tasks; select reflect('java.lang.Math', 'random'); select * from parquet.`/tmp`",
        4: "select n from (values (1), (2)) as t (n)"})

    def run(script_id=None):
        rows = scripts.saved_script_replay(spark, where, script_id)
        assert rows.dtypes == [("script_id", "bigint"), ("ordinal", "int"), ("row_values", "array<string>")]
        return sorted(tuple(r) for r in rows.collect())

    assert run() == [(7, 1, ["2"])]
    assert run(1) == run(404) == []
    assert run(2) == [(2, 1, ["7", None, "x;y"])]
    assert run(3) == [(3, 1, ["true", "insert into"])]
    assert run(4) == [(4, 1, ["1"]), (4, 1, ["2"])]


def plain_key(statement: str) -> str:
    text = re.sub(r"('[^']*'?)|--[^\n]*", lambda m: m[1] or "", statement)
    return re.sub(r"[ \t\r\n]", "", text).lower().rstrip(";")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scripts_tried_equals_plain_count(spark, folder):
    where = data_dir(folder)
    first: dict[tuple, object] = {}
    for r in load(spark, where, "statement_log").filter("coalesce(sqlstate, '00000') = '00000'").collect():
        key = r.learner_id, plain_key(r.statement)
        first[key] = min(first.get(key, r.started_at), r.started_at)
    pieces: dict[int, set] = {}
    for r in scripts.script_statements_split(spark, where).collect():
        pieces.setdefault(r.script_id, set()).add(plain_key(r.statement))
    want = set()
    for r in load(spark, where, "scripts").collect():
        keys = pieces.get(r.script_id, set())
        tried = sum(first.get((r.learner_id, key), r.pushed_at.max) <= r.pushed_at for key in keys)
        want.add((r.script_id, r.learner_id, r.pushed_at, len(keys), tried))
    got = [tuple(r) for r in scripts.scripts_tried_before_push(spark, where).collect()]
    assert sorted(got) == sorted(want) and sum(r[4] for r in got) > 0


def test_merged_accounts_are_gone_everywhere(spark, tmp_path):
    """Sample tables whose learners are given shared logins."""
    for name in maintenance.LEARNER_TABLES:
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir('sf0.001')}/{name}.parquet")
    load(spark, data_dir("sf0.001"), "learners").withColumn("login", F.expr("concat(if(learner_id % 2 = 0, ' Lab', 'lab'), learner_id % 3)")) \
        .write.parquet(f"{tmp_path}/learners.parquet")
    where = str(tmp_path)
    got = maintenance.merge_learner_accounts(spark, where)
    kept = {r.learner_id: r.kept_id for r in got.collect()}
    gone = {a for a, b in kept.items() if a != b}
    assert len(kept) - len(gone) == 3 and sum(r.moved_rows for r in got.collect()) > 0
    for name in ["learners", *maintenance.LEARNER_TABLES]:
        old, new = load(spark, where, name), store.read_latest(spark, name)
        column = "mentor_id" if name == "learners" else "learner_id"
        if name == "learners":
            old = old.filter(~F.col("learner_id").isin(gone))
        want = sorted(str(tuple((r.asDict() | {column: kept.get(r[column], r[column])}).items())) for r in old.collect())
        assert sorted(str(tuple(r.asDict().items())) for r in new.collect()) == want


def test_tables_written_together_change_together(spark):
    """A failure in the second table leaves the first at its old version."""
    old = spark.range(3)
    store.write_version(spark, old, "pair_a")
    store.write_together(spark, {"pair_a": spark.range(4), "pair_b": spark.range(5)})
    broken = spark.range(1).select(F.raise_error(F.lit("lost")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.write_together(spark, {"pair_a": spark.range(9), "pair_b": broken})
    assert store.read_latest(spark, "pair_a").count() == 4 and store.read_latest(spark, "pair_b").count() == 5
    store.write_version(spark, spark.range(6), "pair_a")
    assert store.read_latest(spark, "pair_a").count() == 6 and len(store.list_versions(spark, "pair_a")) == 3


def test_tasks_without_points_and_close_times(spark, tmp_path):
    """A task worth nothing gives no share, and rows that differ by a microsecond aren't repeats."""
    small = data_dir("sf0.001")
    for name in (*maintenance.LEARNER_TABLES, "learners", "roster_lines"):
        if name != "grades":
            (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    load(spark, small, "tasks").withColumn("max_score", F.lit(0).cast("decimal(5,2)")).write.parquet(f"{tmp_path}/tasks.parquet")
    grades, cohorts = load(spark, small, "grades"), load(spark, small, "cohorts")
    one = grades.filter("graded_at IS NOT NULL").limit(1)
    one.union(one.withColumn("graded_at", F.expr("graded_at + INTERVAL '0.000001' SECOND"))).union(one).write.parquet(f"{tmp_path}/grades.parquet")
    cohorts.write.parquet(f"{tmp_path}/cohorts.parquet")
    assert {r.weighted_pct for r in grading.grade_board(spark, str(tmp_path)).collect()} == {None}
    assert grading.score_activity_regression(spark, str(tmp_path)).collect() == []
    report = {r.table_name: r.repeated_rows for r in maintenance.course_tables_bootstrap(spark, str(tmp_path)).collect()}
    assert report["grades"] == 1
