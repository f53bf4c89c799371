"""Streaming jobs: stops and restarts lose nothing, repeat nothing, and end at the batch answer."""

from __future__ import annotations

import os
import random
import tempfile
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from classlake.plans import grading
from classlake.session import stream_state_dir
from classlake.streaming import log_streams
from tests.conftest import data_dir


def split_into(folder: str, table: str, pieces: int, shuffle: bool = False) -> list[str]:
    """Write a table as several Parquet files (in stored order unless shuffled); return their paths."""
    t = pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet")
    idx = list(range(t.num_rows))
    if shuffle:
        random.Random(7).shuffle(idx)
    step = -(-t.num_rows // pieces)
    paths = []
    for k in range(pieces):
        part = t.take(idx[k * step:(k + 1) * step])
        path = os.path.join(folder, f"{table}-{k:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def staged(tmp_root, table, pieces, shuffle=False):
    """Files of a table written to a staging folder, to be moved into the input folder in turns."""
    stage = tempfile.mkdtemp(dir=tmp_root)
    inbox = tempfile.mkdtemp(dir=tmp_root)
    return split_into(stage, table, pieces, shuffle), inbox


def test_statement_log_stream_restart(spark, tmp_path):
    files, inbox = staged(str(tmp_path), "statement_log", 6)
    for batch in (files[:2], files[2:3], files[3:]):
        for f in batch:
            os.rename(f, os.path.join(inbox, os.path.basename(f)))
        out = log_streams.statement_log_stream_restart(spark, inbox)
    rows = out.collect()
    src = pd.read_parquet(f"{data_dir('sf0.01')}/statement_log.parquet")
    assert len(rows) == src["log_seq"].nunique()
    assert len({r["log_seq"] for r in rows}) == len(rows)
    assert out.columns == list(src.columns)


def forget_last_commit(spark, table: str) -> None:
    """Make the newest batch of each stream into ``table`` run again, as after a crash before its commit."""
    for progress in Path(stream_state_dir(spark, "x").removeprefix("file:")).parent.glob(f"{table}-*/commits"):
        last = max(int(f.name) for f in progress.iterdir() if f.name.isdigit())
        (progress / str(last)).unlink()
        (progress / f".{last}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def disordered(tmp_path_factory):
    """Made-up log: pieces arrive last first, with one statement logged six days after it started."""
    files, inbox = staged(str(tmp_path_factory.mktemp("log")), "statement_log", 4)
    late = pq.read_table(files[-1]).to_pandas()
    row = late.index[late["log_seq"] == late["log_seq"].max()]
    late.loc[row, "started_at"] = late.loc[row, "logged_at"] - pd.Timedelta(days=6)
    pq.write_table(pa.Table.from_pandas(late, pq.read_schema(files[-1]), preserve_index=False), files[-1])
    log = pd.concat([pd.read_parquet(f) for f in files]).drop_duplicates("log_seq")
    return files[::-1], inbox, log


def test_streams_keep_late_rows_in_any_order_and_repeat_no_batch(spark, disordered):
    files, inbox, log = disordered
    for f in files:
        os.rename(f, os.path.join(inbox, os.path.basename(f)))
        out = log_streams.statement_log_stream_restart(spark, inbox)
    forget_last_commit(spark, "new_statements")
    out = log_streams.statement_log_stream_restart(spark, inbox)
    assert sorted(r[0] for r in out.select("log_seq").collect()) == sorted(log["log_seq"])
    for again in (False, True):
        if again:
            forget_last_commit(spark, "activity_slots")
            forget_last_commit(spark, "failure_counts")
        got = {(r["learner_id"], pd.Timestamp(r["window_start"])): (pd.Timestamp(r["window_end"]), r["statements"], r["failed"])
               for r in log_streams.activity_sessions_stream(spark, inbox).collect()}
        assert got == sessions(log)
        on_time = log[log["logged_at"] - log["started_at"] <= pd.Timedelta(hours=2)]
        windows = log_streams.failure_rate_stream(spark, inbox)
        assert sum(r["statements"] for r in windows.collect()) == len(on_time)


def test_grade_changes_stream_merge_out_of_order(spark, tmp_path):
    files, inbox = staged(str(tmp_path), "grade_changes", 5, shuffle=True)
    grades = pq.read_table(f"{data_dir('sf0.01')}/grades.parquet")
    pq.write_table(grades, os.path.join(inbox, "grades.parquet"))
    for batch in (files[:1], files[1:4], files[4:]):
        for f in batch:
            os.rename(f, os.path.join(inbox, os.path.basename(f)))
        out = log_streams.grade_changes_stream_merge(spark, inbox, files_per_batch=1)
    want = grading.merged_grades(spark, data_dir("sf0.01"))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def sessions(log: pd.DataFrame, gap=pd.Timedelta(minutes=30)):
    out = {}
    for lid, g in log.sort_values(["learner_id", "started_at", "log_seq"]).groupby("learner_id"):
        start = prev = None
        n = f = 0
        for t, st in zip(g["started_at"], g["sqlstate"]):
            if start is not None and t - prev > gap:
                out[(lid, start)] = (prev + gap, n, f)
                start, n, f = None, 0, 0
            if start is None:
                start = t
            prev = t
            n += 1
            f += int(st is not None and st != "00000")
        out[(lid, start)] = (prev + gap, n, f)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_sessions_stream(spark, folder):
    log = pd.read_parquet(f"{data_dir(folder)}/statement_log.parquet").drop_duplicates("log_seq")
    want = sessions(log)
    got = {(r["learner_id"], pd.Timestamp(r["window_start"])): (pd.Timestamp(r["window_end"]), r["statements"], r["failed"])
           for r in log_streams.activity_sessions_stream(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failure_rate_stream(spark, folder):
    log = pd.read_parquet(f"{data_dir(folder)}/statement_log.parquet").drop_duplicates("log_seq")
    log = log[log["logged_at"] - log["started_at"] <= pd.Timedelta(hours=2)]
    log = log.assign(w=log["started_at"].dt.floor("10min"),
                     f=log["sqlstate"].notna() & (log["sqlstate"] != "00000"))
    want = {w: (len(g), int(g["f"].sum())) for w, g in log.groupby("w")}
    got = {pd.Timestamp(r["window_start"]): (r["statements"], r["failed"])
           for r in log_streams.failure_rate_stream(spark, data_dir(folder)).collect()}
    assert got == want


def test_activity_sessions_stream_restart_merges_late_rows(spark, tmp_path):
    # The log arrives in stored order; statements logged hours late land in
    # later files and must merge into sessions reported by earlier runs.
    files, inbox = staged(str(tmp_path), "statement_log", 4)
    for batch in (files[:1], files[1:3], files[3:]):
        for f in batch:
            os.rename(f, os.path.join(inbox, os.path.basename(f)))
        out = log_streams.activity_sessions_stream(spark, inbox)
    log = pd.read_parquet(f"{data_dir('sf0.01')}/statement_log.parquet").drop_duplicates("log_seq")
    got = {(r["learner_id"], pd.Timestamp(r["window_start"])): (pd.Timestamp(r["window_end"]), r["statements"], r["failed"])
           for r in out.collect()}
    assert got == sessions(log)


def test_grade_stream_delete_empties_bucket(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal
    # Made-up grades and changes: one learner's only grade is deleted, so its
    # bucket ends with no live rows; another key is upserted twice out of order.
    folder = str(tmp_path / "tiny")
    t0 = dt.datetime(2026, 10, 1, 12, 0)
    grades = spark.createDataFrame(
        [(1, 501, 101, Decimal("7.50"), "graded", t0, "auto"), (2, 502, 101, None, "pending", None, None)],
        "grade_id bigint, learner_id bigint, task_id int, score decimal(5,2), status string, "
        "graded_at timestamp_ntz, grader string")
    changes = spark.createDataFrame(
        [(10, 501, 101, "delete", None, t0 + dt.timedelta(hours=1), "manual"),
         (12, 502, 101, "upsert", Decimal("9.00"), t0 + dt.timedelta(hours=3), "appeal"),
         (11, 502, 101, " UPSERT", Decimal("8.00"), t0 + dt.timedelta(hours=2), "autograder"),
         (12, 502, 101, "upsert", Decimal("9.00"), t0 + dt.timedelta(hours=3), "appeal")],
        "change_id bigint, learner_id bigint, task_id int, op string, score decimal(5,2), "
        "changed_at timestamp_ntz, source string")
    grades.coalesce(1).write.parquet(folder + "/grades.parquet")
    changes.coalesce(1).write.parquet(folder + "/grade_changes.parquet")
    out = log_streams.grade_changes_stream_merge(spark, folder)
    want = grading.merged_grades(spark, folder)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert [(r["grade_id"], r["score"], r["grader"]) for r in out.collect()] == [(2, Decimal("9.00"), "appeal")]
