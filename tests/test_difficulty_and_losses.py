"""Task difficulty and changes that a restart would lose, each beside a plain version of its rule."""

from __future__ import annotations

import numpy as np
import pytest

from classlake.plans import difficulty, grading, scripts, sessions
from classlake.sources.tables import load, statements
from tests.conftest import data_dir
from tests.test_replay_and_merge import plain_key, replay_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_difficulty_solves_the_whole_system(spark, folder):
    """One table with a column for the level, each learner and each task, solved at once."""
    where = data_dir(folder)
    most = {t.task_id: float(t.max_score) for t in load(spark, where, "tasks").collect() if t.max_score}
    rows = [(g.learner_id, g.task_id, float(g.score) / most[g.task_id])
            for g in grading.counted_grades(spark, where).collect() if g.task_id in most]
    learners, tasks = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    size = 1 + len(learners) + len(tasks)
    x, y = np.zeros((len(rows) + size - 1, size)), np.zeros(len(rows) + size - 1)
    for i, (learner, task, share) in enumerate(rows):
        x[i, [0, 1 + learners.index(learner), 1 + len(learners) + tasks.index(task)]], y[i] = 1, share
    x[len(rows):, 1:] = np.eye(size - 1)
    fitted = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.task_id: r for r in difficulty.task_difficulty(spark, where).collect()}
    assert sorted(got) == tasks
    for i, task in enumerate(tasks):
        own = [share for _, other, share in rows if other == task]
        assert got[task].grades == len(own) and got[task].mean_share == pytest.approx(np.mean(own), abs=1e-12)
        assert got[task].expected_share == pytest.approx(fitted[0] + fitted[1 + len(learners) + i], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unsaved_changes_equal_a_walk_through_the_log(spark, folder):
    where = data_dir(folder)
    owner = {r.script_id: r.learner_id for r in load(spark, where, "scripts").select("script_id", "learner_id").collect()}
    saved = {(owner[r.script_id], plain_key(r.statement)) for r in scripts.script_statements_split(spark, where).collect()}
    log = sorted(statements(spark, where).collect(), key=lambda r: (r.started_at, r.log_seq))
    lasting, held = [], {}

    def changes(r) -> bool:
        return r.command not in (None, "SELECT", "BEGIN", "COMMIT", "ROLLBACK") and r.sqlstate in (None, "00000")

    for r in log:
        inside = held.get(r.session_id)
        good = r.sqlstate in (None, "00000")
        if r.session_id is not None and inside is not None:
            if r.command in ("COMMIT", "ROLLBACK"):
                if r.command == "COMMIT" and good and None not in inside:
                    lasting += [s for s in inside if changes(s)]
                held[r.session_id] = None
            else:
                inside.append(r if good else None)
        elif r.session_id is not None and r.command == "BEGIN" and good:
            held[r.session_id] = []
        elif changes(r):
            lasting.append(r)
    want, numbers = set(), {}
    for r in sorted(lasting, key=lambda r: (r.started_at, r.log_seq)):
        if (r.learner_id, plain_key(r.statement)) not in saved:
            numbers[r.learner_id] = numbers.get(r.learner_id, 0) + 1
            want.add((r.log_seq, r.learner_id, numbers[r.learner_id], r.started_at, r.statement))
    got = [tuple(r) for r in scripts.unsaved_changes(spark, where).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_a_saved_change_is_not_lost(spark, tmp_path):
    """Made-up scripts: one learner saved everything they ever ran."""
    small = data_dir("sf0.001")
    first = load(spark, small, "scripts").first()
    ran = statements(spark, small).filter(f"learner_id = {first.learner_id}").collect()
    where = replay_folder(spark, tmp_path, {1: ";\n".join(r.statement.rstrip("; \n") for r in ran)})
    assert scripts.unsaved_changes(spark, where).filter(f"learner_id = {first.learner_id}").count() == 0
