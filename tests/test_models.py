"""Models score every row and beat the majority-class guess on held-out rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from classlake.plans import models
from classlake.sources.tables import declared_schema
from tests.conftest import data_dir
from tests.test_plans import plan_text


def held_out(df):
    r = df.filter(F.col("split") == "test").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("rate"), F.count(F.lit(1)).alias("n")).first()
    return r["acc"], max(r["rate"], 1 - r["rate"]), r["n"]


def test_statement_failure_model(spark, sf001):
    out = models.statement_failure_model(spark, sf001)
    n = pd.read_parquet(f"{data_dir('sf0.01')}/statement_log.parquet")["log_seq"].nunique()
    assert out.count() == n
    acc, majority, test_rows = held_out(out)
    assert test_rows > 0.15 * n
    assert acc > majority


def test_features_are_worked_out_once(spark, small):
    plan = plan_text(models.statement_failure_model(spark, small))
    assert "model_features" in plan and "statement_log.parquet" not in plan and "Exchange" not in plan


def test_dropout_model_scores_everyone(spark, sf001):
    out = models.dropout_model(spark, sf001)
    assert out.count() == len(pd.read_parquet(f"{data_dir('sf0.01')}/learners.parquet"))
    assert out.filter(F.col("probability").isNull()).count() == 0


def store(spark, folder, name, rows):
    schema = declared_schema(name)
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).coalesce(1) \
        .write.parquet(f"{folder}/{name}.parquet")


def test_dropout_model_learns_from_the_first_weeks_only(spark, tmp_path):
    # Made-up course: learners whose early statements mostly fail leave on day 60.  In the second
    # folder those who stay also run many statements later on, which must not change any feature.
    start = dt.datetime(2026, 9, 1)
    learners = [{"learner_id": i, "enrolled_at": start, "left_at": start + dt.timedelta(days=60) if i % 3 == 0 else None,
                 "perm_mask": 1} for i in range(1, 301)]
    learners.append({"learner_id": 301, "enrolled_at": start, "left_at": start + dt.timedelta(days=2), "perm_mask": 1})
    log = [{"log_seq": 100 * i + k, "learner_id": i, "started_at": start + dt.timedelta(days=k, minutes=i),
            "sqlstate": "42601" if (k % 5 > 0) == (i % 3 == 0) else None} for i in range(1, 301) for k in range(10)]
    later = [{"log_seq": 100 * i + k, "learner_id": i, "started_at": start + dt.timedelta(days=k)}
             for i in range(1, 301) if i % 3 for k in range(20, 90)]
    folders = [str(tmp_path / "early"), str(tmp_path / "all")]
    for folder, rows in zip(folders, (log, log + later)):
        store(spark, folder, "learners", learners)
        store(spark, folder, "statement_log", rows)
        store(spark, folder, "scripts", [])
        store(spark, folder, "grades", [])
    early, full = (models.learner_features(spark, f) for f in folders)
    assert early.exceptAll(full).count() == 0
    out = models.dropout_model(spark, folders[1])
    acc, majority, tested = held_out(out)
    assert tested > 40 and majority < 0.8 and acc > 0.95
    assert [r["learner_id"] for r in out.filter("split = 'left early'").collect()] == [301]
