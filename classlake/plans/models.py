"""Predictive models over course activity, trained with Spark MLlib.

Features are built with DataFrame aggregations and joins; training and
scoring run as distributed MLlib jobs.  Each job returns a score for every
input row, together with the split it belonged to (``train`` or ``test``), so
accuracy on held-out rows can be measured; no row is left out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.functions.course import count_if, failed, micros
from classlake.operators.running import trailing_time_counts
from classlake.session import scratch_path
from classlake.sources.tables import load, scripts, statements

SPLIT_SEED = 20261010
TEST_SHARE = 0.25
# Days after enrolling from which the dropout model knows a learner's activity.
WATCH_DAYS = 14


def _split(df: DataFrame, key: str) -> DataFrame:
    """Assign each row to train or test by a seeded hash of its key (stable across reruns)."""
    u = (F.xxhash64(F.col(key), F.lit(SPLIT_SEED)) % 1000 + 1000) % 1000 / F.lit(1000.0)
    return df.withColumn("split", F.when(u < TEST_SHARE, F.lit("test")).otherwise(F.lit("train")))


def _fit_and_score(pipe: Pipeline, feats: DataFrame, key: str) -> DataFrame:
    """Fit ``pipe`` on the training rows of ``feats`` and score all rows.

    Fitting reads the features several times and scoring once more, so they
    are worked out once and stored, as columns since few steps need all.
    """
    spark = feats.sparkSession
    path = scratch_path(spark, "model_features")
    feats.write.parquet(path)
    feats = spark.read.schema(feats.schema).parquet(path)
    out = pipe.fit(feats.filter(F.col("split") == "train")).transform(feats)
    return out.select(key, "label", "split",
                      vector_to_array("probability")[1].alias("probability"),
                      F.col("prediction").cast("int").alias("prediction"))


def learner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per learner: activity, failures, scripts and grades of the first weeks, with label = has left.

    Every learner is watched for the same ``WATCH_DAYS`` after enrolling, so
    that nothing tells how long they stayed.  ``watched`` is false for those
    who had left by then.
    """
    l = load(spark, data_dir, "learners").select("learner_id", "enrolled_at", "left_at", "perm_mask")
    until = F.col("enrolled_at") + F.expr(f"INTERVAL {WATCH_DAYS} DAYS")

    def early(rows: DataFrame, time: str) -> DataFrame:
        return rows.join(l.select("learner_id", "enrolled_at"), "learner_id") \
            .filter((F.col(time) >= F.col("enrolled_at")) & (F.col(time) < until))

    act = early(statements(spark, data_dir, ["learner_id", "started_at", "sqlstate"]), "started_at").groupBy("learner_id").agg(
        F.count(F.lit(1)).alias("statements"), count_if(failed()).alias("failures"),
        F.count_distinct(F.to_date("started_at")).alias("active_days"),
        F.min("started_at").alias("first_at"))
    sc = early(scripts(spark, data_dir), "pushed_at").groupBy("learner_id").agg(F.count(F.lit(1)).alias("pushes"))
    g = early(load(spark, data_dir, "grades"), "graded_at").groupBy("learner_id").agg(
        F.count("score").alias("graded"), F.avg(F.col("score").cast("double")).alias("mean_score"))
    j = l.join(act, "learner_id", "left").join(sc, "learner_id", "left").join(g, "learner_id", "left")
    return j.select(
        "learner_id",
        F.col("left_at").isNotNull().cast("double").alias("label"),
        F.coalesce(F.col("left_at") >= until, F.lit(True)).alias("watched"),
        F.coalesce("statements", F.lit(0)).cast("double").alias("statements"),
        F.coalesce("failures", F.lit(0)).cast("double").alias("failures"),
        F.coalesce(F.col("failures") / F.col("statements"), F.lit(0.0)).alias("fail_share"),
        F.coalesce("active_days", F.lit(0)).cast("double").alias("active_days"),
        F.coalesce("pushes", F.lit(0)).cast("double").alias("pushes"),
        F.coalesce("graded", F.lit(0)).cast("double").alias("graded"),
        F.coalesce("mean_score", F.lit(0.0)).alias("mean_score"),
        F.coalesce((micros("first_at") - micros("enrolled_at")) / F.lit(86_400e6), F.lit(float(WATCH_DAYS))).alias("start_delay_days"),
        F.coalesce("perm_mask", F.lit(0)).cast("double").alias("perm_mask"))


DROPOUT_FEATURES = ["statements", "failures", "fail_share", "active_days", "pushes", "graded",
                    "mean_score", "start_delay_days", "perm_mask"]


def dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which learners leave the course (left_at set) from activity, failures and grades of their first weeks.

    Learners who left within those weeks are scored too, but their split is
    ``left early``: they neither train nor test the model.
    """
    feats = _split(learner_features(spark, data_dir), "learner_id") \
        .withColumn("split", F.when(F.col("watched"), F.col("split")).otherwise("left early"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=DROPOUT_FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, standardization=True)])
    return _fit_and_score(pipe, feats, "learner_id")


def statement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per statement: text, command, client app and the learner's failures in the hour before."""
    s = statements(spark, data_dir, ["learner_id", "session_id", "started_at", "command", "statement", "in_txn", "sqlstate"]).select("log_seq", "learner_id", "session_id", "started_at", "command",
                                           "statement", "in_txn", failed().alias("f"))
    hist = trailing_time_counts(s.select("log_seq", "learner_id", "started_at", "f"), ["learner_id"], "started_at",
                                3_600_000_000, {"fails_1h": F.count(F.when(F.col("f"), 1)),
                                                "stmts_1h": F.count(F.lit(1))})
    hist = hist.select("log_seq", (F.col("fails_1h") - F.col("f").cast("long")).cast("double").alias("prior_fails_1h"),
                       (F.col("stmts_1h") - 1).cast("double").alias("prior_stmts_1h"))
    sessions = load(spark, data_dir, "db_sessions").select("session_id", F.col("client.app").alias("app"))
    j = s.join(hist, "log_seq").join(sessions, "session_id", "left")
    return j.select("log_seq", F.col("f").cast("double").alias("label"),
                    F.coalesce("command", F.lit("(none)")).alias("command"),
                    F.coalesce("app", F.lit("(none)")).alias("app"),
                    F.lower("statement").alias("text"),
                    F.log1p(F.length("statement").cast("double")).alias("log_len"),
                    F.coalesce(F.col("in_txn").cast("double"), F.lit(0.5)).alias("in_txn"),
                    "prior_fails_1h", "prior_stmts_1h")


def statement_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a statement fails from its text, command, client and recent history."""
    feats = _split(statement_features(spark, data_dir), "log_seq")
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["command", "app"], outputCols=["command_i", "app_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["command_i", "app_i"], outputCols=["command_v", "app_v"], handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
        VectorAssembler(inputCols=["command_v", "app_v", "tf", "log_len", "in_txn", "prior_fails_1h",
                                   "prior_stmts_1h"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001)])
    return _fit_and_score(pipe, feats, "log_seq")
