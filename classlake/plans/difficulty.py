"""How hard tasks are, allowing for who took them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlake.plans.grading import counted_grades
from classlake.session import cut_lineage
from classlake.sources.tables import load

#: The search ends when what is left of the error is this small beside the error at the start.
EXACT = 1e-13


def task_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of its points that an average learner can expect on each task.

    A share is modelled as a sum of a common level, the learner's strength and
    the task's easiness.  Squared errors plus squared strengths and easinesses
    are made as small as possible, so that tasks and learners with few grades
    stay near the average.

    For given tasks, the best strength of a learner is their summed error
    divided by one more than their grades; the best common level is the mean
    over tasks.  What remains is a linear system with one unknown per task,
    solved by conjugate gradients.  Each step reads the grades once and sums
    them by learner, then by task; only a few totals reach the driver.
    """
    points = load(spark, data_dir, "tasks").filter("max_score <> 0").select("task_id", "max_score")
    share = F.col("score").cast("double") / F.col("max_score").cast("double")
    graded = cut_lineage(counted_grades(spark, data_dir).join(points, "task_id").select("learner_id", "task_id", share.alias("share")))

    def beyond_strength(value: Column) -> Column:
        # A learner has at most one row per task.
        learner = Window.partitionBy("learner_id")
        return value - F.sum(value).over(learner) / (F.count(F.lit(1)).over(learner) + 1)

    tasks = graded.withColumn("rest", beyond_strength(F.col("share"))).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("grades"), F.avg("share").alias("mean_share"), F.sum("rest").alias("error"))
    # Steps are scaled by the number of grades, which alone nearly solves tasks taken by many.
    scaled = F.col("error") / (F.col("grades") + 1)
    state = cut_lineage(tasks.withColumns({"expected_share": F.lit(0.0), "step": scaled}))
    first = left = state.agg(F.sum(F.col("error") * scaled)).first()[0]
    while left and left > first * EXACT ** 2:
        mean = state.agg(F.avg("step")).first()[0]
        effect = graded.join(state.select("task_id", "step"), "task_id").withColumn("rest", beyond_strength(F.col("step"))) \
            .groupBy("task_id").agg(F.sum("rest").alias("effect"))
        state = cut_lineage(state.join(effect, "task_id").withColumn("effect", F.col("effect") + F.col("step") - mean))
        length = left / state.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        state = state.withColumns({"expected_share": F.col("expected_share") + length * F.col("step"),
                                   "error": F.col("error") - length * F.col("effect")}).drop("effect")
        before, left = left, state.agg(F.sum(F.col("error") * scaled)).first()[0]
        state = state.withColumn("step", scaled + left / before * F.col("step"))
    return state.select("task_id", "grades", "mean_share", "expected_share")
