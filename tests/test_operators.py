"""Relational building blocks on small hand-made tables with NULLs, ties and empty input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from classlake.operators.relational import gt_all, latest_row, top_with_ties
from classlake.operators.running import rolling_rows, running_sums, trailing_time_counts
from classlake.plans.grading import apply_changes

T_ROWS = [(1, "a", 10), (2, "a", 10), (3, "a", 30), (4, "b", None), (5, "b", -7), (6, None, 40)]


@pytest.fixture
def t(spark):
    return spark.createDataFrame(T_ROWS, "id int, g string, x int")


def test_delete_keeps_rows_where_predicate_is_null(t):
    kept = t.filter(~F.coalesce(F.col("x") > 10, F.lit(False)))
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 4, 5]


def test_distinct_on_first_row_per_key(t):
    # DISTINCT ON (g) ORDER BY x DESC NULLS FIRST, id: first id per g.
    w = Window.partitionBy("g").orderBy(F.col("x").desc_nulls_first(), "id")
    got = {r["g"]: r["id"] for r in t.withColumn("r", F.row_number().over(w)).filter("r = 1").collect()}
    assert got == {"a": 3, "b": 4, None: 6}


def test_latest_row_prefers_greatest_tuple(t):
    got = {r["g"]: r["id"] for r in latest_row(t, ["g"], ["x", "id"], ["id"]).collect()}
    assert got == {"a": 3, "b": 5, None: 6}


def test_gt_all_three_valued(spark, t):
    # x > ALL (SELECT x FROM t WHERE g = 'b'): peers are NULL and -7.
    peers = t.filter(F.col("g") == "b").agg(
        F.count(F.lit(1)).alias("n"), F.max("x").alias("mx"),
        F.count(F.when(F.col("x").isNull(), 1)).alias("nulls"))
    got = t.crossJoin(peers).select("id", gt_all(F.col("x"), F.col("n"), F.col("mx"), F.col("nulls")).alias("v"))
    assert [r["v"] for r in got.orderBy("id").collect()] == [None, None, None, None, False, None]
    empty = t.filter("false").agg(F.count(F.lit(1)).alias("n"), F.max("x").alias("mx"),
                                  F.count(F.when(F.col("x").isNull(), 1)).alias("nulls"))
    got = t.crossJoin(empty).select(gt_all(F.col("x"), F.col("n"), F.col("mx"), F.col("nulls")).alias("v"))
    assert {r["v"] for r in got.collect()} == {True}


def test_not_in_with_null_is_empty(spark, t):
    changes = spark.createDataFrame([(2, "a", 11), (4, "b", None), (7, "c", 70)], "id int, g string, x int")
    t.createOrReplaceTempView("t_case")
    changes.createOrReplaceTempView("changes_case")
    assert spark.sql("SELECT id FROM t_case WHERE x NOT IN (SELECT x FROM changes_case)").count() == 0


def test_top_with_ties(spark, t):
    got = top_with_ties(t.filter(F.col("x").isNotNull()), 2, "x", descending=False)
    assert sorted(r["id"] for r in got.collect()) == [1, 2, 5]
    assert top_with_ties(t.filter("false"), 2, "x").count() == 0


def test_groups_and_exclude_frames(spark, t):
    # sum(x) over one peer group preceding to current, ordered by x NULLS LAST.
    groups = t.filter(F.col("x").isNotNull()).groupBy("x").agg(F.sum("x").alias("s"))
    w = Window.orderBy("x")
    groups = groups.withColumn("gs", F.col("s") + F.coalesce(F.lag("s").over(w), F.lit(0)))
    got = dict(t.join(groups, "x", "left").select("id", "gs").collect())
    assert [got[i] for i in range(1, 7)] == [13, 13, 50, None, -7, 70]


def test_apply_changes_merge(spark):
    grades = spark.createDataFrame([(1, 10, 1, 5.0, "graded", None, "a"), (2, 11, 1, 6.0, "pending", None, "b"),
                                    (3, 12, 1, 7.0, "graded", None, "c")],
                                   "grade_id long, learner_id long, task_id int, score double, status string, "
                                   "graded_at timestamp_ntz, grader string")
    winners = spark.createDataFrame([(10, 1, 100, None, 9.0, "auto", "upsert"), (11, 1, 101, None, None, None, "delete"),
                                     (13, 1, 102, None, 8.0, "manual", "upsert"), (14, 1, 103, None, None, None, "delete")],
                                    "learner_id long, task_id int, change_id long, changed_at timestamp_ntz, "
                                    "score double, source string, op string")
    got = {r["grade_id"]: (r["learner_id"], r["score"], r["status"], r["grader"]) for r in apply_changes(grades, winners).collect()}
    assert got == {1: (10, 9.0, "graded", "auto"), 3: (12, 7.0, "graded", "c"), 102: (13, 8.0, "graded", "manual")}


def skewed_rows(seed=3, n=3000):
    # Made-up activity: key 1 owns about a third of the rows; ties in time occur.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = 1 if rnd.random() < 0.34 else rnd.randint(2, 40)
        ts = 1_700_000_000_000_000 + rnd.randint(0, 5 * 86_400) * 1_000_000
        rows.append((i, k, ts, rnd.random() < 0.2, None if rnd.random() < 0.1 else rnd.random() * 100))
    return rows


@pytest.fixture
def activity_frame(spark):
    df = spark.createDataFrame(skewed_rows(), "seq long, k long, us long, f boolean, v double")
    return df.withColumn("ts", F.timestamp_micros("us").cast("timestamp_ntz")).withColumn("day", F.to_date("ts"))


def test_running_sums_match_plain_window(activity_frame):
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = {r["seq"]: (r["a"], r["b"]) for r in activity_frame.select(
        "seq", F.sum(F.col("f").cast("long")).over(w).alias("a"), F.count(F.lit(1)).over(w).alias("b")).collect()}
    got = running_sums(activity_frame, ["k"], "day", ["ts", "seq"], {"a": F.col("f").cast("long"), "b": F.lit(1)})
    assert {r["seq"]: (r["a"], r["b"]) for r in got.collect()} == want


def test_rolling_rows_match_plain_window(activity_frame):
    w = Window.partitionBy("k").orderBy("ts", "seq")
    numbered = activity_frame.withColumn("rn", F.row_number().over(w))
    want = {r["seq"]: r["m"] for r in numbered.select("seq", F.avg("v").over(w.rowsBetween(-9, 0)).alias("m")).collect()}
    got = {r["seq"]: r["m"] for r in rolling_rows(numbered, ["k"], "rn", 10, {"m": F.avg("v")}).collect()}
    assert got.keys() == want.keys()
    for s, m in want.items():
        assert (m is None and got[s] is None) or abs(m - got[s]) < 1e-9


def test_trailing_time_counts_match_range_window(activity_frame):
    w = Window.partitionBy("k").orderBy("us").rangeBetween(-3_600_000_000, 0)
    want = {r["seq"]: (r["a"], r["b"]) for r in activity_frame.select(
        "seq", F.count(F.when(F.col("f"), 1)).over(w).alias("a"), F.count(F.lit(1)).over(w).alias("b")).collect()}
    got = trailing_time_counts(activity_frame, ["k"], "ts", 3_600_000_000,
                               {"a": F.count(F.when(F.col("f"), 1)), "b": F.count(F.lit(1))})
    assert {r["seq"]: (r["a"], r["b"]) for r in got.collect()} == want


def test_select_constant(spark):
    from classlake.plans.orders import select_constant
    rows = select_constant(spark).collect()
    assert len(rows) == 1 and rows[0]["value"] == 2
    assert select_constant(spark).schema.simpleString() == "struct<value:int>"


def test_order_revenue_by_region_small(spark, small):
    from classlake.plans.orders import order_revenue_by_region
    got = {r["r_name"]: (r["n_orders"], float(r["revenue"])) for r in order_revenue_by_region(spark, small).collect()}
    assert got == {"AFRICA": (304, 77647605.48), "AMERICA": (339, 87407488.51), "ASIA": (277, 67035749.77),
                   "EUROPE": (243, 64013253.57), "MIDDLE EAST": (337, 78342694.28)}


def test_values_at_ranks_many_passes(spark):
    from classlake.operators.quantiles import most_frequent, values_at_ranks
    # Made-up values: one huge group with heavy ties and a long tail, a tiny group and a NULL group key.
    rnd = random.Random(11)
    rows = [("big", float(round(rnd.lognormvariate(0, 3), 3))) for _ in range(20000)]
    rows += [("big", 5.0)] * 3000 + [("small", -1.5), ("small", 2.0)] + [(None, 7.0), (None, 7.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    by = {}
    for g, x in rows:
        by.setdefault(g, []).append(x)
    wanted = [(g, r) for g, xs in by.items() for r in sorted({1, len(xs), (len(xs) + 1) // 2, max(1, len(xs) * 99 // 100)})]
    targets = spark.createDataFrame(wanted, "g string, rank long")
    got = {(r["g"], r["rank"]): r["v"] for r in values_at_ranks(df, ["g"], "x", targets, buckets=16).collect()}
    assert got == {(g, r): sorted(by[g])[r - 1] for g, r in wanted}
    modes = {r["g"]: r["x"] for r in most_frequent(df, ["g"], "x").collect()}
    assert modes["big"] == 5.0 and modes[None] == 7.0 and modes["small"] == -1.5
