"""Filter interactions against sets of failing rows, filter by filter and order by order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from classlake.llm.filter_audit import audit, gallop, overlaps, text_filters


def plain_failures(rows: list[dict]) -> dict[str, set[int]]:
    """Positions of the rows that fail each filter."""
    out: dict[str, set[int]] = {name: set() for name in "ABCDE"}
    for i, row in enumerate(rows):
        text = row["text"] or ""
        words = text.replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        capitals = sum("A" <= c <= "Z" for c in text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 3 * len(text),
                  "D": any(c in "#$%&*|" for c in text),
                  "E": any((o["text"] or "") == text and None not in (o["doc_id"], row["doc_id"])
                           and o["doc_id"] < row["doc_id"] for o in rows)}
        for name, fails in checks.items():
            if fails:
                out[name].add(i)
    return out


def plain_audit(rows: list[dict], good: set[int]) -> set[tuple]:
    failures, out = plain_failures(rows), []
    for part in {row["lang"] or "" for row in rows}:
        inside = {i for i, row in enumerate(rows) if (row["lang"] or "") == part}
        fails = {name: ids & inside for name, ids in failures.items()}
        for order in permutations("ABCDE"):
            gone: set[int] = set()
            for step, name in enumerate(order, 1):
                removed, redundant = fails[name] - gone, fails[name] & gone
                gone = gone | fails[name]
                others = set().union(*(ids for other, ids in fails.items() if other != name))
                out.append((part, "".join(order), step, len(inside - gone), len(removed), len(redundant),
                            len(fails[name] - others), sum(rows[i]["doc_id"] in good for i in removed)))
    share: Counter = Counter()
    for part, order, step, _, removed, *_ in out:
        share[part, order[step - 1]] += removed
    return {(*row, share[row[0], row[1][row[2] - 1]]) for row in out}


def test_every_order_equals_plain_sets(spark):
    """Random texts that fail filters in many combinations, with repeated rows, nulls and an extra column."""
    rng = random.Random(3)
    texts = [None, "", " \n", "é" * 5, *(" ".join(rng.choice(pool) for _ in range(n)) for n in (5, 199, 200, 260)
                                        for pool in (["a", "b"], [f"w{i}" for i in range(400)], ["AB", "c"],
                                                     [f"X{i}$" for i in range(900)], [f"v{i}" for i in range(900)] + ["#"]))]
    rows = [{"doc_id": rng.choice([None, *range(60)]), "text": rng.choice(texts), "lang": rng.choice(["en", "en", "de", "", None]),
             "row": "x", "a.b": 1} for _ in range(150)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, `a.b` int")
    good = set(range(0, 60, 3))
    labels = spark.createDataFrame([(i,) for i in [*good, 0, 999]] + [(None,)], "doc_id long")
    got = {tuple(row) for row in audit(docs, text_filters(), {"good_lost": labels}).collect()}
    assert got == plain_audit(rows, good)
    assert audit(docs.limit(0), text_filters(), {"good_lost": labels}).collect() == []


def test_merge_counts_every_combination():
    rng = random.Random(5)
    for _ in range(200):
        lists = [sorted(rng.sample(range(200), rng.choice([0, 1, 5, 60, 200]))) for _ in range(4)]
        members = Counter(sum(1 << i for i, ids in enumerate(lists) if value in ids) for value in range(200))
        del members[0]
        assert overlaps(lists) == members


def test_gallop_finds_the_next_id():
    ids = [0, 3, 4, 9, 10, 11, 50]
    for start in range(len(ids)):
        for bound in range(ids[start] + 1, 60):
            assert gallop(ids, start, bound) == sum(i < bound for i in ids)


def test_filters_may_be_any_condition(spark):
    docs = spark.range(10).withColumn("text", F.lit("x")).withColumn("site", F.lit("s"))
    got = audit(docs, {"even": F.col("id") % 2 == 0, "small": F.col("id") < 4}, {}, part="site", key="id")
    assert {(r.filter_order, r.step, r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in got.collect()} == {
        ("evensmall", 1, 5, 5, 0, 3, 8), ("evensmall", 2, 3, 2, 2, 2, 6),
        ("smalleven", 1, 6, 4, 0, 2, 6), ("smalleven", 2, 3, 3, 2, 3, 8)}
