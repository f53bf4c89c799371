"""Periodic runs against a search over all periods, word by word."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pyarrow as pa

from classlake.llm.periodic_runs import collapsed, runs, summarised, with_runs
from classlake.llm.rows import split_words


def plain_runs(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    out = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                out.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in out.items())


def plain_collapsed(words: list[str], found: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up(rng: random.Random) -> list[str]:
    """Words with loops of random periods, some within others, some touching."""
    words: list[str] = []
    for _ in range(rng.randint(0, 5)):
        piece = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 12))]
        words += piece * rng.choice([1, 1, 2, 3, 4, 9]) + piece[:rng.randint(0, len(piece))]
    return words * rng.choice([1, 1, 1, 3])


def test_runs_equal_plain_search():
    rng = random.Random(11)
    for least, times in [(24, 3), (3, 3), (10, 5)]:
        texts = [made_up(rng) for _ in range(1_500)]
        words = split_words(pa.array([" ".join(t) for t in texts]))
        found = runs(words, least, times)
        short = collapsed(words, found).to_pylist()
        of: list[list] = [[] for _ in texts]
        for text, *run in found.tolist():
            of[text].append(tuple(run))
        for text, got, left in zip(texts, of, short):
            assert got == plain_runs(text, least, times)
            assert left == plain_collapsed(text, got)


def test_odd_texts_and_columns(spark):
    loop = "one two three " * 10
    rows = [(1, None, "x"), (None, "", "x"), (3, " \n", "x"), (4, loop, None), (4, loop, None), (5, "w " * 200_000, "x"),
            (6, "one two " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `found` string").withColumnRenamed("found", "start.x")
    got = with_runs(docs, "runs", ["doc_id", "start.x"]).collect()
    assert sorted((r.doc_id or 0, r["start.x"] or "", list(zip(r.runs.start, r.runs.length, r.runs.period)), r.runs.collapsed)
                  for r in got) == [
        (0, "x", [], ""), (1, "x", [], ""), (3, "x", [], ""), (4, "", [(0, 30, 3)], "one two three"),
        (4, "", [(0, 30, 3)], "one two three"), (5, "x", [(0, 200_000, 1)], "w"), (6, "x", [(0, 30, 1)], "one two")]
    assert with_runs(docs.limit(0), "runs", ["doc_id"]).collect() == []


def test_summary_picks_the_most_repeated_run(spark):
    rng = random.Random(4)
    texts = [made_up(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in summarised(docs).collect():
        found = plain_runs(texts[row.doc_id], 24, 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in found)
        most = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(found), *most)
        assert row.exponent_milli == (1000 * most[1] // most[2] if found else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(plain_collapsed(texts[row.doc_id], found).encode()).hexdigest()
