"""Passages that repeat themselves: runs of words with a period, at least three times over.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, which no neighbour extends, and which has no smaller period.

All stretches of 1, 2, 4, 8 ... words get a name, equal for equal stretches of
a text; each name is made of the two names of its halves.  A stretch that
begins again within its own length, so that both occurrences lie within twice
that length, suggests the distance as a period.  Starts in unbroken succession
with the same distance belong to one run, and tell exactly how far it extends.
Each period is taken at the smallest length that holds it, so no run is found
twice.  Stretches that a text has only once are left out of all longer ones,
so ordinary prose is done after a few lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlake.llm.rows import Words, split_words, with_measures

#: Fewest words and fewest repetitions of a run.  With under three, a run needn't hold a named stretch twice.
WORDS, TIMES = 24, 3


def runs(words: Words, least: int = WORDS, times: int = TIMES) -> np.ndarray:
    """Columns text, start, length and period of all runs, in that order; starts count within the text."""
    ends = np.cumsum(words.sizes)
    owner = words.owner
    at, names = np.arange(len(owner)), owner * len(words.vocabulary) + words.codes
    length, found = 1, [np.zeros((0, 4), np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        again = names[1:] == names[:-1]
        gap = at[1:] - at[:-1]
        near = again & (gap > length // 2) & (gap <= length)
        start, period = at[:-1][near], gap[near]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        first = np.ones(len(start), bool)
        first[1:] = (start[1:] != start[:-1] + 1) | (period[1:] != period[:-1])
        last = np.roll(first, -1)
        start, period, size = start[first], period[first], start[last] - start[first] + length + period[first]
        real = size >= np.maximum(least, times * period)
        start, period, size = start[real], period[real], size[real]
        text = owner[start]
        found.append(np.column_stack([text, start - ends[text] + words.sizes[text], size, period]))

        # Names of stretches twice as long, from those that occur again.
        repeated = np.zeros(len(at), bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        name = np.cumsum(np.concatenate([[True], ~again]))
        halves = np.zeros(len(owner) + length, np.int64)
        halves[at[repeated]] = name[repeated]
        at = at[repeated]
        at = at[(halves[at + length] > 0) & (at + 2 * length <= ends[owner[at]])]
        names = halves[at] * (len(owner) + 1) + halves[at + length]
        length *= 2
    all_ = np.concatenate(found)
    return all_[np.lexsort((all_[:, 3], all_[:, 1], all_[:, 0]))]


def collapsed(words: Words, found: np.ndarray) -> pa.Array:
    """Each text's words joined by single spaces, without what follows the first period of a run."""
    text, start, size, period = found.T
    start = start + (np.cumsum(words.sizes) - words.sizes)[text]
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + size, -1)
    kept = np.cumsum(change[:-1]) == 0
    sizes = np.bincount(words.owner[kept], minlength=len(words.sizes))
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words.vocabulary.take(pa.array(words.codes[kept]))), " ")


def with_runs(docs: DataFrame, into: str, carry: list[str], text: str = "text",
              least: int = WORDS, times: int = TIMES) -> DataFrame:
    """Columns ``carry`` and a struct ``into`` with the runs of each text and the text without their repetitions.

    ``start``, ``length`` and ``period`` are arrays with one value for each run,
    ordered by start, then period.  Rows are judged one by one, repeated ones
    too.  ``times`` is three or more.  Null and blank texts have no runs, and ``collapsed`` is empty.  A text
    is handled whole, however long.  Columns may have any names.
    """
    if times < 3:
        raise ValueError("runs repeat at least three times")

    def measure(texts: pa.Array) -> list:
        words = split_words(texts)
        found = runs(words, least, times)
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(found[:, 0], minlength=len(texts)))]), pa.int32())
        return [*(pa.ListArray.from_arrays(offsets, pa.array(column)) for column in found[:, 1:].T), collapsed(words, found)]

    fields = {"start": "array<long>", "length": "array<long>", "period": "array<long>", "collapsed": "string"}
    return with_measures(docs, into, fields, lambda: measure, carry, text)


def summarised(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the number of runs, the most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest length for its period; of equal ones
    the earliest counts, then the one with the smallest period.
    """
    found = with_runs(docs, "found", [key], text).select(
        F.col(f"`{key}`"), F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed")
    most = F.expr("""array_sort(runs, (x, y) -> case
        when x.length * y.period != y.length * x.period then int(sign(y.length * x.period - x.length * y.period))
        when x.start != y.start then int(sign(x.start - y.start)) else int(sign(x.period - y.period)) end)""")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(f"`{key}`", F.size("runs").cast("long").alias("n_runs"), F.get(most, F.lit(0)).alias("most"),
                        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256)
                        .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select(f"`{key}`", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                "runs_sha256", "collapsed_sha256")
