"""Scoring document quality by co-training two views.

One classifier sees what a text is made of (its character pairs), the other
sees the page around it: source, language, length and layout.  Few documents
have labels.  In each round, both classifiers score all unlabelled documents,
either one labels those it is surest about, and the other one learns from them.  In the end both
scores are calibrated on labelled documents that neither was trained on, and
their sum scores all documents.

The classifiers are fitted on at most ``LABELLED`` labelled documents and, in
each round, about ``TAUGHT`` of those that the other one labelled, picked by a
hash of their id.  Which documents it is surest about is settled over all of
them; a document with several rows counts once for each.

A null text counts as empty; null sources and languages are values of their
own.  Without labels of both kinds every document scores one half and is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import free_name, read, slices

#: Most labelled documents that the classifiers are fitted on, and how many more each gets from the other in a round.
LABELLED, TAUGHT = 6_000, 1_000
ROUNDS = 4
#: Share of the documents still without a label that each classifier labels for the other in a round.
SHARED = 0.05
#: Log-odds are compared in steps of one in so many; within a step, a hash of the id decides.
STEPS = 100
#: Documents below this score are not kept.
KEEP_FROM = 0.5

PAIRS = 2_048
#: Places that sources and languages are hashed to.
SOURCES, LANGUAGES = 512, 64
#: ASCII characters by what they say about layout: marks of markup and noise, capitals, digits, line ends.
LAYOUT = [b"#*$%&|<>{}[]\\^~=_", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b"!?", b",.;:"]
#: Columns of the page view: source, language, length, layout and repeated lines.
PAGE = SOURCES + LANGUAGES + len(LAYOUT) + 2
CELL = np.dtype([("column", "<u2"), ("value", "<f2")])


def content_view(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, a row for each text."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = owner[1:] == owner[:-1]
    pairs = (data[:-1] * 251 + data[1:] * 7) % PAIRS
    counts = np.bincount((owner[:-1] * PAIRS + pairs)[inside], minlength=len(sizes) * PAIRS)
    counts = counts.reshape(len(sizes), PAIRS).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def page_view(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> np.ndarray:
    """Source and language as hashed indicators, then length and layout."""
    rows = [text.encode() for text in pc.fill_null(texts, "").to_pylist()]
    size = np.array([[max(len(row), 1)] for row in rows], float).reshape(-1, 1)
    marks = np.array([[sum(row.count(c) for c in group) for group in LAYOUT] for row in rows], float)
    lines = [[line for line in row.split(b"\n") if line.strip()] for row in rows]
    repeated = np.array([[1 - len(set(own)) / max(len(own), 1)] for own in lines], float).reshape(-1, 1)
    shares = np.sqrt(marks.reshape(-1, len(LAYOUT)) / size) * 4
    named = np.zeros((len(rows), SOURCES + LANGUAGES), np.float32)
    for column, first, width in ((sources, 0, SOURCES), (languages, SOURCES, LANGUAGES)):
        for i, value in enumerate(column.to_pylist()):
            named[i, first + crc32(str(value or "").encode()) % width] = 1
    return np.column_stack([named, np.log(size) / 10, shares, repeated]).astype(np.float32)


class View(NamedTuple):
    """A linear classifier with its calibration."""

    weights: np.ndarray
    constant: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log-odds of good quality."""
        return self.slope * (x @ self.weights + self.constant) + self.shift


def packed(x: np.ndarray) -> list[bytes]:
    """Each row's columns other than zero, with their values."""
    row, column = np.nonzero(x)
    cells = np.empty(len(row), CELL)
    cells["column"], cells["value"] = column, x[row, column]
    ends = np.cumsum(np.bincount(row, minlength=len(x))).tolist()
    return [cells[start:end].tobytes() for start, end in zip([0, *ends], ends)]


def unpacked(rows: pa.Array) -> np.ndarray:
    """The table that ``packed`` was given."""
    cells = np.frombuffer(b"".join(rows.to_pylist()), CELL)
    x = np.zeros((len(rows), PAIRS + PAGE), np.float32)
    x[np.repeat(np.arange(len(rows)), pc.binary_length(rows).to_numpy() // CELL.itemsize), cells["column"]] = cells["value"]
    return x


def fit(x: np.ndarray, y: np.ndarray, steps: int = 150, decay: float = 1e-4) -> View:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)).astype(np.float32) / len(y)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    rate = 4 / max(float(balance @ (x * x).sum(1)), 1e-9)
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead + np.float32(rate) * (x.T @ (balance * (y - p)) - np.float32(decay) * ahead)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return View(w[:-1], float(w[-1]))


def calibrated(view: View, x: np.ndarray, y: np.ndarray) -> View:
    """The view with slope and shift that make its scores log-odds on the given rows."""
    scores = x @ view.weights + view.constant
    table = np.column_stack([scores, np.ones(len(scores))])
    w, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(table @ w, -30, 30)))
        curve = (table * (p * (1 - p))[:, None]).T @ table + 0.1 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, table.T @ (y - p) - 0.1 * (w - prior)), -1, 1)
    return view._replace(slope=float(max(w[0], 0.0)), shift=float(w[1]))


class Round(NamedTuple):
    """Both classifiers of a round, and the levels below and from which they call a document bad or good."""

    views: tuple[View, View]
    bad_below: tuple[float, float] = (-np.inf, -np.inf)
    good_from: tuple[float, float] = (np.inf, np.inf)

    def levels(self, x: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How good either classifier finds each row: steps of log-odds, then the row's place from 0 to 1."""
        scores = np.stack([self.views[0].score(x[:, :PAIRS]), self.views[1].score(x[:, PAIRS:])], 1)
        return np.floor(scores.astype(float) * STEPS) + place[:, None]

    def labels(self, x: np.ndarray, place: np.ndarray) -> np.ndarray:
        """What either classifier calls each row: 1, 0, or -1 if it isn't sure."""
        levels = self.levels(x, place)
        return np.where(levels < self.bad_below, 0, np.where(levels >= self.good_from, 1, -1))


def cut(counts: dict[int, int], wanted: float) -> float:
    """The level below which ``wanted`` rows lie, given the number of rows on each step."""
    for step in sorted(counts):
        if wanted <= counts[step]:
            return step + wanted / counts[step]
        wanted -= counts[step]
    return np.inf


class Pool(NamedTuple):
    """All documents as ``key``, ``place`` and packed ``features``, and the labels of those that have one."""

    described: DataFrame
    known: DataFrame

    def unlabelled(self, past: list[Round], pick: Callable, schema: str) -> DataFrame:
        """What ``pick`` makes of the rows without a label that no past round labelled."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                x, place = unpacked(batch.column(2)), batch.column(1).to_numpy()
                free = np.ones(len(x), bool)
                for round_ in past:
                    free &= (round_.labels(x, place) < 0).all(1)
                rows = np.flatnonzero(free)
                yield pick(batch.take(pa.array(rows)), x[rows], place[rows])

        kind = self.described.schema["key"].dataType.simpleString()
        return self.described.mapInArrow(run, f"key {kind}, {schema}").join(self.known, "key", "left_anti")

    def surest(self, past: list[Round], views: tuple[View, View], good: float) -> tuple[Round, np.ndarray, np.ndarray]:
        """The next round with its limits, and features and labels of a sample of what it labels."""
        now = Round(views)

        def steps(batch: pa.RecordBatch, x: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
            found = np.floor(now.levels(x, place)).astype(np.int64)
            return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=["key", "content", "page"])

        spread = self.unlabelled(past, steps, "content long, page long") \
            .select(F.posexplode(F.array("content", "page")).alias("view", "step")).groupBy("view", "step").count().collect()
        counts = [{row.step: row["count"] for row in spread if row.view == view} for view in (0, 1)]
        total = sum(counts[0].values())
        bad_n, good_n = (max(SHARED * total * share, min(total / 2, 1)) for share in (1 - good, good))
        now = Round(views, *(tuple(cut(c, n) for c in counts) for n in (bad_n, total - good_n)))
        rate = TAUGHT / max(bad_n + good_n, 1)

        def drawn(batch: pa.RecordBatch, x: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
            labels = now.labels(x, place)
            # The place itself decides within a step, so its later digits draw the sample.
            rows = np.flatnonzero((labels >= 0).any(1) & (place * 4096 % 1 < rate))
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *map(pa.array, labels[rows].T), batch.column(2).take(pa.array(rows))],
                names=["key", "content", "page", "features"])

        table = self.unlabelled(past, drawn, "content long, page long, features binary").toArrow()
        x, (content, page) = features_by_key(table, "content", "page")
        return now, x, np.stack([content, page])


def features_by_key(table: pa.Table, *columns: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Features and other columns of a collected table, one row for each key, in a fixed order."""
    rows = table.to_pandas().sort_values(["key", "features"]).drop_duplicates("key")
    return unpacked(pa.array(rows["features"], pa.binary())), [rows[c].to_numpy() for c in columns]


def co_train(x: np.ndarray, label: np.ndarray, pool: Pool) -> tuple[View, View] | None:
    """Both classifiers, from labelled rows and the documents of the pool that they label for each other."""
    held = np.arange(len(x)) % 4 == 0
    known, y = x[~held], label[~held].astype(np.float32)
    if not {0, 1} <= set(y.tolist()):
        return None
    good, past = float(y.mean()), []
    taught = [(known[:, :PAIRS], y), (known[:, PAIRS:], y)]
    for round_ in range(ROUNDS + 1):
        views = tuple(fit(*rows) for rows in taught)
        if round_ == ROUNDS:
            break
        now, more, labels = pool.surest(past, views, good)
        if not len(more):
            break
        past.append(now)
        for learner, part in enumerate((more[:, :PAIRS], more[:, PAIRS:])):
            sure = labels[1 - learner] >= 0
            taught[learner] = (np.concatenate([taught[learner][0], part[sure]]),
                               np.concatenate([taught[learner][1], labels[1 - learner][sure].astype(np.float32)]))
    return tuple(calibrated(view, part, label[held]) for view, part in zip(views, (x[held, :PAIRS], x[held, PAIRS:])))


def described(docs: DataFrame) -> DataFrame:
    """``key``, a ``place`` from 0 to 1 by its hash, and packed ``features`` of rows of key, text, source and language."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            both = np.column_stack([content_view(batch.column(2)), page_view(*batch.columns[2:5])])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed(both), pa.binary())],
                                             names=["key", "place", "features"])

    place = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(2.0 ** 53)
    return docs.filter(F.col("key").isNotNull()).select("key", place.alias("place"), "text", "source", "lang") \
        .mapInArrow(describe, f"key {docs.schema['key'].dataType.simpleString()}, place double, features binary")


def with_quality(docs: DataFrame, labels: DataFrame, into: str, carry: list[str], key: str = "doc_id",
                 label: str = "quality", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Columns ``carry`` and a struct ``into``: the combined score, each view's own, and whether to keep the document."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("long").alias("label"))
    picked = known.groupBy("key").agg(F.max("label").alias("label")).orderBy(F.xxhash64("key"), "key").limit(LABELLED)
    # Every round reads the features of all documents, which take less space than their texts.
    pool = Pool(described(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).alias("source"),
                                      F.col(lang).alias("lang"))).persist(StorageLevel.DISK_ONLY), known.select("key"))
    try:
        x, (label_,) = features_by_key(pool.described.join(F.broadcast(picked), "key").toArrow(), "label")
        views = co_train(x, label_, pool)
    finally:
        pool.described.unpersist()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, -3):
            texts, sources, languages = batch.columns[-3:]
            scores = np.zeros((2, batch.num_rows)) if views is None else np.stack([
                views[0].score(content_view(texts)), views[1].score(page_view(texts, sources, languages))])
            total, *own = 1 / (1 + np.exp(-np.clip(np.array([scores.sum(0), *scores], float), -500, 500)))
            found = pa.StructArray.from_arrays([pa.array(total), *map(pa.array, own), pa.array(total >= KEEP_FROM)],
                                               names=["quality", "content_quality", "page_quality", "kept"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], found], names=[*batch.schema.names[:-3], into])

    inputs = [F.col(f"`{c}`").alias(free_name(docs, f"view_{i}")) for i, c in enumerate((text, source, lang))]
    wide = docs.select(*[F.col(f"`{c}`") for c in carry], *inputs)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wide.schema.fields[:-3])
    return wide.mapInArrow(judge, f"{kept}, `{into}` struct<quality: double, content_quality: double, "
                                  "page_quality: double, kept: boolean>")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return with_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), "scored", ["doc_id"]) \
        .select("doc_id", "scored.*")
