"""Scoring documents with a gated recurrent language model.

The model reads a document word by word and keeps a state of a few dozen
numbers.  From the state it predicts the next word in two steps: its class,
then the word within the class.  The most frequent words have classes in which
the state decides; all others are classed by their last letters, and within
such a class each word has its share of the corpus.  A document's score is the
log-probability of all its words and of its end.  Long texts are processed in
windows, and the state is carried from one to the next.

Word counts cover all training documents.  The network starts from one pass
over a small sample; then every task trains its own copy on all its documents
by truncated backpropagation, and the copies are averaged, weighted by words.

A null text counts as empty: its score is that of an immediate end.  Repeated
rows get the same score.  With no training documents, all words are unknown.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import Words, read, slices, split_words, with_measures
from classlake.session import cut_lineage

#: One document in this many is held out.
HELD_OUT = 10
#: What every word's count is raised by, seen or not.
ADDED = 0.1
#: Words whose counts every task knows; the counts of others are joined.
COMMON = 1 << 18
#: Words predicted from the state, in classes of ``CLASS`` words, and classes of all others by ending.
NAMED, CLASS, ENDINGS = 2_048, 64, 32
CLASSES = NAMED // CLASS + ENDINGS + 1
STATE = 32
#: Documents read side by side, and steps after which gradients are cut.
LANES, WINDOW = 256, 32
#: In training fewer are read side by side, so that weights move more often, in stretches of at most so many words.
TAUGHT_LANES, STRETCH = 96, 1_024
#: Bytes of text read at a time; more than usual, so that long texts are read side by side.
READ_BYTES = 8_000_000
RATE = 0.15
#: Documents that the common starting point is trained on.
SAMPLE = 1_500


def ending(word: str) -> int:
    """The class of a word by its last two letters."""
    return zlib.crc32(word[-2:].encode()) % ENDINGS


class Counts(NamedTuple):
    """What tasks know about the corpus: common words, most frequent first, and sums over all."""

    words: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    documents: int
    #: Raised count of each class of endings, with room for one unseen word.
    endings: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
        """Each word's place among the common words or -1, its ending class, and the words themselves."""
        words = split_words(texts, lower=True)
        place = pc.fill_null(pc.index_in(words.vocabulary, self.words), -1).to_numpy().astype(np.int64)
        tails = pc.utf8_slice_codeunits(words.vocabulary, -2).dictionary_encode()
        last = np.array([*map(ending, tails.dictionary.to_pylist())], np.int64)[tails.indices.to_numpy()]
        return place[words.codes], last[words.codes], words


def count_words(docs: DataFrame, text: str) -> tuple[Counts, DataFrame]:
    """Counts over all of ``docs``, and the table ``word, n`` behind them."""
    def measure(texts: pa.Array) -> list:
        words = split_words(texts, lower=True)
        n = np.bincount(words.codes, minlength=len(words.vocabulary))
        used = pa.array(np.flatnonzero(n))
        ends = pa.array([0] + [len(used)] * len(texts), pa.int32())
        return [pa.ListArray.from_arrays(ends, words.vocabulary.take(used)),
                pa.ListArray.from_arrays(ends, pa.array(n[n > 0]))]

    seen = with_measures(docs, "seen", {"word": "array<string>", "n": "array<long>"}, lambda: measure, [], text)
    table = cut_lineage(seen.select(F.explode(F.arrays_zip("seen.word", "seen.n")).alias("one"))
                        .groupBy("one.word").agg(F.sum("one.n").alias("n")))
    common = table.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    rest = F.crc32(F.substring("word", -2, 2)) % ENDINGS
    sums = {row.ending: (row.n, row.words) for row in
            table.groupBy(rest.alias("ending")).agg(F.sum("n").alias("n"), F.count("word").alias("words")).collect()}
    words = pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in common["word"].chunks)])
    counts = common["n"].to_numpy().astype(np.int64)
    endings = np.array([sums.get(i, (0, 0))[0] + ADDED * (sums.get(i, (0, 0))[1] + 1) for i in range(ENDINGS)])
    for word, n in zip(words[:NAMED].to_pylist(), counts[:NAMED]):
        endings[ending(word)] -= n + ADDED
    documents = docs.count()
    total, distinct = sum(n for n, _ in sums.values()), sum(n for _, n in sums.values())
    return Counts(words, counts, total + documents, distinct + (documents > 0), documents, endings), table


class Network:
    """Weights of the model; ``arrays`` in the order of ``SHAPES``."""

    SHAPES = [(NAMED + ENDINGS + 1, 3 * STATE), (STATE, 3 * STATE), (STATE + 1, CLASSES), (NAMED // CLASS, STATE + 1, CLASS)]

    def __init__(self, arrays: list[np.ndarray]):
        self.arrays = arrays
        self.steps = [np.full_like(a, 1e-3) for a in arrays]

    @staticmethod
    def fresh(counts: Counts) -> Network:
        """Small random weights, and constants that give each class and word its share of the corpus."""
        random = np.random.default_rng(7)
        arrays = [random.normal(0, 0.1, shape).astype(np.float32) for shape in Network.SHAPES]
        named = np.full(NAMED, ADDED)
        named[:min(NAMED, len(counts.counts))] += counts.counts[:NAMED]
        named = named.reshape(-1, CLASS)
        arrays[2] *= 0.1
        arrays[2][-1] = np.log(np.concatenate([named.sum(1), counts.endings, [counts.documents + ADDED]]))
        arrays[2][-1] -= arrays[2][-1].max()
        arrays[3] *= 0.1
        arrays[3][:, -1] = np.log(named / named.sum(1, keepdims=True))
        return Network(arrays)

    def packed(self) -> bytes:
        return b"".join(a.tobytes() for a in self.arrays)

    @staticmethod
    def unpacked(data: bytes | np.ndarray) -> Network:
        flat = np.frombuffer(data, np.float32) if isinstance(data, bytes) else data.astype(np.float32)
        cuts = np.cumsum([np.prod(shape) for shape in Network.SHAPES])[:-1]
        return Network([part.reshape(shape).copy() for part, shape in zip(np.split(flat, cuts), Network.SHAPES)])

    def read(self, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray,
             learn: bool = False) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States after each step, each followed by a one, and with ``learn`` what backpropagation needs of each step.

        ``fresh`` marks the first word of a document.  Inside, lanes are the last axis, so that every part of a state
        lies together.
        """
        goes_on, recurrent, state = (~fresh).astype(np.float32), turned(self.arrays[1]), turned(state)
        # Without ``learn`` all steps use the same few arrays, which then stay in the processor's cache.
        kept = len(inputs) if learn else 1
        before, new, gates, inner = (np.empty((kept, n * STATE, inputs.shape[1]), np.float32) for n in (1, 1, 2, 3))
        after = np.ones((len(inputs), inputs.shape[1], STATE + 1), np.float32)
        for t in range(len(inputs)):
            at, ahead = t % kept, turned(self.arrays[0].take(inputs[t], axis=0))
            old = np.multiply(state, goes_on[t], out=before[at])
            np.matmul(recurrent, old, out=inner[at])
            gate = np.add(ahead[:2 * STATE], inner[at, :2 * STATE], out=gates[at])
            np.exp(np.negative(gate, out=gate), out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            fill = np.multiply(gate[:STATE], inner[at, 2 * STATE:], out=new[at])
            fill += ahead[2 * STATE:]
            np.tanh(fill, out=fill)
            state = old - fill
            state *= gate[STATE:]
            state += fill
            after[t, :, :-1] = state.T
        return after, (before, gates[:, :STATE], gates[:, STATE:], new, inner[:, 2 * STATE:], goes_on)

    def predict(self, states: np.ndarray, classes: np.ndarray, members: np.ndarray, learn: bool = False):
        """Log-probability of each next word's class and, for named words, of the word within it.

        With ``learn`` instead the gradients of the states and of the two output layers.
        """
        order = np.argsort(classes, kind="stable")
        # Words by class.
        x, classes, members = states.take(order, axis=0), classes[order], members[order]
        share, total = softmax(self.arrays[2].T @ x.T)
        places = np.arange(len(classes))
        ends = np.searchsorted(classes, np.arange(NAMED // CLASS + 1, dtype=classes.dtype)).tolist()
        if learn:
            share /= -total
            share[classes, places] += 1
            back, to_member = self.arrays[2] @ share, np.zeros_like(self.arrays[3])
        else:
            logs = np.log(share[classes, places] / total).astype(np.float64)
        for c, (start, end) in enumerate(zip(ends, ends[1:])):
            if start == end:
                continue
            own, weights, chosen = x[start:end], self.arrays[3][c], (members[start:end], places[:end - start])
            inner, sums = softmax(weights.T @ own.T)
            if learn:
                inner /= -sums
                inner[chosen] += 1
                np.matmul(own.T, inner.T, out=to_member[c])
                back[:, start:end] += weights @ inner
            else:
                logs[start:end] += np.log(inner[chosen] / sums)
        result = back[:-1].T if learn else logs
        in_place = np.empty(result.shape, result.dtype)
        in_place[order] = result
        return (in_place, (share @ x).T, to_member) if learn else in_place

    def learn(self, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray, classes: np.ndarray, members: np.ndarray,
              real: np.ndarray) -> np.ndarray:
        """One step of gradient ascent on a window; returns the state after it."""
        states, trace = self.read(inputs, fresh, state, learn=True)
        taught = np.flatnonzero(real)
        back, to_class, to_member = self.predict(states.reshape(-1, STATE + 1).take(taught, axis=0), classes[real],
                                                 members[real], learn=True)
        error = np.zeros((real.size, STATE), np.float32)
        error[taught] = back
        before, reset, keep, new, inner, goes_on = trace
        error, flow = turned(error.reshape(*real.shape, STATE)), np.zeros_like(before[0])
        toward, through = np.empty_like(before), np.empty((len(inputs), 3 * STATE, inputs.shape[1]), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            flow += error[t]
            to_reset, to_keep, to_inner = through[t, :STATE], through[t, STATE:2 * STATE], through[t, 2 * STATE:]
            filled, own = 1 - keep[t], np.multiply(new[t], new[t], out=toward[t])
            np.subtract(1, own, out=own)
            own *= filled
            own *= flow
            np.multiply(inner[t], reset[t], out=to_reset)
            to_reset *= 1 - reset[t]
            to_reset *= own
            np.subtract(before[t], new[t], out=to_keep)
            to_keep *= keep[t]
            to_keep *= filled
            to_keep *= flow
            np.multiply(own, reset[t], out=to_inner)
            flow *= keep[t]
            flow += self.arrays[1] @ through[t]
            flow *= goes_on[t]
        to_input = turned(through)
        to_recurrent = (before @ to_input).sum(0)
        to_input[..., 2 * STATE:] = np.swapaxes(toward, 1, 2)
        n = np.float32(max(len(taught), 1))
        ids = inputs[real]
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        starts = np.flatnonzero(np.diff(ids, prepend=-1))
        if len(starts):
            sums = np.add.reduceat(to_input.reshape(real.size, -1).take(taught[order], axis=0), starts)
            self.move(0, sums / n, ids[starts])
        for i, gradient in ((1, to_recurrent), (2, to_class), (3, to_member)):
            self.move(i, gradient / n, slice(None))
        return states[-1, :, :-1]

    def move(self, i: int, gradient: np.ndarray, rows) -> None:
        """A step whose size shrinks with the gradients seen so far."""
        gradient = np.clip(gradient, -1, 1)
        seen = self.steps[i][rows]
        seen += gradient * gradient
        self.steps[i][rows] = seen
        gradient *= np.float32(RATE)
        gradient /= np.sqrt(seen)
        self.arrays[i][rows] += gradient


def turned(x: np.ndarray) -> np.ndarray:
    """A copy with the last two axes exchanged."""
    return np.ascontiguousarray(np.swapaxes(x, -1, -2))


def softmax(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of each column, scaled to stay in range, and their sums."""
    x -= x.max(0)
    np.exp(x, out=x)
    return x, x.sum(0)


class Lanes(NamedTuple):
    """Documents laid end to end in parallel lanes, one column each, the longest lane first."""

    inputs: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    fresh: np.ndarray
    document: np.ndarray
    lengths: np.ndarray

    def windows(self) -> Iterator[tuple[slice, int]]:
        """Steps, and how many lanes still have words in them."""
        for start in range(0, len(self.inputs), WINDOW):
            yield slice(start, start + WINDOW), int((self.lengths > start).sum())


def laid_out(place: np.ndarray, last: np.ndarray, sizes: np.ndarray, lanes: int = LANES,
             longest: int | None = None) -> Iterator[Lanes]:
    """Lanes of about equal length for texts with these words, the longest texts in lanes of their own.

    With ``longest`` texts are cut into stretches of so many words, each in any lane.
    """
    texts = sizes + 1
    owner = np.repeat(np.arange(len(sizes)), texts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(texts) - texts, texts)
    is_end = step == sizes[owner]
    named = (place >= 0) & (place < NAMED)
    word_class, word_input = np.full(len(owner), CLASSES - 1, np.int16), np.full(len(owner), NAMED + ENDINGS, np.int16)
    word_member = np.zeros(len(owner), np.int16)
    word_class[~is_end] = np.where(named, place // CLASS, NAMED // CLASS + last)
    word_member[~is_end] = np.where(named, place % CLASS, 0)
    word_input[1:][step[1:] > 0] = np.where(named, place, NAMED + last)

    begins = np.flatnonzero(step % longest == 0 if longest else step == 0)
    lengths = np.diff(begins, append=len(owner))
    piece = np.repeat(np.arange(len(begins)), lengths)
    rest = np.ones(len(begins), bool)
    while rest.any():
        some = rest & (lengths <= 2 * lengths[rest].sum() // min(lanes, rest.sum()))
        words = np.flatnonzero(some[piece])
        inside = words - begins[piece[words]]
        yield side_by_side(lanes, lengths[some], inside, word_input[words], word_class[words], word_member[words],
                           owner[words])
        rest &= ~some


def side_by_side(lanes: int, lengths: np.ndarray, step: np.ndarray, word_input: np.ndarray, word_class: np.ndarray,
                 word_member: np.ndarray, document: np.ndarray) -> Lanes:
    """At most so many lanes for pieces of these lengths, given each word's step in its piece."""
    order = np.argsort(-lengths, kind="stable")
    heights, lane_of, start_of = np.zeros(min(lanes, len(lengths)), np.int64), np.zeros_like(lengths), np.zeros_like(lengths)
    for first in range(0, len(order), len(heights)):
        some = order[first:first + len(heights)]
        lowest = np.argsort(heights, kind="stable")[:len(some)]
        lane_of[some], start_of[some] = lowest, heights[lowest]
        heights[lowest] += lengths[some]
    rank = np.empty_like(heights)
    rank[np.argsort(-heights, kind="stable")] = np.arange(len(heights))
    shape = (int(heights.max()), len(heights))
    piece = np.repeat(np.arange(len(lengths)), lengths)
    at = (start_of * shape[1] + rank[lane_of])[piece] + step * shape[1]
    tables = [np.full(shape, NAMED + ENDINGS, np.int16), np.zeros(shape, np.int16), np.zeros(shape, np.int16),
              np.zeros(shape, bool), np.full(shape, -1)]
    for table, values in zip(tables, (word_input, word_class, word_member, step == 0, document)):
        table.reshape(-1)[at] = values
    return Lanes(*tables, np.sort(heights)[::-1])


def train_on(network: Network, counts: Counts, texts: pa.Array) -> int:
    """Trains on all the texts; returns their number of words and ends."""
    place, last, words = counts.encode(texts)
    for lanes in laid_out(place, last, words.sizes, TAUGHT_LANES, STRETCH):
        state = np.zeros((lanes.inputs.shape[1], STATE), np.float32)
        for steps, n in lanes.windows():
            real = lanes.document[steps, :n] >= 0
            state = network.learn(lanes.inputs[steps, :n], lanes.fresh[steps, :n], state[:n], lanes.classes[steps, :n],
                                  lanes.members[steps, :n], real)
    return int(words.sizes.sum() + len(words.sizes))


def log_probabilities(network: Network, lanes: Lanes, documents: int) -> np.ndarray:
    """Natural logarithms summed over each document; words are predicted many at a time, however few lanes there are."""
    total, state = np.zeros(documents), np.zeros((lanes.inputs.shape[1], STATE), np.float32)
    held: list[tuple] = []
    for steps, n in lanes.windows():
        states, _ = network.read(lanes.inputs[steps, :n], lanes.fresh[steps, :n], state[:n])
        state, owner = states[-1, :, :-1], lanes.document[steps, :n]
        real = owner >= 0
        held.append((states[real], lanes.classes[steps, :n][real], lanes.members[steps, :n][real], owner[real]))
        if sum(len(part[0]) for part in held) >= LANES * WINDOW or steps.stop >= len(lanes.inputs):
            *words, owner = map(np.concatenate, zip(*held))
            total += np.bincount(owner, network.predict(*words), documents)
            held = []
    return total


def train(docs: DataFrame, counts: Counts, key: str, text: str) -> Network:
    """The average of copies that each task trained on its own documents."""
    sc = docs.sparkSession.sparkContext
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("model sample"), F.col(key)), 11) * F.lit(2.0 ** -53)
    sample = docs.filter(chance * max(counts.documents, 1) < SAMPLE).select(text).toArrow()[text]
    start = Network.fresh(counts)
    for chunk in sample.chunks:
        if len(chunk):
            train_on(start, counts, chunk)
    shared = sc.broadcast((start.packed(), counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, known = shared.value
        network, words = Network.unpacked(packed), 0
        for batch in slices(batches, size=READ_BYTES):
            words += train_on(network, known, batch.column(0))
        if words:
            yield pa.RecordBatch.from_arrays([pa.array([network.packed()], pa.binary()), pa.array([float(words)])],
                                             names=["weights", "words"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(1), 0.0
        for batch in batches:
            for weights, n in zip(batch.column(0), batch.column(1).to_pylist()):
                total, words = total + np.frombuffer(weights.as_buffer(), np.float32) * n, words + n
        if words:
            yield pa.RecordBatch.from_arrays([pa.array([(total / words).astype(np.float32).tobytes()], pa.binary()),
                                              pa.array([words])], names=["weights", "words"])

    schema = "weights binary, words double"
    copies = cut_lineage(docs.select(text).mapInArrow(run, schema))
    parts = copies.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // 16)
        copies = copies.coalesce(parts).mapInArrow(average, schema)
    last = copies.collect()
    return Network.unpacked(bytes(last[0].weights)) if last else start


def with_likelihood(docs: DataFrame, known: DataFrame, carry: list[str], key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Columns ``carry`` and a struct ``likelihood``, for ``docs`` under a model of the texts in ``known``."""
    counts, table = count_words(known, text)
    network = train(known, counts, key, text)
    shared = docs.sparkSession.sparkContext.broadcast((network.packed(), counts))

    def make() -> Callable[[pa.Array], list]:
        packed, known_ = shared.value
        model = Network.unpacked(packed)

        def measure(texts: pa.Array) -> list:
            place, last, words = known_.encode(texts)
            sizes, owner, documents = words.sizes, words.owner, len(words.sizes)
            total = sum((log_probabilities(model, lanes, documents) for lanes in laid_out(place, last, sizes)),
                        np.zeros(documents)) / np.log(10)
            common = place >= 0
            raised = np.log10(known_.counts[place[common]] + ADDED)
            base = np.bincount(owner[common], raised, documents) + np.log10(known_.documents + ADDED)
            others = place >= NAMED
            total += np.bincount(owner[others], np.log10(known_.counts[place[others]] + ADDED), documents)
            outside = (place < 0) | others
            total -= np.bincount(owner[outside], np.log10(known_.endings)[last[outside]], documents)
            rare = np.flatnonzero(~common)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=documents))])
            return [sizes + 1, np.bincount(owner[common], minlength=documents) + (known_.documents > 0), base, total,
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.vocabulary.take(pa.array(words.codes[rare])))]
        return measure

    fields = {"n_tokens": "long", "n_known": "long", "base": "double", "total": "double", "rare": "array<string>"}
    read_ = with_measures(docs, "read", fields, make, carry, text, READ_BYTES)
    stored = cut_lineage(read_.withColumn("row_", F.monotonically_increasing_id()))
    rare = stored.select("row_", F.explode("read.rare").alias("word")).join(table, "word", "left") \
        .groupBy("row_").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_sum"),
                             F.count("n").alias("rare_known"))
    extra = F.coalesce("rare_sum", F.lit(0.0))
    each = float(np.log10(counts.total + ADDED * (counts.distinct + 1)))
    return stored.join(rare, "row_", "left").select(*[F.col(f"`{c}`") for c in carry], F.struct(
        F.col("read.n_tokens"), (F.col("read.n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("read.base") + extra - F.col("read.n_tokens") * each).alias("base_score"),
        (F.col("read.total") + extra).alias("score")).alias("likelihood"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the corpus counts and under the recurrent model."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT == 0
    docs = read(spark, data_dir, "documents").select("doc_id", "text", held.alias("held_out"))
    return with_likelihood(docs, docs.filter("not held_out"), ["doc_id", "held_out"]) \
        .select("doc_id", "held_out", "likelihood.*")
