"""Language identification with unigrams over all segmentations of a word.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be put together from pieces in many ways; its probability under a
language is the sum over all of them, which the forward algorithm computes
letter by letter.  The language under which a text's words are likeliest wins.
Words may be of any length.  Long ones are worked through in stretches, each
taking up the values that the one before ended with.

The piece probabilities are fitted by expectation-maximisation on a sample of
about ``SAMPLE`` documents per language, drawn by a hash of their id from the
documents that aren't held out; only there, words are cut after ``STRETCH``
letters.  Only text is used to predict.

Texts that are null or hold no letter are ``und`` with score 0, and so are all
texts if there is nothing to learn from.  Ties go to the first language in
alphabetical order.  Repeated rows get the same language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import read, split_words, with_measures
from classlake.llm.token_fertility import tokenizer_file

UNKNOWN = "und"
#: Documents to learn from, per language, on average.
SAMPLE = 600
#: One document in this many is held out.
HELD_OUT = 5
EM_ROUNDS = 4
START = "▁"
#: Letters of a word that are worked through at once.
STRETCH = 24
#: Least probability of a piece, and that of a letter which is no piece.
LEAST = 1e-7
NOT_LETTERS = regex.compile(r"[^\p{L}\n]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Letters that are scored at a time (one longer word stands alone).
LETTERS = 100_000
#: Fills up words in front; no piece holds it.
FILLER = "\0"


def letters_of(vocabulary: pa.Array) -> list[str]:
    """Each word's letters in lower case; empty if it has none."""
    joined = "\n".join(vocabulary.to_numpy(zero_copy_only=False).tolist())
    return NOT_LETTERS.sub("", joined.lower()).split("\n") if len(vocabulary) else []


class Pieces:
    """The vocabulary's pieces of letters, found by hash."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        rest = {name for name in names if name.removeprefix(START).isalpha()} | {START}
        self.longest = max(map(len, rest))
        hashes = np.zeros(len(rest), np.uint64)
        for i, name in enumerate(rest):
            for points in np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64):
                hashes[i:i + 1] = (hashes[i:i + 1] + points + np.uint64(1)) * MIX
        self.hashes = np.sort(hashes)
        #: Two more rows than pieces: a letter that is no piece, and what can't be one.
        self.rows = len(hashes) + 2

    def lattice(self, words: np.ndarray) -> list[np.ndarray]:
        """For each length, the row of the piece at each start; ``words`` holds code points."""
        tables, hashed = [], np.zeros(words.shape, np.uint64)
        for length in range(1, min(self.longest, words.shape[1]) + 1):
            starts = words.shape[1] - length + 1
            hashed = (hashed[:, :starts] + words[:, length - 1:] + np.uint64(1)) * MIX
            at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
            missing = self.rows - 2 if length == 1 else self.rows - 1
            tables.append(np.where(self.hashes[at] == hashed, at, missing))
        return tables


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words as code points in tables of equal length, with each one's position in ``words``."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == size)
        at_once = max(LETTERS // size, 1)
        for first in range(0, len(same), at_once):
            rows = same[first:first + at_once]
            yield points[starts[rows][:, None] + np.arange(size)].astype(np.uint64), rows


def filled(word: str) -> str:
    """The word with its start mark; if long, filled up in front so that few different lengths remain."""
    size = STRETCH
    while size <= len(word):
        size += max(size // 8 // STRETCH, 1) * STRETCH
    return (START + word).rjust(size if size > STRETCH else 0, FILLER)


def forward(tables: list[np.ndarray], chances: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Probability of each beginning of each word, for every language: letters x words x languages.

    ``before`` holds those that are known already.
    """
    (words, letters), most = tables[0].shape, len(tables)
    known = 1 if before is None else len(before)
    # The piece of each length that ends at each letter; the last row of chances is that of no piece.
    ending = np.full((letters, most, words), len(chances) - 1)
    for i, table in enumerate(tables):
        ending[i:, i] = table.T
    # Beginnings of less than no letters, so that all steps look back equally far.
    alpha = np.zeros((most + letters, words, chances.shape[1]))
    alpha[most - 1:most - 1 + known] = 1 if before is None else before
    for end in range(known, letters + 1):
        alpha[most - 1 + end] = np.einsum("lwk,lwk->wk", alpha[end - 1:end - 1 + most][::-1], chances[ending[end - 1]])
    return alpha[most - 1:]


def expected(tables: list[np.ndarray], chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected to be used in words that occur ``counts`` times per language."""
    alpha = forward(tables, chances)
    letters = len(alpha) - 1
    beta = np.zeros_like(alpha)
    beta[letters] = counts / alpha[letters]
    used = np.zeros_like(chances)
    for start in range(letters - 1, -1, -1):
        for length in range(1, min(len(tables), letters - start) + 1):
            rows = tables[length - 1][:, start]
            ahead = chances[rows] * beta[start + length]
            beta[start] += ahead
            for lang in range(chances.shape[1]):
                used[:, lang] += np.bincount(rows, alpha[start, :, lang] * ahead[:, lang], len(chances))
    return used


class Languages(NamedTuple):
    """Language names and the probability of each piece under each of them."""

    names: tuple[str, ...]
    chances: np.ndarray

    def log_probabilities(self, pieces: Pieces, words: list[str]) -> np.ndarray:
        """Natural logarithm of each word's probability under each language; 0 for words without letters."""
        total = np.zeros((len(words), len(self.names)))
        spelled = np.flatnonzero([bool(word) for word in words])
        for points, rows in by_length([filled(words[i]) for i in spelled]):
            # Each filler counts as a letter that is no piece.
            logs = -np.log(LEAST) * (points == ord(FILLER)).sum(1, keepdims=True)
            before = np.ones((1, len(points), len(self.names)))
            for start in range(0, points.shape[1], STRETCH):
                stretch = points[:, start + 1 - len(before):start + STRETCH]
                before = forward(pieces.lattice(stretch), self.chances, before)[-pieces.longest:]
                last = before[-1]
                logs, before = logs + np.log(last), before / last
            total[spelled[rows]] = logs
        return total


def fit(pieces: Pieces, texts: pa.Array, langs: list[str], rounds: int = EM_ROUNDS) -> Languages:
    """Piece probabilities from texts whose language is known."""
    names = tuple(sorted(set(langs)))
    words = split_words(texts)
    lang = np.array([names.index(name) for name in langs])[words.owner]
    counts = np.bincount(words.codes * len(names) + lang, minlength=len(words.vocabulary) * len(names))
    counts = counts.reshape(-1, len(names)).astype(float)
    letters = letters_of(words.vocabulary)
    owner = np.repeat(np.arange(len(letters)), [len(word) // STRETCH + 1 if word else 0 for word in letters])
    parts = [(START + word)[i:i + STRETCH] for word in letters if word for i in range(0, len(word) + 1, STRETCH)]
    chances = np.full((pieces.rows, len(names)), 1 / pieces.rows)
    for _ in range(rounds):
        chances[-2:] = [[LEAST], [0]]
        used = sum((expected(pieces.lattice(points), chances, counts[owner[rows]]) for points, rows in by_length(parts)),
                   np.zeros_like(chances))
        chances = np.maximum(used / np.maximum(used.sum(0), 1), LEAST)
    chances[-2:] = [[LEAST], [0]]
    return Languages(names, chances)


def sample(docs: DataFrame, key: str, text: str, lang: str, size: int) -> tuple[pa.Array, list[str]]:
    """About ``size`` texts of each language with their languages, chosen by a hash of the key."""
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("language sample"), "key"), 11) * F.lit(2.0 ** -53)
    table = known.join(F.broadcast(counts), "lang").filter(chance * F.col("n") < size).select("text", "lang").toArrow()
    return pa.concat_arrays([pa.array([], table.schema.field("text").type), *table["text"].chunks]), table["lang"].to_pylist()


def with_language(docs: DataFrame, known: DataFrame, into: str, carry: list[str], model_file: str | None = None,
                  size: int = SAMPLE, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Columns ``carry`` and a struct ``into``: the language and its probability among the known ones.

    The languages are learned from ``known``, the texts of ``docs`` are judged.
    """
    path = model_file or tokenizer_file()
    texts, langs = sample(known, key, text, lang, size)
    learned = docs.sparkSession.sparkContext.broadcast(fit(Pieces(path), texts, langs) if langs else None)

    def make() -> Callable[[pa.Array], list]:
        languages = learned.value
        if languages is None:
            return lambda texts: [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        pieces = Pieces(path)

        def measure(texts: pa.Array) -> list:
            words = split_words(texts)
            letters = letters_of(words.vocabulary)
            logs = languages.log_probabilities(pieces, letters)
            owner = words.owner
            scores = np.column_stack([np.bincount(owner, logs[words.codes, i], len(texts)) for i in range(logs.shape[1])])
            spelled = np.fromiter(map(bool, letters), bool, len(letters))[words.codes]
            written = np.bincount(owner, spelled, len(texts)) > 0
            best = scores.argmax(1)
            share = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
            return [[languages.names[i] if real else UNKNOWN for i, real in zip(best, written)], np.where(written, share, 0.0)]
        return measure

    return with_measures(docs, into, {"lang_pred": "string", "score": "double"}, make, carry, text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one in five takes no part in the learning."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT == 0
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", held.alias("held_out"))
    return with_language(docs, docs.filter("not held_out"), "found", ["doc_id", "held_out"]) \
        .select("doc_id", "held_out", "found.*")
