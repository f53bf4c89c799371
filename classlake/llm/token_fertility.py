"""Quality rules from how well a public tokeniser fits a text.

Natural text in a script the vocabulary covers costs a predictable number of
tokens.  Noise, encoded data and loops do not: they break into single
characters or bytes, or repeat few tokens.  Each document gets three
measures - characters per token, the share of byte-fallback tokens and the
entropy of its tokens - and is rejected when one lies outside the band of its
main script.  Plain counts (words, symbols, repeated lines and phrases) come
with it, and very short or highly repetitive documents fail outright.

Every document yields one row.  Null, empty and blank texts have no words and
fail the length rule.  Repeated rows are judged alike.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from classlake.llm.rows import Words, free_name, read, split_words, with_measures

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

#: First code point of each stretch of scripts, and the script it belongs to.
SCRIPT_STARTS = {0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "other", 0x0590: "hebrew",
                 0x0600: "arabic", 0x0780: "other", 0x0900: "indic", 0x0E00: "thai", 0x0E80: "other",
                 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other",
                 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul",
                 0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han", 0x32000: "other"}


@dataclass(frozen=True)
class Band:
    """Accepted range of the three measures for texts of one script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: Latin text runs at two to five characters per token; other scripts split
#: finer and fall back to bytes more often.
BANDS = {"latin": Band(1.6, 8.0, 0.10, 4.5),
         "cyrillic": Band(1.2, 7.0, 0.15, 4.5),
         "greek": Band(0.8, 6.0, 0.30, 4.0),
         "other": Band(0.25, 8.0, 0.95, 3.0)}

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "script": "string",
          "n_tokens": "long", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double"}


def covered_by_repeats(words: list) -> int:
    """Words inside a three-word window that occurs at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def repeated_words(words: Words) -> list[int]:
    """``covered_by_repeats`` of each text; hashes tell which texts have a repeated window at all."""
    codes, owner = words.codes.astype(np.uint64), words.owner
    mix = np.uint64(0x9E3779B97F4A7C15)
    windows = (((codes[:-2] * mix) ^ codes[1:-1]) * mix ^ codes[2:]) * mix
    windows = windows[owner[:-2] == owner[2:]] if len(codes) > 2 else codes[:0]
    of = owner[:-2][owner[:-2] == owner[2:]] if len(codes) > 2 else owner[:0]
    keys = (windows ^ of.astype(np.uint64)) * mix
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    counts, ends = [0] * len(words.sizes), np.cumsum(words.sizes)
    for i in set(of[order][1:][same].tolist()) | set(of[order][:-1][same].tolist()):
        counts[i] = covered_by_repeats(words.codes[ends[i] - words.sizes[i]:ends[i]].tolist())
    return counts


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def main_script(text: str) -> str:
    """The script most letters-and-marks of the text belong to; ASCII counts as Latin."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    points = points[(points > 0x7F) | ((points | 32) - 97 < 26)]
    starts = np.fromiter(SCRIPT_STARTS, np.uint32)
    found = np.bincount(np.searchsorted(starts, points, side="right") - 1, minlength=len(starts))
    totals: Counter = Counter()
    for name, n in zip(SCRIPT_STARTS.values(), found.tolist()):
        totals[name] += n
    return max(totals, key=totals.get)


class Vocabulary:
    """A public vocabulary, and the measures of texts under it."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        self.is_byte = np.fromiter(map(self.model.is_byte, range(size)), bool, size)

    def measures(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: number of tokens, share of byte tokens and entropy of the tokens in bits.

        Each different word is encoded once, and its tokens count as often as it occurs.
        """
        texts, size = len(words.sizes), len(self.is_byte)
        encoded = self.model.encode(words.vocabulary.to_numpy(zero_copy_only=False).tolist(), num_threads=1)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids, starts = np.fromiter(chain.from_iterable(encoded), np.int64), np.cumsum(lengths) - lengths
        sizes = lengths[words.codes]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens = ids[np.repeat(starts[words.codes], sizes) + inside]
        owner = np.repeat(words.owner, sizes)
        totals = np.bincount(owner, minlength=texts)
        n = np.maximum(totals, 1)
        pairs = np.sort(owner * size + tokens)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(first, append=len(pairs))
        spread = np.bincount(pairs[first] // size, counts * np.log2(counts), texts)
        return totals, np.bincount(owner, self.is_byte[tokens], texts) / n, np.log2(n) - spread / n


def measure_with(model_file: str, bands: dict[str, Band]) -> Callable[[pa.Array], tuple]:
    """The function that turns texts into the values of ``FIELDS``, a list for each."""
    vocabulary = Vocabulary(model_file)

    def measure(column: pa.Array) -> tuple:
        words = split_words(column)
        texts = [text or "" for text in column.to_pylist()]
        chars = [len(text) - sum(map(text.count, BLANKS)) for text in texts]
        repeats = repeated_words(words)
        failed = [n < MIN_WORDS or r > MAX_REPEAT_SHARE * n for n, r in zip(words.sizes.tolist(), repeats)]
        scripts = list(map(main_script, texts))
        tokens, byte_share, entropy = vocabulary.measures(words)
        per_token = np.array(chars) / np.maximum(tokens, 1)
        fits = [band.min_chars_per_token <= ratio <= band.max_chars_per_token
                and share <= band.max_byte_share and bits >= band.min_entropy
                for band, ratio, share, bits in zip((bands.get(s, bands["other"]) for s in scripts),
                                                    per_token.tolist(), byte_share.tolist(), entropy.tolist())]
        return (words.sizes, chars, [sum(map(text.count, SYMBOLS)) for text in texts],
                list(map(repeated_lines, texts)), repeats, failed,
                [fit and not fail for fit, fail in zip(fits, failed)], scripts, tokens, per_token, byte_share, entropy)

    return measure


def tokenizer_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_fertility(docs: DataFrame, into: str, carry: list[str], model_file: str | None = None,
                   bands: dict[str, Band] | None = None) -> DataFrame:
    """Columns ``carry`` and a struct ``into`` holding the counts, the measures and the verdict."""
    def make():
        return measure_with(model_file or tokenizer_file(), bands or BANDS)

    return with_measures(docs, into, FIELDS, make, carry)


def keep_fitting(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    verdict = free_name(docs, "fertility")
    judged = with_fertility(docs, verdict, docs.columns, **options)
    return judged.filter(judged[verdict]["kept"]).drop(verdict)


def document_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokeniser measures and the verdict of every document."""
    return with_fertility(read(spark, data_dir, "documents"), "fertility", ["doc_id"]).select("doc_id", "fertility.*")
