"""Trained operators, by their accuracy on documents that they didn't learn from."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from classlake.llm import co_training, piece_language, recurrent_lm
from classlake.llm.rows import read
from classlake.llm.token_fertility import tokenizer_file


def test_languages_of_held_out_documents(spark, sf001):
    docs = read(spark, sf001, "documents").select("doc_id", "lang")
    found = piece_language.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_forward_sums_all_segmentations():
    """With pieces a, b and ab, the word ab has two segmentations."""
    chances = np.array([[0.2], [0.3], [0.1], [0.0]])
    tables = [np.array([[0, 1]]), np.array([[2]])]
    assert np.isclose(piece_language.forward(tables, chances)[-1, 0, 0], 0.2 * 0.3 + 0.1)
    used = piece_language.expected(tables, chances, np.array([[1.0]]))
    assert np.allclose(used[:3, 0], [0.06 / 0.16, 0.06 / 0.16, 0.1 / 0.16])


def test_words_of_any_length_are_scored_over_all_segmentations():
    """Made-up words, each summed piece by piece in plain Python."""
    pieces = piece_language.Pieces(tokenizer_file())
    rng = np.random.default_rng(3)
    chances = rng.random((pieces.rows, 2)) * 0.01
    chances[-2:] = [[piece_language.LEAST], [0]]
    languages = piece_language.Languages(("a", "b"), chances)
    syllables = ["inter", "nation", "al", "ization", "ß", "x", "straße", "Ω", "ment", "über"]
    words = ["", "a", "internationalization"] + ["".join(rng.choice(syllables, n)) for n in (4, 5, 6, 15, 60, 300)]
    words += [("internationalization" * 5)[:n] for n in range(20, 75)]

    def row(part: str) -> int:
        return int(pieces.lattice(np.array([[ord(c) for c in part]], np.uint64))[len(part) - 1][0, 0])

    def plain(word: str) -> list[float]:
        word, out = piece_language.START + word, []
        rows = {(i, j): row(word[i:j]) for j in range(len(word) + 1) for i in range(max(0, j - pieces.longest), j)}
        for language in range(2):
            sums = [Fraction(1)]
            for end in range(1, len(word) + 1):
                sums.append(sum(sums[i] * Fraction(chances[rows[i, end], language]) for i in range(max(0, end - pieces.longest), end)))
            out.append(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))
        return out

    got = languages.log_probabilities(pieces, words)
    assert np.allclose(got, [plain(word) if word else [0, 0] for word in words], rtol=1e-10)


def test_sources_with_the_same_letters_differ():
    views = co_training.page_view(pa.array(["text"] * 4), pa.array(["ab", "ba", None, "ab"]), pa.array(["en"] * 4))
    assert len({tuple(row) for row in views}) == 3 and tuple(views[0]) == tuple(views[3])


def test_quality_of_documents_without_labels(spark, sf001):
    labels = read(spark, sf001, "labels")
    held = labels.filter("doc_id % 3 = 0")
    scored = co_training.with_quality(read(spark, sf001, "documents"), labels.filter("doc_id % 3 > 0"), "scored", ["doc_id"])
    rows = scored.join(held, "doc_id").select("scored.kept", "quality").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.9 and np.mean(bad) < 0.5


def test_surest_documents_are_found_among_all(spark):
    """Of 9,000 made-up texts without labels, the few with the most marks are called bad, and as many plain ones good."""
    docs = spark.range(9_000).selectExpr("id key", "concat(repeat('ab ', 40), repeat('#', int(id % 900))) text",
                                         "'s' source", "'en' lang")
    weights = np.zeros(co_training.PAGE, np.float32)
    weights[co_training.SOURCES + co_training.LANGUAGES + 1] = -10
    views = co_training.View(np.zeros(co_training.PAIRS, np.float32), 0.0), co_training.View(weights, 0.0)
    pool = co_training.Pool(co_training.described(docs), docs.filter("key < 900").select("key"))
    now, x, labels = pool.surest([], views, 0.5)
    marks, called = x[:, co_training.PAIRS + co_training.SOURCES + co_training.LANGUAGES + 1], labels[1]
    assert abs((called == 0).sum() - 202) < 30 and abs((called == 1).sum() - 202) < 30
    assert marks[called == 0].min() > np.sqrt(870 / 990) * 4 and marks[called == 1].max() < np.sqrt(30 / 150) * 4
    _, x, labels = pool.surest([now], views, 0.5)
    later = x[:, co_training.PAIRS + co_training.SOURCES + co_training.LANGUAGES + 1]
    assert later[labels[1] == 0].max() <= marks[called == 0].min() + 0.01


def test_recurrent_model_beats_word_counts(spark, sf001):
    total = recurrent_lm.document_likelihood(spark, sf001).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_gradients_agree_with_differences():
    """Backpropagation through a window, against small changes of the weights."""
    import pyarrow as pa
    counts = recurrent_lm.Counts(pa.array(["a", "b"]), np.array([5, 3]), 10, 3, 2, np.full(recurrent_lm.ENDINGS, 0.1))
    net = recurrent_lm.Network.fresh(counts)
    net.arrays = [a.astype(float) for a in net.arrays]
    place, last, words = counts.encode(pa.array(["a b a x b", "b b"]))
    lanes, = recurrent_lm.laid_out(place, last, words.sizes)
    seen = {}
    net.move = lambda i, gradient, at: seen.update({i: (gradient, at)})
    state = np.zeros((lanes.inputs.shape[1], recurrent_lm.STATE))
    real = lanes.document >= 0
    net.learn(lanes.inputs, lanes.fresh, state, lanes.classes, lanes.members, real)
    for i, at in ((0, (0, 5)), (1, (3, 40)), (1, (3, 70)), (2, (4, 0)), (3, (0, 2, 1))):
        values = []
        for change in (1e-2, -1e-2):
            net.arrays[i][at] += change
            values.append(recurrent_lm.log_probabilities(net, lanes, 2).sum() / real.sum())
            net.arrays[i][at] -= change
        gradient, rows = seen[i]
        got = gradient[np.flatnonzero(rows == at[0])[0], at[1]] if i == 0 else gradient[at]
        assert np.isclose(got, (values[0] - values[1]) / 2e-2, rtol=0.05, atol=1e-5), i


def test_scores_do_not_depend_on_other_texts():
    """A long text keeps its state over all windows, alone or beside many short ones."""
    import pyarrow as pa
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["a", "b", "x"], n)) for n in (5_000, 700, *rng.integers(0, 40, 500))]
    counts = recurrent_lm.Counts(pa.array(["a", "b"]), np.array([5, 3]), 10, 3, 2, np.full(recurrent_lm.ENDINGS, 0.1))
    net = recurrent_lm.Network.fresh(counts)

    def scores(some: list[str]) -> np.ndarray:
        place, last, words = counts.encode(pa.array(some))
        return sum(recurrent_lm.log_probabilities(net, lanes, len(some)) for lanes in recurrent_lm.laid_out(place, last, words.sizes))

    together = scores(texts)
    assert np.allclose(together[:40], [scores([text])[0] for text in texts[:40]], rtol=1e-4)


def test_scoring_keeps_one_step_of_the_network():
    """Only training needs what happened at each step; the states are the same without it."""
    counts = recurrent_lm.Counts(pa.array(["a", "b"]), np.array([5, 3]), 10, 3, 2, np.full(recurrent_lm.ENDINGS, 0.1))
    net = recurrent_lm.Network.fresh(counts)
    rng = np.random.default_rng(5)
    inputs, fresh = rng.integers(0, recurrent_lm.NAMED, (20, 7)), rng.random((20, 7)) < 0.2
    state = rng.random((7, recurrent_lm.STATE)).astype(np.float32)
    states, kept = net.read(inputs, fresh, state)
    taught, all_kept = net.read(inputs, fresh, state, learn=True)
    assert np.array_equal(states, taught)
    assert {len(part) for part in kept[:-1]} == {1} and {len(part) for part in all_kept} == {20}
