"""The hidden Markov model against sums over all paths of states."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tidecast.llm import language_model
from tidecast.llm.language_model import SMOOTHING, HiddenMarkovModel, score_texts


def _paths(model: HiddenMarkovModel, symbols: list[int]):
    """Every path of states through a text, with its probability."""
    for path in product(range(len(model.start)), repeat=len(symbols)):
        weight = model.start[path[0]] * model.emits[symbols[0], path[0]]
        for before, state, symbol in zip(path, path[1:], symbols[1:]):
            weight *= model.moves[before, state] * model.emits[symbol, state]
        yield path, weight


def _counts(model: HiddenMarkovModel, texts: list[list[int]], counted: list[list[int]], size: int):
    start, moves, emits = np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros((size, len(model.start)))
    for text, own in zip(texts, counted):
        total = sum(weight for _, weight in _paths(model, text))
        for path, weight in _paths(model, text):
            start[path[0]] += weight / total
            for before, state in zip(path, path[1:]):
                moves[before, state] += weight / total
            for word, state in zip(own, path):
                emits[word, state] += weight / total
    return start, moves, emits


@pytest.mark.parametrize("span, rows", [(2, 1), (5, 3), (128, 2048)])
def test_counts_cover_whole_texts_however_they_are_cut(monkeypatch, span, rows):
    monkeypatch.setattr(language_model, "SPAN", span)
    monkeypatch.setattr(language_model, "ROWS", rows)
    rng = np.random.default_rng(1)
    model = HiddenMarkovModel(
        np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), rng.dirichlet(np.ones(4), 2).T
    )
    sizes = np.array([1, 11, 3, 10, 1, 7])
    texts = [rng.integers(0, 4, n).tolist() for n in sizes]
    opens = np.zeros(sizes.sum(), bool)
    opens[np.cumsum(sizes) - sizes] = True
    stream = np.concatenate(texts)
    for found, exact in zip(model.expected_counts(stream, opens), _counts(model, texts, texts, 4)):
        np.testing.assert_allclose(found, exact)
    exact = [np.log(sum(weight for _, weight in _paths(model, text))) for text in texts]
    np.testing.assert_allclose(model.log_likelihood(stream, sizes), exact)


def test_every_training_word_has_its_own_emissions(spark, monkeypatch):
    # One token in four is needed for a symbol of its own, so only "a" and the end have one.
    monkeypatch.setattr(language_model, "VOCABULARY", 4)
    texts = ["a b a c a", "c a a", "A d b a", None]
    unseen = ["a new b d", "c new new"]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(unseen, 10)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, "doc_id < 10", states=2, rounds=1).collect()}

    ids = {"\n": 0, "a": 1, "b": 2, "c": 3, "d": 4, "new": 5}
    coded = [[ids[w] for w in (t or "").lower().split()] + [0] for t in texts + unseen]
    seen = Counter(i for text in coded[:4] for i in text)
    tied = np.array([seen[0], seen[1], seen[2] + seen[3] + seen[4]], float)
    first = HiddenMarkovModel.initial(tied, 2)
    start, moves, emits = _counts(first, [[min(i, 2) for i in text] for text in coded[:4]], coded[:4], 6)
    start, moves, emits = start + SMOOTHING, moves + SMOOTHING, emits + SMOOTHING / 2
    last = HiddenMarkovModel(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
    for doc_id, text in zip([0, 1, 2, 3, 10, 11], coded):
        exact = np.log10(sum(weight for _, weight in _paths(last, text)))
        assert found[doc_id].score == pytest.approx(exact, rel=1e-5)
        assert found[doc_id].n_known == sum(i != 5 for i in text)
        base = sum(np.log10((seen[i] + 0.1) / (sum(seen.values()) + 0.1 * 6)) for i in text)
        assert found[doc_id].base_score == pytest.approx(base)


def test_rare_words_travel_singly(spark):
    """Gathering them per text before they meet would send every part of a list on its own."""
    docs = spark.createDataFrame([(1, "made up words"), (2, "other words")], "doc_id long, text string")
    plan = score_texts(docs, rounds=1)._jdf.queryExecution().optimizedPlan().toString()
    gathered = plan.index("collect_list")
    assert "RepartitionByExpression" in plan[gathered:] and "array(" in plan[gathered:]
