"""The language model against sums over all state paths, on numbers and words that the tests make up."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from odocheck.llm import hidden_markov as hmm


def made_up_model(states: int = 3, symbols: int = 7) -> hmm.Model:
    rng = np.random.default_rng(4)
    return hmm.Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(symbols), states).T)


def paths(model: hmm.Model, text):
    """Every path of states with its probability together with the text."""
    for path in product(range(len(model.start)), repeat=len(text)):
        chance = model.start[path[0]] * model.emit[text[0], path[0]]
        for (a, b), symbol in zip(zip(path, path[1:]), text[1:]):
            chance *= model.move[a, b] * model.emit[symbol, b]
        yield path, chance


def test_likelihood_is_the_sum_over_all_paths():
    model, texts = made_up_model(), [[0], [3, 3, 1, 6], [5, 0, 2, 4, 6], [2, 1]]
    ends = np.cumsum([0, *map(len, texts)])
    got = hmm.log10_likelihood(model, np.concatenate(texts), ends)
    assert got == pytest.approx([np.log10(sum(c for _, c in paths(model, t))) for t in texts])


def test_expected_counts_are_those_of_all_paths():
    model, texts = made_up_model(), [[0], [3, 3, 1, 6], [5, 0, 2, 4, 6]]
    ends, symbols = np.cumsum([0, *map(len, texts)]), np.concatenate(texts)
    first, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((10, 3))
    for start, text in zip(ends, texts):
        whole = sum(c for _, c in paths(model, text))
        for path, chance in paths(model, text):
            first[path[0]] += chance / whole
            np.add.at(moves, (path[:-1], path[1:]), chance / whole)
            np.add.at(emitted, (start + np.arange(len(text)), path), chance / whole)
    for size, around in ((10, 0), (2, 5)):  # in one piece, and in windows that see all of the text around them
        got = hmm.expected_counts(model, symbols, hmm.windows(ends, size, around))
        order = np.argsort(got[2])
        assert got[2][order].tolist() == list(range(10))
        if size == 10:
            assert np.allclose(got[0], first) and np.allclose(got[1], moves) and np.allclose(got[3][order], emitted)
        assert got[1].sum() == pytest.approx(7) and got[0].sum() == pytest.approx(3)


def test_rare_words_have_states_of_their_own(spark):
    # Two made-up kinds of text; nearly all words are rare.
    rng = random.Random(5)
    kinds = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    texts = [" ".join(rng.choices(kinds[i % 2], k=40)) for i in range(400)]
    texts += ["a1 b1 never", None, " ".join(kinds[0] * 50)]
    df = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean").repartition(3)
    few = {r.doc_id: r for r in hmm.language_model_scores(df, frequent=20).collect()}
    all_ = {r.doc_id: r for r in hmm.language_model_scores(df).collect()}
    assert all(few[i][:5] == all_[i][:5] and few[i].base_score == pytest.approx(all_[i].base_score) for i in range(len(texts)))
    held = [r for i, r in few.items() if r.held_out and i < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_probabilities_of_a_state_add_up_to_one(spark):
    rng = random.Random(6)
    df = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(90)}" for _ in range(20)), False) for i in range(50)], "doc_id long, text string, held_out boolean")
    vocab = hmm.vocabulary(hmm.count_words(df), 50, 30)
    encoded = hmm.encode(df, vocab)
    model = hmm.train(encoded, vocab, rounds=2)
    words = hmm.rare_words(encoded, vocab, model)
    rows = words.collect()
    assert len(rows) == vocab.distinct - 1 - 30 and sum(r.n for r in rows) == 1000 - vocab.counts.sum()
    n, shares = np.array([(r.n, r.shares) for r in [*rows, type("Unknown", (), {"n": 0, "shares": 0})]]).T
    assert hmm.among_rare(n, shares, hmm.state_totals(words, 6), vocab).sum(axis=0) == pytest.approx(np.ones(6))
