"""Sums over all segmentations of a word against a plain recursion, and expected pieces against slopes of the sums."""

from __future__ import annotations

import numpy as np
import pytest

from dialtone.llm.language import PieceModel

PIECES = ["a", "b", "ab", "ba", "abb", "▁a", "▁"]
P = np.vstack([np.random.default_rng(0).uniform(0.05, 0.2, (len(PIECES), 2)), np.full((1, 2), 1e-7)])
WORDS = ["▁", "▁a", "▁abc", "▁abbab", "▁cabbac", "▁ababbabbac", "▁" + "abbac" * 5]


def plain_sum(word):
    sums = [np.ones(2)]
    for to in range(1, len(word) + 1):
        cuts = ((at, word[at:to]) for at in range(to))
        sums.append(sum(sums[at] * P[PIECES.index(x)] if x in PIECES else sums[at] * P[-1] * (len(x) == 1) for at, x in cuts))
    return sums[-1]


def test_probabilities_are_sums_over_all_segmentations():
    got = PieceModel(["x", "y"], PIECES, P).log_probabilities(WORDS)
    assert np.allclose(got, [np.log(plain_sum(w)) for w in WORDS])


def test_a_very_long_word_keeps_a_finite_score():
    assert np.isfinite(PieceModel(["x", "y"], PIECES, P).log_probabilities(["▁" + "abc" * 3000])).all()


@pytest.mark.parametrize("word", WORDS)
def test_expected_pieces_are_slopes_of_the_log_probability(word):
    model, step = PieceModel(["x", "y"], PIECES, P), 1e-6
    used = model.expected_pieces([word], np.array([1.0]))
    for i in range(len(P)):
        moved = P.copy()
        moved[i] *= np.exp(step)
        slope = (PieceModel(["x", "y"], PIECES, moved).log_probabilities([word]) - model.log_probabilities([word])) / step
        assert np.allclose(used[i], slope[0], atol=1e-4)
