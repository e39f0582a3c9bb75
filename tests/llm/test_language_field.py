"""The conditional random field of language labels, against brute force. All words are made up for the tests."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np

from rxpulse.llm.language import Batch, word_features


def test_forward_backward_equals_the_sum_over_all_label_paths():
    rng, lengths, labels = np.random.default_rng(2), np.array([3, 1, 5, 3]), 3
    scores, switch = rng.normal(0, 2, (lengths.sum(), labels)), rng.normal(0, 2, (labels, labels))
    found, moves = Batch(lengths).marginals(scores, switch)
    expected, expected_moves, start = np.zeros_like(scores), np.zeros_like(switch), 0
    for n in lengths:
        paths = list(product(range(labels), repeat=int(n)))
        weights = np.array([sum(scores[start + t, y] for t, y in enumerate(p)) + sum(switch[m] for m in pairwise(p)) for p in paths])
        for path, share in zip(paths, np.exp(weights) / np.exp(weights).sum(), strict=True):
            for t, y in enumerate(path):
                expected[start + t, y] += share
            for move in pairwise(path):
                expected_moves[move] += share
        start += n
    assert np.allclose(found, expected) and np.allclose(moves, expected_moves)


def test_features_cover_the_whole_of_a_long_word():
    features = word_features("A" * 40 + "xyz")
    assert {">z", ">yz", ">xyz", "<aaa", "Axy".lower(), "yz$"} <= set(features) and len(features) == 6 + 43
