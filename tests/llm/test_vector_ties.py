"""Ties among very negative inner products."""

import numpy as np

from keelson.llm.vector_search import search


def test_tied_negative_scores_go_to_the_smallest_ids():
    data = np.full((140, 2), [-100_000, 0])
    found = search(np.array([[100_000, 0]]), np.array([0]), data, np.arange(1, 141), 10)
    assert sorted((int(i), int(score)) for _, i, score in found) == [(i, -(10**10)) for i in range(1, 11)]
