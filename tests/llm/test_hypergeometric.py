"""Draws without return keep their law beyond the bound of numpy's generator."""

from math import comb

import numpy as np
import pytest

from vitals.llm.sharding import draw, hypergeometric, matrix_row


@pytest.mark.parametrize(("good", "bad", "n"), [(60, 90, 50), (60, 90, 110), (5, 200, 40), (30, 40, 20)])
def test_draws_follow_the_exact_law(good, bad, n):
    rng, draws = np.random.default_rng(1), 20_000
    seen = np.bincount([hypergeometric(good, bad, n, rng, limit=0) for _ in range(draws)], minlength=good + 1)
    law = np.array([comb(good, k) * comb(bad, n - k) / comb(good + bad, n) if k <= n else 0 for k in range(good + 1)])
    assert not seen[law == 0].any()
    assert np.abs(np.cumsum(seen) / draws - np.cumsum(law)).max() < 0.015  # Kolmogorov distance; chance exceeds it once in 4,000 runs


@pytest.mark.parametrize(("good", "bad", "n"), [(0, 90, 50), (90, 0, 50), (60, 90, 0), (60, 90, 150)])
def test_draws_without_choice(good, bad, n):
    rng = np.random.default_rng(2)
    assert hypergeometric(good, bad, n, rng, limit=0) == (n if not bad else good if n == good + bad else 0)


def test_matrix_over_a_million_million_rows():
    parts, buckets = np.array([4 * 10**11, 1, 6 * 10**11]), np.array([5 * 10**11, 3 * 10**11, 2 * 10**11 + 1])
    matrix = np.array([matrix_row(parts, buckets, i, seed=3) for i in range(3)])
    assert (matrix >= 0).all() and (matrix.sum(axis=1) == parts).all() and (matrix.sum(axis=0) == buckets).all()
    expected = np.outer(parts / parts.sum(), buckets)
    assert np.abs(matrix - expected).max() < 10 * 10**6  # standard deviations are below 250,000
    assert draw(buckets, int(parts[0]), np.random.default_rng(4)).sum() == parts[0]
