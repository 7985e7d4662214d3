from __future__ import annotations

import numpy as np

from phrasescope.llm import eliasfano


def test_sequences_give_and_find_every_value():
    draw = np.random.default_rng(1)
    for size, most in ((0, 10), (1, 1), (5, 6), (1000, 1010), (1000, 1 << 40), (20_000, 1 << 55), (3000, 1 << 20)):
        values = np.unique(draw.integers(0, most, size))
        made = eliasfano.EliasFano.build(values)
        assert (made.get(np.arange(len(values))) == values).all()
        assert (made.find(values) == np.arange(len(values))).all()
        others = np.setdiff1d(draw.integers(0, 2 * most, 500), values)
        assert (made.find(others) == -1).all()


def test_quantised_values_stay_close():
    values = np.random.default_rng(2).normal(size=50_000)
    codes, book = eliasfano.quantised(values)
    assert np.abs(book[codes] - values).mean() < 0.02
