"""The model of purchases and dropout against plain sums over everything that can happen."""

from __future__ import annotations

from itertools import product

import numpy as np

from martlet.operators import dropout

PARAMS = (1.3, 0.8, 0.7, 2.9)


def _grid(a, b, n=4000):
    """Chances and their weights under a beta distribution."""
    p = (np.arange(n) + 0.5) / n
    weight = p ** (a - 1) * (1 - p) ** (b - 1)
    return p, weight / weight.sum()


def test_chances_of_all_histories_add_up_to_one():
    n = 6
    seen = [[n, sum(h), max((k + 1 for k in range(n) if h[k]), default=0)] for h in product([0, 1], repeat=n)]
    assert np.isclose(np.exp(dropout.log_likelihood(PARAMS, *np.array(seen).T)).sum(), 1)


def test_expected_months_equal_a_sum_over_all_customers():
    (buy, buy_weight), (leave, leave_weight) = _grid(2.5, 3.0), _grid(2.0, 5.0)
    months, active, last, ahead = 5, 2, 3, 4
    moment = lambda hits, misses: (buy**hits * (1 - buy) ** misses) @ buy_weight
    gone_after = lambda m: (leave * (1 - leave) ** m) @ leave_weight
    stays = lambda m: ((1 - leave) ** m) @ leave_weight
    seen = moment(active, months - active) * stays(months) + sum(moment(active, m - active) * gone_after(m) for m in range(last, months))
    want = moment(active + 1, months - active) * sum(stays(months + k) for k in range(1, ahead + 1)) / seen
    got = dropout.expected_months((2.5, 3.0, 2.0, 5.0), *np.array([[months], [active], [last]]), ahead)
    assert np.isclose(got[0], want, rtol=1e-4)


def test_fit_finds_how_customers_were_drawn():
    # Invented customers whose chances to buy and to leave are known.
    pick, n, months = np.random.default_rng(7), 40_000, 18
    buy, leave = pick.beta(2, 3, n), pick.beta(1.5, 12, n)
    here = pick.random((n, months)) >= leave[:, None]
    bought = (pick.random((n, months)) < buy[:, None]) & np.logical_and.accumulate(here, axis=1)
    last = np.where(bought.any(1), months - bought[:, ::-1].argmax(1), 0)
    seen, customers = np.unique(np.stack([np.full(n, months), bought.sum(1), last]), axis=1, return_counts=True)
    a, b, c, d = dropout.fit(*seen, customers.astype(float))
    assert abs(a / (a + b) - 2 / 5) < 0.02 and abs(c / (c + d) - 1.5 / 13.5) < 0.02


def test_no_customers_and_new_customers():
    none = np.empty((3, 0), np.int64)
    assert len(dropout.expected_months(dropout.fit(*none, np.empty(0)), *none, 6)) == 0
    new = np.zeros((3, 1), np.int64)
    assert 0 < dropout.expected_months(dropout.fit(*new, np.ones(1)), *new, 6)[0] <= 6
