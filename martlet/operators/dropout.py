"""Purchases and dropout of customers, month by month.

A customer who is still active buys in a month with a chance of their own, and leaves for good before a
month with another chance of their own. Both chances vary between customers by a beta distribution. How
often and how recently customers bought is all that the model needs, so it is fitted on a histogram of
these, which grows with the calendar and not with the number of customers.
"""

from __future__ import annotations

from math import exp, lgamma, log

import numpy as np

#: Steps of the search on the logarithm of a parameter: the first, and the one that ends it.
_FIRST_STEP, _LAST_STEP = 1.0, 0.005
#: Bounds of the parameters, within which the likelihood is stable in double precision.
_LEAST, _MOST = 1e-3, 1e4


def _log_beta_ratio(a: float, b: float, hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
    """Log of the mean of p**hits * (1 - p)**misses for p from the beta distribution of ``a`` and ``b``."""
    top = int((hits + misses).max(initial=0)) + 1
    table = lambda start: np.array([lgamma(start + k) - lgamma(start) for k in range(top)])
    return table(a)[hits] + table(b)[misses] - table(a + b)[hits + misses]


def log_likelihood(params: tuple, months: np.ndarray, active: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Log chance of each history: ``active`` months with purchases out of ``months``, the latest in month ``last`` (0: none)."""
    a, b, c, d = params
    total = np.exp(_log_beta_ratio(a, b, active, months - active) + _log_beta_ratio(c, d, np.zeros_like(months), months))
    for pause in range(int((months - last).max(initial=0))):
        left = last + pause < months  # gone after this many months without a purchase
        end = np.where(left, last + pause, active)
        gone = np.exp(_log_beta_ratio(a, b, active, end - active) + _log_beta_ratio(c, d, np.ones_like(end), end))
        total += np.where(left, gone, 0.0)
    return np.log(np.maximum(total, 1e-300))


def fit(months: np.ndarray, active: np.ndarray, last: np.ndarray, customers: np.ndarray) -> tuple[float, float, float, float]:
    """The parameters of greatest likelihood: two of the chance to buy, two of the chance to leave.

    Each parameter in turn is raised or lowered while that helps, by ever smaller steps."""
    score = lambda at: float(customers @ log_likelihood(tuple(np.exp(at)), months, active, last))
    at, step = np.zeros(4), _FIRST_STEP
    best = score(at)
    # Mean and spread of either chance, rather than its two parameters, are what the data tell apart.
    moves = np.array([[1, 1, 0, 0], [1, -1, 0, 0], [0, 0, 1, 1], [0, 0, 1, -1]], float)
    while step > _LAST_STEP:
        improved = False
        for move in np.concatenate([moves, -moves]):
            tried = np.clip(at + step * move, log(_LEAST), log(_MOST))
            value = score(tried)
            if value > best + 1e-9 * abs(best):
                at, best, improved = tried, value, True
        step = step if improved else step / 2
    return tuple(exp(x) for x in at)


def expected_months(params: tuple, months: np.ndarray, active: np.ndarray, last: np.ndarray, ahead: int) -> np.ndarray:
    """Months with purchases that customers of each history can be expected to have in the next ``ahead`` months."""
    a, b, c, d = params
    buys = _log_beta_ratio(a, b, active + 1, months - active)
    stays = sum(np.exp(buys + _log_beta_ratio(c, d, np.zeros_like(months), months + k)) for k in range(1, ahead + 1))
    return stays / np.exp(log_likelihood(params, months, active, last))
