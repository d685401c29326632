"""Upper tail of the hypergeometric distribution, row by row in NumPy."""

from __future__ import annotations

from math import exp, lgamma

import numpy as np

#: Terms added at a time.
STEP = 4096


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def _run(first: int, last: int, total: int, marked: int, drawn: int) -> float:
    """Probability of ``first`` marked ones and of all numbers from there to ``last``, which must lead away from the mode."""
    term = exp(_log_choose(marked, first) + _log_choose(total - marked, drawn - first) - _log_choose(total, drawn))
    whole, at, way = term, first, 1 if last >= first else -1
    while at != last and term > whole * 1e-17:
        i = np.arange(at, at + way * min(STEP, abs(last - at)), way, dtype=float)
        if way > 0:
            ratio = (marked - i) * (drawn - i) / ((i + 1) * (total - marked - drawn + i + 1))
        else:
            ratio = i * (total - marked - drawn + i) / ((marked - i + 1) * (drawn - i + 1))
        terms = term * np.cumprod(ratio)
        whole, term, at = whole + float(terms.sum()), float(terms[-1]), at + way * len(i)
    return whole


def at_least(found: int, total: int, marked: int, drawn: int) -> float:
    """Chance that ``drawn`` of ``total`` things, taken without replacement, hold at least ``found`` of the ``marked`` ones."""
    fewest, most = max(0, drawn + marked - total), min(drawn, marked)
    if found <= fewest:
        return 1.0
    if found > most:
        return 0.0
    if found > (drawn + 1) * (marked + 1) / (total + 2):  # beyond the mode
        return min(1.0, _run(found, most, total, marked, drawn))
    return max(0.0, 1.0 - _run(found - 1, fewest, total, marked, drawn))
