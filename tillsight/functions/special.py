"""Log-gamma, digamma and trigamma on NumPy arrays.

Used on the driver for the parts of the model likelihoods that depend only on
the small histogram of purchase counts (one entry per distinct count).
"""

from __future__ import annotations

import math

import numpy as np

_lgamma = np.vectorize(math.lgamma, otypes=[float])


def lgamma(x) -> np.ndarray:
    return _lgamma(np.asarray(x, dtype=float))


def digamma(x) -> np.ndarray:
    """psi(x) for x > 0: upward recurrence to x >= 6, then the asymptotic series."""
    xx = np.array(x, dtype=float, copy=True)
    res = np.zeros_like(xx)
    mask = xx < 6.0
    while mask.any():
        res[mask] -= 1.0 / xx[mask]
        xx[mask] += 1.0
        mask = xx < 6.0
    f = 1.0 / (xx * xx)
    series = f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f * (1 / 132)))))
    return res + np.log(xx) - 0.5 / xx - series


def trigamma(x) -> np.ndarray:
    """psi'(x) for x > 0: recurrence to x >= 6, then the asymptotic series."""
    xx = np.array(x, dtype=float, copy=True)
    res = np.zeros_like(xx)
    mask = xx < 6.0
    while mask.any():
        res[mask] += 1.0 / (xx[mask] * xx[mask])
        xx[mask] += 1.0
        mask = xx < 6.0
    f = 1.0 / (xx * xx)
    series = (1.0 / xx + f / 2.0
              + f / xx * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f * (1 / 30 - f * 5 / 66)))))
    return res + series
