"""Vectorized special functions for model likelihoods evaluated inside tasks.

``lgamma`` uses the Lanczos approximation (g = 7, nine coefficients), with the
reflection formula below 0.5; relative error is about 1e-15.  ``hyp2f1``
sums the Gauss hypergeometric series term by term, which converges for
``0 <= z < 1``, the only range the purchase models need.
"""

from __future__ import annotations

import numpy as np

# Lanczos approximation coefficients for g = 7, n = 9 (the published standard set).
_LANCZOS_G = 7.0
_LANCZOS = np.array([
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
])
_HALF_LOG_2PI = 0.5 * np.log(2.0 * np.pi)


def _lgamma_right(z: np.ndarray) -> np.ndarray:
    z = z - 1.0
    s = np.full_like(z, _LANCZOS[0])
    for i in range(1, len(_LANCZOS)):
        s = s + _LANCZOS[i] / (z + i)
    t = z + _LANCZOS_G + 0.5
    return _HALF_LOG_2PI + (z + 0.5) * np.log(t) - t + np.log(s)


def lgamma(z) -> np.ndarray:
    """log |Gamma(z)| for positive z (elementwise)."""
    z = np.asarray(z, dtype="float64")
    out = np.empty_like(z)
    small = z < 0.5
    if np.any(~small):
        out[~small] = _lgamma_right(z[~small])
    if np.any(small):
        zs = z[small]
        out[small] = np.log(np.pi / np.abs(np.sin(np.pi * zs))) - _lgamma_right(1.0 - zs)
    return out


def hyp2f1(a, b, c, z, tol: float = 1e-12, max_terms: int = 100_000) -> np.ndarray:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 (elementwise, by its series)."""
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype="float64") for v in (a, b, c, z)))
    shape = z.shape
    a, b, c, z = (v.ravel() for v in (a, b, c, z))
    sums = np.ones_like(z)
    # Elements leave the series as soon as they have converged; most do long before the slowest.
    left = np.arange(z.size)
    term, total = np.ones_like(z), np.ones_like(z)
    k = 0
    while left.size and k < max_terms:
        term = term * (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total = total + term
        k += 1
        active = np.abs(term) > tol * np.abs(total)
        if not active.all():
            sums[left[~active]] = total[~active]
            left, term, total, a, b, c, z = (v[active] for v in (left, term, total, a, b, c, z))
    sums[left] = total
    return sums.reshape(shape)
