"""Scalar distribution functions for drift tests.

These turn a handful of already aggregated numbers (a statistic and sample
sizes) into p-values; they never see data rows.
"""

from __future__ import annotations

import math

import numpy as np


def normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    # Continued fraction (modified Lentz).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float, df: int) -> float | None:
    if df <= 0:
        return None
    return _gamma_q(df / 2.0, x / 2.0)


def kolmogorov_sf(lam: float) -> float:
    """Survival function of the limiting Kolmogorov distribution."""
    if lam <= 0:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-16:
            break
    return min(1.0, max(0.0, total))


def ks_2samp_exact_pvalue(d: float, n: int, m: int) -> float:
    """Two-sided P(D >= d) for the two-sample KS statistic, by counting lattice paths.

    Paths from (0, 0) to (n, m) that stay strictly inside |i/n - j/m| < d
    give P(D < d).  Rows are cumulative sums masked to the allowed band,
    rescaled per row to stay within floating range.
    """
    if d <= 0:
        return 1.0
    bound = d * n * m - 1e-7 * max(1.0, d * n * m)  # |i*m - j*n| < d*n*m
    j = np.arange(m + 1, dtype=np.float64)
    # The allowed cells of each row form one contiguous band, so a row is the
    # running sum of the previous row over the band: c[i][j] = sum c[i-1][lo..j].
    row = np.where(np.abs(j * n) < bound, 1.0, 0.0)
    log_scale = 0.0
    for i in range(1, n + 1):
        allowed = np.abs(i * m - j * n) < bound
        row = np.where(allowed, np.cumsum(np.where(allowed, row, 0.0)), 0.0)
        peak = row.max()
        if peak <= 0:
            return 1.0
        row /= peak
        log_scale += math.log(peak)
    if row[m] <= 0:
        return 1.0
    log_inside = math.log(row[m]) + log_scale - (math.lgamma(n + m + 1) - math.lgamma(n + 1) - math.lgamma(m + 1))
    return min(1.0, max(0.0, 1.0 - math.exp(log_inside)))


def ks_2samp_pvalue(d: float, n: int, m: int, exact_limit: int = 10_000) -> float:
    """Exact p-value for samples up to ``exact_limit`` each, asymptotic above."""
    if n == 0 or m == 0:
        return float("nan")
    if n <= exact_limit and m <= exact_limit:
        return ks_2samp_exact_pvalue(d, n, m)
    en = math.sqrt(n * m / (n + m))
    return kolmogorov_sf((en + 0.12 + 0.11 / en) * d)


def two_proportion_pvalue(x1: int, n1: int, x2: int, n2: int) -> float:
    """Two-sided pooled two-proportion z-test; 1 when the pooled share is 0 or 1."""
    if n1 == 0 or n2 == 0:
        return float("nan")
    pooled = (x1 + x2) / (n1 + n2)
    if pooled <= 0 or pooled >= 1:
        return 1.0
    se = math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    z = (x2 / n2 - x1 / n1) / se
    return 2.0 * normal_sf(abs(z))


def chi2_goodness_pvalue(observed: list[float], expected_share: list[float]) -> float | None:
    """Chi-square goodness of fit of counts against shares; zero expectations excluded."""
    total = sum(observed)
    pairs = [(o, s * total) for o, s in zip(observed, expected_share) if s * total > 0]
    if len(pairs) < 2:
        return None
    stat = sum((o - e) ** 2 / e for o, e in pairs)
    return chi2_sf(stat, len(pairs) - 1)


def jensen_shannon_distance(p: list[float], q: list[float]) -> float:
    """Square root of the Jensen-Shannon divergence (natural log)."""
    def kl(a, b):
        return sum(x * math.log(x / y) for x, y in zip(a, b) if x > 0)

    mid = [(x + y) / 2 for x, y in zip(p, q)]
    return math.sqrt(max(0.0, 0.5 * kl(p, mid) + 0.5 * kl(q, mid)))
