import itertools
import math

import pytest
from tempora.functions import stats


def _pairs(spark, actual, predicted):
    rows = [(1, i, float(a), float(p), None, None) for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "model_id long, t int, a double, p double, lo double, hi double")


def _ks_brute(n, m, d):
    hits = total = 0
    for comb in itertools.combinations(range(n + m), n):
        chosen = set(comb)
        i = j = 0
        worst = 0.0
        for k in range(n + m):
            if k in chosen:
                i += 1
            else:
                j += 1
            worst = max(worst, abs(i / n - j / m))
        total += 1
        hits += worst >= d - 1e-12
    return hits / total


@pytest.mark.parametrize("n,m,d", [(5, 5, 0.6), (4, 6, 0.5), (6, 8, 0.5), (5, 7, 0.4)])
def test_exact_ks_pvalue_matches_enumeration(n, m, d):
    assert stats.ks_2samp_exact_pvalue(d, n, m) == pytest.approx(_ks_brute(n, m, d), abs=1e-9)


def test_chi2_and_normal_tails():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-6)
    assert stats.chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-6)
    assert stats.normal_sf(1.959963984540054) == pytest.approx(0.025, abs=1e-9)
    assert stats.jensen_shannon_distance([1.0, 0.0], [1.0, 0.0]) == 0.0
