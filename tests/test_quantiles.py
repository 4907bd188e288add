"""Exact quantiles by range refinement, against a brute-force computation."""

import numpy as np
import pytest

from profilelab.operators import quantiles as Q


def brute(xs, p):
    s = np.sort(np.asarray(xs, dtype=float))
    pos = p * (len(s) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return s[lo] + (pos - lo) * (s[hi] - s[lo])


@pytest.mark.parametrize("leaf", [50_000, 7, 1])
def test_matches_brute_force_with_and_without_refinement(spark, monkeypatch, leaf):
    monkeypatch.setattr(Q, "LEAF_VALUES", leaf)
    monkeypatch.setattr(Q, "BUCKETS", 16)
    rng = np.random.default_rng(1)
    groups = {
        "skewed": list(rng.lognormal(0, 3, 400)) + [5.0] * 5000,  # one value holds most rows
        "ints": list(rng.integers(-50, 50, 301).astype(float)),
        "one": [3.5],
        "two": [1.0, 2.0],
        "wide": [1e-300, 1.0, 1e300, -1e300, 0.0],
    }
    rows = []
    for g, xs in groups.items():
        vals, counts = np.unique(np.asarray(xs, dtype=float), return_counts=True)
        rows += [(g, float(v), int(c)) for v, c in zip(vals, counts)]
    df = spark.createDataFrame(rows, "g string, x double, n long").repartition(5)
    got = {r.g: r.q for r in Q.exact_quantiles(df, ["g"], [0.25, 0.5, 0.75]).collect()}
    for g, xs in groups.items():
        want = [brute(xs, p) for p in (0.25, 0.5, 0.75)]
        assert got[g] == pytest.approx(want, rel=1e-12, abs=1e-300), g
