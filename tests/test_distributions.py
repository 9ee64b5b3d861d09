"""Histogram, kernel density and box summary against brute-force versions."""

import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from railstats.operators import distributions as dist

VALUES = [-3, 0, 1, 5, 6, 20, 21, 61, None]


def _df(spark, values, day=1):
    return spark.createDataFrame([(day, v) for v in values], "d int, x int")


def brute_histogram(xs, bins=30):
    lo, hi = min(xs), max(xs)
    if lo == hi:
        return [(lo, lo, len(xs))]
    w, i0, i1 = dist.histogram_edges(lo, hi, bins)
    out = []
    for k in range(i1 - i0):
        a, b = (i0 + k) * w, (i0 + k + 1) * w
        c = sum(1 for x in xs if (a < x <= b) or (k == 0 and x == a))
        out.append((round(a, 10), round(b, 10), c))
    return out


def test_histogram_case(spark):
    rows = dist.histogram(_df(spark, VALUES), "x").orderBy("bin_lo").collect()
    assert len(rows) == 33
    assert rows[0]["bin_lo"] == -4 and rows[-1]["bin_hi"] == 62
    counts = {r["bin_hi"]: r["count"] for r in rows}
    assert counts[6] == 2
    for edge in (-2, 0, 2, 20, 22, 62):
        assert counts[edge] == 1
    assert sum(counts.values()) == 8


def test_histogram_constant_and_empty(spark):
    rows = dist.histogram(_df(spark, [4, 4, 4]), "x").collect()
    assert [(r["bin_lo"], r["bin_hi"], r["count"]) for r in rows] == [(4.0, 4.0, 3)]
    assert dist.histogram(_df(spark, [None]), "x").count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-300, max_value=900), min_size=1, max_size=30))
def test_histogram_matches_brute_force(spark, xs):
    rows = dist.histogram(_df(spark, xs), "x").orderBy("bin_lo").collect()
    got = [(r["bin_lo"], r["bin_hi"], r["count"]) for r in rows]
    assert got == [(float(a), float(b), c) for a, b, c in brute_histogram(xs)]


def brute_density(xs, points=512):
    a = np.array(xs, dtype=float)
    n = len(a)
    sd = a.std(ddof=1)
    iqr = np.percentile(a, 75) - np.percentile(a, 25)
    lo = min(sd, iqr / 1.34)
    if not lo:
        lo = sd or abs(a[0]) or 1.0
    bw = 0.9 * lo * n ** -0.2
    grid = np.linspace(a.min() - 3 * bw, a.max() + 3 * bw, points)
    dens = np.exp(-0.5 * ((grid[:, None] - a[None, :]) / bw) ** 2).sum(1) / (n * bw * math.sqrt(2 * math.pi))
    return bw, grid, dens


def test_density_case(spark):
    rows = dist.density(_df(spark, VALUES), "x", ["d"]).orderBy("point").collect()
    assert len(rows) == 512
    assert rows[0]["bw"] == pytest.approx(8.640807, abs=1e-6)
    assert rows[0]["x"] == pytest.approx(-28.922422, abs=1e-6)
    assert rows[-1]["x"] == pytest.approx(86.922422, abs=1e-6)
    bw, grid, dens = brute_density([v for v in VALUES if v is not None])
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)


def test_density_skips_single_values(spark):
    assert dist.density(_df(spark, [3]), "x", ["d"]).count() == 0
    rows = dist.density(_df(spark, [2, 2]), "x", ["d"]).collect()
    assert rows[0]["bw"] == pytest.approx(0.9 * 2 * 2 ** -0.2)


def brute_box(xs):
    s = sorted(xs)
    n = len(s)
    d = math.floor((n + 3) / 2) / 2
    lh = (s[math.floor(d) - 1] + s[math.ceil(d) - 1]) / 2
    uh = (s[n - math.floor(d)] + s[n - math.ceil(d)]) / 2
    spread = uh - lh
    lw = min(x for x in s if x >= lh - 1.5 * spread)
    uw = max(x for x in s if x <= uh + 1.5 * spread)
    return n, lw, lh, float(np.median(s)), uh, uw


def test_box_case(spark):
    r = dist.box_summary(_df(spark, VALUES), "x", ["d"]).first()
    assert (r["n"], r["lower_whisker"], r["lower_hinge"], r["median"], r["upper_hinge"],
            r["upper_whisker"]) == (8, -3, 0.5, 5.5, 20.5, 21)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-100, max_value=300), min_size=1, max_size=30))
def test_box_matches_brute_force(spark, xs):
    r = dist.box_summary(_df(spark, xs), "x", ["d"]).first()
    got = (r["n"], r["lower_whisker"], r["lower_hinge"], r["median"], r["upper_hinge"],
           r["upper_whisker"])
    assert got == pytest.approx(brute_box(xs))


def test_approx_percentiles_within_rank_error(spark):
    xs = list(range(-50, 950))
    r = dist.approx_percentiles(_df(spark, xs), "x", ["d"]).first()
    s = sorted(xs)
    n = len(s)
    for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        lo = s[max(1, math.floor((p - 0.01) * n)) - 1]
        hi = s[min(n, math.ceil((p + 0.01) * n)) - 1]
        assert lo <= r[name] <= hi
    assert r["n"] == n


def test_density_leaves_out_a_group_of_one_value(spark):
    from railstats.operators.distributions import density

    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 4)], "g string, v int")
    assert {r["g"] for r in density(rows, "v", ["g"]).collect()} == {"b"}
