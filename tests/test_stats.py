"""Delay statistics: every metric, empty groups, long and wide forms."""

import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from railstats.operators import stats

VALUES = [-3, 0, 1, 5, 6, 20, 21, 61, None]


def _df(spark, values, group=1):
    return spark.createDataFrame([(group, v) for v in values], "g int, x int")


def _long(spark, values):
    rows = stats.delay_stats(_df(spark, values), "x", ["g"]).collect()
    return {r["stat"]: (r["value"], r["count"]) for r in rows}


def test_all_metrics(spark):
    got = _long(spark, VALUES)
    assert got["n"] == (8.0, None)
    bands = [got[b][1] for b in ("-0", "1-5", "6-10", "11-15", "16-20", "21-30", "31-45", "46-60", "61-")]
    assert bands == [2, 2, 1, 0, 1, 1, 0, 0, 1]
    assert got["gt5"] == (50.0, 4) and got["gt20"] == (25.0, 2)
    assert got["mean"][0] == pytest.approx(14.25)
    assert got["median"][0] == pytest.approx(5.5)
    assert got["p75"][0] == pytest.approx(20.25)
    assert got["p90"][0] == pytest.approx(33.0)
    assert got["p99"][0] == pytest.approx(58.2)
    assert got["max"][0] == 61.0


def test_percentiles_are_not_clamped(spark):
    got = _long(spark, [-5, -3, -2, -1])
    assert got["mean"][0] == 0 and got["median"][0] == 0 and got["max"][0] == 0
    assert got["p75"][0] == pytest.approx(-1.75)
    assert got["p90"][0] == pytest.approx(-1.3)
    assert got["p99"][0] == pytest.approx(-1.03)


def test_stat_order_is_fixed(spark):
    rows = stats.delay_stats(_df(spark, VALUES), "x", ["g"]).collect()
    assert [r["stat"] for r in rows] == list(stats.STAT_ORDER)


@pytest.mark.parametrize("values", [[None, None], []])
def test_no_observations_give_no_rows(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "g int, x int")
    assert stats.delay_stats(df, "x", ["g"]).count() == 0
    assert stats.delay_stats(df, "x", []).count() == 0


def test_wide_form_matches_long_form(spark):
    wide = stats.wide_stats(_df(spark, VALUES), "x", ["g"]).first()
    assert wide["n"] == 8 and wide["b_0"] == 25.0 and wide["gt5_count"] == 4
    assert wide["mean"] == pytest.approx(14.25)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-800, max_value=800), min_size=1, max_size=40))
def test_matches_numpy(spark, xs):
    got = _long(spark, xs)
    a = np.array(xs, dtype=float)
    a0 = np.maximum(a, 0)
    assert got["n"][0] == len(xs)
    assert sum(got[b][1] for b in ("-0", "1-5", "6-10", "11-15", "16-20", "21-30", "31-45",
                                   "46-60", "61-")) == len(xs)
    assert got["gt5"][1] == sum(got[b][1] for b in ("6-10", "11-15", "16-20", "21-30",
                                                     "31-45", "46-60", "61-"))
    assert got["mean"][0] == pytest.approx(a0.mean())
    assert got["median"][0] == pytest.approx(np.median(a0))
    for p, q in (("p75", 75), ("p90", 90), ("p99", 99)):
        assert got[p][0] == pytest.approx(np.percentile(a, q), abs=1e-9)
    assert got["max"][0] == a0.max()


def test_formatted_cells(spark):
    long = stats.delay_stats(_df(spark, VALUES), "x", ["g"])
    wide = stats.pivot_stats(long, ["g"]).first()
    assert wide["gt5_cell"] == "50% (4)"
    assert wide["gt20_cell"] == "25% (2)"
    assert wide["mean_cell"] == "14.25"
    assert wide["n_cell"] == "8"
    assert not math.isnan(wide["p90_value"])


def test_report_order(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from railstats.plans.analyses import punctuality_report

    days = [dt.date(2025, 7, d) for d in (1, 2, 3)]
    legs = spark.createDataFrame([(d, "segment", i) for i, d in enumerate(days)],
                                 "service_date date, leg_type string, cum_delay int")
    out = punctuality_report(legs, days[0], days[-1], order_by=[F.col("service_date").desc()])
    assert [r["service_date"] for r in out.collect()] == days[::-1]


def test_equal_delays_are_counted_before_percentiles(spark):
    found = stats.delay_stats(_df(spark, VALUES * 3), "x", ["g"])
    # the percentiles take one row for each delay
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2
    once = {r["stat"]: r["value"] for r in stats.delay_stats(_df(spark, VALUES), "x", ["g"], ("median", "mean", "max")).collect()}
    assert {r["stat"]: r["value"] for r in found.collect() if r["stat"] in once and r["stat"] != "n"} == {k: v for k, v in once.items() if k != "n"}
