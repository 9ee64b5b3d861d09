"""Daily views over small runs whose results are worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from railstats.plans import analyses as an
from railstats.plans.feed import Feed

D1, D2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)


def test_component_shares_leave_out_what_cannot_be_split(spark):
    rows = [(D1, 1, 1, "origin", 2, 2), (D1, 1, 2, "segment", 3, 5), (D1, 1, 3, "dwell", 1, 6),
            (D1, 1, 4, "final_segment", -1, 5),
            # the delay at the origin is unknown, then the midnight repair breaks the sum
            (D1, 2, 1, "origin", None, None), (D1, 2, 2, "final_segment", 4, 7),
            (D1, 3, 1, "origin", 1, 1), (D1, 3, 2, "final_segment", 1440, 1),
            (D2, 1, 1, "origin", 0, 0), (D2, 1, 2, "final_segment", -3, -3)]
    legs = spark.createDataFrame(rows, "service_date date, run_id bigint, leg_seq int, leg_type string, delay int, cum_delay int")
    got = {r["service_date"]: tuple(r)[1:] for r in an.component_shares(legs).collect()}
    assert got == {D1: (2, 2, 10, 4, 1, 5, 40.0, 10.0, 50.0), D2: (1, 0, -3, 0, 0, -3, None, None, None)}


def test_unfinished_runs_count_stops_after_the_last_observed_one(spark):
    rows = [(D1, 1, 1, None, 5), (D1, 1, 2, None, None), (D1, 1, 3, 9, None),
            (D1, 2, 1, None, 5), (D1, 2, 2, None, None), (D1, 2, 3, None, None),
            (D2, None, 1, None, 5), (D2, None, 2, 8, None)]
    stops = spark.createDataFrame(rows, "service_date date, run_id bigint, stop_no int, act_arr_min int, act_dep_min int")
    assert sorted(map(tuple, an.unfinished_runs(stops).collect())) == [(D1, 2, 1, 50.0, 2), (D2, 1, 0, 0.0, 0)]


def test_weather_correlations_use_days_with_both_values(spark):
    delays, prcp = [3, 9, 4, 20, 6], [0.0, 1.5, None, 4.0, 0.5]
    days = [D1 + dt.timedelta(days=i) for i in range(5)]
    legs = spark.createDataFrame([(d, "segment", x) for d, x in zip(days, delays)],
                                 "service_date date, leg_type string, cum_delay int")
    weather = spark.createDataFrame([(d, p, 7.0) for d, p in zip(days, prcp)], "service_date date, prcp double, temp double")
    got = {(r["stat"], r["variable"]): (r["n_days"], r["r"]) for r in
           an.weather_correlations(legs, weather, ("mean", "max"), ("prcp", "temp")).collect()}
    expected = np.corrcoef([3, 9, 20, 6], [0, 1.5, 4, 0.5])[0, 1]
    assert got["mean", "prcp"] == (4, pytest.approx(expected))
    assert got["max", "temp"] == (5, None)
    empty = an.weather_correlations(legs.limit(0), weather, ("mean",), ("prcp",)).collect()
    assert [tuple(r) for r in empty] == [("mean", "prcp", 0, None)]


def test_feed_of_a_period_has_the_same_legs_and_labels(spark, data_dir):
    start, end = dt.date(2025, 7, 6), dt.date(2025, 7, 8)
    feed = Feed(spark, data_dir)
    part = feed.during(start, end).legs
    whole = feed.legs.filter(feed.legs["service_date"].between(start, end))
    assert part.count() and part.exceptAll(whole).isEmpty() and whole.exceptAll(part).isEmpty()
