"""Timetable versions of trains."""

import datetime as dt

from fixtures import empty_rules, stops

from railstats.plans.timetables import timetable_versions

DAYS = [dt.date(2025, 7, day) for day in (1, 2, 3, 5)]


def _versions(spark):
    early = [("A", "", "08:00", "", ""), ("B", "08:20", "", "", "")]
    late = [("A", "", "08:00", "", ""), ("B", "08:25", "", "", "")]
    rows = None
    for day, timetable in zip(DAYS, (early, early, late, early)):
        page = stops(spark, {1: timetable}, day=day)
        rows = page if rows is None else rows.union(page)
    # every row is delivered twice
    return timetable_versions(rows.union(rows), empty_rules(spark)[1])


def test_a_returning_timetable_is_a_new_version_and_repeats_count_once(spark):
    assert sorted(map(tuple, _versions(spark).collect())) == [
        (1001, 1, DAYS[0], DAYS[1], 2, 2, 20), (1001, 2, DAYS[2], DAYS[2], 1, 2, 25), (1001, 3, DAYS[3], DAYS[3], 1, 2, 20)]


def test_stops_are_moved_once(spark):
    plan = _versions(spark)._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "bad_name" not in line]
    # by page, by train and day, by train
    assert len(keys) == 3
