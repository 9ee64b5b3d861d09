"""Incremental refresh equals a one-batch rebuild, whatever the batches."""

import datetime as dt
import os
import tempfile

import pytest
from fixtures import RAW_DDL

from railstats.plans.feed import BUILD_COLUMNS, Feed
from railstats.plans.jobs import catalogues, daily_figures
from railstats.sources.tables import RAW_STOP_COLUMNS, current_stops
from railstats.streaming.refresh import DeliveryRefresher, stored_current_stops

D1, D2, RULE_DAY = dt.date(2025, 7, 5), dt.date(2025, 7, 6), dt.date(2025, 7, 7)


def _delivery(day, at, late_minutes, foreign_km="9"):
    rows = []
    for run in (1, 2):
        title = f"{900 + run} Gyorsvonat"
        stations = [("A", "", "10:00"), ("F", "10:20", "10:22"), ("C", "10:50", "")]
        for i, (st, sa, sd) in enumerate(stations, start=1):
            km = foreign_km if st == "F" else str(10 * i)
            aa = f"10:{20 + late_minutes:02d}" if sa == "10:20" else (f"10:{50 + late_minutes:02d}" if sa else "")
            ad = f"10:{22 + late_minutes:02d}" if sd == "10:22" else ("10:00" if sd == "10:00" else "")
            rows.append((day, run, title, run, i, km, st, sa, sd, aa, ad, None, None, at))
    return rows


def _batches(spark):
    t = dt.datetime
    first = _delivery(D1, t(2025, 7, 5, 23, 0), 1) + _delivery(RULE_DAY, t(2025, 7, 7, 23, 0), 2)
    # Day 2 lacks the km of F, which makes F foreign for the rule day.
    second = _delivery(D2, t(2025, 7, 6, 23, 0), 3, foreign_km="")
    # A later re-delivery of day 1 replaces it; an older copy of day 2 is ignored.
    third = _delivery(D1, t(2025, 7, 8, 4, 0), 4) + _delivery(D2, t(2025, 7, 6, 22, 0), 9)
    return [spark.createDataFrame(b, RAW_DDL) for b in (first, second, third)]


def test_refresh_equals_batch_rebuild(spark):
    batches = _batches(spark)
    root = tempfile.mkdtemp(prefix="refresh-")
    overrides = spark.createDataFrame([], "service_date date, title string")
    aliases = spark.createDataFrame([], "bad_name string, good_name string")
    refresher = DeliveryRefresher(spark, os.path.join(root, "store"), overrides, aliases,
                                  maintain=("counts", "catalogues"))
    for epoch, b in enumerate(batches):
        refresher.apply(b, epoch)
    refresher.apply(batches[-1], len(batches) - 1)  # a replayed batch changes nothing

    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected_stops = current_stops(everything).select(*RAW_STOP_COLUMNS)
    got_stops = stored_current_stops(refresher).select(*RAW_STOP_COLUMNS)
    assert sorted(got_stops.collect()) == sorted(expected_stops.collect())

    feed = Feed(spark, root, raw=everything)
    feed.__dict__["overrides"] = overrides
    feed.__dict__["aliases"] = aliases
    expected = feed.legs.select(*BUILD_COLUMNS)
    got = refresher.legs().select(*BUILD_COLUMNS)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.filter(f"service_date = '{RULE_DAY}' and (from_station = 'F' or to_station = 'F')").count() == 0

    lists = {name: table.collect() for name, table in catalogues(feed.legs).items()}
    kept = refresher.catalogues().collect()
    assert len(kept) == sum(map(len, lists.values()))
    assert {(r["train_number"], r["name"]) for r in kept if r["catalogue"] == "train"} == {
        tuple(r) for r in lists["train_catalogue"]}
    for name in ("class", "arrival_station", "station"):
        assert {(r["name"], r["hu_rank"]) for r in kept if r["catalogue"] == name} == {
            tuple(r) for r in lists[f"{name}_catalogue"]}

    figures = sorted(refresher.figures().select("service_date", "n", "gt5", "mean").collect())
    batch = sorted(daily_figures(feed.named_legs).select("service_date", "n", "gt5", "mean").collect())
    assert figures == batch


def test_delivery_split_over_two_batches_keeps_both_parts(spark):
    first, _, _ = _batches(spark)
    halves = [first.filter("stop_seq = 1"), first.filter("stop_seq > 1")]
    root = tempfile.mkdtemp(prefix="refresh-")
    overrides = spark.createDataFrame([], "service_date date, title string")
    aliases = spark.createDataFrame([], "bad_name string, good_name string")
    split = DeliveryRefresher(spark, os.path.join(root, "split"), overrides, aliases)
    for epoch in (0, 1, 1):  # the second batch is replayed
        split.apply(halves[epoch], epoch)
    whole = DeliveryRefresher(spark, os.path.join(root, "whole"), overrides, aliases)
    whole.apply(first, 0)
    # a new object on the same store goes on where the last one stopped
    again = DeliveryRefresher(spark, os.path.join(root, "split"), overrides, aliases)
    stops = lambda r: sorted(stored_current_stops(r).select(*RAW_STOP_COLUMNS).collect())
    assert len(stops(again)) == first.count()
    assert stops(again) == stops(whole)
    assert sorted(again.legs().select(*BUILD_COLUMNS).collect()) == sorted(whole.legs().select(*BUILD_COLUMNS).collect())
    assert sorted(again.figures().collect()) == sorted(whole.figures().collect())


def _refresher(spark, root):
    overrides = spark.createDataFrame([], "service_date date, title string")
    aliases = spark.createDataFrame([], "bad_name string, good_name string")
    return DeliveryRefresher(spark, root, overrides, aliases, maintain=("counts", "catalogues"))


def _views(refresher):
    tables = (refresher.current(), refresher.legs(), refresher.figures(), refresher.catalogues(), refresher.history().counts)
    return [sorted(map(str, t.select(*sorted(t.columns)).collect())) for t in tables]


def test_the_store_keeps_two_versions_of_a_day(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    refresher = _refresher(spark, root)
    def folders():
        return {os.path.relpath(d, root) for d, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files)}
    for n in range(5):
        refresher.apply(spark.createDataFrame(_delivery(D1, dt.datetime(2025, 7, 5, 20 + n // 4, n), n), RAW_DDL), n)
        if n == 1:
            twice = folders()
    assert folders() == twice
    assert {r["delay"] for r in refresher.history().counts.collect()} == {4}


def test_a_train_that_changes_its_class_moves_on_all_days(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    refresher = _refresher(spark, root)
    def titled(day, name):
        return [(*r[:2], f"{5000 + r[1]} {name}", *r[3:])
                for r in _delivery(dt.date(2025, 7, day), dt.datetime(2025, 7, day, 23), 1)]
    early = titled(5, "Gyorsvonat")
    late = [row for day in (6, 8, 9) for row in titled(day, "Személyvonat")]
    refresher.apply(spark.createDataFrame(early, RAW_DDL), 0)
    before = {r["train_class"] for r in refresher.history().counts.collect()}
    refresher.apply(spark.createDataFrame(late, RAW_DDL), 1)
    counts = refresher.history().counts.collect()
    assert len(before) == 1 and {r["train_class"] for r in counts}.isdisjoint(before)
    assert len({r["service_date"] for r in counts}) == 4
