"""Decomposition of runs into legs, with the midnight repairs."""

import datetime as dt
import re

from fixtures import AT, DAY, empty_rules, legs_by_run, stops
from pyspark.sql import functions as F

from railstats.operators import clean, legs
from railstats.rules import FeedRules

# The runs of the decomposition case table: stations, then scheduled
# arrival and departure, then actual arrival and departure.
RUNS = {
    1: [("A", "", "08:00", "", "08:03"), ("B", "08:20", "08:22", "08:25", "08:28"),
        ("C", "08:50", "", "08:54", "")],
    2: [("A", "", "23:50", "", "23:55"), ("B", "00:20", "", "00:45", "")],
    3: [("A", "", "10:00", "", "10:00"), ("B", "10:20", "10:22", "10:30", "10:25"),
        ("C", "10:50", "", "10:57", "")],
    4: [("A", "", "11:00", "", ""), ("B", "11:30", "", "", "")],
    5: [("A", "", "12:00", "", "12:01")],
    6: [("A", "", "00:01", "", "23:59"), ("B", "00:30", "", "00:30", "")],
    7: [("A", "", "18:00", "", "18:00"), ("B", "23:00", "23:05", "23:00", "23:05"),
        ("C", "05:50", "", "06:10", "")],
}

EXPECTED = {
    1: [("origin", 3, 3), ("segment", 2, 5), ("dwell", 1, 6), ("final_segment", -2, 4)],
    2: [("origin", 5, 5), ("final_segment", 20, 25)],
    3: [("origin", 0, 0), ("segment", None, None), ("dwell", None, None),
        ("final_segment", None, 7)],
    6: [("origin", 1438, 1438), ("final_segment", 2, 0)],
    7: [("origin", 0, 0), ("segment", 0, 0), ("dwell", 0, 0), ("final_segment", 20, -1420)],
}


def _legs(spark, overrides=None, rules=FeedRules()):
    raw = stops(spark, RUNS)
    usable = clean.usable_stops(clean.numbered_stops(clean.prepared_stops(raw, rules)))
    if overrides is None:
        overrides, _ = empty_rules(spark)
    return legs.decompose_legs(usable, overrides, rules)


def test_decomposition_cases(spark):
    got = legs_by_run(_legs(spark))
    assert got == EXPECTED
    assert sum(len(v) for v in got.values()) == 16


def test_override_repairs_the_straddling_run(spark):
    title = "1007 személyvonat"
    overrides = spark.createDataFrame([(DAY, title)], "service_date date, title string")
    got = legs_by_run(_legs(spark, overrides))
    assert got[7][-1] == ("final_segment", 20, 20)
    assert got[1] == EXPECTED[1]


def test_a_run_of_n_stops_gives_2n_minus_2_legs(spark):
    n = {1: 3, 2: 2, 3: 3, 6: 2, 7: 3}
    got = legs_by_run(_legs(spark))
    assert {k: len(v) for k, v in got.items()} == {k: 2 * v - 2 for k, v in n.items()}


def test_dwell_masking_thresholds(spark):
    # Actual dwell of -1, -720, -721 and 0 minutes: masked, masked, kept, kept.
    rows = {1: [("A", "", "10:00", "", "10:00"), ("B", "10:20", "10:21", "10:21", "10:20"),
                ("C", "10:40", "", "10:40", "")],
            2: [("A", "", "10:00", "", "10:00"), ("B", "14:00", "14:01", "14:00", "02:00"),
                ("C", "15:00", "", "15:00", "")],
            3: [("A", "", "10:00", "", "10:00"), ("B", "14:00", "14:01", "14:01", "02:00"),
                ("C", "15:00", "", "15:00", "")],
            4: [("A", "", "10:00", "", "10:00"), ("B", "10:20", "10:20", "10:20", "10:20"),
                ("C", "10:40", "", "10:40", "")]}
    prepared = clean.prepared_stops(stops(spark, rows))
    b = {r["run_id"]: (r["act_arr_min"], r["act_dep_min"])
         for r in prepared.filter("station = 'B'").collect()}
    assert b[1] == (None, None) and b[2] == (None, None)
    assert b[3] == (841, 120) and b[4] == (620, 620)


def test_foreign_station_rule_only_on_listed_days(spark):
    # Station F lacks a km on day 1 only; the rule lists day 2.
    d1, d2, d3 = dt.date(2025, 7, 1), dt.date(2025, 7, 2), dt.date(2025, 7, 3)
    rows = []
    for day in (d1, d2, d3):
        rows.append((day, 1, "1 x", 1, 1, "0", "A", "", "10:00", "", "10:00", None, None, AT))
        rows.append((day, 1, "1 x", 1, 2, "" if day == d1 else "5", "F", "10:10", "", "10:11", "",
                     None, None, AT))
    from fixtures import RAW_DDL
    raw = spark.createDataFrame(rows, RAW_DDL)
    rules = FeedRules(foreign_rule_dates=(d2,))
    kept = clean.prepared_stops(raw, rules).filter("station = 'F'")
    assert sorted(r["service_date"] for r in kept.collect()) == [d3]


def test_runs_are_numbered_by_first_appearance(spark):
    from fixtures import RAW_DDL
    rows = [(DAY, None, "Y", 1, 1, "0", "A", "", "10:00", "", "10:00", None, None, AT),
            (DAY, None, "Y", 1, 2, "5", "B", "10:10", "", "10:11", "", None, None, AT),
            (DAY, None, "X", 2, 1, "0", "A", "", "11:00", "", "11:00", None, None, AT),
            (DAY, None, "X", 2, 2, "5", "B", "11:10", "", "11:12", "", None, None, AT)]
    raw = spark.createDataFrame(rows, RAW_DDL)
    ids = {r["title"]: r["run_id"] for r in clean.number_runs(clean.prepared_stops(raw)).collect()}
    assert ids == {"Y": 1, "X": 2}


def test_stored_stops_of_days_with_run_ids_are_not_numbered(spark, tmp_path):
    raw = stops(spark, {1: RUNS[1]})
    without = raw.withColumns({"run_id": F.lit(None).cast("bigint"), "service_date": F.date_add("service_date", 1)})
    raw.unionByName(without).write.partitionBy("service_date").parquet(str(tmp_path / "stops"))
    numbered = clean.number_runs(spark.read.parquet(str(tmp_path / "stops")))
    # the filter picks the folders of the one day
    assert "Join" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    assert [r["run_id"] for r in numbered.collect()] == [1]


def test_exact_repeats_count_once(spark):
    raw = stops(spark, {1: RUNS[1]})
    doubled = raw.unionByName(raw.filter("stop_seq = 2"))
    got = legs_by_run(legs.decompose_legs(
        clean.usable_stops(clean.numbered_stops(clean.prepared_stops(doubled))), None))
    assert got[1] == EXPECTED[1]


def _numbered(spark):
    return clean.numbered_stops(clean.prepared_stops(stops(spark, RUNS)))


def test_arrivals_alone_equal_those_among_all_legs(spark):
    usable, (overrides, _) = clean.usable_stops(_numbered(spark)), empty_rules(spark)
    alone = legs.decompose_legs(usable, overrides, only_arrivals=True)
    among = legs.arrivals(legs.decompose_legs(usable, overrides))
    assert alone.dtypes == among.dtypes
    assert sorted(alone.collect(), key=str) == sorted(among.collect(), key=str)


def test_legs_of_gathered_runs_are_not_moved_again(spark):
    overrides, _ = empty_rules(spark)
    gathered = legs.decompose_legs(clean.usable_stops(clean.gather_runs(_numbered(spark))), overrides)
    assert legs_by_run(gathered) == EXPECTED
    plan = re.sub(r"#\d+L?", "", gathered._jdf.queryExecution().executedPlan().toString())
    assert plan.count("Exchange rangepartitioning(service_date") == 1
    assert "Exchange hashpartitioning(service_date, run_id" not in plan
