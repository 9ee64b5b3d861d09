"""Delay sources and the complete map, worked out by hand; the regression against a plain solver."""

import datetime as dt
import json

import numpy as np
import pytest

from railstats.plans.analyses import delay_regression
from railstats.plans.places import complete_delay_map, delay_sources

DAY = dt.date(2025, 7, 1)
LEGS = ("service_date date, leg_type string, from_station string, to_station string, "
        "delay int, cum_delay int, train_class string")


def _legs(spark, rows):
    return spark.createDataFrame([(DAY, *row, "X") for row in rows], LEGS)


def _run(spark):
    return _legs(spark, [
        ("origin", "A", "A", 6, 6), ("segment", "A", "B", 4, 10), ("dwell", "B", "B", -2, 8),
        ("final_segment", "B", "C", 0, 8),
        # a repaired midnight, an unknown delay and a second train that starts late
        ("segment", "A", "B", 1400, 1400), ("dwell", "B", "B", None, None), ("origin", "C", "C", 4, 4)])


def test_delay_sources_count_only_new_delay(spark):
    got = {(r["kind"], r["from_station"], r["to_station"]): (r["n"], r["lost_minutes"], r["share"], r["rank"])
           for r in delay_sources(_run(spark)).collect()}
    assert got == {
        ("departure", "A", None): (1, 6, pytest.approx(600 / 14), 1),
        ("departure", "C", None): (1, 4, pytest.approx(400 / 14), 2),
        ("running", "A", "B"): (1, 4, pytest.approx(400 / 14), 2),
        ("dwell", "B", None): (1, 0, 0, 4), ("running", "B", "C"): (1, 0, 0, 4)}


def test_delay_sources_without_any_delay_have_no_share(spark):
    rows = delay_sources(_legs(spark, [("origin", "A", "A", -1, -1)])).collect()
    assert [(r["lost_minutes"], r["share"], r["rank"]) for r in rows] == [(0, None, 1)]


def test_complete_map_leaves_out_places_without_coordinates(spark):
    stations = spark.createDataFrame([("A", 47.0, 19.0), ("B", 46.0, 18.0), ("C", None, 17.0)],
                                     "station string, lat double, lon double")
    rows = complete_delay_map(_run(spark), stations, DAY, DAY).collect()
    got = {(r["layer"], r["from_station"], r["to_station"]): (r["n"], r["value"], r["vmin"], r["vmax"]) for r in rows}
    assert got == {("total", "B", None): (2, 100, 100, 100), ("departure", "A", None): (1, 100, 100, 100),
                   ("dwell", "B", None): (1, 0, 0, 0), ("running", "A", "B"): (2, 50, 50, 50)}
    shapes = {r["layer"]: json.loads(r["geojson"]) for r in rows}
    assert shapes["departure"] == {"type": "Point", "coordinates": [19.0, 47.0]}
    assert shapes["running"] == {"type": "LineString", "coordinates": [[19.0, 47.0], [18.0, 46.0]]}


def test_regression_equals_a_plain_solver(spark):
    rng = np.random.default_rng(3)
    # twenty days without rain, so its term depends on the intercept
    weather = [(DAY + dt.timedelta(days=i), float(rng.normal(20, 5)), 0.0, float(rng.normal(9, 3))) for i in range(20)]
    rows, x, y = [], [], []
    for day, temp, _, wind in weather:
        for klass in ("Base", "Fast", "Slow", None):
            for _ in range(3):
                delay = int(rng.normal(5, 9))
                rows.append((day, "segment", "A", "B", 0, delay, klass))
                x.append([1, klass == "Fast", klass == "Slow", *[day.isoweekday() == d for d in range(2, 8)],
                          (day - DAY).days, temp, wind])
                y.append(delay)
    days = spark.createDataFrame([*weather, (DAY + dt.timedelta(days=20), None, 1.0, 1.0)],
                                 "service_date date, temp double, prcp double, wspd double")
    late = (DAY + dt.timedelta(days=20), "segment", "A", "B", 0, 500, "Base")
    got = delay_regression(spark.createDataFrame([*rows, late], LEGS), days, "Base").collect()
    x, y = np.array(x, float), np.array(y, float)
    beta, rest = np.linalg.lstsq(x, y, rcond=None)[:2]
    errors = np.sqrt(rest[0] / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    assert [r["term"] for r in got] == ["intercept", "class:Fast", "class:Slow", *[f"weekday:{d}" for d in range(2, 8)],
                                        "day", "temp", "prcp", "wspd"]
    assert {r["n"] for r in got} == {len(y)}
    fitted = [r for r in got if r["term"] != "prcp"]
    assert [r["estimate"] for r in fitted] == pytest.approx(beta.tolist(), rel=1e-6, abs=1e-8)
    assert [r["std_error"] for r in fitted] == pytest.approx(errors.tolist(), rel=1e-6)
    assert [(r["estimate"], r["std_error"]) for r in got if r["term"] == "prcp"] == [(None, None)]


def test_regression_of_nothing_is_empty(spark):
    days = spark.createDataFrame([], "service_date date, temp double, prcp double, wspd double")
    assert delay_regression(_run(spark), days, "X").collect() == []
