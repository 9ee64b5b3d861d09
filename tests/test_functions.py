"""Column functions: clocks, numbers, names, classes, calendar, collation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railstats.functions import columns as fn


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,minutes", [("08:05", 485), ("25:70", 1570), ("8:05", None),
                                          (" 08:05", None), ("ab:cd", None), (None, None)])
def test_clock_minutes(spark, text, minutes):
    assert _one(spark, fn.clock_minutes, text) == minutes


@pytest.mark.parametrize("text,ok", [("08:05", True), ("25:70", True), ("8:05", False),
                                     (" 08:05", False), ("08:055", False)])
def test_clock_check(spark, text, ok):
    assert _one(spark, fn.is_clock, text) is ok


@pytest.mark.parametrize("text,value", [("35", 35.0), ("49 ", 49.0), (" 1.5", 1.5), (".5", 0.5),
                                        ("2.", 2.0), ("1e2", 100.0), ("-3", -3.0),
                                        ("35a", None), ("12,5", None), ("1d", None),
                                        ("Infinity", None), ("", None)])
def test_parse_decimal(spark, text, value):
    assert _one(spark, fn.parse_decimal, text) == value


def _name(spark, day, title):
    df = spark.createDataFrame([(day, title)], "d date, t string")
    r = df.select(fn.train_number("t").alias("n"), fn.train_name(F.col("t"), F.col("d")).alias("m")).first()
    return r["n"], r["m"]


@pytest.mark.parametrize("day,title,number,name", [
    (dt.date(2025, 6, 12), "2010 S10 személyvonat, 2025.06.12.", 2010, "2010 személyvonat"),
    (dt.date(2025, 7, 1), "2012 S10 személyvonat", 2012, "2012 S10 személyvonat"),
    (dt.date(2025, 6, 12), "2014 SZEMÉLYVONAT S10", 2014, "2014 SZEMÉLYVONAT S10"),
    (dt.date(2025, 7, 1), "60  railjet xpress", 60, "60 railjet xpress"),
    (dt.date(2025, 7, 1), "7100 TramTrain 1", 7100, "7100 TramTrain"),
    (dt.date(2025, 6, 15), "33 S1 Z2 IR3 x", 33, "33 x"),
    (dt.date(2025, 6, 15), "33 BUS1 x", 33, "33 BUS1 x"),
    (dt.date(2025, 7, 1), " 44 x", None, "44 x"),
    (dt.date(2025, 7, 1), "44 x  y ", None, "44 x y"),
    (dt.date(2025, 7, 1), "x, 2025.06.21.", None, "x, 2025.06.21."),
])
def test_train_names(spark, day, title, number, name):
    assert _name(spark, day, title) == (number, name)


@pytest.mark.parametrize("label,klass", [
    ("2010 személyvonat", "Személyvonat"), ("60 railjet xpress", "Railjet xpress"),
    ("7100 TramTrain", "TramTrain"), ("3300 InterCity vonatpótló autóbusz", "InterCity"),
    ("2014 SZEMÉLYVONAT S10", "Személyvonat"), ("53140 INTERRÉGIÓ", "InterRégió"),
    ("910 PRÓBA", "Egyéb"),
])
def test_classify(spark, label, klass):
    assert _one(spark, fn.classify, label) == klass


@pytest.mark.parametrize("x,band", [(-3, "-0"), (0, "-0"), (1, "1-5"), (5, "1-5"), (6, "6-10"),
                                    (20, "16-20"), (21, "21-30"), (60, "46-60"), (61, "61-"),
                                    (None, None)])
def test_delay_band(spark, x, band):
    assert _one(spark, fn.delay_band, x, "v int") == band


def test_iso_calendar(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 29),), (dt.date(2025, 3, 2),)], "d date")
    rows = df.select(fn.iso_year("d").alias("y"), fn.iso_week("d").alias("w"),
                     fn.iso_weekday("d").alias("k"),
                     fn.year_week_label(fn.iso_year("d"), fn.iso_week("d")).alias("l")).collect()
    assert (rows[0]["y"], rows[0]["w"], rows[0]["k"], rows[0]["l"]) == (2026, 1, 1, "2026 - 1")
    assert (rows[1]["y"], rows[1]["w"], rows[1]["k"], rows[1]["l"]) == (2025, 9, 7, "2025 - 9")


def test_format_stat(spark):
    df = spark.createDataFrame([("gt5", 12.5, 3), ("mean", 4.250, None), ("mean", 4.0, None),
                                ("n", 8.0, None)], "s string, v double, c bigint")
    got = [r[0] for r in df.select(fn.format_stat("s", "v", "c")).collect()]
    assert got == ["12.5% (3)", "4.25", "4", "8"]
