"""Small stop tables built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

RAW_DDL = ("service_date date, run_id bigint, title string, source_pos bigint, stop_seq int, "
           "km string, station string, sched_arr string, sched_dep string, act_arr string, "
           "act_dep string, exp_arr string, exp_dep string, delivered_at timestamp_ntz")

DAY = dt.date(2025, 7, 1)
AT = dt.datetime(2025, 7, 1, 23, 30)


def stops(spark, runs, day=DAY, at=AT, title=None):
    """Raw stop rows from ``{run: [(station, sa, sd, aa, ad), ...]}``; every stop has a km."""
    rows = []
    for run, seq in runs.items():
        for i, (station, sa, sd, aa, ad) in enumerate(seq, start=1):
            rows.append((day, run, title or f"{1000 + run} személyvonat", run, i, str(10 * i), station,
                         sa, sd, aa, ad, None, None, at))
    return spark.createDataFrame(rows, RAW_DDL)


def empty_rules(spark):
    return (spark.createDataFrame([], "service_date date, title string"),
            spark.createDataFrame([], "bad_name string, good_name string"))


def legs_by_run(df):
    out = {}
    for r in df.orderBy("run_id", "leg_seq").collect():
        out.setdefault(r["run_id"], []).append((r["leg_type"], r["delay"], r["cum_delay"]))
    return out


def col_values(df, name):
    return [r[name] for r in df.select(F.col(name)).collect()]
