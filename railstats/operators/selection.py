"""Selecting legs: periods, filters, delay kinds and paging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.operators.legs import ARRIVAL_TYPES

# Days back from the latest date for the latest day, week and month choices:
# the week spans eight dates and the month thirty-one.
LATEST_PERIODS = {"day": 0, "week": 7, "month": 30}

# An empty range, for inputs without arrivals.
NO_DAYS = (dt.date(1970, 1, 2), dt.date(1970, 1, 1))

# The four delay kinds: legs, measure and where the delay is located.
DELAY_KINDS = {
    "total": (ARRIVAL_TYPES, "cum_delay", ("to_station",)),
    "departure": (("origin",), "delay", ("from_station",)),
    "dwell": (("dwell",), "delay", ("to_station",)),
    "running": (ARRIVAL_TYPES, "delay", ("from_station", "to_station")),
}


def in_period(legs: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Legs of one day, or of a range inclusive at both ends.

    Literal bounds reach the Parquet scan and, on day-partitioned tables,
    prune whole folders.
    """
    d = F.col("service_date")
    if end is None:
        return legs.filter(d == F.lit(start))
    return legs.filter(d.between(F.lit(start), F.lit(end)))


def latest_date(legs: DataFrame):
    """The latest service date among all arrivals, or None without arrivals."""
    row = (legs.filter(F.col("leg_type").isin(*ARRIVAL_TYPES))
           .agg(F.max("service_date").alias("m")).first())
    return None if row is None else row["m"]


def latest_period(latest: dt.date | None, period: str) -> tuple[dt.date, dt.date]:
    """``(start, end)`` of the latest day, week or month ending at ``latest``.

    Without a latest date the range is empty.
    """
    if latest is None:
        return NO_DAYS
    return latest - dt.timedelta(days=LATEST_PERIODS[period]), latest


def restrict(legs: DataFrame, classes=None, stations=None, trains=None) -> DataFrame:
    """ANDed membership tests on class, arrival station and train number.

    ``None`` applies no filter; an empty list matches nothing.  A null class
    matches no listed class.
    """
    out = legs
    for col, values in (("train_class", classes), ("to_station", stations),
                        ("train_number", trains)):
        if values is None:
            continue
        values = list(values)
        out = out.filter(F.col(col).isin(*values) if values else F.lit(False))
    return out


def delay_view(legs: DataFrame, kind: str) -> tuple[DataFrame, str, tuple]:
    """Legs of one delay kind with the name of its measure and location columns."""
    types, measure, where = DELAY_KINDS[kind]
    return legs.filter(F.col("leg_type").isin(*types)), measure, where


def touching(legs: DataFrame, stations) -> DataFrame:
    """Legs whose from or to station is one of ``stations``."""
    stations = list(stations)
    return legs.filter(F.col("from_station").isin(*stations) | F.col("to_station").isin(*stations))


def observed(df: DataFrame, value: str, positive_only: bool = False) -> DataFrame:
    """Rows with a value; with ``positive_only`` only values above 0."""
    cond = F.col(value).isNotNull()
    if positive_only:
        cond = cond & (F.col(value) > 0)
    return df.filter(cond)


def exclude_dates(df: DataFrame, dates) -> DataFrame:
    dates = [F.lit(d) for d in dates]
    return df.filter(~F.col("service_date").isin(*dates)) if dates else df


def contains_folded(col: str, text: str) -> Column:
    """Substring test that ignores case and accents (Unicode collation CI_AI)."""
    return F.contains(F.collate(F.col(col), "UNICODE_CI_AI"), F.lit(text))


def page(df: DataFrame, order_by, size: int, number: int, rank_col: str = "rank") -> DataFrame:
    """Rows of page ``number`` (from 1) of ``size`` rows in the order ``order_by``.

    Only the first ``size * number`` rows are needed, so the sort is a
    distributed top-k (each task keeps its best rows, then they are merged)
    rather than a full sort; the rank is then taken over those few rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order_by).limit(size * number)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))
    first = size * (number - 1) + 1
    return ranked.filter(F.col(rank_col) >= first)
