"""Data-quality checks.

Each check returns its violating rows instead of stopping at the first, so a
nightly run can report every problem.  ``quality_summary`` only counts them, in
one pass over the stops and one over their runs; ``raise_if_any`` gives a strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.functions.columns import is_clock, is_decimal
from railstats.operators.clean import TIME_COLUMNS


def _has_km() -> Column:
    return F.col("km").isNotNull() & (F.col("km") != "")


def _bad_km() -> Column:
    return _has_km() & ~is_decimal(F.col("km"))


def _bad_clock(value: Column) -> Column:
    return value.isNotNull() & (value != "") & ~is_clock(value)


def check_km_numeric(stops: DataFrame) -> DataFrame:
    """Rows whose distance marker is present but not a decimal number.

    ``stops`` are current stops after the foreign-station rule, with raw
    distance text in ``km`` (blanks may already be null).
    """
    return stops.filter(_bad_km()).select("service_date", "source_pos", "stop_seq", "station", "km")


def check_clock_format(stops: DataFrame, cols=TIME_COLUMNS) -> DataFrame:
    """One row per clock value, in the checked columns, that is not ``HH:MM``.

    Only rows with a distance marker are checked.  There is no range check.
    """
    long = stops.filter(_has_km()).unpivot(
        ["service_date", "source_pos", "stop_seq", "station"], list(cols),
        "column_name", "value")
    return long.filter(_bad_clock(F.col("value")))


def check_run_ids_all_or_none(stops: DataFrame) -> DataFrame:
    """Days on which some rows carry a run id and others do not."""
    return (stops.filter(_has_km()).groupBy("service_date")
            .agg(F.count("run_id").alias("rows_with_id"),
                 F.count_if(F.col("run_id").isNull()).alias("rows_without_id"))
            .filter((F.col("rows_with_id") > 0) & (F.col("rows_without_id") > 0)))


def check_station_once_per_run(numbered: DataFrame) -> DataFrame:
    """``(service_date, run_id, station)`` found in more than one stop row of a run."""
    return (numbered.groupBy("service_date", "run_id", "station")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def quality_summary(stops: DataFrame, numbered: DataFrame, cols=TIME_COLUMNS) -> DataFrame:
    """``(check_name, service_date, violations)``: rows that each check returns per day; zeros absent.

    ``stops`` are those that the checks of rows and of days take, ``numbered`` those with
    run numbers.  All counts of ``stops`` come from one partial aggregate per day.
    """
    bad_clocks = sum((_bad_clock(F.col(c)).cast("bigint") for c in cols), F.lit(0))
    with_id, without_id = (F.count_if(_has_km() & found) > 0
                           for found in (F.col("run_id").isNotNull(), F.col("run_id").isNull()))
    counts = {"km_numeric": F.count_if(_bad_km()),
              "clock_format": F.sum(F.when(_has_km(), bad_clocks).otherwise(0)),
              "run_ids_all_or_none": (with_id & without_id).cast("bigint")}
    by_day = stops.groupBy("service_date").agg(*[n.alias(name) for name, n in counts.items()])
    by_check = by_day.unpivot("service_date", list(counts), "check_name", "violations").filter("violations > 0")
    repeated = check_station_once_per_run(numbered).groupBy("service_date").agg(
        F.lit("station_once_per_run").alias("check_name"), F.count(F.lit(1)).alias("violations"))
    return by_check.unionByName(repeated).select("check_name", "service_date", "violations")


def raise_if_any(violations: DataFrame, name: str) -> None:
    """Strict mode: raise when a check returns any row."""
    first = violations.limit(1).collect()
    if first:
        raise ValueError(f"check {name} failed, for example: {first[0].asDict()}")
