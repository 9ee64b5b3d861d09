"""How each train's timetable changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.operators import clean, enrich
from railstats.functions.columns import train_number


def timetable_versions(stops: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(train_number, version, first_date, last_date, days, stops, planned_minutes)``.

    ``stops`` are the stop rows in force.  A train's version lasts as long as its days
    have equal timetables; days without the train do not end it, and an old timetable that
    returns is a new version.  A train with several pages on a day has the timetable of the first.
    """
    # the hash tells exact repeats, which count once, from other rows of the same stop
    rows = clean.add_clock_minutes(clean.blanks_to_null(stops.withColumn("row", F.xxhash64(*stops.columns))))
    rows = enrich.alias_stations(rows, aliases, cols=("station",))
    stop = F.struct("stop_seq", "station", "sched_arr_min", "sched_dep_min", "title", "row")
    # a page holds the stops of one run
    pages = rows.groupBy("service_date", "source_pos").agg(F.array_sort(F.collect_set(stop)).alias("found"))
    pages = pages.withColumn("train_number", train_number(F.col("found")[0]["title"])).where("train_number is not null")
    timetable = F.transform("found", lambda s: F.struct(s["station"], s["sched_arr_min"], s["sched_dep_min"]))
    minutes = F.element_at("found", -1)["sched_arr_min"] - F.col("found")[0]["sched_dep_min"]
    # days are compared by a digest, so whole timetables are not moved again
    page = F.struct(F.md5(F.to_json(timetable)).alias("timetable"), F.size("found").alias("stops"), minutes.alias("minutes"))
    daily = pages.groupBy("train_number", "service_date").agg(F.min_by(page, "source_pos").alias("page")).select(
        "train_number", "service_date", "page.*")

    order = Window.partitionBy("train_number").orderBy("service_date")
    changed = ~F.col("timetable").eqNullSafe(F.lag("timetable").over(order))
    numbered = daily.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    minutes = F.col("minutes")
    return numbered.groupBy("train_number", "version").agg(
        F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date"),
        F.count("*").cast("int").alias("days"), F.first("stops").alias("stops"),
        F.first(F.when(minutes < 0, minutes + 1440).otherwise(minutes)).alias("planned_minutes"))
