"""Where delays arise: every kind of delay by its place, in one pass over the legs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.functions.columns import line_geojson, point_geojson
from railstats.operators import stats
from railstats.operators.ordering import ordered_rank
from railstats.operators.selection import DELAY_KINDS, in_period
from railstats.session import broadcast_if_small, materialize

PLACE = ("kind", "from_station", "to_station")
#: Longer single delays come from a midnight repair, not from the railway.
LONGEST_DELAY = 720


def _located(kind: str) -> Column:
    """The delay of one kind with its place, or null for legs of other kinds."""
    types, measure, where = DELAY_KINDS[kind]
    to = F.col(where[1]) if len(where) == 2 else F.lit(None).cast("string")
    return F.when(F.col("leg_type").isin(*types), F.struct(
        F.lit(kind).alias("kind"), F.col(where[0]).alias("from_station"), to.alias("to_station"),
        F.col(measure).alias("delay")))


def delays_by_place(legs: DataFrame, kinds=tuple(DELAY_KINDS)) -> DataFrame:
    """``(kind, from_station, to_station, delay)`` of each leg for every kind it belongs to.

    Only running delays lie between two stations; the others leave ``to_station`` null.
    """
    return legs.select(F.inline(F.array_compact(F.array(*[_located(k) for k in kinds]))))


def complete_delay_map(legs: DataFrame, stations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Share of delays over five minutes for all four map layers, with GeoJSON shapes.

    Places without coordinates are absent.  ``vmin`` and ``vmax`` span the
    values of a layer, for its colour scale.
    """
    places = stats.wide_stats(delays_by_place(in_period(legs, start, end)), "delay", PLACE, ("n", "gt5"))
    known = broadcast_if_small(stations.where("lat is not null and lon is not null"))
    at = lambda side: known.select(F.col("station").alias(f"{side}_station"), F.col("lon").alias(f"{side}_lon"),
                                   F.col("lat").alias(f"{side}_lat"))
    found = places.join(at("from"), "from_station").join(at("to"), "to_station", "left").where(
        (F.col("kind") != "running") | F.col("to_lat").isNotNull())
    found = materialize(found)
    # one row per layer
    scale = F.broadcast(found.groupBy("kind").agg(F.min("gt5").alias("vmin"), F.max("gt5").alias("vmax")))
    line = F.col("kind") == "running"
    first, last = F.array("from_lon", "from_lat"), F.array("to_lon", "to_lat")
    return found.join(scale, "kind").select(
        F.col("kind").alias("layer"), "from_station", "to_station", "n", F.col("gt5").alias("value"),
        F.col("gt5_count").alias("count"), "vmin", "vmax",
        F.when(line, F.array(first, last)).otherwise(F.array(first)).alias("coordinates"),
        F.when(line, line_geojson("from_lon", "from_lat", "to_lon", "to_lat"))
        .otherwise(point_geojson("from_lon", "from_lat")).alias("geojson"))


def delay_sources(legs: DataFrame) -> DataFrame:
    """Places ranked by the minutes of delay that arose there.

    Delay that a train brought along counts only where it arose, and running
    early counts as 0.  Places with equal minutes share a rank.
    """
    new = delays_by_place(legs, ("departure", "dwell", "running")).where(F.col("delay") <= LONGEST_DELAY)
    places = new.groupBy(*PLACE).agg(
        F.count("*").alias("n"), F.sum(F.greatest("delay", F.lit(0))).cast("bigint").alias("lost_minutes"))
    placed = ordered_rank(places, [F.col("lost_minutes").desc(), *PLACE], "place")
    ranks = placed.groupBy("lost_minutes").agg(F.min("place").cast("bigint").alias("rank"))
    total = F.broadcast(placed.agg(F.sum("lost_minutes").alias("total")))
    share = F.when(F.col("total") > 0, 100.0 * F.col("lost_minutes") / F.col("total"))
    return placed.join(ranks, "lost_minutes").join(total).select(
        *PLACE, "n", "lost_minutes", share.alias("share"), "rank")
