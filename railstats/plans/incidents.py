"""Where delays spread: trains held up one after another, and transfers that break.

Both views need the time of day of each leg: the scheduled departure of its run's
first stop plus the leg's cumulative minutes, planned or actual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.operators.legs import ARRIVAL_TYPES, arrivals

#: Minutes lost on one section from which a train was held up; larger ones than the second come from midnight repairs.
LOSS = (5, 720)
#: Trains held up within so many minutes of each other belong to one incident.
INCIDENT_GAP = 60
#: Minutes between a planned arrival and the departures that it connects to.
TRANSFER = (5, 60)


def timed_legs(legs: DataFrame) -> DataFrame:
    """Legs that have their run's ``start_min``, with their ``planned`` and ``actual`` minute of the day."""
    return legs.withColumns({
        "planned": F.col("start_min") + F.col("cum_sched_min"), "actual": F.col("start_min") + F.col("cum_act_min")})


def disruptions(timed: DataFrame) -> DataFrame:
    """Incidents: series of trains that lost time on the same section, in either direction.

    ``(service_date, station_a, station_b, first_min, last_min, trains, lost_minutes)``.
    """
    low, high = LOSS
    losses = arrivals(timed).where((F.col("delay") > low) & (F.col("delay") <= high) & F.col("actual").isNotNull()).select(
        "service_date", F.least("from_station", "to_station").alias("station_a"),
        F.greatest("from_station", "to_station").alias("station_b"), "run_id", "actual", "delay")
    section = ["service_date", "station_a", "station_b"]
    order = Window.partitionBy(*section).orderBy("actual")
    begins = F.coalesce(F.col("actual") - F.lag("actual").over(order) > INCIDENT_GAP, F.lit(True))
    numbered = losses.withColumn("begins", begins.cast("int")).withColumn("incident", F.sum("begins").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*section, "incident").agg(
        F.min("actual").alias("first_min"), F.max("actual").alias("last_min"),
        F.countDistinct(F.struct("run_id")).alias("trains"), F.sum("delay").alias("lost_minutes")).drop("incident")


def _transfers(key: tuple[pa.Scalar, ...], movements: pa.Table) -> pa.Table:
    """(service_date, station, connections, missed) of one station's day, or no row without a connection."""
    soonest, latest = TRANSFER
    places = movements["place"].combine_chunks().dictionary_encode().indices.to_numpy()
    arrives, planned, unnamed, run, leg, actual = (
        movements[c].to_numpy() for c in ("arrives", "planned", "unnamed", "run", "leg", "actual"))
    actual = actual.astype(float)
    come = np.flatnonzero(arrives & ~np.isnan(actual))
    go = np.flatnonzero(~arrives)
    go = go[np.lexsort([leg[go], run[go], unnamed[go], planned[go], places[go]])]
    connections = missed = 0
    for trains in np.split(go, np.flatnonzero(np.diff(places[go])) + 1) if len(go) and len(come) else ():
        due = come[places[come] != places[trains[0]]]
        found = np.searchsorted(planned[trains], planned[due] + soonest)
        # nobody changes to the train that they are on: the next one of another run follows
        changes = np.flatnonzero((np.diff(run[trains]) != 0) | (np.diff(unnamed[trains].astype(int)) != 0)) + 1
        other = np.append(changes, len(trains))[np.searchsorted(changes, np.arange(len(trains)), side="right")]
        taken = trains[np.minimum(found, len(trains) - 1)]
        own = (found < len(trains)) & (run[taken] == run[due]) & (unnamed[taken] == unnamed[due])
        found[own] = other[found[own]]
        taken = trains[np.minimum(found, len(trains) - 1)]
        met = (found < len(trains)) & (planned[taken] <= planned[due] + latest) & ~np.isnan(actual[taken])
        connections += int(np.count_nonzero(met))
        missed += int(np.count_nonzero(met & (actual[taken] < actual[due])))
    n = 1 if connections else 0
    return pa.table({"service_date": pa.array([key[0].as_py()] * n, pa.date32()), "station": pa.array([key[1].as_py()] * n, pa.string()),
                     "connections": pa.array([connections] * n, pa.int64()), "missed": pa.array([missed] * n, pa.int64())})


def missed_connections(timed: DataFrame) -> DataFrame:
    """``(service_date, station, connections, missed, missed_share)`` of planned transfers.

    An arrival connects to the earliest planned departure towards each next station but the one it came
    from.  A connection is missed if that train left before the arrival.  Each station's day is
    gathered once and its departures are searched in order, so no pair of trains is ever stored.
    """
    order = Window.partitionBy("service_date", "run_id").orderBy("leg_seq")
    arrives = F.col("leg_type").isin(*ARRIVAL_TYPES)
    movements = timed.withColumn("leads_to", F.lead("to_station").over(order)).select(
        "service_date", F.when(arrives, F.col("to_station")).otherwise(F.col("from_station")).alias("station"),
        arrives.alias("arrives"), F.when(arrives, F.col("from_station")).otherwise(F.col("leads_to")).alias("place"),
        "planned", F.col("run_id").isNull().alias("unnamed"), F.coalesce("run_id", F.lit(0)).alias("run"),
        F.col("leg_seq").alias("leg"), "actual").where("planned is not null and station is not null and place is not null")
    counted = movements.groupBy("service_date", "station").applyInArrow(
        _transfers, "service_date date, station string, connections long, missed long")
    return counted.withColumn("missed_share", 100.0 * F.col("missed") / F.col("connections"))
