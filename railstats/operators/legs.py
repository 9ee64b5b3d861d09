"""Decomposing clean runs into legs.

A run of n stops gives 2n - 2 legs: the origin (departure delay at the first
stop), one segment per consecutive stop pair (running time; the last one is
the final segment) and one dwell per interior stop.  Durations are minute
differences; the cumulative ones are measured from the scheduled departure at
the origin, so a total delay never depends on a running sum and survives a
masked stop in the middle of a run.

The per-stop predecessor values come from ``lag`` over the run window, and
each stop emits its (up to three) legs through one ``inline`` generator, so
the whole decomposition runs inside the exchange that cleaning already made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.functions.columns import unwrap_midnight
from railstats.operators.clean import stop_order
from railstats.rules import DEFAULT_RULES, FeedRules
from railstats.session import broadcast_if_small

LEG_COLUMNS = ("service_date", "run_id", "leg_seq", "leg_type", "title", "from_station",
               "to_station", "from_km", "to_km", "sched_min", "act_min", "cum_sched_min",
               "cum_act_min", "delay", "cum_delay")
DURATIONS = ("sched_min", "act_min", "cum_sched_min", "cum_act_min")
ARRIVAL_TYPES = ("segment", "final_segment")


def _leg(seq, kind, frm, to, from_km, to_km, sched, act, cum_sched, cum_act):
    return (
        seq.cast("int").alias("leg_seq"),
        (kind if not isinstance(kind, str) else F.lit(kind)).alias("leg_type"),
        frm.alias("from_station"), to.alias("to_station"),
        from_km.alias("from_km"), to_km.alias("to_km"),
        sched.cast("int").alias("sched_min"), act.cast("int").alias("act_min"),
        cum_sched.cast("int").alias("cum_sched_min"), cum_act.cast("int").alias("cum_act_min"),
    )


def raw_legs(usable: DataFrame, one_per_stop: bool = False) -> DataFrame:
    """Legs with unrepaired durations, from the output of ``usable_stops``.

    Every stop but the first gives one arrival, so arrivals alone need no generator, and
    Spark leaves out the columns that their reader does not ask for.  With ``one_per_stop``
    each stop gives its arrival and ``n_legs``, the number of all its legs; that of the first
    stop has the type ``origin`` and no station to come from.
    """
    i = F.col("stop_no")
    n = F.col("n_stops")
    s, k = F.col("station"), F.col("km")
    sa, sd = F.col("sched_arr_min"), F.col("sched_dep_min")
    aa, ad = F.col("act_arr_min"), F.col("act_dep_min")
    ps, pk = F.col("_prev_station"), F.col("_prev_km")
    psd, pad = F.col("_prev_sd"), F.col("_prev_ad")
    sd1 = F.col("_first_sd")
    seq = stop_order()
    with_prev = usable.withColumns({
        "_prev_station": F.lag("station").over(seq),
        "_prev_km": F.lag("km").over(seq),
        "_prev_sd": F.lag("sched_dep_min").over(seq),
        "_prev_ad": F.lag("act_dep_min").over(seq),
        "_first_sd": F.first("sched_dep_min", ignorenulls=False).over(seq),
    })
    origin = _leg(F.lit(1), "origin", s, s, k, k, F.lit(0), ad - sd, F.lit(0), ad - sd)
    segment = _leg(2 * i - 2,
                   F.when(i == n, F.lit("final_segment")).otherwise(F.lit("segment")),
                   ps, s, pk, k, sa - psd, aa - pad, sa - sd1, aa - sd1)
    dwell = _leg(2 * i - 1, "dwell", s, s, k, k,
                 sd - sa, ad - aa, sd - sd1, ad - sd1)
    run = ("service_date", "run_id", "title", F.col("_first_sd").alias("start_min"))
    if one_per_stop:
        n_legs = F.when((i > 1) & (i < n), 2).otherwise(1).alias("n_legs")
        return with_prev.select(*run, n_legs, *segment).withColumn(
            "leg_type", F.when(F.col("leg_seq") == 0, "origin").otherwise(F.col("leg_type")))
    legs = F.array(*[F.when(cond, F.struct(*leg)) for cond, leg in (
        (i == 1, origin), (i >= 2, segment), ((i >= 2) & (i < n), dwell))])
    return with_prev.select(*run, F.inline(F.filter(legs, lambda x: x.isNotNull())))


def repair_midnight(legs: DataFrame, overrides: DataFrame | None,
                    rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Midnight repairs, then delays.

    Each duration below the wrap threshold gets a day added.  Runs whose
    ``(service_date, title)`` is listed in ``overrides`` get a second repair of
    the cumulative actual minutes at the override threshold.  Two flag
    columns record which repairs changed the leg.
    """
    wrapped = F.lit(False)
    cols = {}
    for c in DURATIONS:
        wrapped = wrapped | F.coalesce(F.col(c) < rules.wrap_threshold, F.lit(False))
        cols[c] = unwrap_midnight(c, rules.wrap_threshold)
    out = legs.withColumn("wrap_720", wrapped).withColumns(cols)
    if overrides is not None:
        listed = broadcast_if_small(
            overrides.select("service_date", "title").distinct()
            .withColumn("_listed", F.lit(True)))
        out = out.join(listed, ["service_date", "title"], "left")
        hit = F.coalesce(F.col("_listed"), F.lit(False)) & (
            F.col("cum_act_min") < rules.override_threshold)
        out = (out.withColumn("wrap_override", F.coalesce(hit, F.lit(False)))
               .withColumn("cum_act_min", F.when(F.col("wrap_override"), F.col("cum_act_min") + 1440)
                           .otherwise(F.col("cum_act_min")))
               .drop("_listed"))
    else:
        out = out.withColumn("wrap_override", F.lit(False))
    return out.withColumns({
        "delay": F.col("act_min") - F.col("sched_min"),
        "cum_delay": F.col("cum_act_min") - F.col("cum_sched_min"),
    })


def decompose_with_flags(usable: DataFrame, overrides: DataFrame | None,
                         rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Legs with the repairs that changed them and ``start_min``, the scheduled departure of the run's first stop."""
    legs = repair_midnight(raw_legs(usable), overrides, rules)
    return legs.select(*LEG_COLUMNS, "start_min", "wrap_720", "wrap_override")


def decompose_legs(usable: DataFrame, overrides: DataFrame | None,
                   rules: FeedRules = DEFAULT_RULES, only_arrivals: bool = False) -> DataFrame:
    """The leg table without names: key ``(service_date, run_id, leg_seq)``."""
    if only_arrivals:
        return arrivals(arrivals_by_stop(usable, overrides, rules)).select(*LEG_COLUMNS)
    return decompose_with_flags(usable, overrides, rules).select(*LEG_COLUMNS)


def arrivals_by_stop(usable: DataFrame, overrides: DataFrame | None, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """One row per stop: its arrival as in the leg table, and ``n_legs``, the number of all its legs.

    So a single pass gives both the arrivals and the counts that choose the train labels.
    A run's first stop has no arrival, and its row has the type ``origin``.
    """
    return repair_midnight(raw_legs(usable, one_per_stop=True), overrides, rules).select(*LEG_COLUMNS, "n_legs")


def midnight_repairs(flagged: DataFrame) -> DataFrame:
    """Per day, the number of legs changed by each midnight repair."""
    rules = F.explode(F.array(
        F.when(F.col("wrap_720"), F.lit("wrap_720")),
        F.when(F.col("wrap_override"), F.lit("wrap_override"))))
    return (flagged.select("service_date", rules.alias("rule"))
            .filter(F.col("rule").isNotNull())
            .groupBy("service_date", "rule")
            .agg(F.count(F.lit(1)).alias("n_legs")))


def arrivals(legs: DataFrame) -> DataFrame:
    """Legs that end in an arrival: segments and final segments."""
    return legs.filter(F.col("leg_type").isin(*ARRIVAL_TYPES))
