"""Analyses over the leg table.

Every function takes legs (and dimension tables where needed) and returns a
lazy DataFrame.  The measure defaults to ``cum_delay`` on arrivals.  Each
aggregates before it joins a dimension, so the joins see one row per station
or day, never one per leg.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.functions.columns import (
    date_range_label, iso_week, iso_weekday, iso_year, line_geojson, year_week_label,
)
from railstats.operators import distributions as dist
from railstats.operators import stats
from railstats.operators.legs import ARRIVAL_TYPES, arrivals
from railstats.operators.regression import least_squares
from railstats.operators.selection import (
    contains_folded, delay_view, in_period, observed, page, restrict, touching,
)
from railstats.rules import BAND_NAMES
from railstats.session import broadcast_if_small, materialize

DEFAULT_REPORT_METRICS = ("n", "bands", "gt5", "gt20", "mean")
ROLE_OF_LEG = {"origin": ("departing", "from_station"),
               "segment": ("through", "to_station"),
               "final_segment": ("terminating", "to_station")}


def period_label(legs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: ``first - last`` arrival date within ``start..end``."""
    a = in_period(arrivals(legs), start, end)
    return (a.agg(F.min("service_date").alias("first"), F.max("service_date").alias("last"))
            .filter(F.col("first").isNotNull())
            .select(date_range_label("first", "last").alias("period")))


def punctuality_report(legs: DataFrame, start: dt.date, end: dt.date, by=("service_date",),
                       metrics=DEFAULT_REPORT_METRICS, classes=None, stations=None,
                       trains=None, with_period: bool = False, order_by=None) -> DataFrame:
    """Wide statistics of arrival delay per group over a period.

    ``by`` picks the breakdown (day, class, station, label).  Selections are
    applied first; a selected dimension should also be listed in ``by``.
    With ``with_period`` the period label, taken before the selections, is
    attached as the first column.  ``order_by`` sorts the output rows, for
    example ``[F.col("service_date").desc()]`` as a daily report is shown;
    the sort runs last, over one row per group.
    """
    a = in_period(arrivals(legs), start, end)
    a = restrict(a, classes=classes, stations=stations, trains=trains)
    report = stats.wide_stats(a, "cum_delay", by, metrics)
    if with_period:
        report = report.select(F.lit(period_text(legs, start, end)).cast("string").alias("period"), "*")
    if order_by:
        report = report.orderBy(*order_by)
    return report


def period_text(legs: DataFrame, start: dt.date, end: dt.date):
    """``first - last`` arrival date within ``start..end``, read as one scalar."""
    row = (in_period(arrivals(legs), start, end)
           .agg(F.min("service_date").alias("first"), F.max("service_date").alias("last"))
           .first())
    if row is None or row["first"] is None:
        return None
    return f"{row['first']:%Y-%m-%d} - {row['last']:%Y-%m-%d}"


def share_trend(legs: DataFrame, by=("service_date",), metrics=("gt5", "gt20"),
                classes=None, stations=None, trains=None) -> DataFrame:
    """Daily shares above thresholds, in long form; selections pool."""
    a = restrict(arrivals(legs), classes=classes, stations=stations, trains=trains)
    long = stats.delay_stats(a, "cum_delay", by, ("n", *metrics))
    return long.filter(F.col("stat") != "n")


def time_trend(legs: DataFrame, by=("service_date",),
               metrics=("mean", "median", "p75", "p90", "p99", "max"),
               classes=None, stations=None, trains=None) -> DataFrame:
    """Daily mean, median, percentiles and maximum, in long form."""
    a = restrict(arrivals(legs), classes=classes, stations=stations, trains=trains)
    long = stats.delay_stats(a, "cum_delay", by, ("n", *metrics))
    return long.filter(F.col("stat") != "n").drop("count")


def composition_trend(legs: DataFrame) -> DataFrame:
    """Daily count and share of arrivals in each delay band; no filters apply."""
    long = stats.delay_stats(arrivals(legs), "cum_delay", ["service_date"], ("n", "bands"))
    return (long.filter(F.col("stat").isin(*BAND_NAMES))
            .select("service_date", F.col("stat").alias("band"), "value", "count"))


def delay_map(legs: DataFrame, stations: DataFrame, kind: str, metric: str,
              start: dt.date, end: dt.date) -> DataFrame:
    """One metric per located station (or directed station pair) for a period.

    Aggregation comes first; only then are the per-station rows matched to
    the coordinate table, with an inner join, so unlocated stations drop out.
    """
    view, measure, where = delay_view(in_period(legs, start, end), kind)
    wide = stats.wide_stats(view, measure, list(where), ("n", metric))
    value = F.col(metric).alias("value")
    extra = [F.col(f"{metric}_count").alias("count")] if metric in stats.SHARE_THRESHOLDS else []
    loc = broadcast_if_small(stations.select("station", "lat", "lon"))
    if len(where) == 1:
        keyed = wide.select(F.col(where[0]).alias("station"), "n", value, *extra)
        return keyed.join(loc, "station").select("station", "lat", "lon", "n", "value", *[
            "count" for _ in extra])
    frm = loc.select(F.col("station").alias("from_station"), F.col("lat").alias("from_lat"),
                     F.col("lon").alias("from_lon"))
    to = loc.select(F.col("station").alias("to_station"), F.col("lat").alias("to_lat"),
                    F.col("lon").alias("to_lon"))
    pairs = wide.select("from_station", "to_station", "n", value, *extra)
    out = pairs.join(frm, "from_station").join(to, "to_station")
    return out.select("from_station", "to_station", "from_lat", "from_lon", "to_lat", "to_lon",
                      "n", "value", *["count" for _ in extra],
                      line_geojson("from_lon", "from_lat", "to_lon", "to_lat").alias("geojson"))


def map_value_range(mapped: DataFrame) -> DataFrame:
    """Colour-scale domain of a map: smallest and largest value, and row count."""
    return (mapped.agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"),
                       F.count(F.lit(1)).alias("n_stations"))
            .filter(F.col("n_stations") > 0))


def delay_histogram(legs: DataFrame, start: dt.date, end: dt.date,
                    positive_only: bool = False, bins: int = 30) -> DataFrame:
    """One histogram of unclamped arrival delay pooled over the period."""
    x = observed(in_period(arrivals(legs), start, end), "cum_delay", positive_only)
    return dist.histogram(x, "cum_delay", bins)


def daily_density(legs: DataFrame, start: dt.date, end: dt.date,
                  positive_only: bool = False) -> DataFrame:
    x = observed(in_period(arrivals(legs), start, end), "cum_delay", positive_only)
    return dist.density(x, "cum_delay", ["service_date"])


def daily_boxplot(legs: DataFrame, start: dt.date, end: dt.date,
                  positive_only: bool = False) -> DataFrame:
    x = observed(in_period(arrivals(legs), start, end), "cum_delay", positive_only)
    return dist.box_summary(x, "cum_delay", ["service_date"])


def delay_records(legs: DataFrame, kind: str, start: dt.date, end: dt.date,
                  trains=None, classes=None, stations=None) -> DataFrame:
    """Detail rows of one delay kind: day, name, class, location and delay.

    Null and negative delays stay.  For ``running`` a station selection keeps
    segments touching the station at either end.
    """
    view, measure, where = delay_view(in_period(legs, start, end), kind)
    view = restrict(view, classes=classes, trains=trains)
    if stations is not None:
        view = touching(view, stations) if kind == "running" else view.filter(
            F.col(where[0]).isin(*list(stations)))
    place = ([F.col(where[0]).alias("station")] if len(where) == 1
             else [F.col("from_station"), F.col("to_station")])
    return view.select("service_date", "train_name", "train_class", *place,
                       F.col(measure).alias("delay"))


def records_page(records: DataFrame, search: str, size: int, number: int) -> DataFrame:
    """A searched, sorted page of records: delay descending (nulls last), then
    day, name and station ascending."""
    found = records.filter(contains_folded("train_name", search))
    order = [F.col("delay").desc_nulls_last(), F.col("service_date").asc(),
             F.col("train_name").asc(), F.col("station").asc()]
    out = page(found, order, size, number)
    return out.select("rank", "service_date", "train_name", "train_class", "station", "delay")


def weekly_pattern(legs: DataFrame, metric: str = "mean", classes=None, stations=None,
                   trains=None) -> DataFrame:
    """One metric per ISO week and weekday; each cell is a single date."""
    a = restrict(arrivals(legs), classes=classes, stations=stations, trains=trains)
    a = a.withColumns({"iso_year": iso_year("service_date"), "iso_week": iso_week("service_date"),
                       "weekday": iso_weekday("service_date")})
    wide = stats.wide_stats(a, "cum_delay", ["iso_year", "iso_week", "weekday"], ("n", metric))
    return wide.select("iso_year", "iso_week", "weekday",
                       year_week_label("iso_year", "iso_week").alias("year_week"),
                       F.col(metric).alias("value"))


def movement_roles(legs: DataFrame) -> DataFrame:
    """``(service_date, station, role)`` per leg that counts as a movement."""
    role = F.col("leg_type")
    expr_role = F.when(role == "origin", "departing").when(role == "segment", "through") \
        .when(role == "final_segment", "terminating")
    expr_station = F.when(role == "origin", F.col("from_station")).otherwise(F.col("to_station"))
    return (legs.filter(role.isin(*ROLE_OF_LEG))
            .select("service_date", expr_station.alias("station"), expr_role.alias("role")))


def movement_counts(legs: DataFrame, by=("station",)) -> DataFrame:
    """Departing, through and terminating counts per station (or other keys).

    One pass over the legs; a partial aggregate absorbs the hub station.
    """
    return (movement_roles(legs).groupBy(*by, "role")
            .agg(F.count(F.lit(1)).alias("count")))


def traffic_trend(legs: DataFrame, station: str, exclude=()) -> DataFrame:
    """Daily movement counts at one station; zero counts are absent."""
    m = movement_roles(legs).filter(F.col("station") == station)
    if exclude:
        m = m.filter(~F.col("service_date").isin(*[F.lit(d) for d in exclude]))
    return m.groupBy("service_date", "role").agg(F.count(F.lit(1)).alias("count"))


def traffic_map(legs: DataFrame, stations: DataFrame, role: str, start: dt.date,
                end: dt.date) -> DataFrame:
    """Count of one movement role per located station over a period."""
    m = movement_roles(in_period(legs, start, end)).filter(F.col("role") == role)
    counts = m.groupBy("station").agg(F.count(F.lit(1)).alias("count"))
    loc = broadcast_if_small(stations.select("station", "lat", "lon"))
    return counts.join(loc, "station").select("station", "lat", "lon", "count")


def weather_pairs(legs: DataFrame, weather: DataFrame, metric: str = "mean",
                  variable: str = "prcp") -> DataFrame:
    """Daily metric of arrival delay beside one weather variable of the same day."""
    daily = stats.wide_stats(arrivals(legs), "cum_delay", ["service_date"], ("n", metric))
    w = broadcast_if_small(weather.select("service_date", variable))
    return daily.join(w, "service_date").select(
        "service_date", F.col(metric).alias("value"), variable)


def _run_prefix(legs: DataFrame):
    from pyspark.sql import Window
    run = Window.partitionBy("service_date", "run_id").orderBy("leg_seq") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return run


def additive_identity_check(legs: DataFrame) -> DataFrame:
    """Arrival legs where the summed leg delays so far differ from the total delay.

    The legs of a run share the run partitioning of the leg builder, so the
    running sums need a sort but no new exchange.
    """
    run = _run_prefix(legs)
    with_sums = legs.withColumns({
        "delay_sum": F.sum(F.col("delay").cast("bigint")).over(run),
        "_nulls": F.sum(F.col("delay").isNull().cast("int")).over(run),
    })
    return (with_sums.filter(F.col("leg_type").isin(*ARRIVAL_TYPES)
                             & F.col("cum_delay").isNotNull() & (F.col("_nulls") == 0)
                             & (F.col("delay_sum") != F.col("cum_delay")))
            .select("service_date", "run_id", "leg_seq", "delay_sum", "cum_delay",
                    (F.col("delay_sum") - F.col("cum_delay")).alias("diff")))


def _arrival_parts(legs: DataFrame) -> DataFrame:
    """Arrivals with a delay, its parts so far and ``_nulls``, the unknown delays so far."""
    run = _run_prefix(legs)
    d = F.col("delay").cast("bigint")
    t = F.col("leg_type")
    parts = legs.withColumns({
        "departure_part": F.max(F.when(t == "origin", d)).over(run),
        "dwell_part": F.coalesce(F.sum(F.when(t == "dwell", d)).over(run), F.lit(0).cast("bigint")),
        "running_part": F.sum(F.when(t.isin(*ARRIVAL_TYPES), d)).over(run),
        "_nulls": F.sum(F.col("delay").isNull().cast("int")).over(run),
    })
    return parts.filter(t.isin(*ARRIVAL_TYPES) & F.col("cum_delay").isNotNull())


def arrival_delay_components(legs: DataFrame) -> DataFrame:
    """Each arrival delay split into departure, dwell and running parts."""
    return (_arrival_parts(legs).filter(F.col("_nulls") == 0)
            .select("service_date", "run_id", "leg_seq", "to_station", "train_class",
                    "departure_part", "dwell_part", "running_part", "cum_delay"))


def component_shares(legs: DataFrame) -> DataFrame:
    """Per day, how much of all arrival delay is due to departures, dwells and running.

    Arrivals whose parts are unknown, or do not add up since a midnight repair
    changed one of them, are only counted, in ``left_out``.  The shares are null
    on a day whose delays sum to 0 or less.
    """
    kinds = ("departure", "dwell", "running")
    parts_sum = F.col("departure_part") + F.col("dwell_part") + F.col("running_part")
    whole = F.coalesce((F.col("_nulls") == 0) & (parts_sum == F.col("cum_delay")), F.lit(False))
    total = lambda part: F.sum(F.when(whole, F.col(part).cast("bigint")))
    days = _arrival_parts(legs).groupBy("service_date").agg(
        F.count_if(whole).alias("n"), F.count_if(~whole).alias("left_out"),
        total("cum_delay").alias("total_delay"), *[total(f"{k}_part").alias(f"{k}_delay") for k in kinds])
    share = lambda k: F.when(F.col("total_delay") > 0, 100.0 * F.col(f"{k}_delay") / F.col("total_delay"))
    return days.filter(F.col("n") > 0).select("*", *[share(k).alias(f"{k}_share") for k in kinds])


def unfinished_runs(usable: DataFrame) -> DataFrame:
    """Per day, the runs still under way when their page was fetched, and the stops lost with them."""
    seen = F.col("act_arr_min").isNotNull() | F.col("act_dep_min").isNotNull()
    runs = usable.groupBy("service_date", "run_id").agg(
        (F.max("stop_no") - F.max(F.when(seen, F.col("stop_no")))).alias("missing"))
    return runs.groupBy("service_date").agg(
        F.count("*").alias("runs"), F.count_if(F.col("missing") > 0).alias("unfinished_runs"),
        (100.0 * F.count_if(F.col("missing") > 0) / F.count("*")).alias("unfinished_share"),
        F.sum("missing").cast("bigint").alias("missing_stops"))


CORRELATED_METRICS = ("gt5", "gt20", "mean", "median", "p75", "p90", "p99", "max")
WEATHER_VARIABLES = ("temp", "tmin", "tmax", "rhum", "prcp", "wspd", "pres")


def weather_correlations(legs: DataFrame, weather: DataFrame, metrics=CORRELATED_METRICS,
                         variables=WEATHER_VARIABLES) -> DataFrame:
    """Pearson correlation over days of each delay metric with each weather variable.

    A day counts for a pair when both values are known.  ``r`` is null where one
    of them has fewer than two distinct values.
    """
    daily = stats.wide_stats(arrivals(legs), "cum_delay", ["service_date"], ("n", *metrics))
    days = daily.join(broadcast_if_small(weather.select("service_date", *variables)), "service_date")

    def pair(metric: str, variable: str):
        both = F.col(metric).isNotNull() & F.col(variable).isNotNull()
        x, y = (F.when(both, F.col(c).cast("double")) for c in (metric, variable))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        # unlike F.corr, this does not fail where a value never varies
        corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
        return F.struct(F.lit(metric).alias("stat"), F.lit(variable).alias("variable"),
                        F.count_if(both).alias("n_days"), r.alias("r"))

    return days.agg(F.array(*[pair(m, v) for m in metrics for v in variables]).alias("pairs")).select(F.inline("pairs"))


def delay_regression(legs: DataFrame, weather: DataFrame, base_class: str) -> DataFrame:
    """Least-squares coefficients of arrival delay on class, weekday, date and weather.

    Arrivals on days without temperature, rain or wind are left out.  Classes
    are compared with ``base_class`` and weekdays with Monday; ``day`` counts from
    the first day.  Arrivals without a class count as the base.
    """
    delay = F.col("cum_delay").cast("bigint")
    days = observed(arrivals(legs), "cum_delay").groupBy("service_date", "train_class").agg(
        F.count("*").alias("n"), F.sum(delay).alias("y"), F.sum(delay * delay).alias("yy"))
    known = weather.select("service_date", "temp", "prcp", "wspd").dropna()
    groups = materialize(days.join(broadcast_if_small(known), "service_date"))
    # the classes are those of the naming rules, so they are few
    first, classes = groups.agg(F.min("service_date"), F.collect_set("train_class")).first()
    is_class = lambda c: F.coalesce(F.col("train_class") == c, F.lit(False))
    return least_squares(groups, {
        "intercept": F.lit(1),
        **{f"class:{c}": is_class(c) for c in sorted(classes) if c != base_class},
        **{f"weekday:{d}": iso_weekday("service_date") == d for d in range(2, 8)},
        "day": F.date_diff("service_date", F.lit(first).cast("date")),
        **{name: F.col(name) for name in ("temp", "prcp", "wspd")}})


def iso_week_calendar(legs: DataFrame) -> DataFrame:
    days = legs.select("service_date").distinct()
    return days.select("service_date", iso_year("service_date").alias("iso_year"),
                       iso_week("service_date").alias("iso_week"),
                       iso_weekday("service_date").alias("weekday"),
                       year_week_label(iso_year("service_date"),
                                       iso_week("service_date")).alias("year_week"))


def unlocated_stations(legs: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations of the legs with no coordinates, with the number of legs touching them."""
    ends = legs.select(F.explode(F.array_distinct(F.array("from_station", "to_station")))
                       .alias("station"))
    counts = ends.groupBy("station").agg(F.count(F.lit(1)).alias("n_legs"))
    known = broadcast_if_small(stations.select("station"))
    return counts.join(known, "station", "left_anti")


def all_stations(legs: DataFrame) -> DataFrame:
    """Distinct names occurring at either end of a leg."""
    return legs.select(F.explode(F.array("from_station", "to_station")).alias("station")).distinct()
