"""Jobs and reports over one input folder, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: ``raw_stops``,
``timetable_pages``, ``railway_nodes``, ``weather_daily``, ``wrap_overrides``
and ``station_aliases``.  The report presets below (periods, the hub station,
selected classes) are the settings of the standard punctuality views; the
underlying analyses in ``railstats.plans.analyses`` take them as arguments.

Functions that must store results write below a fresh folder of the shared
work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstats.operators import clean, distributions as dist, enrich, legs as legs_ops
from railstats.operators import stats
from railstats.operators.ordering import locale_rank
from railstats.operators.selection import latest_date, latest_period
from railstats.plans import analyses as an
from railstats.plans import incidents, timetables
from railstats.plans.feed import Feed, page_feed
from railstats.plans.history import delay_counts
from railstats.plans.places import complete_delay_map
from railstats.plans.places import delay_sources as rank_delay_sources
from railstats.plans.published import Published, dashboard
from railstats.plans.record_pages import RecordPages
from railstats.rules import BAND_COLUMNS, BAND_NAMES
from railstats.session import materialize, new_run_dir
from railstats.sources import pages as pages_src
from railstats.sources.tables import (
    export_csv, write_by_day, write_raw, write_table,
)

# Preset views: the busiest station of the network, the month of the maps and
# the records week, and the two-week window of the distribution views.
HUB_STATION = "Középváros-Központi pályaudvar"
MONTH = (dt.date(2025, 7, 1), dt.date(2025, 7, 31))
RECORDS_WEEK = (dt.date(2025, 7, 1), dt.date(2025, 7, 7))
TWO_WEEKS = (dt.date(2025, 7, 1), dt.date(2025, 7, 14))
TRAFFIC_EXCLUDED_DAYS = (dt.date(2025, 6, 11),)
DWELL_RECORD_CLASSES = ("Személyvonat", "InterRégió")
RECORD_SEARCH = "zivatar"
REPORT_PAGE_SIZE = 20


# ---------------------------------------------------------------- sources

def extract_page_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop rows of the stored pages; written partitioned by day."""
    out = new_run_dir(spark, "page-stops")
    stops = pages_src.extract_page_stops(Feed(spark, data_dir).table("timetable_pages"))
    write_by_day(stops, out)
    return spark.read.parquet(out).select(*pages_src.EXTRACTED_COLUMNS)


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_src.rejected_pages(Feed(spark, data_dir).table("timetable_pages"))


def current_raw_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop rows in force, stored partitioned by day and read back."""
    f = Feed(spark, data_dir)
    out = new_run_dir(spark, "current-stops")
    write_raw(f.current, out)
    return spark.read.parquet(out).select(*f.raw.columns)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stations")
    write_table(Feed(spark, data_dir).stations, out)
    return spark.read.parquet(out)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "weather")
    write_table(Feed(spark, data_dir).weather, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- checks

def check_km_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).checks()["km_numeric"]


def check_clock_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).checks()["clock_format"]


def check_run_ids_all_or_none(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).checks()["run_ids_all_or_none"]


def check_station_once_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).checks()["station_once_per_run"]


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).quality


# ---------------------------------------------------------------- cleaning

def foreign_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.foreign_stations(Feed(spark, data_dir).blanked)


def number_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    measured = clean.keep_measured_stops(f.domestic)
    return clean.number_runs(measured).select("service_date", "title", "first_source_pos", "run_id")


def masked_dwell_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.masked_dwell_stops(Feed(spark, data_dir).current)


def dropped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dropped_runs(Feed(spark, data_dir).numbered)


def clean_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable stops; violations of the four checks are stored beside the run, which goes on."""
    feed = Feed(spark, data_dir)
    write_table(feed.quality, f"{new_run_dir(spark, 'clean')}/quality")
    return feed.clean_stops


def decompose_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).decomposed


def midnight_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs_ops.midnight_repairs(Feed(spark, data_dir).flagged_legs)


def clean_train_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.clean_train_names(Feed(spark, data_dir).clean_stops)


def train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).labels


# ---------------------------------------------------------------- the job

def run_build(feed: Feed, out_dir: str) -> DataFrame:
    """The preprocessing job: checks, legs, catalogues, stations and weather.

    Writes, below ``out_dir``: ``quality`` (violations per check and day; the
    job reports them and goes on), ``legs`` and ``delay_counts`` partitioned by day, the four
    catalogues, ``stations`` and ``weather``.  Returns the written legs.
    """
    write_table(feed.quality, f"{out_dir}/quality")
    feed = feed.stored(f"{new_run_dir(feed.spark, 'decomposed')}/legs")
    write_by_day(feed.legs, f"{out_dir}/legs", "to_station", gather=False)
    published = Published(feed.spark, out_dir).legs
    write_by_day(delay_counts(published), f"{out_dir}/delay_counts")
    for name, table in catalogues(published).items():
        write_table(table, f"{out_dir}/{name}")
    write_table(feed.stations, f"{out_dir}/stations")
    write_table(feed.weather, f"{out_dir}/weather")
    return published


def build_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_build(Feed(spark, data_dir), new_run_dir(spark, "build"))


def legs_with_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly job: extract new pages, add them to the history, rebuild.

    Rejected pages are quarantined with their reason and the extracted stops
    are stored by day before the rebuild.
    """
    out = new_run_dir(spark, "nightly")
    feed, parsed = page_feed(spark, data_dir)
    write_table(parsed.filter(F.col("reason").isNotNull())
                .select("service_date", "run_id", "reason"), f"{out}/rejected_pages")
    write_by_day(parsed.filter(F.col("reason").isNull())
                 .select(*pages_src.EXTRACTED_COLUMNS), f"{out}/page_stops")
    return run_build(feed, out)


def published_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and publish the tables once, then answer the opening views from them."""
    out = new_run_dir(spark, "published")
    run_build(Feed(spark, data_dir), out)
    return dashboard(Published(spark, out))


# ---------------------------------------------------------------- catalogues

def trains_of(legs: DataFrame) -> DataFrame:
    return legs.select("train_number", "train_label").distinct()


def classes_of(legs: DataFrame) -> DataFrame:
    return locale_rank(legs.filter(F.col("train_class").isNotNull()), "train_class")


def catalogues(legs: DataFrame) -> dict:
    """The four choice lists of a leg table.  Ranks are computed at once, each in a pass over the legs."""
    arriving = locale_rank(legs.select(F.col("to_station").alias("station")), "station")
    everywhere = locale_rank(an.all_stations(legs), "station")
    return {"train_catalogue": trains_of(legs), "class_catalogue": classes_of(legs),
            "arrival_station_catalogue": arriving, "station_catalogue": everywhere}


def train_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trains_of(Feed(spark, data_dir).legs)


def class_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes_of(Feed(spark, data_dir).legs)


def arrival_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return locale_rank(Feed(spark, data_dir).named_legs
                       .select(F.col("to_station").alias("station")), "station")


def station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return locale_rank(an.all_stations(Feed(spark, data_dir).named_legs), "station")


# ---------------------------------------------------------------- decomposition checks

def additive_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.additive_identity_check(Feed(spark, data_dir).named_legs)


def arrival_delay_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.arrival_delay_components(Feed(spark, data_dir).legs)


def component_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.component_shares(Feed(spark, data_dir).named_legs)


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.unfinished_runs(Feed(spark, data_dir).clean_stops)


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return an.weather_correlations(f.named_legs, f.weather)


def daily_collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered day: stop rows, pages, clean runs and published legs."""
    f = Feed(spark, data_dir)
    delivered = f.current.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("stop_rows"), F.countDistinct("source_pos").alias("pages"))
    runs = f.clean_stops.groupBy("service_date").agg(
        F.countDistinct(F.struct("run_id")).alias("clean_runs"))
    legs = f.named_legs.groupBy("service_date").agg(F.count(F.lit(1)).alias("legs"))
    out = delivered.join(runs, "service_date", "left").join(legs, "service_date", "left")
    return out.select("service_date", "stop_rows", "pages",
                      F.coalesce("clean_runs", F.lit(0)).cast("bigint").alias("clean_runs"),
                      F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"))


# ---------------------------------------------------------------- statistics

def delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.delay_stats(Feed(spark, data_dir).arrivals, "cum_delay", ["service_date", "train_class"])


def delay_stats_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay statistics per day and class, a value and a display column for each."""
    by = ["service_date", "train_class"]
    wide = stats.pivot_stats(delay_stats(spark, data_dir), by)
    names = dict(zip(BAND_NAMES, BAND_COLUMNS))
    columns = [c for stat in stats.STAT_ORDER for c in (
        F.col(f"`{stat}_value`").cast("double").alias(names.get(stat, stat)),
        F.col(f"`{stat}_cell`").alias(f"{names.get(stat, stat)}_display"))]
    return wide.select(*by, *columns)


def delay_stats_by_station_class(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stats.delay_stats(Feed(spark, data_dir).arrivals, "cum_delay", ["to_station", "train_class"])
    return out.withColumnRenamed("to_station", "station")


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = legs_ops.arrivals(Feed(spark, data_dir).named_legs)
    return dist.approx_percentiles(legs, "cum_delay", ["service_date"])


# ---------------------------------------------------------------- maps

def arrival_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir).during(*MONTH)
    return an.delay_map(f.named_legs, f.stations, "total", "mean", *MONTH)


def departure_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir).during(*MONTH)
    return an.delay_map(f.named_legs, f.stations, "departure", "gt5", *MONTH)


def dwell_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir).during(*MONTH)
    return an.delay_map(f.named_legs, f.stations, "dwell", "mean", *MONTH)


def running_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir).during(*MONTH)
    return an.delay_map(f.named_legs, f.stations, "running", "p90", *MONTH)


def map_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.map_value_range(arrival_delay_map(spark, data_dir))


def delay_map_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last week's delays of every kind as points and lines for a web map."""
    f = Feed(spark, data_dir)
    bounds = _latest(f, "week")
    return complete_delay_map(f.during(*bounds).named_legs, f.stations, *bounds)


def delay_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins, intermediate stops and sections by the minutes that trains lose there."""
    places = rank_delay_sources(Feed(spark, data_dir).named_legs)
    return places.select("kind", "from_station", "to_station", "n", "lost_minutes", "share", "rank")


def disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where trains lost time one after another on the same section."""
    f = Feed(spark, data_dir)
    found = incidents.disruptions(incidents.timed_legs(f.scheduled_legs))
    return found.select("service_date", "station_a", "station_b", "first_min", "last_min", "trains", "lost_minutes")


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many planned transfers broke at each station and day because the arriving train was late."""
    f = Feed(spark, data_dir)
    return incidents.missed_connections(incidents.timed_legs(f.scheduled_legs))


def timetable_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each train has had which timetable."""
    f = Feed(spark, data_dir)
    return timetables.timetable_versions(f.current, f.aliases)


def unlocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return an.unlocated_stations(f.named_legs, f.stations)


def traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir).during(*MONTH)
    return an.traffic_map(f.named_legs, f.stations, "departing", *MONTH)


# ---------------------------------------------------------------- distributions

def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.delay_histogram(Feed(spark, data_dir).during(*TWO_WEEKS).named_legs, *TWO_WEEKS)


def positive_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.delay_histogram(Feed(spark, data_dir).during(*TWO_WEEKS).named_legs, *TWO_WEEKS, positive_only=True)


def daily_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_density(Feed(spark, data_dir).during(*TWO_WEEKS).named_legs, *TWO_WEEKS)


def daily_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_boxplot(Feed(spark, data_dir).during(*TWO_WEEKS).named_legs, *TWO_WEEKS)


# ---------------------------------------------------------------- records

def delay_records_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.delay_records(Feed(spark, data_dir).during(*RECORDS_WEEK).legs, "total", *RECORDS_WEEK)


def delay_records_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.delay_records(Feed(spark, data_dir).during(*RECORDS_WEEK).legs, "departure", *RECORDS_WEEK)


def delay_records_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.delay_records(Feed(spark, data_dir).during(*RECORDS_WEEK).legs, "dwell", *RECORDS_WEEK,
                            classes=DWELL_RECORD_CLASSES)


def delay_records_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.delay_records(Feed(spark, data_dir).during(*RECORDS_WEEK).legs, "running", *RECORDS_WEEK,
                            stations=[HUB_STATION])


def delay_records_page(spark: SparkSession, data_dir: str) -> DataFrame:
    records = an.delay_records(Feed(spark, data_dir).during(*RECORDS_WEEK).legs, "total", *RECORDS_WEEK)
    return an.records_page(records, RECORD_SEARCH, REPORT_PAGE_SIZE, 2)


def record_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delay records, published as sorted pages and read back."""
    pages = RecordPages(spark, new_run_dir(spark, "record-pages"))
    pages.publish(Feed(spark, data_dir).legs)
    return pages.all


def export_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """A week of arrival records, which are also written as CSV with a header."""
    records = materialize(delay_records_total(spark, data_dir))
    export_csv(records, new_run_dir(spark, "records-csv"))
    return records


# ---------------------------------------------------------------- calendar and traffic

def weekly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.weekly_pattern(Feed(spark, data_dir).named_legs, "mean")


def weekly_pattern_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly pattern of the stopping trains' arrivals."""
    return an.weekly_pattern(Feed(spark, data_dir).legs, "mean", classes=["Személyvonat"])


def iso_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.iso_week_calendar(Feed(spark, data_dir).named_legs)


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.traffic_trend(Feed(spark, data_dir).named_legs, HUB_STATION,
                            TRAFFIC_EXCLUDED_DAYS)


def movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.movement_counts(Feed(spark, data_dir).named_legs)


def weather_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return an.weather_pairs(f.named_legs, f.weather, "mean", "prcp")


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How arrival delay depends on class, weekday, date and weather; stopping trains are the base."""
    f = Feed(spark, data_dir)
    return an.delay_regression(f.legs, f.weather, base_class="Személyvonat")


# ---------------------------------------------------------------- reports

def latest_arrival_date(feed: Feed) -> dt.date | None:
    """The latest service date with an arrival.

    The latest delivered day is probed first, then the last month, and all
    history only if both hold no arrival; on a long history the answer
    therefore costs a day's work, not a full pass.
    """
    top = feed.raw.agg(F.max("service_date")).first()[0]
    if top is None:
        return None
    for days in (0, 31):
        latest = latest_date(feed.during(top - dt.timedelta(days=days), top).named_legs)
        if latest is not None:
            return latest
    return latest_date(feed.named_legs)


def _latest(feed: Feed, period: str) -> tuple[dt.date, dt.date]:
    """Bounds of the latest day, week or month of arrivals."""
    return latest_period(latest_arrival_date(feed), period)


def latest_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges of the latest day, week and month, with their labels."""
    f = Feed(spark, data_dir)
    m = latest_arrival_date(f)
    schema = "period string, start_date date, end_date date, label string"
    if m is None:
        return spark.createDataFrame([], schema)
    rows, legs = [], f.during(*latest_period(m, "month")).named_legs
    for period in ("day", "week", "month"):
        start, end = latest_period(m, period)
        rows.append((period, start, end, an.period_text(legs, start, end)))
    return spark.createDataFrame(rows, schema)


def punctuality_report_default(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    bounds = _latest(f, "week")
    return an.punctuality_report(f.during(*bounds).named_legs, *bounds, by=["service_date"])


def punctuality_report_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    bounds = _latest(f, "month")
    metrics = ("n", "gt5", "gt20", "mean", "median", "p90")
    return an.punctuality_report(f.during(*bounds).legs, *bounds, by=["train_class"], metrics=metrics,
                                 with_period=True)


def punctuality_report_by_class_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's punctuality for each pair of train class and arrival station."""
    f = Feed(spark, data_dir)
    bounds = _latest(f, "month")
    report = an.punctuality_report(f.during(*bounds).legs, *bounds, by=["train_class", "to_station"],
                                   metrics=("n", "bands", "gt5", "gt20", "mean"), with_period=True)
    return report.withColumnRenamed("to_station", "station")


def punctuality_report_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    bounds = _latest(f, "month")
    metrics = ("n", "gt5", "gt20", "mean", "p90", "max")
    report = an.punctuality_report(f.during(*bounds).named_legs, *bounds, by=["to_station"], metrics=metrics)
    return report.select(F.col("to_station").alias("station"), "n", "gt5", "gt20", "mean",
                         "p90", "max")


def punctuality_report_by_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected trains (every InterCity number) in the last week, per label."""
    f = Feed(spark, data_dir)
    bounds = _latest(f, "week")
    # a number has one class, so the class picks whole numbers
    chosen = f.during(*bounds).legs.filter((F.col("train_class") == "InterCity") & F.col("train_number").isNotNull())
    metrics = ("n", "gt5", "gt20", "mean", "median", "max")
    report = an.punctuality_report(chosen, *bounds, by=["train_label"], metrics=metrics)
    return report.select("train_label", "n", "gt5", "gt20", "mean", "median", "max")


def punctuality_report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = Feed(spark, data_dir).during(*MONTH).named_legs
    return an.punctuality_report(legs, *MONTH, by=[], metrics=stats.METRICS,
                                 with_period=True)


def punctuality_report_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last week at the three busiest arrival stations, per day and station."""
    f = Feed(spark, data_dir)
    bounds = _latest(f, "week")
    busiest = (legs_ops.arrivals(f.named_legs).groupBy("to_station").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("to_station").asc()).limit(3))
    stations = [r["to_station"] for r in busiest.collect()]
    metrics = ("n", "gt5", "gt20", "mean")
    report = an.punctuality_report(f.during(*bounds).named_legs, *bounds, by=["service_date", "to_station"],
                                   metrics=metrics, stations=stations)
    return report.select("service_date", F.col("to_station").alias("station"), "n", "gt5",
                         "gt5_count", "gt20", "gt20_count", "mean")


def formatted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default report with display cells, e.g. ``12.5% (3)`` and ``4.25``."""
    report = punctuality_report_default(spark, data_dir)
    return stats.formatted_stats(report, ["service_date"])


# ---------------------------------------------------------------- trends

def share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.share_trend(Feed(spark, data_dir).named_legs)


def share_trend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    out = an.share_trend(Feed(spark, data_dir).arrivals, by=["service_date", "train_class"],
                         metrics=("gt5",))
    return out.select("service_date", "train_class", "value", "count")


def time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.time_trend(Feed(spark, data_dir).named_legs)


def time_trend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    out = an.time_trend(Feed(spark, data_dir).arrivals, by=["service_date", "train_class"],
                        metrics=("median",))
    return out.select("service_date", "train_class", "value")


def composition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.composition_trend(Feed(spark, data_dir).named_legs)


def daily_figures(legs: DataFrame) -> DataFrame:
    """Per day: n, gt5 and gt20 shares with counts, and the clamped mean."""
    return stats.wide_stats(legs_ops.arrivals(legs), "cum_delay", ["service_date"],
                            ("n", "gt5", "gt20", "mean"))
