"""The chain from stored inputs to the published leg table, for one input folder.

``Feed`` names each intermediate of the preprocessing once, so that a job or
an analysis built on several of them shares one plan.  The stop and leg tables
are lazy.  Three small side tables are computed as soon as a plan needs them:
the foreign stations, the run ids of days delivered without them, and the train
labels, which are counted over all history.

``Feed.during`` gives the feed of a period.  It reads only the period's stops,
but for the labels and, on a rule day, the foreign stations.
"""

from __future__ import annotations

import datetime as dt
from copy import copy
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstats.operators import clean, enrich, legs as legs_ops, quality
from railstats.operators.selection import in_period
from railstats.rules import DEFAULT_RULES, FeedRules
from railstats.session import broadcast_if_small, materialize, new_run_dir
from railstats.sources import dimensions, pages as pages_src
from railstats.sources.tables import current_stops, read_table, write_table

BUILD_COLUMNS = (*legs_ops.LEG_COLUMNS, "train_number", "train_name", "train_label",
                 "train_class")


class Feed:
    """Named intermediates over the tables of one input folder.

    ``raw`` may be given instead of being read from the folder, for example
    when newly extracted pages are added to the stored history.
    """

    def __init__(self, spark: SparkSession, data_dir: str, rules: FeedRules = DEFAULT_RULES,
                 raw: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules
        self._raw = raw
        self._history: Feed | None = None

    def during(self, start: dt.date, end: dt.date) -> Feed:
        """The feed of the days from ``start`` to ``end``, both included."""
        days = tuple(d for d in self.rules.foreign_rule_dates if start <= d <= end)
        part = Feed(self.spark, self.data_dir, replace(self.rules, foreign_rule_dates=days),
                    raw=in_period(self.raw, start, end))
        part._history = self._history or self
        return part

    def stored(self, path: str) -> Feed:
        """The same feed with its legs computed once and kept at ``path``, those of a day side by side.

        For jobs that need them several times, as for labels and the published table.
        """
        usable = clean.usable_stops(clean.gather_runs(self.numbered))
        write_table(legs_ops.decompose_legs(usable, self.overrides, self.rules), path)
        kept = self._of_legs(self.spark.read.parquet(path))
        if self._history is None:
            counts = enrich.name_counts_of_titles(kept.decomposed.withColumn("n_legs", F.lit(1)), self.rules)
            kept.labels = materialize(enrich.labels_from_counts(counts, self.rules))
        return kept

    def _of_legs(self, decomposed: DataFrame) -> Feed:
        """The same feed with other legs to name and label."""
        other = copy(self)
        for derived in ("named_legs", "legs"):
            other.__dict__.pop(derived, None)
        other.decomposed = decomposed
        return other

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.table("raw_stops")

    @cached_property
    def current(self) -> DataFrame:
        return current_stops(self.raw)

    @cached_property
    def blanked(self) -> DataFrame:
        """Current stops with blanks as null (step 1)."""
        return clean.blanks_to_null(self.current)

    @cached_property
    def domestic(self) -> DataFrame:
        """After the foreign-station rule (step 2): the input of the checks."""
        history = None if self._history is None else self._history.blanked
        return clean.drop_foreign_stations(self.blanked, self.rules, history)

    @cached_property
    def prepared(self) -> DataFrame:
        return clean.timed_stops(self.domestic, self.rules)

    @cached_property
    def numbered(self) -> DataFrame:
        return clean.numbered_stops(self.prepared)

    @cached_property
    def usable(self) -> DataFrame:
        return clean.usable_stops(self.numbered)

    @cached_property
    def clean_stops(self) -> DataFrame:
        return self.usable.select(*clean.CLEAN_COLUMNS)

    @cached_property
    def overrides(self) -> DataFrame:
        return self.table("wrap_overrides")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("station_aliases")

    @cached_property
    def flagged_legs(self) -> DataFrame:
        return legs_ops.decompose_with_flags(self.usable, self.overrides, self.rules)

    @cached_property
    def decomposed(self) -> DataFrame:
        return self.flagged_legs.select(*legs_ops.LEG_COLUMNS)

    @cached_property
    def named_legs(self) -> DataFrame:
        """Legs with station spelling repaired and train number and name added.

        Lazy: a date filter on it reaches the stop scan, because every step
        up to here works within a day.
        """
        named = enrich.with_train_names(self.decomposed, self.rules)
        return enrich.alias_stations(named, self.aliases)

    @cached_property
    def scheduled_legs(self) -> DataFrame:
        """Legs with station spelling repaired and ``start_min``, when their run was to start."""
        return enrich.alias_stations(self.flagged_legs, self.aliases)

    @cached_property
    def labels(self) -> DataFrame:
        """Label, class and leg count per train number over all history."""
        if self._history is not None:
            return self._history.labels
        counts = enrich.name_counts_of_stops(self.usable, self.rules)
        return materialize(enrich.labels_from_counts(counts, self.rules))

    @cached_property
    def legs(self) -> DataFrame:
        """The published leg table, with labels and classes."""
        return enrich.attach_labels(self.named_legs, self.labels).select(*BUILD_COLUMNS)

    @cached_property
    def arrivals(self) -> DataFrame:
        """Day, type, station, delay and train of the published legs that end in an arrival.

        One pass over the stops stores these columns and the leg counts that the labels need.
        """
        path = new_run_dir(self.spark, "arrivals")
        by_stop = legs_ops.arrivals_by_stop(self.usable, self.overrides, self.rules)
        write_table(by_stop.select("service_date", "title", "leg_type", "to_station", "cum_delay", "n_legs"), path)
        stops = self.spark.read.parquet(path)
        if self._history is None:
            self.labels = materialize(enrich.labels_from_counts(enrich.name_counts_of_titles(stops, self.rules), self.rules))
        named = enrich.with_train_names(legs_ops.arrivals(stops).drop("n_legs"), self.rules)
        return enrich.attach_labels(enrich.alias_stations(named, self.aliases, ["to_station"]), self.labels)

    @cached_property
    def stations(self) -> DataFrame:
        return dimensions.load_stations(self.table("railway_nodes"))

    @cached_property
    def weather(self) -> DataFrame:
        return dimensions.load_weather(self.table("weather_daily"), self.raw)

    # Checks, each over the input its definition names.
    def checks(self) -> dict:
        return {
            "km_numeric": quality.check_km_numeric(self.domestic),
            "clock_format": quality.check_clock_format(self.domestic),
            "run_ids_all_or_none": quality.check_run_ids_all_or_none(self.domestic),
            "station_once_per_run": quality.check_station_once_per_run(self.numbered),
        }

    @property
    def quality(self) -> DataFrame:
        """Violations per check and day."""
        return quality.quality_summary(self.domestic, self.numbered)


def page_feed(spark: SparkSession, data_dir: str, rules: FeedRules = DEFAULT_RULES):
    """A ``Feed`` whose stop history also holds the stops of the stored pages.

    Each extracted stop is delivered at the last fetch time of its day, so a
    page day that is also in the stored history replaces it only if later.
    Returns the feed and the parse result (rows and rejects in one table).
    """
    pages = read_table(spark, data_dir, "timetable_pages")
    parsed = materialize(pages_src.parse_pages(pages))
    stops = parsed.filter(F.col("reason").isNull()).select(*pages_src.EXTRACTED_COLUMNS)
    delivered = broadcast_if_small(pages_src.page_deliveries(pages))
    new_rows = stops.join(delivered, "service_date").withColumns({
        "exp_arr": F.col("exp_arr"), "exp_dep": F.col("exp_dep")})
    raw = read_table(spark, data_dir, "raw_stops")
    combined = raw.unionByName(new_rows.select(*raw.columns))
    return Feed(spark, data_dir, rules, raw=combined), parsed
