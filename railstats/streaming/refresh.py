"""Keeping stored stops, legs and delay counts current as deliveries stream in.

A delivery is one day's stop rows written at one time (``service_date``,
``delivered_at``), arriving as one file in a folder.  The stream is read with
Structured Streaming's file source and each micro-batch is applied with
``foreachBatch``:

1. for every day in the batch only its latest delivery counts, and only if it
   is not older than the delivery already stored for that day;
2. the changed days, plus the days of the foreign-station rule if its station
   set changed, are derived into legs and per-day name counts;
3. the train labels, which depend on all history, are recomputed from the
   per-day name counts, a table of days times trains, never from the legs;
4. delays are counted for the changed days, and for earlier days of trains that
   changed their class;
5. all of it is published at once.

The tables lie in a ``DayStore``: a reader sees the state before or after a batch,
and the store does not grow with the number of batches.  A batch that stops halfway
is applied again when the stream restarts, and one that was already published
is skipped.  The result does not depend on how deliveries are split into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstats.operators import clean, enrich, legs as legs_ops
from railstats.operators.ordering import locale_rank
from railstats.plans.history import History, delay_counts
from railstats.rules import DEFAULT_RULES, FeedRules
from railstats.session import small_tasks
from railstats.sources.tables import RAW_STOP_COLUMNS, RAW_STOPS_SCHEMA, current_stops
from railstats.streaming.store import DayStore, State

FIGURE_METRICS = ("n", "gt5", "gt20", "mean")

# Columns of the maintained tables besides the day.
TABLES = {
    "stops": ("run_id bigint, title string, source_pos bigint, stop_seq int, km string, station string, "
              "sched_arr string, sched_dep string, act_arr string, act_dep string, exp_arr string, "
              "exp_dep string, delivered_at timestamp_ntz"),
    "foreign": "station string",
    "legs": ("run_id bigint, leg_seq int, leg_type string, title string, from_station string, to_station string, "
             "from_km double, to_km double, sched_min int, act_min int, cum_sched_min int, cum_act_min int, "
             "delay int, cum_delay int, train_number int, train_name string"),
    "name_counts": "train_number int, train_name string, n_legs bigint",
    "stations": "from_station string, to_station string",
    "delay_counts": "train_class string, station string, delay int, count bigint",
    "labels": "train_number int, train_label string, train_class string, n_legs bigint",
    "catalogues": "catalogue string, name string, train_number int, hu_rank int",
}


class DeliveryRefresher:
    """Applies micro-batches of deliveries to a store.

    ``maintain`` picks what is kept current besides the stops: ``"legs"``
    (legs, name counts and labels), ``"catalogues"`` (the choice lists of trains,
    classes and stations) and ``"counts"`` (delay counts, which answer all history
    views).  The last two need the legs.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: DataFrame | None = None,
                 aliases: DataFrame | None = None, rules: FeedRules = DEFAULT_RULES,
                 maintain=("legs", "counts")):
        self.spark = spark
        self.root = root
        self.store = DayStore(spark, root, TABLES)
        self.overrides = overrides
        self.aliases = aliases
        self.rules = rules
        self.maintain = set(maintain)
        if self.maintain:
            self.maintain.add("legs")

    def apply(self, batch: DataFrame, epoch_id: int = 0) -> None:
        """Apply one micro-batch of delivered stop rows.

        ``epoch_id`` is the batch's number, which keeps growing across restarts of the
        streaming query; a batch that is already part of the store changes nothing.
        """
        before = self.store.state()
        if epoch_id <= before.batch:
            return
        after = self.store.begin(before, epoch_id)
        days = self._store_stops(batch, before, after)
        if not days:
            return
        if "legs" in self.maintain:
            self._derive(days, before, after)
        self.store.publish(after)

    def _store_stops(self, batch: DataFrame, before: State, after: State) -> dict[dt.date, dt.datetime]:
        """Store the batch's newer deliveries; returns the changed days with their delivery time."""
        stored = {day: place.delivered_at for day, place in before.days("stops").items()}
        # one row for each day of this batch
        latest = batch.groupBy("service_date").agg(F.max("delivered_at").alias("at")).collect()
        days = {r["service_date"]: r["at"] for r in latest
                if r["service_date"] not in stored or r["at"] >= stored[r["service_date"]]}
        if days:
            keys = self.spark.createDataFrame(list(days.items()), "service_date date, delivered_at timestamp_ntz")
            rows = batch.join(F.broadcast(keys), ["service_date", "delivered_at"], "left_semi").select(*RAW_STOP_COLUMNS)
            # a delivery can arrive in several batches
            if begun := [day for day, at in days.items() if stored.get(day) == at]:
                rows = rows.union(self.store.read(before, "stops", begun).select(*RAW_STOP_COLUMNS))
            self.store.write(after, "stops", rows, days, gather=False)
        return days

    def _derive(self, changed: dict[dt.date, dt.datetime], before: State, after: State) -> None:
        read, write = self.store.read, self.store.write
        foreign = (clean.blanks_to_null(read(after, "stops", changed)).where("km is null")
                   .select("service_date", "station").distinct())
        write(after, "foreign", foreign, changed)
        if self._foreign_stations(before) != self._foreign_stations(after):
            at = after.days("stops")
            changed = changed | {day: at[day].delivered_at for day in self.rules.foreign_rule_dates if day in at}
        usable = clean.usable_stops(clean.gather_runs(clean.numbered_stops(self._prepare(after, changed))))
        legs = legs_ops.decompose_legs(usable, self.overrides, self.rules)
        write(after, "legs", enrich.alias_stations(enrich.with_train_names(legs, self.rules), self.aliases), changed,
              gather=False)
        named = read(after, "legs", changed)
        names = named.groupBy("service_date", "train_number", "train_name").agg(F.count("*").alias("n_legs"))
        write(after, "name_counts", names, changed)
        history = read(after, "name_counts").groupBy("train_number", "train_name").agg(F.sum("n_legs").alias("n_legs"))
        write(after, "labels", enrich.labels_from_counts(history, self.rules), {None: None})
        if "counts" in self.maintain:
            days = changed | {day: None for day in self._reclassified(before, after)}
            counts = delay_counts(enrich.attach_labels(read(after, "legs", days), read(after, "labels")))
            write(after, "delay_counts", counts, days)
        if "catalogues" in self.maintain:
            write(after, "stations", named.select("service_date", "from_station", "to_station").distinct(), changed)
            write(after, "catalogues", self._choice_lists(after), {None: None})

    def _foreign_stations(self, state: State):
        """``(count, hash)`` of the set of stations without a distance on some stored day."""
        stations = self.store.read(state, "foreign").select("station").distinct()
        return tuple(stations.agg(F.count("*"), F.sum(F.xxhash64("station").cast("decimal(38,0)"))).first())

    def _reclassified(self, before: State, after: State) -> list[dt.date]:
        """Days with trains whose class differs between two states."""
        old = self.store.read(before, "labels").select("train_number", F.col("train_class").alias("old_class"))
        new = self.store.read(after, "labels")
        same = new["train_number"].eqNullSafe(old["train_number"])
        moved = new.join(old, same).where(~F.col("train_class").eqNullSafe(F.col("old_class"))).select(new["train_number"])
        names = self.store.read(after, "name_counts")
        days = names.join(moved, names["train_number"].eqNullSafe(moved["train_number"]), "left_semi")
        return [r["service_date"] for r in days.select("service_date").distinct().collect()]

    def _choice_lists(self, state: State) -> DataFrame:
        trains = self.store.read(state, "labels")
        pairs = self.store.read(state, "stations")
        arriving = pairs.select(F.col("to_station").alias("name"))
        ranked = {"class": trains.filter(F.col("train_class").isNotNull()).select(F.col("train_class").alias("name")),
                  "arrival_station": arriving,
                  "station": arriving.union(pairs.select("from_station"))}
        lists = trains.select(F.lit("train").alias("catalogue"), F.col("train_label").alias("name"),
                              "train_number", F.lit(None).cast("int").alias("hu_rank"))
        for catalogue, names in ranked.items():
            lists = lists.union(locale_rank(names, "name").select(
                F.lit(catalogue), "name", F.lit(None).cast("int"), "hu_rank"))
        return lists

    def _prepare(self, state: State, days) -> DataFrame:
        """Steps 1 to 5 of cleaning, with the foreign set taken from all stored days."""
        s = clean.blanks_to_null(self.store.read(state, "stops", days))
        if rule_days := [F.lit(d) for d in self.rules.foreign_rule_dates if d in days]:
            foreign = self.store.read(state, "foreign").select("station").distinct()
            on_rule_days = F.col("service_date").isin(*rule_days)
            kept = s.filter(on_rule_days).join(foreign, "station", "left_anti")
            s = s.filter(~on_rule_days).unionByName(kept.select(*s.columns))
        s = clean.keep_measured_stops(s)
        s = clean.add_clock_minutes(s)
        return clean.mask_impossible_dwell(s, self.rules)

    # -- published views
    def _published(self, name: str) -> DataFrame:
        return self.store.read(self.store.state(), name)

    def current(self) -> DataFrame:
        """Stored stops of the deliveries in force."""
        return self._published("stops")

    def legs(self) -> DataFrame:
        """The maintained leg table with labels and classes joined at read time."""
        state = self.store.state()
        return enrich.attach_labels(self.store.read(state, "legs"), self.store.read(state, "labels"))

    def catalogues(self) -> DataFrame:
        """``(catalogue, name, train_number, hu_rank)`` of the maintained choice lists."""
        return self._published("catalogues")

    def history(self) -> History:
        """Trends and statistics of all days, answered from the maintained delay counts."""
        return History(self._published("delay_counts"))

    def figures(self) -> DataFrame:
        """Daily punctuality figures."""
        return self.history().report(["service_date"], FIGURE_METRICS)

    # -- the stream
    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Process every delivery file now in ``source_dir``, then stop.

        Uses ``trigger(availableNow=True)`` with a checkpoint under the store, so
        calling it again later picks up only files added since.
        """
        reader = self.spark.readStream.schema(RAW_STOPS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_dir)
        with small_tasks(self.spark):
            query = (stream.writeStream
                     .foreachBatch(self.apply)
                     .option("checkpointLocation", f"{self.root}/_stream_checkpoint")
                     .trigger(availableNow=True)
                     .start())
            query.awaitTermination()


def stored_current_stops(refresher: DeliveryRefresher) -> DataFrame:
    """The stop store as the table of stops in force, one delivery per day."""
    return current_stops(refresher.current()).select(*RAW_STOP_COLUMNS)
