"""Cleaning stop rows into usable runs.

The steps, in the order that defines their meaning:

1. blanks become null in the distance and time columns (no trimming);
2. on the listed days, stations that lack a distance on any day are dropped;
3. stops without a distance are dropped and the distance becomes a number;
4. clock texts become minutes since midnight;
5. an actual departure up to twelve hours before the actual arrival is
   impossible, and both actual times of that stop are discarded;
6. exact repeated rows count once;
7. days delivered without run ids get them by title;
8. runs with fewer than two stops, or without any actual time, are dropped.

Everything is row-local except step 2 (a per-station aggregate over all days),
step 7 (a per-title aggregate over the days without ids) and steps 6 and 8,
which share one exchange on ``(service_date, run_id)``.  A run is a single
train on a single day, so that partitioning has no hot key.  The two small
aggregates are computed once and checkpointed before the stop rows meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.functions.columns import blank_to_null, clock_minutes, parse_decimal
from railstats.rules import DEFAULT_RULES, FeedRules
from railstats.session import BROADCAST_ROW_LIMIT, materialize, row_count_at_most

TIME_COLUMNS = ("sched_arr", "sched_dep", "act_arr", "act_dep")
BLANKABLE = ("km", "sched_arr", "sched_dep", "act_arr", "act_dep", "exp_arr", "exp_dep")
MINUTE_COLUMNS = tuple(f"{c}_min" for c in TIME_COLUMNS)

RUN_KEYS = ("service_date", "run_id")

# Stops that one task sorts in memory, with the legs that come from them.
ROWS_PER_TASK = 500_000


def run_window():
    """All stops of a run: one train on one day."""
    return Window.partitionBy(*RUN_KEYS)


def stop_order():
    """A run's stops in page order: page position, then row on the page."""
    return run_window().orderBy("source_pos", "stop_seq")


CLEAN_COLUMNS = ("service_date", "run_id", "stop_no", "title", "source_pos", "stop_seq",
                 "station", "km", "sched_arr_min", "sched_dep_min", "act_arr_min",
                 "act_dep_min")

def blanks_to_null(stops: DataFrame, cols=BLANKABLE) -> DataFrame:
    """Step 1: the empty string becomes null in ``cols``; nothing is trimmed."""
    return stops.withColumns({c: blank_to_null(c) for c in cols if c in stops.columns})


def foreign_stations(stops: DataFrame) -> DataFrame:
    """Stations without a distance marker on some day, taken to be abroad.

    ``stops`` must have had blanks turned to null.  One row per station with
    the number of days and rows lacking the marker; a partial aggregate.
    """
    return (stops.filter(F.col("km").isNull())
            .groupBy("station")
            .agg(F.countDistinct("service_date").alias("n_days"),
                 F.count(F.lit(1)).alias("n_rows")))


def drop_foreign_stations(stops: DataFrame, rules: FeedRules = DEFAULT_RULES,
                          history: DataFrame | None = None) -> DataFrame:
    """Step 2: on the rule days, drop rows of stations that lack ``km`` on any day.

    The station set comes from all days: those of ``history``, where ``stops``
    are only a part of them.  It is computed once and
    checkpointed; when a bounded count proves it small it is broadcast into a
    single anti join whose condition also tests the day, so the stop rows are
    read once and never shuffled.  A large set is instead joined with the
    rule days' rows only.
    """
    if not rules.foreign_rule_dates:
        return stops
    dates = [F.lit(d) for d in rules.foreign_rule_dates]
    everything = stops if history is None else history
    foreign = materialize(everything.filter(F.col("km").isNull()).select("station").distinct())
    on_rule_days = F.col("service_date").isin(*dates)
    if row_count_at_most(foreign, BROADCAST_ROW_LIMIT):
        f = F.broadcast(foreign.select(F.col("station").alias("_foreign")))
        cond = (F.col("station") == F.col("_foreign")) & on_rule_days
        return stops.join(f, cond, "left_anti")
    kept = stops.filter(on_rule_days).join(foreign, "station", "left_anti")
    return stops.filter(~on_rule_days).unionByName(kept.select(*stops.columns))


def keep_measured_stops(stops: DataFrame) -> DataFrame:
    """Step 3: drop stops without a distance; the distance becomes a double.

    A distance that is present but not a number becomes null and its row stays.
    """
    return (stops.filter(F.col("km").isNotNull())
            .withColumn("km_text", F.col("km"))
            .withColumn("km", parse_decimal("km")))


def add_clock_minutes(stops: DataFrame) -> DataFrame:
    """Step 4: the four clock texts as minutes since midnight."""
    return stops.withColumns({f"{c}_min": clock_minutes(c) for c in TIME_COLUMNS})


def mask_impossible_dwell(stops: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Step 5: where ``-floor <= act_dep - act_arr < 0`` both actual minutes become null.

    Both columns are rewritten in one projection so that each sees the other's
    original value.  Differences below the floor are midnight crossings.
    """
    diff = F.col("act_dep_min") - F.col("act_arr_min")
    bad = (diff >= -rules.dwell_mask_floor) & (diff < 0)
    return stops.withColumns({
        "act_arr_min": F.when(bad, F.lit(None).cast("int")).otherwise(F.col("act_arr_min")),
        "act_dep_min": F.when(bad, F.lit(None).cast("int")).otherwise(F.col("act_dep_min")),
    })


def prepared_stops(current: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Current stops after steps 1 to 5, raw texts kept beside the minutes."""
    return timed_stops(drop_foreign_stations(blanks_to_null(current), rules), rules)


def timed_stops(domestic: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Steps 3 to 5, for stops that have been through steps 1 and 2."""
    return mask_impossible_dwell(add_clock_minutes(keep_measured_stops(domestic)), rules)


def masked_dwell_stops(current: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Stops whose actual departure precedes the actual arrival by up to twelve hours."""
    s = add_clock_minutes(keep_measured_stops(drop_foreign_stations(blanks_to_null(current), rules)))
    diff = (F.col("act_dep_min") - F.col("act_arr_min")).alias("diff_min")
    return (s.select("service_date", "source_pos", "stop_seq", "station", "act_arr",
                     "act_dep", diff)
            .filter((F.col("diff_min") >= -rules.dwell_mask_floor) & (F.col("diff_min") < 0)))


def days_without_ids(stops: DataFrame) -> DataFrame:
    """Service days on which no row carries a run id; one row per day."""
    return (stops.groupBy("service_date")
            .agg(F.count("run_id").alias("n_with_id"))
            .filter(F.col("n_with_id") == 0)
            .select("service_date"))


def number_runs(stops: DataFrame) -> DataFrame:
    """Run ids for days delivered without them.

    Each such day's distinct titles are numbered 1..k by their first
    ``source_pos``.  The title table is a partial aggregate; the numbering is a
    window per day over distinct titles only, never over stop rows.  The days are
    found first, so that stored stops of other days need not be read again.
    """
    # one row for each such day
    days = [F.lit(r["service_date"]) for r in days_without_ids(stops).collect()]
    titles = (stops.filter(F.col("service_date").isin(*days) if days else F.lit(False))
              .groupBy("service_date", "title")
              .agg(F.min("source_pos").alias("first_source_pos")))
    order = Window.partitionBy("service_date").orderBy("first_source_pos", "title")
    return titles.withColumn("run_id", F.rank().over(order).cast("bigint"))


def backfill_run_ids(stops: DataFrame, numbered: DataFrame) -> DataFrame:
    """Fill missing run ids from ``number_runs`` by ``(service_date, title)``.

    An existing id wins.  The title table is checkpointed; when a bounded
    count proves it small it is broadcast into one left join over all rows.
    Otherwise only the rows without an id meet it, so the join moves the rows
    of the days without ids and nothing else.
    """
    ids = materialize(numbered.select("service_date", "title", F.col("run_id").alias("_new_id")))
    if row_count_at_most(ids, BROADCAST_ROW_LIMIT):
        return (stops.join(F.broadcast(ids), ["service_date", "title"], "left")
                .withColumn("run_id", F.coalesce(F.col("run_id"), F.col("_new_id")))
                .select(*stops.columns))
    missing = stops.filter(F.col("run_id").isNull())
    filled = (missing.join(ids, ["service_date", "title"], "left")
              .withColumn("run_id", F.col("_new_id"))
              .select(*stops.columns))
    return stops.filter(F.col("run_id").isNotNull()).unionByName(filled)


def numbered_stops(prepared: DataFrame) -> DataFrame:
    """Prepared stops with run ids filled in (step 7); repeats not yet removed."""
    return backfill_run_ids(prepared, number_runs(prepared))


def _with_run_facts(numbered: DataFrame) -> DataFrame:
    """Step 6 and the per-run counts that step 8 tests.

    A row equal to its predecessor in run order is a repeat; all windows share
    one exchange on the run key and one sort.
    """
    prev_pos = F.lag("source_pos").over(stop_order())
    prev_seq = F.lag("stop_seq").over(stop_order())
    dedup = (numbered.withColumn("_repeat", (prev_pos == F.col("source_pos"))
                                 & (prev_seq == F.col("stop_seq")))
             .filter(~F.coalesce(F.col("_repeat"), F.lit(False))).drop("_repeat"))
    observed = F.col("act_arr_min").isNotNull() | F.col("act_dep_min").isNotNull()
    return dedup.withColumns({
        "n_stops": F.count(F.lit(1)).over(run_window()),
        "tracked": F.max(observed).over(run_window()),
        "run_title": F.min("title").over(run_window()),
    })


def dropped_runs(numbered: DataFrame) -> DataFrame:
    """Runs removed by step 8, with the reason: ``short`` or ``untracked``."""
    runs = (_with_run_facts(numbered)
            .filter((F.col("n_stops") < 2) | ~F.col("tracked"))
            .groupBy(*RUN_KEYS)
            .agg(F.min("run_title").alias("title"), F.max("n_stops").alias("n_stops"),
                 F.max("tracked").alias("tracked")))
    reason = F.when(F.col("n_stops") < 2, "short").otherwise("untracked")
    return runs.select(*RUN_KEYS, "title", reason.alias("reason"),
                       F.col("n_stops").cast("bigint").alias("n_stops"))


def gather_runs(numbered: DataFrame) -> DataFrame:
    """Stops dealt out by day and run, so that a task holds whole runs of one day or of a few.

    What is derived from each run can then be written by day without moving it again.
    """
    spark = numbered.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, numbered.count() // ROWS_PER_TASK + 1)
    return numbered.repartitionByRange(tasks, *RUN_KEYS)


def usable_stops(numbered: DataFrame) -> DataFrame:
    """Steps 6 and 8: stops of runs with two or more stops and an actual time.

    Keeps the run facts (``n_stops``) for the leg builder that follows on
    the same partitioning.
    """
    return (_with_run_facts(numbered)
            .filter((F.col("n_stops") >= 2) & F.col("tracked"))
            .withColumn("stop_no", F.row_number().over(stop_order())))


def clean_stops(current: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Current stops cleaned into usable runs, one row per stop."""
    stops = usable_stops(numbered_stops(prepared_stops(current, rules)))
    return stops.select(*CLEAN_COLUMNS)
