"""Names, labels and classes of trains, and the spelling repair of stations.

A leg's train number and cleaned name are pure functions of its page title
and day, so they are computed as column expressions on each leg rather than
looked up.  The display label of a train number depends on all history: it
is the cleaned name carried by most legs.  It is found with two partial
aggregates (legs per number and name, then the best name per number), so a
train that runs every day never gathers its legs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.functions.columns import classify, train_name, train_number
from railstats.rules import DEFAULT_RULES, FeedRules
from railstats.session import broadcast_if_small

LABEL_COLUMNS = ("train_number", "train_label", "train_class")


def with_train_names(df: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Add ``train_number`` and ``train_name`` from ``title`` and ``service_date``."""
    return df.withColumns({
        "train_number": train_number("title"),
        "train_name": train_name(F.col("title"), F.col("service_date"), rules),
    })


def clean_train_names(stops: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct ``(service_date, title)`` with number and cleaned name."""
    return with_train_names(stops.select("service_date", "title").distinct(), rules)


def alias_stations(legs: DataFrame, aliases: DataFrame | None,
                   cols=("from_station", "to_station")) -> DataFrame:
    """Exact-match spelling repair of station names from a ``bad_name -> good_name`` table."""
    if aliases is None:
        return legs
    table = broadcast_if_small(aliases.select("bad_name", "good_name").distinct())
    out = legs
    for c in cols:
        t = table.select(F.col("bad_name").alias(f"_bad_{c}"), F.col("good_name").alias(f"_good_{c}"))
        out = (out.join(t, out[c] == t[f"_bad_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"_good_{c}"), F.col(c)))
               .drop(f"_bad_{c}", f"_good_{c}"))
    return out


def name_counts(named_legs: DataFrame) -> DataFrame:
    """Legs per ``(train_number, train_name)``; null numbers form one group."""
    return (named_legs.groupBy("train_number", "train_name")
            .agg(F.count(F.lit(1)).alias("n_legs")))


def name_counts_of_stops(usable: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """``name_counts`` of the legs that usable stops give, without building the legs.

    The first and the last stop of a run give one leg each, every other stop two.
    """
    inner = (F.col("stop_no") > 1) & (F.col("stop_no") < F.col("n_stops"))
    return name_counts_of_titles(usable.withColumn("n_legs", F.when(inner, 2).otherwise(1)), rules)


def name_counts_of_titles(counted: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """``name_counts`` from any rows with ``service_date``, ``title`` and ``n_legs``.

    Titles are counted per day first, so names are cleaned once per title.
    """
    titles = counted.groupBy("service_date", "title").agg(F.sum("n_legs").alias("n_legs"))
    return (with_train_names(titles, rules).groupBy("train_number", "train_name")
            .agg(F.sum("n_legs").alias("n_legs")))


def labels_from_counts(counts: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Label and class per train number from name counts.

    The label is the name with most legs, ties going to the smallest name in
    code-point order; the class comes from the label's text, then the listed
    numbers are overridden.
    """
    best = F.min(F.struct((-F.col("n_legs")).alias("neg"), F.col("train_name").alias("name")))
    labels = (counts.groupBy("train_number")
              .agg(F.sum("n_legs").alias("n_legs"), best.alias("b"))
              .select("train_number", F.col("b.name").alias("train_label"),
                      F.col("n_legs").cast("bigint").alias("n_legs")))
    cls = classify(F.col("train_label"), rules.class_rules, rules.default_class)
    by_class = {}
    for number, klass in rules.class_overrides:
        by_class.setdefault(klass, []).append(number)
    forced = None
    for klass, numbers in by_class.items():
        cond = F.col("train_number").isin(*numbers)
        forced = F.when(cond, F.lit(klass)) if forced is None else forced.when(cond, F.lit(klass))
    if forced is not None:
        cls = F.coalesce(forced, cls)
    return labels.withColumn("train_class", cls).select(
        "train_number", "train_label", "train_class", "n_legs")


def train_labels(named_legs: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """One label and class per train number, over all legs given."""
    return labels_from_counts(name_counts(named_legs), rules)


def attach_labels(legs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``train_label`` and ``train_class`` by train number; null matches null.

    The label table has one row per train number and is broadcast when a
    bounded count proves it small; otherwise both sides shuffle on the number.
    """
    lab = broadcast_if_small(labels.select(
        F.col("train_number").alias("_tn"), "train_label", "train_class"))
    return (legs.join(lab, legs["train_number"].eqNullSafe(lab["_tn"]), "left")
            .drop("_tn"))
