"""Arrivals, and the leg counts that choose the train labels, come from one pass over the stops."""

from fixtures import empty_rules, stops

from railstats.operators import clean, enrich, legs
from railstats.plans.feed import Feed

RUNS = {1: [("A", "", "08:00", "", "08:02"), ("B", "08:20", "08:21", "08:25", "08:27"), ("C", "08:40", "", "08:41", "")],
        2: [("C", "", "09:00", "", "09:00"), ("A", "09:30", "", "09:42", "")]}


def _mixed(spark):
    """Runs whose first stop has another title than the rest."""
    rows = stops(spark, RUNS)
    return rows.selectExpr(*[c if c != "title" else "if(stop_seq = 1, '7 Első', title) title" for c in rows.columns])


def test_each_stop_knows_its_number_of_legs(spark):
    usable, (overrides, _) = clean.usable_stops(clean.numbered_stops(clean.prepared_stops(_mixed(spark)))), empty_rules(spark)
    counted = enrich.name_counts_of_titles(legs.arrivals_by_stop(usable, overrides))
    among = enrich.name_counts(enrich.with_train_names(legs.decompose_legs(usable, overrides)))
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, among.collect()))


def test_arrivals_are_made_once(spark, tmp_path):
    for name, table in zip(("wrap_overrides", "station_aliases"), empty_rules(spark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    feed = Feed(spark, str(tmp_path), raw=_mixed(spark))
    found, expected = feed.arrivals, legs.arrivals(Feed(spark, str(tmp_path), raw=_mixed(spark)).legs)
    columns = ["service_date", "to_station", "cum_delay", "train_number", "train_label", "train_class"]
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))
    # the stops are sorted for the stored arrivals, not again for their readers
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
