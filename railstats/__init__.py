"""railstats: punctuality analytics for timetabled rail services on Apache Spark.

The library turns stored timetable pages and stop records into validated runs,
splits every arrival delay into departure, dwell and running-time parts, and
answers punctuality questions over the resulting leg table.  Every operator is
a plain function from DataFrame to DataFrame, so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.

Layout:

* ``railstats.functions``  column expressions (clock parsing, name cleaning, bands)
* ``railstats.sources``    readers and writers: raw stops, pages, stations, weather
* ``railstats.operators``  cleaning, checks, legs, labels, statistics, distributions
* ``railstats.plans``      the preprocessing job and the analyses over named tables
* ``railstats.streaming``  incremental refresh of stored stops, legs and figures
"""

from railstats.rules import FeedRules, DEFAULT_RULES

__all__ = ["FeedRules", "DEFAULT_RULES"]
