"""Stored tables: layout of day files and CSV exports that are read back."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import DAY
from railstats.session import new_run_dir
from railstats.sources.tables import export_csv, read_csv_export, write_by_day


def test_csv_export_reads_back_unchanged(spark):
    schema = "service_date date, station string, delay int"
    texts = ["plain", "", None, "a, b", 'say "hi"', '"', '""', "  outer spaces  ", "two\nlines", "#1", "\\", "\\\"", "ő", "null"]
    rows = [(dt.date(2025, 7, 1 + i), text, i) for i, text in enumerate(texts)] + [(None, None, None), (None, "", None)]
    out = new_run_dir(spark, "test-csv")
    export_csv(spark.createDataFrame(rows, schema), out)
    assert sorted(map(tuple, read_csv_export(spark, out, schema).collect()), key=str) == sorted(rows, key=str)


def _rows_read(df):
    """Rows that the scan of ``df`` gives to its filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_station_filter_skips_pages_of_a_day(spark):
    n = 200_000
    stops = spark.range(n).select(
        F.lit(DAY).alias("service_date"), F.format_string("station %03d", F.col("id") * 7919 % 500).alias("to_station"), "id")
    plain, ordered = new_run_dir(spark, "test-layout"), new_run_dir(spark, "test-layout")
    write_by_day(stops.coalesce(1), plain)
    write_by_day(stops.coalesce(1), ordered, "to_station")
    one = lambda path: spark.read.parquet(path).filter("to_station = 'station 123'")
    assert one(ordered).count() == one(plain).count() == n // 500
    assert _rows_read(one(plain)) == n
    assert _rows_read(one(ordered)) <= n // 4
