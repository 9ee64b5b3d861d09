"""Reading and writing the stored tables.

Inputs are Parquet tables in one folder, one per name.  Stop rows are stored
partitioned by ``service_date`` so that a date filter prunes whole folders and
a re-delivered day can replace exactly its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstats.session import shuffles_freed, small_tasks

RAW_STOP_COLUMNS = (
    "service_date", "run_id", "title", "source_pos", "stop_seq", "km", "station",
    "sched_arr", "sched_dep", "act_arr", "act_dep", "exp_arr", "exp_dep", "delivered_at",
)

RAW_STOPS_SCHEMA = T.StructType([
    T.StructField("service_date", T.DateType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("source_pos", T.LongType()),
    T.StructField("stop_seq", T.IntegerType()),
    T.StructField("km", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("sched_arr", T.StringType()),
    T.StructField("sched_dep", T.StringType()),
    T.StructField("act_arr", T.StringType()),
    T.StructField("act_dep", T.StringType()),
    T.StructField("exp_arr", T.StringType()),
    T.StructField("exp_dep", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of the input folder."""
    return spark.read.parquet(table_path(data_dir, name))


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """``(service_date, delivered_at)`` of the latest delivery of each day."""
    return raw.groupBy("service_date").agg(F.max("delivered_at").alias("delivered_at"))


def current_stops(raw: DataFrame) -> DataFrame:
    """The stop rows in force: each day's latest delivery only.

    The per-day maxima form a table with one row per service day (a history
    of a century is under 40,000 rows), which is broadcast into a semi join,
    so the stop rows themselves are never shuffled.
    """
    latest = F.broadcast(latest_deliveries(raw))
    return raw.join(latest, ["service_date", "delivered_at"], "left_semi").select(*raw.columns)


def write_by_day(df: DataFrame, path: str, *order: str, gather: bool = True) -> None:
    """Write rows partitioned by ``service_date``, replacing only the days present.

    With dynamic partition overwrite a rerun or a later delivery replaces the
    whole folder of its day and leaves every other day untouched.  Rows of a day
    are gathered first, so a day gets few files; adaptive execution splits large
    days.  Files are sorted by the columns of ``order``, so a filter on the first
    of them skips the row groups and pages that lack its value.  ``gather=False`` is for
    rows that already lie together by day, which need not be moved.
    """
    if gather:
        df = df.hint("rebalance", "service_date")
    if order:
        df = df.sortWithinPartitions("service_date", *order)
    with shuffles_freed(df.sparkSession), small_tasks(df.sparkSession):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("compression", "zstd")
           .partitionBy("service_date")
           .parquet(path))


def write_raw(stops: DataFrame, path: str) -> None:
    """Store stop rows, one folder per service day."""
    write_by_day(stops.select(*[c for c in RAW_STOP_COLUMNS if c in stops.columns]), path)


def write_table(df: DataFrame, path: str) -> None:
    with shuffles_freed(df.sparkSession), small_tasks(df.sparkSession):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; quotes are doubled inside quotes.

    Nulls are empty fields and empty texts are ``""``.  The output is a folder of
    part files written in parallel, one per task.
    """
    (df.write.mode("overwrite")
       .options(**CSV_FORMAT, nullValue="", emptyValue='""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a folder that ``export_csv`` wrote, with the given schema."""
    # a null marker that no field holds keeps empty texts apart from empty fields
    return spark.read.schema(schema).options(
        **CSV_FORMAT, nullValue="\0null\0", emptyValue="", multiLine=True).csv(path)
