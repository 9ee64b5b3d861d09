"""Reading day files that were written at different times and differ in their columns."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstats.sources.tables import RAW_STOPS_SCHEMA


def read_day_files(spark: SparkSession, folder: str, schema: T.StructType = RAW_STOPS_SCHEMA) -> DataFrame:
    """All rows of the Parquet files below ``folder``, with the columns and types of ``schema``.

    Columns are matched by name.  One that a file lacks is null there, and values of another type are
    converted; a text that is no number stops the job rather than becoming null.  Columns that ``schema``
    lacks are left out.  Files of equal columns are read together, so the plan grows with the
    number of file layouts, not of files.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").load(folder).select("path"))
    paths = [r["path"] for r in listed.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    with ThreadPoolExecutor(16) as pool:
        found = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    layouts: dict[frozenset, tuple[T.StructType, list[str]]] = {}
    for path, columns in zip(paths, found):
        key = frozenset((c.name, c.dataType) for c in columns)
        layouts.setdefault(key, (columns, []))[1].append(path)
    parts = []
    for columns, files in layouts.values():
        rows = spark.read.schema(columns).parquet(*files)
        parts.append(rows.select(*[
            (F.col(c.name) if c.name in rows.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in schema]))
    return reduce(DataFrame.union, parts)
