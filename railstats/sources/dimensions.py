"""Dimension tables: station coordinates and daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.functions.columns import make_date_safe, parse_decimal

WEATHER_COLUMNS = ("temp", "tmin", "tmax", "rhum", "prcp", "wspd", "pres")


def load_stations(nodes: DataFrame) -> DataFrame:
    """One location per station name from a railway node export.

    Blank names are dropped; names are otherwise kept exactly.  Coordinates
    that are not decimal numbers become null.  When a name has several nodes
    the one with the lowest ``node_id`` wins; the choice is a partial
    aggregate, so no name's nodes need to meet in one task before combining.
    """
    named = nodes.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    best = F.min(F.struct(
        F.col("node_id"),
        parse_decimal("lat").alias("lat"),
        parse_decimal("lon").alias("lon"),
    ))
    return (named.groupBy(F.col("name").alias("station"))
            .agg(best.alias("b"))
            .select("station", "b.node_id", "b.lat", "b.lon"))


def load_weather(weather: DataFrame, stops: DataFrame) -> DataFrame:
    """Daily weather with a date, for the years that occur in ``stops``.

    Rows whose parts do not form a valid date are dropped.
    """
    years = F.broadcast(stops.select(F.year("service_date").alias("year")).distinct())
    dated = weather.withColumn("service_date", make_date_safe("year", "month", "day"))
    return (dated.filter(F.col("service_date").isNotNull())
            .join(years, "year", "left_semi")
            .select("service_date", *[F.col(c).cast("double") for c in WEATHER_COLUMNS]))
