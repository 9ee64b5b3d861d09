"""Distributions of delays: histogram, kernel density and box summary.

Delays are whole minutes, so every distribution is first reduced to
``(group, value, count)``, a table bounded by the number of distinct minute
values per group however many rows the group has.  All later work runs on
that reduced table; no step holds a group's rows in one task, and none pairs
rows with each other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.session import materialize

# Fuzz, relative to the bin width, for values that sit on a bin edge.
EDGE_FUZZ = 1e-7
DENSITY_POINTS = 512


def value_counts(df: DataFrame, value: str, by=()) -> DataFrame:
    """``(by..., x, cnt)``: how often each non-null value occurs per group."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*by, F.col(value).cast("double").alias("x"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def pretty_width(lo: float, hi: float, bins: int = 30) -> float:
    """Round bin width for the range [lo, hi]: 1, 2, 5 or 10 times a power of ten."""
    cell = (hi - lo) / bins
    base = 10.0 ** math.floor(math.log10(cell))
    r = cell / base
    if r > 7:
        return 10 * base
    if r > 2.8:
        return 5 * base
    if r > 1.4:
        return 2 * base
    return base


def histogram_edges(lo: float, hi: float, bins: int = 30):
    """``(width, first index, last index)`` of the round edges covering [lo, hi]."""
    w = pretty_width(lo, hi, bins)
    return w, math.floor(lo / w + EDGE_FUZZ), math.ceil(hi / w - EDGE_FUZZ)


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram with round edges, empty bins included.

    ``cell = (max - min) / bins``; the width is 1, 2, 5 or 10 times the power
    of ten at or below ``cell``, stepping up when ``cell / base`` exceeds 1.4,
    2.8 and 7.  Edges are multiples of the width from the largest at or below
    the minimum to the smallest at or above the maximum.  Bins are
    right-closed and the first also holds its lower edge.  Constant input
    gives one bin with equal edges; no input gives no rows.

    The input is reduced to counts per distinct value and checkpointed; the
    range is read from that small table, after which the bin of each value is
    a plain column expression and the bin list is generated from the range.
    """
    spark = df.sparkSession
    counts = materialize(value_counts(df, value))
    rng = counts.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "bin_lo double, bin_hi double, count bigint"
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(rng["lo"]), float(rng["hi"])
    if hi == lo:
        return counts.agg(F.lit(lo).alias("bin_lo"), F.lit(lo).alias("bin_hi"),
                          F.sum("cnt").cast("bigint").alias("count"))
    w, i0, i1 = histogram_edges(lo, hi, bins)
    k = F.ceil(F.col("x") / F.lit(w) - EDGE_FUZZ) - 1 - F.lit(i0)
    k = F.least(F.greatest(k, F.lit(0)), F.lit(i1 - i0 - 1))
    binned = counts.groupBy(k.cast("int").alias("k")).agg(F.sum("cnt").alias("count"))
    edges = spark.range(0, i1 - i0).select(F.col("id").cast("int").alias("k"))
    lo_edge = F.round((F.lit(i0) + F.col("k")) * F.lit(w), 10)
    hi_edge = F.round((F.lit(i0) + F.col("k") + 1) * F.lit(w), 10)
    return (edges.join(binned, "k", "left")
            .select(lo_edge.cast("double").alias("bin_lo"), hi_edge.cast("double").alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _group_moments(counts: DataFrame, by) -> DataFrame:
    """Per group: n, sample sd, quartiles, range and the value histogram."""
    n = F.sum("cnt")
    s1 = F.sum(F.col("x") * F.col("cnt"))
    s2 = F.sum(F.col("x") * F.col("x") * F.col("cnt"))
    return counts.groupBy(*by).agg(
        n.alias("n"),
        F.sqrt(F.greatest((s2 - s1 * s1 / n) / F.nullif(n - 1, F.lit(0)), F.lit(0.0))).alias("sd"),
        F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.75)), F.col("cnt")).alias("q"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"),
        F.collect_list(F.struct(F.col("x"), F.col("cnt"))).alias("hist"),
    )


def density(df: DataFrame, value: str, by, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)``; when that minimum is 0
    the sd, then the absolute value, then 1 is used.  The grid runs from
    ``min - 3 bw`` to ``max + 3 bw``.  Groups with fewer than two values are
    skipped.  The kernel sum at each grid point runs over the group's
    distinct values with their counts, as a higher-order function inside one
    row per group, so no value-by-grid pairs are materialised.
    """
    by = list(by)
    m = _group_moments(value_counts(df, value, by), by).filter(F.col("n") >= 2)
    iqr = F.col("q")[1] - F.col("q")[0]
    lo = F.least(F.col("sd"), iqr / 1.34)
    lo = (F.when(lo > 0, lo).when(F.col("sd") > 0, F.col("sd"))
          .when(F.abs(F.col("xmin")) > 0, F.abs(F.col("xmin"))).otherwise(F.lit(1.0)))
    bw = F.lit(0.9) * lo * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    m = m.withColumn("bw", bw).withColumns({
        "g0": F.col("xmin") - 3 * F.col("bw"),
        "g1": F.col("xmax") + 3 * F.col("bw"),
    })
    step = (F.col("g1") - F.col("g0")) / F.lit(float(points - 1))
    norm = 1.0 / math.sqrt(2 * math.pi)
    grid = m.select(*by, "n", "bw", "hist", "g0",
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                    step.alias("step"))
    gx = F.col("g0") + F.col("point") * F.col("step")
    kernel_sum = F.aggregate(
        F.col("hist"), F.lit(0.0),
        lambda acc, e: acc + e["cnt"] * F.exp(-0.5 * F.pow((gx - e["x"]) / F.col("bw"), 2)))
    dens = kernel_sum * F.lit(norm) / (F.col("n") * F.col("bw"))
    return grid.select(*by, F.col("point").cast("int").alias("point"),
                       gx.alias("x"), dens.alias("density"), F.col("bw"))


def box_summary(df: DataFrame, value: str, by) -> DataFrame:
    """Whiskers, hinges and median per group.

    Hinges lie at depth ``d = floor((n + 3) / 2) / 2`` from each end, averaging
    two order statistics when ``d`` is fractional.  Whiskers are the most
    extreme values within 1.5 hinge spreads of the hinges; outliers are not
    returned.  Order statistics come from running counts over each group's
    distinct values.
    """
    by = list(by)
    counts = value_counts(df, value, by)
    w = Window.partitionBy(*by).orderBy("x")
    ranked = counts.withColumns({
        "cum": F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "n": F.sum("cnt").over(Window.partitionBy(*by)),
    })
    d = F.floor((F.col("n") + 3) / 2) / 2

    def order_stat(k):
        # Smallest value whose running count reaches rank k.
        return F.min(F.when(F.col("cum") >= k, F.col("x")))

    lower_lo, lower_hi = F.floor(d), F.ceil(d)
    upper_lo, upper_hi = F.col("n") + 1 - F.ceil(d), F.col("n") + 1 - F.floor(d)
    hinges = ranked.groupBy(*by).agg(
        F.first("n").alias("n"),
        ((order_stat(lower_lo) + order_stat(lower_hi)) / 2).alias("lower_hinge"),
        ((order_stat(upper_lo) + order_stat(upper_hi)) / 2).alias("upper_hinge"),
        F.percentile(F.col("x"), F.lit(0.5), F.col("cnt")).alias("median"),
    )
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    fences = hinges.withColumns({"_lo": F.col("lower_hinge") - 1.5 * spread,
                                 "_hi": F.col("upper_hinge") + 1.5 * spread})
    joined = counts.join(fences.select(*by, "_lo", "_hi"), by)
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
    )
    out = hinges.join(whiskers, by)
    return out.select(*by, F.col("n").cast("bigint").alias("n"),
                      F.col("lower_whisker").cast("double"), F.col("lower_hinge").cast("double"),
                      F.col("median").cast("double"), F.col("upper_hinge").cast("double"),
                      F.col("upper_whisker").cast("double"))


def approx_percentiles(df: DataFrame, value: str, by, probs=(0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles with a mergeable sketch, and the exact count.

    ``percentile_approx`` keeps a bounded summary per group (relative rank
    error about ``1 / accuracy``), so its memory does not grow with the data.
    """
    by = list(by)
    x = F.col(value)
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = (df.filter(x.isNotNull()).groupBy(*by)
           .agg(F.count(x).alias("n"),
                F.percentile_approx(x, list(probs), accuracy).alias("_q")))
    return agg.select(*by, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])
