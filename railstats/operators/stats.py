"""Delay statistics.

``x`` is a delay with nulls dropped and ``x0 = max(x, 0)``.  The metrics:

* ``n``: number of observations;
* nine right-closed bands cut at 0, 5, 10, 15, 20, 30, 45 and 60 minutes,
  each as a count and a percentage of ``n``, empty bands included;
* ``gt5`` and ``gt20``: count and percentage strictly above 5 and 20 minutes;
* ``mean``, ``median`` and ``max`` of the clamped ``x0``;
* ``p75``, ``p90`` and ``p99`` of the unclamped ``x``, linearly interpolated at
  position (n - 1) p of the sorted values.

Every metric is a built-in aggregate with a partial (map-side) phase.  The
exact percentiles keep a value-to-count map in their buffer; delays are whole
minutes, so that map is bounded by the few thousand distinct minute values
however many rows a group holds.  A group without observations gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.functions.columns import format_stat
from railstats.rules import BAND_COLUMNS, BAND_EDGES, BAND_NAMES

METRICS = ("n", "bands", "gt5", "gt20", "mean", "median", "p75", "p90", "p99", "max")
STAT_ORDER = ("n", *BAND_NAMES, "gt5", "gt20", "mean", "median", "p75", "p90", "p99", "max")
SHARE_THRESHOLDS = {"gt5": 5, "gt20": 20}
PERCENTILES = {"p75": 0.75, "p90": 0.9, "p99": 0.99}


def _band_conditions(x: Column):
    conds = []
    lower = None
    for edge in BAND_EDGES:
        conds.append(x <= edge if lower is None else (x > lower) & (x <= edge))
        lower = edge
    conds.append(x > lower)
    return conds


def metric_aggregates(value: str, metrics=METRICS, weight: str | None = None) -> dict:
    """Named aggregate expressions for the requested metrics of ``value``.

    With ``weight``, each row stands for so many equal observations.

    Names: ``n``; ``band_<i>_count``; ``gt5_count``/``gt20_count``; ``mean``,
    ``median``, ``p75``..``p99`` and ``max``.
    """
    x = F.col(value)
    x0 = F.greatest(x, F.lit(0))
    each = F.lit(1) if weight is None else F.col(weight)
    count_if = F.count_if if weight is None else lambda cond: F.sum(F.when(cond, each).otherwise(0))
    out = {"n": F.count(x) if weight is None else F.sum(each)}
    if "bands" in metrics:
        for i, cond in enumerate(_band_conditions(x)):
            out[f"band_{i}_count"] = count_if(cond)
    for name, t in SHARE_THRESHOLDS.items():
        if name in metrics:
            out[f"{name}_count"] = count_if(x > t)
    if "mean" in metrics:
        out["mean"] = F.avg(x0) if weight is None else F.sum(x0 * each) / F.sum(each)
    if "median" in metrics:
        out["median"] = F.percentile(x0, 0.5, each)
    wanted = [p for p in PERCENTILES if p in metrics]
    if wanted:
        out["_pct"] = F.percentile(x, F.array(*[F.lit(PERCENTILES[p]) for p in wanted]), each)
    if "max" in metrics:
        out["max"] = F.max(x0).cast("double")
    return out


def grouped_metrics(df: DataFrame, value: str, by, metrics=METRICS, weight: str | None = None) -> DataFrame:
    """One row per group with the raw aggregate columns of ``metric_aggregates``.

    For percentiles, equal values of a group are counted first.  Delays are whole minutes, so
    there are few of them, and no task sorts its rows by group.
    """
    by = list(by)
    observed = df.filter(F.col(value).isNotNull())
    if weight is None and {"median", *PERCENTILES} & set(metrics):
        weight = "_times"
        observed = observed.groupBy(*by, value).agg(F.count(F.lit(1)).alias(weight))
    aggs = metric_aggregates(value, metrics, weight)
    grouped = observed.groupBy(*by) if by else observed
    out = grouped.agg(*[e.alias(k) for k, e in aggs.items()]).filter(F.col("n") > 0)
    wanted = [p for p in PERCENTILES if p in metrics]
    if wanted:
        out = out.withColumns({p: F.col("_pct")[i] for i, p in enumerate(wanted)}).drop("_pct")
    return out


def _share(count: str) -> Column:
    return F.lit(100.0) * F.col(count) / F.col("n")


def delay_stats(df: DataFrame, value: str, by, metrics=METRICS, weight: str | None = None) -> DataFrame:
    """Statistics in long form: group keys, ``stat``, ``value``, ``count``.

    Stats follow the fixed order n, nine bands, gt5, gt20, mean, median, p75,
    p90, p99, max, restricted to ``metrics``.  ``count`` is set for bands and
    thresholds only.
    """
    by = list(by)
    wide = grouped_metrics(df, value, by, metrics, weight)
    null_count = F.lit(None).cast("bigint")
    entries = [F.struct(F.lit("n").alias("stat"), F.col("n").cast("double").alias("value"),
                        null_count.alias("count"))]
    if "bands" in metrics:
        for i, name in enumerate(BAND_NAMES):
            c = f"band_{i}_count"
            entries.append(F.struct(F.lit(name).alias("stat"), _share(c).alias("value"),
                                    F.col(c).alias("count")))
    for name in SHARE_THRESHOLDS:
        if name in metrics:
            c = f"{name}_count"
            entries.append(F.struct(F.lit(name).alias("stat"), _share(c).alias("value"),
                                    F.col(c).alias("count")))
    for name in ("mean", "median", "p75", "p90", "p99", "max"):
        if name in metrics:
            entries.append(F.struct(F.lit(name).alias("stat"),
                                    F.col(name).cast("double").alias("value"),
                                    null_count.alias("count")))
    return wide.select(*by, F.inline(F.array(*entries)))


def wide_stats(df: DataFrame, value: str, by, metrics=METRICS, weight: str | None = None) -> DataFrame:
    """Statistics in wide form, one column per statistic.

    ``n``; band shares ``b_0``..``b_61``; ``gt5``, ``gt5_count``, ``gt20``,
    ``gt20_count``; then mean, median, p75, p90, p99, max, in that order.
    """
    by = list(by)
    wide = grouped_metrics(df, value, by, metrics, weight)
    cols = [*[F.col(b) for b in by], F.col("n").cast("bigint").alias("n")]
    if "bands" in metrics:
        cols += [_share(f"band_{i}_count").alias(name) for i, name in enumerate(BAND_COLUMNS)]
    for name in SHARE_THRESHOLDS:
        if name in metrics:
            cols += [_share(f"{name}_count").alias(name),
                     F.col(f"{name}_count").cast("bigint").alias(f"{name}_count")]
    for name in ("mean", "median", "p75", "p90", "p99", "max"):
        if name in metrics:
            cols.append(F.col(name).cast("double").alias(name))
    return wide.select(*cols)


def pivot_stats(long: DataFrame, by) -> DataFrame:
    """Long statistics to one numeric and one display column per statistic.

    The pivot values are listed explicitly, so Spark runs a single aggregate
    without first collecting the distinct stat names.
    """
    by = list(by)
    cells = long.withColumn("cell", format_stat("stat", "value", "count"))
    present = STAT_ORDER
    grouped = cells.groupBy(*by) if by else cells.groupBy()
    return grouped.pivot("stat", list(present)).agg(
        F.first("value").alias("value"), F.first("cell").alias("cell"))


def formatted_stats(wide: DataFrame, by) -> DataFrame:
    """Display cells for a wide report: shares as ``12.5% (3)``, times to two decimals."""
    by = list(by)
    cols = [F.col(b) for b in by]
    for c in wide.columns:
        if c in by or c.endswith("_count"):
            continue
        if c == "n":
            cols.append(F.col("n").cast("string").alias("n"))
        elif c in BAND_COLUMNS or c in SHARE_THRESHOLDS:
            if c in SHARE_THRESHOLDS:
                count = F.col(f"{c}_count")
            else:
                count = F.round(F.col(c) * F.col("n") / 100.0).cast("bigint")
            cols.append(format_stat(F.lit("share"), F.col(c), count).alias(c))
        elif c == "period":
            cols.append(F.col(c))
        else:
            cols.append(format_stat(F.lit("time"), F.col(c), F.lit(None)).alias(c))
    return wide.select(*cols)
