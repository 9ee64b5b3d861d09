"""Exact verification of candidate sets: which sets of a group are similar.

Candidates come as *units*: small bundles of sets that one task compares.  A
group of any size is dealt into blocks, so no unit grows with its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.llm.arrow_text import groups
from railstats.llm.components import connected_components
from railstats.session import materialize

#: Sets in one block of a large group, and sets that every block of it shares.
BLOCK, PIVOTS = 256, 16
#: Distinct elements that one matrix product covers.
COLUMNS = 8192


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of sorted arrays of distinct elements."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[element] > 1
    number = np.cumsum(times > 1) - 1
    element, owner = number[element[shared]], owner[shared]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, COLUMNS):
        a, b = np.searchsorted(element, [low, low + COLUMNS])
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[owner[a:b], element[a:b] - low] = 1
        total += present @ present.T
    return total.astype(np.int64)


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups(batches, "unit"):
            names, side = unit["set_id"].to_numpy(), unit["side"].to_numpy()
            lists = unit["elements"].combine_chunks()
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            sets = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
            sizes = np.array([len(s) for s in sets])
            common = overlaps(sets)
            similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            similar &= (side[:, None] | side[None, :]) == 3
            # every set points at the first one that it resembles, and at those that this leaves apart
            first = similar.argmax(axis=1)
            a, b = np.nonzero(np.triu(similar, 1))
            spare = first[a] != first[b]
            some = similar.any(axis=1)
            left = np.concatenate([names[some], names[a[spare]]])
            right = np.concatenate([names[first[some]], names[b[spare]]])
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])
    return run


def verified_links(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of each unit.

    ``units(unit, side, set_id)``: two sets are compared when their sides, as
    bits, make 3 together; a set on side 3 is compared with all.  ``sets(set_id,
    elements)`` has sorted distinct elements.  Sets are similar when ``100 *
    intersection >= percent * union``.
    """
    rows = units.join(sets, "set_id").select("unit", "side", "set_id", "elements")
    return (rows.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(_links(percent), "a long, b long"))


def linked_families(families: DataFrame, sets: DataFrame, percent: int, others: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` of the sets that similarity links within their family.

    ``families(set_id, family)`` names groups outside which no links exist, and
    ``others`` are units whose links count as well.  A family of one block is
    compared whole.  The blocks of a larger one also hold a few shared sets,
    through which most of the family connects.  Sets that stay outside its
    largest component are then compared with all its blocks, so every link is
    found, yet pairs that are known to be connected are not compared again.
    """
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    shuffled = F.xxhash64("set_id")
    dealt = families.join(sizes, "family").withColumn("blocks", F.ceil(F.col("size") / BLOCK)).withColumn(
        "block", F.pmod(shuffled, "blocks"))
    dealt = materialize(dealt)
    large = dealt.where("blocks > 1")
    unit = lambda *parts: F.xxhash64(*parts).alias("unit")
    everyone = F.lit(3).alias("side")
    units = dealt.select(unit("family", "block"), everyone, "set_id")
    any_large = bool(large.take(1))
    if any_large:
        # the share of a family that acts as pivots shrinks as the family grows
        pivots = large.where(F.pmod(F.shiftright(shuffled, 20), F.ceil(F.col("size") / PIVOTS)) == 0)
        spread = pivots.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        units = units.union(spread.where("to != block").select(unit("family", "to"), everyone, "set_id"))
    if others is not None:
        units = units.union(others.select("unit", "side", "set_id"))
    links = materialize(verified_links(units, sets, percent).where("a != b").distinct())
    found = connected_components(links)
    if not any_large:
        return found
    labelled = large.join(found, large["set_id"] == found["node"], "left").select(
        "set_id", "family", "blocks", "block", F.coalesce("component", "set_id").alias("component"))
    counts = labelled.groupBy("family", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("family").agg(
        F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_sets = materialize(labelled.join(main, "family").withColumn(
        "outside", F.col("component") != F.col("main.component")))
    left = open_sets.where("outside")
    groups_left = left.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("strips"))
    asking = left.join(groups_left, "family").withColumn("strip", F.pmod(F.shiftright(F.xxhash64("set_id"), 8), "strips"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("to")
    every_strip = F.explode(F.sequence(F.lit(0).cast("long"), F.col("strips") - 1)).alias("strip")
    ask = asking.select("family", "strip", "set_id", every_block).select(
        unit("family", "strip", "to"), F.lit(1).alias("side"), "set_id")
    answer = open_sets.join(groups_left, "family").select("family", "block", "set_id", every_strip).select(
        unit("family", "strip", "block"), F.lit(2).alias("side"), "set_id")
    more = verified_links(ask.union(answer), sets, percent).where("a != b").distinct()
    return connected_components(links.union(more))
