"""Similarity join of documents on word n-grams, with token-combination prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Similar sets must share something among their rarest shingles, so
only a short prefix of each set, rarest first, is indexed.  Rare shingles are
indexed singly.  Frequent ones, such as those of much-copied passages, are
indexed in pairs, for which the prefix is extended.  Candidates are then
verified on their whole sets, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.llm.arrow_text import list_column, mix, set_id, text_shingles
from railstats.llm.components import connected_components
from railstats.llm.similar_sets import linked_families
from railstats.session import materialize

#: Up to this many sets, a shingle is rare and is indexed singly.
RARE = 16
#: Shingles whose hash lies below come first in the global order; about three in ten do.
EARLY = int(-(2**63) + 0.3 * 2**64)


def missing(size: int, percent: int) -> int:
    """How many elements of a set of ``size`` a similar set can lack."""
    return size - -(-percent * size // 100)


def band(size: int) -> int:
    """Sizes from one power of two to the next share a band."""
    return int(size).bit_length()


def classes(level: int, percent: int) -> int:
    """Into how many classes a band splits its frequent shingles; pairs lie within a class."""
    return max(1, missing(2 ** (level - 1), percent) // 4)


def _bands(size: int, percent: int) -> set[int]:
    """The band of a set and that of the smallest set which can resemble it."""
    return {band(size), band(-(-percent * size // 100))}


def _profiles(size: int, percent: int):
    """For each text its set's name, size and count of early shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(set_id(s), len(s), int(np.searchsorted(s, EARLY))) for s in text_shingles(batch["text"], size)]
            names, sizes, early = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(early, pa.int64())],
                ["id", "set_id", "size", "early"])
    return run


def _early_enough(size: int, early: int, percent: int) -> bool:
    """Whether the early shingles alone always hold the whole prefix."""
    return early >= missing(size, percent) + 1 + max(classes(b, percent) for b in _bands(size, percent))


def _tokens(size: int, percent: int):
    """The shingles that can lie in a prefix; copies within a batch are sent once.

    Sets so small that even one more shingle makes another set differ too much are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent: set[int] = set()
            parts, names = [], []
            for s in text_shingles(batch["text"], size):
                name = set_id(s)
                if name is None or name in sent or not missing(len(s) + 1, percent):
                    continue
                sent.add(name)
                early = int(np.searchsorted(s, EARLY))
                parts.append(s[:early] if _early_enough(len(s), early, percent) else s)
                names.append(np.full(len(parts[-1]), name))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts)), pa.array(np.concatenate(names))], ["token", "set_id"])
    return run


def prefix_signatures(tokens: np.ndarray, counts: np.ndarray, size: int, early: int, percent: int) -> list[tuple[int, bool]]:
    """(signature, whether it is a single rare shingle) for one set.

    ``tokens`` are those that occur in further sets, with their ``counts``; the
    others are known by number only.  A similar set lacks at most ``missing``
    elements.  Each rare shingle of the prefix accounts for one of them, and so
    does every frequent one after the first of its class; once more than that are
    accounted for, two similar sets share a rare shingle or a pair.
    """
    late = tokens >= EARLY
    order = np.lexsort((tokens, counts, late))
    tokens, counts, late = tokens[order], counts[order], late[order]
    need, found = missing(size, percent) + 1, []
    known_early = int(np.count_nonzero(~late))
    for level in _bands(size, percent):
        groups, have, entered = classes(level, percent), early - known_early, False
        seen: dict[int, list[int]] = {}
        for token, count, is_late in zip(tokens.tolist(), counts.tolist(), late.tolist()):
            if is_late and not entered:
                entered = True
                if have < need:
                    have += size - early - (len(tokens) - known_early)
            if have >= need:
                break
            if count <= RARE:
                have += 1
                found.append((level, token, 0))
            else:
                earlier = seen.setdefault(token % groups, [])
                found += [(level, token, other) for other in earlier]
                have += bool(earlier)
                earlier.append(token)
    if not found:
        return []
    parts = np.array(found, dtype=np.int64)
    low, high = np.minimum(parts[:, 1], parts[:, 2]), np.maximum(parts[:, 1], parts[:, 2])
    single = parts[:, 2] == 0
    low[single], high[single] = parts[single, 1], 0
    names = mix(mix(mix(low.view(np.uint64)) + high.view(np.uint64)) + parts[:, 0].astype(np.uint64)).view(np.int64)
    return list(zip(names.tolist(), single.tolist()))


def _signatures(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                tokens = np.array([t["token"] for t in row["tokens"]], np.int64)
                counts = np.array([t["n"] for t in row["tokens"]], np.int64)
                out += [(s, rare, row["set_id"], row["size"]) for s, rare in
                        prefix_signatures(tokens, counts, row["size"], row["early"], percent)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["signature", "rare", "set_id", "size"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(text_shingles(batch["text"], size))
            yield pa.RecordBatch.from_arrays([batch["set_id"], list_column(parts, pa.int64())], ["set_id", "elements"])
    return run


def similar_documents(documents: DataFrame, id: str = "doc_id", text: str = "text",
                      shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)``: each document's class under similarity links.

    Words are runs of non-space characters with ASCII letters in lower case.  A
    document is the set of its distinct shingles of ``shingle_words`` words; a
    shorter text is one shingle.  Documents link when ``100 * intersection >=
    percent * union``, and ``component_id`` is the least id that links reach.
    Null and empty texts have an empty set and link with nothing.  Equal texts
    and repeated rows are one set from the start, so groups of copies of any
    size cost no comparisons.  Every input row gives one output row; rows with a
    null id take part, but never name a class that has another id.
    """
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"))
    profiles = materialize(rows.mapInArrow(
        _profiles(shingle_words, percent), f"id {documents.schema[id].dataType.simpleString()}, set_id long, size long, early long"))
    named = profiles.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("early").alias("early"))

    tokens = rows.mapInArrow(_tokens(shingle_words, percent), "token long, set_id long")
    shared = tokens.selectExpr("token", "set_id", "count(*) over (partition by token) n").where("n > 1")
    listed = shared.groupBy("set_id").agg(F.collect_set(F.struct("token", "n")).alias("tokens"))
    signatures = materialize(listed.join(named, "set_id").select("set_id", "size", "early", "tokens")
                             .mapInArrow(_signatures(percent), "signature long, rare boolean, set_id long, size long"))

    # a rare shingle lies in few sets, so its pairs are few
    rare = signatures.where("rare")
    other = rare.select("signature", F.col("set_id").alias("other"), F.col("size").alias("other_size"))
    fits = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    pairs = rare.join(other, "signature").where((F.col("set_id") < F.col("other")) & fits).select("set_id", "other").distinct()
    pairs = materialize(pairs)
    # one unit for each left set and share of its partners
    unit = F.xxhash64("set_id", F.pmod(F.xxhash64("other"), F.lit(8))).alias("unit")
    stars = pairs.select(unit, F.lit(1).alias("side"), "set_id").distinct().union(
        pairs.select(unit, F.lit(2).alias("side"), F.col("other").alias("set_id")))

    frequent = signatures.where("not rare")
    heads = frequent.groupBy("signature").agg(F.min("set_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(frequent.join(heads, "signature").select(
        F.col("set_id").alias("a"), F.col("head").alias("b"))).select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))

    wanted = stars.select("set_id").union(families.select("set_id")).distinct()
    chosen = named.join(wanted, "set_id").select("set_id", "id")
    texts = rows.join(chosen, "id").dropDuplicates(["set_id"]).select("set_id", "text")
    sets = materialize(texts.mapInArrow(_sets(shingle_words), "set_id long, elements array<long>"))
    found = linked_families(families, sets, percent, stars)

    group = F.coalesce("component", "set_id").alias("group")
    classed = profiles.join(found, profiles["set_id"] == found["node"], "left").select("id", "size", group)
    least = classed.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return classed.join(least, "group", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
