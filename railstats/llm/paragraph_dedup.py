"""Removal of paragraphs that nearly repeat earlier ones, by MinHash banding.

A paragraph is a line of enough words, taken as a set of five-word shingles.
Paragraphs that agree in one band of their MinHash signature are compared by
their exact Jaccard similarity.  Of each connected group only the first stays.

A passage can also repeat inside a longer line, or run over short ones.  So the
words of a text, whatever its lines, are winnowed as well: word grams as long as
the shortest paragraph, of which every few in a row give one to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from railstats.llm.arrow_text import list_column, mix, multipliers, set_id, shingle_sets, steps, utf8, word_hashes
from railstats.llm.components import connected_components
from railstats.llm.line_dedup import fingerprints
from railstats.llm.similar_sets import linked_families
from railstats.session import materialize

#: Ten bands of four hashes meet for 99.5 % of the pairs at a similarity of 0.8, and for more above it.
BANDS, ROWS = 10, 4


def paragraphs(column: pa.Array, size: int, min_words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(text, line, shingle set) of every line of ``min_words`` words or more."""
    data, offsets = utf8(column)
    for a, b in steps(offsets):
        at = offsets[a: b + 1]
        piece = data[at[0]: at[-1]]
        # each line is a text of its own; breaks stay at the end of their line
        cuts = np.unique(np.concatenate([at - at[0], np.flatnonzero(piece == 0x0A) + 1]))
        words, bounds = word_hashes(piece, cuts)
        text = np.searchsorted(at - at[0], cuts[:-1], side="right") - 1
        line = np.arange(len(text)) - np.searchsorted(text, text)
        long = np.diff(bounds) >= min_words
        for i, shingles in zip(np.flatnonzero(long), _chosen(words, bounds, long, size)):
            yield a + int(text[i]), int(line[i]), shingles


def _chosen(words: np.ndarray, bounds: np.ndarray, chosen: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for use, shingles in zip(chosen, shingle_sets(words, bounds, size)):
        if use:
            yield shingles


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row of band keys for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    flat = np.concatenate(sets).view(np.uint64)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for k, factor in enumerate(multipliers(BANDS * ROWS)):
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + np.minimum.reduceat(flat * factor, starts))
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _places(size: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t, n, set_id(s)) for t, n, s in paragraphs(batch["text"], size, min_words)]
            if rows:
                text, line, name = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(text)), pa.array(line, pa.int64()),
                                                  pa.array(name, pa.int64())], ["id", "line", "set_id"])
    return run


def _banded(size: int, min_words: int):
    """Band keys; copies of a paragraph within a batch are sent once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_id(s): s for _, _, s in paragraphs(batch["text"], size, min_words)}
            names = np.fromiter(sets, np.int64, len(sets))
            held = list(sets.values())
            for a in range(0, len(held), 2000):
                keys = band_keys(held[a: a + 2000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(names[a: a + 2000], BANDS))], ["band", "set_id"])
    return run


def _elements(size: int, min_words: int):
    """The shingle sets of chosen lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = [set(w) for w in batch["wanted"].to_pylist()]
            found = {}
            for text, _, shingles in paragraphs(batch["text"], size, min_words):
                if (name := set_id(shingles)) in wanted[text]:
                    found[name] = shingles
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), list_column(list(found.values()), pa.int64())],
                                             ["set_id", "elements"])
    return run


def _grams(min_words: int):
    """The winnowed grams of each text's words, with the number of their first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in steps(offsets):
                at = offsets[a: b + 1]
                words, bounds = word_hashes(data[at[0]: at[-1]], at - at[0])
                found = [fingerprints(words[x:y], min_words, min_words) for x, y in zip(bounds[:-1], bounds[1:])]
                text = np.repeat(np.arange(a, b), [len(marks) for marks, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(text)), pa.array(np.concatenate([marks for marks, _ in found])),
                     pa.array(np.concatenate([start for _, start in found]))], ["id", "mark", "start"])
    return run


def _spans(min_words: int, kind: pa.DataType):
    """Grams that overlap or touch and have the same source, as one span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for hits in batch["hits"].to_pylist():
                spans = []
                for hit in hits:
                    if spans and spans[-1]["source"] == hit["source"] and hit["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = hit["start"] + min_words
                    else:
                        spans.append({"start": hit["start"], "end": hit["start"] + min_words, "source": hit["source"]})
                out.append(spans)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("source", kind)])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, pa.list_(span))], ["id", "passages"])
    return run


def shared_passages(rows: DataFrame, min_words: int) -> DataFrame:
    """``(id, passages)`` of the texts that share words in a row with a document of smaller id.

    A passage is ``(start, end, source)``: word numbers from 0, the end excluded,
    and the first document that has it.  Of every ``2 * min_words - 1`` shared
    words in a row, at least ``min_words`` are found.
    """
    field = rows.schema["id"]
    kind = field.dataType.simpleString()
    marks = materialize(rows.mapInArrow(_grams(min_words), f"id {kind}, mark long, start long"))
    # within a struct, a null id comes first
    key = F.struct("id")
    firsts = marks.groupBy("mark").agg(F.min(key).alias("first"), F.max(key).alias("last")).where("first != last")
    hits = marks.join(firsts, "mark").where(~F.col("id").eqNullSafe(F.col("first.id")))
    listed = hits.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", F.col("first.id").alias("source")))).alias("hits"))
    return listed.mapInArrow(_spans(min_words, to_arrow_type(field.dataType)),
                             f"id {kind}, passages array<struct<start:long,end:long,source:{kind}>>")


def repeated_paragraphs(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                        percent: int = 80, min_words: int = 20) -> DataFrame:
    """``(id, n_paragraphs, n_removed, removed, sources, passages)`` of each document.

    ``removed`` lists the lines, from 0, that nearly repeat a paragraph which stays
    elsewhere, and ``sources`` the ids of the documents that keep one.  Groups
    are connected by ``100 * intersection >= percent * union``; of each, the
    paragraph of the least id and line stays.  Lines of under ``min_words`` words
    never go.  ``passages`` lists what earlier documents have word for word, also
    within a line that stays; see ``shared_passages``.  Equal paragraphs are one set from the start, so their number costs
    no comparisons.  Null and empty texts have no paragraphs.  Rows that share an
    id count as one document; a null id comes first and is reported as its own.
    """
    kind = documents.schema[id].dataType.simpleString()
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"))
    places = materialize(rows.mapInArrow(_places(shingle_words, min_words), f"id {kind}, line long, set_id long"))
    bands = rows.mapInArrow(_banded(shingle_words, min_words), "band long, set_id long")
    # the sets of a band become a star around the least of them
    stars = materialize(bands.selectExpr("set_id a", "min(set_id) over (partition by band) b").where("a != b").distinct())
    families = connected_components(stars).select(F.col("node").alias("set_id"), F.col("component").alias("family"))

    holders = places.join(families, "set_id").groupBy("set_id").agg(F.min("id").alias("id"))
    wanted = holders.groupBy("id").agg(F.collect_list("set_id").alias("wanted"))
    elements = rows.join(wanted, "id").select("text", "wanted").mapInArrow(
        _elements(shingle_words, min_words), "set_id long, elements array<long>")
    found = linked_families(families, materialize(elements.dropDuplicates(["set_id"])), percent)

    grouped = places.join(found, places["set_id"] == found["node"], "left").select(
        "id", "line", F.coalesce("component", "set_id").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = grouped.join(firsts, "group").where(~F.struct("id", "line").eqNullSafe(F.col("first")))
    removed = gone.groupBy(F.col("id").alias("of")).agg(
        F.sort_array(F.collect_set("line")).alias("removed"), F.sort_array(F.collect_set("first.id")).alias("sources"))
    counts = places.groupBy(F.col("id").alias("in")).agg(F.count("*").alias("n_paragraphs"))
    result = rows.select("id").distinct().join(counts, F.col("id").eqNullSafe(F.col("in")), "left").join(
        removed, F.col("id").eqNullSafe(F.col("of")), "left")
    passages = shared_passages(rows, min_words).withColumnRenamed("id", "by")
    result = result.join(passages, F.col("id").eqNullSafe(F.col("by")), "left")
    none = lambda name: F.coalesce(name, F.array().cast(result.schema[name].dataType)).alias(name)
    return result.select(F.col("id").alias(id), F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"),
                         F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"), none("removed"), none("sources"), none("passages"))
