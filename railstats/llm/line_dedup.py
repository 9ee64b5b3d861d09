"""Removal of runs of lines that repeat earlier text.

Fingerprints come from winnowing: grams of a few consecutive lines are hashed,
and the least hash of every small window of grams is kept with its position.  A long
line is a fingerprint by itself, so it needs no repeated neighbour.
Each fingerprint is matched with its first occurrence in the corpus, the match
is extended over equal lines both ways, and the later run goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstats.llm.arrow_text import list_column, mix, multipliers, steps, utf8, word_hashes
from railstats.session import materialize

_IN_LINE = np.ones(256, dtype=bool)
_IN_LINE[0x0A] = False
_AS_IS = np.arange(256, dtype=np.uint8)
_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_SPACE_BYTES = b" \t\x0b\x0c\r"
#: Bytes besides spaces that make a line long, about 20 English words; scripts without spaces count alike.
LONG_LINE = 100


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the lines of each text, without those that are blank, and the places of the long ones."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        spaces = np.isin(data, np.frombuffer(_SPACE_BYTES, np.uint8))
        parts, long = [], []
        for a, b in steps(offsets):
            at = offsets[a: b + 1]
            piece, blank = data[at[0]: at[-1]], spaces[at[0]: at[-1]]
            # a run of non-break bytes is a line; one of only spaces is blank
            lines, bounds = word_hashes(piece, at - at[0], _IN_LINE, _AS_IS)
            sizes = _sizes(piece, blank, at - at[0])
            for x, y in zip(bounds[:-1], bounds[1:]):
                full = sizes[x:y] > 0
                parts.append(lines[x:y][full].view(np.int64))
                long.append(np.flatnonzero(sizes[x:y][full] >= LONG_LINE))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], list_column(parts, pa.int64()), list_column(long, pa.int64())], ["id", "lines", "long"])


def _sizes(data: np.ndarray, blank: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each line that ``word_hashes`` finds, its bytes besides spaces."""
    inside = _IN_LINE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return np.add.reduceat((inside & ~blank).astype(np.int64), starts) if len(starts) else np.empty(0, np.int64)


def fingerprints(lines: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first line) of the grams that are the least of some window of grams."""
    if len(lines) < gram:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    count = len(lines) - gram + 1
    grams = mix(sum((lines[k: k + count].view(np.uint64) * m for k, m in enumerate(multipliers(gram))),
                    np.zeros(count, np.uint64)))
    width = min(window, count)
    least = np.lib.stride_tricks.sliding_window_view(grams, width)
    at = np.unique(np.arange(len(least)) + least.argmin(axis=1))
    return grams[at].view(np.int64), at


def _marks(gram: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lines, long in zip(batch["lines"].to_pylist(), batch["long"].to_pylist()):
                lines, long = np.array(lines, np.int64), np.array(long, np.int64)
                marks, at = fingerprints(lines, gram, window)
                found.append((np.concatenate([marks, lines[long]]), np.concatenate([at, long])))
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            if len(row):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row)), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]))], ["id", "mark", "at"])
    return run


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document and source, the runs of equal lines around their matches; both ends included."""
    for batch in batches:
        out = []
        for lines, source, matches in zip(*(batch[c].to_pylist() for c in ("lines", "source", "matches"))):
            runs, done = [], {}
            for match in sorted(matches, key=lambda m: m["at"]):
                a, shift = match["at"], match["source_at"] - match["at"]
                if a <= done.get(shift, -1):
                    continue
                b = a
                while a and a + shift and lines[a - 1] == source[a + shift - 1]:
                    a -= 1
                while b + 1 < len(lines) and b + 1 + shift < len(source) and lines[b + 1] == source[b + 1 + shift]:
                    b += 1
                done[shift] = b
                runs.append({"first": a, "last": b})
            out.append(runs)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, _RUNS)], ["id", "runs"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without their repeated runs; other lines stay as they are."""
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            if runs:
                gone = {n for run in runs for n in range(run["first"], run["last"] + 1)}
                kept, number = [], -1
                for line in text.split("\n"):
                    number += bool(line.strip(" \t\x0b\x0c\r"))
                    if not line.strip(" \t\x0b\x0c\r") or number not in gone:
                        kept.append(line)
                text, runs = "\n".join(kept), gone
            texts.append(text)
            removed.append(len(runs or ()))
        columns = [batch[c] for c in batch.schema.names if c not in ("text", "runs")]
        names = [c for c in batch.schema.names if c not in ("text", "runs")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(removed, pa.int64())], [*names, "text", "removed"])


def remove_repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text",
                          gram: int = 2, window: int = 2, carry: str | None = None) -> DataFrame:
    """``(id, text, n_lines_removed)`` of each document, without runs that occur earlier.

    Blank lines do not count and always stay.  A run goes when ``gram`` or more
    of its consecutive lines also start earlier, in a document of smaller id or
    further up in the same one; a line of ``LONG_LINE`` bytes or more also goes alone.  Of each run of ``gram + window - 1`` lines with
    an earlier occurrence, a fingerprint is sure to be found.  The match is with
    the first occurrence of that fingerprint, so the first copy of everything
    stays in the corpus.  Rows with a null text keep it.  Rows with a null id are left
    as they are.  A repeated row stays, cleaned like the first; other rows must differ in
    their ids.  ``carry`` names a further column, such as a struct, to return with each row.
    """
    kind = documents.schema[id].dataType.simpleString()
    carried = F.lit(None) if carry is None else documents[carry]
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"), carried.alias("carried"))
    lines = materialize(rows.where("id is not null").select("id", "text").mapInArrow(_line_hashes, f"id {kind}, lines array<long>, long array<long>"))
    marks = materialize(lines.mapInArrow(_marks(gram, window), f"id {kind}, mark long, at long"))
    sources = marks.groupBy("mark").agg(F.min(F.struct("id", "at")).alias("source"), F.count("*").alias("n")).where("n > 1")
    matches = marks.join(sources, "mark").where(F.struct("id", "at") > F.col("source")).groupBy(
        "id", F.col("source.id").alias("source_id")).agg(
        F.collect_list(F.struct("at", F.col("source.at").alias("source_at"))).alias("matches"))
    matched = matches.join(lines, "id").join(
        lines.select(F.col("id").alias("source_id"), F.col("lines").alias("source")), "source_id")
    runs = matched.select("id", "lines", "source", "matches").mapInArrow(
        _extended, f"id {kind}, runs array<struct<first:long,last:long>>")
    runs = runs.groupBy("id").agg(F.flatten(F.collect_set("runs")).alias("runs"))
    columns = T.StructType([rows.schema["id"], rows.schema["carried"], T.StructField("text", T.StringType()),
                            T.StructField("removed", T.LongType())])
    cleaned = rows.join(runs, "id", "left").select("id", "carried", "text", "runs").mapInArrow(_without, columns)
    more = [] if carry is None else [F.col("carried").alias(carry)]
    return cleaned.select(F.col("id").alias(id), F.col("text").alias(text), F.col("removed").alias("n_lines_removed"), *more)
