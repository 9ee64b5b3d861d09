"""Vectorised text helpers for tasks that receive Arrow batches.

Texts arrive as one UTF-8 buffer with offsets.  Words and shingles are hashed
over that buffer with numpy, a few megabytes at a time, so memory stays bounded
however many or however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that one vectorised step handles, unless a single text is longer.
STEP_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_SPACE = ~_SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def steps(offsets: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing, so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(n: int) -> np.ndarray:
    """A fixed sequence of odd 64-bit numbers, one for each position."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE,
                fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of each word, bounds): text i has the words ``bounds[i]:bounds[i + 1]``."""
    inside = is_word[data]
    if not inside.any():
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.flatnonzero(begins[inside])
    sizes = np.diff(np.append(first, np.count_nonzero(inside)))
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    values = fold[data[inside]].astype(np.uint64) + np.uint64(1)
    values *= multipliers(int(sizes.max()))[place]
    return mix(np.add.reduceat(values, first)), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    factors = multipliers(size + 1)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled += words[k: k + len(rolled)] * factors[k]
    rolled = mix(rolled).view(np.int64)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            yield np.unique(rolled[a: b - size + 1])
        elif b > a:
            whole = np.append(words[a:b], np.uint64(b - a)) * np.append(factors[: b - a], factors[size])
            yield mix(whole.sum(keepdims=True)).view(np.int64)
        else:
            yield np.empty(0, np.int64)


def text_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """``shingle_sets`` of a whole string column, with ASCII letters folded to lower case."""
    data, offsets = utf8(column)
    for a, b in steps(offsets):
        at = offsets[a: b + 1]
        words, bounds = word_hashes(data[at[0]: at[-1]], at - at[0])
        yield from shingle_sets(words, bounds, size)


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set of hashes; None for the empty set."""
    if not len(shingles):
        return None
    total = np.append(mix(shingles.view(np.uint64)), np.uint64(len(shingles))).sum(keepdims=True)
    return int(mix(total).view(np.int64)[0])


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list for each array of ``parts``."""
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys are neighbours."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.concat_tables([*held, table.slice(a, b - a)])
            held = []
        held.append(table.slice(cuts[-2]))
    if held:
        yield pa.concat_tables(held)
