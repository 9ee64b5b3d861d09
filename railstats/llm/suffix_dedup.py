"""Removal of byte strings that earlier documents already hold, by merging sorted suffixes.

Sorting every suffix of a corpus would move many times its size.  So suffixes
are first ruled out by hashes: each string of ``length`` bytes contains a short
gram of least hash, its anchor, and an anchor that only one document has begins
no repeated string.  Where all bytes around an anchor equal those of an earlier
document, they are known to repeat.  Elsewhere, a repeated string needs equal
bytes for at least half of the way on one side of its anchor.  Only where some
document has them are suffixes sorted.  Tasks exchange them as front-coded runs, which a loser tree
merges without comparing a known common prefix again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.llm.arrow_text import groups, mix, multipliers, steps, utf8
from railstats.session import materialize

_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 2**64)
#: The bits of a mark that documents are compared by; the others make room for the halves.
_MARK = ~0xFFFF
#: Text bytes hashed at a time, unless a single text is longer; their hashes fit in a processor's cache.
_STEP_BYTES = 64_000


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all steps of usual size need: a number for each byte value, powers, and those of the inverse."""
    return multipliers(256), _powers(_RADIX, _STEP_BYTES), _powers(_INVERSE, _STEP_BYTES + 1)


class ByteHashes:
    """Hashes of any substring of some bytes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        values, powers, back = _tables()
        if n > _STEP_BYTES:
            powers, back = _powers(_RADIX, n), _powers(_INVERSE, n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * powers[:n], out=self.sums[1:])
        self.back = back

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = pick(out[:-step], out[step:]), have + step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """(text, mark, context, halves, first, last) of the anchors of texts that lie end to end, and ``least``.

    ``mark`` is a hash of the gram at ``place``.  Strings of ``length`` bytes that
    hold the whole gram start between ``first`` and ``last``; ``context`` is a
    hash of all bytes that they cover, kept at 64 bits since it alone tells that they
    repeat.  The two bytes of ``halves`` stand for the half on the left and the half on
    the right; equal strings agree in one of them.  ``least`` has the mark of the string
    at each place.
    """
    gram = length // 2
    width = length - gram + 1
    if len(data) < length:
        return (np.empty(0, np.int64),) * 7
    hashed = ByteHashes(data)
    at = np.arange(len(data) - gram + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    grams = hashed(at, at + gram)
    grams[at + gram > ends[at]] = np.iinfo(np.uint64).max
    least = _slide(grams, width, np.minimum)
    starts = np.arange(len(least))
    least[starts + length > ends[starts]] = 0
    most = _slide(np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    place = np.flatnonzero((grams == most[: len(grams)]) & (at + gram <= ends[at]) & (most[: len(grams)] > 0))
    text = np.searchsorted(offsets, place, side="right") - 1
    first = np.maximum(place + gram - length, offsets[text])
    last = np.minimum(place, offsets[text + 1] - length)
    context = mix(hashed(first, last + length) + (place - first).astype(np.uint64))
    half = (length - gram + 1) // 2
    left = hashed(np.maximum(place - half, offsets[text]), place)
    right = hashed(place + gram, np.minimum(place + length - half + 1, offsets[text + 1]))
    byte = np.uint64(255)
    halves = ((left & byte) << 8 | right & byte).astype(np.int32)
    return text, grams[place].view(np.int64), context.view(np.int64), halves, first, last, least.view(np.int64)


def _anchored(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in steps(offsets, _STEP_BYTES):
                at = offsets[a: b + 1]
                text, mark, context, halves, *_ = anchors(data[at[0]: at[-1]], at - at[0], length)
                if len(text):
                    # both in one number, as these rows are most of what is shuffled
                    packed = mark & _MARK | halves
                    yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(text + a)), pa.array(packed), pa.array(context)],
                                                     ["id", "packed", "context"])
    return run


def _repeating(data: np.ndarray, offsets: np.ndarray, shared: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the strings that are known to repeat, and of the open ones, in texts that lie end to end."""
    if shared.null_count == len(shared) or len(data) < length:
        return (np.empty(0, np.int64),) * 2
    text, mark, context, _, first, last, least = anchors(data, offsets, length)
    # each text has names of its own, so that all texts are looked up at once
    own = mix(np.arange(1, len(shared) + 1)).view(np.int64) & ~1
    sizes = pc.list_value_length(shared).fill_null(0).to_numpy(zero_copy_only=False)
    told = np.sort(shared.flatten().to_numpy() ^ np.repeat(own, sizes))
    keys = (mark & _MARK ^ context) & ~1 ^ own[text]
    at = np.minimum(np.searchsorted(told, keys), len(told) - 1)
    state = np.where(told[at] & ~1 == keys, told[at] & 1, -1)
    bounds = np.stack([first, last], 1)
    known = _starts(bounds[state == 0], len(data))
    # a string can only repeat where the anchor of its own least gram is shared
    opened = np.setdiff1d(_starts(bounds[state == 1], len(data)), known, assume_unique=True)
    holder = np.searchsorted(offsets, opened, side="right") - 1
    return known, opened[np.isin(least[opened] ^ own[holder], (mark ^ own[text])[state == 1])]


def _chosen(batch: pa.RecordBatch, length: int):
    """For each text: (row, bytes, starts of the strings that are known to repeat, starts of the open ones)."""
    data, offsets = utf8(batch["text"])
    for a, b in steps(offsets, _STEP_BYTES):
        at = offsets[a: b + 1] - offsets[a]
        piece = data[offsets[a]: offsets[b]]
        found = _repeating(piece, at, batch["shared"].slice(a, b - a), length)
        cuts = [np.searchsorted(starts, at).tolist() for starts in found]
        for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            yield a + i, piece[start:end], *(starts[c[i]: c[i + 1]] - start for starts, c in zip(found, cuts))


def _starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Places inside any of the bounds, both ends included."""
    change = np.bincount(bounds[:, 0], minlength=size + 1) - np.bincount(bounds[:, 1] + 1, minlength=size + 1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def front_coded(strings: np.ndarray) -> tuple[bytes, bytes]:
    """(length of the prefix shared with the string before, the other bytes) of sorted rows."""
    same = np.cumprod(strings[1:] == strings[:-1], axis=1, dtype=np.uint8).sum(axis=1)
    shared = np.concatenate([[0], same]).astype(np.uint8)
    return shared.tobytes(), strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def _runs(length: int, buckets: int):
    """Sorted, front-coded runs of the open suffixes, a row for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, rows, places = [], [], []
            for row, piece, _, opened in _chosen(batch, length):
                if len(opened):
                    strings.append(np.lib.stride_tricks.sliding_window_view(piece, length)[opened])
                    rows.append(np.full(len(opened), row))
                    places.append(opened)
            if not strings:
                continue
            strings, rows, places = np.concatenate(strings), np.concatenate(rows), np.concatenate(places)
            # equal strings meet in one bucket, as their first bytes do
            head = mix(np.ascontiguousarray(strings[:, :8]).view(np.uint64)[:, 0]) % np.uint64(buckets)
            words = np.pad(strings, ((0, 0), (0, -length % 8))).view(">u8")
            order = np.lexsort([*words.T[::-1], head])
            strings, rows, places, head = strings[order], rows[order], places[order], head[order]
            cuts = [0, *(np.flatnonzero(head[1:] != head[:-1]) + 1), len(head)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                shared, rest = front_coded(strings[a:b])
                ids = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch["id"].take(pa.array(rows[a:b])))
                where = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), pa.array(places[a:b], pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array([int(head[a])], pa.int32()), pa.array([shared], pa.binary()),
                                                  pa.array([pa.compress(rest, "zstd", asbytes=True)], pa.binary()), ids, where],
                                                 ["bucket", "shared", "rest", "ids", "places"])
    return run


def decoded(shared: bytes, rest: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """(prefix shared with the string before, string) of a front-coded run."""
    string, at = b"", 0
    for n in shared:
        string = string[:n] + rest[at: at + length - n]
        at += length - n
        yield n, string


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """(prefix shared with the string before, string, ...) over sorted runs, in order.

    A loser tree: every inner node keeps the loser of its last match and each
    player knows how much it shares with the last winner.  Of two players, the
    one that shares more comes first; only at a tie are bytes compared, and then
    from the end of the shared prefix on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(r, None) for r in runs] + [None] * (size - len(runs))
    known = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n, s, t = known[a], x[1], y[1]
        end = len(s)
        if s == t:
            n = end
        while n < end and s[n] == t[n]:
            n += 1
        winner, loser = (a, b) if n == end or s[n] < t[n] else (b, a)
        known[loser] = n
        return winner, loser

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while heads[winner] is not None:
        yield (known[winner], *heads[winner][1:])
        heads[winner] = next(runs[winner], None)
        if heads[winner] is not None:
            known[winner] = heads[winner][0]
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _repeats(length: int):
    """The open strings that an earlier document also has: ``(id, place)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches, "bucket"):
            kind = bucket.schema.field("ids").type.value_type
            columns = (bucket[c].to_pylist() for c in ("shared", "rest", "ids", "places"))
            unpacked = lambda shared, rest: pa.decompress(rest, length * len(shared) - sum(shared), "zstd", asbytes=True)
            runs = [((n, s, i, p) for (n, s), i, p in zip(decoded(shared, unpacked(shared, rest), length), ids, places))
                    for shared, rest, ids, places in zip(*columns)]
            out, equal = [], []
            for shared, _, id, place in merged(runs):
                if shared < length:
                    if len(equal) > 1:
                        least = min(equal)[0]
                        out += [e for e in equal if e[0] > least]
                    equal = []
                equal.append((id, place))
            least = min(equal)[0]
            out += [e for e in equal if e[0] > least]
            if out:
                ids, places = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(places, pa.int64())], ["id", "place"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            more = batch["places"].to_pylist()
            for row, piece, known, _ in _chosen(batch, length):
                if more[row]:
                    known = np.concatenate([known, np.array(more[row], np.int64)])
                if not len(known):
                    spans.append([])
                    kept.append(piece.tobytes())
                    continue
                gone = np.zeros(len(piece) + 2, bool)
                gone[1 + _starts(np.stack([known, known + length - 1], 1), len(piece))] = True
                edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
                kept.append(piece[~gone[1:-1]].tobytes())
            sizes = pa.array(np.diff(utf8(batch["text"])[1]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], sizes, pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])
    return run


def remove_repeated_strings(documents: DataFrame, length: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, removed, kept)``: each text without bytes that earlier documents have.

    A byte goes when some string of ``length`` bytes that covers it also starts
    in a document of smaller id.  Strings are judged on the input.  ``removed``
    lists the maximal runs as byte offsets, the end excluded; ``kept`` has the
    remaining bytes, which may cut a character.  Null and empty texts have no
    bytes.  Ids must be distinct; rows with a null id stay whole.
    """
    kind = documents.schema[id].dataType.simpleString()
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"))
    marks = rows.where("id is not null").mapInArrow(_anchored(length), f"id {kind}, packed long, context long")
    mark = F.col("packed").bitwiseAND(F.lit(_MARK).cast("long"))
    # the first document of a context stands for all others that have it
    differs = "min(context) over (partition by mark, {0}) != max(context) over (partition by mark, {0})"
    shared = marks.repartition(mark).withColumn("mark", mark).selectExpr(
        "id", "mark", "context", "min(id) over (partition by mark, context) first",
        f"{differs.format('packed & 65280')} or {differs.format('packed & 255')} differs").where("first < id or differs")
    # one number names a mark with its context; its last bit tells an open one
    key = F.expr("(mark ^ context) & ~1L | bigint(first = id)")
    shared = materialize(shared.groupBy("id").agg(F.collect_set(key).alias("shared")))
    buckets = max(64, 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # both uses of this join have the same plan, so the texts are shuffled once
    told = rows.join(shared, "id", "left")
    runs = told.select("id", "text", "shared").mapInArrow(
        _runs(length, buckets), f"bucket int, shared binary, rest binary, ids array<{kind}>, places array<int>")
    repeats = runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeats(length), f"id {kind}, place long")
    places = repeats.groupBy("id").agg(F.collect_list("place").alias("places"))
    return told.join(places, "id", "left").select("id", "text", "shared", "places").mapInArrow(
        _cut(length), f"id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id)
