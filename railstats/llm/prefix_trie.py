"""A prefix trie over conversations: how many share each opening, and what sharing it saves.

Each distinct opening of one or more turns is a node.  Its digest follows from the
turns before it, so equal openings of any conversations meet by digest.  Tasks
then build node tables: a minimal perfect hash gives each digest of a table a slot in
flat arrays, values are scattered into them, and subtree sums rise through an array of
parent slots, deepest nodes first.  Values are placed once in the whole corpus, along the
path of the node's smallest conversation, so tables that hold parts of one subtree just add up.

No conversation has to fit in one task.  Turns are sorted over all tasks, with a
short summary of each task's last conversation carried on, and paths enter the tables in
sections of a fixed number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railstats.llm.arrow_text import mix
from railstats.session import materialize

#: Turns of one path that enter a node table together.
SECTION = 4096
#: Rows from which a task starts another node table.
TABLE_ROWS = 500_000
#: Endings of one node that a row of text can hold.
LISTED = 10_000

_PRIME = np.uint64(2**31 - 1)
_BASES = np.array([1_103_515_245, 742_938_285, 950_706_376, 1_226_874_159], np.uint64)


@dataclass(frozen=True)
class Trie:
    """``nodes``, one row for each distinct opening, and ``ends``, one for each conversation.

    ``nodes`` has ``node``, ``conv_id`` (the smallest conversation with this opening),
    ``depth`` (its turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``; smallest conversation and depth name a node, too.  ``ends`` has the ``node`` at which
    each ``conv_id`` ends.
    """

    nodes: DataFrame
    ends: DataFrame


def _powers(count: int) -> np.ndarray:
    """Powers 0 to ``count - 1`` of each base."""
    out = np.ones((1, 4), np.uint64)
    while len(out) < count:
        step = np.array([pow(int(b), len(out), int(_PRIME)) for b in _BASES], np.uint64)
        out = np.concatenate([out, out * step % _PRIME])
    return out[:count]


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and running hash of every sorted turn in its conversation, as far as this task sees it."""
    part, first, last = TaskContext.get().partitionId(), None, None
    count, total, powers = 0, np.zeros(4, np.uint64), _powers(1024)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch["conv_id"].to_numpy()
        first = conv[0] if first is None else first
        if conv[0] != last:
            count, total = 0, np.zeros(4, np.uint64)
        starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        sizes = np.diff(np.append(starts, len(conv)))
        place = np.arange(len(conv)) - np.repeat(starts, sizes)
        place[: sizes[0]] += count
        if len(powers) <= place.max():
            powers = _powers(2 * int(place.max()))
        turns = np.frombuffer(b"".join(batch["turn_hash"].to_pylist()), np.uint32).reshape(-1, 4) % _PRIME
        sums = np.cumsum(turns.astype(np.uint64) * powers[place] % _PRIME, axis=0)
        before = np.concatenate([np.zeros((1, 4), np.uint64), sums])[starts]
        hashes = (sums - np.repeat(before, sizes, axis=0)) % _PRIME
        hashes[: sizes[0]] = (hashes[: sizes[0]] + total) % _PRIME
        parents = np.concatenate([total[None], hashes[:-1]])
        parents[starts[1:] if conv[0] == last else starts] = 0
        last, count, total = conv[-1], int(place[-1]) + 1, hashes[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(conv), part), pa.int32()), batch["conv_id"], pa.array(conv == first), pa.array(place),
             pa.array([h.tobytes() for h in np.concatenate([hashes, parents], axis=1)], pa.binary()), batch["n_words"]],
            ["part", "conv_id", "opening", "place", "hashes", "n_words"])


def _carried(ends: list) -> dict[int, tuple[int, np.ndarray]]:
    """What earlier tasks know of the conversation with which each task begins: (turns, hash)."""
    carried, open_conv, count, total = {}, None, 0, np.zeros(4, np.uint64)
    for row in sorted(ends, key=lambda r: r["part"]):
        if row["first"] != open_conv:
            count, total = 0, np.zeros(4, np.uint64)
        carried[row["part"]] = (count, total)
        factor = _power_of(count if row["first"] == row["last"] else 0)
        hashes = np.frombuffer(row["end"]["hashes"], np.uint64)[:4] * factor % _PRIME
        if row["first"] != row["last"]:
            count, total = 0, np.zeros(4, np.uint64)
        open_conv, count, total = row["last"], count + row["end"]["place"] + 1, (total + hashes) % _PRIME
    return carried


def _power_of(count: int) -> np.ndarray:
    return np.array([pow(int(b), count, int(_PRIME)) for b in _BASES], np.uint64)


def _paths(carried: dict):
    """``(conv_id, depth, high, low, parent_high, parent_low, n_words)`` of each opening of each conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            depth = batch["place"].to_numpy().copy()
            hashes = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.uint64).reshape(-1, 2, 4).copy()
            part, opening = batch["part"].to_numpy(), batch["opening"].to_numpy(zero_copy_only=False)
            for p in np.unique(part):
                count, total = carried[int(p)]
                if count:
                    rows = opening & (part == p)
                    hashes[rows] = (hashes[rows] * _power_of(count) + total) % _PRIME
                    depth[rows] += count
            halves = (hashes[:, :, ::2] << np.uint64(31) | hashes[:, :, 1::2]).view(np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(depth), *[pa.array(np.ascontiguousarray(h)) for h in halves.T], batch["n_words"]],
                ["conv_id", "depth", "high", "low", "parent_high", "parent_low", "n_words"])
    return run


def node_slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """A minimal perfect hash of the distinct rows: (slot of each row, number of slots).

    Level by level, rows are dealt into buckets.  A bucket whose rows all have the
    same digest becomes a slot; the rows of the others go to the next level.
    """
    slots, rows, taken, level = np.empty(len(digests), np.int64), np.arange(len(digests)), 0, 0
    while len(rows):
        level += 1
        left = digests[rows]
        bucket = mix(mix(left[:, 0].view(np.uint64) + np.uint64(level)) + left[:, 1].view(np.uint64)) % np.uint64(2 * len(rows))
        holder = np.full(2 * len(rows), -1)
        holder[bucket] = rows
        pure = holder >= 0
        pure[bucket[(left != digests[holder[bucket]]).any(axis=1)]] = False
        placed = pure[bucket]
        slots[rows[placed]] = taken + (np.cumsum(pure) - 1)[bucket[placed]]
        taken, rows = taken + int(np.count_nonzero(pure)), rows[~placed]
    return slots, taken


def subtree_sums(digests: np.ndarray, depth: np.ndarray, row_of: np.ndarray, values: np.ndarray):
    """(digests, sums of the values at and below each node) of one node table.

    ``digests`` and ``depth`` are those of whole path sections, one after the other; row i
    of ``values`` belongs to the path row ``row_of[i]``.
    """
    slots, size = node_slots(digests)
    parent, level = np.full(size, -1), np.empty(size, np.int64)
    level[slots] = depth
    inner = np.flatnonzero(depth % SECTION)
    parent[slots[inner]] = slots[inner - 1]
    sums = np.zeros((size, values.shape[1]), np.int64)
    np.add.at(sums, slots[row_of], values)
    order = np.argsort(-level, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        np.add.at(sums, parent[nodes], sums[nodes])
    table = np.empty((size, 2), np.int64)
    table[slots] = digests
    return table, sums


def _node_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of tables of sorted path sections; a value follows the path row that it belongs to."""
    def table(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        on_path = rows["high"].is_valid().to_numpy()
        path, placed = rows.filter(pa.array(on_path)), rows.filter(pa.array(~on_path))
        digests = np.stack([path[c].to_numpy() for c in ("high", "low")], axis=1)
        values = np.stack([placed[c].to_numpy() for c in ("n_leaves", "saved_tokens")], axis=1)
        digests, sums = subtree_sums(digests, path["depth"].to_numpy(), (np.cumsum(on_path) - 1)[~on_path], values)
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (*digests.T, *sums.T)],
                                          ["high", "low", "n_leaves", "saved_tokens"])

    held, size = [], 0
    for batch in batches:
        if size >= TABLE_ROWS:
            begins = np.flatnonzero((batch["depth"].to_numpy() % SECTION == 0) & batch["high"].is_valid().to_numpy(zero_copy_only=False))
            if len(begins):
                yield table([*held, batch.slice(0, begins[0])])
                held, size, batch = [], 0, batch.slice(begins[0])
        held.append(batch)
        size += batch.num_rows
    if size:
        yield table(held)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all openings of ``turns(conv_id, turn, role, text)``.

    Turns follow each other by ``turn``, null first, those of equal number by role and
    then by a hash of the text.  A null role or text counts as empty.  ``conversations`` may
    name further ids that have no turns; they end at the root, as turns with a null id belong to none.
    Repeated rows are repeated turns.  ``saved_tokens`` counts the words, runs of non-space
    characters, which need not be processed again when conversations with equal openings share
    them: all but one copy of the last turn of each node of a subtree.  Without
    conversations there are no nodes.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn_hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    # a row in front of each conversation stands for the root
    roots = ids.where("conv_id is not null").distinct().select(
        F.col("conv_id").cast("long"), F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), F.lit(""),
        F.unhex(F.lit("00" * 16)), F.lit(0).cast("long"))
    ordered = said.union(roots).repartitionByRange("conv_id", "kind", "turn").sortWithinPartitions(
        "conv_id", "kind", "turn", "role", "turn_hash").select("conv_id", "turn_hash", "n_words")
    sequences = materialize(ordered.mapInArrow(
        _sequences, "part int, conv_id long, opening boolean, place long, hashes binary, n_words long"))
    # one row for each task
    carried = _carried(sequences.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max("conv_id").alias("last"),
        F.max_by(F.struct("place", "hashes"), F.struct("conv_id", "place")).alias("end")).collect())
    paths = sequences.mapInArrow(
        _paths(carried), "conv_id long, depth long, high long, low long, parent_high long, parent_low long, n_words long")
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct("high", "low"), "depth").alias("node"))
    here = ["conv_id", "depth", "parent_high", "parent_low", "n_words"]
    nodes = materialize(paths.select("high", "low", *here, F.lit(0).alias("n_ends")).union(
        ends.select("node.high", "node.low", *[F.lit(None).cast("long") for _ in here], F.lit(1)))
        .groupBy("high", "low").agg(
            F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in here[1:]],
            F.count("conv_id").alias("n_convs"), (F.count("conv_id") == F.sum("n_ends")).alias("leaf")))
    return Trie(_with_subtrees(paths, nodes), ends)


def _with_subtrees(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """The columns of ``Trie.nodes`` from the paths of all conversations and the distinct nodes."""
    section = F.floor(F.col("depth") / SECTION)
    placed = nodes.select("conv_id", "depth", F.col("leaf").cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    # what lies in later sections of a path is placed at the end of each section before
    later = placed.where(F.col("depth") >= SECTION).groupBy("conv_id", section.alias("section")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("section"))
    later = later.select(
        "conv_id", "section", F.min("section").over(Window.partitionBy("conv_id")).alias("first"),
        *[F.sum(c).over(onward).alias(c) for c in ("n_leaves", "saved_tokens")])
    before = F.expr("if(section = first, sequence(0L, section - 1), array(section - 1))")
    later = later.select("conv_id", F.explode(before).alias("section"), "n_leaves", "saved_tokens")
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    rows = (paths.select("conv_id", "depth", "high", "low", zero.alias("n_leaves"), zero.alias("saved_tokens"))
            .union(placed.where("n_leaves + saved_tokens > 0").select("conv_id", "depth", none, none, "n_leaves", "saved_tokens"))
            .union(later.select("conv_id", (F.col("section") + 1) * SECTION - 1, none, none, "n_leaves", "saved_tokens")))
    tables = rows.repartition("conv_id", section).sortWithinPartitions("conv_id", "depth", F.col("high").isNull()).mapInArrow(
        _node_tables, "high long, low long, n_leaves long, saved_tokens long")
    inner = nodes.where("depth > 0")
    sums = tables.select("*", zero.alias("n_children")).union(inner.select("parent_high", "parent_low", zero, zero, F.lit(1)))
    sums = sums.groupBy("high", "low").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children")])

    # the root, which may have very many children, is looked up once
    root = nodes.where("depth = 0").first()
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    own = ["high", "low", "conv_id", "depth", "n_convs"]
    top = nodes.where("depth <= 1").select(*own, F.when(F.col("depth") == 1, F.lit(root and root["conv_id"])).cast("long").alias("parent_conv_id"))
    known = top.union(nodes.where("depth > 1").join(parents, ["parent_high", "parent_low"]).select(*own, "parent_conv_id"))
    return known.join(sums, ["high", "low"]).select(
        F.struct("high", "low").alias("node"), "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, over its parts in order."""
    node, state = None, None
    for batch in batches:
        out = []
        for high, low, part in zip(*(batch[c].to_pylist() for c in ("high", "low", "listed"))):
            if (high, low) != node:
                out += [(*node, state.hexdigest())] if node else []
                node, state = (high, low), hashlib.sha256(part.encode())
            else:
                state.update(b"," + part.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["high", "low", "sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], ["high", "low", "sha256"])


def ends_digest(ends: DataFrame) -> DataFrame:
    """``(node, sha256)``: a hash of the ids that end at each node, in order and joined by commas.

    Ids are joined in parts of bounded length first, so the one task that hashes a
    node with very many endings only streams over text.
    """
    group = F.floor(F.col("conv_id") / LISTED)
    parts = ends.groupBy("node.high", "node.low", group.alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("listed"))
    return parts.repartition("high", "low").sortWithinPartitions("high", "low", "part").mapInArrow(
        _hashed, "high long, low long, sha256 string").select(F.struct("high", "low").alias("node"), "sha256")
