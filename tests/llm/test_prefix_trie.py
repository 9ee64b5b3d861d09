"""The conversation trie against a plain one on made-up turns."""

import hashlib

import numpy as np
import pyarrow as pa

from railstats.llm import prefix_trie
from railstats.llm.prefix_trie import conversation_trie, ends_digest, node_slots

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def plain(turns, more=()):
    """{(conv_id, depth): (parent, members, children, leaves, saved words)} by following every turn."""
    said = {c: [] for c in [*more, *(t[0] for t in turns if t[0] is not None)]}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    nodes, ids = [[None, 0, 0, []]], {}
    for conv in sorted(said):
        at = 0
        nodes[0][3].append(conv)
        for *_, role, text in sorted(said[conv]):
            if (at, role, text) not in ids:
                ids[at, role, text] = len(nodes)
                nodes.append([at, nodes[at][1] + 1, len(text.split()), []])
            at = ids[at, role, text]
            nodes[at][3].append(conv)
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    for n in reversed(range(len(nodes))):
        parent, _, words, members = nodes[n]
        leaves[n] += not children[n]
        saved[n] += (len(members) - 1) * words
        if parent is not None:
            children[parent] += 1
            leaves[parent] += leaves[n]
            saved[parent] += saved[n]
    return {(m[0], d): (None if p is None else nodes[p][3][0], len(m), children[n], leaves[n], saved[n])
            for n, (p, d, _, m) in enumerate(nodes) if m}


def found(spark, turns, more=()):
    ids = spark.createDataFrame([(i,) for i in more], "conv_id long") if more else None
    trie = conversation_trie(spark.createDataFrame(turns, TURNS), ids)
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"])
            for r in trie.nodes.collect()}


def test_odd_turns_equal_a_plain_trie(spark):
    # the turns are made up for the test
    say = lambda conv, *texts: [(conv, i, "user", t, "clash", "clash") for i, t in enumerate(texts)]
    turns = [*say(1, "hello there", "a b", "c"), *say(2, "hello there", "a b", "d e f"), *say(5, "hello there", "a b", "c"),
             *say(6, "hello there"), *say(7, "hello there"), *say(8, None, ""), *say(9, "", None), *say(10, "word " * 50_000),
             (11, None, None, "first", None, None), (11, 3, None, "last", None, None), (None, 1, "user", "x", None, None),
             (12, 1, "user", "again", None, None), (12, 1, "user", "again", None, None), (12, 1, "user", "again", None, None),
             (13, 1, "ab", "c", None, None), (14, 1, "a", "bc", None, None)]
    assert found(spark, turns, [20, 3]) == plain(turns, [20, 3])
    assert found(spark, []) == {}
    assert found(spark, [(None, 1, "user", "x", None, None)]) == {}


def test_a_very_long_conversation_is_split_over_tasks(spark):
    """Two conversations share 9,000 turns, which spread over tasks and over several sections."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = [(c, i, "user", f"turn {i % 7}", None, None) for c in (4, 2) for i in range(9000)]
        turns += [(2, i, "user", "other end", None, None) for i in range(9000, 9100)]
        turns += [(3, i, "user", f"turn {i % 7}", None, None) for i in range(4500)] + [(1, 0, "user", "turn 0", None, None)]
        assert found(spark, turns) == plain(turns)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_each_distinct_digest_gets_one_slot():
    pick = np.random.default_rng(2)
    digests = pick.integers(0, 40, (3000, 2))
    slots, size = node_slots(digests)
    assert size == len(np.unique(digests, axis=0)) == slots.max() + 1
    assert len({(s, *d) for s, d in zip(slots.tolist(), digests.tolist())}) == size
    assert node_slots(digests[:0])[1] == 0


def test_node_tables_end_between_sections(monkeypatch):
    """Sums do not depend on how many rows a table takes."""
    rows = [(c, d, 10 * c * (d > 1) + d, 0, 0) for c in range(6) for d in range(5)]
    rows = [r for c, d, h, *_ in rows for r in [(c, d, h, 1, 0, 0)] + [(c, d, None, None, 1, c)] * (d == 4)]
    names = ["conv_id", "depth", "high", "low", "n_leaves", "saved_tokens"]
    table = pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
    def sums(limit):
        monkeypatch.setattr(prefix_trie, "TABLE_ROWS", limit)
        total = {}
        for batch in prefix_trie._node_tables(iter(table.to_batches(max_chunksize=4))):
            for high, _, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = total.get(high, (0, 0))
                total[high] = (a + leaves, b + saved)
        return total
    assert sums(1) == sums(7) == sums(10**6) and sums(7)[0] == (6, 15)


def test_ids_at_an_end_are_hashed_in_order(spark):
    ids = [*range(9_990, 31_000, 3), 5]
    ends = spark.createDataFrame([(i, (1, 2)) for i in reversed(ids)] + [(-7, (3, 4))],
                                 "conv_id long, node struct<high: long, low: long>")
    hashes = {r["node"]["high"]: r["sha256"] for r in ends_digest(ends).collect()}
    assert hashes == {1: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest(), 3: hashlib.sha256(b"-7").hexdigest()}
