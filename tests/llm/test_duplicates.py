"""Deduplication operators against brute-force versions on small made-up rows."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from corpus import frame, rows, sentence

from railstats.llm import suffix_dedup
from railstats.llm.components import connected_components
from railstats.llm.line_dedup import remove_repeated_lines
from railstats.llm.ngram_join import similar_documents
from railstats.llm.paragraph_dedup import repeated_paragraphs
from railstats.llm.similar_sets import linked_families
from railstats.llm.suffix_dedup import anchors, decoded, front_coded, merged, remove_repeated_strings


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes(links, nodes):
    root = {n: n for n in nodes}
    for a, b in links:
        a, b = sorted((root[a], root[b]))
        root = {n: a if r == b else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similarity_join_equals_all_pairs(spark, size, percent):
    sets = {r[0]: shingles(r[1], size) for r in rows()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = classes(links, sets)
    found = {r[0]: (r[1], r[2]) for r in similar_documents(frame(spark), shingle_words=size, percent=percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent, words", [(4, 85, 9), (5, 80, 8)])
@pytest.mark.parametrize("extended", [1, 30])
def test_a_short_text_links_with_its_extensions(spark, size, percent, words, extended):
    """The shingles of the short text are rare with one extension and frequent with thirty."""
    texts = []
    for group in range(20):
        short = " ".join(f"g{group}w{n}" for n in range(words))
        texts += [short, *(f"{short} more{n}" for n in range(extended))]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              shingle_words=size, percent=percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % (extended + 1) for i in range(len(texts))}


def test_large_family_keeps_every_link(spark):
    """Sets around a common core, dealt over several blocks, link as all pairs do."""
    pick = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([np.arange(40)[pick.random(40) > 0.06], 1000 + pick.integers(0, 4000, k % 5)])).tolist()
            for k in range(600)]
    table = spark.createDataFrame(list(enumerate(sets)), "set_id long, elements array<long>")
    found = {r[0]: r[1] for r in linked_families(table.selectExpr("set_id", "0L family"), table, 85).collect()}
    member = np.zeros((600, 5000), np.float32)
    for i, s in enumerate(sets):
        member[i, s] = 1
    common, size = member @ member.T, member.sum(1)
    similar = 100 * common >= 85 * (size[:, None] + size - common)
    label = np.arange(600)
    while not (new := np.where(similar, label, 600).min(1)).tolist() == label.tolist():
        label = new
    assert {i: found.get(i, i) for i in range(600)} == dict(enumerate(label.tolist()))


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_repeated_strings_equal_a_set_of_all_windows(spark):
    seen, expected = set(), {}
    for id, text, *_ in rows():
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        expected[id] = (len(data), bytes(b for i, b in enumerate(data) if i not in gone))
    found = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in remove_repeated_strings(frame(spark)).collect()}
    assert found == expected


def test_many_surroundings_of_one_passage_keep_their_own_names():
    """The texts differ only at their ends, far enough from the anchors that their near halves agree."""
    passage = sentence(5, 20)[:60].encode()
    texts = 300_000
    data = np.frombuffer(b"".join(passage + b"%08d" % n for n in range(texts)), np.uint8)
    seen, names = set(), set()
    for a in range(0, texts, 20_000):
        piece = data[a * 68: (a + 20_000) * 68]
        _, mark, context, _, first, last, _ = anchors(piece, np.arange(20_001) * 68, 50)
        seen.update((m, piece[x: y + 50].tobytes()) for m, x, y in zip(mark.tolist(), first, last))
        names.update(zip(mark.tolist(), context.tolist()))
    assert len(seen) > texts and len(names) == len(seen)


def test_short_texts_are_hashed_together(monkeypatch):
    calls = []
    monkeypatch.setattr(suffix_dedup, "anchors", lambda *args: calls.append(args) or anchors(*args))
    batch = pa.RecordBatch.from_arrays([pa.array([sentence(n, 20) for n in range(50)]), pa.array([[2]] * 50)], ["text", "shared"])
    assert [row for row, *_ in suffix_dedup._chosen(batch, 50)] == list(range(50)) and len(calls) == 1


def test_loser_tree_merges_front_coded_runs_in_order():
    pick = np.random.default_rng(1)
    runs = []
    for size in (1, 50, 7, 300, 20):
        lines = sorted(bytes(x) for x in pick.integers(97, 99, (size, 12), dtype=np.uint8))
        runs.append(lines)
    coded = [front_coded(np.frombuffer(b"".join(r), np.uint8).reshape(-1, 12)) for r in runs]
    out = list(merged([decoded(*c, 12) for c in coded]))
    assert [s for _, s in out] == sorted(s for r in runs for s in r)
    for (_, before), (n, now) in zip(out, out[1:]):
        assert n == next((i for i in range(12) if before[i] != now[i]), 12)


def test_lines_repeated_in_runs_go_and_first_copies_stay(spark):
    found = {r["doc_id"]: r for r in remove_repeated_lines(frame(spark)).collect()}
    texts = {r[0]: r[1] for r in rows()}
    assert found[6]["text"] == texts[6] and found[7]["text"] == ""
    assert found[8]["text"] == texts[8].split("\n")[0] and found[9]["text"] == texts[9].split("\n")[-1]
    assert found[0]["text"] is None and found[21]["text"] == texts[21]
    left = {line for r in found.values() for line in (r["text"] or "").split("\n")}
    assert {line for t in texts.values() for line in (t or "").split("\n")} <= left | {""}


def test_a_long_line_goes_without_a_repeated_neighbour(spark):
    line, short = sentence(70, 60), "a short line"
    texts = [f"first\n{line}\n{short}", line, f"other\n{line}\n\nend", short, "漢字" * 40, "漢字" * 40]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate([texts[0], "", "other\n\nend", short, texts[4], ""]))


def test_paragraphs_that_nearly_repeat_go_after_the_first(spark):
    found = {r["doc_id"]: r for r in repeated_paragraphs(frame(spark)).collect()}
    assert len(found) == len(rows())
    assert found[6]["n_removed"] == 0 and found[7]["removed"] == [0, 1, 2, 3, 4, 5] and found[7]["sources"] == [6]
    assert found[8]["removed"] == [1, 2, 3, 4] and found[11]["removed"] == [0] and found[0]["n_paragraphs"] == 0


def test_a_passage_is_found_within_longer_and_over_shorter_lines(spark):
    """Any 39 shared words in a row hold a gram of 20 that is compared."""
    unique = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = unique("s", 50)
    wrapped = "\n".join(" ".join(shared.split()[i:i + 10]) for i in range(0, 50, 10))
    texts = [f"{unique('a', 80)} {shared} {unique('b', 70)}", f"{unique('c', 90)} {shared} {unique('d', 60)}",
             f"{unique('e', 5)}\n{wrapped}\n{unique('f', 7)}", unique("g", 200), None]
    found = {r["doc_id"]: r for r in repeated_paragraphs(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for id, start in ((1, 90), (2, 5)):
        spans = found[id]["passages"]
        assert spans and all(start <= s["start"] <= s["end"] - 20 <= start + 30 and s["source"] == 0 for s in spans)
    assert [found[id]["passages"] for id in (0, 3, 4)] == [[], [], []]


@pytest.mark.parametrize("operator", [similar_documents, remove_repeated_strings, remove_repeated_lines, repeated_paragraphs])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(frame(spark, [])).collect() == []
