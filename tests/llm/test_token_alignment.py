"""Alignments against a plain version that compares the bytes up to every token."""

import os
from collections import Counter

from corpus import frame, rows, sentence
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railstats.llm.token_alignment import Aligner, align, align_tokens


def plain(texts, byte_file, piece_file):
    """{id: (tokens of each side, groups, links)} and how often each pair is linked."""
    tokenizer, model = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    tokenizer.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    out, counts = {}, Counter()
    for id, text in texts.items():
        a, b = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or "")
        spelled_a = [bytes(value[c] for c in tokenizer.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == b" " + text.encode():
            out[id] = (0, 0, "", [])
            continue
        ends_a, ends_b = ([len(b"".join(s[:n + 1])) for n in range(len(s))] for s in (spelled_a, spelled_b))
        shared, groups, links, at = sorted(set(ends_a) & set(ends_b)), [], [], 0
        for end in shared:
            x, y = ([i for i, e in zip(ids, ends) if at < e <= end] for ids, ends in ((a, ends_a), (b, ends_b)))
            groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
            links.append((x[-1], y[-1]))
            at = end
        counts.update(links)
        out[id] = (len(a), len(b), ";".join(groups), links)
    return out, counts


def test_alignment_equals_plain_python(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    odd = ["ends <|endoftext|> here </s> <unk>", "two  spaces ", " leads\n\tand more", "▁ is no space", "\U00020000 𝒳 漢字 ﬁ Å", "x　y z"]
    data = [r for r in rows() if r[0] not in (10, 11, 12)] + [(90 + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
    data += [(80, sentence(80, 400), None, None, None, None, None)]
    expected, counts = plain({r[0]: r[1] for r in data}, *files)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    found = {r[0]: r for r in align_tokens(frame(spark, data), *files).collect()}
    assert len(found) == len(data)
    for id, (n_a, n_b, groups, links) in expected.items():
        assert tuple(found[id])[1:] == (n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)), id
    assert align_tokens(frame(spark, []), *files).collect() == []
    twice = align_tokens(spark.createDataFrame([(None, "same text")] * 2, "doc_id long, text string"), *files).collect()
    assert len(twice) == 2 and {r["count_sum"] for r in twice} == {2 * r["n_links"] for r in twice}


def test_shared_ends():
    assert align([2, 1, 3], [3, 1, 2]) == [(2, 1), (3, 3)]
    assert align([4], [1, 3]) == [(1, 2)] and align([1, 1], [2]) == [(2, 1)] and align([2], [1]) == []


def test_a_text_is_aligned_as_a_whole():
    aligner = Aligner([b" a", b"b", b" c"], [b" ", b"ab", b" c"])
    links, groups = aligner(b" ab c c", [0, 1, 2, 2], [0, 1, 2, 2])
    assert groups == "0,1|0,1;2|2;2|2" and links.tolist() == [1 << 32 | 1, 2 << 32 | 2, 2 << 32 | 2]
    assert aligner(b" ab", [0, 1], [2]) is None and aligner(b" ab", [], []) is None
