"""Which tokens of two tokenizers go together, over a whole corpus.

Both tokenizers encode each text in full.  Where tokens of both end at the same byte, a group of
tokens ends.  The ends of all tokens of a text are compared at once, so a text of words never seen
before takes no longer than any other.  That both sequences spell the text is verified for every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.llm.packing import Encoder
from railstats.session import new_run_dir

#: Texts that a task holds with their tokens at a time.
STEP_ROWS = 100
#: The quick encoder may cut characters from here on in other places than the tokenizer file does.
FAR_CHARACTERS = re.compile("[\U00020000-\U0010ffff]")


class ByteTokens:
    """Ids and token bytes of a byte-level tokenizer file; special tokens in texts are ordinary text."""

    def __init__(self, path: str):
        encoder = Encoder(path)
        encoder.tokenizer.encode_special_tokens = True
        self.encoder = encoder
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # a byte that does not print is written as the next free character from 256 on
        hidden = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, id in vocabulary.items():
            self.bytes[id] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()

    def __call__(self, texts: list[str]) -> list[list[int]]:
        quick, whole = self.encoder.quick, self.encoder.tokenizer
        return [quick(t) if quick and not FAR_CHARACTERS.search(t) else whole.encode(t, add_special_tokens=False).ids for t in texts]


class PieceTokens:
    """Ids and token bytes of a piece model, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of two sequences with these sizes end together, as numbers of tokens of each up to there."""
    here, there = np.cumsum(first), np.cumsum(second)
    at = np.searchsorted(there, here)
    same = there[np.minimum(at, len(there) - 1)] == here
    return np.flatnonzero(same) + 1, at[same] + 1


def align(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """``shared_ends`` as pairs."""
    return list(zip(*(ends.tolist() for ends in shared_ends(np.array(first), np.array(second)))))


class Aligner:
    """Links and groups of the tokens of two vocabularies."""

    def __init__(self, first: list[bytes], second: list[bytes]):
        self.bytes = first, second
        self.sizes = tuple(np.array([len(t) for t in tokens]) for tokens in self.bytes)
        self.ids = max(len(first), len(second))
        # each id as written inside a group, before the second side, and at the end of a group
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def __call__(self, text: bytes, first: list[int], second: list[int]) -> tuple[np.ndarray, str] | None:
        """The links and the listed groups of a text; None if its tokens do not spell it."""
        if any(b"".join(map(tokens.__getitem__, ids)) != text for tokens, ids in zip(self.bytes, (first, second))):
            return None
        a, b = np.array(first), np.array(second)
        to_a, to_b = shared_ends(self.sizes[0][a], self.sizes[1][b])
        links = a[to_a - 1] << 32 | b[to_b - 1]
        # a group's first tokens follow the second ones of all groups before it
        places_a = np.arange(len(a)) + np.repeat(np.append(0, to_b[:-1]), np.diff(to_a, prepend=0))
        places_b = np.arange(len(b)) + np.repeat(to_a, np.diff(to_b, prepend=0))
        a[to_a - 1] += self.ids
        b[to_b - 1] += 2 * self.ids
        order = np.empty(len(a) + len(b), np.int64)
        order[places_a], order[places_b] = a, b
        return links, "".join(map(self.written.__getitem__, order.tolist()))[:-1]


def _aligned(byte_file: str, piece_file: str, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = ByteTokens(byte_file), PieceTokens(piece_file)
        aligner = Aligner(*(t.bytes for t in tokenizers))
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_ROWS):
                rows = batch.slice(start, STEP_ROWS)
                texts = rows["text"].to_pylist()
                # copies of a text within a step are aligned once
                distinct = [t for t in dict.fromkeys(texts) if t]
                found = {None: (0, 0, "", b"", b""), "": (0, 0, "", b"", b"")}
                for text, a, b in zip(distinct, tokenizers[0]([" " + t for t in distinct]), tokenizers[1](distinct)):
                    aligned = aligner(b" " + text.encode(), a, b)
                    if aligned is None:
                        found[text] = found[None]
                        continue
                    links, groups = aligned
                    pairs, times = np.unique(links, return_counts=True)
                    found[text] = (len(a), len(b), hashlib.sha256(groups.encode()).hexdigest() if digest else groups,
                                   pairs.tobytes(), times.astype(np.int32).tobytes())
                columns = zip(*(found[text] for text in texts))
                kinds = (pa.int64(), pa.int64(), pa.large_string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], *(pa.array(c, k).cast(pa.string()) if k == pa.large_string() else pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["id", "n_first", "n_second", "groups", "pairs", "times"])
    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often this task's texts link each pair; there are few pairs, so they fit in memory."""
    total: dict[int, int] = {}
    pairs, times, size = [], [], 0
    def add():
        if pairs:
            distinct, back = np.unique(np.concatenate(pairs), return_inverse=True)
            for pair, n in zip(distinct.tolist(), np.bincount(back, np.concatenate(times)).astype(int).tolist()):
                total[pair] = total.get(pair, 0) + n
    for batch in batches:
        pairs.append(np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int64))
        times.append(np.frombuffer(b"".join(batch["times"].to_pylist()), np.int32))
        size += len(pairs[-1])
        if size > 4_000_000:
            add()
            pairs, times, size = [], [], 0
    add()
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["pair", "n"])


def _judged(table):
    """For each text, the links whose pair is the most frequent one of its second token, and the sum of counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = table.value
        for batch in batches:
            out = []
            for pairs, times in zip(batch["pairs"].to_pylist(), batch["times"].to_pylist()):
                at, times = np.searchsorted(known, np.frombuffer(pairs, np.int64)), np.frombuffer(times, np.int32).astype(np.int64)
                out.append((int(times.sum()), int(times[best[at]].sum()), int((times * counts[at]).sum())))
            links = [pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "n_first", "n_second", "groups")), *links],
                                             ["id", "n_first", "n_second", "groups", "n_links", "n_best", "count_sum"])
    return run


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, id: str = "doc_id", text: str = "text",
                 digest: bool = False) -> DataFrame:
    """``(id, n_first, n_second, groups, n_links, n_best, count_sum)`` for each row of ``documents``.

    The tokenizers are a byte-level one, which gets each text with a space before it, and a piece model, which
    adds that space itself.  ``groups`` lists the shortest runs of tokens that spell the same bytes in
    both, such as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` its SHA-256.  The last tokens of a group
    are linked.  A pair of ids counts as often as it is linked in the corpus; ``count_sum`` adds the counts
    of a text's links, and ``n_best`` of them are the most frequent ones of their second id, ties
    included.  Null and empty texts, and texts that the tokens of either side do not spell, have no
    tokens and an empty ``groups``.  Each row gives one row, repeated ones and null ids too.

    All tasks get the table of pairs.  Of two tokens that end together, the shorter one is the end of the
    longer, so there are at most as many pairs as both vocabularies have bytes: some 600,000 for 80,000 tokens.
    """
    spark, stored = documents.sparkSession, new_run_dir(documents.sparkSession, "alignment")
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"))
    kind = documents.schema[id].dataType.simpleString()
    head = f"id {kind}, n_first long, n_second long, groups string"
    rows.mapInArrow(_aligned(byte_file, piece_file, digest), f"{head}, pairs binary, times binary").write.option(
        "compression", "zstd").parquet(stored)
    aligned = spark.read.parquet(stored)
    counts = aligned.select("pairs", "times").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).orderBy("pair").toArrow()
    pairs, times = counts["pair"].to_numpy(), counts["n"].to_numpy()
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, times)
    table = spark.sparkContext.broadcast((pairs, times, times == most[pairs & 0xFFFFFFFF]))
    return aligned.mapInArrow(_judged(table), f"{head}, n_links long, n_best long, count_sum long").withColumnRenamed("id", id)
