"""Packing documents into training sequences of a fixed length.

Documents are tokenised once, joined end to end and cut into windows.  Each
task keeps a running count of its own tokens; a prefix sum over the totals of
the tasks then gives every document its place in the whole corpus, so nothing
is sorted or shuffled and only the last sequence has padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railstats.session import broadcast_if_small, new_run_dir

#: Texts that a task holds with their ids at a time.
STEP_ROWS = 200


#: How byte-level tokenizers with the usual settings cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Token bytes by id, if ids follow the order of the merges; else None.

    Vocabulary files write a byte that does not print as the next free character
    from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    vocabulary = model["vocab"]
    if [vocabulary.get(m) for m in merges] != list(range(256, 256 + len(merges))):
        return None
    return {bytes(byte_of[c] for c in token): vocabulary[token] for token in [*byte_of, *merges]}


class Encoder:
    """Ids of texts by a tokenizer file.

    Byte-level tokenizers take a quicker encoder with the same merges.  Texts
    that contain the file's special tokens, and other kinds of tokenizer, take the
    file's own encoder.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.quick = Tokenizer.from_file(path), None
        with open(path, encoding="utf-8") as file:
            plan = json.load(file)
        pre = plan.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in plan.get("added_tokens", [])]
        if (plan.get("normalizer") is None and pre.get("type") == "ByteLevel"
                and pre.get("use_regex", True) and not pre.get("add_prefix_space")
                and (ranks := _merge_ranks(plan["model"]))):
            import tiktoken

            self.quick = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN,
                                           mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, text: str) -> list[int]:
        if self.quick and not any(token in text for token in self.special):
            return self.quick(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _tokenised(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before, part = Encoder(path), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, batch.num_rows, STEP_ROWS):
                rows = batch.slice(first, STEP_ROWS)
                # copies of a text within a step are encoded once
                texts = [text or "" for text in rows["text"].to_pylist()]
                ids = {text: np.array([*encode(text), end_id], "<u4") for text in dict.fromkeys(texts)}
                sizes = np.array([len(ids[text]) for text in texts])
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                # two bytes an id where the vocabulary allows it
                packed = {t: (x.astype("<u2") if x.max() < 65536 else x).tobytes() for t, x in ids.items()}
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array(np.full(len(texts), part), pa.int32()), pa.array(starts),
                     pa.array(sizes), pa.array([packed[text] for text in texts], pa.binary())],
                    ["id", "part", "before", "tokens", "ids"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id, at, n, ids in zip(batch["id"].to_pylist(), batch["at"].to_pylist(),
                                      batch["tokens"].to_pylist(), batch["ids"].to_pylist()):
                wide = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4")
                cuts = [0, *range(length - at % length, n, length), n]
                rows += [(id, a, b - a, n, (at + a) // length, (at + a) % length, wide[a:b].tobytes())
                         for a, b in zip(cuts[:-1], cuts[1:])]
            if rows:
                names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                kinds = [batch["id"].type, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return run


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
         id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Returns ``(id, start, length, doc_tokens, sequence_id, offset, ids)``: the
    piece holds the tokens of its document from ``start`` on and lies at
    ``offset`` in its sequence; ``ids`` has them as little-endian 32-bit
    numbers.  ``end_id`` follows each document, so a null or empty text is one
    token.  Documents keep the order in which they are read; a repeated row is
    packed again, and null ids stay null.  ``tokenizer`` is a file that all
    executors can open.
    """
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"))
    kind = documents.schema[id].dataType.simpleString()
    spark, stored = documents.sparkSession, new_run_dir(documents.sparkSession, "tokens")
    (rows.mapInArrow(_tokenised(tokenizer, end_id), f"id {kind}, part int, before long, tokens long, ids binary")
     .write.option("compression", "zstd").parquet(stored))
    tokens = spark.read.parquet(stored)
    # one row for each task of the first pass
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("base"))
    placed = tokens.join(broadcast_if_small(bases), "part").select("id", (F.col("base") + F.col("before")).alias("at"), "tokens", "ids")
    return placed.mapInArrow(_cut(length), f"id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                             "offset long, ids binary").withColumnRenamed("id", id)
