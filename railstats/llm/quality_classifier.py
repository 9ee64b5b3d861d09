"""A quality score for texts: an additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so has each chosen pair of
features.  The tables are learned by cyclic boosting: shallow trees are fitted
to the remaining error, one feature after the other, and added up.  A score is
the sum of one entry from each table, so it can be explained, and a whole batch
is scored by array additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.llm.arrow_text import steps, utf8, word_hashes
from railstats.session import materialize

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "breaks": b"\n",
    "stops": b".,;:?", "exclamations": b"!", "pipes": b"|", "symbols": b"#*$%&<>@\\^~{}[]=+_/",
}
FEATURES = ("words", "word_bytes", "distinct_words", "repeated_neighbours", "distinct_triples", *_CLASSES)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text: its log length, then ratios to words or bytes."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), len(FEATURES)), np.float32)
    for a, b in steps(offsets):
        at = offsets[a: b + 1] - offsets[a]
        piece = data[offsets[a]: offsets[b]]
        size = np.maximum(np.diff(at), 1)
        for k, members in enumerate(_CLASSES.values(), len(FEATURES) - len(_CLASSES)):
            table = np.zeros(256, bool)
            table[list(members)] = True
            ends = np.searchsorted(np.flatnonzero(table[piece]), at)
            out[a:b, k] = np.diff(ends) / size
        words, bounds = word_hashes(piece, at)
        for i, (x, y) in enumerate(zip(bounds[:-1], bounds[1:]), a):
            if y > x:
                w, n = words[x:y], y - x
                triples = w[2:] + w[1:-1] * np.uint64(3) + w[:-2] * np.uint64(7)
                out[i, :5] = (np.log1p(n), (at[i - a + 1] - at[i - a]) / n, len(np.unique(w)) / n,
                              np.count_nonzero(w[1:] == w[:-1]) / n, len(np.unique(triples)) / max(1, len(triples)))
    return out


@dataclass
class AdditiveModel:
    """``edges`` cut each feature into bins; ``tables`` and ``pairs`` hold what each bin adds."""

    bias: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.bias)
        if self.edges:
            at = self.bins(features)
            for j, table in enumerate(self.tables):
                total += table[at[:, j]]
            for (i, j), table in self.pairs.items():
                total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def _best_cut(error: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """(gain, first bin of the right part) of the best split of a row of bins."""
    e, w = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
    if not len(e):
        return 0.0, 0
    gain = e**2 / (w + 1) + (error.sum() - e) ** 2 / (weight.sum() - w + 1) - error.sum() ** 2 / (weight.sum() + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(error: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """What a tree of up to ``depth`` splits in a row adds to each bin."""
    gain, cut = _best_cut(error, weight)
    if not depth or gain <= 1e-9:
        return np.full(len(error), error.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(error[:cut], weight[:cut], depth - 1), _tree(error[cut:], weight[cut:], depth - 1)])


def _grid_tree(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A split of the first feature with a split of the second on either side: (gain, additions)."""
    _, cut = _best_cut(error.sum(1), weight.sum(1))
    added, gain = np.zeros_like(error), 0.0
    for side in (slice(0, cut), slice(cut, None)):
        e, w = error[side].sum(0), weight[side].sum(0)
        if len(error[side]):
            added[side] = _tree(e, w, 1)
            gain += _best_cut(e, w)[0]
    return gain, added


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15,
        bins: int = 32, pairs: int = 5) -> AdditiveModel:
    """Learn from labelled rows.  Without both labels, every text gets their smoothed mean."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(bias=float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in features.T]
    at = model.bins(features)
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    total = np.full(len(labels), model.bias)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    def summed(j: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(at[:, j], values, sizes[j])

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(at[:, i] * sizes[j] + at[:, j], values, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j])

    for _ in range(rounds):
        for j in range(len(sizes)):
            error, weight = gradients()
            step = rate * _tree(summed(j, error), summed(j, weight), 2)
            model.tables[j] += step
            total += step[at[:, j]]
    error, weight = gradients()
    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda p: -_grid_tree(grid(*p, error), grid(*p, weight))[0])
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            error, weight = gradients()
            step = rate * _grid_tree(grid(i, j, error), grid(i, j, weight))[1]
            table += step
            total += step[at[:, i], at[:, j]]
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_features(batch["text"])
        flat = pa.array(values.ravel(), pa.float32())
        ends = pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32())
        yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(ends, flat)], ["id", "features"])


def _scored(model: AdditiveModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(values))], ["id", "score"])
    return run


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id",
                  text: str = "text", max_training_rows: int = 50_000) -> DataFrame:
    """``(id, score)`` of every document: how likely its label is 1.

    The model is fitted on the driver to at most ``max_training_rows`` labelled
    documents, chosen by a hash of their ids; every document is scored by the
    executors.  Only the text is looked at, never ids or other columns.  Null and
    empty texts are scored by the features of an empty text.  Labels that are
    null or lack a document are left out, and a repeated row is scored again.
    """
    kind = documents.schema[id].dataType.simpleString()
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"))
    features = materialize(rows.mapInArrow(_measured, f"id {kind}, features array<float>"))
    known = labels.select(labels[id].alias("id"), labels[label].cast("double").alias("label")).where("label is not null")
    sample: pd.DataFrame = features.join(known, "id").orderBy(F.xxhash64("id"), "label").limit(max_training_rows).select(
        "features", "label").toPandas()
    learned = np.stack(sample["features"].to_numpy()) if len(sample) else np.zeros((0, len(FEATURES)), np.float32)
    model = fit(learned, sample["label"].to_numpy(np.float64))
    return features.mapInArrow(_scored(model), f"id {kind}, score double").withColumnRenamed("id", id)
