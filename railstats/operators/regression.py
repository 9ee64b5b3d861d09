"""Ordinary least squares over rows of any number.

Spark sums the products of every two terms; the driver then solves a system
with as many unknowns as there are terms, however many rows there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = "term string, estimate double, std_error double, n bigint"
#: A term counts as a combination of earlier ones when they leave less than this share of it.
DEPENDENT = 1e-10


def solve(products: np.ndarray, with_y: np.ndarray, yy: float, n: int) -> list[tuple[float | None, float | None]]:
    """``(estimate, standard error)`` of each term from the sums of products.

    Terms that earlier terms determine get None.  Standard errors are None when
    no residual degree of freedom is left.
    """
    scale = np.sqrt(np.diag(products))
    unit = np.where(scale > 0, scale, 1)
    products, with_y = products / np.outer(unit, unit), with_y / unit
    kept: list[int] = []
    for j in np.flatnonzero(scale > 0):
        inner, cross = products[np.ix_(kept, kept)], products[kept, j]
        if 1 - cross @ np.linalg.solve(inner, cross) > DEPENDENT:
            kept.append(int(j))
    inverse = np.linalg.inv(products[np.ix_(kept, kept)])
    estimates = inverse @ with_y[kept]
    spare = n - len(kept)
    variance = max(0.0, yy - estimates @ with_y[kept]) / spare if spare else None
    out: list[tuple[float | None, float | None]] = [(None, None)] * len(scale)
    for j, estimate, spread in zip(kept, estimates, np.diag(inverse)):
        error = None if variance is None else float(np.sqrt(variance * spread) / unit[j])
        out[j] = float(estimate / unit[j]), error
    return out


def least_squares(groups: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """``(term, estimate, std_error, n)`` for each of ``terms``, fitted in their order.

    Each row of ``groups`` stands for ``n`` observations with equal terms, whose
    values sum to ``y`` and their squares to ``yy``.  No observations give no rows.
    """
    size = len(terms)
    known = groups.select("n", "y", "yy", *[t.cast("double").alias(f"x{i}") for i, t in enumerate(terms.values())])
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = known.agg(
        F.sum("n"), F.sum(F.col("yy").cast("double")), *[F.sum(F.col("y") * F.col(f"x{i}")) for i in range(size)],
        *[F.sum(F.col("n") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in upper]).first()
    n, yy = sums[0], sums[1]
    if not n:
        return groups.sparkSession.createDataFrame([], RESULT)
    products = np.zeros((size, size))
    for (i, j), value in zip(upper, sums[2 + size:]):
        products[i, j] = products[j, i] = value
    fitted = solve(products, np.array(sums[2: 2 + size], float), yy, n)
    return groups.sparkSession.createDataFrame([(name, *pair, n) for name, pair in zip(terms, fitted)], RESULT)
