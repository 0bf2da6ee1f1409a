"""Multinomial naive Bayes fitted from aggregates.

Fitting is one grouped aggregate of per-class feature sums over the cell
table (classes x folds rows).  A fold's training statistics are the totals
minus that fold, so one pass serves every fold and every smoothing value.
The class prior is not smoothed.  Scoring is a JVM-side dot product of the
design vector with literal log-probabilities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NaiveBayesModel:
    log_prior: tuple  # (class 0, class 1)
    log_theta: tuple  # ((d values for class 0), (d values for class 1))

    def log_score(self, c: int, x: Column) -> Column:
        return F.lit(self.log_prior[c]) + dot(x, self.log_theta[c])

    def predict(self, x: Column) -> Column:
        return F.when(self.log_score(1, x) > self.log_score(0, x), 1).otherwise(0).cast("int")


def dot(x: Column, weights) -> Column:
    """Dot product of an ``array<double>`` column with literal weights."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


@dataclass
class ClassSums:
    """Per fold: rows per class ``n[c]`` and feature sums ``s[c]`` (length d)."""

    n: dict
    s: dict

    def total(self, exclude=None):
        folds = [f for f in self.n if f != exclude]
        n = sum((self.n[f] for f in folds), np.zeros(2))
        s = sum((self.s[f] for f in folds), np.zeros_like(next(iter(self.s.values()))))
        return n, s


def class_sums(cells: DataFrame, d: int) -> ClassSums:
    """Per-fold class counts and per-class feature sums from a cell table."""
    neg = F.col("n") - F.col("pos")
    aggs = [F.sum("pos").alias("n1"), F.sum(neg).alias("n0")]
    aggs += [F.sum(F.col("x")[j] * F.col("pos")).alias(f"s1_{j}") for j in range(d)]
    aggs += [F.sum(F.col("x")[j] * neg).alias(f"s0_{j}") for j in range(d)]
    rows = cells.groupBy("fold").agg(*aggs).collect()
    n, s = {}, {}
    for r in rows:
        f = r["fold"]
        n[f] = np.array([float(r["n0"] or 0), float(r["n1"] or 0)])
        s[f] = np.array([[float(r[f"s0_{j}"] or 0) for j in range(d)], [float(r[f"s1_{j}"] or 0) for j in range(d)]])
    return ClassSums(n, s)


def fit_from_sums(n: np.ndarray, s: np.ndarray, alpha: float) -> NaiveBayesModel:
    total = n.sum()
    d = s.shape[1]
    log_prior, log_theta = [], []
    for c in (0, 1):
        log_prior.append(math.log(n[c] / total) if n[c] > 0 else float("-inf"))
        denom = s[c].sum() + alpha * d
        log_theta.append(tuple(math.log((s[c][j] + alpha) / denom) for j in range(d)))
    return NaiveBayesModel(tuple(log_prior), tuple(log_theta))


def fit(cells: DataFrame, d: int, alpha: float) -> NaiveBayesModel:
    sums = class_sums(cells, d)
    n, s = sums.total()
    return fit_from_sums(n, s, alpha)


def fold_models(sums: ClassSums, alpha: float) -> dict:
    """One model per fold, each fitted on every other fold."""
    return {f: fit_from_sums(*sums.total(exclude=f), alpha) for f in sums.n}


def score(rows: DataFrame, model: NaiveBayesModel, x: str = "x", keep=("passenger_id",)) -> DataFrame:
    kept = [c for c in keep if c in rows.columns]
    return rows.select(
        *kept,
        model.log_score(0, F.col(x)).alias("log_score_0"),
        model.log_score(1, F.col(x)).alias("log_score_1"),
        model.predict(F.col(x)).alias("survived"),
    )
