"""Model selection: fold scores, candidate summaries, ranks and samplers.

Scores are computed on the cell table: a held-out cell of ``n`` rows with
``pos`` positives contributes ``pos`` correct answers when predicted 1 and
``n - pos`` when predicted 0.  Many candidates are scored in one aggregate
by giving each its own conditional sum.
"""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def correct(pred: Column) -> Column:
    """Correct answers of a cell given its predicted label."""
    return F.when(pred == 1, F.col("pos")).otherwise(F.col("n") - F.col("pos"))


def fold_prediction(models_by_fold: dict, predict) -> Column:
    """Each held-out cell predicted by the model of its own fold."""
    expr = None
    for f, m in models_by_fold.items():
        cond = F.col("fold") == F.lit(f)
        expr = F.when(cond, predict(m)) if expr is None else expr.when(cond, predict(m))
    return expr


def fold_scores(cells: DataFrame, predictions: dict) -> dict:
    """Accuracy per candidate and fold.

    ``predictions`` maps candidate id to a Column giving each cell's
    held-out prediction.  Returns ``{candidate: {fold: (correct, rows)}}``.
    """
    aggs = [F.sum("n").alias("rows")]
    ids = list(predictions)
    aggs += [F.sum(correct(predictions[c])).alias(f"c{i}") for i, c in enumerate(ids)]
    rows = cells.groupBy("fold").agg(*aggs).collect()
    out = {c: {} for c in ids}
    for r in rows:
        for i, c in enumerate(ids):
            out[c][r["fold"]] = (int(r[f"c{i}"]), int(r["rows"]))
    return out


def summarise(scores: dict, k: int = 5):
    """Per candidate: list of fold accuracies, mean and population spread."""
    out = {}
    for c, per_fold in scores.items():
        acc = [per_fold[f][0] / per_fold[f][1] if per_fold.get(f, (0, 0))[1] else float("nan") for f in range(k)]
        mean = float(np.mean(acc))
        std = float(np.sqrt(np.mean((np.array(acc) - mean) ** 2)))
        out[c] = (acc, mean, std)
    return out


def ranks(means: dict, places: int = 10) -> dict:
    """1 + number of candidates with a strictly higher mean (rounded first)."""
    r = {c: round(m, places) for c, m in means.items()}
    return {c: 1 + sum(1 for o in r.values() if o > v) for c, v in r.items()}


def best(means: dict, order, places: int = 10):
    """The candidate with the highest rounded mean; the earliest in ``order`` on a tie."""
    top = max(round(means[c], places) for c in order)
    for c in order:
        if round(means[c], places) == top:
            return c
    return None


def results_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small candidate-level result table (one row per candidate)."""
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- search spaces


def range_values(low: float, high: float, step: float, choices=None):
    """Values of a ``range`` entry: the spelled-out choices when given, else low..high (exclusive)."""
    if choices:
        return [parse_value(c) for c in choices]
    n = int(math.floor((high - low) / step + 1e-9))
    vals = [low + i * step for i in range(n + 1)]
    return [round(v, 10) for v in vals if v < high - 1e-12]


def parse_value(text):
    """Text of a grid value to int, float, bool, None or str."""
    if text is None:
        return None
    t = str(text)
    if t.lower() in ("true", "false"):
        return t.lower() == "true"
    try:
        return int(t)
    except ValueError:
        pass
    try:
        return float(t)
    except ValueError:
        return t


def space_entries(param_grid: DataFrame, space: str):
    """Entries of one search space, ordered by stage and parameter name."""
    rows = param_grid.where(F.col("space") == space).orderBy("stage", "param").collect()
    return [r.asDict() for r in rows]


def entry_values(entry: dict, width: int | None = None, rng: random.Random | None = None):
    """Candidate values of one entry; sampled kinds draw ``draws`` values from ``rng``."""
    kind = entry["kind"]
    if kind == "choice":
        return [parse_value(c) for c in entry["choices"]]
    if kind == "range":
        return range_values(entry["low"], entry["high"], entry["step"], entry["choices"])
    rng = rng or random.Random(42)
    if kind == "log_uniform":
        lo, hi = math.log(entry["low"]), math.log(entry["high"])
        return sorted(math.exp(rng.uniform(lo, hi)) for _ in range(entry["draws"]))
    if kind == "normal_int":
        mean = entry["mean"] if entry["mean"] is not None else math.sqrt(width or 1)
        # Only a count of columns ends at the encoded width; other settings have no bound of their own.
        hi = width if entry["high"] is None and entry["param"] == "max_features" else entry["high"]
        vals = []
        for _ in range(entry["draws"]):
            v = int(rng.gauss(mean, entry["sd"]))
            v = max(v, int(entry["low"]))
            if hi is not None:
                v = min(v, int(hi))
            vals.append(v)
        return vals
    if kind == "early_stopping":
        return {"min_rounds": int(entry["low"]), "max_rounds": int(entry["high"]), "patience": int(entry["step"])}
    raise ValueError(f"unknown kind {kind}")


def grid(space: dict):
    """Full grid of a dict name -> values, names in sorted order, last name fastest."""
    names = sorted(space)
    for combo in product(*[space[n] for n in names]):
        yield dict(zip(names, combo))


def sample(space: dict, n: int, seed: int = 42):
    """``n`` candidates drawn with replacement from each list (repeats act as weights)."""
    rng = random.Random(seed)
    names = sorted(space)
    return [{k: space[k][rng.randrange(len(space[k]))] for k in names} for _ in range(n)]


def params_text(params: dict):
    """A parameter dict as name -> text, for map<string,string> result columns."""
    def fmt(v):
        if v is None:
            return "none"
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, float):
            return repr(round(v, 12))
        return str(v)

    return {k: fmt(v) for k, v in params.items()}
