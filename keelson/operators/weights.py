"""Class-balancing row weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(df: DataFrame, label: str = "survived") -> dict:
    """Rows per class (a table of one row per class)."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weight_expr(counts: dict, label: str = "survived", n_classes: int = 2):
    """Weight ``n / (n_classes * n_c)`` of a row of class ``c`` as a literal ``when`` chain."""
    n = sum(counts.values())
    expr = None
    for c, nc in counts.items():
        w = F.lit(n / (n_classes * nc))
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, w) if expr is None else expr.when(cond, w)
    return expr


def balanced_weights(df: DataFrame, label: str = "survived", n_classes: int = 2) -> DataFrame:
    """Add ``weight`` so each class carries the same total weight; weights sum to n."""
    counts = class_counts(df, label)
    return df.withColumn("weight", balanced_weight_expr(counts, label, n_classes).cast("double"))
