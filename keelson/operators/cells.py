"""Pattern cells: the compressed, exact input of every model fit.

All features are categorical, so encoded rows repeat heavily.  One grouped
aggregate (map-side combined) turns any number of rows into a table of
distinct patterns per fold with their row and positive counts.  Its size is
bounded by the dictionary (the product of level counts times folds), not by
the data, and it stays a distributed table.

Deterministic fits (naive Bayes, logistic regression, nearest neighbours)
are exact on cells.  Row sampling for trees is drawn per cell from the
binomial law, or the Poisson law for bootstrap samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.encoding import CategoryDictionary, level_index


def pattern_key(dictionary: CategoryDictionary) -> Column:
    """Array of per-feature level indices (-1 for NULL or unseen): a null-safe join key."""
    return F.array(*[F.coalesce(level_index(dictionary, f), F.lit(-1)) for f in dictionary.features])


def fold_cells(rows: DataFrame, dictionary: CategoryDictionary, label: str = "survived", fold: str | None = "fold") -> DataFrame:
    """Group encoded rows into ``(key, fold, n, pos, x)`` cells.

    ``n`` is the row count of the cell and ``pos`` its positives; ``fold``
    is -1 when ``rows`` carries no fold column.
    """
    fold_col = F.col(fold) if fold and fold in rows.columns else F.lit(-1)
    key = F.col("key") if "key" in rows.columns else pattern_key(dictionary)
    keyed = rows.select(key.alias("key"), fold_col.cast("int").alias("fold"), F.col(label).alias("__y"))
    cells = keyed.groupBy("key", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("__y") == 1, 1)).alias("pos")
    )
    return cells.withColumn("x", key_vector(dictionary))


def key_vector(dictionary: CategoryDictionary, key: str = "key") -> Column:
    """The 0/1 design vector rebuilt from a pattern key (drop-first aware)."""
    parts = []
    for fi, f in enumerate(dictionary.features):
        levels = dictionary.levels[f]
        start = 1 if dictionary.drop_first else 0
        for li in range(start, len(levels)):
            parts.append(F.when(F.col(key)[fi] == F.lit(li), F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.array(*parts)


def query_patterns(rows: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Distinct pattern keys of ``rows`` with their design vectors."""
    return rows.select(pattern_key(dictionary).alias("key")).distinct().withColumn("x", key_vector(dictionary))


def with_key(rows: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    return rows.withColumn("key", pattern_key(dictionary))
