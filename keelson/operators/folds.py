"""Fold assignment.

* ``stratified_folds``: unshuffled stratified K-fold.  Classes are taken in
  order of first appearance (by id); a class with ``n`` rows and ``o`` rows in
  earlier classes gives fold ``f`` ``n div K`` rows, plus one when
  ``(f - o) mod K < n mod K``, filled in contiguous id order.
* ``shuffled_folds``: a seeded hash of the id, independent of the label and
  of partitioning.

No row is ranked or moved.  A fold of a class ends at an id, and these few ids
are found by counting rows in ever smaller id ranges; folds then follow from
comparing each row's id with them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_BITS = 12  # each count cuts an id range into at most 2 ** BIN_BITS parts


def fold_sizes(n: int, offset: int, k: int):
    """Rows per fold for a class of ``n`` rows after ``offset`` rows of earlier classes."""
    return [n // k + (1 if (f - offset) % k < n % k else 0) for f in range(k)]


def _first_ids(df: DataFrame, label: str, id_col: str, classes: list, ranks: dict) -> dict:
    """For each class, the ids at ``ranks`` (from 0, by ascending id)."""
    # An open range: class, its least id, its size in bits, rows of the class before it, and the ranks that lie in it.
    open_ranges = [(r[label], r["first_id"], (r["last_id"] - r["first_id"]).bit_length(), 0, ranks[r[label]]) for r in classes if ranks[r[label]]]
    found = {r[label]: [] for r in classes}
    while open_ranges:
        parts = []
        for i, (cls, low, bits, _, _) in enumerate(open_ranges):
            shift = max(0, bits - BIN_BITS)
            inside = (F.col(label) == F.lit(cls)) & F.col(id_col).between(low, low + (1 << bits) - 1)
            at = F.struct(F.lit(i).alias("range"), F.shiftright(F.col(id_col) - F.lit(low), shift).alias("bin"))
            parts.append(F.when(inside, at))
        counts = df.select(F.coalesce(*parts).alias("at")).where("at is not null").groupBy("at").count().orderBy("at").collect()
        narrower = []
        for i, (cls, low, bits, before, wanted) in enumerate(open_ranges):
            shift = max(0, bits - BIN_BITS)
            for r in (r for r in counts if r["at"]["range"] == i):
                after = before + r["count"]
                here = [x for x in wanted if before <= x < after]
                start = low + (r["at"]["bin"] << shift)
                if here and shift:
                    narrower.append((cls, start, shift, before, here))
                elif here:
                    found[cls] += [start] * len(here)
                before = after
        open_ranges = narrower
    return found


def stratified_folds(df: DataFrame, k: int = 5, label: str = "survived", id_col: str = "passenger_id") -> DataFrame:
    """Add ``fold`` (0..k-1) to ``df`` by unshuffled stratified K-fold over ascending ids.

    Ids are whole numbers and unique.
    """
    classes = df.groupBy(label).agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"), F.count("*").alias("n")).orderBy("first_id").collect()
    ranks, offset = {}, 0
    for r in classes:
        starts = list(accumulate(fold_sizes(r["n"], offset, k)))[:-1]
        ranks[r[label]] = [x for x in starts if x < r["n"]]
        offset += r["n"]
    fold = F.lit(None)
    for cls, firsts in _first_ids(df, label, id_col, classes, ranks).items():
        number = sum(((F.col(id_col) >= F.lit(x)).cast("int") for x in firsts), F.lit(0))
        fold = F.when(F.col(label) == F.lit(cls), number).otherwise(fold)
    return df.withColumn("fold", fold.cast("int"))


def shuffled_folds(df: DataFrame, k: int = 5, seed: int = 42, id_col: str = "passenger_id") -> DataFrame:
    """Add ``fold`` = a seeded 64-bit hash of the id modulo ``k``.

    Depends only on the id and the seed: reruns, repartitioning and new rows
    never move an existing row, and the label plays no part.
    """
    return df.withColumn("fold", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(k)).cast("int"))
