"""Scalar feature expressions.

Each function returns a ``Column`` so the whole recipe compiles into one
projection inside whole-stage codegen: no shuffle, no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed, right-open fare bands of the sentinel recipe: (low, high, label).
FARE_BANDS_SENTINEL = (
    (-1.0, 0.0, "Unknown"),
    (0.0, 10.5, "10.5_below"),
    (10.5, 75.0, "10.5_to_75"),
    (75.0, 1500.0, "75_above"),
)

# Fare bands of the mean-fill recipe: the same without the Unknown band.
FARE_BANDS_MEAN = FARE_BANDS_SENTINEL[1:]

# Left-closed, right-open family-size bands: (low, high, label).
FAMILY_BANDS = (
    (-1.0, -0.1, "Unknown"),
    (-0.1, 0.1, "0"),
    (0.1, 4.0, "4_below"),
    (4.0, 50.0, "4_above"),
)

# Values that stand in for a missing input before banding.
SENTINELS = {"pclass": -1, "sex": "Unknown", "sibsp_parch": -1, "fare": -0.5}

# Title text whose presence in a name marks young boys.
MASTER_TITLE = "Master"


def family_size(sibsp: Column, parch: Column) -> Column:
    """Relatives aboard; NULL when either count is NULL."""
    return (sibsp + parch).cast("int")


def contains_flag(text: Column, needle: str, yes: str = "Yes", no: str = "No") -> Column:
    """``yes`` when ``text`` contains ``needle`` (literal, case-sensitive), else ``no``.

    A NULL text gives ``no``.
    """
    return F.when(text.contains(needle), F.lit(yes)).otherwise(F.lit(no))


def rule_flag(predicate: Column, yes: str = "Yes", no: str = "No") -> Column:
    """``yes`` where ``predicate`` is true; false or NULL gives ``no``."""
    return F.when(predicate, F.lit(yes)).otherwise(F.lit(no))


def female_third_class_high_fare(pclass: Column, sex: Column, fare: Column, threshold: float = 24.0) -> Column:
    """Predicate: class 3, sex exactly 'female', fare strictly above ``threshold``.

    ``fare`` must already have NaN mapped to NULL.
    """
    return (pclass == 3) & (sex == F.lit("female")) & (fare > F.lit(threshold))


def fill(c: Column, value) -> Column:
    """Replace NULL by ``value`` (cast to the column's type by Spark's coercion)."""
    return F.coalesce(c, F.lit(value))


def band(c: Column, bands) -> Column:
    """Label of the first ``[low, high)`` band containing ``c``; NULL when none does.

    A ``when`` chain rather than ``Bucketizer``: bands are left-closed and a
    value beyond the last edge is NULL instead of an error.
    """
    expr = None
    for low, high, label in bands:
        cond = (c >= F.lit(low)) & (c < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
