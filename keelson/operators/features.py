"""Feature recipes over a passenger manifest.

Two recipes share every step but the fare fill:

* sentinel: missing values become fixed sentinels, fare gets an Unknown band;
* mean: a missing fare takes the mean fare of the table being transformed.

Both are a single projection (plus, for the mean recipe, one scalar
aggregate), so they run map-side at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.features import (
    FAMILY_BANDS,
    FARE_BANDS_MEAN,
    FARE_BANDS_SENTINEL,
    MASTER_TITLE,
    SENTINELS,
    band,
    contains_flag,
    family_size,
    female_third_class_high_fare,
    fill,
    rule_flag,
)

FEATURES = ("pclass", "sex", "fare", "sibsp_parch", "name_master", "fem_hfare_pcl3")

# Raw columns the models never see.
UNUSED_COLUMNS = ("name", "age", "sibsp", "parch", "ticket", "cabin", "embarked")


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop ``columns``; naming a column the frame lacks is an error."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"cannot drop absent column(s): {', '.join(absent)}")
    return df.drop(*columns)


def with_derived(df: DataFrame) -> DataFrame:
    """Add family size and the two flags (computed before any fill)."""
    return df.select(
        "*",
        family_size(F.col("sibsp"), F.col("parch")).alias("sibsp_parch"),
        contains_flag(F.col("name"), MASTER_TITLE).alias("name_master"),
        rule_flag(female_third_class_high_fare(F.col("pclass"), F.col("sex"), F.col("fare"))).alias("fem_hfare_pcl3"),
    )


def _banded(df: DataFrame, fare_filled, fare_bands) -> DataFrame:
    return df.select(
        "passenger_id",
        "part",
        "survived",
        fill(F.col("pclass"), SENTINELS["pclass"]).cast("int").alias("pclass"),
        fill(F.col("sex"), SENTINELS["sex"]).alias("sex"),
        band(fare_filled, fare_bands).alias("fare"),
        band(fill(F.col("sibsp_parch"), SENTINELS["sibsp_parch"]).cast("double"), FAMILY_BANDS).alias("sibsp_parch"),
        "name_master",
        "fem_hfare_pcl3",
    )


def _with_part(df: DataFrame, part: str) -> DataFrame:
    if "survived" not in df.columns:
        df = df.withColumn("survived", F.lit(None).cast("int"))
    return df.withColumn("part", F.lit(part))


def features_sentinel(df: DataFrame, part: str = "train") -> DataFrame:
    """Sentinel recipe: fill, then band fare and family size; flags from raw values.

    ``df`` is a manifest with NaN fares already NULL.  Output columns:
    passenger_id, part, survived, pclass, sex, fare, sibsp_parch,
    name_master, fem_hfare_pcl3.
    """
    d = with_derived(_with_part(df, part))
    fare_filled = fill(F.col("fare").cast("double"), SENTINELS["fare"])
    return _banded(d, fare_filled, FARE_BANDS_SENTINEL)


def mean_fare(df: DataFrame):
    """Mean of the present fares of ``df`` (None when there is none)."""
    return df.agg(F.avg("fare").alias("m")).first()["m"]


def fill_mean(df: DataFrame, column: str = "fare", mean=None) -> DataFrame:
    """Fill NULLs of ``column`` with the mean of ``df``'s own present values.

    One scalar aggregate; the mean is then a literal in a narrow projection.
    When no value is present the NULLs stay.
    """
    m = mean_fare(df.select(F.col(column).alias("fare"))) if mean is None else mean
    if m is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(m))))


def features_mean(df: DataFrame, part: str = "train", mean=None) -> DataFrame:
    """Mean recipe: a missing fare takes the table's own mean fare; no Unknown fare band.

    The flag on high fares still uses the unfilled fare.
    """
    m = mean_fare(df) if mean is None else mean
    d = with_derived(_with_part(df, part))
    fare_filled = F.col("fare") if m is None else F.coalesce(F.col("fare"), F.lit(float(m)))
    return _banded(d, fare_filled, FARE_BANDS_MEAN)
