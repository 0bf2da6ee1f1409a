"""Column expressions for the feature recipe (all JVM-side, no Python UDFs)."""

from keelson.functions.features import (
    FAMILY_BANDS,
    FARE_BANDS_MEAN,
    FARE_BANDS_SENTINEL,
    SENTINELS,
    band,
    contains_flag,
    family_size,
    fill,
    rule_flag,
)

__all__ = [
    "FAMILY_BANDS",
    "FARE_BANDS_MEAN",
    "FARE_BANDS_SENTINEL",
    "SENTINELS",
    "band",
    "contains_flag",
    "family_size",
    "fill",
    "rule_flag",
]
