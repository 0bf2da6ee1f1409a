"""Category dictionaries and one-hot encoding.

The dictionary is the only thing that reaches the Spark driver: the distinct
levels per feature, gathered by one aggregate (map-side de-duplication, so
the shuffle carries at most one row per level per partition) and capped by
``max_levels`` so an unexpected high-cardinality column fails loudly
instead of flooding the driver.  Encoding is a narrow projection of
``when`` expressions: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Level:
    feature: str
    value: object  # typed value as stored (int for integer features, str otherwise)
    text: str


@dataclass(frozen=True)
class CategoryDictionary:
    """Ordered features with their sorted training levels.

    ``levels[f]`` is the full sorted level list of feature ``f``;
    ``dropped`` holds the features whose first level has no column
    (drop-first encoding).
    """

    features: tuple
    levels: dict
    drop_first: bool = False

    def columns(self):
        """Encoded columns in position order: list of Level."""
        out = []
        for f in self.features:
            lv = self.levels[f]
            out.extend(lv[1:] if self.drop_first else lv)
        return out

    @property
    def width(self) -> int:
        return len(self.columns())

    def column_names(self):
        return [f"{c.feature}_{c.text}" for c in self.columns()]

    def with_drop_first(self) -> "CategoryDictionary":
        return CategoryDictionary(self.features, self.levels, True)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, c.feature, c.text, f"{c.feature}_{c.text}") for i, c in enumerate(self.columns())]
        schema = "position int, feature string, level string, column_name string"
        return spark.createDataFrame(rows, schema)


def _level_text(v) -> str:
    return str(v)


def fit_dictionary(df: DataFrame, features, max_levels: int = DEFAULT_MAX_LEVELS) -> CategoryDictionary:
    """Distinct non-NULL levels of each feature, ascending in the feature's own type.

    Integer features sort numerically (-1, 2, 10); text sorts by code point,
    case-sensitive and untrimmed.
    """
    features = tuple(features)
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = {f for f in features if isinstance(types[f], (T.IntegerType, T.LongType, T.ShortType, T.ByteType))}
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f).cast("string").alias("text"),
                        (F.col(f).cast("long") if f in numeric else F.lit(None).cast("long")).alias("num"),
                    )
                    for f in features
                ]
            )
        ).alias("e")
    ).select("e.*")
    found = stacked.where(F.col("text").isNotNull()).distinct().limit(max_levels + 1).collect()
    if len(found) > max_levels:
        raise ValueError(f"more than {max_levels} distinct levels; refusing to build a dictionary")
    levels = {f: [] for f in features}
    for r in found:
        value = int(r["num"]) if r["feature"] in numeric else r["text"]
        levels[r["feature"]].append(Level(r["feature"], value, _level_text(value)))
    for f in features:
        if f in numeric:
            levels[f].sort(key=lambda lv: lv.value)
        else:
            levels[f].sort(key=lambda lv: lv.value)  # Python str order is code-point order
    return CategoryDictionary(features, levels)


def indicator(c: Column, value) -> Column:
    """1.0 when ``c`` equals ``value`` exactly, else 0.0 (NULL gives 0.0)."""
    return F.when(c == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))


def design_vector(dictionary: CategoryDictionary) -> Column:
    """The dense 0/1 vector of a row as ``array<double>`` in dictionary position order."""
    return F.array(*[indicator(F.col(c.feature), c.value) for c in dictionary.columns()])


def one_hot(df: DataFrame, dictionary: CategoryDictionary, keep=("passenger_id", "survived"), out: str = "x") -> DataFrame:
    """Encode rows with ``dictionary``; unseen or NULL levels give zeros for that feature."""
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, design_vector(dictionary).alias(out))


def one_hot_columns(df: DataFrame, dictionary: CategoryDictionary, keep=()) -> DataFrame:
    """Encode as one named double column per dictionary level (``<feature>_<level>``)."""
    kept = [c for c in keep if c in df.columns]
    return df.select(
        *kept,
        *[indicator(F.col(c.feature), c.value).alias(f"{c.feature}_{c.text}") for c in dictionary.columns()],
    )


def unseen_level_counts(df: DataFrame, dictionary: CategoryDictionary) -> dict:
    """Per feature, rows whose value is NULL or not among the feature's full training levels."""
    aggs = []
    for f in dictionary.features:
        known = [lv.value for lv in dictionary.levels[f]]
        bad = F.col(f).isNull() | ~F.col(f).isin(known) if known else F.lit(True)
        aggs.append(F.count(F.when(bad, 1)).alias(f))
    row = df.agg(*aggs).first()
    return {f: int(row[f]) for f in dictionary.features}


def one_hot_strict(df: DataFrame, dictionary: CategoryDictionary, keep=("passenger_id",), out: str = "x") -> DataFrame:
    """Encode like ``one_hot`` but fail, naming a feature, on any NULL or unseen level."""
    bad = {f: n for f, n in unseen_level_counts(df, dictionary).items() if n}
    if bad:
        f = next(iter(bad))
        raise ValueError(f"feature '{f}' has {bad[f]} row(s) with a level unseen in training (or NULL)")
    return one_hot(df, dictionary, keep, out)


def level_index(dictionary: CategoryDictionary, feature: str) -> Column:
    """0-based index of the row's level within the feature's full level list; NULL if unseen."""
    expr = None
    for i, lv in enumerate(dictionary.levels[feature]):
        cond = F.col(feature) == F.lit(lv.value)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    if expr is None:
        return F.lit(None).cast("int")
    return expr.otherwise(F.lit(None).cast("int"))
