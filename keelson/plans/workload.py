"""The shared inputs of the modelling jobs: features, dictionary, folds and cells."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import cells as cellops
from keelson.operators.encoding import CategoryDictionary, fit_dictionary, one_hot
from keelson.operators.features import FEATURES, features_mean, features_sentinel, mean_fare
from keelson.operators.folds import stratified_folds
from keelson.plans import tables
from keelson.session import checkpoint_root


@dataclass
class Workload:
    """Training and test features of one recipe, its dictionary and its fold cells."""

    spark: SparkSession
    train: DataFrame  # passenger_id, survived, fold and the pattern key of the features
    test: DataFrame  # features with passenger_id
    dictionary: CategoryDictionary
    _cells: DataFrame | None = field(default=None, repr=False)

    @property
    def d(self) -> int:
        return self.dictionary.width

    def cells(self) -> DataFrame:
        """Fold cells of the training rows, checkpointed once (bounded by the dictionary)."""
        if self._cells is None:
            checkpoint_root(self.spark)
            self._cells = cellops.fold_cells(self.train, self.dictionary).checkpoint(eager=True)
        return self._cells

    def train_x(self) -> DataFrame:
        return self.train.select("passenger_id", "survived", "fold", cellops.key_vector(self.dictionary).alias("x"))

    def test_x(self) -> DataFrame:
        return one_hot(self.test, self.dictionary, keep=("passenger_id",))


def sentinel_workload(spark: SparkSession, base: str) -> Workload:
    """Sentinel features, full one-hot dictionary from training rows, stratified folds."""
    tr = features_sentinel(tables.train(spark, base), "train")
    te = features_sentinel(tables.test(spark, base), "test")
    d = fit_dictionary(tr, FEATURES)
    return Workload(spark, keyed_folds(tr, d), te, d)


def keyed_folds(features: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Stratified folds over (id, label, pattern key)."""
    narrow = features.select("passenger_id", "survived", cellops.pattern_key(dictionary).alias("key"))
    return stratified_folds(narrow).select("passenger_id", "survived", "fold", "key")


def mean_workload(spark: SparkSession, base: str) -> Workload:
    """Mean-fill features (each table its own mean), drop-first dictionary, stratified folds."""
    raw_tr, raw_te = tables.train(spark, base), tables.test(spark, base)
    tr = features_mean(raw_tr, "train", mean_fare(raw_tr))
    te = features_mean(raw_te, "test", mean_fare(raw_te))
    d = fit_dictionary(tr, FEATURES).with_drop_first()
    return Workload(spark, keyed_folds(tr, d), te, d)
