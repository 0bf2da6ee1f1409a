"""Jobs that look behind the models: shifts, errors by group, travel parties, and what each feature adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import encoding, profile
from keelson.operators import logistic as lr
from keelson.operators import selection as sel
from keelson.operators.features import FEATURES, features_mean, features_sentinel
from keelson.operators.folds import stratified_folds
from keelson.operators.submissions import current_predictions
from keelson.plans import tables
from keelson.plans.logistic import fit_all_rows, logistic_fold_scores, logistic_space
from keelson.plans.workload import mean_workload, sentinel_workload


def _levels(features: DataFrame, *keep: str) -> DataFrame:
    """One row per row and feature: ``keep``, the feature's name and its value as text."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in FEATURES]
    return features.select(*keep, F.explode(F.array(*entries)).alias("e")).select(*keep, "e.*")


def train_test_level_shift(spark: SparkSession, base: str) -> DataFrame:
    """Rows and shares of every feature level in the training and the test table.

    ``unseen`` marks levels of test rows that no training row has, and missing
    values: those that strict encoding refuses.
    """
    train, test = features_mean(tables.train(spark, base), "train"), features_mean(tables.test(spark, base), "test")
    counts = (
        _levels(train, "part").unionByName(_levels(test, "part"))
        .groupBy("feature", "level")
        .agg(*[F.count(F.when(F.col("part") == part, 1)).alias(f"{part}_rows") for part in ("train", "test")])
    )
    shares = [F.try_divide(F.col(f"{part}_rows"), F.lit(rows.count())).alias(f"{part}_share") for part, rows in (("train", train), ("test", test))]
    unseen = (F.col("test_rows") > 0) & (F.col("level").isNull() | (F.col("train_rows") == 0))
    return counts.select("feature", "level", "train_rows", "test_rows", *shares, unseen.alias("unseen"))


def holdout_errors_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Wrong held-out predictions of every run, by feature and level."""
    truth = tables.outcomes(spark, base).select("passenger_id", F.col("survived").alias("truth"))
    known = features_sentinel(tables.test(spark, base), "test").select("passenger_id", *FEATURES).join(truth, "passenger_id")
    current = current_predictions(tables.submissions(spark, base)).select("run_id", "passenger_id", "survived")
    # Runs share few feature patterns, so rows are counted by pattern before each is spread over its features.
    patterns = (
        current.join(known, "passenger_id")
        .groupBy("run_id", *FEATURES)
        .agg(
            F.count("*").alias("scored"),
            F.count(F.when((F.col("survived") == 1) & (F.col("truth") == 0), 1)).alias("false_positives"),
            F.count(F.when((F.col("survived") == 0) & (F.col("truth") == 1), 1)).alias("false_negatives"),
        )
    )
    counts = ["scored", "false_positives", "false_negatives"]
    summed = _levels(patterns, "run_id", *counts).groupBy("run_id", "feature", "level").agg(*[F.sum(c).alias(c) for c in counts])
    return summed.withColumn("error_rate", (F.col("false_positives") + F.col("false_negatives")) / F.col("scored"))


def travel_party_features(spark: SparkSession, base: str) -> DataFrame:
    """Size of every passenger's travel party, and how its other members fared.

    A party shares a ticket; without one a passenger travels alone.  Training
    rows see only labels of other folds, so never their own.
    """
    folds = stratified_folds(tables.train(spark, base).select("passenger_id", "survived", "ticket"))
    train = folds.select("passenger_id", F.lit("train").alias("part"), "ticket", "survived", "fold")
    test = tables.test(spark, base).select("passenger_id", F.lit("test").alias("part"), "ticket")
    people = train.unionByName(test, allowMissingColumns=True).withColumn("ticket", F.when(F.col("ticket") != "", F.col("ticket")))
    # One row per ticket and fold; a ticket has at most as many of these as there are folds, and one for test rows.
    by_fold = (
        people.where("ticket is not null")
        .groupBy("ticket", "fold")
        .agg(F.count("*").alias("members"), F.count("survived").alias("known"), F.count(F.when(F.col("survived") == 1, 1)).alias("known_survived"))
    )
    parties = by_fold.groupBy("ticket").agg(F.sum("members").alias("party_size"), F.collect_list(F.struct("fold", "known", "known_survived")).alias("labels"))
    joined = people.join(parties, "ticket", "left")

    def others(field: str):
        usable = F.filter("labels", lambda e: e["fold"].isNotNull() & ~e["fold"].eqNullSafe(F.col("fold")))
        return F.coalesce(F.aggregate(usable, F.lit(0).cast("long"), lambda s, e: s + e[field]), F.lit(0)).cast("long")

    return joined.select(
        "passenger_id",
        "part",
        F.coalesce("party_size", F.lit(1)).cast("long").alias("party_size"),
        others("known").alias("known"),
        others("known_survived").alias("known_survived"),
    ).withColumn("known_rate", F.try_divide("known_survived", "known"))


def variant_b_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every pair of columns that drop-first encoding leaves."""
    patterns = features_mean(tables.train(spark, base), "train").groupBy(*FEATURES).agg(F.count("*").alias("w")).persist()
    dictionary = encoding.fit_dictionary(patterns, FEATURES).with_drop_first()
    return profile.correlation_matrix(encoding.one_hot(patterns, dictionary, keep=("w",)), dictionary.column_names(), weight="w")


def variant_b_coefficients(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Weights of the best logistic regression on drop-first columns, with the settings that won.

    The best candidate has the highest mean fold accuracy; among equals the
    smallest penalty setting wins, then balanced class weights.
    """
    w = mean_workload(spark, base)
    cs, weights = logistic_space(spark, base, seed)
    candidates = [(c, cw) for c in cs for cw in sorted(weights, key=lambda x: x != "balanced")]
    summary = sel.summarise(logistic_fold_scores(w, candidates))
    c, cw = candidates[sel.best({i: summary[i][1] for i in summary}, range(len(candidates)))]
    balanced = "balanced" if cw == "balanced" else None
    model = fit_all_rows(w, float(c), balanced is not None)
    rows = [*zip(w.dictionary.column_names(), model.weights), ("intercept", model.intercept)]
    return spark.createDataFrame([(*r, float(c), balanced) for r in rows], "column_name string, coefficient double, c double, class_weight string")


def feature_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Fold accuracy of logistic regression with all features, and with each one left out."""
    w = sentinel_workload(spark, base)
    columns = w.dictionary.columns()
    folds = [r.fold for r in w.cells().select("fold").distinct().orderBy("fold").collect()]
    rows = []
    for left_out in [None, *FEATURES]:
        kept = [i for i, c in enumerate(columns) if c.feature != left_out]
        cells = w.cells().withColumn("x", F.array(*[F.col("x")[i] for i in kept]))
        models = lr.fit_many(cells, [lr.LogisticSpec(1.0, exclude_fold=f) for f in folds], len(kept))
        prediction = sel.fold_prediction(dict(zip(folds, models)), lambda m: m.predict(F.col("x")))
        _, mean, std = sel.summarise(sel.fold_scores(cells, {0: prediction}))[0]
        rows.append((left_out or "none", mean, std))
    return spark.createDataFrame(rows, "left_out string, mean_accuracy double, std_accuracy double")
