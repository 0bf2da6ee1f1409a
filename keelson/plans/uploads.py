"""Jobs over the prediction uploads of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import submissions as subs
from keelson.plans import tables
from keelson.session import scratch_dir
from keelson.sources.submission_files import read_submission, write_submission

BASE_MODELS = ("logistic_regression", "random_forest", "gradient_boosting", "regularized_boosting", "multinomial_nb", "knn")


def _current(spark: SparkSession, base: str) -> DataFrame:
    return subs.current_predictions(tables.submissions(spark, base))


def current_predictions(spark: SparkSession, base: str) -> DataFrame:
    return _current(spark, base)


def prediction_table(spark: SparkSession, base: str) -> DataFrame:
    runs = subs.run_ids(tables.model_runs(spark, base))
    return subs.prediction_table(_current(spark, base), tables.test(spark, base), runs)


def level2_matrix(spark: SparkSession, base: str) -> DataFrame:
    voters = subs.earliest_runs(tables.model_runs(spark, base), BASE_MODELS, "A")
    cols = {m: voters[m] for m in BASE_MODELS if m in voters}
    out = subs.side_by_side(_current(spark, base), tables.test(spark, base), cols)
    for m in BASE_MODELS:
        if m not in cols:
            out = out.withColumn(m, F.lit(None).cast("int"))
    return out.select("passenger_id", *BASE_MODELS)


def majority_vote(spark: SparkSession, base: str) -> DataFrame:
    runs = tables.model_runs(spark, base)
    voters = subs.earliest_runs(runs, BASE_MODELS + ("stack",), "A")
    return subs.majority_vote(_current(spark, base), tables.test(spark, base), list(voters.values()))


def prediction_diff(spark: SparkSession, base: str, run_a: str = "run-5d1c3a", run_b: str = "run-6a0b40") -> DataFrame:
    return subs.prediction_diff(_current(spark, base), run_a, run_b)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return subs.run_auc(_current(spark, base), tables.outcomes(spark, base), tables.submissions(spark, base))


def holdout_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return subs.holdout_leaderboard(_current(spark, base), tables.outcomes(spark, base), tables.model_runs(spark, base))


def submission_validation(spark: SparkSession, base: str, quarantine_path: str | None = None, valid_path: str | None = None) -> DataFrame:
    """Per-run upload checks.  Invalid-label and unknown-id rows are written to a
    quarantine table and the remaining valid rows to a clean table (Parquet)."""
    test = tables.test(spark, base)
    flagged = subs.validation_flags(tables.submissions(spark, base), test)
    q_path = quarantine_path or scratch_dir(spark, "quarantine")
    v_path = valid_path or scratch_dir(spark, "valid-uploads")
    bad = ~(F.col("valid_label") & F.col("known_id"))
    flagged.where(bad).write.mode("errorifexists").parquet(q_path)
    flagged.where(~bad).drop("valid_label", "known_id").write.mode("errorifexists").parquet(v_path)
    return subs.submission_validation(None, test, tables.model_runs(spark, base), flagged=flagged)


def late_submission_counts(spark: SparkSession, base: str) -> DataFrame:
    return subs.late_counts(tables.submissions(spark, base), tables.model_runs(spark, base))


def run_predictions(spark: SparkSession, base: str, run_id: str) -> DataFrame:
    """A run's current label per test passenger that it predicted."""
    cur = _current(spark, base).where(F.col("run_id") == run_id)
    return cur.join(tables.test(spark, base).select("passenger_id"), "passenger_id", "left_semi").select("passenger_id", "survived")


def prediction_sink(spark: SparkSession, base: str, run_id: str = "run-5d1d2e", path: str | None = None) -> DataFrame:
    """Export one run's predictions as a headed two-column file (never overwriting)
    and return what was written, read back from the file."""
    target = path or scratch_dir(spark, f"submission-{run_id}")
    write_submission(run_predictions(spark, base, run_id), target)
    return read_submission(spark, target)


def prediction_scan(spark: SparkSession, base: str, run_id: str = "run-6a0b77") -> DataFrame:
    """One earlier run's current predictions, ids outside the test table kept."""
    return _current(spark, base).where(F.col("run_id") == run_id).select("passenger_id", "survived")


def run_consensus(spark: SparkSession, base: str) -> DataFrame:
    """Each run's agreement with the majority label of all runs, over test passengers."""
    runs = subs.run_ids(tables.model_runs(spark, base))
    return subs.run_consensus(_current(spark, base), tables.test(spark, base), runs)
