"""Analytics over prediction uploads.

Uploads repeat: exact copies, re-scored copies with a later time and maybe
another label, invalid labels and ids that are not test passengers.  Every
operator here starts from ``current_predictions``, which settles each
(run, passenger) to one label with a single partially-aggregated group-by:
the latest ``scored_at`` wins and, at equal times, the smaller label.

Runs are few and do not grow with the data, so run-level tables are small;
passenger-level work is always keyed by (run_id, passenger_id) so a run
holding a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.common import bounded_broadcast, scalar

MAX_RUNS = 100_000


def valid_label(c="survived"):
    return F.col(c).isin(0, 1)


def current_predictions(submissions: DataFrame) -> DataFrame:
    """One row per (run_id, passenger_id) with a valid label.

    ``max(struct(scored_at, -survived))`` picks the latest time and, among
    rows at that time, the smallest label, in one mergeable aggregate.
    """
    valid = submissions.where(valid_label())
    return (
        valid.groupBy("run_id", "passenger_id")
        .agg(
            F.max(F.struct(F.col("scored_at"), (-F.col("survived")).alias("neg"))).alias("best"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            "run_id",
            "passenger_id",
            (-F.col("best.neg")).cast("int").alias("survived"),
            F.col("best.scored_at").alias("scored_at"),
            F.col("copies").cast("bigint").alias("copies"),
        )
    )


def run_ids(model_runs: DataFrame):
    """Run ids of ``model_runs`` (a small settings table), size-checked."""
    ids = [r["run_id"] for r in model_runs.select("run_id").limit(MAX_RUNS + 1).collect()]
    if len(ids) > MAX_RUNS:
        raise ValueError("too many runs to expand per passenger")
    return ids


def prediction_table(current: DataFrame, test: DataFrame, runs) -> DataFrame:
    """Every (run, test passenger) pair with the run's current label or NULL.

    The run list is small and fixed, so each test passenger is expanded by a
    literal array (a generator, not a join); a left join on the full
    (run_id, passenger_id) key then attaches labels.
    """
    expanded = test.select(F.explode(F.array(*[F.lit(r) for r in runs])).alias("run_id"), "passenger_id")
    return expanded.join(current.select("run_id", "passenger_id", "survived"), ["run_id", "passenger_id"], "left")


def earliest_runs(model_runs: DataFrame, models, variant: str = "A") -> dict:
    """For each model name, the run id of ``variant`` with the earliest start."""
    w = Window.partitionBy("model").orderBy("started_at", "run_id")
    rows = (
        model_runs.where((F.col("variant") == variant) & F.col("model").isin(list(models)))
        .withColumn("rn", F.row_number().over(w))
        .where("rn = 1")
        .select("model", "run_id")
        .collect()
    )
    return {r["model"]: r["run_id"] for r in rows}


def side_by_side(current: DataFrame, test: DataFrame, voters: dict) -> DataFrame:
    """One row per test passenger, one int column per voter (run's current label).

    A single group-by on passenger with conditional ``max`` per voter, then a
    left join from the test ids so every passenger appears.
    """
    wanted = current.where(F.col("run_id").isin(list(voters.values())))
    pivoted = wanted.groupBy("passenger_id").agg(
        *[F.max(F.when(F.col("run_id") == F.lit(run), F.col("survived"))).cast("int").alias(m) for m, run in voters.items()]
    )
    return test.select("passenger_id").join(pivoted, "passenger_id", "left")


def majority_vote(current: DataFrame, test: DataFrame, voter_runs) -> DataFrame:
    """Votes, ones and the majority label per test passenger with any vote (tie gives 0)."""
    votes = (
        current.where(F.col("run_id").isin(list(voter_runs)))
        .join(test.select("passenger_id"), "passenger_id", "left_semi")
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).cast("int").alias("votes"), F.sum("survived").cast("int").alias("ones"))
    )
    return votes.withColumn(
        "survived", F.when(F.col("ones") > F.col("votes") - F.col("ones"), 1).otherwise(0).cast("int")
    )


def prediction_diff(current: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Passengers on which two runs disagree, a missing side counting as different."""
    a = current.where(F.col("run_id") == run_a).select("passenger_id", F.col("survived").alias("survived_a"))
    b = current.where(F.col("run_id") == run_b).select("passenger_id", F.col("survived").alias("survived_b"))
    return a.join(b, "passenger_id", "full_outer").where(~F.col("survived_a").eqNullSafe(F.col("survived_b")))


def roc_auc(scored: DataFrame, group: str = "run_id", score: str = "score", label: str = "label") -> DataFrame:
    """Area under the ROC curve per group, tied scores counting half.

    Rows are first reduced to (group, score) counts of positives and
    negatives; a running sum of negatives over ascending scores then counts
    the (positive, negative) pairs the positive wins.  Only distinct scores
    per group are windowed.
    """
    per_score = scored.groupBy(group, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg")
    )
    w = Window.partitionBy(group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    wins = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return (
        wins.groupBy(group)
        .agg(
            F.sum("pos").cast("bigint").alias("positives"),
            F.sum("neg").cast("bigint").alias("negatives"),
            F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"),
        )
        .select(
            group,
            "positives",
            "negatives",
            F.when(
                (F.col("positives") > 0) & (F.col("negatives") > 0),
                F.col("wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
            ).alias("auc"),
        )
    )


def run_auc(current: DataFrame, outcomes: DataFrame, submissions: DataFrame) -> DataFrame:
    """AUC of each run's current labels against held-out outcomes.

    Every run of ``submissions`` has a row; one without a scored passenger has
    counts of 0 and no AUC.
    """
    scored = current.select("run_id", "passenger_id", F.col("survived").cast("double").alias("score")).join(
        outcomes.select("passenger_id", F.col("survived").alias("label")), "passenger_id"
    )
    runs = submissions.select("run_id").distinct()
    return runs.join(roc_auc(scored), "run_id", "left").fillna(0, ["positives", "negatives"])


def holdout_leaderboard(current: DataFrame, outcomes: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Held-out accuracy and coverage per run; a passenger without prediction counts as wrong."""
    total = F.lit(scalar(outcomes, F.count(F.lit(1))))
    hits = (
        current.join(outcomes.select("passenger_id", F.col("survived").alias("truth")), "passenger_id")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.count(F.when(F.col("survived") == F.col("truth"), 1)).alias("correct"),
        )
    )
    board = (
        model_runs.select("run_id", "model", "variant")
        .join(hits, "run_id", "left")
        .select(
            "run_id",
            "model",
            "variant",
            F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
            F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
            F.when(total > 0, F.coalesce("correct", F.lit(0)) / total).alias("accuracy"),
            F.when(total > 0, F.coalesce("scored", F.lit(0)) / total).alias("coverage"),
        )
    )
    return board.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("accuracy"))).cast("int"))


def validation_flags(submissions: DataFrame, test: DataFrame) -> DataFrame:
    """Submissions with ``valid_label`` and ``known_id`` flags (a left join to the test ids)."""
    ids = test.select("passenger_id").distinct().withColumn("known_id", F.lit(True))
    return submissions.join(ids, "passenger_id", "left").select(
        "run_id",
        "passenger_id",
        "survived",
        "scored_at",
        F.coalesce(valid_label(), F.lit(False)).alias("valid_label"),
        F.coalesce("known_id", F.lit(False)).alias("known_id"),
    )


def submission_validation(submissions: DataFrame, test: DataFrame, model_runs: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Per run: rows, invalid labels, unknown ids, exact repeats, conflicts, coverage."""
    flagged = validation_flags(submissions, test) if flagged is None else flagged
    n_test = F.lit(scalar(test.select("passenger_id").distinct(), F.count(F.lit(1))))
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("valid_label"), 1)).alias("invalid_label"),
        F.count(F.when(~F.col("known_id"), 1)).alias("unknown_id"),
    )
    distinct_rows = (
        flagged.select("run_id", "passenger_id", "survived", "scored_at")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    per_passenger = (
        flagged.where(F.col("valid_label") & F.col("known_id"))
        .groupBy("run_id", "passenger_id")
        .agg((F.min("survived") != F.max("survived")).alias("conflict"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("covered"), F.count(F.when(F.col("conflict"), 1)).alias("conflicting_ids"))
    )
    out = (
        model_runs.select("run_id")
        .join(per_run, "run_id", "left")
        .join(distinct_rows, "run_id", "left")
        .join(per_passenger, "run_id", "left")
    )

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "run_id",
        z("rows").alias("rows"),
        z("invalid_label").alias("invalid_label"),
        z("unknown_id").alias("unknown_id"),
        (z("rows") - z("distinct_rows")).alias("exact_repeats"),
        z("conflicting_ids").alias("conflicting_ids"),
        z("covered").alias("covered"),
        (n_test - z("covered")).cast("bigint").alias("missing"),
        ((n_test - z("covered") == 0) & (z("conflicting_ids") == 0)).alias("complete"),
    )


def late_counts(submissions: DataFrame, model_runs: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Per run: rows before start + grace, rows at or after it, and the latest time."""
    runs = model_runs.select("run_id", "started_at")
    joined = submissions.select("run_id", "scored_at").join(bounded_broadcast(runs), "run_id")
    cutoff = F.col("started_at") + F.make_interval(secs=F.lit(grace_seconds))
    per_run = joined.groupBy("run_id").agg(
        F.count(F.when(F.col("scored_at") < cutoff, 1)).alias("on_time"),
        F.count(F.when(F.col("scored_at") >= cutoff, 1)).alias("late"),
        F.max("scored_at").alias("latest"),
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("on_time", F.lit(0)).cast("bigint").alias("on_time"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        "latest",
    )


def run_consensus(current: DataFrame, test: DataFrame, runs) -> DataFrame:
    """Per run: how often its current test labels agree with the cross-run majority.

    The consensus of a test passenger is the majority of the listed runs'
    current labels (a tie gives 0); it comes from one group-by per
    passenger, so no pairs of runs are formed.  ``compared`` counts the
    run's test passengers, ``agree`` those matching the consensus.
    """
    mine = current.where(F.col("run_id").isin(list(runs))).join(test.select("passenger_id"), "passenger_id", "left_semi")
    consensus = mine.groupBy("passenger_id").agg(
        F.when(F.sum("survived") > F.count(F.lit(1)) - F.sum("survived"), 1).otherwise(0).alias("consensus")
    )
    scored = mine.join(consensus, "passenger_id")
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("compared"), F.count(F.when(F.col("survived") == F.col("consensus"), 1)).alias("agree")
    )
    return per_run.select(
        "run_id",
        F.col("compared").cast("bigint").alias("compared"),
        F.col("agree").cast("bigint").alias("agree"),
        (F.col("agree") / F.col("compared")).alias("agreement"),
    )
