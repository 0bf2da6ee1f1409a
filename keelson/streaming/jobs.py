"""Streaming jobs.

Sources are the table files of a folder read as file streams (new files
arriving in the folder are picked up as later micro-batches).  Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off without losing or double-counting a row, and writes its result
to a versioned target table (``keelson.streaming.targets``).  ``run_*``
functions drain what is available (``availableNow``) and return the
result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import naive_bayes as nb
from keelson.operators.common import bounded_broadcast
from keelson.operators.cells import fold_cells
from keelson.operators.encoding import fit_dictionary, one_hot
from keelson.operators.features import FEATURES, features_sentinel
from keelson.schema import MODEL_RUNS, SUBMISSIONS, TEST_PASSENGERS, TRAIN_PASSENGERS
from keelson.session import scratch_dir
from keelson.sources.tables import nan_to_null, read_table, table_path
from keelson.streaming import targets

BAND_SCHEMA = "fare string, sibsp_parch string, rows bigint, positive bigint, positive_rate double"
CURRENT_SCHEMA = "run_id string, passenger_id bigint, survived int, scored_at timestamp"
TALLY_SCHEMA = "run_id string, rows bigint, valid bigint, first_at timestamp, last_at timestamp"
DISTINCT_SCHEMA = "run_id string, passengers bigint"
LATE_SCHEMA = "run_id string, on_time bigint, late bigint, latest timestamp"


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>*.parquet`` as a stream, whether these are files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(f"{folder}/{name}*.parquet")
    if "fare" in df.columns:
        df = df.withColumn("fare", nan_to_null(F.col("fare")))
    return df


def _drain(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- survival by band


def survival_by_band_stream(spark: SparkSession, folder: str, target: str, checkpoint: str):
    """Fare-band x family-band survival kept current as labelled passengers arrive.

    The group count is bounded by the band labels, so each batch rewrites
    the whole (small) result table as a new version.
    """
    rows = stream_table(spark, folder, "train_passengers", TRAIN_PASSENGERS)
    feats = features_sentinel(rows, "train")
    agg = feats.groupBy("fare", "sibsp_parch").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("survived") == 1, 1)).alias("positive")
    ).withColumn("positive_rate", F.col("positive") / F.col("rows"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(targets.replace_version(target, BAND_SCHEMA))
    return _drain(writer, checkpoint)


def stream_survival_by_band(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "survival-by-band")
    survival_by_band_stream(spark, folder, f"{work}/result", f"{work}/checkpoint")
    return targets.read_latest(spark, f"{work}/result", BAND_SCHEMA)


# ---------------------------------------------------------------- prediction upserts


def _latest_struct():
    return F.max(F.struct(F.col("scored_at"), (-F.col("survived")).alias("neg")))


def prediction_upsert_stream(spark: SparkSession, folder: str, target: str, checkpoint: str):
    """Keep one current valid prediction per (run, passenger) as uploads arrive.

    The streaming aggregate's state holds, per key, the latest time and the
    smallest label at that time; each batch's changed keys are merged into
    the keyed target.
    """
    up = stream_table(spark, folder, "submissions", SUBMISSIONS).where(F.col("survived").isin(0, 1))
    current = up.groupBy("run_id", "passenger_id").agg(_latest_struct().alias("b")).select(
        "run_id", "passenger_id", (-F.col("b.neg")).cast("int").alias("survived"), F.col("b.scored_at").alias("scored_at")
    )

    def rank():
        # later time wins; at equal times the smaller label wins
        return F.struct(F.col("scored_at"), (-F.col("survived")).alias("neg"))

    writer = current.writeStream.outputMode("update").foreachBatch(
        targets.merge_version(target, CURRENT_SCHEMA, ("run_id", "passenger_id"), rank)
    )
    return _drain(writer, checkpoint)


def stream_prediction_upsert(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "prediction-upsert")
    prediction_upsert_stream(spark, folder, f"{work}/result", f"{work}/checkpoint")
    return targets.read_latest(spark, f"{work}/result", CURRENT_SCHEMA)


# ---------------------------------------------------------------- upload tally


def submission_tally_stream(spark: SparkSession, folder: str, work: str):
    """Per-run running tally: rows, valid rows, first and last upload time, and
    distinct valid passengers (a streaming de-duplication on (run, passenger)
    feeding a count, so no passenger list is ever held per run)."""
    up = stream_table(spark, folder, "submissions", SUBMISSIONS)
    tally = up.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("survived").isin(0, 1), 1)).alias("valid"),
        F.min("scored_at").alias("first_at"),
        F.max("scored_at").alias("last_at"),
    )
    _drain(
        tally.writeStream.outputMode("update").foreachBatch(targets.merge_version(f"{work}/tally", TALLY_SCHEMA, ("run_id",))),
        f"{work}/checkpoint-tally",
    )
    distinct = (
        up.where(F.col("survived").isin(0, 1))
        .select("run_id", "passenger_id")
        .dropDuplicates(["run_id", "passenger_id"])
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    _drain(
        distinct.writeStream.outputMode("update").foreachBatch(
            targets.merge_version(f"{work}/passengers", DISTINCT_SCHEMA, ("run_id",))
        ),
        f"{work}/checkpoint-passengers",
    )


def stream_submission_tally(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "submission-tally")
    submission_tally_stream(spark, folder, work)
    tally = targets.read_latest(spark, f"{work}/tally", TALLY_SCHEMA)
    passengers = targets.read_latest(spark, f"{work}/passengers", DISTINCT_SCHEMA)
    return tally.join(passengers, "run_id", "left").select(
        "run_id", "rows", "valid", F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"), "first_at", "last_at"
    )


# ---------------------------------------------------------------- late uploads


def late_counts_stream(spark: SparkSession, folder: str, target: str, checkpoint: str, grace_seconds: int = 3600):
    """Per-run on-time and late upload counts; a stream-static join with the run settings."""
    runs = read_table(spark, table_path(folder, "model_runs"), MODEL_RUNS).select("run_id", "started_at")
    up = stream_table(spark, folder, "submissions", SUBMISSIONS).select("run_id", "scored_at")
    cutoff = F.col("started_at") + F.make_interval(secs=F.lit(grace_seconds))
    counts = up.join(bounded_broadcast(runs), "run_id").groupBy("run_id").agg(
        F.count(F.when(F.col("scored_at") < cutoff, 1)).alias("on_time"),
        F.count(F.when(F.col("scored_at") >= cutoff, 1)).alias("late"),
        F.max("scored_at").alias("latest"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(targets.merge_version(target, LATE_SCHEMA, ("run_id",)))
    return _drain(writer, checkpoint)


def late_submission_counts_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "late-uploads")
    late_counts_stream(spark, folder, f"{work}/result", f"{work}/checkpoint")
    got = targets.read_latest(spark, f"{work}/result", LATE_SCHEMA)
    runs = read_table(spark, table_path(folder, "model_runs"), MODEL_RUNS).select("run_id")
    return runs.join(got, "run_id", "left").select(
        "run_id",
        F.coalesce("on_time", F.lit(0)).cast("bigint").alias("on_time"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        "latest",
    )


# ---------------------------------------------------------------- scoring arrivals


def score_arrivals_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, alpha: float = 0.1):
    """Score arriving test passengers with naive Bayes fitted once on the training table.

    The dictionary and model come from the static training rows only;
    arrivals are encoded with that dictionary (unseen levels give zeros) and
    appended to a Parquet table by the exactly-once file sink.
    """
    train = features_sentinel(read_table(spark, table_path(folder, "train_passengers"), TRAIN_PASSENGERS, ("fare",)), "train")
    dictionary = fit_dictionary(train, FEATURES)
    model = nb.fit(fold_cells(train, dictionary, fold=None), dictionary.width, alpha)
    arrivals = features_sentinel(stream_table(spark, folder, "test_passengers", TEST_PASSENGERS), "test")
    scored = nb.score(one_hot(arrivals, dictionary, keep=("passenger_id",)), model).select("passenger_id", "survived")
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", output)
    return _drain(writer, checkpoint)


def stream_score_arrivals(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "score-arrivals")
    score_arrivals_stream(spark, folder, f"{work}/scored", f"{work}/checkpoint")
    return spark.read.schema("passenger_id bigint, survived int").parquet(f"{work}/scored")
