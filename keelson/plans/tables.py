"""Loading the passenger workload's tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_named


def train(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "train_passengers")


def test(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "test_passengers")


def outcomes(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "test_outcomes")


def submissions(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "submissions")


def model_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "model_runs")


def param_grid(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "param_grid")


def both_parts(spark: SparkSession, base: str) -> DataFrame:
    """Training and test manifests in one frame with ``part``; test labels are NULL."""
    tr = train(spark, base).withColumn("part", F.lit("train"))
    te = test(spark, base).withColumn("survived", F.lit(None).cast("int")).withColumn("part", F.lit("test"))
    return tr.unionByName(te)
