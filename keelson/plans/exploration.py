"""Exploration jobs on the raw manifests: scans, filters, profiles, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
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
from keelson.operators import profile
from keelson.operators.features import UNUSED_COLUMNS, drop_columns as drop_named, features_mean as fm, features_sentinel as fs
from keelson.plans import tables
from keelson.schema import PASSENGER_COLUMNS
from keelson.session import scratch_dir

RAW_COLUMNS = [n for n, _ in PASSENGER_COLUMNS]


def passenger_scan(spark: SparkSession, base: str) -> DataFrame:
    """Both manifests under one declared schema, NaN fares as NULL, with ``part``."""
    return tables.both_parts(spark, base).select(*RAW_COLUMNS, "part")


def features_sentinel(spark: SparkSession, base: str) -> DataFrame:
    """Sentinel-fill feature table for training and test rows."""
    return fs(tables.train(spark, base), "train").unionByName(fs(tables.test(spark, base), "test"))


def features_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean-fill feature table: each table's missing fares take that table's own mean."""
    return fm(tables.train(spark, base), "train").unionByName(fm(tables.test(spark, base), "test"))


def survival_by_fare_and_family(spark: SparkSession, base: str) -> DataFrame:
    """Training rows and survivors per fare band and family-size band."""
    feats = fs(tables.train(spark, base), "train")
    return (
        feats.groupBy("fare", "sibsp_parch")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("survived") == 1, 1)).alias("positive"))
        .withColumn("positive_rate", F.col("positive") / F.col("rows"))
    )


def sum_columns(spark: SparkSession, base: str) -> DataFrame:
    t = tables.train(spark, base)
    return t.select("passenger_id", family_size(F.col("sibsp"), F.col("parch")).alias("sibsp_parch"))


def substring_flag(spark: SparkSession, base: str) -> DataFrame:
    t = tables.train(spark, base)
    return t.select("passenger_id", contains_flag(F.col("name"), MASTER_TITLE).alias("name_master"))


def rule_flag_query(spark: SparkSession, base: str) -> DataFrame:
    t = tables.train(spark, base)
    pred = female_third_class_high_fare(F.col("pclass"), F.col("sex"), F.col("fare"))
    return t.select("passenger_id", rule_flag(pred).alias("fem_hfare_pcl3"))


def fill_constant(spark: SparkSession, base: str) -> DataFrame:
    t = tables.train(spark, base)
    return t.select(
        "passenger_id",
        fill(F.col("pclass"), SENTINELS["pclass"]).cast("int").alias("pclass"),
        fill(F.col("sex"), SENTINELS["sex"]).alias("sex"),
        fill(family_size(F.col("sibsp"), F.col("parch")), SENTINELS["sibsp_parch"]).cast("int").alias("sibsp_parch"),
        fill(F.col("fare"), SENTINELS["fare"]).cast("double").alias("fare"),
    )


def fill_mean(spark: SparkSession, base: str) -> DataFrame:
    """Missing fares take the mean of their own table (training or test)."""
    from keelson.operators.features import fill_mean as fill_with_mean

    out = []
    for part, df in (("train", tables.train(spark, base)), ("test", tables.test(spark, base))):
        out.append(fill_with_mean(df.select("passenger_id", "fare"), "fare").withColumn("part", F.lit(part)))
    return out[0].unionByName(out[1]).select("passenger_id", "part", "fare")


def bin_fare(spark: SparkSession, base: str) -> DataFrame:
    t = tables.train(spark, base)
    filled = fill(F.col("fare"), SENTINELS["fare"]).cast("double")
    return t.select("passenger_id", filled.alias("fare_filled"), band(filled, FARE_BANDS_SENTINEL).alias("fare_band"))


def bin_family_size(spark: SparkSession, base: str) -> DataFrame:
    t = tables.train(spark, base)
    fam = fill(family_size(F.col("sibsp"), F.col("parch")), SENTINELS["sibsp_parch"]).cast("int")
    return t.select("passenger_id", fam.alias("family"), band(fam.cast("double"), FAMILY_BANDS).alias("family_band"))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.table_profile(tables.train(spark, base))


def grouped_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.family_label_counts(tables.train(spark, base))


def fare_bin_counts(spark: SparkSession, base: str) -> DataFrame:
    """Test rows per mean-recipe fare band, every declared band shown."""
    feats = fm(tables.test(spark, base), "test")
    return profile.declared_value_counts(feats, "fare", [lbl for _, _, lbl in FARE_BANDS_MEAN])


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_distribution(tables.train(spark, base))


def faceted_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profile.faceted_distribution(tables.train(spark, base))


def filter_threshold(spark: SparkSession, base: str) -> DataFrame:
    return tables.train(spark, base).where(F.col("fare") > 300)


def filter_equals(spark: SparkSession, base: str) -> DataFrame:
    return tables.train(spark, base).where(F.col("pclass") == 3)


def filter_conjunction(spark: SparkSession, base: str) -> DataFrame:
    t = tables.train(spark, base)
    return t.where(female_third_class_high_fare(F.col("pclass"), F.col("sex"), F.col("fare")))


def filter_contains(spark: SparkSession, base: str) -> DataFrame:
    return tables.train(spark, base).where(F.col("name").contains(MASTER_TITLE))


def split_label(spark: SparkSession, base: str, predictors_path: str | None = None) -> DataFrame:
    """Label table (id, survived); the predictor table (id and the other ten columns)
    is written as Parquet keyed by id."""
    t = tables.train(spark, base)
    path = predictors_path or scratch_dir(spark, "predictors")
    t.drop("survived").write.mode("errorifexists").parquet(path)
    return t.select("passenger_id", "survived")


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    return drop_named(tables.train(spark, base), UNUSED_COLUMNS)


def head(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return tables.train(spark, base).orderBy("passenger_id").limit(n)


def top_k_master_age(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    masters = tables.train(spark, base).where(F.col("name").contains(MASTER_TITLE))
    return profile.top_k(masters, [F.desc_nulls_last("age"), F.asc("passenger_id")], k)


def explore_passengers(spark: SparkSession, base: str) -> DataFrame:
    """The exploration stage as one job.

    Runs the profile, the fare outliers, the label counts, the distributions
    and the oldest 'Master' rows over the training table
    and returns one long table ``(section, key, value)`` holding all of them.
    Each section scans only the columns it needs, so the scans are narrow.
    """
    t = tables.train(spark, base)
    parts = []
    prof = profile.table_profile(t)
    parts.append(
        prof.select(
            F.lit("profile").alias("section"),
            F.col("column_name").alias("key"),
            F.col("non_null").cast("double").alias("value"),
        )
    )
    outliers = t.where(F.col("fare") > 300)
    parts.append(
        outliers.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("outliers").alias("section"), F.lit("fare_above_300").alias("key"), "value"
        )
    )
    counts = profile.family_label_counts(t)
    parts.append(
        counts.select(
            F.lit("family_label_counts").alias("section"),
            F.concat_ws("|", F.col("sibsp_parch").cast("string"), F.col("survived").cast("string")).alias("key"),
            F.col("count").cast("double").alias("value"),
        )
    )
    dist = profile.label_distribution(t)
    parts.append(
        dist.select(
            F.lit("label_distribution").alias("section"),
            F.concat_ws("|", "dimension", F.coalesce(F.col("bucket").cast("string"), F.lit("null"))).alias("key"),
            F.col("positive_rate").alias("value"),
        )
    )
    facets = profile.faceted_distribution(t)
    parts.append(
        facets.select(
            F.lit("faceted_distribution").alias("section"),
            F.concat_ws(
                "|",
                "facet",
                F.coalesce(F.col("pclass").cast("string"), F.lit("null")),
                F.coalesce(F.col("sex"), F.lit("null")),
                F.coalesce(F.col("bucket").cast("string"), F.lit("null")),
            ).alias("key"),
            (F.col("positive") / F.col("rows")).alias("value"),
        )
    )
    oldest = profile.top_k(t.where(F.col("name").contains(MASTER_TITLE)), [F.desc_nulls_last("age"), F.asc("passenger_id")], 10)
    parts.append(
        oldest.select(
            F.lit("oldest_master").alias("section"),
            F.concat_ws("|", F.col("position").cast("string"), F.col("passenger_id").cast("string")).alias("key"),
            F.col("age").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
