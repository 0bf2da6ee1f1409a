"""Declared-schema scans.

Schemas are declared, never inferred: a table is read through its footer
schema, every declared column must be present (a missing column is an error,
not a silent column of nulls), and each column is cast to its declared type.
Only the declared columns are selected, so the Parquet scan reads just those.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.schema import TABLE_SCHEMAS, TEST_PASSENGERS, TRAIN_PASSENGERS

# Tokens a CSV manifest may use for a missing value (the usual spreadsheet and
# dataframe spellings): empty text, NA, N/A, NULL, NaN and friends.
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def nan_to_null(c: Column) -> Column:
    """A floating value where NaN is turned into NULL (Spark orders NaN above
    every number and keeps it through ``coalesce``, so it must not survive)."""
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)


def _conform(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{source}: declared column(s) missing: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, nan_columns=()) -> DataFrame:
    """Read a Parquet table under a declared schema.

    ``nan_columns`` lists floating columns whose NaN values mean "missing".
    """
    df = _conform(spark.read.parquet(path), schema, path)
    for c in nan_columns:
        df = df.withColumn(c, nan_to_null(F.col(c)))
    return df


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables from folder ``base`` with its declared schema."""
    nan_cols = ("fare",) if name in ("train_passengers", "test_passengers") else ()
    return read_table(spark, table_path(base, name), TABLE_SCHEMAS[name], nan_cols)


def read_passengers(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read a passenger manifest; NaN fares become NULL, text is kept byte for byte."""
    schema = TRAIN_PASSENGERS if labelled else TEST_PASSENGERS
    return read_table(spark, path, schema, nan_columns=("fare",))


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, null_tokens=CSV_NULL_TOKENS
) -> DataFrame:
    """Read a headed CSV under a declared schema.

    Fields are read as text first (doubled quotes unescaped), every token in
    ``null_tokens`` becomes NULL, and only then are values cast, so a stray
    ``NA`` cannot turn a numeric column into text.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(path)
    )
    tokens = list(null_tokens)
    cleaned = raw.select(
        [
            F.when(F.col(f.name).isin(tokens) | F.col(f.name).isNull(), F.lit(None))
            .otherwise(F.col(f.name))
            .alias(f.name)
            for f in schema.fields
        ]
    )
    return cleaned.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
