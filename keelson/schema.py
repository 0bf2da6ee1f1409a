"""Declared schemas of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

PASSENGER_COLUMNS = [
    ("passenger_id", T.LongType()),
    ("survived", T.IntegerType()),
    ("pclass", T.IntegerType()),
    ("name", T.StringType()),
    ("sex", T.StringType()),
    ("age", T.DoubleType()),
    ("sibsp", T.IntegerType()),
    ("parch", T.IntegerType()),
    ("ticket", T.StringType()),
    ("fare", T.DoubleType()),
    ("cabin", T.StringType()),
    ("embarked", T.StringType()),
]

TRAIN_PASSENGERS = T.StructType([T.StructField(n, t, True) for n, t in PASSENGER_COLUMNS])
TEST_PASSENGERS = T.StructType([T.StructField(n, t, True) for n, t in PASSENGER_COLUMNS if n != "survived"])

TEST_OUTCOMES = T.StructType(
    [T.StructField("passenger_id", T.LongType(), True), T.StructField("survived", T.IntegerType(), True)]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("passenger_id", T.LongType(), True),
        T.StructField("survived", T.IntegerType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("variant", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("fill_rule", T.StringType(), True),
        T.StructField("encoding", T.StringType(), True),
        T.StructField("params", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("output_name", T.StringType(), True),
    ]
)

PARAM_GRID = T.StructType(
    [
        T.StructField("space", T.StringType(), True),
        T.StructField("stage", T.IntegerType(), True),
        T.StructField("param", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("choices", T.ArrayType(T.StringType()), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("step", T.DoubleType(), True),
        T.StructField("draws", T.IntegerType(), True),
        T.StructField("mean", T.DoubleType(), True),
        T.StructField("sd", T.DoubleType(), True),
    ]
)

PREDICTIONS = T.StructType(
    [T.StructField("passenger_id", T.LongType(), True), T.StructField("survived", T.IntegerType(), True)]
)

TABLE_SCHEMAS = {
    "train_passengers": TRAIN_PASSENGERS,
    "test_passengers": TEST_PASSENGERS,
    "test_outcomes": TEST_OUTCOMES,
    "submissions": SUBMISSIONS,
    "model_runs": MODEL_RUNS,
    "param_grid": PARAM_GRID,
}
