"""Hand-built edge cases for the feature, encoding, fold, ensemble and upload operators."""

import math
import os

import pytest
from pyspark.sql import functions as F

from keelson.functions.features import FAMILY_BANDS, band, contains_flag, family_size, fill
from keelson.operators import encoding, folds, selection, submissions, weights
from keelson.operators.features import drop_columns, features_mean, features_sentinel
from keelson.operators.profile import correlation_matrix
from keelson.schema import PREDICTIONS, TRAIN_PASSENGERS
from keelson.sources.tables import read_csv_table

COLS = [f.name for f in TRAIN_PASSENGERS.fields]


def passengers(spark, rows):
    """Made-up passenger rows for the tests: dicts with any subset of the columns."""
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, TRAIN_PASSENGERS)


def test_csv_scan_unescapes_quotes_and_maps_null_tokens(spark, tmp_path):
    p = tmp_path / "people.csv"
    p.write_text('passenger_id,survived\n1,"0"\n2,\n3,NA\n')
    df = read_csv_table(spark, str(p), PREDICTIONS).orderBy("passenger_id").collect()
    assert [r["survived"] for r in df] == [0, None, None]
    q = tmp_path / "names.csv"
    q.write_text('name\n"Doe, Mr. J ""Jack"""\n')
    from pyspark.sql import types as T

    got = read_csv_table(spark, str(q), T.StructType([T.StructField("name", T.StringType())])).collect()
    assert got[0]["name"] == 'Doe, Mr. J "Jack"'


def test_family_size_fill_and_band(spark):
    df = spark.createDataFrame([(None, 2), (0, 0), (1, 0), (2, 1), (3, 1), (25, 25)], "a int, b int")
    fam = family_size(F.col("a"), F.col("b"))
    got = df.select(fam.alias("s"), band(fill(fam, -1).cast("double"), FAMILY_BANDS).alias("b")).collect()
    assert [r["s"] for r in got] == [None, 0, 1, 3, 4, 50]
    assert [r["b"] for r in got] == ["Unknown", "0", "4_below", "4_below", "4_above", None]


def test_master_flag(spark):
    df = spark.createDataFrame([("Doe, Master. J",), ("Masterson, Mr. J",), ("master",), (None,)], "name string")
    got = [r[0] for r in df.select(contains_flag(F.col("name"), "Master")).collect()]
    assert got == ["Yes", "Yes", "No", "No"]


def test_high_fare_flag_and_fare_bands(spark):
    rows = [
        {"passenger_id": 1, "pclass": 3, "sex": "female", "fare": 24.0},
        {"passenger_id": 2, "pclass": 3, "sex": "female", "fare": 24.01},
        {"passenger_id": 3, "pclass": 3, "sex": "female", "fare": None},
        {"passenger_id": 4, "pclass": 3, "sex": "Female", "fare": 30.0},
        {"passenger_id": 5, "pclass": 1, "sex": "female", "fare": 0.0},
        {"passenger_id": 6, "fare": 10.5},
        {"passenger_id": 7, "fare": 75.0},
        {"passenger_id": 8, "fare": 1500.0},
    ]
    got = {r["passenger_id"]: r for r in features_sentinel(passengers(spark, rows)).collect()}
    assert [got[i]["fem_hfare_pcl3"] for i in (1, 2, 3, 4)] == ["No", "Yes", "No", "No"]
    assert [got[i]["fare"] for i in (3, 5, 6, 7, 8)] == ["Unknown", "10.5_below", "10.5_to_75", "75_above", None]
    assert got[6]["pclass"] == -1 and got[6]["sex"] == "Unknown"


def test_nan_fare_is_missing(spark, tmp_path):
    rows = [{"passenger_id": 1, "pclass": 3, "sex": "female", "fare": float("nan")}]
    path = str(tmp_path / "t.parquet")
    passengers(spark, rows).write.parquet(path)
    from keelson.sources.tables import read_passengers

    got = features_sentinel(read_passengers(spark, path)).collect()[0]
    assert got["fem_hfare_pcl3"] == "No" and got["fare"] == "Unknown"


def test_mean_fill_uses_own_table(spark):
    rows = [{"passenger_id": i, "fare": f} for i, f in [(1, 5.0), (2, 25.0), (3, None)]]
    got = {r["passenger_id"]: r["fare"] for r in features_mean(passengers(spark, rows)).collect()}
    assert got[3] == "10.5_to_75"


def test_drop_absent_column_fails(spark):
    df = passengers(spark, [{"passenger_id": 1}])
    with pytest.raises(ValueError):
        drop_columns(df, ["no_such_column"])


def test_dictionary_sorts_in_own_type_and_drop_first(spark):
    df = spark.createDataFrame([(2, "4_below"), (10, "0"), (-1, "4_above")], "pclass int, fam string")
    d = encoding.fit_dictionary(df, ["pclass", "fam"])
    assert [lv.value for lv in d.levels["pclass"]] == [-1, 2, 10]
    names = d.with_drop_first().column_names()
    assert names == ["pclass_2", "pclass_10", "fam_4_above", "fam_4_below"]


def test_unseen_levels_zero_or_error(spark):
    train = spark.createDataFrame([("male",), ("female",)], "sex string")
    d = encoding.fit_dictionary(train, ["sex"])
    test = spark.createDataFrame([(1, "Female"), (2, None)], "passenger_id long, sex string")
    got = encoding.one_hot(test, d, keep=("passenger_id",)).orderBy("passenger_id").collect()
    assert [list(r["x"]) for r in got] == [[0.0, 0.0], [0.0, 0.0]]
    with pytest.raises(ValueError, match="sex"):
        encoding.one_hot_strict(test, d.with_drop_first())


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([([1.0, 0.0, 1.0],), ([1.0, 1.0, 0.0],), ([1.0, 0.0, 1.0],)], "x array<double>")
    got = {(r["a"], r["b"]): r["r"] for r in correlation_matrix(df, ["c", "u", "v"]).collect()}
    assert got[("c", "u")] is None and got[("c", "c")] is None
    assert got[("u", "u")] == 1.0 and abs(got[("u", "v")] + 1.0) < 1e-12


def test_stratified_fold_sizes(spark):
    rows = [(i, 0) for i in range(1, 8)] + [(i, 1) for i in range(8, 14)]
    df = spark.createDataFrame(rows, "passenger_id long, survived int")
    got = folds.stratified_folds(df).collect()
    sizes = {c: [sum(1 for r in got if r["survived"] == c and r["fold"] == f) for f in range(5)] for c in (0, 1)}
    assert sizes == {0: [2, 2, 1, 1, 1], 1: [1, 1, 2, 1, 1]}
    by_id = {r["passenger_id"]: r["fold"] for r in got}
    assert [by_id[i] for i in range(1, 8)] == [0, 0, 1, 1, 2, 3, 4]


def test_shuffled_folds_ignore_label_and_partitioning(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "passenger_id").withColumn("survived", F.lit(1))
    a = {r["passenger_id"]: r["fold"] for r in folds.shuffled_folds(df).collect()}
    b = {r["passenger_id"]: r["fold"] for r in folds.shuffled_folds(df.repartition(7).withColumn("survived", F.lit(0))).collect()}
    assert a == b
    sizes = [sum(1 for v in a.values() if v == f) for f in range(5)]
    assert all(abs(s - 400) <= 4 * math.sqrt(400) for s in sizes)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "passenger_id long, survived int")
    got = {r["passenger_id"]: r["weight"] for r in weights.balanced_weights(df).collect()}
    assert abs(got[1] - 2 / 3) < 1e-12 and abs(got[4] - 2.0) < 1e-12


def test_summary_ranks_and_ties():
    acc, mean, std = selection.summarise({0: {f: (s, 10) for f, s in enumerate([8, 8, 8, 8, 9])}})[0]
    assert abs(mean - 0.82) < 1e-12 and abs(std - 0.04) < 1e-12
    r = selection.ranks({0: 0.8, 1: 0.8, 2: 0.7})
    assert r == {0: 1, 1: 1, 2: 3}
    assert selection.best({0: 0.8, 1: 0.8}, [0, 1]) == 0


def test_vote_and_diff(spark):
    rows = [("r%d" % i, 1, v, "2026-01-01 00:00:00") for i, v in enumerate([1, 1, 1, 1, 0, 0, 0])]
    rows += [("r%d" % i, 2, v, "2026-01-01 00:00:00") for i, v in enumerate([1, 1, 0, 0])]
    sub = spark.createDataFrame(rows, "run_id string, passenger_id long, survived int, scored_at string").withColumn(
        "scored_at", F.to_timestamp("scored_at")
    )
    cur = submissions.current_predictions(sub)
    test = spark.createDataFrame([(1,), (2,)], "passenger_id long")
    got = {r["passenger_id"]: r["survived"] for r in submissions.majority_vote(cur, test, [f"r{i}" for i in range(7)]).collect()}
    assert got == {1: 1, 2: 0}
    assert submissions.prediction_diff(cur, "r0", "r0").count() == 0
    assert {r["passenger_id"] for r in submissions.prediction_diff(cur, "r0", "r2").collect()} == {2}
    assert {r["passenger_id"] for r in submissions.prediction_diff(cur, "r0", "r4").collect()} == {1, 2}


def test_current_prediction_tie_goes_to_zero(spark):
    rows = [("r", 1, 1, "2026-01-01 00:00:00"), ("r", 1, 0, "2026-01-01 00:00:00"), ("r", 1, 1, "2025-01-01 00:00:00"), ("r", 1, 2, "2027-01-01 00:00:00")]
    sub = spark.createDataFrame(rows, "run_id string, passenger_id long, survived int, scored_at string").withColumn(
        "scored_at", F.to_timestamp("scored_at")
    )
    r = submissions.current_predictions(sub).collect()[0]
    assert r["survived"] == 0 and r["copies"] == 3


def test_streams_read_folder_tables_like_files(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from keelson.streaming import jobs

    for name in ("submissions", "model_runs"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    key = F.xxhash64("run_id", "rows", "valid")
    sums = [jobs.stream_submission_tally(spark, str(d)).agg(F.count("*"), F.sum("rows"), F.bit_xor(key)).first() for d in (small, tmp_path)]
    assert sums[0] == sums[1] and sums[0][1] > 0


def test_runs_without_a_scored_passenger_keep_their_row(spark):
    from keelson.operators.submissions import run_auc

    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 0), ("b", 9, 1)], "run_id string, passenger_id long, survived int")
    outcomes = spark.createDataFrame([(1, 1), (2, 0)], "passenger_id long, survived int")
    found = {r.run_id: (r.positives, r.negatives, r.auc) for r in run_auc(rows, outcomes, rows).collect()}
    assert found == {"a": (1, 1, 1.0), "b": (0, 0, None)}


def test_folds_of_alternating_labels(spark):
    from keelson.operators.folds import stratified_folds

    rows = spark.createDataFrame([(i, i % 2) for i in range(20)], "passenger_id long, survived int")
    assert [r.fold for r in stratified_folds(rows).orderBy("passenger_id").collect()] == [i // 4 for i in range(20)]
