"""Exact jobs against their reference SQL (DuckDB over the raw tables)."""

import pytest

from keelson.plans import exploration, uploads
from keelson.streaming import jobs as streams
from keelson.testing import compare, duck

STREAMS = {
    "stream_survival_by_band": (streams.stream_survival_by_band, "survival_by_fare_and_family"),
    "stream_prediction_upsert": (streams.stream_prediction_upsert, "stream_prediction_upsert"),
    "stream_submission_tally": (streams.stream_submission_tally, "stream_submission_tally"),
    "late_submission_counts_stream": (streams.late_submission_counts_stream, "late_submission_counts"),
    "stream_score_arrivals": (streams.stream_score_arrivals, "stream_score_arrivals"),
}


def test_validation_writes_quarantine_and_clean_rows(spark, odd, tmp_path):
    q, v = str(tmp_path / "quarantine"), str(tmp_path / "valid")
    uploads.submission_validation(spark, odd, q, v).collect()
    con = duck(odd)
    total = con.execute("SELECT count(*) FROM submissions").fetchall()[0][0]
    bad = con.execute(
        "SELECT count(*) FROM submissions WHERE NOT (COALESCE(survived IN (0, 1), false) "
        "AND passenger_id IN (SELECT passenger_id FROM test_passengers))"
    ).fetchall()[0][0]
    assert spark.read.parquet(q).count() == bad
    assert spark.read.parquet(v).count() == total - bad


def test_split_label_predictors_rejoin_to_input(spark, small, tmp_path):
    path = str(tmp_path / "predictors")
    labels = exploration.split_label(spark, small, path)
    predictors = spark.read.parquet(path)
    assert "survived" not in predictors.columns and len(predictors.columns) == 11
    rejoined = labels.join(predictors, "passenger_id")
    ok, msg = compare(
        rejoined.select(exploration.RAW_COLUMNS),
        duck(small),
        "SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, "
        "CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked FROM train_passengers",
    )
    assert ok, msg
