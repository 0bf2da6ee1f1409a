"""A stopped stream resumes from its checkpoint without losing or repeating rows."""

import os

from keelson.plans.sql import load
from keelson.streaming import jobs as streams
from keelson.testing import compare, duck


def write_part(pdf, path):
    """Write upload rows as Parquet with UTC-adjusted microsecond timestamps, like the source tables."""
    pdf = pdf.copy()
    pdf["scored_at"] = pdf["scored_at"].dt.tz_localize("UTC")
    pdf.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True, index=False)


def test_tally_resumes_after_new_files(spark, small, tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    src = spark.read.parquet(os.path.join(small, "submissions.parquet"))
    first, second = src.randomSplit([0.5, 0.5], seed=7)
    write_part(first.toPandas(), folder / "submissions.parquet")
    work = str(tmp_path / "work")
    streams.submission_tally_stream(spark, str(folder), work)
    write_part(second.toPandas(), folder / "submissions-0002.parquet")
    streams.submission_tally_stream(spark, str(folder), work)
    got = streams.stream_submission_tally(spark, str(folder), work)
    ok, msg = compare(got, duck(small), load("stream_submission_tally"))
    assert ok, msg


def test_upsert_is_order_free(spark, small, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    src = spark.read.parquet(os.path.join(small, "submissions.parquet")).orderBy("scored_at", ascending=False)
    pdf = src.toPandas()
    half = len(pdf) // 2
    write_part(pdf.iloc[:half], folder / "submissions.parquet")
    work = str(tmp_path / "work")
    streams.prediction_upsert_stream(spark, str(folder), f"{work}/result", f"{work}/checkpoint")
    write_part(pdf.iloc[half:], folder / "submissions-0002.parquet")
    got = streams.stream_prediction_upsert(spark, str(folder), work)
    ok, msg = compare(got, duck(small), load("stream_prediction_upsert"))
    assert ok, msg
