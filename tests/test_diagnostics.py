"""Laws of the jobs that explain models, and of the folds and fits below them."""

import pytest
from keelson.operators.folds import fold_sizes, stratified_folds


def test_fold_ends_are_found_in_wide_id_ranges(spark):
    ids = sorted({(i * 7919**3) % 10**15 - 10**14 for i in range(300)})
    rows = [(x, int(i % 3 == 0)) for i, x in enumerate(ids)]
    found = {r.passenger_id: r.fold for r in stratified_folds(spark.createDataFrame(rows, "passenger_id long, survived int")).collect()}
    offset = 0
    for cls in (1, 0):
        mine = [x for x, y in rows if y == cls]
        expected = [f for f, size in enumerate(fold_sizes(len(mine), offset, 5)) for _ in range(size)]
        assert [found[x] for x in mine] == expected
        offset += len(mine)
    assert "Exchange" not in stratified_folds(spark.createDataFrame(rows, "passenger_id long, survived int"))._jdf.queryExecution().toString()
