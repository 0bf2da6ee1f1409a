"""Plan shape: the feature recipe is one narrow projection; scans are pruned and filtered."""

from keelson.operators.features import features_sentinel
from keelson.plans import exploration, tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_recipe_has_no_exchange_or_python(spark, small):
    p = plan(features_sentinel(tables.train(spark, small)))
    assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_filter_reaches_the_scan(spark, small):
    p = plan(exploration.filter_equals(spark, small))
    assert "PushedFilters: [IsNotNull(pclass), EqualTo(pclass,3)]" in p


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(exploration.sum_columns(spark, small))
    assert "ReadSchema: struct<passenger_id:bigint,sibsp:int,parch:int>" in p
