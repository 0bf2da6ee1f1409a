"""keelson: feature engineering, model selection and ensembling for binary
classification on Spark tables.

The package turns a raw passenger-style manifest into banded categorical
features, one-hot design matrices, stratified folds, tuned classifiers,
stacked and voted ensembles and exported submissions, and it audits the
prediction uploads that such runs produce.  Every operator takes and returns
Spark DataFrames; only small fitted parameters (dictionaries, weights, trees)
ever reach the Spark driver.
"""

__all__ = ["session", "schema"]
