"""DataFrame operators: feature recipes, profiling, encoding, folds, models,
model selection, ensembles and submission analytics."""
