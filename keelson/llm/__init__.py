"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  Operators take and return DataFrames; the
ready-made jobs over a folder of tables are in :mod:`keelson.llm.queries`.
"""
