"""Column expressions that the text operators share.

A *word* is a run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def without(text: Column, characters: str) -> Column:
    """``text`` with every one of ``characters`` taken out."""
    return F.translate(text, characters, "")
