"""Word tokenizers, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = "[^A-Za-z0-9_]+"


def words(text: Column) -> Column:
    """Lower-cased (Unicode rules) text cut at every character that is not an ASCII letter,
    digit or underscore; empty pieces dropped.  Null text gives no words."""
    parts = F.split(F.lower(text), NON_WORD, -1)
    return F.coalesce(F.filter(parts, lambda w: w != ""), F.array().cast("array<string>"))


def pieces_of(text: Column) -> Column:
    """The lower-cased text cut at runs of non-word characters; only the first and last
    piece can be empty.  Filtering the exploded pieces keeps the work in generated code."""
    return F.split(F.lower(text), NON_WORD, -1)
