"""Shared pieces of the corpus operators: words, row keys, joining decisions back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: what separates words everywhere in this package.
SPACES = " \t\n\v\f\r"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a document row from its id and text.

    Rows that repeat both share a key and are always decided alike; rows that
    share only an id stay apart.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where the
    body uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str = "left", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join ``decisions`` (one row per ``row``) to the documents they are about.

    The document's columns travel in one struct ``doc``, so no column name of
    the input can clash with those of the decisions.
    """
    packed = docs.select(row_key(id_col, text_col).alias("row"), F.struct("*").alias("doc"))
    return packed.join(decisions, "row", how)
