"""Removal of passages that repeat across documents, by windows of three lines.

Every three consecutive lines of a document form a window; windows overlap.
A window found more than once in the corpus keeps its first occurrence, by
document id and line, and all its later occurrences are removed: the lines
they cover are merged and cut from the text.

Blank lines take no part: windows run over the lines that hold a word, and
blank lines stay where they are. Texts of fewer than three such lines have no
window and stay whole. A null text stays null. Rows equal in id and text are
one document delivered twice: they are cut alike, never against each other.
Null ids sort last. Where ids tie, the text's hash decides which is first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.rows import SPACES, join_decisions, let, row_key
from apura.session import materialize

WINDOW = 3


def _windows(text: Column, window: int) -> Column:
    """Per window: two hashes of its lines and the positions of those lines."""
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
        lambda x: F.length(F.btrim(x["line"], F.lit(SPACES))) > 0,
    )

    def build(kept: Column) -> Column:
        def one(i: Column) -> Column:
            part = [F.get(kept, i + F.lit(k)) for k in range(window)]
            content = [p["line"] for p in part]
            return F.struct(
                F.xxhash64(*content).alias("h1"),
                F.xxhash64(F.lit("second"), *content).alias("h2"),
                F.array(*[p["at"] for p in part]).alias("at"),
            )

        last = F.size(kept) - F.lit(window)
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), one))

    return let(lines, build)


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` and ``removed``: the sorted positions of the lines to cut, for documents that lose any.

    Each window is two 64-bit hashes, so only hashes are shuffled. First
    occurrences are found with a partial aggregate, so a passage that a third
    of all documents share is reduced before it moves.
    """
    found = materialize(
        docs.select(
            F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), row_key().alias("row")).alias("doc"),
            F.explode(_windows(F.col("text"), window)).alias("w"),
        ).select("w.h1", "w.h2", F.struct("doc", F.element_at("w.at", 1).alias("line")).alias("place"), "w.at")
    )
    first = found.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = found.join(first, ["h1", "h2"]).where(F.col("place") > F.col("first"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_set("at"))))
    return later.groupBy(F.col("place.doc.row").alias("row")).agg(covered.alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the sorted positions ``removed``."""

    def build(lines: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines)))

        def gaps(edge: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.size(edge) - 2),
                lambda i: F.slice(lines, F.get(edge, i) + 2, F.get(edge, i + 1) - F.get(edge, i) - 1),
            )

        return F.array_join(F.flatten(let(edges, gaps)), "\n")

    return F.when(removed.isNull(), text).otherwise(let(F.split(text, "\n"), build))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without their repeated passages, with ``removed_lines`` (array of positions, null if none).

    All rows and columns stay; ``text`` is replaced, and a column named
    ``removed_lines`` in the input too.
    """
    joined = join_decisions(docs, repeated_lines(docs, window))
    return joined.select("doc.*", F.col("removed").alias("_removed_positions")).withColumns(
        {"text": without_lines(F.col("text"), F.col("_removed_positions")), "removed_lines": F.col("_removed_positions")}
    ).drop("_removed_positions")
