"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller and itself) to the smallest of them all."""
    if large:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Large and small stars alternate until nothing changes, which takes about as
    many passes as the logarithm of the longest path. Each pass is written to
    the shared checkpoint folder; only a count and a checksum reach the driver.
    No node's neighbours are ever gathered in one place.
    """

    def state(frame: DataFrame):
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = materialize(links.where("a <> b").distinct())
    before = None
    while (after := state(now)) != before:
        before = after
        now = materialize(_star(_star(now, large=True), large=False).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
