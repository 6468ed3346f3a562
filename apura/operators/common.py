"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.session import materialize


def shuffle_partitions(df: DataFrame) -> int:
    """As many partitions as the session's shuffles have, which is set by the size of the data."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def partitions_for(df: DataFrame, rows: int = 100_000) -> int:
    """As many partitions as the session's shuffles have, or more where each would get over ``rows`` of the rows.

    A task that sorts lines then needs the same memory however long the table is.
    """
    return max(shuffle_partitions(df), -(-df.count() // rows))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    return joined.drop(*[f"_r_{k}" for k in keys])


def with_group_total(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Attach the sum of ``value`` over each ``keys`` group to every row.

    Written as an aggregate joined back rather than a window, so a hot group is
    pre-aggregated on the map side and the join can be split by adaptive skew
    handling instead of sending the whole group to one task.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias(out))
    return null_safe_join(df, totals, keys, "left")


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked ``k`` or better per group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so only ``k`` rows per group and map task move.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def rank_within(df: DataFrame, partition: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w))


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank", total: str | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a single-task sort.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row count of all earlier partitions. Only the per-
    partition counts (one row per partition) are broadcast. ``order`` must be
    a total order (end it with the natural key). Optionally adds the row count.

    The numbered partitions are written once to the checkpoint folder and the
    counts are taken from that copy: range boundaries come from sampling, and
    two evaluations of a non-deterministic input could otherwise split rows
    differently.
    """
    ranged = df.repartitionByRange(shuffle_partitions(df), *order).sortWithinPartitions(*order)
    # The partition's number and, in the lower 33 bits, the row's place in it. A window would deal all rows out again.
    placed = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()))
    local = placed.select("*", F.shiftright("_at", 33).alias("_pid"), (F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_rn")).drop("_at")
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    out = local.join(F.broadcast(offsets), "_pid").withColumn(rank, (F.col("_off") + F.col("_rn")).cast("int"))
    if total:
        out = out.withColumn(total, F.col("_total").cast("long"))
    return out.drop("_pid", "_rn", "_off", "_total")


def paginate(df: DataFrame, order: list[Column], size: int) -> DataFrame:
    """Rank, page number, row total and page count for a listing in pages of ``size``."""
    ranked = global_rank(df, order, "rank", total="total")
    return ranked.withColumn("page", F.ceil(F.col("rank") / F.lit(size)).cast("int")).withColumn(
        "pages", F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(size))).cast("int")
    )
