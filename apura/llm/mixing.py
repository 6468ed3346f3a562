"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words. Its documents are taken whole: as
often as fits into target / size for all of them, and one time more for a
random part. That part is drawn with the cube method: the inclusion
probabilities move along directions that change neither the expected number of
documents nor the expected number of words, until each is 0 or 1 but for a few
documents, whose rounding is the landing.

A source's documents are split into blocks of bounded size, so a source that
holds a third of all rows is drawn by many tasks. What a block leaves open (two
documents at most) meets the leftovers of the other blocks in the next pass.

A null text has size 0. A null source is a source of its own, the last in
order. Rows equal in id, text and source are taken equally often. Sources whose texts
are all empty get the target 0. Random choices depend on the rows and the seed
alone, so reruns agree.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.rows import words
from apura.operators.common import global_rank, null_safe_join
from apura.session import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: All targets together, as a multiple of all sizes.
TOTAL = 1.5
#: No document is taken more often than this.
MAX_REPEATS = 2
#: Documents drawn together by one call.
BLOCK = 4000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from rows of ``source`` and ``size``.

    Shares are by weight; a source whose share exceeds ``max_repeats`` times
    its size stops there, and the excess goes to the others by weight, until
    none is above. Each step of that is one aggregate over the sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    shares = materialize(ranked.withColumn("weight", weight).withColumn("most", F.col("source_size").cast("double") * max_repeats))
    wanted = (shares.agg(F.sum("source_size")).first()[0] or 0) * total
    per_weight = 0.0
    while True:
        above = F.col("most") <= F.lit(per_weight) * F.col("weight")
        row = shares.agg(
            F.sum(F.when(above, F.col("most")).otherwise(0.0)).alias("full"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        raised = (wanted - row["full"]) / row["open"] if row["open"] else per_weight
        if raised <= per_weight * (1 + 1e-12):
            break
        per_weight = raised
    target = F.least(F.col("most"), F.lit(per_weight) * F.col("weight"))
    return shares.select("source", F.col("source_size").cast("long").alias("source_size"), "n_docs", target.alias("target"))


def cube_flight(probability: list[float], counts: list[int], sizes: list[int], rng: random.Random) -> list[float]:
    """Move ``probability`` until all but two entries at most are 0 or 1.

    Three open entries at a time and two sums to keep leave one free direction,
    the cross product of the two constraint rows. How far it is followed, and
    which way, is drawn so that every entry keeps its expectation.
    """
    p = list(probability)
    live: list[int] = []
    for k, start in enumerate(p):
        if not 0.0 < start < 1.0:
            continue
        live.append(k)
        while len(live) == 3:
            a, b, c = live
            u = (
                counts[b] * sizes[c] - counts[c] * sizes[b],
                counts[c] * sizes[a] - counts[a] * sizes[c],
                counts[a] * sizes[b] - counts[b] * sizes[a],
            )
            if not any(u):
                # All three are proportional: one constraint is left, and two entries can trade.
                u = (counts[b], -counts[a], 0) if counts[a] or counts[b] else (1, 0, 0)
            up = down = math.inf
            for i, d in zip(live, u, strict=True):
                if d > 0:
                    up, down = min(up, (1 - p[i]) / d), min(down, p[i] / d)
                elif d < 0:
                    up, down = min(up, p[i] / -d), min(down, (1 - p[i]) / -d)
            step = up if rng.random() * (up + down) < down else -down
            for i, d in zip(live, u, strict=True):
                moved = p[i] + step * d
                p[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            live = [i for i in live if 0.0 < p[i] < 1.0]
    return p


def _land(p: list[float], sizes: list[int]) -> list[float]:
    """Round the open entries so that their words come nearest to what is expected of them."""
    still = [i for i, x in enumerate(p) if 0.0 < x < 1.0]
    wanted = sum(p[i] * sizes[i] for i in still)
    best = min(range(2 ** len(still)), key=lambda bits: abs(sum(sizes[i] for k, i in enumerate(still) if bits >> k & 1) - wanted))
    for k, i in enumerate(still):
        p[i] = float(best >> k & 1)
    return p


def _draw(units: DataFrame, last: bool, seed: int) -> DataFrame:
    """One pass of flights, one per source and block; in the last pass followed by the landing."""

    def fly(frame: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: what stays open at the end is small.
        frame = frame.sort_values(["weight", "row"], ascending=[False, True], ignore_index=True)
        sizes = frame["weight"].tolist()
        rng = random.Random(f"{seed}/{frame['row'].iloc[0]}/{len(frame)}")
        p = cube_flight(frame["p"].tolist(), frame["n"].tolist(), sizes, rng)
        frame["p"] = _land(p, sizes) if last else p
        return frame

    return units.groupBy("source", "block").applyInPandas(fly, units.schema)


def copies(sizes: DataFrame, targets: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """``row`` and ``copies``: how often the mix takes each document.

    ``sizes`` has ``row``, ``source`` and ``size``, ``targets`` what
    ``source_targets`` returns.
    """
    distinct = sizes.groupBy("row", "source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("weight"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(ratio + 1e-9)
    blocks = F.ceil(F.col("n_docs") / F.lit(block))
    units = null_safe_join(distinct, targets, ["source"]).select(
        "row",
        "source",
        "n",
        "weight",
        whole.cast("int").alias("whole"),
        F.greatest(F.lit(0.0), ratio - whole).alias("p"),
        F.pmod(F.xxhash64("row", F.lit(seed)), blocks).alias("block"),
    )
    most = math.ceil((targets.agg(F.max("n_docs")).first()[0] or 0) / block)
    done: DataFrame | None = None
    while True:
        drawn = materialize(_draw(units, most <= 1, seed))
        settled = drawn.where("p = 0 or p = 1")
        done = settled if done is None else done.unionByName(settled)
        if most <= 1:
            break
        # Each block leaves two documents at most, so this many blocks' leftovers fill one again.
        fan_in = block // 2
        units = drawn.where("p > 0 and p < 1").withColumn("block", F.floor(F.col("block") / fan_in).cast("long"))
        most = math.ceil(most / fan_in)
    return done.select("row", (F.col("whole") + F.col("p")).cast("int").alias("copies"))


def _row() -> Column:
    """Rows that share id and text but not their source are drawn for each source."""
    return F.xxhash64("doc_id", "text", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))


def plan_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: ``row``, ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies``."""
    sizes = materialize(docs.select(_row().alias("row"), "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")))
    targets = materialize(source_targets(sizes))
    return null_safe_join(sizes, targets, ["source"]).join(copies(sizes, targets, seed), "row")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its columns unchanged."""
    plan = plan_mix(docs, seed).where("copies > 0").select("row", "copies").distinct()
    packed = docs.select(_row().alias("row"), F.struct("*").alias("doc"))
    return packed.join(plan, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
