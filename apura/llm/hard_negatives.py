"""Hard negatives for contrastive training, from exact integer scores.

An anchor's positives are its nearest rows of the same label. Its hard negatives
are the nearest rows of other labels that score no more than a positive, but not
much less. The score is the inner product of the vectors in whole steps of
``1 / scale``, so it is exact and equal on every machine.

Scores come from matrix products in a residue number system: the vectors are
reduced modulo a few small primes, one float32 product for each prime is exact
because its sums stay below 2**24, and the Chinese remainder theorem puts the
signed score together. As many primes are used as the longest vector needs.

All rows meet all anchors in blocks of bounded size. Only each block's best rows
for an anchor are shuffled on.

Rows with a null id, label or vector, or any null or non-finite component, take
no part, nor do vectors of another length than most or so long that a score
might not fit a long. Ties go to the smaller id. Equal rows count once. Rows
that share only their id count each, but not for one another. An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.operators.common import top_k

#: Products of residues of these primes, added up over ``DEPTH`` components, are below 2**24.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
DEPTH = 1024
#: Rows and anchors that meet in one task, and scores it holds at once.
BLOCK, HELD = 20_000, 4_000_000


def primes_for(largest: float) -> tuple[int, ...]:
    """As many primes as tell apart all whole numbers from ``-largest`` to ``largest``."""
    n = next(n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 2 * largest + 1)
    return PRIMES[:n]


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from ``-(prime - 1) / 2`` to ``(prime - 1) / 2`` of whole numbers held as doubles."""
    rest = np.mod(values, prime)
    return np.where(rest > prime // 2, rest - prime, rest)


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [_centred(vectors, p).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of two sets of vectors, given by their residues, as longs."""
    total = np.zeros((len(left[0]), len(right[0])), np.int64)
    digits: list[np.ndarray] = []
    weight = 1
    for k, prime in enumerate(primes):
        rest = np.zeros(total.shape)
        for at in range(0, left[k].shape[1], DEPTH):
            rest = _centred(rest + left[k][:, at : at + DEPTH] @ right[k][:, at : at + DEPTH].T, prime)
        # The number in mixed radix: each prime gives one more digit.
        for digit, before in zip(digits, primes, strict=False):
            rest = _centred((rest - digit) * pow(before, -1, prime), prime)
        digits.append(rest)
        total += rest.astype(np.int64) * weight
        weight *= prime
    return total


def _usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``row``, ``id``, ``label``, ``v`` and the most that a squared length of ``v`` can be in whole steps."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v")).dropna()
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    measured = rows.where(whole).withColumn("square", square).where(F.col("square") < 2.0**60)
    return measured.select(F.xxhash64("id", "label", "v").alias("row"), "*")


def _pairs_of_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Both sides grouped so that each block of rows meets each block of anchors once."""
    m, n = n_rows // BLOCK + 1, n_anchors // BLOCK + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.withColumn("m", F.pmod("row", F.lit(m)).cast("int")).withColumn("n", every(n))
    # Fresh columns, as both sides come from the same table.
    own = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    right = own.withColumn("n", F.pmod("row", F.lit(n)).cast("int")).withColumn("m", every(m))
    return left.groupBy("m", "n").cogroup(right.groupBy("m", "n"))


def _slices(rows: pd.DataFrame, anchors: pd.DataFrame, scale: int, primes: tuple[int, ...]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Some anchors at a time, with their scores against all rows."""
    if not len(rows) or not len(anchors):
        return
    right = residues(np.floor(scale * np.stack(rows["v"].to_list()).astype(float)), primes)
    for part in np.array_split(np.arange(len(anchors)), len(rows) * len(anchors) // HELD + 1):
        if len(part):
            some = anchors.iloc[part]
            left = residues(np.floor(scale * np.stack(some["v"].to_list()).astype(float)), primes)
            yield some, exact_products(left, right, primes)


def _without_copies(frame: pd.DataFrame) -> pd.DataFrame:
    """Each row once, by id: a stable sort by score then leaves ties in order. Copies share a block."""
    return frame.drop_duplicates("row").sort_values(["id", "row"], ignore_index=True)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and positive, its hard negatives, nearest first.

    Gives ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. ``is_anchor`` is a condition on the
    column ``id``. A negative scores from ``least_percent`` to 100 percent of its positive.
    """
    usable = _usable(vectors, id_col, label_col, vector_col, scale)
    sizes = usable.groupBy(F.size("v").alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(is_anchor, 1)).alias("anchors"), F.max("square").alias("square")
    )
    most = sizes.orderBy(F.desc("n"), "length").first() or {"length": 0, "n": 0, "anchors": 0, "square": 0.0}
    primes = primes_for(most["square"])
    rows = usable.where(F.size("v") == most["length"]).drop("square")
    anchors = rows.where(is_anchor)

    def nearest_alike(key: tuple, ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        alike = {label: _without_copies(group) for label, group in ours.groupby("label")}
        for label, group in _without_copies(theirs).groupby("label"):
            others = alike.get(label, ours[:0])
            ids, keys = others["id"].to_numpy(), others["row"].to_numpy()
            for some, scores in _slices(others, group, scale, primes):
                for anchor, name, line in zip(some["row"], some["id"], scores, strict=True):
                    other = np.flatnonzero(ids != name)
                    if len(other) > positives:
                        edge = np.partition(line[other], -positives)[-positives]
                        other = other[line[other] >= edge]
                    best = other[np.argsort(-line[other], kind="stable")[:positives]]
                    found += zip([anchor] * len(best), line[best].tolist(), ids[best].tolist(), keys[best].tolist(), strict=True)
        return pd.DataFrame(found, columns=["row", "score", "positive_id", "positive"])

    def windows(key: tuple, ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        ours = _without_copies(ours)
        ids, labels = ours["id"].to_numpy(), ours["label"].to_numpy()
        for some, scores in _slices(ours, theirs.drop_duplicates("row"), scale, primes):
            for anchor, line in zip(some.itertuples(), scores, strict=True):
                tops = np.array([p["score"] for p in anchor.positives], np.int64)
                # Rounded up: the least whole score that is enough.
                lows = np.array([-(-int(t) * least_percent // 100) for t in tops], np.int64)
                near = np.flatnonzero((line <= tops.max()) & (line >= lows.min()) & (labels != anchor.label) & (ids != anchor.id))
                near = near[np.argsort(-line[near], kind="stable")]
                falling = -line[near]
                for p, top, low in zip(anchor.positives, tops, lows, strict=True):
                    start, stop = np.searchsorted(falling, -top, "left"), np.searchsorted(falling, -low, "right")
                    for at in near[start : min(start + negatives, stop)]:
                        found.append((anchor.row, anchor.id, p["positive"], p["positive_id"], int(top), ids[at], line[at]))
        return pd.DataFrame(found, columns=["row", "anchor_id", "positive", "positive_id", "positive_score", "negative_id", "negative_score"])

    kind = rows.schema["id"].dataType.simpleString()
    alike = _pairs_of_blocks(rows, anchors, most["n"], most["anchors"]).applyInPandas(nearest_alike, f"row long, score long, positive_id {kind}, positive long")
    best = top_k(alike, ["row"], [F.desc("score"), F.asc("positive_id"), F.asc("positive")], positives)
    chosen = best.groupBy("row").agg(F.collect_list(F.struct("score", "positive_id", "positive")).alias("positives"))
    found = _pairs_of_blocks(rows, anchors.join(chosen, "row"), most["n"], most["anchors"]).applyInPandas(
        windows, f"row long, anchor_id {kind}, positive long, positive_id {kind}, positive_score long, negative_id {kind}, negative_score long"
    )
    ranked = top_k(found, ["row", "positive"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
