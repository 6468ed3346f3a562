"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A document's fingerprint has a bit set where more than half of its word
shingles' 64-bit hashes have it set. Documents whose fingerprints differ in
few enough bits are linked, and linked documents form groups.

Candidates: a fingerprint is cut into blocks, more than the bits that may
differ, so two linked fingerprints agree in all but ``radius`` blocks at least.
They therefore meet in one bucket for some choice of blocks. No link is lost.

Comparison: a bucket's fingerprints are stored as 64 bit planes, so one machine
word holds the same bit of 64 fingerprints. Distances to a query grow plane by
plane in carry-save counters, and a word of 64 is abandoned once all its
distances exceed the radius.

Equal fingerprints are collapsed before anything is compared, and buckets
larger than ``PART`` are compared part by part, in tasks of bounded size. Each
task links its fingerprints to the smallest of their group, not all pairs: such
stars are what the search for components ends with, so few passes remain.

A null or blank text has the fingerprint zero, linked like any other. Null ids
never name a group unless all its ids are null. Repeated rows share a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.components import connected_components
from apura.llm.rows import join_decisions, row_key
from apura.session import materialize

SHINGLE = 4
RADIUS = 4
#: Fingerprints of one bucket that are compared at once.
PART = 4096
#: Rows that one comparing call gets, unless a bucket is larger.
GROUP_ROWS = 40_000
#: Words of 64 distances that are counted at once.
STEP = 100_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The unsigned 64-bit fingerprint of one text, A-Z lower-cased."""
    found = (text or "").encode(errors="replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    size = min(shingle, len(found))
    votes, n = np.zeros(64, np.int64), len(found) - size + 1
    for k in range(0, n, 50_000):
        hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts[k : min(n, k + 50_000)], ends[k + size - 1 :], strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprints of a text column as signed 64-bit integers."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return run(text)


def block_masks(n: int, radius: int, bucket: int = 256) -> list[int]:
    """The bits to agree in, one mask for each choice of blocks.

    More blocks give more choices and smaller buckets; as many are used as keep
    ``n`` evenly spread fingerprints at about ``bucket`` a bucket.
    """
    blocks = radius + 1
    while n > bucket * 2 ** (64 // blocks * (blocks - radius)) and blocks < 2 * radius + 2:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, the k-th holding bit k of all values, 64 values to a word; the length must divide by 64."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _within(planes: np.ndarray, word: np.ndarray, query: np.ndarray, lanes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which (word, query) entries hold a fingerprint within the radius, and in which lanes."""
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    where, alive = np.arange(len(word)), lanes
    counters = [np.zeros(len(word), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(word), np.uint64)
    for k in range(0, 64, 2):
        first, second = (planes[j][word] ^ (np.uint64(0) - (query >> np.uint64(j) & np.uint64(1))) for j in (k, k + 1))
        # A full adder takes two planes at once, its carry ripples through the higher counters.
        half = counters[0] ^ first
        carry = counters[0] & first | half & second
        counters[0] = half ^ second
        for c in range(1, len(counters)):
            counters[c], carry = counters[c] ^ carry, counters[c] & carry
        over |= carry
        if k % 8 == 6:
            more, same = over.copy(), ~over
            for c in reversed(range(len(counters))):
                if radius >> c & 1:
                    same &= counters[c]
                else:
                    more |= same & counters[c]
                    same &= ~counters[c]
            alive = alive & (full ^ more)
            keep = np.flatnonzero(alive)
            if len(keep) < len(alive):
                where, alive, word, query, over = where[keep], alive[keep], word[keep], query[keep], over[keep]
                counters = [c[keep] for c in counters]
            if not len(keep):
                break
    return where, alive


def close_pairs(values: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one bucket within the radius, in batches; ``bucket`` must be sorted."""
    if not len(values):
        return
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    size = np.diff(np.r_[start, len(bucket)])
    words = -(-size // 64)
    base = np.r_[0, np.cumsum(words)]
    of = np.repeat(np.arange(len(start)), size)
    slot = base[of] * 64 + np.arange(len(values)) - start[of]
    owner = np.full(base[-1] * 64, -1)
    owner[slot] = np.arange(len(values))
    laid = np.zeros(base[-1] * 64, np.uint64)
    laid[slot] = values
    planes = bit_planes(laid)
    filled = np.packbits(owner >= 0, bitorder="little").view("<u8")
    # Each value meets the words from its own to the end of its bucket.
    todo = base[of + 1] - slot // 64
    done = np.r_[0, np.cumsum(todo)]
    at = 0
    while at < len(values):
        to = max(at + 1, int(np.searchsorted(done, done[at] + STEP, "right")) - 1)
        who = np.repeat(np.arange(at, to), todo[at:to])
        step = np.arange(len(who)) - np.repeat(done[at:to] - done[at], todo[at:to])
        word = slot[who] // 64 + step
        later = np.uint64(0xFFFFFFFFFFFFFFFE) << (slot[who] % 64).astype(np.uint64)
        lanes = filled[word] & np.where(step == 0, later, np.uint64(0xFFFFFFFFFFFFFFFF))
        hit, alive = _within(planes, word, values[who], lanes, radius)
        for k in range(0, len(hit), 20_000):
            bits = np.unpackbits(alive[k : k + 20_000].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(bits)
            yield who[hit[k + row]], owner[word[hit[k + row]] * 64 + lane]
        at = to


def group_links(values: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect what the close pairs connect: each position to the first of its group."""
    root = np.arange(len(values))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in close_pairs(values, bucket, radius):
        while len(a):
            ra, rb = root[a], root[b]
            while (ra != root[ra]).any() or (rb != root[rb]).any():
                ra, rb = root[ra], root[rb]
            apart = np.flatnonzero(ra != rb)
            a, b = a[apart], b[apart]
            _, one = np.unique(ra[apart], return_index=True)
            for i in one.tolist():
                x, y = top(int(a[i])), top(int(b[i]))
                root[max(x, y)] = min(x, y)
    while (root != root[root]).any():
        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([linked, root[linked]], axis=1)


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that connect all within the radius."""
    n = distinct.count()
    masks = block_masks(n, radius)
    keyed = distinct.select(
        "fp",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])).alias("mask", "agreed"),
    )
    crowded = (
        keyed.groupBy("mask", "agreed").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > PART)
        .select("mask", "agreed", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    )
    # In a crowded bucket every part meets every other: a fingerprint goes to one task for each.
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    placed = (
        keyed.join(crowded, ["mask", "agreed"], "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)))
        .select("fp", F.xxhash64("mask", "agreed", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )
    groups = max(1, n * len(masks) // GROUP_ROWS)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        bucket, fp = frame["bucket"].to_numpy(), frame["fp"].to_numpy()
        order = np.lexsort((fp, bucket))
        fp = fp[order]
        pairs = group_links(fp.view(np.uint64), bucket[order], radius)
        return pd.DataFrame({"a": fp[pairs[:, 0]], "b": fp[pairs[:, 1]]})

    return placed.groupBy(F.pmod("bucket", F.lit(groups)).alias("group")).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``row``, ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of the group."""
    prints = materialize(docs.select(row_key().alias("row"), "doc_id", fingerprints(F.col("text"), shingle).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fp")
    named = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(smallest, "component").select("fp", "component", "component_id")
    return prints.join(by_print, "fp").select(
        "row", "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group, the one with the smallest id, with its columns unchanged."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    chosen = near_duplicates(docs, shingle, radius).groupBy("component").agg(F.min(order).alias("best")).select("best.row")
    # Rows that repeat in full share a key; one of them is kept.
    return join_decisions(docs, chosen, "left_semi").dropDuplicates(["row"]).select("doc.*")
