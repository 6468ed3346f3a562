"""Approximate nearest neighbours by balanced posting lists.

Vectors are filed in lists around centroids. A vector near a boundary is filed
in several lists, those whose centroid is nearly as close as the nearest one,
so a query finds it from either side. A query walks a graph over the centroids,
held in memory, to those nearest to it. It takes the nearest lists that surely
hold enough other vectors, and reads all lists within a ratio of their distance.
So a query gets fewer vectors than asked for only if there are no more.

Nearness is the largest inner product, in double precision. One more coordinate
brings all vectors to equal length, which makes the nearest vector the one with
the largest product, whatever the lengths were.

The centroids are fitted on at most ``SAMPLE`` vectors, the first by hash of
their id; every vector is filed. There are at most ``MAX_LISTS`` centroids, so
broadcasting them is bounded. Lists are read in blocks of bounded size, so a
vector that occurs very often makes more tasks, not longer ones.

Vectors that are null, zero or of another length than most, and those with null
or non-finite components, take no part. Ties go to the smaller id. Rows
that repeat an id and vector count once; those that share only their id count
each, but not for one another, and a query that does so is answered for each of
its vectors. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.rows import let
from apura.session import materialize

SAMPLE, MAX_LISTS, LIST_SIZE = 50_000, 2048, 200
#: A vector is filed in up to COPIES lists no farther than BOUNDARY times its nearest.
COPIES, BOUNDARY = 6, 1.06
#: A query reads the lists no farther than REACH times the nearest ones that hold enough vectors.
REACH = 1.13
#: Centroid neighbours in the graph, and how many the walk keeps open.
DEGREE, OPEN = 24, 128
#: Members and queries that one comparing task gets of a list.
BLOCK = 20_000


@dataclass(frozen=True)
class Index:
    centroids: np.ndarray
    graph: np.ndarray
    longest: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0.0)
        return np.c_[vectors, np.sqrt(rest)]


def balanced_centroids(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """k-means in which crowded clusters look farther away, so sizes even out."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    penalty = np.zeros(k)
    scale = float(vectors.var(axis=0).sum()) or 1.0
    for _ in range(rounds):
        near = np.concatenate([(_squares(part, centres) + penalty).argmin(axis=1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sizes = np.bincount(near, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        full = sizes > 0
        centres[full] = sums[full] / sizes[full, None]
        penalty += 0.02 * scale * (sizes * k / len(vectors) - 1)
        penalty -= penalty.min()
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0.0)


def centroid_graph(centres: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Each centroid's nearest others, and a few far ones that keep the graph in one piece."""
    k = len(centres)
    near = np.concatenate([np.argsort(_squares(part, centres), axis=1)[:, 1 : degree + 1] for part in np.array_split(centres, k // 512 + 1)])
    steps = np.array([1, *(k // d for d in (2, 3, 5, 7))])
    return np.c_[near, (np.arange(k)[:, None] + steps) % k]


def _needed(distance: np.ndarray, held: np.ndarray, k: int) -> float:
    """The distance within which the lists hold more than ``k`` vectors; infinite if those seen don't."""
    nearest = distance.argmin()
    if held[nearest] > k:
        return distance[nearest]
    order = np.argsort(distance)
    enough = np.flatnonzero(np.cumsum(held[order]) > k)
    return distance[order[enough[0]]] if len(enough) else np.inf


def walk(query: np.ndarray, index: Index, held: np.ndarray, k: int, reach: float = REACH, least: int = OPEN) -> list[int]:
    """The centroids to read for ``k`` vectors besides the query, by best-first search of the graph.

    ``held`` counts each vector in its nearest list only, so lists that hold more
    than ``k`` together have ``k`` different others. All centroids within ``reach``
    times the distance of the nearest such lists are read. The search ends once the
    nearest centroid not yet expanded is out of reach and at least ``least`` have been seen.
    """
    centres, graph = index.centroids, index.graph
    seen = np.zeros(len(centres), bool)
    distance = np.full(len(centres), np.inf)
    todo: list[tuple[float, int]] = []
    fresh, needed, count = np.arange(0, len(centres), max(1, len(centres) // 8)), np.inf, 0
    while True:
        seen[fresh] = True
        count += len(fresh)
        distance[fresh] = np.sqrt(((centres[fresh] - query) ** 2).sum(axis=1))
        for c in fresh.tolist():
            heapq.heappush(todo, (distance[c], c))
        needed = _needed(distance, held, k)
        if not todo:
            break
        d, c = heapq.heappop(todo)
        if d > reach * needed and count >= least:
            break
        fresh = np.unique(graph[c][~seen[graph[c]]])
    return np.flatnonzero(distance <= reach * needed).tolist()


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v`` (doubles) of the vectors that take part."""
    v = F.col("v")
    ok = F.col("id").isNotNull() & (F.size("v") > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(ok)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common["n"] if common else 0))


def fit(rows: DataFrame) -> Index | None:
    """Centroids and their graph, from a bounded sample of ``usable`` rows."""
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("most")).first()
    if not size["n"]:
        return None
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toPandas()["v"]
    index = Index(np.zeros((0, 0)), np.zeros((0, 0), int), math.sqrt(size["most"]))
    lifted = index.lift(np.stack(sample.to_list()))
    k = int(max(1, min(MAX_LISTS, size["n"] // LIST_SIZE, len(lifted))))
    centres = balanced_centroids(lifted, k)
    return Index(centres, centroid_graph(centres), index.longest)


def _lists_of_members(v: Column, index: Index) -> Column:
    @F.pandas_udf("array<int>")
    def run(batch: pd.Series) -> pd.Series:
        distances = np.sqrt(_squares(index.lift(np.stack(batch.to_list())), index.centroids)) if len(batch) else np.zeros((0, 1))
        near = np.argsort(distances, axis=1)[:, :COPIES]
        reached = np.take_along_axis(distances, near, axis=1)
        return pd.Series([n[r <= BOUNDARY * r[0]] for n, r in zip(near, reached, strict=True)], dtype=object)

    return run(v)


def _lists_of_queries(v: Column, index: Index, held: np.ndarray, k: int) -> Column:
    @F.pandas_udf("array<int>")
    def run(batch: pd.Series) -> pd.Series:
        return batch.map(lambda q: walk(np.r_[q, 0.0], index, held, k))

    return run(v)


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    ``is_query`` is a condition on the column ``id``.
    """
    rows = materialize(usable(vectors, id_col, vector_col).distinct())
    index = fit(rows)
    if index is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score"))
    members = materialize(rows.select("id", "v", F.posexplode(_lists_of_members(F.col("v"), index)).alias("place", "list")))
    held = np.zeros(len(index.centroids), int)
    for row in members.where(F.col("place") == 0).groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    queries = materialize(rows.where(is_query).select(F.col("id").alias("query_id"), F.xxhash64("id", "v").alias("query"), F.col("v").alias("q"), F.explode(_lists_of_queries(F.col("v"), index, held, k)).alias("list")))

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias(name))

    # One row per list, so no more than MAX_LISTS. Each block of members meets each block of queries.
    plan = F.broadcast(blocks(members, "m").join(blocks(queries, "n"), "list"))
    left = members.join(plan, "list").select(
        "list", F.pmod(F.xxhash64("id"), "m").alias("mb"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("qb"), "id", "v"
    )
    right = queries.join(plan, "list").select(
        "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1)).alias("mb"), F.pmod(F.xxhash64("query_id"), "n").alias("qb"), "query_id", "query", "q"
    )

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        """Each query's best of one block of a list, as one row."""
        if not len(ours) or not len(theirs):
            return pd.DataFrame({"query_id": [], "query": [], "near": [], "far": []})
        ids, matrix = ours["id"].to_numpy(), np.stack(ours["v"].to_list())
        found = []
        for part in np.array_split(np.arange(len(theirs)), len(theirs) * len(ids) // 4_000_000 + 1):
            some = theirs.iloc[part]
            q, names = np.stack(some["q"].to_list()), some["query_id"].to_numpy()
            scores = q @ matrix.T
            scores[names[:, None] == ids] = -np.inf
            for name, query, vector, row in zip(names.tolist(), some["query"].tolist(), q, scores, strict=True):
                # A matrix product rounds by its shape. It only chooses, with a margin, whom to measure exactly.
                edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                close = np.flatnonzero((row >= edge - 1e-9 * max(abs(edge), 1e-300)) & (row > -np.inf) if edge > -np.inf else row > -np.inf)
                exact = -(matrix[close] * vector).sum(axis=1)
                best = np.lexsort((ids[close], exact))[:k]
                found.append((name, query, ids[close[best]].tolist(), exact[best].tolist()))
        return pd.DataFrame(found, columns=["query_id", "query", "near", "far"])

    keys = ["list", "mb", "qb"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, query long, near array<long>, far array<double>")
    # A query has no more than k entries from each list it reads; a vector filed in several lists comes once.
    # Sorted, its entries are neighbours: comparing only those keeps the work in line with their number.
    entries = near.select("query_id", "query", F.arrays_zip(F.col("far").alias("far"), F.col("near").alias("id")).alias("near")).groupBy("query_id", "query").agg(
        F.sort_array(F.flatten(F.collect_list("near"))).alias("near")
    )
    merged = entries.select(
        "query_id", let(F.col("near"), lambda s: F.slice(F.filter(s, lambda x, i: ~F.get(s, i - 1).eqNullSafe(x)), 1, k)).alias("near")
    )
    return merged.select("query_id", F.posexplode("near").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("id"), (-F.col("near.far")).alias("score")
    )
