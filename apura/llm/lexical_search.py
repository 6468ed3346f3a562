"""Ranked lexical search: the documents that best match each item, by their terms.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. An item's terms are weighted by how few documents hold them, and a
document's score grows with their occurrences and falls with its length.
Scores are whole numbers, so they are equal on every machine.

Tasks read documents in blocks. Of each document only the items' terms count,
from the most to the least frequent one, so documents that begin alike share a
path of a tree. Each branch knows the most occurrences of every term below it and the
shortest document. That bounds the scores in it, and a depth-first search for an item
leaves out branches that can't reach its best documents so far. Only each
task's best documents are shuffled.

Items are searched in groups with a bounded number of terms, as each task needs the
whole group. Null and blank texts have no terms. Equal items count once; those
that share only their id count each. Each document row counts, also one that
repeats. Ties go to the smaller document id; rows without an id count in the
statistics but aren't returned. Empty tables give an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apura.operators.common import top_k
from apura.session import materialize

#: Terms of the items that are searched together, repeats between items included.
GROUP = 1_000_000
#: Documents and terms in one tree, and documents that a branch holds at least.
BLOCK, TERMS, LEAF = 20_000, 4_000_000, 64

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_PLAIN = bytes(c if c >= 0x80 or c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_PLAIN).split()


@dataclass(frozen=True)
class Query:
    """Items as numbers of their terms, from the most frequent term (0) on."""

    numbers: dict[bytes, int]
    weights: np.ndarray
    items: dict[int, np.ndarray]
    n_docs: int
    n_terms: int


def weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def length_factor(n: int, n_docs: int, n_terms: int) -> int:
    return 10 + 90 * n * n_docs // n_terms


def _part(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _runs(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``first[k]``, ``first[k] + 1``, ... for each ``k``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(first - before, lengths)


class Tree:
    """Documents by shared paths. They come in order of their ids, document ``d``
    with the ascending terms ``term[start[d]:start[d + 1]]``, at least one."""

    def __init__(self, start: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray, n_terms: int):
        keys = term.astype(">u4").tobytes()
        edges = (4 * start).tolist()
        order = np.array(sorted(range(len(m)), key=lambda d: keys[edges[d] : edges[d + 1]]))
        self.parent: list[int] = []
        self.children: list[list[int]] = []
        leaves: list[tuple[int, np.ndarray]] = []
        todo = [(-1, 0, len(m))]
        while todo:
            above, low, high = todo.pop()
            node = len(self.parent)
            self.parent.append(above)
            self.children.append([])
            if above >= 0:
                self.children[above].append(node)
            cuts = self._branches(order, low, high, start, term)
            if cuts:
                todo += [(node, a, b) for a, b in zip([low, *cuts], [*cuts, high], strict=True)]
            else:
                leaves.append((node, np.sort(order[low:high])))
        # Documents leaf by leaf, and all their terms.
        self.docs = np.concatenate([d for _, d in leaves])
        lengths = np.diff(start)[self.docs]
        at = _runs(start[self.docs], lengths)
        self.term = term[at]
        self.part = _part(tf[at], np.repeat(m[self.docs], lengths))
        self.start = np.r_[0, np.cumsum(lengths)]
        ends = np.cumsum([len(d) for _, d in leaves]).tolist()
        self.leaf = {node: (end - len(d), end) for (node, d), end in zip(leaves, ends, strict=True)}
        self._bound(np.repeat(np.repeat([n for n, _ in leaves], [len(d) for _, d in leaves]), lengths), tf[at], m, leaves, n_terms)

    @staticmethod
    def _branches(order: np.ndarray, low: int, high: int, start: np.ndarray, term: np.ndarray) -> list[int]:
        """Where the documents' paths part; none where they are few or all equal. Small neighbours stay together."""
        if high - low <= LEAF:
            return []
        first, last = (term[start[d] : start[d + 1]] for d in (order[low], order[high - 1]))
        short = min(len(first), len(last))
        # Sorted paths share what the first and the last of them share.
        apart = np.flatnonzero(first[:short] != last[:short])
        depth = apart[0] if len(apart) else short
        docs = order[low:high]
        place = start[docs] + depth
        inside = place < start[docs + 1]
        after = np.where(inside, term[np.where(inside, place, 0)], -1)
        parts = [0, *(np.flatnonzero(np.diff(after)) + 1).tolist(), high - low]
        cuts, begun = [], 0
        for a, b in pairwise(parts):
            if a > begun and b - begun > LEAF:
                cuts.append(low + a)
                begun = a
        return cuts

    def _bound(self, node: np.ndarray, tf: np.ndarray, m: np.ndarray, leaves: list[tuple[int, np.ndarray]], n_terms: int) -> None:
        """For each term, the branches that hold it and the most that it can add there."""
        least = np.full(len(self.parent), np.iinfo(np.int64).max)
        least[[n for n, _ in leaves]] = [m[d].min() for _, d in leaves]
        for child in range(len(self.parent) - 1, 0, -1):
            least[self.parent[child]] = min(least[self.parent[child]], least[child])
        parent, size = np.array(self.parent), len(self.parent)
        keys, most = self._most(self.term * size + node, tf)
        every = [(keys, most)]
        while len(keys):
            above = parent[keys % size]
            keys, most = self._most((keys - keys % size + above)[above >= 0], most[above >= 0])
            every.append((keys, most))
        keys, most = self._most(np.concatenate([k for k, _ in every]), np.concatenate([x for _, x in every]))
        self.branch = keys % size
        self.most = _part(most, least[self.branch])
        self.of_term = np.searchsorted(keys, np.arange(n_terms + 1) * size)

    @staticmethod
    def _most(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key once, in order, with the largest of its values."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        return keys[first], np.maximum.reduceat(values[order], first) if len(first) else values[:0]

    def search(self, item: np.ndarray, weights: np.ndarray, ids: list, best: list[tuple], k: int) -> list[tuple]:
        """The ``k`` best of ``best`` and the tree's documents, as (-score, id), in order."""
        bound = np.zeros(len(self.parent), np.int64)
        for t in item.tolist():
            here = slice(self.of_term[t], self.of_term[t + 1])
            bound[self.branch[here]] += weights[t] * self.most[here]
        wanted = np.zeros(len(weights), np.int64)
        wanted[item] = weights[item]
        bounds = bound.tolist()
        todo = [0]
        while todo:
            node = todo.pop()
            floor = -best[-1][0] if len(best) == k else 1
            if bounds[node] < floor:
                continue
            if node not in self.leaf:
                # The most promising branch is on top of the stack.
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            a, b = self.leaf[node]
            inside = slice(self.start[a], self.start[b])
            scores = np.add.reduceat(wanted[self.term[inside]] * self.part[inside], self.start[a:b] - self.start[a])
            found = np.flatnonzero(scores >= floor)
            if len(found):
                # Documents of a leaf are in order of their ids, so a stable sort keeps ties right.
                found = found[np.argsort(-scores[found], kind="stable")[:k]]
                best = heapq.nsmallest(k, [*best, *((-int(scores[d]), ids[self.docs[a + d]]) for d in found)])
        return best


def _trees(batches: Iterable[pa.RecordBatch], query: Query) -> Iterator[tuple[Tree, list]]:
    """Trees over blocks of the documents that hold any term of the query, with their ids."""
    held: list[tuple] = []
    size = 0
    # From 1 on, so that filtering drops other terms and no known one.
    places = {t: n + 1 for t, n in query.numbers.items()}

    def build() -> tuple[Tree, list]:
        held.sort(key=lambda d: d[0])
        start = np.r_[0, np.cumsum([len(d[1]) for d in held])]
        m = np.array([d[3] for d in held], np.int64)
        return Tree(start, np.concatenate([d[1] for d in held]), np.concatenate([d[2] for d in held]), m, len(query.weights)), [d[0] for d in held]

    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            found = terms(text.as_py())
            wanted = list(filter(None, map(places.get, found)))
            if name is None or not wanted:
                continue
            numbers, tf = np.unique(np.array(wanted, np.int64) - 1, return_counts=True)
            held.append((name, numbers, tf, length_factor(len(found), query.n_docs, query.n_terms)))
            size += len(numbers)
            if len(held) == BLOCK or size > TERMS:
                yield build()
                held, size = [], 0
    if held:
        yield build()


def _statistics(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, list[int]]:
    """Documents with a term, all terms, and the documents that hold each of the given ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0] * (len(numbers) + 2)
        wanted = set(numbers)
        for batch in batches:
            for text in batch.column(1).cast(pa.binary()):
                found = terms(text.as_py())
                sums[-1] += len(found)
                sums[-2] += bool(found)
                for t in wanted.intersection(found):
                    sums[numbers[t]] += 1
        kept = [(k, n) for k, n in enumerate(sums) if n]
        yield pa.record_batch([pa.array([k for k, _ in kept], pa.int32()), pa.array([n for _, n in kept], pa.int64())], ["place", "n"])

    found = [0] * (len(numbers) + 2)
    # As many rows as the group of items has terms.
    for row in docs.mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        found[row["place"]] = row["n"]
    return found[-2], found[-1], found[:-2]


def _query(docs: DataFrame, items: dict[int, set[bytes]]) -> Query:
    every = sorted(set().union(*items.values()))
    n_docs, n_terms, df = _statistics(docs, {t: k for k, t in enumerate(every)})
    order = sorted(range(len(every)), key=lambda k: -df[k])
    numbers = {every[k]: n for n, k in enumerate(order)}
    weights = np.array([weight(n_docs, df[k]) for k in order], np.int64)
    return Query(numbers, weights, {k: np.array(sorted(numbers[t] for t in found), np.int64) for k, found in items.items()}, n_docs, n_terms)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each item that score above 0: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = materialize(items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct().withColumn("item", F.xxhash64("item_id", "text")))
    # Two bytes a term at least, so no group has more terms than GROUP but by the chance of the hash.
    groups = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * GROUP) + 1
    kind = docs.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(f"item long, id {kind}, score long")
    columns = to_arrow_schema(schema)
    best = None
    for group in range(groups):
        texts = wanted.where(F.pmod("item", F.lit(groups)) == group).select("item", F.col("text").cast("binary")).collect()
        split = {r["item"]: set(terms(bytes(r["text"] or b""))) for r in texts}
        query = docs.sparkSession.sparkContext.broadcast(_query(docs, {i: found for i, found in split.items() if found}))

        def run(batches: Iterator[pa.RecordBatch], query=query) -> Iterator[pa.RecordBatch]:
            q = query.value
            best: dict[int, list[tuple]] = {i: [] for i in q.items}
            for tree, ids in _trees(batches, q):
                for i, found in q.items.items():
                    best[i] = tree.search(found, q.weights, ids, best[i], k)
            rows = [(i, name, -score) for i, found in best.items() for score, name in found]
            yield pa.RecordBatch.from_pylist([dict(zip(("item", "id", "score"), r, strict=True)) for r in rows], columns)

        found = docs.mapInArrow(run, schema)
        best = found if best is None else best.unionByName(found)
    ranked = top_k(best, ["item"], [F.desc("score"), F.asc("id")], k)
    return ranked.join(wanted.select("item", "item_id"), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")
