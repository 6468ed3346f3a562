"""Perplexity scores from an interpolated modified Kneser-Ney bigram model.

Counting runs in Spark. Each task counts the words and word pairs of a few
million tokens and sends them on as packed arrays, split by hash. No key is
heavy after that, however frequent a word is. One task per part of the hash
range adds up its pairs, a second pass does the same for words, and each
writes its part of the model to the shared folder as sorted arrays.

Scoring tasks memory-map those arrays and look their tokens up in sorted
order, so the model may be larger than any worker's memory.

Tokens are the words of a text with A-Z lower-cased, then one end. A null or
blank text is an end alone. Words are told apart by 48 bits of their hash and
pairs by 56. Repeated rows count as often as they occur. With no training text
every token is as likely as an unknown one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.arrays import map_array, pack, save_array, unpack
from apura.session import checkpoint_root

#: Hashes of the start that precedes a text and of the end that closes it.
START, END = 0, 1
WORD_BITS = 48
#: Tokens counted at once by a task, and pairs per part of the model.
BLOCK, PART = 1_000_000, 1_000_000
#: Per word: occurrences, distinct followers seen once, twice and more often, distinct predecessors.
WORD_COLUMNS = 5


@dataclass(frozen=True)
class Model:
    folder: str
    parts: int
    tokens: int
    vocabulary: int
    pair_types: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_backoff: float


def token_hashes(text: str | None) -> np.ndarray:
    digest, shift = xxhash.xxh64_intdigest, 64 - WORD_BITS
    found = [digest(w) >> shift for w in (text or "").encode(errors="replace").lower().split()]
    return np.array([*found, END], np.uint64)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two word hashes whose low byte is zero."""
    x = first * np.uint64(0x9E3779B97F4A7C15) ^ second
    for _ in range(2):
        x = (x ^ x >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) & np.uint64(0xFFFFFFFFFFFFFF00)


def _part_of(hashes: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Which of equal parts of the hash range, in order."""
    return ((hashes >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of the rows of ``values`` over each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(values[:, order], first, axis=1) if len(first) else values[:, :0]


def _send(kind: str, parts: np.ndarray, columns: list[np.ndarray], n_parts: int) -> Iterator[tuple[str, int, bytes]]:
    """One packed row for each part; ``parts`` must be sorted."""
    edges = np.searchsorted(parts, np.arange(n_parts + 1))
    for k in np.flatnonzero(np.diff(edges)).tolist():
        yield kind, k, pack(*(c[edges[k] : edges[k + 1]] for c in columns))


def _word_rows(words: np.ndarray, stats: np.ndarray, parts: int) -> Iterator[tuple[str, int, bytes]]:
    """Word statistics by part, the sorted hashes as differences."""
    place = _part_of(words, WORD_BITS, parts)
    step = np.diff(words, prepend=np.uint64(0))
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    step[starts] = words[starts]
    return _send("word", place, [step, *stats], parts)


def _count_block(tokens: np.ndarray, parts: int) -> Iterator[tuple[str, int, bytes]]:
    before = np.r_[np.uint64(START), tokens[:-1]]
    before[before == END] = START
    starts = int((before == START).sum())
    words, counts = np.unique(tokens, return_counts=True)
    stats = np.zeros((WORD_COLUMNS, len(words) + 1), np.uint64)
    stats[0] = np.r_[starts, counts]
    yield from _word_rows(np.r_[np.uint64(START), words], stats, parts)
    keys, at, counts = np.unique(pair_hash(before, tokens), return_index=True, return_counts=True)
    place = _part_of(keys, 64, parts)
    order = np.lexsort((before[at], place))
    first, second, place = before[at][order], tokens[at][order], place[order]
    step = np.diff(first, prepend=np.uint64(0))
    starts_at = np.flatnonzero(np.diff(place, prepend=-1))
    step[starts_at] = first[starts_at]
    yield from _send("pair", place, [step, second, counts[order].astype(np.uint64)], parts)


def _rows(batches: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    kind, part, data = zip(*batches, strict=True)
    return pa.record_batch([pa.array(kind), pa.array(part, pa.int32()), pa.array(data, pa.binary())], ["kind", "part", "data"])


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken from counts of 1, 2 and 3 or more; half of a count where a corpus is too small to tell."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    pairs = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    found = [k - (k + 1) * y * after / n if n else k / 2 for k, n, after in pairs]
    return tuple(min(max(d, 0.1 * k), 0.95 * k) for k, d in enumerate(found, 1))


def train(docs: DataFrame, folder: str | None = None, text_col: str = "text") -> Model:
    """Count a model over all texts and write it to ``folder`` (by default a new one in the checkpoint folder)."""
    folder = folder or f"{checkpoint_root(docs.sparkSession)}/language-model-{uuid.uuid4().hex}"
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // (10 * PART) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        tokens = 0
        for batch in batches:
            for text in batch.column(0):
                held.append(token_hashes(text.as_py()))
                tokens += len(held[-1])
                if tokens >= BLOCK:
                    yield _rows(list(_count_block(np.concatenate(held), parts)))
                    held, tokens = [], 0
        if held:
            yield _rows(list(_count_block(np.concatenate(held), parts)))

    def merge_pairs(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        kind, part = key
        if kind == "word":
            return frame
        columns = [unpack(d, 3) for d in frame["data"]]
        first = np.concatenate([np.cumsum(c[0]) for c in columns])
        second = np.concatenate([c[1] for c in columns])
        counts = np.concatenate([c[2] for c in columns])
        del columns
        hashed = pair_hash(first, second)
        order = np.argsort(hashed)
        hashed = hashed[order]
        at = np.flatnonzero(np.r_[True, hashed[1:] != hashed[:-1]])
        total = np.add.reduceat(counts[order], at)
        keys, first, second = hashed[at], first[order[at]], second[order[at]]
        # The low byte of a key holds its count; counts that need more are in arrays of their own.
        save_array(folder, f"pairs-{part}", keys | np.minimum(total, 255).astype(np.uint64))
        large = total >= 255
        save_array(folder, f"large-{part}", np.stack([keys[large], total[large]]))
        ones = np.ones(len(keys), np.uint64)
        seen = np.stack([total == 1, total == 2, total >= 3]).astype(np.uint64)
        after, followers = _sum_by_key(first, seen)
        into, before = _sum_by_key(second, ones[None])
        stats = np.zeros((WORD_COLUMNS, len(after) + len(into)), np.uint64)
        stats[1:4, : len(after)] = followers
        stats[4, len(after) :] = before
        words, stats = _sum_by_key(np.r_[after, into], stats)
        rows = [*_word_rows(words, stats, parts), ("total", 0, pack(np.array([*_frequencies(total), len(total)], np.uint64)))]
        return pd.DataFrame(rows, columns=["kind", "part", "data"])

    def merge_words(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        kind, part = key
        if kind == "total":
            sums = sum(unpack(d, 1)[0] for d in frame["data"])
            return pd.DataFrame({"kind": [kind], "numbers": [[int(x) for x in sums]]})
        columns = [unpack(d, WORD_COLUMNS + 1) for d in frame["data"]]
        words, stats = _sum_by_key(np.concatenate([np.cumsum(c[0]) for c in columns]), np.concatenate([c[1:] for c in columns], axis=1))
        save_array(folder, f"words-{part}", words)
        save_array(folder, f"stats-{part}", stats)
        real = words != START
        return pd.DataFrame({"kind": [kind], "numbers": [[int(stats[0, real].sum()), int(real.sum()), *_frequencies(stats[4]), int((stats[4] >= 3).sum())]]})

    schema = "kind string, part int, data binary"
    counted = docs.select(text_col).mapInArrow(count, schema)
    merged = counted.groupBy("kind", "part").applyInPandas(merge_pairs, schema)
    # One short row per part of the model.
    totals = merged.groupBy("kind", "part").applyInPandas(merge_words, "kind string, numbers array<long>").collect()
    word = np.sum([r["numbers"] for r in totals if r["kind"] == "word"] or [[0] * 7], axis=0).tolist()
    pair = np.sum([r["numbers"] for r in totals if r["kind"] == "total"] or [[0] * 5], axis=0).tolist()
    by_word = discounts(*word[2:6])
    types = pair[4]
    left = by_word[0] * word[2] + by_word[1] * word[3] + by_word[2] * word[6]
    return Model(folder, parts, word[0], word[1], types, discounts(*pair[:4]), by_word, left / types if types else 1.0)


class Tables:
    """A model's arrays, memory-mapped."""

    def __init__(self, model: Model):
        self.model = model
        at = range(model.parts)
        empty = model.tokens == 0
        self.words = [] if empty else [self._map("words", k) for k in at]
        self.stats = [] if empty else [self._map("stats", k).reshape(WORD_COLUMNS, -1) for k in at]
        self.pairs = [] if empty else [self._map("pairs", k) for k in at]
        self.large = [] if empty else [self._map("large", k).reshape(2, -1) for k in at]

    def _map(self, name: str, part: int) -> np.ndarray:
        return map_array(self.model.folder, f"{name}-{part}", "<u8")

    def _by_part(self, keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
        edges = np.searchsorted(_part_of(keys, bits, self.model.parts), np.arange(self.model.parts + 1))
        for k in np.flatnonzero(np.diff(edges)).tolist() if self.words else []:
            yield k, slice(edges[k], edges[k + 1])

    def word_stats(self, keys: np.ndarray) -> np.ndarray:
        """Statistics of sorted word hashes; zeros where a word is unknown."""
        out = np.zeros((WORD_COLUMNS, len(keys)))
        for k, part in self._by_part(keys, WORD_BITS):
            known, stats = self.words[k], self.stats[k]
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
                out[:, part] = np.where(known[at] == keys[part], stats[:, at], 0)
        return out

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts of sorted pair hashes."""
        out = np.zeros(len(keys))
        for k, part in self._by_part(keys, 64):
            known, (large, counts) = self.pairs[k], self.large[k]
            if not len(known):
                continue
            want = keys[part]
            found = known[np.minimum(np.searchsorted(known, want), len(known) - 1)]
            count = np.where(found & np.uint64(0xFFFFFFFFFFFFFF00) == want, found & np.uint64(255), 0).astype(float)
            many = np.flatnonzero(count == 255)
            count[many] = counts[np.searchsorted(large, want[many])]
            out[part] = count
        return out


@lru_cache(maxsize=1)
def _tables(model: Model) -> Tables:
    return Tables(model)


def token_scores(tokens: np.ndarray, tables: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its count in training, the log10 of its add-one unigram probability, and the model's log10 probability."""
    m = tables.model
    before = np.r_[np.uint64(START), tokens[:-1]]
    before[before == END] = START
    words, place = np.unique(np.r_[tokens, np.uint64(START)], return_inverse=True)
    stats = tables.word_stats(words)
    this = place[:-1]
    previous = np.r_[place[-1], this[:-1]]
    previous[before == START] = place[-1]
    hashed, back = np.unique(pair_hash(before, tokens), return_inverse=True)
    pairs = tables.pair_counts(hashed)[back]

    def taken(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
        return np.array([0.0, *by])[np.minimum(counts, 3).astype(int)]

    types = max(m.pair_types, 1)
    lower = (stats[4] - taken(stats[4], m.word_discounts)) / types + m.word_backoff / (m.vocabulary + 1)
    context = stats[0][previous]
    seen = np.maximum(context, 1)
    d1, d2, d3 = m.pair_discounts
    backoff = np.where(context > 0, ((d1 * stats[1] + d2 * stats[2] + d3 * stats[3])[previous]) / seen, 1.0)
    probability = (pairs - taken(pairs, m.pair_discounts)) / seen + backoff * lower[this]
    count = stats[0][this]
    return count, np.log10((count + 1) / (m.tokens + m.vocabulary + 1)), np.log10(probability)


def score(text: Column, model: Model) -> Column:
    """Per text: ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities)."""

    def run(texts: pd.Series) -> pd.DataFrame:
        out, held, size = [], [], 0

        def flush() -> None:
            count, base, full = token_scores(np.concatenate(held), _tables(model))
            first = np.r_[0, np.cumsum([len(h) for h in held])[:-1]]
            sums = [np.add.reduceat(x, first) for x in ((count > 0).astype(float), base, full)]
            out.append(pd.DataFrame({"n_tokens": [len(h) for h in held], "n_known": sums[0].astype(int), "base_score": sums[1], "score": sums[2]}))

        for text in texts:
            held.append(token_hashes(text))
            size += len(held[-1])
            if size >= BLOCK:
                flush()
                held, size = [], 0
        if held:
            flush()
        return pd.concat(out) if out else pd.DataFrame({"n_tokens": [], "n_known": [], "base_score": [], "score": []})

    run.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(run, "n_tokens long, n_known long, base_score double, score double")(text)
