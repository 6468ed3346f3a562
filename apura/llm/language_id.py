"""Language of a text by character models, one for each language.

Each language gets an interpolated Kneser-Ney model of four characters, counted
over all labelled texts. Tasks count character runs, Spark adds them up and
turns them into probabilities, and sorted arrays of them go to the shared
folder, where scoring tasks memory-map them. A text gets the language whose
model needs the fewest bits for each character.

The score is the chance that this is right. It follows from how far the next
best language is behind, and is calibrated on one in ``HELD`` of the labelled
texts, which the models don't count. Guesses with a lower score than
``LEAST_SCORE`` are better rejected.

Texts are compared in lower case; characters that are no letters separate words.
A text that is null or has no letter is ``und``, with score 0, as are all texts
where there is nothing to learn from. Ties go to the first language by name.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.arrays import map_array, save_array
from apura.session import checkpoint_root, materialize

UNKNOWN = "und"
#: Characters of a run. A run's key holds 16 bits of each, the last one lowest.
ORDER = 4
HELD, LEAST_SCORE = 20, 0.5
#: Characters counted or scored at once by a task, and entries in one file of the model.
BLOCK, PART = 1_000_000, 5_000_000


@dataclass(frozen=True)
class Segment:
    """Where entries of a language's ``level`` lie, in order of their keys."""

    language: str
    level: int
    part: int
    start: int
    end: int


@dataclass(frozen=True)
class Model:
    folder: str
    languages: tuple[str, ...]
    segments: tuple[Segment, ...]
    #: log10 of the chance of a character that no text has.
    unseen: float
    #: Offset and slope of the logit of the score over the logarithm of the lead.
    calibration: tuple[float, float] = (0.0, 1.0)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """16 bits for each letter, and zero for all other characters; rare scripts share the range of surrogates."""
    codes = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in codes.tolist()), bool)
    return np.where(letter, np.where(codes < 0x10000, codes, 0xD800 + codes % 0x800), 0).astype(np.uint16)


def characters(text: str | None) -> np.ndarray:
    """Letters with one zero between words, three before the text and one after it; empty where there is no letter."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")]
    codes = codes[(codes != 0) | (np.r_[np.uint16(0), codes[:-1]] != 0)] if len(codes) else codes
    if not len(codes):
        return codes
    return np.r_[np.zeros(ORDER - 1, np.uint16), codes, np.zeros(int(codes[-1] != 0), np.uint16)]


def runs(texts: list[np.ndarray]) -> np.ndarray:
    """The keys of all runs of ``ORDER`` characters that lie in one text."""
    joined = np.concatenate(texts).astype(np.int64)
    keys = np.zeros(len(joined) - ORDER + 1, np.int64)
    for k in range(ORDER):
        keys = keys << 16 | joined[k : len(joined) - ORDER + 1 + k]
    ends = np.cumsum([len(t) for t in texts])[:-1]
    across = (ends[:, None] - np.arange(1, ORDER)).ravel()
    return np.delete(keys, across)


def _counted(labelled: DataFrame) -> DataFrame:
    """How often each language has each run: ``lang``, ``run`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = defaultdict(list)
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                keys, n = np.unique(runs(texts), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "run", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = characters(text.as_py())
                if len(found):
                    held[lang].append(found)
                    size += len(found)
                if size >= BLOCK * 8:
                    yield from flush()
                    size = 0
        yield from flush()

    return labelled.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _probabilities(counted: DataFrame, n_characters: int) -> DataFrame:
    """``lang``, ``level``, ``run`` and ``value``: at level k the log10 probability of the last of k characters
    after the others, at level -k the log10 share that those others leave to shorter runs."""
    before = F.call_function("shiftrightunsigned", F.col("run"), F.lit(16))
    orders = {ORDER: counted}
    for k in range(ORDER - 1, 0, -1):
        # Below the longest runs it counts how many different characters come before a run.
        shorter = F.col("run").bitwiseAND(F.lit((1 << 16 * k) - 1))
        orders[k] = materialize(orders[k + 1].groupBy("lang", shorter.alias("run")).agg(F.count(F.lit(1)).alias("n")))
    out = lower = None
    for k in range(1, ORDER + 1):
        once, twice = F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))
        taken = orders[k].groupBy("lang").agg(F.least(F.lit(0.9), F.greatest(F.lit(0.1), F.try_divide(once, once + 2 * twice))).alias("taken"))
        contexts = orders[k].groupBy("lang", before.alias("before")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")).join(taken, "lang")
        left = contexts.select("lang", "before", "total", "taken", (F.col("taken") * F.col("kinds") / F.col("total")).alias("left"))
        rows = orders[k].withColumn("before", before).join(left, ["lang", "before"])
        if k == 1:
            rows = rows.withColumn("p", F.lit(1.0 / n_characters))
        else:
            rows = rows.withColumn("shorter", F.col("run").bitwiseAND(F.lit((1 << 16 * (k - 1)) - 1))).join(lower, ["lang", "shorter"])
        p = (F.col("n") - F.col("taken")) / F.col("total") + F.col("left") * F.col("p")
        found = materialize(rows.select("lang", "run", p.alias("p")))
        lower = found.select("lang", F.col("run").alias("shorter"), "p")
        level = found.select("lang", F.lit(k).alias("level"), "run", F.log10("p").alias("value")).unionByName(
            left.select("lang", F.lit(-k).alias("level"), F.col("before").alias("run"), F.log10("left").alias("value"))
        )
        out = level if out is None else out.unionByName(level)
    return out


def _store(entries: DataFrame, folder: str) -> list[Segment]:
    """Write the entries in order of language, level and run, and say where each language's levels are."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        table = pa.Table.from_batches(held).to_pandas() if held else pd.DataFrame()
        if len(table):
            part = TaskContext.get().partitionId()
            save_array(folder, f"runs-{part}", table["run"].to_numpy(np.int64))
            save_array(folder, f"values-{part}", table["value"].to_numpy(np.float32))
            places = table.reset_index().groupby(["lang", "level"])["index"].agg(["min", "max"]).reset_index()
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame({"lang": places["lang"], "level": places["level"].astype("int32"), "part": np.int32(part), "first": places["min"], "last": places["max"]}), preserve_index=False
            )

    parts = entries.count() // PART + 1
    order = ["lang", "level", "run"]
    placed = entries.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(write, "lang string, level int, part int, first long, last long")
    # One row per part and level of a language.
    return [Segment(r["lang"], r["level"], r["part"], r["first"], r["last"] + 1) for r in placed.orderBy("part").collect()]


class Tables:
    """A model's arrays, memory-mapped."""

    def __init__(self, model: Model):
        self.model = model
        parts = {s.part for s in model.segments}
        keys = {p: map_array(model.folder, f"runs-{p}", "<i8") for p in parts}
        values = {p: map_array(model.folder, f"values-{p}", "<f4") for p in parts}
        self.levels: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for s in model.segments:
            self.levels[s.language, s.level].append((keys[s.part][s.start : s.end], values[s.part][s.start : s.end]))

    def find(self, language: str, level: int, runs: np.ndarray) -> np.ndarray:
        """The values of runs; NaN where there is none."""
        out = np.full(len(runs), np.nan)
        for keys, values in self.levels[language, level]:
            at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            out = np.where(keys[at] == runs, values[at], out)
        return out

    def log_probability(self, language: str, runs: np.ndarray) -> np.ndarray:
        """log10 of the chance of each run's last character after the others."""
        out = np.zeros(len(runs))
        still = np.arange(len(runs))
        for k in range(ORDER, 0, -1):
            keys = runs[still] & ((1 << 16 * k) - 1) if k < ORDER else runs[still]
            found = self.find(language, k, keys)
            known = ~np.isnan(found)
            out[still[known]] += found[known]
            still, keys = still[~known], keys[~known]
            before = (keys.view(np.uint64) >> np.uint64(16)).view(np.int64)
            out[still] += np.nan_to_num(self.find(language, -k, before))
        out[still] += self.model.unseen
        return out


@lru_cache(maxsize=1)
def _tables(model: Model) -> Tables:
    return Tables(model)


def entropies(texts: list[np.ndarray], tables: Tables) -> np.ndarray:
    """For each text and language, and for no language at all, the digits needed for each character."""
    place, keys = pd.factorize(runs(texts))
    lengths = np.array([len(t) - ORDER + 1 for t in texts])
    first = np.cumsum(lengths) - lengths
    sums = [np.add.reduceat(tables.log_probability(lang, keys)[place], first) for lang in tables.model.languages]
    return -np.stack([*sums, lengths * tables.model.unseen], axis=1) / lengths[:, None]


def _guess(text: Column, model: Model) -> Column:
    """``lang`` and ``lead``: how many digits fewer it needs for the whole text than the next."""

    def run(batch: pd.Series) -> pd.DataFrame:
        found = [characters(t) for t in batch] if model.languages else [np.zeros(0)] * len(batch)
        out = [(UNKNOWN, None)] * len(found)
        some, size = [], 0
        for k, text in enumerate(found):
            if len(text):
                some.append(k)
                size += len(text)
            if some and (size >= BLOCK or k == len(found) - 1):
                table = entropies([found[i] for i in some], _tables(model))
                for i, line in zip(some, table, strict=True):
                    best = int(line[:-1].argmin())
                    lead = np.delete(line, best).min() - line[best]
                    out[i] = (model.languages[best], max(0.0, lead * (len(found[i]) - ORDER + 1)))
                some, size = [], 0
        return pd.DataFrame(out, columns=["lang", "lead"])

    run.__annotations__ = {"batch": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(run, "lang string, lead double")(text)


def fit_logistic(x: np.ndarray, right: np.ndarray, wrong: np.ndarray) -> tuple[float, float]:
    """Offset and slope for the chance of being right, from counts at each ``x``. A slight pull to (0, 1) keeps them finite."""
    start = np.array([0.0, 1.0])
    w = start.copy()
    rows = np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ w))
        slope = rows.T @ (right - (right + wrong) * p) - 0.1 * (w - start)
        bend = (rows * ((right + wrong) * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w = w + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return float(w[0]), float(w[1])


def train(docs: DataFrame, folder: str | None = None, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Models of all languages in ``lang_col``, written to ``folder`` (by default a new one in the checkpoint folder)."""
    folder = folder or f"{checkpoint_root(docs.sparkSession)}/languages-{uuid.uuid4().hex}"
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    held = F.pmod(F.xxhash64("text"), F.lit(HELD)) == 0
    counted = materialize(_counted(labelled.where(~held)))
    seen = counted.select("lang", F.col("run").bitwiseAND(F.lit(0xFFFF)).alias("c")).agg(F.collect_set("lang").alias("langs"), F.count_distinct("c").alias("n")).first()
    unseen = 1 / (seen["n"] + 1)
    segments = _store(materialize(_probabilities(counted, seen["n"] + 1)), folder) if seen["langs"] else []
    model = Model(folder, tuple(sorted(seen["langs"])), tuple(segments), math.log10(unseen))
    # A few dozen rows: the logarithm of a lead in steps of a quarter.
    step = F.round(4 * F.log1p("g.lead"))
    leads = labelled.where(held).select("lang", _guess(F.col("text"), model).alias("g")).where("g.lead is not null").groupBy(step.alias("x")).agg(
        F.count(F.when(F.col("g.lang") == F.col("lang"), 1)).alias("right"), F.count(F.lit(1)).alias("n")
    )
    rows = np.array([(r["x"] / 4, r["right"], r["n"] - r["right"]) for r in leads.collect()], float).reshape(-1, 3)
    return Model(model.folder, model.languages, model.segments, model.unseen, fit_logistic(*rows.T))


def identify(text: Column, model: Model) -> Column:
    """Per text: ``lang``, ``score`` (the chance that it is right) and ``accepted``."""
    offset, slope = model.calibration
    guess = _guess(text, model)
    score = F.when(guess["lead"].isNull(), 0.0).otherwise(1 / (1 + F.exp(-(F.lit(offset) + F.lit(slope) * F.log1p(guess["lead"])))))
    return F.struct(guess["lang"].alias("lang"), score.alias("score"), (score >= LEAST_SCORE).alias("accepted"))
