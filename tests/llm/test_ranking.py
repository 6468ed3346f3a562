"""Hard negatives, lexical search and language identification against plain versions of themselves."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from apura.llm import hard_negatives, language_id, lexical_search

VECTORS = "vec_id long, embedding array<double>, label int, row string, v string, score string"


def plain_negatives(rows: list[tuple], anchors: int) -> set[tuple]:
    """``(anchor, positive, rank, negative, positive score, negative score)`` over distinct rows."""
    rows = sorted({(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label in rows})
    out = set()
    for i, v, label in rows:
        if i % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, w, other in rows if j != i)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [(n, t) for t, n, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out |= {(i, p, rank, n, -s, -t) for rank, (n, t) in enumerate(near, 1)}
    return out


def test_hard_negatives_equal_all_scores(spark):
    rng = random.Random(3)
    rows = [(k, [rng.gauss(0, 1) + k % 3 for _ in range(7)], k % 3) for k in range(120)]
    # Ties, a zero vector, one that is much longer than the others, and rows that repeat.
    rows += [(200 + k, rows[5][1], k % 2) for k in range(9)] + [(300, [0.0] * 7, 0), (301, [3e4] * 7, 1), rows[10], rows[20]]
    odd = [(400, None, 1), (401, [1.0, None] + [0.0] * 5, 1), (402, [math.nan] * 7, 1), (403, [1.0] * 7, None), (None, [1.0] * 7, 1), (404, [1.0], 1), (405, [], 1), (406, [1e300] * 7, 1)]
    table = spark.createDataFrame([(*r, "r", "v", "s") for r in rows + odd], VECTORS).repartition(4)
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("id") % 10 == 0).collect()]
    expected = plain_negatives(rows, 10)
    assert expected and len(found) == len(set(found)) and set(found) == expected
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_residues_give_exact_products_of_any_size():
    rng = np.random.default_rng(1)
    for length, largest in ((3, 2**28), (64, 300), (3000, 2**20)):
        a, b = (rng.integers(-largest, largest + 1, (5, length)).astype(float) for _ in range(2))
        primes = hard_negatives.primes_for(float(length) * largest**2)
        got = hard_negatives.exact_products(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
        assert got.tolist() == (a.astype(int).astype(object) @ b.astype(int).astype(object).T).tolist()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: set[tuple], k: int = 10) -> set[tuple]:
    counts = [Counter(terms(text)) for _, text in docs]
    n, size = sum(1 for c in counts if c), sum(c.total() for c in counts)
    df = Counter(t for c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for (name, _), c in zip(docs, counts, strict=True):
            m = 10 + 90 * c.total() * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            scores += [(-score, name)] if score and name is not None else []
        out |= {(item, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_lexical_search_equals_scoring_every_document(spark):
    rng = random.Random(9)
    vocabulary = [f"{c}{k}" for k in range(12) for c in ("Wort", "é", "x-y", "Ünder", "Ž")]
    frequent = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, frequent, k=rng.randint(1, 60))) for _ in range(400)]
    docs = [*enumerate(texts), (900, None), (901, ""), (902, "?! --"), (903, "wort0 " * 5000), (None, "Wort0 é3")]
    docs += [(1000 + k, texts[3]) for k in range(80)]
    items = [(k, " ".join(rng.choices(vocabulary, k=8))) for k in range(25)] + [(30, texts[3]), (31, None), (32, "unheard of"), (33, "Wort0"), (33, "é1 é2"), (0, "")]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, item string, score string").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id int, text string")
    found = [tuple(r) for r in lexical_search.search(table, asked).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(docs, set(items))
    assert lexical_search.search(table.limit(0), asked).count() == 0 and lexical_search.search(table, asked.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    syllables = {"xa": ["ka", "lo", "mi", "ré"], "yb": ["sch", "ung", "ter", "ö"], "zc": ["да", "не", "то", "ми"]}
    rows = []
    for k in range(900):
        lang = ("xa", "xa", "yb", "zc")[k % 4]
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(1, 30))]
        rows.append((k, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_texts_kept_out(spark, labelled):
    model = language_id.train(labelled.where("doc_id % 5 <> 0"))
    odd = [(1000, None, None), (1001, "", "xa"), (1002, "12 !? 😀", "xa"), (1003, "KALO mika " * 20_000, "xa"), (1004, "中文", None)]
    docs = labelled.where("doc_id % 5 = 0").union(spark.createDataFrame(odd, labelled.schema))
    found = {r["doc_id"]: r for r in docs.select("doc_id", "lang", language_id.identify(F.col("text"), model).alias("found")).collect()}
    usual = [r for k, r in found.items() if k < 1000]
    assert np.mean([r["lang"] == r["found"]["lang"] for r in usual]) > 0.98
    assert [tuple(found[k]["found"]) for k in (1000, 1001, 1002)] == [("und", 0.0, False)] * 3
    assert found[1003]["found"]["lang"] == "xa" and found[1003]["found"]["accepted"]
    assert found[1004]["found"]["lang"] in model.languages
    assert all(0 <= r["found"]["score"] <= 1 for r in found.values())


def test_language_models_are_distributions(labelled):
    tables = language_id.Tables(language_id.train(labelled))
    letters = {c for r in labelled.collect() for c in language_id.characters(r["text"]).tolist()} | {0x4E2D}
    for lang in tables.model.languages:
        for before in ("\0\0\0", "\0ka", "sch", "qqq", "ungт"[1:]):
            start = int.from_bytes(before.encode("utf-16-be"))
            after = np.array(sorted(start << 16 | c for c in letters), np.int64)
            assert (10 ** tables.log_probability(lang, after)).sum() == pytest.approx(1, abs=1e-4)


def test_nothing_to_learn_languages_from(labelled):
    model = language_id.train(labelled.limit(0))
    assert {tuple(r["f"]) for r in labelled.limit(5).select(language_id.identify(F.col("text"), model).alias("f")).collect()} == {("und", 0.0, False)}
