"""The corpus operators against plain versions of themselves, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from apura.llm import byte_bpe, language_model, line_dedup, mixing, neighbours, quality_rules, secrets, simhash, surrogates, url_filter
from apura.llm.queries import rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, component string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma,", "délta", "ε", "###", "zeta"] + [f"w{k}" for k in range(300)]
    made = ["\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    passage = "\n".join(f"shared line {k} of a passage" for k in range(4))
    made += [f"{t}\n{passage}\nlast {k}" for k, t in enumerate(made[:5])]
    made += [made[7], made[7], made[8] + " end", None, "", " \n\t\n", "word", "a a a a a a", "x " * 3000]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also with a null id, a null source, a row that repeats, and columns named like the operators' own."""
    rows = [(k, t, "en", f"s{k % 4}" if k % 9 else None, len(t or ""), "r", "s", "c") for k, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], "en", "s1", 0, "r", "s", "c")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_line_dedup_keeps_first_occurrences(docs, none):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().orderBy("doc_id").collect()
    seen, expected = set(), {}
    for r in rows:
        if r.text is None:
            expected[r.doc_id] = None
            continue
        lines = r.text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" \t\n\v\f\r")]
        gone = set()
        for a in range(len(full) - 2):
            at = full[a : a + 3]
            window = tuple(lines[i] for i in at)
            gone.update(at if window in seen else ())
            seen.add(window)
        expected[r.doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    out = line_dedup.remove_repeated_lines(docs)
    assert out.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in out.where("doc_id is not null").collect()} == expected
    assert out.count() == docs.count()
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_quality_measures(docs, none):
    def repeated(w):
        found = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        return len({i + k for i in range(len(w) - 2) if found[tuple(w[i : i + 3])] > 1 for k in range(3)})

    text = {r.doc_id: r.text for r in docs.collect()}
    for r in quality_rules.judge(docs).where("doc_id is not null").collect():
        w = words(text[r.doc_id])
        lines = [x for x in (text[r.doc_id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), repeated(w), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * repeated(w) > 50 * len(w)) and not (r.kept and r.base_failed)
    assert quality_rules.judge(none).count() == 0
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_bad_host_is_rejected_with_its_good_documents(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(k, "short" if k < 90 else good, "bad") for k in range(100)] + [(200 + k, good, "good") for k in range(300)]
    kept = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept")
    assert {r.source for r in kept.select("source").distinct().collect()} == {"good"} and kept.count() == 300


def test_mix_meets_targets(docs, none):
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 2
    total = sum(r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.plan_mix(docs).collect()), key=str)
    assert mixing.mix(docs).count() == sum(r.copies for r in rows)
    assert mixing.plan_mix(none).count() == 0


def test_cube_flight_keeps_both_sums():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 900) for _ in range(2000)), reverse=True)
    p = mixing.cube_flight([0.3] * 2000, [1] * 2000, sizes, rng)
    assert sum(0 < x < 1 for x in p) <= 2
    assert sum(p) == pytest.approx(600) and sum(x * s for x, s in zip(p, sizes, strict=True)) == pytest.approx(0.3 * sum(sizes))


def test_tokens_round_trip_and_cuts_change_nothing(texts):
    for text in texts:
        ids = byte_bpe.encode_text(text, rank_file())
        assert np.array_equal(ids, byte_bpe.encode_text(text, rank_file(), size=40))
        assert byte_bpe._encodings(rank_file())[0].decode_bytes(ids.tolist()).decode() == (text or "")
    assert len(byte_bpe.encode_text(" " * 1_000_000 + "x", rank_file())) > 1


def test_simhash_groups(docs, texts, none):
    def plain(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = words(w)
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).where("doc_id is not null").collect()}
    assert got == {k: (f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert simhash.keep_one_of_each(docs).count() == len(set(group))
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("radius", [2, 4, 7])
def test_close_pairs_equal_all_distances(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 700, dtype=np.uint64)
    near = values[:200] ^ (np.uint64(1) << rng.integers(0, 64, (6, 200)).astype(np.uint64)).sum(axis=0)
    values, bucket = np.r_[values, near], np.r_[np.arange(700) % 3, np.arange(200) % 3]
    order = np.argsort(bucket, kind="stable")
    values, bucket = values[order], bucket[order]
    got = {(a, b) for x, y in simhash.close_pairs(values, bucket, radius) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    apart = np.bitwise_count(values[:, None] ^ values)
    i, j = np.nonzero((apart <= radius) & (bucket[:, None] == bucket))
    assert got == {(a, b) for a, b in zip(i.tolist(), j.tolist(), strict=True) if a < b}


def test_language_model(docs, none, scratch):
    model = language_model.train(docs, scratch)
    counts = Counter(w for r in docs.collect() for w in [*words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), "</s>"])
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    tables = language_model.Tables(model)
    every = np.array([language_model.token_hashes(w)[0] for w in counts if w != "</s>"] + [language_model.END, 12345], np.uint64)
    # After any word, the probabilities of all words and of one unknown add up to one.
    for context in every[:3]:
        total = sum(10 ** language_model.token_scores(np.array([context, w], np.uint64), tables)[2][1] for w in every)
        assert total == pytest.approx(1, abs=1e-6)
    r = docs.withColumn("s", language_model.score(F.col("text"), model)).where("text = 'word'").first()["s"]
    base = sum(math.log10((counts[w] + 1) / (model.tokens + model.vocabulary + 1)) for w in ("word", "</s>"))
    assert (r.n_tokens, r.n_known) == (2, 2) and r.base_score == pytest.approx(base)
    assert language_model.train(none).tokens == 0


#: Each kind of secret as a plain expression, the group whose length counts, and its least length.
PLAIN_SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    "host_token": (r"gh[opsu]_[A-Za-z0-9]+", 0, 20),
    "chat_token": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
}


def test_secret_spans_equal_plain_search():
    """The credentials are made up for the test."""
    rng, machines = random.Random(1), secrets.automata()
    parts = ["token", "Secret", "api_key", "=", ":", " ", "'", '"', "a1b2", "AKIA", "ABCD1234EF", "0123456789abcdef", "é", "\n", "-", "x"]
    parts += ["gho_", "xoxb-", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "token: ", "apikey=", "\0", "😀"]
    kinds = set()
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        found = []
        for rank, (name, (pattern, group, least)) in enumerate(PLAIN_SECRETS.items()):
            found += [(m.start(), rank, name, m.end()) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
        assert secrets.find_spans(text, machines) == [(name, start, end) for start, _, name, end in sorted(found)]
        kinds |= {name for _, _, name, _ in found}
    assert kinds == set(PLAIN_SECRETS)
    assert secrets.find_spans(None, machines) == secrets.find_spans("", machines) == []


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (5005, rows[0][1])]
    found = neighbours.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0).collect()
    vectors = np.r_[vectors, vectors[:1]]
    ids = np.r_[np.arange(1500), 5005]
    hits = 0
    for q in range(0, 1500, 50):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]].tolist()
        got = [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(got) == 20
        hits += len(set(best) & set(got))
    assert hits >= 0.9 * 30 * 20
    assert neighbours.search(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("id") % 50 == 0).count() == 0


def test_neighbours_of_a_small_group_are_filled_up(spark):
    """A group smaller than the number asked for has a list of its own, as all vectors have the same length."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(scale=0.01, size=(400, 8))
    vectors[:395, 0] += 1
    vectors[395:, 1] += 1
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(rows, F.col("id").isin(0, 396, 399)).collect()
    for q in (0, 396, 399):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == np.argsort(-scores)[:20].tolist()
    few = neighbours.search(rows.where("vec_id >= 390"), F.col("id") == 399)
    assert few.count() == 9


def test_surrogates_keep_identity_and_format(spark):
    """Names, addresses and numbers are made up for the test."""
    rows = [
        (1, "Write to ann@mail.example.com or +1 (974) 555-3436, said Frau Greta Holm today.", "x"),
        (2, "ANN@MAIL.EXAMPLE.COM, +1 974 555 3436, 4111 1111 1111 1111 and 10.20.30.40.", "x"),
        (3, "Nothing here: 12 apples, version 1.2, the year 2024.", "x"),
        (4, None, "x"),
    ] + [(10 + k, f"mail a{k}@b.example.org", "x") for k in range(40)]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, value string"), "key").collect()}
    assert out[3].text == rows[2][1] and out[4].text is None and out[3].n_replaced == 0
    first, second = out[1].text, out[2].text
    assert not re.search(r"ann@|3436|Greta", first + second, re.I) and (out[1].n_replaced, out[2].n_replaced) == (3, 4)
    assert re.fullmatch(r"Write to (\S+) or \+1 \(\d{3}\) \d{3}-\d{4}, said Frau [A-Z]\w+ [A-Z]\w+ today\.", first)
    assert first.split()[2].lower() == second.split(",")[0].lower()
    assert re.sub(r"\D", "", first) [-10:] == re.sub(r"\D", "", second.split(",")[1])[-10:]
    assert len({out[10 + k].text for k in range(40)}) == 40


def test_surrogates_cover_whole_names_and_later_mentions(spark):
    """People are made up for the test."""
    rows = [
        (1, "Herr Jean-Luc Picard kam. Picard ging, sagte Frau Anna Maria Holm. I saw PICARD and Anna Holm's dog."),
        (2, "I told Frau Holm I was late. Herr Dr. Ludwig van Picard knew Holm. Picard and holm oaks."),
        (3, "Picard and Holm without any form of address."),
    ] + [(10 + k, f"Frau {chr(65 + k % 26)}{'aeiou'[k // 26]}nka Holm") for k in range(100)]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    name = r"[A-Z][a-z]+"
    first = re.fullmatch(
        rf"Herr ({name}-{name}) ({name}) kam\. \2 ging, sagte Frau ({name}) ({name}) ({name})\. I saw ([A-Z]+) and \3 \5's dog\.", out[1].text
    )
    second = re.fullmatch(rf"I told Frau ({name}) I was late\. Herr Dr\. ({name}) van ({name}) knew \1\. \3 and holm oaks\.", out[2].text)
    assert first and second and first[6] == first[2].upper()
    assert (second[1], second[3]) == (first[5], first[2])
    assert not re.search("Jean|Luc|Picard|Anna|Maria|Holm|Ludwig", out[1].text + out[2].text)
    assert (out[1].n_replaced, out[2].n_replaced, out[3].n_replaced) == (5, 4, 0) and out[3].text == rows[2][1]
    others = [out[10 + k].text.split() for k in range(100)]
    assert len({given for _, given, _ in others}) == 100 and {family for *_, family in others} == {first[5]}


def test_surrogates_fill_a_whole_format():
    """A format in which every value occurs still gives each its own surrogate."""
    for kind, values in {"phone": [f"7{k:03}" for k in range(1000)], "ip": [f"1.2.{a}.{b}" for a in range(30) for b in range(30)], "card": [f"{k:016}" for k in range(3000)] + [f"{k:016}" for k in range(10**15, 10**15 + 3000)]}.items():
        by_form = Counter()
        new = set()
        for v in values:
            shape = surrogates.form(kind, v)
            new.add(surrogates.surrogate(kind, shape, by_form[shape], "key"))
            assert surrogates.form(kind, surrogates.surrogate(kind, shape, by_form[shape], "key")) == shape
            by_form[shape] += 1
        assert len(new) == len(values)
    for kind, shape in (("given", "f/latin"), ("family", "cyrillic"), ("email", "letters/10")):
        assert len({surrogates.surrogate(kind, shape, n, "key") for n in range(5000)}) == 5000


def test_surrogates_of_a_crowded_format(spark):
    """Half of all numbers of one format, made up for the test, in one corpus."""
    docs = spark.createDataFrame([(k, f"call +1 22 {k:02} now") for k in range(50)] + [(99, None), (100, "")], "doc_id long, text string")
    out = [r.text for r in surrogates.replace_personal_data(docs, "key").where("doc_id < 50").collect()]
    assert len(set(out)) == 50 and all(re.fullmatch(r"call \+1 \d\d \d\d now", t) for t in out)
    assert surrogates.replace_personal_data(docs.limit(0), "key").count() == 0


def test_mixing_takes_rows_by_source(spark):
    """Two rows that differ only in their source are two documents."""
    rows = [(1, "one two three", "a"), (1, "one two three", "b")] + [(k, "word " * (k % 7 + 1), "ab"[k % 2]) for k in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == len(rows) and all(r.copies <= 2 for r in plan)
    assert mixing.mix(docs).count() == sum(r.copies for r in plan)


def test_nearest_vectors_of_repeated_ids(spark):
    """A vector is found although another one has the same id."""
    rows = [(0, [1.0, 0.0])] + [(7, [0.0, 1.0]), (7, [9.0, 0.0]), (7, [9.0, 0.0])] + [(k, [0.1, 0.1]) for k in range(10, 15)]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0, k=2).collect()
    assert sorted((r["rank"], r["id"], r["score"]) for r in found) == [(1, 7, 9.0), (2, 10, 0.1)]


def test_urls_without_labels_go_by_the_rules(spark):
    urls = spark.createDataFrame([("http://a.net/x",), ("http://b.com/x",), (None,)], "url string")
    for labels in ([], [("http://a.com", 1)], [(None, 1), ("http://a.com", None)]):
        model = url_filter.train(spark.createDataFrame(labels, "url string, blocked int"))
        assert [r.verdict for r in url_filter.judge(urls, model).collect()] == ["block", "allow", "allow"]
    assert url_filter.judge(urls.limit(0), None).count() == 0


def test_repeated_windows_are_compared_by_their_words(spark, monkeypatch):
    """No window counts as repeated for its hash alone: here all windows have the same one."""
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    split = spark.createDataFrame([(["a", "b", "c", "d", "e", "f"],), (["a", "b"] * 3,)], "w array<string>")
    assert [r.n_repeat_words for r in quality_rules._with_repeat_words(split).collect()][0] == 0


def test_url_rules_and_model(spark):
    rows = [(f"http://{'casino' if k % 2 else 'garden'}{k}.example.{t}/{p}/1", k % 2) for k in range(60) for t, p in (("com", "en"), ("org", "es"))]
    model = url_filter.train(spark.createDataFrame(rows, "url string, blocked int"))
    cases = {
        "http://A.net/x": ("a.net", "/x", "net/", "block"),
        "https://b.example.net/en/1?q": ("b.example.net", "/en/1", "example.net/en/", "allow"),
        "http://garden3.notexample.com/de/": ("garden3.notexample.com", "/de/", None, "allow"),
        "ftp://x.org/fr/#top": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://casino7.example.org/es/5": ("casino7.example.org", "/es/5", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    judged = url_filter.judge(spark.createDataFrame([(u, "x") for u in cases], "url string, host string"), model)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == cases


def test_tokenizer_folder_is_named():
    assert os.path.exists(rank_file())
