"""Search joins equal brute force on small made-up names (all pairs checked
in Python here, never in the library)."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from apura.operators import search

NAMES = [
    "Maria da Silva", "MARIA SILVA", "Mário Silveira", "José Santos", "Jose dos Santos", "Santa Bárbara d'Oeste",
    "São Paulo", "Sao Paulo do Oeste", "Partido Verde", "Partido Verde Liberal", "PV", "A", "de", "", "Ana Ana Ana",
    "Francisco", "Fransisco", "Francisca Lima", "Lima", "Limoeiro do Norte",
]
QUERIES = ["maria silva", "santos", "sao paulo", "verde", "fransisco", "a", "lim", "  ", "xyz", "oeste", "pv", "Ana"]


def pg_trigrams(text: str) -> set[str]:
    out = set()
    for w in re.findall(r"[^\W_]+", text.lower()):
        p = "  " + w + " "
        out |= {p[i : i + 3] for i in range(len(p) - 2)}
    return out


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 0.0


def _frames(spark):
    fields = spark.createDataFrame(
        [(f"d{i}", "titulo", n, 0.3 if i % 2 else 0.25) for i, n in enumerate(NAMES)],
        "id string, kind string, text string, _t double",
    )
    queries = spark.createDataFrame([(i, q) for i, q in enumerate(QUERIES)], "query_id long, q string")
    return fields, queries.select("query_id", search.strip_space("q").alias("q"))


def test_trigram_prefix_filter_equals_brute_force(spark):
    fields, queries = _frames(spark)
    got = {(r["query_id"], r["id"]) for r in search.trigram_matches(queries, fields).collect()}
    want = set()
    for (qi, q), (di, name) in itertools.product(enumerate(QUERIES), enumerate(NAMES)):
        t = 0.3 if di % 2 else 0.25
        a, b = pg_trigrams(q.strip()), pg_trigrams(name)
        if a and b and jaccard(a, b) > t:
            want.add((qi, f"d{di}"))
    assert got == want


def test_substring_join_equals_brute_force(spark):
    fields, queries = _frames(spark)
    got = {(r["query_id"], r["id"]) for r in search.substring_matches(queries, fields).collect()}
    want = {
        (qi, f"d{di}")
        for (qi, q), (di, name) in itertools.product(enumerate(QUERIES), enumerate(NAMES))
        if q.strip() and q.strip().lower() in name.lower()
    }
    assert got == want
    every = {(r["query_id"], r["id"]) for r in search.substring_matches(queries, fields, empty_matches_all=True).collect()}
    blank = QUERIES.index("  ")
    assert {d for q, d in every if q == blank} == {f"d{i}" for i in range(len(NAMES))}


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_typo_matching_equals_brute_force(spark):
    vocab_words = sorted({w for n in NAMES for w in re.findall(r"[a-z0-9]+", n.lower())})
    vocab = spark.createDataFrame([(w,) for w in vocab_words], "token string")
    qwords = ["maria", "silvera", "fransisco", "santoss", "lima", "oeste", "paulo", "verdee", "franciska"]
    qdf = spark.createDataFrame([(i, 0, w, False) for i, w in enumerate(qwords)], "query_id long, qpos int, qword string, is_last boolean")
    got = {(r["query_id"], r["token"], r["typos"]) for r in search.word_matches(qdf, vocab).collect()}

    def allowance(w):
        return 2 if len(w) >= 8 else 1 if len(w) >= 4 else 0

    want = {
        (i, t, levenshtein(w, t))
        for i, w in enumerate(qwords)
        for t in vocab_words
        if levenshtein(w, t) <= allowance(w)
    }
    assert got == want


def test_fuzzy_search_quotas_and_limits(spark):
    docs = spark.createDataFrame(
        [(f"candidato_{i}", "candidato", n, "", n) for i, n in enumerate(NAMES[:10])]
        + [("municipio_1", "municipio", "São Paulo", "SP", None), ("partido_PV_43", "partido", "PV", "Partido Verde", None)],
        "id string, tipo string, titulo string, subtitulo string, nome string",
    ).withColumn("partido_sigla", F.when(F.col("tipo") == "partido", F.col("titulo"))).withColumn(
        "partido_nome", F.when(F.col("tipo") == "partido", F.col("subtitulo"))
    )
    queries = spark.createDataFrame(
        [(1, "maria silva", None, 3), (2, "sao paulo", ["municipio"], None), (3, "pv", None, 500)],
        "query_id long, q string, tipos array<string>, max_hits int",
    )
    out = search.fuzzy_search(queries, docs).collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r["query_id"], []).append(r)
    assert len(by_q[1]) <= 3 and all(r["tipo"] == "candidato" for r in by_q[1])
    assert [r["tipo"] for r in by_q[2]] == ["municipio"]
    assert any(r["id"] == "partido_PV_43" for r in by_q[3])


def test_requests_filter_and_order_their_hits(spark):
    docs = spark.createDataFrame(
        [
            ("c1", "candidato", "Ana Lima", "PV", "SP", "PV", "ELEITO", 13, 2020, "VEREADOR", 5, None),
            ("c2", "candidato", "Ana Melo", "PV", "RJ", "PV", "ELEITO", 11, 2020, "PREFEITO", 90, None),
            ("c3", "candidato", "Ana Nunes", "PX", "SP", "PX", "SUPLENTE", 13, 2024, "VEREADOR", 40, None),
            ("m1", "municipio", "Ana Rica", "SP", "SP", None, None, None, None, None, None, 100),
            ("m2", "municipio", "Ana Velha", "MG", "MG", None, None, None, None, None, None, 900),
        ],
        "id string, tipo string, titulo string, subtitulo string, uf string, partido_sigla string, situacao string, "
        "cargo_codigo int, eleicao_ano int, cargo_descricao string, votos_totais long, populacao long",
    ).withColumns({"nome": F.col("titulo"), "partido_nome": F.lit(None).cast("string"), "codigo_ibge": F.lit(None).cast("string")})
    cases = [
        ("ana", {}, ["c1", "c2", "c3", "m1", "m2"]),
        ("ana", {"ufs": ["SP"]}, ["c1", "c3", "m1"]),
        ("ana", {"partidos": ["PV"]}, ["c1", "c2"]),
        ("ana", {"situacoes": ["SUPLENTE"]}, ["c3"]),
        ("ana", {"cargos": [11]}, ["c2"]),
        ("ana", {"anos": [2020], "ufs": []}, ["c1", "c2"]),
        ("ana", {"ordem": "votos_totais:desc"}, ["c2", "c3", "c1", "m1", "m2"]),
        ("ana", {"ordem": "votos_totais:asc", "limit": 2}, ["c1", "c3"]),
        ("ana", {"ordem": "populacao:desc"}, ["m2", "m1", "c1", "c2", "c3"]),
        ("ana", {"ordem": "titulo:desc"}, ["m2", "m1", "c3", "c2", "c1"]),
        ("prefeito", {}, ["c2"]),
    ]
    queries = spark.createDataFrame([(i, q, None, o.get("limit")) for i, (q, o, _) in enumerate(cases)], "query_id long, q string, tipos array<string>, max_hits int")
    options = spark.createDataFrame(
        [(i, *(o.get(c) for c in (*search.FACETS, "ordem"))) for i, (_, o, _) in enumerate(cases) if o],
        "query_id long, ufs array<string>, partidos array<string>, situacoes array<string>, cargos array<int>, anos array<int>, ordem string",
    )
    requests = search.with_options(queries, options)
    ranked = search.ranked_search(requests, docs).orderBy("rank").collect()
    assert [[r.id for r in ranked if r.query_id == i] for i in range(len(cases))] == [ids for *_, ids in cases]
    fuzzy = search.fuzzy_search(requests.where("query_id = 1"), docs).collect()
    assert {r.id for r in fuzzy} == {"c1", "c3", "m1"}


def test_blocks_pass_on_only_the_hits_asked_for(spark, monkeypatch):
    """Every document has the common name, yet few leave their block; the answers stay the same."""
    docs = spark.createDataFrame(
        [(f"c{i:03}", "candidato", f"Maria {'Lima' if i % 7 else 'Luz'} {i % 10}", "PV", f"Maria Lima {i % 9}") for i in range(200)]
        + [(f"m{i}", "municipio", f"Maria {i}", "SP", None) for i in range(20)],
        "id string, tipo string, titulo string, subtitulo string, nome string",
    ).withColumns({"partido_sigla": F.lit(None).cast("string"), "partido_nome": F.lit(None).cast("string")})
    queries = spark.createDataFrame(
        [(i, q, None, 8) for i, q in enumerate(["maria", "maria luz", "lima maria 3", "m", "marla"])],
        "query_id long, q string, tipos array<string>, max_hits int",
    )
    searches = [search.fuzzy_search, search.ranked_search, search.suggest_titles, search.global_search]
    whole = [sorted(find(queries, docs).collect()) for find in searches]
    passed_on, search_blocks = [], search.hits.search_blocks

    def watched(*args):
        found = search_blocks(*args)
        passed_on.append(found.groupBy("query_id").count().agg(F.max("count")).first()[0] or 0)
        return found

    monkeypatch.setattr(search.hits, "BLOCK", 60)
    monkeypatch.setattr(search.hits, "GROUP", 2)
    monkeypatch.setattr(search.hits, "search_blocks", watched)
    assert [sorted(find(queries, docs).collect()) for find in searches] == whole
    assert all(whole) and max(passed_on) <= 4 * 8
