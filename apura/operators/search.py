"""Search over candidacies, municipalities and parties, for a table of queries.

Searching compares a query table with a document table, never one query at a
time from the driver. Blocks of documents meet groups of queries, and only the
best hits of each block are passed on and ranked (see ``hits``):

* fuzzy search keeps names with a trigram similarity above a threshold and
  names that contain the query literally;
* ranked search (typo tolerant): query words meet the vocabulary through their
  deletion neighbourhoods (two words within edit distance ``k`` share a string
  reachable by ``k`` deletions from each), then ``levenshtein`` verifies.

Where every match is wanted and not only the best, ``trigram_matches`` and
``substring_matches`` find them through equi-joins on bounded keys:

* trigram candidates come from *prefix filtering* — each trigram set is sorted
  rarest-first and only its first ``|A| - ceil(t|A|) + 1`` trigrams are joined,
  which provably keeps every pair with Jaccard ``>= t`` while skipping the
  common trigrams that would pair everything; pairs whose lengths, or whose
  positions of the shared trigram, leave too few others to share are dropped
  in the join;
* substring candidates join on the query's rarest 3-character window. Both
  compare distinct texts, so a name counts once however many documents bear it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.functions import remove_accents, strip_space, trigram_similarity, trigrams
from apura.operators import hits
from apura.operators.common import global_rank, rank_within, shuffle_partitions
from apura.session import materialize

DEFAULT_LIMIT = 20

CANDIDATE_SIMILARITY = 0.25
PLACE_SIMILARITY = 0.3
PARTY_SIMILARITY = 0.3
PARTY_QUOTA = 5

# Searchable fields in priority order (earlier fields rank higher).
SEARCH_FIELDS = ["titulo", "subtitulo", "partido_sigla", "partido_nome", "uf", "cargo_descricao", "codigo_ibge"]
# Word length from which one, then two typos are tolerated.
ONE_TYPO_FROM = 4
TWO_TYPOS_FROM = 8

# The document column that each list of a request filters on.
FACETS = {"ufs": "uf", "partidos": "partido_sigla", "situacoes": "situacao", "cargos": "cargo_codigo", "anos": "eleicao_ano"}
# What a request can order its hits by, as ``key:asc`` or ``key:desc``.
SORT_KEYS = ["votos_totais", "populacao", "titulo"]

# What is shown of a hit.
SHOWN = ["id", "tipo", "titulo", "subtitulo"]

DOC_COLUMNS = [
    "id",
    "tipo",
    "titulo",
    "subtitulo",
    "uf",
    "partido_sigla",
    "partido_nome",
    "cargo_codigo",
    "situacao",
    "eleicao_ano",
    "codigo_ibge",
]


# --------------------------------------------------------------------------
# Documents


def build_search_documents(
    candidacies: DataFrame, parties: DataFrame, mesh_kept: DataFrame, of_candidacies: Sequence[str] = (), of_places: Sequence[str] = ()
) -> DataFrame:
    """One document per candidacy row, kept municipality and party.

    Columns of candidacies and municipalities that are named go along, and are null for other documents.
    """
    pn = parties.select(F.col("sigla").alias("sg_partido"), F.col("numero").alias("nr_partido"), F.col("nome").alias("partido_nome"))
    c = candidacies.join(
        pn,
        candidacies.sg_partido.eqNullSafe(pn.sg_partido) & candidacies.nr_partido.eqNullSafe(pn.nr_partido),
        "left",
    ).drop(pn.sg_partido).drop(pn.nr_partido)
    cand = c.select(
        F.concat_ws(
            "_",
            F.lit("candidato"),
            F.col("ano_eleicao").cast("string"),
            F.col("nr_turno").cast("string"),
            F.col("cd_tipo_eleicao"),
            F.col("sq_candidato"),
        ).alias("id"),
        F.lit("candidato").alias("tipo"),
        F.coalesce("nome_urna", "nome").alias("titulo"),
        F.concat(F.coalesce("sg_partido", F.lit("")), F.lit(" · "), F.coalesce("ds_cargo", F.lit(""))).alias("subtitulo"),
        F.col("sg_uf").alias("uf"),
        F.col("sg_partido").alias("partido_sigla"),
        "partido_nome",
        F.col("cd_cargo").alias("cargo_codigo"),
        "situacao",
        F.col("ano_eleicao").alias("eleicao_ano"),
        F.lit(None).cast("string").alias("codigo_ibge"),
        *of_candidacies,
    )
    muni = mesh_kept.select(
        F.concat(F.lit("municipio_"), F.col("cd_mun")).alias("id"),
        F.lit("municipio").alias("tipo"),
        F.col("nm_mun").alias("titulo"),
        F.col("sigla_uf").alias("subtitulo"),
        F.col("sigla_uf").alias("uf"),
        F.lit(None).cast("string").alias("partido_sigla"),
        F.lit(None).cast("string").alias("partido_nome"),
        F.lit(None).cast("int").alias("cargo_codigo"),
        F.lit(None).cast("string").alias("situacao"),
        F.lit(None).cast("int").alias("eleicao_ano"),
        F.col("cd_mun").alias("codigo_ibge"),
        *of_places,
    )
    party = parties.select(
        F.concat(F.lit("partido_"), F.col("sigla"), F.lit("_"), F.coalesce(F.col("numero").cast("string"), F.lit(""))).alias("id"),
        F.lit("partido").alias("tipo"),
        F.col("sigla").alias("titulo"),
        F.col("nome").alias("subtitulo"),
        F.lit(None).cast("string").alias("uf"),
        F.col("sigla").alias("partido_sigla"),
        F.col("nome").alias("partido_nome"),
        F.lit(None).cast("int").alias("cargo_codigo"),
        F.lit(None).cast("string").alias("situacao"),
        F.lit(None).cast("int").alias("eleicao_ano"),
        F.lit(None).cast("string").alias("codigo_ibge"),
    )
    return cand.unionByName(muni, allowMissingColumns=True).unionByName(party, allowMissingColumns=True)


def detailed_documents(candidacies: DataFrame, parties: DataFrame, mesh_kept: DataFrame, votes: DataFrame, census: DataFrame) -> DataFrame:
    """Documents plus what only searching needs: a candidacy's full name, office
    and total votes, and a municipality's population."""
    key = ["ano_eleicao", "nr_turno", "sq_candidato"]
    totals = votes.groupBy(*key).agg(F.sum("votos").alias("_v"))
    voted = candidacies.join(totals, key, "left").withColumns(
        {"cargo_descricao": F.col("ds_cargo"), "votos_totais": F.coalesce("_v", F.lit(0)).cast("long")}
    )
    counted = mesh_kept.join(census.select(F.col("codigo_ibge").alias("cd_mun"), "populacao"), "cd_mun", "left")
    return build_search_documents(voted, parties, counted, ["nome", "cargo_descricao", "votos_totais"], ["populacao"])


def with_options(queries: DataFrame, options: DataFrame) -> DataFrame:
    """Requests with their facet filters and order; those without a row in ``options`` have none."""
    return queries.join(options.select("query_id", *FACETS, "ordem"), "query_id", "left")


def prepare_queries(queries: DataFrame) -> DataFrame:
    """Trimmed text, requested types (null = all) and the number of hits asked for (default 20, at least 1).

    Facet filters and the order are kept where requests have them.
    """
    limit = F.greatest(F.coalesce(F.col("max_hits"), F.lit(DEFAULT_LIMIT)), F.lit(1))
    return queries.select("query_id", strip_space("q").alias("q"), "tipos", limit.cast("int").alias("limite"), *_options(queries))


def _options(queries: DataFrame) -> list[str]:
    return [c for c in (*FACETS, "ordem") if c in queries.columns]


def _filters(queries: DataFrame) -> dict[str, str]:
    """The document column that each list of the requests filters on."""
    return {"tipos": "tipo"} | {wanted: facet for wanted, facet in FACETS.items() if wanted in queries.columns}


def _sort_columns(queries: DataFrame) -> list[str]:
    return SORT_KEYS if "ordem" in queries.columns else []


def _compared(queries: DataFrame) -> list[Column]:
    """A document's number and what requests filter and order by."""
    keys = [F.col("_title" if key == "titulo" else key).cast("double").alias(key) for key in _sort_columns(queries)]
    return [F.col("n"), *[F.col(c) for c in _filters(queries).values()], *keys]


def numbered(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Documents numbered ``n`` by title and id, which decide between equal hits.

    Where requests have an order, ``_title`` is the place of the title without accents and capitals.
    """
    docs = global_rank(documents, [F.asc("titulo"), F.asc("id")], "n")
    if not _sort_columns(queries):
        return docs
    docs = docs.withColumn("_folded", F.lower(remove_accents("titulo")))
    places = global_rank(docs.select("_folded").where("_folded is not null").distinct(), [F.asc("_folded")], "_title")
    return docs.join(places, "_folded", "left").drop("_folded")


# --------------------------------------------------------------------------
# Fuzzy search (trigram similarity or substring)


def _prefix_tokens(sets: DataFrame, key: str, freq: DataFrame) -> DataFrame:
    """``key, tg, at, size``: the rarest-first prefix of each trigram set.

    With Jaccard at least ``t`` the sets share at least ``ceil(t * |A|)``
    trigrams, so under any common order they share one of the first
    ``|A| - ceil(t * |A|) + 1`` of each; sorting rarest first keeps common
    trigrams out of the join. ``at`` is the trigram's position from 1.
    """
    each = sets.select(key, "_t", F.explode("_tg").alias("tg")).join(freq, "tg", "left").fillna(0, ["df"])
    ordered = each.groupBy(key, "_t").agg(F.array_sort(F.collect_list(F.struct("df", "tg"))).alias("_all"))
    size = F.size("_all")
    kept = F.slice("_all", F.lit(1), (size - F.ceil(F.col("_t") * size - F.lit(1e-9)) + 1).cast("int"))
    return ordered.select(key, size.alias("size"), F.posexplode(kept).alias("at", "_one")).select(
        key, "size", (F.col("at") + 1).alias("at"), F.col("_one.tg").alias("tg")
    )


def trigram_candidates(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """``(query_id, text)`` for pairs of trigram sets ``_tg`` that can be similar enough.

    ``texts`` holds each text once, with the least similarity ``_t`` asked of it.
    """
    freq = texts.select(F.explode("_tg").alias("tg")).groupBy("tg").agg(F.count(F.lit(1)).alias("df"))
    q = _prefix_tokens(queries, "query_id", freq).withColumnsRenamed({"size": "_qsize", "at": "_qat"})
    d = _prefix_tokens(texts, "text", freq)
    # At the first shared trigram, all others that the sets share come later in both.
    most = 1 + F.least(F.col("size") - F.col("at"), F.col("_qsize") - F.col("_qat"))
    t = min(CANDIDATE_SIMILARITY, PLACE_SIMILARITY, PARTY_SIMILARITY)
    enough = most >= F.lit(t / (1 + t)) * (F.col("size") + F.col("_qsize")) - F.lit(1e-9)
    return q.join(d, "tg").where(enough).select("query_id", "text").distinct()


def trigram_matches(queries: DataFrame, fields: DataFrame) -> DataFrame:
    """``(query_id, id, kind, sim)`` for every document field whose trigram
    similarity with the query is strictly above the field's threshold ``_t``.

    ``fields`` has one row per searchable text: ``id, kind, text, _t``.
    """
    # Short texts take little room but much work, so they are dealt over all tasks.
    texts = fields.groupBy("text").agg(F.min("_t").alias("_t")).repartition(shuffle_partitions(fields), "text")
    texts = texts.withColumn("_tg", trigrams("text")).where(F.size("_tg") > 0)
    # Queries use the lowest threshold any field has: a longer prefix only
    # adds candidates, so one query prefix serves every field.
    lowest = min(CANDIDATE_SIMILARITY, PLACE_SIMILARITY, PARTY_SIMILARITY)
    q = queries.select("query_id", F.lit(lowest).alias("_t"), trigrams("q").alias("_tg")).where(F.size("_tg") > 0)
    pairs = trigram_candidates(q, texts).join(q.select("query_id", F.col("_tg").alias("_qtg")), "query_id")
    compared = pairs.repartition(shuffle_partitions(fields), "text").join(texts.select("text", "_tg"), "text")
    similar = compared.select("query_id", "text", trigram_similarity("_qtg", "_tg").alias("sim")).where(F.col("sim") > lowest)
    return similar.join(fields, "text").where(F.col("sim") > F.col("_t")).select("query_id", "id", "kind", "sim")


def _windows(text: Column, n: Column) -> Column:
    """All distinct ``n``-character windows of a lower-cased text."""
    low = F.lower(text)
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(low) - n + 1, F.lit(1))), lambda i: low.substr(i, n))
    )


def substring_matches(queries: DataFrame, fields: DataFrame, empty_matches_all: bool = False) -> DataFrame:
    """``(query_id, id, kind)`` where the field ``text`` contains the query text
    literally, case-insensitively.

    Fields are indexed by their windows of 1 to 3 characters; a query joins on
    its rarest window of ``min(3, len(q))`` characters and is then verified.
    With ``empty_matches_all`` an empty query matches every field through an
    extra empty window (still an equi-join; no query is paired by a cross join).
    """
    sizes = [0, 1, 2, 3] if empty_matches_all else [1, 2, 3]
    q = queries if empty_matches_all else queries.where(F.length("q") > 0)
    q = q.withColumn("_n", F.least(F.length("q"), F.lit(3)))
    d = fields.select("text").where(F.col("text").isNotNull()).distinct().repartition(shuffle_partitions(fields))
    windows = F.when(F.col("_n") == 0, F.array(F.lit(""))).otherwise(_windows(F.col("text"), F.col("_n")))
    idx = d.select("text", F.explode(F.array(*[F.lit(n) for n in sizes])).alias("_n")).select("text", "_n", F.explode(windows).alias("w"))
    freq = idx.groupBy("_n", "w").agg(F.count(F.lit(1)).alias("df"))
    qwin = F.when(F.col("_n") == 0, F.array(F.lit(""))).otherwise(_windows(F.col("q"), F.col("_n")))
    qw = q.select("query_id", "q", "_n", F.explode(qwin).alias("w"))
    rarest = (
        qw.join(freq, ["_n", "w"], "left")
        .fillna(0, ["df"])
        .groupBy("query_id", "q", "_n")
        .agg(F.min_by("w", F.struct("df", "w")).alias("w"))
    )
    found = rarest.join(idx, ["_n", "w"]).where(F.lower("text").contains(F.lower("q")))
    return found.select("query_id", "text").distinct().join(fields, "text").select("query_id", "id", "kind").distinct()


def fuzzy_search(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Trigram-similar or substring-matching candidates, municipalities and
    parties under per-type quotas: candidates ``limit // 2`` by name
    similarity, municipalities ``limit // 4`` by similarity, parties 5;
    concatenated in that order and cut to ``limit``."""
    q, groups = hits.in_groups(prepare_queries(queries))
    docs = numbered(documents, q)
    # Each type's similarity goes by its ranking text: full name, municipality name, party name.
    cand, party = F.col("tipo") == "candidato", F.col("tipo") == "partido"
    name = F.when(cand, F.col("nome") if "nome" in documents.columns else F.col("titulo")).when(party, F.col("partido_nome")).otherwise(F.col("titulo"))
    texts = docs.where(F.col("tipo").isin(*hits.QUOTAS)).select(
        *_compared(q),
        trigrams(name).alias("name_trigrams"),
        F.when(cand, trigrams("titulo")).alias("title_trigrams"),
        F.when(cand, CANDIDATE_SIMILARITY).when(party, PARTY_SIMILARITY).otherwise(PLACE_SIMILARITY).alias("least"),
        F.lower(F.when(party, F.col("partido_sigla")).otherwise(name)).alias("contains"),
    )
    quotas = [F.expr("limite div 2"), F.expr("limite div 4"), F.lit(PARTY_QUOTA)]
    asked = q.select("*", trigrams("q").alias("trigrams"), F.lower("q").alias("low"), *[n.alias(kind) for kind, n in zip(hits.QUOTAS, quotas)])
    schema = f"query_id {q.schema['query_id'].dataType.simpleString()}, kind int, score double, wish double, n long"
    found = hits.search_blocks(texts, asked, groups, hits.by_trigrams(_filters(q), _sort_columns(q)), schema)
    order = [F.desc("score"), F.asc("wish"), F.asc("n")]
    quota = F.element_at(F.array(*[F.col(kind).cast("int") for kind in hits.QUOTAS]), F.col("kind") + 1)
    per_type = rank_within(found, ["query_id", "kind"], order, "_r").join(asked.select("query_id", "limite", *hits.QUOTAS), "query_id")
    out = rank_within(per_type.where(F.col("_r") <= quota), ["query_id"], [F.asc("kind"), F.asc("_r")]).where(F.col("rank") <= F.col("limite"))
    return out.join(docs.select("n", *SHOWN), "n").select("query_id", "rank", *SHOWN, F.round("score", 4).alias("score"))


# --------------------------------------------------------------------------
# Ranked, typo-tolerant search


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(remove_accents(text)), F.lit(r"([a-z0-9]+)"), 1)


def _deletions(word: Column) -> Column:
    """Every string obtained by deleting one character of ``word``."""
    return F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word))),
    )


def _neighbourhood(word: Column, k: Column | int) -> Column:
    """``word`` plus all strings within ``k`` (0, 1 or 2) deletions."""
    k = F.lit(k) if isinstance(k, int) else k
    one = _deletions(word)
    two = F.flatten(F.transform(one, lambda d: F.when(F.length(d) > 0, _deletions(d)).otherwise(F.array())))
    return F.array_distinct(
        F.when(k >= 2, F.concat(F.array(word), one, two)).when(k == 1, F.concat(F.array(word), one)).otherwise(F.array(word))
    )


def typo_allowance(word: Column) -> Column:
    n = F.length(word)
    return F.when(n >= TWO_TYPOS_FROM, 2).when(n >= ONE_TYPO_FROM, 1).otherwise(0)


def document_words(documents: DataFrame, fields: list[str]) -> DataFrame:
    """Adds every word of every searchable field: ``tokens``, their fields ``attrs``, and
    ``ats``, which puts them in order of field and position."""

    def words(number: int, field: str) -> Column:
        text = F.coalesce(F.col(field).cast("string"), F.lit(""))
        return F.transform(_words(text), lambda w, i: F.struct(w.alias("tokens"), F.lit(number).alias("attrs"), (i + number * 1000).alias("ats")))

    found = documents.withColumn("_w", F.concat(*[words(k, f) for k, f in enumerate(fields) if f in documents.columns]))
    return found.select("*", *[F.col("_w").getField(c).alias(c) for c in ("tokens", "attrs", "ats")]).drop("_w")


def word_matches(query_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(query_id, qpos, token, typos, exact)``: vocabulary words within the
    query word's typo allowance, plus prefix completions of its last word."""
    qn = query_words.select(
        "query_id", "qpos", "qword", "is_last", F.explode(_neighbourhood(F.col("qword"), typo_allowance(F.col("qword")))).alias("v")
    )
    vn = vocabulary.select("token", F.explode(_neighbourhood(F.col("token"), 2)).alias("v")).where(F.length("v") > 0)
    typo = (
        qn.join(vn, "v")
        .select("query_id", "qpos", "qword", "token")
        .distinct()
        .withColumn("typos", F.levenshtein("qword", "token"))
        .where(F.col("typos") <= typo_allowance(F.col("qword")))
    )
    prefixes = vocabulary.select(
        "token", F.explode(F.transform(F.sequence(F.lit(1), F.length("token")), lambda i: F.col("token").substr(F.lit(1), i))).alias("p")
    )
    last = query_words.where("is_last").select("query_id", "qpos", "qword", F.col("qword").alias("p"))
    pref = last.join(prefixes, "p").select("query_id", "qpos", "qword", "token", F.lit(0).alias("typos"))
    both = typo.unionByName(pref)
    return both.groupBy("query_id", "qpos", "token").agg(
        F.min("typos").alias("typos"), F.max((F.col("qword") == F.col("token")).cast("int")).alias("exact")
    )


def ranked_search(
    queries: DataFrame, documents: DataFrame, fields: list[str] | None = None, limit_col: str = "limite"
) -> DataFrame:
    """Typo-tolerant ranked search: documents ordered by matched words (desc),
    typos (asc), proximity of matched words (asc), best attribute (asc), the
    request's own order and exact words (desc), then title and id; filtered by
    the requested types and facets before ranking."""
    fields = fields or SEARCH_FIELDS
    q, groups = hits.in_groups(prepare_queries(queries).withColumn("limite", F.col(limit_col)).withColumn("words", _words(F.col("q"))))
    docs = numbered(documents, q)
    texts = document_words(docs, fields)
    # A word is looked up once for each group of requests, not for each request.
    each = q.select("_group", "query_id", F.size("words").alias("_size"), F.posexplode("words").alias("_at", "word"))
    words = each.groupBy("_group", "word", (F.col("_at") == F.col("_size") - 1).alias("is_last")).agg(F.min("query_id").alias("query_id"))
    once = words.select(F.struct("word", "is_last").alias("query_id"), F.lit(0).alias("qpos"), F.col("word").alias("qword"), "is_last").distinct()
    matches = word_matches(once, texts.select(F.explode("tokens").alias("token")).distinct()).select("query_id.*", "token", "typos", "exact")
    asked = q.unionByName(words.join(matches, ["word", "is_last"]), allowMissingColumns=True)
    schema = (
        f"query_id {q.schema['query_id'].dataType.simpleString()}, words long, typos long, proximity long, "
        "attribute int, wish double, exactness long, n long"
    )
    compared = texts.select(*_compared(q), "tokens", "attrs", "ats")
    found = hits.search_blocks(compared, asked, groups, hits.by_words(_filters(q), _sort_columns(q)), schema)
    order = [F.desc("words"), F.asc("typos"), F.asc("proximity"), F.asc("attribute"), F.asc("wish"), F.desc("exactness"), F.asc("n")]
    ranked = rank_within(found, ["query_id"], order).join(q.select("query_id", "limite"), "query_id").where(F.col("rank") <= F.col("limite"))
    return ranked.join(docs.select("n", *SHOWN), "n").select(
        "query_id", "rank", *SHOWN, "words", "typos", "proximity", "attribute", "exactness"
    )


def suggest_titles(queries: DataFrame, documents: DataFrame, limit: int = 10) -> DataFrame:
    """Autocomplete on titles only: the last word completes as a prefix.

    ``limit`` holds for queries that ask for no number of their own.
    """
    q = queries.withColumn("max_hits", F.coalesce(F.col("max_hits"), F.lit(limit)))
    r = ranked_search(q, documents, fields=["titulo"])
    return r.select("query_id", "rank", F.col("titulo").alias("label"), "tipo", "id")


def global_search(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Queries of two or more characters: ranked search, and fuzzy search for
    the queries ranked search finds nothing for."""
    valid = queries.where(F.length(strip_space("q")) >= 2)
    # Written once, as it is both part of the answer and what tells the other queries apart.
    ranked = materialize(
        ranked_search(valid, documents).select("query_id", "rank", "id", "tipo", "titulo", "subtitulo", F.lit("ranked").alias("origem"))
    )
    missing = valid.join(ranked.select("query_id").distinct(), "query_id", "left_anti")
    fuzzy = fuzzy_search(missing, documents).select(
        "query_id", "rank", "id", "tipo", "titulo", "subtitulo", F.lit("fuzzy").alias("origem")
    )
    return ranked.unionByName(fuzzy)

