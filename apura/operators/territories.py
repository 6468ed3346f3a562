"""Municipal boundaries, placeholder territories, code resolution and census.

Electoral files name municipalities by a 5-digit electoral code; official
boundaries and the census use the 7-digit statistical code. Candidacy loads
create placeholder territories (electoral code + ``00``) that the boundary
load later resolves by folded name within the state. Name matching is always
an equi-join on ``(state, folded name)``; the prefix fallback is an equi-join
on bounded prefixes, never a comparison of all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.functions import clean_text, fold_name, parse_census_number, placeholder_code
from apura.operators.candidacies import PLACEHOLDER, placeholder_state

PREFIX_LENGTH = 10


def kept_mesh(mesh: DataFrame) -> DataFrame:
    """Mesh rows that are municipalities (code of 6+ characters); an empty
    geometry and a zero area become null."""
    geometry = F.when(F.length(F.trim("geometry")) > 0, F.col("geometry"))
    area = F.when(F.col("area_km2") != 0, F.col("area_km2"))
    return mesh.where(F.length("cd_mun") >= 6).select(
        "cd_mun", "nm_mun", "sigla_uf", area.alias("area_km2"), geometry.alias("geometry")
    )


def mesh_names(mesh: DataFrame) -> DataFrame:
    """``(sigla_uf, folded name, cd_mun)`` of kept mesh rows: the small side of name joins."""
    return kept_mesh(mesh).select("sigla_uf", fold_name("nm_mun").alias("nome_folded"), "cd_mun")


def placeholders(cand_lines: DataFrame) -> DataFrame:
    """One placeholder per electoral municipality named in candidacy files:
    code ``cd_municipio || '00'`` and the first name in file order."""
    return with_placeholder_code(PLACEHOLDER.values(placeholder_state(cand_lines)))


def with_placeholder_code(named: DataFrame) -> DataFrame:
    return named.withColumn("codigo_placeholder", placeholder_code("cd_municipio"))


def placeholder_crosswalk(cand_lines: DataFrame, mesh: DataFrame) -> DataFrame:
    """Placeholder code -> official code for the municipalities that candidacy files name."""
    return crosswalk(placeholders(cand_lines), mesh)


def crosswalk(named: DataFrame, mesh: DataFrame) -> DataFrame:
    """Placeholder code -> official code, for placeholders whose folded name
    matches a kept mesh row of the same state (the greatest code if several)."""
    p = named.withColumn("nome_folded", fold_name("nome"))
    m = mesh_names(mesh).groupBy("sigla_uf", "nome_folded").agg(F.max("cd_mun").alias("codigo_ibge"))
    return p.join(m, (p.sg_uf == m.sigla_uf) & (p.nome_folded == m.nome_folded), "left").select(
        p.sg_uf, p.cd_municipio, p.nome, p.codigo_placeholder, m.codigo_ibge
    )


def territory_table(mesh: DataFrame, xw: DataFrame) -> DataFrame:
    """Kept mesh rows, and the placeholders that ``xw`` has no official code for."""
    real = kept_mesh(mesh).select(
        F.col("cd_mun").alias("codigo_ibge"),
        F.lit(False).alias("placeholder"),
        F.col("nm_mun").alias("nome"),
        F.col("sigla_uf").alias("uf"),
        "area_km2",
        "geometry",
    )
    unresolved = xw.where(F.col("codigo_ibge").isNull()).select(
        F.col("codigo_placeholder").alias("codigo_ibge"),
        F.lit(True).alias("placeholder"),
        "nome",
        F.col("sg_uf").alias("uf"),
        F.lit(None).cast("double").alias("area_km2"),
        F.lit(None).cast("string").alias("geometry"),
    )
    return real.unionByName(unresolved)


def ingest_territories(mesh: DataFrame, cand_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Territory table (kept mesh rows plus unresolved placeholders) and the
    crosswalk of resolved placeholder codes to official codes."""
    xw = placeholder_crosswalk(cand_lines, mesh)
    resolved = xw.where(F.col("codigo_ibge").isNotNull()).select(
        F.col("codigo_placeholder").alias("codigo_antigo"), F.col("codigo_ibge").alias("codigo_novo")
    )
    return territory_table(mesh, xw), resolved


def with_official_code(facts: DataFrame, xw: DataFrame | None) -> DataFrame:
    """Add ``codigo_ibge`` and ``placeholder`` to rows with ``sg_uf`` and ``cd_municipio``.

    Where the municipality's placeholder has no official code, or there is no
    crosswalk yet, the row keeps the placeholder's own code, so no fact is lost.
    """
    official = F.lit(None).cast("string")
    if xw is not None:
        known = xw.where(F.col("codigo_ibge").isNotNull()).select("sg_uf", "cd_municipio", F.col("codigo_ibge").alias("_official"))
        facts, official = facts.join(known, ["sg_uf", "cd_municipio"], "left"), F.col("_official")
    return facts.withColumns(
        {"codigo_ibge": F.coalesce(official, placeholder_code("cd_municipio")), "placeholder": official.isNull()}
    ).drop("_official")


def votes_by_official_code(votes: DataFrame, cand_lines: DataFrame, mesh: DataFrame) -> DataFrame:
    """Votes per candidacy and official municipality code.

    Votes of a municipality whose placeholder has no official code stay under
    the placeholder's own code, so every candidacy keeps its total.
    """
    keyed = with_official_code(votes, placeholder_crosswalk(cand_lines, mesh))
    return keyed.groupBy("ano_eleicao", "nr_turno", "sq_candidato", "codigo_ibge", "placeholder").agg(
        F.sum("votos").cast("long").alias("votos")
    )


def facts_by_territory(candidacies: DataFrame, votes: DataFrame, turnout: DataFrame) -> DataFrame:
    """Candidacies, votes, eligible voters and turnout per election round and official code.

    Each input has ``codigo_ibge`` and ``placeholder``. It is summed before the
    three meet, so no join sees single facts.
    """
    keys = ["ano_eleicao", "nr_turno", "codigo_ibge", "placeholder"]
    columns = ["n_candidaturas", "votos", "aptos", "comparecimento"]
    parts = [
        candidacies.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_candidaturas")),
        votes.groupBy(*keys).agg(F.sum("votos").alias("votos")),
        turnout.groupBy(*keys).agg(F.sum("aptos").alias("aptos"), F.sum("comparecimento").alias("comparecimento")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])
    return together.withColumn("n_candidaturas", F.coalesce("n_candidaturas", F.lit(0)).cast("long"))


def electoral_municipalities(vote_raw: DataFrame) -> DataFrame:
    """Distinct ``(state, electoral code, folded name)`` named in vote files."""
    return (
        vote_raw.select(
            clean_text("sg_uf").alias("sg_uf"),
            clean_text("cd_municipio").alias("cd_municipio"),
            clean_text("nm_municipio").alias("_nm"),
        )
        .where(F.col("cd_municipio").isNotNull() & F.col("_nm").isNotNull())
        .select("sg_uf", "cd_municipio", fold_name("_nm").alias("nome_folded"))
        .distinct()
    )


def resolve_municipalities(vote_raw: DataFrame, mesh: DataFrame) -> DataFrame:
    """Official code of each electoral municipality by folded name in its state."""
    e = electoral_municipalities(vote_raw)
    m = mesh_names(mesh).groupBy("sigla_uf", "nome_folded").agg(F.max("cd_mun").alias("codigo_ibge"))
    out = e.join(m, (e.sg_uf == m.sigla_uf) & (e.nome_folded == m.nome_folded), "left").select(
        e.sg_uf, e.cd_municipio, e.nome_folded, m.codigo_ibge
    )
    return out.withColumn("matched", F.col("codigo_ibge").isNotNull())


def municipality_codes(vote_raw: DataFrame, mesh: DataFrame) -> DataFrame:
    """``cd_municipio`` -> lowest matched official code (one row per electoral code)."""
    return (
        resolve_municipalities(vote_raw, mesh)
        .where("matched")
        .groupBy("cd_municipio")
        .agg(F.min("codigo_ibge").alias("codigo_ibge"))
    )


def named_municipalities(codes: DataFrame, mesh: DataFrame) -> DataFrame:
    """``codes`` (electoral code -> official code) with the official name ``nome``."""
    names = kept_mesh(mesh).select(F.col("cd_mun").alias("codigo_ibge"), F.col("nm_mun").alias("nome"))
    return codes.join(names, "codigo_ibge").select("cd_municipio", "codigo_ibge", "nome")


def _prefix_keys(df: DataFrame, name: str) -> DataFrame:
    """Every prefix of length 1..10 of ``name`` (at most ten rows per name)."""
    n = F.least(F.length(name), F.lit(PREFIX_LENGTH))
    return df.withColumn(
        "_p", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: F.substring(name, 1, k)))
    )


def resolve_by_prefix(vote_raw: DataFrame, mesh: DataFrame) -> DataFrame:
    """Second pass for names left unmatched: a mesh row of the same state matches
    when either folded name starts with the first ten characters of the other.

    ``x`` starts with ``y[:10]`` exactly when ``y[:10]`` is one of the first ten
    prefixes of ``x``, so the condition becomes two equi-joins on
    ``(state, prefix)``: each side's 10-character head against the other
    side's exploded prefixes.
    """
    un = resolve_municipalities(vote_raw, mesh).where(~F.col("matched")).select("sg_uf", "cd_municipio", "nome_folded")
    mesh_n = mesh_names(mesh)
    head = F.substring("nome_folded", 1, PREFIX_LENGTH)
    # unmatched name starts with the mesh name's head
    a = _prefix_keys(un, "nome_folded").join(
        mesh_n.select(F.col("sigla_uf").alias("sg_uf"), head.alias("_p"), "cd_mun"), ["sg_uf", "_p"]
    )
    # mesh name starts with the unmatched name's head
    b = un.withColumn("_p", head).join(
        _prefix_keys(mesh_n, "nome_folded").select(F.col("sigla_uf").alias("sg_uf"), "_p", "cd_mun"), ["sg_uf", "_p"]
    )
    keys = ["sg_uf", "cd_municipio", "nome_folded"]
    cands = a.select(*keys, "cd_mun").unionByName(b.select(*keys, "cd_mun")).distinct()
    found = cands.groupBy(*keys).agg(F.min("cd_mun").alias("codigo_ibge"), F.count(F.lit(1)).alias("n_matches"))
    out = un.join(found, keys, "left")
    return out.select(
        *keys,
        "codigo_ibge",
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
        F.when(F.col("codigo_ibge").isNotNull(), F.lit("prefix")).alias("method"),
    )


def census_records(series: DataFrame) -> DataFrame:
    """Flatten census responses to ``(lote, pos1, pos2, variavel, id, periodo, valor)``."""
    r = series.select("lote", "variavel", F.posexplode("resultados").alias("_p1", "_r"))
    s = r.select("lote", "variavel", "_p1", F.posexplode("_r.series").alias("_p2", "_s"))
    return s.select(
        "lote",
        "_p1",
        "_p2",
        "variavel",
        F.col("_s.localidade.id").alias("codigo"),
        F.explode("_s.serie").alias("periodo", "_v"),
    ).withColumn("valor", parse_census_number("_v")).drop("_v")


def load_census(series: DataFrame, mesh: DataFrame) -> DataFrame:
    """Population and households (2022) and mean income (2010 proxy) per municipality.

    Per variable and locality the last record (by response, then position)
    wins; values that are not numbers are dropped first.
    """
    codes = kept_mesh(mesh).select(F.col("cd_mun").alias("codigo"))
    rec = census_records(series).where((F.length("codigo") == 7) & F.col("valor").isNotNull())
    rec = rec.join(codes, "codigo", "left_semi")
    wanted = (
        ((F.col("variavel") == "populacao_residente") & (F.col("periodo") == "2022"))
        | ((F.col("variavel") == "domicilios_particulares") & (F.col("periodo") == "2022"))
        | ((F.col("variavel") == "rendimento_medio_mensal") & (F.col("periodo") == "2010"))
    )
    last = (
        rec.where(wanted)
        .groupBy("variavel", "codigo")
        .agg(F.max_by(F.col("valor"), F.struct("lote", "_p1", "_p2")).alias("valor"))
    )
    wide = last.groupBy("codigo").agg(
        F.max(F.when(F.col("variavel") == "populacao_residente", F.col("valor"))).alias("_pop"),
        F.max(F.when(F.col("variavel") == "domicilios_particulares", F.col("valor"))).alias("_dom"),
        F.max(F.when(F.col("variavel") == "rendimento_medio_mensal", F.col("valor"))).alias("_renda"),
    )
    return wide.select(
        F.col("codigo").alias("codigo_ibge"),
        F.lit(2022).alias("ano_referencia"),
        F.col("_pop").cast("long").alias("populacao"),
        F.col("_dom").cast("long").alias("domicilios"),
        F.round(F.col("_renda"), 2).cast("decimal(10,2)").alias("renda_media"),
    )


def territory_profile(
    mesh: DataFrame, census: DataFrame, turnout: DataFrame, resolved: DataFrame, codigo_ibge: str | None = None
) -> DataFrame:
    """One sheet per municipality: area, population, households, income,
    density and electorate; only that of ``codigo_ibge`` if given.

    The electorate is that of each electoral municipality's latest round with a
    known one. ``resolved`` is what ``resolve_municipalities`` returns.
    """
    k = kept_mesh(mesh)
    if codigo_ibge is not None:
        k = k.where(F.col("cd_mun") == codigo_ibge)
    codes = resolved.where("matched").groupBy("sg_uf", "cd_municipio").agg(F.min("codigo_ibge").alias("codigo_ibge"))
    latest = turnout.where(F.col("aptos").isNotNull()).groupBy("sg_uf", "cd_municipio").agg(
        F.max_by("aptos", F.struct("ano_eleicao", "nr_turno")).alias("aptos")
    )
    electorate = latest.join(codes, ["sg_uf", "cd_municipio"]).groupBy("codigo_ibge").agg(
        F.sum("aptos").cast("long").alias("eleitorado")
    )
    sheets = k.withColumnRenamed("cd_mun", "codigo_ibge").join(census, "codigo_ibge", "left").join(electorate, "codigo_ibge", "left")
    return sheets.select(
        "codigo_ibge",
        F.col("nm_mun").alias("nome"),
        F.col("sigla_uf").alias("uf"),
        "area_km2",
        "populacao",
        "domicilios",
        "renda_media",
        (F.col("populacao") / F.col("area_km2")).alias("densidade_demografica"),
        "eleitorado",
    )


def boundary_features(mesh: DataFrame, census: DataFrame) -> DataFrame:
    """One map feature per municipality with a geometry, with its population."""
    k = kept_mesh(mesh).where(F.col("geometry").isNotNull())
    pop = census.select(F.col("codigo_ibge").alias("cd_mun"), "populacao")
    return k.join(pop, "cd_mun", "left").select(
        F.col("cd_mun").alias("codigo_ibge"),
        F.col("nm_mun").alias("nome"),
        F.col("sigla_uf").alias("uf"),
        "populacao",
        "geometry",
    )


def feature_json(features: DataFrame, properties: list[str]) -> DataFrame:
    """GeoJSON Feature text per row: the geometry text as is plus properties."""
    return features.withColumn(
        "feature",
        F.concat(
            F.lit('{"type":"Feature","geometry":'),
            F.coalesce(F.col("geometry"), F.lit("null")),
            F.lit(',"properties":'),
            F.to_json(F.struct(*properties)),
            F.lit("}"),
        ),
    )
