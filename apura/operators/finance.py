"""Declared assets and campaign money.

Money attaches to round-1 candidacies. Finance lines are deduplicated by the
publisher's sequence number (the first line in file order wins across every
delivery); lines without one are all kept and keyed by ``(arquivo, linha)``,
so reloading the same files never adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apura.functions import (
    DEFAULT_CATEGORY,
    DEFAULT_ORIGIN,
    clean_text,
    donor_id,
    exact_round,
    parse_date,
    parse_int,
    parse_money,
)
from apura.sources.tables import distinct_lines, file_order

MONEY_TOTAL = "decimal(18,2)"


def load_assets(raw_assets: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Sum of non-null declared asset values per year and candidacy, written
    onto every candidacy row (any round or type) of that year."""
    lines = distinct_lines(raw_assets).select(
        parse_int("ano_eleicao").alias("ano_eleicao"),
        clean_text("sq_candidato").alias("sq_candidato"),
        parse_money("vr_bem_candidato").alias("valor"),
    )
    totals = (
        lines.where(F.col("valor").isNotNull())
        .groupBy("ano_eleicao", "sq_candidato")
        .agg(F.sum("valor").cast("decimal(16,2)").alias("bens_declarados_total"))
    )
    return candidacies.select("ano_eleicao", "nr_turno", "cd_tipo_eleicao", "sq_candidato").join(
        totals, ["ano_eleicao", "sq_candidato"]
    ).select("ano_eleicao", "nr_turno", "cd_tipo_eleicao", "sq_candidato", "bens_declarados_total")


def round_one_keys(cand_lines: DataFrame) -> DataFrame:
    """``(ano, sq)`` pairs that have a round-1 candidacy line."""
    return (
        cand_lines.where((F.col("nr_turno") == 1) & F.col("sq_candidato").isNotNull())
        .select("ano_eleicao", "sq_candidato")
        .distinct()
    )


def _first_per_sequence(lines: DataFrame, seq: str) -> DataFrame:
    """Lines without a sequence number, plus the first line in file order of
    each sequence number. The winner is found by a partial ``min`` aggregate
    and matched back on ``(arquivo, linha)``, so a hot sequence number never
    goes whole to one task."""
    with_seq = lines.where(F.col(seq).isNotNull())
    winners = (
        with_seq.groupBy(seq)
        .agg(F.min(file_order()).alias("_w"))
        .select(F.col("_w.arquivo").alias("arquivo"), F.col("_w.linha").alias("linha"))
    )
    kept = with_seq.join(winners, ["arquivo", "linha"], "left_semi")
    return kept.unionByName(lines.where(F.col(seq).isNull()))


def _load_finance(
    raw: DataFrame,
    cand_lines: DataFrame,
    salt: str,
    *,
    value: str,
    date: str,
    seq: str,
    seq_out: str,
    origin: str,
    origin_out: str,
    origin_default: str,
    desc: str,
    party_id: str,
    party_id_out: str,
    name: str,
    registry_name: str,
    name_out: str,
) -> DataFrame:
    lines = distinct_lines(raw).select(
        "arquivo",
        F.col("linha").cast("long").alias("linha"),
        parse_int("ano_eleicao").alias("ano_eleicao"),
        clean_text("sq_candidato").alias("sq_candidato"),
        clean_text(seq).alias(seq_out),
        parse_date(date).alias("data"),
        F.coalesce(clean_text(origin), F.lit(origin_default)).alias(origin_out),
        clean_text(desc).alias("descricao"),
        parse_money(value).alias("valor"),
        donor_id(party_id, salt).alias(party_id_out),
        F.coalesce(clean_text(name), clean_text(registry_name)).alias(name_out),
    )
    valid = lines.where(F.col("valor").isNotNull()).join(
        round_one_keys(cand_lines), ["ano_eleicao", "sq_candidato"], "left_semi"
    )
    return _first_per_sequence(valid, seq_out).select(
        "arquivo",
        "linha",
        "ano_eleicao",
        "sq_candidato",
        seq_out,
        "data",
        origin_out,
        "descricao",
        "valor",
        party_id_out,
        name_out,
    )


def load_revenues(raw: DataFrame, cand_lines: DataFrame, salt: str) -> DataFrame:
    return _load_finance(
        raw,
        cand_lines,
        salt,
        value="vr_receita",
        date="dt_receita",
        seq="sq_receita",
        seq_out="tse_seq_receita",
        origin="ds_origem_receita",
        origin_out="origem",
        origin_default=DEFAULT_ORIGIN,
        desc="ds_receita",
        party_id="nr_cpf_cnpj_doador",
        party_id_out="doador_id",
        name="nm_doador",
        registry_name="nm_doador_rfb",
        name_out="nome_doador",
    )


def load_expenses(raw: DataFrame, cand_lines: DataFrame, salt: str) -> DataFrame:
    return _load_finance(
        raw,
        cand_lines,
        salt,
        value="vr_despesa_contratada",
        date="dt_despesa",
        seq="sq_despesa",
        seq_out="tse_seq_despesa",
        origin="ds_origem_despesa",
        origin_out="categoria",
        origin_default=DEFAULT_CATEGORY,
        desc="ds_despesa",
        party_id="nr_cpf_cnpj_fornecedor",
        party_id_out="fornecedor_id",
        name="nm_fornecedor",
        registry_name="nm_fornecedor_rfb",
        name_out="nome_fornecedor",
    )


def _sum_by_candidacy(rows: DataFrame, out: str) -> DataFrame:
    return rows.groupBy("ano_eleicao", "sq_candidato").agg(F.sum("valor").cast(MONEY_TOTAL).alias(out))


def finance_totals(candidacies: DataFrame, revenues: DataFrame, expenses: DataFrame) -> DataFrame:
    """Total revenue and expense per round-1 candidacy row, 0 when it has none.

    Each fact is aggregated before it is joined, so the joins see one row per
    candidacy.
    """
    base = candidacies.where(F.col("nr_turno") == 1).select("ano_eleicao", "cd_tipo_eleicao", "sq_candidato")
    out = base.join(_sum_by_candidacy(revenues, "total_receitas"), ["ano_eleicao", "sq_candidato"], "left").join(
        _sum_by_candidacy(expenses, "total_despesas"), ["ano_eleicao", "sq_candidato"], "left"
    )
    zero = F.lit(0).cast(MONEY_TOTAL)
    return out.select(
        "ano_eleicao",
        "cd_tipo_eleicao",
        "sq_candidato",
        F.coalesce("total_receitas", zero).alias("total_receitas"),
        F.coalesce("total_despesas", zero).alias("total_despesas"),
    )


def _breakdown(rows: DataFrame, by: str) -> DataFrame:
    return rows.groupBy("ano_eleicao", "sq_candidato", by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").cast(MONEY_TOTAL).alias("total")
    )


def revenue_by_origin(revenues: DataFrame) -> DataFrame:
    """Count, sum and share of each revenue origin per candidacy, largest first.

    Candidacies have a handful of origins, so the per-candidacy total and rank
    are windows over already aggregated rows.
    """
    b = _breakdown(revenues, "origem")
    cand = Window.partitionBy("ano_eleicao", "sq_candidato")
    b = b.withColumn("_all", F.sum("total").over(cand))
    return b.select(
        "ano_eleicao",
        "sq_candidato",
        "origem",
        "n",
        "total",
        exact_round("total", F.col("_all"), 2, factor=100, num_scale=2, den_scale=2, out_type="decimal(7,2)").alias(
            "share"
        ),
        F.row_number().over(cand.orderBy(F.desc("total"), F.asc_nulls_last("origem"))).alias("rank"),
    )


def expense_by_category(expenses: DataFrame) -> DataFrame:
    b = _breakdown(expenses, "categoria")
    cand = Window.partitionBy("ano_eleicao", "sq_candidato")
    return b.select(
        "ano_eleicao",
        "sq_candidato",
        "categoria",
        "n",
        "total",
        F.row_number().over(cand.orderBy(F.desc("total"), F.asc_nulls_last("categoria"))).alias("rank"),
    )


def donor_totals(revenues: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Per donor: amount, gifts, distinct candidacies and parties supported.

    Parties are counted by a distinct aggregate over ``(donor, party)`` pairs
    rather than by collecting sets, so a donor with millions of gifts stays
    a partial aggregate.
    """
    given = revenues.where(F.col("doador_id").isNotNull())
    main = given.groupBy("doador_id").agg(
        F.min_by(F.col("nome_doador"), F.struct("arquivo", "linha")).alias("nome"),
        F.sum("valor").cast(MONEY_TOTAL).alias("total"),
        F.count(F.lit(1)).alias("n_receitas"),
        F.count_distinct(F.col("ano_eleicao"), F.col("sq_candidato")).alias("n_candidacies"),
    )
    parties = (
        candidacies.where((F.col("nr_turno") == 1) & F.col("sg_partido").isNotNull())
        .select("ano_eleicao", "sq_candidato", "sg_partido")
        .distinct()
    )
    supported = (
        given.select("doador_id", "ano_eleicao", "sq_candidato")
        .distinct()
        .join(parties, ["ano_eleicao", "sq_candidato"])
        .groupBy("doador_id")
        .agg(F.count_distinct("sg_partido").alias("n_partidos"))
    )
    return main.join(supported, "doador_id", "left").select(
        "doador_id",
        "nome",
        "total",
        "n_receitas",
        "n_candidacies",
        F.coalesce("n_partidos", F.lit(0)).cast("long").alias("n_partidos"),
    )


def spend_per_vote(candidacies: DataFrame, shares: DataFrame, totals: DataFrame) -> DataFrame:
    r1 = candidacies.where(F.col("nr_turno") == 1).select("ano_eleicao", "cd_tipo_eleicao", "sq_candidato", "cd_cargo")
    v = shares.where(F.col("nr_turno") == 1).select(
        "ano_eleicao", "cd_tipo_eleicao", "sq_candidato", F.col("votos_totais").alias("votos")
    )
    keys = ["ano_eleicao", "cd_tipo_eleicao", "sq_candidato"]
    out = r1.join(v, keys, "left").join(totals.select(*keys, "total_despesas"), keys, "left")
    return out.select(
        *keys,
        "cd_cargo",
        F.col("votos").cast("long").alias("votos"),
        F.col("total_despesas").cast(MONEY_TOTAL).alias("total_despesas"),
        exact_round("total_despesas", F.col("votos"), 2, num_scale=2, out_type=MONEY_TOTAL).alias("custo_por_voto"),
    )


def asset_evolution(persons_by_candidacy: DataFrame, assets: DataFrame) -> DataFrame:
    """Declared assets per person and year, with the previous year's value.

    ``persons_by_candidacy`` has the candidacy key and its ``person_key``.
    """
    keys = ["ano_eleicao", "nr_turno", "cd_tipo_eleicao", "sq_candidato"]
    r1 = persons_by_candidacy.where(F.col("nr_turno") == 1).select(*keys, "person_key")
    per_year = (
        r1.join(assets, keys)
        .groupBy("person_key", "ano_eleicao")
        .agg(F.max("bens_declarados_total").alias("bens"))
    )
    w = Window.partitionBy("person_key").orderBy("ano_eleicao")
    return per_year.select(
        "person_key",
        "ano_eleicao",
        F.col("bens").cast("decimal(16,2)").alias("bens"),
        F.lag("ano_eleicao").over(w).alias("ano_anterior"),
        F.lag("bens").over(w).cast("decimal(16,2)").alias("bens_anterior"),
    ).withColumn("variacao", (F.col("bens") - F.col("bens_anterior")).cast("decimal(17,2)"))
