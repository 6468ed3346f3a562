"""Totals per candidacy straight from files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.functions import clean_text, parse_int, parse_money

#: Kinds of files that are totalled, by the header name of what is added up.
ASSETS, VOTES = ("bem_candidato", "VR_BEM_CANDIDATO"), ("votacao_candidato_munzona", "QT_VOTOS_NOMINAIS")
TOTAL_KEY = ["conjunto", "ano_eleicao", "nr_turno", "sq_candidato"]


def landed_totals(records: DataFrame) -> DataFrame:
    """Records and their sum per candidacy, for declared assets and for votes.

    ``records`` has ``membro`` and ``valores``, as ``read_official_files`` gives
    them. Records without a candidacy or a value, and national roll-ups of votes, are left out.
    """

    def field(name: str):
        return F.try_element_at("valores", F.lit(name))

    (assets, money), (ballots, number) = ASSETS, VOTES
    kind = F.when(F.map_contains_key("valores", money), assets).when(F.map_contains_key("valores", number), ballots)
    named = records.select("membro", kind.alias("conjunto"), *[field(c).alias(c.lower()) for c in ("ANO_ELEICAO", "NR_TURNO", "SQ_CANDIDATO", money, number)])
    is_vote = F.col("conjunto") == ballots
    typed = named.where("conjunto is not null").select(
        "conjunto",
        parse_int("ano_eleicao").alias("ano_eleicao"),
        F.when(is_vote, parse_int("nr_turno")).alias("nr_turno"),
        clean_text("sq_candidato").alias("sq_candidato"),
        F.when(is_vote, F.nullif(parse_int(number.lower(), "long"), F.lit(0)).cast("decimal(18,2)")).otherwise(parse_money(money.lower())).alias("valor"),
        (is_vote & F.lower("membro").endswith("_br.csv")).alias("nacional"),
    )
    counted = typed.where("sq_candidato is not null and valor is not null and not nacional")
    return counted.groupBy(*TOTAL_KEY).agg(F.count(F.lit(1)).alias("registros"), F.sum("valor").cast("decimal(18,2)").alias("total"))


def add_totals(parts: DataFrame) -> DataFrame:
    """Totals of several loads as one."""
    return parts.groupBy(*TOTAL_KEY).agg(F.sum("registros").alias("registros"), F.sum("total").cast("decimal(18,2)").alias("total"))
