"""Candidacy files: validation, typing, and the tables derived from them.

A candidacy file has one line per candidacy and round. Lines are cleaned and
typed in one projection; the candidacy table keeps one row per
``(ano_eleicao, nr_turno, cd_tipo_eleicao, sq_candidato)``, taking every column
from the key's first line in file order and the outcome from its last line
(later deliveries settle outcomes). All "first"/"last" choices are
``min_by``/``max_by`` aggregates on ``(arquivo, linha)``, which Spark computes
partially on the map side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apura.functions import (
    DEFAULT_ELECTION_TYPE,
    clean_text,
    fold_name,
    hash_tax_id,
    is_elected,
    office_level,
    outcome_class,
    parse_date,
    parse_int,
)
from apura.operators.common import partitions_for
from apura.sources.tables import file_order

# The twelve headers a candidacy file must carry (lower-cased official names).
CANDIDACY_REQUIRED = [
    "ano_eleicao",
    "nr_turno",
    "sg_uf",
    "cd_cargo",
    "ds_cargo",
    "sq_candidato",
    "ds_sit_tot_turno",
    "nm_candidato",
    "nm_urna_candidato",
    "nr_partido",
    "sg_partido",
    "nm_partido",
]

CANDIDACY_KEY = ["ano_eleicao", "nr_turno", "cd_tipo_eleicao", "sq_candidato"]

# Person attributes that take the last non-null value seen for a person.
PERSON_LATEST = ["nome_urna", "genero", "raca_cor", "escolaridade", "ocupacao"]


class MissingColumnsError(ValueError):
    pass


def require_columns(df: DataFrame, required: list[str], dataset: str) -> None:
    """Fail a load before any job starts when required headers are absent."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{dataset}: missing required columns {', '.join(missing)}")


def _text_or_null(df: DataFrame, name: str):
    return clean_text(F.col(name)) if name in df.columns else F.lit(None).cast("string")


def candidacy_lines(raw: DataFrame, salt: str) -> DataFrame:
    """Clean and type every candidacy line; the tax id is hashed and dropped."""
    require_columns(raw, CANDIDACY_REQUIRED, "cand_rows")

    def t(name: str):
        return _text_or_null(raw, name)

    return raw.select(
        F.col("arquivo"),
        F.col("linha").cast("long").alias("linha"),
        parse_int("ano_eleicao").alias("ano_eleicao"),
        parse_int("nr_turno").alias("nr_turno"),
        t("cd_tipo_eleicao").alias("cd_tipo_eleicao"),
        t("nm_tipo_eleicao").alias("nm_tipo_eleicao"),
        t("sq_candidato").alias("sq_candidato"),
        t("sg_uf").alias("sg_uf"),
        t("cd_municipio").alias("cd_municipio"),
        t("nm_municipio").alias("nm_municipio"),
        parse_int("cd_cargo").alias("cd_cargo"),
        t("ds_cargo").alias("ds_cargo"),
        t("nr_candidato").alias("numero_urna"),
        F.upper(t("ds_sit_tot_turno")).alias("situacao"),
        t("sg_partido").alias("sg_partido"),
        parse_int("nr_partido").alias("nr_partido"),
        t("nm_partido").alias("nm_partido"),
        t("nm_candidato").alias("nome"),
        t("nm_urna_candidato").alias("nome_urna"),
        hash_tax_id(F.col("nr_cpf_candidato"), salt).alias("cpf_hash")
        if "nr_cpf_candidato" in raw.columns
        else F.lit(None).cast("string").alias("cpf_hash"),
        parse_date("dt_nascimento").alias("nascimento")
        if "dt_nascimento" in raw.columns
        else F.lit(None).cast("date").alias("nascimento"),
        t("ds_genero").alias("genero"),
        t("ds_cor_raca").alias("raca_cor"),
        t("ds_grau_instrucao").alias("escolaridade"),
        t("ds_ocupacao").alias("ocupacao"),
    )


_FIRST_LINE_COLS = [
    "sg_uf",
    "cd_municipio",
    "nm_municipio",
    "cd_cargo",
    "ds_cargo",
    "numero_urna",
    "sg_partido",
    "nr_partido",
    "nm_partido",
    "nome",
    "nome_urna",
    "cpf_hash",
    "nascimento",
    "genero",
    "raca_cor",
    "escolaridade",
    "ocupacao",
    "nm_tipo_eleicao",
    "arquivo",
]


def candidacy_table(lines: DataFrame) -> DataFrame:
    """One row per candidacy key with no null part (wide: all first-line columns).

    Besides the first-line values it carries, per candidacy, the first non-null
    name and birth date and the last non-null ballot name, gender, race,
    education and occupation (as ``(order, value)`` structs) so persons can be
    resolved without going back to the lines.
    """
    keyed = lines.where(
        F.col("ano_eleicao").isNotNull()
        & F.col("nr_turno").isNotNull()
        & F.col("cd_tipo_eleicao").isNotNull()
        & F.col("sq_candidato").isNotNull()
    ).withColumn("_ord", file_order())
    # Each column is an aggregate of its own, so that those a job doesn't use are never computed, dealt out or sorted.
    aggs = [
        *[F.min_by(F.col(c), F.col("_ord")).alias(f"_one_{c}") for c in _FIRST_LINE_COLS],
        F.max_by(F.col("situacao"), F.col("_ord")).alias("situacao"),
    ]
    for c in ["nome", "nascimento"]:
        aggs.append(
            F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("_ord").alias("o"), F.col(c).alias("v")))).alias(
                f"_first_{c}"
            )
        )
    for c in PERSON_LATEST:
        aggs.append(
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_ord").alias("o"), F.col(c).alias("v")))).alias(
                f"_last_{c}"
            )
        )
    # Dealt out first, so that no task sorts all lines of a densely packed file.
    grouped = keyed.repartition(partitions_for(lines), *CANDIDACY_KEY).groupBy(*CANDIDACY_KEY).agg(*aggs)
    return grouped.select(
        *CANDIDACY_KEY,
        *[F.col(f"_one_{c}").alias(c) for c in _FIRST_LINE_COLS],
        "situacao",
        office_level(F.col("_one_cd_cargo")).alias("nivel"),
        *[c for c in grouped.columns if c.startswith("_first_") or c.startswith("_last_")],
    ).withColumnRenamed("arquivo", "fonte_url")


INGEST_COLUMNS = [
    "ano_eleicao",
    "nr_turno",
    "cd_tipo_eleicao",
    "sq_candidato",
    "sg_uf",
    "cd_municipio",
    "cd_cargo",
    "ds_cargo",
    "nivel",
    "numero_urna",
    "situacao",
    "sg_partido",
    "nr_partido",
    "nome",
    "nome_urna",
    "cpf_hash",
    "nascimento",
]


def ingest_candidacies(raw: DataFrame, salt: str) -> DataFrame:
    """Validated, typed candidacy table: one row per election round and candidacy."""
    return candidacy_table(candidacy_lines(raw, salt)).select(*INGEST_COLUMNS)


@dataclass(frozen=True)
class Merged:
    """A table gathered from the lines of many files, kept so that loads merge in any order.

    Its state holds each value with the place of the line that it comes from.
    ``first`` columns keep the value of the lowest place, ``last`` ones that of the
    greatest, ``added`` ones their sum. States of any loads can then be put
    together in any order and give what one load of everything gives.
    """

    keys: tuple[str, ...]
    first: tuple[str, ...] = ()
    last: tuple[str, ...] = ()
    added: tuple[str, ...] = ()

    def values(self, states: DataFrame) -> DataFrame:
        """One row per key with the values that win over all ``states``."""
        merged = states.groupBy(*self.keys).agg(
            *[F.min(c).alias(c) for c in self.first], *[F.max(c).alias(c) for c in self.last], *[F.sum(c).alias(c) for c in self.added]
        )
        placed = {*self.first, *self.last}
        return merged.select(*[F.col(c).getField("v").alias(c) if c in placed else c for c in merged.columns])


PERSON = Merged(("person_key", "method"), first=("nome", "nascimento"), last=tuple(PERSON_LATEST), added=("n_candidacies",))
PARTY = Merged(("sigla", "numero"), last=("nome",))
OFFICE = Merged(("codigo",), first=("descricao",))
PLACEHOLDER = Merged(("sg_uf", "cd_municipio"), first=("nome",))


def party_state(lines: DataFrame) -> DataFrame:
    """Within a file the first line names a party, and later files go over earlier ones."""
    named = F.struct(F.struct(F.col("arquivo"), -F.col("linha")).alias("o"), F.col("nm_partido").alias("v"))
    parties = lines.where(F.col("sg_partido").isNotNull())
    return parties.groupBy(F.col("sg_partido").alias("sigla"), F.col("nr_partido").alias("numero")).agg(F.max(named).alias("nome"))


def office_state(lines: DataFrame) -> DataFrame:
    described = F.struct(file_order().alias("o"), F.col("ds_cargo").alias("v"))
    return lines.where(F.col("cd_cargo").isNotNull()).groupBy(F.col("cd_cargo").alias("codigo")).agg(F.min(described).alias("descricao"))


def placeholder_state(lines: DataFrame) -> DataFrame:
    named = lines.where(F.col("cd_municipio").isNotNull() & F.col("nm_municipio").isNotNull())
    return named.groupBy("sg_uf", "cd_municipio").agg(F.min(F.struct(file_order().alias("o"), F.col("nm_municipio").alias("v"))).alias("nome"))


def classify_outcomes(candidacies: DataFrame) -> DataFrame:
    return candidacies.select(
        *CANDIDACY_KEY,
        "situacao",
        outcome_class("situacao").alias("outcome_class"),
        is_elected("situacao").alias("is_elected"),
    )


def party_catalogue(lines: DataFrame) -> DataFrame:
    """Parties by ``(sigla, numero)``: within a file the first line's name, the
    latest file overriding earlier ones (greatest ``arquivo``, then lowest line)."""
    return PARTY.values(party_state(lines)).withColumn("ativo", F.lit(True))


def office_catalogue(lines: DataFrame) -> DataFrame:
    return OFFICE.values(office_state(lines)).withColumn("nivel", office_level("codigo"))


def election_table(lines: DataFrame) -> DataFrame:
    """Elections ``(ano, turno, tipo)`` that have a candidacy, with type name and label."""
    keyed = lines.where(
        F.col("ano_eleicao").isNotNull()
        & F.col("nr_turno").isNotNull()
        & F.col("cd_tipo_eleicao").isNotNull()
        & F.col("sq_candidato").isNotNull()
    )
    return keyed.groupBy("ano_eleicao", "nr_turno", "cd_tipo_eleicao").agg(
        F.coalesce(F.min_by(F.col("nm_tipo_eleicao"), file_order()), F.lit(DEFAULT_ELECTION_TYPE)).alias(
            "tipo_eleicao"
        ),
        F.concat(F.lit("Eleição "), F.col("ano_eleicao").cast("string")).alias("descricao"),
    )


def person_key(candidacies: DataFrame) -> DataFrame:
    """Add ``person_key`` and ``method``: tax-id hash, else folded name and birth
    date, else the candidacy itself (so a person is never merged by accident)."""
    by_cpf = F.col("cpf_hash").isNotNull()
    by_name = F.col("nome").isNotNull() & F.col("nascimento").isNotNull()
    key = (
        F.when(by_cpf, F.col("cpf_hash"))
        .when(by_name, F.concat(fold_name("nome"), F.lit("|"), F.date_format("nascimento", "yyyy-MM-dd")))
        .otherwise(
            F.concat(F.lit("sq:"), F.col("ano_eleicao").cast("string"), F.lit(":"), F.col("sq_candidato"))
        )
    )
    method = F.when(by_cpf, F.lit("cpf")).when(by_name, F.lit("name_birth")).otherwise(F.lit("candidacy"))
    return candidacies.withColumn("person_key", key).withColumn("method", method)


def person_state(candidacies: DataFrame) -> DataFrame:
    """What candidacies say about each person, in a form that merges (see ``Merged``)."""
    return person_key(candidacies).groupBy("person_key", "method").agg(
        F.min("_first_nome").alias("nome"),
        F.min("_first_nascimento").alias("nascimento"),
        *[F.max(f"_last_{c}").alias(c) for c in PERSON_LATEST],
        F.count(F.lit(1)).alias("n_candidacies"),
    )


def resolve_persons(candidacies: DataFrame) -> DataFrame:
    """One row per person: first non-null name and birth date, last non-null
    ballot name, gender, race, education and occupation, candidacy count."""
    return PERSON.values(person_state(candidacies))


def other_candidacies(candidacies: DataFrame) -> DataFrame:
    """For each candidacy, the same person's other candidacies.

    The output is by definition every ordered pair within a person, so it is
    an equi-join on ``person_key``; persons hold a handful of candidacies.
    """
    keyed = person_key(candidacies).select("person_key", *CANDIDACY_KEY, "ds_cargo", "sg_partido", "situacao")
    mine = keyed.select("person_key", *CANDIDACY_KEY)
    other = keyed.select(
        "person_key",
        F.col("ano_eleicao").alias("outro_ano"),
        F.col("nr_turno").alias("outro_turno"),
        F.col("cd_tipo_eleicao").alias("outro_tipo"),
        F.col("sq_candidato").alias("outro_sq"),
        "ds_cargo",
        "sg_partido",
        "situacao",
    )
    pairs = mine.join(other, "person_key").where(
        ~(
            (F.col("ano_eleicao") == F.col("outro_ano"))
            & (F.col("nr_turno") == F.col("outro_turno"))
            & (F.col("cd_tipo_eleicao") == F.col("outro_tipo"))
            & (F.col("sq_candidato") == F.col("outro_sq"))
        )
    )
    return pairs.select(
        *CANDIDACY_KEY,
        "outro_ano",
        "outro_turno",
        "outro_tipo",
        "outro_sq",
        F.concat(F.col("outro_ano").cast("string"), F.lit(" T"), F.col("outro_turno").cast("string")).alias(
            "eleicao"
        ),
        "ds_cargo",
        "sg_partido",
        "situacao",
    )


def person_history(candidacies: DataFrame) -> DataFrame:
    """All of a person's candidacies, newest election first."""
    keyed = person_key(candidacies)
    w = Window.partitionBy("person_key").orderBy(
        F.desc("ano_eleicao"), F.desc("nr_turno"), F.asc("cd_tipo_eleicao"), F.asc("sq_candidato")
    )
    return keyed.select(
        "person_key", *CANDIDACY_KEY, "ds_cargo", "sg_partido", "situacao", F.row_number().over(w).alias("rank")
    )


def outcome_summary(candidacies: DataFrame) -> DataFrame:
    return (
        candidacies.withColumn("outcome_class", outcome_class("situacao"))
        .groupBy("ano_eleicao", "nr_turno", "cd_tipo_eleicao", "sg_partido", "outcome_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
