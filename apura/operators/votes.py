"""Vote and turnout loads, section roll-ups and vote shares.

Votes arrive per zone; a later delivery of a zone replaces the earlier one, and
national roll-up members repeat state lines, so they are ignored. Every sum is
a partial (map-side) aggregate, so the largest city or the most voted
candidacy never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apura.functions import clean_text, exact_round, parse_int, title_name
from apura.operators.common import null_safe_join, partitions_for, shuffle_partitions, with_group_total
from apura.sources.tables import distinct_lines, file_order

NATIONAL_MEMBER_SUFFIX = "_BR.csv"

CANDIDACY = ["ano_eleicao", "nr_turno", "sq_candidato"]
VOTE_KEY = [*CANDIDACY, "cd_municipio"]

REJECT_BLANK = "blank candidacy"
REJECT_UNKNOWN = "unknown candidacy"
REJECT_VOTES = "null or zero votes"


def zone_vote_lines(raw: DataFrame) -> DataFrame:
    """Clean, typed zone vote lines of state members, each line counted once."""
    return _typed_vote_lines(distinct_lines(_of_states(raw)))


def delivered_vote_lines(raw: DataFrame) -> DataFrame:
    """Clean, typed zone vote lines of state members as delivered, copies included."""
    return _typed_vote_lines(_of_states(raw))


def _of_states(raw: DataFrame) -> DataFrame:
    return raw.where(~F.col("arquivo").endswith(NATIONAL_MEMBER_SUFFIX))


def _typed_vote_lines(raw: DataFrame) -> DataFrame:
    return raw.select(
        "arquivo",
        F.col("linha").cast("long").alias("linha"),
        parse_int("ano_eleicao").alias("ano_eleicao"),
        parse_int("nr_turno").alias("nr_turno"),
        clean_text("sg_uf").alias("sg_uf"),
        clean_text("cd_municipio").alias("cd_municipio"),
        clean_text("nm_municipio").alias("nm_municipio"),
        clean_text("nr_zona").alias("nr_zona"),
        parse_int("cd_cargo").alias("cd_cargo"),
        clean_text("sq_candidato").alias("sq_candidato"),
        parse_int("qt_votos_nominais", "long").alias("qt_votos"),
    )


def known_candidacies(cand_lines: DataFrame) -> DataFrame:
    """Distinct ``(ano, turno, sq)`` with at least one candidacy line."""
    return cand_lines.select("ano_eleicao", "nr_turno", "sq_candidato").where(
        F.col("sq_candidato").isNotNull()
    ).distinct()


def classify_vote_lines(lines: DataFrame, cand_lines: DataFrame) -> DataFrame:
    """Tag each line with a rejection reason (null when the line counts)."""
    known = known_candidacies(cand_lines).withColumn("_known", F.lit(True))
    tagged = lines.join(known, ["ano_eleicao", "nr_turno", "sq_candidato"], "left")
    reason = (
        F.when(F.col("sq_candidato").isNull(), F.lit(REJECT_BLANK))
        .when(F.col("qt_votos").isNull() | (F.col("qt_votos") == 0), F.lit(REJECT_VOTES))
        .when(F.col("_known").isNull(), F.lit(REJECT_UNKNOWN))
    )
    return tagged.withColumn("motivo", reason).drop("_known")


ZONE_KEY = ["ano_eleicao", "nr_turno", "sq_candidato", "cd_municipio", "nr_zona"]


def latest_zone_votes(accepted: DataFrame) -> DataFrame:
    """Votes ``_v`` per candidacy and zone from the zone's latest delivery.

    Lines are dealt out by candidacy and municipality, over a fixed number of
    partitions: they pack so well that partitions merged by their written size would
    not fit in memory. One sort then serves all sums by zone and by municipality.
    """
    return _latest_by_zone(accepted.repartition(shuffle_partitions(accepted), *VOTE_KEY))


def _latest_by_zone(dealt: DataFrame) -> DataFrame:
    # Each column is an aggregate of its own, so that what a job doesn't use is never dealt out.
    of_line = ["sg_uf", "cd_cargo"]
    per_file = dealt.groupBy(*ZONE_KEY, "arquivo").agg(
        F.sum("qt_votos").alias("_v"), *[F.min_by(c, "linha").alias(c) for c in of_line], F.min("linha").alias("linha")
    )
    values = ["_v", "linha", *of_line]
    return per_file.groupBy(*ZONE_KEY).agg(*[F.max_by(c, "arquivo").alias(c) for c in values], F.max("arquivo").alias("arquivo"))


def latest_delivery_votes(accepted: DataFrame) -> DataFrame:
    """Votes per candidacy and municipality from the latest delivery of each zone."""
    return _by_municipality(latest_zone_votes(accepted))


def _by_municipality(zones: DataFrame) -> DataFrame:
    """Votes of all zones, with the state and office that the first line gives."""
    first = [F.min_by(c, file_order()).alias(c) for c in ("sg_uf", "cd_cargo")]
    return zones.groupBy(*VOTE_KEY).agg(*first, F.sum("_v").cast("long").alias("votos"))


def load_zone_votes(raw_votes: DataFrame, cand_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Votes per candidacy and municipality, and the rejected lines with reasons.

    Zones are summed within a load; a re-delivered zone replaces the earlier
    one; a null municipality is its own group and unknown codes are kept.

    Whether a candidacy is known is looked up for its sums, not for each line.
    """
    tagged = classify_vote_lines(zone_vote_lines(raw_votes), cand_lines)
    rejects = tagged.where(F.col("motivo").isNotNull())
    lines = delivered_vote_lines(raw_votes).where(F.col("sq_candidato").isNotNull() & (F.col("qt_votos") != 0))
    votes = votes_of_lines(lines, partitions_for(raw_votes))
    # Merged, as both sides lie in small parts: a copy of all candidacies in each task would grow with the table.
    return votes.join(known_candidacies(cand_lines).hint("merge"), CANDIDACY), rejects


def votes_of_lines(lines: DataFrame, partitions: int) -> DataFrame:
    """Votes per candidacy and municipality from lines of any deliveries, which may hold copies.

    Lines are dealt out only once, by candidacy, which has at most a few lines for each zone of the
    country. Copies of a line meet there too, and all that is later added up or looked up by candidacy
    finds its rows in place and sorted, in parts that stay as small as these.
    """
    dealt = lines.repartition(partitions, *CANDIDACY)
    once = dealt.groupBy(*ZONE_KEY, "arquivo", "linha").agg(*[F.min(c).alias(c) for c in ("qt_votos", "sg_uf", "cd_cargo")])
    return _by_municipality(_latest_by_zone(once))


def turnout_lines(raw: DataFrame, keep_all: bool = False) -> DataFrame:
    """Clean, typed turnout lines, each counted once; those without a municipality only with ``keep_all``."""
    lines = distinct_lines(raw).select(
        "arquivo",
        parse_int("ano_eleicao").alias("ano_eleicao"),
        parse_int("nr_turno").alias("nr_turno"),
        clean_text("sg_uf").alias("sg_uf"),
        clean_text("cd_municipio").alias("cd_municipio"),
        clean_text("nr_zona").alias("nr_zona"),
        parse_int("cd_cargo").alias("cd_cargo"),
        *[
            parse_int(src, "long").alias(dst)
            for src, dst in [
                ("qt_aptos", "aptos"),
                ("qt_comparecimento", "comparecimento"),
                ("qt_abstencoes", "abstencao"),
                ("qt_votos_brancos", "votos_brancos"),
                ("qt_votos_nulos", "votos_nulos"),
            ]
        ],
    )
    return lines if keep_all else lines.where(F.col("cd_municipio").isNotNull())


def load_turnout(raw: DataFrame) -> DataFrame:
    """Eligible voters, turnout, abstention, blank and null votes per election
    round and municipality. Each office of a round lists the same voters, so
    per zone only the lowest office code counts."""
    lines = turnout_lines(raw)
    counts = ["aptos", "comparecimento", "abstencao", "votos_brancos", "votos_nulos"]
    zone_key = ["ano_eleicao", "nr_turno", "cd_municipio", "nr_zona"]
    # One row per (zone, state, office) first (partial aggregate), then the
    # lowest office per zone is chosen among those few rows.
    per_office = lines.groupBy(*zone_key, "sg_uf", "cd_cargo").agg(*[F.sum(c).alias(c) for c in counts])
    zone = Window.partitionBy(*zone_key)
    one_office = per_office.withColumn("_low", F.min("cd_cargo").over(zone)).where(F.col("cd_cargo").eqNullSafe(F.col("_low")))
    return one_office.groupBy("ano_eleicao", "nr_turno", "sg_uf", "cd_municipio").agg(
        *[F.sum(c).cast("long").alias(c) for c in counts]
    )


def turnout_rates(turnout: DataFrame) -> DataFrame:
    w = Window.partitionBy("sg_uf", "cd_municipio").orderBy(F.desc("ano_eleicao"), F.desc("nr_turno"))
    aptos = F.when(F.col("aptos") != 0, F.col("aptos"))
    return turnout.select(
        "ano_eleicao",
        "nr_turno",
        "sg_uf",
        "cd_municipio",
        "aptos",
        "comparecimento",
        "abstencao",
        exact_round("comparecimento", aptos, 2, factor=100, out_type="decimal(5,2)").alias("comparecimento_pct"),
        exact_round("abstencao", aptos, 2, factor=100, out_type="decimal(5,2)").alias("abstencao_pct"),
        F.row_number().over(w).alias("rank"),
    )


def turnout_change(rates: DataFrame, a: tuple[int, int], b: tuple[int, int]) -> DataFrame:
    """Turnout percentage in election A and B per municipality and the change."""
    from apura.operators.common import global_rank

    def side(e, name):
        return rates.where((F.col("ano_eleicao") == e[0]) & (F.col("nr_turno") == e[1])).select(
            "sg_uf", "cd_municipio", F.col("comparecimento_pct").alias(name)
        )

    both = null_safe_join(side(a, "pct_a"), side(b, "pct_b"), ["sg_uf", "cd_municipio"], "full")
    both = both.withColumn("diff", (F.col("pct_b") - F.col("pct_a")).cast("decimal(6,2)"))
    ranked = global_rank(
        both, [F.abs("diff").desc_nulls_last(), F.asc_nulls_last("sg_uf"), F.asc_nulls_last("cd_municipio")]
    )
    return ranked.select("sg_uf", "cd_municipio", "pct_a", "pct_b", "diff", "rank")


SECTION_KEY = ["ano_eleicao", "nr_turno", "sg_uf", "cd_municipio", "nr_zona", "nr_secao", "cd_cargo", "nr_votavel"]
#: Ballot numbers of blank and null votes.
BLANK, NULL = "95", "96"


def load_section_votes(raw: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Votes per polling section and ballot number, with the candidacy they were cast for.

    A number belongs to the candidacy with that number in the same round, office and
    state, and in the same municipality if the candidacy has one; presidential
    candidacies are national. It stays open where none or several fit.
    """
    whole = {"ano_eleicao", "nr_turno", "nr_zona", "nr_secao", "cd_cargo"}
    lines = raw.select(*[(parse_int(c) if c in whole else clean_text(c)).alias(c) for c in SECTION_KEY], parse_int("qt_votos", "long").alias("_v"))
    votes = lines.groupBy(*SECTION_KEY).agg(F.sum(F.coalesce("_v", F.lit(0).cast("long"))).alias("votos"))
    votes = votes.withColumn("_uf", F.when(F.col("cd_cargo") == 1, "BR").otherwise(F.col("sg_uf")))
    contest = ["ano_eleicao", "nr_turno", "cd_cargo", "_uf", "nr_votavel"]
    named = candidacies.select("ano_eleicao", "nr_turno", "cd_cargo", F.col("sg_uf").alias("_uf"), F.col("numero_urna").alias("nr_votavel"), "cd_municipio", "sq_candidato")

    def fitting(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min("sq_candidato").alias(f"_low{k}"), F.max("sq_candidato").alias(f"_high{k}"))

    joined = votes.join(fitting(named.where("cd_municipio is null"), contest, 1), contest, "left")
    local = [*contest, "cd_municipio"]
    joined = joined.join(fitting(named.where("cd_municipio is not null"), local, 2), local, "left")
    kind = F.when(F.col("nr_votavel") == BLANK, "branco").when(F.col("nr_votavel") == NULL, "nulo").otherwise("nominal")
    low = F.least("_low1", "_low2")
    return joined.withColumn("tipo_voto", kind).select(
        *SECTION_KEY, "tipo_voto", F.when((F.col("tipo_voto") == "nominal") & (low == F.greatest("_high1", "_high2")), low).alias("sq_candidato"), "votos"
    )


def section_lines(raw: DataFrame) -> DataFrame:
    """Section vote lines with votes as integers (empty or null as 0).

    Lines are unique in ``(arquivo, linha)`` in this dataset, so no dedup shuffle
    is needed on the largest table.
    """
    return raw.select(
        "arquivo",
        F.col("linha").cast("long").alias("linha"),
        "sg_uf",
        "ds_cargo",
        F.col("nr_turno").try_cast("int").alias("nr_turno"),
        "cd_municipio",
        "nm_municipio",
        "nr_votavel",
        "nm_votavel",
        F.coalesce(F.trim("qt_votos").try_cast("long"), F.lit(0)).alias("qt_votos"),
    )


def _section_rollup_with_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("sg_uf", "ds_cargo", "nr_turno", "cd_municipio", "nr_votavel").agg(
        F.max(F.struct(F.col("arquivo"), F.col("linha"), F.col("nm_votavel"))).alias("_last"),
        F.sum("qt_votos").cast("long").alias("votos"),
    )


def section_rollup(raw: DataFrame) -> DataFrame:
    """Municipality totals per state, office, round and ballot number, with the
    display name of the group's last line, trimmed and title-cased."""
    r = _section_rollup_with_order(section_lines(raw))
    return r.select(
        "sg_uf",
        "ds_cargo",
        "nr_turno",
        "cd_municipio",
        "nr_votavel",
        title_name(F.trim(F.col("_last.nm_votavel"))).alias("nome"),
        "votos",
    )


def candidate_totals(raw: DataFrame) -> DataFrame:
    """State total per ballot number, office and round, largest first."""
    r = _section_rollup_with_order(section_lines(raw))
    t = r.groupBy("sg_uf", "ds_cargo", "nr_turno", "nr_votavel").agg(
        F.max("_last").alias("_last"), F.sum("votos").cast("long").alias("votos")
    )
    w = Window.partitionBy("sg_uf", "ds_cargo", "nr_turno").orderBy(F.desc("votos"), F.asc("nr_votavel"))
    return t.select(
        "sg_uf",
        "ds_cargo",
        "nr_turno",
        "nr_votavel",
        title_name(F.trim(F.col("_last.nm_votavel"))).alias("nome"),
        "votos",
        F.row_number().over(w).alias("rank"),
    )


def candidacy_vote_shares(candidacies: DataFrame, votes: DataFrame) -> DataFrame:
    """Each candidacy's total votes and its percentage of its contest.

    A contest is the same election, type, office and municipality, or the
    same state when the candidacy has no municipality.
    """
    totals = votes.groupBy("ano_eleicao", "nr_turno", "sq_candidato").agg(F.sum("votos").alias("_v"))
    c = candidacies.join(totals, ["ano_eleicao", "nr_turno", "sq_candidato"], "left").withColumn(
        "votos_totais", F.coalesce(F.col("_v"), F.lit(0)).cast("long")
    )
    c = c.withColumn("_contest_uf", F.when(F.col("cd_municipio").isNull(), F.col("sg_uf")))
    contest = ["ano_eleicao", "nr_turno", "cd_tipo_eleicao", "cd_cargo", "cd_municipio", "_contest_uf"]
    c = with_group_total(c, contest, "votos_totais", "_contest_total")
    return c.select(
        "ano_eleicao",
        "nr_turno",
        "cd_tipo_eleicao",
        "sq_candidato",
        "cd_cargo",
        "votos_totais",
        exact_round("votos_totais", F.col("_contest_total"), 4, factor=100, out_type="decimal(8,4)").alias(
            "percentual_votos"
        ),
    )
