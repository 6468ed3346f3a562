"""Where stored records come from, and what became of every delivered line.

Both questions are answered by counts of lines per file that travel with the groups
of each load. They add up like sums, so no single line is joined or sorted, and a
zone or a candidacy with very many lines is reduced before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.functions import clean_text, parse_int, parse_money
from apura.operators import candidacies as cand_ops
from apura.operators import finance, votes
from apura.sources.tables import distinct_lines

#: What can become of a line, in the order in which it is decided.
REPEATED, NATIONAL, NO_KEY, UNKNOWN, NO_VALUE, REPLACED, USED = (
    "repetida", "nacional", "sem_chave", "candidatura_desconhecida", "sem_valor", "substituida", "usada",
)


def counted_votes(accepted: DataFrame) -> DataFrame:
    """Accepted vote lines per zone and file (``n``); ``usada`` says whether the file is the zone's latest delivery."""
    per_file = accepted.groupBy(*votes.ZONE_KEY, "arquivo").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("arquivo").over(Window.partitionBy(*votes.ZONE_KEY))
    return per_file.withColumn("usada", F.col("arquivo") == latest)


def counted_turnout(lines: DataFrame) -> DataFrame:
    """Turnout lines per zone, office and file (``n``); ``usada`` says whether it is the office whose lines count."""
    zone = ["ano_eleicao", "nr_turno", "cd_municipio", "nr_zona"]
    per_file = lines.groupBy(*zone, "sg_uf", "cd_cargo", "arquivo").agg(F.count(F.lit(1)).alias("n"))
    return per_file.withColumn("usada", F.col("cd_cargo").eqNullSafe(F.min("cd_cargo").over(Window.partitionBy(*zone))))


def counted_money(valid: DataFrame) -> DataFrame:
    """Valid money lines per file (``n``) by ``usada``: of each sequence number only the first line is used."""
    alone = valid.where(F.col("sequencia").isNull()).groupBy("arquivo").agg(F.count(F.lit(1)).alias("n")).withColumn("usada", F.lit(True))
    per_file = valid.where(F.col("sequencia").isNotNull()).groupBy("sequencia", "arquivo").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_file.withColumn("_first", (F.col("arquivo") == F.min("arquivo").over(Window.partitionBy("sequencia"))).cast("long"))
    split = F.array(F.struct(F.lit(True).alias("usada"), F.col("_first").alias("n")), F.struct(F.lit(False).alias("usada"), (F.col("_n") - F.col("_first")).alias("n")))
    return alone.unionByName(per_file.select("arquivo", F.explode(split).alias("s")).select("arquivo", "s.n", "s.usada"))


def record_lineage(raw_candidacies: DataFrame, raw_votes: DataFrame, raw_turnout: DataFrame, revenues: DataFrame, expenses: DataFrame, salt: str) -> DataFrame:
    """The files behind each stored record, with the number of their lines that it was made from.

    ``revenues`` and ``expenses`` are the loaded rows; the other tables are as delivered.
    """
    lines = cand_ops.candidacy_lines(raw_candidacies, salt)
    accepted = votes.classify_vote_lines(votes.zone_vote_lines(raw_votes), lines).where("motivo is null")
    keyed = distinct_lines(lines).dropna(subset=cand_ops.CANDIDACY_KEY).withColumn("n", F.lit(1))
    money = [(name, rows.withColumn("n", F.lit(1)), ["arquivo", "linha"]) for name, rows in (("campaign_revenue", revenues), ("campaign_expense", expenses))]
    parts = [
        ("candidacy", keyed, cand_ops.CANDIDACY_KEY),
        ("vote_result", counted_votes(accepted).where("usada"), votes.VOTE_KEY),
        ("turnout_summary", counted_turnout(votes.turnout_lines(raw_turnout)).where("usada"), ["ano_eleicao", "nr_turno", "sg_uf", "cd_municipio"]),
        *money,
    ]

    def traced(table: str, counts: DataFrame, key: list[str]) -> DataFrame:
        record = F.array_join(F.array(*[F.col(c).cast("string") for c in key]), "|", "")
        rows = counts.select(F.lit(table).alias("tabela_destino"), record.alias("registro_id"), "arquivo", F.col("n").cast("long").alias("n"))
        # A money record is one line already.
        return rows.withColumnRenamed("n", "n_linhas") if key == ["arquivo", "linha"] else rows.groupBy("tabela_destino", "registro_id", "arquivo").agg(F.sum("n").alias("n_linhas"))

    return reduce(DataFrame.unionByName, [traced(*p) for p in parts])


def _known(keys: DataFrame) -> DataFrame:
    return keys.distinct().withColumn("_known", F.lit(True))


def _first_that_holds(*cases: tuple[Column, str]) -> Column:
    """The fate of the first condition that is true; null while the line is still in the running."""
    return F.coalesce(*[F.when(condition, F.lit(fate)) for condition, fate in cases])


def account_for_lines(tables, salt: str) -> DataFrame:
    """Every delivered line by table, file and fate. ``tables`` gives the six delivered tables by name."""
    lines = cand_ops.candidacy_lines(tables.cand_rows, salt)
    stored = lines.dropna(subset=cand_ops.CANDIDACY_KEY)

    def fates(table: str, decided: DataFrame, open_counts: DataFrame | None) -> DataFrame:
        raw = getattr(tables, table)
        per_line = raw.groupBy("arquivo", "linha").agg(F.count(F.lit(1)).alias("n"))
        copies = per_line.groupBy("arquivo").agg(F.sum(F.col("n") - 1).alias("n")).where("n > 0").withColumn("destino", F.lit(REPEATED))
        found = copies.unionByName(decided.where("destino is not null").groupBy("arquivo", "destino").agg(F.count(F.lit(1)).alias("n")))
        if open_counts is not None:
            fate = F.when(F.col("usada"), USED).otherwise(REPLACED)
            found = found.unionByName(open_counts.select("arquivo", fate.alias("destino"), "n"))
        return found.groupBy(F.lit(table).alias("tabela"), "arquivo", "destino").agg(F.sum("n").alias("n_linhas")).where("n_linhas > 0")

    candidacies = distinct_lines(lines).withColumn("destino", F.when(F.greatest(*[F.col(c).isNull() for c in cand_ops.CANDIDACY_KEY]), NO_KEY).otherwise(USED))

    national = distinct_lines(tables.zone_votes.where(F.col("arquivo").endswith(votes.NATIONAL_MEMBER_SUFFIX))).select("arquivo", F.lit(NATIONAL).alias("destino"))
    vote_lines = votes.zone_vote_lines(tables.zone_votes).join(_known(votes.known_candidacies(lines)), ["ano_eleicao", "nr_turno", "sq_candidato"], "left")
    no_votes = F.col("qt_votos").isNull() | (F.col("qt_votos") == 0)
    vote_lines = vote_lines.withColumn("destino", _first_that_holds((F.col("sq_candidato").isNull(), NO_KEY), (F.col("_known").isNull(), UNKNOWN), (no_votes, NO_VALUE)))

    turnout = votes.turnout_lines(tables.zone_turnout, keep_all=True).withColumn("destino", F.when(F.col("cd_municipio").isNull(), NO_KEY))

    def money(table: str, value: str, sequence: str | None, known: DataFrame) -> DataFrame:
        typed = distinct_lines(getattr(tables, table)).select(
            "arquivo",
            parse_int("ano_eleicao").alias("ano_eleicao"),
            clean_text("sq_candidato").alias("sq_candidato"),
            (clean_text(sequence) if sequence else F.lit(None).cast("string")).alias("sequencia"),
            parse_money(value).alias("valor"),
        )
        cases = (F.col("sq_candidato").isNull(), NO_KEY), (F.col("_known").isNull(), UNKNOWN), (F.col("valor").isNull(), NO_VALUE)
        return typed.join(_known(known), ["ano_eleicao", "sq_candidato"], "left").withColumn("destino", _first_that_holds(*cases))

    round_one = finance.round_one_keys(lines)
    assets = money("asset_rows", "vr_bem_candidato", None, stored.select("ano_eleicao", "sq_candidato"))
    revenues = money("revenue_rows", "vr_receita", "sq_receita", round_one)
    expenses = money("expense_rows", "vr_despesa_contratada", "sq_despesa", round_one)
    open_lines = F.col("destino").isNull()
    parts = [
        fates("cand_rows", candidacies, None),
        fates("zone_votes", vote_lines.select("arquivo", "destino").unionByName(national), counted_votes(vote_lines.where(open_lines))),
        fates("zone_turnout", turnout, counted_turnout(turnout.where(open_lines))),
        *[fates(t, df, counted_money(df.where(open_lines))) for t, df in (("asset_rows", assets), ("revenue_rows", revenues), ("expense_rows", expenses))],
    ]
    return reduce(DataFrame.unionByName, parts)
