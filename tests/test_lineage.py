"""What became of delivered lines, on small tables made up for the tests and on the sample tables."""

from __future__ import annotations

import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from apura.operators import lineage, votes
from apura.plans import jobs
from tests.conftest import data_root

CAND = "ano_eleicao nr_turno cd_tipo_eleicao sg_uf cd_cargo ds_cargo sq_candidato ds_sit_tot_turno nm_candidato nm_urna_candidato nr_partido sg_partido nm_partido"


def table(spark, columns: str, rows: list[str]):
    """Rows as text: file, line, then the columns; ``-`` is null and a line may repeat."""
    cells = [[None if c == "-" else c for c in r.split()] for r in rows]
    names = columns.split()
    return spark.createDataFrame([(r[0], int(r[1]), *r[2:]) for r in cells], ", ".join(["arquivo string", "linha long", *[f"{c} string" for c in names]]))


def test_every_fate_of_a_line(spark):
    person = "X 11 X {} X N N 1 P P"
    tables = SimpleNamespace(
        cand_rows=table(spark, CAND, [f"c.csv 2 2020 1 2 {person.format(1)}", f"c.csv 2 2020 1 2 {person.format(1)}", f"c.csv 3 2020 2 2 {person.format(2)}", f"c.csv 4 2020 1 - {person.format(3)}"]),
        zone_votes=table(spark, "ano_eleicao nr_turno sg_uf cd_municipio nm_municipio nr_zona cd_cargo sq_candidato qt_votos_nominais", [
            "a.csv 2 2020 1 X 1 N 1 11 1 5", "b.csv 2 2020 1 X 1 N 1 11 1 6", "b.csv 3 2020 1 X 1 N 1 11 1 7", "b.csv 3 2020 1 X 1 N 1 11 1 7",
            "a.csv 3 2020 1 X 1 N 2 11 1 0", "a.csv 4 2020 1 X 1 N 2 11 9 0", "a.csv 5 2020 1 X 1 N 2 11 - 3", "a.csv 6 2020 1 X - N - 11 1 3", "v_BR.csv 2 2020 1 X 1 N 1 11 1 5",
        ]),
        zone_turnout=table(spark, "ano_eleicao nr_turno sg_uf cd_municipio nr_zona cd_cargo qt_aptos qt_comparecimento qt_abstencoes qt_votos_brancos qt_votos_nulos", [
            "t.csv 2 2020 1 X 1 1 13 9 9 9 9 9", "t.csv 3 2020 1 X 1 1 11 9 9 9 9 9", "t.csv 4 2020 1 X 1 2 13 - - - - -", "t.csv 5 2020 1 X - 1 11 9 9 9 9 9",
        ]),
        asset_rows=table(spark, "ano_eleicao sq_candidato vr_bem_candidato", ["p.csv 2 2020 1 1,00", "p.csv 3 2020 2 1,00", "p.csv 4 2020 3 1,00", "p.csv 5 2020 1 x"]),
        revenue_rows=table(spark, "ano_eleicao sq_candidato vr_receita sq_receita", ["r.csv 2 2020 1 1,00 7", "r.csv 3 2020 1 1,00 7", "q.csv 9 2020 1 1,00 7", "r.csv 4 2020 1 1,00 -", "r.csv 5 2020 2 1,00 8", "q.csv 2 2020 1 x 7"]),
        expense_rows=table(spark, "ano_eleicao sq_candidato vr_despesa_contratada sq_despesa", ["e.csv 2 2020 - 1,00 7"]),
    )
    found = {tuple(r) for r in lineage.account_for_lines(tables, "salt").collect()}
    assert found == {
        ("cand_rows", "c.csv", "repetida", 1), ("cand_rows", "c.csv", "usada", 2), ("cand_rows", "c.csv", "sem_chave", 1),
        ("zone_votes", "a.csv", "substituida", 1), ("zone_votes", "b.csv", "usada", 2), ("zone_votes", "b.csv", "repetida", 1),
        ("zone_votes", "a.csv", "sem_valor", 1), ("zone_votes", "a.csv", "candidatura_desconhecida", 1), ("zone_votes", "a.csv", "sem_chave", 1),
        ("zone_votes", "a.csv", "usada", 1), ("zone_votes", "v_BR.csv", "nacional", 1),
        ("zone_turnout", "t.csv", "usada", 2), ("zone_turnout", "t.csv", "substituida", 1), ("zone_turnout", "t.csv", "sem_chave", 1),
        ("asset_rows", "p.csv", "usada", 2), ("asset_rows", "p.csv", "candidatura_desconhecida", 1), ("asset_rows", "p.csv", "sem_valor", 1),
        ("revenue_rows", "q.csv", "usada", 1), ("revenue_rows", "q.csv", "sem_valor", 1), ("revenue_rows", "r.csv", "usada", 1),
        ("revenue_rows", "r.csv", "substituida", 2), ("revenue_rows", "r.csv", "candidatura_desconhecida", 1), ("expense_rows", "e.csv", "sem_chave", 1),
    }


def test_lineage_covers_every_record_and_no_other_line(spark):
    folder = os.path.join(data_root(), "sf0.001")
    m = jobs.Model(spark, folder)
    found = jobs.record_lineage(spark, folder)
    sums = {r["tabela_destino"]: (r["records"], r["n"]) for r in found.groupBy("tabela_destino").agg(F.count_distinct("registro_id").alias("records"), F.sum("n_linhas").alias("n")).collect()}
    records = {"candidacy": m.candidacies, "vote_result": m.votes, "turnout_summary": m.turnout, "campaign_revenue": m.revenues, "campaign_expense": m.expenses}
    assert {t: n for t, (n, _) in sums.items()} == {t: df.count() for t, df in records.items()}
    used = {r["tabela"]: r["n"] for r in jobs.account_for_lines(spark, folder).where("destino = 'usada'").groupBy("tabela").agg(F.sum("n_linhas").alias("n")).collect()}
    names = {"candidacy": "cand_rows", "vote_result": "zone_votes", "turnout_summary": "zone_turnout", "campaign_revenue": "revenue_rows", "campaign_expense": "expense_rows"}
    assert {names[t]: n for t, (_, n) in sums.items()} == {t: used[t] for t in names.values()}


def test_section_votes_find_their_candidacy(spark):
    known = [(2022, 1, 1, "BR", "13", None, "p"), (2022, 1, 3, "SP", "20", None, "g"), (2022, 1, 3, "SP", "21", None, "h"), (2022, 1, 3, "SP", "21", None, "i"), (2022, 1, 11, "SP", "30", "1", "m"), (2022, 1, 3, "SP", "95", None, "x")]
    candidacies = spark.createDataFrame(known, "ano_eleicao int, nr_turno int, cd_cargo int, sg_uf string, numero_urna string, cd_municipio string, sq_candidato string")
    rows = ["s.csv 2 2022 1 SP 1 1 1 1 13 4", "s.csv 3 2022 1 SP 1 1 1 1 13 -", "s.csv 4 2022 1 SP 1 1 1 3 20 2", "s.csv 5 2022 1 SP 1 1 1 3 21 2", "s.csv 6 2022 1 SP 1 1 1 11 30 3", "s.csv 7 2022 1 SP 2 1 1 11 30 3", "s.csv 8 2022 1 SP 1 1 1 3 95 1", "s.csv 9 2022 1 SP 1 1 1 3 96 1", "s.csv 10 2022 1 SP 1 - 1 3 20 2"]
    raw = table(spark, "ano_eleicao nr_turno sg_uf cd_municipio nr_zona nr_secao cd_cargo nr_votavel qt_votos", rows)
    found = {(r.cd_municipio, r.nr_zona, r.cd_cargo, r.nr_votavel, r.tipo_voto, r.sq_candidato, r.votos) for r in votes.load_section_votes(raw, candidacies).collect()}
    assert found == {
        ("1", 1, 1, "13", "nominal", "p", 4), ("1", 1, 3, "20", "nominal", "g", 2), ("1", 1, 3, "21", "nominal", None, 2), ("1", 1, 11, "30", "nominal", "m", 3),
        ("2", 1, 11, "30", "nominal", None, 3), ("1", 1, 3, "95", "branco", None, 1), ("1", 1, 3, "96", "nulo", None, 1), ("1", None, 3, "20", "nominal", "g", 2),
    }
