"""Operators on small tables built here, including odd rows (nulls, copies,
markers). Names, codes and tax ids below are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from apura.operators import common, finance, planning, quality, territories, votes
from apura.operators import candidacies as cand_ops
from apura.operators.common import global_rank, paginate, partitions_for
from apura.session import materialize

SALT = "test-salt"

CAND_COLS = [
    "arquivo", "linha", "ano_eleicao", "nr_turno", "cd_tipo_eleicao", "nm_tipo_eleicao", "sg_uf", "cd_municipio",
    "nm_municipio", "nr_zona", "cd_cargo", "ds_cargo", "sq_candidato", "nr_candidato", "cd_sit_tot_turno",
    "ds_sit_tot_turno", "st_reeleicao", "st_declarar_bens", "nm_candidato", "nm_urna_candidato",
    "nm_social_candidato", "nr_cpf_candidato", "dt_nascimento", "nr_idade_data_posse", "ds_genero",
    "ds_grau_instrucao", "ds_estado_civil", "ds_cor_raca", "ds_ocupacao", "nr_partido", "sg_partido", "nm_partido",
    "ds_composicao_coligacao",
]


def cand_row(arquivo, linha, sq, **kw):
    base = dict.fromkeys(CAND_COLS, "#NULO#")
    base.update(
        arquivo=arquivo, linha=linha, ano_eleicao="2022", nr_turno="1", cd_tipo_eleicao="2", sg_uf="RO",
        cd_municipio="-1", cd_cargo="6", ds_cargo="DEPUTADO FEDERAL", sq_candidato=sq, ds_sit_tot_turno="ELEITO",
        nm_candidato="ANA SILVA", nm_urna_candidato="ANA", nr_partido="10", sg_partido="PXX", nm_partido="PARTIDO X",
        nr_cpf_candidato="-4", dt_nascimento="01/01/1970",
    )
    base.update(kw)
    return tuple(base[c] if c != "linha" else int(base[c]) for c in CAND_COLS)


def cand_frame(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'linha' else 'string'}" for c in CAND_COLS)
    return spark.createDataFrame(rows, schema)


def test_required_headers_fail_before_work(spark):
    df = cand_frame(spark, [cand_row("a/1/x.csv", 2, "1")]).drop("sg_partido")
    try:
        cand_ops.candidacy_lines(df, SALT)
    except cand_ops.MissingColumnsError as e:
        assert "sg_partido" in str(e)
    else:
        raise AssertionError("missing header not reported")


def test_candidacy_first_line_wins_outcome_last_line(spark):
    rows = [
        cand_row("c_2022/20220815/c.csv", 2, "900", ds_sit_tot_turno="#NULO#", nm_urna_candidato="ANA"),
        cand_row("c_2022/20221120/c.csv", 5, "900", ds_sit_tot_turno="eleito", nm_urna_candidato="ANINHA"),
        cand_row("c_2022/20221120/c.csv", 5, "900", ds_sit_tot_turno="eleito", nm_urna_candidato="ANINHA"),
        cand_row("c_2022/20220815/c.csv", 3, "#NULO#"),
    ]
    out = cand_ops.ingest_candidacies(cand_frame(spark, rows), SALT).collect()
    assert len(out) == 1
    assert out[0]["nome_urna"] == "ANA" and out[0]["situacao"] == "ELEITO"
    assert out[0]["cd_municipio"] is None and out[0]["cpf_hash"] is None


def test_person_keeps_first_name_and_last_known_occupation(spark):
    rows = [
        cand_row("c_2018/20180815/c.csv", 2, "1", ano_eleicao="2018", nr_cpf_candidato="111.222.333-44",
                 nm_candidato="ANA SILVA", ds_ocupacao="PROFESSORA"),
        cand_row("c_2022/20220815/c.csv", 2, "2", nr_cpf_candidato="11122233344", nm_candidato="ANA S. COSTA",
                 ds_ocupacao="#NULO#"),
    ]
    wide = cand_ops.candidacy_table(cand_ops.candidacy_lines(cand_frame(spark, rows), SALT))
    persons = cand_ops.resolve_persons(wide).collect()
    assert len(persons) == 1
    p = persons[0]
    assert (p["method"], p["nome"], p["ocupacao"], p["n_candidacies"]) == ("cpf", "ANA SILVA", "PROFESSORA", 2)
    others = cand_ops.other_candidacies(wide).collect()
    assert sorted((r["sq_candidato"], r["outro_sq"], r["eleicao"]) for r in others) == [
        ("1", "2", "2022 T1"),
        ("2", "1", "2018 T1"),
    ]


def test_person_without_tax_id_falls_back_to_name_and_birth(spark):
    rows = [
        cand_row("c/1/c.csv", 2, "1", nm_candidato="José Lima"),
        cand_row("c/1/c.csv", 3, "2", nm_candidato="JOSE LIMA"),
        cand_row("c/1/c.csv", 4, "3", nm_candidato="JOSE LIMA", dt_nascimento="#NULO#"),
    ]
    wide = cand_ops.candidacy_table(cand_ops.candidacy_lines(cand_frame(spark, rows), SALT))
    keys = {r["sq_candidato"]: (r["person_key"], r["method"]) for r in cand_ops.person_key(wide).collect()}
    assert keys["1"] == keys["2"] == ("JOSE LIMA|1970-01-01", "name_birth")
    assert keys["3"] == ("sq:2022:3", "candidacy")


VOTE_COLS = ["arquivo", "linha", "ano_eleicao", "nr_turno", "sg_uf", "cd_municipio", "nm_municipio", "nr_zona",
             "cd_cargo", "sq_candidato", "qt_votos_nominais", "qt_votos_nominais_validos", "cd_sit_tot_turno"]


def vote_frame(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'linha' else 'string'}" for c in VOTE_COLS)
    full = [(a, ln, "2022", "1", "RO", mun, "CIDADE", zona, "6", sq, qt, qt, "1") for a, ln, mun, zona, sq, qt in rows]
    return spark.createDataFrame(full, schema)


def test_zone_votes_sum_zones_replace_deliveries_and_reject(spark):
    cands = cand_ops.candidacy_lines(cand_frame(spark, [cand_row("c/1/c.csv", 2, "900")]), SALT)
    first, later, national = "v_2022/20221010/v_RO.csv", "v_2022/20221104/v_RO.csv", "v_2022/20221010/v_BR.csv"
    raw = vote_frame(spark, [
        (first, 2, "100", "1", "900", "100"),
        (first, 3, "100", "2", "900", "50"),
        (first, 4, "100", "3", "900", "0"),
        (first, 4, "100", "3", "900", "0"),
        (first, 5, "100", "4", "900", "70"),
        (later, 2, "100", "4", "900", "30"),
        (national, 2, "100", "1", "900", "100"),
        (first, 6, "100", "5", "#NULO#", "10"),
        (first, 7, "100", "5", "777", "10"),
        (first, 8, "#NULO#", "1", "900", "5"),
    ])
    v, rejects = votes.load_zone_votes(raw, cands)
    got = {r["cd_municipio"]: r["votos"] for r in v.collect()}
    assert got == {"100": 180, None: 5}
    reasons = sorted(r["motivo"] for r in rejects.collect())
    assert reasons == [votes.REJECT_BLANK, votes.REJECT_VOTES, votes.REJECT_UNKNOWN]


def test_turnout_counts_each_zone_once(spark):
    cols = ["arquivo", "linha", "ano_eleicao", "nr_turno", "sg_uf", "cd_municipio", "nm_municipio", "nr_zona",
            "cd_cargo", "qt_aptos", "qt_comparecimento", "qt_abstencoes", "qt_votos_brancos", "qt_votos_nulos"]
    rows = [
        ("t/1/t.csv", 2, "2022", "1", "RO", "100", "X", "1", "3", "1000", "795", "205", "10", "#NULO#"),
        ("t/1/t.csv", 3, "2022", "1", "RO", "100", "X", "1", "1", "1000", "795", "205", "10", "#NULO#"),
        ("t/1/t.csv", 4, "2022", "1", "RO", "200", "Y", "1", "1", "0", "0", "0", "0", "0"),
        ("t/1/t.csv", 5, "2022", "1", "RO", "#NULO#", "Y", "1", "1", "9", "9", "0", "0", "0"),
    ]
    schema = ", ".join(f"{c} {'bigint' if c == 'linha' else 'string'}" for c in cols)
    t = votes.load_turnout(spark.createDataFrame(rows, schema))
    counts = {r["cd_municipio"]: r for r in t.collect()}
    assert counts["100"]["aptos"] == 1000 and counts["100"]["votos_nulos"] is None
    rates = {r["cd_municipio"]: r for r in votes.turnout_rates(t).collect()}
    assert rates["100"]["comparecimento_pct"] == Decimal("79.50") and rates["100"]["abstencao_pct"] == Decimal("20.50")
    assert rates["200"]["comparecimento_pct"] is None
    assert set(rates) == {"100", "200"}


def test_finance_sequence_dedup_and_reload(spark):
    cands = cand_ops.candidacy_lines(cand_frame(spark, [cand_row("c/1/c.csv", 2, "900")]), SALT)
    cols = ["arquivo", "linha", "ano_eleicao", "sq_candidato", "dt_receita", "ds_origem_receita", "ds_receita",
            "vr_receita", "nr_cpf_cnpj_doador", "nm_doador", "nm_doador_rfb", "sq_receita"]
    rows = [
        ("r/1/r.csv", 2, "2022", "900", "01/09/2022", "#NULO#", "x", "10,00", "111.222.333-44", "#NULO#", "ANA", "7"),
        ("r/2/r.csv", 2, "2022", "900", "02/09/2022", "Recursos próprios", "x", "20,00", "12345678000199", "B", "B", "7"),
        ("r/1/r.csv", 3, "2022", "900", "31/02/2022", "Recursos próprios", "x", "5,00", "1", "C", "C", "#NULO#"),
        ("r/1/r.csv", 4, "2022", "900", "2022-09-01", "Recursos próprios", "x", "6,00", "1", "D", "D", ""),
        ("r/1/r.csv", 5, "2022", "900", "01/09/2022", "Recursos próprios", "x", "#NULO#", "1", "E", "E", "8"),
    ]
    schema = ", ".join(f"{c} {'bigint' if c == 'linha' else 'string'}" for c in cols)
    raw = spark.createDataFrame(rows, schema)
    out = finance.load_revenues(raw, cands, SALT)
    got = sorted((r["arquivo"], r["linha"], r["origem"], r["nome_doador"]) for r in out.collect())
    assert got == [
        ("r/1/r.csv", 2, "NÃO INFORMADO", "ANA"),
        ("r/1/r.csv", 3, "Recursos próprios", "C"),
        ("r/1/r.csv", 4, "Recursos próprios", "D"),
    ]
    reloaded = finance.load_revenues(raw.unionByName(raw), cands, SALT)
    assert reloaded.count() == 3
    donor = [r["doador_id"] for r in out.collect() if r["linha"] == 2][0]
    assert len(donor) == 64


def test_scorecard_example(spark):
    schema = ("campaign_id long, item_id string, tipo_item string, meta long, realizado long, responsavel string, "
              "concluido boolean")
    items = spark.createDataFrame(
        [(1, "meta-1", "meta", 100, 30, "Ana", None), (1, "acao-1", "acao", None, None, None, False),
         (2, "meta-2", "meta", 0, None, " ", None), (2, "acao-2", "acao", None, None, None, True)],
        schema,
    )
    got = {r["campaign_id"]: r for r in planning.campaign_scorecard(items).collect()}
    assert got[1]["score"] == 80 and got[1]["gap"] == 70 and got[1]["open_actions"] == 1
    assert got[2]["score"] == 35 + 25 + 20 + 20 and got[2]["owners"] == 1


def test_pagination_pages_and_global_rank(spark):
    for n, pages in [(20, 1), (21, 2)]:
        df = spark.range(n).withColumnRenamed("id", "k")
        rows = paginate(df, [F.desc("k")], 20).collect()
        assert {r["pages"] for r in rows} == {pages} and {r["total"] for r in rows} == {n}
        assert sorted(r["rank"] for r in rows) == list(range(1, n + 1))
    big = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = {r["k"]: r["rank"] for r in global_rank(big, [F.asc("k")]).collect()}
    assert all(ranked[k] == k + 1 for k in range(5000))
    # An input whose row order changes between evaluations still ranks exactly.
    shuffled = spark.range(3000).repartition(7).unionByName(spark.range(3000, 6000).repartition(5))
    shuffled = shuffled.select(F.concat(F.lit("n"), F.col("id").cast("string")).alias("k"))
    ranks = [r["rank"] for r in global_rank(shuffled, [F.asc("k")]).collect()]
    assert sorted(ranks) == list(range(1, 6001))


def test_prefix_resolution_and_real_codes_ending_in_00(spark):
    mesh = spark.createDataFrame(
        [("3545800", "Santa Bárbara d'Oeste", "SP", 1.0, "{}"), ("3500100", "Cidade Real", "SP", 1.0, "{}"),
         ("11", "Lago", "SP", 0.0, "")],
        "cd_mun string, nm_mun string, sigla_uf string, area_km2 double, geometry string",
    )
    raw = vote_frame(spark, [("v/1/v.csv", 2, "35001", "1", "1", "5")]).withColumn(
        "nm_municipio", F.lit("SANTA BARBARA D OESTE")
    ).withColumn("sg_uf", F.lit("SP"))
    exact = territories.resolve_municipalities(raw, mesh).collect()
    assert [r["matched"] for r in exact] == [False]
    pref = territories.resolve_by_prefix(raw, mesh).collect()
    assert [(r["codigo_ibge"], r["n_matches"], r["method"]) for r in pref] == [("3545800", 1, "prefix")]
    cands = cand_ops.candidacy_lines(
        cand_frame(spark, [cand_row("c/1/c.csv", 2, "1", sg_uf="SP", cd_municipio="35001", nm_municipio="CIDADE REAL")]),
        SALT,
    )
    terr, xw = territories.ingest_territories(mesh, cands)
    codes = sorted((r["codigo_ibge"], r["placeholder"]) for r in terr.collect())
    assert codes == [("3500100", False), ("3545800", False)]
    assert [(r["codigo_antigo"], r["codigo_novo"]) for r in xw.collect()] == [("3500100", "3500100")]


def test_reconcile_threshold(spark):
    df = spark.createDataFrame([(999, 1000), (998, 1000), (0, 0)], "stored long, source long")
    got = [r[0] for r in df.select(quality._within(F.col("stored"), F.col("source"), 0.001)).collect()]
    assert got == [True, False, True]


def test_closely_packed_lines_are_dealt_over_all_partitions(spark):
    """A small file can hold very many lines, so its size doesn't decide how many tasks share them."""
    raw = vote_frame(spark, [("v_2022/20221010/v_RO.csv", n, "1", str(n % 7), str(n % 90), "5") for n in range(900)]).coalesce(1)
    lines = votes.zone_vote_lines(raw)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lines.rdd.getNumPartitions() == votes.latest_delivery_votes(lines).rdd.getNumPartitions() == parts


def plan_of(df, capsys):
    capsys.readouterr()
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "200")
    df.explain("extended")
    df.sparkSession.conf.unset("spark.sql.debug.maxToStringFields")
    return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_candidacy_columns_nobody_uses_are_not_carried(spark, capsys):
    raw = cand_frame(spark, [cand_row("c/1/c.csv", 2, "900")])
    loaded = cand_ops.ingest_candidacies(raw, SALT)
    assert "sha2" in plan_of(loaded, capsys)
    assert "sha2" not in plan_of(loaded.select("sq_candidato", "nome"), capsys)


def test_vote_lines_are_dealt_out_once_in_parts_of_bounded_size(spark, capsys):
    cands = cand_ops.candidacy_lines(cand_frame(spark, [cand_row("c/1/c.csv", 2, "900")]), SALT)
    raw = vote_frame(spark, [("v_2022/20221010/v_RO.csv", n, "1", str(n), "900", "5") for n in range(50)])
    loaded, _ = votes.load_zone_votes(raw.union(raw), cands)
    assert plan_of(loaded, capsys).count("RepartitionByExpression") == 1
    assert [r["votos"] for r in loaded.collect()] == [250]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(raw, rows=2) == 25 and partitions_for(raw) == parts


def _exchanges(spark, build):
    """How often rows are moved between tasks where no table is small enough to be sent to all."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        return build()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_vote_lines_are_dealt_out_once_for_all_sums_by_candidacy(spark):
    # Made-up candidacy and votes.
    cand = spark.createDataFrame([(2022, 1, "9")], "ano_eleicao int, nr_turno int, sq_candidato string")
    columns = ["arquivo", "linha", "ano_eleicao", "nr_turno", "sg_uf", "cd_municipio", "nm_municipio", "nr_zona", "cd_cargo", "sq_candidato", "qt_votos_nominais"]
    raw = spark.createDataFrame([("a.csv", k, "2022", "1", "RO", str(k % 2), "A", "1", "7", "9", "10") for k in range(4)], columns)

    def totals():
        found, _ = votes.load_zone_votes(raw, cand)
        return found.groupBy(*votes.VOTE_KEY[:3]).agg(F.sum("votos").alias("votos"))

    # One for the lines and one for the known candidacies.
    assert _exchanges(spark, totals) == 2
    assert [r["votos"] for r in totals().collect()] == [40]


def test_known_candidacies_are_not_copied_to_every_task_that_sums_votes(spark):
    cands = cand_ops.candidacy_lines(cand_frame(spark, [cand_row("c/1/c.csv", 2, "900")]), SALT)
    raw = vote_frame(spark, [("v_2022/20221010/v_RO.csv", 2, "100", "1", "900", "5"), ("v_2022/20221010/v_RO.csv", 3, "100", "1", "777", "5")])
    found, _ = votes.load_zone_votes(raw, cands)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["sq_candidato"], r["votos"]) for r in found.collect()] == [("900", 5)]


def test_ranking_deals_rows_out_only_by_their_order(spark, monkeypatch):
    written = []
    monkeypatch.setattr(common, "materialize", lambda df: written.append(df) or materialize(df))
    ranked = global_rank(spark.range(100).select((99 - F.col("id")).alias("k")), [F.asc("k")])
    assert "hashpartitioning" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert {r["k"]: r["rank"] for r in ranked.collect()} == {k: k + 1 for k in range(100)}
