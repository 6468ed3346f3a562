"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated
exactly, written independently of the Spark code from each job's definition.

The tests run each statement in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the rows with the
Spark job. Shared pieces (cleaning, parsing, file order) are SQL fragments
composed into the statements below.
"""

from __future__ import annotations

from apura.plans.jobs import DEVELOPMENT_SALT

_MARKERS = "('#NULO#', '#NULO', '#NE#', '#NE', '-1', 'N/A', '')"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _clean(c: str) -> str:
    return f"(CASE WHEN {_trim(c)} IN {_MARKERS} THEN NULL ELSE {_trim(c)} END)"


def _int(c: str, t: str = "INTEGER") -> str:
    return f"TRY_CAST({_clean(c)} AS {t})"


def _money(c: str) -> str:
    return f"TRY_CAST(regexp_replace(replace({_clean(c)}, '.', ''), '^([^,]*),', '\\1.') AS DECIMAL(16,2))"


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({_clean(c)}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({_clean(c)}, '%d/%m/%Y') AS DATE) END)"
    )


def _hash(c: str) -> str:
    d = f"regexp_replace({_clean(c)}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) = 11 AND {d} <> '00000000000' THEN sha256('{DEVELOPMENT_SALT}:' || {d}) END)"


def _party_id(c: str) -> str:
    d = f"regexp_replace({_clean(c)}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) = 11 THEN {_hash(c)} ELSE {_clean(c)} END)"


def _fold(c: str) -> str:
    return f"strip_accents(upper({_trim(c)}))"


_ORDER = "(arquivo || chr(1) || lpad(CAST(linha AS VARCHAR), 12, '0'))"


def _pct(num: str, den: str, digits: int, typ: str) -> str:
    """100 * num / den rounded half up (inputs are non-negative counts), in
    integer arithmetic: DuckDB would divide decimals as doubles."""
    scaled = f"((CAST({num} AS HUGEINT) * {2 * 100 * 10**digits} + ({den})) // (2 * CAST({den} AS HUGEINT)))"
    unit = f"CAST('{10 ** -digits:.{digits}f}' AS DECIMAL({digits + 1},{digits}))"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST(CAST({scaled} AS DECIMAL(30,0)) * {unit} AS {typ}) END)"


CAND_LINES = f"""
cand_lines AS (
  SELECT arquivo, CAST(linha AS BIGINT) AS linha,
         {_int('ano_eleicao')} AS ano_eleicao, {_int('nr_turno')} AS nr_turno,
         {_clean('cd_tipo_eleicao')} AS cd_tipo_eleicao, {_clean('nm_tipo_eleicao')} AS nm_tipo_eleicao,
         {_clean('sq_candidato')} AS sq_candidato, {_clean('sg_uf')} AS sg_uf,
         {_clean('cd_municipio')} AS cd_municipio, {_clean('nm_municipio')} AS nm_municipio,
         {_int('cd_cargo')} AS cd_cargo, {_clean('ds_cargo')} AS ds_cargo,
         {_clean('nr_candidato')} AS numero_urna, upper({_clean('ds_sit_tot_turno')}) AS situacao,
         {_clean('sg_partido')} AS sg_partido, {_int('nr_partido')} AS nr_partido, {_clean('nm_partido')} AS nm_partido,
         {_clean('nm_candidato')} AS nome, {_clean('nm_urna_candidato')} AS nome_urna,
         {_hash('nr_cpf_candidato')} AS cpf_hash, {_date('dt_nascimento')} AS nascimento,
         {_ORDER} AS ord
  FROM cand_rows
)"""

CANDIDACIES = f"""
{CAND_LINES},
candidacies AS (
  SELECT ano_eleicao, nr_turno, cd_tipo_eleicao, sq_candidato,
         arg_min_null(sg_uf, ord) AS sg_uf, arg_min_null(cd_municipio, ord) AS cd_municipio,
         arg_min_null(cd_cargo, ord) AS cd_cargo, arg_min_null(ds_cargo, ord) AS ds_cargo,
         CASE WHEN arg_min_null(cd_cargo, ord) IN (1,2,3,4,5,6,12,13) THEN 'federal'
              WHEN arg_min_null(cd_cargo, ord) IN (7,8,9,10) THEN 'estadual' ELSE 'municipal' END AS nivel,
         arg_min_null(numero_urna, ord) AS numero_urna, arg_max_null(situacao, ord) AS situacao,
         arg_min_null(sg_partido, ord) AS sg_partido, arg_min_null(nr_partido, ord) AS nr_partido,
         arg_min_null(nome, ord) AS nome, arg_min_null(nome_urna, ord) AS nome_urna,
         arg_min_null(cpf_hash, ord) AS cpf_hash, arg_min_null(nascimento, ord) AS nascimento
  FROM cand_lines
  WHERE ano_eleicao IS NOT NULL AND nr_turno IS NOT NULL AND cd_tipo_eleicao IS NOT NULL AND sq_candidato IS NOT NULL
  GROUP BY ALL
)"""

INGEST_CANDIDACIES_SQL = f"WITH {CANDIDACIES} SELECT * FROM candidacies"

CLASSIFY_OUTCOMES_SQL = f"""WITH {CANDIDACIES},
f AS (SELECT *, strip_accents(upper(trim(situacao))) AS f FROM candidacies)
SELECT ano_eleicao, nr_turno, cd_tipo_eleicao, sq_candidato, situacao,
  CASE WHEN situacao IS NULL THEN NULL
       WHEN f LIKE '%ELEITO%' AND f NOT LIKE '%NAO%' THEN 'elected'
       WHEN f LIKE '%SUPLENTE%' THEN 'alternate'
       WHEN f LIKE '%CASSAD%' OR f LIKE '%INDEFERID%' THEN 'revoked'
       WHEN f LIKE '%NAO ELEITO%' THEN 'not elected'
       ELSE situacao END AS outcome_class,
  CASE WHEN situacao IS NULL THEN NULL
       ELSE situacao IN ('ELEITO', 'ELEITO POR QP', 'ELEITO POR MÉDIA', 'ELEITO COM VOTOS') END AS is_elected
FROM f"""

PARTY_CATALOGUE_SQL = f"""WITH {CAND_LINES},
per_file AS (
  SELECT sg_partido AS sigla, nr_partido AS numero, arquivo, arg_min_null(nm_partido, linha) AS nome
  FROM cand_lines WHERE sg_partido IS NOT NULL GROUP BY ALL
)
SELECT sigla, numero, arg_max_null(nome, arquivo) AS nome, true AS ativo FROM per_file GROUP BY ALL"""

OFFICE_CATALOGUE_SQL = f"""WITH {CAND_LINES}
SELECT cd_cargo AS codigo, arg_min_null(ds_cargo, ord) AS descricao,
  CASE WHEN cd_cargo IN (1,2,3,4,5,6,12,13) THEN 'federal' WHEN cd_cargo IN (7,8,9,10) THEN 'estadual'
       ELSE 'municipal' END AS nivel
FROM cand_lines WHERE cd_cargo IS NOT NULL GROUP BY ALL"""

VOTE_CTES = f"""
vote_lines AS (
  SELECT DISTINCT ON (arquivo, linha) arquivo, CAST(linha AS BIGINT) AS linha,
         {_int('ano_eleicao')} AS ano_eleicao, {_int('nr_turno')} AS nr_turno, {_clean('sg_uf')} AS sg_uf,
         {_clean('cd_municipio')} AS cd_municipio, {_clean('nr_zona')} AS nr_zona, {_int('cd_cargo')} AS cd_cargo,
         {_clean('sq_candidato')} AS sq_candidato, {_int('qt_votos_nominais', 'BIGINT')} AS qt,
         {_ORDER} AS ord
  FROM zone_votes WHERE NOT arquivo LIKE '%\\_BR.csv' ESCAPE '\\'
),
accepted AS (
  SELECT v.* FROM vote_lines v
  WHERE v.sq_candidato IS NOT NULL AND v.qt IS NOT NULL AND v.qt <> 0
    AND EXISTS (SELECT 1 FROM cand_lines c WHERE c.ano_eleicao = v.ano_eleicao AND c.nr_turno = v.nr_turno
                AND c.sq_candidato = v.sq_candidato)
),
counted AS (
  SELECT * FROM accepted a
  WHERE arquivo = (SELECT max(b.arquivo) FROM accepted b
                   WHERE b.ano_eleicao IS NOT DISTINCT FROM a.ano_eleicao AND b.nr_turno IS NOT DISTINCT FROM a.nr_turno
                     AND b.sq_candidato = a.sq_candidato AND b.cd_municipio IS NOT DISTINCT FROM a.cd_municipio
                     AND b.nr_zona IS NOT DISTINCT FROM a.nr_zona)
),
votes AS (
  SELECT ano_eleicao, nr_turno, sq_candidato, cd_municipio, arg_min_null(sg_uf, ord) AS sg_uf,
         arg_min_null(cd_cargo, ord) AS cd_cargo, CAST(sum(qt) AS BIGINT) AS votos
  FROM counted GROUP BY ano_eleicao, nr_turno, sq_candidato, cd_municipio
)"""

VOTES = f"{CAND_LINES},{VOTE_CTES}"

LOAD_ZONE_VOTES_SQL = f"WITH {VOTES} SELECT * FROM votes"

CANDIDACY_VOTE_SHARES_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES},
tot AS (SELECT ano_eleicao, nr_turno, sq_candidato, sum(votos) AS v FROM votes GROUP BY ALL),
c AS (
  SELECT c.*, CAST(coalesce(t.v, 0) AS BIGINT) AS votos_totais FROM candidacies c
  LEFT JOIN tot t USING (ano_eleicao, nr_turno, sq_candidato)
),
s AS (
  SELECT *, sum(votos_totais) OVER (PARTITION BY ano_eleicao, nr_turno, cd_tipo_eleicao, cd_cargo, cd_municipio,
                                    CASE WHEN cd_municipio IS NULL THEN sg_uf END) AS contest
  FROM c
)
SELECT ano_eleicao, nr_turno, cd_tipo_eleicao, sq_candidato, cd_cargo, votos_totais,
       {_pct('votos_totais', 'contest', 4, 'DECIMAL(8,4)')} AS percentual_votos
FROM s"""

TURNOUT = f"""
turnout_lines AS (
  SELECT DISTINCT ON (arquivo, linha) {_int('ano_eleicao')} AS ano_eleicao, {_int('nr_turno')} AS nr_turno,
         {_clean('sg_uf')} AS sg_uf, {_clean('cd_municipio')} AS cd_municipio, {_clean('nr_zona')} AS nr_zona,
         {_int('cd_cargo')} AS cd_cargo, {_int('qt_aptos', 'BIGINT')} AS aptos,
         {_int('qt_comparecimento', 'BIGINT')} AS comparecimento, {_int('qt_abstencoes', 'BIGINT')} AS abstencao,
         {_int('qt_votos_brancos', 'BIGINT')} AS votos_brancos, {_int('qt_votos_nulos', 'BIGINT')} AS votos_nulos
  FROM zone_turnout
),
low AS (
  SELECT *, min(cd_cargo) OVER (PARTITION BY ano_eleicao, nr_turno, cd_municipio, nr_zona) AS low
  FROM turnout_lines WHERE cd_municipio IS NOT NULL
),
turnout AS (
  SELECT ano_eleicao, nr_turno, sg_uf, cd_municipio,
         CAST(sum(aptos) AS BIGINT) AS aptos, CAST(sum(comparecimento) AS BIGINT) AS comparecimento,
         CAST(sum(abstencao) AS BIGINT) AS abstencao, CAST(sum(votos_brancos) AS BIGINT) AS votos_brancos,
         CAST(sum(votos_nulos) AS BIGINT) AS votos_nulos
  FROM low WHERE cd_cargo = low GROUP BY ALL
)"""

LOAD_TURNOUT_SQL = f"WITH {TURNOUT} SELECT * FROM turnout"

TURNOUT_RATES_SQL = f"""WITH {TURNOUT}
SELECT ano_eleicao, nr_turno, sg_uf, cd_municipio, aptos, comparecimento, abstencao,
       {_pct('comparecimento', 'aptos', 2, 'DECIMAL(5,2)')} AS comparecimento_pct,
       {_pct('abstencao', 'aptos', 2, 'DECIMAL(5,2)')} AS abstencao_pct,
       CAST(row_number() OVER (PARTITION BY sg_uf, cd_municipio ORDER BY ano_eleicao DESC, nr_turno DESC) AS INTEGER) AS rank
FROM turnout"""

LOAD_ASSETS_SQL = f"""WITH {CANDIDACIES},
asset_lines AS (
  SELECT DISTINCT ON (arquivo, linha) {_int('ano_eleicao')} AS ano_eleicao, {_clean('sq_candidato')} AS sq_candidato,
         {_money('vr_bem_candidato')} AS valor
  FROM asset_rows
),
totals AS (
  SELECT ano_eleicao, sq_candidato, CAST(sum(valor) AS DECIMAL(16,2)) AS bens_declarados_total
  FROM asset_lines WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT c.ano_eleicao, c.nr_turno, c.cd_tipo_eleicao, c.sq_candidato, t.bens_declarados_total
FROM candidacies c JOIN totals t USING (ano_eleicao, sq_candidato)"""


def _finance_sql(table, value, date, seq, seq_out, origin, origin_out, default, desc, pid, pid_out, name, reg, name_out):
    return f"""WITH {CAND_LINES},
r1 AS (SELECT DISTINCT ano_eleicao, sq_candidato FROM cand_lines WHERE nr_turno = 1 AND sq_candidato IS NOT NULL),
lines AS (
  SELECT DISTINCT ON (arquivo, linha) arquivo, CAST(linha AS BIGINT) AS linha, {_int('ano_eleicao')} AS ano_eleicao,
         {_clean('sq_candidato')} AS sq_candidato, {_clean(seq)} AS {seq_out}, {_date(date)} AS data,
         coalesce({_clean(origin)}, '{default}') AS {origin_out}, {_clean(desc)} AS descricao,
         {_money(value)} AS valor, {_party_id(pid)} AS {pid_out},
         coalesce({_clean(name)}, {_clean(reg)}) AS {name_out}, {_ORDER} AS ord
  FROM {table}
),
valid AS (SELECT l.* FROM lines l JOIN r1 USING (ano_eleicao, sq_candidato) WHERE l.valor IS NOT NULL),
first_seq AS (SELECT {seq_out}, min(ord) AS ord FROM valid WHERE {seq_out} IS NOT NULL GROUP BY ALL)
SELECT arquivo, linha, ano_eleicao, sq_candidato, {seq_out}, data, {origin_out}, descricao, valor, {pid_out}, {name_out}
FROM valid v
WHERE {seq_out} IS NULL OR EXISTS (SELECT 1 FROM first_seq f WHERE f.{seq_out} = v.{seq_out} AND f.ord = v.ord)"""


LOAD_REVENUES_SQL = _finance_sql(
    "revenue_rows", "vr_receita", "dt_receita", "sq_receita", "tse_seq_receita", "ds_origem_receita", "origem",
    "NÃO INFORMADO", "ds_receita", "nr_cpf_cnpj_doador", "doador_id", "nm_doador", "nm_doador_rfb", "nome_doador",
)

LOAD_EXPENSES_SQL = _finance_sql(
    "expense_rows", "vr_despesa_contratada", "dt_despesa", "sq_despesa", "tse_seq_despesa", "ds_origem_despesa",
    "categoria", "NÃO CATEGORIZADO", "ds_despesa", "nr_cpf_cnpj_fornecedor", "fornecedor_id", "nm_fornecedor",
    "nm_fornecedor_rfb", "nome_fornecedor",
)


def _title(c: str) -> str:
    low = f"lower({c})"
    return (
        f"array_to_string(list_transform(generate_series(1, length({low})), lambda i: CASE WHEN i = 1 "
        f"OR NOT regexp_full_match(substring({low}, i - 1, 1), '\\p{{L}}') THEN upper(substring({low}, i, 1)) "
        f"ELSE substring({low}, i, 1) END), '')"
    )


SECTION_ROLLUP_SQL = f"""
SELECT sg_uf, ds_cargo, CAST(nr_turno AS INTEGER) AS nr_turno, cd_municipio, nr_votavel,
       {_title("trim(arg_max_null(nm_votavel, " + _ORDER + "))")} AS nome,
       CAST(sum(coalesce(TRY_CAST(trim(qt_votos) AS BIGINT), 0)) AS BIGINT) AS votos
FROM section_votes GROUP BY sg_uf, ds_cargo, nr_turno, cd_municipio, nr_votavel"""

CANDIDATE_TOTALS_SQL = f"""WITH t AS (
  SELECT sg_uf, ds_cargo, CAST(nr_turno AS INTEGER) AS nr_turno, nr_votavel,
         {_title("trim(arg_max_null(nm_votavel, " + _ORDER + "))")} AS nome,
         CAST(sum(coalesce(TRY_CAST(trim(qt_votos) AS BIGINT), 0)) AS BIGINT) AS votos
  FROM section_votes GROUP BY sg_uf, ds_cargo, nr_turno, nr_votavel
)
SELECT *, CAST(row_number() OVER (PARTITION BY sg_uf, ds_cargo, nr_turno ORDER BY votos DESC, nr_votavel) AS INTEGER) AS rank
FROM t"""

CAMPAIGN_SCORECARD_SQL = """
SELECT campaign_id,
  CAST(sum(CASE WHEN tipo_item = 'meta' THEN coalesce(meta, 0) ELSE 0 END) AS BIGINT) AS meta_total,
  CAST(sum(CASE WHEN tipo_item = 'meta' THEN coalesce(realizado, 0) ELSE 0 END) AS BIGINT) AS realizado_total,
  CAST(greatest(0, sum(CASE WHEN tipo_item = 'meta' THEN coalesce(meta, 0) ELSE 0 END)
                 - sum(CASE WHEN tipo_item = 'meta' THEN coalesce(realizado, 0) ELSE 0 END)) AS BIGINT) AS gap,
  CAST(count(*) FILTER (WHERE tipo_item = 'acao' AND concluido IS NOT TRUE) AS BIGINT) AS open_actions,
  CAST(count(DISTINCT responsavel) FILTER (WHERE tipo_item = 'meta' AND responsavel <> '') AS BIGINT) AS owners,
  CAST(CASE WHEN bool_or(tipo_item = 'meta') THEN 35 ELSE 0 END
     + CASE WHEN bool_or(tipo_item = 'meta' AND responsavel <> '') THEN 25 ELSE 0 END
     + CASE WHEN bool_or(tipo_item = 'acao') THEN 20 ELSE 0 END
     + CASE WHEN bool_or(tipo_item = 'acao' AND concluido) THEN 20 ELSE 0 END AS INTEGER) AS score
FROM campaign_items GROUP BY campaign_id"""

GOAL_PROGRESS_SQL = """
SELECT campaign_id, item_id, municipio, uf, meta, realizado,
       least(100.0, 100.0 * coalesce(realizado, 0) / meta) AS progresso
FROM campaign_items
WHERE tipo_item = 'meta' AND trim(municipio) <> '' AND trim(uf) <> '' AND meta > 0"""

LATEST_VERSIONS_SQL = """WITH v AS (
  SELECT version_id, arg_max_null(fonte, (registrado_em, evento_id)) AS fonte,
         arg_max_null(nome_dataset, (registrado_em, evento_id)) AS nome_dataset,
         arg_max_null(status, (registrado_em, evento_id)) AS status, max(registrado_em) AS registrado_em
  FROM load_ledger GROUP BY version_id
)
SELECT fonte, arg_max_null(version_id, (registrado_em, version_id)) AS version_id,
       arg_max_null(nome_dataset, (registrado_em, version_id)) AS nome_dataset,
       arg_max_null(status, (registrado_em, version_id)) AS status, max(registrado_em) AS registrado_em
FROM v GROUP BY fonte"""

LIST_SOURCES_SQL = """WITH s AS (SELECT fonte, CAST(count(DISTINCT version_id) AS BIGINT) AS n_versions FROM load_ledger GROUP BY fonte)
SELECT fonte, n_versions, CAST(row_number() OVER (ORDER BY fonte) AS INTEGER) AS rank,
       CAST(ceil(row_number() OVER (ORDER BY fonte) / 50.0) AS INTEGER) AS page,
       CAST(count(*) OVER () AS BIGINT) AS total,
       CAST(greatest(1, ceil(count(*) OVER () / 50.0)) AS INTEGER) AS pages
FROM s"""

TOP_PARTIES_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES},
party AS (SELECT ano_eleicao, nr_turno, sq_candidato, arg_min_null(sg_partido, cd_tipo_eleicao) AS sg_partido
          FROM candidacies GROUP BY ALL),
g AS (
  SELECT v.ano_eleicao, v.nr_turno, p.sg_partido AS sigla, CAST(sum(v.votos) AS BIGINT) AS votos
  FROM votes v LEFT JOIN party p USING (ano_eleicao, nr_turno, sq_candidato) GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ano_eleicao, nr_turno ORDER BY votos DESC, sigla NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10"""

RESOLVE_MUNICIPALITIES_SQL = f"""WITH e AS (
  SELECT DISTINCT {_clean('sg_uf')} AS sg_uf, {_clean('cd_municipio')} AS cd_municipio,
         {_fold(_clean('nm_municipio'))} AS nome_folded
  FROM zone_votes WHERE {_clean('cd_municipio')} IS NOT NULL AND {_clean('nm_municipio')} IS NOT NULL
),
m AS (SELECT sigla_uf, {_fold('nm_mun')} AS nome_folded, max(cd_mun) AS codigo_ibge
      FROM mesh_features WHERE length(cd_mun) >= 6 GROUP BY ALL)
SELECT e.sg_uf, e.cd_municipio, e.nome_folded, m.codigo_ibge, m.codigo_ibge IS NOT NULL AS matched
FROM e LEFT JOIN m ON e.sg_uf = m.sigla_uf AND e.nome_folded = m.nome_folded"""

OUTCOME_SUMMARY_SQL = f"""WITH c AS ({CLASSIFY_OUTCOMES_SQL}),
k AS (SELECT c.*, d.sg_partido FROM c JOIN ({INGEST_CANDIDACIES_SQL}) d
      USING (ano_eleicao, nr_turno, cd_tipo_eleicao, sq_candidato))
SELECT ano_eleicao, nr_turno, cd_tipo_eleicao, sg_partido, outcome_class, CAST(count(*) AS BIGINT) AS n
FROM k GROUP BY ALL"""

FINANCE_TOTALS_SQL = f"""WITH {CANDIDACIES},
rev AS ({LOAD_REVENUES_SQL}), exp AS ({LOAD_EXPENSES_SQL}),
r AS (SELECT ano_eleicao, sq_candidato, sum(valor) AS v FROM rev GROUP BY ALL),
e AS (SELECT ano_eleicao, sq_candidato, sum(valor) AS v FROM exp GROUP BY ALL)
SELECT c.ano_eleicao, c.cd_tipo_eleicao, c.sq_candidato,
       CAST(coalesce(r.v, 0) AS DECIMAL(18,2)) AS total_receitas, CAST(coalesce(e.v, 0) AS DECIMAL(18,2)) AS total_despesas
FROM candidacies c LEFT JOIN r USING (ano_eleicao, sq_candidato) LEFT JOIN e USING (ano_eleicao, sq_candidato)
WHERE c.nr_turno = 1"""

ORACLE_SQL = {
    "ingest_candidacies": INGEST_CANDIDACIES_SQL,
    "classify_outcomes": CLASSIFY_OUTCOMES_SQL,
    "party_catalogue": PARTY_CATALOGUE_SQL,
    "office_catalogue": OFFICE_CATALOGUE_SQL,
    "load_zone_votes": LOAD_ZONE_VOTES_SQL,
    "candidacy_vote_shares": CANDIDACY_VOTE_SHARES_SQL,
    "load_turnout": LOAD_TURNOUT_SQL,
    "turnout_rates": TURNOUT_RATES_SQL,
    "load_assets": LOAD_ASSETS_SQL,
    "load_revenues": LOAD_REVENUES_SQL,
    "load_expenses": LOAD_EXPENSES_SQL,
    "section_rollup": SECTION_ROLLUP_SQL,
    "candidate_totals": CANDIDATE_TOTALS_SQL,
    "campaign_scorecard": CAMPAIGN_SCORECARD_SQL,
    "goal_progress": GOAL_PROGRESS_SQL,
    "latest_versions": LATEST_VERSIONS_SQL,
    "list_sources": LIST_SOURCES_SQL,
    "top_parties": TOP_PARTIES_SQL,
    "resolve_municipalities": RESOLVE_MUNICIPALITIES_SQL,
    "outcome_summary": OUTCOME_SUMMARY_SQL,
    "finance_totals": FINANCE_TOTALS_SQL,
}


TOP_MUNICIPALITIES_SQL = f"""WITH {VOTES},
r AS (SELECT ano_eleicao, nr_turno, sq_candidato, cd_municipio, votos,
             CAST(row_number() OVER (PARTITION BY ano_eleicao, nr_turno, sq_candidato
                                     ORDER BY votos DESC, cd_municipio ASC NULLS LAST) AS INTEGER) AS rank
      FROM votes)
SELECT * FROM r WHERE rank <= 10"""

PARTY_TREND_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES},
party AS (SELECT ano_eleicao, nr_turno, sq_candidato, arg_min_null(sg_partido, cd_tipo_eleicao) AS sg_partido
          FROM candidacies GROUP BY ALL),
g AS (SELECT p.sg_partido, v.sg_uf, v.cd_cargo, v.ano_eleicao, v.nr_turno, CAST(sum(v.votos) AS BIGINT) AS votos
      FROM votes v LEFT JOIN party p USING (ano_eleicao, nr_turno, sq_candidato) GROUP BY ALL),
t AS (SELECT *, sum(votos) OVER (PARTITION BY sg_uf, cd_cargo, ano_eleicao, nr_turno) AS tot FROM g)
SELECT sg_partido, sg_uf, cd_cargo, ano_eleicao, nr_turno, votos, {_pct('votos', 'tot', 2, 'DECIMAL(5,2)')} AS share FROM t"""

ELECTION_STATS_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES}, {TURNOUT},
n AS (SELECT ano_eleicao, nr_turno, cd_tipo_eleicao, count(*) AS n_candidacies FROM candidacies GROUP BY ALL),
pc AS (SELECT ano_eleicao, nr_turno, sq_candidato, sum(votos) AS v FROM votes GROUP BY ALL),
nom AS (SELECT c.ano_eleicao, c.nr_turno, c.cd_tipo_eleicao, CAST(sum(pc.v) AS BIGINT) AS votos_nominais
        FROM candidacies c JOIN pc USING (ano_eleicao, nr_turno, sq_candidato) GROUP BY ALL),
tt AS (SELECT ano_eleicao, nr_turno, CAST(sum(aptos) AS BIGINT) AS a, CAST(sum(comparecimento) AS BIGINT) AS c
       FROM turnout GROUP BY ALL),
j AS (
  SELECT n.ano_eleicao, n.nr_turno, n.cd_tipo_eleicao, CAST(n.n_candidacies AS BIGINT) AS n_candidacies,
         nom.votos_nominais,
         CASE WHEN n.cd_tipo_eleicao = '2' THEN tt.a END AS aptos,
         CASE WHEN n.cd_tipo_eleicao = '2' THEN tt.c END AS comparecimento
  FROM n LEFT JOIN nom USING (ano_eleicao, nr_turno, cd_tipo_eleicao) LEFT JOIN tt USING (ano_eleicao, nr_turno)
)
SELECT *, {_pct('comparecimento', 'aptos', 2, 'DECIMAL(5,2)')} AS comparecimento_pct FROM j"""

LIST_ELECTIONS_SQL = f"""WITH {CAND_LINES},
e AS (
  SELECT ano_eleicao, nr_turno, cd_tipo_eleicao,
         coalesce(arg_min_null(nm_tipo_eleicao, ord), 'ELEIÇÃO GERAL') AS tipo_eleicao,
         'Eleição ' || CAST(ano_eleicao AS VARCHAR) AS descricao
  FROM cand_lines
  WHERE ano_eleicao IS NOT NULL AND nr_turno IS NOT NULL AND cd_tipo_eleicao IS NOT NULL AND sq_candidato IS NOT NULL
  GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (ORDER BY ano_eleicao DESC, nr_turno, cd_tipo_eleicao) AS rn, count(*) OVER () AS tot FROM e)
SELECT ano_eleicao, nr_turno, cd_tipo_eleicao, tipo_eleicao, descricao, CAST(rn AS INTEGER) AS rank,
       CAST(ceil(rn / 20.0) AS INTEGER) AS page, CAST(tot AS BIGINT) AS total,
       CAST(greatest(1, ceil(tot / 20.0)) AS INTEGER) AS pages
FROM r"""

LIST_VERSIONS_SQL = """WITH v AS (
  SELECT version_id, arg_max_null(fonte, (registrado_em, evento_id)) AS fonte,
         arg_max_null(nome_dataset, (registrado_em, evento_id)) AS nome_dataset,
         arg_max_null(status, (registrado_em, evento_id)) AS status,
         min(registrado_em) AS started, max(registrado_em) AS ended
  FROM load_ledger GROUP BY version_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY fonte ORDER BY started DESC, version_id) AS rn FROM v)
SELECT version_id, fonte, nome_dataset, status, started, ended, CAST(rn AS INTEGER) AS rank,
       CAST(ceil(rn / 20.0) AS INTEGER) AS page
FROM r"""

COVERAGE_REPORT_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES},
cv AS (SELECT c.sg_uf, c.sq_candidato, v.cd_municipio
       FROM (SELECT * FROM candidacies WHERE ano_eleicao = 2022) c
       LEFT JOIN (SELECT * FROM votes WHERE ano_eleicao = 2022) v USING (nr_turno, sq_candidato))
SELECT sg_uf, false AS nacional, CAST(count(DISTINCT sq_candidato) AS BIGINT) AS n_candidacies,
       CAST(count(DISTINCT cd_municipio) AS BIGINT) AS n_municipios
FROM cv GROUP BY sg_uf
UNION ALL
SELECT NULL, true, CAST(count(DISTINCT sq_candidato) AS BIGINT), CAST(count(DISTINCT cd_municipio) AS BIGINT) FROM cv"""

TURNOUT_CHANGE_SQL = f"""WITH {TURNOUT},
p AS (SELECT ano_eleicao, nr_turno, sg_uf, cd_municipio, {_pct('comparecimento', 'aptos', 2, 'DECIMAL(5,2)')} AS pct FROM turnout),
a AS (SELECT sg_uf, cd_municipio, pct AS pct_a FROM p WHERE ano_eleicao = 2018 AND nr_turno = 1),
b AS (SELECT sg_uf, cd_municipio, pct AS pct_b FROM p WHERE ano_eleicao = 2022 AND nr_turno = 1),
j AS (SELECT coalesce(a.sg_uf, b.sg_uf) AS sg_uf, coalesce(a.cd_municipio, b.cd_municipio) AS cd_municipio, pct_a, pct_b,
             CAST(pct_b - pct_a AS DECIMAL(6,2)) AS diff
      FROM a FULL OUTER JOIN b ON a.sg_uf IS NOT DISTINCT FROM b.sg_uf AND a.cd_municipio IS NOT DISTINCT FROM b.cd_municipio)
SELECT *, CAST(row_number() OVER (ORDER BY abs(diff) DESC NULLS LAST, sg_uf ASC NULLS LAST, cd_municipio ASC NULLS LAST) AS INTEGER) AS rank
FROM j"""

ORACLE_SQL.update(
    {
        "top_municipalities": TOP_MUNICIPALITIES_SQL,
        "party_trend": PARTY_TREND_SQL,
        "election_stats": ELECTION_STATS_SQL,
        "list_elections": LIST_ELECTIONS_SQL,
        "list_versions": LIST_VERSIONS_SQL,
        "coverage_report": COVERAGE_REPORT_SQL,
        "turnout_change": TURNOUT_CHANGE_SQL,
    }
)


def _spct(num: str, den: str, digits: int, typ: str, scale: int = 0) -> str:
    """Signed 100 * num / den rounded half away from zero; ``scale`` is the
    decimal scale of both inputs (2 for money)."""
    n = f"abs(CAST(({num}) * {10**scale} AS HUGEINT))"
    d = f"abs(CAST(({den}) * {10**scale} AS HUGEINT))"
    q = f"(({n} * {2 * 100 * 10**digits} + {d}) // (2 * {d}))"
    unit = f"CAST('{10 ** -digits:.{digits}f}' AS DECIMAL({digits + 1},{digits}))"
    sign = f"(sign({num}) * sign({den}))"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({q} * {sign} AS DECIMAL(30,0)) * {unit} AS {typ}) END)"
    )


REVENUE_BY_ORIGIN_SQL = f"""WITH rev AS ({LOAD_REVENUES_SQL}),
b AS (SELECT ano_eleicao, sq_candidato, origem, CAST(count(*) AS BIGINT) AS n, CAST(sum(valor) AS DECIMAL(18,2)) AS total
      FROM rev GROUP BY ALL),
t AS (SELECT *, sum(total) OVER (PARTITION BY ano_eleicao, sq_candidato) AS al FROM b)
SELECT ano_eleicao, sq_candidato, origem, n, total, {_spct('total', 'al', 2, 'DECIMAL(7,2)', 2)} AS share,
       CAST(row_number() OVER (PARTITION BY ano_eleicao, sq_candidato ORDER BY total DESC, origem ASC NULLS LAST) AS INTEGER) AS rank
FROM t"""

EXPENSE_BY_CATEGORY_SQL = f"""WITH exp AS ({LOAD_EXPENSES_SQL}),
b AS (SELECT ano_eleicao, sq_candidato, categoria, CAST(count(*) AS BIGINT) AS n, CAST(sum(valor) AS DECIMAL(18,2)) AS total
      FROM exp GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY ano_eleicao, sq_candidato ORDER BY total DESC, categoria ASC NULLS LAST) AS INTEGER) AS rank
FROM b"""

DONOR_TOTALS_SQL = f"""WITH rev AS ({LOAD_REVENUES_SQL}), {CANDIDACIES},
g AS (SELECT * FROM rev WHERE doador_id IS NOT NULL),
parties AS (SELECT DISTINCT ano_eleicao, sq_candidato, sg_partido FROM candidacies WHERE nr_turno = 1 AND sg_partido IS NOT NULL),
m AS (SELECT doador_id, arg_min_null(nome_doador, {_ORDER}) AS nome, CAST(sum(valor) AS DECIMAL(18,2)) AS total,
             CAST(count(*) AS BIGINT) AS n_receitas, CAST(count(DISTINCT (ano_eleicao, sq_candidato)) AS BIGINT) AS n_candidacies
      FROM g GROUP BY doador_id),
p AS (SELECT g.doador_id, count(DISTINCT p.sg_partido) AS n_partidos
      FROM g JOIN parties p USING (ano_eleicao, sq_candidato) GROUP BY g.doador_id)
SELECT m.doador_id, m.nome, m.total, m.n_receitas, m.n_candidacies, CAST(coalesce(p.n_partidos, 0) AS BIGINT) AS n_partidos
FROM m LEFT JOIN p USING (doador_id)"""

CANDIDATE_FOOTPRINT_SQL = f"""WITH {VOTES},
loc AS (SELECT ano_eleicao, nr_turno, cd_cargo, cd_municipio, sum(votos) AS lt FROM votes GROUP BY ALL),
v AS (SELECT v.*, l.lt FROM votes v LEFT JOIN loc l
        ON v.ano_eleicao = l.ano_eleicao AND v.nr_turno = l.nr_turno AND v.cd_cargo IS NOT DISTINCT FROM l.cd_cargo
       AND v.cd_municipio IS NOT DISTINCT FROM l.cd_municipio
      WHERE v.votos > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY ano_eleicao, nr_turno, sq_candidato ORDER BY votos DESC, cd_municipio ASC NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY ano_eleicao, nr_turno, sq_candidato) AS nm
      FROM v)
SELECT ano_eleicao, nr_turno, sq_candidato, cd_municipio, votos, {_spct('votos', 'lt', 2, 'DECIMAL(5,2)')} AS share,
       CAST(nm AS BIGINT) AS n_municipios, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 15"""

TERRITORY_RESULTS_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES},
party AS (SELECT ano_eleicao, nr_turno, sq_candidato, arg_min_null(sg_partido, cd_tipo_eleicao) AS sg_partido
          FROM candidacies GROUP BY ALL),
v AS (SELECT v.*, sum(votos) OVER (PARTITION BY ano_eleicao, nr_turno, cd_cargo, cd_municipio) AS lt FROM votes v),
r AS (SELECT v.*, p.sg_partido,
             row_number() OVER (PARTITION BY cd_municipio ORDER BY votos DESC, ano_eleicao, nr_turno, sq_candidato) AS rk
      FROM v LEFT JOIN party p USING (ano_eleicao, nr_turno, sq_candidato))
SELECT cd_municipio, ano_eleicao, nr_turno, sq_candidato, cd_cargo, sg_partido, votos,
       {_spct('votos', 'lt', 4, 'DECIMAL(8,4)')} AS percentual, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 50"""

LIST_TERRITORIES_SQL = """WITH t AS (SELECT cd_mun AS codigo_ibge, nm_mun AS nome, sigla_uf AS uf FROM mesh_features WHERE length(cd_mun) >= 6),
r AS (SELECT *, row_number() OVER (ORDER BY nome, codigo_ibge) AS rn, count(*) OVER () AS tot FROM t)
SELECT codigo_ibge, nome, uf, CAST(rn AS INTEGER) AS rank, CAST(ceil(rn / 50.0) AS INTEGER) AS page,
       CAST(tot AS BIGINT) AS total, CAST(greatest(1, ceil(tot / 50.0)) AS INTEGER) AS pages
FROM r"""

ORACLE_SQL.update(
    {
        "revenue_by_origin": REVENUE_BY_ORIGIN_SQL,
        "expense_by_category": EXPENSE_BY_CATEGORY_SQL,
        "donor_totals": DONOR_TOTALS_SQL,
        "candidate_footprint": CANDIDATE_FOOTPRINT_SQL,
        "territory_results": TERRITORY_RESULTS_SQL,
        "list_territories": LIST_TERRITORIES_SQL,
    }
)


PARTY_SWING_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES},
party AS (SELECT ano_eleicao, nr_turno, sq_candidato, arg_min_null(sg_partido, cd_tipo_eleicao) AS sg_partido,
                 arg_min_null(nr_partido, cd_tipo_eleicao) AS nr_partido
          FROM candidacies GROUP BY ALL),
per_file AS (SELECT sg_partido AS sigla, nr_partido AS numero, arquivo, arg_min_null(nm_partido, linha) AS nome
             FROM cand_lines WHERE sg_partido IS NOT NULL GROUP BY ALL),
catalogue AS (SELECT sigla, numero, arg_max_null(nome, arquivo) AS nome FROM per_file GROUP BY ALL),
v AS (SELECT v.cd_municipio, p.sg_partido, c.nome, v.votos, (v.ano_eleicao = 2024) AS side_b
      FROM votes v LEFT JOIN party p USING (ano_eleicao, nr_turno, sq_candidato)
      LEFT JOIN catalogue c ON c.sigla IS NOT DISTINCT FROM p.sg_partido AND c.numero IS NOT DISTINCT FROM p.nr_partido
      WHERE v.cd_cargo = 13 AND v.nr_turno = 1 AND v.ano_eleicao IN (2020, 2024)),
g AS (SELECT cd_municipio, sg_partido AS sigla,
             CAST(sum(votos) FILTER (WHERE NOT side_b) AS BIGINT) AS votos_a,
             CAST(sum(votos) FILTER (WHERE side_b) AS BIGINT) AS votos_b,
             coalesce(min(nome) FILTER (WHERE side_b), min(nome) FILTER (WHERE NOT side_b)) AS nome
      FROM v GROUP BY ALL),
d AS (SELECT *, CAST(coalesce(votos_b, 0) - coalesce(votos_a, 0) AS BIGINT) AS diff FROM g)
SELECT cd_municipio, sigla, nome, votos_a, votos_b, diff,
       {_spct('diff', 'votos_a', 2, 'DECIMAL(12,2)')} AS pct,
       CAST(row_number() OVER (PARTITION BY cd_municipio ORDER BY abs(diff) DESC, sigla ASC NULLS LAST) AS INTEGER) AS rank
FROM d"""

ASSET_EVOLUTION_SQL = f"""WITH assets AS ({LOAD_ASSETS_SQL}), {CANDIDACIES},
keyed AS (
  SELECT *, CASE WHEN cpf_hash IS NOT NULL THEN cpf_hash
                 WHEN nome IS NOT NULL AND nascimento IS NOT NULL
                   THEN {_fold('nome')} || '|' || strftime(nascimento, '%Y-%m-%d')
                 ELSE 'sq:' || CAST(ano_eleicao AS VARCHAR) || ':' || sq_candidato END AS person_key
  FROM candidacies WHERE nr_turno = 1
),
py AS (SELECT k.person_key, k.ano_eleicao, max(a.bens_declarados_total) AS bens
       FROM keyed k JOIN assets a USING (ano_eleicao, nr_turno, cd_tipo_eleicao, sq_candidato) GROUP BY ALL)
SELECT person_key, ano_eleicao, CAST(bens AS DECIMAL(16,2)) AS bens,
       lag(ano_eleicao) OVER w AS ano_anterior, CAST(lag(bens) OVER w AS DECIMAL(16,2)) AS bens_anterior,
       CAST(bens - lag(bens) OVER w AS DECIMAL(17,2)) AS variacao
FROM py WINDOW w AS (PARTITION BY person_key ORDER BY ano_eleicao)"""

ORACLE_SQL.update({"party_swing": PARTY_SWING_SQL, "asset_evolution": ASSET_EVOLUTION_SQL})


VOTE_RESULT_BY_TERRITORY_SQL = f"""WITH {VOTES},
p AS (SELECT sg_uf, cd_municipio, arg_min(nm_municipio, (arquivo, linha)) AS nome FROM cand_lines
      WHERE cd_municipio IS NOT NULL AND nm_municipio IS NOT NULL GROUP BY ALL),
m AS (SELECT sigla_uf, {_fold('nm_mun')} AS nome, max(cd_mun) AS codigo FROM mesh_features WHERE length(cd_mun) >= 6 GROUP BY ALL),
x AS (SELECT p.sg_uf, p.cd_municipio, m.codigo FROM p JOIN m ON p.sg_uf = m.sigla_uf AND {_fold('p.nome')} = m.nome)
SELECT v.ano_eleicao, v.nr_turno, v.sq_candidato, coalesce(x.codigo, v.cd_municipio || '00') AS codigo_ibge,
       x.codigo IS NULL AS placeholder, CAST(sum(v.votos) AS BIGINT) AS votos
FROM votes v LEFT JOIN x USING (sg_uf, cd_municipio) GROUP BY ALL"""

ORACLE_SQL["vote_result_by_territory"] = VOTE_RESULT_BY_TERRITORY_SQL

RIVAL_CANDIDACIES_SQL = f"""WITH {CANDIDACIES}, {VOTE_CTES},
z AS (SELECT ano_eleicao, nr_turno, sq_candidato, cd_municipio AS mun, nr_zona, sum(qt) AS v FROM counted GROUP BY ALL),
p AS (SELECT *, sum(v) OVER (PARTITION BY ano_eleicao, nr_turno, sq_candidato) AS total FROM z),
s AS (
  SELECT c.ano_eleicao, c.nr_turno, c.cd_tipo_eleicao, c.sq_candidato, c.cd_cargo, c.cd_municipio,
         CASE WHEN c.cd_municipio IS NULL THEN c.sg_uf END AS uf, p.mun, p.nr_zona, p.total, 1000000 * p.v // p.total AS share
  FROM candidacies c JOIN p USING (ano_eleicao, nr_turno, sq_candidato)
),
o AS (
  SELECT a.ano_eleicao, a.nr_turno, a.cd_tipo_eleicao, a.sq_candidato, b.sq_candidato AS rival_sq,
         CAST(sum(least(a.share, b.share)) AS BIGINT) AS sobreposicao, CAST(any_value(b.total) AS BIGINT) AS votos_rival
  FROM s a JOIN s b ON a.ano_eleicao = b.ano_eleicao AND a.nr_turno = b.nr_turno AND a.sq_candidato <> b.sq_candidato
    AND a.cd_tipo_eleicao IS NOT DISTINCT FROM b.cd_tipo_eleicao AND a.cd_cargo IS NOT DISTINCT FROM b.cd_cargo
    AND a.cd_municipio IS NOT DISTINCT FROM b.cd_municipio AND a.uf IS NOT DISTINCT FROM b.uf
    AND a.mun IS NOT DISTINCT FROM b.mun AND a.nr_zona IS NOT DISTINCT FROM b.nr_zona
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY ano_eleicao, nr_turno, cd_tipo_eleicao, sq_candidato
                                  ORDER BY sobreposicao DESC, votos_rival DESC, rival_sq) AS INTEGER) AS rank
FROM o WHERE sobreposicao > 0 QUALIFY rank <= 10"""

ORACLE_SQL["rival_candidacies"] = RIVAL_CANDIDACIES_SQL
