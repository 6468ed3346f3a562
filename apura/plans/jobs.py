"""Ready-to-run jobs: each takes a session and the folder of landed tables.

These are the entry points a scheduler or a notebook calls. Each builds one
lazy plan from the raw tables and returns its DataFrame; nothing is
collected except the few parameter values some jobs resolve from the data
(for example "the two most voted candidacies of the run-off"), which are
single rows of an aggregate.

``DEVELOPMENT_SALT`` is the salt used to hash personal tax ids when the
caller supplies none; production runs must pass their own secret salt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.operators import analytics, finance, landing, lineage, listings, maps, planning, profile, quality, rivals, search, territories, votes
from apura.operators import candidacies as cand_ops
from apura.plans import pipelines
from apura.plans.store import TableStore
from apura.session import checkpoint_root, materialize
from apura.sources import landed
from apura.sources.tables import Tables

# Salt for hashing personal tax ids in development and tests; a well-known
# development value, never to be used for real data.
DEVELOPMENT_SALT = "dev_salt_change_in_production_immediately"

# Default parameters of the parameterised jobs.
SWING_ELECTIONS = ((2020, 1), (2024, 1))
SWING_OFFICE = 13
TURNOUT_ELECTIONS = ((2018, 1), (2022, 1))
LISTED_ELECTION = (2022, 1, "2")
MAP_ELECTION = (2022, 1)
MAP_OFFICE = 1
STATE_MAP = ("RO", "Governador", 1)
REPORT_YEAR = 2022


class Model:
    """The cleaned tables of one data folder, built lazily and shared by jobs."""

    def __init__(self, spark: SparkSession, data_dir: str, salt: str = DEVELOPMENT_SALT, shared: bool = False):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.salt = salt
        # Jobs that read the candidacy and vote tables many times write them
        # once to the shared checkpoint folder and continue from the copy.
        self.shared = shared
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: cand_ops.candidacy_lines(self.t.cand_rows, self.salt))

    @property
    def wide(self) -> DataFrame:
        return self._get("wide", lambda: self._share(cand_ops.candidacy_table(self.lines)))

    def _share(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.shared else df

    @property
    def candidacies(self) -> DataFrame:
        return self._get("cands", lambda: self.wide.select(*cand_ops.INGEST_COLUMNS))

    @property
    def with_person(self) -> DataFrame:
        return self._get("with_person", lambda: cand_ops.person_key(self.wide))

    @property
    def persons(self) -> DataFrame:
        return self._get("persons", lambda: cand_ops.resolve_persons(self.wide))

    @property
    def parties(self) -> DataFrame:
        return self._get("parties", lambda: cand_ops.party_catalogue(self.lines))

    @property
    def offices(self) -> DataFrame:
        return self._get("offices", lambda: cand_ops.office_catalogue(self.lines))

    @property
    def elections(self) -> DataFrame:
        return self._get("elections", lambda: cand_ops.election_table(self.lines))

    @property
    def vote_load(self):
        def build():
            v, rejects = votes.load_zone_votes(self.t.zone_votes, self.lines)
            return self._share(v), rejects

        return self._get("vote_load", build)

    @property
    def votes(self) -> DataFrame:
        return self.vote_load[0]

    @property
    def turnout(self) -> DataFrame:
        return self._get("turnout", lambda: votes.load_turnout(self.t.zone_turnout))

    @property
    def shares(self) -> DataFrame:
        return self._get("shares", lambda: votes.candidacy_vote_shares(self.candidacies, self.votes))

    @property
    def assets(self) -> DataFrame:
        return self._get("assets", lambda: finance.load_assets(self.t.asset_rows, self.candidacies))

    @property
    def revenues(self) -> DataFrame:
        return self._get("revenues", lambda: finance.load_revenues(self.t.revenue_rows, self.lines, self.salt))

    @property
    def expenses(self) -> DataFrame:
        return self._get("expenses", lambda: finance.load_expenses(self.t.expense_rows, self.lines, self.salt))

    @property
    def totals(self) -> DataFrame:
        return self._get("totals", lambda: finance.finance_totals(self.candidacies, self.revenues, self.expenses))

    @property
    def mesh(self) -> DataFrame:
        return self.t.mesh_features

    @property
    def census(self) -> DataFrame:
        return self._get("census", lambda: territories.load_census(self.t.census_series, self.mesh))

    @property
    def codes(self) -> DataFrame:
        return self._get("codes", lambda: territories.municipality_codes(self.t.zone_votes, self.mesh))

    @property
    def documents(self) -> DataFrame:
        return self._get(
            "documents",
            lambda: search.build_search_documents(self.candidacies, self.parties, territories.kept_mesh(self.mesh)),
        )

    @property
    def search_index(self) -> DataFrame:
        """The document table written once and searched many times."""
        return self._get("search_index", lambda: materialize(self.documents))

    @property
    def search_documents(self) -> DataFrame:
        """Documents plus the full candidate name used by fuzzy matching,
        written once so that every search branch reads the same copy."""
        return self._get(
            "search_documents",
            lambda: materialize(search.build_search_documents(self.candidacies, self.parties, territories.kept_mesh(self.mesh), ["nome"])),
        )

    @property
    def detailed_documents(self) -> DataFrame:
        """Documents with all that requests can search, filter and order by, written once."""
        return self._get(
            "detailed_documents",
            lambda: materialize(
                search.detailed_documents(self.candidacies, self.parties, territories.kept_mesh(self.mesh), self.votes, self.census)
            ),
        )

    @property
    def search_requests(self) -> DataFrame:
        return self._get("search_requests", lambda: search.with_options(self.t.search_queries, self.t.search_options))


def _top_candidacies(m: Model, n: int, ano: int, turno: int, cd_cargo: int) -> list[tuple[int, int, str]]:
    """The ``n`` most voted candidacies of one election and office.

    Where there are fewer, the rest have no number and match no votes.
    """
    rows = (
        m.votes.where((F.col("ano_eleicao") == ano) & (F.col("nr_turno") == turno) & (F.col("cd_cargo") == cd_cargo))
        .groupBy("ano_eleicao", "nr_turno", "sq_candidato")
        .agg(F.sum("votos").alias("v"))
        .orderBy(F.desc("v"), "sq_candidato")
        .limit(n)
        .collect()
    )
    found = [(r["ano_eleicao"], r["nr_turno"], r["sq_candidato"]) for r in rows]
    return found + [(ano, turno, None)] * (n - len(found))


# ------------------------------------------------------------------ loads


def ingest_candidacies(spark: SparkSession, data_dir: str, salt: str = DEVELOPMENT_SALT) -> DataFrame:
    return Model(spark, data_dir, salt).candidacies


def classify_outcomes(spark, data_dir):
    return cand_ops.classify_outcomes(Model(spark, data_dir).candidacies)


def party_catalogue(spark, data_dir):
    return Model(spark, data_dir).parties


def office_catalogue(spark, data_dir):
    return Model(spark, data_dir).offices


def resolve_persons(spark, data_dir):
    return Model(spark, data_dir).persons


def load_zone_votes(spark, data_dir):
    return Model(spark, data_dir).votes


def zone_vote_rejects(spark, data_dir):
    return Model(spark, data_dir).vote_load[1]


def load_turnout(spark, data_dir):
    return Model(spark, data_dir).turnout


def load_section_votes(spark, data_dir):
    m = Model(spark, data_dir)
    return votes.load_section_votes(m.t.section_votes, m.candidacies)


def read_official_files(spark, data_dir, contains=""):
    """Every record of the delimited files as landed, with named text values."""
    return landed.read_official_files(Tables(spark, data_dir).raw_files, contains)


def file_manifest(spark, data_dir):
    return landed.file_manifest(Tables(spark, data_dir).raw_files)


def load_landed_files(spark, data_dir, store_root=None):
    """Totals per candidacy over all files landed so far, equal content counted once."""
    store = _store(spark, store_root)
    pipelines.load_landed_files(Tables(spark, data_dir).raw_files, store)
    return landing.add_totals(store.read("landed_total"))


def record_lineage(spark, data_dir):
    """The delivered files behind every stored candidacy, vote, turnout, revenue and expense record."""
    m = Model(spark, data_dir)
    return lineage.record_lineage(m.t.cand_rows, m.t.zone_votes, m.t.zone_turnout, m.revenues, m.expenses, m.salt)


def account_for_lines(spark, data_dir):
    """What became of every delivered line: stored, repeated, replaced or rejected, and why."""
    return lineage.account_for_lines(Tables(spark, data_dir), DEVELOPMENT_SALT)


def load_assets(spark, data_dir):
    return Model(spark, data_dir).assets


def load_revenues(spark, data_dir):
    return Model(spark, data_dir).revenues


def load_expenses(spark, data_dir):
    return Model(spark, data_dir).expenses


def ingest_territories(spark, data_dir):
    m = Model(spark, data_dir)
    return territories.ingest_territories(m.mesh, m.lines)[0]


def vote_result_by_territory(spark, data_dir):
    m = Model(spark, data_dir)
    return territories.votes_by_official_code(m.votes, m.lines, m.mesh)


def rekey_territories(spark, data_dir):
    """Candidacies, votes and turnout per election round under official municipality codes."""
    m = Model(spark, data_dir)
    codes = materialize(territories.placeholder_crosswalk(m.lines, m.mesh))
    return territories.facts_by_territory(*[territories.with_official_code(t, codes) for t in (m.candidacies, m.votes, m.turnout)])


def territory_profile(spark, data_dir, codigo_ibge=None):
    m = Model(spark, data_dir)
    resolved = territories.resolve_municipalities(m.t.zone_votes, m.mesh)
    return territories.territory_profile(m.mesh, m.census, m.turnout, resolved, codigo_ibge)


def votes_by_income(spark, data_dir):
    m = Model(spark, data_dir)
    by_code = territories.votes_by_official_code(m.votes, m.lines, m.mesh)
    return analytics.votes_by_income(by_code, m.candidacies, m.census)


def load_census(spark, data_dir):
    return Model(spark, data_dir).census


def resolve_municipalities(spark, data_dir):
    m = Model(spark, data_dir)
    return territories.resolve_municipalities(m.t.zone_votes, m.mesh)


def resolve_by_prefix(spark, data_dir):
    m = Model(spark, data_dir)
    return territories.resolve_by_prefix(m.t.zone_votes, m.mesh)


# ------------------------------------------------------------- analytics


def candidacy_vote_shares(spark, data_dir):
    return Model(spark, data_dir).shares


def rival_candidacies(spark, data_dir):
    m = Model(spark, data_dir, shared=True)
    lines = votes.classify_vote_lines(votes.zone_vote_lines(m.t.zone_votes), m.lines)
    by_zone = votes.latest_zone_votes(lines.where(F.col("motivo").isNull())).select(*votes.ZONE_KEY, "_v")
    return rivals.rival_candidacies(m.candidacies, materialize(by_zone))


def spend_per_vote(spark, data_dir):
    m = Model(spark, data_dir)
    return finance.spend_per_vote(m.candidacies, m.shares, m.totals)


def asset_evolution(spark, data_dir):
    m = Model(spark, data_dir)
    return finance.asset_evolution(m.with_person, m.assets)


def party_trend(spark, data_dir):
    m = Model(spark, data_dir)
    return analytics.party_trend(m.votes, m.candidacies)


def turnout_rates(spark, data_dir):
    return votes.turnout_rates(Model(spark, data_dir).turnout)


def turnout_change(spark, data_dir, a=TURNOUT_ELECTIONS[0], b=TURNOUT_ELECTIONS[1]):
    return votes.turnout_change(votes.turnout_rates(Model(spark, data_dir).turnout), a, b)


def outcome_summary(spark, data_dir):
    return cand_ops.outcome_summary(Model(spark, data_dir).candidacies)


def donor_totals(spark, data_dir):
    m = Model(spark, data_dir)
    return finance.donor_totals(m.revenues, m.candidacies)


def other_candidacies(spark, data_dir):
    return cand_ops.other_candidacies(Model(spark, data_dir).wide)


def person_history(spark, data_dir):
    return cand_ops.person_history(Model(spark, data_dir).wide)


def party_swing(spark, data_dir, a=SWING_ELECTIONS[0], b=SWING_ELECTIONS[1], cd_cargo=SWING_OFFICE):
    m = Model(spark, data_dir)
    return analytics.party_swing(m.votes, m.candidacies, m.parties, a, b, cd_cargo)


def head_to_head(spark, data_dir, a=None, b=None):
    """Default pair: the two most voted presidential candidacies of the 2022 run-off."""
    m = Model(spark, data_dir)
    if a is None or b is None:
        top = _top_candidacies(m, 2, 2022, 2, 1)
        a, b = top[0], top[1]
    return analytics.head_to_head(m.votes, a, b)


def revenue_by_origin(spark, data_dir):
    return finance.revenue_by_origin(Model(spark, data_dir).revenues)


def expense_by_category(spark, data_dir):
    return finance.expense_by_category(Model(spark, data_dir).expenses)


def finance_totals(spark, data_dir):
    return Model(spark, data_dir).totals


def election_stats(spark, data_dir):
    m = Model(spark, data_dir)
    return analytics.election_stats(m.elections, m.candidacies, m.votes, m.turnout)


def top_municipalities(spark, data_dir):
    return analytics.top_municipalities(Model(spark, data_dir).votes)


def territory_results(spark, data_dir, election=None, cd_cargo=None):
    m = Model(spark, data_dir)
    return analytics.territory_results(m.votes, m.candidacies, election, cd_cargo)


def top_parties(spark, data_dir):
    m = Model(spark, data_dir)
    return analytics.top_parties(m.votes, m.candidacies)


def candidate_footprint(spark, data_dir):
    return analytics.candidate_footprint(Model(spark, data_dir).votes)


def coverage_report(spark, data_dir, ano=REPORT_YEAR):
    m = Model(spark, data_dir)
    return analytics.coverage_report(m.candidacies, m.votes, ano)


def reconcile_totals(spark, data_dir, ano=REPORT_YEAR, threshold=0.001):
    m = Model(spark, data_dir)
    return quality.reconcile_totals(m.candidacies, m.votes, m.t.cand_rows, m.t.zone_votes, ano, threshold)


def ingest_election_year(spark, data_dir, ano=REPORT_YEAR, store_root=None, salt=DEVELOPMENT_SALT):
    """Run one election year end to end into a table store and report each step.

    Without ``store_root`` a fresh store is made under the session's shared
    checkpoint folder (``spark.checkpoint.dir``).
    """
    store = _store(spark, store_root)
    return pipelines.report(spark, ano, pipelines.ingest_election_year(spark, data_dir, store, ano, salt, turnout=False))


def load_all_years(spark, data_dir, years=None, store_root=None, salt=DEVELOPMENT_SALT):
    """Load every election year, the territories and the census into one store
    (a fresh one as above), and report what each stored table holds."""
    store = _store(spark, store_root)
    pipelines.load_all_years(spark, data_dir, store, salt, years)
    return pipelines.report_tables(store)


def _store(spark: SparkSession, root: str | None) -> TableStore:
    return TableStore(spark, root or f"{checkpoint_root(spark)}/apura-store-{uuid.uuid4().hex}", only_writer=True)


# -------------------------------------------------------------- listings


def list_candidates(spark, data_dir, election=LISTED_ELECTION, **filters):
    m = Model(spark, data_dir)
    return listings.list_candidates(m.candidacies, m.shares, election, **filters)


def list_elections(spark, data_dir, ano=None, turno=None):
    return listings.list_elections(Model(spark, data_dir).elections, ano, turno)


def list_territories(spark, data_dir, uf=None, q=None):
    m = Model(spark, data_dir)
    terr = territories.ingest_territories(m.mesh, m.lines)[0]
    return listings.list_territories(terr, uf, q)


def list_sources(spark, data_dir):
    return listings.list_sources(Tables(spark, data_dir).load_ledger)


def list_versions(spark, data_dir, fonte=None, status=None):
    return listings.list_versions(Tables(spark, data_dir).load_ledger, fonte, status)


def latest_versions(spark, data_dir):
    return listings.latest_versions(Tables(spark, data_dir).load_ledger)


# -------------------------------------------------------- maps and exports


def boundary_features(spark, data_dir):
    m = Model(spark, data_dir)
    return territories.boundary_features(m.mesh, m.census)


def choropleth(spark, data_dir, election=MAP_ELECTION, cd_cargo=MAP_OFFICE, partido=None):
    m = Model(spark, data_dir)
    return analytics.choropleth(m.votes, m.candidacies, m.codes, territories.kept_mesh(m.mesh), election, cd_cargo, partido)


def section_rollup(spark, data_dir):
    return votes.section_rollup(Tables(spark, data_dir).section_votes)


def candidate_totals(spark, data_dir):
    return votes.candidate_totals(Tables(spark, data_dir).section_votes)


def publish_state_results(spark, data_dir, uf=STATE_MAP[0], office=STATE_MAP[1], turno=STATE_MAP[2]):
    t = Tables(spark, data_dir)
    return maps.publish_state_results(t.section_votes, t.mesh_features, uf, office, turno)[0]


def candidate_layer(spark, data_dir, uf=STATE_MAP[0], office=STATE_MAP[1], turno=STATE_MAP[2], ballot=None):
    """Default ballot: the state's most voted number for the office."""
    t = Tables(spark, data_dir)
    if ballot is None:
        top = maps.state_totals(t.section_votes, uf, office, turno).where(F.col("rank") == 1).select("nr_votavel").first()
        ballot = top["nr_votavel"] if top else ""
    matched = maps.publish_state_results(t.section_votes, t.mesh_features, uf, office, turno)[0]
    return maps.candidate_layer(matched, ballot)


def totals_export(spark, data_dir, uf=STATE_MAP[0], office=STATE_MAP[1], turno=STATE_MAP[2]):
    return maps.totals_export(Tables(spark, data_dir).section_votes, uf, office, turno)


def find_candidates(spark, data_dir, uf=STATE_MAP[0], office=STATE_MAP[1], turno=STATE_MAP[2], k=3):
    """For each search query, the ``k`` best-voted state candidates whose name
    contains the query text (an empty query matches every candidate)."""
    t = Tables(spark, data_dir)
    totals = maps.state_totals(t.section_votes, uf, office, turno).select("nr_votavel", "nome", "votos")
    q = t.search_queries.select("query_id", search.strip_space("q").alias("q"))
    fields = totals.select(F.col("nr_votavel").alias("id"), F.lit("nome").alias("kind"), F.col("nome").alias("text"))
    hits = search.substring_matches(q, fields, empty_matches_all=True).select(
        "query_id", F.col("id").alias("nr_votavel")
    )
    joined = hits.join(totals, "nr_votavel")
    ranked = analytics.top_k(joined, ["query_id"], [F.desc("votos"), F.asc("nr_votavel")], k)
    return ranked.select("query_id", "nr_votavel", "nome", "votos", "rank")


def export_candidates(spark, data_dir, **filters):
    m = Model(spark, data_dir)
    xw = territories.placeholder_crosswalk(m.lines, m.mesh)
    names = territories.kept_mesh(m.mesh).select(F.col("cd_mun").alias("codigo_ibge"), F.col("nm_mun").alias("_official"))
    muni = xw.join(names, "codigo_ibge", "left").select(
        "sg_uf", "cd_municipio", F.coalesce("_official", "nome").alias("municipio")
    )
    return profile.export_candidates(m.with_person, m.persons, m.shares, m.assets, muni, **filters)


def candidate_profile(spark, data_dir):
    m = Model(spark, data_dir, shared=True)
    return profile.candidate_profile(
        m.with_person,
        m.persons,
        m.parties,
        m.offices,
        cand_ops.other_candidacies(m.wide),
        finance.revenue_by_origin(m.revenues),
        finance.expense_by_category(m.expenses),
        m.totals,
        analytics.top_municipalities(m.votes),
        m.shares,
        territories.named_municipalities(m.codes, m.mesh),
    )


# ---------------------------------------------------------------- search


def build_search_documents(spark, data_dir):
    return Model(spark, data_dir).documents


def fuzzy_search(spark, data_dir):
    m = Model(spark, data_dir)
    return search.fuzzy_search(m.t.search_queries, m.search_documents)


def ranked_search(spark, data_dir):
    m = Model(spark, data_dir)
    return search.ranked_search(m.search_requests, m.detailed_documents)


def suggest_titles(spark, data_dir):
    m = Model(spark, data_dir)
    return search.suggest_titles(m.t.search_queries, m.search_index)


def global_search(spark, data_dir):
    m = Model(spark, data_dir)
    return search.global_search(m.search_requests, m.detailed_documents)


# -------------------------------------------------------------- planning


def campaign_scorecard(spark, data_dir):
    return planning.campaign_scorecard(Tables(spark, data_dir).campaign_items)


def goal_progress(spark, data_dir):
    return planning.goal_progress(Tables(spark, data_dir).campaign_items)


def territory_plan(spark, data_dir, candidacy=None):
    """Default candidacy: the most voted presidential candidacy of 2022, round 1."""
    m = Model(spark, data_dir)
    if candidacy is None:
        candidacy = _top_candidacies(m, 1, 2022, 1, 1)[0]
    ano, turno, sq = candidacy
    mine = m.votes.where(
        (F.col("ano_eleicao") == ano) & (F.col("nr_turno") == turno) & (F.col("sq_candidato") == sq) & (F.col("votos") > 0)
    )
    codes = mine.join(m.codes, "cd_municipio").select("codigo_ibge")
    return planning.territory_plan(m.t.campaign_items, codes)
