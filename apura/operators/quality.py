"""Reconciliation of stored tables against the source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.functions import clean_text, parse_int
from apura.operators.common import null_safe_join
from apura.operators.votes import NATIONAL_MEMBER_SUFFIX
from apura.sources.tables import distinct_lines

GROUP = ["cd_cargo", "sg_uf"]


def _by_group_and_overall(df: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate per (office, state) and overall in one pass (two grouping
    sets); ``_all`` marks the overall row so it never collides with a group
    whose keys are null."""
    sets = [[F.col(c) for c in GROUP], []]
    return df.groupingSets(sets, *[F.col(c) for c in GROUP]).agg(
        *aggs, (F.grouping_id() > 0).alias("_all")
    )


def stored_totals(candidacies: DataFrame, votes: DataFrame, ano: int) -> DataFrame:
    """Distinct candidacies and votes per (office, state) as stored for a year,
    plus the overall row (distinct candidacies overall, not a sum of groups)."""
    c = _by_group_and_overall(
        candidacies.where(F.col("ano_eleicao") == ano), F.count_distinct("sq_candidato").alias("stored_candidacies")
    )
    v = _by_group_and_overall(
        votes.where(F.col("ano_eleicao") == ano), F.sum(F.coalesce("votos", F.lit(0))).alias("stored_votes")
    )
    return null_safe_join(c, v, [*GROUP, "_all"], "full")


def source_totals(cand_raw: DataFrame, vote_raw: DataFrame, ano: int) -> DataFrame:
    """The same totals straight from the raw lines (national roll-ups skipped,
    repeated lines once), with the number of source lines of each group."""
    cl = cand_raw.select(
        parse_int("ano_eleicao").alias("ano"),
        parse_int("cd_cargo").alias("cd_cargo"),
        clean_text("sg_uf").alias("sg_uf"),
        clean_text("sq_candidato").alias("sq"),
    ).where(F.col("ano") == ano)
    c = _by_group_and_overall(
        cl, F.count_distinct("sq").alias("source_candidacies"), F.count(F.lit(1)).alias("_cand_lines")
    )
    vl = distinct_lines(vote_raw.where(~F.col("arquivo").endswith(NATIONAL_MEMBER_SUFFIX))).select(
        parse_int("ano_eleicao").alias("ano"),
        parse_int("cd_cargo").alias("cd_cargo"),
        clean_text("sg_uf").alias("sg_uf"),
        F.coalesce(parse_int("qt_votos_nominais", "long"), F.lit(0)).alias("qt"),
    ).where(F.col("ano") == ano)
    v = _by_group_and_overall(vl, F.sum("qt").alias("source_votes"), F.count(F.lit(1)).alias("_vote_lines"))
    return null_safe_join(c, v, [*GROUP, "_all"], "full")


def _within(stored, source, threshold: float):
    th = F.lit(str(threshold)).cast("decimal(20,10)")
    return F.abs(stored - source).cast("decimal(38,10)") <= th * F.greatest(source, F.lit(1)).cast("decimal(38,10)")


def reconcile_totals(
    candidacies: DataFrame,
    votes: DataFrame,
    cand_raw: DataFrame,
    vote_raw: DataFrame,
    ano: int,
    threshold: float = 0.001,
) -> DataFrame:
    """Stored vs source candidacy counts and votes per (office, state) and
    overall, each with a verdict. A group passes when both relative
    differences are within ``threshold``; with no source lines for the year the
    verdict is null (unverified)."""
    both = null_safe_join(stored_totals(candidacies, votes, ano), source_totals(cand_raw, vote_raw, ano), [*GROUP, "_all"], "full")
    cols = ["stored_candidacies", "source_candidacies", "stored_votes", "source_votes"]
    lines = F.coalesce(F.col("_cand_lines"), F.lit(0)) + F.coalesce(F.col("_vote_lines"), F.lit(0))
    # One row per group plus one overall row: the "any source line" flag is a
    # window over this small result, not over the facts.
    has_source = F.max(F.when(F.col("_all"), lines)).over(Window.partitionBy()) > 0
    out = both.select(
        *GROUP, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols], has_source.alias("_has")
    )
    ok = _within(F.col("stored_candidacies"), F.col("source_candidacies"), threshold) & _within(
        F.col("stored_votes"), F.col("source_votes"), threshold
    )
    return out.select(*GROUP, *cols, F.when(F.coalesce(F.col("_has"), F.lit(False)), ok).alias("passed"))
