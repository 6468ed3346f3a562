"""Campaign boards: goals, actions and territory plans per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.operators.common import null_safe_join


def _filled(c: str):
    """Not null and not empty (white space counts as text)."""
    return F.col(c).isNotNull() & (F.length(c) > 0)


def _not_blank(c: str):
    return F.col(c).isNotNull() & (F.length(F.trim(c)) > 0)


def campaign_scorecard(items: DataFrame) -> DataFrame:
    """Goal and achieved sums, gap, open actions, owners and a readiness score:
    35 for any goal, 25 for a goal with an owner, 20 for any action, 20 for a
    finished action."""
    goal = F.col("tipo_item") == "meta"
    action = F.col("tipo_item") == "acao"
    g = items.groupBy("campaign_id").agg(
        F.sum(F.when(goal, F.coalesce("meta", F.lit(0))).otherwise(0)).cast("long").alias("meta_total"),
        F.sum(F.when(goal, F.coalesce("realizado", F.lit(0))).otherwise(0)).cast("long").alias("realizado_total"),
        F.count_if(action & ~F.coalesce(F.col("concluido"), F.lit(False))).cast("long").alias("open_actions"),
        F.count_distinct(F.when(goal & _filled("responsavel"), F.col("responsavel"))).cast("long").alias("owners"),
        F.bool_or(goal).alias("_has_goal"),
        F.bool_or(goal & _filled("responsavel")).alias("_has_owner"),
        F.bool_or(action).alias("_has_action"),
        F.bool_or(action & F.coalesce(F.col("concluido"), F.lit(False))).alias("_has_done"),
    )
    score = (
        F.when(F.col("_has_goal"), 35).otherwise(0)
        + F.when(F.col("_has_owner"), 25).otherwise(0)
        + F.when(F.col("_has_action"), 20).otherwise(0)
        + F.when(F.col("_has_done"), 20).otherwise(0)
    )
    return g.select(
        "campaign_id",
        "meta_total",
        "realizado_total",
        F.greatest(F.lit(0), F.col("meta_total") - F.col("realizado_total")).cast("long").alias("gap"),
        "open_actions",
        "owners",
        score.cast("int").alias("score"),
    )


def goal_progress(items: DataFrame) -> DataFrame:
    """Valid goals (named municipality and state, goal above zero) with progress
    ``min(100, 100 * achieved / goal)``."""
    g = items.where(
        (F.col("tipo_item") == "meta") & _not_blank("municipio") & _not_blank("uf") & (F.col("meta") > 0)
    )
    realizado = F.coalesce(F.col("realizado"), F.lit(0))
    return g.select(
        "campaign_id",
        "item_id",
        "municipio",
        "uf",
        "meta",
        F.col("realizado"),
        F.least(F.lit(100.0), F.lit(100.0) * realizado / F.col("meta")).cast("double").alias("progresso"),
    )


def territory_plan(items: DataFrame, footprint_codes: DataFrame) -> DataFrame:
    """Every campaign against every official code where the candidacy has votes,
    with that campaign's latest plan for the code (default priority ``media``).

    ``footprint_codes`` holds the official codes of one candidacy's footprint,
    at most one per municipality of the country. They are gathered into one
    array (a one-row, size-bounded broadcast side) and exploded next to each
    campaign, so the pairing runs in parallel over the campaigns.
    """
    plans = items.where(F.col("tipo_item") == "plano")
    latest = plans.groupBy("campaign_id", "codigo_ibge").agg(
        F.max_by(
            F.struct("prioridade", "objetivo", "descricao", "revisado"), F.struct("criado_em", "item_id")
        ).alias("_p")
    )
    codes = footprint_codes.agg(F.collect_set("codigo_ibge").alias("_codes")).withColumn("_one", F.lit(1))
    campaigns = items.select("campaign_id").distinct().withColumn("_one", F.lit(1))
    pairs = campaigns.join(F.broadcast(codes), "_one").select(
        "campaign_id", F.explode("_codes").alias("codigo_ibge")
    )
    out = null_safe_join(pairs, latest, ["campaign_id", "codigo_ibge"], "left")
    has_plan = _not_blank("_p.objetivo") | _not_blank("_p.descricao")
    return out.select(
        "campaign_id",
        "codigo_ibge",
        F.coalesce(F.col("_p.prioridade"), F.lit("media")).alias("prioridade"),
        F.coalesce(has_plan, F.lit(False)).alias("has_plan"),
        F.coalesce(F.col("_p.revisado"), F.lit(False)).alias("revisado"),
    )
