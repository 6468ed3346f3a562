"""Rivals: candidacies of one contest whose votes come from the same polling zones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.operators.common import top_k

MOST_RIVALS = 10
#: Candidacies that are compared with each other in one task, at most about twice as many.
BLOCK = 1024

_PAIRS = "contest string, sq_candidato string, rival_sq string, sobreposicao long, votos_rival long"


def _nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """Each candidacy's best rivals among those of the other block, or of its own where there is one."""
    members = rows.groupby("sq_candidato", as_index=False)[["block", "total"]].first()
    members = members.sort_values(["total", "sq_candidato"], ascending=[False, True], ignore_index=True)
    place = rows["sq_candidato"].map(pd.Series(members.index, members["sq_candidato"])).to_numpy()
    shared = np.zeros((len(members),) * 2, np.int64)
    share, x, y = rows["share"].to_numpy(), rows["x"].iat[0], rows["y"].iat[0]
    in_x, in_y = (rows["block"] == x).to_numpy(), (rows["block"] == y).to_numpy()
    for at in rows.groupby("zone").indices.values():
        one, other = at[in_x[at]], at[in_y[at]]
        shared[np.ix_(place[one], place[other])] += np.minimum.outer(share[one], share[other])
    if x != y:
        shared += shared.T
    np.fill_diagonal(shared, 0)
    # Members are in the order that decides between equal overlaps.
    best = np.argsort(-shared, axis=1, kind="stable")[:, :MOST_RIVALS]
    one, rank = np.nonzero(np.take_along_axis(shared, best, 1))
    other = best[one, rank]
    return pd.DataFrame(
        {
            "contest": rows["contest"].iat[0],
            "sq_candidato": members["sq_candidato"].to_numpy()[one],
            "rival_sq": members["sq_candidato"].to_numpy()[other],
            "sobreposicao": shared[one, other],
            "votos_rival": members["total"].to_numpy()[other],
        }
    )


def rival_candidacies(candidacies: DataFrame, zone_votes: DataFrame) -> DataFrame:
    """The ten rivals of each candidacy whose votes are spread most like its own.

    ``zone_votes`` has a candidacy's votes ``_v`` by municipality and zone. Each zone
    has a share of its candidacy's votes, in millionths; the overlap of two candidacies
    is the sum of the smaller shares. Equal overlaps go by the rival's votes, then its number.

    A contest is cut into blocks of candidacies, and each task compares two blocks and
    passes on the ten best per candidacy, so a large contest is spread over many
    tasks and pairs are never written out.
    """
    key = ["ano_eleicao", "nr_turno", "sq_candidato"]
    totals = zone_votes.groupBy(*key).agg(F.sum("_v").alias("total"))
    place = F.when(F.col("cd_municipio").isNull(), F.col("sg_uf"))
    contest = F.to_json(F.struct("ano_eleicao", "nr_turno", "cd_tipo_eleicao", "cd_cargo", "cd_municipio", place.alias("uf")))
    members = candidacies.select(*key, "cd_tipo_eleicao", contest.alias("contest")).join(totals, key)
    blocks = members.groupBy("contest").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    members = members.join(blocks, "contest").withColumn("block", F.pmod(F.hash("sq_candidato"), "_blocks"))
    zones = zone_votes.select(*key, F.to_json(F.struct("cd_municipio", "nr_zona")).alias("zone"), "_v")
    shares = (
        members.join(zones, key)
        .withColumn("share", F.expr("1000000 * _v div total"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select("contest", F.least("block", "_other").alias("x"), F.greatest("block", "_other").alias("y"), "block", "sq_candidato", "total", "zone", "share")
    )
    best = shares.groupBy("contest", "x", "y").applyInPandas(_nearest, _PAIRS)
    order = [F.desc("sobreposicao"), F.desc("votos_rival"), F.asc("rival_sq")]
    ranked = top_k(best, ["contest", "sq_candidato"], order, MOST_RIVALS)
    election = members.select("contest", "ano_eleicao", "nr_turno", "cd_tipo_eleicao", "sq_candidato")
    return ranked.join(election, ["contest", "sq_candidato"]).select(
        "ano_eleicao", "nr_turno", "cd_tipo_eleicao", "sq_candidato", "rival_sq", "sobreposicao", "votos_rival", "rank"
    )
