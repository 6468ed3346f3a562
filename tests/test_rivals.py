"""Rival candidacies against a plain comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from apura.operators import rivals


def test_rivals_equal_all_pairs_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(rivals, "BLOCK", 128)
    rng = random.Random(4)
    contests = {"A": 400, "B": 3, "C": 1}
    cands = [(2022, 1, "2", f"{uf}{i}", 7, None, uf) for uf, n in contests.items() for i in range(n)]
    votes = [
        (2022, 1, sq, rng.choice(["1", None]), zone, rng.randint(1, 9))
        for *_, sq, _, _, _ in cands
        for zone in rng.sample(["1", "2", "3", "4", None], rng.randint(1, 3))
    ]
    got = rivals.rival_candidacies(
        spark.createDataFrame(cands, "ano_eleicao int, nr_turno int, cd_tipo_eleicao string, sq_candidato string, cd_cargo int, cd_municipio string, sg_uf string"),
        spark.createDataFrame(votes, "ano_eleicao int, nr_turno int, sq_candidato string, cd_municipio string, nr_zona string, _v long"),
    ).collect()

    spread = defaultdict(dict)
    for _, _, sq, mun, zone, v in votes:
        spread[sq][mun, zone] = v
    total = {sq: sum(z.values()) for sq, z in spread.items()}
    share = {sq: {z: 1000000 * v // total[sq] for z, v in zones.items()} for sq, zones in spread.items()}
    want = set()
    for a in share:
        found = [(-sum(min(s, share[b][z]) for z, s in share[a].items() if z in share[b]), -total[b], b) for b in share if b != a and b[0] == a[0]]
        want |= {(a, b, -o, -v, r) for r, (o, v, b) in enumerate(sorted(f for f in found if f[0])[:10], 1)}
    assert {(r.sq_candidato, r.rival_sq, r.sobreposicao, r.votos_rival, r["rank"]) for r in got} == want
    assert len(got) == len(want)
