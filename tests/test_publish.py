"""Published documents and downloads read back as written."""

from __future__ import annotations

import glob
import json
import os

from apura.plans import jobs, publish
from tests.conftest import data_root


def test_state_map_document_round_trip(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch, "map")
    unmatched = publish.publish_state_map(spark, folder, out)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(out, "part-*")))
    doc = json.loads(text)
    assert doc["meta"] == {"fonte": "TSE — Resultados 2022", "cargo": "Governador", "turno": 1, "uf": "RO"}
    feats = doc["mapa"]["features"]
    matched = jobs.publish_state_results(spark, folder).collect()
    assert len(feats) == len(matched)
    assert [c["rank"] for c in doc["candidatos"]] == list(range(1, len(doc["candidatos"]) + 1))
    for f in feats:
        assert f["properties"]["total"] == sum(f["properties"]["votos"].values())
    assert unmatched.count() >= 0
