"""Votes, income and population by place, on small tables worked out by hand.
Names, codes and votes are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

from apura.operators import  territories
from apura.plans import jobs
from tests.conftest import data_root

MESH = "cd_mun string, nm_mun string, sigla_uf string, area_km2 double, geometry string"


def test_map_codes_are_unique_on_odd_rows(spark):
    codes = [r["codigo_ibge"] for r in jobs.publish_state_results(spark, os.path.join(data_root(), "odd")).select("codigo_ibge").collect()]
    assert len(codes) == len(set(codes))


def test_territory_profile(spark):
    mesh = spark.createDataFrame([("1100001", "Um", "RO", 4.0, None), ("1100002", "Dois", "RO", 0.0, None), ("11", "RO", "RO", 9.0, None)], MESH)
    census = spark.createDataFrame([("1100001", 10, 3, Decimal("5.50")), ("1100002", 8, None, None)], "codigo_ibge string, populacao long, domicilios long, renda_media decimal(10,2)")
    turnout = spark.createDataFrame(
        [(2020, 1, "RO", "1", 5), (2022, 1, "RO", "1", 6), (2022, 2, "RO", "1", None), (2018, 1, "RO", "2", 3), (2022, 1, "RO", "3", 99)],
        "ano_eleicao int, nr_turno int, sg_uf string, cd_municipio string, aptos long",
    )
    resolved = spark.createDataFrame(
        [("RO", "1", "1100001", True), ("RO", "2", "1100001", True), ("RO", "2", "1100002", True), ("RO", "3", None, False)],
        "sg_uf string, cd_municipio string, codigo_ibge string, matched boolean",
    )
    rows = {r["codigo_ibge"]: r for r in territories.territory_profile(mesh, census, turnout, resolved).collect()}
    assert set(rows) == {"1100001", "1100002"}
    assert (rows["1100001"]["densidade_demografica"], rows["1100001"]["eleitorado"]) == (2.5, 9)
    assert (rows["1100002"]["area_km2"], rows["1100002"]["densidade_demografica"], rows["1100002"]["eleitorado"]) == (None, None, None)
    assert territories.territory_profile(mesh, census, turnout, resolved, "9999999").count() == 0


def test_profile_names_its_places(spark, sf0001):
    profiles = jobs.candidate_profile(spark, sf0001)
    names = {r["cd_mun"]: r["nm_mun"] for r in spark.read.parquet(os.path.join(sf0001, "mesh_features.parquet")).select("cd_mun", "nm_mun").collect()}
    rows = profiles.select("candidatura", "territorio", "top_municipios").collect()
    assert len(rows) == jobs.ingest_candidacies(spark, sf0001).count()
    top = [t for r in rows for t in r["top_municipios"]]
    assert any(t["codigo_ibge"] for t in top)
    assert all(names.get(x["codigo_ibge"]) == x["nome"] for x in [*top, *(r["territorio"] for r in rows)])
    assert all(r["territorio"]["uf"] == r["candidatura"]["sg_uf"] for r in rows)
