"""Comparisons, histories and map layers against rows worked out by hand. All names are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from apura.operators import candidacies, territories

VOTES = "ano_eleicao int, nr_turno int, sq_candidato string, cd_municipio string, cd_cargo int, votos long"


@pytest.fixture(scope="module")
def votes(spark):
    return spark.createDataFrame(
        [
            (2022, 1, "a", "1", 1, 10), (2022, 1, "b", "1", 1, 4), (2022, 1, "a", "2", 1, 3), (2022, 1, "b", "3", 1, 9), (2022, 1, "a", None, 1, 6),
            (2022, 2, "a", "1", 1, 99), (2018, 1, "a", "1", 1, 99), (2022, 1, "c", "1", 3, 99),
        ],
        VOTES,
    )


def test_boundary_features_need_a_geometry(spark):
    mesh = spark.createDataFrame(
        [("3500001", "São João", "SP", 1.0, "{1}"), ("3500002", "Ilha", "SP", 1.0, "{2}"), ("3500003", "Vazia", "SP", 1.0, " "), ("99", "Lago", "SP", 1.0, "{4}")],
        "cd_mun string, nm_mun string, sigla_uf string, area_km2 double, geometry string",
    )
    census = spark.createDataFrame([("3500001", 900)], "codigo_ibge string, populacao long")
    rows = {tuple(r) for r in territories.boundary_features(mesh, census).collect()}
    assert rows == {("3500001", "São João", "SP", 900, "{1}"), ("3500002", "Ilha", "SP", None, "{2}")}


def test_person_history_is_newest_first(spark):
    born = dt.date(1970, 2, 1)
    rows = [
        (2018, 1, "2", "5", None, "Ana Só", born), (2022, 1, "2", "7", None, "ANA SO", born), (2022, 2, "2", "7", None, "ANA SO", born),
        (2022, 1, "1", "8", None, "ANA SO", born), (2022, 1, "2", "9", None, "ANA SO", None), (2022, 1, "2", "6", "h", "ANA SO", born),
    ]
    table = spark.createDataFrame(
        [(*r, "X", "P", None) for r in rows],
        "ano_eleicao int, nr_turno int, cd_tipo_eleicao string, sq_candidato string, cpf_hash string, nome string, nascimento date, ds_cargo string, sg_partido string, situacao string",
    )
    found = {(r.person_key, r.ano_eleicao, r.nr_turno, r.cd_tipo_eleicao, r.sq_candidato, r.rank) for r in candidacies.person_history(table).collect()}
    ana = "ANA SO|1970-02-01"
    assert found == {
        (ana, 2022, 2, "2", "7", 1), (ana, 2022, 1, "1", "8", 2), (ana, 2022, 1, "2", "7", 3), (ana, 2018, 1, "2", "5", 4), ("sq:2022:9", 2022, 1, "2", "9", 1), ("h", 2022, 1, "2", "6", 1),
    }
