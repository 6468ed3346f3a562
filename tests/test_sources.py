"""Round trips through the raw-file readers and the output writers, in a
fresh folder per test. File contents are made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import json
import os
import zipfile

from apura.sources import files, sinks

HEADER = '"ANO_ELEICAO";"SQ_CANDIDATO";"NM_CANDIDATO";"EXTRA"\n'
BODY = '"2022";"100";"JOÃO D\'ÁVILA";"x"\n"2022";"101";"ANA ""ZICA""; FILHA";"y"\n'


def test_delimited_files_and_archives_keep_member_and_line(spark, scratch):
    plain = os.path.join(scratch, "in", "consulta_cand_2022_RO.csv")
    os.makedirs(os.path.dirname(plain))
    with open(plain, "wb") as fh:
        fh.write((HEADER + BODY).encode("latin-1"))
    archive = os.path.join(scratch, "in", "consulta_cand_2022.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("consulta_cand_2022_AC.csv", (HEADER + BODY).encode("latin-1"))
        zf.writestr("consulta_cand_2022_BR.csv", (HEADER + BODY).encode("latin-1"))
        zf.writestr("leiame.pdf", b"%PDF")
    df = files.read_official_files(
        spark, os.path.join(scratch, "in"), ["ano_eleicao", "sq_candidato", "nm_candidato", "ds_cargo"],
        pattern="consulta_cand", exclude="_BR.csv",
    )
    rows = sorted((r["arquivo"], r["linha"], r["sq_candidato"], r["nm_candidato"], r["ds_cargo"]) for r in df.collect())
    assert rows == [
        ("consulta_cand_2022_AC.csv", 2, "100", "JOÃO D'ÁVILA", None),
        ("consulta_cand_2022_AC.csv", 3, "101", 'ANA "ZICA"; FILHA', None),
        ("consulta_cand_2022_RO.csv", 2, "100", "JOÃO D'ÁVILA", None),
        ("consulta_cand_2022_RO.csv", 3, "101", 'ANA "ZICA"; FILHA', None),
    ]


def test_file_manifest_hashes_whole_files(spark, scratch):
    path = os.path.join(scratch, "a.bin")
    data = os.urandom(4096)
    with open(path, "wb") as fh:
        fh.write(data)
    row = files.file_manifest(spark, scratch).first()
    assert row["hash_arquivo"] == hashlib.sha256(data).hexdigest() and row["tamanho_bytes"] == 4096


def test_geojson_and_census_readers(spark, scratch):
    gj = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"codarea": "1100015"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[-60.1, -12.0], [-60.0, -12.0], [-60.0, -11.9], [-60.1, -12.0]]]]}},
    ]}
    with open(os.path.join(scratch, "mesh.json"), "w") as fh:
        json.dump(gj, fh)
    mesh = files.read_geojson_mesh(spark, os.path.join(scratch, "mesh.json")).collect()
    assert mesh[0]["cd_mun"] == "1100015"
    assert json.loads(mesh[0]["geometry"])["type"] == "MultiPolygon"
    doc = {"lote": 1, "variavel": "populacao_residente", "unidade": "Pessoas", "resultados": [
        {"classificacoes": [], "series": [{"localidade": {"id": "1100015", "nome": "X"}, "serie": {"2022": "123"}}]}]}
    with open(os.path.join(scratch, "census.json"), "w") as fh:
        json.dump(doc, fh)
    census = files.read_census_responses(spark, os.path.join(scratch, "census.json")).first()
    assert census["resultados"][0]["series"][0]["serie"]["2022"] == "123"


def test_csv_with_bom_and_json_envelopes(spark, scratch):
    df = spark.createDataFrame([("Ana", 10, "RO"), ("Zé", 5, "RO"), ("Bia", 7, "AC")], "candidato string, votos long, uf string")
    out = os.path.join(scratch, "csv")
    sinks.write_csv(df, out)
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*.csv"))))
    assert text.startswith(b"\xef\xbb\xbfcandidato,votos,uf")
    semi = os.path.join(scratch, "semi")
    sinks.write_csv(df, semi, sep=";")
    first = open(sorted(glob.glob(os.path.join(semi, "part-*.csv")))[0], "rb").read()
    assert first.startswith(b"candidato;votos;uf")
    env = {json.loads(r["value"])["data"][0]["uf"]: json.loads(r["value"]) for r in sinks.json_envelopes(df, ["uf"], "TSE").collect()}
    assert env["RO"]["total"] == 2 and env["AC"]["fonte"] == "TSE"
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 3
