"""Zipped shapefile round trip. The shapefile is written here with made-up
polygons and attributes."""

from __future__ import annotations

import json
import os
import struct
import zipfile

import pytest

from apura.sources import shapefile

OUTER = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]  # clockwise
HOLE = [(0.2, 0.2), (0.4, 0.2), (0.4, 0.4), (0.2, 0.4), (0.2, 0.2)]  # counter-clockwise
SECOND = [(2.0, 2.0), (2.0, 3.0), (3.0, 3.0), (3.0, 2.0), (2.0, 2.0)]


def shp_bytes(records):
    body = b""
    for i, rings in enumerate(records, 1):
        pts = [p for r in rings for p in r]
        parts, k = [], 0
        for r in rings:
            parts.append(k)
            k += len(r)
        content = (
            struct.pack("<i", 5)
            + struct.pack("<4d", 0, 0, 0, 0)
            + struct.pack("<ii", len(rings), len(pts))
            + struct.pack(f"<{len(parts)}i", *parts)
            + b"".join(struct.pack("<dd", x, y) for x, y in pts)
        )
        body += struct.pack(">ii", i, len(content) // 2) + content
    header = struct.pack(">i", 9994) + b"\0" * 20 + struct.pack(">i", (100 + len(body)) // 2)
    header += struct.pack("<ii", 1000, 5) + struct.pack("<8d", *[0.0] * 8)
    return header + body


def dbf_bytes(fields, rows, encoding):
    header_len = 32 + 32 * len(fields) + 1
    rec_len = 1 + sum(n for _, _, n in fields)
    out = bytes([3, 99, 1, 1]) + struct.pack("<IHH", len(rows), header_len, rec_len) + b"\0" * 20
    for name, kind, n in fields:
        out += name.encode().ljust(11, b"\0") + kind.encode() + b"\0" * 4 + bytes([n, 0]) + b"\0" * 14
    out += b"\r"
    for r in rows:
        out += b" " + b"".join(str(v).encode(encoding).ljust(n)[:n] for v, (_, _, n) in zip(r, fields))
    return out + b"\x1a"


def write_archive(path, prj="GEOGCS[\"SIRGAS 2000\"]"):
    fields = [("CD_MUN", "C", 7), ("NM_MUN", "C", 40), ("SIGLA_UF", "C", 2), ("AREA_KM2", "N", 12)]
    rows = [("1100015", "Alta Floresta D'Oeste", "RO", "7067.127"), ("1100023", "Ariquemes", "RO", "4426.571")]
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("RO_Municipios_2022.shp", shp_bytes([[OUTER, HOLE], [SECOND]]))
        zf.writestr("RO_Municipios_2022.dbf", dbf_bytes(fields, rows, "utf-8"))
        zf.writestr("RO_Municipios_2022.cpg", "UTF-8")
        zf.writestr("RO_Municipios_2022.prj", prj)


def test_shapefile_archive_to_mesh_rows(spark, scratch):
    write_archive(os.path.join(scratch, "RO.zip"))
    rows = sorted(shapefile.read_shapefile_mesh(spark, scratch).collect(), key=lambda r: r["cd_mun"])
    assert [(r["cd_mun"], r["nm_mun"], r["sigla_uf"], r["area_km2"]) for r in rows] == [
        ("1100015", "Alta Floresta D'Oeste", "RO", 7067.127),
        ("1100023", "Ariquemes", "RO", 4426.571),
    ]
    first = json.loads(rows[0]["geometry"])
    assert first["type"] == "MultiPolygon" and len(first["coordinates"]) == 1 and len(first["coordinates"][0]) == 2
    assert json.loads(rows[1]["geometry"])["coordinates"][0][0][0] == [2.0, 2.0]


def test_projected_shapefile_is_rejected(spark, scratch):
    write_archive(os.path.join(scratch, "RO.zip"), prj='PROJCS["SIRGAS 2000 / UTM zone 20S"]')
    with pytest.raises(Exception, match="projected"):
        shapefile.read_shapefile_mesh(spark, scratch).collect()
