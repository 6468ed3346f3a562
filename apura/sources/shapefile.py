"""Zipped polygon shapefiles (boundary meshes) read into the mesh table.

Each archive is decoded by one task (``mapInPandas`` over the ``binaryFile``
listing): the ``.shp`` polygons become GeoJSON MultiPolygon text, the
``.dbf`` attributes give code, name, state and area (exact header names,
case-insensitive), the ``.cpg`` names the text encoding (Latin-1 otherwise),
and a ``.prj`` describing a projected coordinate system is rejected, since the
mesh must be in longitude/latitude.
"""

from __future__ import annotations

import io
import json
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESH_FIELDS = {"cd_mun": "CD_MUN", "nm_mun": "NM_MUN", "sigla_uf": "SIGLA_UF", "area_km2": "AREA_KM2"}

MESH_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("registro", T.LongType()),
        T.StructField("cd_mun", T.StringType()),
        T.StructField("nm_mun", T.StringType()),
        T.StructField("sigla_uf", T.StringType()),
        T.StructField("area_km2", T.DoubleType()),
        T.StructField("geometry", T.StringType()),
    ]
)

POLYGON_TYPES = {5, 15, 25}  # polygon, polygon Z, polygon M


class ProjectedCoordinatesError(ValueError):
    pass


def _signed_area(ring: list[tuple[float, float]]) -> float:
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:])) / 2.0


def polygons(shp: bytes) -> Iterator[tuple[int, str | None]]:
    """``(record number, GeoJSON geometry or None)`` for each record.

    Clockwise rings start a polygon; counter-clockwise rings are holes of the
    polygon before them (the shapefile ring convention).
    """
    pos = 100
    while pos + 8 <= len(shp):
        number, words = struct.unpack(">ii", shp[pos : pos + 8])
        content = shp[pos + 8 : pos + 8 + 2 * words]
        pos += 8 + 2 * words
        kind = struct.unpack("<i", content[:4])[0] if len(content) >= 4 else 0
        if kind not in POLYGON_TYPES:
            yield number, None
            continue
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", content[44 : 44 + 4 * n_parts]))
        start = 44 + 4 * n_parts
        pts = [struct.unpack("<dd", content[start + 16 * i : start + 16 * i + 16]) for i in range(n_points)]
        bounds = parts + [n_points]
        polys: list[list[list[list[float]]]] = []
        for a, b in zip(bounds, bounds[1:]):
            ring = pts[a:b]
            coords = [[x, y] for x, y in ring]
            if _signed_area(ring) < 0 or not polys:
                polys.append([coords])
            else:
                polys[-1].append(coords)
        yield number, json.dumps({"type": "MultiPolygon", "coordinates": polys}, separators=(",", ":"))


def dbf_records(dbf: bytes, encoding: str) -> Iterator[dict[str, str | None]]:
    """Attribute rows of a dBASE table, values as stripped text (deleted rows skipped)."""
    n_records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and dbf[pos] != 0x0D:
        name = dbf[pos : pos + 11].split(b"\x00", 1)[0].decode("ascii").strip()
        fields.append((name, dbf[pos + 16]))
        pos += 32
    for i in range(n_records):
        rec = dbf[header_len + i * record_len : header_len + (i + 1) * record_len]
        if not rec or rec[:1] == b"*":
            continue
        out, off = {}, 1
        for name, length in fields:
            text = rec[off : off + length].decode(encoding, errors="replace").strip()
            out[name.upper()] = text or None
            off += length
        yield out


def _decode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                names = {n.lower(): n for n in zf.namelist()}
                for low, name in names.items():
                    if not low.endswith(".shp"):
                        continue
                    stem = low[:-4]
                    prj = names.get(stem + ".prj")
                    if prj and zf.read(prj).decode("latin-1").lstrip().upper().startswith("PROJCS"):
                        raise ProjectedCoordinatesError(f"{path}:{name} uses projected coordinates")
                    cpg = names.get(stem + ".cpg")
                    encoding = zf.read(cpg).decode("ascii").strip() if cpg else "latin-1"
                    attrs = list(dbf_records(zf.read(names[stem + ".dbf"]), encoding)) if stem + ".dbf" in names else []
                    rows = []
                    for i, (number, geometry) in enumerate(polygons(zf.read(name))):
                        a = attrs[i] if i < len(attrs) else {}
                        area = a.get(MESH_FIELDS["area_km2"])
                        rows.append(
                            {
                                "arquivo": f"{path.rsplit('/', 1)[-1]}/{name}",
                                "registro": number,
                                "cd_mun": a.get(MESH_FIELDS["cd_mun"]),
                                "nm_mun": a.get(MESH_FIELDS["nm_mun"]),
                                "sigla_uf": a.get(MESH_FIELDS["sigla_uf"]),
                                "area_km2": float(area) if area not in (None, "") else None,
                                "geometry": geometry,
                            }
                        )
                    if rows:
                        yield pd.DataFrame(rows, columns=[f.name for f in MESH_SCHEMA.fields])


def read_shapefile_mesh(spark: SparkSession, path: str) -> DataFrame:
    """Mesh rows (code, name, state, area, GeoJSON geometry) from the zipped
    shapefiles under ``path``; one task per archive."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "content")
    n = max(1, files.select("path").count())
    return files.repartition(n, "path").mapInPandas(_decode_archives, MESH_SCHEMA)
