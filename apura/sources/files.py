"""Readers of raw published files under a path: delimited text, ZIP archives, JSON, GeoJSON.

Delimited files keep every field as text (cleaning happens in the operators), and
each record carries its archive member ``arquivo`` and its number ``linha`` (the
header is 1), which decide "first" and "last" values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apura.sources import landed


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as rows of ``caminho`` and ``conteudo``."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("caminho"), F.col("content").alias("conteudo"))


def read_official_files(
    spark: SparkSession, path: str, columns: list[str], pattern: str = "", exclude: str | None = None, member_prefix: str | None = None
) -> DataFrame:
    """Text table of the given (lower-case) columns from delimited files or archives under ``path``.

    Only members whose name contains ``pattern`` (case-insensitive) are read,
    and those containing ``exclude`` are skipped (for example the national
    roll-up member). Columns absent from a file are null; extra columns are
    dropped, so the output schema never varies.
    """
    records = landed.read_official_files(landed_files(spark, path), pattern)
    if exclude:
        records = records.where(~F.contains(F.lower("membro"), F.lit(exclude.lower())))
    arquivo = F.concat(F.lit(f"{member_prefix}/"), "membro") if member_prefix else F.col("membro")
    named = F.transform_keys("valores", lambda k, _: F.lower(F.trim(k)))
    rows = records.select(arquivo.alias("arquivo"), "linha", named.alias("valores"))
    return rows.select("arquivo", "linha", *[F.try_element_at("valores", F.lit(c)).alias(c) for c in columns])


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Hash, size, first path of the same content and number of members of every file under ``path``."""
    return landed.file_manifest(landed_files(spark, path))


CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("lote", T.LongType()),
        T.StructField("variavel", T.StringType()),
        T.StructField("unidade", T.StringType()),
        T.StructField(
            "resultados",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("classificacoes", T.ArrayType(T.StringType())),
                        T.StructField(
                            "series",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField(
                                            "localidade",
                                            T.StructType(
                                                [T.StructField("id", T.StringType()), T.StructField("nome", T.StringType())]
                                            ),
                                        ),
                                        T.StructField("serie", T.MapType(T.StringType(), T.StringType())),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def read_census_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed census API responses (one JSON document per file) with an explicit schema."""
    return spark.read.schema(CENSUS_SCHEMA).option("multiLine", True).json(path)


def read_localities(spark: SparkSession, path: str) -> DataFrame:
    """Municipality list documents -> ``(codigo_ibge, nome, uf)``; the state is
    nested under micro- and meso-region."""
    schema = (
        "id long, nome string, microrregiao struct<mesorregiao: struct<UF: struct<sigla: string>>>"
    )
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return df.select(
        F.col("id").cast("string").alias("codigo_ibge"),
        "nome",
        F.col("microrregiao.mesorregiao.UF.sigla").alias("uf"),
    )


def read_geojson_mesh(spark: SparkSession, path: str, code_property: str = "codarea") -> DataFrame:
    """FeatureCollection files -> ``(cd_mun, geometry)`` with the geometry kept
    as GeoJSON text (declared as a string, Spark keeps the raw JSON)."""
    schema = "features array<struct<properties: map<string,string>, geometry: string>>"
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    f = df.select(F.explode("features").alias("f"))
    return f.select(F.col("f.properties").getItem(code_property).alias("cd_mun"), F.col("f.geometry").alias("geometry"))
