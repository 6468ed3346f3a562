"""Writers of published outputs: CSV downloads, JSON records and envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_csv(df: DataFrame, path: str, sep: str = ",", bom: bool | None = None) -> None:
    """CSV with a header, UTF-8. With ``,`` the header starts with a byte-order
    mark (spreadsheet programs then read UTF-8); the ``;`` variant has none.
    The mark is written as a prefix of the first column name."""
    with_bom = (sep == ",") if bom is None else bom
    out = df
    if with_bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("errorifexists").option("header", True).option("sep", sep).option("encoding", "UTF-8").csv(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per line."""
    df.write.mode("errorifexists").json(path)


def json_envelopes(df: DataFrame, group: list[str], source: str) -> DataFrame:
    """One ``{data, total, fonte}`` document per group.

    Each group's rows are gathered into one array, so use groups whose size is
    bounded (for example one election and state); the whole table is never
    gathered into a single document.
    """
    cols = [c for c in df.columns]
    return df.groupBy(*group).agg(
        F.to_json(
            F.struct(
                F.collect_list(F.struct(*cols)).alias("data"),
                F.count(F.lit(1)).alias("total"),
                F.lit(source).alias("fonte"),
            )
        ).alias("value")
    )


def write_json_envelopes(df: DataFrame, path: str, group: list[str], source: str) -> None:
    json_envelopes(df, group, source).select("value").write.mode("errorifexists").text(path)
