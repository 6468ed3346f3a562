"""Reading the landed tables.

Every raw table is read from ``{data_dir}/{name}.parquet``; callers pass the
folder, nothing here knows where data lives. Raw electoral tables carry the
archive member path ``arquivo`` and the 1-based line ``linha``: together they
give file order, which decides "first" and "last" in every merge.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_ELECTORAL = [
    "cand_rows",
    "zone_votes",
    "section_votes",
    "zone_turnout",
    "asset_rows",
    "revenue_rows",
    "expense_rows",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet files under ``path``, or None where nothing has been written yet.

    Any other error, such as a lost connection or a missing right to read, is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def file_order() -> Column:
    """Sort key of a raw line: archive member, then line number."""
    return F.struct(F.col("arquivo"), F.col("linha").cast("long").alias("linha"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Count a line delivered twice once: rows equal in (arquivo, linha) are copies.

    Lines are dealt over a fixed number of partitions first. Otherwise each task would sort all lines of its part of a
    file, and a compressed file of a few megabytes can hold millions of them.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    return df.repartition(parts, "arquivo", "linha").dropDuplicates(["arquivo", "linha"])


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]
