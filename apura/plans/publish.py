"""Publishing steps: write the documents, downloads and index versions that
the jobs compute."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.operators import maps
from apura.plans import jobs
from apura.plans.store import TableStore
from apura.sources import sinks
from apura.sources.tables import Tables


def publish_state_map(
    spark: SparkSession,
    data_dir: str,
    out_path: str,
    uf: str = jobs.STATE_MAP[0],
    office: str = jobs.STATE_MAP[1],
    turno: int = jobs.STATE_MAP[2],
) -> DataFrame:
    """Write one state's map document (meta, candidates in total order, a
    FeatureCollection of matched municipalities) and return the electoral
    municipalities that matched no boundary feature."""
    t = Tables(spark, data_dir)
    matched, unmatched = maps.publish_state_results(t.section_votes, t.mesh_features, uf, office, turno)
    totals = maps.state_totals(t.section_votes, uf, office, turno)
    maps.write_state_document(maps.state_document(matched, totals, uf, office, turno), out_path)
    return unmatched


def write_download(df: DataFrame, path: str, fmt: str = "csv", group: list[str] | None = None, source: str = "") -> None:
    """Downloads: ``csv`` (comma, UTF-8 byte-order mark), ``csv;`` (semicolon,
    no mark), ``json`` (records) or ``envelope`` ({data, total, fonte} per group)."""
    if fmt == "csv":
        sinks.write_csv(df, path, ",")
    elif fmt == "csv;":
        sinks.write_csv(df, path, ";")
    elif fmt == "json":
        sinks.write_json_records(df, path)
    elif fmt == "envelope":
        sinks.write_json_envelopes(df, path, group or [], source)
    else:
        raise ValueError(f"unknown download format {fmt!r}")


def publish_search_index(spark: SparkSession, data_dir: str, store: TableStore) -> int:
    """Write the search documents as a new version of the index table; readers
    switch to it only once it is complete."""
    return store.write("search_document", jobs.build_search_documents(spark, data_dir), uuid.uuid4().hex, "search_index")


def record_reconciliation(store: TableStore, verdicts: DataFrame, ano: int) -> None:
    """Append the overall reconciliation verdict of a year to the ledger."""
    overall = verdicts.where(F.col("cd_cargo").isNull() & F.col("sg_uf").isNull()).select("passed").first()
    status = "unverified" if overall is None or overall["passed"] is None else ("success" if overall["passed"] else "failed")
    failed = verdicts.where(~F.col("passed")).count()
    store.record(
        uuid.uuid4().hex,
        "reconciliation",
        status,
        ano_referencia=ano,
        erros=None if status != "failed" else f"{failed} group(s) outside the tolerance",
    )
