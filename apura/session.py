"""Session settings the jobs assume: UTC, adaptive execution, skew handling."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "apura", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where a derived table (a search index, a zone state) is read by many
    branches of one plan: the copy cuts the lineage so the derivation runs
    once, and it survives the loss of executors, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``). Where it is unset, a
    ``checkpoints`` folder inside the session's warehouse is used: the
    warehouse is shared by the driver and all executors on every deployment,
    which a machine-local temporary folder is not.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
        root = sc.getCheckpointDir()
    return root
