"""Incremental zone-vote load with Structured Streaming.

Vote files land in a folder as they are published. A file stream feeds each
micro-batch to :func:`ZoneVoteStream.process_batch`, which writes only the lines
that the batch brought, so that a batch takes as long as its own files need,
however many came before. Which lines count is settled when votes are read, per zone
``(ano, turno, sq, municipality, zone)``:

* a later delivery of a zone replaces its lines;
* a line already held (same ``arquivo`` and ``linha``) is not added again, so
  a file that arrives twice changes nothing;
* an earlier delivery arriving late is ignored for zones already replaced.

Each batch writes a fresh folder and appends it to a commit log keyed by batch
id. A batch replayed after a restart takes the place of its first attempt and never
double counts; the stream's own checkpoint records which files were
consumed. The vote table sums the lines that count per candidacy and
municipality, which equals the batch load over all files received.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apura.operators import votes
from apura.operators.common import partitions_for
from apura.session import materialize
from apura.sources.tables import read_if_written


class ZoneVoteStream:
    def __init__(self, spark: SparkSession, cand_lines: DataFrame, state_root: str):
        self.spark = spark
        self.cand_lines = cand_lines
        self.state_root = state_root.rstrip("/")

    # --------------------------------------------------------------- state
    def _attempt_dir(self, kind: str, batch_id: int) -> str:
        """A fresh folder per batch attempt; a replayed batch writes a new one,
        so nothing is ever written over."""
        return f"{self.state_root}/{kind}/b{batch_id:09d}-{uuid.uuid4().hex[:12]}"

    @cached_property
    def known(self) -> DataFrame:
        """The candidacies that votes may be cast for, looked up once for all batches."""
        return materialize(votes.known_candidacies(self.cand_lines))

    def _committed(self) -> list[str]:
        """Folders of all batches whose lines were fully written (commit log), one for each batch."""
        log = read_if_written(self.spark, f"{self.state_root}/commits", "batch_id long, path string")
        return [] if log is None else [r["p"] for r in log.groupBy("batch_id").agg(F.max("path").alias("p")).collect()]

    def _commit(self, batch_id: int, path: str) -> None:
        self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string").write.mode("append").parquet(
            f"{self.state_root}/commits"
        )

    # --------------------------------------------------------------- batches
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        path = self._attempt_dir("lines", batch_id)
        votes.classify_vote_lines(votes.delivered_vote_lines(batch), self.known).write.parquet(path)
        self._commit(batch_id, path)

    def start(self, landing_dir: str, schema: T.StructType, checkpoint_dir: str, max_files: int = 8, available_now: bool = True):
        stream = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(landing_dir)
        )
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    # --------------------------------------------------------------- output
    def lines(self) -> DataFrame:
        """All lines received, copies included, with the reason in ``motivo`` where one is rejected."""
        paths = self._committed()
        if not paths:
            raise RuntimeError("no micro-batch has been committed yet")
        return self.spark.read.parquet(*paths)

    def vote_table(self) -> DataFrame:
        lines = self.lines()
        return votes.votes_of_lines(lines.where(F.col("motivo").isNull()), partitions_for(lines))

    def rejects(self) -> DataFrame:
        return self.lines().where(F.col("motivo").isNotNull()).dropDuplicates(["arquivo", "linha"])
