"""The streaming zone-vote load ends equal to the batch load, in any batching,
and a file delivered twice changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from apura.operators import candidacies as cand_ops
from apura.operators import votes
from apura.plans.jobs import DEVELOPMENT_SALT
from apura.sources.tables import read_table
from apura.streaming.zone_votes import ZoneVoteStream
from tests.compare import diff, spark_rows
from tests.conftest import data_root


def _land(raw, landing, members=None):
    part = raw if members is None else raw.where(F.col("arquivo").isin(members))
    part.withColumn("membro", F.regexp_replace("arquivo", r"[^A-Za-z0-9_.-]", "_")).write.mode("append").partitionBy(
        "membro"
    ).parquet(landing)


def test_stream_equals_batch_and_ignores_repeated_files(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    raw = read_table(spark, folder, "zone_votes")
    cand = cand_ops.candidacy_lines(read_table(spark, folder, "cand_rows"), DEVELOPMENT_SALT)
    members = sorted(r[0] for r in raw.select("arquivo").distinct().collect())
    landing = os.path.join(scratch, "landing")
    _land(raw, landing, members[: len(members) // 2])
    schema = spark.read.parquet(landing).schema
    job = ZoneVoteStream(spark, cand, os.path.join(scratch, "state"))
    ckpt = os.path.join(scratch, "ckpt")
    job.start(landing, schema, ckpt, max_files=3).awaitTermination()
    # the rest arrives later, and one early file arrives again
    _land(raw, landing, members[len(members) // 2 :] + members[:1])
    job.start(landing, schema, ckpt, max_files=5).awaitTermination()
    batch, _ = votes.load_zone_votes(raw, cand)
    assert diff(spark_rows(job.vote_table()), spark_rows(batch)) == ""


def test_a_batch_writes_only_its_own_lines(spark, scratch):
    # Made-up candidacy and votes: the second file delivers zone 1 again, and then comes once more.
    cand = spark.createDataFrame([(2022, 1, "9")], "ano_eleicao int, nr_turno int, sq_candidato string")
    columns = ["arquivo", "linha", "ano_eleicao", "nr_turno", "sg_uf", "cd_municipio", "nm_municipio", "nr_zona", "cd_cargo", "sq_candidato", "qt_votos_nominais"]

    def file(name, *zones):
        rows = [(name, k, "2022", "1", "RO", "5", "A", zone, "7", sq, n) for k, (zone, sq, n) in enumerate(zones)]
        return spark.createDataFrame(rows, columns)

    job = ZoneVoteStream(spark, cand, os.path.join(scratch, "state"))
    batches = [file("a.csv", ("1", "9", "10"), ("2", "9", "20")), file("b.csv", ("1", "9", "11"), ("1", "8", "5"))]
    for number, batch in enumerate([*batches, batches[1]]):
        before = job.lines().count() if number else 0
        job.process_batch(batch, number)
        assert job.lines().count() - before == 2
    # A batch that is run again takes the place of its first attempt.
    job.process_batch(batches[1], 2)
    assert job.lines().count() == 6
    assert [r["votos"] for r in job.vote_table().collect()] == [31]
    assert [(r["sq_candidato"], r["motivo"]) for r in job.rejects().collect()] == [("8", votes.REJECT_UNKNOWN)]
