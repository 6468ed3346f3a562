"""The corpus operators over the tables of one folder, ready to run.

Every function takes the session and the folder that holds ``{table}.parquet``
and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.llm import byte_bpe, hard_negatives, language_id, language_model, lexical_search, line_dedup, mixing, neighbours, quality_rules, secrets, simhash, surrogates
from apura.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names, on the driver and all workers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of three lines or more that an earlier document has."""
    out = line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "text", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    return quality_rules.judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "failure_rate"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to the target weights of the sources takes."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    ranks = rank_file()
    encoded = read_table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a language model trained on six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = language_model.train(docs.where(~F.col("held_out")))
    scored = docs.withColumn("s", language_model.score(F.col("text"), model))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: numbers by kind, all spans, and a digest of those of the three base kinds."""
    spans = read_table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    base = ("assign", "access", "hex")

    def joined(found):
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    digest = F.sha2(joined(of(*base)), 256)
    return spans.select("doc_id", *counts, digest.alias("base_sha256"), joined(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    found = neighbours.search(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def without_personal_data(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Documents with surrogates for personal data. Pass a secret key where results are published."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), key).select("doc_id", "text", "n_replaced")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where every seventh has a wrong label."""
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), F.col("id") % 100 == 0)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
