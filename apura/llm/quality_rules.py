"""Quality rules judged by host.

Each document is measured and held against fixed rules. Failures are added up
by host (the document's ``source``), and each host's failure rate is shrunk
towards the corpus rate with a beta prior fitted to all hosts. The host's
verdict then decides about its documents: a rejected host loses them all, a
trusted host keeps all that pass the base rule, and any other host keeps those
that pass every rule.

Documents without a host are judged by all rules, one by one. A null text
counts as empty. Repeated rows count as often as they occur.
Built-in functions only, nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.rows import SPACES, join_decisions, row_key, words
from apura.session import materialize

SYMBOLS = "#*$%&|<>"
#: A host is rejected when its shrunk share of failing documents exceeds this,
MAX_FAILURE_RATE = 0.6
#: and trusted when it is no more than this.
TRUSTED_RATE = 0.02


def _with_repeat_words(split: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows of ``w`` that occur twice or more in it.

    A window's hash and position share one long: the position takes as many low
    bits as the text needs, so one sort of plain longs puts equal windows side
    by side. The sort is a projection of its own, where it runs in generated code.
    """
    # The values must be typed as never null, or Spark sorts boxed objects.
    bits = F.coalesce(F.ceil(F.log2(F.size("w") + F.lit(1.0))).cast("int"), F.lit(0))

    def pack(i: Column) -> Column:
        window = F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2))
        return F.call_function("shiftleft", window, F.col("bits")).bitwiseOR(i.cast("long"))

    position = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1

    def window(x: Column) -> Column:
        return F.slice("w", x.bitwiseAND(position).cast("int") + 1, F.lit(3))

    def same(x: Column, after: Column) -> Column:
        """Both entries if their windows are equal. Long texts leave few bits for the hash, so the words decide."""
        alike = F.call_function("shiftright", x.bitwiseXOR(after), F.col("bits")) == 0
        return F.when(alike & (window(x) == window(after)), F.array(x, after))

    starts = F.sequence(F.lit(0), F.size("w") - 3)
    none = F.array().cast("array<bigint>")
    steps = F.transform("at", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - i, F.lit(3))))
    return (
        split.withColumn("bits", bits)
        .withColumn("hashed", F.when(F.size("w") > 3, F.transform(starts, pack)).otherwise(none))
        .withColumn("sorted", F.when(F.size("hashed") > 0, F.sort_array("hashed")).otherwise(none))
        .withColumn("after", F.when(F.size("sorted") > 0, F.slice("sorted", 2, F.size("sorted"))).otherwise(none))
        .withColumn("pairs", F.flatten(F.array_compact(F.zip_with("sorted", "after", same))))
        .withColumn("at", F.array_sort(F.array_distinct(F.transform("pairs", lambda x: x.bitwiseAND(position)))))
        .withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b))
    )


def measures(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``source`` and the counts that the rules use, one row per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    split = docs.select(
        row_key().alias("row"),
        "doc_id",
        "source",
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        words(F.col("text")).alias("w"),
    )
    return _with_repeat_words(split).select(
        "row",
        "doc_id",
        "source",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
    )


def host_verdicts(judged: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and ``host``: rejected, trusted or mixed.

    The prior is a beta distribution whose mean is the corpus failure rate and
    whose weight follows from how much the hosts' rates differ beyond chance:
    hosts that differ little lean on the corpus rate, hosts that differ much on
    their own. Only the prior's two numbers come to the driver.
    """
    hosts = judged.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("k"), F.count(F.lit(1)).alias("hosts"), F.sum(F.col("n_docs") * F.col("n_docs")).alias("n2")).first()
    n, k = total["n"] or 0, total["k"] or 0
    mean = (k + 0.5) / (n + 1.0)
    spread = hosts.agg(F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - F.lit(mean), 2)).alias("s")).first()["s"] or 0.0
    between = 0.0
    if total["hosts"] > 1:
        # Method of moments: the weighted spread less what binomial chance explains.
        between = (spread - (total["hosts"] - 1) * mean * (1 - mean)) / (n - total["n2"] / n)
    weight = min(1000.0, max(2.0, mean * (1 - mean) / between - 1)) if between > 0 else 1000.0
    rate = (F.col("n_failed") + F.lit(weight * mean)) / (F.col("n_docs") + F.lit(weight))
    verdict = F.when(F.col("failure_rate") > max_failure_rate, "rejected").when(F.col("failure_rate") <= TRUSTED_RATE, "trusted").otherwise("mixed")
    return hosts.withColumn("failure_rate", rate).withColumn("host", verdict)


def judge(docs: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Measures, ``base_failed``, ``failed``, the host's ``failure_rate`` and ``kept``, one row per document."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    symbols = 10 * F.col("n_symbols") > F.col("word_chars")
    lines = 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")
    judged = materialize(measures(docs).withColumn("base_failed", base).withColumn("failed", base | symbols | lines))
    verdicts = host_verdicts(judged, max_failure_rate).select("source", "failure_rate", "host")
    by_host = F.when(F.col("host") == "rejected", False).when(F.col("host") == "trusted", True).otherwise(~F.col("failed"))
    return judged.join(verdicts, "source", "left").withColumn("kept", ~F.col("base_failed") & by_host)


def keep_good(docs: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return join_decisions(docs, judge(docs, max_failure_rate).where("kept").select("row"), "left_semi").select("doc.*")
