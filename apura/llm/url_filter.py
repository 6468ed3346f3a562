"""URL filter: explicit rules first, a logistic regression for the rest.

The model sees hashed character n-grams of the host and of the path, kept
apart by a prefix, and is trained from a small table of labelled URLs.

The host is what stands between the first ``://`` and the next ``/``, ``?`` or
``#``, with A-Z lower-cased; the path follows up to ``?`` or ``#``. A null URL
and one without ``://`` have neither, and are allowed. Repeated URLs are judged
alike. At most ``MAX_LABELLED`` labelled rows are used, the first by hash. Where
these are all of one kind, or there are none, there is no model: the rules
decide, and the rest is allowed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path): fits the host and all its subdomains where the path starts so. The longest rule wins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
SIZES = (3, 4, 5)
FEATURES = 1 << 16
MAX_LABELLED = 20_000


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def n_grams(host: Column, path: Column, sizes: tuple[int, ...] = SIZES) -> Column:
    """Character n-grams of both parts, framed so that beginnings and ends differ from middles."""

    def of(text: Column, mark: str, n: int) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.length(framed) - n + 1)
        grams = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))
        return F.when(F.length(framed) >= n, grams).otherwise(F.array().cast("array<string>"))

    return F.concat(*[of(text, mark, n) for text, mark in ((host, "h"), (path, "p")) for n in sizes])


def _featured(urls: DataFrame, url_col: str) -> DataFrame:
    return urls.withColumn("_grams", n_grams(host(F.col(url_col)), path(F.col(url_col))))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the regression to rows of ``url`` and ``blocked`` (0 or 1); rows with a null are left out."""
    sample = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna()
    sample = sample.orderBy(F.xxhash64("url"), "url", "blocked").limit(MAX_LABELLED)
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    rows = hashing.transform(_featured(sample, "url")).select("_features", "blocked").cache()
    if rows.select("blocked").distinct().count() < 2:
        rows.unpersist()
        return None
    model = LogisticRegression(featuresCol="_features", labelCol="blocked", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_verdict", regParam=0.01, maxIter=50).fit(rows)
    rows.unpersist()
    return PipelineModel([hashing, model])


def judge(urls: DataFrame, model: PipelineModel | None, rules=RULES) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``blocked_probability`` and ``verdict`` to rows with a ``url``.

    Columns of these names in the input are replaced.
    """
    packed = urls.select(F.struct("*").alias("_row"), F.col("url").alias("_url"))
    scored = model.transform(_featured(packed, "_url")) if model else packed
    blocked = F.get(vector_to_array("_probability"), F.lit(1)) if model else F.lit(0.0)
    parts = scored.select("_row", host(F.col("_url")).alias("_host"), path(F.col("_url")).alias("_path"), blocked.alias("_p"))
    ruled = parts.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
    by_model = F.when((F.col("_host") != "") & (F.col("_p") > 0.5), "block").otherwise("allow")
    return ruled.select("_row.*", "_host", "_path", "_rule", "_p", by_model.alias("_by_model")).withColumns(
        {
            "host": F.col("_host"),
            "path": F.col("_path"),
            "rule": F.col("_rule.rule"),
            "blocked_probability": F.col("_p"),
            "verdict": F.coalesce("_rule.verdict", "_by_model"),
        }
    ).drop("_host", "_path", "_rule", "_p", "_by_model")
