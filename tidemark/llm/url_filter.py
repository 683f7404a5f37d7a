"""URL filter: explicit rules first, then gradient-boosted trees over what the URL looks like.

The trees learn from labelled URLs. They see only lexical features, so they judge hosts that no rule names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio", "hyphens", "entropy",
    "parameters", "has_fragment", "is_secure", "suffix_length", "suffix_block_rate",
)
#: The trees are fitted on about this many labelled rows at most, chosen by a hash of the URL; all rows are judged.
TRAINING_ROWS = 20_000
#: These few rows lie in so many partitions: boosting runs about a hundred small jobs over them, whatever the table's size.
TRAINING_PARTS = 4
#: Block from this probability on: a good page that is blocked is lost, a bad one meets later filters.
BLOCK_FROM = 0.7


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def with_host_and_path(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return df.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), upper, upper.lower()),
        "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1),
    })


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def with_features(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add all :data:`FEATURES` but the last, and ``suffix``, to rows that have ``host`` and ``path``.

    A null URL has the features of an empty one.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    return df.withColumn("suffix", F.substring_index("host", ".", -1)).withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "host_labels": _count(F.col("host"), r"[^.]+"),
        "path_depth": _count(F.col("path"), "[^/]+"),
        "digit_ratio": _count(url, "[0-9]") / length,
        "hyphens": _count(F.col("host"), "-"),
        "entropy": F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c))),
        "parameters": _count(url, "[?&][^?&#=]+="),
        "has_fragment": url.contains("#").cast("double"),
        "is_secure": url.startswith("https://").cast("double"),
        "suffix_length": F.length("suffix").cast("double"),
    })


def suffix_block_rates(labelled: DataFrame) -> DataFrame:
    """Share of blocked URLs for each ``suffix`` that was seen with both labels.

    A suffix with one kind of label tells what was labelled, not what its hosts are like.
    """
    rates = labelled.groupBy("suffix").agg(F.avg("label").alias("suffix_block_rate"))
    return rates.filter((F.col("suffix_block_rate") > 0) & (F.col("suffix_block_rate") < 1))


def judge_urls(df: DataFrame, url_col: str = "url", seed: int = 7) -> DataFrame:
    """Add ``block_score``, the probability that a URL should be blocked.

    ``df`` has ``host``, ``path`` and ``label``: 1.0 for block, 0.0 for allow, null where unknown. With no label, or
    only one kind of label, there is nothing to learn: every row then scores that label, or 0 without any.
    """
    seen = {r["label"]: r["count"] for r in df.filter("label is not null").groupBy("label").count().collect()}
    if len(seen) < 2:
        return df.withColumn("block_score", F.lit(next(iter(seen), 0.0)))
    features = with_features(df, url_col)
    labels = sum(seen.values())
    rates = suffix_block_rates(features.filter("label is not null"))
    rows = features.join(rates, "suffix", "left").fillna(seen.get(1.0, 0) / labels, ["suffix_block_rate"])
    share = F.pmod(F.xxhash64(F.col(url_col)), F.lit(1_000_000)) < min(1.0, TRAINING_ROWS / labels) * 1_000_000
    together = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=20, maxDepth=4, seed=seed)
    examples = together.transform(rows.filter(F.col("label").isNotNull() & share)).select("_features", "label")
    model = trees.fit(examples.repartition(TRAINING_PARTS))
    model.setPredictionCol("_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability")
    scored = model.transform(together.transform(rows)).withColumn("block_score", vector_to_array("_probability")[1])
    return scored.drop("suffix", "_features", "_raw", "_probability", "_prediction", *FEATURES)


def filter_urls(df: DataFrame, rules: list[UrlRule], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides and is named in ``rule``. Where none fits, the trees decide; they learn from
    the URLs that the rules decide. Columns that ``df`` has under these four names are replaced; all others stay.
    """
    # Under other names for the time being, the caller's columns can't clash with the features.
    given = {c: f"_given_{i}" for i, c in enumerate(df.columns)}
    url = given[url_col]
    rows = with_host_and_path(df.toDF(*given.values()), url)
    host, path = F.col("host"), F.col("path")
    longest = sorted(rules, key=lambda r: len(r.text), reverse=True)
    rows = rows.withColumns({
        "rule": F.coalesce(*(F.when(r.fits(host, path), r.text) for r in longest), F.lit(None).cast("string")),
        "_ruled": F.coalesce(*(F.when(r.fits(host, path), r.verdict) for r in longest), F.lit(None).cast("string")),
    })
    scored = judge_urls(rows.withColumn("label", (F.col("_ruled") == "block").cast("double")), url)
    learned = F.when(F.col("block_score") >= BLOCK_FROM, "block").otherwise("allow")
    added = ["host", "path", "rule", "verdict"]
    kept = [F.col(name).alias(c) for c, name in given.items() if c not in added]
    return scored.withColumn("verdict", F.coalesce("_ruled", learned)).select(*kept, *added)
