"""Judge URLs by rules, and the rest by boosted trees on lexical features.

The trees learn from URLs with a known verdict.  They see the shape of a URL
only: lengths, depth, digits, entropy, parameters, and how often the known URLs
under the same host suffix were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.sql_text import ascii_lower, broadcast_up_to
from contrail.session import work_root

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "host_labels", "depth", "digit_ratio", "hyphens", "entropy",
            "parameters", "suffix_blocked", "suffix_known"]
BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Rule:
    """A verdict for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of ``url``; both empty without ``://`` or for null."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return ascii_lower(part(r"(?s)^.*?://([^/?#]*)")), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``length``, ``rule`` and ``verdict``, or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array_compact(F.array(*fits)))


def _features(urls: DataFrame) -> DataFrame:
    """Add the lexical features to a table of ``url``, ``host`` and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)

    def count(pattern: str, text: Column = url) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def weighted(character: Column) -> Column:
        times = (length - F.length(F.replace(url, character, F.lit("")))).cast("double")
        return times * F.log2(F.greatest(times, F.lit(1.0)))

    repeats = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total + weighted(c))
    size = F.greatest(length, F.lit(1)).cast("double")
    return (urls.withColumn("url_length", length.cast("double"))
            .withColumn("host_length", F.length("host").cast("double"))
            .withColumn("host_labels", count(r"[^.]+", F.col("host")))
            .withColumn("depth", count(r"[^/]+", F.col("path")))
            .withColumn("digit_ratio", count(r"[0-9]") / size)
            .withColumn("hyphens", count("-"))
            .withColumn("entropy", F.log2(size) - repeats / size)
            .withColumn("parameters", count(r"[?&][^=&#]+="))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


@dataclass
class UrlModel:
    """Fitted trees and the verdict statistics of every host suffix."""

    trees: PipelineModel
    suffixes: DataFrame

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score`` (0 to 1) to a table of ``url``, ``host`` and ``path``."""
        from pyspark.ml.functions import vector_to_array

        rows = _with_suffixes(_features(urls), self.suffixes)
        scored = self.trees.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
        return scored.select(*urls.columns, "block_score")


def _with_suffixes(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    return (rows.join(broadcast_up_to(suffixes, BROADCAST_ROWS), "suffix", "left")
            .fillna({"suffix_blocked": 0.5, "suffix_known": 0.0}))


def fit_url_model(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 12, depth: int = 4) -> UrlModel | None:
    """Fit on at most ``sample_rows`` URLs with known ``verdict``, those with the smallest hashes.

    The suffix statistics cover all labelled URLs.  Without a labelled URL there
    is nothing to learn and the result is None.
    """
    work_root(labelled.sparkSession)
    known = labelled.withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    suffixes = (known.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
                .agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
                     F.log1p(F.count("*").cast("double")).alias("suffix_known"))).checkpoint()
    sample = known.select("url", "host", "path", "label").orderBy(F.xxhash64("url"), "url").limit(sample_rows)
    rows = _with_suffixes(_features(sample), suffixes).select("label", *FEATURES).checkpoint()
    if rows.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5)]
    return UrlModel(Pipeline(stages=stages).fit(rows), suffixes)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for every page.

    The longest fitting rule decides.  The URLs that a rule decides are the
    labelled ones from which the model for the others learns; without any, those
    others are allowed.  A null URL or one without ``://`` has an empty host and
    path and is judged by the model.  Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    urls = urls.select("page_id", "url", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict"))
    model = fit_url_model(urls.where("verdict is not null"))
    scored = urls.withColumn("block_score", F.lit(0.0)) if model is None else model.score(urls)
    judged = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "block_score")
