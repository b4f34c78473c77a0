"""Verdicts on URLs from rules and, where none fits, from their spelling.

URLs that a rule decides are labelled examples. Gradient-boosted trees learn
from a bounded sample of them how blocked URLs are spelled, and judge the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.text import bounded_sample, saved

ALLOW, BLOCK = "allow", "block"
FEATURES = [
    "url_length",
    "host_length",
    "host_labels",
    "path_depth",
    "digit_share",
    "hyphens",
    "entropy",
    "parameters",
    "suffix_blocked",
    "suffix_rows",
]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path; written like ``example.com/docs/``."""

    verdict: str
    place: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.place.partition("/")[2]


@dataclass(frozen=True)
class Settings:
    """``urls`` bounds the labelled sample; the rest shapes the trees."""

    urls: int = 10_000
    trees: int = 10
    depth: int = 4
    smoothing: float = 20.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns host and path, as written; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.when(fits & F.startswith(F.col("path"), F.lit(rule.path)), rule.place).otherwise(found)
    return found


def spelling(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the lexical features and the host's suffix."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    letters = F.array_distinct(F.split(F.lower(url), ""))

    def share(c: Column) -> Column:
        return (length - F.length(F.replace(F.lower(url), c, F.lit("")))) / length

    entropy = F.aggregate(
        F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))
    )
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns(
        {
            "url_length": length.cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "path_depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
            "hyphens": F.regexp_count(F.col("host"), F.lit("-")).cast("double"),
            "entropy": F.coalesce(entropy, F.lit(0.0)),
            "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judge(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", settings: Settings = Settings()):
    """(key, host, path, rule, verdict, blocked) of every row of ``pages``.

    ``blocked`` is the trees' probability that the URL is to be blocked, whatever the rule says.
    Without labelled URLs of both verdicts there is nothing to learn, and what no rule blocks
    is allowed. Repeated URLs get equal verdicts.
    """
    host, path = host_and_path(F.col(url))
    verdicts = F.create_map(*(F.lit(x) for r in rules for x in (r.place, r.verdict)))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(rules) if rules else F.lit(None).cast("string"))
    rows = spelling(rows.withColumn("by_rule", verdicts[F.col("rule")] if rules else F.lit(None).cast("string")))

    labelled = rows.filter("by_rule IS NOT NULL").dropDuplicates(["url"])  # a common URL counts once
    known = bounded_sample(labelled, "url", settings.urls)
    known = saved(known.withColumn("label", (F.col("by_rule") == BLOCK).cast("double")).repartition(4))
    total, hits = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    out = ["id", "host", "path", "rule", "verdict", "blocked"]
    if not 0 < hits < total:
        judged = rows.withColumn("blocked", F.lit(None).cast("double"))
        judged = judged.withColumn("verdict", F.coalesce("by_rule", F.lit(ALLOW))).select(*out)
        return judged.withColumnRenamed("id", key)

    prior = hits / total
    rates = known.groupBy("suffix").agg(
        ((F.sum("label") + settings.smoothing * prior) / (F.count("*") + settings.smoothing)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_rows"),
    )
    rates = F.broadcast(saved(rates))  # at most one row per sampled URL

    def with_rates(df: DataFrame) -> DataFrame:
        return df.join(rates, "suffix", "left").fillna({"suffix_blocked": prior, "suffix_rows": 0.0})

    trees = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=settings.trees, maxDepth=settings.depth, seed=7
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(with_rates(known))
    judged = model.transform(with_rates(rows.drop("label")))
    blocked = vector_to_array("probability")[1]
    own = F.when(blocked >= 0.5, BLOCK).otherwise(ALLOW)
    judged = judged.withColumn("blocked", blocked).withColumn("verdict", F.coalesce("by_rule", own))
    return judged.select(*out).withColumnRenamed("id", key)
