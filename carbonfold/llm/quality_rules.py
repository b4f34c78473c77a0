"""Text quality by a few weighted rules over plain statistics of a text.

Shallow trees are grown on labelled examples, and the path to each of their
nodes becomes a rule: a conjunction of bounds on statistics. A logistic
regression with an L1 penalty keeps the rules that matter. What is left is
compiled into one Spark column expression, so texts are scored without Python
and every score can be read off its rules.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonfold.llm.text import bounded_sample, saved


@dataclass(frozen=True)
class Settings:
    """``examples`` bounds the labelled sample; the rest shapes the trees and the penalty."""

    examples: int = 10_000
    trees: int = 20
    depth: int = 3
    penalty: float = 0.002


@dataclass(frozen=True)
class Rule:
    """A weight for the texts whose statistics lie in all ``bounds``: (statistic, above, threshold)."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        """Whether the statistics columns meet every bound."""
        return reduce(operator.and_, (F.col(s) > t if above else F.col(s) <= t for s, above, t in self.bounds))

    def __str__(self) -> str:
        return " and ".join(f"{s} {'>' if above else '<='} {t:g}" for s, above, t in self.bounds)


def statistics(text: Column) -> dict[str, Column]:
    """The statistics that rules bound, by name. NULL counts as an empty text, for which all are 0."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.regexp_extract_all(text, F.lit(r"(\S+)"))
    lines = F.regexp_extract_all(text, F.lit(r"([^\r\n]*\S)"))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "log_chars": F.log1p(F.length(text)),
        "word_chars": F.regexp_count(text, F.lit(r"\S")) / F.greatest(F.size(words), F.lit(1)),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "punctuation": share(r"[^\p{L}\p{M}\p{N}\s]"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()-]"),
        "variety": F.log1p(F.size(F.array_distinct(words))) / F.log1p(F.greatest(F.size(words), F.lit(1))),
        "repeated_lines": (F.size(lines) - F.size(F.array_distinct(lines))) / F.greatest(F.size(lines), F.lit(1)),
        "closed_lines": F.regexp_count(text, F.lit(r"[.!?][ \t]*(?=[\r\n]|$)")) / F.greatest(F.size(lines), F.lit(1)),
    }


def _paths(node, names: list[str], bounds: dict[tuple[str, bool], float] | None = None) -> set[Rule]:
    """A rule for ``node``, reached within ``bounds``, and for every node below it."""
    rules = {Rule(tuple((*side, t) for side, t in sorted(bounds.items())))} if bounds else set()
    if node.getClass().getSimpleName() == "LeafNode":
        return rules
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    # A later bound on the same side is always the tighter one.
    below, above = ((bounds or {}) | {(name, side): threshold} for side in (False, True))
    return rules | _paths(node.leftChild(), names, below) | _paths(node.rightChild(), names, above)


def learn(examples: DataFrame, settings: Settings = Settings()) -> tuple[float, list[Rule]]:
    """Intercept and weighted rules from rows of statistics and a ``label`` of 0 or 1.

    Examples with equal statistics count once. Without examples of both labels there are no rules.
    """
    names = [c for c in examples.columns if c != "label"]
    examples = examples.groupBy(*names).agg(F.max("label").cast("double").alias("label"))
    examples = saved(examples.withColumn("features", array_to_vector(F.array(*names))).coalesce(4))
    total, good = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = math.log((good + 0.5) / (total - good + 0.5))
    if not 0 < good < total:
        return prior, []
    forest = RandomForestClassifier(numTrees=settings.trees, maxDepth=settings.depth, seed=7).fit(examples)
    rules = sorted(set().union(*(_paths(t._java_obj.rootNode(), names) for t in forest.trees)), key=lambda r: r.bounds)
    if not rules:
        return prior, []
    fired = examples.select("label", array_to_vector(F.array(*(r.holds().cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=settings.penalty, standardization=False).fit(saved(fired))
    weighted = zip(rules, lasso.coefficients.toArray().tolist())
    return lasso.intercept, [Rule(r.bounds, w) for r, w in weighted if w]


def probability(intercept: float, rules: list[Rule]) -> Column:
    """The ensemble as one expression over the statistics columns."""
    total = reduce(operator.add, (F.when(r.holds(), r.weight).otherwise(0.0) for r in rules), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    usable: Column | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """(key, score) of every row of ``docs``: the probability that its text is labelled good.

    ``labels`` holds (key, label) rows; only those where ``usable`` holds teach the rules. NULL keys and labels
    teach nothing. Empty and NULL texts are scored by their statistics, which are all 0; repeated texts score
    alike. Without labels every score is 0.5, and with labels of one kind all texts get the same score.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.filter(usable)
    known = known.groupBy(F.col(key).alias("id")).agg(F.max((F.col(label) > 0).cast("int")).alias("label"))
    known = saved(bounded_sample(known, "id", settings.examples))  # ids and labels only
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    examples = texts.join(F.broadcast(known), "id").select("label", *_named(F.col("text")))
    intercept, rules = learn(examples, settings)
    return texts.select("id", *_named(F.col("text"))).select(
        F.col("id").alias(key), probability(intercept, rules).alias("score")
    )


def _named(text: Column) -> list[Column]:
    return [column.alias(name) for name, column in statistics(text).items()]
