"""Jobs over a folder of landed tables: ``job(spark, folder)`` applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.llm import (
    decontamination,
    language,
    packing,
    personal_data,
    perspectives,
    quality_rules,
    simhash,
    toxicity,
    url_filter,
)
from carbonfold.llm.text import read_table, share


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of the held-out fifth are not learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = toxicity.score(docs, labels, usable=share("doc_id", 5) != 0)
    return scores.select(
        "doc_id",
        (share("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "neighbours",
        "similarities",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of the held-out quarter are not learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = quality_rules.score(docs, labels, usable=share("doc_id", 4) != 2)
    good = (F.col("score") >= 0.7).cast("int")
    return scores.select("doc_id", (share("doc_id", 4) == 2).alias("held_out"), "score", good.alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and of its spans; the held-out quarter teaches nothing."""
    found = language.identify(read_table(spark, folder, "documents"), usable=share("doc_id", 4) != 2)
    return found.select("doc_id", (share("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, each with its closest passage."""
    items = read_table(spark, folder, "benchmark")
    return decontamination.leaked_passages(read_table(spark, folder, "documents"), items)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants sees it."""
    return perspectives.perspectives(read_table(spark, folder, "conversations"))


#: The site rules that the URL verdicts start from.
SITE_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the site rules or by its spelling."""
    return url_filter.judge(read_table(spark, folder, "pages"), SITE_RULES)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document.

    The counts and ``base_sha256`` cover the exact patterns; ``spans`` also lists what the tagger adds.
    """
    found = personal_data.find(read_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: ~s["learned"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in personal_data.KINDS]
    digest = F.sha2(joined(exact).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(F.col("spans")).alias("spans"))
