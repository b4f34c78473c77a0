"""Clean a corpus and pack it for training.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before left, and the folder of the landed tables. All but the last
return the documents' own columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.llm import decontamination, packing, personal_data, simhash, toxicity
from carbonfold.llm.jobs import tokenizer_file
from carbonfold.llm.text import bound_batches, read_table
from carbonfold.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return simhash.first_of_each_group(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and n_chars brought up to date."""
    masked = personal_data.without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), with_ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written as Parquet and read again."""
    bound_batches(spark)
    kept = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return docs
