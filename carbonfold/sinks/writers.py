"""Writers of raw tables, marts and views.

Nothing here deletes or overwrites a folder. Parquet folders cannot be
replaced atomically, and Spark cannot overwrite a table it is reading, so a
table that is refreshed is versioned: each refresh writes a new folder under
the table's root, is checked there, and only then becomes current by adding a
pointer file that names it. The newest pointer wins; readers follow it, so
they see either the old or the new version, never a half-written one. Old
versions stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTERS = "_pointers"

# Tables are read far more often than written; ids and measures take a third less room than with Snappy.
COMPRESSION = "zstd"


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, casting, and fill absent ones with NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table folder; fails if the folder already exists."""
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)


def append_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Add the rows, aligned to the schema, as new files of the table folder."""
    align(df, schema).write.mode("append").parquet(path, compression=COMPRESSION)


def clustered_table(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    lookup: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Write a mart sorted by its cluster keys, so Parquet min/max statistics skip files.

    The ``lookup`` columns hold ids that are looked up one by one. Their values lie
    anywhere in the sort order, so minima and maxima can't rule out a row group;
    a Bloom filter in each does.

    Range partitioning spreads the keys evenly over tasks; each task writes
    its own sorted files. A hash of the whole row is the last range key, so the
    rows of one very frequent key can span several tasks, and a row that a
    retried task sends again goes to the same one. The ``derived`` columns
    follow from the others, so they are left behind and computed again by the
    tasks that write.
    """
    cols = list(cluster_by)
    derived = dict(derived or {})
    sent = df.drop(*derived)
    placed = sent.repartitionByRange(*cols, F.xxhash64(*sent.columns)).withColumns(derived).select(*df.columns)
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in lookup}
    (
        placed.sortWithinPartitions(*cols)
        .write.mode("errorifexists")
        .option("parquet.bloom.filter.adaptive.enabled", bool(lookup))
        .options(**filters)
        .parquet(path, compression=COMPRESSION)
    )


def bucketed_table(df: DataFrame, path: str, name: str, keys: Sequence[str], buckets: int, parts: int = 1) -> None:
    """Write ``df`` below ``path`` as the catalog table ``name``, hashed into buckets by ``keys``.

    Tables with as many buckets over the same keys join on them without a shuffle.
    Each bucket is written by ``parts`` tasks, one file each, so that a task sorts
    no more wide rows than its memory holds. A hash of the whole row deals them
    over those tasks, which also splits a very frequent key.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")
    save_in_buckets(df.repartitionById(buckets * parts, bucket * parts + part), path, name, keys, buckets)


def save_in_buckets(df: DataFrame, path: str, name: str, keys: Sequence[str], buckets: int) -> None:
    """Write ``df`` below ``path`` as the bucketed catalog table ``name``, each row by the task that holds it."""
    written = df.write.bucketBy(buckets, *keys).sortBy(*keys).option("compression", COMPRESSION)
    written.option("path", path).format("parquet").saveAsTable(name)


def _stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def version_name() -> str:
    return f"v-{_stamp()}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder name of the current version of a versioned table, or None before the first."""
    try:
        newest = spark.read.text(f"{root}/{POINTERS}/*").agg(F.max("value")).first()[0]
    except Exception as exc:  # a table that was never published has no pointers
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return newest and newest.split(" ", 1)[1]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root}/{version}")


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """Point the table at ``root`` to ``version`` by adding a newer pointer file."""
    stamp = _stamp()
    spark.createDataFrame([(f"{stamp} {version}",)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{root}/{POINTERS}/{stamp}-{uuid.uuid4().hex[:8]}")


def write_version(df: DataFrame, root: str, writer: Callable[[DataFrame, str], None] = write_table) -> str:
    """Write ``df`` as a new, not yet current, version under ``root``; returns its name."""
    version = version_name()
    writer(df, f"{root}/{version}")
    return version


def publish_version(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    check: Callable[[DataFrame], None] | None = None,
    writer: Callable[[DataFrame, str], None] = write_table,
) -> str:
    """Write ``df`` as a new version of the table at ``root``, check it, then make it current.

    ``check`` receives the written version and raises to refuse it; the
    current version is then left unchanged.
    """
    version = write_version(df, root, writer)
    if check is not None:
        check(spark.read.parquet(f"{root}/{version}"))
    make_current(spark, root, version)
    return version


def schema_name(layer: str | None, target: str, default_schema: str) -> str:
    """Schema of a published relation: the layer in prod, ``dev_<layer>`` elsewhere,
    the target's default when no layer is given."""
    if not layer:
        return default_schema
    return layer if target == "prod" else f"dev_{layer}"


def publish_relation(spark: SparkSession, path: str, schema: str, name: str, kind: str, schema_root: str) -> str:
    """Publish the table folder at ``path`` in the catalog, as a 'view' or a 'table', for every session.

    An earlier relation of that name is pointed to the new folder in one step;
    its old folder stays. A new schema keeps its place under ``schema_root``.
    """
    relation = f"`{schema}`.`{name}`"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{schema_root}/{schema}'")
    if kind == "view":
        spark.sql(f"CREATE OR REPLACE VIEW {relation} AS SELECT * FROM parquet.`{path}`")
    elif spark.catalog.tableExists(relation):
        spark.sql(f"ALTER TABLE {relation} SET LOCATION '{path}'")
        spark.catalog.refreshTable(relation)
    else:
        spark.sql(f"CREATE TABLE {relation} USING parquet LOCATION '{path}'")
    return relation


def publish_view(df: DataFrame, schema: str, name: str) -> str:
    """Publish a relation as a session view named ``<schema>__<name>``."""
    view = f"{schema}__{name}"
    df.createOrReplaceTempView(view)
    return view
