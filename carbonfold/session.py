"""Session settings and the shared working folder of a run.

All jobs assume UTC timestamps and ANSI SQL (malformed casts fail instead of
turning into NULL). Tables a job writes go under the cluster's shared
checkpoint folder, never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None,
    app_name: str = "carbonfold",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs need on an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)


@contextmanager
def wide_rows_compiled(spark: SparkSession) -> Iterator[None]:
    """Let actions inside run expressions over many columns as compiled code.

    The JVM only interprets methods of more than 8000 bytes, which the code of one
    stage over many typed columns exceeds. With this limit Spark splits it up instead.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    When the session names none and runs in local mode, a folder of this
    machine is taken, which is shared by construction. On a cluster an unset
    checkpoint folder is an error, because executors could not see a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carbonfold-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def utc_date(ts: str):
    """The UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def latest_instant(df: DataFrame, column: str):
    """The greatest value of a timestamp column as an aware UTC datetime, or None.

    Read as epoch microseconds, so neither the session nor the Python time
    zone can shift it.
    """
    us = df.agg(F.max(F.unix_micros(column)).alias("us")).collect()[0]["us"]
    if us is None:
        return None
    return datetime.fromtimestamp(us / 1_000_000, tz=timezone.utc)


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables of one run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/carbonfold/{label}-{uuid.uuid4().hex[:12]}"
