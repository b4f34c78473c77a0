"""The daily run: load both raw tables, then build and check each layer in turn.

Every layer is materialized as a new version of its tables under the
warehouse folder and checked there; the next layer reads the written tables,
so no layer is recomputed and lineage stays short. A layer's versions become
current only when all of its checks pass, so a failing check never publishes
bad marts, and the run stops before the next layer.

Runs keep a step log in the warehouse folder. A run that was stopped midway is
continued from the first step not done, which reaches the same published tables
as an uninterrupted run; ``until`` stops a run after a chosen step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carbonfold.operators.checks import Check, run_checks
from carbonfold.plans import models
from carbonfold.plans.loads import LoadRefused, load_emissions, load_indicators
from carbonfold.plans.panel import Clock, Panel, run_clock
from carbonfold.plans.quality import INTERMEDIATE_CHECKS, MART_CHECKS, STAGING_CHECKS
from carbonfold.session import new_workspace
from carbonfold.sinks.writers import (
    clustered_table,
    current_version,
    make_current,
    write_table,
    publish_view,
    read_current,
    schema_name,
    write_version,
)
from carbonfold.sources.tables import read_indicators_landed, read_landing, read_pages

LAYER_CHECKS = {"staging": STAGING_CHECKS, "intermediate": INTERMEDIATE_CHECKS, "marts": MART_CHECKS}
LAYERS = tuple(LAYER_CHECKS)
STEPS = ("load_emissions", "load_indicators") + LAYERS

# How each mart is clustered on write; the others are written as they come.
MART_CLUSTERING = {
    "fct_emissions": ["country_code", "reference_year"],
    "fct_trend": ["country_code"],
}

REPORT_DDL = (
    "layer string, model string, column_name string, check_name string, failures bigint, status string"
)
STEP_DDL = "step string, status string, rows bigint, detail string, resumed boolean"


class ChecksFailed(RuntimeError):
    """A layer's checks found failures; later layers were not built."""


@dataclass(frozen=True)
class Warehouse:
    """Folder of a deployment's tables: ``<root>/<layer>/<table>/<version>``."""

    root: str
    target: str = "prod"

    def table_root(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"


def table_writer(name: str) -> Callable[[DataFrame, str], None]:
    """How the table ``name`` is written: clustered and open to lookups by id if it is such a mart."""
    cols = MART_CLUSTERING.get(name)
    if not cols:
        return write_table
    derived = models.fact_derived() if name == "fct_emissions" else models.trend_derived()
    return lambda df, path: clustered_table(df, path, cols, lookup=["emission_id"], derived=derived)


def write_layer(spark: SparkSession, wh: Warehouse, layer: str, frames: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """Write each frame as a candidate version; return name -> (version, written frame)."""
    out = {}
    for name, df in frames.items():
        root = wh.table_root(layer, name)
        version = write_version(df, root, table_writer(name))
        out[name] = (version, spark.read.parquet(f"{root}/{version}"))
    return out


def _report_rows(layer: str, report: DataFrame) -> list[tuple]:
    rows = report.orderBy("_order").collect()
    return [(layer, r["model"], r["column_name"], r["check_name"], r["failures"], r["status"]) for r in rows]


def _skipped_rows(layer: str, checks: list[Check]) -> list[tuple]:
    return [(layer, c.model, c.column, c.kind, None, "skipped") for c in checks]


def build_frames(
    spark: SparkSession,
    wh: Warehouse,
    layer: str,
    inputs: dict[str, DataFrame],
    clock: Clock,
) -> dict[str, tuple[str, DataFrame]]:
    """Build one layer from its inputs and write it as candidate versions: name -> (version, frame)."""
    if layer == "staging":
        frames = {
            "stg_emissions": models.stg_emissions(inputs["raw_emissions"]),
            "stg_indicators": models.stg_indicators(inputs["raw_indicators"]),
        }
        written = write_layer(spark, wh, layer, frames)
    elif layer == "intermediate":
        stg_e, stg_i = inputs["stg_emissions"], inputs["stg_indicators"]
        frames = {
            "country_profile": models.country_profile(stg_e, stg_i),
            "emissions_by_source": models.emissions_by_source(stg_e),
        }
        written = write_layer(spark, wh, layer, frames)
    elif layer == "marts":
        fact = write_layer(
            spark,
            wh,
            layer,
            {
                "fct_emissions": models.fct_emissions(
                    inputs["country_profile"], inputs["emissions_by_source"], clock.run_ts
                )
            },
        )
        fact_df = fact["fct_emissions"][1]
        rest = write_layer(
            spark,
            wh,
            layer,
            {
                "fct_trend": models.fct_trend(fact_df),
                "fct_ranking": models.fct_ranking(fact_df, clock.run_ts),
                "dim_country": models.dim_country(inputs["country_profile"], clock.run_ts),
            },
        )
        written = {**fact, **rest}
    else:
        raise ValueError(f"unknown layer {layer!r}")
    return written


def build_layer(
    spark: SparkSession,
    wh: Warehouse,
    layer: str,
    inputs: dict[str, DataFrame],
    clock: Clock,
) -> tuple[list[tuple], bool]:
    """Build, write and check one layer from its inputs; make it current if it passes."""
    return check_and_publish(spark, wh, layer, build_frames(spark, wh, layer, inputs, clock))


def check_and_publish(
    spark: SparkSession, wh: Warehouse, layer: str, written: dict[str, tuple[str, DataFrame]]
) -> tuple[list[tuple], bool]:
    """Check a layer's written candidate versions; make them current if all checks pass."""
    relations = {name: df for name, (_, df) in written.items()}
    rows = _report_rows(layer, run_checks(relations, LAYER_CHECKS[layer]))
    passed = all(r[5] == "pass" for r in rows)
    if passed:
        schema = schema_name(layer, wh.target, "main")
        for name, (version, df) in written.items():
            make_current(spark, wh.table_root(layer, name), version)
            publish_view(df, schema, name)
    return rows, passed


def layer_inputs(spark: SparkSession, wh: Warehouse, layer: str) -> dict[str, DataFrame]:
    """The current tables a layer is built from."""
    names = {
        "staging": [("raw", "raw_emissions"), ("raw", "raw_indicators")],
        "intermediate": [("staging", "stg_emissions"), ("staging", "stg_indicators")],
        "marts": [("intermediate", "country_profile"), ("intermediate", "emissions_by_source")],
    }[layer]
    return {name: read_current(spark, wh.table_root(src, name)) for src, name in names}


def refresh_layers(
    spark: SparkSession,
    wh: Warehouse,
    clock: Clock,
    inputs: dict[str, DataFrame] | None = None,
    layers: tuple[str, ...] = LAYERS,
) -> tuple[list[tuple], bool]:
    """Build and check ``layers`` in order, stopping before the next layer on a failure.

    ``inputs`` gives the raw frames of the first layer; later layers read the
    tables the previous layer made current.
    """
    rows: list[tuple] = []
    for i, layer in enumerate(layers):
        first = inputs if (i == 0 and inputs is not None) else layer_inputs(spark, wh, layer)
        layer_rows, passed = build_layer(spark, wh, layer, first, clock)
        rows += layer_rows
        if not passed:
            for later in layers[i + 1 :]:
                rows += _skipped_rows(later, LAYER_CHECKS[later])
            return rows, False
    return rows, True


def refresh_marts(
    spark: SparkSession,
    raw_emissions: DataFrame,
    raw_indicators: DataFrame,
    wh: Warehouse,
    clock: Clock,
) -> DataFrame:
    """Staging, intermediate and marts from the raw tables, with each layer's check report."""
    rows, _ = refresh_layers(
        spark, wh, clock, {"raw_emissions": raw_emissions, "raw_indicators": raw_indicators}
    )
    return spark.createDataFrame(rows, REPORT_DDL)


# The resumable daily run ------------------------------------------------------


class RunLog:
    """Step log of all runs: an append-only table of step events under the warehouse folder.

    The latest event of a run's step is its state. The table is created empty up
    front, so reading it never depends on a folder existing.
    """

    DDL = "run string, step string, status string, rows bigint, detail string, at timestamp"

    def __init__(self, spark: SparkSession, root: str, clock: Clock):
        """Continue the last run if it stopped midway at the same clock, else begin a new one.

        A run that finished, or in which a step failed, is over: its successor
        does every step again, with whatever has landed since.
        """
        self.spark = spark
        self.root = root
        spark.createDataFrame([], self.DDL).write.mode("append").parquet(root)
        events = spark.read.schema(self.DDL).parquet(root)
        stamp = clock.run_ts.isoformat()
        last = events.groupBy("run").agg(F.max("at").alias("at")).orderBy(F.desc("at")).first()
        self.run = last["run"] if last else ""
        state = self.steps()
        stopped = all(e["status"] == "done" for e in state.values()) and len(state) < len(STEPS)
        if not (self.run.startswith(f"{stamp} ") and stopped):
            self.run = f"{stamp} {uuid.uuid4().hex[:8]}"

    def steps(self) -> dict[str, Row]:
        """The latest event of each step of this run."""
        events = self.spark.read.schema(self.DDL).parquet(self.root).where(F.col("run") == self.run)
        last = events.groupBy("step").agg(F.max(F.struct("at", "status", "rows", "detail")).alias("e"))
        return {r["step"]: r["e"] for r in last.collect()}

    def mark(self, step: str, status: str, rows: int | None, detail: str | None) -> None:
        at = datetime.now(timezone.utc)
        self.spark.createDataFrame([(self.run, step, status, rows, detail, at)], self.DDL).coalesce(1).write.mode(
            "append"
        ).parquet(self.root)


def daily_refresh(
    spark: SparkSession,
    landing: DataFrame,
    seed_indicators: DataFrame,
    pages: DataFrame,
    wh: Warehouse,
    clock: Clock,
    until: str | None = None,
) -> DataFrame:
    """Load emissions and indicators, then build, check and publish every layer.

    ``seed_indicators`` is the raw indicator table as earlier loads left it,
    used when the warehouse has no raw indicator table yet; later runs start
    from the warehouse's own. Run it every day over the same warehouse: each
    call is a new run, unless the last one stopped midway at the same clock and
    is continued. Returns the run's steps: the status of each (done, failed,
    pending), its row count or check summary, and whether it was done before.
    """
    log = RunLog(spark, f"{wh.root}/_run_log", clock)
    before = log.steps()
    results: dict[str, tuple] = {}
    for step in STEPS:
        e = before.get(step)
        if e is not None and e["status"] == "done":
            results[step] = (step, "done", e["rows"], e["detail"], True)
            if step == until:
                break
            continue
        try:
            if step == "load_emissions":
                res = load_emissions(spark, landing, wh.table_root("raw", "raw_emissions"), clock.run_ts)
                rows, detail = res.rows_after, f"read {res.rows_read}, kept {res.rows_kept}"
            elif step == "load_indicators":
                root = wh.table_root("raw", "raw_indicators")
                existing = read_current(spark, root) if current_version(spark, root) else seed_indicators
                res = load_indicators(spark, existing, pages, root, clock.current_year, clock.run_ts)
                rows, detail = res.rows_after, f"read {res.rows_read}, kept {res.rows_kept}"
            else:
                report, passed = refresh_layers(spark, wh, clock, layers=(step,))
                failing = [f"{r[1]}.{r[2]} {r[3]}: {r[4]}" for r in report if r[5] == "fail"]
                if not passed:
                    raise ChecksFailed("; ".join(failing))
                rows, detail = len(report), "all checks pass"
        except (LoadRefused, ChecksFailed) as exc:
            log.mark(step, "failed", None, str(exc))
            results[step] = (step, "failed", None, str(exc), False)
            break
        log.mark(step, "done", rows, detail)
        results[step] = (step, "done", rows, detail, False)
        if step == until:
            break
    out = [results.get(s, (s, "pending", None, None, False)) for s in STEPS]
    return spark.createDataFrame(out, STEP_DDL)


# Job entry points ---------------------------------------------------------------


def refresh_marts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and check the layers from the landed tables; the check report of every layer."""
    panel = Panel.from_tables(spark, base_dir)
    wh = Warehouse(new_workspace(spark, "refresh_marts"))
    return refresh_marts(spark, panel.raw_emissions, panel.raw_indicators, wh, panel.clock)


def daily_refresh_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole daily run over the landed tables, in a fresh warehouse folder; its step log."""
    wh = Warehouse(new_workspace(spark, "daily_refresh"))
    return daily_refresh(
        spark,
        read_landing(spark, base_dir),
        read_indicators_landed(spark, base_dir),
        read_pages(spark, base_dir),
        wh,
        run_clock(spark, base_dir),
    )


def published_tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The current version of every table the run publishes that has one."""
    out = {}
    for layer, names in (
        ("raw", ["raw_emissions", "raw_indicators"]),
        ("staging", ["stg_emissions", "stg_indicators"]),
        ("intermediate", ["country_profile", "emissions_by_source"]),
        ("marts", ["fct_emissions", "fct_trend", "fct_ranking", "dim_country"]),
    ):
        for name in names:
            root = wh.table_root(layer, name)
            if current_version(spark, root):
                out[name] = read_current(spark, root)
    return out


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free checksum of a table's rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).cast("string").alias("checksum"))
