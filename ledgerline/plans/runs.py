"""Daily load runs against a stored warehouse.

A run takes one batch of feed rows through every layer, in dependency order:

1. bronze: append normalized rows with unseen raw keys (and log the counts);
2. silver and error: validate the bronze rows not yet routed and append what
   each target lacks;
3. dimension and facts: read the silver rows not yet loaded into the star,
   append what is new;
4. reports: rebuild both customer reports from the facts.

Runs get increasing ids within a warehouse, and every appended row carries
the id of the run that wrote it (``load_run``). The run log records the last
stage each run completed, which gives each layer a watermark: the silver
stage of the latest run that completed it had compared every bronze row
stored at that time, so a later run reads only bronze rows with a larger
``load_run`` (Parquet statistics skip the older files) and compares them with
the whole silver table, and with as much of error and facts as they may repeat
(see ``may_repeat``). This is the same result as comparing the whole bronze table, at a cost that follows the new data, and it is what lets
a rerun repair a run that stopped between layers without repeating writes.
When bronze gets no new rows and the previous run finished, the later layers
are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import incremental, reports
from ledgerline.plans import layers
from ledgerline.sources import csv
from ledgerline.sources.warehouse import ADDED_TO, LOAD_RUN, RUN_LOG_SCHEMA, Warehouse
from ledgerline.spec import ColumnSpec, TRANSACTION_SPEC

LONG_LINES = "quarantine/csv_lines"
STAGES = ("bronze", "silver", "star", "reports")
FINISHED = ("reports", "skipped")
# Stages at or past which a run had routed bronze into silver/error, and loaded silver into the star.
ROUTED = ("silver", "star", "reports", "skipped")
STARRED = ("star", "reports", "skipped")
TABLES = ("bronze", "silver", "error", "dim_product", "facts", "customer_insights", "customer_monthly_totals")
RUN_LOG_COLUMNS = [column.split()[0] for column in RUN_LOG_SCHEMA.split(", ")]


@dataclass
class RunResult:
    run_id: int
    incoming_rows: int = 0
    stored_rows: int = 0
    new_rows: int = 0
    skipped: bool = False
    stage_reached: str | None = None
    added: dict[str, int] = field(default_factory=dict)


def log_stage(wh: Warehouse, run_id: int, label: str | None, stage: str, result: RunResult | None, source_run: int | None = None) -> None:
    """Log a stage, with the rows that came in, were stored and are new in each layer once they are known."""
    log_runs(wh, [(run_id, source_run, label, stage, result)])


def log_runs(wh: Warehouse, stages: list[tuple[int, int | None, str | None, str, RunResult | None]]) -> None:
    """Log stages of several runs at once, each as ``log_stage`` does."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    counts = lambda r: (r.incoming_rows, r.stored_rows, r.new_rows, *(r.added.get(name, 0) for name in ADDED_TO)) if r else (None,) * 7
    wh.log([dict(zip(RUN_LOG_COLUMNS, (*stage, *counts(result), now))) for *stage, result in stages])


@dataclass(frozen=True)
class LogState:
    next_run: int
    previous_finished: bool
    routed_upto: int
    starred_upto: int
    reported_upto: int
    bronze_rows: int | None = None  # known after a run

    def after(self, result: RunResult) -> LogState:
        """The state that a run leaves, so that one right behind it needn't look it up."""
        upto = lambda stages, before: result.run_id if result.stage_reached in stages else before
        return LogState(
            result.run_id + 1,
            result.stage_reached in FINISHED,
            upto(ROUTED, self.routed_upto),
            upto(STARRED, self.starred_upto),
            upto(FINISHED, self.reported_upto),
            result.stored_rows + result.new_rows,
        )


def log_state(wh: Warehouse) -> LogState:
    """Next run id, whether the latest run finished, and the watermarks of silver, star and reports.

    One aggregate over the run log (one row per stage a run logged). A run logs
    'started' first and its last stage when it ends or stops, so a run that
    crashed part way shows only 'started' and counts as unfinished.
    """
    log = wh.read("runs")
    if log is None:
        return LogState(1, True, -1, -1, -1)
    row = log.agg(
        F.max("run_id").alias("top"),
        F.max(F.when(F.col("stage").isin(*ROUTED), F.col("run_id"))).alias("routed"),
        F.max(F.when(F.col("stage").isin(*STARRED), F.col("run_id"))).alias("starred"),
        F.max(F.when(F.col("stage").isin(*FINISHED), F.col("run_id"))).alias("finished"),
    ).first()
    if row["top"] is None:
        return LogState(1, True, -1, -1, -1)
    upto = [-1 if row[name] is None else int(row[name]) for name in ("routed", "starred", "finished")]
    return LogState(int(row["top"]) + 1, row["finished"] == row["top"], *upto)


def next_run_id(wh: Warehouse) -> int:
    return log_state(wh).next_run


def together(wh: Warehouse, *writes: Callable[[], int]) -> list[int]:
    """Make writes that don't depend on each other at the same time, as one small write leaves most of a cluster idle."""
    with ThreadPoolExecutor(len(writes)) as threads:
        return [done.result() for done in [threads.submit(inheritable_thread_target(wh.spark)(write)) for write in writes]]


def load_bronze(
    wh: Warehouse, feed: DataFrame, run_id: int, result: RunResult, incoming_rows: int | None = None, stored_rows: int | None = None
) -> None:
    """Append the batch's new rows to bronze and record incoming, stored and new row counts.

    The first two are counted here unless the caller knows both.
    """
    batch = layers.normalized_batch(feed)
    stored = wh.read("bronze")
    if incoming_rows is not None and stored_rows is not None:
        result.incoming_rows, result.stored_rows = incoming_rows, stored_rows
    elif stored is None:
        result.incoming_rows = feed.count()
    else:
        counts = feed.select(F.lit(True).alias("incoming")).unionByName(stored.select(F.lit(False).alias("incoming")))
        row = counts.agg(F.count(F.when(F.col("incoming"), 1)).alias("i"), F.count(F.when(~F.col("incoming"), 1)).alias("s")).first()
        result.incoming_rows, result.stored_rows = int(row["i"]), int(row["s"])
    if result.incoming_rows < result.stored_rows:
        stored = incremental.held_by_batch(stored, batch, "transaction_id", layers.BRONZE_COLUMNS)
    result.new_rows = wh.append("bronze", layers.bronze_increment(batch, stored), run_id)
    result.added["bronze"] = result.new_rows


def may_repeat(wh: Warehouse, name: str, upto: int, settled: bool) -> DataFrame | None:
    """The rows of a table that rows written upstream after run ``upto`` may repeat.

    The rows of a raw key all reach bronze in one run, and those of a cleaned id silver. So once
    every layer has taken all rows up to a run (``settled``), later ones can only repeat what error
    and facts have got since. That is nothing, or what is left of a failed write, so Spark is told to
    broadcast it, and neither side is shuffled. Otherwise it is the whole table.
    """
    return F.broadcast(wh.read_since(name, upto)) if settled and upto >= 0 and wh.exists(name) else wh.read(name)


def load_silver_and_error(
    wh: Warehouse, spec: ColumnSpec, run_id: int, run_time: dt.datetime, result: RunResult, routed_upto: int = -1, settled: bool = False
) -> None:
    """Route bronze rows written after run ``routed_upto`` into silver and error.

    Both appends check the new rows: keeping the checked rows for the second would take longer.
    """
    flagged = layers.routed(wh.read_since("bronze", routed_upto), spec)
    result.added["silver"], result.added["error"] = together(
        wh,
        lambda: wh.append("silver", layers.silver_from_routed(flagged, wh.read("silver"), spec), run_id),
        lambda: wh.append("error", layers.error_from_routed(flagged, may_repeat(wh, "error", routed_upto, settled), run_time), run_id),
    )


def load_star(wh: Warehouse, run_id: int, result: RunResult, starred_upto: int = -1, settled: bool = False) -> None:
    """Load silver rows written after run ``starred_upto`` into the dimension and the facts."""
    silver = wh.read_since("silver", starred_upto)
    result.added["dim_product"], result.added["facts"] = together(
        wh,
        lambda: wh.append("dim_product", layers.dim_increment(silver, wh.read("dim_product")), run_id),
        lambda: wh.append("facts", layers.facts_increment(silver, may_repeat(wh, "facts", starred_upto, settled)), run_id),
    )


def rebuild_reports(wh: Warehouse, result: RunResult | None = None, upto: int | None = None) -> None:
    """Compute both reports from the facts, or from those of the runs up to ``upto``."""
    facts = wh.read("facts") if upto is None else wh.read_stored("facts").where(F.col(LOAD_RUN) <= upto)
    n1, n2 = together(
        wh,
        lambda: wh.replace("customer_insights", reports.customer_insights(facts)),
        lambda: wh.replace("customer_monthly_totals", reports.customer_monthly_totals(facts)),
    )
    if result is not None:
        result.added["customer_insights"] = n1
        result.added["customer_monthly_totals"] = n2


def touched_customers(wh: Warehouse, after_run: int) -> DataFrame:
    """The customers who gained facts in runs after ``after_run``."""
    return wh.read_since("facts", after_run).select("customer_id").distinct()


def update_reports(wh: Warehouse, after_run: int, result: RunResult) -> None:
    """Bring both reports up to date by computing only the rows of customers who gained facts after ``after_run``.

    All other rows are carried over as they are stored.
    """
    facts = wh.read("facts").join(touched_customers(wh, after_run), "customer_id", "left_semi")
    for name, report in (("customer_insights", reports.customer_insights), ("customer_monthly_totals", reports.customer_monthly_totals)):
        untouched = wh.read(name).join(touched_customers(wh, after_run), "customer_id", "left_anti")
        result.added[name] = wh.replace(name, untouched.unionByName(report(facts)))


def refresh(
    wh: Warehouse,
    feed: DataFrame,
    spec: ColumnSpec = TRANSACTION_SPEC,
    run_time: dt.datetime = layers.LATER_LOAD_TIME,
    source_run: int | None = None,
    label: str | None = None,
    stop_after: str | None = None,
    only_touched: bool = False,
    state: LogState | None = None,
    incoming_rows: int | None = None,
) -> RunResult:
    """Load one batch through all layers; ``stop_after`` names the last stage to run.

    With ``only_touched``, the reports are not rebuilt but updated for the customers who gained facts.

    ``source_run`` is an outside id of the run (a scheduler's run id, a stream's
    batch id), kept in the run log. ``state`` and ``incoming_rows`` (the rows of the feed) are
    looked up unless given.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}")
    state = state or log_state(wh)
    run_id = state.next_run
    result = RunResult(run_id)
    log_stage(wh, run_id, label, "started", None, source_run)

    def stop(stage: str) -> RunResult:
        result.stage_reached = stage
        log_stage(wh, run_id, label, stage, result, source_run)
        return result

    load_bronze(wh, feed, run_id, result, incoming_rows, state.bronze_rows)
    if result.new_rows == 0 and state.previous_finished:
        result.skipped = True
        return stop("skipped")
    if stop_after == "bronze":
        return stop("bronze")

    # a target that a failed run left missing is loaded from everything upstream
    routed_upto = state.routed_upto if wh.exists("silver") and wh.exists("error") else -1
    settled = state.previous_finished and routed_upto >= 0
    load_silver_and_error(wh, spec, run_id, run_time, result, routed_upto, settled)
    if stop_after == "silver":
        return stop("silver")

    load_star(wh, run_id, result, state.starred_upto if wh.exists("dim_product") and wh.exists("facts") else -1, settled)
    if stop_after == "star":
        return stop("star")

    if only_touched and wh.exists("customer_insights") and wh.exists("customer_monthly_totals"):
        update_reports(wh, state.reported_upto, result)
    else:
        rebuild_reports(wh, result)
    return stop("reports")


def quarantine_long_lines(wh: Warehouse, lines: DataFrame, run_id: int) -> int:
    """Keep the lines of CSV files that have too many fields, each file's once; returns how many are new."""
    long = csv.malformed_lines(lines, line_no_col=None, keep=("src_file",))
    stored = wh.read(LONG_LINES)
    return wh.append(LONG_LINES, long if stored is None else incremental.anti_join_null_safe(long, stored, long.columns), run_id)


def refresh_from_folder(wh: Warehouse, folder: str, spec: ColumnSpec = TRANSACTION_SPEC, run_time: dt.datetime = layers.LATER_LOAD_TIME) -> RunResult:
    """Load all CSV files below ``folder`` as one batch through all layers.

    Lines with too many fields reach no layer and go to the ``quarantine/csv_lines`` table.
    Loading a folder again changes no table.
    """
    lines = csv.read_lines(wh.spark, folder).withColumn("src_file", csv.relative_path(F.col("src_path"), folder))
    quarantine_long_lines(wh, lines, next_run_id(wh))
    return refresh(wh, csv.parse_lines(lines, line_no_col=None, keep=("src_file",)), spec, run_time, label=folder)


def seed(
    wh: Warehouse,
    landed: DataFrame,
    spec: ColumnSpec = TRANSACTION_SPEC,
    run_time: dt.datetime = layers.FIRST_LOAD_TIME,
    run_id: int = 0,
) -> None:
    """First load of every layer from an existing bronze table (``landed``)."""
    bronze = layers.normalized_batch(landed)
    wh.append("bronze", bronze, run_id)
    flagged = layers.routed(wh.read("bronze"), spec)
    together(
        wh,
        lambda: wh.append("silver", layers.silver_from_routed(flagged, None, spec), run_id),
        lambda: wh.append("error", layers.error_from_routed(flagged, None, run_time), run_id),
    )
    silver = wh.read("silver")
    together(
        wh,
        lambda: wh.append("dim_product", layers.dim_rows(silver), run_id),
        lambda: wh.append("facts", layers.fact_rows(silver), run_id),
    )
    rebuild_reports(wh)
    log_stage(wh, run_id, "seed", "reports", None)


def full_rebuild(wh: Warehouse, spec: ColumnSpec = TRANSACTION_SPEC, run_time: dt.datetime = layers.LATER_LOAD_TIME) -> int:
    """Drop and rebuild silver, error, dimension and facts from the whole bronze table.

    Each layer is replaced by its first load: silver and error are read from
    bronze, dimension and facts from the new silver, so no table is rewritten
    from itself. Both reports are rebuilt from the new facts. Returns the run id.
    """
    run_id = next_run_id(wh)
    log_stage(wh, run_id, "full rebuild", "started", None)
    flagged = layers.routed(wh.read("bronze"), spec)
    together(
        wh,
        lambda: wh.replace("silver", layers.silver_from_routed(flagged, None, spec), run_id),
        lambda: wh.replace("error", layers.error_from_routed(flagged, None, run_time), run_id),
    )
    silver = wh.read("silver")
    together(
        wh,
        lambda: wh.replace("dim_product", layers.dim_rows(silver), run_id),
        lambda: wh.replace("facts", layers.fact_rows(silver), run_id),
    )
    rebuild_reports(wh)
    log_stage(wh, run_id, "full rebuild", "reports", None)
    return run_id


def table_counts(wh: Warehouse) -> dict[str, int]:
    return {name: wh.count(name) for name in TABLES}


def counts_frame(spark: SparkSession, before: dict[str, int], after: dict[str, int]) -> DataFrame:
    rows = [(t, before[t], after[t], after[t] - before[t]) for t in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint")
