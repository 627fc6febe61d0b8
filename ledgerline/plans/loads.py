"""Named jobs that write a warehouse and return what they read back.

Each job takes (spark, input_dir), builds a fresh warehouse below the
session's shared folder, and returns a DataFrame over stored tables. The
starting state of a later load is the first load of every layer from the
landed bronze table (``txn_landed``); the load itself reads ``txn_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.operators import reports
from ledgerline.plans import catch_up, layers, runs
from ledgerline.plans.state import OneLoad
from ledgerline.session import new_work_dir
from ledgerline.sources.inputs import read_input, read_spec
from ledgerline.sources.warehouse import Warehouse
from ledgerline.spec import ColumnSpec


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse below the session's shared folder."""
    return Warehouse(spark, new_work_dir(spark, purpose))


def seeded(spark: SparkSession, input_dir: str, purpose: str) -> tuple[Warehouse, object]:
    """A warehouse holding the first load of every layer from the landed table, and the spec."""
    spec = read_spec(spark, input_dir)
    wh = new_warehouse(spark, purpose)
    runs.seed(wh, read_input(spark, input_dir, "txn_landed"), spec)
    return wh, spec


def _loaded(spark: SparkSession, input_dir: str, purpose: str) -> tuple[Warehouse, runs.RunResult]:
    wh, spec = seeded(spark, input_dir, purpose)
    result = runs.refresh(wh, read_input(spark, input_dir, "txn_feed"), spec, label="txn_feed")
    return wh, result


def refreshed(spark: SparkSession, input_dir: str, purpose: str) -> tuple[Warehouse, ColumnSpec]:
    """A warehouse after the first load and one load of the feed, and the spec."""
    wh, spec = seeded(spark, input_dir, purpose)
    runs.refresh(wh, read_input(spark, input_dir, "txn_feed"), spec, label="txn_feed")
    return wh, spec


# First loads ---------------------------------------------------------------


def silver_validated(spark: SparkSession, input_dir: str) -> DataFrame:
    """First load of silver from the landed bronze table: valid rows, cleaned and typed."""
    spec = read_spec(spark, input_dir)
    wh = new_warehouse(spark, "silver")
    bronze = layers.normalized_batch(read_input(spark, input_dir, "txn_landed"))
    wh.append("silver", layers.silver_rows(bronze, spec), 0)
    return wh.read("silver")


def silver_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """First load of the error table: invalid landed rows as raw text, flagged and stamped."""
    spec = read_spec(spark, input_dir)
    wh = new_warehouse(spark, "error")
    bronze = layers.normalized_batch(read_input(spark, input_dir, "txn_landed"))
    wh.append("error", layers.error_rows(bronze, spec), 0)
    return wh.read("error")


def dim_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """First load of the product dimension from the first load of silver."""
    wh = new_warehouse(spark, "dim")
    wh.append("silver", silver_validated(spark, input_dir), 0)
    wh.append("dim_product", layers.dim_rows(wh.read("silver")), 0)
    return wh.read("dim_product")


def facts_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """First load of the fact table: silver without the product name."""
    wh = new_warehouse(spark, "facts")
    wh.append("silver", silver_validated(spark, input_dir), 0)
    wh.append("facts", layers.fact_rows(wh.read("silver")), 0)
    return wh.read("facts")


# One later load ------------------------------------------------------------


def bronze_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feed rows appended to bronze: unseen raw ids, and keyless rows not stored yet."""
    wh = new_warehouse(spark, "bronze")
    wh.append("bronze", layers.normalized_batch(read_input(spark, input_dir, "txn_landed")), 0)
    result = runs.RunResult(1)
    runs.load_bronze(wh, read_input(spark, input_dir, "txn_feed"), 1, result)
    runs.log_stage(wh, 1, "txn_feed", "bronze", result)
    return wh.rows_of_run("bronze", 1)


def silver_validated_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows a later load appends to silver (cleaned ids not stored yet)."""
    wh, result = _loaded(spark, input_dir, "silver-inc")
    return wh.rows_of_run("silver", result.run_id)


def silver_quarantine_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows a later load appends to the error table (raw keys not quarantined yet)."""
    wh, result = _loaded(spark, input_dir, "error-inc")
    return wh.rows_of_run("error", result.run_id)


def dim_product_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pairs a later load adds to the dimension (product ids not stored yet)."""
    wh, result = _loaded(spark, input_dir, "dim-inc")
    return wh.rows_of_run("dim_product", result.run_id)


def facts_transactions_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows a later load appends to the facts."""
    wh, result = _loaded(spark, input_dir, "facts-inc")
    return wh.rows_of_run("facts", result.run_id)


def customer_insights(spark: SparkSession, input_dir: str) -> DataFrame:
    """The insights table as rebuilt by a later load."""
    wh, _ = _loaded(spark, input_dir, "insights")
    return wh.read("customer_insights")


def customer_monthly_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """The customer-month table as rebuilt by a later load."""
    wh, _ = _loaded(spark, input_dir, "monthly")
    return wh.read("customer_monthly_totals")


def monthly_report_with_tax(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored customer-month table after a rebuild that adds the tax to it."""
    wh, _ = _loaded(spark, input_dir, "monthly-tax")
    wh.replace("customer_monthly_totals", reports.customer_monthly_totals(wh.read("facts"), with_tax=True))
    return wh.read("customer_monthly_totals")


def dim_product_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored history of product names, from silver after one load; the dimension itself ignores renames."""
    wh = new_warehouse(spark, "product-history")
    wh.replace("gold/dim_product_history", reports.product_name_periods(OneLoad(spark, input_dir).silver_after))
    return wh.read("gold/dim_product_history")


def products_bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pairs of products that at least one in a hundred customers bought both of, and how strongly they are linked."""
    wh = new_warehouse(spark, "bought-together")
    wh.replace("gold/customer_products", OneLoad(spark, input_dir).facts_after.select("customer_id", "product_id").distinct())
    return reports.products_bought_together(wh.read("gold/customer_products"))


def end_to_end_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows before, after and added per table for one load of the feed through every layer."""
    wh, spec = seeded(spark, input_dir, "e2e")
    before = runs.table_counts(wh)
    runs.refresh(wh, read_input(spark, input_dir, "txn_feed"), spec, label="txn_feed")
    return runs.counts_frame(spark, before, runs.table_counts(wh))


def replay_same_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the feed twice; the second run must add nothing and change no table."""
    wh, spec = seeded(spark, input_dir, "replay")
    feed = read_input(spark, input_dir, "txn_feed")
    runs.refresh(wh, feed, spec, label="txn_feed")
    prints = {t: wh.fingerprint(t) for t in runs.TABLES}
    counts = runs.table_counts(wh)
    runs.refresh(wh, feed, spec, label="txn_feed replay")
    after = runs.table_counts(wh)
    rows = [(t, after[t] - counts[t], wh.fingerprint(t) != prints[t]) for t in runs.TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_added_second_run bigint, changed boolean")


def full_rebuild_from_bronze(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver rebuilt in one pass from the whole bronze table after a load."""
    wh, _ = _loaded(spark, input_dir, "rebuild")
    runs.full_rebuild(wh, read_spec(spark, input_dir))
    return wh.read("silver")


# Sequences of runs ---------------------------------------------------------


def arrival_order(feed: DataFrame, load_runs: DataFrame) -> list[str]:
    """Feed files ordered by their earliest run start, ties (and files never run) by name.

    Collects one row per file: the list of files is metadata, not data.
    """
    first = load_runs.groupBy("src_file").agg(F.min("started_at").alias("first_run"))
    files = feed.select("src_file").distinct().join(first, on="src_file", how="left")
    return [r["src_file"] for r in files.orderBy(F.asc_nulls_last("first_run"), "src_file").collect()]


def partitioned_by_file(feed: DataFrame) -> DataFrame:
    """The feed stored with one partition per file, so that a run over one file reads that file's rows only."""
    path = new_work_dir(feed.sparkSession, "feed-by-file")
    feed.write.partitionBy("src_file").parquet(path)
    return feed.sparkSession.read.schema(feed.schema).parquet(path)


def daily_file_sequence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the feed one file per run, in arrival order; the final customer insights."""
    wh, spec = seeded(spark, input_dir, "daily")
    feed = partitioned_by_file(read_input(spark, input_dir, "txn_feed"))
    for src_file in arrival_order(feed, read_input(spark, input_dir, "load_runs")):
        runs.refresh(wh, feed.where(F.col("src_file") == src_file), spec, label=src_file)
    return wh.read("customer_insights")


def replay_log(wh: Warehouse, feed: DataFrame, log: list[tuple[int, str, str]], spec: ColumnSpec) -> None:
    """Repeat the runs of a log, given as (run id, file, last stage), in two passes however many runs there are.

    The first pass ends where the last stopped run did. The second resumes from the tables
    and the run log which that run left.
    """
    resumed = max((i for i, (*_, stage) in enumerate(log, 1) if stage != "reports"), default=0)
    for part in (log[:resumed], log[resumed:]):
        catch_up.load_logged(wh, feed, part, spec)


def replay_run_log(spark: SparkSession, input_dir: str) -> Warehouse:
    """Replay the loader's run log over the feed files, stopping runs where the log says they stopped."""
    wh, spec = seeded(spark, input_dir, "restart")
    feed = read_input(spark, input_dir, "txn_feed")
    log = read_input(spark, input_dir, "load_runs").join(feed.select("src_file").distinct(), on="src_file", how="left_semi")
    ordered = log.select("run_id", "src_file", "stage_reached").orderBy("started_at", "run_id").collect()  # a row a run
    replay_log(wh, feed, [tuple(r) for r in ordered], spec)
    return wh


def restart_after_stop(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact table after replaying the run log, stopped runs repaired by their reruns."""
    return replay_run_log(spark, input_dir).read("facts")


# Reports over the run log ----------------------------------------------------


def _outside_runs(wh: Warehouse) -> DataFrame:
    """(load_run, source_run) of all logged runs that have an outside id; one row a run."""
    return wh.read("runs").where("source_run IS NOT NULL").select(F.col("run_id").alias("load_run"), "source_run").distinct()


def growth_by_run(wh: Warehouse) -> DataFrame:
    """Per run: the rows that came in, the bronze rows before it, and the rows that it added to each layer."""
    log = wh.read("runs").where("incoming_rows IS NOT NULL")
    return log.select(F.col("source_run").alias("run_id"), "incoming_rows", "stored_rows", "new_rows", *[f"{name}_added" for name in runs.ADDED_TO])


def quarantine_ages(wh: Warehouse) -> DataFrame:
    """Per raw transaction id: its error rows, the run that brought the first, and the number of runs since then."""
    errors = wh.read_stored("error").groupBy("transaction_id").agg(F.count("*").alias("error_rows"), F.min("load_run").alias("load_run"))
    last = wh.read("runs").agg(F.max("run_id").alias("last"))
    aged = errors.join(F.broadcast(_outside_runs(wh)), "load_run", "left").crossJoin(F.broadcast(last))
    since = F.col("last") + 1 - F.greatest("load_run", F.lit(1))
    return aged.select("transaction_id", "error_rows", F.col("source_run").alias("first_run_id"), since.alias("runs_rejected"))


def customers_first_seen(wh: Warehouse) -> DataFrame:
    """Per customer: the first transaction date, and the run that first brought one of their facts."""
    first = wh.read_stored("facts").groupBy("customer_id").agg(F.min("transaction_date").alias("first_transaction_date"), F.min("load_run").alias("load_run"))
    return first.join(F.broadcast(_outside_runs(wh)), "load_run", "left").select("customer_id", "first_transaction_date", F.col("source_run").alias("first_run_id"))


def bronze_growth_by_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each run of the replayed run log brought into each layer."""
    grown = growth_by_run(replay_run_log(spark, input_dir))
    return read_input(spark, input_dir, "load_runs").join(grown, "run_id").select("run_id", "src_file", "started_at", "stage_reached", *grown.columns[1:])


def quarantine_aging(spark: SparkSession, input_dir: str) -> DataFrame:
    """For how many runs of the replayed run log each raw transaction id has stayed rejected."""
    return quarantine_ages(replay_run_log(spark, input_dir))


def customer_first_seen(spark: SparkSession, input_dir: str) -> DataFrame:
    """When each customer first bought, and which run of the replayed run log first brought them."""
    return customers_first_seen(replay_run_log(spark, input_dir))
