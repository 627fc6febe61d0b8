"""A stored index of the keys in bronze, so that a load finds its new rows without reading bronze.

The index has a row for each raw transaction id (and for each different row without one)
with the run that brought it and how many bronze rows it has. As all rows of a key come
from one run, entries never change, and a load only adds its own. The entries are dealt
into folders by a hash of the key; a load reads the folders that its keys fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import incremental
from ledgerline.plans import layers, loads, runs
from ledgerline.plans.backlog import with_files
from ledgerline.plans.catch_up import numbered
from ledgerline.sources.inputs import read_input
from ledgerline.sources.warehouse import LOAD_RUN, Warehouse

INDEX = "index/bronze_keys"
BUCKETS = 64


def _identity() -> Column:
    return incremental.row_identity("transaction_id", layers.BRONZE_COLUMNS)


def _bucket(identity: Column) -> Column:
    return F.pmod(F.xxhash64(identity), F.lit(BUCKETS)).cast("int")


def not_indexed(wh: Warehouse, rows: DataFrame, identity: Column) -> DataFrame:
    """The rows whose identity the index lacks, reading only the folders that may hold it."""
    index = wh.read(INDEX)
    if index is None:
        return rows
    touched = [r["bucket"] for r in rows.select(_bucket(identity).alias("bucket")).distinct().collect()]  # BUCKETS at most
    known = index.where(F.col("bucket").isin(touched)).select(F.col("identity").alias("__known"))
    return rows.join(known, identity == F.col("__known"), "left_anti")


def update_index(wh: Warehouse, after_run: int) -> None:
    """Add the keys of bronze rows written after ``after_run``; those that the index has already are left out."""
    rows = wh.read_stored("bronze").where(F.col(LOAD_RUN) > after_run)
    entries = rows.groupBy(_identity().alias("identity"), LOAD_RUN).agg(F.count("*").alias("bronze_rows"))
    new = not_indexed(wh, entries, F.col("identity")).withColumn("bucket", _bucket(F.col("identity")))
    wh.append(INDEX, new.repartition("bucket"), None, partition_by=["bucket"])


def load_bronze_indexed(wh: Warehouse, feed: DataFrame, label: str) -> int:
    """Append the feed's new rows to bronze by the index, which then takes on their keys; returns their number."""
    return load_files_indexed(wh, feed.withColumn("src_file", F.lit(label)), [label])


def load_files_indexed(wh: Warehouse, feed: DataFrame, order: list[str]) -> int:
    """Do the same for several files at once: a key belongs to the first in ``order`` that has it, as if each were loaded alone.

    If the last load stopped before its keys were indexed, this is made up for first.
    """
    if not order:
        return 0
    ran = wh.read("runs").agg(F.max("run_id"), F.max(F.when(F.col("stage") == "bronze", F.col("run_id")))).first()
    if ran[0] != ran[1]:
        update_index(wh, -1 if ran[1] is None else ran[1])
    first = ran[0] + 1
    log = lambda stage: runs.log_runs(wh, [(first + i, None, f, stage, None) for i, f in enumerate(order)])
    log("started")
    rows = layers.normalized_batch(numbered(feed, order, LOAD_RUN, first), [LOAD_RUN])
    if len(order) > 1:
        rows = incremental.from_one_source(rows, _identity(), LOAD_RUN)
    new_rows = wh.append("bronze", not_indexed(wh, rows, _identity()), None)
    update_index(wh, first - 1)
    log("bronze")
    return new_rows


def start_index(wh: Warehouse, landed: DataFrame) -> None:
    """Store the bronze rows that there are before the first load, with their index."""
    wh.append("bronze", layers.normalized_batch(landed), 0)
    update_index(wh, -1)
    runs.log_stage(wh, 0, None, "bronze", None)


def stored_key_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every raw transaction id in bronze, the file that brought it and its rows, after loading the waiting files, and then the last one."""
    wh = loads.new_warehouse(spark, "key-index")
    start_index(wh, read_input(spark, input_dir, "txn_landed"))
    feed = read_input(spark, input_dir, "txn_feed")
    order = loads.arrival_order(feed, read_input(spark, input_dir, "load_runs"))
    for files in (order[:-1], order[-1:]):
        load_files_indexed(wh, feed, files)
    key = F.col("identity.key")
    return with_files(wh, INDEX).where(key.isNotNull()).select(key.alias("transaction_id"), "src_file", "bronze_rows")
