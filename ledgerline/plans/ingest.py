"""Ingest jobs: null tokens, CSV lines, bronze appends, audits, key scans and drift checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.tokens import normalize_nulls
from ledgerline.operators import incremental
from ledgerline.plans import layers, runs
from ledgerline.plans.state import OneLoad
from ledgerline.session import new_work_dir
from ledgerline.sources import csv, jdbc
from ledgerline.sources.drift import SchemaDriftError, changes_frame
from ledgerline.sources.inputs import read_input
from ledgerline.sources.warehouse import Warehouse
from ledgerline.spec import TRANSACTION_COLUMNS


def null_token_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """The feed with missing-value tokens in its eight CSV columns turned into NULL."""
    return normalize_nulls(read_input(spark, input_dir, "txn_feed"), TRANSACTION_COLUMNS)


def ingest_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incoming, stored and new row counts of a bronze load, and whether it is skipped."""
    state = OneLoad(spark, input_dir)
    return incremental.ingest_counts(state.feed, state.table("txn_landed"), state.bronze_added)


def csv_scan_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw CSV lines parsed into the eight text columns, with file and line number."""
    return csv.parse_lines(read_input(spark, input_dir, "feed_lines"))


def csv_malformed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """CSV lines with more fields than the header, written to a quarantine folder and read back."""
    bad = csv.malformed_lines(read_input(spark, input_dir, "feed_lines"))
    wh = Warehouse(spark, new_work_dir(spark, "csv-quarantine"))
    wh.append("quarantine/csv_lines", bad, 0)
    return wh.read("quarantine/csv_lines")


def csv_file_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows of the CSV lines appended to bronze (unseen raw ids), over-long lines quarantined."""
    lines = read_input(spark, input_dir, "feed_lines")
    wh = Warehouse(spark, new_work_dir(spark, "csv-ingest"))
    wh.append("bronze", layers.normalized_batch(read_input(spark, input_dir, "txn_landed")), 0)
    wh.append("quarantine/csv_lines", csv.malformed_lines(lines), 1)
    result = runs.RunResult(1)
    runs.load_bronze(wh, csv.parse_lines(lines), 1, result)
    runs.log_stage(wh, 1, "feed_lines", "bronze", result)
    return wh.rows_of_run("bronze", 1)


def jdbc_key_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct stored transaction ids of bronze, the set an incoming row is checked against.

    With a relational warehouse the same set comes from ``jdbc.stored_keys``;
    here bronze is the landed Parquet table.
    """
    landed = layers.normalized_batch(read_input(spark, input_dir, "txn_landed"))
    return jdbc.stored_keys_from_table(landed, "transaction_id")


def schema_drift_guard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Try to append the reshaped batch to bronze; report each column difference that refused it."""
    wh = Warehouse(spark, new_work_dir(spark, "drift"))
    wh.append("bronze", layers.normalized_batch(read_input(spark, input_dir, "txn_landed")), 0)
    batch = read_input(spark, input_dir, "feed_reshaped").drop("src_file")
    try:
        wh.append("bronze", batch, 1)
    except SchemaDriftError as refused:
        return changes_frame(spark, refused.changes)
    return changes_frame(spark, [])
