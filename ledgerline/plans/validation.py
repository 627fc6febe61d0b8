"""Validation jobs over incoming rows: flags, reasons, summaries, cleaning and profiles.

Each job takes (spark, input_dir) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.text import digits_only
from ledgerline.functions.tokens import normalize_nulls
from ledgerline.operators import incremental, profiling, routing
from ledgerline.plans import layers
from ledgerline.plans.state import OneLoad
from ledgerline.session import new_work_dir
from ledgerline.sources.inputs import read_input, read_spec
from ledgerline.sources.warehouse import Warehouse
from ledgerline.spec import TRANSACTION_COLUMNS

# Run time stamped on rejected rows of a reshaped batch unless given.
RESHAPED_LOAD_TIME = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)

INTEGER_COLUMNS = ["transaction_id", "customer_id", "product_id", "quantity"]
DECIMAL_COLUMNS = ["price", "tax"]


def normalized_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """txn_feed with missing-value tokens turned into NULL in the eight CSV columns."""
    return normalize_nulls(read_input(spark, input_dir, "txn_feed"), TRANSACTION_COLUMNS)


def _both_tables(spark: SparkSession, input_dir: str, columns: list[str]) -> DataFrame:
    feed = normalize_nulls(read_input(spark, input_dir, "txn_feed").select(*columns))
    landed = normalize_nulls(read_input(spark, input_dir, "txn_landed").select(*columns))
    return feed.unionByName(landed)


def route_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every feed row with its columns unchanged and an ``is_valid`` flag."""
    return routing.route_rows(normalized_feed(spark, input_dir), read_spec(spark, input_dir))


def rejection_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each rejected feed row: raw id, file and the spec columns that failed, in spec order."""
    spec = read_spec(spark, input_dir)
    flagged = routing.flag_columns(normalized_feed(spark, input_dir), spec)
    return flagged.where(~F.col(routing.IS_VALID) & (F.col(routing.ONCE) >= 0)).select(
        "transaction_id", "src_file", routing.failed_columns(flagged, spec).alias("failed_columns")
    )


def validation_summary_by_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per incoming file: rows, valid and invalid rows, and failures per checked column."""
    spec = read_spec(spark, input_dir)
    flagged = routing.flag_columns(normalized_feed(spark, input_dir), spec)
    failures = [F.count(F.when(~ok, 1)).alias(f"{name}_failures") for name, ok in routing.check_results(spec)]
    return flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col(routing.IS_VALID), 1)).alias("valid_rows"),
        F.count(F.when(~F.col(routing.IS_VALID), 1)).alias("invalid_rows"),
        *failures,
    )


def clean_by_spec(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every feed row cleaned into typed columns by tag, NULL for anything unreadable."""
    spec = read_spec(spark, input_dir)
    return routing.clean_by_spec(normalized_feed(spark, input_dir), spec, keep=["src_file"])


def _reshaped(spark: SparkSession, input_dir: str):
    spec = read_spec(spark, input_dir, "reshaped")
    batch = read_input(spark, input_dir, "feed_reshaped")
    strings = [f.name for f in batch.schema.fields if isinstance(f.dataType, StringType) and f.name != "src_file"]
    return spec, normalize_nulls(batch, strings)


def spec_driven_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid rows of the reshaped batch under its own spec, cleaned, in spec order."""
    spec, batch = _reshaped(spark, input_dir)
    return routing.valid_cleaned(batch, spec)


def reshaped_quarantine(spark: SparkSession, input_dir: str, run_time: dt.datetime = RESHAPED_LOAD_TIME) -> DataFrame:
    """Rejected rows of the reshaped batch, as they arrived, written to their own error table."""
    spec, batch = _reshaped(spark, input_dir)
    rejected = routing.invalid_raw(batch, spec).select(
        *batch.columns, F.lit(False).alias("is_valid"), layers.run_time_literal(run_time).alias("error_timestamp")
    )
    wh = Warehouse(spark, new_work_dir(spark, "reshaped"))
    wh.append("error/reshaped_transactions", rejected, 0)
    return wh.read("error/reshaped_transactions")


def strip_non_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each raw transaction id and the same text reduced to ASCII digits."""
    feed = normalized_feed(spark, input_dir)
    return feed.select("transaction_id", digits_only(F.col("transaction_id")).alias("digits_only"))


def integer_value_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct raw value of the integer columns: shape, cleaned value, verdict, frequency."""
    counts = profiling.value_counts(_both_tables(spark, input_dir, INTEGER_COLUMNS), INTEGER_COLUMNS)
    return profiling.integer_value_checks(counts)


def decimal_value_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct raw price and tax value: shape, cleaned amount, verdict, frequency."""
    counts = profiling.value_counts(_both_tables(spark, input_dir, DECIMAL_COLUMNS), DECIMAL_COLUMNS)
    return profiling.decimal_value_checks(counts)


def date_value_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct raw transaction date: shape, parsed date, verdict, frequency."""
    counts = profiling.value_counts(_both_tables(spark, input_dir, ["transaction_date"]), ["transaction_date"])
    return profiling.date_value_checks(counts)


def cleaned_id_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned transaction ids reached from several raw spellings among valid rows of both tables."""
    spec = read_spec(spark, input_dir)
    rows = _both_tables(spark, input_dir, list(TRANSACTION_COLUMNS))
    valid = routing.valid_cleaned(rows, spec, keep=[F.col("transaction_id").alias("__raw_id")])
    return profiling.id_collisions(valid, "transaction_id", "__raw_id")


def ignored_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid feed rows that resend a stored transaction id with different values."""
    spec = read_spec(spark, input_dir)
    compared = ["transaction_id", "customer_id", "transaction_date", "product_id", "quantity", "price", "tax"]
    landed = routing.valid_cleaned(normalize_nulls(read_input(spark, input_dir, "txn_landed").select(*TRANSACTION_COLUMNS)), spec)
    feed = routing.valid_cleaned(normalized_feed(spark, input_dir), spec, keep=["src_file"])
    known = feed.join(landed.select("transaction_id").distinct(), on="transaction_id", how="left_semi")
    return incremental.anti_join_null_safe(known, landed.select(*compared), compared).select(*compared, "src_file")


def _file_day(src_file: F.Column) -> F.Column:
    return F.try_to_date(F.regexp_extract(src_file, r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2), "yyyy-MM-dd")


def late_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid feed rows dated in a calendar month before the month their file arrived."""
    spec = read_spec(spark, input_dir)
    rows = routing.valid_cleaned(normalized_feed(spark, input_dir), spec, keep=["src_file"])
    rows = rows.where(F.col("transaction_date").isNotNull()).withColumn("file_day", _file_day(F.col("src_file")))
    late = F.trunc("transaction_date", "month") < F.trunc("file_day", "month")
    return rows.where(late).select(
        "transaction_id",
        "src_file",
        "transaction_date",
        "file_day",
        F.datediff("file_day", "transaction_date").alias("days_late"),
    )


def file_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per incoming file: arrival day, rows, valid rows, date range of valid rows and run history."""
    spec = read_spec(spark, input_dir)
    flagged = routing.flag_columns(normalized_feed(spark, input_dir), spec)
    valid_date = F.when(F.col(routing.IS_VALID), routing.cleaned_value("transaction_date"))
    files = flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(routing.IS_VALID), 1)).alias("valid_rows"),
        F.min(valid_date).alias("min_date"),
        F.max(valid_date).alias("max_date"),
    )
    history = read_input(spark, input_dir, "load_runs").groupBy("src_file").agg(
        F.min("started_at").alias("first_run_at"),
        F.count(F.lit(1)).alias("runs"),
        F.max(F.col("stage_reached") == "reports").alias("complete"),
    )
    return files.join(history, on="src_file", how="left").select(
        "src_file",
        _file_day(F.col("src_file")).alias("file_day"),
        "rows",
        "valid_rows",
        "min_date",
        "max_date",
        "first_run_at",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def product_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Products seen in silver after a load under two or more names."""
    return profiling.name_variants(OneLoad(spark, input_dir).silver_after)


def duplicate_feed_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feed rows, as stored, occurring more than once, with their number of copies."""
    return profiling.duplicate_rows(read_input(spark, input_dir, "txn_feed"))


def keyless_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct rows without a transaction id, their copies in each table and whether they load."""
    others = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    feed = normalize_nulls(read_input(spark, input_dir, "txn_feed").select(*TRANSACTION_COLUMNS))
    landed = normalize_nulls(read_input(spark, input_dir, "txn_landed").select(*TRANSACTION_COLUMNS))
    tagged = feed.where(F.col("transaction_id").isNull()).select(*others, F.lit(False).alias("__landed")).unionByName(
        landed.where(F.col("transaction_id").isNull()).select(*others, F.lit(True).alias("__landed"))
    )
    return (
        tagged.groupBy(*others)
        .agg(
            F.count(F.when(F.col("__landed"), 1)).alias("in_landed"),
            F.count(F.when(~F.col("__landed"), 1)).alias("in_feed"),
        )
        .withColumn("appended", F.col("in_landed") == 0)
    )


def validation_partition_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bronze rows after a load split into valid and invalid, against silver and error row counts."""
    state = OneLoad(spark, input_dir)
    flags = routing.route_rows(state.bronze_after, state.spec).select(
        F.when(F.col(routing.IS_VALID), F.lit(1)).otherwise(F.lit(2)).alias("__kind")
    )
    tagged = (
        flags.unionByName(state.silver_after.select(F.lit(3).alias("__kind")))
        .unionByName(state.error_after.select(F.lit(4).alias("__kind")))
    )
    out = tagged.agg(
        F.count(F.when(F.col("__kind") <= 2, 1)).alias("bronze_rows"),
        F.count(F.when(F.col("__kind") == 1, 1)).alias("valid_rows"),
        F.count(F.when(F.col("__kind") == 2, 1)).alias("invalid_rows"),
        F.count(F.when(F.col("__kind") == 3, 1)).alias("silver_rows"),
        F.count(F.when(F.col("__kind") == 4, 1)).alias("error_rows"),
    )
    return out


def incoming_row_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every feed row and where one load leaves it: already_stored, rejected, id_known or loaded."""
    state = OneLoad(spark, input_dir)
    identity = incremental.row_identity("transaction_id", TRANSACTION_COLUMNS)
    marked = incremental.marked_known(normalized_feed(spark, input_dir), identity, state.bronze_before, identity, "__stored")
    flagged = routing.flag_columns(marked, state.spec)
    known = incremental.marked_known(flagged, routing.cleaned_value("transaction_id"), state.silver_before, F.col("transaction_id"), "__in_silver")
    outcome = F.when(F.col("__stored"), "already_stored").when(~F.col(routing.IS_VALID), "rejected").when(F.col("__in_silver"), "id_known")
    return known.select(*TRANSACTION_COLUMNS, "src_file", outcome.otherwise("loaded").alias("outcome"))
