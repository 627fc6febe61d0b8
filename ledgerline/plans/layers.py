"""The layers of the warehouse as pure DataFrame builders.

bronze (raw text) -> silver (valid, typed) and error (invalid, raw)
silver -> dim_product and facts -> customer reports

Each ``*_increment`` builder takes its whole upstream table and its own
target and returns the rows to append: comparing the full upstream with the
target is what lets a rerun repair a run that stopped between layers. With no
target yet, the first-load builder is used instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.tokens import normalize_nulls
from ledgerline.operators import incremental, routing
from ledgerline.spec import TRANSACTION_COLUMNS, ColumnSpec

BRONZE_COLUMNS = list(TRANSACTION_COLUMNS)
FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "transaction_date",
    "quantity",
    "price",
    "tax",
]
DIM_COLUMNS = ["product_id", "product_name"]

# Default run times stamped on quarantined rows by a first and a later load.
FIRST_LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LATER_LOAD_TIME = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)


def run_time_literal(run_time: dt.datetime):
    """A timestamp literal independent of the session time zone (naive means UTC)."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    micros = int(run_time.timestamp()) * 1_000_000 + run_time.microsecond
    return F.timestamp_micros(F.lit(micros))


def normalized_batch(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The eight feed columns with missing-value tokens turned into NULL, and the columns to ``keep`` as they are."""
    return normalize_nulls(feed.select(*BRONZE_COLUMNS, *keep), BRONZE_COLUMNS)


def bronze_increment(batch: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Normalized batch rows whose raw transaction id (or whole keyless row) is not stored."""
    if bronze is None:
        return batch.select(*BRONZE_COLUMNS)
    return incremental.new_rows_by_raw_key(
        batch.select(*BRONZE_COLUMNS), bronze.select(*BRONZE_COLUMNS), "transaction_id", BRONZE_COLUMNS
    )


def routed(bronze: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Bronze rows with their checks and cleaned values, for deriving both silver and error rows."""
    return routing.flag_columns(bronze.select(*BRONZE_COLUMNS), spec)


def silver_from_routed(flagged: DataFrame, silver: DataFrame | None, spec: ColumnSpec) -> DataFrame:
    """Valid routed rows whose cleaned transaction id is not in silver yet."""
    rows = routing.valid_of(flagged, spec)
    return rows if silver is None else incremental.anti_join_on_key(rows, silver, "transaction_id")


def error_from_routed(flagged: DataFrame, error: DataFrame | None, run_time: dt.datetime) -> DataFrame:
    """Invalid routed rows whose raw key (or whole keyless row) is not quarantined yet, stamped."""
    return error_from_invalid(routing.invalid_of(flagged, BRONZE_COLUMNS), error, run_time)


def error_from_invalid(
    invalid: DataFrame, error: DataFrame | None, run_time: dt.datetime, keep: Sequence[str] = (), columns: Sequence[str] = BRONZE_COLUMNS
) -> DataFrame:
    """Invalid rows not quarantined yet, stamped, with the columns to ``keep``; the first of ``columns`` is the raw key."""
    if error is not None:
        invalid = incremental.new_rows_by_raw_key(invalid, error, columns[0], columns)
    return _stamp(invalid, run_time, keep, columns)


def silver_rows(bronze: DataFrame, spec: ColumnSpec) -> DataFrame:
    """First load of silver: every valid bronze row, cleaned and typed; repeats kept."""
    return routing.valid_cleaned(bronze.select(*spec.names), spec)


def silver_increment(bronze: DataFrame, silver: DataFrame | None, spec: ColumnSpec) -> DataFrame:
    """Valid cleaned bronze rows whose cleaned transaction id is not in silver yet."""
    rows = silver_rows(bronze, spec)
    return rows if silver is None else incremental.anti_join_on_key(rows, silver, "transaction_id")


def _stamp(rows: DataFrame, run_time: dt.datetime, keep: Sequence[str] = (), columns: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    return rows.select(
        *columns, F.lit(False).alias("is_valid"), run_time_literal(run_time).alias("error_timestamp"), *keep
    )


def error_rows(bronze: DataFrame, spec: ColumnSpec, run_time: dt.datetime = FIRST_LOAD_TIME) -> DataFrame:
    """First load of the error table: invalid bronze rows as raw text, flagged and stamped."""
    return _stamp(routing.invalid_raw(bronze.select(*BRONZE_COLUMNS), spec), run_time)


def error_increment(
    bronze: DataFrame, error: DataFrame | None, spec: ColumnSpec, run_time: dt.datetime = LATER_LOAD_TIME
) -> DataFrame:
    """Invalid bronze rows whose raw key (or whole keyless row) is not quarantined yet."""
    return error_from_invalid(routing.invalid_raw(bronze.select(*BRONZE_COLUMNS), spec), error, run_time)


def dim_rows(silver: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name) pairs; names compare as exact text, NULL is a value."""
    return silver.select(*DIM_COLUMNS).distinct()


def dim_increment(silver: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Pairs for product ids not in the dimension yet; renames of known products are ignored."""
    pairs = dim_rows(silver)
    return pairs if dim is None else incremental.anti_join_on_key(pairs, dim, "product_id")


def fact_rows(silver: DataFrame) -> DataFrame:
    """Silver without the product name."""
    return silver.select(*FACT_COLUMNS)


def facts_increment(silver: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Silver rows whose transaction id is not in the facts yet."""
    rows = fact_rows(silver)
    return rows if facts is None else incremental.anti_join_on_key(rows, facts, "transaction_id")
