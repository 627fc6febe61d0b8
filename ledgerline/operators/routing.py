"""Validate rows against a column spec, flag them, and clean them into typed columns.

The plan strips each checked column once, cleans the stripped text once, and
derives every check from those two values, in three stacked projections that
Catalyst keeps apart (it does not collapse projections that would repeat a
regex, and ``ONCE`` keeps filters above them). Any table and any spec work: columns are looked up by name, and a
non-string column is checked on its text form (a double 3.0 as '3.0').
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ledgerline.functions.checks import DECIMAL_SHAPE, stripped
from ledgerline.functions.cleaning import (
    DATE_FORMATS,
    DEFAULT_DECIMAL,
    YMD_SLASH,
    clean_date_text,
    clean_decimal_text,
    clean_integer_text,
)
from ledgerline.spec import DATE, DECIMAL, INTEGER, ColumnSpec

IS_VALID = "is_valid"
# Filters on the flag also read this column, which Spark takes for unpredictable. So it doesn't
# move them below the projections, where it would compute all checks a second time.
ONCE = "__once"


def _text(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, StringType):
        return F.col(name)
    text = F.col(name).cast("string")
    if not isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return text
    # large and tiny numbers print with an exponent; write their digits out instead
    digits = F.regexp_replace(F.col(name).cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def _t(name: str) -> str:
    return f"__text_{name}"


def _c(name: str) -> str:
    return f"__clean_{name}"


def _ok(name: str) -> str:
    return f"__ok_{name}"


def flag_columns(df: DataFrame, spec: ColumnSpec, decimal_type: str = DEFAULT_DECIMAL) -> DataFrame:
    """Add, per checked spec column, its cleaned value and check result, plus ``is_valid``.

    Helper columns are named ``__clean_<col>`` and ``__ok_<col>``; use the
    functions below rather than reading them directly.
    """
    checked = [(n, t) for n, t in spec if t in (INTEGER, DECIMAL, DATE)]
    base = df.columns
    stripped_df = df.select(*base, *[stripped(_text(df, n), t).alias(_t(n)) for n, t in checked])

    def cleaned(n: str, t: str) -> Column:
        text = F.col(_t(n))
        if t == INTEGER:
            return clean_integer_text(text)
        if t == DECIMAL:
            return clean_decimal_text(text, decimal_type)
        return clean_date_text(text, (*DATE_FORMATS, *spec.more_dates))

    cleaned_df = stripped_df.select(
        *base, *[_t(n) for n, _ in checked], *[cleaned(n, t).alias(_c(n)) for n, t in checked]
    )

    def ok(n: str, t: str) -> Column:
        # a value is only read from a text that is there and, except for decimals, of the right shape
        text, read = F.col(_t(n)), F.col(_c(n)).isNotNull()
        if t == INTEGER:
            return read
        if t == DECIMAL:
            return read & text.rlike(DECIMAL_SHAPE)
        return read | F.coalesce(text.rlike(YMD_SLASH), F.lit(False))

    oks = [ok(n, t).alias(_ok(n)) for n, t in checked]
    flagged = cleaned_df.select(*base, *[_c(n) for n, _ in checked], *oks)
    valid = reduce(lambda a, b: a & b, [F.col(_ok(n)) for n, _ in checked], F.lit(True))
    return flagged.withColumns({IS_VALID: valid, ONCE: F.spark_partition_id()})


def _cleaned_select(spec: ColumnSpec) -> list[Column]:
    out = []
    for n, t in spec:
        out.append(F.col(_c(n)).alias(n) if t in (INTEGER, DECIMAL, DATE) else F.col(n))
    return out


def route_rows(df: DataFrame, spec: ColumnSpec) -> DataFrame:
    """All rows and columns unchanged, plus a never-NULL ``is_valid`` flag."""
    return flag_columns(df, spec).select(*df.columns, IS_VALID)


def valid_of(flagged: DataFrame, spec: ColumnSpec, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The valid rows of ``flag_columns`` output, cleaned and typed in spec order."""
    return flagged.where(F.col(IS_VALID) & (F.col(ONCE) >= 0)).select(*_cleaned_select(spec), *keep)


def invalid_of(flagged: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The invalid rows of ``flag_columns`` output, with the given raw columns."""
    return flagged.where(~F.col(IS_VALID) & (F.col(ONCE) >= 0)).select(*columns)


def valid_cleaned(df: DataFrame, spec: ColumnSpec, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows passing every check, cleaned and typed in spec order, plus ``keep`` columns as they are."""
    return valid_of(flag_columns(df, spec), spec, keep)


def invalid_raw(df: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Rows failing any check, with all their columns as stored."""
    return invalid_of(flag_columns(df, spec), df.columns)


def clean_by_spec(df: DataFrame, spec: ColumnSpec, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every row, valid or not, cleaned into typed columns (NULL where unreadable)."""
    return flag_columns(df, spec).select(*_cleaned_select(spec), *keep)


def failed_columns(df: DataFrame, spec: ColumnSpec) -> Column:
    """Array of the checked columns that fail, in spec order; only valid on ``flag_columns`` output."""
    names = [F.when(~F.col(_ok(n)), F.lit(n)) for n in spec.checked]
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def check_results(spec: ColumnSpec) -> list[tuple[str, Column]]:
    """(column, check result) pairs; only valid on ``flag_columns`` output."""
    return [(n, F.col(_ok(n))) for n in spec.checked]


def cleaned_value(name: str) -> Column:
    """Cleaned value of a checked column; only valid on ``flag_columns`` output."""
    return F.col(_c(name))
