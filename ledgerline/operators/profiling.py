"""Profiles of raw values and rows: what each distinct value cleans to, repeats, collisions.

Profiles aggregate first and evaluate regexes and casts afterwards, on one row
per distinct value, so the cost of the checks does not grow with repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.checks import date_shape, decimal_shape, integer_shape
from ledgerline.functions.cleaning import YMD_SLASH, clean_date, clean_decimal, clean_integer
from ledgerline.functions.text import date_chars


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, raw_value, occurrences) for every distinct value, NULL being one value."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "raw_value")
    return long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def integer_value_checks(counts: DataFrame) -> DataFrame:
    raw = F.col("raw_value")
    return counts.select(
        "column_name",
        "raw_value",
        integer_shape(raw).alias("shape_ok"),
        clean_integer(raw).alias("cleaned"),
        "occurrences",
    ).select(
        "column_name", "raw_value", "shape_ok", "cleaned", (F.col("shape_ok") & F.col("cleaned").isNotNull()).alias("passes"), "occurrences"
    )


def decimal_value_checks(counts: DataFrame) -> DataFrame:
    raw = F.col("raw_value")
    return counts.select(
        "column_name",
        "raw_value",
        decimal_shape(raw).alias("shape_ok"),
        clean_decimal(raw).alias("cleaned"),
        "occurrences",
    ).select(
        "column_name", "raw_value", "shape_ok", "cleaned", (F.col("shape_ok") & F.col("cleaned").isNotNull()).alias("passes"), "occurrences"
    )


def date_value_checks(counts: DataFrame) -> DataFrame:
    raw = F.col("raw_value")
    slash_ymd = F.coalesce(date_chars(raw).rlike(YMD_SLASH), F.lit(False))
    return counts.select(
        "raw_value",
        date_shape(raw).alias("shape_ok"),
        clean_date(raw).alias("cleaned"),
        slash_ymd.alias("__slash"),
        "occurrences",
    ).select(
        "raw_value",
        "shape_ok",
        "cleaned",
        (F.col("shape_ok") & (F.col("cleaned").isNotNull() | F.col("__slash"))).alias("passes"),
        "occurrences",
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct full rows occurring at least twice, with their number of ``copies``.

    Equal rows have equal hashes, so whole rows are only grouped where a hash repeats.
    Grouping all of them would hold nearly every row of a file split in one task's memory.
    """
    row_hash = F.xxhash64(*df.columns)
    repeated = df.groupBy(row_hash.alias("__hash")).agg(F.count(F.lit(1)).alias("__rows")).where("__rows >= 2")
    candidates = df.join(repeated.select("__hash"), row_hash == F.col("__hash"), "left_semi")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def id_collisions(rows: DataFrame, clean_col: str, raw_col: str) -> DataFrame:
    """Clean ids reached from two or more distinct raw texts: sorted raw forms and row count.

    Aggregates (clean id, raw text) first, so the list per clean id holds one
    entry per spelling however many rows share it.
    """
    spellings = rows.groupBy(clean_col, raw_col).agg(F.count(F.lit(1)).alias("__rows"))
    return (
        spellings.groupBy(clean_col)
        .agg(
            F.count(F.lit(1)).alias("__forms"),
            F.array_sort(F.collect_list(raw_col)).alias("raw_forms"),
            F.sum("__rows").alias("rows"),
        )
        .where(F.col("__forms") >= 2)
        .select(clean_col, "raw_forms", "rows")
    )


def name_variants(silver: DataFrame) -> DataFrame:
    """Products seen under two or more names (NULL counting as one): sorted names, NULL flag, rows."""
    pairs = silver.groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("__rows"))
    return (
        pairs.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("__variants"),
            F.array_sort(F.collect_list("product_name")).alias("names"),
            F.max(F.col("product_name").isNull()).alias("has_null_name"),
            F.sum("__rows").alias("rows"),
        )
        .where(F.col("__variants") >= 2)
        .select("product_id", "names", "has_null_name", "rows")
    )
