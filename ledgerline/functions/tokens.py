"""Missing-value tokens of a CSV reader and their normalization to NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

# The 19 default missing-value tokens of the pandas CSV reader (pandas 2.x),
# matched exactly: case-sensitive, no trimming. The empty string is one of them.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_token(c: Column) -> Column:
    """The value, or NULL when it is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*NA_TOKENS), c)


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn missing-value tokens into NULL in the given (default: all string) columns.

    Other columns and values are left byte for byte; applying it twice equals once.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    targets = set(columns)
    return df.select(
        *[null_token(F.col(name)).alias(name) if name in targets else F.col(name) for name in df.columns]
    )
