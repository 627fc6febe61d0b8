"""Column-level functions: null tokens, stripping, checks and cleaners.

All of them return native ``Column`` expressions, so they run inside
whole-stage codegen and never call back into Python.
"""

from ledgerline.functions.tokens import NA_TOKENS, normalize_nulls, null_token
from ledgerline.functions.text import date_chars, digits_only, numeric_chars
from ledgerline.functions.cleaning import clean_date, clean_decimal, clean_integer
from ledgerline.functions.checks import (
    check_column,
    date_shape,
    decimal_shape,
    integer_shape,
    is_present,
    stripped,
)

__all__ = [
    "NA_TOKENS",
    "normalize_nulls",
    "null_token",
    "date_chars",
    "digits_only",
    "numeric_chars",
    "clean_date",
    "clean_decimal",
    "clean_integer",
    "check_column",
    "date_shape",
    "decimal_shape",
    "integer_shape",
    "is_present",
    "stripped",
]
