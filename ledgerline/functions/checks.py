"""Row checks of the column spec.

A checked column passes when it is present (not NULL, not blank after trimming
spaces), its stripped text has the tag's shape, and the cleaned value exists.
The last condition rejects values of the right shape that cannot be stored
('3000000000', '2023-02-30') instead of letting them fail a later cast.
Checks are never NULL: a NULL input gives false.

Every function takes the raw value and, optionally, its already stripped text,
so a caller can strip once and reuse the result for checking and cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from ledgerline.functions.cleaning import (
    ANY_DATE_SHAPE,
    DEFAULT_DECIMAL,
    INTEGER_SHAPE,
    YMD_SLASH,
    clean_date_text,
    clean_decimal_text,
    clean_integer_text,
)
from ledgerline.functions.text import date_chars, numeric_chars
from ledgerline.spec import DATE, DECIMAL, INTEGER

DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"


def is_present(c: Column) -> Column:
    """Not NULL and not blank after trimming spaces; never NULL itself."""
    return F.coalesce(F.trim(c) != "", F.lit(False))


def integer_shape(c: Column, s: Column | None = None) -> Column:
    s = numeric_chars(c) if s is None else s
    return is_present(c) & F.coalesce(s.rlike(INTEGER_SHAPE), F.lit(False))


def decimal_shape(c: Column, s: Column | None = None) -> Column:
    s = numeric_chars(c) if s is None else s
    return is_present(c) & F.coalesce(s.rlike(DECIMAL_SHAPE), F.lit(False))


def date_shape(c: Column, d: Column | None = None, more: Sequence[str] = ()) -> Column:
    """``more`` are shapes accepted beside the usual ones."""
    d = date_chars(c) if d is None else d
    return is_present(c) & F.coalesce(d.rlike("|".join([ANY_DATE_SHAPE, *more])), F.lit(False))


def stripped(c: Column, tag: str) -> Column:
    """The stripped text a tag's check and cleaner read."""
    return date_chars(c) if tag == DATE else numeric_chars(c)


def check_column(
    c: Column, tag: str, text: Column | None = None, decimal_type: str = DEFAULT_DECIMAL
) -> Column:
    """Full check of one value under its tag; unchecked tags always pass."""
    if tag not in (INTEGER, DECIMAL, DATE):
        return F.lit(True)
    text = stripped(c, tag) if text is None else text
    if tag == INTEGER:
        return integer_shape(c, text) & clean_integer_text(text).isNotNull()
    if tag == DECIMAL:
        return decimal_shape(c, text) & clean_decimal_text(text, decimal_type).isNotNull()
    return date_shape(c, text) & (text.rlike(YMD_SLASH) | clean_date_text(text).isNotNull())
