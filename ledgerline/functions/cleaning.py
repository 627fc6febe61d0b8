"""Cleaners: stripped text to typed values, NULL for anything unreadable.

Casts are guarded by a shape regex and use ``try_cast``/``try_to_date``, so a
bad value yields NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from ledgerline.functions.text import date_chars, numeric_chars

DEFAULT_DECIMAL = "decimal(18,6)"
INTEGER_SHAPE = r"^-?[0-9]+(\.0)?$"

# Date shapes after stripping, and the pattern each one is parsed with.
# YYYY/MM/DD passes validation but has no parse pattern, so it cleans to NULL.
YMD_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
YMD_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
DMY_DASH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
DMY_SLASH = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# The four shapes as one alternation, so a value is scanned once.
ANY_DATE_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})$"
# Further shapes that a column spec can accept: a day with a time, and the days of YYYY/MM/DD.
DAY_WITH_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", "yyyy-MM-dd HH:mm:ss")
SLASHED_DAY = (YMD_SLASH, "yyyy/MM/dd")
DATE_FORMATS = ((YMD_DASH, "yyyy-MM-dd"), (DMY_DASH, "dd-MM-yyyy"), (DMY_SLASH, "dd/MM/yyyy"))


def clean_integer_text(s: Column) -> Column:
    """32-bit integer from already stripped text: one trailing '.0' dropped, else NULL.

    ``try_cast`` gives NULL out of range, whatever the session's ANSI setting. It raises and
    catches an error for each text that is no number, which takes longer than all other checks
    of a row, so it only sees texts of the right shape.
    """
    whole = F.when(s.endswith(".0"), s.substr(F.lit(1), F.length(s) - 2)).otherwise(s)
    return F.when(s.rlike(INTEGER_SHAPE), whole.try_cast("int"))


def clean_integer(c: Column) -> Column:
    """Strip noise, drop one trailing '.0' and read a 32-bit integer ('P100' gives 100)."""
    return clean_integer_text(numeric_chars(c))


def clean_decimal_text(s: Column, decimal_type: str = DEFAULT_DECIMAL) -> Column:
    """Signed decimal from stripped text ('.5' and '5.' read), rounded half up to the scale.

    The text holds only digits, '.' and '-', and ``try_cast`` reads exactly the
    forms -?digits[.digits] (either side of the point may be empty, not both),
    giving NULL for anything else or beyond the type's range. An empty text, which is
    all that words leave, would cost an error that Spark raises and catches.
    """
    return F.when(s != "", s.try_cast(decimal_type))


def clean_decimal(c: Column, decimal_type: str = DEFAULT_DECIMAL) -> Column:
    """Strip noise and read a decimal; NULL when unreadable or beyond the type's range."""
    return clean_decimal_text(numeric_chars(c), decimal_type)


def _day(d: Column, pattern: str) -> Column:
    """The day in a text of the pattern's shape, NULL for an impossible one.

    Spark casts a plain day faster than it parses one by a pattern, so that is kept for other shapes.
    """
    if sorted(re.split("[-/]", pattern)) != ["MM", "dd", "yyyy"]:
        return F.try_to_date(d, pattern)
    year, month, day = (d.substr(pattern.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd"))
    iso = d if pattern == "yyyy-MM-dd" else F.concat(year, F.lit("-"), month, F.lit("-"), day)
    return iso.try_cast("date")


def clean_date_text(d: Column, formats=DATE_FORMATS) -> Column:
    """Parse stripped date text by its shape; unknown shapes and impossible days give NULL."""
    expr = None
    for shape, pattern in formats:
        parsed = _day(d, pattern)
        expr = F.when(d.rlike(shape), parsed) if expr is None else expr.when(d.rlike(shape), parsed)
    return expr


def clean_date(c: Column, formats=DATE_FORMATS) -> Column:
    """Strip noise and parse YYYY-MM-DD, DD-MM-YYYY or DD/MM/YYYY."""
    return clean_date_text(date_chars(c), formats)
