"""Character stripping used before shape checks and casts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def numeric_chars(c: Column) -> Column:
    """Keep only ASCII digits, '.' and '-' (so 'T-10' becomes '-10', '1e5' becomes '15')."""
    return F.regexp_replace(c, r"[^0-9.\-]+", "")


def date_chars(c: Column) -> Column:
    """Keep only ASCII digits, '/', ':', space and '-' (so '2024-04-03Z' becomes '2024-04-03')."""
    return F.regexp_replace(c, r"[^0-9/: \-]+", "")


def digits_only(c: Column) -> Column:
    """Keep only ASCII digits 0-9; sign and point are lost and the result may be empty."""
    return F.regexp_replace(c, r"[^0-9]", "")


def plain_decimal(number: Column) -> Column:
    """A double written out in digits: the shortest decimal that gives it back, with a decimal place and without an exponent."""
    exact = [F.format_string(f"%.{places}e", number) for places in (14, 15, 16)]
    text = F.coalesce(*[F.when(t.try_cast("double") == number, t) for t in exact], number.cast("string"))
    part = lambda i: F.regexp_extract(text, r"\A(-?)(\d\.\d+?)0*e([+-]\d+)\z", i)
    digits, exponent = F.replace(part(2), F.lit("."), F.lit("")), part(3).try_cast("int")
    decimals = F.coalesce(F.nullif(F.substring(digits, exponent + 2, F.length(digits)), F.lit("")), F.lit("0"))
    whole = F.concat(F.rpad(digits, exponent + 1, "0"), F.lit("."), decimals)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), F.regexp_replace(digits, r"0\z", ""))
    return F.when(exponent.isNull(), number.cast("string")).otherwise(F.concat(part(1), F.when(exponent < 0, small).otherwise(whole)))
