"""Checks and cleaners on single values, including the odd ones."""

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import checks, cleaning, text, tokens
from ledgerline.operators import routing
from ledgerline.spec import TRANSACTION_SPEC

# (tag, raw value, shape check, cleaned value, full check)
VALUES = [
    ("integer", "42", True, 42, True),
    ("integer", "42.0", True, 42, True),
    ("integer", "X42", True, 42, True),
    ("integer", " 007 ", True, 7, True),
    ("integer", "T-10", True, -10, True),
    ("integer", "1e5", True, 15, True),
    ("integer", "42.00", False, None, False),
    ("integer", "1.5", False, None, False),
    ("integer", "1-2", False, None, False),
    ("integer", "3000000000", True, None, False),
    ("integer", "-2147483648", True, -2147483648, True),
    ("integer", " ", False, None, False),
    ("integer", None, False, None, False),
    ("integer", "４２", False, None, False),
    ("decimal", "$1,234.50", True, Decimal("1234.5"), True),
    ("decimal", "-0.25", True, Decimal("-0.25"), True),
    ("decimal", "(12.50)", True, Decimal("12.5"), True),
    ("decimal", "1,5", True, Decimal("15"), True),
    ("decimal", ".5", False, Decimal("0.5"), False),
    ("decimal", "5.", False, Decimal("5"), False),
    ("decimal", "1.2.3", False, None, False),
    ("decimal", "ninety", False, None, False),
    ("decimal", "0.1234565", True, Decimal("0.123457"), True),
    ("decimal", "-0.1234565", True, Decimal("-0.123457"), True),
    ("decimal", "1000000000000", True, None, False),
    ("decimal", "999999999999.999999", True, Decimal("999999999999.999999"), True),
    ("decimal", "12.50 EUR", True, Decimal("12.5"), True),
    ("date", "2024-02-29", True, dt.date(2024, 2, 29), True),
    ("date", "03-04-2024", True, dt.date(2024, 4, 3), True),
    ("date", "03/04/2024", True, dt.date(2024, 4, 3), True),
    ("date", "2024-04-03Z", True, dt.date(2024, 4, 3), True),
    ("date", "2024/04/03", True, None, True),
    ("date", "2023-02-30", True, None, False),
    ("date", "07/18/2023", True, None, False),
    ("date", " 2024-04-03", False, None, False),
    ("date", "2024-04-03 10:00:00", False, None, False),
    ("date", "2024-4-3", False, None, False),
    ("date", None, False, None, False),
]


@pytest.fixture(scope="module")
def value_rows(spark):
    df = spark.createDataFrame([(i, v) for i, (_, v, *_rest) in enumerate(VALUES)], "i int, v string")
    cols = []
    for tag in ("integer", "decimal", "date"):
        shape = {"integer": checks.integer_shape, "decimal": checks.decimal_shape, "date": checks.date_shape}[tag]
        clean = {"integer": cleaning.clean_integer, "decimal": cleaning.clean_decimal, "date": cleaning.clean_date}[tag]
        cols += [
            shape(F.col("v")).alias(f"{tag}_shape"),
            clean(F.col("v")).alias(f"{tag}_clean"),
            checks.check_column(F.col("v"), tag).alias(f"{tag}_ok"),
        ]
    return {r["i"]: r for r in df.select("i", *cols).collect()}


@pytest.mark.parametrize("i", range(len(VALUES)), ids=[f"{t}:{v!r}" for t, v, *_ in VALUES])
def test_value_table(value_rows, i):
    tag, _, shape, cleaned, ok = VALUES[i]
    row = value_rows[i]
    assert row[f"{tag}_shape"] is shape
    assert row[f"{tag}_clean"] == cleaned
    assert row[f"{tag}_ok"] is ok


def test_null_tokens_exact_and_idempotent(spark):
    raw = ["", "NA", " NA", "na", "N/A ", "NaN", "nan", "#N/A", "null", "None", "x", None]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    once = tokens.normalize_nulls(df)
    got = [r["v"] for r in once.collect()]
    assert got == [None, None, " NA", "na", "N/A ", None, None, None, None, None, "x", None]
    assert [r["v"] for r in tokens.normalize_nulls(once).collect()] == got


def test_unreadable_integers_take_no_longer(spark):
    def seconds(text):
        rows = spark.range(2_000_000).select(F.concat(F.lit(text), F.col("id") % 1000).alias("v"))
        tries = []
        for _ in range(3):
            start = time.perf_counter()
            assert rows.select(cleaning.clean_integer_text(F.col("v")).alias("i")).agg(F.count("i")).first()[0] == (2_000_000 if text == "1" else 0)
            tries.append(time.perf_counter() - start)
        return min(tries)

    assert seconds("1-") < 4 * seconds("1")


def test_digits_only(spark):
    df = spark.createDataFrame([("T-1.0",), ("１２3",), ("abc",), (None,)], "v string")
    assert [r[0] for r in df.select(text.digits_only(F.col("v"))).collect()] == ["10", "3", "", None]


def test_route_rows_partitions_input(spark):
    rows = [
        ("1", "501.0", "2023-07-11", "P100", "A", "3.0", "76.27", "7.7"),
        ("T2", "", "2023-07-11", "100", "A", "3.0", "76.27", "7.7"),
        (None, "5", "2023/07/11", "100", None, "1", "1", "1"),
        ("4", "5", "2023-07-11", "100", "A", "1", "Two", "1"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRANSACTION_SPEC.names))
    flags = [r["is_valid"] for r in routing.route_rows(df, TRANSACTION_SPEC).collect()]
    assert flags == [True, False, False, False]
    valid = routing.valid_cleaned(df, TRANSACTION_SPEC).collect()
    assert len(valid) == 1 and valid[0]["transaction_id"] == 1 and valid[0]["product_id"] == 100
    assert routing.invalid_raw(df, TRANSACTION_SPEC).count() == 3


def test_days_are_cast_and_not_parsed_by_pattern(spark):
    texts = ["2024-02-29", "29-02-2024", "29/02/2024", "2023-02-29", "31-04-2024", "00/01/2024", "0000-01-01", "2024/02/29", "", None]
    days = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", cleaning.clean_date_text(F.col("t")).cast("string").alias("day"))
    assert "gettimestamp" not in days._jdf.queryExecution().optimizedPlan().toString()
    assert [r["day"] for r in days.orderBy("i").collect()] == ["2024-02-29"] * 3 + [None] * 3 + ["0000-01-01"] + [None] * 3
