"""Backlogs, corrections, other layouts and the key index, on small batches made up for the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import plain_decimal
from ledgerline.operators import incremental, reports
from ledgerline.plans import key_index, runs
from ledgerline.sources.warehouse import Warehouse
from tests.test_runs import batch, row

FEED = [
    row("1", f="a"),
    row("1", price="2.00", f="a"),
    row("2", price="x", f="a"),
    row(None, cust="8", f="a"),
    row("T1", cust="502", f="b"),
    row("2", f="b"),
    row("3", pid="7", name="Cup", f="b"),
    row(None, cust="8", f="b"),
    row("3", f="c"),
    row("4", pid="7", name="Big cup", f="c"),
    row("5", cust="503", f="c"),
]
ORDER = ["b", "a", "c"]


@pytest.fixture
def new_warehouse(spark):
    return lambda: Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_plain_decimals_give_the_same_double(spark):
    numbers = [0.0, -0.0, 3.0, -2.5, 1e7, 12345678.5, 0.001, 1.5e-7, 2e23, 1e300, 0.1 + 0.2, 2.0**-44, 1 / 3, 123456789012345678.0, 2.3e-308]
    rows = spark.createDataFrame([(n,) for n in [*numbers, float("inf"), float("nan"), None]], "n double")
    found = [r[0] for r in rows.select(plain_decimal(F.col("n"))).collect()]
    assert found[-3:] == ["Infinity", "NaN", None]
    for number, text in zip(numbers, found):
        assert float(text) == number and "e" not in text.lower() and "." in text
        assert len(text.replace(".", "").strip("-0")) <= len(repr(number).split("e")[0].replace(".", "").strip("-0")) and (text == "0.0") == (repr(number) == "0.0")


def test_index_finds_new_rows_and_reads_few_folders(spark, new_warehouse):
    wh, plain = new_warehouse(), new_warehouse()
    feed = batch(spark, FEED)
    key_index.start_index(wh, feed.where("src_file = 'b'"))
    runs.refresh(plain, feed.where("src_file = 'b'"))
    wh.append("bronze", batch(spark, [row("11"), row("11")]).drop("src_file"), 1)  # a load that stopped before its keys were indexed
    runs.log_stage(wh, 1, "stopped", "started", None)
    assert [key_index.load_bronze_indexed(wh, feed.where(F.col("src_file") == f), f) for f in ("a", "c", "a")] == [2, 2, 0]
    assert key_index.load_bronze_indexed(wh, batch(spark, [row("11"), row("12")]), "d") == 1
    assert wh.read(key_index.INDEX).agg(F.sum("bronze_rows")).first()[0] == wh.count("bronze")
    plan = key_index.not_indexed(wh, batch(spark, [row("1")]), key_index._identity())._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_files_indexed_at_once_bring_the_rows_of_single_loads(spark, new_warehouse):
    feed, at_once, by_file = batch(spark, FEED), new_warehouse(), new_warehouse()
    for wh in (at_once, by_file):
        key_index.start_index(wh, batch(spark, [row("5")]))
    new = key_index.load_files_indexed(at_once, feed, ORDER)
    assert new == sum(key_index.load_bronze_indexed(by_file, feed.where(F.col("src_file") == f), f) for f in ORDER)
    for name in ("bronze", key_index.INDEX):
        assert sorted(map(str, at_once.read_stored(name).collect())) == sorted(map(str, by_file.read_stored(name).collect())), name


def test_only_touched_customers_are_computed_again(spark, new_warehouse):
    wh = new_warehouse()
    runs.refresh(wh, batch(spark, [row("1"), row("2", cust="502", price="5.00")]))
    runs.refresh(wh, batch(spark, [row("3", cust="503")]), stop_after="star")
    marked = wh.read("customer_insights").withColumn("total_items", F.when(F.col("customer_id") == 502, 99).otherwise(F.col("total_items")).cast("bigint"))
    wh.replace("customer_insights", marked)
    runs.refresh(wh, batch(spark, [row("4", date="2023-01-01")]), only_touched=True)
    items = {r["customer_id"]: r["total_items"] for r in wh.read("customer_insights").collect()}
    assert items == {501: 2, 502: 99, 503: 1}
    rebuilt = reports.customer_monthly_totals(wh.read("facts"))
    assert sorted(map(str, wh.read("customer_monthly_totals").collect())) == sorted(map(str, rebuilt.collect()))


def test_rebuilt_report_takes_on_a_column(spark, new_warehouse):
    wh = new_warehouse()
    runs.refresh(wh, batch(spark, [row("1"), row("2", tax="0.50")]))
    wh.replace("customer_monthly_totals", reports.customer_monthly_totals(wh.read("facts"), with_tax=True))
    (month,) = wh.read("customer_monthly_totals").collect()
    assert str(month["total_tax"]) == "1.500000" and month["total_transactions"] == 2


def test_names_of_a_product_over_time(spark):
    days = [(1, "Cup"), (1, "Cup"), (1, "Mug"), (2, "Cup"), (5, "cup"), (5, "Tea cup"), (7, "Cup"), (None, "Jar"), (9, None)]
    silver = spark.createDataFrame([(1, f"2024-01-0{d}" if d else None, n) for d, n in days], "product_id int, day string, product_name string")
    found = reports.product_name_periods(silver.withColumn("transaction_date", F.col("day").cast("date")))
    periods = sorted((str(r["valid_from"])[-1], r["product_name"], str(r["valid_to"])[-1]) for r in found.collect())
    assert periods == [("1", "Cup", "4"), ("5", "Tea cup", "6"), ("7", "Cup", "e")]  # the last has no end: None


def test_first_file_and_stored_keys_are_settled_in_one_join(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 2), ("c", 1), (None, 3)], "id string, source bigint")
    stored = spark.createDataFrame([("c",), ("d",)], "id string")
    new = incremental.from_one_source(rows, F.struct("id"), "source", stored=stored)
    assert sorted((tuple(r) for r in new.collect()), key=repr) == [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    assert new._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
