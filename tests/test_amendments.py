"""Changes to a loaded warehouse, on small batches made up for the test."""

import dataclasses
import datetime as dt
import tempfile

import pytest
from ledgerline.operators import reports
from ledgerline.plans import runs
from ledgerline.sources.warehouse import Warehouse
from tests.test_runs import batch


@pytest.fixture
def new_warehouse(spark):
    return lambda: Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def prints(wh):
    return {t: wh.fingerprint(t) for t in runs.TABLES}


def expect_reports_of_facts(wh):
    for name, report in (("customer_insights", reports.customer_insights), ("customer_monthly_totals", reports.customer_monthly_totals)):
        assert sorted(map(str, wh.read(name).collect())) == sorted(map(str, report(wh.read("facts")).collect()))


def test_products_need_a_share_of_all_customers(spark):
    bought = [(c, p) for c in range(200) for p in ((1, 2) if c < 2 else (1, 3) if c < 3 else (4,))] + [(5, p) for p in range(10, 60)]
    found = reports.products_bought_together(spark.createDataFrame(bought, "customer_id int, product_id int"))
    assert list(map(tuple, found.collect())) == [(1, 2, 2, 3, 2, 2 * 200 / 6)]
    assert reports.products_bought_together(spark.createDataFrame([], "customer_id int, product_id int")).count() == 0
