"""Repeating a log of runs in few passes, on small batches made up for the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads, runs
from ledgerline.sources.warehouse import Warehouse
from ledgerline.spec import TRANSACTION_SPEC
from tests.test_backlog import FEED
from tests.test_runs import batch, row

# file d is stopped before silver, and file e takes its rows along; both bring id 6
MORE = [row("6", f="d"), row("T6", cust="504", f="e"), row("7", pid="8", f="e"), row("8", price="x", f="d"), row("9", pid="8", name="Jar", f="f")]
LOG = [(11, "b", "bronze"), (12, "b", "reports"), (13, "a", "silver"), (14, "a", "star"), (15, "c", "reports"), (16, "c", "reports"), (17, "d", "bronze")]
LATER = [(18, "e", "star"), (19, "d", "reports"), (20, "f", "reports")]


@pytest.fixture(scope="module")
def replayed(spark):
    """One warehouse after a run for each entry of the log, and one after two passes."""
    feed, one_by_one, at_once = batch(spark, FEED + MORE), *(Warehouse(spark, tempfile.mkdtemp(prefix="wh-")) for _ in range(2))
    for wh in (one_by_one, at_once):
        runs.refresh(wh, batch(spark, [row("10"), row("5", price="x")]), label="first")
    for run, file, stage in LOG + LATER:
        stop = None if stage == "reports" else stage
        runs.refresh(one_by_one, feed.where(F.col("src_file") == file), source_run=run, label=file, stop_after=stop)
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("replay", "a log of ten runs")
    try:
        loads.replay_log(at_once, feed, LOG + LATER, TRANSACTION_SPEC)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return one_by_one, at_once, len(jobs.getJobIdsForGroup("replay"))


def _rows(table):
    return sorted(map(str, table.collect()))


def test_customers_are_first_seen_in_the_same_runs(replayed):
    one_by_one, at_once, _ = replayed
    assert _rows(loads.customers_first_seen(at_once)) == _rows(loads.customers_first_seen(one_by_one))


def test_a_log_takes_few_jobs_however_many_runs_it_has(replayed):
    assert replayed[2] <= 130  # a run of its own for each entry takes over 200


def test_tables_and_counts_equal_those_of_single_runs(replayed):
    one_by_one, at_once, _ = replayed
    assert {t: at_once.fingerprint(t) for t in runs.TABLES} == {t: one_by_one.fingerprint(t) for t in runs.TABLES}
    for name in ("bronze", *runs.ADDED_TO):
        assert _rows(at_once.read_stored(name).groupBy("load_run").count()) == _rows(one_by_one.read_stored(name).groupBy("load_run").count()), name
    assert _rows(loads.growth_by_run(at_once)) == _rows(loads.growth_by_run(one_by_one))


def test_quarantine_ages_count_the_same_runs(replayed):
    one_by_one, at_once, _ = replayed
    assert _rows(loads.quarantine_ages(at_once)) == _rows(loads.quarantine_ages(one_by_one))
