"""Multi-run scenarios on small made-up batches: replay, overlap, repeats, keyless rows, drift, recovery."""

import tempfile

import pytest

from pyspark.sql import functions as F

from ledgerline.operators import profiling, reports
from ledgerline.operators.routing import clean_by_spec
from ledgerline.plans import layers, runs
from ledgerline.sources.drift import SchemaDriftError
from ledgerline.sources.warehouse import Warehouse
from ledgerline.spec import TRANSACTION_COLUMNS, ColumnSpec

SCHEMA = ", ".join(f"{c} string" for c in (*TRANSACTION_COLUMNS, "src_file"))


def row(tid, cust="501", date="2024-01-05", pid="100", name="Mug", qty="1", price="10.00", tax="1.00", f="f1"):
    return (tid, cust, date, pid, name, qty, price, tax, f)


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=spark.sparkContext.getCheckpointDir().replace("file:", "")))


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(wh, table):
    return sorted((tuple(r) for r in wh.read(table).collect()), key=repr)


def test_replay_changes_nothing(spark, wh):
    feed = batch(spark, [row("1"), row("2", price="abc"), row(None, cust="9")])
    first = runs.refresh(wh, feed)
    assert first.added == {**first.added, "bronze": 3, "silver": 1, "error": 2}
    prints = {t: wh.fingerprint(t) for t in runs.TABLES}
    second = runs.refresh(wh, feed)
    assert second.skipped and second.new_rows == 0
    assert {t: wh.fingerprint(t) for t in runs.TABLES} == prints


def test_a_small_run_takes_few_jobs(spark, wh):
    runs.refresh(wh, batch(spark, [row("1"), row("2", price="abc")]))
    feed = batch(spark, [row("3"), row("4", price="abc")])
    spark.sparkContext.setJobGroup("small run", "a run of two rows")
    try:
        runs.refresh(wh, feed)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 9 <= len(spark.sparkContext.statusTracker().getJobIdsForGroup("small run")) <= 35


def test_tables_are_stored_well_compressed(spark, wh):
    runs.refresh(wh, batch(spark, [row("1"), row("2", price="abc")]))
    for name in runs.TABLES:
        assert all(path.endswith(".zstd.parquet") for path in wh.read(name).inputFiles())


def test_new_rows_meet_only_what_they_may_repeat(spark, wh):
    runs.refresh(wh, batch(spark, [row("1"), row("2", price="abc")]))
    state = runs.log_state(wh)
    for name in ("error", "facts"):
        assert runs.may_repeat(wh, name, state.starred_upto, state.previous_finished).count() == 0
        assert runs.may_repeat(wh, name, state.starred_upto, False).count() == 1
    facts = layers.facts_increment(wh.read("silver"), runs.may_repeat(wh, "facts", state.starred_upto, True))
    assert "hashpartitioning" not in facts._jdf.queryExecution().executedPlan().toString()


def test_a_load_after_an_unfinished_rebuild_doubles_no_fact(spark, wh):
    runs.refresh(wh, batch(spark, [row("1"), row("2")]))
    run_id = runs.next_run_id(wh)
    runs.log_stage(wh, run_id, "full rebuild", "started", None)
    wh.replace("silver", wh.read("silver"), run_id)  # and then it stopped
    runs.refresh(wh, batch(spark, [row("3")]))
    assert sorted(r["transaction_id"] for r in wh.read("facts").collect()) == [1, 2, 3]


def test_overlap_keeps_first_write(spark, wh):
    runs.refresh(wh, batch(spark, [row("1"), row("2"), row("3", price="3.00")]))
    runs.refresh(wh, batch(spark, [row("3", price="99.00"), row("4"), row("5")]))
    facts = {r["transaction_id"]: r["price"] for r in wh.read("facts").collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5] and str(facts[3]) == "3.000000"


def test_raw_spellings_in_one_batch_both_load(spark, wh):
    runs.refresh(wh, batch(spark, [row("7", qty="2"), row("T7", qty="3")]))
    assert wh.count("facts") == 2
    ins = wh.read("customer_insights").collect()[0]
    assert ins["total_transactions"] == 1 and ins["total_items"] == 5


def test_raw_spellings_across_batches(spark, wh):
    runs.refresh(wh, batch(spark, [row("7")]))
    runs.refresh(wh, batch(spark, [row("T7")]))
    assert wh.count("bronze") == 2 and wh.count("silver") == 1


def test_correction_of_rejected_row_is_ignored(spark, wh):
    runs.refresh(wh, batch(spark, [row("8", price="eight")]))
    runs.refresh(wh, batch(spark, [row("8", price="8.00")]))
    assert wh.count("silver") == 0 and wh.count("error") == 1


def test_keyless_rows_stored_once(spark, wh):
    keyless = row(None, cust="11", price="bad")
    runs.refresh(wh, batch(spark, [keyless]))
    runs.refresh(wh, batch(spark, [keyless, row("9", price="bad")]))
    assert wh.count("bronze") == 2 and wh.count("error") == 2


def test_product_names_first_write_wins(spark, wh):
    runs.refresh(wh, batch(spark, [row("1", pid="5", name="Cup"), row("2", pid="5", name="CUP")]))
    runs.refresh(wh, batch(spark, [row("3", pid="5", name="Cup XL")]))
    assert rows_of(wh, "dim_product") == [(5, "CUP"), (5, "Cup")]


def test_favourite_tie_goes_to_smallest_product(spark, wh):
    runs.refresh(wh, batch(spark, [row("1", pid="9", qty="2"), row("2", pid="2", qty="2"), row("3", pid="4", qty="1")]))
    ins = wh.read("customer_insights").collect()[0]
    assert ins["favorite_product_id"] == 2 and ins["favorite_product_quantity"] == 2


def test_mean_price_has_no_double_rounding(spark):
    rows = [(i, 1, 1, None, 1, "0.01") for i in range(5000)] + [(5000 + i, 1, 1, None, 1, "0") for i in range(5001)]
    facts = spark.createDataFrame(rows, "transaction_id int, customer_id int, product_id int, transaction_date date, quantity int, p string")
    facts = facts.selectExpr("*", "cast(p as decimal(18,6)) as price", "cast(0 as decimal(18,6)) as tax").drop("p")
    out = reports.customer_monthly_totals(facts).collect()[0]
    assert str(out["avg_spent_per_transaction"]) == "0.00"
    half = spark.createDataFrame([(1, 1, 1, None, 1, "808.58"), (2, 1, 1, None, 1, "0"), (3, 1, 1, None, 1, "0"), (4, 1, 1, None, 1, "0")], "transaction_id int, customer_id int, product_id int, transaction_date date, quantity int, p string")
    half = half.selectExpr("*", "cast(p as decimal(18,6)) as price", "cast(0 as decimal(18,6)) as tax").drop("p")
    assert str(reports.customer_monthly_totals(half).collect()[0]["avg_spent_per_transaction"]) == "202.15"


def test_late_row_changes_old_month(spark, wh):
    runs.refresh(wh, batch(spark, [row("1", date="2024-03-05", price="5.00")]))
    runs.refresh(wh, batch(spark, [row("2", date="2023-01-15", price="7.00"), row("3", date="2024-03-06", price="1.00")]))
    months = {(r["transaction_year"], r["transaction_month"]): str(r["total_spent"]) for r in wh.read("customer_monthly_totals").collect()}
    assert months == {(2023, 1): "7.000000", (2024, 3): "6.000000"}


def test_drift_is_refused_and_target_unchanged(spark, wh):
    runs.refresh(wh, batch(spark, [row("1")]))
    before = wh.fingerprint("bronze")
    reshaped = spark.createDataFrame([("2", 1.0, "EUR")], "transaction_id string, quantity double, currency string")
    with pytest.raises(SchemaDriftError) as refused:
        wh.append("bronze", reshaped, 9)
    changes = {(c.column_name, c.change) for c in refused.value.changes}
    assert ("currency", "added") in changes and ("quantity", "retyped") in changes and ("tax", "removed") in changes
    assert wh.fingerprint("bronze") == before


def test_rerun_repairs_a_stopped_run(spark, wh):
    first = [row("1"), row("2", price="x")]
    second = [row("3"), row("4", date="2023-11-02"), row(None, cust="8", price="y")]
    other = Warehouse(spark, wh.root + "-straight")
    runs.refresh(other, batch(spark, first))
    runs.refresh(other, batch(spark, second))
    runs.refresh(wh, batch(spark, first))
    stopped = runs.refresh(wh, batch(spark, second), stop_after="bronze")
    assert stopped.stage_reached == "bronze"
    rerun = runs.refresh(wh, batch(spark, second))
    assert rerun.new_rows == 0 and not rerun.skipped
    for t in runs.TABLES:
        if t == "error":
            continue
        assert rows_of(wh, t) == rows_of(other, t), t
    assert wh.count("error") == other.count("error")


def test_hot_customer_holding_a_third_of_rows(spark, wh):
    rows = [row(str(i), cust="7734", pid=str(100 + i % 3), qty="1", price="1.00") for i in range(300)]
    rows += [row(str(1000 + i), cust=str(i % 50), pid="200", qty="2", price="2.00") for i in range(600)]
    runs.refresh(wh, batch(spark, rows))
    ins = {r["customer_id"]: r for r in wh.read("customer_insights").collect()}
    assert ins[7734]["total_transactions"] == 300 and ins[7734]["favorite_product_id"] == 100
    assert str(ins[7734]["total_spent"]) == "300.000000" and len(ins) == 51


def _failing(rows):
    """The rows, with a column that cannot be computed."""
    return rows.withColumn(rows.columns[0], F.raise_error(F.lit("made-up failure")).cast(rows.schema[0].dataType))


@pytest.mark.parametrize("module,step", [(layers, "silver_from_routed"), (layers, "fact_rows"), (reports, "customer_insights")])
def test_rerun_completes_a_run_whose_write_failed(spark, wh, monkeypatch, module, step):
    feed = batch(spark, [row("1"), row("2", cust="502"), row("3", price="abc")])
    working = getattr(module, step)
    monkeypatch.setattr(module, step, lambda *a, **k: _failing(working(*a, **k)))
    with pytest.raises(Exception, match="made-up failure"):
        runs.refresh(wh, feed)
    monkeypatch.undo()
    runs.refresh(wh, feed)
    undisturbed = Warehouse(spark, wh.root + "-undisturbed")
    runs.refresh(undisturbed, feed)
    assert {t: wh.fingerprint(t) for t in runs.TABLES} == {t: undisturbed.fingerprint(t) for t in runs.TABLES}


def test_failed_rebuild_keeps_the_old_table(spark, wh, monkeypatch):
    runs.refresh(wh, batch(spark, [row("1"), row("2")]))
    before = wh.fingerprint("silver")
    working = layers.silver_from_routed
    monkeypatch.setattr(layers, "silver_from_routed", lambda *a: _failing(working(*a)))
    with pytest.raises(Exception, match="made-up failure"):
        runs.full_rebuild(wh)
    monkeypatch.undo()
    assert wh.fingerprint("silver") == before
    runs.refresh(wh, batch(spark, [row("3")]))
    assert wh.count("silver") == 3 and wh.count("facts") == 3


def test_run_log_has_all_three_counts(spark, wh):
    runs.refresh(wh, batch(spark, [row("1"), row("2")]))
    runs.refresh(wh, batch(spark, [row("2"), row("3")]))
    last = wh.read("runs").where("run_id = 2 AND stage = 'reports'").first()
    assert (last["incoming_rows"], last["stored_rows"], last["new_rows"]) == (2, 2, 1)


def test_large_doubles_keep_their_digits(spark):
    rows = spark.createDataFrame([(12345678.0, 12345678.5), (2.5, 0.0001), (float("nan"), 1e9)], "n double, x double")
    cleaned = clean_by_spec(rows, ColumnSpec((("n", "integer"), ("x", "decimal")))).collect()
    assert [(r["n"], float(r["x"])) for r in cleaned] == [(12345678, 12345678.5), (None, 0.0001), (None, 1e9)]


def test_insights_shuffle_no_customer_rows_for_a_join(spark, wh):
    runs.refresh(wh, batch(spark, [row("1", qty="2"), row("T1", qty="3", pid="7"), row("2", qty="1", pid="7"), row("3", qty="2")]))
    insights = reports.customer_insights(wh.read("facts"))
    assert [tuple(r) for r in insights.collect()] == [(501, 40, 8, 3, 7, 4)]
    assert "Join" not in insights._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_group_whole_rows_only_where_they_may_repeat(spark):
    # the third and fourth row differ, but NULLs leave their hashes equal
    rows = [("a", "b"), ("a", "b"), ("c", None), (None, "c"), (None, None), (None, None), ("d", "e")]
    found = profiling.duplicate_rows(spark.createDataFrame(rows, "x string, y string"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == [("a", "b", 2), (None, None, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
