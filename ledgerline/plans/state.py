"""The warehouse state after one load, as one lazy plan (no writes).

Before the load, bronze holds the landed rows and silver, error, dimension and
facts hold their first loads. The load appends new feed rows to bronze and
then every layer appends what is new for it. This module builds each of those
tables as a DataFrame so analytic jobs can read "the facts after a run"
without materialising the warehouse; the stateful runner in ``runs`` writes
the same tables with the same builders.

Only rows appended to bronze by the load can reach silver: every valid landed
row is already in silver, so its cleaned id is filtered out anyway. The plans
here therefore validate just the appended rows, which gives the same tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import layers
from ledgerline.sources.inputs import read_input, read_spec
from ledgerline.spec import ColumnSpec


class OneLoad:
    """Lazy tables of a warehouse before and after loading the feed once."""

    def __init__(self, spark: SparkSession, input_dir: str, spec: ColumnSpec | None = None):
        self.spark = spark
        self.input_dir = input_dir
        self._spec = spec

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.input_dir, name)

    @cached_property
    def spec(self) -> ColumnSpec:
        return self._spec or read_spec(self.spark, self.input_dir, "transactions")

    @property
    def feed(self) -> DataFrame:
        return self.table("txn_feed")

    @property
    def batch(self) -> DataFrame:
        return layers.normalized_batch(self.feed)

    @property
    def bronze_before(self) -> DataFrame:
        return layers.normalized_batch(self.table("txn_landed"))

    @property
    def bronze_added(self) -> DataFrame:
        return layers.bronze_increment(self.batch, self.bronze_before)

    @property
    def bronze_after(self) -> DataFrame:
        return self.bronze_before.unionByName(self.bronze_added)

    @property
    def silver_before(self) -> DataFrame:
        return layers.silver_rows(self.bronze_before, self.spec)

    @property
    def silver_added(self) -> DataFrame:
        return layers.silver_increment(self.bronze_added, self.silver_before, self.spec)

    @property
    def silver_after(self) -> DataFrame:
        return self.silver_before.unionByName(self.silver_added)

    @property
    def facts_before(self) -> DataFrame:
        return layers.fact_rows(self.silver_before)

    @property
    def facts_added(self) -> DataFrame:
        return layers.fact_rows(self.silver_added)

    @property
    def facts_after(self) -> DataFrame:
        return self.facts_before.unionByName(self.facts_added)

    @property
    def error_before(self) -> DataFrame:
        return layers.error_rows(self.bronze_before, self.spec, layers.FIRST_LOAD_TIME)

    @property
    def error_added(self) -> DataFrame:
        return layers.error_increment(self.bronze_added, self.error_before, self.spec, layers.LATER_LOAD_TIME)

    @property
    def error_after(self) -> DataFrame:
        return self.error_before.unionByName(self.error_added)
