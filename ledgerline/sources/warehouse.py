"""The layered warehouse: Parquet tables in namespace folders below one root.

| name                    | folder                                    | write policy          |
|-------------------------|-------------------------------------------|-----------------------|
| bronze                  | bronze/customer_transactions              | append new raw keys   |
| silver                  | silver/customer_transactions              | append new clean ids  |
| error                   | error/customer_transactions               | append new raw keys   |
| dim_product             | gold/dim_product                          | append new products   |
| facts                   | gold/facts_transactions                   | append new ids        |
| customer_insights       | gold/customer_insights_by_transactions    | rebuild               |
| customer_monthly_totals | gold/customer_totals_by_month             | rebuild               |
| runs                    | _meta/load_runs                           | one JSON row/stage    |

Appended tables carry a ``load_run`` column naming the run that wrote each
row: rows of one run sit in their own files, so ``rows_of_run`` is pruned by
Parquet statistics, and the column is dropped by ``read``. An append is
refused when the batch's columns differ from the target's (schema drift).
Row counts of a write are taken with an ``Observation`` during the write
itself, never by evaluating the batch a second time.

Every table folder holds numbered versions, and the newest one that a write has
completed (Spark marks it) is the table. A replacement is written beside the old
version and takes over when it is complete; a first write that fails leaves no
table. Superseded versions stay until the storage's own clean-up expires them.

The run log is the exception: its entries are small JSON files that take no Spark job to write.

Parquet has no transactions: one writer per warehouse is assumed. Each write
commits its files at job end, so an executor lost mid-write only reruns tasks.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.drift import SchemaDriftError, schema_changes

LOAD_RUN = "load_run"
# Tables are mostly text, which this makes about a third smaller than Spark's default does.
COMPRESSION = "zstd"

TABLE_FOLDERS = {
    "bronze": "bronze/customer_transactions",
    "silver": "silver/customer_transactions",
    "error": "error/customer_transactions",
    "dim_product": "gold/dim_product",
    "facts": "gold/facts_transactions",
    "customer_insights": "gold/customer_insights_by_transactions",
    "customer_monthly_totals": "gold/customer_totals_by_month",
    "runs": "_meta/load_runs",
}
APPENDED = ("bronze", "silver", "error", "dim_product", "facts")
REBUILT = ("customer_insights", "customer_monthly_totals")
# The layers that appended rows are counted for in the run log, beside bronze.
ADDED_TO = ("silver", "error", "dim_product", "facts")
RUN_LOG_SCHEMA = (
    "run_id bigint, source_run bigint, label string, stage string, incoming_rows bigint, stored_rows bigint, new_rows bigint, "
    + "".join(f"{name}_added bigint, " for name in ADDED_TO)
    + "logged_at timestamp"
)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path in it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions below a table's folder, and whether each is complete."""
    files, folder = file_system(spark, path)
    if not files.exists(folder):
        return {}
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("version-")]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(p.getName().removeprefix("version-")): files.exists(marker(p, "_SUCCESS")) for p in found}


class Warehouse:
    """Tables of one warehouse below ``root`` (a shared, durable folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{TABLE_FOLDERS.get(name, name)}"

    def _current(self, name: str) -> str | None:
        """Folder of the newest complete version."""
        complete = [n for n, done in versions(self.spark, self.path(name)).items() if done]
        return f"{self.path(name)}/version-{max(complete)}" if complete else None

    def _next(self, name: str) -> str:
        return f"{self.path(name)}/version-{max(versions(self.spark, self.path(name)), default=0) + 1}"

    def read_stored(self, name: str) -> DataFrame | None:
        """The table with its bookkeeping columns, or None when it does not exist."""
        if name == "runs":
            files, folder = file_system(self.spark, self.path(name))
            return self.spark.read.schema(RUN_LOG_SCHEMA).json(self.path(name)) if files.exists(folder) else None
        path = self._current(name)
        return None if path is None else self._read_version(path)

    def _read_version(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._schema(path)).parquet(path)

    def _schema(self, path: str) -> StructType:
        """A version's columns never change, so Spark has to look them up in its files only once."""
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self._schemas[path]

    def read(self, name: str) -> DataFrame | None:
        """The table's data columns, or None when it does not exist."""
        df = self.read_stored(name)
        return None if df is None else df.drop(LOAD_RUN)

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def read_since(self, name: str, after_run: int) -> DataFrame | None:
        """Data columns of the rows written by runs after ``after_run``.

        Each appended file holds one run's rows, so the filter on ``load_run``
        skips older files by their Parquet statistics.
        """
        df = self.read_stored(name)
        return None if df is None else df.where(F.col(LOAD_RUN) > after_run).drop(LOAD_RUN)

    def rows_of_run(self, name: str, run_id: int) -> DataFrame:
        df = self.read_stored(name)
        return df.where(F.col(LOAD_RUN) == run_id).drop(LOAD_RUN)

    def count(self, name: str) -> int:
        df = self.read_stored(name)
        return 0 if df is None else df.count()

    def check_drift(self, name: str, batch: DataFrame) -> None:
        path = self._current(name)
        if path is not None:
            self._check_columns(name, path, batch)

    def _check_columns(self, name: str, path: str, batch: DataFrame) -> None:
        changes = schema_changes(self._schema(path), batch.schema, ignore=(LOAD_RUN,))
        if changes:
            raise SchemaDriftError(name, changes)

    def log(self, entries: list[dict]) -> None:
        """Add entries to the run log, all in one file that appears when it is complete."""
        files, folder = file_system(self.spark, self.path("runs"))
        path, name = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path, uuid.uuid4().hex
        out = files.create(path(folder, f"_{name}"))
        try:
            out.write(bytearray("".join(json.dumps(e) + "\n" for e in entries), "utf-8"))
        finally:
            out.close()
        if not files.rename(path(folder, f"_{name}"), path(folder, f"{name}.json")):
            raise OSError(f"cannot write to the run log {folder}")

    def append(self, name: str, batch: DataFrame, run_id: int | None, partition_by: Sequence[str] = ()) -> int:
        """Append the batch tagged with ``run_id``, or by its own ``load_run`` column if that is None; returns the rows written.

        Refuses (``SchemaDriftError``) when the batch's columns differ from the
        stored table's; the table is then left unchanged.
        """
        tag = F.lit(run_id) if run_id is not None else F.col(LOAD_RUN)
        path = self._current(name)
        if path is not None:
            self._check_columns(name, path, batch if run_id is not None else batch.drop(LOAD_RUN))
        columns = [c for c in (batch.columns if path is None else self._schema(path).names) if c != LOAD_RUN]
        obs = Observation(f"append_{uuid.uuid4().hex}")
        out = batch.select(*columns, tag.cast("bigint").alias(LOAD_RUN))
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(*partition_by).parquet(
            path or self._next(name), compression=COMPRESSION
        )
        return int(obs.get["rows"])

    def replace(self, name: str, table: DataFrame, run_id: int | None = None) -> int:
        """Replace a table in full, taking on the query's current columns.

        The old rows stay the table until all new ones are written. With
        ``run_id`` the rows are tagged like appended rows.
        """
        obs = Observation(f"replace_{uuid.uuid4().hex}")
        if run_id is not None:
            table = table.withColumn(LOAD_RUN, F.lit(run_id).cast("bigint"))
        table.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(self._next(name), compression=COMPRESSION)
        return int(obs.get["rows"])

    def fingerprint(self, name: str) -> tuple[int, int]:
        """(rows, order-independent content hash) of the data columns, for change detection."""
        df = self.read(name)
        if df is None:
            return (0, 0)
        row = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).alias("h"),
        ).first()
        return (int(row["n"]), int(row["h"]))
