"""Input tables of a load, stored as Parquet files named after the table in one folder.

| table         | holds                                                        |
|---------------|--------------------------------------------------------------|
| txn_feed      | incoming CSV rows parsed as text, with their ``src_file``    |
| txn_landed    | the bronze table as stored before the run                    |
| feed_lines    | raw CSV lines (``src_file``, ``line_no``, ``line``)          |
| load_runs     | the loader's run log (``run_id``, ``src_file``, ...)         |
| feed_reshaped | a later batch with a changed layout                          |
| column_rules  | declarative column specs                                     |
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.spec import ColumnSpec, spec_from_rules


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def read_spec(spark: SparkSession, input_dir: str, spec_name: str = "transactions") -> ColumnSpec:
    return spec_from_rules(read_input(spark, input_dir, "column_rules"), spec_name)
