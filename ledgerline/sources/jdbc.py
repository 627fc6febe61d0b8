"""Reading the stored keys of a relational warehouse over JDBC.

Only the key column is read, in ``num_partitions`` parallel range queries on a
numeric partition column, so no single connection carries the whole key set.
The keys feed the same ``left_anti`` filter as keys read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stored_keys(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "transaction_id",
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 16,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Distinct non-NULL keys of ``table`` read over JDBC."""
    reader = spark.read.format("jdbc").option("url", url)
    if partition_column is None:
        reader = reader.option("query", f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL")
    else:
        reader = (
            reader.option("dbtable", f"(SELECT {key}, {partition_column} FROM {table} WHERE {key} IS NOT NULL) keys")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(key).distinct()


def stored_keys_from_table(stored: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Distinct non-NULL keys of a stored table already readable by Spark."""
    return stored.select(key).where(f"{key} IS NOT NULL").distinct()
