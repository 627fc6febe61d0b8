"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import new_work_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write the rows as Parquet below the shared folder and read them back.

    Later steps then start from files that outlive any executor instead of
    computing the rows again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
