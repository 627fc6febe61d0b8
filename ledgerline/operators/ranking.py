"""Top-k operators.

Per-group top-k is ``row_number`` over a window with a ``<= k`` filter, which
Spark plans as a WindowGroupLimit before and after the shuffle: each task keeps
only k rows per group before anything moves, so a huge group costs k rows per
task. A global top-k is ``orderBy().limit()``, planned as TakeOrderedAndProject
(per-task top-k, then a k-row merge); ranks are numbered on those k rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group by ``order``, numbered 1..k without gaps."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k without gaps."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
