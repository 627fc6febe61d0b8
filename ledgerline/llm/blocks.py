"""Corpora cut into blocks: consecutive ranges of document ids of a few megabytes.

A block is processed whole by one task, and the number of blocks grows with
the number of shuffle partitions, which a cluster sets by its input.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_number(column: Column, bounds: list[float]) -> Column:
    """How many of the ascending bounds lie below the value, found in two steps of about sqrt(n) comparisons."""
    if not bounds:
        return F.lit(0)
    width = isqrt(len(bounds)) + 1
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    below = lambda array: F.size(F.filter(array, lambda b: b < column))
    full = F.greatest(below(F.lit([g[0] for g in groups])) - 1, F.lit(0))
    return full * width + below(F.get(F.array(*[F.lit(g) for g in groups]), full))


def in_blocks(docs: DataFrame, per_partition: int = 2) -> DataFrame:
    """Rows as (block, doc_id, text, rest): later blocks hold larger ids; ``rest`` has all other columns.

    Rows without an id form block -1.
    """
    count = partitions(docs) * per_partition
    found = docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 1 / (4 * count))
    block = F.when(F.col("doc_id").isNull(), -1).otherwise(range_number(F.col("doc_id"), sorted(set(found))))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    return docs.select(block.cast("int").alias("block"), "doc_id", "text", rest.alias("rest")).repartition(count, "block")
