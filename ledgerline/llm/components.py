"""Connected components of links between ids, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def _attached(links: DataFrame, whole: bool) -> DataFrame:
    """One star step: hang neighbours of each id on its smallest neighbour.

    The minimum is a partially aggregated sum-up joined back to the links, so
    an id with very many links is spread over tasks.
    """
    both = links.union(links.select("low", "high")) if whole else links
    least = both.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("least")).withColumn("least", F.least("id", "least"))
    near = both.join(least, both["high"] == least["id"])
    if whole:
        hung = near.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        hung = near.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("id").alias("high"), F.col("least").alias("low"))
        )
    return hung.where("high != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id with links, the component being its smallest id; ``links`` has two id columns."""
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    before = None
    while True:
        now = stored(_attached(_attached(now, True), False), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        now.select(F.col("low"), F.col("low")).distinct()
    )
