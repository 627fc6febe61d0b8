"""Key filters that make appends incremental.

Appends are first-write-wins: a row is added only when its key is not stored
yet; stored rows are never updated. Rows repeated inside one batch are all
added. Keyless rows (NULL key) are matched null-safely on all their columns,
so a keyless row is stored once however often it is replayed.

Each filter is one anti join that reads either side once. Where the incoming rows are
stored and few, ``held_by_batch`` first cuts the stored rows down to the keys that
the batch has: Spark broadcasts a small batch, so the stored rows are never shuffled.
The anti join compares structs, so it has exchanges of its own behind that cut, and
adaptive execution can split a key that holds very many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def row_identity(key: str, columns: Sequence[str]) -> Column:
    """What makes a raw row known: its key, or without one all its columns, where NULL equals NULL."""
    return F.struct(F.col(key).alias("key"), F.when(F.col(key).isNull(), F.struct(*columns)).alias("row"))


def anti_join_on_key(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose non-NULL key does not occur in ``stored``.

    Incoming rows with a NULL key are dropped; use ``new_rows_by_raw_key`` when
    NULL keys must be kept.
    """
    known = stored.select(F.struct(F.col(key).alias("key")).alias("__known"))
    rows = incoming.where(F.col(key).isNotNull())
    return rows.join(known, F.struct(F.col(key).alias("key")) == F.col("__known"), "left_anti")


def anti_join_null_safe(incoming: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Incoming rows equal to no stored row on all ``columns``, NULL equal to NULL."""
    known = stored.select(F.struct(*columns).alias("__known"))
    return incoming.join(known, F.struct(*columns) == F.col("__known"), "left_anti")


def new_rows_by_raw_key(
    incoming: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Rows to append to a raw table keyed by ``key``.

    A row with a key is new when no stored row has exactly that key text;
    a keyless row is new when no stored keyless row equals it on ``columns``.
    """
    known = stored.select(row_identity(key, columns).alias("__known"))
    return incoming.join(known, row_identity(key, columns) == F.col("__known"), "left_anti")


def marked_known(incoming: DataFrame, identity: Column, stored: DataFrame, stored_identity: Column, mark: str) -> DataFrame:
    """All incoming rows, with a boolean ``mark`` telling whether ``stored`` has a row of the same identity (false for a NULL one)."""
    known = stored.select(stored_identity.alias("__known")).distinct().withColumn(mark, F.lit(True))
    return incoming.join(known, identity == F.col("__known"), "left").drop("__known").withColumn(mark, F.coalesce(mark, F.lit(False)))


def from_one_source(rows: DataFrame, identity: Column, source: str, newest: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """The rows of the first (or newest) source that has a row of their identity, repeats within it included.

    ``source`` is a column of ordered source numbers. Identities that ``stored`` rows have are
    left out: they count as an earlier source, so that one join settles both. The sources are
    found by an aggregate and joined back, so an identity with very many rows is spread over tasks.
    """
    sources = rows.select(identity.alias("__identity"), F.col(source).cast("bigint").alias("__source"))
    if stored is not None:
        sources = sources.unionByName(stored.select(identity.alias("__identity"), F.lit(-1).cast("bigint").alias("__source")))
    chosen = sources.groupBy("__identity").agg((F.max if newest else F.min)("__source").alias("__source"))
    return rows.join(chosen, (identity == F.col("__identity")) & (F.col(source) == F.col("__source")), "left_semi")


def held_by_batch(stored: DataFrame, batch: DataFrame, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """The stored rows that rows of ``batch`` may be equal to, by their key or, without one, a hash of all ``columns``."""
    same = F.coalesce(F.col(key).cast("string"), F.xxhash64(*columns).cast("string")) if columns else F.col(key)
    return stored.join(batch.select(same.alias("__batch")), same == F.col("__batch"), "left_semi")


def ingest_counts(incoming: DataFrame, stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row: incoming_rows, stored_rows, new_rows and skipped (no new rows).

    Computed as one aggregate over a tagged union, so each input is scanned
    once and no join is needed.
    """
    tagged = (
        incoming.select(F.lit(0).alias("__src"))
        .unionByName(stored.select(F.lit(1).alias("__src")))
        .unionByName(new.select(F.lit(2).alias("__src")))
    )
    counts = tagged.agg(
        *[
            F.count(F.when(F.col("__src") == i, 1)).alias(name)
            for i, name in enumerate(("incoming_rows", "stored_rows", "new_rows"))
        ]
    )
    return counts.withColumn("skipped", F.col("new_rows") == 0)
