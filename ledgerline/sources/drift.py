"""Schema drift detection for incremental appends.

Columns compare by exact name; order and nullability are ignored. A column
only in the batch is 'added', only in the target 'removed', in both with
different types 'retyped'. Type names are Spark's simple strings ('string',
'double', 'decimal(18,6)').
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIFF_SCHEMA = "column_name string, change string, target_type string, incoming_type string"


@dataclass(frozen=True)
class ColumnChange:
    column_name: str
    change: str
    target_type: str | None
    incoming_type: str | None


class SchemaDriftError(ValueError):
    """An append was refused because the batch's columns differ from the target's."""

    def __init__(self, target: str, changes: list[ColumnChange]):
        self.target = target
        self.changes = changes
        detail = ", ".join(f"{c.column_name} {c.change}" for c in changes)
        super().__init__(f"refusing to append to {target}: schema differs ({detail})")


def schema_changes(target: StructType, incoming: StructType, ignore: tuple[str, ...] = ()) -> list[ColumnChange]:
    t = {f.name: f.dataType.simpleString() for f in target.fields if f.name not in ignore}
    i = {f.name: f.dataType.simpleString() for f in incoming.fields if f.name not in ignore}
    changes = [ColumnChange(n, "added", None, i[n]) for n in i if n not in t]
    changes += [ColumnChange(n, "removed", t[n], None) for n in t if n not in i]
    changes += [ColumnChange(n, "retyped", t[n], i[n]) for n in t if n in i and t[n] != i[n]]
    return changes


def changes_frame(spark: SparkSession, changes: list[ColumnChange]) -> DataFrame:
    rows = [(c.column_name, c.change, c.target_type, c.incoming_type) for c in changes]
    return spark.createDataFrame(rows, DIFF_SCHEMA)
