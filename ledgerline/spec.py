"""Declarative column specs.

A spec is an ordered list of (column, type tag). Tags ``integer``, ``decimal``
and ``date`` are checked and cleaned; ``string`` and any unknown tag pass
through unchanged. Specs are metadata (one row per column), so reading one
from a rules table collects a handful of rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

INTEGER = "integer"
DECIMAL = "decimal"
DATE = "date"
STRING = "string"
CHECKED_TAGS = (INTEGER, DECIMAL, DATE)

# The eight text columns of a transaction feed, in header order.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_id",
    "product_name",
    "quantity",
    "price",
    "tax",
)


@dataclass(frozen=True)
class ColumnSpec:
    """Ordered mapping of column name to type tag.

    ``more_dates`` widens the date check: pairs of a shape (a regular expression for the
    stripped text) and the pattern to read it with, beside those every spec accepts.
    """

    columns: tuple[tuple[str, str], ...]
    more_dates: tuple[tuple[str, str], ...] = ()

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def tag(self, name: str) -> str:
        return dict(self.columns)[name]

    @property
    def checked(self) -> list[str]:
        """Columns whose tag carries a check (integer, decimal, date)."""
        return [name for name, tag in self.columns if tag in CHECKED_TAGS]

    def __iter__(self):
        return iter(self.columns)


# The transaction spec: type tag of each feed column.
TRANSACTION_SPEC = ColumnSpec(
    (
        ("transaction_id", INTEGER),
        ("customer_id", INTEGER),
        ("transaction_date", DATE),
        ("product_id", INTEGER),
        ("product_name", STRING),
        ("quantity", INTEGER),
        ("price", DECIMAL),
        ("tax", DECIMAL),
    )
)


def spec_from_rules(rules: DataFrame, spec_name: str) -> ColumnSpec:
    """Read one spec from a rules table (spec_name, position, column_name, type_tag).

    Rows equal in (spec_name, position) are copies, so one per position is kept.
    """
    rows = (
        rules.where(F.col("spec_name") == spec_name)
        .groupBy("position")
        .agg(F.first("column_name").alias("column_name"), F.first("type_tag").alias("type_tag"))
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no column spec named {spec_name!r}")
    return ColumnSpec(tuple((r["column_name"], r["type_tag"]) for r in rows))
