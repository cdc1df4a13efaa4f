"""Declared table definitions (``source_columns``).

A table definition is schema, not data: a handful of rows per table.  It is
read to the Spark driver once to build typed projections, which keeps the
per-row work in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Column:
    name: str
    ordinal: int
    data_type: str
    encoding: str | None
    is_key: bool
    nullable: bool


def declared_tables(source_columns: DataFrame) -> dict[str, list[Column]]:
    """Table name to its declared columns in ordinal order."""
    rows = source_columns.select(
        "table_name", "column_name", "ordinal", "data_type", "encoding", "is_key", "nullable"
    ).distinct().collect()
    out: dict[str, list[Column]] = {}
    for r in rows:
        out.setdefault(r.table_name, []).append(
            Column(r.column_name, int(r.ordinal), r.data_type, r.encoding, bool(r.is_key), bool(r.nullable))
        )
    return {t: sorted(cols, key=lambda c: c.ordinal) for t, cols in out.items()}


def typed_spec(columns: list[Column]) -> list[tuple[str, str, str | None]]:
    """``(name, type, encoding)`` triples for :func:`rowtide.operators.rows.apply_row_schema`."""
    return [(c.name, c.data_type, c.encoding) for c in columns]
