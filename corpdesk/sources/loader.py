"""Loading rows into tables: positional or named batches conformed to the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corpdesk import schema
from corpdesk.sources.tables import conform


def conform_batch(batch: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Name a batch's columns by position (declared order) or by ``columns``, then type it.

    Unlisted columns become typed nulls.
    """
    name = schema.canonical_name(table)
    declared = [f.name for f in schema.SCHEMAS[name].fields]
    names = list(columns) if columns is not None else declared[: len(batch.columns)]
    if len(names) != len(batch.columns):
        raise ValueError(f"batch has {len(batch.columns)} columns but {len(names)} names were given")
    unknown = [c for c in names if c not in declared]
    if unknown:
        raise KeyError(f"unknown columns for {name}: {unknown}")
    return conform(batch.toDF(*names), name)


def bulk_load(existing: DataFrame, table: str, batches: list[tuple[DataFrame, list[str] | None]]) -> DataFrame:
    """The table with every batch appended after conforming it to the declared schema."""
    out = conform(existing, table)
    for batch, columns in batches:
        out = out.unionByName(conform_batch(batch, table, columns))
    return out
