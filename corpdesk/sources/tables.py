"""Typed access to the stored tables.

A :class:`Database` maps table names to DataFrames read with their declared schema,
so column types never depend on inference and column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk import schema


class Database:
    """The twelve stored tables under one folder, as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None,
                 deduplicated: bool = False, distinct_copies: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self._tables: dict[str, DataFrame] = dict(tables or {})
        # True when the stored tables are known to hold no exact repeated rows, as the
        # copies written by the de-duplicating load are; distinct() then needs no shuffle.
        self.deduplicated = deduplicated
        # Written copies without repeated rows, which may lack a list column; distinct() reads them.
        self._distinct_copies: dict[str, DataFrame] = dict(distinct_copies or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{schema.canonical_name(name)}.parquet"

    def table(self, name: str) -> DataFrame:
        """All stored rows of a table, repeats included, with the declared column types."""
        key = schema.canonical_name(name)
        if key not in self._tables:
            self._tables[key] = conform(self.spark.read.parquet(self.path(key)), key)
        return self._tables[key]

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Rows with exact repeats removed, optionally after projecting to ``columns``.

        ``columns`` must include the table's key, so that projected rows are still one
        per stored row once repeats are gone.  Only tables that may hold repeats are shuffled.
        """
        df = self.table(name)
        written = self._distinct_copies.get(schema.canonical_name(name))
        if written is not None and {*(columns or df.columns)} <= {*written.columns}:
            return written.select(*(columns or df.columns))
        if columns:
            df = df.select(*columns)
        repeats = not self.deduplicated and schema.canonical_name(name) in schema.MAY_REPEAT
        return df.dropDuplicates() if repeats else df

    def with_table(self, name: str, df: DataFrame) -> "Database":
        """A copy of this database in which ``name`` is replaced by ``df``."""
        tables = dict(self._tables)
        tables[schema.canonical_name(name)] = conform(df, schema.canonical_name(name))
        copies = {t: copy for t, copy in self._distinct_copies.items() if t != schema.canonical_name(name)}
        return Database(self.spark, self.root, tables, self.deduplicated, copies)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def as_database(spark: SparkSession, source) -> Database:
    """Accept a folder path or a ready :class:`Database`."""
    if isinstance(source, Database):
        return source
    return Database(spark, str(source))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give a DataFrame the declared columns and types of ``table``, in declared order.

    Missing columns become typed nulls; extra columns are dropped.  Casts are
    projections, so they fuse into the scan's code-generated stage.
    """
    declared = schema.SCHEMAS[schema.canonical_name(table)]
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in declared.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(src).alias(f.name) if src != f.name else F.col(src))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan(spark: SparkSession, root, name: str = "job_position") -> DataFrame:
    """Every row and column of the named table, unchanged; the name is matched ignoring case."""
    return as_database(spark, root).table(name)


def rows_by_key(spark: SparkSession, root, name: str = "job_position", key: tuple = (300000,)) -> DataFrame:
    """The row of the named table that has the given whole key, its values in the order in which the key is declared.

    Each value is compared as a constant of the column's type, so the scan skips files and row groups without it.
    No row is returned for a key that does not occur, and none for a null.
    """
    table = schema.canonical_name(name)
    columns = schema.KEYS[table]
    if len(key) != len(columns):
        raise ValueError(f"the key of {table} is {', '.join(columns)}")
    rows = as_database(spark, root).distinct(table)
    for column, value in zip(columns, key):
        rows = rows.where(F.col(column) == F.lit(value).cast(rows.schema[column].dataType))
    return rows
