"""Whole-database jobs: load the typed tables, and run the script's reports end to end."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.operators import children
from corpdesk.plans.script import REPORTS, shared_results
from corpdesk.plans.views import define_views
from corpdesk.session import work_dir
from corpdesk.sources import versioned
from corpdesk.sources.tables import Database, as_database

CHILD_BUILDERS = {
    "phone": lambda db: children.phone_rows_of(db.table("person")),
    "employee_department": lambda db: children.employee_department_rows_of(db.table("employee")),
    "interview_panel": lambda db: children.interview_panel_rows_of(db.table("interview")),
    "product_part": lambda db: children.product_part_rows_of(db.table("product")),
    "vendor": lambda db: children.vendor_rows_of(db.table("component")),
    "vendor_part": lambda db: children.vendor_part_rows_of(db.table("component")),
}


def typed_tables(db: Database) -> dict[str, DataFrame]:
    """The eighteen typed tables: scalar parents without repeats, and the child tables."""
    out = {}
    for t in schema.TABLE_NAMES:
        out[t] = db.distinct(t, *[f.name for f in schema.scalar_schema(t).fields])
    for name, build in CHILD_BUILDERS.items():
        out[name] = build(db)
    return out


# Independent table writes submitted at once, so small tables do not leave the cluster idle.
CONCURRENT_WRITES = 4


def write_all(frames: dict[str, DataFrame], version: str) -> dict[str, str]:
    """Write each DataFrame to ``<version>/<name>`` as concurrent Spark jobs; returns the paths."""
    def write(item):
        name, df = item
        path = f"{version}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        return dict(pool.map(write, frames.items()))


def _counts(spark: SparkSession, written: dict[str, str], label: str) -> DataFrame:
    parts = [
        spark.read.parquet(path).groupBy().agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, path in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_typed_tables(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """Read every stored table with its declared schema and write the typed database.

    Tables go into a new version folder under ``out``, which is committed only after
    all eighteen are written.  Returns (table_name, row_count) read from the written files.
    """
    db = as_database(spark, root)
    base = out or work_dir(spark, "typed_database")
    vid, version = versioned.new_version(base)
    written = write_all(typed_tables(db), version)
    versioned.commit(spark, base, vid)
    return _counts(spark, written, "table_name")


def write_deduplicated_tables(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """Write the twelve stored tables without exact repeated rows, list columns kept.

    Reports over this copy (see :func:`deduplicated_database`) skip the de-duplicating
    shuffle of the largest tables.  Written into a new version folder committed last;
    returns (table_name, row_count) read from the written files.
    """
    db = as_database(spark, root)
    base = out or work_dir(spark, "deduplicated_tables")
    vid, version = versioned.new_version(base)
    written = write_all({t: db.distinct(t) for t in schema.TABLE_NAMES}, version)
    versioned.commit(spark, base, vid)
    return _counts(spark, written, "table_name")


def deduplicated_database(spark: SparkSession, out: str) -> Database:
    """The newest committed de-duplicated copy under ``out``, marked as free of repeats."""
    latest = versioned.latest_path(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no committed table copy under {out}")
    tables = {t: spark.read.parquet(f"{latest}/{t}") for t in schema.TABLE_NAMES}
    return Database(spark, latest, tables, deduplicated=True)


def read_typed_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the newest committed typed database under ``out``."""
    latest = versioned.latest_path(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no committed typed database under {out}")
    return spark.read.parquet(f"{latest}/{name}")


def _without_copies(spark: SparkSession, db: Database, base: str) -> Database:
    """``db`` with distinct rows read from the typed database under ``base``, which holds no copies.

    A typed table lacks the list column, so a table that has one stays as stored beside its distinct rows.
    """
    typed = {t: read_typed_table(spark, f"{base}/typed", t) for t in schema.MAY_REPEAT}
    tables = {t: typed[t] if t in typed and t not in schema.LIST_COLUMNS else db.table(t) for t in schema.TABLE_NAMES}
    return Database(spark, db.root, tables, distinct_copies=typed)


@contextmanager
def computed_once(frames: list[DataFrame]) -> Iterator[None]:
    """Keeps the rows of ``frames`` on the executors' disks; queries that contain one of them read those."""
    try:
        for df in frames:
            df.persist(StorageLevel.DISK_ONLY).count()
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_script_reports(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """The script end to end: load the typed tables, define the views, run and write all fifteen reports.

    Each report is written to its own folder in a new committed version under ``out``.
    Returns (report, row_count) read from the written files.
    """
    db = as_database(spark, root)
    base = out or work_dir(spark, "script_reports")
    load_typed_tables(spark, db, f"{base}/typed")
    db = _without_copies(spark, db, base)
    define_views(spark, db)
    vid, version = versioned.new_version(f"{base}/reports")
    with computed_once(shared_results(db)):
        written = write_all({name: report(spark, db) for name, report in REPORTS.items()}, version)
    versioned.commit(spark, f"{base}/reports", vid)
    return _counts(spark, written, "report")
