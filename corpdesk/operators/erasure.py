"""Erasing persons from the whole database on request.

A person's own records go: the person, their employments and applications, and with those the salary payments and
interviews that belong to them.  Records of others stay and lose only their links to erased employees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.plans.loading import write_all
from corpdesk.session import work_dir
from corpdesk.sources import versioned
from corpdesk.sources.tables import Database, as_database

# What makes a row go: its column holds an erased id of the named table.
OWNED_BY = {
    "person": ("person_id", "person"),
    "employee": ("person_id", "person"),
    "job_application": ("person_id", "person"),
    "employee_salary": ("employee_id", "employee"),
    "interview": ("application_id", "job_application"),
}
# Links to employees that other records lose.
LINKS = {"employee": "supervised_by", "sales_history": "employee_id", "interview": "panel"}


def _marked(rows: DataFrame, column: str, erased: DataFrame, mark: str) -> DataFrame:
    """``rows`` with ``mark``: whether ``column`` holds an erased id."""
    ids = erased.select(F.col("id").alias("_id"), F.lit(True).alias(mark))
    return rows.join(ids, F.col(column) == F.col("_id"), "left").drop("_id").withColumn(mark, F.coalesce(mark, F.lit(False)))


def _without_panel_members(interviews: DataFrame, erased: DataFrame) -> DataFrame:
    """Interviews whose panels have lost the erased employees, with ``_changed``; a panel may end up empty."""
    seats = interviews.select("interview_id", F.explode(F.array_distinct("panel")).alias("_member"))
    lost = seats.join(erased, F.col("_member") == F.col("id"), "left_semi").groupBy("interview_id").agg(F.collect_list("_member").alias("_lost"))
    rest = F.filter("panel", lambda member: member.isNull() | ~F.array_contains("_lost", member))
    joined = interviews.join(lost, "interview_id", "left").withColumn("_changed", F.col("_lost").isNotNull())
    return joined.withColumn("panel", F.when(F.col("_changed"), rest).otherwise(F.col("panel"))).drop("_lost")


def judged_rows(db: Database, request: DataFrame, table: str, *columns: str) -> DataFrame:
    """Distinct rows of ``table`` with ``_gone`` and ``_changed``, their links to erased employees already removed.

    ``columns`` may narrow the table; its key and the columns that tell owner and links are always kept.
    """
    persons = db.table("person").join(request.select("person_id").dropDuplicates(), "person_id", "left_semi").select(F.col("person_id").alias("id"))
    erased = {"person": persons}
    for owned, key in (("employee", "employee_id"), ("job_application", "application_id")):
        rows = db.table(owned).join(persons, F.col("person_id") == F.col("id"), "left_semi")
        erased[owned] = rows.select(F.col(key).alias("id")).dropDuplicates()

    owner, link = OWNED_BY.get(table), LINKS.get(table)
    needed = [*schema.KEYS[table], *columns, *([owner[0]] if owner else []), *([link] if link else [])]
    rows = db.distinct(table, *dict.fromkeys(needed if columns else db.table(table).columns))
    rows = _marked(rows, owner[0], erased[owner[1]], "_gone") if owner else rows.withColumn("_gone", F.lit(False))
    if link == "panel":
        return _without_panel_members(rows, erased["employee"])
    if link:
        rows = _marked(rows, link, erased["employee"], "_changed")
        return rows.withColumn(link, F.when(~F.col("_changed"), F.col(link)))
    return rows.withColumn("_changed", F.lit(False))


def erase_persons(spark: SparkSession, root, request: DataFrame, out: str | None = None) -> DataFrame:
    """Writes the six tables that may name a person without those in ``request`` (person_id), and reports per table.

    Rows are read once if stored several times.  The tables go into a new version under ``out`` that is committed
    after the last is written, so a failed run leaves what was there readable; :func:`erased_database` reads the
    newest.  Returns (table_name, removed, changed, kept).  Ids that are no person's are ignored, and references that
    led nowhere before stay as they are.
    """
    db = as_database(spark, root)
    base = out or work_dir(spark, "erased_tables")
    vid, version = versioned.new_version(base)
    tables = [*OWNED_BY, "sales_history"]
    written = write_all({t: judged_rows(db, request, t).where("not _gone").select(*db.table(t).columns) for t in tables}, version)
    versioned.commit(spark, base, vid)

    def report(table: str) -> DataFrame:
        told = judged_rows(db, request, table, *schema.KEYS[table]).agg(
            F.count_if("_gone").alias("removed"), F.count_if(F.expr("_changed and not _gone")).alias("changed")
        )
        return told.select(F.lit(table).alias("table_name"), "removed", "changed",
                           spark.read.parquet(written[table]).agg(F.count("*")).scalar().alias("kept"))

    return reduce(DataFrame.unionByName, [report(t) for t in tables])


def erased_database(spark: SparkSession, root, out: str) -> Database:
    """The database under ``root`` with the tables of the newest finished erasure under ``out``."""
    latest = versioned.latest_path(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no finished erasure under {out}")
    db = as_database(spark, root)
    for table in [*OWNED_BY, "sales_history"]:
        db = db.with_table(table, spark.read.parquet(f"{latest}/{table}"))
    return db
