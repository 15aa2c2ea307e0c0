"""Integrity checks over whole tables, in place of a database's key and type constraints.

Parquet tables enforce neither keys nor references, so each rule is a batch job that
returns its violations as rows ``(table_name, rule, column_name, row_key, value)``.
``row_key`` is the row's key values as text joined by ','.  Rules on single rows share one
pass per table, reference checks group references with the keys of their parents, and
uniqueness checks are grouped counts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.functions.text import trimmed
from corpdesk.operators.children import (
    employee_department_rows_of,
    interview_panel_rows_of,
    product_part_rows_of,
)
from corpdesk.session import work_dir
from corpdesk.sources.tables import Database, as_database


#: Rows whose keys one task counts.
ROWS_PER_TASK = 1_000_000


def row_key(*cols) -> Column:
    """Key values as text joined by ','; a missing value leaves its place empty."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) if isinstance(c, str) else F.coalesce(c.cast("string"), F.lit(""))
             for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws(",", *parts)


def violations(df: DataFrame, table: str, rule: str, column: str, key: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        key.alias("row_key"), value.cast("string").alias("value"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _distinct_parent(db: Database, table: str) -> DataFrame:
    """Distinct parent rows projected to the key and the list column."""
    return db.distinct(table, *schema.KEYS[table], schema.LIST_COLUMNS[table])


def child_elements(db: Database) -> dict[str, DataFrame]:
    """Raw child elements (repeats and nulls kept) of distinct parent rows, with the parent key."""
    phone = _distinct_parent(db, "person").select(
        "person_id", F.explode("phone_numbers").alias("raw")
    ).select("person_id", "raw", trimmed("raw").alias("phone_number"))
    dept = _distinct_parent(db, "employee").select(
        "employee_id", F.explode("departments.department_id").alias("department_id")
    )
    panel = _distinct_parent(db, "interview").select("interview_id", F.explode("panel").alias("employee_id"))
    parts = _distinct_parent(db, "product").select("product_id", F.explode("parts.part_id").alias("part_id"))
    vendors = _distinct_parent(db, "component").select(
        "part_id", F.explode("vendors").alias("v")
    ).select(F.col("v.vendor_id").alias("vendor_id"), "part_id", F.col("v.vendor_name").alias("vendor_name"))
    return {
        "phone": phone, "employee_department": dept, "interview_panel": panel,
        "product_part": parts, "vendor_part": vendors,
    }


def _element_rules(table: str, e: Column) -> list[tuple[str, str, str, Column, Column, Column]]:
    """Rules for one element ``e`` of the table's list column, as (table, rule, column, condition, row_key, value)."""
    parent, none = row_key(*schema.KEYS[table]), F.lit(None)
    if table == "person":
        number = trimmed(e)
        # A number of blanks alone counts as missing.
        return [("phone", "not_null", "phone_number", number.isNull() | (number == ""), parent, none),
                ("phone", "domain", "phone_number", F.char_length(e) > schema.TEXT_LENGTHS["phone"]["phone_number"],
                 row_key("person_id", number), e)]
    if table == "component":
        return [("vendor_part", "not_null", "vendor_id", e["vendor_id"].isNull(), parent, none),
                ("vendor", "domain", "vendor_name",
                 F.char_length(e["vendor_name"]) > schema.TEXT_LENGTHS["vendor"]["vendor_name"],
                 row_key(e["vendor_id"]), e["vendor_name"])]
    child, column, value = {
        "employee": ("employee_department", "department_id", e["department_id"]),
        "interview": ("interview_panel", "employee_id", e),
        "product": ("product_part", "part_id", e["part_id"]),
    }[table]
    return [(child, "not_null", column, value.isNull(), parent, none)]


def _conditions(rules, wanted: tuple[str, ...]) -> list[Column]:
    return [cond for _, rule, _, cond, _, _ in rules if rule in wanted]


def _hits(rules, row: Column, wanted: tuple[str, ...]) -> Column:
    """Array of the violated rules.  ``row`` tells equal not-null violations apart; others are reported once."""
    return F.array(*[
        F.when(cond, F.struct(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(f"{table}.{column}").alias("column_name"),
            key.alias("row_key"), value.cast("string").alias("value"),
            (row if rule == "not_null" else F.lit(None).cast("long")).alias("row"),
        ))
        for table, rule, column, cond, key, value in rules if rule in wanted
    ])


def row_level_violations(db: Database, wanted: tuple[str, ...] = ("not_null", "domain")) -> DataFrame:
    """Not-null and text-length violations of all tables and their list elements, each table read once.

    An element is told apart by its list and place in it, so copies of a parent row report it once.
    """
    frames = []
    for table, key in schema.KEYS.items():
        rk = row_key(*key)
        rules = [(table, "not_null", c, F.col(c).isNull(), rk, F.col(c)) for c in key]
        rules += [(table, "domain", c, F.char_length(c) > n, rk, F.col(c))
                  for c, n in schema.TEXT_LENGTHS.get(table, {}).items()]
        found, any_hit = [], F.lit(False)
        if _conditions(rules, wanted):
            found.append(_hits(rules, F.col("_row"), wanted))
            any_hit = reduce(or_, _conditions(rules, wanted))
        elements = schema.LIST_COLUMNS.get(table)
        if elements and _conditions(_element_rules(table, F.col(elements)), wanted):
            of_elements = F.flatten(F.transform(elements, lambda e, i: _hits(
                _element_rules(table, e), F.xxhash64(F.col(elements), i), wanted)))
            found.append(F.coalesce(of_elements, F.array()))
            any_hit |= F.exists(elements, lambda e: reduce(or_, _conditions(_element_rules(table, e), wanted)))
        if not found:
            continue
        # The filter reaches the scan, where column statistics skip files without missing keys.
        rows = db.table(table).where(any_hit).withColumn("_row", F.monotonically_increasing_id())
        frames.append(rows.select(F.explode(F.filter(F.concat(*found), lambda h: h.isNotNull())).alias("h")).select("h.*"))
    return _union(frames).dropDuplicates().drop("row")


def check_not_null_of(db: Database) -> DataFrame:
    return row_level_violations(db, ("not_null",))


def check_not_null(spark: SparkSession, root) -> DataFrame:
    """Missing values in key columns of every table and child table."""
    return check_not_null_of(as_database(spark, root))


def _dealt(db: Database) -> Database:
    """The tables dealt by the first column of their keys into tasks of about ``ROWS_PER_TASK`` rows.

    Nearly all keys are distinct, so counting them takes memory for each row of a task.  Child rows keep
    their parent's first key column, so they are counted where they are.
    """
    counts = [db.table(t).agg(F.lit(t).alias("t"), F.count("*").alias("n")) for t in schema.KEYS]
    for table, rows in _union(counts).collect():
        if rows > ROWS_PER_TASK:
            db = db.with_table(table, db.table(table).repartition(-(-rows // ROWS_PER_TASK), schema.KEYS[table][0]))
    return db


def _repeated(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    counts = df.where(present).groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return violations(counts, table, "unique", ",".join(key), row_key(*key), F.col("n"))


def check_unique_of(db: Database) -> DataFrame:
    db = _dealt(db)
    frames = [_repeated(db.table(t), t, k) for t, k in schema.KEYS.items()]
    el = child_elements(db)
    phone = el["phone"].where(F.col("phone_number") != "")
    frames.append(_repeated(phone, "phone", schema.CHILD_KEYS["phone"]))
    for child in ("employee_department", "interview_panel", "product_part", "vendor_part"):
        frames.append(_repeated(el[child], child, schema.CHILD_KEYS[child]))
    return _union(frames)


def check_unique(spark: SparkSession, root) -> DataFrame:
    """Key values that occur more than once, exact repeated rows included, with their count."""
    return check_unique_of(as_database(spark, root))


def referring_rows(db: Database) -> dict[str, DataFrame]:
    """Every table that holds references, child tables included, as distinct rows."""
    tables = {t: db.table(t) for t in ("employee", "job_application", "job_position", "sales_history")}
    tables["employee_salary"] = db.distinct("employee_salary", "transaction_number", "employee_id")
    tables["interview"] = db.distinct("interview", "interview_id", "application_id")
    tables["sale_product"] = db.distinct("sale_product", "sale_id", "product_id")
    tables["interview_panel"] = interview_panel_rows_of(db.table("interview").select("interview_id", "panel"))
    tables["employee_department"] = employee_department_rows_of(
        db.table("employee").select("employee_id", "departments")
    ).select("employee_id", "department_id")
    tables["product_part"] = product_part_rows_of(db.table("product").select("product_id", "parts")).select(
        "product_id", "part_id"
    )
    return tables


# Where the references of child tables are stored: the parent table and the path into its list column.
STORED_IN = {
    "employee_department": ("employee", "departments.department_id"),
    "interview_panel": ("interview", "panel"),
    "product_part": ("product", "parts.part_id"),
}


def _owner(ref: schema.Reference) -> str:
    """The stored table that holds a reference."""
    return STORED_IN[ref.table][0] if ref.table in STORED_IN else ref.table


def _looked_up(values: list, at: str) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.col(at))


def _bit(place: Column) -> Column:
    """A long in which only the bit at ``place`` is set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def stored_references(db: Database) -> dict[str, DataFrame]:
    """Per stored table, its non-null references as (ref, value, row_key), those in its list column included.

    ``ref`` is the reference's place in ``schema.REFERENCES``.
    """
    def numbered(at: int):
        return lambda value: F.struct(F.lit(at).alias("ref"), value.alias("value"))

    out = {}
    for table in dict.fromkeys(map(_owner, schema.REFERENCES)):
        owned = [(i, ref) for i, ref in enumerate(schema.REFERENCES) if _owner(ref) == table]
        listed = [i for i, ref in owned if ref.table != table]
        held = F.array(*[numbered(i)(F.col(ref.column)) for i, ref in owned if i not in listed])
        for i in listed:
            path = STORED_IN[schema.REFERENCES[i].table][1]
            held = F.concat(held, F.coalesce(F.transform(path, numbered(i)), F.array()))
        key = schema.KEYS[table]
        of_row, of_element = row_key(*key), row_key(*key, "value")
        out[table] = db.table(table).select(*key, F.explode(held).alias("_ref")).select(*key, "_ref.*").where(
            "value is not null"
        ).select("ref", "value", F.when(F.col("ref").isin(listed), of_element).otherwise(of_row).alias("row_key"))
    return out


def dangling_references(db: Database) -> DataFrame:
    """Distinct (ref, value) of references without a parent row.

    References are grouped with the keys of their parents, which leaves one row for each value, however
    many refer to it, and needs no join.  In ``uses`` each reference that has the value sets the bit of
    its place, and the parent's own key sets the bit after the last.
    """
    parents = list(dict.fromkeys((ref.parent, ref.parent_column) for ref in schema.REFERENCES))
    parent_of = [parents.index((ref.parent, ref.parent_column)) for ref in schema.REFERENCES]
    own = len(schema.REFERENCES)
    used = [refs.select(_looked_up(parent_of, "ref").alias("parent"), "value", _bit(F.col("ref")).alias("uses"))
            for refs in stored_references(db).values()]
    keys = [db.table(parent).select(F.lit(i).alias("parent"), F.col(column).alias("value"), _bit(F.lit(own)).alias("uses"))
            for i, (parent, column) in enumerate(parents)]
    values = _union(used + keys).groupBy("parent", "value").agg(F.bit_or("uses").alias("uses"))
    set_bits = F.filter(F.array(*map(F.lit, range(own))), lambda ref: F.getbit("uses", ref) == 1)
    return values.where(F.getbit("uses", F.lit(own)) == 0).select(F.explode(set_bits).alias("ref"), "value")


def check_foreign_key_of(db: Database) -> DataFrame:
    """References without a parent row.

    The few values that dangle are written, so that Spark knows their size when it plans the
    join that fetches their rows; tables without any are not read again.
    """
    references = stored_references(db)
    folder = work_dir(db.spark, "dangling-references")
    dangling_references(db).write.parquet(folder)
    dangling = db.spark.read.schema("ref int, value long").parquet(folder)
    found = {row.ref for row in dangling.select("ref").distinct().collect()}  # at most one per declared reference
    owners = dict.fromkeys(_owner(ref) for i, ref in enumerate(schema.REFERENCES) if i in found)
    rows = [references[table].join(dangling, ["ref", "value"]) for table in owners]
    rows = rows or [dangling.withColumn("row_key", F.lit(""))]
    return _union(rows).dropDuplicates().select(
        _looked_up([ref.table for ref in schema.REFERENCES], "ref").alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        _looked_up([ref.path for ref in schema.REFERENCES], "ref").alias("column_name"),
        "row_key", F.col("value").cast("string").alias("value"),
    )


def check_foreign_key(spark: SparkSession, root) -> DataFrame:
    """Non-null references with no parent row."""
    return check_foreign_key_of(as_database(spark, root))


def check_restrict_of(db: Database, table: str, keys: DataFrame) -> DataFrame:
    """Parents in ``keys`` (a DataFrame of the parent's key column) still referred to after removal.

    Only referring rows that remain count: a referring row of the same table that is
    removed in the same batch does not block.  Returns (key, referenced_by, rows).
    """
    parent = schema.canonical_name(table)
    (pk,) = schema.KEYS[parent]
    batch = keys.select(pk).where(F.col(pk).isNotNull()).distinct()
    rows = referring_rows(db)
    frames = []
    for ref in schema.REFERENCES:
        if ref.parent != parent:
            continue
        referring = rows[ref.table].select(*dict.fromkeys([*schema.key_of(ref.table), ref.column]))
        if ref.table == parent:
            referring = referring.join(batch, pk, "left_anti")
        hits = referring.where(F.col(ref.column).isNotNull()).groupBy(F.col(ref.column).alias(pk)).agg(
            F.count("*").alias("rows")
        )
        frames.append(hits.join(batch, pk, "left_semi").select(pk, F.lit(ref.path).alias("referenced_by"), "rows"))
    return _union(frames)


def check_domain_of(db: Database) -> DataFrame:
    return row_level_violations(db, ("domain",))


def check_domain(spark: SparkSession, root) -> DataFrame:
    """Text values longer than their declared length, measured in characters as stored."""
    return check_domain_of(as_database(spark, root))


def all_violations(db: Database) -> DataFrame:
    """Every violation of every rule; row-level rules share one pass per table."""
    return _union([row_level_violations(db), check_unique_of(db), check_foreign_key_of(db)])


def integrity_audit(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """Run every integrity check over the whole database, write the report, and return it.

    The report goes to ``out`` (a fresh folder under the session's work folder when not
    given) and the returned DataFrame reads the written files.
    """
    db = as_database(spark, root)
    target = out or work_dir(spark, "integrity_audit")
    all_violations(db).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
