"""Batch edits of immutable Parquet tables.

Each edit returns the table after the change as a new DataFrame; :func:`write_table`
stores it under a new path chosen by the caller, never over the table being read.
Keyed edits are joins on the whole key, so one pass applies any number of changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.operators.windows import running_sum
from corpdesk.sources.tables import Database, conform


def _key_list(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with ``rows`` appended, columns matched by name."""
    return target.unionByName(rows.select(*target.columns))


def update_by_key(target: DataFrame, changes: DataFrame, key, columns) -> DataFrame:
    """Set ``columns`` from ``changes`` on rows whose whole key matches.

    Keys never change, unknown keys do nothing, and a null new value is written as null
    (so the match is tracked by a flag, not by coalescing).  ``changes`` must hold each
    key once.
    """
    key, columns = _key_list(key), list(columns)
    if not columns:
        raise ValueError("an update needs at least one column")
    bad = set(columns) & set(key)
    if bad:
        raise ValueError(f"key columns cannot change: {sorted(bad)}")
    new = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = target.join(new, key, "left")
    out = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in target.columns]
    return joined.select(*out)


def delete_by_key(target: DataFrame, keys: DataFrame, key) -> DataFrame:
    """Rows whose whole key is not in ``keys``; all copies of a repeated row go together."""
    key = _key_list(key)
    return target.join(keys.select(*key).distinct(), key, "left_anti")


def update_where(target: DataFrame, condition, assignments: dict[str, Column | str]) -> DataFrame:
    """Apply ``assignments`` to rows where ``condition`` is true; all of them read the old row."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    exprs = {c: (F.expr(v) if isinstance(v, str) else v) for c, v in assignments.items()}
    return target.select(*[
        F.when(cond, exprs[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c) if c in exprs else F.col(c)
        for c in target.columns
    ])


def delete_where(target: DataFrame, condition) -> DataFrame:
    """Rows for which ``condition`` is not true; a null condition keeps the row."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return target.where(~cond.eqNullSafe(True))


def upsert_by_key(target: DataFrame, batch: DataFrame, key) -> DataFrame:
    """Replace rows whose key is in ``batch`` by the batch row, insert the rest; idempotent."""
    key = _key_list(key)
    return target.join(batch.select(*key).distinct(), key, "left_anti").unionByName(batch.select(*target.columns))


def affected_rows(before: DataFrame, after: DataFrame, key) -> DataFrame:
    """One row: the number of keys whose row differs before and after, null equal to null."""
    key = _key_list(key)
    others = [c for c in before.columns if c not in key]
    b = before.select(*key, *[F.col(c).alias(f"_b_{c}") for c in others], F.lit(True).alias("_in_b"))
    a = after.select(*key, *[F.col(c).alias(f"_a_{c}") for c in others], F.lit(True).alias("_in_a"))
    same = reduce(lambda x, y: x & y, [F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")) for c in others], F.lit(True))
    changed = F.col("_in_b").isNull() | F.col("_in_a").isNull() | ~same
    return b.join(a, key, "full").agg(F.count_if(changed).alias("affected"))


def assign_keys(target: DataFrame, rows: DataFrame, key: str, order_by) -> DataFrame:
    """Give ``rows`` new keys max+1, max+2, ... in ``order_by`` order, above every key in ``target``.

    The position of each row comes from a chunked running count, so no single task
    numbers the whole batch.
    """
    order = _key_list(order_by)
    top = target.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    numbered = running_sum(rows.withColumn("_one", F.lit(1)).withColumn("_all", F.lit(0)), "_all", order, "_one", "_pos")
    return numbered.withColumn(key, (top + F.col("_pos")).cast("bigint")).drop("_one", "_all", "_pos")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` (replacing what is there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_violations(db: Database, table: str, batch: DataFrame) -> DataFrame:
    """Batch rows that break a key or reference rule, with a flag per rule.

    Rules: null key, key repeated within the batch, key already in the table, and any
    non-null reference without a parent row.
    """
    name = schema.canonical_name(table)
    key = list(schema.KEYS[name])
    rid = batch.withColumn("_rid", F.monotonically_increasing_id())
    null_key = reduce(lambda x, y: x | y, [F.col(k).isNull() for k in key])
    repeats = rid.groupBy(*key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(*key, F.lit(True).alias("_dup"))
    existing = db.table(name).select(*key).distinct().withColumn("_exists", F.lit(True))
    flagged = rid.join(repeats, key, "left").join(existing, key, "left")
    rules = [null_key, F.coalesce("_dup", F.lit(False)), F.coalesce("_exists", F.lit(False))]
    for i, ref in enumerate(r for r in schema.REFERENCES if r.table == name):
        parents = db.table(ref.parent).select(F.col(ref.parent_column).alias(f"_p{i}")).distinct()
        flagged = flagged.join(parents, F.col(ref.column) == F.col(f"_p{i}"), "left")
        rules.append(F.col(ref.column).isNotNull() & F.col(f"_p{i}").isNull())
    bad = reduce(lambda x, y: x | y, rules)
    return flagged.where(bad).select(*batch.columns)


def validated_insert(spark: SparkSession, db: Database, table: str, batch: DataFrame, out: str) -> DataFrame:
    """Accept an insert batch whole or not at all.

    The batch is checked first; only a batch without violations is written, together with
    the table, to ``out``.  On rejection nothing is written and the table is unchanged.
    Returns one row: accepted, violations, row_count (distinct rows afterwards).
    """
    name = schema.canonical_name(table)
    typed = conform(batch, name)
    n_bad = batch_violations(db, name, typed).count()
    if n_bad == 0:
        written = write_table(insert_rows(db.distinct(name), typed), out)
        rows = written.dropDuplicates().count()
    else:
        rows = db.distinct(name).count()
    return spark.createDataFrame([(n_bad == 0, n_bad, rows)], "accepted boolean, violations bigint, row_count bigint")
