"""Typed-in text to typed values, for inserts and updates.

Surrounding white space is stripped first.  For a nullable column, 'NULL' in any case
means null; on insert a blank means null too, while on update a blank stays an empty
string.  Key columns are required: 'NULL' stays text and a blank is refused, which the
domain check then reports.  Dates must be full ISO dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpdesk import schema
from corpdesk.functions.text import trimmed

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(ISO_DATE), text.try_cast(dtype))
    return text.try_cast(dtype)


def coerce_column(raw: Column, dtype: T.DataType, required: bool, mode: str) -> Column:
    t = trimmed(raw)
    is_null_word = F.upper(t) == F.lit("NULL")
    blank = t == F.lit("")
    if required:
        cleaned = F.when(blank, F.lit(None) if mode == "insert" else F.lit("")).otherwise(t)
    elif mode == "insert":
        cleaned = F.when(blank | is_null_word, F.lit(None)).otherwise(t)
    else:
        cleaned = F.when(is_null_word, F.lit(None)).otherwise(t)
    return _convert(cleaned, dtype)


def coerce(raw: DataFrame, table: str, mode: str = "insert") -> DataFrame:
    """Convert a DataFrame of text columns named as ``table``'s scalar columns to their types.

    Columns the input lacks become typed nulls; the result has the scalar columns in
    declared order.
    """
    if mode not in ("insert", "update"):
        raise ValueError("mode must be 'insert' or 'update'")
    name = schema.canonical_name(table)
    keys = set(schema.KEYS[name])
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for f in schema.scalar_schema(name).fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(coerce_column(F.col(src).cast("string"), f.dataType, f.name in keys, mode).alias(f.name))
    return raw.select(*cols)


def coercion_failures(raw: DataFrame, table: str, mode: str = "insert") -> DataFrame:
    """Fields whose text is present but did not convert: (column_name, value) per failing field."""
    name = schema.canonical_name(table)
    present = {c.lower(): c for c in raw.columns}
    pairs = [f for f in schema.scalar_schema(name).fields if f.name.lower() in present]
    both = raw.select(
        *[F.col(present[f.name.lower()]).cast("string").alias(f"_raw_{f.name}") for f in pairs],
        *[coerce_column(F.col(present[f.name.lower()]).cast("string"), f.dataType, f.name in schema.KEYS[name], mode)
          .alias(f"_typed_{f.name}") for f in pairs],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f"{name}.{f.name}").alias("column_name"), F.col(f"_raw_{f.name}").alias("value"),
                 (F.col(f"_typed_{f.name}").isNull() & F.col(f"_raw_{f.name}").isNotNull()
                  & (F.upper(trimmed(F.col(f"_raw_{f.name}"))) != "NULL")
                  & ((trimmed(F.col(f"_raw_{f.name}")) != "") | F.lit(f.name in schema.KEYS[name]))).alias("bad"))
        for f in pairs
    ]))
    return both.select(stacked.alias("s")).where("s.bad").select("s.column_name", "s.value")
