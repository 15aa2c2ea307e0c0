"""Batch edits and text coercion on small tables built in the test, odd rows included."""

import datetime as dt
from decimal import Decimal


from corpdesk.functions.coerce import coerce
from corpdesk.operators import edits
from corpdesk.sources.loader import bulk_load, conform_batch

SAL = "transaction_number bigint, employee_id bigint, pay_date date, amount decimal(10,2)"
D = dt.date(2011, 1, 31)


def salaries(spark):
    return spark.createDataFrame(
        [(1, 10, D, Decimal("5.00")), (2, 10, D, None), (3, 11, None, Decimal("-7.00")), (4, None, D, Decimal("60000.00"))],
        SAL,
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_update_by_key_writes_nulls_and_ignores_unknown_keys(spark):
    changes = spark.createDataFrame([(1, None), (2, Decimal("9.99")), (99, Decimal("1.00"))],
                                    "transaction_number bigint, amount decimal(10,2)")
    out = edits.update_by_key(salaries(spark), changes, "transaction_number", ["amount"])
    got = {r.transaction_number: r.amount for r in out.collect()}
    assert got == {1: None, 2: Decimal("9.99"), 3: Decimal("-7.00"), 4: Decimal("60000.00")}


def test_update_refuses_key_columns(spark):
    changes = spark.createDataFrame([(1, 5)], "transaction_number bigint, employee_id bigint")
    try:
        edits.update_by_key(salaries(spark), changes, "transaction_number", ["transaction_number"])
    except ValueError:
        return
    raise AssertionError("a key column was accepted as an update target")


def test_delete_by_key_and_where(spark):
    keys = spark.createDataFrame([(1,), (42,)], "transaction_number bigint")
    assert [r[0] for r in rows(edits.delete_by_key(salaries(spark), keys, "transaction_number"))] == [2, 3, 4]
    kept = edits.delete_where(salaries(spark), "amount > 50000.00")
    assert [r[0] for r in rows(kept)] == [1, 2, 3]


def test_update_where_leaves_null_conditions(spark):
    out = edits.update_where(salaries(spark), "year(pay_date) = 2011 AND amount < 0", {"amount": "-amount"})
    assert {r.transaction_number: r.amount for r in out.collect()}[3] == Decimal("-7.00")
    out2 = edits.update_where(salaries(spark), "amount < 0", {"amount": "-amount"})
    assert {r.transaction_number: r.amount for r in out2.collect()}[3] == Decimal("7.00")


def test_affected_rows_counts_real_changes_only(spark):
    before = salaries(spark)
    same = edits.update_by_key(before, before.select("transaction_number", "amount"), "transaction_number", ["amount"])
    assert edits.affected_rows(before, same, "transaction_number").first().affected == 0
    changes = spark.createDataFrame([(1, Decimal("6.00")), (2, None)], "transaction_number bigint, amount decimal(10,2)")
    after = edits.update_by_key(before, changes, "transaction_number", ["amount"])
    assert edits.affected_rows(before, after, "transaction_number").first().affected == 1


def test_upsert_is_idempotent(spark):
    batch = spark.createDataFrame([(1, 10, D, Decimal("1.00")), (5, 12, D, Decimal("2.00"))], SAL)
    once = edits.upsert_by_key(salaries(spark), batch, "transaction_number")
    twice = edits.upsert_by_key(once, batch, "transaction_number")
    assert rows(once) == rows(twice)
    assert {r.transaction_number for r in once.collect()} == {1, 2, 3, 4, 5}


def test_assign_keys_are_consecutive_above_max(spark):
    target = spark.createDataFrame([(7,), (300,), (12,)], "job_id bigint")
    new = spark.createDataFrame([(i,) for i in (50, 3, 9, 8, 100)], "source_job_id bigint")
    got = sorted((r.source_job_id, r.job_id) for r in edits.assign_keys(target, new, "job_id", "source_job_id").collect())
    assert got == [(3, 301), (8, 302), (9, 303), (50, 304), (100, 305)]


def test_coerce_rules(spark):
    # Typed-in text made up for the test: padded values, NULL words and blanks.
    raw = spark.createDataFrame(
        [(" 5 ", " NULL ", "  ", " 30 ", "null"), (" 6 ", " Ann ", "", "x", " ")],
        "person_id string, name string, address2 string, age string, email string",
    )
    ins = {r.person_id: r for r in coerce(raw, "person", "insert").collect()}
    upd = {r.person_id: r for r in coerce(raw, "person", "update").collect()}
    assert (ins[5].name, ins[5].address2, ins[5].age, ins[5].email) == (None, None, 30, None)
    assert (upd[5].name, upd[5].address2, upd[5].email) == (None, "", None)
    assert (ins[6].name, ins[6].age, ins[6].email) == ("Ann", None, None)
    assert upd[6].email == ""


def test_coerce_keeps_required_null_word_as_text(spark):
    raw = spark.createDataFrame([(" NULL ", "a"), ("  ", "b")], "person_id string, name string")
    out = coerce(raw, "person", "insert").collect()
    assert all(r.person_id is None for r in out)


def test_bulk_load_positional_and_named(spark):
    sites = spark.createDataFrame([(1, "A", "X, Region 1")], "site_id bigint, name string, location string")
    pos = spark.createDataFrame([("2", "B", "Y")], "a string, b string, c string")
    named = spark.createDataFrame([(3, "C")], "x int, y string")
    out = bulk_load(sites, "marketing_site", [(pos, None), (named, ["site_id", "name"])])
    assert rows(out) == [(1, "A", "X, Region 1"), (2, "B", "Y"), (3, "C", None)]
    assert dict(out.dtypes)["site_id"] == "bigint"
    try:
        conform_batch(named, "marketing_site", ["site_id", "nope"])
    except KeyError:
        return
    raise AssertionError("an unknown column was accepted")


def test_validated_insert_accepts_or_rejects_whole(spark, tmp_path):
    from corpdesk.sources.tables import Database

    emp = spark.createDataFrame([(10, None, None, None, None, None), (11, None, None, None, None, None)],
                                "employee_id bigint, person_id bigint, start_date date, end_date date, "
                                "supervised_by bigint, departments array<struct<department_id:bigint,start_date:date,end_date:date>>")
    db = Database(spark, str(tmp_path), {"employee_salary": salaries(spark), "employee": emp})
    good = spark.createDataFrame([(8, 10, D, Decimal("1.00")), (9, None, D, None)], SAL)
    out = str(tmp_path / "accepted")
    res = edits.validated_insert(spark, db, "employee_salary", good, out).first()
    assert (res.accepted, res.violations, res.row_count) == (True, 0, 6)
    assert spark.read.parquet(out).count() == 6
    bad = spark.createDataFrame([(8, 10, D, None), (8, 10, D, None), (1, 10, D, None), (None, 10, D, None),
                                 (20, 999, D, None), (21, 11, D, None)], SAL)
    out2 = str(tmp_path / "rejected")
    res2 = edits.validated_insert(spark, db, "employee_salary", bad, out2).first()
    assert (res2.accepted, res2.violations, res2.row_count) == (False, 5, 4)
    import os
    assert not os.path.exists(out2)


def test_coercion_failures_name_fields_that_did_not_convert(spark):
    from corpdesk.functions.coerce import coercion_failures

    # Typed-in text made up for the test: a non-number age, a blank key and a NULL word.
    raw = spark.createDataFrame([(" 7 ", " forty ", " NULL "), ("  ", "30", "x@y.test")],
                                "person_id string, age string, email string")
    got = sorted((r.column_name, r.value) for r in coercion_failures(raw, "person", "insert").collect())
    assert got == [("person.age", " forty "), ("person.person_id", "  ")]


def test_top_k_per_group_matches_a_plain_rank(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from corpdesk.operators.windows import top_k_per_group

    rnd = random.Random(5)
    # Made-up revenues with many ties and one group holding most rows.
    rows = [(1 if i % 3 else rnd.randrange(2, 6), i, float(rnd.randrange(0, 12))) for i in range(600)]
    df = spark.createDataFrame(rows, "g bigint, e bigint, v double")
    got = sorted(tuple(r) for r in top_k_per_group(df, "g", "v", 3, salt_on="e", buckets=7).collect())
    plain = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).cast("int"))
    want = sorted(tuple(r) for r in plain.where("rank <= 3").collect())
    assert got == want
