"""Cases that small regular tables do not reach: many partitions, long cycles, empty tables, odd white space."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.functions.text import trimmed
from corpdesk.operators.components import connected_components
from corpdesk.operators.hierarchy import subtree_sizes_of
from corpdesk.operators.windows import running_sum
from corpdesk.plans.analytics import headcount_by_month, sales_rollup
from corpdesk.plans.catalog import table_inventory
from corpdesk.sources.tables import Database


@pytest.fixture
def empty(spark, tmp_path):
    return Database(spark, str(tmp_path), {t: spark.createDataFrame([], s) for t, s in schema.SCHEMAS.items()})


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_running_sum_of_many_rows_equals_a_plain_window(spark, tmp_path, reuse):
    rows = spark.range(2_000_000).select(F.col("id").alias("n"), (F.xxhash64("id") % 7).alias("k"), (F.col("id") % 13).alias("v"),
                                         F.sha1(F.col("id").cast("string")).alias("extra"))
    rows.repartition(9).write.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        summed = running_sum(spark.read.parquet(str(tmp_path / "rows")), "k", ["n"], "v", "total")
        plain = F.sum("v").over(Window.partitionBy("k").orderBy("n"))
        assert summed.withColumn("plain", plain).where("total <> plain or total is null").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _employees(spark, bosses):
    rows = [(e, None, None, None, boss, None) for e, boss in bosses.items()]
    return spark.createDataFrame(rows, schema.SCHEMAS["employee"])


def test_reports_below_cycles(spark):
    alone = {1: 1, **{i: 1 for i in range(2, 502)}}
    got = {r.employee_id: (r.direct_reports, r.all_reports) for r in subtree_sizes_of(_employees(spark, alone)).collect()}
    assert got == {1: (500, 500), **{i: (0, 0) for i in range(2, 502)}}
    ring = {i: i % 20 + 1 for i in range(1, 21)}
    tail = {i: i - 1 if i > 21 else 5 for i in range(21, 61)}
    got = {r.employee_id: r.all_reports for r in subtree_sizes_of(_employees(spark, ring | tail)).collect()}
    assert got == {**{i: 59 for i in range(1, 21)}, **{i: 60 - i for i in range(21, 61)}}


def test_empty_tables_have_counts_and_a_grand_total(spark, empty):
    assert {r.table_name: r.row_count for r in table_inventory(spark, empty).collect()} == {t: 0 for t in schema.TABLE_NAMES}
    assert [(r.level, r.units) for r in sales_rollup(spark, empty).collect()] == [(2, None)]


def test_department_whose_only_assignment_starts_after_the_last_month(spark, empty):
    rows = [(1, None, None, None, None, [(7, dt.date(2020, 3, 15), None)])]
    assert headcount_by_month(spark, empty.with_table("employee", spark.createDataFrame(rows, schema.SCHEMAS["employee"]))).count() == 0


def test_white_space_of_all_kinds_is_trimmed(spark):
    assert spark.createDataFrame([("\t Ann Lee\r\n",)], "t string").select(trimmed("t")).first()[0] == "Ann Lee"


def test_components_of_long_paths_and_random_graphs(spark):
    chance = random.Random(3)
    path = [(i, i + 1) for i in range(1_000, 1_300)]
    edges = path + [(chance.randrange(400), chance.randrange(400)) for _ in range(220)] + [(None, 5), (6, None)]
    label = {x: x for edge in edges for x in edge if x is not None}
    for a, b in edges:
        if a is not None and b is not None and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {x: new if y == old else y for x, y in label.items()}
    linked = {x for a, b in edges if a is not None and b is not None and a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert sorted((r.node, r.component) for r in got) == sorted((x, label[x]) for x in linked)
