"""Hierarchy laws on the stored tables: report counts add up along the chains."""

from pyspark.sql import functions as F

from corpdesk.operators.hierarchy import chains_of, subtree_sizes_of
from corpdesk.sources.tables import Database
from tests.helpers import data_dir


def test_report_counts_add_up(spark):
    emp = Database(spark, data_dir("sf0.01")).table("employee")
    sizes = subtree_sizes_of(emp)
    chains = chains_of(emp)
    edges = emp.select("employee_id", F.col("supervised_by").alias("boss")).where(
        F.col("boss").isNotNull() & (F.col("boss") != F.col("employee_id"))
    )
    below = edges.join(sizes.withColumnRenamed("employee_id", "_e"), F.col("employee_id") == F.col("_e")).groupBy(
        "boss").agg(F.sum("all_reports").alias("kids_all"), F.count("*").alias("kids"))
    resolved_ids = chains.where(F.col("top_id").isNotNull()).select("employee_id")
    joined = sizes.join(resolved_ids, "employee_id").join(below, sizes.employee_id == below.boss).collect()
    assert joined
    for r in joined:
        assert r.direct_reports == r.kids
        # Outside cycles every report is a direct report or a report of one.
        assert r.all_reports == r.kids_all + r.direct_reports
    tops = {r.employee_id for r in chains.where(F.col("depth") == 0).collect()}
    size = {r.employee_id: r.all_reports for r in sizes.collect()}
    resolved = chains.where(F.col("top_id").isNotNull()).groupBy("top_id").count().collect()
    for r in resolved:
        assert r.top_id in tops
        assert size[r.top_id] == r["count"] - 1
