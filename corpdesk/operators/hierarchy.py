"""The supervision hierarchy, followed to any depth.

Chains are resolved by pointer doubling: each round joins every unresolved employee
with the state of the employee its pointer names, so a chain of length D needs about
log2(D) rounds.  Each round's state is a written table in the shared work folder,
which keeps plans small and lets a lost executor recompute one round only.

Cycles (self-supervision included) never resolve.  Subtree sizes are summed by a
second doubling over the forest that remains when cycle nodes are treated as roots;
every round is a partial aggregation, so a manager with a large share of employees
below it never lands in one task as a list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.operators.children import employee_department_rows_of
from corpdesk.session import work_dir
from corpdesk.sources.tables import as_database


def _cut(df: DataFrame) -> DataFrame:
    """The rows as a written table, whose size is that of its files.

    A checkpoint keeps the size estimated for its joins, a product that gets twice as many digits with
    every round until planning takes longer than the work.
    """
    path = work_dir(df.sparkSession, "hierarchy")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _edges(employee: DataFrame) -> DataFrame:
    """(employee_id, parent): parent is the supervisor when that employee exists, else null."""
    emp = employee.select("employee_id", "supervised_by").where(F.col("employee_id").isNotNull()).dropDuplicates(
        ["employee_id"]
    )
    ids = emp.select(F.col("employee_id").alias("parent"))
    return emp.join(ids, emp.supervised_by == ids.parent, "left").select("employee_id", "parent")


def _resolve_chains(edges: DataFrame) -> tuple[DataFrame, int]:
    """Pointer doubling until a round resolves nobody new.

    State per employee: ptr (its top when done, else the employee 2^k steps up), dist
    (steps covered) and done.  A round that resolves nobody proves every remaining
    employee is on or leads into a cycle, because chain depths are contiguous.
    """
    state = _cut(edges.select(
        "employee_id",
        F.coalesce("parent", "employee_id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ))
    resolved, total = state.agg(F.count_if("done"), F.count("*")).first()
    while resolved < total:
        look = state.select(
            F.col("employee_id").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
        )
        stepped = state.where(~F.col("done")).join(look, "ptr").select(
            "employee_id", F.col("_ptr").alias("ptr"), (F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_done").alias("done"),
        )
        state = _cut(state.where("done").unionByName(stepped))
        now = state.where("done").count()
        if now == resolved:
            break
        resolved = now
    return state, total - resolved


def chains_of(employee: DataFrame) -> DataFrame:
    """(employee_id, top_id, depth); both null for employees on or leading into a cycle."""
    state, _ = _resolve_chains(_edges(employee))
    return state.select(
        "employee_id",
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def supervision_chain(spark: SparkSession, root) -> DataFrame:
    """Each employee's top manager and the number of steps to it, at any depth."""
    return chains_of(as_database(spark, root).table("employee"))


def _cycle_nodes(edges: DataFrame, state: DataFrame, unresolved: int) -> DataFrame:
    """(employee_id, cycle_id) for employees on a cycle; cycle_id is the cycle's smallest id.

    Unresolved pointers keep doubling until they have moved at least as many steps as
    there are unresolved employees, so each lands on a cycle; cycle ids then follow by
    doubling a running minimum around each cycle.
    """
    spark = edges.sparkSession
    if unresolved == 0:
        return spark.createDataFrame([], "employee_id bigint, cycle_id bigint")
    bound = _cut(state.where(~F.col("done")).select("employee_id", "ptr", "dist"))
    steps = bound.agg(F.min("dist")).first()[0]
    while steps < unresolved:
        look = bound.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("_ptr"))
        bound = _cut(bound.join(look, "ptr").select("employee_id", F.col("_ptr").alias("ptr"), (F.col("dist") * 2).alias("dist")))
        steps *= 2
    on_cycle = bound.select(F.col("ptr").alias("employee_id")).distinct()
    ring = _cut(on_cycle.join(edges, "employee_id").select(
        "employee_id", F.col("parent").alias("ptr"), F.col("employee_id").alias("cycle_id")
    ))
    longest = ring.count()
    covered = 1
    while covered < longest:
        look = ring.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("cycle_id").alias("_m"))
        ring = _cut(ring.join(look, "ptr").select(
            "employee_id", F.col("_ptr").alias("ptr"), F.least("cycle_id", "_m").alias("cycle_id")
        ))
        covered *= 2
    return ring.select("employee_id", "cycle_id")


def _descendants(forest: DataFrame) -> DataFrame:
    """(employee_id, below): number of descendants of each employee in a forest given as (employee_id, parent)."""
    together = forest.select("employee_id", F.lit(None).cast("bigint").alias("department_id"))
    below = _keyed_descendants(forest, together).drop("department_id")
    return forest.select("employee_id").join(below, "employee_id", "left").select(
        "employee_id", F.coalesce("below", F.lit(0)).cast("bigint").alias("below")
    )


def subtree_sizes_of(employee: DataFrame) -> DataFrame:
    """(employee_id, direct_reports, all_reports) for every employee.

    direct_reports counts other employees naming this one as supervisor.  all_reports
    counts distinct other employees whose chain passes through this one: the forest
    descendants, and for an employee on a cycle everyone whose chain enters that cycle.
    """
    edges = _cut(_edges(employee))
    state, unresolved = _resolve_chains(edges)
    cycles = _cycle_nodes(edges, state, unresolved)
    forest = _cut(edges.join(cycles.select("employee_id", F.lit(True).alias("_cyc")), "employee_id", "left").select(
        "employee_id", F.when(F.col("_cyc").isNull(), F.col("parent")).alias("parent")
    ))
    below = _descendants(forest)
    ring_size = below.join(cycles, "employee_id").groupBy("cycle_id").agg(F.sum(F.col("below") + 1).alias("_ring"))
    on_ring = cycles.join(ring_size, "cycle_id").select("employee_id", (F.col("_ring") - 1).alias("_ring_reports"))
    direct = (
        edges.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("employee_id")))
        .groupBy(F.col("parent").alias("employee_id")).agg(F.count("*").alias("direct_reports"))
    )
    return (
        below.join(on_ring, "employee_id", "left").join(direct, "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
            F.coalesce("_ring_reports", "below").cast("bigint").alias("all_reports"),
        )
    )


def supervision_subtree_size(spark: SparkSession, root) -> DataFrame:
    """Number of direct and indirect reports of every employee."""
    return subtree_sizes_of(as_database(spark, root).table("employee"))


def _keyed_descendants(forest: DataFrame, own: DataFrame) -> DataFrame:
    """(employee_id, department_id, below): descendants of each employee, counted per key that ``own`` gives them.

    Doubling sums: after round k, ``below`` counts descendants within 2^k steps and ``anc`` is the ancestor exactly
    2^k steps up; the next round adds, for each employee, the counts of those whose ``anc`` it is.  Employees without
    such an ancestor leave ``up``, so that they never meet in one task under a null.
    """
    up = _cut(forest.select("employee_id", F.col("parent").alias("anc")))
    sums = _cut(forest.where("parent is not null").join(own, "employee_id").groupBy(F.col("parent").alias("employee_id"), "department_id").agg(
        F.count("*").alias("below")
    ))
    rounds_left = up.count().bit_length() + 1
    while up.where("anc is not null").limit(1).count() > 0:
        if rounds_left == 0:
            raise RuntimeError("the supervision forest still has a cycle")
        rounds_left -= 1
        passed = sums.join(up.where("anc is not null"), "employee_id").select(F.col("anc").alias("employee_id"), "department_id", "below")
        sums = _cut(sums.unionByName(passed).groupBy("employee_id", "department_id").agg(F.sum("below").alias("below")))
        higher = up.select(F.col("employee_id").alias("anc"), F.col("anc").alias("_anc2"))
        up = _cut(up.where("anc is not null").join(higher, "anc").select("employee_id", F.col("_anc2").alias("anc")))
    return sums


def spans_of(employee: DataFrame, as_of: str) -> DataFrame:
    """(manager_id, department_id, direct_reports, all_reports) per department to which reports belong on ``as_of``.

    A report of several departments counts in each, one of none under a null department.  On a cycle, everyone whose
    chain enters it reports to each of its employees, but nobody to themselves.
    """
    day = F.lit(as_of).cast("date")
    current = employee_department_rows_of(employee).where(
        (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    ).select("employee_id", "department_id")
    edges = _cut(_edges(employee))
    own = _cut(edges.select("employee_id").join(current, "employee_id", "left"))
    state, unresolved = _resolve_chains(edges)
    cycles = _cycle_nodes(edges, state, unresolved)
    forest = edges.join(cycles.select("employee_id", F.lit(True).alias("_cyc")), "employee_id", "left").select(
        "employee_id", F.when(F.col("_cyc").isNull(), F.col("parent")).alias("parent")
    )
    below = _keyed_descendants(forest, own)
    members = own.join(cycles, "employee_id").withColumn("n", F.lit(1))
    entering = below.join(cycles, "employee_id").withColumnRenamed("below", "n").unionByName(members)
    ring = entering.groupBy("cycle_id", "department_id").agg(F.sum("n").alias("n"))

    def counted(rows: DataFrame, manager: str, direct: Column, every: Column) -> DataFrame:
        return rows.select(F.col(manager).alias("manager_id"), "department_id", direct.alias("direct_reports"), every.alias("all_reports"))

    none = F.lit(0)
    parts = [
        counted(below.join(cycles, "employee_id", "left_anti"), "employee_id", none, F.col("below")),
        counted(cycles.join(ring, "cycle_id"), "employee_id", none, F.col("n")),
        counted(members, "employee_id", none, -F.col("n")),
        counted(edges.where("parent <> employee_id").join(own, "employee_id"), "parent", F.lit(1), none),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("manager_id", "department_id").agg(
        F.sum("direct_reports").cast("bigint").alias("direct_reports"), F.sum("all_reports").cast("bigint").alias("all_reports")
    ).where("all_reports > 0")


def supervision_span_by_department(spark: SparkSession, root, as_of: str = "2025-12-31") -> DataFrame:
    """Direct and indirect reports of every manager by the departments they belong to on ``as_of``."""
    return spans_of(as_database(spark, root).table("employee"), as_of)
