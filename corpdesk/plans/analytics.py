"""Analytics jobs over sales, payroll and hiring.

Every job aggregates by its finest key first and joins catalogue tables after, so that
partial aggregation absorbs hot keys (the walk-in customer, the web store, the open
application pool, the bestselling product) before a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdesk.functions.dates import month_start
from corpdesk.functions.grades import coarse_score, fine_score, numeric_score
from corpdesk.functions.text import folded, trimmed
from corpdesk.operators.children import employee_department_rows_of, vendor_rows_of
from corpdesk.operators.windows import running_sum, top_k_per_group
from corpdesk.plans import selection
from corpdesk.plans.views import MONEY_SUM, part_cost_of
from corpdesk.sources.tables import as_database


def monthly_sales_by_site(spark: SparkSession, root) -> DataFrame:
    """Number of sales and revenue per site and calendar month (unknown sites kept)."""
    db = as_database(spark, root)
    sales = db.table("sales_history").where(F.col("site_id").isNotNull() & F.col("sale_date").isNotNull())
    return sales.groupBy("site_id", month_start("sale_date").alias("month")).agg(
        F.count("*").alias("sales"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    )


def sales_rollup(spark: SparkSession, root) -> DataFrame:
    """Units and revenue by product type group and sale year, with type subtotals and a grand total.

    level 0 is per (type, year), level 1 per type, level 2 the grand total.
    """
    db = as_database(spark, root)
    lines = db.distinct("sale_product")
    sales = db.table("sales_history").select("sale_id", F.year("sale_date").alias("sale_year"))
    per_product_year = lines.join(sales, "sale_id").groupBy("product_id", "sale_year").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")
    )
    products = db.table("product").select("product_id", "product_type", folded("product_type").alias("type_key"))
    typed = per_product_year.join(products, "product_id").withColumn("_lines", F.lit(1))
    # One row without lines gives the grand total something to stand on when nothing was sold.
    typed = typed.unionByName(spark.range(1).select(F.lit(0).alias("_lines")), allowMissingColumns=True)
    labelled = typed.withColumn("label", F.min("product_type").over(Window.partitionBy("type_key")))
    rolled = labelled.rollup("label", "sale_year").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.grouping_id().alias("_gid"),
        F.sum("_lines").alias("_lines"),
    ).where("_lines > 0 or _gid = 3")
    level = F.when(F.col("_gid") == 3, 2).otherwise(F.col("_gid")).cast("int")
    return rolled.select(
        level.alias("level"), F.col("label").alias("product_type"), F.col("sale_year").cast("int"), "units", "revenue"
    )


def monthly_payroll(spark: SparkSession, root) -> DataFrame:
    """Payments, paid employees and total pay per calendar month (exact repeats once)."""
    db = as_database(spark, root)
    pay = db.distinct("employee_salary").where(F.col("pay_date").isNotNull())
    return pay.groupBy(month_start("pay_date").alias("month")).agg(
        F.count("*").alias("payments"),
        F.count_distinct("employee_id").alias("employees"),
        F.sum("amount").cast(MONEY_SUM).alias("total"),
    )


def salary_running_total(spark: SparkSession, root) -> DataFrame:
    """Cumulative pay per employee in (pay_date, transaction_number) order."""
    db = as_database(spark, root)
    pay = db.distinct("employee_salary").where(F.col("employee_id").isNotNull() & F.col("pay_date").isNotNull())
    out = running_sum(pay, "employee_id", ["pay_date", "transaction_number"], "amount", "running_total")
    return out.select(
        "transaction_number", "employee_id", "pay_date", "amount", F.col("running_total").cast(MONEY_SUM)
    )


def application_funnel(spark: SparkSession, root, min_avg=70, min_rounds: int = 5) -> DataFrame:
    """Per job: applications received, applications interviewed, applications selected."""
    db = as_database(spark, root)
    per_app = selection.interview_totals(db).select(
        "application_id", F.coalesce(selection.passes(min_avg, min_rounds), F.lit(False)).alias("selected")
    )
    apps = db.table("job_application").select("application_id", "job_id").where(F.col("job_id").isNotNull())
    per_job = apps.join(per_app, "application_id", "left").groupBy("job_id").agg(
        F.count("*").alias("applications"),
        F.count("selected").alias("interviewed"),
        F.count_if(F.col("selected")).alias("selected"),
    )
    jobs = db.table("job_position").select("job_id")
    return jobs.join(per_job, "job_id", "left").select(
        "job_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("applications", "interviewed", "selected")]
    )


def interviewer_workload(spark: SparkSession, root) -> DataFrame:
    """Distinct interviews sat per panel member and calendar month."""
    db = as_database(spark, root)
    iv = db.table("interview").select("interview_id", "date_time", "panel").where(F.col("date_time").isNotNull())
    sat = (
        iv.select("interview_id", F.trunc(F.to_date("date_time"), "month").alias("month"),
                  F.explode("panel").alias("employee_id"))
        .where(F.col("employee_id").isNotNull())
        .dropDuplicates()
    )
    return sat.groupBy("employee_id", "month").agg(F.count("*").alias("interviews"))


def time_to_first_interview(spark: SparkSession, root) -> DataFrame:
    """Whole days from a job's posting to each application's first interview."""
    db = as_database(spark, root)
    first = (
        db.table("interview").select("application_id", "date_time").where(F.col("date_time").isNotNull())
        .groupBy("application_id").agg(F.min("date_time").alias("first_interview"))
    )
    jobs = db.table("job_position").select("job_id", "posted_date").where(F.col("posted_date").isNotNull())
    apps = db.table("job_application").select("application_id", "job_id").join(jobs, "job_id")
    return apps.join(first, "application_id").select(
        "application_id", "job_id", "first_interview",
        F.datediff(F.to_date("first_interview"), F.col("posted_date")).cast("int").alias("days"),
    )


def latest_interview_per_application(spark: SparkSession, root) -> DataFrame:
    """The most recent interview of each application; null times rank lowest, ties to the largest id.

    An aggregate of an ordered struct, so a heavily interviewed application is reduced
    map-side instead of being sorted in one task.
    """
    db = as_database(spark, root)
    iv = db.table("interview").select("interview_id", "application_id", "grade", "date_time").where(
        F.col("application_id").isNotNull()
    )
    best = iv.groupBy("application_id").agg(
        F.max(F.struct(
            F.col("date_time").isNotNull().alias("has_time"),
            F.coalesce("date_time", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("t"),
            F.col("interview_id"), F.col("grade"), F.col("date_time"),
        )).alias("b")
    )
    return best.select("application_id", "b.interview_id", "b.grade", "b.date_time")


def product_margin(spark: SparkSession, root) -> DataFrame:
    """List price less bill-of-materials cost for every product."""
    db = as_database(spark, root)
    cost = part_cost_of(db)
    return db.table("product").select("product_id", "list_price").join(cost, "product_id", "left").select(
        "product_id", "list_price",
        F.coalesce("total_part_cost", F.lit(0)).cast(MONEY_SUM).alias("part_cost"),
        (F.col("list_price") - F.coalesce("total_part_cost", F.lit(0))).cast(MONEY_SUM).alias("margin"),
    )


def cheapest_vendor_per_part_type(spark: SparkSession, root) -> DataFrame:
    """Per part type group: the lowest price any vendor supplies such a part at, and that vendor."""
    db = as_database(spark, root)
    comp = db.table("component").where(F.col("part_type").isNotNull())
    keyed = comp.select("part_type", folded("part_type").alias("type_key"), "price", "vendors")
    labels = keyed.groupBy("type_key").agg(F.min("part_type").alias("label"))
    offers = (
        keyed.where(F.col("price").isNotNull())
        .select("type_key", "price", F.explode("vendors.vendor_id").alias("vendor_id"))
        .where(F.col("vendor_id").isNotNull())
    )
    best = offers.groupBy("type_key").agg(F.min(F.struct("price", "vendor_id")).alias("b"))
    return (
        best.join(labels, "type_key")
        .select(F.col("label").alias("part_type"), "b.price", "b.vendor_id")
        .join(vendor_rows_of(db.table("component")), "vendor_id", "left")
        .select("part_type", "price", "vendor_id", "vendor_name")
    )


def sale_line_totals(spark: SparkSession, root) -> DataFrame:
    db = as_database(spark, root)
    return db.distinct("sale_product").groupBy("sale_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("line_sum")
    )


def sale_total_reconciliation(spark: SparkSession, root) -> DataFrame:
    """Sales whose recorded total is null or differs from the sum of their distinct lines."""
    db = as_database(spark, root)
    sales = db.table("sales_history").select("sale_id", "total_amount")
    joined = sales.join(sale_line_totals(spark, db), "sale_id", "left").select(
        "sale_id", "total_amount", F.coalesce("line_sum", F.lit(0)).cast(MONEY_SUM).alias("line_total")
    )
    return joined.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("line_total"))).select(
        "sale_id", "total_amount", "line_total",
        (F.col("total_amount") - F.col("line_total")).cast(MONEY_SUM).alias("difference"),
    )


def person_email_match(spark: SparkSession, root) -> DataFrame:
    """Persons sharing an email once case and surrounding blanks are ignored."""
    db = as_database(spark, root)
    keyed = db.table("person").select("person_id", F.lower(trimmed("email")).alias("email_key")).where(
        F.col("email_key").isNotNull() & (F.col("email_key") != "")
    )
    sizes = keyed.groupBy("email_key").agg(F.count("*").alias("group_size")).where(F.col("group_size") >= 2)
    return keyed.join(sizes, "email_key").select("email_key", "person_id", "group_size")


def department_headcount_as_of(spark: SparkSession, root, as_of="2020-01-01") -> DataFrame:
    """Employees assigned to each department on ``as_of`` (start on or before, end open or on or after)."""
    db = as_database(spark, root)
    day = F.lit(dt.date.fromisoformat(str(as_of)))
    rows = employee_department_rows_of(db.table("employee").select("employee_id", "departments"))
    active = rows.where(
        F.col("start_date").isNotNull() & (F.col("start_date") <= day)
        & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    )
    counts = active.groupBy("department_id").agg(F.count_distinct("employee_id").alias("headcount"))
    return db.table("department").select("department_id").join(counts, "department_id", "left").select(
        "department_id", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount")
    )


def customer_purchase_summary(spark: SparkSession, root) -> DataFrame:
    """Purchases, first and last purchase date and spend per customer (walk-in account included)."""
    db = as_database(spark, root)
    sales = db.table("sales_history").where(F.col("customer_id").isNotNull())
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("sales"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total"),
    )


def top_sellers_per_site(spark: SparkSession, root, k: int = 3) -> DataFrame:
    """Top ``k`` employees by revenue at each site, ties sharing a rank (1, 1, 3).

    Revenue is reduced per (site, employee) before ranking, and the ranking runs in two
    phases over hash buckets of employees, so a site holding most pairs is still ranked
    by many tasks.
    """
    db = as_database(spark, root)
    sales = db.table("sales_history").where(F.col("site_id").isNotNull() & F.col("employee_id").isNotNull())
    pairs = sales.groupBy("site_id", "employee_id").agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue")).where(
        F.col("revenue").isNotNull()
    )
    return top_k_per_group(pairs, "site_id", "revenue", k, salt_on="employee_id")


def grade_scores(spark: SparkSession, root) -> DataFrame:
    """Every distinct interview's grade scored on the fine, coarse and numeric scales."""
    db = as_database(spark, root)
    iv = db.distinct("interview", "interview_id", "grade")
    return iv.select(
        "interview_id", "grade",
        fine_score("grade").alias("fine_score"),
        coarse_score("grade").alias("coarse_score"),
        numeric_score("grade").alias("numeric_score"),
    )


def dedup_sale_lines(spark: SparkSession, root) -> DataFrame:
    """Sale lines with exact repeated rows removed (nulls in one column count as equal)."""
    return as_database(spark, root).distinct("sale_product")


def salary_outliers(spark: SparkSession, root, factor: float = 10.0, accuracy: int = 10000) -> DataFrame:
    """Payments above ``factor`` times their employee's median positive payment.

    Catches amounts keyed in a hundred times too large.  The median comes from a
    mergeable quantile sketch per employee, so no employee's payments are gathered
    into one list; reversals (negative amounts) are left out of the median.
    """
    db = as_database(spark, root)
    pay = db.distinct("employee_salary").where(F.col("employee_id").isNotNull() & (F.col("amount") > 0))
    medians = pay.groupBy("employee_id").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("employee_median")
    )
    return pay.join(medians, "employee_id").where(
        F.col("amount") > F.col("employee_median") * F.lit(factor)
    ).select(
        "transaction_number", "employee_id", "pay_date", "amount", "employee_median",
        (F.col("amount") / F.col("employee_median")).cast("double").alias("ratio"),
    )


def vendor_pricing_summary(spark: SparkSession, root) -> DataFrame:
    """Per vendor: parts supplied, distinct part types, and lowest, mean and highest part price.

    Part types are counted ignoring case and accents; the mean is over parts with a
    price, rounded half up once to cents from the exact sum.
    """
    db = as_database(spark, root)
    supplied = db.table("component").select(
        "part_id", folded("part_type").alias("type_key"), "price", F.explode("vendors.vendor_id").alias("vendor_id")
    ).where(F.col("vendor_id").isNotNull()).dropDuplicates(["vendor_id", "part_id"])
    per_vendor = supplied.groupBy("vendor_id").agg(
        F.count("*").alias("parts"),
        F.count_distinct("type_key").alias("part_types"),
        F.min("price").alias("min_price"),
        F.round(F.try_divide(F.sum("price"), F.count("price")), 2).cast("decimal(10,2)").alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    return per_vendor.join(vendor_rows_of(db.table("component")), "vendor_id").select(
        "vendor_id", "vendor_name", "parts", "part_types", "min_price", "mean_price", "max_price"
    )


def headcount_by_month(spark: SparkSession, root) -> DataFrame:
    """Employees assigned to each department on the first day of every month.

    Each assignment (as in the employee-department table, null start ignored) adds +1 at
    the first month start on or after its start and -1 at the first month start after
    its end; an assignment covering no month start adds nothing.  A running sum over
    each department's months turns the events into headcounts.  Months run from a department's first event to the last month start on
    or before the latest date in any assignment, so the work grows with assignments and
    months, never with their product.
    """
    db = as_database(spark, root)
    rows = employee_department_rows_of(db.table("employee").select("employee_id", "departments")).where(
        F.col("start_date").isNotNull()
    )
    start = F.when(F.dayofmonth("start_date") == 1, F.col("start_date")).otherwise(
        F.add_months(F.trunc("start_date", "month"), 1)
    )
    stop = F.add_months(F.trunc("end_date", "month"), 1)
    spans = rows.select("department_id", start.alias("on"), stop.alias("off")).where(
        F.col("off").isNull() | (F.col("off") > F.col("on"))
    )
    events = spans.select("department_id", F.col("on").alias("month"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("off").isNotNull()).select("department_id", F.col("off").alias("month"), F.lit(-1).alias("d"))
    ).groupBy("department_id", "month").agg(F.sum("d").alias("delta"))
    last = rows.agg(F.trunc(F.greatest(F.max("start_date"), F.max("end_date")), "month")).scalar()
    span = events.groupBy("department_id").agg(F.min("month").alias("first"))
    grid = span.where(F.col("first") <= last).select("department_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    w = Window.partitionBy("department_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(events, ["department_id", "month"], "left").select(
        "department_id", "month", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("headcount")
    )
