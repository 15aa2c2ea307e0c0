"""Reports over sales with their lines, products, parts and vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdesk.functions.dates import month_start
from corpdesk.operators.assignments import departments_on
from corpdesk.operators.children import product_part_rows_of, vendor_part_rows_of, vendor_rows_of
from corpdesk.plans.views import MONEY_SUM, part_cost_of, typed_products, units_by_product
from corpdesk.session import work_dir
from corpdesk.sources import versioned
from corpdesk.sources.tables import Database, as_database


def customer_retention(spark: SparkSession, root) -> DataFrame:
    """For customers grouped by the month of their first purchase, how many buy in each later month."""
    bought = as_database(spark, root).table("sales_history").where("customer_id is not null and sale_date is not null")
    months = bought.select("customer_id", month_start("sale_date").alias("month")).dropDuplicates()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = months.join(first, "customer_id").groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("customers"))
    # Every customer of a cohort buys in its first month; a cohort has at most one row per month of the calendar.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select("cohort_month", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def part_consumption_by_month(spark: SparkSession, root) -> DataFrame:
    """Parts used up by the products sold in each month, and their cost; returns count against it.

    Lines are added up per month and product before they meet the bills of materials.
    """
    db = as_database(spark, root)
    sales = db.table("sales_history").select("sale_id", month_start("sale_date").alias("month"))
    sold = db.distinct("sale_product").select("sale_id", "product_id", "quantity").join(sales, "sale_id").groupBy("month", "product_id").agg(
        F.sum("quantity").alias("units")
    )
    used = sold.join(product_part_rows_of(db.table("product")), "product_id").groupBy("month", "part_id").agg(
        F.sum(F.col("units") * F.col("quantity")).alias("quantity")
    )
    prices = db.table("component").select("part_id", "price")
    return used.join(prices, "part_id", "left").select("month", "part_id", "quantity", (F.col("quantity") * F.col("price")).cast(MONEY_SUM).alias("cost"))


def vendor_dependence(spark: SparkSession, root) -> DataFrame:
    """What the loss of each vendor would hit: parts that only it supplies, products that need them, and their revenue."""
    db = as_database(spark, root)
    offers = vendor_part_rows_of(db.table("component"))
    only = offers.groupBy("part_id").agg(F.count("*").alias("n"), F.min("vendor_id").alias("vendor_id")).where("n = 1").drop("n")
    parts = only.groupBy("vendor_id").agg(F.count("*").alias("parts"))
    needs = product_part_rows_of(db.table("product")).join(only, "part_id").select("vendor_id", "product_id").dropDuplicates()
    hit = needs.join(units_by_product(db).select("product_id", "revenue"), "product_id", "left").groupBy("vendor_id").agg(
        F.count("*").alias("products"), F.sum("revenue").alias("revenue")
    )
    return vendor_rows_of(db.table("component")).join(parts, "vendor_id", "left").join(hit, "vendor_id", "left").select(
        "vendor_id", "vendor_name", F.coalesce("parts", F.lit(0)).alias("parts"), F.coalesce("products", F.lit(0)).alias("products"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def line_facts(db: Database) -> DataFrame:
    """Every sale line with its sale, its seller's department on that day, product type, revenue and cost.

    Departments are looked up once per seller and day, and joined back under both, so a seller of many sales stays spread.
    """
    sales = db.table("sales_history").select("sale_id", "sale_date", "customer_id", "employee_id", "site_id")
    days = sales.select("employee_id", "sale_date").dropna().dropDuplicates()
    sales = sales.join(departments_on(days, db.table("employee"), "sale_date"), ["employee_id", "sale_date"], "left")
    types = typed_products(db).withColumn("product_type", F.min("product_type").over(Window.partitionBy("type_key"))).drop("type_key")
    products = types.join(part_cost_of(db), "product_id", "left").withColumn("part_cost", F.coalesce("total_part_cost", F.lit(0)))
    lines = db.distinct("sale_product").join(sales, "sale_id", "left").join(products, "product_id", "left")
    return lines.select(
        "sale_id", "product_id", "sale_date", "customer_id", "employee_id", "site_id", "department_id", "product_type", "quantity",
        (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("revenue"),
        (F.col("quantity") * F.col("part_cost")).cast(MONEY_SUM).alias("cost"),
    )


def sale_line_facts(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """Writes :func:`line_facts` in folders by month of sale, and returns the written table.

    Each run writes a whole new version under ``out`` and commits it last; readers take the newest, so
    earlier output is replaced and never added to.  Rows are dealt by month and sale, so a task writes few
    months and a busy month many files.  Lines without a date share a folder of their own.
    """
    base = out or work_dir(spark, "sale_line_facts")
    facts = line_facts(as_database(spark, root)).withColumn("month", month_start("sale_date"))
    vid, version = versioned.new_version(base)
    facts.repartitionByRange("month", "sale_id").write.partitionBy("month").parquet(version)
    versioned.commit(spark, base, vid)
    return spark.read.schema(facts.schema).parquet(version).drop("month")
