"""Keeping the four written views up to date from changes, without reading the tables again.

Behind the views stand ledgers: sums per key over rows of one table each, such as the payments of an
employee or the parts of a product.  A change is a row with a sign, 1 for a row that came and -1 for one that went, and
an updated row is both.  Adding up signed rows in any order gives the same ledger as reading the
changed tables, and the views follow from the ledgers alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpdesk.functions.grades import is_top_grade
from corpdesk.functions.text import folded
from corpdesk.plans.loading import write_all
from corpdesk.plans.views import MONEY_SUM, mean_amount
from corpdesk.session import work_dir
from corpdesk.sources import versioned
from corpdesk.sources.tables import as_database

SIGN = "_sign"


@dataclass(frozen=True)
class Ledger:
    """Sums of one table's rows per ``keys``: ``rows`` counts them, and ``<sum>`` and ``<sum>_n`` add and count the values of ``total``."""

    table: str
    keys: tuple[str, ...]
    total: str | None = None
    rows: Callable[[DataFrame], DataFrame] = lambda df: df

    def sums(self) -> list[str]:
        return ["rows", *([self.total, f"{self.total}_n"] if self.total else [])]

    def entries(self, signed: DataFrame) -> DataFrame:
        """One entry per signed row of the table."""
        columns = [F.col(SIGN).cast("long").alias("rows")]
        if self.total:
            value = F.coalesce(self.total, F.lit(0)).cast(MONEY_SUM)
            columns += [(value * F.col(SIGN)).cast(MONEY_SUM).alias(self.total), (F.col(self.total).isNotNull().cast("long") * F.col(SIGN)).alias(f"{self.total}_n")]
        return self.rows(signed).select(*self.keys, *columns)

    def added(self, entries: DataFrame) -> DataFrame:
        """Entries summed per key; keys that no row is left for go."""
        kinds = {name: MONEY_SUM if name == self.total else T.LongType() for name in self.sums()}
        return entries.groupBy(*self.keys).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in kinds.items()]).where("rows <> 0")


def _parts(products: DataFrame) -> DataFrame:
    return products.select("product_id", SIGN, F.explode("parts").alias("p")).select("product_id", SIGN, "p.part_id", "p.quantity")


LEDGERS = {
    "payments": Ledger("employee_salary", ("employee_id",), "amount"),
    "employees": Ledger("employee", ("employee_id",)),
    "passed": Ledger("interview", ("application_id",), rows=lambda df: df.where(is_top_grade("grade"))),
    "applications": Ledger("job_application", ("application_id",)),
    "units": Ledger("sale_product", ("product_id",), "quantity"),
    "types": Ledger("product", ("product_id", "product_type")),
    "parts": Ledger("product", ("product_id", "part_id"), "quantity", _parts),
    "prices": Ledger("component", ("part_id", "price")),
}


def views_of(ledgers: dict[str, DataFrame]) -> DataFrame:
    """(view_name, item, value): the rows of all four views, each view's first column as text."""

    def known(name: str, key: str) -> DataFrame:
        return ledgers[name].select(key)

    def total(name: str) -> Column:
        return F.when(F.col(f"{name}_n") > 0, F.col(name))

    def view(name: str, rows: DataFrame, item: str, value: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("view_name"), F.col(item).cast("string").alias("item"), value.cast(MONEY_SUM).alias("value"))

    paid = ledgers["payments"].join(known("employees", "employee_id"), "employee_id", "left_semi")
    paid = paid.select("employee_id", F.col("amount").alias("amount_sum"), F.col("amount_n"))
    passed = ledgers["passed"].join(known("applications", "application_id"), "application_id", "left_semi")
    sold = ledgers["units"].join(ledgers["types"].select("product_id", "product_type"), "product_id").groupBy(folded("product_type").alias("_type")).agg(
        F.min("product_type").alias("product_type"), F.sum(total("quantity")).alias("units")
    )
    costs = ledgers["parts"].join(ledgers["prices"].select("part_id", "price"), "part_id").groupBy("product_id").agg(
        F.sum(total("quantity").cast("long") * F.col("price")).alias("cost")
    )
    return reduce(DataFrame.unionByName, [
        view("v1_avg_salary", paid, "employee_id", mean_amount(2, 14)),
        view("v2_passed_rounds", passed, "application_id", F.col("rows")),
        view("v3_items_sold", sold, "product_type", F.col("units")),
        view("v4_part_cost", costs, "product_id", F.col("cost")),
    ])


def _write(spark: SparkSession, ledgers: dict[str, DataFrame], out: str) -> DataFrame:
    vid, version = versioned.new_version(out)
    written = write_all(ledgers, f"{version}/ledgers")
    views_of({name: spark.read.parquet(path) for name, path in written.items()}).write.parquet(f"{version}/views")
    versioned.commit(spark, out, vid)
    return read_views(spark, out)


def read_views(spark: SparkSession, out: str) -> DataFrame:
    """The newest finished state of the written views under ``out``."""
    latest = versioned.latest_path(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no written views under {out}")
    return spark.read.parquet(f"{latest}/views")


def write_views(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """Writes the four views and their ledgers from the whole tables; the start for :func:`refresh_views`."""
    db = as_database(spark, root)
    whole = {name: ledger.added(ledger.entries(db.distinct(ledger.table).withColumn(SIGN, F.lit(1)))) for name, ledger in LEDGERS.items()}
    return _write(spark, whole, out or work_dir(spark, "written_views"))


def refresh_views(spark: SparkSession, changes: dict[str, DataFrame], out: str) -> DataFrame:
    """Updates the views written under ``out`` from ``changes`` and returns them.

    ``changes`` maps table names to signed rows: all columns of the table and ``_sign``, 1 for an inserted row,
    -1 for a deleted one; an update deletes the old row and inserts the new.  Deleted rows must have been there.
    Nothing cascades.  The refreshed state is a new version, committed last.
    """
    latest = versioned.latest_path(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no written views under {out}")
    merged = {}
    for name, ledger in LEDGERS.items():
        merged[name] = spark.read.parquet(f"{latest}/ledgers/{name}")
        if ledger.table in changes:
            merged[name] = ledger.added(merged[name].unionByName(ledger.entries(changes[ledger.table])))
    return _write(spark, merged, out)
