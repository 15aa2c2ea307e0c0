"""Free-form edits of the salary table, written as new table versions.

The condition and assignments are Spark SQL expressions over the table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpdesk.operators.edits import delete_where, update_where, write_table
from corpdesk.session import work_dir
from corpdesk.sources.tables import as_database

# Payments of 2011 recorded with a negative amount.
NEGATIVE_2011 = "pay_date >= DATE'2011-01-01' AND pay_date < DATE'2012-01-01' AND amount < 0"
# Payments above fifty thousand.
LARGE_PAYMENT = "amount > 50000.00"


def update_salaries_where(spark: SparkSession, root, condition: str = NEGATIVE_2011,
                          assignments: dict | None = None, out: str | None = None) -> DataFrame:
    """Apply assignments (default: amount = -amount) to distinct salary rows where the condition holds."""
    db = as_database(spark, root)
    changed = update_where(db.distinct("employee_salary"), condition, assignments or {"amount": "-amount"})
    return write_table(changed, out or work_dir(spark, "update_where"))


def delete_salaries_where(spark: SparkSession, root, condition: str = LARGE_PAYMENT, out: str | None = None) -> DataFrame:
    """Remove distinct salary rows where the condition is true; rows with a null condition stay."""
    db = as_database(spark, root)
    return write_table(delete_where(db.distinct("employee_salary"), condition), out or work_dir(spark, "delete_where"))
