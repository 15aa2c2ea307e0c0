"""The three grade scales.

Grades are free text.  The fine scale reads letters and otherwise the leading integer,
the coarse scale reads a few letters only, and the numeric scale reads the leading
integer of every grade as an unsigned number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpdesk.functions.text import folded

# Letter grades and their points on the fine scale.
FINE_LETTERS = {"a+": 95, "a": 90, "b+": 85, "b": 80, "c+": 75, "c": 70, "d": 60}
# Letter grades and their points on the coarse scale; every other grade scores 0.
COARSE_LETTERS = {"a+": 95, "a": 90, "b": 80, "c": 70}
# Top grades counted as passed rounds.
TOP_GRADES = ("a", "a+")

LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"
TWO_TO_64 = 18446744073709551616


def leading_integer(grade) -> Column:
    """The grade's leading integer after leading blanks, 0 when there is none; null stays null."""
    g = F.col(grade) if isinstance(grade, str) else grade
    digits = F.regexp_extract(g, LEADING_INTEGER, 1)
    zero = F.lit(0).cast("bigint")
    # Cast only text that holds digits: a failed cast is far slower than the test.
    return F.when(g.isNull(), F.lit(None).cast("bigint")).when(digits == "", zero).otherwise(
        F.coalesce(digits.try_cast("bigint"), zero)
    )


def _letters(grade, table: dict[str, int], otherwise: Column) -> Column:
    g = F.col(grade) if isinstance(grade, str) else grade
    key = folded(g)
    expr = None
    for letter, points in table.items():
        cond = key == F.lit(letter)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(otherwise)


def fine_score(grade="grade") -> Column:
    """A+ 95 ... D 60 for exact letters ignoring case and accents, else the leading integer."""
    return _letters(grade, FINE_LETTERS, leading_integer(grade)).cast("bigint")


def coarse_score(grade="grade") -> Column:
    """A+ 95, A 90, B 80, C 70 ignoring case and accents; anything else, null included, 0."""
    return _letters(grade, COARSE_LETTERS, F.lit(0)).cast("int")


def numeric_score(grade="grade") -> Column:
    """The leading integer as an unsigned number: a negative n becomes n + 2^64."""
    n = leading_integer(grade).cast(T.DecimalType(20, 0))
    return F.when(n < 0, n + F.lit(Decimal(TWO_TO_64)).cast(T.DecimalType(20, 0))).otherwise(n).cast(T.DecimalType(20, 0))


def is_top_grade(grade="grade") -> Column:
    return folded(F.col(grade) if isinstance(grade, str) else grade).isin(*TOP_GRADES)


SCALES = {"fine": fine_score, "coarse": coarse_score, "numeric": numeric_score}
