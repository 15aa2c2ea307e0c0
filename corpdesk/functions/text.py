"""Text comparison that ignores case and accents, as the application's default collation does.

Values are stored as they arrive; only comparisons and groupings are collated.
A group of spellings is labelled by its smallest stored spelling in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def folded(col) -> Column:
    """``col`` under the case- and accent-insensitive collation (blanks stay significant)."""
    return F.collate(F.col(col) if isinstance(col, str) else col, COLLATION)


def text_equals(col, value: str) -> Column:
    """True when the text equals ``value`` ignoring case and accents; null never matches."""
    return folded(col) == F.lit(value)


def trimmed(col) -> Column:
    """The text without white space around it: blanks, tabs and line breaks."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\r\v\f"))


def trimmed_list(col) -> Column:
    """Distinct elements trimmed of surrounding white space, empty and null elements dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_distinct(F.filter(F.transform(c, trimmed), lambda x: x != F.lit("")))


def joined_sorted(arr: Column, sep: str = ",") -> Column:
    """Sorted elements joined by ``sep``; null for an empty or missing list."""
    s = F.array_join(F.array_sort(arr), sep)
    return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, s)
