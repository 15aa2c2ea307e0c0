"""What each of several document filters removes, alone and in every order.

A document becomes one 32-bit word: bit S is set if the document survives the set S of filters.
Adding up the words position by position gives the survivors of all 32 sets at once, from which
every figure of every order follows without looking at a document again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 5
SETS = np.arange(1 << MOST_FILTERS)
#: The survival word of each set of failed filters: bit S is set where S holds none of them.
WORDS = np.array([sum(1 << int(s) for s in SETS if not s & failed) for failed in SETS], np.uint32)

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
SYMBOLS = b"#$%&*|"


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition.

    Three words of equal weight are replaced by their bitwise sum and, at twice the weight, their carries.
    """
    counts, weight = np.zeros(len(SETS), np.int64), 0
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        for word in words:
            counts += (int(word) >> SETS & 1) << weight
        words, weight = np.concatenate(carries), weight + 1
    return counts


def text_failures(text: Column) -> Column:
    """Four plain text filters, each true where the text fails it; a null text is empty.

    Under 200 words; less than half of the words distinct; over 3 % capitals; any of # $ % & * |.
    Words are what ASCII white space separates.
    """

    @F.pandas_udf("few_words boolean, repetitive boolean, shouting boolean, symbols boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for data in texts:
            data = data or b""
            words = data.split()
            rows.append((len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                         100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(data.translate(None, CONTINUED)),
                         len(data.translate(None, SYMBOLS)) < len(data)))
        return pd.DataFrame(rows, columns=["few_words", "repetitive", "shouting", "symbols"])

    return judge(text.cast("binary"))


def with_repeats(docs: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """``docs`` with ``out``: whether a row of a smaller key has the same text; a null text is empty.

    Only the first key of each text is looked up, together with the text's digest, so rows of a text that is
    everywhere stay spread.  Rows without a key come after all others.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    first = docs.groupBy(digest.alias("_digest")).agg(F.min(key).alias("_first"))
    marked = docs.withColumn("_text_digest", digest)
    same = (F.col("_text_digest") == F.col("_digest")) & F.col(key).eqNullSafe(F.col("_first"))
    return marked.join(first, same, "left").withColumn(out, F.col("_digest").isNull()).drop("_text_digest", "_digest", "_first")


def survivors(docs: DataFrame, failures: list[Column], part: Column, labels: dict[str, Column]) -> DataFrame:
    """(part, filters, documents, *labels): what survives each set of filters, bit i of ``filters`` being filter i.

    ``failures`` are up to five conditions under which a filter removes a document; null counts as false.
    Each label counts the surviving documents for which its condition is true.  A null part
    is the empty text.  Repeated rows all count; an empty table gives no rows.
    """
    if len(failures) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be combined")
    failed = sum((F.coalesce(f, F.lit(False)).cast("int") * F.lit(1 << i) for i, f in enumerate(failures)), F.lit(0))
    flags = [F.coalesce(c, F.lit(False)).alias(f"_label{i}") for i, c in enumerate(labels.values())]
    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"), *flags)
    names = list(labels)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, own in frame.groupby("part"):
                words = WORDS[own["failed"].to_numpy()]
                told = {label: positional_counts(words[own[f"_label{i}"].to_numpy(bool)]) for i, label in enumerate(names)}
                yield pd.DataFrame({"part": name, "filters": SETS, "documents": positional_counts(words), **told})

    counts = "".join(f", `{name}` long" for name in names)
    partial = rows.mapInPandas(counted, f"part string, filters int, documents long{counts}")
    summed = partial.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("documents", *names)])
    return summed.where(F.col("filters") < 1 << len(failures))


def filter_orders(counts: DataFrame, names: str, labels: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the survivors of all sets of filters.

    ``names`` has one letter per filter.  ``kept`` and ``removed`` tell what the step does, ``redundant`` how many
    documents that fail its filter were gone before, ``unique_fails`` how many fail this filter only,
    ``<label>_lost`` how many removed ones have a label, and ``shapley`` what the filter removes, summed over all orders.
    """
    filters = range(len(names))
    orders = list(permutations(filters))
    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long"

    def report(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("filters")
        left, everything = group["documents"].tolist(), (1 << len(names)) - 1
        held = {label: group[label].tolist() for label in labels}
        rows, total = [], [0] * len(names)
        for order in orders:
            before = 0
            for step, own in enumerate(order, 1):
                after = before | 1 << own
                removed = left[before] - left[after]
                total[own] += removed
                rows.append([group["part"].iloc[0], "".join(names[i] for i in order), step, left[after], removed,
                             left[0] - left[1 << own] - removed, left[everything & ~(1 << own)] - left[everything],
                             *(held[label][before] - held[label][after] for label in labels), own])
                before = after
        return pd.DataFrame([[*row, total[own]] for *row, own in rows])

    lost = "".join(f", {label}_lost long" for label in labels)
    return counts.groupBy("part").applyInPandas(report, f"{schema}{lost}, shapley long")
