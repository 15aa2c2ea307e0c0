"""Helpers that several operators of this subpackage share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters handled by one vectorised step, so that memory follows this and the longest text.
SLICE_CHARS = 1 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hash_fold(column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row falls in, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(labels: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` distinct (key, label) pairs with both set, chosen by a hash of the key.

    The result has a fixed bound, so it may be broadcast.  The choice depends on the keys
    alone: it is the same for any partitioning and in every run.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    return known.select(F.col(key).alias("_key"), F.col(label).alias("_label")).dropDuplicates(["_key"]).orderBy(
        F.xxhash64("_key"), "_key"
    ).limit(rows)


def training_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int, longest: int = 100_000) -> DataFrame:
    """(label, text) of at most ``rows`` labelled documents of at most ``longest`` bytes, so what a model learns from has a bound.

    A key that several documents share gives one of them, the smallest text.  A null text is empty.
    """
    sample = labelled_sample(labels, key, label, rows)
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text")).where(F.octet_length("text") <= longest)
    known = texts.join(F.broadcast(sample), "_key").groupBy("_key", "_label").agg(F.min("text").alias("text"))
    return known.select(F.col("_label").alias("label"), "text")


def text_slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; a longer text has a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def codepoints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts, each followed by a 0, and the position at which each text starts."""
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "replace"), np.uint32)
    return codes, np.cumsum(lengths) - lengths


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-cuts batches sorted by ``key`` so that no group is split between two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        cut = int(np.searchsorted(values, values[-1], "left"))
        if held and (cut or held[-1][key].iloc[-1] != values[0]):
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values, and the end of the last."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.zeros(1, np.int64)


class Memo(dict):
    """A dictionary that computes missing values and starts afresh beyond ``limit`` entries, which bounds its memory."""

    def __init__(self, compute: Callable, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        return self.put(key, self.compute(key))

    def put(self, key, value):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
