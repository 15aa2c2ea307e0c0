"""Drawing documents that resemble a target collection, by importance of their word n-grams.

Texts are cut into words by a tokenizer's untrained split rule.  Windows over the words'
offsets give n-grams, which fall into buckets by their CRC-32.  How much more common a bucket is in the
target than in the documents is its gain; a document's weight is the sum of its gains, and
Gumbel noise on top makes taking the highest scores a random draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from corpdesk.llm.common import Memo
from corpdesk.operators.windows import running_sum
from corpdesk.session import work_dir

#: What separates words: every ASCII character but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters that are cut at once; a longer text is cut after the separator that follows.
PIECE = 1 << 20


@dataclass(frozen=True)
class NGrams:
    """Runs of ``shortest`` to ``longest`` words, counted in ``buckets`` buckets."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about ``size`` characters that split no word."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and (text[end] > "\x7f" or text[end].isalnum()):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def windows(words: list[tuple[str, tuple[int, int]]], text: str, length: int) -> Iterator[str]:
    """Runs of ``length`` consecutive words, from the start of the first to the end of the last, joined by single blanks."""
    starts, ends = [at[0] for _, at in words], [at[1] for _, at in words]
    for first in range(len(words) - length + 1):
        yield " ".join(text[a:b] for a, b in zip(starts[first:first + length], ends[first:first + length]))


def bucketed(docs: DataFrame, text: str, grams: NGrams) -> DataFrame:
    """All columns of ``docs`` but the text, with ``_words``, its number of words, and ``_buckets``, those of all its n-grams."""

    @F.pandas_udf("words long, buckets array<int>")
    def cut(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        bucket = Memo(lambda gram: crc32(gram.encode()) % grams.buckets)
        for texts in series:
            counts, found = [], []
            for raw in texts:
                lower = (raw or b"").lower().decode("utf-8", "replace")  # bytes are lower-cased in ASCII only
                if grams.longest == 1:
                    own = [bucket[word] for piece in pieces(lower) for word, _ in split.pre_tokenize_str(piece)]
                    counts.append(len(own))
                else:
                    words, at = [], 0
                    for piece in pieces(lower):
                        words += [(word, (at + a, at + b)) for word, (a, b) in split.pre_tokenize_str(piece)]
                        at += len(piece)
                    own = [bucket[g] for n in range(grams.shortest, grams.longest + 1) for g in windows(words, lower, n)]
                    counts.append(len(words))
                found.append(np.array(own, np.int32))
            yield pd.DataFrame({"words": counts, "buckets": found})

    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    told = docs.select(*others, cut(F.col(text).cast("binary")).alias("_cut"))
    return told.select(*others, F.col("_cut.words").alias("_words"), F.col("_cut.buckets").alias("_buckets"))


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents, rounded down.

    Every bucket counts once more than it occurs, so none is ever empty.
    """
    all_own, all_target, n = int(own.sum()), int(target.sum()), len(own)
    return np.array([floor(1000 * log((t + 1) * (all_own + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, rounded down, from a hash of the seed and the row's key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(even))).cast("long")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", grams: NGrams = NGrams(),
             percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """All columns of ``docs`` but the text, with n_features, weight, score and rank.

    ``percent`` of the documents of at least ``least_words`` words are drawn, highest score first and ties to the
    smaller key; ``rank`` counts them from 1 and is null for all others.  Columns of these names are replaced.
    A null text has no words and a weight of 0.  Repeated rows all take part, and rows without a key share one noise.
    Counts cover all texts of both tables; words are cut once and kept as bucket numbers.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "resampling")
    bucketed(docs.drop("n_features", "weight", "score", "rank"), text, grams).write.parquet(f"{folder}/buckets")
    cut = spark.read.parquet(f"{folder}/buckets")

    def histogram(rows: DataFrame) -> np.ndarray:
        counts = np.zeros(grams.buckets, np.int64)
        for bucket, n in rows.select(F.explode("_buckets").alias("bucket")).groupBy("bucket").count().collect():  # one row per bucket
            counts[bucket] = n
        return counts

    gains = bucket_gains(histogram(cut), histogram(bucketed(target.select(text), text, grams)))

    @F.pandas_udf("long")
    def weight(buckets: pd.Series) -> pd.Series:
        return pd.Series([int(gains[own].sum()) for own in buckets], dtype="int64")

    scored = cut.withColumn("n_features", F.size("_buckets").cast("long")).withColumn("weight", weight("_buckets")).withColumn(
        "score", F.col("weight") + gumbel_noise(key, seed)
    ).drop("_buckets")
    scored.write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    long_enough = F.col("_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    entered = scored.where(long_enough).select("*", F.lit(0).alias("_draw"), (-F.col("score")).alias("_order"), F.lit(1).alias("_one"))
    ranked = running_sum(entered, "_draw", ["_order", key], "_one", "rank").drop("_draw", "_order", "_one")
    placed = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    return placed.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("_words")
