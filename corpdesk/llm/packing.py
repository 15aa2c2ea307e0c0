"""Batches of texts of similar length, padded as little as possible.

A histogram of all token counts decides where length buckets end: dynamic programming finds
the bucket limits with the least padding over the whole table.  Within a bucket, as many
texts go into a batch as its token budget holds at the bucket's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpdesk.llm.byte_pairs import SPLIT, parse_ranks, read_file, words_apart
from corpdesk.llm.common import Memo


@lru_cache(maxsize=2)
def _word_lengths(ranks: bytes) -> tuple[Memo, Memo]:
    """Token counts of words with and without the blank before them, kept for all tasks of a Python worker."""
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT.pattern, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    return (Memo(lambda word: len(encoding.encode_ordinary(f" {word}")), 1_000_000),
            Memo(lambda word: len(encoding.encode_ordinary(word)), 100_000))


def token_lengths(docs: DataFrame, ranks: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """All columns of ``docs`` and the number of BPE tokens of each whole text by a rank file; a null text has none."""
    data = docs.sparkSession.sparkContext.broadcast(read_file(ranks))

    @F.pandas_udf("long")
    def count(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        inner, leading = _word_lengths(data.value)
        for texts in series:
            parts = (words_apart(t or "") for t in texts)
            yield pd.Series([leading[first] + sum(map(inner.__getitem__, rest)) for first, rest in parts], dtype="int64")

    return docs.withColumn(out, count(F.col(text)))


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper limits of at most ``buckets`` length ranges for which the padding of all texts is least.

    ``cost[j]`` is the least number of padded tokens for the j shortest lengths.  If the last bucket takes the
    lengths from i on, the cost is cost[i] - texts[i] * length[j] and something that i has no part in: a line in
    length[j], steeper for each i.  The lowest lines are kept in order, so each added bucket is one pass over the lengths.
    """
    order = np.argsort(lengths)
    lengths, texts = lengths[order].tolist(), [0, *np.cumsum(counts[order]).tolist()]
    n = len(lengths)
    cost, cuts = [0, *(length * held for length, held in zip(lengths, texts[1:]))], [[0] * (n + 1)]
    for _ in range(min(buckets, n) - 1):
        new, cut, lines, best = [0] * (n + 1), [0] * (n + 1), [], 0
        for j in range(1, n + 1):
            i = j - 1
            while len(lines) > 1:
                a, b = lines[-2], lines[-1]
                # b is of no use if i overtakes a before b does.
                if (cost[i] - cost[a]) * (texts[b] - texts[a]) > (cost[b] - cost[a]) * (texts[i] - texts[a]):
                    break
                lines.pop()
            lines.append(i)
            best, length = min(best, len(lines) - 1), lengths[j - 1]
            while best + 1 < len(lines) and cost[lines[best + 1]] - texts[lines[best + 1]] * length <= cost[lines[best]] - texts[lines[best]] * length:
                best += 1
            cut[j] = lines[best]
            new[j] = cost[cut[j]] + length * (texts[j] - texts[cut[j]])
        cost = new
        cuts.append(cut)
    limits, j = [], n
    for cut in reversed(cuts):
        if not j:
            break
        limits.append(lengths[j - 1])
        j = cut[j]
    return limits[::-1]


def pack(docs: DataFrame, key: str = "doc_id", length: str = "n_tokens", buckets: int = 16, token_budget: int = 65_536,
         shard_texts: int = 20_000) -> DataFrame:
    """All columns of ``docs`` with ``bucket_length``, ``batch_id`` and ``slot`` (from 0) of each text.

    Every text of a batch is padded to ``bucket_length``, and a batch holds at most
    ``token_budget`` padded tokens, or one text where a single one is longer.  No text is cut or left out: null lengths
    count as 0, and texts of length 0 take one token.  Large buckets are filled in shards of about
    ``shard_texts`` texts told by a hash of the row, so no task sees a whole bucket; each shard
    may leave one batch part full.  Repeated rows each get a slot; an empty table stays empty.  Columns already called
    ``bucket_length``, ``batch_id`` or ``slot`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("bucket_length", "batch_id", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(1)).alias("length"))
    # One row per different length: texts of n tokens in all have at most sqrt(2n) different ones.
    histogram = rows.groupBy("length").count().toPandas()
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    limits = best_limits(lengths, counts, buckets) or [1]
    held = np.bincount(np.searchsorted(limits, lengths), counts, len(limits)).astype(np.int64)

    def of_bucket(values: list[int]) -> Column:
        chosen = F.lit(values[-1])
        for limit, value in reversed(list(zip(limits[:-1], values))):
            chosen = F.when(F.col("length") <= limit, F.lit(value)).otherwise(chosen)
        return chosen

    shards = of_bucket([max(1, int(-(-n // shard_texts))) for n in held])
    placed = rows.withColumn("bucket_length", of_bucket(limits).cast("long")).withColumn(
        "shard", F.pmod(F.xxhash64(f"row.{key}", F.monotonically_increasing_id()), shards)
    )
    at = F.row_number().over(Window.partitionBy("bucket_length", "shard").orderBy(f"row.{key}", "length")) - 1
    texts = of_bucket([max(1, token_budget // limit) for limit in limits])
    batch = F.concat_ws("-", "bucket_length", "shard", F.floor(F.col("at") / texts))
    return placed.withColumn("at", at).select("row.*", "bucket_length", batch.alias("batch_id"), (F.col("at") % texts).cast("int").alias("slot"))
