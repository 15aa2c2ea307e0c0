"""Exact search for the highest scores of weighted terms, by the MaxScore rule.

A vector is a document whose terms are its components.  For each query, a shard's terms are ordered by how
much they can add to a score.  The weakest, which together cannot lift any document to
the worst score still kept, are not essential: only the other postings are traversed in full, and the rest are
probed, strongest first, for documents that can still compete.  Shards keep their best and are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_weights(series: pd.Series, terms: int) -> np.ndarray:
    """One row per vector; terms that a shorter vector lacks weigh 0."""
    if not len(series):
        return np.zeros((0, terms), np.int64)
    lengths = series.map(len)
    if (lengths == terms).all():
        return np.stack(series.to_numpy())
    out = np.zeros((len(series), terms), np.int64)
    for row, vector in zip(out, series):
        row[:len(vector)] = vector
    return out


class Shard:
    """Postings of some documents: for each term, the weights of all of them, in runs of ``span`` documents."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, span: int = 8_192):
        self.ids, self.weights, self.span = ids, weights, span
        self.low, self.high = weights.min(0), weights.max(0)
        self.largest = float(np.abs(weights.astype(np.float64)).max(initial=0))
        self.runs: dict[type, list[np.ndarray]] = {}

    def postings(self, kind: type) -> list[np.ndarray]:
        if kind not in self.runs:
            cuts = range(0, len(self.ids), self.span)
            self.runs[kind] = [np.ascontiguousarray(self.weights[start:start + self.span].T, dtype=kind) for start in cuts]
        return self.runs[kind]

    def search(self, query: np.ndarray, own: int, k: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best documents but ``own``: highest first, ties to the smaller id.

        A term adds at least ``least`` and at most ``most`` to any score of the shard.  Terms that are not essential
        are probed ``step`` at a time.
        """
        # Whole numbers stay exact in floating point up to 2^24 and 2^53; beyond that, 64-bit integers are used.
        reach = float(np.abs(query.astype(np.float64)).sum()) * self.largest
        kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
        ends = np.stack([query * self.low, query * self.high])
        least, most = ends.min(0), ends.max(0)
        order = np.argsort(least - most, kind="stable")
        query, n = query[order].astype(kind), len(query)
        still = np.r_[np.cumsum(most[order][::-1])[::-1], 0]  # what the terms from each one on can add
        weakest = np.r_[0, np.cumsum(least[order])] + still  # the best score of a document that is weakest in all terms before
        ids, scores = np.zeros(0, np.int64), np.zeros(0, kind)
        for run, postings in enumerate(self.postings(kind)):
            worst = scores[-1] if len(scores) == k else -np.inf
            essential = int(np.argmax(weakest < worst)) if weakest[-1] < worst else n
            sums = query[:essential] @ postings[order[:essential]]
            near = np.flatnonzero(sums + still[essential] >= worst)
            sums = sums[near]
            for term in range(essential, n, step):
                probed = postings[order[term:term + step]]
                few = 2 * len(near) < probed.shape[1]
                sums = sums + (query[term:term + step] @ probed[:, near] if few else (query[term:term + step] @ probed)[near])
                open_ = sums + still[min(term + step, n)] >= worst
                near, sums = near[open_], sums[open_]
            found = self.ids[run * self.span + near]
            ids, scores = np.r_[ids, found[found != own]], np.r_[scores, sums[found != own]]
            if len(ids) > k:
                best = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[best], scores[best]
            ranked = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[ranked], scores[ranked]
        return ids, scores.astype(np.int64)


def term_rows(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, terms): whole-number weights floor(scale * x) of each usable vector; of several with one id, the smallest."""
    terms = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False))).select(F.col(key).alias("id"), terms.alias("terms"))
    return rows.groupBy("id").agg(F.min("terms").alias("terms"))


def highest_scores(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                   scale: int = 64, shard: int = 8_192, query_block: int = 32_768) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries``, the ``k`` rows of ``vectors`` of highest integer inner product.

    Highest first, ties to the smaller id; a query is no answer to itself, and all rows are given where there are fewer.
    Vectors that are null or hold null or non-finite components take no part, nor do rows without an id;
    repeated ids count once, and a component that a vector lacks is 0.  Documents are dealt into shards by a hash of
    their id, and every block of queries visits every shard in a task of its own.
    """
    data, asked = term_rows(vectors, key, vector, scale), term_rows(queries, key, vector, scale)
    size, longest = data.agg(F.count("*"), F.max(F.size("terms"))).first()
    asked_longest, n_asked = asked.agg(F.max(F.size("terms")), F.count("*")).first()
    terms = max(longest or 0, asked_longest or 0)
    shards, blocks = -(-size // shard) or 1, -(-n_asked // query_block) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def visit(these: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})]
        if len(these) and len(those):
            held = Shard(those["id"].to_numpy(), term_weights(those["terms"], terms))
            for own, query in zip(these["id"].to_numpy(), term_weights(these["terms"], terms)):
                ids, scores = held.search(query, own, k)
                found.append(pd.DataFrame({"query_id": own, "id": ids, "score": scores}))
        return pd.concat(found)

    met = dealt(asked, "block", blocks, "shard", shards).groupBy("block", "shard").cogroup(
        dealt(data, "shard", shards, "block", blocks).groupBy("block", "shard")
    ).applyInPandas(visit, "query_id long, id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k)
    return met.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.s")).alias("score")
    )
