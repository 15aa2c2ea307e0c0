"""Nearest neighbours by counting collisions of single random projections.

Every projection keeps the vectors of a block in sorted order.  A query opens a window
around its own place on each of them; all windows widen together, as if the vectors were
hashed again at a larger radius, and only vectors that enter a window are visited.  A vector
that lies in enough windows at once is verified exactly.  Once enough vectors are known, the worst kept one tells how wide the
windows must be for any nearer vector to reach the threshold with the wanted probability,
and the search of a block ends there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.llm.vectors import matrix, usable_rows


@dataclass(frozen=True)
class Search:
    """``projections`` sorted arrays, of which ``threshold`` windows must hold a vector to have it verified.

    ``first`` is the half width of the first windows, each next round's is ``growth`` times as wide.
    ``recall`` is the wanted probability that a vector just as near as a block's worst kept one is
    verified; it is higher for nearer ones, such as the best of all blocks.
    """

    projections: int = 24
    threshold: int = 19
    first: float = 1.0
    growth: float = 1.25
    recall: float = 0.9

    def reach(self) -> float:
        """The half width, for distance 1, from which a vector passes the threshold with probability ``recall``."""
        low, high = 0.0, 10.0
        for _ in range(50):
            width = (low + high) / 2
            p = erf(width / sqrt(2))
            passing = sum(comb(self.projections, i) * p**i * (1 - p) ** (self.projections - i) for i in range(self.threshold, self.projections + 1))
            low, high = (low, width) if passing >= self.recall else (width, high)
        return high


def directions(dimensions: int, count: int, seed: int = 5) -> np.ndarray:
    """Random directions, at right angles within each set of as many as there are dimensions; each entry has variance 1."""
    rng, sets = np.random.default_rng(seed), []
    for _ in range(-(-count // dimensions)):
        q, r = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        sets.append(q * np.sign(np.diag(r)))
    return np.concatenate(sets, axis=1)[:, :count] * sqrt(dimensions)


class SortedProjections:
    """The vectors of a block in the order of each of several random projections.

    Largest inner products are least distances once every vector gets one more component that
    brings it to the length ``longest``, and queries, scaled to that length, get 0.
    """

    def __init__(self, data: np.ndarray, ids: np.ndarray, longest: float, search: Search):
        self.data, self.ids, self.longest, self.search, self.reach = data, ids, longest, search, search.reach()
        lift = np.sqrt(np.maximum(longest**2 - (data**2).sum(1), 0)) / longest
        self.axes = directions(data.shape[1] + 1, search.projections)
        on_axes = (np.c_[data / longest, lift] @ self.axes).T
        self.order = np.argsort(on_axes, axis=1, kind="stable")
        self.values = np.take_along_axis(on_axes, self.order, axis=1)

    def edges(self, places: np.ndarray, side: str) -> np.ndarray:
        """Where each query's places, one for each projection, fall in the sorted arrays."""
        return np.stack([np.searchsorted(values, place, side) for values, place in zip(self.values, places.T)], axis=1)

    def entering(self, low: np.ndarray, high: np.ndarray, new_low: np.ndarray, new_high: np.ndarray) -> np.ndarray:
        """How many of a query's windows each vector enters as they widen; only the vectors that enter are visited."""
        rings = [rows[start:end] for rows, start, end in zip(self.order, new_low, low)]
        rings += [rows[start:end] for rows, start, end in zip(self.order, high, new_high)]
        return np.bincount(np.concatenate(rings), minlength=len(self.ids)).astype(np.uint8)

    def nearest(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query's position, ids, inner products) of the block's ``k`` best vectors for each query."""
        sizes = np.linalg.norm(queries, axis=1)
        at_axes = np.c_[queries / sizes[:, None], np.zeros(len(queries))] @ self.axes
        wanted = np.minimum(k, len(self.ids) - np.isin(query_ids, self.ids))
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        collisions = np.zeros((len(queries), len(self.ids)), np.uint8)
        low = self.edges(at_axes, "left")
        high = low.copy()
        widths, active = np.full(len(queries), self.search.first), np.flatnonzero(wanted > 0)
        while len(active):
            new_low = self.edges(at_axes[active] - widths[active, None], "left")
            new_high = self.edges(at_axes[active] + widths[active, None], "right")
            going = []
            for i, start, end in zip(active, new_low, new_high):
                counted = collisions[i] + self.entering(low[i], high[i], start, end)
                fresh = np.flatnonzero((counted >= self.search.threshold) & (collisions[i] < self.search.threshold))
                collisions[i], low[i], high[i] = counted, start, end
                fresh = fresh[self.ids[fresh] != query_ids[i]]
                found, scores = np.r_[best[i][0], self.ids[fresh]], np.r_[best[i][1], self.data[fresh] @ queries[i]]
                if len(found) > k:
                    top = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    top = top[np.lexsort((found[top], -scores[top]))[:k]]
                    found, scores = found[top], scores[top]
                best[i] = found, scores
                if len(found) < wanted[i]:
                    widths[i] *= self.search.growth
                    going.append(i)
                    continue
                needed = self.reach * sqrt(max(2 - 2 * scores.min() / self.longest / sizes[i], 0))
                if widths[i] < needed:
                    widths[i] = needed
                    going.append(i)
            active = np.array(going, np.int64)
        for i, (found, scores) in enumerate(best):
            yield i, found, scores


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                       search: Search = Search(), data_block: int = 16_384, query_block: int = 16_384,
                       at_once: int = 512) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries``, its ``k`` best rows of ``vectors`` by inner product.

    Nearest first, ties to the smaller id; a query is no neighbour of its own id.  Every
    vector is indexed: rows are dealt into blocks by a hash of their id, each block of queries
    meets each block of vectors in a group of its own, and only ``k`` rows per query and block are merged.
    A group sorts its vectors once and searches for ``at_once`` queries at a time, which bounds its counts.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor
    do rows without an id.  Repeated ids count once.
    """
    data, asked = usable_rows(vectors, key, vector), usable_rows(queries, key, vector)
    size, longest = data.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    n_asked = asked.count()
    data_blocks, query_blocks = -(-size // data_block) or 1, -(-n_asked // query_block) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(asked, "q", query_blocks, "d", data_blocks).groupBy("q", "d")
    right = dealt(data, "d", data_blocks, "q", query_blocks).groupBy("q", "d")

    def meet(these: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(these) and len(those):
            block = SortedProjections(matrix(those["vector"]), those["id"].to_numpy(), sqrt(longest), search)
            for start in range(0, len(these), at_once):
                part = these.iloc[start:start + at_once]
                own = part["id"].to_numpy()
                for i, ids, scores in block.nearest(matrix(part["vector"]), own, k):
                    found.append(pd.DataFrame({"query_id": own[i], "id": ids, "score": scores}))
        return pd.concat(found)

    pairs = left.cogroup(right).applyInPandas(meet, "query_id long, id long, score double")
    ranked = pairs.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.s")).alias("score")
    )
