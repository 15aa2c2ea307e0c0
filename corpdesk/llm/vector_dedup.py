"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions several times over, and each projection is
decoded to the nearest point of the E8 lattice.  A vector lives in the cell of that point
and looks into the cells next to it.  Vectors that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.llm.common import group_bounds, whole_groups
from corpdesk.llm.dealing import deal, with_sizes
from corpdesk.llm.lattice import cells
from corpdesk.llm.vectors import matrix, usable_rows
from corpdesk.operators.components import connected_components
from corpdesk.session import work_dir


#: Pairs whose cells are looked up at once.
PAIRS = 1 << 18


@dataclass(frozen=True)
class Lattice:
    """``tables`` independent projections, each to ``blocks`` times eight dimensions.

    ``scale`` is the size of a cell against vectors of length 1, and ``probes`` the neighbouring
    cells that a vector looks into.  The defaults find over 99.8 % of pairs at a cosine of
    0.95.  For many millions of vectors, two blocks with a scale of 2 and 8 probes keep cells small.
    """

    tables: int = 6
    blocks: int = 1
    scale: float = 1.2
    probes: int = 4

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """Cell keys of each vector: one row per table, the vector's own cell first."""
        out = np.empty((len(unit), self.tables, 1 + self.probes), np.int64)
        for t in range(self.tables):
            axes = np.random.default_rng(t).normal(size=(unit.shape[1], 8 * self.blocks)) / self.scale
            home, near = cells(unit @ axes, self.probes)
            out[:, t] = np.c_[home, near] * np.int64(64) + t
        return out


def meeting_cells(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of rows of keys, the first cell in which both are and one lives; 0 where there is none.

    Where each is in the other's home, the smaller key is taken, so that both cells name the same one.
    """
    met, open_pairs = np.zeros(len(a), np.int64), np.arange(len(a))
    for t in range(a.shape[1]):
        x, y = a[open_pairs, t], b[open_pairs, t]
        in_y, in_x = (y == x[:, :1]).any(1), (x == y[:, :1]).any(1)
        cell = np.where(in_x & in_y, np.minimum(x[:, 0], y[:, 0]), np.where(in_y, x[:, 0], y[:, 0]))
        found = in_x | in_y
        met[open_pairs[found]] = cell[found]
        open_pairs = open_pairs[~found]
    return met


def near_pairs(frame: pd.DataFrame, unit: np.ndarray, least: float, entries: int = 1 << 24) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs within each task of a frame sorted by task whose cosine is at least ``least``.

    Tasks of one size are compared in one product of at most ``entries`` cosines, or of a single task.
    """
    bounds = group_bounds(frame["task"].to_numpy())
    sizes, block, mixed = np.diff(bounds), frame["block"].to_numpy(), frame["mixed"].to_numpy()
    for size in np.unique(sizes):
        starts, step = bounds[:-1][sizes == size], max(entries // int(size) ** 2, 1)
        for at in range(0, len(starts), step):
            rows = starts[at:at + step, None] + np.arange(size)
            near = np.triu(unit[rows] @ unit[rows].transpose(0, 2, 1) >= least, 1)
            task, i, j = np.nonzero(near)
            a, b = rows[task, i], rows[task, j]
            wanted = ~mixed[a] | (block[a] != block[b])
            yield a[wanted], b[wanted]


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that it reaches by the links between ``a`` and ``b``."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label = label[label]


def compare(frame: pd.DataFrame, least: float, lattice: Lattice) -> Iterator[pd.DataFrame]:
    """Links within the tasks of a frame that meet in no earlier cell: their number, and a root to join each vector to."""
    vectors = matrix(frame["vector"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, first, who = np.unique(frame["id"].to_numpy(), return_index=True, return_inverse=True)
    copies, cell = frame["copies"].to_numpy()[first], frame["cell"].to_numpy()
    for a, b in near_pairs(frame, unit, least):
        if not len(a):
            continue
        members = np.unique(who[np.r_[a, b]])
        keys = lattice.keys(unit[first[members]])
        x, y = np.searchsorted(members, who[a]), np.searchsorted(members, who[b])
        here = np.concatenate([meeting_cells(keys[x[i:i + PAIRS]], keys[y[i:i + PAIRS]]) for i in range(0, len(x), PAIRS)]) == cell[a]
        x, y, held = x[here], y[here], copies[members]
        links = np.bincount(x, held[y], len(members)) + np.bincount(y, held[x], len(members))
        linked = links > 0
        yield pd.DataFrame({"id": ids[members][linked], "links": links[linked].astype(np.int64),
                            "root": ids[members][smallest_linked(len(members), x, y)][linked]})


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95,
                           lattice: Lattice = Lattice(), most: int = 2_048) -> DataFrame:
    """(key, n_links, component_id, kept) per vector id: its direct links and its connected component.

    Two vectors are linked if their cosine in double precision is at least ``least``.  Equal vectors are
    compared once and count as linked with each other.  Pairs are counted where they are found and
    never written out, and cells of more than ``most`` vectors are compared in blocks.
    Vectors that are null, zero, or hold null or non-finite components have no links; repeated ids count once, and a
    null id is kept with no links and no component.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vector-classes")
    rows = usable_rows(vectors, key, vector)
    rows.groupBy("vector").agg(F.min("id").alias("class"), F.count("*").alias("copies")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 4_096):
                part = frame.iloc[start:start + 4_096]
                raw = matrix(part["vector"])
                keys = lattice.keys(raw / np.linalg.norm(raw, axis=1, keepdims=True)).reshape(len(part), -1)
                yield pd.DataFrame({"cell": keys.ravel(), "id": np.repeat(part["class"].to_numpy(), keys.shape[1])})

    # Cells are written once and without vectors; these join only where a cell holds company.
    classes.select("class", "vector").mapInPandas(hashed, "cell long, id long").write.parquet(f"{folder}/cells")
    met = with_sizes(spark.read.parquet(f"{folder}/cells"), "cell")
    dealt = deal(met.join(classes.withColumnRenamed("class", "id"), "id"), "cell", "id", most)

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "task"):
            yield from compare(frame, least, lattice)

    dealt.select("task", "cell", "id", "copies", "vector", "block", "mixed").mapInPandas(
        linked, "id long, links long, root long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links, "id", "root")
    told = classes.join(counted, F.col("class") == F.col("id"), "left").drop("id").join(
        components, F.col("class") == F.col("node"), "left"
    ).select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    known = rows.join(told, "vector").select("id", "n_links", "component_id")
    everyone = vectors.select(F.col(key).alias("id")).dropDuplicates()
    return everyone.join(known, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
