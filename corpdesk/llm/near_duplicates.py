"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles, summed up by a row of minwise tokens.  Each
tree branches the documents by the value of a token chosen for the node, so that
similar sets stay together and others part.  Small nodes are compared exhaustively; large ones branch
again by several tokens.  Independent trees are repeated until a pair at the threshold
is missed by all of them with a chance of about four in a million, if no node branches again.
Documents whose tokens agree often enough form candidate clusters, in which links are confirmed on
the full sets.  A pair at the threshold agrees too seldom with a chance of about one in a million,
so that trees and tokens together miss about five in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.llm.common import group_bounds, text_slices, whole_groups
from corpdesk.llm.dealing import deal, with_sizes
from corpdesk.operators.components import connected_components
from corpdesk.session import work_dir


@dataclass(frozen=True)
class Join:
    """Threshold and shape of the join.

    ``tokens`` minwise tokens sum up a set; clusters are built from pairs that agree in a share of
    ``similar - margin`` of them, about five standard deviations below the threshold.
    Nodes of more than ``leaf`` sets branch by ``branches`` tokens, at most ``depth`` times and
    as long as that parts them; larger ones that stay together are compared in blocks.
    """

    words: int = 5
    similar: float = 0.75
    tokens: int = 80
    trees: int = 9
    leaf: int = 1_000
    branches: int = 3
    depth: int = 4
    margin: float = 0.24


#: Bytes that end a word, masks of the first bytes of eight, odd numbers that mix bits, and the length from which a word is hashed on its own.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MIXERS = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)
LONG_WORD = 64


@cache
def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(17).integers(1, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts, and the place at which the words of each text start, and those of the last end.

    A-Z is folded and words end at ASCII white space.  All words are hashed together, eight bytes at a time.
    """
    encoded = [text.encode("utf-8", "replace").lower() for text in texts]
    data = b" ".join([b"", *encoded, b" " * 8])
    inside = ~BLANK[np.frombuffer(data, np.uint8)]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = turns[::2], turns[1::2] - turns[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    hashes = lengths.astype(np.uint64) * MIXERS[0]
    for at in range(0, min(int(lengths.max(initial=0)), LONG_WORD), 8):
        longer = np.flatnonzero(lengths > at)
        mixed = (hashes[longer] ^ (eight[starts[longer] + at] & FIRST_BYTES[np.minimum(lengths[longer] - at, 8)])) * MIXERS[0]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIXERS[1]
        hashes[longer] = mixed ^ (mixed >> np.uint64(29))
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, np.cumsum([1, *(len(e) + 1 for e in encoded)]))


def shingle_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of each run of ``words`` words; fewer words are one run, and none have none."""
    n = max(len(hashes) - words + 1, min(len(hashes), 1))
    mixed = np.zeros(n, np.uint64)
    for i, weight in enumerate(_multipliers(words)[:len(hashes)]):
        mixed = (mixed ^ hashes[i:i + n]) * weight
        mixed ^= mixed >> np.uint64(31)
    return mixed


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text."""
    for first, last in text_slices(texts):
        hashes, bounds = word_hashes(texts[first:last])
        runs = shingle_hashes(hashes, words)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(runs[start:end - words + 1] if end - start >= words else shingle_hashes(hashes[start:end], words))
            yield own[np.append(own[:1] == own[:1], own[1:] != own[:-1])]


def minwise(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The least value of each of several hashes over a set that is not empty."""
    least = [np.multiply.outer(multipliers, shingles[i:i + 65_536]).min(1) for i in range(0, len(shingles), 65_536)]
    return (np.min(least, axis=0) >> np.uint64(32)).astype(np.uint32)


def _mix(node: np.ndarray, token: np.ndarray, value: np.ndarray) -> np.ndarray:
    x = (node.astype(np.uint64) ^ (value.astype(np.uint64) << np.uint64(16)) ^ token.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD1B54A32D192ED03)
    return (x ^ (x >> np.uint64(29))).astype(np.int64)


def branch(node: np.ndarray, tokens: np.ndarray, branches: int) -> np.ndarray:
    """Child nodes of each row, one per branch.

    A node chooses its tokens by its own hash, so all its sets follow the same choice.
    """
    chosen = node.astype(np.uint64) % np.uint64(tokens.shape[1])
    step = np.uint64(tokens.shape[1] // (branches + 1))
    columns = []
    for i in range(branches):
        at = ((chosen + np.uint64(i) * step) % np.uint64(tokens.shape[1])).astype(np.int64)
        columns.append(_mix(node, at, tokens[np.arange(len(node)), at]))
    return np.stack(columns, axis=1)


def connected(tokens: np.ndarray, least: float, linked: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """For each row, the first row that it is connected with, by way of any others.

    Two rows are linked if they agree in a share of ``least`` of the tokens, and are ``linked`` where that is given.
    A row that has been reached is never looked at again, so a crowd of copies costs little more than one comparison each.
    """
    first, rest, columns = np.arange(len(tokens)), np.arange(len(tokens)), np.ascontiguousarray(tokens.T)
    reached: list[int] = []
    while len(rest):
        if not reached:
            start, rest, columns = int(rest[0]), rest[1:], columns[:, 1:]
            reached.append(start)
        i = reached.pop()
        share = (columns == tokens[i][:, None]).view(np.uint8).sum(0, dtype=np.uint16) / tokens.shape[1]
        near = np.flatnonzero(share >= least)
        if linked and len(near):
            near = near[[linked(i, j) for j in rest[near].tolist()]]
        if len(near):
            first[rest[near]] = start
            reached += rest[near].tolist()
            rest, columns = np.delete(rest, near), np.delete(columns, near, axis=1)
    return first


def unpack(column: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(len(column), -1)


def cluster(tokens: np.ndarray, join: Join) -> np.ndarray:
    """Joins the sets of one node that agree in enough tokens: the place of a root among them for each."""
    return connected(unpack(tokens), join.similar - join.margin)


def confirm(texts: np.ndarray, join: Join) -> np.ndarray:
    """Links documents of one cluster whose full sets are similar enough: the place of a root among them for each."""
    sets = list(shingle_sets(texts.tolist(), join.words))
    roots, held = np.arange(len(sets)), np.flatnonzero([len(s) > 0 for s in sets])
    if len(held) < 2:
        return roots
    sets, percent = [sets[i] for i in held], round(100 * join.similar)

    def similar(i: int, j: int) -> bool:
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common)

    tokens = np.stack([minwise(s, _multipliers(join.tokens)) for s in sets])
    roots[held] = held[connected(tokens, join.similar - join.margin, similar)]
    return roots


def _each_task(rows: DataFrame, column: str, compare: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(id, root) of the rows that ``compare`` joins to another row of their task."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "task"):
            frame = frame.sort_values(["task", "id"])  # so that tasks agree on the root, the smallest id
            ids, values, bounds = frame["id"].to_numpy(), frame[column].to_numpy(), group_bounds(frame["task"].to_numpy())
            roots = np.concatenate([ids[start:end][compare(values[start:end])] for start, end in zip(bounds[:-1], bounds[1:])])
            yield pd.DataFrame({"id": ids, "root": roots})[roots != ids]

    return rows.mapInPandas(run, "id long, root long")


def near_duplicate_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", join: Join = Join()) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of ``join.similar`` or more; a
    component is named by its smallest key, whose row is kept.  Equal sets are one
    representative until the end.  Null and empty texts have no shingles and no links.  Rows
    with a null key stay, unlinked and kept.  Repeated rows each stay, with equal results.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    multipliers = _multipliers(join.tokens)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def summed_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), minwise(s, multipliers).tobytes()) if len(s) else (0, b"", b"")
                for s in shingle_sets(frame["text"].tolist(), join.words)
            ]
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "tokens"]).assign(id=frame["id"].array)

    plain = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    sets = written(plain.mapInPandas(summed_up, "id long, n_shingles long, digest binary, tokens binary"), "sets")
    distinct = sets.where("n_shingles > 0 and id is not null").groupBy("digest", "tokens").agg(F.min("id").alias("id"))
    classes = written(distinct, "classes")

    def planted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens = unpack(frame["tokens"])
            for tree in range(join.trees):
                root = np.full(len(frame), tree + 1, np.int64)
                at = np.full(len(frame), tree * join.tokens // join.trees)
                yield pd.DataFrame({"node": _mix(root, at, tokens[:, at[0]]), "id": frame["id"]})

    def branched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            children = branch(frame["node"].to_numpy(), unpack(frame["tokens"]), join.branches)
            for child in children.T:
                yield frame.assign(node=child)

    # What grows with the documents is merged with them, never broadcast.
    seeds = with_sizes(classes.select("id", "tokens").mapInPandas(planted, "node long, id long"), "node")
    rooted = seeds.hint("merge").join(classes.select("id", "tokens"), "id")
    nodes = written(rooted.select("node", "id", "tokens", "group_size", F.lit(1 << 62).alias("parent_size")), "nodes-0")
    found = None
    for level in range(join.depth + 1):
        # A node that keeps over half of its parent's sets holds copies, which no token tells apart.
        done = F.lit(level == join.depth) | (F.col("group_size") <= join.leaf) | (F.col("group_size") * 2 > F.col("parent_size"))
        ready = deal(nodes.where(done), "node", "id", join.leaf).select("task", "id", "tokens")
        pairs = written(_each_task(ready, "tokens", lambda tokens: cluster(tokens, join)), f"alike-{level}")
        found = pairs if found is None else found.unionByName(pairs)
        large = nodes.where(~done).select("node", "id", "tokens", F.col("group_size").alias("parent_size"))
        if large.isEmpty():
            break
        nodes = written(with_sizes(large.mapInPandas(branched, large.schema), "node"), f"nodes-{level + 1}")

    clusters = connected_components(found, "id", "root").select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    clustered = written(with_sizes(plain.where("text <> ''").join(clusters.hint("merge"), "id"), "cluster"), "clusters")
    ready = deal(clustered, "cluster", "id", join.leaf // 2).select("task", "id", "text")
    links = _each_task(ready, "text", lambda texts: confirm(texts, join))
    components = connected_components(links, "id", "root")
    named = classes.join(components, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    told = sets.select("id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return told.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                       F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
