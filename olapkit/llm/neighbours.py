"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Every tree splits space by hyperplanes between two sampled vectors, halving a bounded sample each
time; all vectors are then dropped into the leaves.  A query walks all trees through one priority
queue, nearest side of the nearest plane first, and its leaves are searched exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on; all are indexed.
SAMPLE = 20_000
TREES, LEAF = 10, 200
#: Share of the forest's leaves that a query searches, and the least number a tree.
LEAST_VISITS = 4
SEARCHED = 0.1
#: Vectors of one leaf that are searched in one task.
LEAF_ROWS = 20_000
#: Spreads ids over the parts of a leaf.
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Forest:
    """Nodes of all trees: plane, offset and the two nodes behind it; leaves have no plane and
    ``left`` -1.  ``roots`` lists the trees' first nodes."""
    planes: np.ndarray
    offsets: np.ndarray
    left: np.ndarray
    right: np.ndarray
    roots: list[int]


def fit(sample: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 7) -> Forest:
    """Grow the trees on unit-length sample vectors."""
    random = np.random.default_rng(seed)
    nodes, roots = [], []
    for _ in range(trees):
        roots.append(len(nodes))
        nodes.append(None)
        todo = [(roots[-1], np.arange(len(sample)))]
        while todo:
            node, rows = todo.pop()
            nodes[node] = (np.zeros(sample.shape[1]), 0.0, -1, -1)
            if len(rows) > leaf:
                a, b = sample[random.choice(rows, 2, replace=False)]
                if (a == b).all():
                    others = rows[(sample[rows] != a).any(axis=1)]
                    b = sample[random.choice(others)] if len(others) else a
                side = sample[rows] @ (a - b)
                middle = float(np.median(side))
                if middle == side.max() and (side < middle).any():
                    # More than half are equal here: part them from the rest.
                    middle = float(side[side < middle].max())
                if (side > middle).any():
                    nodes[node] = (a - b, middle, len(nodes), len(nodes) + 1)
                    todo += [(len(nodes), rows[side <= middle]), (len(nodes) + 1, rows[side > middle])]
                    nodes += [None, None]
    planes, offsets, left, right = map(np.array, zip(*nodes))
    return Forest(planes, offsets, left, right, roots)


def leaves(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """Leaf of every vector in every tree."""
    found = np.tile(forest.roots, (len(vectors), 1))
    for tree in range(len(forest.roots)):
        node = found[:, tree]
        while len(inner := np.nonzero(forest.left[node] >= 0)[0]):
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], forest.planes[at]) > forest.offsets[at]
            node[inner] = np.where(side, forest.right[at], forest.left[at])
    return found


def count_parts(rows: DataFrame, forest: Forest, longest: float) -> np.ndarray:
    """Number of parts, of about ``LEAF_ROWS`` vectors at most, for the vectors of each node."""
    shared = rows.sparkSession.sparkContext.broadcast(vars(forest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = SimpleNamespace(**shared.value)
        counts = np.zeros(len(forest.left), np.int64)
        for batch in batches:
            data = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            counts += np.bincount(leaves(forest, lifted(data, longest)).ravel(), minlength=len(counts))
        held = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["leaf", "n"])

    held = rows.mapInArrow(run, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    parts = np.ones(len(forest.left), np.int64)
    parts[held["leaf"].to_numpy()] = -(-held["n"].to_numpy() // LEAF_ROWS)
    return parts


def search(forest: Forest, vector: np.ndarray, count: int) -> list[int]:
    """The ``count`` most promising leaves of the whole forest.

    A branch is worth its distance to the worst plane passed on the way, below zero on the far
    side; all trees share one queue, so a tree that cuts close to the query gets more visits."""
    side = (forest.planes @ vector - forest.offsets).tolist()
    left, right = forest.left, forest.right
    queue, found = [(-np.inf, root) for root in forest.roots], []
    heapq.heapify(queue)
    while queue and len(found) < count:
        worth, node = heapq.heappop(queue)
        if left[node] < 0:
            found.append(node)
        else:
            heapq.heappush(queue, (max(worth, side[node]), int(left[node])))
            heapq.heappush(queue, (max(worth, -side[node]), int(right[node])))
    return found


def inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Products in double precision, added up one component at a time, so that equal vectors get
    equal scores wherever they stand; a matrix product rounds by position."""
    total = np.zeros(len(vectors))
    for q, v in zip(query, vectors.T):
        total += q * v
    return total


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        at = np.nonzero(scores >= least)[0]
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Vectors with an id, finite components without null, and not all zero."""
    v = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("id is not null").where(F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, searched: float = SEARCHED,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors found to have the largest inner product with each query.

    Queries are the vectors whose id is divisible by ``every``; their own id is no candidate.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those
    whose number of components is not the commonest one.  Equal rows count once."""
    rows = usable(vectors, id_column, vector_column)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kind = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], kind)
    rows = rows.where(F.size("vector") == sizes["size"])
    longest = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x * x)))).first()[0]
    share = min(1.0, SAMPLE / sizes["count"])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(place < share).select("vector").toArrow()["vector"].combine_chunks()
    sample = sample.values.to_numpy().reshape(-1, sizes["size"])
    forest = fit(lifted(sample, longest))
    n_leaves = int((forest.left < 0).sum())
    visits = max(LEAST_VISITS * len(forest.roots), round(searched * n_leaves))
    parts = count_parts(rows, forest, longest)
    slack = 1e-12 * longest * longest * sizes["size"]
    shared = vectors.sparkSession.sparkContext.broadcast(vars(forest))

    def place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = SimpleNamespace(**shared.value)
        for batch in batches:
            ids = batch["id"].to_numpy()
            data = batch["vector"].flatten().to_numpy().reshape(len(ids), -1)
            found = leaves(forest, lifted(data, longest))
            rows, trees = np.indices(found.shape).reshape(2, -1)
            leaf = found[rows, trees]
            part = (ids.astype(np.uint64) * MIX >> np.uint64(33)).astype(np.int64)[rows] % parts[leaf]
            yield packed(leaf, part, ids[rows], data[rows], False)
            for i in np.nonzero(ids % every == 0)[0]:
                visited = np.array(search(forest, lifted(data[i:i + 1], 0)[0], visits))
                leaf = np.repeat(visited, parts[visited])
                part = np.concatenate([np.arange(n) for n in parts[visited]])
                yield packed(leaf, part, np.full(len(leaf), ids[i]), data[[i] * len(leaf)], True)

    def packed(leaf, part, ids, data, query) -> pa.RecordBatch:
        width = data.dtype.itemsize * data.shape[1]
        flat = pa.Array.from_buffers(pa.binary(width), len(ids), [None, pa.py_buffer(np.ascontiguousarray(data))])
        return pa.RecordBatch.from_arrays([pa.array(leaf, pa.int64()), pa.array(part, pa.int64()), pa.array(ids),
                                           flat.cast(pa.binary()), pa.array([query] * len(ids))],
                                          names=["leaf", "part", "id", "vector", "query"])

    def search_leaf(group: pa.Table) -> pa.Table:
        query = np.array(group["query"])
        ids = group["id"].to_numpy()
        data = np.frombuffer(b"".join(group["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
        kept, data_ids = np.unique(ids[~query], return_index=True)
        mine, candidates = ids[query], data[~query][data_ids]
        found = []
        for start in range(0, len(mine), 256):
            block = data[query][start:start + 256]
            for i, vector, rough in zip(mine[start:start + 256], block, block @ candidates.T):
                rough[kept == i] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.nonzero((rough >= least - slack) & (rough > -np.inf))[0]
                scores = inner_products(vector, candidates[near])
                at = best(scores, kept[near], k)
                found.append((int(i), kept[near[at]].tobytes(), scores[at].tobytes()))
        ids, near, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "near": pa.array(near, pa.binary()),
                         "scores": pa.array(scores, pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(group["near"].to_pylist()), np.int64)
        scores = np.frombuffer(b"".join(group["scores"].to_pylist()), np.float64)
        ids, first = np.unique(ids, return_index=True)
        at = best(scores[first], ids, k)
        return pa.table({"query_id": np.repeat(group["query_id"][0].as_py(), len(at)).astype(np.int64),
                         "rank": np.arange(1, len(at) + 1, dtype=np.int32), "vec_id": ids[at],
                         "score": scores[first][at]})

    return (rows.mapInArrow(place_rows, "leaf long, part long, id long, vector binary, query boolean")
            .groupBy("leaf", "part")
            .applyInArrow(lambda g: search_leaf(g), "query_id long, near binary, scores binary")
            .groupBy("query_id").applyInArrow(lambda g: merge(g), kind))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so that the largest inner
    product becomes the smallest angle; queries (``longest`` 0) get a zero there."""
    size = np.einsum("ij,ij->i", vectors, vectors)
    more = np.sqrt(np.maximum(longest * longest - size, 0))
    return np.column_stack([vectors, more]) / (longest or np.sqrt(size)[:, None])
