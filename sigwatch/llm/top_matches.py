"""Exact best matches by inner product: a cover tree over queries and data, walked in pairs of nodes.

The tree is fitted on a bounded sample, and every vector then belongs to its
nearest leaf.  No pair of vectors below two nodes can score more than the
nodes' centers and covering radii allow.  A pair of nodes is skipped if that
is less than what each query below the first node surely reaches; all other
pairs are compared vector by vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged
from sigwatch.session import map_arrow

#: Vectors that the tree is fitted on, and the most leaves it may have.
SAMPLE, MAX_LEAVES = 4096, 1024
#: Vectors of a leaf for which the tree grows another leaf, and data vectors compared in one task at a time.
LEAF_ROWS, PART_ROWS = 8192, 65_536


@dataclass(frozen=True)
class CoverTree:
    """Nested levels of centers: each level halves the distance within which every sample point has a center."""

    centers: np.ndarray
    parents: list[np.ndarray]  # by level: for each center of the level, its parent's number one level up

    @staticmethod
    def fit(points: np.ndarray, leaves: int) -> CoverTree:
        chosen, parents = [0], [np.zeros(1, np.int64)]
        distance = np.linalg.norm(points - points[0], axis=1)
        reach = distance.max()
        while len(chosen) < leaves and reach > 0:
            reach, above = reach / 2, len(chosen)
            while distance.max() > reach and len(chosen) < leaves:
                chosen.append(int(distance.argmax()))
                distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
            if len(chosen) > above:  # a center of the level above is its own parent
                upper = points[chosen[:above]]
                nearest = [int(np.linalg.norm(upper - points[c], axis=1).argmin()) for c in chosen[above:]]
                parents.append(np.append(np.arange(above), nearest).astype(np.int64))
        return CoverTree(points[chosen], parents)

    def leaf_of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest leaf of each point, and the distance to it."""
        squares = (points**2).sum(axis=1)[:, None] - 2 * points @ self.centers.T + (self.centers**2).sum(axis=1)
        leaf = squares.argmin(axis=1)
        return leaf, np.linalg.norm(points - self.centers[leaf], axis=1)

    def _upwards(self, values: np.ndarray, merge: np.ufunc, none: float, steps: bool) -> list[np.ndarray]:
        """``values`` of the leaves merged for the nodes of every level, from the root down."""
        levels = [values]
        for up in reversed(self.parents[1:]):
            way = np.linalg.norm(self.centers[:len(up)] - self.centers[up], axis=1) if steps else 0
            merged = np.full(up.max() + 1, none)
            merge.at(merged, up, levels[0] + way)
            levels.insert(0, merged)
        return levels

    def pairs(self, query_radius: np.ndarray, data_radius: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """``visits[q, d]``: whether some query of leaf q may have a best match in leaf d.

        Radii are -inf for leaves without a query or without data; ``worst`` is
        the least score that every query of a leaf surely reaches.
        """
        reach_q, reach_d = (self._upwards(r, np.maximum, -np.inf, steps=True) for r in (query_radius, data_radius))
        floor = self._upwards(worst, np.minimum, np.inf, steps=False)
        norm = np.linalg.norm(self.centers, axis=1)
        q, d = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level in range(len(self.parents)):
            if level:  # every child of the one with every child of the other
                up = self.parents[level]
                below = np.zeros((up.max() + 1,) * 2, bool)
                below[q, d] = True
                q, d = np.nonzero(below[np.ix_(up, up)])
            rq, rd = reach_q[level][q], reach_d[level][d]
            some = np.isfinite(rq) & np.isfinite(rd)
            q, d, rq, rd = q[some], d[some], rq[some], rd[some]
            most = (self.centers[q] * self.centers[d]).sum(axis=1) + norm[q] * rd + norm[d] * rq + rq * rd
            near = most + 1e-9 * (1 + np.abs(most)) >= floor[level][q]
            q, d = q[near], d[near]
        visits = np.zeros((len(self.centers),) * 2, bool)
        visits[q, d] = True
        return visits



def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector``: each component times ``scale``, rounded down; shorter vectors end in zeros.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("embedding"))
    return usable.select(F.col("vec_id").cast("bigint"), F.concat(numbers, missing).alias("vector"))


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _placed(tree: CoverTree, ids: np.ndarray, points: np.ndarray, k: int):
    """Adds to each vector its leaf, the distance to it, and the k-th best score it surely reaches in the sample."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _rows(batch.column("vector")).astype(np.float64)
            leaf, distance = tree.leaf_of(own)
            reached = np.full(len(own), -np.inf)
            if k and len(points) >= k:
                scores = own @ points.T
                scores[batch.column("vec_id").to_numpy()[:, None] == ids] = -np.inf
                reached = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32)), pa.array(distance), pa.array(reached)],
                                             ["vec_id", "vector", "leaf", "distance", "reached"])

    return place


def _compare(k: int, scores_a_time: int = 1 << 22):
    """The ``k`` best data vectors of each query within a cell; a cell's data come before its queries."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, data, ids = None, [], None, None
        for batch in batches:
            cells, is_query = batch.column("cell").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)], strict=True):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    cell, held, data = cells[start], [], None
                if not is_query[start]:
                    held.append(part)
                    continue
                if data is None:
                    ids = np.concatenate([b.column("vec_id").to_numpy() for b in held] or [np.zeros(0, np.int64)])
                    data = np.concatenate([_rows(b.column("vector")) for b in held]) if held else None
                if data is None:
                    continue
                yield from _best(part, ids, data, k, max(1, scores_a_time // len(ids)))

    return compare


def _best(queries: pa.RecordBatch, ids: np.ndarray, data: np.ndarray, k: int, rows: int) -> Iterator[pa.RecordBatch]:
    own, names = _rows(queries.column("vector")), queries.column("vec_id").to_numpy()
    # floating point multiplies faster, and exactly as long as no sum can pass 2^53
    largest = float(np.abs(own).max(initial=0)) * float(np.abs(data).max(initial=0)) * data.shape[1]
    number = np.float64 if largest < 2**53 else np.int64
    columns = data.T.astype(number)
    for start in range(0, len(own), rows):
        scores = own[start:start + rows].astype(number) @ columns
        other = names[start:start + rows, None] != ids
        least = np.iinfo(np.int64).min if number is np.int64 else -np.inf
        limits = np.partition(np.where(other, scores, least), -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        found = []
        for i, limit in enumerate(limits):
            near = np.flatnonzero((scores[i] >= limit) & other[i])
            near = near[np.lexsort((ids[near], -scores[i, near]))[:k]]
            found.append((np.full(len(near), start + i), ids[near], scores[i, near].astype(np.int64)))
        at, matches, values = map(np.concatenate, zip(*found, strict=True))
        picked = queries.select(["vec_id", "twin"]).take(pa.array(at))
        yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(matches), pa.array(values)], ["query_id", "twin", "vec_id", "score"])


def best_matches(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, exactly.

    Reads ``vec_id, embedding``; ``queries`` is a condition on ``vec_id``.
    Components are first multiplied by ``scale`` and rounded down, so scores are
    whole numbers, which must fit a bigint.  Returns ``query_id, rank, vec_id,
    score`` with ranks from 1; of equal scores the smaller ``vec_id`` comes first.

    Of equal vectors, only the first ``k`` + 1 can ever be among the best, so
    others are left out at the start.  Vectors that are null or hold a null
    or non-finite component take no part.  Shorter vectors count as ending in
    zeros.  Repeated rows count once, and rows with the query's own ``vec_id``
    are not its matches.  An empty table gives an empty result.
    """
    rows = scaled_vectors(vectors, scale)
    equal = Window.partitionBy("vector").orderBy("vec_id")
    data = staged(rows.withColumn("place", F.dense_rank().over(equal)).filter(F.col("place") <= k + 1).drop("place").distinct(), "match-data")
    sample = data.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return data.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("bigint").alias("score"))
    ids = sample.column("vec_id").to_numpy()
    points = _rows(sample.column("vector").combine_chunks()).astype(np.float64)
    tree = CoverTree.fit(points, min(MAX_LEAVES, max(8, data.count() // LEAF_ROWS)))
    kinds = "vec_id bigint, vector array<bigint>, leaf int, distance double, reached double"
    data = staged(data.transform(map_arrow, _placed(tree, ids, points, 0), kinds), "placed-data")
    asked = staged(rows.filter(queries).distinct().transform(map_arrow, _placed(tree, ids, points, k), kinds), "placed-queries")

    leaves = len(tree.centers)
    reach, sizes = {}, np.zeros(leaves, np.int64)
    worst = np.full(leaves, np.inf)
    for name, table in (("data", data), ("queries", asked)):
        reach[name] = np.full(leaves, -np.inf)
        for r in table.groupBy("leaf").agg(F.max("distance").alias("far"), F.min("reached").alias("worst"), F.count("*").alias("n")).collect():
            reach[name][r.leaf] = r.far
            if name == "data":
                sizes[r.leaf] = r.n
            else:
                worst[r.leaf] = r.worst
    visits = tree.pairs(reach["queries"], reach["data"], worst)
    parts = -(-sizes // PART_ROWS)
    cells = np.cumsum(parts) - parts  # a leaf's first cell
    return _ranked(_met(data, asked, visits, parts, cells).transform(
        map_arrow, _compare(k), "query_id bigint, twin bigint, vec_id bigint, score bigint"), k)


def _met(data: DataFrame, asked: DataFrame, visits: np.ndarray, parts: np.ndarray, cells: np.ndarray) -> DataFrame:
    """Data and queries by the cells in which they meet: each vector in one, each query in all that it must visit."""

    def of_leaf(numbers: np.ndarray) -> Column:
        return F.get(F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>"), F.col("leaf"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cells = [np.concatenate([np.arange(cells[d], cells[d] + parts[d]) for d in np.flatnonzero(row)] or [np.zeros(0, np.int64)])
                      for row in visits]
        for batch in batches:
            found = pa.array([open_cells[leaf] for leaf in batch.column("leaf").to_numpy()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "vector"]).columns, found], ["vec_id", "vector", "cells"])

    place = of_leaf(cells) + F.pmod(F.xxhash64("vec_id"), of_leaf(parts))
    stored = data.select(place.alias("cell"), F.lit(False).alias("is_query"), "vec_id", F.lit(0).cast("bigint").alias("twin"), "vector")
    visiting = asked.transform(map_arrow, visit, "vec_id bigint, vector array<bigint>, cells array<bigint>").select(
        F.explode("cells").alias("cell"), F.lit(True).alias("is_query"), "vec_id", F.xxhash64("vector").alias("twin"), "vector")
    return stored.unionByName(visiting).repartition("cell").sortWithinPartitions("cell", "is_query")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    # rows that share an id but not a vector are queries of their own
    best = Window.partitionBy("query_id", "twin").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
