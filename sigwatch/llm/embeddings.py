"""Near-duplicate vectors: random-hyperplane hashing, exact cosine, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.cells import cells, gathered, in_cells, spanning_links
from sigwatch.llm.components import connected_components
from sigwatch.llm.staging import staged
from sigwatch.session import map_arrow


def hash_plan(rows: int, threshold: float, recall: float = 0.995, bucket: int = 64) -> tuple[int, int]:
    """Sign bits per table and number of tables.

    Enough bits that unrelated vectors share a bucket with about ``bucket``
    others, and enough tables that a pair exactly at ``threshold`` meets in
    one of them with probability ``recall``; closer pairs meet more surely.
    """
    bits = min(60, max(4, math.ceil(math.log2(max(rows, 1) / bucket)))) if rows > bucket else 4
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _signed(bits: int, tables: int, seed: int):
    """Adds to each vector its bucket in every table, one row per table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):  # vectors of another length never meet
                rows = np.flatnonzero(sizes == size)
                vectors = np.stack([flat[ends[r] - size:ends[r]] for r in rows])
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                signs = (vectors @ planes[size] > 0).reshape(len(rows), tables, bits)
                buckets = signs @ (1 << np.arange(bits, dtype=np.int64))
                own = batch.select(["vector", "copies", "embedding"]).take(pa.array(rows))
                own = own.append_column("buckets", pa.FixedSizeListArray.from_arrays(
                    pa.array(buckets.ravel()), tables).cast(pa.list_(pa.int64())))
                for t in range(tables):
                    mixed = (buckets[:, t] * tables + t) * 4099 + size
                    yield own.append_column("table_no", pa.array(np.full(len(rows), t, np.int32))).append_column(
                        "key", pa.array(mixed))

    return sign


def _rows(cell: pa.Table, column: str) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return cell.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(cell.num_rows, -1)


def _compare(threshold: float, chunk: int = 512):
    """Per cell: how many vectors each vector links to, and links that connect them."""

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for cell in cells(batches, "vector"):
            table_no = cell.column("table_no")[0].as_py()
            ids, copies, block = (cell.column(c).to_numpy() for c in ("vector", "copies", "block"))
            crossing = not cell.column("diagonal")[0].as_py()
            matrix, buckets = _rows(cell, "embedding").astype(np.float64), _rows(cell, "buckets")
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that no square overflows
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            counts = np.zeros(len(ids), np.int64)
            near = np.zeros((len(ids), len(ids)), bool)
            for start in range(0, len(ids), chunk):
                part = slice(start, start + chunk)
                near[part] = matrix[part] @ matrix.T >= threshold
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            for i in np.flatnonzero(near.any(axis=1)):
                linked = np.flatnonzero(near[i])
                if crossing:  # pairs inside a block are counted in that block's own cell
                    linked = linked[block[linked] != block[i]]
                # a pair that meets in several tables counts in the first of them
                first = (buckets[linked] == buckets[i]).argmax(axis=1) == table_no
                counts[i] = copies[linked[first]].sum()
            links = np.array(spanning_links(len(ids), lambda i, others: near[i, others]), np.int64).reshape(-1, 2)
            some = np.flatnonzero(counts)
            yield (np.concatenate([ids[some], ids[links[:, 0]]]), np.concatenate([ids[some], ids[links[:, 1]]]),
                   np.concatenate([counts[some], np.zeros(len(links), np.int64)]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gathered(links_of(batches), ["a", "b", "n"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995,
                           seed: int = 7, block_rows: int = 2_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors link at a cosine of ``threshold`` or more, computed in double
    precision.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable by links, and only
    that row is ``kept``.  Equal vectors are compared once.

    A vector that is null, empty or all zeros, or that holds a null or a
    non-finite number, links with nothing and is kept.  Repeated rows are
    linked copies.  An empty table gives an empty result.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(whole & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").withColumn(
        "identity", F.when(usable, F.struct(F.xxhash64("embedding").alias("h1"),
                                            F.xxhash64(F.lit(1), "embedding").alias("h2"))))
    classes = staged(rows.filter("identity IS NOT NULL").groupBy("identity").agg(
        F.min("vec_id").alias("vector"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    bits, tables = hash_plan(classes.count(), threshold, recall)
    signed = classes.select("vector", "copies", "embedding").transform(map_arrow, _signed(bits, tables, seed),
        "vector bigint, copies bigint, embedding array<float>, buckets array<bigint>, table_no int, key bigint")
    found = staged(in_cells(signed, "vector", block_rows).transform(map_arrow, _compare(threshold), "a bigint, b bigint, n bigint"), "vector-links")
    counts = found.filter("n > 0").groupBy(F.col("a").alias("vector")).agg(F.sum("n").alias("others"))
    merged = connected_components(found.filter("n = 0").select("a", "b"))
    resolved = (classes.select("identity", "vector", "copies").join(counts, "vector", "left")
                .join(merged, F.col("vector") == F.col("node"), "left")
                .select("identity", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "vector").alias("component_id")))
    out = rows.select("vec_id", "identity").join(resolved, "identity", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
