"""Rows that share a key, brought together for comparison in groups of bounded size.

Candidate search hashes rows to keys and compares the rows of each key.  A
hot key may hold any share of the table, so its rows are dealt into blocks,
and each pair of blocks meets in a cell of its own.  Every pair of rows still
meets, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged


def in_cells(rows: DataFrame, member: str, block_rows: int) -> DataFrame:
    """``rows`` (with a bigint ``key``) partitioned by ``key`` and ``cell``, and sorted.

    ``member`` identifies a row within its key.  Keys of more than
    ``block_rows`` rows are dealt into blocks; a row is copied to one cell
    for each block it must meet.  ``block`` and ``diagonal`` (the cell holds
    one block only) tell which pairs belong to a cell when each pair must be
    counted once.
    """
    hot = staged(rows.groupBy("key").agg(F.count("*").alias("_n")).filter(F.col("_n") > block_rows), "hot-keys")
    blocks = F.coalesce(F.ceil(F.col("_n") / block_rows), F.lit(1)).cast("bigint")
    met = (rows.join(hot, "key", "left").withColumn("_blocks", blocks)
           .withColumn("block", F.pmod(F.xxhash64(member), "_blocks"))
           .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
           .withColumn("cell", F.least("block", "_other") * F.col("_blocks") + F.greatest("block", "_other"))
           .withColumn("diagonal", F.col("block") == F.col("_other")))
    return met.drop("_n", "_blocks", "_other").repartition("key", "cell").sortWithinPartitions("key", "cell", member)


def cells(batches: Iterator[pa.RecordBatch], member: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` and ``cell`` that hold two or more different members.

    The batches are sorted by ``key``, ``cell`` and ``member``, so a run whose first
    and last members are equal has nothing to compare and costs nothing here.
    """
    held: list[pa.RecordBatch] = []

    def different(parts: list[pa.RecordBatch]) -> bool:
        return bool(parts) and parts[0].column(member)[0] != parts[-1].column(member)[-1]

    last = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = np.stack([batch.column("key").to_numpy(), batch.column("cell").to_numpy()])
        members = batch.column(member).to_numpy()
        ends = np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, n)
        starts = np.append(0, ends[:-1])
        if held and tuple(keys[:, 0]) == last:
            held.append(batch.slice(0, ends[0]))
            starts, ends = starts[1:], ends[1:]
        if len(ends):  # the held run is over
            if different(held):
                yield pa.Table.from_batches(held)
            for i in np.flatnonzero(members[starts[:-1]] != members[ends[:-1] - 1]):
                yield pa.Table.from_batches([batch.slice(starts[i], ends[i] - starts[i])])
            held = [batch.slice(starts[-1], n - starts[-1])]
        last = tuple(keys[:, -1])
    if different(held):
        yield pa.Table.from_batches(held)


def gathered(parts: Iterator[tuple[np.ndarray, ...]], names: list[str], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Many small column tuples as few large batches: each batch sent to Spark has a fixed cost."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def joined() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names)

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= rows:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def spanning_links(n: int, near) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects among items 0 to n - 1.

    ``near(i, others)`` says which of ``others`` item i links to.  An item
    reached once is not compared again, so a dense group of copies takes few
    comparisons and yields n - 1 links, not all its pairs.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            linked = near(i, left)
            found = left[linked]
            links += [(i, j) for j in found]
            reached.extend(found)
            left = left[~linked]
    return links
