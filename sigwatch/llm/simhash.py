"""Near-duplicate documents by SimHash fingerprints, found by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.cells import cells, gathered, in_cells, spanning_links
from sigwatch.llm.components import connected_components
from sigwatch.llm.staging import staged
from sigwatch.session import map_arrow

HALF = 0xFFFFFFFF


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit
    is set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join([digest(b" ".join(g), 42) for g in grams]), np.uint8)
    set_bits = np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes) // 8).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").transform(map_arrow, compute, "doc_id bigint, fingerprint bigint")


def _probes(prints: DataFrame) -> DataFrame:
    """Each fingerprint under both of its 32-bit halves and the halves one bit below them.

    Fingerprints at 3 or fewer differing bits differ by at most one bit in
    one half.  Of two halves that differ in one bit, one has the bit set:
    clearing set bits alone makes the two meet, once.
    """

    def ball(half: Column, part: int) -> Column:
        cleared = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: half.bitwiseAND(F.bitwise_not(_bit(i))))
        near = F.concat(F.array(half), F.filter(cleared, lambda value: value != half))
        return F.transform(near, lambda value: value + (part << 32))  # different halves never meet

    high = F.shiftrightunsigned("fingerprint", 32)
    low = F.col("fingerprint").bitwiseAND(HALF)
    return prints.select(F.explode(F.concat(ball(high, 0), ball(low, 1))).alias("key"), "fingerprint")


def _bit(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), i)


def near_fingerprints(prints: DataFrame, block_rows: int = 20_000) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at 3 or fewer differing bits."""

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for cell in cells(batches, "fingerprint"):
            bits = np.unique(cell.column("fingerprint").to_numpy())
            links = spanning_links(len(bits), lambda i, others: np.bitwise_count((bits[others] ^ bits[i]).view(np.uint64)) <= 3)
            if links:
                a, b = np.array(links).T
                yield bits[a], bits[b]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gathered(links_of(batches), ["a", "b"])

    met = in_cells(_probes(prints), "fingerprint", block_rows)
    return met.select("key", "cell", "fingerprint").transform(map_arrow, compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, block_rows: int = 20_000) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents joined by near-equal fingerprints.

    Two documents link when their 64-bit fingerprints differ in 3 bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Equal fingerprints are compared once, however many documents share them.

    A null, empty or blank text has fingerprint 0 and links like any other.
    Repeated rows come back repeated.  An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    merged = connected_components(near_fingerprints(classes.select("fingerprint"), block_rows))
    rooted = staged(classes.join(merged, classes.fingerprint == merged.node, "left")
                    .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")), "roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
