"""Near-duplicate lines across a corpus: MinHash banding, exact Jaccard, union-find, one line kept."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigwatch.llm.cells import cells, gathered, in_cells, spanning_links
from sigwatch.llm.components import connected_components
from sigwatch.llm.staging import briefly_staged, staged
from sigwatch.session import map_arrow

SHINGLE = 5
BANDS, BAND_ROWS = 8, 3
SIFT_BITS = 1 << 25
#: Values of a signature that lines worth comparing share; largest groups compared by sketches, and many at a time
NEAR_VALUES, LARGE_GROUP, SMALL_GROUP = 15, 1 << 17, 24
#: Pairs of sketches compared at a time
COMPARED_PAIRS = 1 << 18
#: Bytes of text that small groups bring into one comparison
COMPARED_BYTES = 1 << 18

_MASKS = np.random.default_rng(5).integers(0, 2**32, BANDS * BAND_ROWS, np.uint32)
_MIX = np.random.default_rng(6).integers(0, 2**63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(lines: list[str]) -> list[np.ndarray]:
    """Per line, a 32-bit hash of every run of 5 characters; a shorter line is one shingle."""
    gap = "\0" * (SHINGLE - 1)
    codes = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    h = codes[:-1] * np.uint32(0x01000193) + codes[1:]
    h = h[:-2] * np.uint32(0x9E3779B1) + h[2:]
    h = h[:-1] * np.uint32(0x85EBCA6B) + codes[4:]
    for shift, factor in ((15, 0x85EBCA6B), (13, 0xC2B2AE35)):
        h ^= h >> np.uint32(shift)
        h *= np.uint32(factor)
    h ^= h >> np.uint32(16)
    found, at = [], 0
    for line in lines:
        found.append(h[at:at + max(1, len(line) - SHINGLE + 1)])
        at += len(line) + SHINGLE - 1
    return found


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted different values; several times faster here than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def signatures(lines: list[str]) -> np.ndarray:
    """Per line, the keys of its 8 bands and a short sketch of its MinHash signature, and its number of shingles: 12 numbers.

    Each of the 24 values is the least shingle hash after flipping a fixed
    set of bits.  Lines at a Jaccard similarity of 0.8 share one of the 8
    bands with a probability above 0.99, and closer lines more surely.  The
    sketch holds one byte of each value.
    """
    found = shingle_hashes(lines)
    starts = np.cumsum([0, *map(len, found[:-1])])
    joined = np.concatenate(found)
    flipped = np.empty_like(joined)
    least = np.stack([np.minimum.reduceat(np.bitwise_xor(joined, mask, out=flipped), starts) for mask in _MASKS], axis=1)
    mixed = (least.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64) * _MIX).sum(axis=2, dtype=np.uint64)
    mixed ^= mixed >> np.uint64(29)
    keys = (mixed * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    for start, own in zip(starts, found, strict=True):
        joined[start:start + len(own)].sort()
    new = np.append(True, joined[1:] != joined[:-1])
    new[starts] = True
    sizes = np.add.reduceat(new, starts, dtype=np.int64)
    return np.concatenate([keys, np.ascontiguousarray(least.astype(np.uint8)).view(np.int64), sizes[:, None]], axis=1)


def similar_pairs(lines: list[str], counts: list[int], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines of the same group that have a Jaccard similarity of ``similarity`` or more.

    The groups follow one another, and ``counts`` has the number of lines of
    each, at most 32.  A group's shingles are sorted once, whatever its
    number of pairs; lines that share a shingle then stand side by side.
    """
    found = shingle_hashes(lines)
    lengths, firsts = np.array([len(h) for h in found]), np.cumsum(counts) - counts
    groups = np.repeat(np.arange(len(counts)), counts)
    tags = groups << 37 | np.arange(len(lines)) - firsts[groups]
    own = np.repeat(tags.astype(np.uint64), lengths)
    own |= np.concatenate(found).astype(np.uint64) << np.uint64(5)
    ends = np.cumsum(np.add.reduceat(lengths, firsts))
    for start, end in zip([0, *ends[:-1]], ends, strict=True):
        own[start:end].sort()
    own = own[np.append(True, own[1:] != own[:-1])]
    shingles = own >> np.uint64(5)
    owners = firsts[own >> np.uint64(37)] + (own & np.uint64(31)).astype(np.int64)
    sizes, shared = np.bincount(owners, minlength=len(lines)), np.zeros(len(lines) * 32, np.int64)
    left, step = np.flatnonzero(shingles[1:] == shingles[:-1]), 1
    while len(left):
        shared += np.bincount(owners[left] * 31 + owners[left + step], minlength=len(shared))
        step += 1
        left = left[left + step < len(own)]
        left = left[shingles[left] == shingles[left + step]]
    pairs = np.flatnonzero(shared)
    a, b = pairs // 32, pairs // 32 + pairs % 32
    alike = shared[pairs] >= similarity * (sizes[a] + sizes[b] - shared[pairs])
    return a[alike], b[alike]


def line_id(line: str) -> int:
    """The same 64-bit hash as Spark's ``xxhash64`` gives the line."""
    value = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), 42)
    return value - (1 << 64) if value >> 63 else value


def _distinct_lines(batch: pa.RecordBatch) -> dict[str, None]:
    return dict.fromkeys(line for text in batch.column("text") if text.is_valid
                         for line in text.as_py().split("\n") if line.strip(" \t\r\v\f"))


def _joined(number: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``number`` with the sets that the links from ``a`` to ``b`` connect made one, under their least number."""
    while True:
        a, b = a[number[a] != number[b]], b[number[a] != number[b]]
        if not len(a):
            return number
        least = np.arange(len(number))
        np.minimum.at(least, np.maximum(number[a], number[b]), np.minimum(number[a], number[b]))
        while (least[least] != least).any():
            least = least[least]
        number = least[number]


def _alike_in_group(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For the lines of one group, in order of size, the number of the first line of each set that may be alike."""
    number, values = np.arange(len(sizes)), np.ascontiguousarray(sketches.T)
    start = 0
    while start < len(sizes):
        end = min(len(sizes), start + max(16, COMPARED_PAIRS // (len(sizes) - start)))
        far = np.searchsorted(sizes, 5 * sizes[end - 1] // 4, "right")  # later lines are too long
        agreed = np.zeros((end - start, far - start), np.uint8)
        for value in values:
            agreed += value[start:end, None] == value[None, start:far]
        a, b = np.nonzero((agreed >= NEAR_VALUES) & (number[start:end, None] != number[None, start:far]))
        a, b = a[a < b] + start, b[a < b] + start
        near = 5 * sizes[a] >= 4 * sizes[b]
        number = _joined(number, a[near], b[near])
        start = end
    return number


def _promising(keys: np.ndarray, sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For rows sorted by key, a number for each set of lines that may be alike, and -1 for lines with no such partner.

    Two lines at a similarity of 0.8 have sizes within a fifth of each other,
    and agree in fewer than 15 of the 24 values once in several hundred
    cases.  Small groups are compared all at once, larger ones one by one.
    The largest stay whole, since the exact check can share them among tasks.
    """
    number = np.arange(len(keys))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(starts, append=len(keys))
    large = counts > min(SMALL_GROUP, LARGE_GROUP)
    links = [np.zeros((2, 0), np.int64)]
    left = np.flatnonzero(np.repeat(~large, counts)[:-1] & (keys[1:] == keys[:-1]))
    step = 1
    while len(left):
        right = left + step
        alike = (sketches[left] == sketches[right]).sum(axis=1) >= NEAR_VALUES
        alike &= 5 * np.minimum(sizes[left], sizes[right]) >= 4 * np.maximum(sizes[left], sizes[right])
        links.append(np.stack([left[alike], right[alike]]))
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
    number = _joined(number, *np.concatenate(links, axis=1))
    for start, count in zip(starts[large], counts[large], strict=True):
        if count > LARGE_GROUP:
            number[start:start + count] = start
            continue
        order = start + np.argsort(sizes[start:start + count], kind="stable")
        number[order] = start + _alike_in_group(sketches[order], sizes[order])
    return np.where(np.bincount(number, minlength=len(keys))[number] > 1, number, -1)


def _candidates(docs: DataFrame) -> DataFrame:
    """``key, line``: groups of different lines that share a band and may be alike.

    Most bands hold one line and end here.  Bands with the same lines give
    the same group, since its key is made from its lines.
    """
    names = [f"k{i}" for i in range(BANDS)] + [f"s{i}" for i in range(BANDS * BAND_ROWS // 8)] + ["size"]

    def signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            lines = list(_distinct_lines(batch))
            for start in range(0, len(lines), 128):
                part = lines[start:start + 128]
                yield np.array([line_id(line) for line in part], np.int64), *signatures(part).T

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gathered(signed_lines(batches), ["line", *names])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held = None
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.stack([c.to_numpy() for c in batch.columns])
            if batch is not None and held is not None:
                rows = np.concatenate([held, rows], axis=1)
            if rows is None:
                return
            # the last key may go on in the next batch
            ready = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0, -1]))
            held, rows = rows[:, ready:], rows[:, :ready]
            keys, lines = rows[:2]
            sets = _promising(keys, np.ascontiguousarray(rows[2:-1].T).view(np.uint8), rows[-1])
            order = np.lexsort((lines, sets))[np.count_nonzero(sets < 0):]
            keys, lines = sets[order], lines[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            if len(starts):
                sizes = np.diff(starts, append=len(keys))
                # a group's number depends on its lines alone: sum and exclusive or of their mixed hashes
                mixed = lines.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
                mixed *= np.uint64(0xD6E8FEB86659FD93)
                number = np.add.reduceat(mixed, starts) ^ (np.bitwise_xor.reduceat(mixed, starts) >> np.uint64(7))
                yield np.repeat(number.view(np.int64), sizes), lines

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gathered(groups(batches), ["key", "line"])

    signed = docs.select("text").transform(map_arrow, sign, "line bigint, " + ", ".join(f"{c} bigint" for c in names))
    # a line that stands in many documents counts once from here on
    once = signed.groupBy("line").agg(*[F.max(c).alias(c) for c in names])
    found = []
    with briefly_staged(once, "line-signatures") as signed_once:
        for some in (names[:BANDS // 2], names[BANDS // 2:BANDS]):  # half of the bands at a time take half the disk
            banded = signed_once.select(F.explode(F.array(*some)).alias("key"), "line", *names[BANDS:])
            found.append(staged(banded.repartition("key").sortWithinPartitions("key").transform(
                map_arrow, group, "key bigint, line bigint"), "line-bands"))
    return found[0].unionByName(found[1]).distinct()


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line, words``: the text of each wanted line.

    A table of 4 MB, whatever the input, marks the hashes of wanted lines, so
    that most other lines stay out of the shuffle; the join then decides.
    """
    spot = F.pmod("line", F.lit(SIFT_BITS))
    marked = wanted.select(F.bitmap_bucket_number(spot).alias("part"), F.bitmap_bit_position(spot).alias("bit")).groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    sieve = np.zeros(SIFT_BITS // 8 + 2 * 4096, np.uint8)
    for row in marked.collect():
        sieve[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(sieve)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            lines = list(_distinct_lines(batch))
            ids = np.array([line_id(line) for line in lines], np.int64)
            spots = ids % SIFT_BITS
            # bucket 1 begins at position 1, as position 0 falls in bucket 0
            parts, bits = np.where(spots > 0, 1 + (spots - 1) // 32768, 0), np.where(spots > 0, (spots - 1) % 32768, 0)
            found = np.flatnonzero(marks[parts * 4096 + bits // 8] >> (bits % 8).astype(np.uint8) & 1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array([lines[i] for i in found], pa.string())],
                                             ["line", "words"])

    sifted = docs.select("text").transform(map_arrow, sift, "line bigint, words string")
    return sifted.groupBy("line").agg(F.min("words").alias("words")).join(wanted, "line", "left_semi")


def similar_lines(docs: DataFrame, similarity: float = 0.8, block_rows: int = 2_000) -> DataFrame:
    """Links ``a, b`` that connect all lines found at ``similarity`` or more, by exact Jaccard of their shingles."""

    def compared(held: list[pa.Table]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs within each of many small groups."""
        lines = pa.concat_tables(held)
        left, right = similar_pairs(lines.column("words").to_pylist(), [len(cell) for cell in held], similarity)
        ids = lines.column("line").to_numpy()
        return ids[left], ids[right]

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, size = [], 0
        for cell in chain(cells(batches, "line"), [None]):
            cost = 0 if cell is None else cell.column("words").nbytes
            small = cell is not None and len(cell) <= SMALL_GROUP and cost <= COMPARED_BYTES
            if held and (cell is None or size + cost * small > COMPARED_BYTES):
                yield compared(held)
                held, size = [], 0
            if small:
                held.append(cell)
                size += cost
            if small or cell is None:
                continue
            ids = cell.column("line").to_numpy()
            sets = [distinct(h) for h in shingle_hashes(cell.column("words").to_pylist())]
            sizes = np.array([len(s) for s in sets])
            marks = np.zeros((len(sets), 1024), bool)
            for row, own in zip(marks, sets, strict=True):
                row[own % 1024] = True
            bits = np.packbits(marks, axis=1).view(np.uint64)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                # each mark that only one line has stands for a shingle that the other lacks
                own, other = (np.bitwise_count(b).sum(axis=1, dtype=np.int64) for b in (bits[i] & ~bits[others], bits[others] & ~bits[i]))
                most = np.minimum(sizes[i] - own, sizes[others] - other)
                alike = most >= similarity * (sizes[i] + sizes[others] - most)
                for n in np.flatnonzero(alike):
                    both = np.sort(np.concatenate([sets[i], sets[others[n]]]))
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    alike[n] = shared >= similarity * (sizes[i] + sizes[others[n]] - shared)
                return alike

            links = np.array(spanning_links(len(ids), near), np.int64).reshape(-1, 2)
            yield ids[links[:, 0]], ids[links[:, 1]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gathered(links_of(batches), ["a", "b"])

    groups = staged(_candidates(docs), "line-groups")
    texts = _texts_of(docs, groups.select("line").distinct())
    met = in_cells(groups, "line", block_rows).drop("block", "diagonal").join(texts, "line")
    return met.repartition("key", "cell").sortWithinPartitions("key", "cell", "line").select("key", "cell", "line", "words").transform(map_arrow, compare, "a bigint, b bigint")


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, at, lines``: positions, from 0, of lines that repeat another kept line, and their hashes."""
    split = F.posexplode(F.split("text", "\n"))
    places = (docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), split.alias("at", "words"))
              .filter(F.ltrim("words", F.lit(" \t\r\v\f")) != "").select("doc_id", "at", F.xxhash64("words").alias("line")))
    places = staged(places, "line-places")
    links = connected_components(similar_lines(docs, similarity))
    merged = links.unionByName(links.select(F.col("component").alias("node"), "component").distinct()).withColumnRenamed("node", "line")
    # most lines stand once and are like no other; they end here
    counted = places.groupBy("line").agg(F.count("*").alias("n")).join(merged, "line", "left").filter("n > 1 OR component IS NOT NULL")
    grouped = staged(counted.select("line", F.coalesce("component", "line").alias("component")), "lines")
    places = staged(places.join(grouped, "line"), "repeated-places")
    kept = places.groupBy("component").agg(F.min(F.struct("doc_id", "at")).alias("kept"))
    copied = grouped.join(kept, "component").select("line", "kept")
    found = (places.join(copied, "line").filter(F.struct("doc_id", "at") != F.col("kept"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("at", "line")).alias("places")))
    return found.select("doc_id", F.col("places.at").alias("at"), F.col("places.line").alias("lines"))


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("dropped", T.IntegerType())]))
def without_lines(text: pd.Series, at: pd.Series, lines: pd.Series) -> pd.DataFrame:
    """Each text without the lines that stand at the given places and have the given hashes."""

    def keep(text: str | None, at: np.ndarray | None, lines: np.ndarray | None) -> tuple[str | None, int]:
        if text is None or at is None:
            return text, 0
        split = text.split("\n")
        gone = {i for i, line in zip(at, lines, strict=True) if i < len(split) and line_id(split[i]) == line}
        return "\n".join(line for i, line in enumerate(split) if i not in gone), len(gone)

    return pd.DataFrame([keep(*row) for row in zip(text, at, lines, strict=True)], columns=["text", "dropped"])


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with each line kept once in the corpus, and ``lines_dropped`` added.

    Lines are alike when the Jaccard similarity of their 5-character shingles
    is ``similarity`` or more.  Of each connected group of alike lines, the
    first of the smallest ``doc_id`` stays.  The rest of each text is
    unchanged; a text whose lines all repeat others becomes empty.

    Blank lines always stay.  A null text stays null, and a row without a
    ``doc_id`` as it is.  Of rows that repeat a ``doc_id``, each keeps the lines
    that only it has.  An empty table gives an empty result.
    """
    found = repeated_lines(docs, similarity).select(F.col("doc_id").alias("__doc"), F.col("at").alias("__at"), F.col("lines").alias("__lines"))
    joined = docs.join(found, docs["doc_id"].cast("bigint") == found["__doc"], "left")
    # texts that keep all their lines do not pass through Python
    changed = joined.withColumn("__new", without_lines(F.when(F.col("__at").isNotNull(), docs["text"]), "__at", "__lines"))
    return changed.select(*[F.when(F.col("__at").isNull(), docs["text"]).otherwise(F.col("__new.text")).alias("text") if c == "text"
                            else docs[c] for c in docs.columns],
                          F.coalesce("__new.dropped", F.lit(0)).alias("lines_dropped"))
