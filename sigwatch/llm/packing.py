"""Packing tokenised documents into sequences of fixed length by best-two-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged
from sigwatch.session import map_arrow

SALTS = 64
CACHED_WORDS = 300_000
RECENT_WORDS = 200_000


class WordEncoder:
    """Token ids of texts, encoding each distinct word once while it is remembered.

    The tokenizer never joins characters across a space or line break, so a
    text's ids are those of its words in turn.  New words are remembered for a
    while and, if they come up again, for good.  Both memories have a fixed
    size, so a worker's memory does not grow with the corpus.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # a marker string in a text is plain text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words, encoded together, since each call has a fixed cost."""
        found = {}
        for first in range(0, len(words), 1000):
            own = words[first:first + 1000]
            encoded = self.tokenizer.encode(" ".join(own), add_special_tokens=False)
            ids, starts = np.array(encoded.ids, "<u4").tobytes(), [start for start, _ in encoded.offsets]
            at = 0
            for word, end in zip(own, np.searchsorted(starts, np.cumsum([len(w) + 1 for w in own])).tolist(), strict=True):
                found[word] = ids[4 * at:4 * end]
                at = end
        return found

    def texts(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        ids = [list(map(self.words.get, words)) for words in split]
        new = {w for words, own in zip(split, ids, strict=True) if None in own
               for w, known in zip(words, own, strict=True) if known is None}
        if new:
            found = {w: self.recent[w] for w in new if w in self.recent}
            if len(self.words) < CACHED_WORDS:
                self.words |= found
            learned = self.learn([w for w in new if w not in found])
            if len(self.recent) > RECENT_WORDS:
                self.recent = {}
            self.recent |= learned
            found |= learned
            ids = [[found[w] if i is None else i for w, i in zip(words, own, strict=True)] if None in own else own
                   for words, own in zip(split, ids, strict=True)]
        return [b"".join(own) for own in ids]


_ENCODERS: dict[str, WordEncoder] = {}  # kept by a Python worker from task to task


def encoder(tokenizer_file: str) -> WordEncoder:
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's tokens, cut only where longer than ``max_tokens``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).texts, end_id.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts), strict=True):
                    ids += end
                    for n, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        own = ids[at:at + 4 * max_tokens]
                        rows.append((doc_id, n, at // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").transform(map_arrow, cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_lengths(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Best-two-fit over a histogram: ``(how many sequences, the lengths in each)``.

    ``counts[n]`` is how many pieces have length n, up to the sequence
    length.  A sequence is filled greedily with the longest pieces that fit.
    Then its smallest piece gives way to the two unpacked pieces that fill
    the gap it leaves best, if they fill it more tightly.  The same filling
    serves as many sequences as the counts allow, so the work depends on the
    number of distinct lengths, not on the number of pieces.
    """
    left, size, packed = counts.copy(), len(counts) - 1, []
    while True:
        there = np.flatnonzero(left)
        if not len(there):
            return packed
        gap, inside = size, []
        while len(there) and there[0] <= gap:
            length = int(there[np.searchsorted(there, gap, "right") - 1])
            n = min(int(left[length]), gap // length)
            inside += [length] * n
            left[length] -= n
            gap -= n * length
            there = there[there != length] if not left[length] else there
        if gap and len(inside) > 1 and len(there):
            smallest = inside[-1]
            room = gap + smallest
            mates = np.searchsorted(there, room - there, "right") - 1  # the longest mate of each piece
            mates = np.where((mates >= 0) & (there[mates] == there) & (left[there] < 2), mates - 1, mates)
            sums = np.where(mates >= 0, there + there[mates], 0)
            best = int(sums.argmax())
            if sums[best] > smallest:
                pair = sorted((int(there[best]), int(there[mates[best]])), reverse=True)
                inside[-1:] = pair
                left[smallest] += 1
                for length in pair:
                    left[length] -= 1
        lengths, uses = np.unique(inside, return_counts=True)
        more = int((left[lengths] // uses).min())
        left[lengths] -= more * uses
        packed.append((more + 1, inside))


def placements(packed: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length, where its pieces go: rows of first rank, first sequence, offset.

    The pieces of one length are ranked from 0.  From each first rank on, one
    piece goes to each following sequence, at the same offset.
    """
    places: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for n, inside in packed:
        offset = 0
        for length in inside:
            rank = used.get(length, 0)
            places.setdefault(length, []).append((rank, sequence, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Packs every document into as few sequences of ``max_tokens`` tokens as it can.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Only documents longer than a sequence are cut.  Every document
    ends with ``end_id``, so a null or empty text is one piece of one token.
    Repeated rows are packed separately.  An empty table gives an empty result.

    Only the histogram of lengths, at most ``max_tokens`` rows, reaches the
    driver.  Pieces of one length are ranked in parallel under salts.
    """
    cut = staged(pieces(docs, tokenizer_file, max_tokens, end_id), "pieces").withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    salted = cut.groupBy("length", "salt").agg(F.count("*").alias("n"))
    earlier = salted.select("length", "salt", (F.sum("n").over(
        Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("earlier"))
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in salted.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = placements(pack_lengths(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            found = np.zeros((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                own, runs = lengths == length, places[int(length)]
                run = runs[np.searchsorted(runs[:, 0], ranks[own], "right") - 1]
                found[:, own] = run[:, 1] + ranks[own] - run[:, 0], run[:, 2]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found[0]), pa.array(found[1])],
                                             [*kept, "sequence_id", "offset"])

    ranked = (cut.withColumn("own", F.row_number().over(
                  Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")))
              .join(earlier, ["length", "salt"])  # at most max_tokens x SALTS rows
              .select("doc_id", "piece", "start", "length", "ids_crc32",
                      (F.col("earlier") + F.col("own") - 1).alias("rank")))
    return ranked.transform(map_arrow, place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")
