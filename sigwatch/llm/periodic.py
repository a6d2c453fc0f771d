"""Periodic runs in texts: stretches of words that repeat with one period, by internal pattern matching.

A run with period q contains a block of the smallest power of two that is
not below q, and the nearest other occurrence of that block lies exactly q
words away.  So it is enough to ask, for every block at a multiple of its
length, where it occurs next within a neighbouring window of its own
length, and to extend the progression that the two occurrences start.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.session import map_arrow

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_POWER = 6, 4
#: Texts are searched together up to this many words; a longer text is searched alone.
CHUNK_WORDS = 200_000

RUN = "struct<start:bigint,length:bigint,period:bigint>"
RESULT = f"doc_id bigint, runs array<{RUN}>, strongest {RUN}, collapsed string"


class WaveletTree:
    """The suffix array bit by bit: counts and finds text positions within any range of it."""

    def __init__(self, values: np.ndarray):
        self.levels, values = [], values.astype(np.int32)
        for bit in reversed(range(max(1, int(len(values) - 1).bit_length()))):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.cumsum(np.append(False, ~one), dtype=np.int32)))
            values = np.concatenate([values[~one], values[one]])

    @staticmethod
    def _descend(lo: np.ndarray, hi: np.ndarray, zeros: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.where(one, zeros[-1] + lo - zeros[lo], zeros[lo]), np.where(one, zeros[-1] + hi - zeros[hi], zeros[hi]))

    def below(self, lo: np.ndarray, hi: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of each range are less than its value."""
        count = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            one = (value >> bit & 1).astype(bool)
            count += np.where(one, zeros[hi] - zeros[lo], 0)
            lo, hi = self._descend(lo, hi, zeros, one)
        return count

    def smallest(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The entry of each range that has ``k`` smaller ones in it."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            left = zeros[hi] - zeros[lo]
            one = k >= left
            found += np.where(one, 1 << bit, 0)
            k = np.where(one, k - left, k)
            lo, hi = self._descend(lo, hi, zeros, one)
        return found


class SuffixOrder:
    """Positions sorted by the words from there on, compared over ``length`` words; each doubling doubles it.

    ``begin`` and ``end`` give the range of equals that each position stands in.
    Only positions that still have equals are sorted again.
    """

    def __init__(self, words: np.ndarray):
        self.length = 1
        self.order = np.argsort(words)
        self.begin, self.end = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        self._divide(np.arange(len(words)), self.order, words[self.order])

    def _divide(self, places: np.ndarray, members: np.ndarray, keys: np.ndarray) -> None:
        starts = np.append(0, np.flatnonzero(np.diff(keys)) + 1)
        sizes = np.diff(starts, append=len(keys))
        self.order[places] = members
        self.begin[members] = np.repeat(places[starts], sizes)
        self.end[members] = np.repeat(places[starts] + sizes, sizes)

    def double(self) -> None:
        n = len(self.order)
        places = np.flatnonzero((self.end - self.begin > 1)[self.order])
        if len(places):
            members = self.order[places]
            following = np.append(self.begin + 1, 0)[np.minimum(members + self.length, n)]
            keys = self.begin[members] * (n + 1) + following
            sort = np.argsort(keys)
            self._divide(places, members[sort], keys[sort])
        self.length *= 2


def candidate_periods(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Block positions and the distances to their nearest occurrences, for periods up to ``longest``.

    At each length, equal blocks are a range of the suffix array, which
    later lengths only refine.
    """
    suffixes, blocks = SuffixOrder(words), []
    while suffixes.length < max(longest, 2):
        suffixes.double()
        at = np.arange(0, len(words), suffixes.length)
        at = at[suffixes.end[at] - suffixes.begin[at] > 1]
        blocks.append(np.stack([at, suffixes.begin[at], suffixes.end[at], np.full(len(at), suffixes.length)]))
    at, lo, hi, window = np.concatenate(blocks, axis=1)
    tree = WaveletTree(suffixes.order)
    before = tree.below(lo, hi, at)
    found_at, found_gap = [], []
    for step in (1, -1):  # the next occurrence, and the one before
        some = (before + step >= 0) & (before + step < hi - lo)
        gap = step * (tree.smallest(lo[some], hi[some], before[some] + step) - at[some])
        near = gap <= window[some]
        # the repetition begins at the earlier of the two occurrences
        found_at.append(at[some][near] - (gap[near] if step < 0 else 0))
        found_gap.append(gap[near])
    return np.concatenate(found_at), np.concatenate(found_gap)


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words of two stretches are equal, looking ever further ahead."""
    done, step, size = 0, 16, min(len(left), len(right))
    left, right = left[:size], right[:size]
    while done < size:
        differ = np.flatnonzero(left[done:done + step] != right[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return size


def find_runs(words: np.ndarray, longest_text: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period, in texts that end with a word of their own."""
    at, gap = candidate_periods(words, longest_text // MIN_POWER)
    order = np.lexsort((at, gap))
    runs, reached, period = [], 0, 0
    for b, q in zip(at[order].tolist(), gap[order].tolist(), strict=True):
        if q == period and b < reached:
            continue  # within the stretch found last
        start = b - _matching(words[:b][::-1], words[:b + q][::-1])
        reached, period = b + _matching(words[b:], words[b + q:]), q
        length = reached + q - start
        if length >= max(MIN_WORDS, MIN_POWER * q):
            runs.append((start, length, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _searched(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text; texts are laid end to end, each closed by a word of its own."""
    ends = np.cumsum([len(words) + 1 for words in texts]) - 1
    joined = np.empty(ends[-1] + 1, np.int64)
    joined[ends] = -1 - np.arange(len(texts))
    joined[np.delete(np.arange(len(joined)), ends)] = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode().indices.to_numpy()
    found = find_runs(joined, max(map(len, texts)))
    at = start = 0
    for end in ends.tolist():
        own = at
        while at < len(found) and found[at][0] < end:
            at += 1
        yield [(s - start, length, q) for s, length, q in found[own:at]]
        start = end + 1


def _result(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    keep = np.ones(len(words), bool)
    for start, length, q in runs:
        keep[start + q:start + length] = False
    named = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
    strongest = max(named, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
    kept = [words[i] for i in np.flatnonzero(keep)] if runs else words
    return named, strongest, b" ".join(kept).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text (``doc_id, text``), and the text with each told once.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, for its smallest such period, with at least 6 words and 4 periods.
    Returns ``runs`` (``start, length, period`` in words, by start and then
    period), the ``strongest`` (most periods; of equals the first), and
    ``collapsed``, the words joined by one space without those that a run
    repeats after its first period.

    A null, empty or blank text has no runs and collapses to an empty one.
    Repeated rows come back repeated.  An empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            held, first, size = [], 0, 0
            for i, text in enumerate(texts):
                held.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
                size += len(held[-1]) + 1
                if size >= CHUNK_WORDS or i + 1 == len(texts):
                    rows = [_result(words, runs) for words, runs in zip(held, _searched(held), strict=True)]
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([ids.slice(first, len(held)), *columns],
                                                     ["doc_id", "runs", "strongest", "collapsed"])
                    held, first, size = [], i + 1, 0

    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kinds = (pa.list_(run), run, pa.string())
    return docs.select(F.col("doc_id").cast("bigint"), "text").transform(map_arrow, search, RESULT)
