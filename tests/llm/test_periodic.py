"""Periodic runs against a plain search of every start and period.  All texts are made up for the tests."""

import random
from fractions import Fraction

import numpy as np
import pytest

from sigwatch.llm import periodic

DOCS = "doc_id bigint, text string, runs int, start string"


def runs_by_hand(words):
    """Every longest stretch with each period, kept when no smaller period fits it."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            stretch = words[start:start + length]
            if length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(rng):
    for _ in range(260):
        letters = rng.choice(["ab", "abc", "abcdefghijklmnop"])
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):  # some stretches that repeat
            unit = [rng.choice(letters) for _ in range(rng.randrange(1, 14))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[:rng.randrange(9 * len(unit))]
        yield words
    fibonacci, before = "ab", "a"
    for _ in range(9):
        fibonacci, before = fibonacci + before, fibonacci
    yield list(fibonacci)
    yield ["a"] * 300 + ["b"] + ["a"] * 5


def test_runs_equal_those_found_by_hand_alone_and_together():
    texts = list(made_up_texts(random.Random(11)))
    expected = [runs_by_hand(t) for t in texts]
    as_bytes = [[w.encode() for w in t] for t in texts]
    assert list(periodic._searched(as_bytes)) == expected
    assert [next(iter(periodic._searched([t]))) for t in as_bytes] == expected
    assert sum(map(len, expected)) > 200


@pytest.mark.parametrize("chunk", [200_000, 50])
def test_texts_are_told_once(spark, monkeypatch, chunk):
    monkeypatch.setattr(periodic, "CHUNK_WORDS", chunk)
    texts = [" ".join(t) for t in made_up_texts(random.Random(12))] + [None, "", " \n ", "x", "é é " * 30, "long text here " * 9_000]
    rows = [(i, t, 3, "x") for i, t in enumerate(texts)] * 2
    found = periodic.periodic_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for r in found:
        words = [w for w in (texts[r.doc_id] or "").replace("\n", " ").split(" ") if w]
        if len(words) < 1000:
            assert [tuple(run) for run in r.runs] == runs_by_hand(words)
        keep = np.ones(len(words), bool)
        for run in r.runs:
            keep[run.start + run.period:run.start + run.length] = False
        assert r.collapsed == " ".join(w for w, kept in zip(words, keep, strict=True) if kept)
        assert r.strongest == min(r.runs, key=lambda x: (-Fraction(x.length, x.period), x.start, x.period), default=None)
    assert periodic.periodic_runs(spark.createDataFrame([], DOCS)).count() == 0
