"""Line dedup: links against all pairs, rows that share an id, and long texts.  All lines are made up for the tests."""

import random
import time

import numpy as np

from sigwatch.llm import lines
from sigwatch.llm.components import connected_components


def shingles(line):
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}


def test_links_reach_nearly_all_pairs_that_are_alike(spark, monkeypatch):
    """Also for groups too large to sift pair by pair."""
    rng = random.Random(21)
    words = ["harbor", "lamp", "silver", "quiet", "stone", "river", "pencil", "copper", "valley", "winter", "of", "the"]
    made = set()
    for _ in range(150):
        line = list(" ".join(rng.choice(words) for _ in range(rng.randrange(4, 16))))
        for _ in range(4):
            made.add("".join(line))
            line[rng.randrange(len(line))] = rng.choice("xyz0")
    made = sorted(made)
    sets = [shingles(line) for line in made]
    alike = [(i, j) for i in range(len(made)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, "\n".join(made[i::40])) for i in range(40)], "doc_id bigint, text string")
    for large in (lines.LARGE_GROUP, 1):
        monkeypatch.setattr(lines, "LARGE_GROUP", large)
        found = {r.node: r.component for r in connected_components(lines.similar_lines(docs)).collect()}
        root = [found.get(lines.line_id(line), lines.line_id(line)) for line in made]
        assert len(alike) > 200 and sum(root[i] == root[j] for i, j in alike) >= 0.98 * len(alike)
        linked = {r for r in found.values()}
        assert all(any(root[i] == root[j] for i, j in alike if r in (root[i], root[j])) for r in linked)


def test_pairs_of_many_groups_are_those_of_brute_force():
    """Groups hold the same lines in part, and lines that repeat a shingle; no pair crosses groups."""
    rng = random.Random(4)
    base = ["a quiet river runs under the old stone bridge and past the copper harbor in winter", "lamp lamp lamp lamp lamp lamp", "abc", "", "\u00e9t\u00e9 \U0001f600 " * 6]
    groups = []
    for n in [2, 24, 3, 7, 2, 12]:
        made = [list(rng.choice(base)) for _ in range(n)]
        for line in made:
            if line and rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice("xyz")
        groups.append(["".join(line) for line in made])
    left, right = lines.similar_pairs([line for group in groups for line in group], [len(group) for group in groups], 0.8)
    expected, first = set(), 0
    for group in groups:
        sets = [shingles(line) for line in group]
        expected |= {(first + i, first + j) for j in range(len(group)) for i in range(j)
                     if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
        first += len(group)
    assert len(expected) > 15 and len(left) == len(expected) and set(zip(left.tolist(), right.tolist(), strict=True)) == expected


def test_lines_like_no_other_are_set_aside_early(spark, monkeypatch):
    """Only lines that repeat, or resemble another, are grouped and joined with their places."""
    sizes, staged = {}, lines.staged

    def counted(df, name):
        table = staged(df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(lines, "staged", counted)
    near = "the harbor office opens at nine in the morning and closes at five in the afternoon"
    rows = [(i, f"{i * 7919:x} stands alone {i * 104729:x}\n \t\r") for i in range(50)]
    rows += [(50, near), (51, near + "."), (52, "said twice in all\nsaid twice in all")]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: found[i].text for i in range(50)} == dict(rows[:50])
    assert [found[i].text for i in (50, 51, 52)] == [near, "", "said twice in all"]
    assert sizes["line-places"] == 54 and sizes["lines"] == 3


def test_rows_that_share_an_id_keep_the_lines_only_they_have(spark):
    rows = [(1, "first of its kind\na common line"), (1, "second of its kind\nthird thing that nobody else says"), (2, "a common line")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [*rows[:2], (2, "")]


def test_time_grows_with_the_number_of_lines(spark):
    rows = [(1, "the very same line\n" * 100_000 + "the end"), (2, None)]
    start = time.monotonic()
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].lines_dropped == 99_999 and found[1].text == "the very same line\nthe end" and found[2].text is None
    assert time.monotonic() - start < 60


def test_unlike_lines_leave_a_large_group():
    """Only the two lines with nearly the same signature need their texts compared."""
    sketches = np.random.default_rng(3).integers(0, 256, (2_000, 24)).astype(np.uint8)
    sketches[1_500] = sketches[20]
    sketches[1_500, :5] += 1
    sets = lines._promising(np.zeros(2_000, np.int64), sketches, np.full(2_000, 80))
    assert list(np.flatnonzero(sets >= 0)) == [20, 1_500] and sets[20] == sets[1_500]
