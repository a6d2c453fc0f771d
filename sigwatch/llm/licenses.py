"""License notices: exact phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.session import map_arrow

#: Phrases whose words must stand consecutively, and the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Words that name the license of a label, as patterns over folded words; a notice without them is another license's.
NAMES = {
    "mit": "mit (?:x11 |expat )?licen[sc]e|any person obtaining",
    "apache-2": "apache (?:software )?(?:license )?(?:version |v )?v?2",
    "gpl": "gnu general public license",
    "lgpl": "gnu (?:lesser|library) general public license",
    "agpl": "gnu affero general public license",
    "bsd": "source and binary forms",
    "mpl-2": "mozilla public license",
    "cc-by-nc": "cc by nc",
    "cc-by": "creative commons attribution(?! share ?alike| non ?commercial| no ?deriv)",
    "cc-by-sa": "creative commons attribution share ?alike",
    "unlicense": "unencumbered software",
}

#: Common notices, and the label of each.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "This work is licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it under the terms of the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License": "agpl",
    "This library is licensed under the GNU Lesser General Public License": "lgpl",
    "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

#: ASCII letters to lower case, other ASCII but digits and line breaks to spaces; the rest stays.
_FOLD = bytes(b if b >= 0x80 or b == 10 or chr(b).isalnum() else 32 for b in range(256)).lower()


def folded(text: str | None) -> bytes:
    return (text or "").encode().translate(_FOLD)


def token_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` stands in all texts; one row per word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(filter(vocabulary.__contains__, folded(text.as_py()).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         ["word", "n"])

    counted = docs.select("text").transform(map_arrow, count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}


class TemplateJoin:
    """Finds the templates of which a block of text holds at least ``threshold`` of the distinct words.

    Words are ordered from rare to common over the whole corpus.  A block
    that holds ``need`` words of a template must hold one of its
    ``size - need + 1`` rarest (prefix filter), have ``need`` words itself
    (length filter), and after the first shared word both must have enough
    words left (positional filter).  What passes is counted exactly, so
    nothing is missed.

    In a whole text, the words must stand in a run at most ``1 / threshold``
    times as long as the template, around words that match the label's
    pattern in ``names``.  A label without a pattern needs no name.
    """

    def __init__(self, templates: dict[str, str], counts: dict[bytes, int], threshold: float, names: dict[str, str] = NAMES):
        self.names = {label: re.compile(f" (?:{name})(?= )".encode()) for label, name in names.items()}
        self.spans = [math.ceil(len(folded(t).split()) / threshold - 1e-9) for t in templates]
        self.rank = {w: i for i, w in enumerate(sorted(
            {w for t in templates for w in folded(t).split()}, key=lambda w: (counts.get(w, 0), w)))}
        self.templates = []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for n, (text, label) in enumerate(templates.items()):
            words = sorted(set(folded(text).split()), key=self.rank.__getitem__)
            need = max(1, math.ceil(threshold * len(words) - 1e-9))
            self.templates.append((label, frozenset(words), need))
            for at, word in enumerate(words[:len(words) - need + 1]):
                self.prefixes.setdefault(word, []).append((n, at))
        self.rare = frozenset(self.prefixes)

    def matches(self, words: set[bytes]) -> dict[int, int]:
        """Number of every template the words match, and how many words they share."""
        if self.rare.isdisjoint(words):
            return {}
        shared = sorted(words & self.rank.keys(), key=self.rank.__getitem__)
        tried, found = set(), {}
        for j, word in enumerate(shared):
            for n, i in self.prefixes.get(word, ()):
                if n in tried:
                    continue
                tried.add(n)  # the first shared word is the rarest; later ones leave fewer words
                _, template, need = self.templates[n]
                if len(words) >= need and 1 + min(len(template) - i - 1, len(shared) - j - 1) >= need:
                    overlap = len(template & words)
                    if overlap >= need:
                        found[n] = overlap
        return found

    def labels(self, block: bytes) -> dict[str, float]:
        """Label and containment of every template the block matches."""
        found: dict[str, float] = {}
        for n, overlap in self.matches(set(block.split())).items():
            label, template, _ = self.templates[n]
            found[label] = max(found.get(label, 0.0), overlap / len(template))
        return found

    def anchors(self, n: int, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """First word and end of each place that a run matching template ``n`` must hold one of."""
        label, template, need = self.templates[n]
        if label in self.names:
            joined, at, first = b" " + b" ".join(words) + b" ", 0, 0
            for name in self.names[label].finditer(joined):
                first += joined.count(b" ", at, name.start())
                at = name.start()
                yield first, first + name[0].count(b" ")
        else:
            rarest = set(sorted(template, key=self.rank.__getitem__)[:len(template) - need + 1])
            yield from ((i, i + 1) for i, word in enumerate(words) if word in rarest)

    def notices(self, words: list[bytes]) -> dict[str, float]:
        """Label and containment of every template that a run of words in a text matches, wherever its lines break."""
        found: dict[str, float] = {}
        for n in self.matches(set(words)):
            (label, template, need), span, most = self.templates[n], self.spans[n], 0
            for first, end in self.anchors(n, words):
                for start in range(max(0, end - span), first + 1):
                    most = max(most, len(template.intersection(words[start:start + span])))
                if most == len(template):
                    break
            if most >= need:
                found[label] = max(found.get(label, 0.0), most / len(template))
        return found


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """Where each phrase's words stand consecutively: index of the first word, and the label."""
    joined, places = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        at = joined.find(phrase)
        while at >= 0:
            places.append((joined.count(b" ", 0, at), label))
            at = joined.find(phrase, at + 1)
    return places


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = 0.8, names: dict[str, str] = NAMES) -> DataFrame:
    """License notices in every whole text.

    Returns per row of ``docs`` (``doc_id, text``): ``n_words``; ``n_base``
    places of the exact ``phrases`` with their smallest and largest start in
    ``first_word`` and ``last_word`` (null without a place); ``base_labels``
    of the phrases; ``labels`` that adds those of every template of which a
    run of about its length, over one line or several, holds ``threshold`` of
    the words and the license's name (``names``); and ``score``, the highest
    containment found (1 for a phrase, 0 for nothing).  Labels are distinct,
    sorted and joined by commas.

    A null or empty text has no words and empty labels.  Repeated rows come
    back repeated.  An empty table gives an empty result.
    """
    counts = token_counts(docs, {w for t in templates for w in folded(t).split()})
    join = TemplateJoin(templates, counts, threshold, names)
    spaced = {b" " + b" ".join(folded(p).split()) + b" ": label for p, label in phrases.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = folded(text.as_py()).split()
                places = phrase_places(words, spaced)
                found = join.notices(words)
                base = {label for _, label in places}
                starts = [at for at, _ in places]
                rows.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | found.keys())),
                             1.0 if base else max(found.values(), default=0.0)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT)], schema=RESULT)

    return docs.select(F.col("doc_id").cast("bigint"), "text").transform(map_arrow, scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
