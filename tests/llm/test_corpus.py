"""Corpus operators against brute-force versions, round trips and odd rows.

All texts, credentials, addresses and labels here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from sigwatch.llm import embeddings, language, licenses, lines, mixing, packing, personal, quality, secret_scan, simhash
from sigwatch.llm.components import connected_components
from sigwatch.llm.jobs import default_tokenizer

DOCS = "doc_id bigint, text string, lang string, source string, key string, n int"
VOCABULARY = ("river stone lamp window garden paper silver quiet morning winter bridge harbor letter music table "
              "orange candle forest market signal pencil thunder valley copper").split()


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, ties, repeated rows, and extra columns whose names clash with inner ones."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    texts = [None, "", "  \n\t", "x", "1234 5678", base, base, base.replace("river", "brook", 1), "é" * 50, "word " * 30_000,
             sentence(rng, 3000), "same line here\nsame line here\nother " + base]
    rows = [(i, t, ["en", None, "de"][i % 3], [None, "a", "b", ""][i % 4], "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[0]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def apply_all(docs):
    model = language.train_languages(docs)
    files = docs.withColumn("path", F.col("source"))
    return {
        "personal": personal.sanitise(docs), "licenses": licenses.find_licenses(docs),
        "simhash": simhash.near_duplicates(docs), "lines": lines.drop_repeated_lines(docs),
        "quality": quality.judge_documents(docs), "language": language.identify_languages(docs, model),
        "packing": packing.pack(docs, default_tokenizer()), "mixing": mixing.mix(docs, [3, 1, 2]),
        "secrets": secret_scan.find_candidates(files),
    }


def test_odd_rows_have_one_result_each(odd):
    n = odd.count()
    for name, result in apply_all(odd).items():
        rows = result.collect()
        if name == "packing":
            assert sum(r.piece == 0 for r in rows) == n
        elif name != "secrets":
            assert len(rows) == n, name


def test_empty_tables_give_empty_results(empty):
    for name, result in apply_all(empty).items():
        assert result.count() == 0, name


def components_by_hand(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (5, None)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    whole = [(a, b) for a, b in links if b is not None]
    nodes = {n for link in whole for n in link}
    expected = components_by_hand(nodes, whole)
    assert {n: found.get(n, n) for n in nodes} == expected


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block_rows", [20_000, 5])
def test_simhash_groups_equal_all_pairs(spark, block_rows):
    """Also with tiny blocks, so that keys are split as hot ones are."""
    rng = random.Random(2)
    texts = [None, "", "One two", "ONE\x0btwo"]
    for _ in range(8):
        words = sentence(rng, 400).split()
        for _ in range(12):
            changed = list(words)
            changed[rng.randrange(len(words))] = "altered"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, block_rows=block_rows).collect()}
    prints = [simhash_by_hand(t) for t in texts]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {i: r.component_id for i, r in rows.items()} == components_by_hand(range(len(texts)), near)


@pytest.mark.parametrize("block_rows", [2_000, 7])
def test_vector_links_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    near = np.concatenate([c + 0.25 * rng.standard_normal((25, 16)) for c in centres])
    vectors = [[float(np.float32(x)) for x in v] for v in near] + [[0.0] * 16, None, [1.0] * 15 + [float("nan")], [], [1.0, None]]
    vectors += [vectors[3], vectors[3]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    rows = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table, recall=0.99999, block_rows=block_rows).collect()}
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in good}
    linked = [(i, j) for i in good for j in good if i != j and unit[i] @ unit[j] >= 0.9]
    counts = {i: sum(a == i for a, _ in linked) for i in range(len(vectors))}
    assert {i: r.n_links for i, r in rows.items()} == counts
    expected = components_by_hand(range(len(vectors)), linked)
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def line_shingles(line):
    return {line[i:i + 8] for i in range(max(1, len(line) - 7))}


def test_alike_lines_are_kept_once(spark):
    rng = random.Random(6)
    texts, expected = [], 0
    for i in range(60):
        line = sentence(rng, 25)
        near = line[:-1] + "#"
        assert len(line_shingles(line) & line_shingles(near)) >= 0.8 * len(line_shingles(line) | line_shingles(near))
        texts.append(f"{line}\n\n{sentence(rng, 25)}\nshared footer\n{near if i % 2 else line}")
        expected += 1 + (i > 0)
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id bigint, text string, line string")
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert sum(r.lines_dropped for r in rows.values()) == expected
    for i, text in enumerate(texts):
        parts = text.split("\n")
        assert rows[i].text == "\n".join(parts[:4] if i == 0 else parts[:3])


def test_lines_of_60_characters_that_differ_in_one_digit_are_kept_once(spark):
    footer = "Quarterly harbor report, edition 4 of 9, printed for members"
    docs = spark.createDataFrame([(i, footer.replace("4", str(i))) for i in range(1, 8)], "doc_id bigint, text string")
    assert len(footer) == 60
    assert {r.doc_id: r.lines_dropped for r in lines.drop_repeated_lines(docs).collect()} == {i: int(i > 1) for i in range(1, 8)}


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(re.sub(r"\D", "", v)) <= 19 and luhn(re.sub(r"\D", "", v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub(r"\D", "", v)) <= 15),
]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_places_equal_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["a.b@c.de_x@y.zz", "a@b", "@", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+12", "é🙂", " ", "\n", "x", "0" * 40, "..", "+49 30 1234567)", "7@q.rs"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(14))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal.sanitise(docs).collect():
        text = texts[row.doc_id]
        expected = [(k, m.start(), m.end()) for k, p, keep in PATTERNS for m in re.finditer(p, text) if keep(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.base] == expected, text


def test_words_that_reveal_an_address_are_hidden(spark):
    rng = random.Random(1)
    texts = [f"{sentence(rng, 12)} please ask Zebulon at zeb@example.org about {sentence(rng, 12)}" for _ in range(5)]
    texts += [f"please ask about {sentence(rng, 30)}" for _ in range(60)]
    rows = {r.doc_id: r for r in personal.sanitise(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for i in range(5):
        assert [t.value for t in rows[i].terms] == ["Zebulon"]
        assert "Zebulon" not in rows[i].sanitised and "[EMAIL]" in rows[i].sanitised and "please ask" in rows[i].sanitised
    assert all(rows[i].sanitised is None for i in range(5, 65))


def test_words_far_from_an_address_are_hidden_in_every_document(spark):
    rng = random.Random(2)
    texts = [f"Zebulon writes {sentence(rng, 40)} zeb@example.org" for _ in range(5)] + ["then Zebulon came"]
    texts += [sentence(rng, 30) for _ in range(60)]
    rows = {r.doc_id: r for r in personal.sanitise(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert all("Zebulon" in [t.value for t in rows[i].terms] for i in range(6))
    assert rows[5].sanitised == "then [TERM] came"


def test_forest_separates_secrets_from_placeholders(spark):
    rng = random.Random(3)
    hexes = "0123456789abcdef"
    texts = [f"set password={"".join(rng.choices(hexes, k=32))} now" if i % 2 else "see riverstonelampwindow and garden_paper_silver_quiet" for i in range(200)]
    files = spark.createDataFrame([(i, "app/x.py", t) for i, t in enumerate(texts)], "doc_id bigint, path string, text string")
    found = secret_scan.find_candidates(files).withColumn("label", (F.col("doc_id") % 2).cast("double"))
    model = secret_scan.train_filter(found.filter("doc_id < 100"), VOCABULARY, trees=10)
    judged = secret_scan.scan_secrets(files.filter("doc_id >= 100"), model, VOCABULARY).collect()
    assert {r.doc_id for r in judged} == set(range(100, 200))
    assert all(r.is_secret == bool(r.doc_id % 2) and texts[r.doc_id][r.start:r.end] == r.value for r in judged)


def test_short_values_after_secret_words_are_candidates(spark):
    """The credentials are made up."""
    texts = {"login with PASSWORD=hunter2. Then": ["hunter2"], '{"api_key": "Zx9!kq", "n": 1}': ["Zx9!kq"], "?token=ab12cd&page=2": ["ab12cd"],
             "Secret: 0123456789abcdef0123==": ["0123456789abcdef0123=="], "the password is long, size=large": []}
    files = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id bigint, path string, text string")
    found = secret_scan.find_candidates(files).collect()
    assert [[r.value for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_without_both_labels_every_candidate_stays(spark):
    files = spark.createDataFrame([(1, None, "key 0123456789abcdef0123"), (2, "a", None)], "doc_id bigint, path string, text string")
    found = secret_scan.find_candidates(files)
    for findings in (found.withColumn("label", F.lit(0.0)), found.limit(0).withColumn("label", F.lit(1.0))):
        assert secret_scan.train_filter(findings, VOCABULARY) is None
    row, = secret_scan.scan_secrets(files, None, VOCABULARY).collect()
    assert (row.doc_id, row.start, row.end, row.score, row.is_secret) == (1, 4, 24, 1.0, True)


def test_licence_join_equals_comparison_with_every_template():
    rng = random.Random(7)
    words = sorted({w for t in licenses.TEMPLATES for w in licenses.folded(t).split()}) + [b"other", b"words"]
    counts = {w: rng.randrange(50) for w in words}
    join = licenses.TemplateJoin(licenses.TEMPLATES, counts, 0.8)
    hits = 0
    for _ in range(4000):
        start = licenses.folded(rng.choice(list(licenses.TEMPLATES))).split()
        block = b" ".join([w for w in start if rng.random() < 0.9] + rng.choices(words, k=rng.randrange(4)))
        expected = {}
        for text, label in licenses.TEMPLATES.items():
            template = set(licenses.folded(text).split())
            share = len(template & set(block.split())) / len(template)
            if share >= 0.8 - 1e-12:
                expected[label] = max(share, expected.get(label, 0))
        assert join.labels(block) == expected
        hits += bool(expected)
    assert hits > 1000


def test_phrases_are_counted_at_their_word(spark):
    text = "Under the MIT-License; under the mit license\nCC BY NC and Apache License, Version 2.0"
    row = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (17, 4, 0, 12)
    assert row.base_labels == "apache-2,cc-by-nc,mit" and row.score == 1.0


def test_notices_over_several_lines_need_the_name_of_their_license(spark):
    texts = {
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as": "gpl",
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General\n# Public License": "lgpl",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software": "mit",
        "Released under the BSD License": "",
        "Licensed under the Educational Community License, Version 2.0": "",
        "Licensed under the Apache License, Version 1.0": "",
        "GNU General Public License " + "far apart " * 30 + "This work is licensed under the": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(docs).collect()} == dict(enumerate(texts.values()))
    row = licenses.find_licenses(docs, {}, {"blue river stone paper lamp": "own"}).first()
    assert row.labels == ""
    own = spark.createDataFrame([(1, "a blue river\nstone lamp b")], "doc_id bigint, text string")
    assert licenses.find_licenses(own, {}, {"blue river stone paper lamp": "own"}).first().labels == "own"


def test_quality_measures_by_hand():
    for text in ["a b c a b c d", "x x x x", "a b\na b\n \na b", "", "é % <|> é", "one two three four"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        full = [line for line in text.split("\n") if line.split()]
        assert quality.measures(text) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                          len(full) - len(set(full)), len(repeated))


def test_bad_host_loses_its_sound_documents(spark):
    rng = random.Random(5)
    rows = [(i, "short" if i < 45 else sentence(rng, 80), "bad") for i in range(50)]
    rows += [(100 + i, sentence(rng, 80), f"good{i % 10}") for i in range(100)]
    rows += [(300, "short", "new")]
    found = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert not any(found[i].kept for i in range(50)) and not found[49].base_failed
    assert all(found[100 + i].kept for i in range(100))
    assert found[300].host_rate < 0.95  # one failure proves little


def test_languages_on_held_out_documents(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    model = language.train_languages(docs.filter("doc_id % 4 != 0"))
    found = language.identify_languages(docs.filter("doc_id % 4 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.95 * found.count()
    assert model.predict("12 34 !") == ("und", 0.0)


def test_close_languages_have_a_machine_for_each_pair(spark):
    rng = random.Random(14)
    rows = [(lang, " ".join(rng.choice(VOCABULARY[at:at + 12]) for _ in range(30))) for at, lang in ((0, "cs"), (5, "pl"), (10, "sk")) for _ in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    three, two = language.train_languages(docs), language.train_languages(docs.filter("lang != 'sk'"))
    assert three.groups["slavic"][1].shape == (3, three.size)
    assert np.allclose(three.groups["slavic"][1][0], two.groups["slavic"][1][0], atol=0.02)
    assert sum(three.predict(text)[0] == lang for lang, text in rows) >= 115


def test_most_votes_win_and_margins_decide_ties():
    model = language.LanguageModel(4)
    x = np.array([1.0, 0, 0, 0])
    for margins, best in (([1, 1, 9], "cs"), ([-1, 9, 1], "pl"), ([1, -2, 5], "pl"), ([1, -5, 2], "sk")):
        model.groups["slavic"] = (["cs", "pl", "sk"], np.outer(margins, x), np.zeros(3))
        assert model.vote("slavic", x)[0] == best


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    rng = random.Random(15)
    rows = [("en", "the same text")] * 3000 + [("en", sentence(rng, 5)) for _ in range(60)] + [("fi", "yksi teksti")] * 500
    learned = []
    monkeypatch.setattr(language, "staged", lambda df, name: learned.append(df.persist()) or learned[0])
    monkeypatch.setattr(language, "_train_families", lambda vectors, *_: learned.append(vectors.groupBy("lang").count().collect()))
    monkeypatch.setattr(language, "_train_pairs", lambda *_: None)
    language.train_languages(spark.createDataFrame(rows, "lang string, text string"), sample=50)
    assert {r["lang"]: r["count"] for r in learned[1]} == {"en": 50, "fi": 1}


def test_packing_places_every_token_once(spark):
    rng = random.Random(12)
    texts = [sentence(rng, rng.choice([3, 40, 300, 900, 3000])) + " it's ok <|endoftext|>" for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs, default_tokenizer()).collect()
    used = {}
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        own = np.array(ids[row.start:row.start + row.length], "<u4")
        assert len(own) == row.length and row.ids_crc32 == zlib.crc32(own.tobytes())
        assert row.start == 4096 * row.piece and (row.length == 4096 or row.start + row.length == len(ids))
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(used) <= sum(r.length for r in rows) / 4096 * 1.03 + 1


def test_encoder_forgets_words_met_once(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 1000)
    monkeypatch.setattr(packing, "RECENT_WORDS", 1000, raising=False)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    encoder = packing.WordEncoder(default_tokenizer())
    for first in range(0, 10_000, 500):
        text = "it's\u00a0so  <|endoftext|> " + " ".join(f"w{n}é" for n in range(first, first + 500)) + "\n\tit's "
        assert encoder.texts([text, ""]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), b""]
    remembered = {word for kept in vars(encoder).values() if isinstance(kept, dict) for word in kept}
    assert "<|endoftext|>" in remembered and "w0é" not in remembered and len(remembered) < 2000


def test_targets_are_filled_and_shared_again():
    assert mixing.fill_targets([100, 100, 100], [3, 1, 2], 450, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.fill_targets([10, 10], [1, 1], 100, 2) == [20, 20]
    assert mixing.fill_targets([0, 10], [5, 1], 15, 2) == [0, 15]


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(10)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "c", None])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs, [3, 1, 2])
    found = {r.doc_id: r for r in mixed.collect()}
    source = {i: s for i, _, s in rows}
    for name in ("a", "b", "c", None):
        own = [r for i, r in found.items() if source[i] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    again = {r.doc_id: r for r in mixing.mix(docs.repartition(7), [3, 1, 2]).collect()}
    assert again == found
