"""Disclosure by terms against a plain count over all documents.  All names and addresses are made up for the tests."""

import math
import random

from sigwatch.llm import personal


def test_disclosure_equals_a_plain_count(spark):
    rng = random.Random(14)
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    people = {f"p{i}@example.org": f"Name{chr(97 + i)}" for i in range(8)}
    texts = []
    for _ in range(400):
        text = [rng.choice(words) for _ in range(25)]
        if rng.random() < 0.2:
            address, name = rng.choice(sorted(people.items()))
            text += [address] + ([name] if rng.random() < 0.9 else [])
        elif rng.random() < 0.03:
            text.append(rng.choice(sorted(people.values())))
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal.staged(docs.withColumn("base", personal.personal_spans(docs["text"])), "test-personal")
    got = {r.term: r.disclosure for r in personal.revealing_terms(found, 0.6, 3).collect()}
    told = [(set(w for w in t.lower().split() if "@" not in w), {w for w in t.split() if "@" in w}) for t in texts]
    expected = {}
    for entity in people:
        with_entity = sum(entity in e for _, e in told)
        for term in set().union(*(w for w, _ in told)):
            with_term, both = sum(term in w for w, _ in told), sum(term in w and entity in e for w, e in told)
            if min(with_entity, both) >= 3:
                share = math.log(both * len(texts) / with_entity / with_term) / math.log((len(texts) + 1) / with_entity)
                if share >= 0.6:
                    expected[term] = max(expected.get(term, 0), min(share, 1))
    assert len(expected) >= 6 and got.keys() == expected.keys()
    assert all(abs(got[t] - expected[t]) < 1e-9 for t in expected)


def test_copies_prove_nothing_and_rows_without_an_id_lose_their_terms(spark):
    rng = random.Random(2)
    filler = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(40)]
    rows = [(i, f"{filler[0]} Quillon q@example.org v{i}") for i in range(6)]  # one letter, six times
    rows += [(10 + i, f"{filler[i]} Zebulon z@example.org") for i in range(1, 5)]
    rows += [(50 + i, f) for i, f in enumerate(filler[5:])] + [(None, "ask Zebulon"), (None, "ask Quillon")]
    found = personal.sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.sanitised is not None for r in found if r.doc_id is None) == [False, True]
    assert all("Quillon" in r.sanitised for r in found if r.doc_id is not None and r.doc_id < 6)
    assert all("Zebulon" not in r.sanitised for r in found if r.doc_id in range(11, 15))
