"""Filter interactions against a plain replay of every order.  All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from sigwatch.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, mask int, part string"
LABELS = "doc_id bigint, quality int, toxic int"


def replay(rows, labels):
    """Every order applied filter by filter, document by document."""
    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": any(t == text and j < i for j, t, _ in rows)}

    judged = [(i, lang, fails(i, text)) for i, text, lang in rows]
    report = {}
    for part in {lang for _, lang, _ in judged}:
        docs = [(i, f) for i, lang, f in judged if lang == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[letter] for _, f in docs) - len(gone),
                    sum(f[letter] and sum(f.values()) == 1 for _, f in docs),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
    total = Counter()
    for (part, order, step), row in report.items():
        total[part, order[step - 1]] += row[1]
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in report.items()}


def test_audit_equals_a_replay_of_every_order(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["river", "Stone", "LAMP", "w%d", "v", "a|b"]).replace("%d", str(rng.randrange(900)))
                      for _ in range(rng.choice([20, 99, 100, 150]))) for _ in range(25)]
    texts += [" ".join(f"word{i}" for i in range(n)) for n in (100, 120)] + [None, "", "é" * 9, "x\u00a0y z " * 60]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None]), 7, "x") for i in range(150)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    expected = replay([(i, t or "", lang or "") for i, t, lang, *_ in rows], {i: (q, x) for i, q, x in labels})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == 3 * 600


@pytest.mark.parametrize("rows", [[], [(1, "a", "en", 0, ""), (1, "a", "en", 0, ""), (None, "a", None, 0, "")]])
def test_empty_tables_and_repeated_rows(spark, rows):
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)).collect()
    assert len(found) == (600 if rows else 0)
    assert all(r.kept + r.removed + r.redundant <= 1 and not (r.filter_order[r.step - 1] == "E" and r.removed) for r in found)
