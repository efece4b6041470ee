"""Spelling variants against a comparison of all pairs. All words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from ordersight.llm.spellings import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, path string"


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, length, count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= length and k >= count}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize(("seed", "length", "count", "ratio"), [(1, 7, 2, 10), (2, 3, 1, 2), (3, 1, 1, 3)])
def test_equals_all_pairs(spark, seed, length, count, ratio):
    r = random.Random(seed)
    words = ["".join(r.choices("abÉé", k=r.randint(length, length + 5))) for _ in range(25)]
    for w in list(words):  # errors anywhere, and errors of errors
        for _ in range(4):
            at = r.randrange(len(w) + 1)
            w = w[:at] + r.choice(["", "a", "Z", "ÿ"]) + w[at + r.randint(0, 1) :]
            words.append(w)
    texts = [None, "", " 12 ", "Straße’Ünïcode", "x" * 3000 + " " + "x" * 2999 + " " + "x" * 3000]
    texts += [r.choice([" ", ", ", "1"]).join(r.choices(words, weights=[1 + 400 // (i + 1) for i in range(len(words))], k=300)) for _ in range(12)]
    frame = spark.createDataFrame([(i % 9 or None, t, "w", 1, None) for i, t in enumerate([*texts, texts[-1]])], SCHEMA)
    got = [tuple(x) for x in spelling_variants(frame.repartition(3), length, count, ratio).collect()]
    want = expected([*texts, texts[-1]], length, count, ratio)
    assert len(got) == len(want) and set(got) == want
    assert any(g[1] and g[2] != g[1] for g in got) or ratio == 10


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
