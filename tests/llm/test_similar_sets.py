"""Shingle-set groups against a comparison of all pairs. All texts are made up for the test."""

import random

import numpy as np
import pytest

from ordersight.llm import similar_sets as ss

SCHEMA = "doc_id long, text string, n int, keys string, component long"


def shingle_set(text):
    w = [x.lower() for x in (text or "").encode().split()]
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(ss, "WIDESPREAD", 30 if seed == 1 else 3)
    r = random.Random(seed)
    vocabulary = [f"{c}{k}" for c in "abÉ" for k in range(60)]
    passage = r.choices(vocabulary, k=30)
    texts = [None, "", " \t", "one two", "One  two", "one two three"]
    for _ in range(45):
        words = r.choices(vocabulary, k=r.choice([3, 6, 9, 12, 14, 16, 18, 25, 60, 200]))
        if r.random() < 0.5:
            words += passage
        texts.append(" ".join(words))
        for _ in range(r.randint(0, 5)):  # chains of edits, near the bound
            words = list(words)
            for _ in range(r.randint(0, max(1, len(words) // 60))):
                at = r.randrange(len(words))
                words[at : at + r.randint(0, 1)] = [r.choice(vocabulary)]
            texts.append(" ".join(words if r.random() < 0.8 else [w.upper().replace("É", "É") for w in words]))
    rows = [(i, t, 1, "k", 2) for i, t in zip(r.sample(range(5000), len(texts)), texts)]
    sets = {i: shingle_set(t) for i, t, *_ in rows}
    ids = sorted(sets)
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    want = components(ids, linked)
    frame = spark.createDataFrame([*rows, rows[9], (None, texts[9], None, None, None)], SCHEMA).repartition(4)
    got = ss.similar_groups(frame).collect()
    assert len(got) == len(rows) + 2
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in got} == {(i, len(sets[i]), want[i]) for i in ids} | {(None, len(sets[rows[9][0]]), None)}
    assert len(linked) > 30


def test_sketch_never_hides_a_link():
    r = np.random.default_rng(3)
    for _ in range(300):
        codes = np.unique(r.integers(0, 2**63, r.integers(1, 400)).astype(np.uint64))
        other = np.unique(np.r_[codes[r.random(len(codes)) < 0.93], r.integers(0, 2**63, 1 + len(codes) // 20).astype(np.uint64)])
        bits = [ss.sketch(np.zeros(len(c), int), c, np.array([len(c)]))[0] for c in (codes, other)]
        both = len(np.intersect1d(codes, other))
        if 9 * both >= 4 * (len(codes) + len(other)):
            assert ss.may_link(len(codes), bits[0], len(other), bits[1])


def test_no_rows(spark):
    assert ss.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
