"""Removal of repeated passages against brute-force versions. All texts are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from ordersight.llm import repeated_bytes
from ordersight.llm.repeated_bytes import BlindTrie, reaches, remove_repeated_strings
from ordersight.llm.repeated_words import remove_repeated_passages

SCHEMA = "doc_id long, text string, doc int, keys string, kept int"


def corpus(seed, n=60):
    """Texts that share passages, with copies, edits, periodic runs, odd spaces, nulls and repeated rows."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(r.choices(vocabulary, k=r.randint(5, 90))) for _ in range(8)]
    texts = []
    for _ in range(n):
        parts = [" ".join(r.choices(vocabulary, k=r.randint(0, 60))) for _ in range(r.randint(1, 3))]
        for p in r.sample(passages, r.randint(0, 3)):
            parts.insert(r.randint(0, len(parts)), p)
        texts.append(r.choice([" ", "\n", "\t ", " "]).join(parts))
    for t in list(texts[:15]):
        at = r.randint(0, len(t))
        texts.append(t[:at] + r.choice(["", "x", " new words "]) + t[at:])
    texts += ["a" * 900, "b" * 399, "b" * 399, "ab " * 300, "", None, "  \n "]
    ids = r.sample(range(1000), len(texts))
    rows = [(i, t, 1, "k", 2) for i, t in zip(ids, texts)]
    return rows + [rows[3], rows[3], (None, texts[0], None, None, None)]


def sha(b):
    return hashlib.sha256(b).hexdigest()


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rows = corpus(seed)
    least = {}
    for i, t, *_ in rows:
        w = (t or "").encode().split()
        for k in range(len(w) - 12 if i is not None else 0):
            key = tuple(w[k : k + 13])
            least[key] = min(i, least.get(key, i))
    want = []
    for i, t, *_ in rows:
        w = (t or "").encode().split()
        gone = set()
        for k in range(len(w) - 12 if i is not None else 0):
            if least[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want.append((i, len(w), len(gone), sha(kept), kept.decode()))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    order = lambda x: str(tuple(x))
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert sum(w[2] for w in want) > 500


@pytest.mark.parametrize("seed, length, most", [(1, 400, 4000), (2, 400, 4000), (3, 64, 4000), (4, 101, 4000), (3, 64, 4), (2, 400, 2)])
def test_repeated_strings(spark, monkeypatch, seed, length, most):
    monkeypatch.setattr(repeated_bytes, "MOST", most)
    rows = corpus(seed)
    count = defaultdict(int)
    raws = [(t or "").encode() for _, t, *_ in rows]
    for (i, *_), raw in zip(rows, raws):
        for k in range(len(raw) - length + 1 if i is not None else 0):
            count[raw[k : k + length]] += 1
    want = []
    for (i, *_), raw in zip(rows, raws):
        gone = bytearray(len(raw) + 1)
        for k in range(len(raw) - length + 1 if i is not None else 0):
            if count[raw[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(gone[k] and not gone[k - 1] for k in range(len(raw)))
        want.append((i, len(raw), len(raw) - len(kept), runs, sha(kept), kept))
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [(*r[:5], bytes(r[5])) for r in remove_repeated_strings(frame, length).collect()]
    order = lambda x: str(tuple(x))
    assert sorted(got, key=order) == sorted(want, key=order)
    assert sum(w[2] for w in want) > 500


def test_one_string_in_ever_new_surroundings_is_not_sorted_in_one_task(spark, monkeypatch):
    def bounded(before, ahead, length):
        assert len(ahead) < 300
        return reaches(before, ahead, length)

    monkeypatch.setattr(repeated_bytes, "MOST", 100, raising=False)
    monkeypatch.setattr(repeated_bytes, "reaches", bounded)
    r = random.Random(9)
    letters = lambda n: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    common, same = letters(380), letters(40)
    rows = [(i, (letters(100) + "-" if i > 1 else f"{i}" + same) + common + f"{i:04}" + letters(100)) for i in range(400)]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 400).collect()
    assert {x.doc_id: x.n_removed for x in got if x.n_removed} == {0: 423, 1: 423}


def test_trie_groups_hold_common_beginnings():
    r = random.Random(5)
    strings = ["".join(r.choices("ab", k=r.randint(0, 9))).encode() for _ in range(80)]
    trie = BlindTrie(strings, list(range(80)), 0)
    groups = list(trie.groups())
    for depth, members in groups:
        assert len({strings[i][:depth] for i in members}) == 1
    assert [strings[i] for i in max(groups, key=lambda g: len(g[1]))[1]] == sorted(strings)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_no_rows(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).collect() == []
