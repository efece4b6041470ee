"""Line, address, vector, leak and score jobs on small tables. All texts and addresses are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.llm.host_trust import judge_pages
from ordersight.llm.leakage import find_leaks
from ordersight.llm.near_vectors import near_groups
from ordersight.llm.quality import score_quality
from ordersight.llm.site_lines import drop_boilerplate
from ordersight.llm.toxicity import Grammar, INSULTS, score_toxicity



def test_boilerplate_lines(spark):
    rows = [(i, f"Home | Shop \nstory {i}\n\nend", "big", 1) for i in range(40)]
    rows += [(100 + i, "Home | Shop\nrare", s, 1) for i, s in enumerate(["small", None, None])]
    rows += [(200, None, "big", 1), (201, "", None, None), rows[0]]
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, keys int"))
    assert got.columns == ["doc_id", "text", "source", "keys", "n_dropped"]
    found = {r.doc_id: (r.text, r.n_dropped) for r in got.collect()}
    assert got.count() == len(rows)
    assert found[5] == ("story 5\n", 2)
    assert found[100] == ("Home | Shop\nrare", 0) and found[200] == (None, 0) and found[201] == ("", 0)


def test_boilerplate_of_small_sites(spark):
    """A menu on all four pages goes; two copies of a page, or a line on half of the pages, stay."""
    rows = [(i, f"Home | Menu\nstory {i}" + "\nhalf" * (i < 2), "four") for i in range(4)]
    rows += [(10, "one story\nand its end", "copied"), (11, "one story\nand its end", "copied"), (12, "", "copied")]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: t.removeprefix("Home | Menu\n") for i, t, _ in rows}
    assert drop_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_distrust_follows_long_chains(spark):
    """Each of fifteen hosts links to the next, the last to a blocked page; the chain's own targets stay allowed."""
    rows = [(i, f"http://h{i}.net/", f'<a href="{"http:" * (i % 2)}//h{i + 1}.net/x">') for i in range(15)]
    rows += [(20, "http://h15.net/", '<a href="//after.net/">'), (21, "http://after.net/", None), (22, "http://h15.net/bad/", None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_pages(frame, [("h15.net", "/bad/", "block")]).collect()}
    assert got == {i: "allow" if i == 21 else "block" for i, *_ in rows}
    assert judge_pages(frame.limit(0)).collect() == []


def test_addresses(spark):
    link = '<a href="http://bad.com/x">'
    rows = [
        (1, "HTTP://A.Example.ORG/es/x?q", None, "blocked", "example.org/es/"),
        (2, "http://example.org/en/12", "", "blocked", "example.org/en/1"),
        (3, "http://notexample.org/es/", "", "allowed", "org/"),
        (4, "http://org#x", "", None, None),
        (5, "http://bad.com/de/1", "", "blocked", "com/de/"),
        (6, "http://bad.com/other", "", "blocked", None),
        (7, "http://points.net/", link, "blocked", None),
        (8, "http://calm.net/a", "", "allowed", None),
        (9, None, link, "allowed", None),
        (10, "no scheme", None, "allowed", None),
    ]
    frame = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = {r.page_id: r for r in judge_pages(frame).collect()}
    for page, _, _, verdict, rule in rows:
        assert got[page].rule == rule
        assert verdict is None or got[page].verdict == verdict.removesuffix("ed")
    assert (got[1].host, got[1].path) == ("a.example.org", "/es/x") and (got[4].host, got[4].path) == ("org", "")
    assert (got[9].host, got[10].path) == ("", "")


def test_near_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(4)
    base = r.standard_normal((40, 16))
    vectors = np.concatenate([base, *(base[:20] + r.standard_normal((20, 16)) * s for s in (0.05, 0.12, 0.2))])
    labels = r.integers(0, 2, len(vectors))
    labels[60:80] = labels[40:60] = labels[:20]
    rows = [(int(i), v.astype(np.float32).tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    rows += [(500 + i, rows[3][1], rows[3][2]) for i in range(3)]
    odd = [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [], 1), (604, rows[0][1], None), (605, [None] + [1.0] * 15, 1), (606, [1.0, 2.0], 1)]
    unit = {i: (np.array(v, float) / np.linalg.norm(v), k) for i, v, k in rows}
    near = {i: [j for j in unit if j != i and unit[i][1] == unit[j][1] and unit[i][0] @ unit[j][0] >= 0.98] for i in unit}
    got = {x.vec_id: x for x in near_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    assert {i: got[i].n_links for i in near} == {i: len(j) for i, j in near.items()}
    assert sum(map(len, near.values())) > 20
    for i in near:
        reached, todo = {i}, [i]
        for x in todo:
            todo += [j for j in near[x] if j not in reached]
            reached.update(near[x])
        assert got[i].component_id == min(reached) and got[i].kept == (i == min(reached))
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, *_ in odd)


def test_leaks(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    items = [(i, " ".join(word() for _ in range(20)) + ". The answer is " + word() + " " + word() + ".") for i in range(12)]
    noise = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, noise(50), 1) for i in range(60)]
    docs.append((100, noise(70) + " " + items[2][1].upper() + " " + noise(200), 1))
    said = items[5][1].split()
    docs.append((101, noise(31) + " " + " ".join(w if k % 7 else w + " " + word() for k, w in enumerate(said)) + " " + noise(9), 1))
    docs.append((102, " ".join(said[:6]) + " " + noise(40), 1))
    docs += [(103, None, 1), (104, "", 1), (None, items[1][1], 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, term int")
    given = spark.createDataFrame([*items, (90, None), (91, "the"), (None, "x")], "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in find_leaks(frame, given).collect()} == {(100, 2), (101, 5)}
    assert find_leaks(frame, given.limit(0)).collect() == []
    assert find_leaks(frame.limit(0), given).collect() == []


def test_leaks_in_prose_of_common_words(spark):
    """Short items, whole or with every seventh word replaced, between sentences that use the same words."""
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(3000)]
    say = lambda n: r.choices(vocabulary, [1 / (k + 3) for k in range(3000)], k=n)
    items = [say(r.randint(8, 30)) for _ in range(300)]
    docs = []
    for i, words in enumerate(items):
        told = words if i % 2 else [w if k % 7 else "other" for k, w in enumerate(words, 1)]
        docs.append((i, " ".join(say(r.randint(0, 80)) + told + say(r.randint(0, 80)))))
    docs += [(1000 + i, " ".join(say(200))) for i in range(100)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert {(x.doc_id, x.item_id) for x in found.collect()} == {(i, i) for i in range(300)}


def test_short_items_and_scripts_without_blanks(spark):
    items = [(1, "name four red rivers"), (2, "日本で一番高い山は何ですか"), (3, "river"), (4, "red rivers")]
    docs = [
        (10, "please, Name four RED rivers now"),
        (11, "name four very red, wide rivers"),
        (12, "次の質問:日本で一番高い山は何ですか。富士山です"),
        (13, "日本の山は高い"),
        (14, "river"),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(x.doc_id, x.item_id) for x in found.collect()} == {(10, 1), (10, 4), (12, 2)}


def test_leaks_equal_brute_force(spark):
    """Every stretch of every text against every item, with few words so that many pairs are near the bound."""
    r = random.Random(11)
    vocabulary = ["".join(r.choices("abcdefghij", k=5)) for _ in range(60)]
    items = [r.choices(vocabulary, k=r.randint(2, 14)) for _ in range(40)]
    texts = []
    for i in range(80):
        told = [w for w in r.choice(items) if r.random() < 0.85]
        at = r.randint(0, len(told))
        texts.append(r.choices(vocabulary, k=r.randint(0, 30)) + told[:at] + r.choices(vocabulary, k=r.randint(0, 2)) + told[at:])

    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            old = row[:]
            for j, y in enumerate(b, 1):
                row[j] = old[j - 1] + 1 if x == y else max(old[j], row[j - 1])
        return row[-1]

    def holds(text, item):
        n = len(item)
        span, least = (n, n) if n < 5 else (n + n // 4 + 1, 0.8 * n - 1e-9)
        return any(common(text[j : j + span], item) >= least for j in range(len(text)))

    want = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if holds(t, item)}
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(x)], f"{c} long, text string") for x, c in ((texts, "doc_id"), (items, "item_id"))]
    assert {(x.doc_id, x.item_id) for x in find_leaks(*frames).collect()} == want
    assert 30 < len(want) < 3000


def labelled(spark, bad, seed):
    r = random.Random(seed)
    words = ["".join(r.choices("aeioulmnrst", k=r.randint(2, 8))) for _ in range(300)]
    texts = [r.choices(words, k=r.randint(5, 80)) for _ in range(240)]
    rows = [(i, bad(r, t) if i % 3 == 0 else " ".join(t), 9.0) for i, t in enumerate(texts)]
    rows += [(900, None, 9.0), (901, "", 9.0), (None, "text", 9.0)]
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(240)] + [(5000, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    "score, label, bad",
    [
        (score_quality, 1, lambda r, t: " ".join(w + "$%" for w in t)),
        (score_toxicity, 0, lambda r, t: " ".join([*t, "you grumbo" + r.choice("abc"), *t[:3]])),
    ],
)
def test_scores_of_held_out_texts(spark, score, label, bad):
    docs, labels = labelled(spark, bad, 8)
    got = {x.doc_id: x.score for x in score(docs, labels, F.col("doc_id") % 4 != 0).collect()}
    assert len(got) == 243 and all(0 <= s <= 1 for s in got.values())
    held_out = [i for i in range(0, 240, 4)]
    right = sum((got[i] >= 0.5) == ((i % 3 != 0) == bool(label)) for i in held_out)
    assert right >= 0.95 * len(held_out)
    assert len(score(docs, labels.limit(0), F.lit(True)).collect()) == 243


def test_clauses_are_told_apart():
    read = Grammar(INSULTS).read
    kinds = lambda text: np.flatnonzero(read(text)).tolist()
    assert kinds("What an idiot.") == [0]
    assert kinds("you are an idiot, really") == [1]
    assert kinds("she is not an idiot") == [4]
    assert kinds("he said the idiot left") == [5]
    assert kinds("They will kill time; you, they will kill") == [3]
    assert kinds("") == [] and kinds("you shall not pass") == []


@pytest.mark.parametrize("mark", ["\t", "\u00a0", "“", "‘", "’", "'", "«", "¡", "*", "[", ".", "/", "…", "—"])
def test_insults_are_found_after_any_mark(mark):
    assert Grammar(INSULTS).read(f"what{' ' if mark in chr(39) + '’' else ''}{mark}idiot{mark} it is")[0] > 0
    assert not Grammar(INSULTS).read(f"what{mark}anidiot").any()
