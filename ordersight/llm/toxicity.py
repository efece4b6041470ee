"""Scoring toxic language by clauses, with a grammar of weighted finite-state transducers.

A first step reads words as symbols: insult, threat, target, negation, reported
speech or none of these. Transducers for each of these ideas then rewrite the
symbols of a clause, so that "you are an idiot" weighs more than "idiot", and
"not an idiot" or "they called him an idiot" can weigh less. They are composed
into one machine. Its word list is the given one and what labelled texts teach;
how much each kind of clause weighs is learned from these too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm import text as tx
from ordersight.llm.training import labelled_sample

SCORES = "doc_id long, score double, clauses int"

#: English words (a pattern that ends in a blank is a whole word, others begin a word) and their weights.
INSULTS = {f"{w} ": 3.0 for w in "idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting trash imbecile".split()}
#: Words by which a clause threatens.
THREATS = {f"{w} ": 2.0 for w in "kill murder hurt destroy stab shoot".split()}
#: Whom an insult or a threat can be aimed at.
TARGETS = set("you your yourself u he she him her they them du dich ihr sie tu te toi vous usted ustedes".split())
NEGATIONS = set("not no never isn't aren't wasn't don't nicht kein keine nie pas jamais ni nunca".split())
REPORTS = set("said says called wrote quoted reported claimed sagte schrieb dit écrit dijo escribió".split())

#: What the machine makes of a clause's words.
KINDS = ("insult", "aimed insult", "threat", "aimed threat", "negated", "reported")
PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT = ".ITUNR"


class Transducer:
    """Reads one symbol at a time and writes one; states are numbers from 0.

    ``moves`` gives (next state, symbol written) by state and symbol; a symbol
    without a move is copied and leads to ``other`` of the state.
    """

    def __init__(self, moves: dict[tuple[int, str], tuple[int, str]], other: dict[int, int]) -> None:
        self.moves, self.other = moves, other

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.moves.get((state, symbol)) or (self.other.get(state, 0), symbol)

    def then(self, following: Transducer, alphabet: str) -> Transducer:
        """The machine that feeds what this one writes to ``following``."""
        number, moves, todo = {(0, 0): 0}, {}, [(0, 0)]
        for a, b in todo:
            for symbol in alphabet:
                a2, written = self.step(a, symbol)
                b2, written = following.step(b, written)
                if (a2, b2) not in number:
                    number[a2, b2] = len(number)
                    todo.append((a2, b2))
                moves[number[a, b], symbol] = number[a2, b2], written
        return Transducer(moves, {})


def grammar() -> Transducer:
    """Negation reaches three words ahead, reported speech and targets to the end of the clause."""
    negation = Transducer(
        {(s, NEGATION): (1, PLAIN) for s in range(4)} | {(s, x): (0, "n") for s in (1, 2, 3) for x in (INSULT, THREAT)},
        {0: 0, 1: 2, 2: 3, 3: 0},
    )
    report = Transducer({(0, REPORT): (1, PLAIN), (1, INSULT): (1, "r"), (1, THREAT): (1, "r")}, {1: 1})
    aim = Transducer({(0, TARGET): (1, PLAIN), (1, INSULT): (1, "i"), (1, THREAT): (1, "t")}, {1: 1})
    alphabet = PLAIN + INSULT + THREAT + TARGET + NEGATION + REPORT
    return negation.then(report, alphabet).then(aim, alphabet)


WRITTEN = {INSULT: 0, "i": 1, THREAT: 2, "t": 3, "n": 4, "r": 5}
WORD = re.compile(r"\w+(?:['’]\w+)*")  # quotes around a word are not part of it
CLAUSE = re.compile(r"[.,;:!?\n()]")


class Grammar:
    """The machine with its word lists, ready to read texts."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.machine, self.insults = grammar(), insults
        self.find = ahocorasick.Automaton()
        for pattern in {*insults, *THREATS}:
            self.find.add_word(pattern.rstrip(" "), len(pattern.rstrip(" ")))
        self.find.make_automaton()

    def weigh(self, lexicon: dict[str, float], word: str) -> float:
        found = [lexicon[p] for p in (word + " ", *(word[:k] for k in range(3, len(word) + 1))) if p in lexicon]
        return max(found, default=0.0)

    def read(self, text: str) -> np.ndarray:
        """The weights found in a text, summed by kind of clause."""
        total, done = np.zeros(len(KINDS)), 0
        text = " " + text.lower() + "\n"
        for end, size in self.find.iter(text):
            before = text[end - size]
            if end < done or before.isalnum() or before == "_":  # read already, or within a word
                continue
            start = max(done, *(text.rfind(c, 0, end) + 1 for c in ".,;:!?\n()"))
            stop = CLAUSE.search(text, end + 1)
            done = stop.start() if stop else len(text)
            state = 0
            for word in WORD.findall(text, start, done):
                weight, symbol = self.weigh(self.insults, word), INSULT
                if not weight:
                    weight, symbol = self.weigh(THREATS, word), THREAT
                if not weight:
                    symbol = TARGET if word in TARGETS else NEGATION if word in NEGATIONS else REPORT if word in REPORTS else PLAIN
                state, written = self.machine.step(state, symbol)
                if weight:
                    total[WRITTEN[written]] += weight
        return total


def learn_insults(sample: DataFrame, most: int = 500) -> dict[str, float]:
    """Words and beginnings of words that mark toxic texts, with their log odds.

    A pattern needs a hundredth of the toxic texts, and four at least, and must
    be twenty times as frequent in them as in others. Of patterns that begin
    alike, the shortest that is as telling stays. At most ``most`` are kept.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"(?:[^\p{L}\p{N}'’]|(?<![\p{L}\p{N}])['’]|['’](?![\p{L}\p{N}]))+"))
    parts = F.flatten(F.transform(words, lambda w: F.array(F.concat(w, F.lit(" ")), *(F.substring(w, 1, k) for k in (4, 5, 6)))))
    parts = F.filter(F.array_distinct(parts), lambda p: F.length(p) >= 4)
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    found = (
        sample.select("label", F.explode(parts).alias("pattern"))
        .groupBy("pattern")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .where(F.col("bad") >= max(4, bad / 100))
        .withColumn("odds", odds)
        .where(F.col("odds") >= 3)
        .orderBy(F.desc("bad"), "pattern")
        .limit(most)
        .collect()
    )
    kept: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r["pattern"].strip()), r["pattern"])):
        if not any(r["pattern"].startswith(p) and w >= r["odds"] - 1 for p, w in kept.items()):
            kept[r["pattern"]] = r["odds"]
    return kept


def fit_weights(x: np.ndarray, y: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, pulled towards weights that suit plain English; the constant is last."""
    start = np.array([1.0, 1.5, 0.5, 1.5, 0.2, 0.3, -3.0])
    x, w = np.c_[x, np.ones(len(x))], start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - start)
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + pull * np.eye(len(w)), slope)
        w[:-1] = np.maximum(w[:-1], 0.0)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = 12_000) -> DataFrame:
    """The probability that each text is toxic: ``doc_id``, ``score`` and ``clauses``, one row per row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 is toxic); only labels of ids for
    which ``learn_from`` holds are used, and about ``most`` of them at most.
    ``clauses`` is the number of kinds of clauses found. Only the text counts.
    Null and empty texts get the score of a text without any such clause.
    """
    sample = labelled_sample(docs, labels, "toxic", learn_from, most).cache()
    insults = INSULTS | learn_insults(sample)

    def damped(texts: list[str | None]) -> np.ndarray:
        reader = Grammar(insults)
        return np.log1p(np.array([reader.read(t or "") for t in texts]).reshape(-1, len(KINDS)))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            counts = Counter(zip(map(tuple, damped(f["text"].tolist()).round(3).tolist()), f["label"].tolist()))
            yield pd.DataFrame([(list(x), y, n) for (x, y), n in counts.items()], columns=["x", "label", "n"])

    rows = sample.mapInPandas(measure, "x array<double>, label int, n long").collect()
    sample.unpersist()
    times = [r["n"] for r in rows]
    x = np.repeat(np.array([r["x"] for r in rows]).reshape(-1, len(KINDS)), times, axis=0)
    weights = fit_weights(x, np.repeat([r["label"] for r in rows], times))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Grammar(insults)
        for b in batches:
            x = np.log1p(np.array([reader.read(t or "") for t in b.column("text").to_pylist()]).reshape(-1, len(KINDS)))
            yield tx.batch(SCORES, b.column("doc_id"), 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))), (x > 0).sum(axis=1).astype(np.int32))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORES)
