"""Grouping spelling variants: frequent words and the rare ones a letter away from them.

The words form a trie, kept as a table of edges that Spark joins with a frontier
of half-matched words, one level of branches at a time. A frontier row has used
up its one edit where its word left a branch, so from there on it must match.
Near words share at least half of their letters from one end, so each word starts
in the middle, once forwards and once backwards, where few words are left below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.storage import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "[a-zÀ-ÿ]"


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts, A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def letter(text: Column, place: Column | int) -> Column:
    """Code point of a letter, from place 1 on; 0 past the end."""
    return F.ascii(F.substring(text, place, 1))


def bit(code: Column) -> Column:
    """A letter as one of 64 bits, which some letters share."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63))


def branches(words: DataFrame, least_length: int) -> DataFrame:
    """Where the path of each word, forwards and backwards, meets a branch of the trie.

    A branch is a beginning that different letters, or a letter and an end,
    follow. Row: the word as read (``path``), ``back``, its ``n``, the ``depth`` and ``node``
    of the branch, the depth and node of the next one on the path with the letters
    that follow there, and ``own``: whether this word speaks for the edge between them.
    """
    ways = F.array(*(F.struct(p.alias("path"), F.lit(b).alias("back")) for p, b in ((F.col("word"), False), (F.reverse("word"), True))))
    paths = words.select("n", F.inline(ways))
    # Shorter beginnings than near words can share from one end need no node.
    depths = F.sequence(F.lit(max(0, (least_length - 2) // 2)), F.char_length("path"))
    paths = paths.select("path", "back", "n", F.explode(depths).alias("depth"))
    paths = paths.withColumn("node", F.xxhash64("back", F.substring("path", F.lit(1), F.col("depth"))))
    follows, name = letter(F.col("path"), F.col("depth") + 1), F.xxhash64("path")
    nodes = paths.groupBy("node").agg(F.min(follows).alias("low"), F.max(follows).alias("high"), F.min(name).alias("speaker"), F.bit_or(bit(follows)).alias("letters"))
    onward = Window.partitionBy("path", "back").orderBy("depth")
    return paths.join(nodes.where("low < high").select("node", "speaker", "letters"), "node").select(
        "path", "back", "n", "depth", "node",
        F.lead("depth").over(onward).alias("next_depth"),
        F.lead("node").over(onward).alias("next_node"),
        F.lead("letters").over(onward).alias("next_letters"),
        (F.lead("speaker").over(onward) == name).alias("own"),
    )


def near_words(words: DataFrame, least_length: int = 1) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has ``word``, different in every row and of ``least_length`` letters
    or more, and ``n``. Returns ``word``, ``near`` and ``near_n``, each pair both ways.
    """
    trie = stored(branches(words, least_length), "word-branches")
    end = F.col("next_node").isNull()
    edges = trie.where(end | F.col("own")).select(
        "node",
        F.substring("path", F.col("depth") + 1, F.coalesce("next_depth", F.char_length("path")) - F.col("depth")).alias("label"),
        F.col("next_node").alias("child"),
        F.col("next_letters").alias("letters"),
        F.when(end, F.col("path")).alias("near"),
        F.col("n").alias("near_n"),
    )
    edges = edges.withColumn("first", letter(F.col("label"), 1)).withColumn("others", F.substring("label", 2, 1 << 30))

    def matches(rest: str, label: str) -> Column:
        """Whether an edge takes the word on: to its end if the edge ends a word, else to a branch for its next letter."""
        known = bit(letter(F.col(rest), F.char_length(label) + 1)).bitwiseAND(F.col("letters")) != 0
        return F.startswith(rest, label) & F.coalesce(known, F.octet_length(rest) == F.octet_length(label))

    def onward(rest: str, label: str) -> Column:
        return F.substring(rest, F.char_length(label) + 1, F.lit(1 << 30))

    start = trie.where(F.col("depth") >= F.floor((F.char_length("path") - 1) / 2)).select(
        "path", "back", "node", F.substring("path", F.col("depth") + 1, F.lit(1 << 30)).alias("rest")
    )
    start = start.withColumn("after", F.substring("rest", 2, 1 << 30)).withColumn("next", letter(F.col("rest"), 1))
    edits = {
        "replaced": (F.col("next") > 0) & (F.col("first") > 0) & matches("after", "others"),
        "inserted": (F.col("first") > 0) & matches("rest", "others"),
        "deleted": (F.col("next") > 0) & matches("after", "label"),
    }
    left = [F.when(edits[e], onward(*by)) for e, by in (("replaced", ("after", "others")), ("inserted", ("rest", "others")), ("deleted", ("after", "label")))]
    state = ["path", "back", F.col("child").alias("node"), "near", "near_n"]
    frontier = start.join(edges, "node").where((F.col("next") != F.col("first")) & reduce(Column.__or__, edits.values()))
    frontier = frontier.select(*state, F.explode(F.array_compact(F.array(*left))).alias("rest"))
    levels = []
    while True:
        levels.append(stored(frontier, "word-frontier"))
        unfinished = levels[-1].where("node is not null").select("path", "back", "node", "rest", letter(F.col("rest"), 1).alias("first"))
        if unfinished.isEmpty():
            break
        frontier = unfinished.join(edges, ["node", "first"]).where(matches("rest", "label"))
        frontier = frontier.select(*state, onward("rest", "label").alias("rest"))
    found = reduce(DataFrame.union, levels).where("near is not null")
    forwards = [F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(name) for c, name in (("path", "word"), ("near", "near"))]
    # Nodes are told apart by 64-bit codes, so a pair is looked at once more.
    return found.select(*forwards, "near_n").distinct().where(F.levenshtein("word", "near", 1) == 1)


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: ``word`` and ``root``, from ``word`` and ``form``."""
    further = forms.select(F.col("word").alias("root"), F.col("form").alias("further"))
    moving, settled = forms.select("word", F.col("form").alias("root")), []
    while not moving.isEmpty():
        found = stored(moving.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNull().alias("last")), "word-roots")
        settled.append(found.where("last").select("word", "root"))
        moving = found.where("not last").select("word", "root")
    return reduce(DataFrame.union, settled, moving)


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group words with the more frequent words that they probably stand for.

    ``docs`` has ``text``; other columns are ignored. Words are the maximal runs of
    Latin letters (A to Z and U+00C0 to U+00FF) with ``least_length`` letters and
    ``least_count`` occurrences or more. Returns one row per word: ``word``, ``form``
    (the most frequent word one letter away, the first in code-point order among
    equals, if ``ratio`` times as frequent; else null), ``root`` (the last word that
    forms lead to, or the word itself), ``n``, ``n_near`` (how many words are one
    letter away) and ``form_n``. Null and empty texts hold no words, repeated rows
    count each, and no texts give no rows. The work for a word grows with the
    square of its length.
    """
    words = stored(count_words(docs, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words, least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    linked = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    return linked.join(roots(linked.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
