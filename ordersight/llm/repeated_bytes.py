"""Removing long strings of bytes that occur more than once in a corpus, by sorting suffixes.

Not every suffix is sorted. Each string of ``length`` bytes has one anchor, the
place of its lowest 32-byte code, and equal strings have equal anchors. A task
sorts the suffixes that begin at the anchors, deep and shallow: multikey
quicksort orders them by their first bytes, and blind tries order the groups
that have these in common. The inner nodes of the tries are the lengths that
suffixes share ahead of the anchor; what they share before it completes the
repeated strings. Where very many strings have an anchor's bytes in common, all
their stretches of ``length`` bytes are counted over Spark instead.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm import text as tx
from ordersight.llm.storage import stored

GRAM = 32
MOST = 4000  # anchors with the same bytes beside them that one task sorts
ANCHORS = "side long, around long, doc long, place int, back int, ahead int"
REACH = "around long, back int, ahead int"
WINDOWS = "code long, around long, n long, back int, ahead int"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())


def shared(a: bytes, b: bytes, start: int = 0) -> int:
    """The length of the common beginning of two strings that agree up to ``start``."""
    low, high = start, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if a[low : low + 1] != b[low : low + 1] else low + 1


def byte_at(s: bytes, at: int) -> int:
    return s[at] if at < len(s) else -1


class BlindTrie:
    """Strings by the bytes at which they part; a path skips the bytes in between.

    An inner node is the length that its strings share and its branches by the
    next byte; a leaf lists the strings that are equal.
    """

    def __init__(self, strings: list[bytes], members: list[int], depth: int) -> None:
        self.strings, self.depth = strings, depth
        self.root: tuple | list = [members[0]]
        for i in members[1:]:
            self.insert(i)

    def insert(self, i: int) -> None:
        s, node = self.strings[i], self.root
        while isinstance(node, tuple):  # any leaf will do where no branch fits
            node = node[1].get(byte_at(s, node[0])) or next(iter(node[1].values()))
        other = self.strings[node[0]]
        same = shared(s, other, self.depth)
        if same == len(s) == len(other):
            node.append(i)
            return
        parent, key, node = None, None, self.root
        while isinstance(node, tuple) and node[0] < same:
            parent, key = node[1], byte_at(s, node[0])
            node = parent[key]
        if isinstance(node, tuple) and node[0] == same:
            node[1][byte_at(s, same)] = [i]
            return
        made = (same, {byte_at(other, same): node, byte_at(s, same): [i]})
        if parent is None:
            self.root = made
        else:
            parent[key] = made

    def groups(self) -> Iterator[tuple[int, list[int]]]:
        """Length and members of each set of strings with a common beginning, in suffix order."""
        done: list[list[int]] = []
        stack: list[tuple] = [(self.root, False)]
        while stack:
            node, ready = stack.pop()
            if isinstance(node, list):
                done.append(node)
                if len(node) > 1:
                    yield len(self.strings[node[0]]), node
            elif ready:
                kids = done[-len(node[1]) :]
                del done[-len(node[1]) :]
                done.append([i for kid in kids for i in kid])
                yield node[0], done[-1]
            else:
                stack.append((node, True))
                stack += [(node[1][byte], False) for byte in sorted(node[1], reverse=True)]


def deep_groups(strings: list[bytes], shallow: int = GRAM, step: int = 8) -> Iterator[list[int]]:
    """Groups of two or more strings with ``shallow`` bytes in common, by multikey quicksort."""
    stack = [(list(range(len(strings))), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) < 2:
            continue
        if depth >= shallow:
            yield members
            continue
        pivot = strings[members[len(members) // 2]][depth : depth + step]
        parts: tuple[list[int], list[int], list[int]] = ([], [], [])
        for i in members:
            key = strings[i][depth : depth + step]
            parts[(key >= pivot) + (key > pivot)].append(i)
        stack += [(parts[0], depth), (parts[1], depth + step), (parts[2], depth)]


def reaches(before: list[bytes], ahead: list[bytes], length: int) -> dict[int, tuple[int, int]]:
    """How far repeated strings of ``length`` bytes or more reach back and ahead of each anchor.

    ``before`` holds the bytes in front of the anchors in reverse order,
    ``ahead`` those from the anchors on. Anchors without a repeat are left out.
    """
    best: dict[int, tuple[int, int]] = {}
    for group in deep_groups(ahead):
        by_past = sorted(group, key=before.__getitem__)
        rank = {i: r for r, i in enumerate(by_past)}
        common = np.array([shared(before[a], before[b]) for a, b in zip(by_past, by_past[1:])])
        for depth, members in BlindTrie(ahead, group, GRAM).groups():
            ranks = np.sort(np.array([rank[i] for i in members]))
            gaps = np.minimum.reduceat(common[: ranks[-1]], ranks[:-1])
            most = np.maximum(np.r_[gaps, 0], np.r_[0, gaps])
            for r in np.flatnonzero(most + depth >= length):
                i = by_past[ranks[r]]
                b, a = best.get(i, (0, 0))
                best[i] = max(b, int(most[r])), max(a, depth)
    return best


def remove_repeated_strings(docs: DataFrame, length: int = 400, with_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``, read as UTF-8; other columns are
    ignored. All occurrences go, the first too, also within one text; strings
    never cross texts. Returns one row per row of ``docs``: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256``
    and, unless ``with_text`` is false, the bytes left as ``kept``. Null texts
    are empty. Repeated rows remove each other. A row without an id stays whole
    and removes nothing elsewhere. ``length`` is at least 64.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    side = length // 2

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll = tx.RollingHash()
        for b in batches:
            ids = b.column("doc").to_numpy(zero_copy_only=False)
            for first, stop, data, bounds in tx.slices(b.column("text")):
                if len(data) < length:
                    continue
                sums = roll.sums(roll.bytes[data])
                n = len(data) - GRAM + 1
                low = tx.lowest(tx.mix((sums[GRAM:] - sums[:n]) * roll.down[:n]), length - GRAM + 1)
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                long = np.flatnonzero(np.diff(bounds) >= length)
                edge[bounds[long]] += 1
                edge[bounds[long + 1] - length + 1] -= 1
                start = np.flatnonzero(np.cumsum(edge)[: len(low)] > 0)
                if not len(start):
                    continue
                at = low[start]
                head = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                place, begin = at[head], start[head]
                end = start[np.r_[head[1:], len(start)] - 1] + length
                row = np.searchsorted(bounds, place, "right") - 1
                around = roll.of(sums, begin, end) ^ tx.mix((place - begin).astype(np.uint64))
                for ok, key in (
                    (end - place >= side, lambda k: roll.of(sums, place[k], place[k] + side)),
                    (place - begin >= length - side, lambda k: ~roll.of(sums, place[k] - length + side, place[k] + GRAM)),
                ):
                    k = np.flatnonzero(ok)
                    yield tx.batch(
                        ANCHORS,
                        key(k).view(np.int64),
                        around[k].view(np.int64),
                        ids[first:stop][row[k]],
                        (place - bounds[row])[k].astype(np.int32),
                        (place - begin)[k].astype(np.int32),
                        (end - place)[k].astype(np.int32),
                    )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by side; those of one side are sorted together."""
        held: list[tuple] = []
        for b in batches:
            held += zip(*(b.column(c).to_pylist() for c in ("side", "around", "back", "n", "part")))
            if held and held[0][0] != held[-1][0]:
                last = bisect_left(held, held[-1][0], key=itemgetter(0))
                yield from decide(held[:last])
                held = held[last:]
        yield from decide(held)

    def decide(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows = list({r[1]: r for r in rows}.values())  # an anchor can come by both its sides
        if not rows:
            return
        found = reaches([r[4][: r[2]][::-1] for r in rows], [r[4][r[2] :] for r in rows], length)
        for i, (_, _, back, n, part) in enumerate(rows):
            if n > 1:
                found[i] = back, len(part) - back
        if found:
            yield tx.batch(REACH, *(pa.array(x, t) for x, t in zip(zip(*((rows[i][1], *r) for i, r in found.items())), (pa.int64(), pa.int32(), pa.int32()))))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All strings of ``length`` bytes around each anchor, and how far they reach from it."""
        roll = tx.RollingHash()
        for b in batches:
            for around, back, n, part in zip(*(b.column(c).to_pylist() for c in ("around", "back", "n", "part"))):
                codes = roll.windows(roll.bytes[np.frombuffer(part, dtype=np.uint8)], length)
                before = back - np.arange(len(codes), dtype=np.int32)
                yield tx.batch(WINDOWS, codes.view(np.int64), np.full(len(codes), around), np.full(len(codes), n), before, length - before)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc, text, spans in zip(b.column("doc").to_pylist(), b.column("text"), b.column("spans").to_pylist()):
                raw = (text.as_py() or "").encode()
                left, done, runs = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > done or not runs:
                        left.append(raw[done:start])
                        runs += 1
                    done = max(done, end)
                left.append(raw[done:])
                kept = b"".join(left)
                out.append((doc, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            if out:
                yield tx.batch(RESULT, *(pa.array(x, t) for x, t in zip(zip(*out), KINDS)))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    places = stored(docs.where("doc is not null").mapInArrow(anchors, ANCHORS), "anchors")
    sides = places.groupBy("side").agg(F.count("*").alias("rows"), (F.min("around") != F.max("around")).alias("differ"))
    sides = stored(sides.where("rows > 1"), "sides")
    contexts = (
        places.groupBy("side", "around")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc", "place", "back", "ahead")).alias("one"))
        .join(sides, "side")
        .where("n > 1 or differ")
        .select("side", "around", "n", "differ", (F.col("differ") & (F.col("rows") > MOST)).alias("many"), "one.*")
    )
    contexts = stored(contexts, "contexts")

    def parts(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("doc").agg(F.collect_list(F.struct("side", "around", "n", "place", "back", "ahead")).alias("wanted"))
        return (
            docs.join(wanted, "doc")
            .select(F.encode("text", "UTF-8").alias("raw"), F.explode("wanted").alias("w"))
            .select("w.side", "w.around", "w.back", "w.n", F.expr("substring(raw, w.place - w.back + 1, w.back + w.ahead)").alias("part"))
        )

    few = parts(contexts.where("differ and not many")).repartition("side").sortWithinPartitions("side")
    reach = contexts.where("not differ").select("around", "back", "ahead").union(few.mapInArrow(sort, REACH))
    many = contexts.where("many").dropDuplicates(["around"])  # an anchor can come by both its sides
    if not contexts.where("many").isEmpty():
        strings = stored(parts(many).mapInArrow(windows, WINDOWS), "windows")
        repeated = strings.groupBy("code").agg(F.sum("n").alias("times")).where("times > 1").select("code")
        reach = reach.union(strings.join(repeated, "code").groupBy("around").agg(F.max("back"), F.max("ahead")))
    reach = stored(reach.groupBy("around").agg(F.max("back").alias("b"), F.max("ahead").alias("a")), "reach")
    spans = (
        places.select("around", "doc", "place")
        .join(reach, "around")
        .groupBy("doc")
        .agg(F.collect_list(F.struct((F.col("place") - F.col("b")).alias("start"), (F.col("place") + F.col("a")).alias("end"))).alias("spans"))
    )
    found = docs.join(stored(spans, "spans"), "doc", "left").mapInArrow(cut, RESULT)
    return found if with_text else found.drop("kept")
