"""Token pieces against the tokenizer itself, and packing: nothing lost, no gaps, few sequences."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersight.llm import packing
from ordersight.llm.word_tokens import token_pieces, vocabulary_path

TEXTS = [
    None, "", " \n\t", "Hello, World's 3rd test!", "CAFÉ Café ΣΑΣ İstanbul it's we'LL", "<|endoftext|> 你好，世界 ひらがな ok",
    "\x1c a b c ՘ x₏y", "word " * 5000, "a" * 5000, "Don't " * 7 + "́", "1234 ½ ² _under_score_ 🙂🙂",
]


@pytest.mark.parametrize("capacity", [1, 7, 2048])
def test_pieces_hold_the_ids_of_the_tokenizer(spark, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    rows = [(i or None, t, "made up", 1) for i, t in enumerate([*TEXTS, TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(2)
    pieces = token_pieces(docs, vocabulary_path(), capacity).orderBy("doc_id", "piece").collect()
    for i, text, *_ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = [p for p in pieces if p.doc_id == i]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert [p.piece for p in own] == list(range(-(-len(want) // capacity)))
        assert all(p.start == p.piece * capacity and p.length == len(p.ids) // 4 for p in own)
        assert all(p.length == capacity for p in own[:-1])


def fewest(length, capacity):
    """A bound that no packing can go below: large pieces never meet, and the rest must fit beside them."""
    bounds = []
    for small in range(capacity // 2 + 1):
        alone = length > capacity - small
        large = (2 * length > capacity) & ~alone
        rest = length[(length >= small) & (2 * length <= capacity)].sum()
        room = capacity * large.sum() - length[large].sum()
        bounds.append(alone.sum() + large.sum() + max(0, -(-(rest - room) // capacity)))
    return int(max(bounds))


@pytest.mark.parametrize(("n", "most", "capacity"), [(1, 9, 9), (400, 100, 100), (3000, 60, 100), (200, 3, 100), (500, 1, 7)])
def test_every_piece_gets_a_place_without_gaps(spark, n, most, capacity):
    length = np.random.default_rng(n).integers(1, most + 1, n)
    length[n // 2 :: 3] = length[0]  # a third of the same length
    rows = [(i % 7, int(x), "made up") for i, x in enumerate(length)]
    pieces = spark.createDataFrame(rows, "doc int, length int, offset string").repartition(5)
    packed = packing.pack(pieces, capacity).collect()
    assert Counter((p.doc, p.length) for p in packed) == Counter((d, x) for d, x, _ in rows)
    end = {}
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= capacity
    assert len(end) <= fewest(length, capacity) * 1.02 + 1


def test_sequences_join_their_pieces_in_order(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    packed = packing.pack(token_pieces(docs, vocabulary_path(), 64), 64)
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    for p in packed.withColumn("sum", F.crc32("ids")).collect():
        own = joined[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)]
        assert own == p.ids and crc32(own) == p["sum"]


def test_no_rows_and_wrong_lengths(spark):
    assert packing.pack(spark.createDataFrame([], "length int"), 10).collect() == []
    with pytest.raises(Exception, match="lengths must be from 1 to 10"):
        packing.pack(spark.createDataFrame([(11,)], "length int"), 10)
