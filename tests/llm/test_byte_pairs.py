"""Byte-pair encoding against the tiktoken library, and the way back. All texts are made up for the test."""

import random

import tiktoken

from ordersight.llm.byte_pairs import PATTERN, encode_texts, read_ranks, vocabulary_path


def test_ids_equal_the_library_and_decode(spark):
    ranks = read_ranks(vocabulary_path())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(2)
    texts = ["".join(r.choices("abtheing  \n\t'sté€日9.!\x1c\x85", k=r.randint(0, 90))) for _ in range(400)]
    texts += ["a" * 5000, " " * 900, "", None, "<|endoftext|>", "\0 nul \0", "".join(r.choices("theinro", k=700)), "word " * 30_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "text", 1), (3, texts[3], 1)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), ranks).collect()
    assert len(got) == len(rows)
    for x in got:
        text = texts[x.doc_id] if x.doc_id is not None else "text"
        assert x.ids == library.encode_ordinary(text or "")
        assert bytes(x.decoded) == (text or "").encode()
