"""Vector codes against Lloyd's rounds that compare every entry. All vectors are made up for the test."""

import hashlib

import numpy as np
import pytest

from ordersight.llm import jobs
from ordersight.llm.code_books import code_vectors

SCHEMA = "vec_id long, embedding array<float>, label string, code string"


def plain(vectors, parts, size, rounds):
    """Codes, errors and entries; ``vectors`` are in order of their ids."""
    cells = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = cells[:size].swapaxes(0, 1).copy()

    def nearest():
        gaps = ((cells[:, :, None] - books[None]) ** 2).sum(-1)
        return gaps.argmin(-1), gaps.min(-1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for part, entry in np.ndindex(*books.shape[:2]):
            own = cells[chosen[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(0) // len(own)
    chosen, error = nearest()
    return ["".join(f"{e:02x}" for e in row) for row in chosen], error.sum(1).tolist(), books


@pytest.mark.parametrize(("n", "values"), [(3, None), (300, None), (400, [-0.25, 0.0, 0.25])])
def test_equals_full_scans(spark, n, values):
    r = np.random.default_rng(n)
    vectors = r.choice(values, (n, 16)) if values else r.normal(0, 0.3, (n, 16))  # few values: many ties
    vectors[n // 2 :] = vectors[: n - n // 2]
    rows = [(10 * i, v.tolist(), f"l{i % 3}" if i % 4 else None, "x") for i, v in enumerate(vectors)]
    odd = [None, [None] * 16, [float("nan")] * 16, [float("inf"), *[0.0] * 15], [0.5] * 8, []]
    frame = spark.createDataFrame([*rows, *((-i - 1 if i < 4 else 9 * 10**6 + i, v, None, None) for i, v in enumerate(odd))], SCHEMA)
    coded, books = code_vectors(frame.repartition(4), parts=8, size=16)
    codes, errors, entries = plain(vectors, 8, 16, 6)
    assert sorted((x.vec_id, x.label, x.code, x.error) for x in coded.select("*").collect() if x.label) == sorted(
        (i, label, c, e) for (i, _, label, _), c, e in zip(rows, codes, errors) if label
    )
    assert coded.count() == n and (books.entries == entries).all()
    assert books.digest() == hashlib.sha256(",".join(map(str, entries.ravel())).encode()).hexdigest()


def test_labels_share_their_error(spark, tmp_path):
    rows = [(i, [0.1 * i] * 8, label, None) for i, label in enumerate(["a", None, "a", None, "b"] * 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.vector_codes(spark, str(tmp_path)).collect()
    label = {i: name for i, _, name, _ in rows}
    assert len(found) == 25
    for x in found:
        assert x.label_error == sum(y.error for y in found if label[y.vec_id] == label[x.vec_id])


def test_no_vectors(spark):
    coded, books = code_vectors(spark.createDataFrame([(1, None, "a", None)], SCHEMA))
    assert coded.collect() == [] and coded.columns == ["vec_id", "label", "code", "error"] and books.entries.size == 0
