"""Removal of rows that repeat or have no id. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_repeated_rows_and_rows_without_an_id(spark, tmp_path):
    r = random.Random(2)
    say = lambda: " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(60))
    one, two, three, leak = say(), say(), say(), say()
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (None, leak), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    order = lambda rows: sorted(map(str, map(tuple, rows)))
    assert order(kept.collect()) == order([(1, one), (2, two), (None, three), (None, leak), (3, None), (4, None)])
    left = corpus_pipeline.remove_leaks(spark, docs, str(tmp_path))
    assert order(left.collect()) == order(x for x in rows if x[1] != leak)


def test_all_stages_keep_extra_columns_of_any_name(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    extra = ("n_dropped", "given_id", "own_id", "text_code", "row", "code", "a.b")
    docs = docs.select("*", *(F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in extra))
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sample_dir)
        if name == "tokens":
            break
        assert result.columns == docs.columns
        docs = result.cache()
        seen.append(docs.count())
        for c in extra:
            assert docs.where(F.col(f"`{c}`") != F.concat(F.lit(f"{c} "), "doc_id")).isEmpty()
    assert 0 < seen[-1] < seen[0]
    tokens = {r.doc_id: r for r in result.collect()}
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    assert tokens.keys() == texts.keys()
    assert all(tokens[i].n_bytes == len(t.encode()) and tokens[i].n_tokens == len(tokens[i].ids) for i, t in texts.items())
