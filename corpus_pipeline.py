"""From raw documents to training tokens, in stages that can each run again.

Every stage reads what the one before has written and writes its own result:

    corpus_pipeline.run(spark, "/data/corpus")

All stages but the last return the columns of ``documents``. Rows without an id
are judged like others; those with equal texts count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.byte_pairs import encode_texts, read_ranks, vocabulary_path
from ordersight.llm.jobs import table
from ordersight.llm.leakage import find_leaks
from ordersight.llm.similar_sets import similar_groups
from ordersight.llm.site_lines import drop_boilerplate
from ordersight.llm.storage import stored
from ordersight.llm.toxicity import score_toxicity
from ordersight.llm.training import id_remainder


def with_ids(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row``; those without an id get one from their text, above all usual ids."""
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), own).alias("doc_id"), "text", F.struct("*").alias("row"))


def without(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs``, as ``with_ids`` gives them, whose id is not among those found."""
    return with_ids(docs).join(stored(found.select("doc_id").distinct(), name), "doc_id", "left_anti")


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scores = score_toxicity(with_ids(docs), table(spark, folder, "labels"), id_remainder(5) != 0)
    return without(docs, scores.where("score >= 0.5"), "toxic").select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that much of a source shares. A text that they make up wholly ends up empty."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    cleaned = drop_boilerplate(docs.select("source", "text", others.alias("row")))
    return cleaned.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one row of those repeated with their id."""
    groups = similar_groups(with_ids(docs)).where("component_id <> doc_id")
    kept = without(docs, groups, "similar-documents").select("doc_id", F.xxhash64("text").alias("code"), "row")
    return kept.dropDuplicates(["doc_id", "code"]).select("row.*")


def remove_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(with_ids(docs), table(spark, folder, "benchmark"))
    return without(docs, leaks, "leaks").select("row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: ids, their number and the bytes that they stand for."""
    tokens = encode_texts(docs, read_ranks(vocabulary_path())).withColumn("n_bytes", F.length("decoded"))
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "n_bytes")


STAGES = [
    ("toxicity", remove_toxic),
    ("boilerplate lines", remove_boilerplate),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", remove_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
