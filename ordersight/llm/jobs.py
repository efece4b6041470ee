"""Every corpus job as a function of the session and the folder that holds the tables.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text), each a Parquet file or folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import word_tokens
from ordersight.llm.byte_pairs import encode_texts, read_ranks, vocabulary_path
from ordersight.llm.code_books import code_vectors
from ordersight.llm.host_trust import judge_pages
from ordersight.llm.leakage import find_leaks
from ordersight.llm.near_vectors import near_groups
from ordersight.llm.packing import pack
from ordersight.llm.quality import score_quality
from ordersight.llm.repeated_bytes import remove_repeated_strings
from ordersight.llm.repeated_words import remove_repeated_passages
from ordersight.llm.similar_sets import similar_groups
from ordersight.llm.site_lines import drop_boilerplate
from ordersight.llm.storage import stored
from ordersight.llm.toxicity import score_toxicity
from ordersight.llm.training import id_remainder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or paraphrased, with the items."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more, and which one to keep."""
    return near_groups(table(spark, folder, "embeddings"))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that much of their site shares."""
    return drop_boilerplate(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    held_out = id_remainder(5) == 0
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to use each page, by its address and the trust in its host."""
    return judge_pages(table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds."""
    return remove_repeated_passages(table(spark, folder, "documents"), with_text=False)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    return remove_repeated_strings(table(spark, folder, "documents"), with_text=False)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar sets of five-word shingles."""
    return similar_groups(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out."""
    held_out = id_remainder(4) == 2
    scores = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_digest(tokens: DataFrame) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text that they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded as byte pairs and decoded again, as digests."""
    return token_digest(encode_texts(table(spark, folder, "documents"), read_ranks(vocabulary_path())))


def packed_documents(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of a document's tokens goes in training sequences of 2048, with a checksum of its ids."""
    pieces = word_tokens.token_pieces(table(spark, folder, "documents"), word_tokens.vocabulary_path(), capacity)
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), capacity)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight digits, with its error and that of its label."""
    coded, books = code_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.try_sum("error").alias("label_error"))
    found = coded.join(labels, F.col("label").eqNullSafe(F.col("own")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
