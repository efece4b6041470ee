"""Labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(divisor: int) -> Column:
    """A split of documents that never changes: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, most: int) -> DataFrame:
    """About ``most`` labelled documents at most, as ``text`` and ``label`` (0 or 1), one per text.

    ``use`` says which ids may be learned from. The choice goes by a hash of the
    id, so it is the same in every run.
    """
    usable = labels.where(use & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, usable.count()))
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").where("text is not null")
    return found.groupBy("text").agg(F.max("label").alias("label"))
