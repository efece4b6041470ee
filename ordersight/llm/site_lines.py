"""Dropping boilerplate: lines that a large part of a site's pages share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lines_of(text: Column) -> Column:
    """The lines of a text as an array."""
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """A 64-bit code of a line without its outer blanks."""
    return F.xxhash64(F.trim(line))


def boilerplate(docs: DataFrame, most: float, sure_pages: int) -> DataFrame:
    """Per ``source``, the codes of lines that are on more than ``most`` of its pages, as ``keys``.

    A page brings each of its lines once, and at most 1 / ``most`` times the mean
    number of lines a page can pass, so the arrays stay short at any size of site.
    On fewer than ``sure_pages`` pages a line may recur by chance, or because one page
    is a copy of another: it must then be on most pages of the site, in different texts.
    """
    site = F.coalesce("source", F.lit(""))
    lines = docs.select(site.alias("site"), F.xxhash64("text").alias("page"), F.explode(F.array_distinct(F.transform(lines_of(F.col("text")), line_key))).alias("key"))
    lines = lines.where(F.col("key") != F.xxhash64(F.lit("")))
    pages = docs.groupBy(site.alias("site")).agg(F.count("*").alias("pages"))
    often = lines.groupBy("site", "key").agg(F.count("*").alias("n"), (F.min("page") < F.max("page")).alias("differ")).where("n > 1")
    sure = (F.col("n") >= sure_pages) | (F.col("differ") & (2 * F.col("n") > F.col("pages")))
    often = often.join(pages, "site").where((F.col("n") > most * F.col("pages")) & sure)
    return often.groupBy("site").agg(F.collect_list("key").alias("keys"))


def drop_boilerplate(docs: DataFrame, most: float = 0.05, sure_pages: int = 5) -> DataFrame:
    """Drop the lines of each text that more than ``most`` of its site's pages hold.

    Lines on fewer than ``sure_pages`` pages go only if more than half of the site's pages
    hold them and these are not all the same text. Repeated rows count as pages of their own.

    ``docs`` has ``source`` (the site) and ``text``. Returns every row and
    column of ``docs`` with the shortened ``text`` and ``n_dropped``, the number
    of lines dropped. Outer blanks of a line don't count. Empty lines stay.
    Rows without a source form one site. Null texts stay null and drop nothing.
    """
    found = boilerplate(docs.select("source", "text"), most, sure_pages)
    joined = docs.withColumn("__site", F.coalesce("source", F.lit(""))).join(
        found.select(F.col("site").alias("__site"), F.col("keys").alias("__keys")), "__site", "left"
    )
    lines = lines_of(F.col("text"))
    kept = F.filter(lines, lambda x: ~F.array_contains("__keys", line_key(x)))
    text = F.when(F.col("__keys").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = joined.withColumn("__text", text)
    dropped = F.coalesce(F.size(lines) - F.size(F.when(F.col("__keys").isNull(), lines).otherwise(kept)), F.lit(0))
    return joined.select(*(F.col("__text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns), dropped.alias("n_dropped"))
