"""Removal of passages that an earlier place already holds, by hashes over windows of lines.

A window is the shortest run of lines with ``min_words`` words or more that begins at a
line, or that ends at one. Its fingerprint is a hash of all its lines. Every line of a
longer run lies in such a window within the run, so a line is part of a repeated passage
exactly if one of its windows occurs at an earlier place; then it is deleted.

Each occurrence of a window is joined with the first one only, so the work grows with the
number of lines even when one passage stands in a third of all documents. The
first occurrence is the one with the smallest document id, then line number; a
passage that repeats within one document is deleted there from its second
occurrence on.

Lines are compared without leading and trailing blanks; lines without a word are
passed over in matching and stay. A null text stays null and has no lines. Rows
that share an id are taken as copies of one document. Rows without an id are
returned as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cardpulse.llm.common import WORDS, read_table, stored

MIN_WORDS = 50


def _line_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, line, h, words, i, start): the lines with a word, numbered, with the words before each."""
    lines = (docs.filter(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n", -1)).alias("line", "s"))
             .select("doc", "line", F.xxhash64(F.trim("s")).alias("h"),
                     F.regexp_count("s", F.lit(WORDS)).cast("long").alias("words"))
             .filter("words > 0").repartition("doc").dropDuplicates(["doc", "line"]))
    order = Window.partitionBy("doc").orderBy("line")
    return (lines.withColumn("i", F.row_number().over(order))
            .withColumn("start", F.sum("words").over(order) - F.col("words")))


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc, i, last, h): the windows of ``lines``, each once, with their first and last line."""
    ahead = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0)

    def window(over: WindowSpec) -> Column:
        return F.struct(F.min("i").over(over).alias("i"), F.max("i").over(over).alias("last"),
                        F.xxhash64(F.collect_list("h").over(over)).alias("h"), F.sum("words").over(over).alias("covered"))

    both = (lines.withColumn("end", F.col("start") + F.col("words"))
            .select("doc", "words", window(ahead).alias("ahead"), window(back).alias("back")))
    # a window that falls short without its last line is also the one that begins at its first line
    own = F.when(F.col("back.covered") - F.col("words") >= min_words, F.col("back"))
    return (both.select("doc", F.explode(F.array("ahead", own)).alias("w"))
            .filter(F.col("w.covered") >= min_words).select("doc", "w.i", "w.last", "w.h"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, line, words, first_doc) of every line in a run that an earlier place holds as well."""
    lines = stored(_line_table(docs, id_col, text_col), "lines")
    windows = stored(_windows(lines, min_words), "fingerprints")
    first = windows.groupBy("h").agg(F.min(F.struct("doc", "i")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = (windows.join(first.filter("n > 1"), "h")
               .filter((F.col("doc") != F.col("first.doc")) | (F.col("i") != F.col("first.i")))
               .select("doc", F.col("first.doc").alias("first_doc"), F.explode(F.sequence("i", "last")).alias("i"))
               .groupBy("doc", "i").agg(F.min("first_doc").alias("first_doc")))
    return lines.join(repeats, ["doc", "i"]).select("doc", "line", "words", "first_doc")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated runs cut out of the text, plus what was cut.

    Added columns: ``removed_lines`` (numbers from 0, ascending), ``removed_words``
    and ``repeats_of`` (ids of the documents that hold the earlier copies).
    """
    cut = (repeated_lines(docs, id_col, text_col, min_words).groupBy("doc")
           .agg(F.array_sort(F.collect_set("line")).alias("removed_lines"), F.sum("words").alias("removed_words"),
                F.array_sort(F.collect_set("first_doc")).alias("repeats_of")))
    d = docs.drop("removed_lines", "removed_words", "repeats_of")
    joined = d.join(cut, d[id_col] == cut["doc"], "left").drop(cut["doc"])
    left = F.array_join(F.filter(F.split(text_col, "\n", -1), lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    return (joined.withColumn(text_col, F.when(F.col("removed_lines").isNull(), F.col(text_col)).otherwise(left))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
            .withColumn("repeats_of", F.coalesce("repeats_of", F.array().cast(f"array<{dict(docs.dtypes)[id_col]}>"))))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text freed of passages of 50 words or more that an earlier document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "removed_lines", "removed_words", "repeats_of", "text")
