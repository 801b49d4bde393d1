"""Web pages and documents: titles and links, list records, visible article text, tone, signature words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.html import list_items, title_and_links, visible_text
from cardpulse.sources.tables import read_table


def page_titles_links(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its title and one row per link target in document order
    (one row with null position and href for a page without links)."""
    p = read_table(spark, root, "pages").select("page_id", title_and_links("html").alias("t"))
    return p.select("page_id", "t.title", F.posexplode_outer("t.links").alias("pos", "href")) \
        .select("page_id", "title", (F.col("pos") + 1).cast("int").alias("position"), "href")


def page_plain_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible plain text of each page's article and its word count."""
    p = read_table(spark, root, "pages").select("page_id", visible_text("html").alias("text"))
    words = F.when(F.col("text") == "", F.lit(0)).otherwise(F.size(F.split("text", " ")))
    return p.select("page_id", "text", words.cast("long").alias("words"))


def page_block_records(spark: SparkSession, root: str) -> DataFrame:
    """One record for each item with a link in the repeating lists of a page: its place, title, target, time and location."""
    return (read_table(spark, root, "pages").select("page_id", F.explode(list_items("html")).alias("item"))
            .select("page_id", "item.*"))


#: Web addresses and handles, which are no words of the text.
ADDRESS, HANDLE = r"[\p{L}\p{N}_]+://\S*", "@[A-Za-z0-9]+"
WORD = r"[\p{L}\p{M}\p{N}]+"
POSITIVE = ("good", "great", "excellent", "best", "love")
NEGATIVE = ("bad", "poor", "terrible", "worst", "hate")


def document_sentiment(spark: SparkSession, root: str, positive: Sequence[str] = POSITIVE,
                       negative: Sequence[str] = NEGATIVE) -> DataFrame:
    """Tone of each document from how many of its words stand in the two lists.

    Words may be of any script and keep their combining marks; addresses and handles don't count.
    """
    text = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), ADDRESS, " "), HANDLE, " ")
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    def among(listed: Sequence[str]) -> Column:
        known = F.array(*[F.lit(w.lower()) for w in listed]) if listed else F.array().cast("array<string>")
        return F.size(F.filter("found", lambda w: F.array_contains(known, w))).cast("long")

    counts = read_table(spark, root, "documents").select("doc_id", words.alias("found")) \
        .select("doc_id", F.size("found").cast("long").alias("words"), among(positive).alias("positive"),
                among(negative).alias("negative"))
    polarity = F.coalesce(F.try_divide(F.col("positive") - F.col("negative"), F.col("positive") + F.col("negative")), F.lit(0.0))
    return counts.withColumn("polarity", polarity).withColumn(
        "sentiment", F.when(F.col("polarity") > 0, "positive").when(F.col("polarity") < 0, "negative").otherwise("neutral"))


def signature_words(spark: SparkSession, root: str, min_count: int = 50, top: int = 20) -> DataFrame:
    """The ``top`` most frequent words (count above ``min_count`` in a source), each with the
    document source that uses it most (ties: smallest source)."""
    d = read_table(spark, root, "documents").select("source", "text")
    words = d.select("source", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).filter(F.col("word") != "")
    c = words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_count)
    w = Window.partitionBy("word").orderBy(F.col("n").desc(), F.col("source").asc())
    best = c.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1)
    # a top-k report: the limit is the feature
    top_rows = best.orderBy(F.col("n").desc(), F.col("word").asc()).limit(top)
    rk = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top_rows.select(F.row_number().over(rk).cast("int").alias("rank"), "word", "source", "n")
