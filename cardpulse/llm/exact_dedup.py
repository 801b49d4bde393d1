"""Exact deduplication by sorting the content.

Texts are range-partitioned by sampled splitters over their normalised bytes and
sorted, so equal texts lie next to each other and are told apart by comparing
whole neighbouring texts. Splitters are the first characters and a digest, so a sample
of long texts stays small.

A text that alone would fill a good part of a task is found first, by counting digests.
A salt taken from the document id is then part of its sort key, which cuts its copies into
up to ``salts`` runs over several tasks; their number and smallest id are known from the
count. There can only be a few such texts for each task, whatever the size of the corpus.

Texts are equal when they agree after each run of white space (blank, tab to
carriage return) became one blank. A null text counts as empty. Rows without an id
come last in their group: one of them stays only if no row of the group has an id.
When the same id occurs on several equal rows, one of these rows stays. An empty
table gives an empty result, and columns other than the id and the text are never
looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.common import SPACES, read_table, shuffle_width, stored

SALTS = 32
#: Texts with more copies than this share of an average task's rows are cut into runs.
FREQUENT = 0.25
HEAD = 32


def _sorted_runs(docs: DataFrame, id_col: str, text_col: str, salts: int) -> tuple[DataFrame, Window]:
    """``docs`` sorted by content, with the texts' digests and for frequent ones ``_all`` (copies and first id); and
    the window of equal neighbours."""
    width = shuffle_width(docs.sparkSession)
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")))
    copies = docs.groupBy(F.sha2(text, 256).alias("_digest")).agg(F.struct(F.count(F.lit(1)).alias("n"), first.alias("first")).alias("_all"))
    frequent = stored(copies.filter(F.col("_all.n") > max(1.0, FREQUENT * docs.count() / width)), "frequent-texts")
    rows = docs.withColumn("_norm", text).withColumns({"_digest": F.sha2("_norm", 256), "_head": F.left("_norm", F.lit(HEAD))})
    rows = rows.join(F.broadcast(frequent), "_digest", "left").withColumn(
        "_salt", F.when(F.col("_all").isNotNull(), F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts))).otherwise(0))
    key = ["_head", "_digest", "_salt"]
    return rows.repartitionByRange(width, *key), Window.partitionBy(*key, "_norm")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: the id that stays of its equal texts, the group's size, and whether this row stays."""
    rows, run = _sorted_runs(docs.select(id_col, text_col), id_col, text_col, salts)
    keep = F.coalesce(F.col("_all.first.id"), F.min(id_col).over(run))
    placed = rows.select(id_col, keep.alias("keep_id"), F.coalesce("_all.n", F.count(F.lit(1)).over(run)).alias("group_size"),
                         F.row_number().over(run.orderBy(F.col(id_col).asc_nulls_last())).alias("_order"), "_digest")
    return placed.select(id_col, "keep_id", "group_size",
                         ((F.col("_order") == 1) & F.col(id_col).eqNullSafe(F.col("keep_id"))).alias("kept"),
                         F.col("_digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      salts: int = SALTS) -> DataFrame:
    """``docs`` with only the first row of each group of equal texts, in all its columns."""
    names = {c: f"c{k}" for k, c in enumerate(docs.columns)}  # so that no column's name is taken
    own = names[id_col]
    rows, run = _sorted_runs(docs.toDF(*names.values()), own, names[text_col], salts)
    first = rows.withColumn("_order", F.row_number().over(run.orderBy(F.col(own).asc_nulls_last()))).filter("_order = 1")
    return first.filter(F.col("_all").isNull() | F.col(own).eqNullSafe(F.col("_all.first.id"))) \
        .select(*[F.col(c).alias(name) for name, c in names.items()])


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
