"""What each text filter is worth, in whichever order the filters run.

Every document is reduced to the set of filters that it fails, so a part of the corpus
is described by how many documents fail each of the 32 sets. From these follows what any
coalition of filters removes, and from the differences between coalitions what each
filter removes at each step of each order. A filter's fair share of all removals is its
Shapley value: the exact solution, in fractions, of least squares over all coalitions,
weighed by the Shapley kernel and constrained to share out the whole removal.

The filters: fewer than 100 words (A), under 80 % distinct words (B), over 10 % capital
letters (C), any of ``#$%&*|`` (D), a text that a document with a smaller id has too (E).

Null texts count as empty, and a null part as the empty string. A row without an id
counts as later than all rows with one; rows of the same id are never copies of each
other. A document is good or toxic if any of its labels says so. An empty table gives an
empty result. Extra columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.common import read_table

FILTERS = "ABCDE"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "#$%&*|"
COPY = 1 << FILTERS.index("E")
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_by_text(text: str | None) -> int:
    """The filters A to D that a text fails, as bits from the lowest."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    upper = len(raw) - len(raw.translate(None, UPPER))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * upper > 10 * len(text),
             any(m in text for m in MARKS))
    return sum(1 << k for k, failed in enumerate(fails) if failed)


@F.pandas_udf(T.IntegerType())
def text_failures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(failed_by_text, na_action=None)


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents (``n``), good and toxic ones for each part and set of failed filters (``fails``).

    Equal texts are counted together before they are compared, so copies never meet in one
    task: what is left of a text is one row for each part and label.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = labels.groupBy(F.col(id_col).alias("id")).agg((F.max("quality") == 1).alias("good"),
                                                           (F.max("toxic") == 1).alias("toxic"))
    group = ["text", "fails", "part", "good", "toxic"]
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                        F.sha2(text, 256).alias("text"), text_failures(text_col).alias("fails"))
            .join(known, "id", "left").fillna(False, ["good", "toxic"])
            .groupBy("id", *group).count())
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "count")
    texts = rows.groupBy(*group).agg(F.sum("count").alias("n"), F.min(first).alias("first"))
    least = F.min(F.struct("first.no_id", "first.id")).over(Window.partitionBy("text"))
    originals = F.when(F.struct("first.no_id", "first.id").eqNullSafe(least), F.col("first.count")).otherwise(0)
    split = texts.withColumn("originals", originals).select("*", F.explode(F.array(
        F.struct("fails", F.col("originals").alias("docs")),
        F.struct((F.col("fails") + COPY).alias("fails"), (F.col("n") - F.col("originals")).alias("docs")))).alias("s"))
    return (split.groupBy("part", "s.fails")
            .agg(F.sum("s.docs").alias("n"), F.sum(F.when(F.col("good"), F.col("s.docs")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("s.docs")).otherwise(0)).alias("toxic")))


def removals(counts: dict[int, int], filters: int) -> list[int]:
    """For each coalition of filters, given by its bits, the documents that fail any of them."""
    return [sum(n for fails, n in counts.items() if fails & coalition) for coalition in range(1 << filters)]


def solve(rows: Sequence[Sequence[Fraction]]) -> list[Fraction]:
    """The solution of linear equations, each given as its factors and then its value."""
    rows = [list(r) for r in rows]
    for k in range(len(rows)):
        pivot = next(j for j in range(k, len(rows)) if rows[j][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for j, row in enumerate(rows):
            if j != k:
                rows[j] = [x - row[k] * y for x, y in zip(row, rows[k])]
    return [r[-1] for r in rows]


def shapley_values(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's share of ``removed[-1]``, from what every coalition removes."""
    m = len(removed).bit_length() - 1
    weights = {c: Fraction(m - 1, comb(m, s) * s * (m - s)) for c in range(1, len(removed) - 1) for s in [c.bit_count()]}
    has = [{c: c >> i & 1 for c in weights} for i in range(m)]
    normal = [[sum(w * has[i][c] * has[j][c] for c, w in weights.items()) for j in range(m)]
              + [Fraction(1), sum(w * has[i][c] * removed[c] for c, w in weights.items())] for i in range(m)]
    return solve([*normal, [Fraction(1)] * m + [Fraction(0), Fraction(removed[-1])]])[:m]


def _audit_part(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    n = len(FILTERS)
    total = int(counts["n"].sum())
    docs, good, toxic = (removals(dict(zip(counts["fails"].tolist(), counts[c].tolist())), n) for c in ("n", "good", "toxic"))
    shares = [int(factorial(n) * x) for x in shapley_values(docs)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed = docs[after] - docs[before]
            rows.append((key[0], "".join(FILTERS[k] for k in order), step, total - docs[after], removed,
                         docs[1 << f] - removed, docs[-1] - docs[len(docs) - 1 - (1 << f)], good[after] - good[before],
                         toxic[after] - toxic[before], shares[f]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """For each part, order of the filters and step: what that step removes, and what of it others remove too."""
    counts = failure_counts(docs, labels, part_col, id_col, text_col)
    return counts.groupBy("part").applyInPandas(_audit_part, AUDIT)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters compared on every language of the corpus."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
