"""Admission of web pages by their url: a curated list first, mined token rules for the rest.

The curated list names hosts and path prefixes. A page it doesn't cover is judged
by association rules: Spark's FP-growth finds combinations of url tokens (labels of
the host, words of the path) that go together with rejected pages, and keeps those
with enough support and confidence. Rules are matched through an inverted index from
token to rule, once for each distinct set of tokens and not for each page.

A null url, or one without ``://``, has an empty host and path, no tokens and so the
default verdict ``allow``. Without labels nothing is mined and the default holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import ascii_lower, read_table, stored

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.7


class ListedUrl(NamedTuple):
    """A curated verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


LISTED = (
    ListedUrl(ALLOW, "com", "/"),
    ListedUrl(BLOCK, "example.com", "/en/"),
    ListedUrl(ALLOW, "www.example.com", "/en/"),
    ListedUrl(BLOCK, "net", "/es/"),
    ListedUrl(BLOCK, "net", "/fr/"),
)


def with_url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with the url's ``host`` (A-Z lower-cased) and ``path``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def _listed(listed: Sequence[ListedUrl], value) -> Column:
    """``value`` of the longest entry that covers host and path, else null."""
    found = F.lit(None).cast("string")
    for entry in sorted(listed, key=lambda x: len(x.host) + len(x.path)):
        host = (F.col("host") == entry.host) | F.endswith("host", F.lit(f".{entry.host}"))
        found = F.when(host & F.startswith("path", F.lit(entry.path)), F.lit(value(entry))).otherwise(found)
    return found


def url_tokens() -> Column:
    """Sorted distinct tokens of host and path; segments with a digit name single pages and are left out."""
    segments = F.filter(F.split("path", r"[/.]"), lambda s: (s != "") & ~s.rlike("[0-9]"))
    labels = F.filter(F.split("host", r"\."), lambda s: s != "")
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(labels, lambda s: F.concat(F.lit("host:"), s)),
        F.transform(segments, lambda s: F.concat(F.lit("path:"), s)))))


def mine_token_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``tokens``, ``confidence``, ``support``) that reject a page, from rows with ``tokens`` and ``rejected``."""
    label = F.when(F.col("rejected"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    baskets = labelled.filter("rejected IS NOT NULL").select(F.concat("tokens", F.array(label)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCK)))
            .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))


def match_token_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The strongest rule contained in each distinct set of ``tokens``; sets without one are left out."""
    index = rules.select(F.col("tokens").alias("needs"), "confidence", "support", F.explode("tokens").alias("token"))
    hits = (token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
            .join(index, "token").groupBy("tokens", "needs")
            .agg(F.count(F.lit(1)).alias("n"), F.max("confidence").alias("confidence"), F.max("support").alias("support"))
            .filter(F.col("n") == F.size("needs")))
    return hits.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "needs")).alias("best")) \
        .select("tokens", F.col("best.needs").alias("mined_rule"), F.col("best.confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labels: DataFrame, listed: Sequence[ListedUrl] = LISTED, url_col: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    ``labels`` has columns ``url`` and ``rejected`` (null: unknown).
    """
    own = [c for c in pages.columns if c not in
           {"host", "path", "rule", "verdict", "mined_rule", "confidence", "tokens"} or c == url_col]
    judged = with_url_parts(pages.select(*[F.col(f"`{c}`") for c in own]), url_col).withColumns(
        {"rule": _listed(listed, lambda x: x.host + x.path), "verdict": _listed(listed, lambda x: x.verdict),
         "tokens": url_tokens()})
    labelled = with_url_parts(labels).select("rejected", url_tokens().alias("tokens"))
    rules = stored(mine_token_rules(labelled, min_support, min_confidence), "url-rules")
    best = match_token_rules(judged.filter("rule IS NULL"), rules)
    mined = F.when(F.col("mined_rule").isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return (judged.join(best, "tokens", "left").drop("tokens")
            .withColumn("verdict", F.coalesce("verdict", mined)))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels of page urls: a page's url ends its path with the number of its document, whose labels hold."""
    number = F.regexp_extract("path", r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    numbered = with_url_parts(pages).select("url", F.nullif(number, F.lit("")).cast("long").alias("doc_id"))
    rejected = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return numbered.join(labels.select("doc_id", rejected.alias("rejected")), "doc_id").select("url", "rejected")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, page_labels(pages, read_table(spark, tables_dir, "labels")))
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence")
