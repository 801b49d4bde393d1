"""Text quality by weak supervision: many rough rules vote, and their votes are weighed by how often they prove right.

Each rule looks at one measure of the text and votes good, bad or not at all. How
reliable a rule is isn't given: expectation-maximisation estimates it for all rules
together from the patterns of votes over the whole corpus (the rules are taken as
independent given the true quality). A document is kept when the posterior probability
that it is good is at least ``threshold``. No labels are used.

Only the counts of the distinct vote patterns reach the driver, at most three to the
number of rules. The fitted model is two weights a rule, so scoring is a column
expression.

A null or blank text has no words, all measures are 0 and it isn't kept. An empty
corpus gives an empty result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.common import read_table, stored
from cardpulse.llm.tokens import forget_words

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
            "n_marks", "n_punctuation", "n_distinct_words")
#: No rule is trusted to fail fewer good texts than one in 200, so that one bad vote alone seldom decides.
MOST_PASSED = 0.995
_SPACE_CHARS = " \t\n\x0b\x0c\r"


def _repeated(words: list[bytes]) -> tuple[int, int]:
    """Words inside 3-word windows that occur at least twice, and the number of distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(ids) < 4:
        return 0, len(numbers)
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    often = count[window] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(ids) - 2 + shift] |= often
    return int(covered.sum()), len(numbers)


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(_SPACE_CHARS)]
    repeated, distinct = _repeated(words)
    joined = b"".join(words)
    upper = len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = len(joined) - len(joined.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    punctuation = len(joined) - len(joined.translate(None, string.punctuation.encode()))
    return (len(words), len(text) - sum(map(text.count, _SPACE_CHARS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), upper, upper + lower, text.count("!") + text.count("?"),
            punctuation, distinct)


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def text_measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    forget_words()
    for texts in batches:
        yield pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES))


class VotingRule(NamedTuple):
    """Votes bad above ``bad``, good up to ``good``, and abstains between the two."""

    name: str
    share: str
    good: float
    bad: float


RULES = (
    VotingRule("repeats itself", "n_repeat_words / n_words", 0.1, 0.3),
    VotingRule("symbols for words", "n_symbols / n_words", 0.02, 0.1),
    VotingRule("shouts", "n_upper / greatest(n_letters, 1)", 0.15, 0.4),
    VotingRule("exclaims", "n_marks / n_words", 0.05, 0.2),
    VotingRule("punctuation everywhere", "n_punctuation / n_words", 0.25, 0.4),
    VotingRule("same lines again", "n_dup_lines / greatest(n_lines, 1)", 0.05, 0.3),
    VotingRule("short lines", "n_lines / n_words", 0.1, 0.25),
    VotingRule("odd word length", "abs(word_chars / n_words - 5.5)", 2.0, 4.0),
    VotingRule("few different words", "1 - n_distinct_words / n_words", 0.6, 0.85),
)


def votes(rules: Sequence[VotingRule], measures: str = "m") -> Column:
    """Array of 1 (good), -1 (bad) or 0 (no vote), one for each rule; texts without words get no votes."""
    def vote(rule: VotingRule) -> Column:
        expr = rule.share
        for m in sorted(MEASURES, key=len, reverse=True):
            expr = expr.replace(m, f"{measures}.{m}") if m in expr else expr
        value = F.expr(expr)
        return F.when(F.col(f"{measures}.n_words") == 0, 0).when(value > rule.bad, -1).when(value <= rule.good, 1) \
            .otherwise(0)
    return F.array(*[vote(r) for r in rules])


class VoteModel(NamedTuple):
    """Log odds of good quality: ``prior``, plus for each rule the weight of its good or bad vote."""

    prior: float
    good: list[float]
    bad: list[float]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, passes: float = 0.99,
              catches: float = 0.4) -> VoteModel:
    """Expectation-maximisation over the distinct vote patterns.

    It starts from rules that pass ``passes`` of the good texts and catch ``catches`` of
    the bad ones: a bad text mostly has one or two faults, not all. Rates are smoothed as
    if each rule had cast ten more votes at these rates, which also keeps good from
    changing places with bad.
    """
    if not len(counts):
        return VoteModel(0.0, [0.0] * patterns.shape[1], [0.0] * patterns.shape[1])
    up, down = (patterns == 1).astype(float), (patterns == -1).astype(float)
    prior, good_up, bad_down = 0.8, np.full(up.shape[1], passes), np.full(up.shape[1], catches)
    for _ in range(rounds):
        odds = (math.log(prior / (1 - prior)) + up @ np.log(good_up / (1 - bad_down))
                + down @ np.log((1 - good_up) / bad_down))
        good = counts / (1 + np.exp(-odds.clip(-500, 500)))
        bad = counts - good
        good_up = ((good @ up + 10 * passes) / (good @ (up + down) + 10)).clip(max=MOST_PASSED)
        bad_down = (bad @ down + 10 * catches) / (bad @ (up + down) + 10)
        prior = float(np.clip(good.sum() / counts.sum(), 0.01, 0.99))
    return VoteModel(math.log(prior / (1 - prior)), np.log(good_up / (1 - bad_down)).tolist(),
                     np.log((1 - good_up) / bad_down).tolist())


def learn_votes(measured: DataFrame, rules: Sequence[VotingRule] = RULES) -> VoteModel:
    """The model of a corpus whose measures are in column ``m``."""
    rows = measured.filter("m.n_words > 0").groupBy(votes(rules).alias("v")).count().collect()
    return fit_votes(np.array([r["v"] for r in rows]).reshape(-1, len(rules)), np.array([r["count"] for r in rows], float))


def quality_probability(model: VoteModel, rules: Sequence[VotingRule] = RULES) -> Column:
    """Posterior probability of good quality from the measures in column ``m``."""
    weigh = F.zip_with(votes(rules), F.array(*[F.struct(F.lit(g).alias("good"), F.lit(b).alias("bad"))
                                               for g, b in zip(model.good, model.bad)]),
                       lambda v, w: F.when(v == 1, w["good"]).when(v == -1, w["bad"]).otherwise(0.0))
    odds = F.aggregate(weigh, F.lit(model.prior), lambda a, x: a + x)
    return F.when(F.col("m.n_words") == 0, 0.0).otherwise(1 / (1 + F.exp(-odds)))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated 3-word windows."""
    return (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5,
                    rules: Sequence[VotingRule] = RULES) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``quality`` (probability) and ``kept``."""
    measured = stored(docs.select(F.col(id_col), text_measures(text_col).alias("m")), "text-measures")
    quality = quality_probability(learn_votes(measured, rules), rules)
    return (measured.select(id_col, "m.*", base_failed().alias("base_failed"), quality.alias("quality"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good_documents(docs: DataFrame, text_col: str = "text", threshold: float = 0.5,
                        rules: Sequence[VotingRule] = RULES) -> DataFrame:
    """The rows of ``docs`` that are kept, in the same columns."""
    model = learn_votes(docs.select(text_measures(text_col).alias("m")), rules)
    own = [F.col(f"`{c}`") for c in docs.columns]
    return (docs.select(F.struct(*own).alias("row"), text_measures(text_col).alias("m"))
            .filter(~base_failed() & (quality_probability(model, rules) >= threshold)).select("row.*"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it is good enough to keep."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "quality")
