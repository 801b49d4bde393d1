"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to three bytes long counts which byte
follows. A byte costs -log2 of its share in the longest context that has seen it; each
shorter context on the way costs an escape, whose probability grows with the number of
different bytes seen (method C). The text belongs to the language whose frozen
statistics give the shortest code. The score is that language's posterior probability
when all languages are equally likely beforehand.

The trees are fitted on at most ``per_language`` labelled texts of each language,
those with the smallest hash of their id, texts of ``TRAIN_CHARS`` length first, so the
sample is bounded and the same in every run. Other texts only fill it up, longer ones with
their beginning, so that every labelled language is learnt. They are flattened into one array from
context and byte to the costs in all languages, a few MB in size, and every text is
scored as a whole.

Letters A-Z count as a-z. Bytes outside the 63 most frequent ones of the training texts
share one symbol. A null text, or one without a letter, gives ``und`` with score 0, as
does every text when nothing is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.common import read_table

UNKNOWN = "und"
PER_LANGUAGE = 300
TRAIN_CHARS = (200, 20_000)
SYMBOLS = 64
MIN_CONTEXT = 4
_STEP = 1 << 20


class ContextTrees(NamedTuple):
    """Costs in bits, ``bits[context * SYMBOLS + symbol, language]``; ``context`` maps three symbols to the longest
    context that is kept."""

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray


def _folded(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)


def _refine(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in longer contexts (rows) from their counts and the probabilities after an escape."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    seen = np.maximum(total + kinds, 1)
    return np.where(counts > 0, counts / seen, np.where(total > 0, kinds / seen, 1.0) * shorter)


def fit_context_trees(texts: dict[str, list[str]], min_context: int = MIN_CONTEXT) -> ContextTrees:
    """Trees of each language from its ``texts``."""
    languages = sorted(texts)
    if not languages:
        return ContextTrees([], np.zeros(256, np.int64), np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
    joined = {lang: np.concatenate([_folded(f"\n\n\n{t}") for t in texts[lang]]) for lang in languages}
    often = np.argsort(-sum(np.bincount(x, minlength=256) for x in joined.values()), kind="stable")[:SYMBOLS - 1]
    symbol = np.zeros(256, np.int64)
    symbol[often] = np.arange(1, len(often) + 1)
    n = SYMBOLS
    grams = {}
    for lang, data in joined.items():
        s = symbol[data]
        grams[lang] = ((s[:-3] * n + s[1:-2]) * n + s[2:-1]) * n + s[3:]
    kept, uses = np.unique(np.concatenate([g // n for g in grams.values()]), return_counts=True)
    kept = kept[uses >= min_context]
    bits = np.empty(((n * n + len(kept)) * n, len(languages)), np.float32)
    for k, g in enumerate(grams.values()):
        order0 = _refine(np.bincount(g % n, minlength=n), np.full(n, 1 / n))
        order1 = _refine(np.bincount(g % n**2, minlength=n**2).reshape(n, n), order0)
        order2 = _refine(np.bincount(g % n**3, minlength=n**3).reshape(n, n, n), order1).reshape(n * n, n)
        at = np.searchsorted(kept, g // n).clip(max=max(len(kept) - 1, 0))
        own = kept[at] == g // n if len(kept) else np.zeros(len(g), bool)
        counts = np.bincount(at[own] * n + g[own] % n, minlength=len(kept) * n).reshape(-1, n)
        order3 = _refine(counts, order2[kept % n**2])
        bits[:, k] = -np.log2(np.concatenate([order2, order3]).ravel())
    context = np.tile(np.arange(n * n, dtype=np.int32), n)
    context[kept] = n * n + np.arange(len(kept))
    return ContextTrees(languages, symbol, context, bits)


def identify(trees: ContextTrees, text: str | None) -> tuple[str, float]:
    """Language and score of one whole text."""
    if not text or not trees.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    s = trees.symbol[_folded(f"\n\n\n{text}")]
    total = np.zeros(len(trees.languages))
    for at in range(0, len(s) - 3, _STEP):
        x = s[at:at + _STEP + 3]
        rows = trees.context[(x[:-3] * SYMBOLS + x[1:-2]) * SYMBOLS + x[2:-1]]
        total += trees.bits[rows * SYMBOLS + x[3:]].sum(0, dtype=np.float64)
    best = int(total.argmin())
    return trees.languages[best], float(1 / np.exp2(np.maximum(total.min() - total, -1000)).sum())


def train_context_trees(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        per_language: int = PER_LANGUAGE) -> ContextTrees:
    """Trees from a bounded sample of the rows of ``labelled`` that have a language and a text."""
    fit = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    order = Window.partitionBy(lang_col).orderBy("_other", F.xxhash64(id_col), id_col)
    ids = [r[0] for r in fit.select(id_col, lang_col, (~F.length(text_col).between(*TRAIN_CHARS)).alias("_other"))
           .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_language).select(id_col).collect()]
    texts: dict[str, list[str]] = {}
    for lang, text in fit.filter(F.col(id_col).isin(ids)).select(lang_col, F.substring(text_col, 1, TRAIN_CHARS[1])).collect():
        texts.setdefault(lang, []).append(text)
    return fit_context_trees(texts)


def predict_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> Column:
    """Struct of ``lang_pred`` and ``score`` for each text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(shared.value, t) for t in texts], columns=["lang_pred", "score"])

    return predict(text_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all documents, by id, that is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    trees = train_context_trees(docs.filter(~held_out()))
    return (docs.select("doc_id", "text").withColumn("p", predict_language(docs, trees))
            .select("doc_id", held_out().alias("held_out"), "p.lang_pred", "p.score"))
