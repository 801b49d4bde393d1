"""Spend per real merchant, after the many spellings of its name were merged by ordered rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import squeeze_ws
from cardpulse.plans.activity import merchant_name
from cardpulse.sources.authorizations import valid_transactions

LETTER = r"[\p{L}\p{N}_]"


class NameRule(NamedTuple):
    """Replaces every match of a regular expression in a merchant's name."""

    pattern: str
    result: str


def _word(word: str) -> str:
    return rf".*(?<!{LETTER}){word}(?!{LETTER})"


def with_words(words: Sequence[str], result: str, without: Sequence[str] = ()) -> NameRule:
    """A name that holds all ``words`` and none of ``without`` becomes ``result``."""
    return NameRule("(?s)^" + "".join(f"(?={_word(w)})" for w in words) + "".join(f"(?!{_word(w)})" for w in without) + ".+$",
                    result)


RULES = (
    with_words(["LOJAS", "AMERICANAS"], "LOJAS AMERICANAS"),
    with_words(["UBER", "EATS"], "UBER EATS"),
    with_words(["UBER"], "UBER", without=["EATS"]),
    NameRule("(?s)^.*(IFOOD|IFD BR).*$", "IFOOD"),
    NameRule("MERCPAGO", "MERCADOPAGO"),
    NameRule("EBANX", ""),
    NameRule(rf"(?<!{LETTER})({LETTER}+)(\s+\1)+(?!{LETTER})", "$1"),
)


def consolidated_name(name: Column, rules: Sequence[NameRule] = RULES) -> Column:
    """The name after all rules, each of which sees the result of the one before."""
    return squeeze_ws(reduce(lambda c, rule: F.regexp_replace(c, rule.pattern, rule.result), rules, merchant_name(name)))


def merchant_consolidation(spark: SparkSession, root: str, rules: Sequence[NameRule] = RULES) -> DataFrame:
    """Names, transactions, spend and customers of each merged merchant.

    Purchases are summed by name and customer before the rules apply, so each spelling is
    rewritten once a customer and not once a purchase.
    """
    tx = valid_transactions(spark, root, with_merchant=True).filter(F.col("ds_nome_estabelecimento").isNotNull())
    named = tx.groupBy(F.col("ds_nome_estabelecimento").alias("name"), "nr_cpf").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_real").alias("spend"))
    return (named.withColumn("merchant", consolidated_name(F.col("name"), rules)).filter("merchant <> ''")
            .groupBy("merchant").agg(F.count_distinct("name").alias("nomes"), F.sum("n").alias("transacoes"),
                                     F.sum("spend").alias("spending"), F.count_distinct("nr_cpf").alias("clientes")))
