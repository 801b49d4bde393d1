"""Campaign member list cleaning.

Member files arrive with ids that lost their leading zeros or carry blanks, and
group names in mixed case. Ids become 11-digit text, groups lower case; rows
that cannot be fixed are quarantined with a reason instead of being dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import padded_digits, strip_ws
from cardpulse.sources.tables import read_table

TARGET, CONTROL = "alvo", "controle"
GROUPS = (TARGET, CONTROL)


def _normalised(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("cpf").alias("cpf_raw"),
        padded_digits("cpf", 11).alias("cpf"),
        "conta_cartao",
        F.lower(strip_ws("grupo")).alias("grupo"),
    )


def _reason() -> Column:
    return (F.when(F.col("cpf").isNull(), F.lit("invalid cpf"))
            .when(~F.col("grupo").isin(*GROUPS) | F.col("grupo").isNull(), F.lit("invalid grupo")))


def member_rows(spark: SparkSession, root: str) -> DataFrame:
    return _normalised(read_table(spark, root, "campaign_members"))


def quarantined_members(spark: SparkSession, root: str) -> DataFrame:
    """Member rows whose id or group cannot be normalised, with the reason."""
    rows = member_rows(spark, root).withColumn("reason", _reason())
    return rows.filter(F.col("reason").isNotNull())


def load_campaign_members(spark: SparkSession, root: str) -> DataFrame:
    """Clean member table: one row per distinct (cpf, conta_cartao, grupo).

    ``in_both_groups`` flags ids listed in the target and the control group.
    The flag is a per-id group count joined back, not a window by ``cpf``: an
    id with a huge number of card accounts stays spread over many tasks (the
    one-row-per-id side joins by key, and AQE splits a skewed partition).
    """
    rows = member_rows(spark, root).filter(_reason().isNull())
    distinct = rows.select("cpf", "conta_cartao", "grupo").distinct()
    flags = distinct.select("cpf", "grupo").distinct().groupBy("cpf") \
        .agg((F.count(F.lit(1)) > 1).alias("in_both_groups"))
    return distinct.join(flags, "cpf", "left")


def valid_members(raw: DataFrame, *keep: str) -> DataFrame:
    """Distinct normalised (cpf, grupo) of a raw member list, for each value of the columns ``keep``."""
    rows = raw.select(*keep, padded_digits("cpf", 11).alias("cpf"), F.lower(strip_ws("grupo")).alias("grupo"))
    return rows.filter(_reason().isNull()).distinct()


def campaign_members(spark: SparkSession, root: str) -> DataFrame:
    """Members for the campaign analyses: one row per distinct (cpf, grupo)."""
    rows = member_rows(spark, root).filter(_reason().isNull())
    return rows.select("cpf", "grupo").distinct()
