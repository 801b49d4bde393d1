"""One line for each of many campaigns, which may overlap, and the digest as a table for an e-mail."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import squeeze_ws
from cardpulse.operators.joins import interval_join
from cardpulse.plans.campaign import lift_tests
from cardpulse.session import state_folder
from cardpulse.sources.curated import stored_purchases
from cardpulse.sources.members import valid_members
from cardpulse.sources.tables import read_table

DIGEST_METRICS = {"converteu": "conversion", "spending": "spending", "transacoes": "transacoes"}


def campaign_conversions(members: DataFrame, campaigns: DataFrame, tx: DataFrame) -> DataFrame:
    """Per campaign and member: converted within the campaign's days (0/1), distinct transactions and spend."""
    spans = members.join(campaigns, "campaign_id")
    bought = interval_join(tx.select(F.col("nr_cpf").alias("cpf"), "day", "id_transaction", "vl_real"),
                           spans, ["cpf"], "day", "dt_start", "dt_end")
    activity = bought.groupBy("campaign_id", "cpf", "grupo").agg(
        F.count_distinct("id_transaction").alias("transacoes"), F.sum("vl_real").alias("spending"))
    return members.join(activity, ["campaign_id", "cpf", "grupo"], "left").select(
        "campaign_id", "cpf", "grupo", F.col("transacoes").isNotNull().cast("int").alias("converteu"),
        F.coalesce("transacoes", F.lit(0)).alias("transacoes"), F.coalesce("spending", F.lit(0.0)).alias("spending"))


def _table_row(cells: list[Column], tag: str = "td") -> Column:
    safe = [F.replace(F.replace(F.coalesce(c.cast("string"), F.lit("–")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
            for c in cells]
    return F.concat(F.lit("<tr>"), *[F.concat(F.lit(f"<{tag}>"), c, F.lit(f"</{tag}>")) for c in safe], F.lit("</tr>"))


def write_digest(digest: DataFrame, path: str) -> None:
    """Write the digest as one HTML table, by campaign: rates and lifts with 2 decimals, p-values with 6."""
    def shown(name: str) -> Column:
        if name.startswith("p_"):
            return F.format_string("%.6f", name)
        return F.format_string("%.2f", name) if name.startswith(("lift_", "conversion_")) else F.col(name)

    cells = [F.when(F.col(c).isNotNull(), shown(c)) for c in digest.columns]
    lines = digest.select(F.lit(1).alias("part"), "campaign_id", _table_row(cells).alias("value"))
    frame = digest.sparkSession.range(1).select(F.explode(F.array(
        F.struct(F.lit(0).alias("part"), F.concat(F.lit("<table>"), _table_row([F.lit(c) for c in digest.columns], "th")).alias("value")),
        F.struct(F.lit(2).alias("part"), F.lit("</table>").alias("value")))).alias("r")).select("r.*")
    (lines.unionByName(frame, allowMissingColumns=True).repartition(1).sortWithinPartitions("part", "campaign_id")
     .select("value").write.text(path))


def campaign_email_digest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Conversion, lifts and p-values of every listed campaign; also written to ``out_path`` as a table for an e-mail."""
    lists = read_table(spark, root, "campaign_lists")
    campaigns = lists.groupBy("campaign_id").agg(F.min(squeeze_ws("nm_campaign")).alias("nm_campaign"),
                                                 F.min("dt_start").alias("dt_start"), F.max("dt_end").alias("dt_end"))
    days = campaigns.agg(F.min("dt_start"), F.max("dt_end")).first()
    tx = stored_purchases(spark, root).filter(F.col("day").between(*[F.lit(d).cast("date") for d in days]))
    members = valid_members(lists, "campaign_id")
    tests = lift_tests(campaign_conversions(members, campaigns.drop("nm_campaign"), tx), ["campaign_id"])

    def of(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    summary = tests.groupBy("campaign_id").agg(
        F.max("n_alvo").alias("n_alvo"), F.max("n_controle").alias("n_controle"),
        of("converteu", "mean_alvo").alias("conversion_alvo"), of("converteu", "mean_controle").alias("conversion_controle"),
        *[c for metric, name in DIGEST_METRICS.items()
          for c in (of(metric, "lift_among_buyers").alias(f"lift_{name}"), of(metric, "p_value").alias(f"p_{name}"))])
    digest = (campaigns.join(summary, "campaign_id", "left").fillna(0, ["n_alvo", "n_controle"])
              .withColumn("significant", F.col("p_conversion") <= 0.05).checkpoint())
    write_digest(digest, out_path or state_folder(spark, "exports", f"campaign-digest-{uuid.uuid4().hex}"))
    return digest
