"""Whom a campaign may write to, and whom other campaigns had reached already."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.columns import strip_ws
from cardpulse.plans.profile import enrich_contact
from cardpulse.session import state_folder
from cardpulse.sources.members import CONTROL, TARGET, campaign_members, valid_members
from cardpulse.sources.tables import read_table

ADDRESS = r"^[^@\s]+@[^@\s]+$"


def blocked_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every e-mail address that a customer who last asked for no more e-mails has ever given."""
    asked = read_table(spark, root, "contact_optouts").filter(F.lower(strip_ws("ds_channel")).isin("email", "todos"))
    out = asked.groupBy("cpf").agg(F.max(F.struct("dt_request", "fl_optout")).alias("last")).filter("last.fl_optout")
    accounts = read_table(spark, root, "customer_accounts").select("cpf", F.lower(strip_ws("email")).alias("email"))
    return accounts.join(out, "cpf", "left_semi").select("email").distinct()


def campaign_contact_list(spark: SparkSession, root: str, aside: str | None = None) -> DataFrame:
    """One target member for each address that may be written to; the others go to ``aside``, each with the reason."""
    groups = campaign_members(spark, root).groupBy("cpf").agg(F.collect_set("grupo").alias("groups"))
    members = groups.filter(F.array_contains("groups", TARGET)).join(enrich_contact(spark, root), "cpf", "left")
    marked = members.join(blocked_addresses(spark, root).withColumn("blocked", F.lit(True)), "email", "left")
    reason = (F.when(F.size("groups") > 1, "in the control group too")
              .when(~F.coalesce(F.col("email").rlike(ADDRESS), F.lit(False)), "no usable address")
              .when(F.col("blocked"), "address opted out"))
    judged = marked.withColumn("reason", reason).checkpoint()
    first = judged.filter("reason is null").groupBy("email").agg(F.min("cpf").alias("first"))
    judged = judged.join(first, "email", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("cpf") != F.col("first")), "address of another member")
        .otherwise(F.col("reason")))
    judged.filter("reason is not null").select("cpf", "email", "reason") \
        .write.parquet(aside or state_folder(spark, "quarantine", f"contacts-{uuid.uuid4().hex}"))
    return judged.filter("reason is null").select("cpf", "nm_customer", "email")


def campaign_contamination(spark: SparkSession, root: str, aside: str | None = None) -> DataFrame:
    """Per campaign and group, the members whom other campaigns targeted while it ran.

    Reached control members are written to ``aside`` with the campaigns that reached them.
    """
    lists = read_table(spark, root, "campaign_lists")
    spans = lists.groupBy("campaign_id").agg(F.min("dt_start").alias("a"), F.max("dt_end").alias("b"))
    members = valid_members(lists, "campaign_id").join(spans, "campaign_id").checkpoint()
    others = members.filter(F.col("grupo") == TARGET).select("cpf", F.col("campaign_id").alias("other"), F.col("a").alias("c"),
                                                             F.col("b").alias("d"))
    reached = (members.join(others, "cpf").filter("other <> campaign_id and a <= d and c <= b")
               .select("campaign_id", "grupo", "cpf", "other").checkpoint())
    reached.filter(F.col("grupo") == CONTROL).groupBy("campaign_id", "cpf").agg(F.sort_array(F.collect_set("other")).alias("reached_by")) \
        .write.parquet(aside or state_folder(spark, "quarantine", f"reached-{uuid.uuid4().hex}"))
    hit = reached.groupBy("campaign_id", "grupo").agg(F.count_distinct("cpf").alias("reached"),
                                                      F.count_distinct("other").alias("other_campaigns"))
    sizes = members.groupBy("campaign_id", "grupo").agg(F.count(F.lit(1)).alias("members"))
    full = sizes.join(hit, ["campaign_id", "grupo"], "left").fillna(0)
    return full.select("campaign_id", "grupo", "members", "reached", (F.col("reached") / F.col("members")).alias("reached_share"),
                       "other_campaigns")
