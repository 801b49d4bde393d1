"""Site traffic: sessions built from single hits, counted by day and by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.sources.tables import read_table

#: Sessions that land on such a page or come from this source are no visits of customers.
CARRIER_PATH, AFFILIATES = "carrier/", "afiliates / cpa"


def site_sessions(hits: DataFrame) -> DataFrame:
    """One row per session: its day, visitors, pageviews, seconds, landing page and source.

    Copies of a hit are dropped by its id first. What is then summed up for each session is
    combined before the shuffle, so a session of a robot with countless hits is no hot key.
    """
    once = hits.groupBy("site_id", "session_id", "hit_id").agg(
        *[F.first(c).alias(c) for c in ("visitor_id", "dt_hit", "hit_type", "page_path", "source_medium")])
    viewed = F.col("hit_type") == "pageview"
    sessions = once.groupBy("site_id", "session_id").agg(
        F.min(F.struct("dt_hit", "hit_id", "source_medium")).alias("first"), F.max("dt_hit").alias("last"),
        F.min(F.when(viewed, F.struct("dt_hit", "hit_id", "page_path"))).alias("landing"),
        F.count(F.when(viewed, 1)).alias("pageviews"), F.collect_set("visitor_id").alias("visitors"))
    return sessions.select(
        "site_id", "session_id", F.to_date("first.dt_hit").alias("day"), "visitors", "pageviews",
        F.expr("cast(cast(last - first.dt_hit as interval second) as decimal(18, 6))").cast("double").alias("seconds"),
        F.col("landing.page_path").alias("landing_page"), F.col("first.source_medium").alias("source"))


def site_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, sessions, pageviews and mean session length of each site by day and by year.

    A session counts for the day of its first hit. Both levels come from one pass: each
    session is listed under its day and its year, and its visitors are told apart there.
    """
    kept = site_sessions(read_table(spark, root, "site_hits")).filter(
        ~F.coalesce(F.contains(F.lower("landing_page"), F.lit(CARRIER_PATH)), F.lit(False))
        & ~F.coalesce(F.lower("source") == AFFILIATES, F.lit(False)))
    periods = F.array(F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")),
                      F.struct(F.lit("year").alias("period"), F.trunc("day", "year").alias("period_start")))
    rows = (kept.select("*", F.explode(periods).alias("p"))
            .select("site_id", "p.*", "pageviews", "seconds", F.posexplode_outer("visitors").alias("nth", "visitor")))
    once = F.coalesce(F.col("nth"), F.lit(0)) == 0  # the row that stands for the session itself
    return rows.groupBy("site_id", "period", "period_start").agg(
        F.count_distinct("visitor").alias("visitors"), F.count(F.when(once, 1)).alias("sessions"),
        F.sum(F.when(once, F.col("pageviews"))).alias("pageviews"),
        F.avg(F.when(once, F.col("seconds"))).alias("avg_session_seconds"))
